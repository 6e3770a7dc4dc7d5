"""Store the serving table in a relational database for dashboards outside the cluster.

Executors load a staging table over JDBC, and a single ``MERGE`` then applies it, so each export becomes
visible to dashboards atomically.
"""

import logging
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from time import sleep

from pyspark.sql import DataFrame, SparkSession

logger = logging.getLogger(__name__)

# Backoff delays before the second and third write attempts.
RETRY_DELAYS_SECONDS = (1, 2)

_MAX_CONNECTIONS = 4

_CREATE_TABLE_SQL = """
CREATE TABLE {table} (
    metric_date DATE NOT NULL,
    metric_name {dialect.name_type} NOT NULL,
    "value" {value_type} NOT NULL,
    computed_at TIMESTAMP NOT NULL {dialect.clock_default},
    PRIMARY KEY (metric_date, metric_name)
)"""

_MERGE_SQL = """
MERGE INTO {table} t USING {staging} s ON t.metric_date = s.metric_date AND t.metric_name = s.metric_name
WHEN MATCHED THEN UPDATE SET "value" = CAST(s."value" AS {dialect.json_type}), computed_at = s.computed_at
WHEN NOT MATCHED THEN INSERT (metric_date, metric_name, "value", computed_at)
    VALUES (s.metric_date, s.metric_name, CAST(s."value" AS {dialect.json_type}), s.computed_at)"""


@dataclass(frozen=True)
class _Dialect:
    jdbc_class: str
    name_type: str
    text_type: str
    json_type: str
    fold_case: Callable[[str], str]
    clock_default: str = ""
    name_to_store: str = "metric_name"
    name_from_store: str = "metric_name"


_DIALECTS = {
    "postgresql": _Dialect(
        "org.postgresql.Driver",
        "VARCHAR(100)",
        "TEXT",
        "JSONB",
        str.lower,
        "DEFAULT (now() AT TIME ZONE 'UTC')",
    ),
    # Derby ignores trailing spaces in keys, so names ending in a space or "$" are escaped with a "$" suffix.
    # It also measures length in UTF-16 code units, and a character can take two.
    "derby": _Dialect(
        "org.apache.derby.iapi.jdbc.AutoloadedDriver",
        "VARCHAR(201)",
        "CLOB",
        "CLOB",
        str.upper,
        name_to_store="metric_name || if(right(metric_name, 1) IN (' ', '$'), '$', '')",
        name_from_store=r"regexp_replace(metric_name, r'\$\z', '')",
    ),
}


@dataclass(frozen=True)
class MetricsDatabase:
    """A metrics table in PostgreSQL 15+ or Derby, accessed at a JDBC ``url``. ``properties`` holds the credentials."""

    spark: SparkSession
    url: str = field(repr=False)
    table: str = "metrics"
    properties: dict[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self):
        if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", self.table):
            raise ValueError(f"{self.table!r} is not a plain table name.")
        if not any(self.url.startswith(f"jdbc:{name}:") for name in _DIALECTS):
            raise ValueError(
                f"The database address must be a JDBC URL for one of: {', '.join(_DIALECTS)}."
            )

    @classmethod
    def in_process(cls, spark: SparkSession) -> "MetricsDatabase":
        """Create an in-memory Derby database in the driver JVM. Executors in other processes cannot access it."""
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(spark, f"jdbc:derby:memory:metrics_{uuid.uuid4().hex};create=true")

    def upsert(
        self, records: DataFrame, waits: Sequence[float] = RETRY_DELAYS_SECONDS
    ) -> None:
        """Upsert ``records``, creating the table if needed. On failure, retry after each delay in ``waits``."""
        for delay in waits:
            try:
                return self._upsert_once(records)
            except Exception as error:
                logger.warning(
                    "Writing to table %s failed; next attempt in %s s: %s",
                    self.table,
                    delay,
                    error,
                )
                sleep(delay)
        return self._upsert_once(records)

    def read(self) -> DataFrame:
        """Read the table as serving records."""
        properties = self._options() | {"preferTimestampNTZ": "true"}
        return self.spark.read.jdbc(
            self.url, self.table, properties=properties
        ).selectExpr(
            "metric_date AS metric_date",
            f"{self._dialect.name_from_store} AS metric_name",
            "value AS metric_value",
            "CAST(CAST(computed_at AS string) || 'Z' AS timestamp) AS computed_at",
        )

    @property
    def _dialect(self) -> _Dialect:
        return _DIALECTS[self.url.split(":")[1]]

    def _options(self) -> dict[str, str]:
        return {
            "driver": self._dialect.jdbc_class,
            "numPartitions": str(_MAX_CONNECTIONS),
        } | self.properties

    def _upsert_once(self, records: DataFrame) -> None:
        dialect = self._dialect
        staging_table = f"staging_{uuid.uuid4().hex}"
        staging_df = records.selectExpr(
            "metric_date",
            f"{dialect.name_to_store} AS metric_name",
            "metric_value AS value",
            "timestampadd(MICROSECOND, unix_micros(computed_at), TIMESTAMP_NTZ '1970-01-01') AS computed_at",
        )
        with self._connection() as connection:
            execute = connection.createStatement().execute
            if not self._exists(connection):
                execute(
                    _CREATE_TABLE_SQL.format(
                        table=self.table, dialect=dialect, value_type=dialect.json_type
                    )
                )
            # The staging table has the same primary key, so duplicate rows from a rerun task fail the attempt.
            execute(
                _CREATE_TABLE_SQL.format(
                    table=staging_table, dialect=dialect, value_type=dialect.text_type
                )
            )
            try:
                staging_df.write.jdbc(
                    self.url, staging_table, mode="append", properties=self._options()
                )
                execute(
                    _MERGE_SQL.format(
                        table=self.table, staging=staging_table, dialect=dialect
                    )
                )
            finally:
                execute(f"DROP TABLE {staging_table}")

    def _exists(self, connection) -> bool:
        table_name = self._dialect.fold_case(self.table)
        result_set = connection.getMetaData().getTables(
            None, connection.getSchema(), table_name, None
        )
        matching_tables = []
        while result_set.next():
            matching_tables.append(result_set.getString("TABLE_NAME"))
        return table_name in matching_tables

    @contextmanager
    def _connection(self) -> Iterator:
        jvm = self.spark._jvm
        jdbc_properties = jvm.java.util.Properties()
        jdbc_properties.putAll(self.properties)
        loader = jvm.Thread.currentThread().getContextClassLoader()
        connection = (
            loader.loadClass(self._dialect.jdbc_class)
            .newInstance()
            .connect(self.url, jdbc_properties)
        )
        try:
            yield connection
        finally:
            connection.close()
