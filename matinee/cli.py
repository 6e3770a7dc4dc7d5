"""Run Matinee's jobs and queries from the command line."""

import inspect
import json
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from matinee import schemas
from matinee.functions.times import format_iso_time
from matinee.jobs import (
    aggregation,
    end_to_end,
    erasure,
    exports,
    loading,
    publishing,
    repair,
    routing,
)
from matinee.jobs.aggregation import REFRESH_INTERVAL_SECONDS, RunSummary
from matinee.operators import lookups, messages
from matinee.plans.catalogue import named_queries
from matinee.runtime import session_builder
from matinee.sources import avro, inputs
from matinee.sources.database import MetricsDatabase
from matinee.sources.log import DEFAULT_TOPIC, KafkaLog, MessageLog
from matinee.sources.table import Batch
from matinee.sources.warehouse import Warehouse
from matinee.streaming import cycle, dedup, services
from matinee.streaming.runner import (
    DEFAULT_INTERVAL_SECONDS,
    AVAILABLE_NOW,
    TriggerInterval,
)
from matinee.streaming.views import LIVE_VIEWS, LogHealth

# The database login comes from the environment, so that it does not show in the list of processes.
_LOGIN_VARIABLES = {"user": "MATINEE_DB_USER", "password": "MATINEE_DB_PASSWORD"}


class Commands:
    """One method for each command; its docstring is the command's help."""

    def __init__(self, spark: SparkSession, options: Namespace):
        self._spark, self._options = spark, options
        self._warehouse = (
            Warehouse(spark, options.warehouse, self._database())
            if "warehouse" in options
            else None
        )

    def run(self) -> None:
        """Take a batch of requests through every stage, up to the serving table."""
        _print_run_summary(
            end_to_end.process_requests(
                self._input(schemas.REQUEST), self._warehouse, self._batch()
            )
        )

    def publish(self) -> None:
        """Validate a batch of requests and publish its events to the log."""
        publishing.publish(
            self._input(schemas.REQUEST), self._warehouse, self._batch(), self._log()
        )

    def publish_stream(self) -> None:
        """Validate and publish requests as their files arrive in a folder."""
        requests = inputs.stream_parquet(
            self._spark, self._options.input, schemas.REQUEST
        )
        services.publish(
            requests, self._warehouse, self._interval(), self._log()
        ).awaitTermination()

    def consume(self) -> None:
        """Follow the log into the event store, the rollups and the serving table."""
        log = self._log().stream()
        skip_redeliveries = self._options.skip_redeliveries
        services.consume(
            log, self._warehouse, self._interval(), skip_redeliveries
        ).awaitTermination()

    def consume_unique(self) -> None:
        """Follow the log into a store that holds each event id once."""
        dedup.ingest_once(
            self._log().stream(), self._warehouse, self._interval()
        ).awaitTermination()

    def view(self) -> None:
        """Follow the log into a live view; with --once, show the view afterwards."""
        events = messages.to_events(self._log().stream()).filter("reason IS NULL")
        view = LIVE_VIEWS[self._options.name](self._warehouse)
        view.start(
            events.withColumnRenamed("appended_at", "ingested_at"), self._interval()
        ).awaitTermination()
        self._deliver(view.read())

    def health(self) -> None:
        """Follow the log and count its faulty messages per hour; with --once, show the counts afterwards."""
        view = LogHealth(self._warehouse)
        view.start(self._log().stream(), self._interval()).awaitTermination()
        self._deliver(view.read().orderBy("hour_start", ascending=False))

    def route(self) -> None:
        """Split stored log messages into Avro payloads, JSON values and a quarantine."""
        routing.split_by_format(
            self._input(schemas.MESSAGE),
            self._warehouse,
            self._batch(),
            self._options.schema_id,
        )

    def load(self) -> None:
        """Add events that were stored elsewhere to the event store and the rollups."""
        events = loading.add_ingested_at(
            inputs.with_event_date(self._input(schemas.EVENT))
        )
        self._warehouse.events.write(events, self._batch())
        loading.update_rollups(self._warehouse, self._batch())

    def append(self) -> None:
        """Add queued wire events to the event store and the rollups."""
        options = self._options
        queued = (
            avro.read_events(self._spark, options.input)
            if options.avro
            else self._input(schemas.QUEUED_EVENT)
        )
        store = loading.merge_queued if options.only_new else loading.append_queued
        store(queued, self._warehouse, self._batch())
        loading.update_rollups(self._warehouse, self._batch())

    def recover(self) -> None:
        """Add the quarantined events whose time is readable after all to the event store and the rollups."""
        loading.recover_quarantined_events(self._warehouse, self._batch())
        loading.update_rollups(self._warehouse, self._batch())

    def aggregate(self) -> None:
        """Recompute the metrics of one date from the rollups."""
        _print_run_summary(
            aggregation.aggregate_date(
                self._warehouse.facts, self._warehouse.metrics.write, self._options.date
            )
        )

    def backfill(self) -> None:
        """Recompute the metrics of a range of dates from the rollups."""
        first = self._options.first
        last = self._options.last
        _print_run_summary(
            aggregation.backfill(
                self._warehouse.facts, self._warehouse.metrics.write, first, last
            )
        )

    def refresh(self) -> None:
        """On a timer, recompute from the rollups the metrics that newly stored events affect."""
        facts = self._warehouse.facts
        options = self._options
        runs = aggregation.refresh_periodically(
            lambda: facts, self._warehouse.metrics, options.since, options.every
        )
        for run in islice(runs, 1 if options.once else None):
            _print_run_summary(run)

    def cycle(self) -> None:
        """On a timer, take the queued events that arrive in a folder all the way to the serving table."""
        options = self._options
        queue = inputs.stream_parquet(self._spark, options.input, schemas.QUEUED_EVENT)
        for run in islice(
            cycle.run_periodically(queue, self._warehouse, options.every),
            1 if options.once else None,
        ):
            _print_run_summary(run)

    def erase(self) -> None:
        """Erase the users in a table from the event store, the rollups and the metrics."""
        erased = erasure.erase(
            self._spark.read.parquet(self._options.input), self._warehouse
        )
        print(
            json.dumps(
                {
                    "dates": [
                        {"date": str(day), "erased": count}
                        for day, count in sorted(erased.items())
                    ]
                }
            )
        )

    def repair(self) -> None:
        """Rebuild the rollups and metrics of the dates on which they disagree with the event store."""
        _print_run_summary(repair.repair(self._warehouse, self._options.dates))

    def upsert(self) -> None:
        """Apply pending metric writes to the serving table."""
        aggregation.apply_writes(
            self._input(schemas.METRIC_WRITE), self._warehouse.metrics.write
        )

    def export_metrics(self) -> None:
        """Recompute all dates from the rollups and upsert them into a relational table."""
        _print_run_summary(
            exports.export_metrics(self._warehouse.facts, self._warehouse.database)
        )

    def export_avro(self) -> None:
        """Write the stored events to Avro files."""
        events = self._warehouse.events.read().withColumn(
            "time_text", format_iso_time("event_time")
        )
        output = self._options.output
        exports.export_avro(
            events, output, self._warehouse.rejected_events, Batch(f"export/{output}")
        )

    def compact(self) -> None:
        """Merge the tables' small appends, and list the folders that are no longer needed."""
        warehouse = self._warehouse
        for table in warehouse.append_only_tables:
            table.compact()
        if self._options.rollups:
            warehouse.facts.rollups.compact()
        for table in (
            *warehouse.append_only_tables,
            *warehouse.facts.tables,
            warehouse.metrics,
        ):
            for folder in table.retired_folders():
                print(folder)

    def events(self) -> None:
        """Fetch stored events by id, user or date; without any of them, any ten."""
        ids, day = self._options.id, self._options.date
        events = self._warehouse.events.read([day] if day else None)
        if ids:
            self._deliver(lookups.filter_by_ids(events, ids))
        elif self._options.user is not None:
            self._deliver(lookups.get_user_events(events, self._options.user))
        else:
            self._deliver(
                lookups.filter_by_date(events, day) if day else lookups.preview(events)
            )

    def metrics(self) -> None:
        """Show the serving table, latest date first."""
        self._deliver(
            self._warehouse.dashboard().orderBy("metric_date", ascending=False)
        )

    def query(self) -> None:
        """Run a named query on a folder of input tables."""
        self._deliver(
            named_queries()[self._options.name](self._spark, self._options.data)
        )

    def _input(self, schema: StructType) -> DataFrame:
        return self._spark.read.schema(schema).parquet(self._options.input)

    def _batch(self) -> Batch:
        return Batch(self._options.batch or self._options.input)

    def _database(self) -> MetricsDatabase | None:
        if getattr(self._options, "database", None) is None:
            return None
        login = {
            key: os.environ[variable]
            for key, variable in _LOGIN_VARIABLES.items()
            if variable in os.environ
        }
        return MetricsDatabase(
            self._spark, self._options.database, self._options.table, login
        )

    def _log(self) -> MessageLog:
        options = self._options
        if options.kafka:
            return KafkaLog(
                self._spark, options.kafka, options.topic, options.avro_schema_id
            )
        return self._warehouse.log

    def _interval(self) -> TriggerInterval:
        return AVAILABLE_NOW if self._options.once else self._options.every

    def _deliver(self, rows: DataFrame) -> None:
        if self._options.output:
            rows.write.parquet(self._options.output)
        else:
            rows.show(self._options.rows, truncate=60)


def _print_run_summary(run: RunSummary) -> None:
    dates = [
        {"date": str(day), "processed": count} for day, count in run.processed.items()
    ]
    print(
        json.dumps({"dates": dates, "elapsed_seconds": run.elapsed_seconds}), flush=True
    )


def _warehouse_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )


def _batch_options(parser: ArgumentParser) -> None:
    parser.add_argument("input", help="file or folder to read")
    parser.add_argument(
        "--batch",
        help="name under which the input is taken only once (default: its path)",
    )


def _log_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--kafka",
        metavar="SERVERS",
        help="use a Kafka topic instead of the warehouse's log",
    )
    parser.add_argument(
        "--topic", default=DEFAULT_TOPIC, help="the Kafka topic (default: %(default)s)"
    )
    parser.add_argument(
        "--avro-schema-id",
        type=int,
        help="the topic holds Avro under this registered schema id",
    )


def _database_options(parser: ArgumentParser, name: str = "--database") -> None:
    login = " and ".join(_LOGIN_VARIABLES.values())
    parser.add_argument(
        name,
        metavar="URL",
        help=f"JDBC address to upsert the metrics into; the login is in {login}",
    )
    parser.add_argument(
        "--table", default="metrics", help="the table there (default: %(default)s)"
    )


def _timer_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--every",
        type=float,
        default=DEFAULT_INTERVAL_SECONDS,
        help="seconds between runs (default: %(default)s)",
    )
    parser.add_argument("--once", action="store_true", help="catch up and stop")


def _result_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    parser.add_argument(
        "--rows",
        type=int,
        default=20,
        help="rows to show otherwise (default: %(default)s)",
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="matinee", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        action: Callable, *option_sets: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        added = commands.add_parser(
            action.__name__.replace("_", "-"),
            help=action.__doc__,
            description=action.__doc__,
        )
        added.set_defaults(action=action)
        for add_options in option_sets:
            add_options(added)
        return added

    command(Commands.run, _warehouse_options, _batch_options, _database_options)
    command(Commands.publish, _warehouse_options, _batch_options, _log_options)
    publish_stream = command(
        Commands.publish_stream, _warehouse_options, _log_options, _timer_options
    )
    publish_stream.add_argument("input", help="folder to watch")
    consume = command(
        Commands.consume,
        _warehouse_options,
        _log_options,
        _timer_options,
        _database_options,
    )
    consume.add_argument(
        "--skip-redeliveries",
        action="store_true",
        help="store an event id once on each date",
    )
    command(Commands.consume_unique, _warehouse_options, _log_options, _timer_options)
    view = command(
        Commands.view, _warehouse_options, _log_options, _timer_options, _result_options
    )
    view.add_argument("name", choices=LIVE_VIEWS)
    command(
        Commands.health,
        _warehouse_options,
        _log_options,
        _timer_options,
        _result_options,
    )

    route = command(Commands.route, _warehouse_options, _batch_options)
    route.add_argument(
        "--schema-id",
        type=int,
        required=True,
        help="the registered id of the expected Avro schema",
    )
    command(Commands.load, _warehouse_options, _batch_options)
    append = command(Commands.append, _warehouse_options, _batch_options)
    append.add_argument(
        "--only-new", action="store_true", help="insert only ids that the store lacks"
    )
    append.add_argument(
        "--avro", action="store_true", help="the input is Avro instead of Parquet"
    )
    command(Commands.recover, _warehouse_options).add_argument(
        "batch", help="name of this run; reuse it to resume"
    )

    aggregate = command(Commands.aggregate, _warehouse_options, _database_options)
    aggregate.add_argument(
        "--date", type=date.fromisoformat, help="default: yesterday in UTC"
    )
    backfill = command(Commands.backfill, _warehouse_options, _database_options)
    backfill.add_argument("first", type=date.fromisoformat)
    backfill.add_argument("last", type=date.fromisoformat)
    refresh = command(
        Commands.refresh, _warehouse_options, _timer_options, _database_options
    )
    refresh.add_argument(
        "--since",
        type=date.fromisoformat,
        default=date.min,
        help="where the first run begins",
    )
    refresh.set_defaults(every=REFRESH_INTERVAL_SECONDS)
    queue_cycle = command(
        Commands.cycle, _warehouse_options, _timer_options, _database_options
    )
    queue_cycle.add_argument("input", help="folder to watch")
    queue_cycle.set_defaults(every=REFRESH_INTERVAL_SECONDS)
    command(Commands.erase, _warehouse_options, _database_options).add_argument(
        "input", help="table with a user_id"
    )
    repair_dates = command(Commands.repair, _warehouse_options, _database_options)
    repair_dates.add_argument(
        "--dates",
        nargs="+",
        type=date.fromisoformat,
        help="the dates to check (default: all)",
    )
    command(Commands.upsert, _warehouse_options, _database_options).add_argument(
        "input", help="file or folder to read"
    )

    _database_options(command(Commands.export_metrics, _warehouse_options), "database")
    command(Commands.export_avro, _warehouse_options).add_argument(
        "output", help="new folder to write"
    )
    compact = command(Commands.compact, _warehouse_options)
    compact.add_argument(
        "--rollups",
        action="store_true",
        help="the rollups too; nothing may be writing them",
    )

    events = command(Commands.events, _warehouse_options, _result_options)
    wanted = events.add_mutually_exclusive_group()
    wanted.add_argument("--id", nargs="+")
    wanted.add_argument("--user")
    events.add_argument("--date", type=date.fromisoformat)
    command(Commands.metrics, _warehouse_options, _result_options)
    query = command(Commands.query, _result_options)
    query.add_argument(
        "name",
        choices=named_queries(),
        metavar="NAME",
        help="one of the names that 'list' prints",
    )
    query.add_argument("data", help="folder of input tables")
    commands.add_parser("list", help="List the named queries.").set_defaults(
        action=None
    )
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run one command."""
    options = _build_parser().parse_args(arguments)
    if options.action is None:
        for name, query in named_queries().items():
            print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig()
    logging.getLogger("matinee").setLevel(logging.INFO)
    options.action(Commands(spark or session_builder().getOrCreate(), options))
