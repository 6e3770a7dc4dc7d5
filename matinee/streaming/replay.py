"""Replay stored events through a streaming job in ingestion order."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import percentile_approx, unix_micros
from pyspark.sql.streaming import StreamingQuery

from matinee.runtime import new_work_dir
from matinee.sources.files import HadoopDirectory
from matinee.sources.inputs import stream_parquet
from matinee.streaming.runner import AVAILABLE_NOW, TriggerInterval


def replay(
    events: DataFrame,
    start_query: Callable[[DataFrame, TriggerInterval], StreamingQuery],
    num_chunks: int = 3,
) -> None:
    """Replay ``events`` in roughly equal-sized chunks ordered by ``ingested_at``, restarting the query for each."""
    spark = events.sparkSession
    ingested_micros = unix_micros("ingested_at")
    quantiles = [i / num_chunks for i in range(num_chunks)]
    lower_bounds = events.agg(
        percentile_approx(ingested_micros, quantiles, 100)
    ).first()[0]
    if lower_bounds is None:
        return

    work_dir = HadoopDirectory(spark, new_work_dir(spark, "replay"))
    chunk_column = sum((ingested_micros >= bound).cast("int") for bound in lower_bounds)
    events.withColumn("stretch", chunk_column).write.partitionBy("stretch").parquet(
        work_dir / "waiting"
    )
    work_dir.make("arrived")
    for chunk_id in sorted(work_dir.values_of("stretch", "waiting"), key=int):
        work_dir.move(f"waiting/stretch={chunk_id}", f"arrived/{chunk_id}")
        start_query(
            stream_parquet(spark, work_dir / "arrived/*", events.schema), AVAILABLE_NOW
        ).awaitTermination()
