"""Helpers for running NumPy code inside Spark tasks on chunks of bounded size."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, bitwise_not, col
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from matinee.llm.arrays import chunk_slices, find_runs
from matinee.runtime import new_work_dir

# Small enough that the arrays derived from one chunk of text fit in the CPU cache.
CHUNK_BYTES = 2**19

_contexts_with_package = weakref.WeakSet()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify the path with the file system Spark resolves it to, so that Arrow accesses the same files."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return (
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(hadoop_path)
        .toString()
    )


def new_staging_path(spark: SparkSession, label: str) -> str:
    """Return a new, fully qualified path in the shared work directory."""
    return qualify_path(spark, new_work_dir(spark, label))


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system for a fully qualified path, and the path within that file system."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), path.removeprefix("file:")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def create_file(path: str) -> pa.NativeFile:
    """Open a new file for writing."""
    filesystem, fs_path = resolve_filesystem(path)
    filesystem.create_dir(fs_path.rpartition("/")[0])
    return filesystem.open_output_stream(fs_path, compression=None)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, fs_path = resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


def ship_package(spark: SparkSession) -> None:
    """Distribute Matinee to Python workers so they can import it even if it is installed only on the driver."""
    if spark.sparkContext in _contexts_with_package:
        return
    package_dir = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    path = f"{new_staging_path(spark, 'code')}/matinee-{uuid.uuid4().hex}.zip"
    with create_file(path) as target:
        target.write(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_package.add(spark.sparkContext)


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types the operators expect."""
    return documents.select(
        col("doc_id").cast("long").alias("doc_id"),
        col("text").cast("string").alias("text"),
    )


def with_safe_column_names(
    rows: DataFrame, **extra_columns: Column
) -> tuple[DataFrame, list[str]]:
    """Append ``extra_columns``, renaming the existing columns to avoid name collisions.

    Returns the DataFrame and the new names of the existing columns.
    """
    safe_names = [f"column_{index}" for index in range(len(rows.columns))]
    return (
        rows.select("*", *extra_columns.values()).toDF(*safe_names, *extra_columns),
        safe_names,
    )


def aggregate_for_skew_join(
    rows: DataFrame, key: str, *aggregates: Column
) -> DataFrame:
    """Aggregate by an integer ``key`` so that the result can be joined back to rows with skewed keys.

    Adaptive query execution splits a skewed key only if both sides of the join come directly from a shuffle. Grouping
    by the key's bitwise complement hides the existing partitioning, forcing another shuffle of the small result.
    """
    grouped = rows.groupBy(bitwise_not(key).alias(key)).agg(*aggregates)
    return grouped.withColumn(key, bitwise_not(key))


def groups(
    batches: Iterator[pa.RecordBatch], *keys: str
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Group a sorted partition by the numeric ``keys``, yielding each key tuple with an iterator of its batches."""
    batch_slices = (
        batch.slice(start, size)
        for batch in batches
        for start, size in zip(*find_runs(*(batch[key].to_numpy() for key in keys)))
    )
    return groupby(
        batch_slices,
        lambda batch_slice: tuple(batch_slice[key][0].as_py() for key in keys),
    )


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of about ``chunk_bytes`` each, without splitting any text."""
    return chunk_slices(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64), chunk_bytes
    )


def iter_row_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's rows in chunks containing about ``chunk_bytes`` of ``text``."""
    for batch in batches:
        yield from (
            batch[chunk] for chunk in iter_text_chunks(batch["text"], chunk_bytes)
        )
        _release_memory()


def buffer_batches(
    batches: Iterator[pa.RecordBatch], buffer_bytes: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into non-empty tables of about ``buffer_bytes``."""
    pending, pending_bytes = [], 0
    for batch in filter(len, batches):
        pending.append(batch)
        pending_bytes += batch.nbytes
        if pending_bytes >= buffer_bytes:
            yield pa.Table.from_batches(pending)
            pending, pending_bytes = [], 0
    if pending:
        yield pa.Table.from_batches(pending)


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF from ``func``, which maps a chunk of texts and any other columns to one value per row."""
    ship_package(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        chunks = iter_text_chunks(columns[0], chunk_bytes)
        results = [
            func(*(column[chunk] for column in columns)).cast(arrow_type)
            for chunk in chunks
        ]
        _release_memory()
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return arrow_udf(apply_in_chunks, spark_type)


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]],
    output_schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields dicts mapping column names to Arrow-convertible values."""
    ship_package(rows.sparkSession)
    spark_schema = DataType.fromDDL(output_schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(
                {name: columns[name] for name in arrow_schema.names}
            ).cast(arrow_schema)
        _release_memory()

    return rows.mapInArrow(map_partition, spark_schema)


def map_texts(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    output_schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks containing about ``chunk_bytes`` of ``text`` and return the rows it produces."""
    return map_batches(
        rows,
        lambda batches: map(func, iter_row_chunks(batches, chunk_bytes)),
        output_schema,
    )


def _release_memory() -> None:
    """Release unused memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


class QuerySet:
    """Query rows that every task looks up in its own partition.

    Spark stages them in the shared work directory and tasks stream them back in batches, so the query set does
    not need to fit in any one machine's memory.
    """

    def __init__(self, rows: DataFrame):
        self._path = new_staging_path(rows.sparkSession, "queries")
        rows.write.option("parquet.block.size", 16 * 2**20).parquet(self._path)

    def blocks(self, batch_size: int) -> Iterator[pa.RecordBatch]:
        """Yield all queries in batches of at most ``batch_size`` rows."""
        filesystem, directory = resolve_filesystem(self._path)
        for file_info in filesystem.get_file_info(fs.FileSelector(directory)):
            if file_info.extension == "parquet":
                with filesystem.open_input_file(file_info.path) as source:
                    yield from pq.ParquetFile(source).iter_batches(
                        batch_size, use_threads=False
                    )
