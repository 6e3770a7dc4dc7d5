"""A large, read-only lookup table with string keys that tasks memory-map instead of loading.

Spark sorts the entries by the 64-bit xxHash of their key and writes one Arrow file per digest range.
A lookup binary-searches the digests for a whole batch of keys and then verifies the stored key, so hash
collisions never produce wrong results. All workers on a machine share the mapped pages.
"""

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftright, xxhash64
from pyspark.sql.pandas.types import to_arrow_type

from matinee.llm.arrays import parent_indices, concat_ranges
from matinee.llm.tasks import (
    create_file,
    resolve_filesystem,
    map_batches,
    new_staging_path,
)

# Must match the seed used by Spark's xxhash64.
_SEED = 42


class DigestArray:
    """A sharded lookup table built from ``entries`` with a unique, non-null string ``key`` and a ``value``.

    Each shard file holds about ``shard_entries`` entries. Lowering ``digest_bits`` only increases the collision rate.
    """

    def __init__(
        self, entries: DataFrame, shard_entries: int = 2_000_000, digest_bits: int = 64
    ):
        spark = entries.sparkSession
        self._folder = new_staging_path(spark, "digests")
        self._is_mounted = self._folder.startswith("file:")
        self._value_type = to_arrow_type(entries.schema["value"].dataType)
        self._mask = -1 << (64 - digest_bits)
        self._shard_bits = max(1, (entries.count() // shard_entries).bit_length())
        sorted_entries = (
            entries.select(
                xxhash64("key").bitwiseAND(self._mask).alias("digest"), "key", "value"
            )
            .repartitionById(
                2**self._shard_bits,
                shiftright("digest", 64 - self._shard_bits).cast("int"),
            )
            .sortWithinPartitions("digest")
        )
        self._files = dict(
            map_batches(
                sorted_entries, self._write_shard, "shard long, file string"
            ).collect()
        )
        if not self._is_mounted:
            # Memory mapping requires local files, so have Spark download each shard once per executor.
            for filename in self._files.values():
                spark.sparkContext.addFile(f"{self._folder}/{filename}")

    def lookup(self, keys: list[bytes]) -> pa.Array:
        """Return the value for each UTF-8 key, or null if the key is missing."""
        digests = np.fromiter(
            (xxhash.xxh64_intdigest(key, _SEED) for key in keys), np.uint64, len(keys)
        )
        digests = digests.view(np.int64) & self._mask
        shard_ids = digests >> (64 - self._shard_bits)
        lookup_keys = pa.array(keys, pa.large_binary())
        values = [pa.nulls(1, self._value_type)]
        value_indices = np.zeros(len(keys), np.int64)
        offset = 1
        for shard_id in self._files.keys() & set(np.unique(shard_ids).tolist()):
            shard, key_indices = self._map(shard_id), np.flatnonzero(
                shard_ids == shard_id
            )
            low, high = (
                shard["digest"].to_numpy().searchsorted(digests[key_indices], side)
                for side in ("left", "right")
            )
            key_indices, candidates = key_indices[
                parent_indices(high - low)
            ], concat_ranges(low, high - low)
            is_match = np.asarray(
                pc.equal(
                    shard["key"].take(candidates).cast(lookup_keys.type),
                    lookup_keys.take(key_indices),
                )
            )
            values.append(
                shard["value"].take(candidates[is_match]).cast(self._value_type)
            )
            value_indices[key_indices[is_match]] = offset + np.arange(len(values[-1]))
            offset += len(values[-1])
        return pa.concat_arrays(values).take(value_indices)

    def _write_shard(self, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        if batches := list(filter(len, batches)):
            entries = pa.concat_batches(batches)
            filename = f"digests-{uuid.uuid4().hex}.arrow"
            with create_file(f"{self._folder}/{filename}") as sink, pa.ipc.new_file(
                sink, entries.schema
            ) as writer:
                writer.write_batch(entries)
            yield {
                "shard": [entries["digest"][0].as_py() >> (64 - self._shard_bits)],
                "file": [filename],
            }

    def _map(self, shard_id: int) -> pa.RecordBatch:
        filename = self._files[shard_id]
        path = (
            resolve_filesystem(f"{self._folder}/{filename}")[1]
            if self._is_mounted
            else SparkFiles.get(filename)
        )
        return pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
