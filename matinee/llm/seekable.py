"""Read and write tokenised documents in the Zstandard seekable format, with random access to each document.

    one Zstandard frame per document | skippable frame: the index | skippable frame: the seek table

The seek table stores each frame's compressed size, uncompressed size and checksum (the low 32 bits of the XXH64
of its uncompressed bytes). The index stores each document's id and the bytes per token id: 2 if all of its ids
fit, otherwise 4. All integers are little-endian, and any Zstandard decoder can decompress the whole file.
"""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from matinee.llm.arrays import sizes_to_offsets, chunk_slices, find_runs

_SEEK_ENTRY_DTYPE = np.dtype(
    [("frame_bytes", "<u4"), ("plain_bytes", "<u4"), ("checksum", "<u4")]
)
_INDEX_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("id_bytes", "u1")])

# Magic numbers and the checksum flag, as defined by the format specification.
_INDEX_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80

_SKIPPABLE_HEADER = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")
_READ_BYTES = 4 * 2**20

FRAME_SCHEMA = "frame binary, plain_bytes long, checksum long, id_bytes int"


class CorruptFileError(OSError):
    """Raised when a token file's seek table is missing or does not match its contents."""


def compress_frames(token_ids: np.ndarray, offsets: np.ndarray, level: int) -> dict:
    """Compress the token ids between consecutive offsets into separate frames. Returns ``FRAME_SCHEMA`` columns."""
    compressor = zstandard.ZstdCompressor(level)
    id_bytes = np.where(np.maximum.reduceat(token_ids, offsets[:-1]) < 2**16, 2, 4)
    payloads = [
        token_ids[start:end].astype(f"<u{size}").tobytes()
        for start, end, size in zip(offsets, offsets[1:], id_bytes)
    ]
    return {
        "frame": [compressor.compress(payload) for payload in payloads],
        "plain_bytes": np.diff(offsets) * id_bytes,
        "checksum": [_checksum(payload) for payload in payloads],
        "id_bytes": id_bytes,
    }


class Writer:
    """Appends frames to an open file; ``finish`` adds the index and the seek table."""

    def __init__(self, target: pa.NativeFile):
        self._target = target
        self._index = bytearray()
        self._seek_table = bytearray()

    def append(self, batch: pa.RecordBatch) -> None:
        """Write a batch containing ``doc_id`` and the ``FRAME_SCHEMA`` columns."""
        frames = batch["frame"].to_pylist()
        self._target.write(b"".join(frames))
        seek_columns = [list(map(len, frames)), batch["plain_bytes"], batch["checksum"]]
        self._seek_table += np.rec.fromarrays(seek_columns, _SEEK_ENTRY_DTYPE).tobytes()
        index_columns = [
            batch["doc_id"].fill_null(0),
            batch["doc_id"].is_valid(),
            batch["id_bytes"],
        ]
        self._index += np.rec.fromarrays(index_columns, _INDEX_ENTRY_DTYPE).tobytes()

    def finish(self) -> None:
        """Write the index and the seek table, which lists the index as a frame with an uncompressed size of zero."""
        index = _build_skippable_frame(_INDEX_MAGIC, self._index)
        entries = (
            self._seek_table
            + np.array((len(index), 0, _checksum(b"")), _SEEK_ENTRY_DTYPE).tobytes()
        )
        footer = _FOOTER.pack(
            len(entries) // _SEEK_ENTRY_DTYPE.itemsize, _HAS_CHECKSUMS, _FOOTER_MAGIC
        )
        self._target.write(
            index + _build_skippable_frame(_SEEK_TABLE_MAGIC, entries + footer)
        )


class Reader:
    """Loads the seek table and index from the end of an open file, then reads frames on demand."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        entries = self._seek_table()
        self._edges = sizes_to_offsets(entries["frame_bytes"])
        self._checksums = entries["checksum"].tolist()
        index = np.frombuffer(
            self._read(self._edges[-2] + _SKIPPABLE_HEADER.size, self._edges[-1]),
            _INDEX_ENTRY_DTYPE,
        )
        self._id_bytes = index["id_bytes"].tolist()
        self.doc_ids = pa.array(index["doc_id"].copy(), mask=~index["has_id"])
        self.token_counts = (
            entries["plain_bytes"][:-1].astype(np.int64) // index["id_bytes"]
        )

    def documents(self, frame_indices: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each requested frame's token ids. Indices must be ascending; adjacent reads are coalesced."""
        decompressor = zstandard.ZstdDecompressor()
        for start, count in zip(
            *find_runs(frame_indices - np.arange(len(frame_indices)))
        ):
            run = frame_indices[start : start + count]
            for chunk in chunk_slices(
                self._edges[run + 1] - self._edges[run], _READ_BYTES
            ):
                base_offset = self._edges[run[chunk][0]]
                data = self._read(base_offset, self._edges[run[chunk][-1] + 1])
                for frame_index in run[chunk].tolist():
                    frame = data[
                        self._edges[frame_index]
                        - base_offset : self._edges[frame_index + 1]
                        - base_offset
                    ]
                    yield self._unpack(decompressor, frame_index, frame)

    def _unpack(
        self, decompressor: zstandard.ZstdDecompressor, frame_index: int, frame: bytes
    ) -> np.ndarray:
        try:
            payload = decompressor.decompress(frame)
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"Frame {frame_index} cannot be decompressed."
            ) from error
        if _checksum(payload) != self._checksums[frame_index]:
            raise CorruptFileError(f"Frame {frame_index} does not match its checksum.")
        return np.frombuffer(payload, f"<u{self._id_bytes[frame_index]}")

    def _seek_table(self) -> np.ndarray:
        end = self._source.size() - _FOOTER.size
        if end >= 0:
            count, flags, magic = _FOOTER.unpack(self._read(end, end + _FOOTER.size))
            start = end - count * _SEEK_ENTRY_DTYPE.itemsize
            if magic == _FOOTER_MAGIC and flags == _HAS_CHECKSUMS and 0 < start < end:
                entries = np.frombuffer(self._read(start, end), _SEEK_ENTRY_DTYPE)
                if entries["frame_bytes"].sum() + _SKIPPABLE_HEADER.size == start:
                    return entries
        raise CorruptFileError("The file does not end in a seek table that fits it.")

    def _read(self, start: int, end: int) -> bytes:
        return self._source.read_at(int(end - start), int(start))


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(payload)) + payload


def _checksum(payload: bytes) -> int:
    return xxhash.xxh64_intdigest(payload) & 0xFFFFFFFF
