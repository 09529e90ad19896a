"""Helpers for shuffling packed arrays instead of individual rows.

Spark's per-row overhead outweighs the cost of the hash and count in a row. Operators with one
entry per word therefore send each shard one compressed payload per batch of documents.
"""

import math
import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

from tabwright.llm.arrays import find_run_starts
from tabwright.llm.batches import Batches
from tabwright.plans.skew import shuffle_partitions
from tabwright.settings import Setting

# Bytes of input text per map-side batch and per shard. Payload size is this value squared divided
# by the corpus size, so increase it for larger corpora as far as task memory allows.
SHARD_BYTES = Setting("spark.tabwright.shardBytes", 8 * 1024 * 1024)

PAYLOAD_SCHEMA = "shard INT, parcel BINARY"

Arrays = Sequence[np.ndarray]
UnpackedPayloads = Iterator[Arrays]

# Per-array header: NumPy type code and item count.
_HEADER_FORMAT = "<3sQ"


def compute_num_shards(df: DataFrame, corpus_bytes: int) -> int:
    """Return enough shards for each to fit in task memory, and at least one per shuffle partition."""
    return max(
        math.ceil(corpus_bytes / SHARD_BYTES.get(df.sparkSession)),
        shuffle_partitions(df),
    )


def pack_payloads(array_groups: Iterable[Arrays]) -> list[bytes]:
    """Compress each group of flat arrays into one payload, grouping bytes by significance."""
    compressor = zstandard.ZstdCompressor(level=1)
    payloads = []
    for arrays in array_groups:
        parts = []
        for array in arrays:
            byte_planes = (
                np.ascontiguousarray(array).view(np.uint8).reshape(-1, array.itemsize).T
            )
            parts += [
                struct.pack(_HEADER_FORMAT, array.dtype.str.encode(), len(array)),
                byte_planes.tobytes(),
            ]
        payloads.append(compressor.compress(b"".join(parts)))
    return payloads


def unpack_payloads(payloads: Iterable[pa.Scalar]) -> UnpackedPayloads:
    """Lazily decompress each payload and yield its arrays."""
    decompressor = zstandard.ZstdDecompressor()
    for payload in payloads:
        data = decompressor.decompress(payload.as_buffer())
        arrays = []
        offset = 0
        while offset < len(data):
            type_code, num_items = struct.unpack_from(_HEADER_FORMAT, data, offset)
            dtype = np.dtype(type_code.decode())
            offset = offset + struct.calcsize(_HEADER_FORMAT)
            byte_planes = np.frombuffer(
                data, np.uint8, num_items * dtype.itemsize, offset
            )
            arrays.append(
                byte_planes.reshape(dtype.itemsize, num_items).T.flatten().view(dtype)
            )
            offset += len(byte_planes)
        yield arrays


def build_payload_batch(
    shards: np.ndarray, get_arrays: Callable[[np.ndarray], Arrays]
) -> pa.RecordBatch:
    """Build one `PAYLOAD_SCHEMA` row per distinct shard by calling `get_arrays` on its indices."""
    order = np.argsort(shards, kind="stable")
    starts = find_run_starts(shards[order])
    payloads = pack_payloads(
        get_arrays(order[start:end])
        for start, end in pairwise([*starts.tolist(), len(order)])
    )
    columns = [shards[order[starts]].astype(np.int32), pa.array(payloads, pa.binary())]
    return pa.record_batch(columns, names=["shard", "parcel"])


def rows_of(*columns: np.ndarray) -> Callable[[np.ndarray], Arrays]:
    """Return a `build_payload_batch` callback that selects the given rows from each column."""
    return lambda indices: [column[indices] for column in columns]


def grouped_by_shard(df: DataFrame) -> GroupedData:
    """Group by shard, assigning shards to partitions round-robin for less skew than hashing."""
    return df.repartitionById(shuffle_partitions(df), "shard").groupBy("shard")


def map_shards(
    payloads: DataFrame, shard_fn: Callable[[UnpackedPayloads], Batches], schema: str
) -> DataFrame:
    """Call `shard_fn` once per shard with an iterator over its unpacked payloads."""

    def process_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return shard_fn(
            unpack_payloads(payload for batch in batches for payload in batch["parcel"])
        )

    return grouped_by_shard(payloads).applyInArrow(process_shard, schema)
