"""Length-delimited binary records of token IDs, with an offset index for shuffled reads.

Record layout (little-endian):

    uint64  length of the payload
    uint32  masked CRC-32 of the length field
    payload int64 doc_id, bool doc_id null flag, uint8 bytes per token ID, then the token IDs
    uint32  masked CRC-32 of the payload

A corpus is a directory with record files under `records` and a Parquet table under `index`. Spark
commits the index last, and only files listed in the index are read. Writes are therefore atomic,
even if tasks fail or run twice.
"""

import itertools
import uuid
import zlib
from collections.abc import Iterable, Iterator
from struct import calcsize, pack, unpack_from

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.errors import DataError
from tabwright.llm.arrays import RaggedArray, lengths_to_offsets
from tabwright.llm.batches import BATCH_BYTES, Batches, rebatch_by_bytes
from tabwright.llm.pieces import DocumentEncoder
from tabwright.llm.storage import new_file, open_file
from tabwright.operators.ordering import add_running_offset
from tabwright.plans.skew import salt, shuffle_partitions
from tabwright.sources.files import qualify_path
from tabwright.sources.tables import scan_table, write_table

_LENGTH, _CHECKSUM, _HEAD = "<Q", "<I", "<q?B"

# Standard offset for masked CRCs.
_MASK_DELTA = 0xA282EAD8

_BATCHES_PER_FILE = 64

_INDEX_SCHEMA = (
    "doc_id BIGINT, file STRING, offset BIGINT, length BIGINT, n_tokens BIGINT"
)

Record = tuple[int | None, np.ndarray]


def masked_checksum(data: bytes) -> bytes:
    """Return a rotated and offset CRC-32, which stays reliable for data with embedded checksums."""
    crc = zlib.crc32(data)
    return pack(_CHECKSUM, ((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF)


def encode_record(doc_id: int | None, token_ids: np.ndarray) -> bytes:
    """Serialize one token sequence as a record."""
    payload = (
        pack(_HEAD, doc_id or 0, doc_id is None, token_ids.itemsize)
        + token_ids.tobytes()
    )
    length = pack(_LENGTH, len(payload))
    return b"".join(
        [length, masked_checksum(length), payload, masked_checksum(payload)]
    )


def read_record(file: pa.NativeFile) -> Record:
    """Read the record at the current position. Raises `DataError` if it is corrupt or truncated."""
    start = file.tell()

    def read_verified(size: int) -> bytes:
        data = file.read(size)
        if len(data) < size or file.read(calcsize(_CHECKSUM)) != masked_checksum(data):
            raise DataError(f"damaged token record at byte {start}")
        return data

    payload = read_verified(*unpack_from(_LENGTH, read_verified(calcsize(_LENGTH))))
    doc_id, is_null, itemsize = unpack_from(_HEAD, payload)
    token_ids = np.frombuffer(payload, f"<u{itemsize}", offset=calcsize(_HEAD))
    return None if is_null else doc_id, token_ids


def write_records(docs: DataFrame, folder: str, encoder: DocumentEncoder) -> DataFrame:
    """Write one record per row in ascending `doc_id` order, and return the index.

    File names sort in the same order. Null IDs come first, and rows with duplicate IDs each get a
    record, ordered by text hash. A null `text` is treated as empty, so its record holds only the
    end token. Each text is one record regardless of length, empty input gives an empty index, and
    other columns are ignored. Rewriting replaces the index and leaves the old files unreferenced.
    """
    run_id, folder = uuid.uuid4().hex[:12], qualify_path(docs.sparkSession, folder)

    def write_partition(batches: Batches) -> Batches:
        batch_iter = rebatch_by_bytes(batches)
        for file_idx, first_batch in enumerate(batch_iter):
            file_name = (
                f"{run_id}-{TaskContext.get().partitionId():07d}-{file_idx:05d}.rec"
            )
            with new_file(f"{folder}/records/{file_name}") as file:
                for batch in itertools.chain(
                    [first_batch], itertools.islice(batch_iter, _BATCHES_PER_FILE)
                ):
                    token_ids, doc_ids = (
                        encoder.encode(batch["text"]),
                        batch["doc_id"].to_pylist(),
                    )
                    records = [
                        encode_record(doc_id, token_ids[i])
                        for i, doc_id in enumerate(doc_ids)
                    ]
                    offsets = file.tell() + lengths_to_offsets(list(map(len, records)))
                    file.write(b"".join(records))
                    index_columns = [
                        [file_name] * len(batch),
                        offsets[:-1],
                        np.diff(offsets),
                        token_ids.lengths,
                    ]
                    column_names = ["doc_id", "file", "offset", "length", "n_tokens"]
                    yield pa.record_batch(
                        [batch["doc_id"], *index_columns], names=column_names
                    )

    input_df = docs.select(F.col("doc_id").cast("long"), "text")
    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_df = (
        input_df.withColumn("salt", salt(input_df))
        .repartitionByRange(shuffle_partitions(input_df), *sort_keys, "salt")
        .sortWithinPartitions(*sort_keys)
    )
    return write_table(
        sorted_df.mapInArrow(write_partition, _INDEX_SCHEMA), f"{folder}/index"
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index: each record's `doc_id`, `file`, byte `offset` and `length`, and `n_tokens`."""
    return scan_table(spark, f"{folder}/index", _INDEX_SCHEMA)


def _batch_records(records: Iterable[Record]) -> Iterator[tuple[pa.Array, RaggedArray]]:
    def to_batch(buffer: list[Record]) -> tuple[pa.Array, RaggedArray]:
        doc_ids, sequences = zip(*buffer)
        token_ids = np.concatenate(sequences).astype(np.int32)
        return pa.array(doc_ids, pa.int64()), RaggedArray.of_lengths(
            token_ids, list(map(len, sequences))
        )

    buffer, buffer_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffer_bytes += record[1].nbytes + calcsize(_HEAD)
        if buffer_bytes >= BATCH_BYTES:
            yield to_batch(buffer)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield to_batch(buffer)


def _iter_file_records(path: str) -> Iterator[Record]:
    with open_file(path) as file:
        file_size = file.size()
        while file.tell() < file_size:
            yield read_record(file)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file sequentially, returning `doc_id`, `start` (global token offset) and `ids`."""
    folder = qualify_path(spark, folder)

    def read_partition(batches: Batches) -> Batches:
        for row in (row for batch in batches for row in batch.to_pylist()):
            start = row["start"]
            for doc_ids, token_ids in _batch_records(
                _iter_file_records(f"{folder}/records/{row['file']}")
            ):
                starts = start + token_ids.offsets[:-1]
                start = start + len(token_ids.values)
                yield pa.record_batch(
                    {"doc_id": doc_ids, "start": starts, "ids": token_ids.to_lists()}
                )

    token_counts_df = (
        read_index(spark, folder)
        .groupBy("file")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    file_offsets = add_running_offset(
        token_counts_df, ["file"], "start", weight="n_tokens", start=0
    )
    files_df = file_offsets.frame.repartition(
        max(min(file_offsets.rows, shuffle_partitions(token_counts_df)), 1)
    )
    return files_df.mapInArrow(
        read_partition, "doc_id BIGINT, start BIGINT, ids ARRAY<INT>"
    )


def read_shuffled(spark: SparkSession, folder: str, seed: int) -> DataFrame:
    """Read all records as `doc_id` and `ids`, in a random order determined by `seed`.

    Only the index is shuffled. Each record is then fetched by its offset.
    """
    folder = qualify_path(spark, folder)

    def fetch_record(entry: dict) -> Record:
        with open_file(f"{folder}/records/{entry['file']}") as file:
            return read_record(
                pa.BufferReader(file.read_at(entry["length"], entry["offset"]))
            )

    def read_partition(batches: Batches) -> Batches:
        entries = (entry for batch in batches for entry in batch.to_pylist())
        for doc_ids, token_ids in _batch_records(map(fetch_record, entries)):
            yield pa.record_batch({"doc_id": doc_ids, "ids": token_ids.to_lists()})

    index_df = read_index(spark, folder).select("file", "offset", "length")
    shuffled_df = index_df.orderBy(
        F.xxhash64(F.lit(seed), "file", "offset"), "file", "offset"
    )
    return shuffled_df.mapInArrow(read_partition, "doc_id BIGINT, ids ARRAY<INT>")
