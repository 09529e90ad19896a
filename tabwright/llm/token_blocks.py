"""Dictionary-encoded token blocks, and distributed lookups from them into tables of any size.

Each block requests each distinct word or bigram once, regardless of its frequency, and keys are
hash-partitioned. Neither frequent words nor duplicate documents can therefore skew a shard.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.llm.arrays import RaggedArray, hash_pairs, lookup_sorted, find_run_starts
from tabwright.llm.batches import Batches, rebatch_by_bytes
from tabwright.llm.parcels import (
    PAYLOAD_SCHEMA,
    SHARD_BYTES,
    grouped_by_shard,
    pack_payloads,
    build_payload_batch,
    rows_of,
    unpack_payloads,
)
from tabwright.llm.storage import materialize
from tabwright.llm.words import append_end_tokens

Tokenize = Callable[[pa.Array], RaggedArray]


@dataclass
class TokenBlock:
    """A block of documents whose `tokens` are indices into `words`, the sorted word hashes."""

    number: int
    doc_ids: np.ndarray
    has_no_id: np.ndarray
    is_training: np.ndarray
    lengths: np.ndarray
    words: np.ndarray
    tokens: np.ndarray

    @cached_property
    def contexts(self) -> np.ndarray:
        """The token preceding each token. A document's end token is the next one's first context."""
        return np.roll(self.tokens, 1)

    @cached_property
    def in_training(self) -> np.ndarray:
        return np.repeat(self.is_training, self.lengths)

    def bigrams(self) -> np.ndarray:
        """Return the hash of each (context, token) pair."""
        hashes = self.words.view(np.uint64)
        return hash_pairs(hashes[self.contexts], hashes[self.tokens]).view(np.int64)

    def distinct_bigrams(self) -> np.ndarray:
        sorted_bigrams = np.sort(self.bigrams())
        return sorted_bigrams[find_run_starts(sorted_bigrams)]


def build_token_blocks(df: DataFrame, tokenize: Tokenize) -> DataFrame:
    """Encode (`doc_id`, `is_training`, `text`) rows and materialize them as (`block`, `parcel`)."""
    block_bytes = SHARD_BYTES.get(df.sparkSession)

    def encode_blocks(batches: Batches) -> Batches:
        first_block_id = TaskContext.get().partitionId() << 32
        for block_id, batch in enumerate(
            rebatch_by_bytes(batches, max_bytes=block_bytes), start=first_block_id
        ):
            hashes = append_end_tokens(tokenize(batch["text"]))
            encoded = pa.array(hashes.values.view(np.int64)).dictionary_encode()
            words, inverse = np.unique(
                encoded.dictionary.to_numpy(), return_inverse=True
            )
            tokens = inverse.astype(np.int32)[encoded.indices.to_numpy()]
            metadata = [
                batch["doc_id"].fill_null(0),
                batch["doc_id"].is_null(),
                batch["is_training"],
            ]
            arrays = [*map(np.asarray, metadata), hashes.lengths, words, tokens]
            yield pa.record_batch(
                {"block": [block_id], "parcel": pack_payloads([arrays])}
            )

    return materialize(
        df.mapInArrow(encode_blocks, "block BIGINT, parcel BINARY"),
        "blocks",
        rows_per_file=1,
    )


def deserialize_blocks(rows: pa.RecordBatch | pa.Table) -> Iterator[TokenBlock]:
    """Deserialize rows produced by `build_token_blocks` into `TokenBlock` objects."""
    block_ids = rows["block"].to_pylist()
    return (
        TokenBlock(block_id, *arrays)
        for block_id, arrays in zip(block_ids, unpack_payloads(rows["parcel"]))
    )


def join_blocks(
    blocks_df: DataFrame,
    other_df: DataFrame,
    func: Callable[[TokenBlock, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup the blocks with `other_df` on `block` and apply `func` to each block and its rows."""

    def apply(block_rows: pa.Table, other_rows: pa.Table) -> pa.Table:
        return func(next(deserialize_blocks(block_rows)), other_rows)

    return (
        blocks_df.groupBy("block")
        .cogroup(other_df.groupBy("block"))
        .applyInArrow(apply, schema)
    )


def map_blocks(
    blocks_df: DataFrame, func: Callable[[TokenBlock], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply `func` to each block and append the `block` ID to the resulting rows."""

    def apply(batches: Batches) -> Batches:
        for batch in batches:
            for block in deserialize_blocks(batch):
                result = func(block)
                yield result.append_column(
                    "block", pa.repeat(block.number, len(result))
                )

    return blocks_df.mapInArrow(apply, f"{schema}, block BIGINT")


def assign_shards(keys: np.ndarray, shards: int) -> np.ndarray:
    """Return the shard of each key. The mapping is monotonic, so sorted keys stay in order."""
    return ((keys >> 32) + 2**31) * shards >> 32


def lookup_block_keys(
    blocks_df: DataFrame,
    key_func: Callable[[TokenBlock], np.ndarray],
    lookup_df: DataFrame,
    shards: int,
) -> DataFrame:
    """Look up each block's sorted keys in `lookup_df` (a unique BIGINT `key` and BIGINT values).

    Returns one `parcel` payload per `block` and `shard`, to be read with `decode_lookup_results`.
    Missing keys get zeros.
    """
    value_cols = [name for name in lookup_df.columns if name != "key"]

    def build_requests(block: TokenBlock) -> pa.RecordBatch:
        keys = key_func(block)
        return build_payload_batch(assign_shards(keys, shards), rows_of(keys))

    def lookup_shard(requests: pa.Table, entries: pa.Table) -> pa.Table:
        entries = entries.sort_by("key")
        entry_keys = entries["key"].to_numpy()
        values = np.stack(
            [np.append(entries[name].to_numpy(), 0) for name in value_cols]
        )
        values = values.astype(np.min_scalar_type(values.max()))
        requested_keys = unpack_payloads(requests["parcel"])
        results = pack_payloads(
            [values[:, lookup_sorted(entry_keys, keys)].ravel()]
            for (keys,) in requested_keys
        )
        return requests.set_column(1, "parcel", pa.array(results, pa.binary()))

    shard = F.shiftright((F.shiftright("key", 32) + 2**31) * shards, 32).cast("int")
    input_dfs = map_blocks(
        blocks_df, build_requests, PAYLOAD_SCHEMA
    ), lookup_df.withColumn("shard", shard)
    requests, entries = map(grouped_by_shard, input_dfs)
    return materialize(
        requests.cogroup(entries).applyInArrow(lookup_shard, input_dfs[0].schema),
        "answers",
    )


def decode_lookup_results(results: pa.Table, num_value_cols: int) -> np.ndarray:
    """Decode one block's `lookup_block_keys` results into a (value columns, keys) matrix."""
    payloads = unpack_payloads(results.sort_by("shard")["parcel"])
    return np.hstack(
        [values.reshape(num_value_cols, -1) for (values,) in payloads], dtype=float
    )
