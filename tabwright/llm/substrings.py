"""Exact substring deduplication using prefix-partitioned suffix trees.

The suffix tree of a corpus does not fit on one machine, but all suffixes that share a prefix form
an independent subtree (Mansour et al., "ERA: Efficient Serial and Parallel Suffix Tree
Construction", 2011).

1. Scan the corpus once to find hot prefixes, whose subtrees would not fit in a single task.
2. Extend each suffix's prefix until it is no longer hot, and assign the suffix to a group by that
   prefix. If even the full anchor is hot, partition each of its windows by its own hash instead.
3. Build the subtrees of each group and extract repeats from their deep nodes. Identical suffixes
   are deduplicated before and after the shuffle, so even a passage that makes up a third of the
   corpus is a single leaf.
4. Join the repeated spans back to their documents and remove them.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.llm.arrays import (
    KarpRabin,
    RaggedArray,
    splitmix64,
    lookup_sorted,
    concat_ranges,
)
from tabwright.llm.batches import (
    BATCH_BYTES,
    Batches,
    append_columns,
    rebatch_by_bytes,
    total_text_bytes,
)
from tabwright.llm.parcels import (
    PAYLOAD_SCHEMA,
    SHARD_BYTES,
    UnpackedPayloads,
    map_shards,
    build_payload_batch,
    compute_num_shards,
)
from tabwright.llm.row_keys import ROW_KEY, join_by_row_key, select_with_row_key
from tabwright.llm.storage import materialize
from tabwright.llm.suffix_trees import (
    Suffixes,
    anchor_runs,
    anchor_length,
    maximal_repeats,
)
from tabwright.llm.words import Words, split_words

WINDOW = 50

# A prefix is hot if its subtree would take up at least this fraction of a group.
_CROWDED_SHARE = 0.25

# Maximum number of hot prefixes sent to tasks. Above this, the minimum prefix length is increased.
_MAX_CROWDED_PREFIXES = 2_000_000

_COPIES_PER_PARCEL = 512

_COLUMNS = (
    "repeats ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, "
    "n_words BIGINT, n_removed BIGINT, kept_text STRING"
)

# Maps each prefix length in use, in ascending order, to the sorted hashes of its hot prefixes.
HotPrefixes = dict[int, np.ndarray]


class _AnchoredBatch(NamedTuple):
    """A batch of documents with its words, their rolling hashes and the `anchor_runs` output."""

    batch: pa.RecordBatch
    words: Words
    rolling: KarpRabin
    anchors: np.ndarray
    firsts: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class _Partitioning:
    """Plan for partitioning suffixes into `groups`, reading `batch_bytes` of text at a time."""

    window: int
    groups: int
    batch_bytes: int

    @property
    def prefix_lengths(self) -> list[int]:
        max_length = anchor_length(self.window)
        return sorted(
            {min(2**power, max_length) for power in range(max_length.bit_length() + 1)}
        )

    def _anchored(self, batches: Batches) -> Iterator[_AnchoredBatch]:
        for batch in rebatch_by_bytes(
            batches, max_bytes=min(self.batch_bytes, BATCH_BYTES)
        ):
            words = split_words(batch["text"])
            hashes = words.hashes()
            hasher = KarpRabin(hashes.values)
            anchored = _AnchoredBatch(
                batch, words, hasher, *anchor_runs(hashes, hasher, self.window)
            )
            if len(anchored.anchors):
                yield anchored

    def weigh_prefixes(self, batches: Batches) -> Batches:
        """Estimate the text bytes per prefix, omitting prefixes that are not hot within a batch.

        The omitted weights sum to less than the hot-prefix threshold, so no subtree exceeds twice
        that threshold. Identical suffixes are counted once because they are deduplicated later.
        """
        for _, words, hasher, anchors, run_starts, window_counts in self._anchored(
            batches
        ):
            _, unique_idx = np.unique(
                hasher.at(run_starts, window_counts + self.window - 1),
                return_index=True,
            )
            for length in self.prefix_lengths:
                prefixes, counts = np.unique(
                    hasher.at(anchors[unique_idx], length), return_counts=True
                )
                fractions = counts / len(anchors)
                columns = {
                    "length": np.full(len(prefixes), length),
                    "prefix": prefixes.view(np.int64),
                    "weight": fractions * len(words.texts.values),
                }
                yield pa.record_batch(columns).filter(
                    fractions * self.groups >= _CROWDED_SHARE
                )

    def _grouped(self, anchored: _AnchoredBatch, crowded: HotPrefixes) -> Suffixes:
        """Extract a batch's suffixes and assign each to a group by its shortest non-hot prefix."""
        batch, words, hasher, anchors, run_starts, window_counts = anchored
        prefixes, hot_idx = np.zeros(len(anchors), np.uint64), np.arange(len(anchors))
        for length, hot_hashes in crowded.items():
            prefixes[hot_idx] = hasher.at(anchors[hot_idx], length)
            hot_idx = hot_idx[lookup_sorted(hot_hashes, prefixes[hot_idx]) >= 0]

        def split_hot_runs(
            run_values: np.ndarray, window_values: np.ndarray
        ) -> np.ndarray:
            return np.concatenate([np.delete(run_values, hot_idx), window_values])

        hot_windows = concat_ranges(run_starts[hot_idx], window_counts[hot_idx])
        window_hashes = hasher.at(hot_windows, self.window)
        anchor_hashes = (
            split_hot_runs(
                hasher.at(anchors, anchor_length(self.window)), window_hashes
            )
            >> 32
        )
        anchor_offsets = split_hot_runs(
            anchors - run_starts, np.zeros_like(hot_windows)
        )
        run_starts = split_hot_runs(run_starts, hot_windows)
        window_counts = split_hot_runs(window_counts, np.ones_like(hot_windows))

        doc_idx = np.searchsorted(words.offsets, run_starts, "right") - 1
        spaced_words = words.spaced()
        bounds = spaced_words.offsets[
            np.stack([run_starts, run_starts + window_counts + self.window - 1], axis=1)
        ]
        text_bytes = spaced_words.values.tobytes()
        return Suffixes(
            *(batch[name].to_numpy()[doc_idx] for name in ROW_KEY),
            first=run_starts - words.offsets[doc_idx],
            windows=window_counts,
            lead=anchor_offsets,
            stem=anchor_hashes.astype(np.int64),
            group=(split_hot_runs(prefixes, window_hashes) % self.groups).astype(
                np.int64
            ),
            is_copy=np.zeros(len(doc_idx), bool),
            texts=np.array(
                [text_bytes[start:end] for start, end in bounds.tolist()], object
            ),
        )

    def deal(self, batches: Batches, crowded: HotPrefixes) -> Batches:
        """Yield one payload of distinct suffixes per batch and group, plus payloads of duplicates."""
        for batch in rebatch_by_bytes(batches, max_bytes=self.batch_bytes):
            if parts := [
                self._grouped(anchored, crowded) for anchored in self._anchored([batch])
            ]:
                distinct, duplicates = Suffixes(
                    *map(np.concatenate, zip(*parts))
                ).without_copies()
                yield build_payload_batch(distinct.group, distinct.contents())
                # Duplicates need no tree, so spread them across groups to avoid hot-prefix skew.
                chunk_ids = (
                    np.arange(len(duplicates.first)) // _COPIES_PER_PARCEL
                    + distinct.key_id[0]
                )
                yield build_payload_batch(
                    splitmix64(chunk_ids.view(np.uint64)) % self.groups,
                    duplicates.contents(),
                )

    def find_repeats(self, payloads: UnpackedPayloads) -> Batches:
        """Yield the repeated spans of one group, deduplicating whenever the buffer fills up."""
        buffer, buffer_bytes, max_buffer_bytes = [], 0, 4 * self.batch_bytes
        for payload in payloads:
            buffer.append(payload)
            buffer_bytes += sum(array.nbytes for array in payload)
            if buffer_bytes > max_buffer_bytes:
                distinct, duplicates = Suffixes.of_parcels(buffer).without_copies()
                yield duplicates.copied_spans(self.window)
                buffer = [distinct.contents()(slice(None))]
                buffer_bytes = sum(array.nbytes for array in buffer[0])
                max_buffer_bytes = max(max_buffer_bytes, 2 * buffer_bytes)
        distinct, duplicates = Suffixes.of_parcels(buffer).without_copies()
        buffer.clear()
        yield duplicates.copied_spans(self.window)
        yield distinct.copied_spans(self.window)
        yield maximal_repeats(distinct, self.window)


def _find_hot_prefixes(rows: DataFrame, plan: _Partitioning, size: int) -> HotPrefixes:
    weights_df = rows.mapInArrow(
        plan.weigh_prefixes, "length BIGINT, prefix BIGINT, weight DOUBLE"
    )
    totals_df = weights_df.groupBy("length", "prefix").agg(
        F.sum("weight").alias("weight")
    )
    is_hot = F.col("weight") * plan.groups >= _CROWDED_SHARE * size
    hot_df = materialize(totals_df.filter(is_hot), "prefixes")
    counts, lengths = (
        dict(hot_df.groupBy("length").count().collect()),
        plan.prefix_lengths,
    )
    while sum(counts.get(length, 0) for length in lengths) > _MAX_CROWDED_PREFIXES:
        lengths = lengths[1:]
    table = hot_df.filter(F.col("length").isin(lengths)).toArrow()
    prefixes = table["prefix"].to_numpy().view(np.uint64)
    prefix_lengths = table["length"].to_numpy()
    return {length: np.sort(prefixes[prefix_lengths == length]) for length in lengths}


def _find_repeated_spans(docs: DataFrame, window: int) -> DataFrame:
    """Return the repeated word spans for each row key. Spans may overlap."""
    keyed_df = select_with_row_key(docs, "text")
    total_bytes = total_text_bytes(docs)
    # Suffixes overlap, so a group stores more than three times the size of its source text.
    plan = _Partitioning(
        window,
        compute_num_shards(docs, 2 * total_bytes),
        SHARD_BYTES.get(docs.sparkSession),
    )
    hot_prefixes = _find_hot_prefixes(keyed_df, plan, total_bytes)
    payloads_df = keyed_df.mapInArrow(
        partial(plan.deal, crowded=hot_prefixes), PAYLOAD_SCHEMA
    )
    spans_df = map_shards(
        payloads_df,
        plan.find_repeats,
        "key_id LONG, key_hash LONG, start LONG, end LONG",
    )
    return spans_df.groupBy(*ROW_KEY).agg(
        F.collect_set(F.struct("start", "end")).alias("repeats")
    )


def _removed_word_mask(words: Words, repeats: pa.Array) -> np.ndarray:
    spans = repeats.flatten()
    doc_offsets = np.repeat(
        words.offsets[:-1], repeats.value_lengths().fill_null(0).to_numpy()
    )
    start_counts, end_counts = (
        np.bincount(
            doc_offsets + spans.field(field_name).to_numpy(),
            minlength=len(words.starts) + 1,
        )
        for field_name in ("start", "end")
    )
    return np.cumsum(start_counts - end_counts)[:-1] > 0


def _remove_spans(
    words: Words, doc_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove each span and its trailing whitespace, or its leading whitespace if it ends the text."""
    is_doc_end = ends == words.offsets[doc_idx + 1]
    byte_offsets = words.texts.offsets
    prev_word_end = np.where(
        starts == words.offsets[doc_idx], byte_offsets[doc_idx], words.ends[starts - 1]
    )
    byte_starts = np.where(is_doc_end, prev_word_end, words.starts[starts])
    byte_ends = np.where(
        is_doc_end,
        byte_offsets[doc_idx + 1],
        words.starts[np.where(is_doc_end, 0, ends)],
    )
    segment_lengths = np.diff(
        np.stack([byte_starts, byte_ends], axis=1).ravel(),
        prepend=0,
        append=byte_offsets[-1],
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    removed_bytes = np.bincount(
        doc_idx, byte_ends - byte_starts, len(words.texts)
    ).astype(np.int64)
    kept_texts = RaggedArray.of_lengths(
        words.texts.values[keep_mask], words.texts.lengths - removed_bytes
    )
    return kept_texts.to_binary().cast(pa.large_string()).cast(pa.string())


def _remove_repeats_batch(texts: pa.Array, repeats: pa.Array) -> list:
    """Compute the output columns of `remove_repeats` from each text's unmerged spans."""
    words = split_words(texts)
    is_removed = RaggedArray(_removed_word_mask(words, repeats), words.offsets)
    starts, ends = is_removed.true_runs()
    doc_idx = np.searchsorted(words.offsets, starts, "right") - 1
    spans = {
        "start": starts - words.offsets[doc_idx],
        "end": ends - words.offsets[doc_idx],
    }
    span_offsets = pa.array(np.searchsorted(starts, words.offsets), pa.int32())
    return [
        pa.ListArray.from_arrays(
            span_offsets, pa.record_batch(spans).to_struct_array()
        ),
        is_removed.lengths,
        is_removed.sums(np.int64),
        _remove_spans(words, doc_idx, starts, ends),
    ]


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every sequence of `window` words that occurs more than once in `docs` (`doc_id`, `text`).

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, both
    within and across documents, and repeats are detected on the original input. Appends:

    - `repeats`: the maximal removed spans, as zero-based word positions with `end` exclusive.
    - `n_words` and `n_removed`.
    - `kept_text`: the remaining text with its original whitespace, unchanged if nothing repeats.

    A null text has no words and stays null. Texts shorter than the window never match, while longer
    duplicate rows all have their text removed entirely. IDs may be null or duplicated, texts may be
    of any length, and empty input gives empty output. Other columns are preserved unless their
    names collide with the appended columns.
    """
    if window < 1:
        raise ValueError("window must be positive")
    joined_df = join_by_row_key(
        docs, materialize(_find_repeated_spans(docs, window), "repeats")
    )
    deduped_df = append_columns(
        joined_df, _remove_repeats_batch, _COLUMNS, ["text", "repeats"]
    )
    return deduped_df.withColumn(
        "kept_text", F.when(F.isnotnull("text"), F.col("kept_text"))
    )
