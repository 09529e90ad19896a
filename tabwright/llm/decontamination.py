"""Benchmark contamination detection using greedy string tiling, which also finds reordered text.

1. Every n-gram of `min_match` tokens is a seed. A size-bounded Bloom filter of the benchmark's seeds
   discards nearly all documents in a single scan, with no false negatives.
2. The remaining seeds are joined with the benchmark's. Pairs whose shared seeds cannot cover enough
   of the item are dropped. Skewed seeds and items are split across tasks.
3. The remaining pairs are tiled, and the fraction of the item covered is checked against the threshold.

Tokens are lowercased alphanumeric runs, so matching ignores case and punctuation.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabwright.llm.arrays import KarpRabin, RaggedArray, concat_ranges
from tabwright.llm.batches import Batches, append_columns, rebatch_by_bytes
from tabwright.llm.row_keys import ROW_KEY, join_by_row_key, select_with_row_key
from tabwright.llm.storage import materialize
from tabwright.llm.tiling import greedy_tiles
from tabwright.llm.words import split_normalized_words
from tabwright.plans.sizing import checkpoint_and_measure
from tabwright.plans.skew import broadcast_or_skew_join, broadcast_or_skew_join_many

MIN_MATCH = 5
THRESHOLD = 0.5

# Caps the Bloom filter (one 64-bit word per seed) at 32 MiB. Overfilling it only adds false positives.
_MAX_BLOOM_WORDS = 2**22

# A seed's low bits select a filter word. The six bits at each of these shifts select a bit in that word.
_BLOOM_SHIFTS = (34, 40, 46, 52, 58)

_ITEM_KEY = ["item_key", "item_hash"]
_TILE_TYPE = pa.struct(dict.fromkeys(["item_start", "doc_start", "length"], pa.int64()))
_TILED_PAIRS_SCHEMA = (
    "key_id BIGINT, key_hash BIGINT, item_id BIGINT, coverage DOUBLE, "
    "tiles ARRAY<STRUCT<item_start: BIGINT, doc_start: BIGINT, length: BIGINT>>"
)


def _hash_seed_ngrams(texts: pa.Array, min_match: int) -> RaggedArray:
    tokens = split_normalized_words(texts).hashes()
    ngram_counts = np.maximum(tokens.lengths - min_match + 1, 0)
    hashes = KarpRabin(tokens.values).windows(min_match)[
        concat_ranges(tokens.offsets[:-1], ngram_counts)
    ]
    return RaggedArray.of_lengths(hashes.view(np.int64), ngram_counts)


def _build_bloom_filter(item_seeds: DataFrame) -> np.ndarray:
    num_words = min(1 << (8 * item_seeds.count()).bit_length(), _MAX_BLOOM_WORDS)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(seed >> {shift} & 63))" for shift in _BLOOM_SHIFTS
    )
    nonzero_words = (
        item_seeds.groupBy(F.col("seed").bitwiseAND(num_words - 1).alias("word"))
        .agg(F.bit_or(F.expr(bitmask_sql)).alias("bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(num_words, np.int64)
    bloom_filter[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom_filter


def _find_candidate_docs(
    batches: Batches, seed_filter: np.ndarray, min_match: int
) -> Batches:
    """Yield the documents that have seeds passing the Bloom filter, with those seeds appended."""
    for batch in rebatch_by_bytes(batches):
        seeds = _hash_seed_ngrams(batch["text"], min_match)
        hit_indices = np.flatnonzero(seed_filter[seeds.values & (len(seed_filter) - 1)])
        for shift in _BLOOM_SHIFTS:
            seed_hashes = seeds.values[hit_indices]
            filter_words = seed_filter[seed_hashes & (len(seed_filter) - 1)]
            hit_indices = hit_indices[
                filter_words >> (seed_hashes >> shift & 63) & 1 == 1
            ]
        hits = RaggedArray(
            seeds.values[hit_indices], np.searchsorted(hit_indices, seeds.offsets)
        )
        yield batch.append_column("seeds", hits.to_lists()).filter(hits.lengths > 0)


def _prefix_filter_seeds(
    item_seeds: DataFrame, min_match: int, threshold: float
) -> DataFrame:
    """Drop each item's most frequent seeds, as long as they cannot reach the threshold on their own.

    This prevents a phrase common to thousands of items from pairing them with every document that
    contains it. `needed` is the number of remaining seeds that a contaminated document must share.
    """
    seed_counts = item_seeds.groupBy("seed").agg(F.count("*").alias("uses"))
    min_seeds = F.ceil(F.col("n_tokens") * threshold / min_match - 1e-9)
    item_window = Window.partitionBy(*_ITEM_KEY)
    frequency_rank = F.row_number().over(item_window.orderBy(F.desc("uses"), "seed"))
    return (
        broadcast_or_skew_join(
            item_seeds, checkpoint_and_measure(seed_counts), ["seed"]
        )
        .withColumn("is_spared", (frequency_rank < min_seeds) & (F.col("uses") > 1))
        .withColumn("needed", min_seeds - F.count_if("is_spared").over(item_window))
        .filter("NOT is_spared")
        .select(*_ITEM_KEY, "seed", "needed")
    )


def _compute_tiles(batches: Batches, min_match: int) -> Batches:
    for pairs in rebatch_by_bytes(batches):
        token_ids, _ = split_normalized_words(
            pa.concat_arrays([pairs["item_text"], pairs["text"]])
        ).coded()
        num_pairs = len(pairs)
        tilings = [
            greedy_tiles(token_ids[row], token_ids[num_pairs + row], min_match)
            for row in range(num_pairs)
        ]
        covered_tokens = np.array(
            [sum(tile.length for tile in tiles) for tiles in tilings]
        )
        yield (
            pairs.select([*ROW_KEY, "item_id"])
            .append_column(
                "coverage", pa.array(covered_tokens / token_ids.lengths[:num_pairs])
            )
            .append_column("tiles", pa.array(tilings, pa.list_(_TILE_TYPE)))
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    min_match: int = MIN_MATCH,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Check each full document (`doc_id`, `text`) for items from a benchmark (`item_id`, `text`).

    An item has leaked into a document if tiles of at least `min_match` tokens, in any order, cover
    at least a `threshold` fraction of the item. Appends `contaminated` and `leaks`, an array with
    one (`item_id`, `coverage`, `tiles`) struct per leaked item, sorted by ascending id.

    On either side, a text that is null or shorter than `min_match` tokens never matches. Duplicate
    documents each get the same result, and benchmark items are deduplicated. Ids may be null. An
    empty benchmark flags no documents, and empty `docs` gives an empty result. Other columns of
    `docs` are preserved unless their names collide with the output columns.
    """
    if min_match < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "min_match must be positive, and threshold above 0 and at most 1"
        )

    def compute_seed_columns(texts: pa.Array) -> list:
        seeds = _hash_seed_ngrams(texts, min_match)
        return [seeds.to_lists(), seeds.lengths + min_match - 1]

    item_id = F.col("item_id").cast("long")
    items = benchmark.select(item_id, F.col("text").alias("item_text")).distinct()
    items = items.withColumns(dict(zip(_ITEM_KEY, map(F.xxhash64, items.columns))))
    seed_schema = "seeds ARRAY<BIGINT>, n_tokens BIGINT"
    items = materialize(
        append_columns(items, compute_seed_columns, seed_schema, ["item_text"]),
        "benchmark",
    )
    item_seeds = items.select(*_ITEM_KEY, "n_tokens", F.explode("seeds").alias("seed"))

    prefilter = partial(
        _find_candidate_docs,
        seed_filter=_build_bloom_filter(item_seeds),
        min_match=min_match,
    )
    candidate_schema = (
        "key_id BIGINT, key_hash BIGINT, text STRING, seeds ARRAY<BIGINT>"
    )
    candidate_docs = materialize(
        select_with_row_key(docs, "text")
        .mapInArrow(prefilter, candidate_schema)
        .distinct(),
        "suspects",
    )

    doc_seeds = candidate_docs.select(
        *ROW_KEY, F.explode(F.array_distinct("seeds")).alias("seed")
    )
    candidate_pairs = (
        broadcast_or_skew_join_many(
            doc_seeds,
            checkpoint_and_measure(
                _prefix_filter_seeds(item_seeds, min_match, threshold)
            ),
            ["seed"],
        )
        .groupBy(*ROW_KEY, *_ITEM_KEY, "needed")
        .count()
        .filter("count >= needed")
    )
    leaks = (
        broadcast_or_skew_join(
            candidate_pairs, checkpoint_and_measure(items.drop("seeds")), _ITEM_KEY
        )
        .join(candidate_docs.select(*ROW_KEY, "text"), ROW_KEY)
        .select(*ROW_KEY, "item_id", "item_text", "text")
        .mapInArrow(partial(_compute_tiles, min_match=min_match), _TILED_PAIRS_SCHEMA)
        .filter(F.col("coverage") >= threshold)
        .groupBy(*ROW_KEY)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("item_id", "coverage", "tiles"))
            ).alias("leaks")
        )
    )
    docs_with_leaks = join_by_row_key(docs, materialize(leaks, "leaks"))
    return docs_with_leaks.withColumns(
        {"contaminated": F.isnotnull("leaks"), "leaks": F.coalesce("leaks", F.array())}
    )
