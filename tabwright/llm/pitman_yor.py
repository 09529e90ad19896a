"""Document scoring with a hierarchical Pitman-Yor bigram model of the whole corpus (Teh, 2006).

Each context is a Chinese restaurant whose customers are the words that follow it. Each of its
tables contributes one customer to the root restaurant shared by all contexts, whose base
distribution is uniform over the vocabulary plus one unknown word. A Gibbs sweep resamples all
contexts and then the root. A word's probability is its mean predictive probability over several
sweeps.

The model grows with the corpus, so it is stored in two DataFrames: one of words, and one of the
bigrams that occur more than once. Any other bigram has a single customer at a single table, and
needs no row.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.llm.arrays import RaggedArray, hash_pairs
from tabwright.llm.batches import Batches, coalesce_batches, total_text_bytes
from tabwright.llm.parcels import (
    PAYLOAD_SCHEMA,
    UnpackedPayloads,
    map_shards,
    build_payload_batch,
    compute_num_shards,
)
from tabwright.llm.seating import SeatingSampler, gamma
from tabwright.llm.storage import delete_materialized, materialize
from tabwright.llm.token_blocks import (
    TokenBlock,
    decode_lookup_results,
    join_blocks,
    lookup_block_keys,
    map_blocks,
    assign_shards,
    build_token_blocks,
)
from tabwright.llm.words import split_words

# Pseudocount added to every word by the baseline, an additively smoothed unigram model.
BASE_SMOOTHING = 0.1

_ROWS_PER_DRAW = 100_000

# Per-word seating state: its table count as a context, and its customers and tables in the root.
_WORD_SEATING_COLUMNS = ["context_tables", "root_customers", "root_tables"]

# `table_sum` accumulates a bigram's table count over the sweeps after burn-in.
_BIGRAM_COLUMNS = ["context", "word", "customers", "tables", "table_sum"]
_BIGRAM_SCHEMA = ", ".join(f"{name} BIGINT" for name in _BIGRAM_COLUMNS)
_SCORE_SCHEMA = (
    "doc_id BIGINT, held_out BOOLEAN, n_tokens BIGINT, n_known BIGINT, train_tokens BIGINT, "
    "base_score DOUBLE, score DOUBLE"
)


@dataclass(frozen=True)
class PitmanYorPrior:
    """Hyperparameters for one level of the hierarchy: a discount in (0, 1) and a strength > 0."""

    discount: float
    strength: float

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError("discount must lie between 0 and 1, and strength above 0")

    def predictive(self, customers, tables, total_customers, total_tables, parent_prob):
        """Return the predictive probability of a dish (word) in a restaurant."""
        new_table_mass = (self.strength + self.discount * total_tables) * parent_prob
        return (customers - self.discount * tables + new_table_mass) / (
            self.strength + total_customers
        )

    def zest(self, total_tables: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Sample each restaurant's auxiliary variable, which scales the weight of a new table."""
        return self.discount * gamma(self.strength / self.discount + total_tables, keys)


@dataclass(frozen=True)
class SamplerConfig:
    """Gibbs sampler settings: priors for both levels, burn-in sweeps and sweeps to average."""

    contexts: PitmanYorPrior = PitmanYorPrior(0.9, 10.0)
    root: PitmanYorPrior = PitmanYorPrior(0.6, 10.0)
    burn_in: int = 1
    samples: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if self.burn_in < 0 or self.samples < 1:
            raise ValueError(
                "burn_in must not be negative, and samples must be positive"
            )

    def keys(self, hashes: np.ndarray, sweep: int, stream: int) -> np.ndarray:
        """Derive deterministic RNG keys from word or bigram hashes."""
        return hash_pairs(
            hash_pairs(hashes.view(np.uint64), self.seed), 8 * sweep + stream
        )


@dataclass(frozen=True)
class _RootTotals:
    """Total dish, customer and table counts of the root restaurant."""

    dishes: int
    customers: int
    tables: int

    @property
    def base(self) -> float:
        return 1 / (self.dishes + 1)


def _hash_tokens(texts: pa.Array) -> RaggedArray:
    return split_words(pc.ascii_lower(texts)).hashes()


def _hash_bigrams(batch: pa.RecordBatch) -> np.ndarray:
    context, word = (
        batch[name].to_numpy().view(np.uint64) for name in ("context", "word")
    )
    return hash_pairs(context, word).view(np.int64)


def _count_words(block: TokenBlock) -> pa.RecordBatch:
    counts = np.bincount(block.tokens[block.in_training], minlength=len(block.words))
    return pa.record_batch({"word": block.words, "count": counts}).filter(counts > 0)


def _shard_bigrams(block: TokenBlock, shards: int) -> pa.RecordBatch:
    """Build one payload per shard: block id, bigram keys, and training and held-out counts."""
    keys, inverse, total_counts = np.unique(
        block.bigrams(), return_inverse=True, return_counts=True
    )
    train_counts = np.bincount(inverse[block.in_training], minlength=len(keys))
    block_id = np.array([block.number])
    counts = np.stack([train_counts, total_counts - train_counts], dtype=np.int32)
    shard_ids = assign_shards(keys, shards)
    return build_payload_batch(
        shard_ids, lambda rows: (block_id, keys[rows], counts[:, rows].ravel())
    )


def _aggregate_bigram_counts(parcels: UnpackedPayloads) -> Batches:
    """Yield a shard's training bigrams that repeat in the corpus, each with one source block."""
    block_ids, keys, counts = zip(*parcels)
    unique_keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.hstack([block_counts.reshape(2, -1) for block_counts in counts])
    train_counts, held_out_counts = (
        np.bincount(inverse, row).astype(np.int64) for row in counts
    )
    source_blocks = np.empty_like(unique_keys)
    source_blocks[inverse] = np.concatenate(block_ids).repeat(list(map(len, keys)))
    batch = pa.record_batch(
        {"key": unique_keys, "customers": train_counts, "block": source_blocks}
    )
    yield batch.filter((train_counts > 0) & (train_counts + held_out_counts > 1))


def _init_bigram_seating(block: TokenBlock, bigrams: pa.Table) -> pa.Table:
    """Resolve bigram keys to (context, word) pairs and initialize each with one table."""
    indices = pc.index_in(bigrams["key"], pa.array(block.bigrams())).to_numpy()
    word_pairs = block.words[[block.contexts[indices], block.tokens[indices]]]
    ones = np.ones(len(indices), np.int64)
    return pa.table(
        [*word_pairs, bigrams["customers"], ones, 0 * ones], names=_BIGRAM_COLUMNS
    )


def _resample_context_batches(
    batches: Batches, sampler: SamplerConfig, sweep: int
) -> Batches:
    seating = None
    for batch in coalesce_batches(batches, _ROWS_PER_DRAW):
        seating = seating or SeatingSampler(sampler.contexts.discount)
        inputs = (batch[name].to_numpy() for name in ("customers", "tables", "appeal"))
        tables = seating.resample(*inputs, sampler.keys(_hash_bigrams(batch), sweep, 0))
        table_sum = batch["table_sum"].to_numpy() + tables * (sweep > sampler.burn_in)
        yield pa.record_batch(
            [*batch.columns[:3], tables, table_sum], names=_BIGRAM_COLUMNS
        )


def _resample_root_batches(
    batches: Batches, sampler: SamplerConfig, sweep: int, root: _RootTotals
) -> Batches:
    """Resample the root's table counts, then each word's `zest` and `weight` for the next sweep.

    `zest` is the auxiliary variable of the word's own restaurant. `weight` is a sample of the
    word's probability in the root, before normalizing by the root's customer count.
    """
    prior, seating = sampler.root, None
    root_aux = prior.zest(
        np.array([root.tables]), sampler.keys(np.zeros(1, np.int64), sweep, 1)
    )
    for batch in coalesce_batches(batches, _ROWS_PER_DRAW):
        seating = seating or SeatingSampler(prior.discount)
        make_keys = partial(sampler.keys, batch["word"].to_numpy(), sweep)
        customers = batch["root_customers"].to_numpy()
        tables = np.minimum(batch["root_tables"].to_numpy(), customers)
        tables = seating.resample(
            customers, tables, root_aux.repeat(len(batch)) * root.base, make_keys(2)
        )
        base_mass = (prior.strength + prior.discount * root.tables) * root.base
        sampled_columns = {
            "root_tables": tables,
            "weight": np.float32(
                gamma(customers - prior.discount * tables, make_keys(3)) + base_mass
            ),
            "zest": np.float32(
                sampler.contexts.zest(batch["context_tables"].to_numpy(), make_keys(4))
            ),
        }
        yield pa.record_batch(
            dict(zip(batch.schema.names, batch.columns)) | sampled_columns
        )


def _sweep_contexts(
    bigrams: DataFrame,
    words: DataFrame,
    root: _RootTotals,
    sampler: SamplerConfig,
    sweep: int,
) -> DataFrame:
    words = words.hint("shuffle_hash")
    table_weight = (
        F.col("zest") * F.col("weight") / (sampler.root.strength + root.customers)
    )
    resampled = (
        bigrams.join(words.select("word", "weight"), "word")
        .join(words.select(F.col("word").alias("context"), "zest"), "context")
        .select(*bigrams.columns, table_weight.alias("appeal"))
        .mapInArrow(
            partial(_resample_context_batches, sampler=sampler, sweep=sweep),
            _BIGRAM_SCHEMA,
        )
    )
    return materialize(resampled, "bigrams")


def _sweep_root(
    words: DataFrame,
    bigrams: DataFrame,
    root: _RootTotals,
    sampler: SamplerConfig,
    sweep: int,
) -> tuple[DataFrame, _RootTotals]:
    """Recompute per-word counts, resample the root, and return the words and new root totals.

    A word's table count is its occurrence count minus the customers who joined an existing table.
    """
    excess_expr = "customers - tables"
    excess_counts = (
        bigrams.filter(f"{excess_expr} > 0")
        .selectExpr(
            f"stack(2, context, {excess_expr}, 0L, word, 0L, {excess_expr}) AS (word, a, b)"
        )
        .groupBy("word")
        .agg(F.sum("a").alias("as_context"), F.sum("b").alias("as_dish"))
    )
    word_counts = words.join(excess_counts, "word", "left").select(
        *words.drop(*_WORD_SEATING_COLUMNS, "weight", "zest").columns,
        (F.col("count") - F.zeroifnull("as_context")).alias("context_tables"),
        (F.col("count") - F.zeroifnull("as_dish")).alias("root_customers"),
        "root_tables",
    )
    resample = partial(_resample_root_batches, sampler=sampler, sweep=sweep, root=root)
    resampled = word_counts.mapInArrow(
        resample, f"{word_counts.schema.toDDL()}, weight FLOAT, zest FLOAT"
    )
    if sweep > sampler.burn_in:
        resampled = resampled.withColumns(
            {f"{name}_{sweep}": F.col(name) for name in _WORD_SEATING_COLUMNS}
        )
    resampled = materialize(resampled, "words")
    extra_sums = (
        F.zeroifnull(F.sum(F.col(name) - 1)) for name in _WORD_SEATING_COLUMNS[1:]
    )
    extra_customers, extra_tables = resampled.agg(*extra_sums).first()
    return resampled, _RootTotals(
        root.dishes, root.dishes + extra_customers, root.dishes + extra_tables
    )


@dataclass(frozen=True)
class _Posterior:
    """State of the sampled model that is not stored in the word and bigram DataFrames."""

    sampler: SamplerConfig
    train_tokens: int
    roots: list[_RootTotals]

    def score(self, block: TokenBlock, lookup_results: pa.Table) -> pa.Table:
        """Score a block's documents using the statistics looked up for its words and bigrams."""
        num_samples = len(self.roots)
        counts, *seatings = decode_lookup_results(
            lookup_results.filter(pc.field("of_words")), 1 + 3 * num_samples
        )
        customers, table_sums = decode_lookup_results(
            lookup_results.filter(~pc.field("of_words")), 2
        )
        _, bigram_indices = np.unique(block.bigrams(), return_inverse=True)
        customers = np.maximum(customers[bigram_indices], block.in_training)
        tables = np.where(
            customers > 1, table_sums[bigram_indices] / num_samples, customers
        )

        # The probability is linear in the dish's table count, so the mean can replace each sample.
        probabilities = np.zeros(len(customers))
        context_counts = counts[block.contexts]
        for i, root in enumerate(self.roots):
            context_tables, *root_seating = seatings[3 * i : 3 * i + 3]
            root_probs = self.sampler.root.predictive(
                *root_seating, root.customers, root.tables, root.base
            )
            probabilities += self.sampler.contexts.predictive(
                customers,
                tables,
                context_counts,
                context_tables[block.contexts],
                root_probs[block.tokens],
            )

        def sum_per_document(values: np.ndarray) -> np.ndarray:
            return RaggedArray.of_lengths(values, block.lengths).sums()

        smoothed_total = self.train_tokens + BASE_SMOOTHING * (self.roots[0].dishes + 1)
        base_log_probs = np.log10(counts + BASE_SMOOTHING) - math.log10(smoothed_total)
        return pa.table(
            {
                "doc_id": pa.array(block.doc_ids, mask=block.has_no_id),
                "held_out": ~block.is_training,
                "n_tokens": block.lengths,
                "n_known": sum_per_document(
                    (counts > 0).astype(np.int64)[block.tokens]
                ),
                "train_tokens": np.full(len(block.lengths), self.train_tokens),
                "base_score": sum_per_document(base_log_probs[block.tokens]),
                "score": sum_per_document(np.log10(probabilities / num_samples)),
            }
        )


def _sample(
    words: DataFrame, bigrams: DataFrame, sampler: SamplerConfig
) -> tuple[DataFrame, DataFrame, _Posterior]:
    """Run the Gibbs chain, starting from the seating with the fewest tables (Kneser-Ney).

    Words and bigrams with one customer have only one possible seating, so the sweeps skip them.
    """
    vocab_size, train_tokens = words.agg(
        F.count("*"), F.zeroifnull(F.sum("count"))
    ).first()
    roots = [_RootTotals(vocab_size, vocab_size, vocab_size)]
    words = words.filter("count > 1")
    for sweep in range(sampler.burn_in + sampler.samples + 1):
        if sweep:
            previous = bigrams
            bigrams = _sweep_contexts(bigrams, words, roots[-1], sampler, sweep)
            delete_materialized(previous)
        previous, (words, root) = words, _sweep_root(
            words, bigrams, roots[-1], sampler, sweep
        )
        delete_materialized(previous)
        roots.append(root)
    return words, bigrams, _Posterior(sampler, train_tokens, roots[-sampler.samples :])


def _keyed_bigrams(batches: Batches) -> Batches:
    for batch in batches:
        stats = batch.select(["customers", "table_sum"])
        yield stats.add_column(0, "key", pa.array(_hash_bigrams(batch)))


def score_documents(
    docs: DataFrame, is_training: Column, sampler: SamplerConfig = SamplerConfig()
) -> DataFrame:
    """Train on the documents (`doc_id`, `text`) where `is_training` is true, and score all of them.

    To score new texts against a trusted corpus, union both and mark the trusted rows as training.
    Texts are split on ASCII whitespace, with A-Z lowercased and one end-of-text token appended.
    Tokens are identified by 64-bit hashes. Returns one row per input row, with only these columns:

    - `doc_id`, and `held_out`, the negation of `is_training`.
    - `n_tokens`, of which `n_known` occur in training, and the total number of `train_tokens`.
    - `score`, the log10 probability of the whole text, and its per-token `perplexity`.
    - `base_score`, the log10 probability under a baseline unigram model.

    A null text is treated as empty and has only the end-of-text token. A null `is_training` is
    treated as false, and ids may be null. Duplicate rows are each counted. Without training rows,
    every token is unknown and scores 0. Texts are never truncated, and empty input returns no rows.
    """
    training_flag = F.coalesce(is_training, F.lit(False)).alias("is_training")
    blocks = build_token_blocks(
        docs.select(F.col("doc_id").cast("long"), training_flag, "text"), _hash_tokens
    )
    shards = compute_num_shards(docs, total_text_bytes(docs))

    counts = map_blocks(blocks, _count_words, "word BIGINT, count BIGINT").groupBy(
        "word"
    )
    words = counts.agg(
        F.sum("count").alias("count"), F.lit(1).cast("long").alias("root_tables")
    )
    payloads = map_blocks(
        blocks, partial(_shard_bigrams, shards=shards), PAYLOAD_SCHEMA
    ).drop("block")
    repeated = map_shards(
        payloads, _aggregate_bigram_counts, "key BIGINT, customers BIGINT, block BIGINT"
    )
    repeated = materialize(repeated, "bigrams")
    words = materialize(words, "words")
    initial_seating = join_blocks(
        blocks, repeated.filter("customers > 1"), _init_bigram_seating, _BIGRAM_SCHEMA
    )
    sampled_words, sampled_bigrams, posterior = _sample(
        words, materialize(initial_seating, "bigrams"), sampler
    )

    bigrams = sampled_bigrams.mapInArrow(
        _keyed_bigrams, "key BIGINT, customers BIGINT, table_sum BIGINT"
    )
    bigrams = bigrams.union(
        repeated.filter("customers = 1").select("key", "customers", F.lit(0))
    )
    sweeps = range(sampler.burn_in + 1, sampler.burn_in + sampler.samples + 1)
    sample_columns = [
        f"{name}_{sweep}" for sweep in sweeps for name in _WORD_SEATING_COLUMNS
    ]
    word_stats = sampled_words.unionByName(
        words.filter("count = 1"), allowMissingColumns=True
    ).fillna(1)
    word_stats = word_stats.select(F.col("word").alias("key"), "count", *sample_columns)
    bigram_results = lookup_block_keys(
        blocks, TokenBlock.distinct_bigrams, bigrams, shards
    )
    word_results = lookup_block_keys(
        blocks, lambda block: block.words, word_stats, shards
    )
    delete_materialized(repeated, sampled_bigrams, words, sampled_words)

    lookup_results = word_results.withColumn("of_words", F.lit(True))
    lookup_results = lookup_results.union(
        bigram_results.withColumn("of_words", F.lit(False))
    )
    scores = join_blocks(blocks, lookup_results, posterior.score, _SCORE_SCHEMA)
    return scores.withColumn(
        "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
    )
