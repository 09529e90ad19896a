"""Tests for the Pitman-Yor language model and its Chinese restaurant process sampler.

The sampler is checked against exact enumeration, and the model by its probability
invariants and held-out perplexity.
"""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tabwright.llm import sql
from tabwright.llm.pitman_yor import PitmanYorPrior, SamplerConfig, score_documents
from tabwright.llm.queries import document_perplexities
from tabwright.llm.seating import SeatingSampler, gamma
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    MANY_SHARDS_CONFIG,
    collect_sorted_by_id,
    make_documents_df,
    random_text,
)
from tests.support import assert_same_rows, configured, connect_duckdb, frame, tables

SINGLE_SWEEP_SAMPLER = SamplerConfig(burn_in=0, samples=1)


def enumerate_seatings(n_customers: int) -> list[list[int]]:
    """Return the table sizes of every seating arrangement of ``n_customers`` customers."""
    if not n_customers:
        return [[]]
    previous = enumerate_seatings(n_customers - 1)
    at_existing_table = [
        [*s[:i], s[i] + 1, *s[i + 1 :]] for s in previous for i in range(len(s))
    ]
    return at_existing_table + [[*sizes, 1] for sizes in previous]


@pytest.mark.parametrize("customers", [1, 2, 5, 9])
def test_sampler_converges_to_exact_table_count_distribution(customers):
    discount = 0.7
    new_table_weight = 0.9
    n_chains = 20_000
    weights = Counter()
    for sizes in enumerate_seatings(customers):
        occupancy_weight = math.prod(
            n - discount for size in sizes for n in range(1, size)
        )
        weights[len(sizes)] += new_table_weight ** len(sizes) * occupancy_weight
    sampler = SeatingSampler(discount)
    table_counts = np.ones(n_chains, int)
    for sweep in range(6):
        rng_keys = np.arange(sweep * n_chains, (sweep + 1) * n_chains, dtype=np.uint64)
        table_counts = sampler.resample(
            np.full(n_chains, customers),
            table_counts,
            np.full(n_chains, new_table_weight),
            rng_keys,
        )
    expected = [weights[count] / weights.total() for count in range(customers + 1)]
    frequencies = np.bincount(table_counts, minlength=customers + 1) / n_chains
    assert frequencies == pytest.approx(expected, abs=0.012)


@pytest.mark.parametrize("discount", [0.3, 0.6, 0.9])
@pytest.mark.parametrize("appeal", [0.1, 3, 60, 5000])
def test_asymptotic_stirling_numbers_preserve_mean_table_count(discount, appeal):
    sampler = SeatingSampler(discount)
    table_counts = np.arange(1, 1000)
    means = []
    for log_stirling_fn in (sampler.log_stirling, sampler.asymptotic_log_stirling):
        log_weights = log_stirling_fn(
            np.full(999, 1000), table_counts
        ) + table_counts * math.log(appeal)
        means.append(
            np.average(table_counts, weights=np.exp(log_weights - log_weights.max()))
        )
    assert means[1] == pytest.approx(means[0], rel=0.02, abs=0.3)


def test_sampler_converges_in_one_sweep_for_a_billion_customers():
    rng_keys = np.arange(50, dtype=np.uint64)
    table_counts = SeatingSampler(0.9).resample(
        np.full(50, 10**9), np.ones(50, int), np.full(50, 9e4), rng_keys
    )
    assert table_counts.mean() == pytest.approx(9e4 / 0.9, rel=0.01)


@pytest.mark.parametrize("shape", [0.3, 4.0, 1e6])
def test_gamma_samples_have_expected_mean_and_variance(shape):
    samples = gamma(np.full(200_000, shape), np.arange(200_000, dtype=np.uint64))
    assert [samples.mean(), samples.var()] == pytest.approx([shape, shape], rel=0.03)


def test_scores_match_closed_form_when_seating_is_unique(spark):
    config = SamplerConfig(
        PitmanYorPrior(0.5, 1.0), PitmanYorPrior(0.25, 2.0), burn_in=0, samples=1
    )
    scores_df = score_documents(
        make_documents_df(spark, "A b", "b x"), F.expr("doc_id = 0"), config
    )
    p_unknown = (2 + 0.25 * 3) / (2 + 3) / 4
    p_known = (1 - 0.25) / (2 + 3) + p_unknown
    expected = [
        (0.25 + 0.75 * p_known) ** 3,
        0.75 * p_known * 0.75 * p_unknown * p_known,
    ]
    assert collect_sorted_by_id(scores_df, "score") == pytest.approx(np.log10(expected))


def test_probabilities_sum_to_one_and_are_independent_of_sharding(spark):
    rng = random.Random(0)
    train_texts = [" ".join(rng.choices("abc", [9, 3, 1], k=70)) for _ in range(50)]
    words = "abc?"
    eval_texts = [
        "",
        *words,
        *(f"{first} {second}" for first in words for second in words),
    ]
    docs_df = make_documents_df(spark, *eval_texts, *train_texts)
    is_training = F.col("doc_id") >= len(eval_texts)
    config = SamplerConfig(burn_in=0, samples=2)
    scores = collect_sorted_by_id(
        score_documents(docs_df, is_training, config), "score"
    )
    with configured(spark, MANY_SHARDS_CONFIG):
        resharded_scores = collect_sorted_by_id(
            score_documents(docs_df.repartition(3), is_training, config), "score"
        )
    assert resharded_scores == pytest.approx(scores, rel=1e-12)

    # In a bigram model, one- and two-word texts determine the probability of every longer text.
    probs = 10 ** np.array(scores[: len(eval_texts)])
    p_empty = probs[0]
    p_one_word = probs[1:5]
    p_two_words = probs[5:].reshape(4, 4)
    p_nonempty = p_one_word @ np.linalg.inv(
        np.eye(4) - p_two_words / p_one_word[:, None]
    )
    assert p_empty + p_nonempty.sum() == pytest.approx(1)


def test_handles_edge_case_rows(spark):
    doc_rows = [(1, None, True), (None, "", None), (2, "a b", True), (2, "a b", True)]
    doc_rows += [(3, random_text(0, 60_000, "xyz"), False)]
    docs_df = frame(
        spark, f"{DOCUMENT_SCHEMA}, held_out BOOLEAN", *doc_rows
    ).withColumn("block", F.lit("old"))
    scores_df = score_documents(
        docs_df, F.col("held_out"), SINGLE_SWEEP_SAMPLER
    ).filter("perplexity > 1")
    assert_same_rows(
        scores_df.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens"),
        [(1, False, 1, 1, 7), (None, True, 1, 1, 7), (3, True, 60_001, 1, 7)]
        + [(2, False, 3, 3, 7)] * 2,
    )


@pytest.mark.parametrize("texts", [[], ["a b"]])
def test_log_probabilities_are_zero_without_training_rows(spark, texts):
    scores_df = score_documents(
        make_documents_df(spark, *texts), F.lit(False), SINGLE_SWEEP_SAMPLER
    )
    assert collect_sorted_by_id(scores_df, "n_known", "base_score", "score") == [
        (0, 0.0, 0.0)
    ] * len(texts)


def test_query_matches_reference_sql_and_beats_unigram_baseline_on_held_out_texts(
    spark,
):
    scores_df = document_perplexities(spark, tables("sf0.01")).checkpoint()
    doc_ids = collect_sorted_by_id(scores_df, "doc_id")
    connection = connect_duckdb(tables("sf0.01"))
    held_out = [zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in doc_ids]
    connection.register("folds", pa.table({"doc_id": doc_ids, "held_out": held_out}))
    expected = connection.execute(sql.UNIGRAM_SCORES).fetchall()
    assert_same_rows(scores_df.drop("score", "perplexity"), expected)
    model_score, baseline_score = (
        scores_df.filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert model_score > baseline_score
