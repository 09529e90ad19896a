"""Tests for near-duplicate clustering, against all-pairs Jaccard similarity."""

import itertools
import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tabwright.llm import sql
from tabwright.llm.components import connected_components
from tabwright.llm.minhash import (
    NUM_BINS,
    MAX_FALSE_NEGATIVE_RATE,
    choose_band_width,
    build_shingle_sets,
    compute_signatures,
)
from tabwright.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    build_star_edges,
)
from tabwright.llm.queries import near_duplicates
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    collect_sorted_by_id,
    make_documents_df,
    replace_random_words,
    lower_ascii,
    random_text,
    words_of,
)
from tests.support import assert_matches_sql, assert_same_rows, frame, rows, tables


def reference_near_duplicate_clusters(
    texts: list, shingle_size: int, threshold: Fraction
) -> list[tuple[int, int]]:
    shingle_sets = []
    for words in (words_of(lower_ascii(text)) for text in texts):
        starts = range(max(len(words) - shingle_size + 1, 1)) if words else []
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    labels = list(range(len(texts)))
    for (i, a), (j, b) in itertools.combinations(enumerate(shingle_sets), 2):
        if a and len(a & b) >= threshold * len(a | b):
            low, high = sorted([labels[i], labels[j]])
            labels = [low if label == high else label for label in labels]
    return list(zip(map(len, shingle_sets), labels))


@pytest.mark.parametrize("length", [4, 40, 4000])
def test_minhash_estimates_jaccard_for_sparse_and_dense_sets(length):
    estimates = []
    for seed in range(40):
        words = [f"w{seed}x{n}" for n in range(length)]
        texts = pa.array(
            [" ".join(words[: 3 * length // 4]), " ".join(words[length // 4 :])]
        )
        shingle_sets = build_shingle_sets(texts, 1)
        signature_a, signature_b = compute_signatures(shingle_sets)
        assert set(signature_a) <= set(shingle_sets[0])
        estimates.append(np.mean(signature_a == signature_b))
    assert (
        np.mean(estimates) == pytest.approx(0.5, abs=0.02) and np.std(estimates) < 0.06
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 1.0])
def test_band_width_bounds_false_negative_rate_at_threshold(threshold):
    width = choose_band_width(threshold)
    assert (1 - threshold**width) ** (NUM_BINS // width) <= MAX_FALSE_NEGATIVE_RATE


def test_builds_one_star_edge_per_bucket_member(spark):
    nodes_df = spark.range(3000).select(
        F.col("id").alias("node"), F.lit([1, 2]).alias("buckets")
    )
    assert_same_rows(
        build_star_edges(nodes_df).select("node", "hub"), [(n, 0) for n in range(3000)]
    )


def test_connected_components_of_long_path_star_and_self_loop(spark, either_sharding):
    path = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((2000, n) for n in range(1000, 1500)),
        (-5, -5),
        (-1, -2),
    ]
    result_df = connected_components(
        frame(spark, "a BIGINT, b BIGINT", *edges, *edges[:9])
    )
    expected = [(n, 0) for n in range(1, 300)] + [
        (n, 1000) for n in (*range(1001, 1500), 2000)
    ]
    assert_same_rows(result_df, [*expected, (-1, -2)])


def test_clusters_match_all_pairs_reference(spark, either_sharding):
    original = random_text(0, 100)
    passage = random_text(1, 60)
    edit_chain = [random_text(2, 80)]
    for seed in range(30):
        edit_chain.append(replace_random_words(edit_chain[-1], seed, 2))
    outliers = [replace_random_words(original, seed, 5) for seed in range(100, 112)]
    texts = [
        *(replace_random_words(original, seed, seed % 5) for seed in range(60)),
        *outliers,
        *(replace_random_words(outlier, 7, 1) for outlier in outliers),
        *edit_chain,
        *(f"{passage} {random_text(seed, seed % 12)}" for seed in range(200, 240)),
        *[
            None,
            "",
            " \n",
            None,
            "One two",
            "one\ttwo ",
            "one",
            "É a",
            "é a",
            original.upper(),
        ],
    ]
    random.Random(0).shuffle(texts)
    result_df = find_near_duplicate_groups(
        make_documents_df(spark, *texts), shingle_words=3, threshold=0.85
    )
    expected = reference_near_duplicate_clusters(texts, 3, Fraction(85, 100))
    assert collect_sorted_by_id(result_df, "n_shingles", "component_id", "kept") == [
        (n_shingles, label, label == doc_id)
        for doc_id, (n_shingles, label) in enumerate(expected)
    ]


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    def make_prefix(n_shingles: int, seed: int) -> str:
        return " ".join(random_text(seed, 104).split()[: n_shingles + 4])

    long_text = random_text(3, 30_000)
    other_text = random_text(4, 30_000)
    texts = [
        make_prefix(100, 1),
        make_prefix(80, 1),
        make_prefix(100, 2),
        make_prefix(79, 2),
    ]
    texts += [
        long_text,
        replace_random_words(long_text, 0, 50),
        f"{long_text} {other_text}",
    ]
    result_df = find_near_duplicate_groups(make_documents_df(spark, *texts))
    assert collect_sorted_by_id(result_df, "component_id") == [0, 0, 2, 3, 4, 4, 6]


def test_handles_null_ids_duplicate_rows_and_column_collisions(spark):
    a, b, c = (random_text(seed, 30) for seed in range(3))
    doc_rows = [
        (None, a, 1),
        (4, a, 2),
        (4, a, 3),
        (9, a, 4),
        (None, b, 5),
        (None, b, 6),
    ]
    doc_rows += [(9, c, 7), (None, None, 8), (2, "", 9)]
    docs_df = frame(spark, f"{DOCUMENT_SCHEMA}, copies INT", *doc_rows).withColumn(
        "kept", F.lit("old")
    )
    result_df = (
        find_near_duplicate_groups(docs_df)
        .orderBy("copies")
        .select("component_id", "kept")
    )
    assert rows(result_df) == [
        *[(4, False), (4, True), (4, True), (4, False), (None, True), (None, True)],
        *[(9, True), (None, True), (2, True)],
    ]
    assert_same_rows(
        drop_near_duplicates(docs_df), [(*doc_rows[n], "old") for n in (1, 4, 6, 7, 8)]
    )


@pytest.mark.parametrize("texts", [[], [None], ["alone"]])
def test_keeps_all_rows_without_candidate_pairs(spark, texts):
    assert collect_sorted_by_id(
        find_near_duplicate_groups(make_documents_df(spark, *texts)), "kept"
    ) == [True] * len(texts)


def test_query_matches_reference_sql(spark):
    data_dir = tables("sf0.01")
    assert_matches_sql(near_duplicates(spark, data_dir), sql.NEAR_DUPLICATES, data_dir)
