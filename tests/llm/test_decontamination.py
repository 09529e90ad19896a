"""Tests for benchmark decontamination, against brute-force greedy string tiling of all pairs."""

import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tabwright.llm.decontamination import find_contamination
from tabwright.llm.queries import benchmark_leaks
from tabwright.llm.tiling import greedy_tiles
from tabwright.sources.tables import load_table
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    collect_sorted_by_id,
    make_documents_df,
    random_text,
)
from tests.support import frame, rows, tables

BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"
TOKENS = st.lists(st.integers(0, 2), max_size=30)


def reference_greedy_tiling(
    item: list, doc: list, min_match: int
) -> list[tuple[int, int, int]]:
    item, doc, tiles = [*item, None], [*doc, ...], []
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(doc)):
                length = 0
                while item[i + length] == doc[j + length]:
                    length += 1
                best = (i, j, length) if length > best[2] else best
        i, j, length = best
        if length < min_match:
            return tiles
        tiles.append(best)
        item[i : i + length], doc[j : j + length] = [None] * length, [...] * length


@settings(deadline=None, max_examples=300)
@given(TOKENS, TOKENS, st.integers(1, 4))
def test_greedy_tiles_match_reference(item, doc, min_match):
    actual = greedy_tiles(np.array(item, int), np.array(doc, int), min_match)
    assert actual == reference_greedy_tiling(item, doc, min_match)


def test_no_false_negatives_when_texts_share_many_seed_ngrams(spark, either_sharding):
    rng = random.Random(0)
    items = [rng.choices("abcd", k=rng.randint(2, 24)) for _ in range(25)]
    docs = [rng.choices("abcd", k=rng.randint(0, 25)) for _ in range(40)]
    benchmark_df = frame(spark, BENCHMARK_SCHEMA, *enumerate(map(" ".join, items)))
    docs_df = make_documents_df(spark, *map(" ".join, docs))
    actual = collect_sorted_by_id(
        find_contamination(docs_df, benchmark_df, min_match=3, threshold=0.6), "leaks"
    )
    for doc, leaks in zip(docs, actual, strict=True):
        coverages = [
            sum(n for *_, n in reference_greedy_tiling(item, doc, 3)) / len(item)
            for item in items
        ]
        expected = [
            (item_id, coverage)
            for item_id, coverage in enumerate(coverages)
            if coverage >= 0.6
        ]
        assert [(leak.item_id, leak.coverage) for leak in leaks] == expected
    assert any(actual) and not all(actual)


def test_detects_reordered_and_reformatted_passages(spark):
    words = random_text(1, 40).split()
    reordered = " filler ".join(
        " ".join(words[start : start + 8]) for start in (32, 8, 24, 0, 16)
    )
    texts = [
        reordered,
        f"{random_text(2, 60_000)} “{', '.join(words).upper()}”",
        " ".join(words[:20]),
        " ".join(words[:19] * 5),
        " ".join(words[::-1]),
    ]
    result_df = find_contamination(
        make_documents_df(spark, *texts),
        frame(spark, BENCHMARK_SCHEMA, (7, random_text(1, 40))),
    )
    assert collect_sorted_by_id(result_df, "leaks.coverage") == [
        [1.0],
        [1.0],
        [0.5],
        [],
        [],
    ]
    assert collect_sorted_by_id(result_df, "contaminated") == [
        True,
        True,
        True,
        False,
        False,
    ]


def test_handles_skew_from_item_quoted_by_many_documents(spark, either_plan):
    items = [random_text(seed, 20) for seed in range(5)]
    texts = [
        f"{random_text(100 + n, 15)} {items[3] if n % 3 == 0 else ''}"
        for n in range(300)
    ]
    result_df = find_contamination(
        make_documents_df(spark, *texts),
        frame(spark, BENCHMARK_SCHEMA, *enumerate(items)),
    )
    assert collect_sorted_by_id(result_df, "leaks.item_id") == [[3], [], []] * 100


def test_handles_nulls_duplicates_and_column_collisions(spark):
    item = random_text(1, 12)
    items = [
        (1, item, 0),
        (1, item, 1),
        (None, item, 0),
        (2, None, 0),
        (3, "", 0),
        (4, "a b", 0),
    ]
    doc_rows = [(None, item), (5, item), (5, item), (5, "a b"), (6, None), (7, "")]
    docs_df = frame(
        spark,
        f"{DOCUMENT_SCHEMA}, leaks INT, key_id INT",
        *((*row, 1, 2) for row in doc_rows),
    )
    result_df = find_contamination(
        docs_df, frame(spark, f"{BENCHMARK_SCHEMA}, seed INT", *items)
    )
    sorted_df = result_df.orderBy("doc_id", "contaminated").select(
        "doc_id", "key_id", "leaks.item_id"
    )
    expected_item_ids = [[None, 1], [], [None, 1], [None, 1], [], []]
    assert rows(sorted_df) == [
        (doc_id, 2, ids) for (doc_id, _), ids in zip(doc_rows, expected_item_ids)
    ]


def test_handles_empty_tables(spark):
    docs_df = make_documents_df(spark, random_text(1, 9))
    benchmark_df = frame(spark, BENCHMARK_SCHEMA, (1, random_text(1, 9)))
    assert collect_sorted_by_id(
        find_contamination(docs_df, benchmark_df.limit(0)), "contaminated"
    ) == [False]
    assert find_contamination(docs_df.limit(0), benchmark_df).count() == 0


def test_query_flags_documents_containing_a_benchmark_item(spark):
    def normalize(text: str) -> str:
        return f" {' '.join(re.findall('[^\\W_]+', text.lower()))} "

    items = [
        normalize(row.text)
        for row in load_table(spark, tables("sf0.01"), "benchmark").collect()
    ]
    texts = map(
        normalize,
        collect_sorted_by_id(load_table(spark, tables("sf0.01"), "documents"), "text"),
    )
    expected = [any(item in text for item in items) for text in texts]
    assert (
        collect_sorted_by_id(benchmark_leaks(spark, tables("sf0.01")), "contaminated")
        == expected
    )
    assert any(expected)
