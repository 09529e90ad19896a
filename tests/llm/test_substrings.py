"""Tests for exact substring deduplication, against brute-force counting of all windows."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tabwright.llm import sql, substrings
from tabwright.llm.parcels import unpack_payloads
from tabwright.llm.queries import repeated_passages
from tabwright.llm.row_keys import select_with_row_key
from tabwright.llm.substrings import remove_repeats
from tabwright.llm.suffix_trees import Trie
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    collect_sorted_by_id,
    make_documents_df,
    replace_random_words,
    random_text,
    words_of,
)
from tests.support import assert_matches_sql, assert_same_rows, frame, tables


def reference_substring_dedup(texts: list, window: int) -> list[list[str]]:
    docs = [tuple(words_of(text)) for text in texts]
    ngrams_by_doc = [
        [doc[pos : pos + window] for pos in range(len(doc) - window + 1)]
        for doc in docs
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    deduped_docs = []
    for doc, ngrams in zip(docs, ngrams_by_doc):
        removed_positions = {
            pos + n
            for pos, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for n in range(window)
        }
        deduped_docs.append(
            [word for pos, word in enumerate(doc) if pos not in removed_positions]
        )
    return deduped_docs


def assert_matches_reference(spark, texts: list, window: int) -> None:
    deduped_df = remove_repeats(make_documents_df(spark, *texts), window)
    actual = collect_sorted_by_id(
        deduped_df, "n_words", "n_removed", "kept_text", "repeats"
    )
    for text, expected_words, row in zip(
        texts, reference_substring_dedup(texts, window), actual, strict=True
    ):
        n_words = len(words_of(text))
        assert (row[0], row[1], words_of(row[2])) == (
            n_words,
            n_words - len(expected_words),
            expected_words,
        )
        assert sum(end - start for start, end in row[3]) == row[1]


def test_trie_leaves_share_nodes_along_common_prefix():
    codes = np.array([1, 2, 3, 1, 2, 4, 1, 2, 3, 0])
    trie = Trie(codes, np.array([0, 3, 6, 9]), np.array([3, 3, 3, 1]), 1)
    assert [len(set(trie.nodes_at(depth))) for depth in (1, 2, 3, 4)] == [2, 2, 3, 4]


@pytest.mark.parametrize(("window", "alphabet"), [(1, 900), (3, 9), (9, 2), (13, 2)])
def test_matches_reference_on_random_texts_with_many_repeats(
    spark, either_sharding, window, alphabet
):
    rng = random.Random(window)

    def make_text(length: int) -> str:
        words = (f"w{rng.randrange(alphabet)}" for _ in range(length))
        return "".join(word + rng.choice([" ", " ", "\n", " \t"]) for word in words)

    assert_matches_reference(
        spark, [make_text(rng.randint(0, 60)) for _ in range(30)], window
    )


@pytest.mark.parametrize("most_prefixes", [0, 10**6])
def test_matches_reference_on_duplicates_shared_passages_and_periodic_text(
    spark, monkeypatch, most_prefixes
):
    monkeypatch.setattr(substrings, "_MAX_CROWDED_PREFIXES", most_prefixes)
    texts = [
        *(
            replace_random_words(random_text(0, 90), seed, seed % 3)
            for seed in range(150)
        ),
        *(
            f"{random_text(seed, 20)} {random_text(1, 35)} {random_text(seed + 50, 9)}"
            for seed in range(10, 20)
        ),
        *(
            f"{random_text(seed, 20)} {random_text(2, 34)} {random_text(seed + 50, 9)}"
            for seed in range(20, 30)
        ),
        *[
            "la " * 35,
            "ho " * 36,
            "a b c " * 500,
            f"{random_text(3, 40)} x {random_text(3, 40)}",
        ],
        *[
            random_text(4, 40),
            random_text(4, 40).upper(),
            f"{random_text(5, 100_000)} {random_text(1, 35)}",
        ],
    ]
    assert_matches_reference(spark, texts, 35)


def test_hot_prefix_does_not_cause_shard_skew(spark):
    keyed_df = select_with_row_key(
        make_documents_df(
            spark,
            *(
                replace_random_words(random_text(0, 40), seed, 2)
                for seed in range(3000)
            ),
        ),
        "text",
    )
    partitioning = substrings._Partitioning(window=35, groups=64, batch_bytes=100_000)
    hot_prefixes = substrings._find_hot_prefixes(
        keyed_df, partitioning, substrings.total_text_bytes(keyed_df)
    )
    bytes_per_shard = Counter()
    partitioned = pa.Table.from_batches(
        partitioning.deal(keyed_df.toArrow().to_batches(), hot_prefixes)
    )
    for shard, payload in zip(
        partitioned["shard"].to_pylist(), unpack_payloads(partitioned["parcel"])
    ):
        bytes_per_shard[shard] += sum(array.nbytes for array in payload)
    assert (
        max(bytes_per_shard.values())
        < 2 * bytes_per_shard.total() / partitioning.groups
    )


def test_kept_text_preserves_original_whitespace(spark):
    texts = [
        " a\tb X Y Z c\n\nd ",
        "X Y\nZ  e",
        "f \nX Y Z\n",
        " X Y Z ",
        " g  h\n",
        "",
        None,
    ]
    deduped_df = remove_repeats(make_documents_df(spark, *texts), 3)
    assert collect_sorted_by_id(deduped_df, "kept_text") == [
        " a\tb c\n\nd ",
        "e",
        "f",
        "",
        " g  h\n",
        "",
        None,
    ]


def test_handles_null_ids_duplicate_rows_and_column_collisions(spark):
    doc_rows = [
        (1, "a b c"),
        (1, "a b c"),
        (1, "d e f"),
        (None, "g h i j"),
        (None, "h i j k l"),
    ]
    docs_df = frame(
        spark,
        f"{DOCUMENT_SCHEMA}, repeats INT, key_id INT",
        *((*row, 1, 2) for row in doc_rows),
    )
    deduped_df = remove_repeats(docs_df, 3).select("doc_id", "key_id", "kept_text")
    expected_texts = ["", "", "d e f", "g", "k l"]
    assert_same_rows(
        deduped_df,
        [(doc_id, 2, text) for (doc_id, _), text in zip(doc_rows, expected_texts)],
    )


@pytest.mark.parametrize("texts", [[], [None, ""], ["too short", "too short"]])
def test_texts_shorter_than_window_are_unchanged(spark, texts):
    assert (
        collect_sorted_by_id(
            remove_repeats(make_documents_df(spark, *texts)), "kept_text"
        )
        == texts
    )


def test_query_matches_reference_sql(spark):
    data_dir = tables("sf0.01")
    assert_matches_sql(
        repeated_passages(spark, data_dir), sql.REPEATED_PASSAGES, data_dir
    )
