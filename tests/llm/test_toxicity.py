"""Tests for toxicity scoring: language model invariants and held-out accuracy."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabwright.llm.arrays import RaggedArray
from tabwright.llm.kneser_ney import DISCOUNT, fit_class_models
from tabwright.llm.queries import toxicity_scores
from tabwright.llm.toxicity import fit_toxicity, max_window_sums, score_toxicity
from tabwright.llm.words import split_words, append_end_tokens
from tabwright.sources.tables import load_table
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    collect_sorted_by_id,
    make_documents_df,
    random_text,
)
from tests.support import frame, rows, tables

LABEL_SCHEMA = "doc_id BIGINT, toxic INT"
VOCABULARY = random_text(0, 300).split()

# Synthetic placeholders for toxic words.
INSULTS = ["grumph", "snarlo", "blechy"]


def remark(seed: int, is_toxic: bool, length: int = 60) -> str:
    rng = random.Random(seed)
    words = rng.choices(VOCABULARY, k=length)
    words += rng.choices(INSULTS, k=is_toxic * length // 15)
    rng.shuffle(words)
    return " ".join(words)


def tokens(*texts: str):
    return append_end_tokens(split_words(pa.array(texts)).hashes())


@pytest.fixture(scope="module")
def model(spark):
    texts = [remark(n, n % 6 == 0) for n in range(240)]
    labels = [(n, int(n % 6 == 0)) for n in range(240)]
    edge_case_labels = [(None, 1), (1, None), (2, 7), (240, 1), (9999, 1), labels[0]]
    return fit_toxicity(
        make_documents_df(spark, *texts, None),
        frame(spark, LABEL_SCHEMA, *labels, *edge_case_labels),
    )


def test_class_model_probabilities_sum_to_one_for_any_context():
    classes = np.arange(90) % 3 == 0
    models = fit_class_models(
        tokens(*map(remark, range(90), classes.tolist())), classes
    )
    words = np.append(models.words, np.uint64(12345))
    for context in [*words[:20], *tokens(*INSULTS).values, words[-1]]:
        totals = models.probabilities(np.full(len(words), context), words).sum(axis=0)
        assert totals == pytest.approx([1, 1], abs=1e-4)


def test_rare_ngrams_use_shared_kneser_ney_estimate():
    models = fit_class_models(tokens("x a b", "y a b", "z a c"), np.array([0, 1, 0]))
    a, b = tokens("a b").values[:2]
    # Ten distinct bigrams over seven words, plus one for the unknown word.
    continuation = (1 - DISCOUNT) / 11 + (7 * DISCOUNT + 1) / 11 / 8
    expected = (2 - DISCOUNT) / 3 + 2 * DISCOUNT / 3 * continuation
    assert models.probabilities(np.array([a]), np.array([b]))[0] == pytest.approx(
        [expected] * 2
    )


def test_word_repeated_in_single_document_does_not_signal_toxicity():
    texts = [remark(n, n % 2 == 0) for n in range(200)]
    texts[0] = " weather ".join(VOCABULARY)
    models = fit_class_models(tokens(*texts), np.arange(200) % 2 == 0)
    words = tokens(f"weather {INSULTS[0]}").values[:2]
    non_toxic_probs, toxic_probs = models.probabilities(
        np.full(2, 12345, np.uint64), words
    ).T
    repeated_word_ratio, insult_ratio = toxic_probs / non_toxic_probs
    assert repeated_word_ratio < 1.1 and insult_ratio > 5


@given(
    st.lists(st.lists(st.integers(-9, 9), min_size=1), max_size=5), st.integers(1, 6)
)
def test_max_window_sums_match_brute_force(lists, width):
    numbers = RaggedArray.of_lists(pa.array(lists, pa.list_(pa.int64())))
    expected = [
        max(sum(row[i : i + width]) for i in range(max(len(row) - width, 0) + 1))
        for row in lists
    ]
    assert (
        max_window_sums(numbers, np.minimum(numbers.lengths, width)).tolist()
        == expected
    )


def test_detects_toxic_span_anywhere_in_long_text(model):
    benign = remark(970, False, 20_000)
    toxic = " ".join([remark(971, True, 120), *INSULTS * 4])
    texts = [
        f"{toxic} {benign}",
        f"{benign} {toxic} {benign}",
        f"{benign} {toxic}",
        benign,
    ]
    assert (model.score(pa.array(texts)) > 0.5).tolist() == [True, True, True, False]


def test_score_is_independent_of_batch(model):
    texts = [remark(980, True, 5000), remark(981, False, 700), remark(982, False, 3)]
    unbatched_scores = [model.score(pa.array([text]))[0] for text in texts]
    assert model.score(pa.array(texts)).tolist() == unbatched_scores


def test_classifies_unseen_texts_of_any_length(spark, model):
    cases = [
        (seed, seed % 2 == 0, size)
        for seed in range(900, 910)
        for size in (45, 400, 30_000)
    ]
    scored = score_toxicity(
        make_documents_df(spark, *(remark(*case) for case in cases)), model
    )
    assert collect_sorted_by_id(scored, "predicted") == [
        int(is_toxic) for _, is_toxic, _ in cases
    ]


def test_score_ignores_case_and_punctuation(spark, model):
    text = remark(950, True)
    scored = score_toxicity(
        make_documents_df(spark, text, text.upper().replace(" ", "!!! ")), model
    )
    first, second = collect_sorted_by_id(scored, "score")
    assert first == second > 0.5


def test_null_and_empty_texts_score_near_class_prior(spark, model):
    scores = collect_sorted_by_id(
        score_toxicity(make_documents_df(spark, None, "", "?!"), model), "score"
    )
    assert len(set(scores)) == 1 and scores[0] == pytest.approx(1 / 6, abs=0.03)
    at_threshold = score_toxicity(
        make_documents_df(spark, ""), model, threshold=scores[0]
    )
    assert collect_sorted_by_id(at_threshold, "predicted") == [1]


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark, model):
    row = (None, remark(960, True), "old", "old")
    docs = frame(spark, f"{DOCUMENT_SCHEMA}, score STRING, predicted STRING", row, row)
    assert (
        rows(score_toxicity(docs, model).select("doc_id", "predicted"))
        == [(None, 1)] * 2
    )


@pytest.mark.parametrize("labels", [[], [(0, 0)]])
def test_model_without_toxic_examples_predicts_non_toxic(spark, labels):
    docs = make_documents_df(spark, "some words")
    degenerate_model = fit_toxicity(docs, frame(spark, LABEL_SCHEMA, *labels))
    assert collect_sorted_by_id(
        score_toxicity(docs, degenerate_model), "score", "predicted"
    ) == [(0.0, 0)]
    assert score_toxicity(make_documents_df(spark), degenerate_model).count() == 0


def test_held_out_precision_and_recall(spark):
    labels = load_table(spark, tables("sf0.1"), "labels")
    held_out_df = (
        toxicity_scores(spark, tables("sf0.1"))
        .filter("held_out")
        .join(labels, "doc_id")
    )
    counts = map(F.sum, [F.expr("predicted * toxic"), "predicted", "toxic"])
    true_positives, predicted_positives, actual_positives = held_out_df.agg(
        *counts
    ).first()
    assert (
        true_positives / predicted_positives > 0.9
        and true_positives / actual_positives > 0.85
    )
