"""Tests for language identification, using brute-force enumeration and held-out accuracy."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabwright.llm.arrays import RaggedArray
from tabwright.llm.crf import LinearChainCrf
from tabwright.llm.language_id import fit_language_id_model, identify_languages
from tabwright.llm.queries import document_languages
from tabwright.llm.sampling import collect_texts, sample_classes
from tabwright.sources.tables import load_table
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    collect_sorted_by_id,
    make_documents_df,
    random_text,
)
from tests.support import frame, rows, tables

# Synthetic languages with partially overlapping alphabets.
ALPHABETS = {"north": "aeklmnst", "south": "aoubdrsñ", "east": "аеиклмнт"}
LABELLED_SCHEMA = "text STRING, lang STRING"


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (random_text(n, 60, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for n in range(15)
    ]
    edge_cases = [(None, "north"), ("123", "digits"), ("abc", None), examples[0]]
    return fit_language_id_model(
        frame(spark, LABELLED_SCHEMA, *examples, *edge_cases), steps=60
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    scores = RaggedArray.of_lengths(rng.normal(size=(10, 3)), [4, 0, 1, 5])
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((10, 3))
    transition_counts = np.zeros((3, 3))
    for row, length in enumerate(scores.lengths):
        paths = [
            np.array(path, int) for path in itertools.product(range(3), repeat=length)
        ]
        positions = np.arange(length)
        path_scores = [
            scores[row][positions, p].sum() + transitions[p[:-1], p[1:]].sum()
            for p in paths
        ]
        weights = np.exp(path_scores)
        for path, prob in zip(paths, weights / weights.sum()):
            marginals[scores.offsets[row] + positions, path] += prob
            np.add.at(transition_counts, (path[:-1], path[1:]), prob)
    actual = LinearChainCrf(np.zeros((3, 0)), transitions).forward_backward(scores)
    assert np.allclose(actual[0], marginals) and np.allclose(
        actual[1], transition_counts
    )


def test_trained_model_favours_self_transitions(model):
    assert model.languages == sorted(ALPHABETS)
    assert model.crf.transitions.argmax(axis=1).tolist() == [0, 1, 2]


def test_detects_language_span_boundaries(spark, model):
    segments = [("north", 30), ("east", 8), ("south", 12)]
    text = ", ".join(
        random_text(99, length, ALPHABETS[lang]) for lang, length in segments
    )
    result = identify_languages(make_documents_df(spark, text), model).first()
    assert list(map(tuple, result.spans)) == [
        (0, 30, "north"),
        (30, 8, "east"),
        (38, 12, "south"),
    ]
    assert (result.lang_pred, result.score) == ("north", pytest.approx(0.6, abs=0.03))


def test_long_text_is_classified_without_truncation(spark, model):
    text = (
        random_text(1, 20_000, ALPHABETS["north"])
        + " "
        + random_text(2, 40_000, ALPHABETS["south"])
    )
    assert collect_sorted_by_id(
        identify_languages(make_documents_df(spark, text), model), "lang_pred"
    ) == ["south"]


def test_texts_without_letters_are_undetermined(spark, model):
    result_df = identify_languages(
        make_documents_df(spark, None, "", " \n", "12 ½ — €", "́"), model
    )
    assert (
        collect_sorted_by_id(result_df, "lang_pred", "score", "spans")
        == [("und", 0.0, [])] * 5
    )


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark, model):
    row = (None, random_text(5, 9, ALPHABETS["east"]), "old", 7)
    docs_df = frame(spark, f"{DOCUMENT_SCHEMA}, score STRING, `a.b` INT", row, row)
    result_df = identify_languages(docs_df, model)
    assert result_df.columns == ["doc_id", "text", "a.b", "lang_pred", "score", "spans"]
    assert (
        rows(result_df.select("doc_id", "`a.b`", "lang_pred"))
        == [(None, 7, "east")] * 2
    )


def test_handles_empty_tables(spark, model):
    assert identify_languages(make_documents_df(spark), model).count() == 0
    empty_model = fit_language_id_model(frame(spark, LABELLED_SCHEMA))
    assert collect_sorted_by_id(
        identify_languages(make_documents_df(spark, "word"), empty_model), "lang_pred"
    ) == ["und"]


def test_stratified_sample_is_bounded_balanced_and_deterministic(spark):
    label = F.when(F.col("id") < 3, "rare").otherwise("common").alias("label")
    texts_df = spark.range(5000).select(label, F.lpad("id", 100, "x").alias("text"))
    samples = [
        collect_texts(sample_classes(df, F.col("text"), 100), 2000).to_pylist()
        for df in (texts_df, texts_df.repartition(3))
    ]
    assert samples[0] == samples[1]
    assert [row["label"] for row in samples[0]] == ["common"] * 10 + ["rare"] * 3


def test_held_out_accuracy(spark):
    ground_truth_df = load_table(spark, tables("sf0.01"), "documents")
    result_df = (
        document_languages(spark, tables("sf0.01"))
        .filter("held_out")
        .join(ground_truth_df, "doc_id")
    )
    assert result_df.agg(F.avg(F.expr("int(lang = lang_pred)"))).first()[0] > 0.97
