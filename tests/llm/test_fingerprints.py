"""Tests for the algebraic properties of the multiset fingerprint."""

import pytest
from pyspark.sql import functions as F

from tabwright.llm.fingerprints import (
    FINGERPRINT_DIM,
    delete_paragraphs,
    compute_fingerprint,
    fingerprint_documents,
    from_hex,
    insert_paragraphs,
    tanimoto_similarity,
    to_hex,
)
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    collect_sorted_by_id,
    make_documents_df,
    random_text,
)
from tests.support import evaluate_expression, frame, physical_plan, rows

PAIR_SCHEMA = "a STRING, b STRING"


def make_lines(start: int, stop: int) -> str:
    return "\n".join(random_text(n, 4) for n in range(start, stop))


def test_fingerprints_equal_iff_paragraph_multisets_equal(spark):
    texts = [
        "a\nb",
        "b\r\n\na\n",
        "a\nb\na",
        "a b",
        "ab",
        "A\nb",
        "a \nb",
        "a\na",
        "b\nb",
    ]
    texts += ["", None]
    actual = collect_sorted_by_id(
        fingerprint_documents(make_documents_df(spark, *texts)), "fingerprint"
    )
    multisets = [
        tuple(sorted(filter(None, (text or "").splitlines()))) for text in texts
    ]
    assert len(set(zip(actual, multisets))) == len(set(actual)) == len(set(multisets))
    assert actual[-1] == "0" * 8 * FINGERPRINT_DIM and set(map(len, actual)) == {
        8 * FINGERPRINT_DIM
    }


def test_incremental_insert_and_delete_match_full_recompute(spark):
    deserialized = from_hex(to_hex(compute_fingerprint("a")))
    combined = compute_fingerprint(F.concat_ws("\n", "b", "a"))
    invariant = (insert_paragraphs(deserialized, "b") == combined) & (
        delete_paragraphs(combined, "b") == deserialized
    )
    cases = [
        ("x\ny", "y\nz"),
        ("", "x"),
        ("x", None),
        (make_lines(0, 20_000), make_lines(5, 9)),
    ]
    assert evaluate_expression(spark, invariant, PAIR_SCHEMA, *cases) == [True] * 4


def test_lanes_wrap_around_on_overflow(spark):
    at_limits = from_hex(
        F.lit("7fffffff" * (FINGERPRINT_DIM // 2) + "80000000" * (FINGERPRINT_DIM // 2))
    )
    updated = insert_paragraphs(at_limits, "a")
    invariant = (from_hex(to_hex(updated)) == updated) & (
        delete_paragraphs(updated, "a") == at_limits
    )
    assert evaluate_expression(spark, invariant, "a STRING", "x") == [True]


def test_tanimoto_similarity_estimates_paragraph_overlap(spark):
    cases = [
        (make_lines(0, 90), make_lines(shift, 90 + shift)) for shift in (0, 10, 45, 90)
    ]
    similarity = tanimoto_similarity(compute_fingerprint("a"), compute_fingerprint("b"))
    actual = evaluate_expression(
        spark, similarity, PAIR_SCHEMA, *cases, ("", None), ("", "x")
    )
    assert actual == pytest.approx([1, 0.8, 1 / 3, 0, 1, 0], abs=0.2)
    assert actual[0] == actual[4] == 1 and actual[5] == 0


def test_handles_edge_case_rows_without_python_udf_or_shuffle(spark):
    docs_df = frame(
        spark, f"{DOCUMENT_SCHEMA}, fingerprint INT", (None, "a", 1), (None, "a", 2)
    )
    result_df = fingerprint_documents(docs_df.checkpoint())
    first, second = rows(result_df)
    assert first == second and result_df.columns == docs_df.columns
    assert not any(
        node in physical_plan(result_df) for node in ("Python", "Arrow", "Exchange")
    )
    assert fingerprint_documents(make_documents_df(spark)).count() == 0
