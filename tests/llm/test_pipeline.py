"""Tests for the corpus pipeline, using synthetic documents each stage must filter or retain."""

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tabwright.llm.pieces import resolve_tokenizer_path
from tabwright.llm.queries import TOKENIZER
from tabwright.sources.tables import table_path, write_table
from tests.llm.corpora import collect_sorted_by_id, replace_random_words, random_text
from tests.llm.test_toxicity import remark
from tests.support import frame

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
PASSAGE = random_text(1, 55)
ITEM = random_text(2, 30)

# Pairs of (input text, expected output text). None means the document is dropped.
CASES = [
    (f"  {random_text(3, 80)}\n\n", f"  {random_text(3, 80)}\n\n"),
    (remark(1000, is_toxic=True), None),
    (random_text(4, 200), random_text(4, 200)),
    (random_text(4, 200), None),
    (replace_random_words(random_text(4, 200), 0, 2), None),
    (f"{random_text(5, 70)}\n{PASSAGE}", random_text(5, 70)),
    (f"{PASSAGE} {random_text(6, 70)}", random_text(6, 70)),
    (PASSAGE, None),
    (f"{random_text(7, 70)} {ITEM.upper()}", None),
    ("", ""),
    (random_text(8, 40_000), random_text(8, 40_000)),
]


def make_corpus_df(spark, texts_by_id: dict):
    rows = [
        (doc_id, text, "en", "web", len(text)) for doc_id, text in texts_by_id.items()
    ]
    return frame(spark, SCHEMA, *rows)


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    labels = {doc_id: int(doc_id % 6 == 0) for doc_id in range(100, 340)}
    texts_by_id = {
        doc_id: remark(doc_id, bool(toxic)) for doc_id, toxic in labels.items()
    }
    input_tables = {
        "documents": make_corpus_df(
            spark, texts_by_id | {n: text for n, (text, _) in enumerate(CASES)}
        ),
        "labels": frame(spark, "doc_id BIGINT, toxic INT", *labels.items()),
        "benchmark": frame(spark, "item_id BIGINT, text STRING", (0, ITEM)),
    }
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    for name, df in input_tables.items():
        write_table(df, table_path(data_dir, name))
    return data_dir


def test_pipeline_encodes_only_text_retained_by_all_stages(spark, source):
    reference = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    expected = {
        n: reference.encode(text).ids
        for n, (_, text) in enumerate(CASES)
        if text is not None
    }
    result_df = corpus_pipeline.run(spark, source).filter(F.col("doc_id") < len(CASES))
    assert collect_sorted_by_id(result_df, "doc_id", "n_tokens", "ids") == [
        (n, len(expected[n]), expected[n]) for n in expected
    ]


def test_substring_dedup_updates_n_chars(spark, source):
    docs_df = make_corpus_df(spark, {n: CASES[n][0] for n in (0, 5, 6)})
    deduped_df = corpus_pipeline.cut_repeated_passages(spark, docs_df, source)
    assert collect_sorted_by_id(deduped_df, "text", "n_chars") == [
        (CASES[n][1], len(CASES[n][1])) for n in (0, 5, 6)
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_every_stage_handles_edge_case_rows_and_empty_tables(
    spark, source, name, stage
):
    duplicate_row = (2, "the same row twice", None, None, None)
    docs_df = frame(
        spark,
        SCHEMA,
        (None,) * 5,
        (1, "", "en", "web", 0),
        duplicate_row,
        duplicate_row,
    )
    colliding_columns = (
        "score predicted kept repeats n_removed kept_text contaminated ids".split()
    )
    result_df = stage(
        spark,
        docs_df.withColumns(dict.fromkeys(colliding_columns, F.lit("old"))),
        source,
    )
    assert collect_sorted_by_id(result_df, "doc_id") == (
        [None, 1, 2] if name == "near_dedup" else [None, 1, 2, 2]
    )
    assert result_df.dtypes == docs_df.dtypes or name == "bpe_encoding"
    assert stage(spark, docs_df.limit(0), source).count() == 0
