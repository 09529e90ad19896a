"""Tests for the corpus jobs, invoked through their CLI within the test Spark session."""

import json
import uuid

import numpy as np
import pytest

from tabwright.llm import jobs
from tabwright.llm.pieces import resolve_tokenizer_path
from tabwright.sources.tables import scan_table, write_table
from tests.llm.corpora import (
    collect_sorted_by_id,
    make_documents_df,
    replace_random_words,
    random_text,
)
from tests.llm.test_toxicity import LABEL_SCHEMA, remark
from tests.support import frame, rows


@pytest.fixture
def stored(tmp_path):
    def write_temp_table(df) -> str:
        path = str(tmp_path / uuid.uuid4().hex)
        write_table(df.coalesce(1), path)
        return path

    return write_temp_table


@pytest.fixture
def result_of(spark, tmp_path):
    def run_job(*args: str):
        path = str(tmp_path / f"{uuid.uuid4().hex}.parquet")
        assert jobs.main([*args, "--save", path]) == 0
        return scan_table(spark, path)

    return run_job


@pytest.mark.parametrize("command", [[], *([name] for name in jobs.JOBS)], ids=" ".join)
def test_every_job_has_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        jobs.main([*command, "--help"])
    assert "usage: tabwright.llm" in capsys.readouterr().out


def test_languages_job_trains_on_separate_table(spark, stored, result_of):
    alphabets = {"low": "abcdef", "high": "uvwxyz"}
    examples = [
        (random_text(n, 40, alphabets[lang]), lang)
        for lang in alphabets
        for n in range(10)
    ]
    docs_path = stored(
        make_documents_df(
            spark, *(random_text(99, 20, letters) for letters in alphabets.values())
        )
    )
    train_path = stored(frame(spark, "text STRING, lang STRING", *examples))
    assert collect_sorted_by_id(
        result_of("languages", docs_path, train_path), "lang_pred"
    ) == list(alphabets)


def test_toxicity_job_trains_on_separate_table(spark, stored, result_of):
    train_path = stored(
        make_documents_df(spark, *(remark(n, n % 6 == 0) for n in range(240)))
    )
    labels_path = stored(
        frame(spark, LABEL_SCHEMA, *((n, int(n % 6 == 0)) for n in range(240)))
    )
    docs_path = stored(make_documents_df(spark, remark(900, False), remark(901, True)))
    scored_df = result_of(
        "toxicity",
        docs_path,
        labels_path,
        "--examples",
        train_path,
        "--threshold",
        "0.5",
    )
    assert collect_sorted_by_id(scored_df, "predicted") == [0, 1]


def test_perplexity_job_excludes_training_documents_from_output(
    spark, stored, result_of
):
    train_path = stored(make_documents_df(spark, *[random_text(1, 30)] * 3))
    docs_path = stored(
        make_documents_df(
            spark, random_text(1, 30), " ".join(random_text(1, 30).split()[::-1])
        )
    )
    seen_perplexity, reversed_perplexity = collect_sorted_by_id(
        result_of("perplexity", docs_path, train_path), "perplexity"
    )
    assert seen_perplexity < reversed_perplexity


def test_dedup_fingerprint_and_decontamination_jobs(spark, stored, result_of):
    text = random_text(1, 200)
    other_text = random_text(2, 30)
    docs_path = stored(
        make_documents_df(
            spark, text, text, replace_random_words(text, 0, 1), other_text
        )
    )
    assert collect_sorted_by_id(
        result_of("drop-near-duplicates", docs_path), "doc_id"
    ) == [0, 3]
    assert collect_sorted_by_id(
        result_of("cut-repeats", docs_path, "--window", "200"), "n_removed"
    ) == [200, 200, 0, 0]
    assert (
        len(
            set(
                collect_sorted_by_id(result_of("fingerprint", docs_path), "fingerprint")
            )
        )
        == 3
    )
    benchmark_path = stored(
        frame(spark, "item_id BIGINT, text STRING", (7, other_text))
    )
    assert collect_sorted_by_id(
        result_of("find-leaks", docs_path, benchmark_path), "leaks.item_id"
    ) == [[], [], [], [7]]


def test_encoding_and_token_file_jobs_round_trip(
    spark, stored, result_of, tmp_path, capsys
):
    texts = [random_text(1, 20), ""]
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json")
    eos_id = 50256
    docs_path = stored(make_documents_df(spark, *texts))
    corpus_path = str(tmp_path / "corpus")
    encoded_df = result_of("encode", docs_path, tokenizer_path)
    assert (
        collect_sorted_by_id(
            result_of("decode", stored(encoded_df), tokenizer_path), "decoded"
        )
        == texts
    )

    ids_with_eos = [[*ids, eos_id] for ids in collect_sorted_by_id(encoded_df, "ids")]
    assert (
        jobs.main(
            ["write-records", docs_path, tokenizer_path, str(eos_id), corpus_path]
        )
        == 0
    )
    assert json.loads(capsys.readouterr().out) == {
        "records": 2,
        "tokens": sum(map(len, ids_with_eos)),
    }
    assert (
        collect_sorted_by_id(result_of("shuffle-records", corpus_path, "1"), "ids")
        == ids_with_eos
    )

    np.concatenate(ids_with_eos).astype("<u2").tofile(tmp_path / "flat.bin")
    counts_df = result_of(
        "count-tokens", str(tmp_path / "flat.bin"), str(eos_id)
    ).orderBy("ordinal")
    assert rows(counts_df.select("n_tokens")) == [
        (len(ids) - 1,) for ids in ids_with_eos
    ]
