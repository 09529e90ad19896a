"""Round-trip tests for token records, and separator scan tests against a reference split."""

import itertools
import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tabwright.errors import DataError, MissingInputError
from tabwright.llm.pieces import DocumentEncoder, resolve_tokenizer_path
from tabwright.llm.queries import END_ID, TOKENIZER, token_records
from tabwright.llm.token_counts import count_tokens
from tabwright.llm.token_records import (
    encode_record,
    read_record,
    read_records,
    read_shuffled,
    write_records,
)
from tabwright.sources.tables import load_table
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    collect_sorted_by_id,
    make_documents_df,
    random_text,
)
from tests.support import assert_same_rows, frame, rows, tables


@pytest.fixture(scope="module")
def encoder():
    return DocumentEncoder(resolve_tokenizer_path(TOKENIZER), END_ID)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END_ID,
    ]


def test_record_binary_layout():
    def masked_crc(data: bytes) -> bytes:
        bits = f"{zlib.crc32(data):032b}"
        return struct.pack("<I", (int(bits[-15:] + bits[:-15], 2) + 0xA282EAD8) % 2**32)

    length = struct.pack("<Q", 14)
    payload = struct.pack("<q?BHH", -7, False, 2, 1, 65535)
    expected = length + masked_crc(length) + payload + masked_crc(payload)
    assert encode_record(-7, np.array([1, 65535], "<u2")) == expected


def test_read_record_detects_corruption_and_truncation():
    record = encode_record(7, np.array([5, 70_000], "<u4"))
    assert read_record(pa.BufferReader(record))[1].tolist() == [5, 70_000]
    for i in range(len(record)):
        # Simulate truncation and a bit flip at this offset.
        for corrupted in (
            record[:i],
            record[:i] + bytes([record[i] ^ 4]) + record[i + 1 :],
        ):
            with pytest.raises(DataError):
                read_record(pa.BufferReader(corrupted))


def test_edge_case_rows_round_trip_in_order(
    spark, tmp_path, encoder, ids_of, either_plan
):
    texts = [(None, "no id"), (-3, None), (1, ""), (2, "a # b #!"), (2, "a # b #!")]
    texts += [
        (5, random_text(1, 50_000)),
        *((n, random_text(n, n)) for n in range(6, 40)),
    ]
    docs = frame(
        spark,
        f"{DOCUMENT_SCHEMA}, salt INT, file INT",
        *((*row, 1, 1) for row in texts[::-1]),
    )
    write_records(docs, str(tmp_path), encoder)
    ids = [ids_of(text) for _, text in texts]
    starts = itertools.accumulate(map(len, ids), initial=0)
    expected = [
        (doc_id, start, row) for (doc_id, _), start, row in zip(texts, starts, ids)
    ]
    assert rows(read_records(spark, str(tmp_path)).orderBy("start")) == expected


def test_read_shuffled_returns_each_record_once_in_seeded_order(
    spark, tmp_path, encoder, ids_of
):
    texts = [random_text(n, 5) for n in range(40)]
    write_records(make_documents_df(spark, *texts), str(tmp_path), encoder)
    first, rerun, reseeded = (
        rows(read_shuffled(spark, str(tmp_path), seed)) for seed in (1, 1, 2)
    )
    assert first == rerun != reseeded
    assert (
        sorted(first)
        == sorted(reseeded)
        == list(enumerate(map(ids_of, texts)))
        != first
    )


def test_task_retry_does_not_drop_or_duplicate_records(spark, tmp_path, ids_of):
    if "," not in spark.sparkContext.master:
        pytest.skip("a session that was already running allows no retries")

    class FlakyEncoder(DocumentEncoder):
        def encode(self, texts):
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("a failure made up for the test")
            return super().encode(texts)

    texts = [random_text(n, 5) for n in range(9)]
    flaky_encoder = FlakyEncoder(resolve_tokenizer_path(TOKENIZER), END_ID)
    write_records(make_documents_df(spark, *texts), str(tmp_path), flaky_encoder)
    assert collect_sorted_by_id(read_records(spark, str(tmp_path)), "ids") == list(
        map(ids_of, texts)
    )


def test_read_records_uses_only_latest_index(spark, tmp_path, encoder):
    with pytest.raises(MissingInputError):
        read_records(spark, str(tmp_path))
    for texts in (["a", "b", "c"], ["d"], []):
        write_records(make_documents_df(spark, *texts), str(tmp_path), encoder)
        assert read_records(spark, str(tmp_path)).count() == len(texts)


def test_token_records_query_matches_reference_tokenizer(spark, ids_of):
    texts = collect_sorted_by_id(
        load_table(spark, tables("sf0.001"), "documents"), "text"
    )
    ids = [np.array(ids_of(text), "<u4") for text in texts]
    starts = itertools.accumulate(map(len, ids), initial=0)
    expected = [(start, len(row), zlib.crc32(row)) for start, row in zip(starts, ids)]
    records_df = token_records(spark, tables("sf0.001"))
    assert (
        collect_sorted_by_id(records_df, "start", "n_tokens", "ids_crc32") == expected
    )


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1), ("<u2", 7), (">u4", 10_000)]
)
def test_count_tokens_handles_documents_spanning_blocks(
    spark, tmp_path, dtype, block_tokens
):
    files = {
        "random": np.random.default_rng(0).integers(0, 12, 400).tolist(),
        "one long": [5] * 300 + [9],
        "empty documents": [9, 9, 1, 9, 9],
        "open 100%": [1, 9, 2, 3],
        "no separator": [2304, 0, 2304],
        "nothing": [],
    }
    expected = []
    for name, ids in files.items():
        np.array(ids, dtype).tofile(tmp_path / name)
        ends = [i for i, token in enumerate(ids) if token == 9]
        ends += [len(ids)] if ids and ids[-1] != 9 else []
        for ordinal, (prev_end, end) in enumerate(zip([-1, *ends], ends)):
            expected.append(
                (name, ordinal, prev_end + 1, end - prev_end - 1, end < len(ids))
            )
    actual = rows(count_tokens(spark, str(tmp_path), 9, dtype, block_tokens))
    assert_same_rows(
        [(file.rpartition("/")[2], *rest) for file, *rest in actual], expected
    )


def test_count_tokens_with_empty_missing_and_truncated_input(spark, tmp_path):
    assert count_tokens(spark, str(tmp_path), 9).count() == 0
    with pytest.raises(MissingInputError):
        count_tokens(spark, str(tmp_path / "absent"), 9)
    (tmp_path / "cut").write_bytes(b"\x01\x00\x09")
    with pytest.raises(PythonException, match="ends within an id"):
        count_tokens(spark, str(tmp_path), 9)
