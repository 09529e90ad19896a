"""Tests for the array, batching and storage helpers shared by the corpus operators."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tabwright.llm.arrays import KarpRabin, RaggedArray, splitmix64
from tabwright.llm.batches import rebatch_by_bytes
from tabwright.llm.parcels import pack_payloads, unpack_payloads
from tabwright.llm.storage import delete_materialized, new_file, open_file, materialize
from tabwright.llm.words import split_normalized_words, split_words
from tabwright.sources.files import exists
from tests.llm.corpora import words_of

TEXTS = st.lists(st.none() | st.text("ab\x00é  \t\n\x0b\x1c", max_size=150), max_size=6)


@given(TEXTS)
def test_split_words_matches_regex_and_hashes_without_collisions(texts):
    words = split_words(pa.array(["before", *texts], pa.string())[1:])
    expected = [word for text in texts for word in words_of(text)]
    assert [word.decode() for word in words.strings().to_pylist()] == expected
    hashes = words.hashes()
    assert hashes.lengths.tolist() == [len(words_of(text)) for text in texts]
    assert (
        len(set(zip(expected, hashes.values)))
        == len(set(expected))
        == len(set(hashes.values))
    )


def test_long_word_hash_depends_on_every_byte():
    variants = ["x" * pos + "y" + "x" * (199 - pos) for pos in range(200)]
    assert len(set(split_words(pa.array(variants)).hashes().values)) == 200


def test_normalization_lowercases_and_strips_unicode_punctuation():
    actual = (
        split_normalized_words(pa.array(["«Élan», ПРИВЕТ—x2!"])).strings().to_pylist()
    )
    assert [word.decode() for word in actual] == ["élan", "привет", "x2"]


@given(st.lists(st.integers(1, 3), max_size=40), st.integers(1, 6))
def test_rolling_hashes_equal_iff_windows_equal(values, width):
    hashes = KarpRabin(splitmix64(np.array(values, np.uint64))).windows(width)
    windows = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


@given(st.lists(st.lists(st.integers(-9, 9), max_size=4), max_size=6))
def test_ragged_array_matches_nested_lists(lists):
    ragged = RaggedArray.of_lists(pa.array(lists, pa.list_(pa.int64())))
    assert ragged.sums().tolist() == list(map(sum, lists))
    assert (
        ragged.take(np.arange(len(lists))[::-1]).to_lists().to_pylist() == lists[::-1]
    )


def test_payload_round_trip_preserves_values_and_dtypes():
    arrays = [
        np.array([-1, 2**62]),
        np.zeros(0, np.int32),
        np.array([True]),
        np.float32([0.5, 9]),
    ]
    for original, unpacked in zip(
        arrays, *unpack_payloads(pa.array(pack_payloads([arrays]))), strict=True
    ):
        assert (
            original.dtype == unpacked.dtype and original.tolist() == unpacked.tolist()
        )


def test_rebatch_splits_and_merges_batches_without_dropping_rows():
    texts = ["x" * size for size in (10, 5000, 0, 700, 700, 700, 3)]
    input_batches = [pa.record_batch({"text": part}) for part in (texts[:4], texts[4:])]
    rebatched = [
        batch["text"].to_pylist()
        for batch in rebatch_by_bytes(input_batches, max_bytes=2000)
    ]
    assert rebatched == [texts[:2], texts[2:5], texts[5:]]


def test_new_file_writes_atomically(tmp_path):
    path = f"file:{tmp_path}/with space/ids.bin"
    with pytest.raises(KeyboardInterrupt), new_file(path) as file:
        file.write(b"half")
        raise KeyboardInterrupt
    assert not (tmp_path / "with space" / "ids.bin").exists()
    with new_file(path) as file:
        file.write(b"whole")
    assert open_file(path).read() == b"whole"


def test_delete_materialized_leaves_external_tables_intact(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "theirs"))
    external_df = spark.read.parquet(str(tmp_path / "theirs"))
    materialized_df = materialize(external_df, "copy")
    materialized_file = materialized_df.inputFiles()[0]
    delete_materialized(external_df, materialized_df)
    assert external_df.count() == 3 and not exists(spark, materialized_file)
