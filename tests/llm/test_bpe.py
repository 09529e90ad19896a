"""Tests for streaming BPE encoding and decoding, against tokenizers and a naive merge loop."""

import hashlib
import json
import random
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tabwright.errors import ConfigurationError
from tabwright.llm.arrays import RaggedArray
from tabwright.llm.bpe import BpeDecoder, BpeEncoder, decode_bpe, encode_bpe
from tabwright.llm.pieces import DocumentEncoder, TokenizerSpec, resolve_tokenizer_path
from tabwright.llm.queries import TOKENIZER, bpe_round_trip
from tabwright.llm.transducer import MergeTransducer, required_lookahead
from tabwright.sources.tables import load_table
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    collect_sorted_by_id,
    make_documents_df,
    random_text,
)
from tests.support import frame, rows, tables

FRAGMENTS = [
    *"aAsSté1²'.,<|>=! \t\n\r\x00\x1c\x85\xa0̸́    　ΣİßǅЁ語🙂",
    *[
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "'ll",
        "'re",
        "the",
        "ΟΔΟΣ",
        "  ",
    ],
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(
    max_size=30
)


def reference_bpe_merge(word: str, merges: list[tuple[str, str]]) -> list[str]:
    tokens = list(word)
    while candidates := [
        (merges.index(pair), pos)
        for pos, pair in enumerate(pairwise(tokens))
        if pair in merges
    ]:
        _, pos = min(candidates)
        tokens[pos : pos + 2] = [tokens[pos] + tokens[pos + 1]]
    return tokens


def apply_transducer(
    words: list[str], merges: list[tuple[str, str]]
) -> list[list[str]]:
    vocab = [*"abcdefgh", *map("".join, merges)]
    transducer = MergeTransducer({token: n for n, token in enumerate(vocab)}, merges)
    code_points = np.array([ord(char) for word in words for char in word], int)
    ids = transducer.encode(RaggedArray.of_lengths(code_points, list(map(len, words))))
    return [[vocab[n] for n in ids[row]] for row in range(len(words))]


@pytest.fixture(scope="module")
def codecs(tokenizer_path):
    under_test = (
        BpeEncoder(tokenizer_path),
        BpeDecoder(tokenizer_path),
        DocumentEncoder(tokenizer_path, 2),
    )
    return Tokenizer.from_file(tokenizer_path), *under_test


@pytest.mark.parametrize("seed", range(25))
def test_transducer_matches_reference_on_words_longer_than_window(seed):
    rng = random.Random(seed)
    tokens = list("abc")
    merges = []
    while len(merges) < 10:
        pair = rng.choice(tokens), rng.choice(tokens)
        if "".join(pair) not in tokens and len("".join(pair)) < 5:
            merges.append(pair)
            tokens.append("".join(pair))
    words = [
        "",
        "a" * 301,
        *("".join(rng.choices(tokens, k=k)) for k in (1, 40, 120, 200)),
    ]
    assert apply_transducer(words, merges) == [
        reference_bpe_merge(word, merges) for word in words
    ]


def test_lookahead_covers_longest_merge_chain():
    chain = [
        ("g", "h"),
        ("f", "g"),
        ("e", "f"),
        ("d", "e"),
        ("c", "d"),
        ("b", "c"),
        ("a", "b"),
    ]
    assert required_lookahead(chain) == 7 and required_lookahead(chain[::-1]) == 1
    words = ["h" * shift + "abcdefgh" * 9 for shift in range(9)]
    assert apply_transducer(words, chain) == [
        reference_bpe_merge(word, chain) for word in words
    ]


def test_rejects_merge_rule_using_token_defined_later():
    with pytest.raises(ConfigurationError):
        required_lookahead([("ab", "a"), ("a", "b")])


def test_rejects_tokenizer_that_cannot_split_at_word_boundaries(tmp_path):
    config = json.loads(
        Path(resolve_tokenizer_path(TOKENIZER)).read_text(encoding="utf-8")
    )
    config["normalizer"] = {"type": "Prepend", "prepend": "x"}
    (tmp_path / "t.json").write_text(json.dumps(config))
    with pytest.raises(ConfigurationError):
        TokenizerSpec(str(tmp_path / "t.json"))


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, max_size=5))
def test_encode_and_decode_match_reference_tokenizer(codecs, texts):
    reference, encoder, decoder, document_encoder = codecs
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    ids = encoder.encode(pa.array(texts, pa.string())).to_lists()
    assert ids.to_pylist() == expected
    ids_with_eos = document_encoder.encode(pa.array(texts, pa.string())).to_lists()
    assert ids_with_eos.to_pylist() == [[*row, 2] for row in expected]
    assert decoder.decode(ids).to_pylist() == [
        reference.decode(row, False) for row in expected
    ]


def test_encodes_very_long_words(codecs):
    reference, encoder, *_ = codecs
    texts = [
        random_text(1, 4000).replace(" ", ""),
        "a" * 9001,
        "!" * 5000,
        "語é" * 2000,
        "ha" * 3000,
    ]
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(pa.array(texts)).to_lists().to_pylist() == expected
    assert encoder.transducer.window < 1000


@settings(deadline=None)
@given(st.lists(st.integers(0, 400) | st.integers(49_000, 51_000), max_size=12))
def test_streaming_decode_matches_batch_decode_for_arbitrary_ids(codecs, ids):
    reference, _, decoder, _ = codecs
    assert "".join(decoder.stream(np.array([n]) for n in ids)) == reference.decode(
        ids, False
    )


def test_byte_level_round_trip_of_edge_case_rows(spark):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    texts = ["", " é\n\n語🙂 ", random_text(3, 80_000)]
    decoded_df = decode_bpe(
        encode_bpe(make_documents_df(spark, None, *texts), path), path
    )
    assert collect_sorted_by_id(decoded_df, "decoded") == ["", *texts]


def test_readable_decoding_restores_words(spark):
    path = resolve_tokenizer_path(TOKENIZER)
    decoded_df = decode_bpe(
        encode_bpe(make_documents_df(spark, "Añejo  CAFÉ 語"), path),
        path,
        readable=True,
    )
    assert collect_sorted_by_id(decoded_df, "decoded") == ["añejo café 語 "]


def test_handles_null_ids_column_collisions_duplicates_and_empty_input(spark):
    path = resolve_tokenizer_path(TOKENIZER)
    row = (None, "a", "old", "old")
    docs_df = frame(spark, f"{DOCUMENT_SCHEMA}, ids STRING, decoded STRING", row, row)
    assert (
        rows(decode_bpe(encode_bpe(docs_df, path), path))
        == [(None, "a", [320], "a</w>")] * 2
    )
    edge_cases_df = frame(spark, "ids ARRAY<INT>", None, [], [None, -5, 320, 10**6])
    assert [row.decoded for row in decode_bpe(edge_cases_df, path).collect()] == [
        "",
        "",
        "a</w>",
    ]
    assert decode_bpe(encode_bpe(make_documents_df(spark), path), path).count() == 0


def test_query_matches_reference_tokenizer(spark):
    reference = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    expected = []
    for text in collect_sorted_by_id(
        load_table(spark, tables("sf0.001"), "documents"), "text"
    ):
        ids = reference.encode(text, add_special_tokens=False).ids
        outputs = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (len(ids), *(hashlib.sha256(part.encode()).hexdigest() for part in outputs))
        )
    result_df = bpe_round_trip(spark, tables("sf0.001"))
    assert (
        collect_sorted_by_id(result_df, "n_tokens", "ids_sha256", "decoded_sha256")
        == expected
    )
