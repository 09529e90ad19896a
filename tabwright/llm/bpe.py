"""Byte-pair encoding (BPE) and decoding, each in a single scan with no shuffle.

Normalization and pre-tokenization follow the rules in the tokenizer file. All merges are applied by
the streaming transducer, and decoding uses an incremental UTF-8 decoder.
"""

import codecs
import json
import re
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabwright.errors import ConfigurationError
from tabwright.llm.arrays import RaggedArray
from tabwright.llm.batches import append_columns
from tabwright.llm.pieces import PieceCache, TokenizerSpec
from tabwright.llm.transducer import MergeTransducer

# Byte-level vocabularies map these bytes to themselves, and the rest to code points from U+0100 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODEPOINT_TO_BYTE = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), start=0x100)
)

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_IDS_PER_STEP = 65_536


class BpeEncoder:
    """Encodes text as token ids using a byte-level BPE tokenizer file. Adds no special tokens."""

    def __init__(self, tokenizer_path: str) -> None:
        self._spec = TokenizerSpec(tokenizer_path)
        config = json.loads(self._spec.source)
        model = config["model"]
        is_byte_level = "ByteLevel" in json.dumps(config["pre_tokenizer"])
        if (
            model["type"] != "BPE"
            or not is_byte_level
            or any(map(model.get, _UNSUPPORTED_OPTIONS))
        ):
            raise ConfigurationError(
                f"{tokenizer_path} is not a plain byte-level BPE tokenizer"
            )
        merges = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        ]
        self.transducer = MergeTransducer(
            model["vocab"], merges, model["end_of_word_suffix"] or ""
        )
        tokenizer = self._spec.load()
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = map(re.escape, sorted(self._added, key=len, reverse=True))
        self._added_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return one row of token ids per text."""
        return self._memo.encode(texts)

    @cached_property
    def _memo(self) -> PieceCache:
        return PieceCache(self._spec, self._encode_pieces)

    def _encode_pieces(self, pieces: pa.Array) -> RaggedArray:
        """Encode pieces, using empty words as placeholders for added tokens until after merging."""
        normalize = str if self._normalizer is None else self._normalizer.normalize_str
        pre_tokenize = self._splitter.pre_tokenize_str
        words, piece_offsets, added_ids = [], [0], {}
        for piece in pieces.to_pylist():
            for part in self._added_pattern.split(piece):
                if part in self._added:
                    added_ids[len(words)] = self._added[part]
                    words.append("")
                else:
                    words += [word for word, _ in pre_tokenize(normalize(part))]
            piece_offsets.append(len(words))

        codepoints = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        merged = self.transducer.encode(
            RaggedArray.of_lengths(codepoints, list(map(len, words)))
        )
        added_indices = np.fromiter(added_ids, np.int64)
        lengths = merged.lengths
        lengths[added_indices] = 1
        ids = np.insert(
            merged.values, merged.offsets[added_indices], list(added_ids.values())
        )
        return RaggedArray.of_lengths(ids.astype(np.int32), lengths).merge_rows(
            np.array(piece_offsets)
        )


class BpeDecoder:
    """Decodes token ids to text using a tokenizer file.

    If the file defines no decoder, the raw vocabulary tokens are joined with spaces. With
    `readable`, tokens are always decoded to their bytes, and end-of-word suffixes become spaces.
    """

    def __init__(self, tokenizer_path: str, *, readable: bool = False) -> None:
        config = json.loads(TokenizerSpec(tokenizer_path).source)
        if config["decoder"] and config["decoder"]["type"] != "ByteLevel":
            raise ConfigurationError(f"{tokenizer_path} has no byte-level decoder")
        use_raw_tokens = not (readable or config["decoder"])
        word_suffix = config["model"]["end_of_word_suffix"] if readable else None
        self._separator = b" " if use_raw_tokens else b""

        def token_to_bytes(token: str) -> bytes:
            if use_raw_tokens:
                return token.encode()
            if word_suffix and token.endswith(word_suffix):
                token = token.removesuffix(word_suffix) + " "
            return token.translate(_CODEPOINT_TO_BYTE).encode("latin-1")

        bytes_by_id = {
            token_id: token_to_bytes(token)
            for token, token_id in config["model"]["vocab"].items()
        }
        bytes_by_id |= {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        lookup_table = [
            self._separator + bytes_by_id[i] if i in bytes_by_id else b""
            for i in range(max(bytes_by_id) + 2)
        ]
        self._bytes = pa.array(lookup_table, pa.large_binary())

    def stream(self, chunks: Iterable[np.ndarray]) -> Iterator[str]:
        """Decode chunks of token ids incrementally, yielding text as it becomes available.

        Up to three bytes of an incomplete character are buffered between chunks. Unknown ids are
        skipped, and invalid UTF-8 is replaced with U+FFFD.
        """
        utf8_decoder = codecs.getincrementaldecoder("utf-8")("replace")
        unknown_id = len(self._bytes) - 1
        skip_bytes = len(self._separator)
        for ids in chunks:
            tokens = self._bytes.take(
                np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
            )
            if num_bytes := tokens.total_values_length:
                yield utf8_decoder.decode(
                    tokens.buffers()[2][skip_bytes:num_bytes].to_pybytes()
                )
                skip_bytes = 0
        yield utf8_decoder.decode(b"", final=True)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to a string."""
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        rows = RaggedArray.of_lengths(
            id_lists.flatten().fill_null(-1).to_numpy(), lengths
        )

        def decode_row(ids: np.ndarray) -> str:
            chunk_starts = range(0, len(ids), _IDS_PER_STEP)
            return "".join(
                self.stream(
                    ids[start : start + _IDS_PER_STEP] for start in chunk_starts
                )
            )

        return pa.array(
            [decode_row(rows[row]) for row in range(len(rows))], pa.string()
        )


def encode_bpe(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Append `ids`, the token ids of the full `text`. Null or empty text gives an empty array.

    Rows are encoded independently, so duplicates are kept and empty input gives empty output. If a
    merge rule matches at several positions, the leftmost is applied first. An existing `ids` column
    is replaced, and all other columns are preserved.
    """
    encoder = BpeEncoder(tokenizer_path)
    return append_columns(
        docs, lambda texts: [encoder.encode(texts).to_lists()], "ids ARRAY<INT>"
    )


def decode_bpe(
    encoded_df: DataFrame, tokenizer_path: str, *, readable: bool = False
) -> DataFrame:
    """Append `decoded`, the text decoded from `ids`, including special tokens. See `BpeDecoder`.

    A null or empty array gives an empty string, and null or unknown ids are skipped. Rows are
    decoded independently, with no length limit. An existing `decoded` column is replaced, and all
    other columns are preserved.
    """
    decoder = BpeDecoder(tokenizer_path, readable=readable)
    return append_columns(
        encoded_df, lambda ids: [decoder.decode(ids)], "decoded STRING", ["ids"]
    )
