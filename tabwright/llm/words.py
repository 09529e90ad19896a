"""Vectorized word splitting and hashing for text batches, without a Python object per word."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tabwright.llm.arrays import RaggedArray, splitmix64, hash_pairs

# Sentinel hash that marks the end of a text and also serves as the context of its first word.
END_TOKEN = np.uint64(0)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


def _build_word_byte_table(ascii_chars: str) -> bytes:
    """Build a translation table that maps `ascii_chars` and all non-ASCII bytes to 1."""
    return bytes(byte > 127 or chr(byte) in ascii_chars for byte in range(256))


NON_WHITESPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))
LETTERS = _build_word_byte_table(string.ascii_letters)
LETTERS_AND_DIGITS = _build_word_byte_table(string.ascii_letters + string.digits)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as byte ranges. Text `i` starts at word `offsets[i]`."""

    texts: RaggedArray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> RaggedArray:
        """Return one row per text, with a 64-bit hash per word."""
        data = self.texts.values
        lengths = self.ends - self.starts
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
        first_chunk = uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = hash_pairs(lengths.astype(np.uint64), first_chunk)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            chunk = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = splitmix64(hashes[pending] ^ chunk)
            pending = pending[remaining > 8]
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(data[self.starts[i] : self.ends[i]])
        return RaggedArray(hashes, self.offsets)

    def strings(self) -> pa.Array:
        """Return all words in order, as binary strings."""
        boundaries = np.zeros(2 * len(self.starts) + 1, np.int64)
        boundaries[1::2], boundaries[2::2] = self.starts, self.ends
        gaps_and_words = RaggedArray(self.texts.values, boundaries).to_binary()
        return gaps_and_words.take(np.arange(1, len(gaps_and_words), 2))

    def spaced(self) -> RaggedArray:
        """Return each word's bytes followed by one space, regardless of the original delimiter."""
        empty, space = (pa.scalar(text, pa.large_binary()) for text in (b"", b" "))
        return RaggedArray.of_bytes(
            pc.binary_join_element_wise(self.strings(), empty, space)
        )

    def coded(self) -> tuple[RaggedArray, pa.Array]:
        """Dictionary-encode the words, returning one row of codes per text and the dictionary."""
        encoded = self.strings().dictionary_encode()
        return RaggedArray(encoded.indices.to_numpy(), self.offsets), encoded.dictionary


def split_words(texts: pa.Array, word_bytes: bytes = NON_WHITESPACE) -> Words:
    """Split texts into maximal runs of `word_bytes`. A null text has no words."""
    text_bytes = RaggedArray.of_bytes(texts)
    is_word_byte = np.frombuffer(
        text_bytes.values.tobytes().translate(word_bytes), bool
    )
    starts, ends = RaggedArray(is_word_byte, text_bytes.offsets).true_runs()
    return Words(text_bytes, starts, ends, np.searchsorted(starts, text_bytes.offsets))


def split_normalized_words(
    texts: pa.Array, word_bytes: bytes = LETTERS_AND_DIGITS
) -> Words:
    """Split texts in any script into lowercase words, dropping punctuation and symbols."""
    cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7f\p{L}\p{M}\p{N}]", " ")
    return split_words(pc.utf8_lower(cleaned), word_bytes)


def append_end_tokens(hashes: RaggedArray) -> RaggedArray:
    """Append `END_TOKEN` to each row, so rolling the values by one gives each token's context."""
    return RaggedArray.of_lengths(
        np.insert(hashes.values, hashes.offsets[1:], END_TOKEN), hashes.lengths + 1
    )
