"""Tokenization with a cache of word-level pieces, so a task encodes each distinct word only once."""

import json
import os
import string
from collections.abc import Callable, Iterable
from functools import cached_property, partial
from itertools import pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tabwright.errors import ConfigurationError
from tabwright.llm.arrays import RaggedArray, lengths_to_offsets

# The per-task cache stops growing at this size. Frequent pieces tend to be cached early.
_MAX_CACHE_BYTES = 16 * 1024 * 1024
_PIECES_PER_CALL = 128

# The second-to-last UTF-8 byte of every non-ASCII whitespace character is one of these.
_MULTIBYTE_WHITESPACE_BYTES = b"\xc2\x80\x81\x9a"

_PROBE_TEXT = "It's  one, (two)...\n\n Three:\tcafé 4 5! é  x "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ConfigurationError(
            "set TOKENIZER_DIR to the folder that holds the tokenizer files"
        )
    return os.path.join(folder, name)


def _byte_membership_mask(data: bytes, members: Iterable[int]) -> np.ndarray:
    members = set(members)
    return np.frombuffer(
        data.translate(bytes(byte in members for byte in range(256))), bool
    )


class TokenizerSpec:
    """A `tokenizers` definition, serialized with tasks so executors do not need the file."""

    def __init__(self, path: str) -> None:
        self.source = Path(path).read_text(encoding="utf-8")
        added_chars = "".join(
            token["content"] for token in json.loads(self.source)["added_tokens"]
        )
        self._marks = set(string.punctuation.encode()) - set(added_chars.encode())
        tokenizer, (pieces, _) = self.load(), self.cut(pa.array([_PROBE_TEXT]))
        piecewise_ids = [
            token_id
            for piece in pieces.to_pylist()
            for token_id in tokenizer.encode(piece).ids
        ]
        has_whitespace = any(map(str.isspace, added_chars))
        if has_whitespace or piecewise_ids != tokenizer.encode(_PROBE_TEXT).ids:
            raise ConfigurationError(f"{path} has tokens that reach across words")

    def load(self) -> Tokenizer:
        """Load the tokenizer with truncation, padding and post-processing disabled."""
        tokenizer = Tokenizer.from_str(self.source)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.post_processor = None
        return tokenizer

    def _may_cut(self, data: bytes) -> np.ndarray:
        """Return a mask of safe split points, which no token can span.

        These are the start of a whitespace run, and between an ASCII letter and punctuation.
        """
        is_whitespace = _byte_membership_mask(data, string.whitespace.encode())
        maybe_whitespace = is_whitespace.copy()
        maybe_whitespace[1:] |= _byte_membership_mask(
            data, _MULTIBYTE_WHITESPACE_BYTES
        )[:-1]
        is_letter = _byte_membership_mask(data, string.ascii_letters.encode())
        is_punctuation = _byte_membership_mask(data, self._marks)
        can_split = np.zeros(len(data) + 1, bool)
        can_split[1:-1] = (is_whitespace[1:] & ~maybe_whitespace[:-1]) | (
            is_punctuation[1:] & is_letter[:-1]
        )
        return can_split

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at safe split points; return the pieces and each text's first piece index."""
        text_bytes = RaggedArray.of_bytes(texts)
        is_boundary = self._may_cut(text_bytes.values.tobytes())
        is_boundary[text_bytes.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = (
            RaggedArray(text_bytes.values, boundaries)
            .to_binary()
            .view(pa.large_string())
        )
        return pieces, np.searchsorted(boundaries, text_bytes.offsets)

    def encode_pieces(self, tokenizer: Tokenizer, pieces: pa.Array) -> RaggedArray:
        """Return the token ids of each piece.

        Per-call overhead exceeds the cost of encoding a word, so pieces are concatenated wherever
        `cut` would split them again. Token offsets then map each token back to its piece.
        """
        piece_bytes = RaggedArray.of_bytes(pieces)
        data = piece_bytes.values.tobytes()
        piece_starts = lengths_to_offsets(pc.utf8_length(pieces))[:-1]
        continues_chunk = self._may_cut(data)[piece_bytes.offsets[:-1]]
        continues_chunk[::_PIECES_PER_CALL] = False
        text = data.decode()
        chunk_starts = piece_starts[~continues_chunk]
        ids, token_starts, token_counts = [], [], []
        for start, end in pairwise([*chunk_starts.tolist(), len(text)]):
            encoding = tokenizer.encode(text[start:end], add_special_tokens=False)
            ids += encoding.ids
            token_starts += map(itemgetter(0), encoding.offsets)
            token_counts.append(len(encoding))
        piece_indices = (
            np.searchsorted(
                piece_starts,
                np.repeat(chunk_starts, token_counts) + token_starts,
                "right",
            )
            - 1
        )
        return RaggedArray.of_lengths(
            np.array(ids, np.int32),
            np.bincount(piece_indices, minlength=len(piece_starts)),
        )


class PieceCache:
    """Encodes batches of texts, calling `encode_pieces` only for cache misses."""

    def __init__(
        self, spec: TokenizerSpec, encode_pieces: Callable[[pa.Array], RaggedArray]
    ) -> None:
        self._spec = spec
        self._encode_pieces = encode_pieces
        self._pieces = pa.array([], pa.large_string())
        self._ids = RaggedArray.of_lengths(np.zeros(0, np.int32), [])

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return one row of token ids per text. A null text yields an empty row."""
        pieces, piece_offsets = self._spec.cut(texts)
        dict_encoded = pieces.dictionary_encode()
        cache_indices = (
            pc.index_in(dict_encoded.dictionary, self._pieces)
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        new_pieces = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(
            len(new_pieces)
        )
        ids = self._ids.extended(self._encode_pieces(new_pieces))
        if self._pieces.nbytes < _MAX_CACHE_BYTES:
            self._pieces, self._ids = pa.concat_arrays([self._pieces, new_pieces]), ids
        return ids.take(cache_indices[dict_encoded.indices.to_numpy()]).merge_rows(
            piece_offsets
        )


class DocumentEncoder:
    """Encodes documents with the `tokenizers` library and appends `end_id` to each.

    With `plain_specials`, a special token that appears literally in a text is encoded as ordinary
    text, so that a document cannot inject an end-of-document token.
    """

    def __init__(
        self, tokenizer_path: str, end_id: int, *, plain_specials: bool = False
    ) -> None:
        self._spec = TokenizerSpec(tokenizer_path)
        self._plain_specials = plain_specials
        self._end_id = end_id
        max_token_id = max(end_id, *self._spec.load().get_vocab().values())
        self.dtype = np.dtype("<u2" if max_token_id < 2**16 else "<u4")

    @cached_property
    def _memo(self) -> PieceCache:
        tokenizer = self._spec.load()
        tokenizer.encode_special_tokens = self._plain_specials
        return PieceCache(self._spec, partial(self._spec.encode_pieces, tokenizer))

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return one row of token ids per text, as uint16 or uint32. Null texts count as empty."""
        ids = self._memo.encode(texts)
        terminated_ids = np.insert(
            ids.values.astype(self.dtype), ids.offsets[1:], self._end_id
        )
        return RaggedArray.of_lengths(terminated_ids, ids.lengths + 1)
