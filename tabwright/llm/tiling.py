"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from typing import NamedTuple

import numpy as np

from tabwright.llm.arrays import (
    KarpRabin,
    splitmix64,
    lengths_to_offsets,
    lookup_sorted,
)


class Tile(NamedTuple):
    """A contiguous run of tokens shared by a test item and a document."""

    item_start: int
    doc_start: int
    length: int


class _TokenSequence:
    """A token sequence with rolling hashes and a mask of the tokens already covered by a tile."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = codes
        self.is_marked = np.zeros(len(codes), bool)
        self._rolling = KarpRabin(splitmix64(codes.astype(np.uint64) + 1))

    def free_windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of all windows that contain no marked token."""
        cumulative_marks = lengths_to_offsets(self.is_marked)
        starts = np.flatnonzero(cumulative_marks[width:] == cumulative_marks[:-width])
        return starts, self._rolling.at(starts, width)


def _longest_match(
    item: _TokenSequence, doc: _TokenSequence, min_length: int, max_length: int
) -> int:
    """Binary search for the length of the longest unmarked match within the bounds, or 0 if none."""
    best_length, width = 0, min_length
    while min_length <= max_length:
        item_hashes = np.sort(item.free_windows(width)[1])
        if (lookup_sorted(item_hashes, doc.free_windows(width)[1]) >= 0).any():
            best_length, min_length = width, width + 1
        else:
            max_length = width - 1
        width = (min_length + max_length + 1) // 2
    return best_length


def _mark_matches(item: _TokenSequence, doc: _TokenSequence, length: int) -> list[Tile]:
    """Tile unmarked matches of the given length from left to right, verifying each token by token."""
    doc_starts, doc_hashes = doc.free_windows(length)
    item_starts, item_hashes = item.free_windows(length)
    is_shared = lookup_sorted(np.sort(doc_hashes), item_hashes) >= 0
    tiles = []
    for item_start, window_hash in zip(
        item_starts[is_shared].tolist(), item_hashes[is_shared]
    ):
        item_slice = slice(item_start, item_start + length)
        if item.is_marked[item_slice].any():
            continue
        for doc_start in doc_starts[doc_hashes == window_hash].tolist():
            doc_slice = slice(doc_start, doc_start + length)
            is_unmarked = not doc.is_marked[doc_slice].any()
            if is_unmarked and np.array_equal(
                item.codes[item_slice], doc.codes[doc_slice]
            ):
                item.is_marked[item_slice] = doc.is_marked[doc_slice] = True
                tiles.append(Tile(item_start, doc_start, length))
                break
    return tiles


def greedy_tiles(
    item_codes: np.ndarray, doc_codes: np.ndarray, min_match: int
) -> list[Tile]:
    """Repeatedly tile the longest match that overlaps no existing tile, down to `min_match` tokens.

    Ties are broken by the earliest position in the item, then in the document.
    """
    item = _TokenSequence(item_codes)
    doc = _TokenSequence(doc_codes)
    tiles = []
    max_length = min(len(item_codes), len(doc_codes))
    while length := _longest_match(item, doc, min_match, max_length):
        tiles += _mark_matches(item, doc, length)
        max_length = min(length - 1, np.count_nonzero(~item.is_marked))
    return tiles
