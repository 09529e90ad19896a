"""Sparse word-level suffix trees, built for one group of suffixes at a time.

Every window of words has an anchor (its minimizer): the position of its lowest-hashing n-gram.
Identical windows have their anchor at the same offset, so a tree of only the suffixes that start at
anchors contains every repeat, with about 15x fewer leaves than a full suffix tree. Each suffix
stores the words of the windows that selected its anchor. The trees compare the words themselves
rather than their hashes, so there are no false positives.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tabwright.llm.arrays import KarpRabin, RaggedArray, concat_ranges, find_run_starts
from tabwright.llm.parcels import Arrays
from tabwright.llm.words import split_words


def anchor_length(window: int) -> int:
    """Return the anchor n-gram size. Identical windows share at least this many words from it on."""
    return max(window // 4, 1)


def anchor_runs(
    words: RaggedArray, hasher: KarpRabin, window: int
) -> tuple[np.ndarray, ...]:
    """Return each anchor's position, the first window that selected it, and its window count."""
    num_candidates = window - anchor_length(window) + 1
    hashes = hasher.windows(anchor_length(window))
    minima = hashes << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < num_candidates:
        step = min(covered, num_candidates - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    window_starts = concat_ranges(
        words.offsets[:-1], np.maximum(words.lengths - window + 1, 0)
    )
    anchors = (minima[window_starts] & 0xFFFFFFFF).astype(np.int64)
    run_starts = find_run_starts(anchors)
    return (
        anchors[run_starts],
        window_starts[run_starts],
        np.diff(run_starts, append=len(window_starts)),
    )


class Suffixes(NamedTuple):
    """Suffix tree leaves, each covering `windows` consecutive windows starting at word `first`.

    `texts` holds the words of those windows, of which `lead` precede the anchor. `stem` is a hash
    of the anchor's words. `is_copy` flags a suffix whose entire text is already known to occur
    elsewhere, in which case the text may have been dropped.
    """

    key_id: np.ndarray
    key_hash: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    lead: np.ndarray
    stem: np.ndarray
    group: np.ndarray
    is_copy: np.ndarray
    texts: np.ndarray

    def take(self, rows: np.ndarray) -> Suffixes:
        return Suffixes(*(column[rows] for column in self))

    def contents(self) -> Callable[[np.ndarray], Arrays]:
        """Return a function that serializes rows as numeric fields and newline-delimited texts."""
        numeric_fields = np.stack(self[:-1], dtype=np.int64)
        return lambda rows: (
            numeric_fields[:, rows].ravel(),
            np.frombuffer(b"\n".join([*self.texts[rows], b""]), np.uint8),
        )

    @classmethod
    def of_parcels(cls, payloads: Sequence[Arrays]) -> Suffixes:
        numeric_fields = np.hstack(
            [values.reshape(len(cls._fields) - 1, -1) for values, _ in payloads]
        )
        texts = [
            text for _, lines in payloads for text in lines.tobytes().split(b"\n")[:-1]
        ]
        return cls(*numeric_fields, np.array(texts, object))

    def without_copies(self) -> tuple[Suffixes, Suffixes]:
        """Deduplicate by text, returning the distinct suffixes and the duplicates without text."""
        index_by_text = {b"": len(self.texts)}
        first_idx = np.fromiter(
            map(index_by_text.setdefault, self.texts, count()), np.int64
        )
        flagged = self._replace(
            is_copy=self.is_copy | (np.bincount(first_idx)[first_idx] > 1)
        )
        is_first = first_idx == np.arange(len(first_idx))
        duplicates = flagged._replace(texts=np.full(len(first_idx), b"", object)).take(
            ~is_first
        )
        return flagged.take(is_first), duplicates._coalesced()

    def _coalesced(self) -> Suffixes:
        """Merge textless duplicates whose windows are consecutive within a document."""
        ordered = self.take(np.lexsort([self.first, self.key_hash, self.key_id]))
        ends = ordered.first + ordered.windows
        is_continuation = np.zeros(len(ordered.first) + 1, bool)
        is_same_doc = (np.diff(ordered.key_id) == 0) & (np.diff(ordered.key_hash) == 0)
        is_continuation[1:-1] = is_same_doc & (ordered.first[1:] <= ends[:-1])
        run_heads = ordered.take(np.flatnonzero(~is_continuation[:-1]))
        return run_heads._replace(windows=ends[~is_continuation[1:]] - run_heads.first)

    def spans(
        self, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> pa.RecordBatch:
        """Convert suffix-relative word ranges to word positions in their documents."""
        offsets = self.first[rows].astype(np.int64)
        keys = {"key_id": self.key_id[rows], "key_hash": self.key_hash[rows]}
        return pa.record_batch(
            {**keys, "start": offsets + starts, "end": offsets + ends}
        )

    def copied_spans(self, window: int) -> pa.RecordBatch:
        """Return the full span of every suffix flagged as `is_copy`."""
        rows = np.flatnonzero(self.is_copy)
        return self.spans(rows, 0, self.windows[rows] + window - 1)


class Trie:
    """A compact trie, stored as sorted leaves and the longest common prefix (LCP) of adjacent ones.

    An internal node at depth `d` is a maximal run of leaves with an LCP of at least `d`.
    """

    def __init__(
        self, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, step: int
    ):
        """Build one leaf per path of `lengths` codes from `starts`, in the direction of `step`."""
        width = int(lengths.max(initial=0)) + 1
        paths = np.zeros((len(starts), width), np.uint32)
        for depth in range(width - 1):
            active_idx = np.flatnonzero(lengths > depth)
            paths[active_idx, depth] = codes[starts[active_idx] + step * depth] + 1
        self._leaves = np.argsort(paths.view(f"V{4 * width}").ravel())
        paths = paths[self._leaves]
        self._branch_depths = np.zeros(len(paths), np.int64)
        self._branch_depths[1:] = ((paths[1:] != paths[:-1]) | (paths[1:] == 0)).argmax(
            axis=1
        )

    def nodes_at(self, depth: int) -> np.ndarray:
        """Return a node ID per leaf, shared by exactly the leaves that match up to `depth`."""
        node_ids = np.empty(len(self._leaves), np.int64)
        node_ids[self._leaves] = np.cumsum(self._branch_depths < depth)
        return node_ids


def _is_duplicated(values: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


def maximal_repeats(suffixes: Suffixes, window: int) -> pa.RecordBatch:
    """Return the spans covered by repeats of at least `window` words in one group of suffixes.

    A deep internal node is a repeat that cannot be extended to the right. A second trie, built on
    the words before the anchors, gives how far to the left its occurrences match. The window that
    starts `offset` words before an anchor repeats if another leaf shares its node in both tries.

    Suffixes with a unique `stem` branch off near the root, so they are filtered out up front.
    """
    suffixes = suffixes.take(np.flatnonzero(_is_duplicated(suffixes.stem)))
    words, _ = split_words(pa.array(suffixes.texts, pa.large_binary())).coded()
    anchors = words.offsets[:-1] + suffixes.lead
    right_trie = Trie(words.values, anchors, words.lengths - suffixes.lead, 1)
    candidates = np.flatnonzero(
        _is_duplicated(right_trie.nodes_at(anchor_length(window)))
    )
    anchor_offsets = suffixes.lead[candidates]
    window_counts = suffixes.windows[candidates]
    left_trie = Trie(words.values, anchors[candidates] - 1, anchor_offsets, -1)

    is_repeated = np.zeros(
        (len(candidates), int(window_counts.max(initial=0)) + 2), np.int8
    )
    for offset in range(int(anchor_offsets.max(initial=-1)) + 1):
        rows = np.flatnonzero(
            (offset <= anchor_offsets) & (anchor_offsets - offset < window_counts)
        )
        right_ids = right_trie.nodes_at(window - offset)[candidates[rows]]
        left_ids = left_trie.nodes_at(offset)[rows]
        is_repeated[rows, anchor_offsets[rows] - offset + 1] = _is_duplicated(
            right_ids * (len(candidates) + 1) + left_ids
        )
    transitions = np.diff(is_repeated, axis=1)
    (rows, starts), (_, ends) = np.nonzero(transitions > 0), np.nonzero(transitions < 0)
    return suffixes.spans(candidates[rows], starts, ends + window - 1)
