"""Byte-pair encoding (BPE) as a streaming transducer with bounded lookahead.

Rank-based merging appears to need the whole word, since a later byte can change an earlier token.
However, such a change only propagates left through a chain of rules of increasing rank, so the
merge list bounds the lookahead (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
The transducer reads a word through a fixed-size window, emits the tokens that unread input cannot
change, and advances. Its state is one window per word regardless of word length, and processing
is vectorized across words.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np

from tabwright.errors import ConfigurationError
from tabwright.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    lookup_sorted,
    concat_ranges,
    find_run_starts,
)

Merges = Sequence[tuple[str, str]]


def required_lookahead(merges: Merges) -> int:
    """Return how many symbols past a token's end must be read before the token is final.

    `lookahead[token]` is how far before the unread input the token can start and still depend on
    that input. Each merge rule propagates this dependency from its right token to its left token.
    """
    lookahead: dict[str, int] = defaultdict(int)
    for left, right in merges:
        if left + right in lookahead:
            raise ConfigurationError(
                f"the merge list makes {left + right!r} twice or too late"
            )
        lookahead[left] = lookahead[left + right] = max(
            lookahead[left], lookahead[right] + len(left)
        )
    return max(lookahead.values(), default=0)


class MergeTransducer:
    """Encodes words as token IDs. `word_end`, if set, is appended to each word's last symbol."""

    def __init__(
        self, vocabulary: Mapping[str, int], merges: Merges, word_end: str = ""
    ) -> None:
        self._size = max(vocabulary.values()) + 1
        self._widths = np.zeros(self._size, np.int64)
        alphabet = [token for token in vocabulary if len(token) == 1]
        self._symbol_ids = np.zeros((2, max(map(ord, alphabet)) + 1), np.int64)
        for char in alphabet:
            self._symbol_ids[:, ord(char)] = (
                vocabulary[char],
                vocabulary[char + word_end],
            )
        self._widths[self._symbol_ids] = 1

        rules = [[vocabulary[token] for token in (a, b, a + b)] for a, b in merges]
        for left, right, merged in rules:
            self._widths[merged] = self._widths[left] + self._widths[right]
        left_ids, right_ids, self._merged = np.array(rules, np.int64).reshape(-1, 3).T
        self._pairs, ranks = np.unique(
            left_ids * self._size + right_ids, return_index=True
        )
        self._no_rule = len(merges)
        self._ranks = np.append(ranks, self._no_rule)

        self.lookahead = required_lookahead(merges)
        self.window = 2 * (self.lookahead + int(self._widths.max()))

    def encode(self, words: RaggedArray) -> RaggedArray:
        """Return the token IDs of each word, given one row of code points per word."""
        cursors = words.offsets[:-1].copy()
        ends = words.offsets[1:]
        emitted = [np.zeros(0, np.int64)]
        word_ids = [np.zeros(0, np.int64)]
        while len(active := np.flatnonzero(cursors < ends)):
            sizes = np.minimum(ends[active] - cursors[active], self.window)
            positions = concat_ranges(cursors[active], sizes)
            is_last = positions + 1 == np.repeat(ends[active], sizes)
            symbols = self._symbol_ids[is_last.astype(np.int8), words.values[positions]]
            tokens = self._merge(RaggedArray.of_lengths(symbols, sizes))

            stable_sizes = np.where(
                cursors[active] + sizes == ends[active], sizes, sizes - self.lookahead
            )
            widths = self._widths[tokens.values]
            window_ids = tokens.rows()
            is_stable = (
                np.cumsum(widths)
                <= (lengths_to_offsets(sizes)[:-1] + stable_sizes)[window_ids]
            )
            emitted.append(tokens.values[is_stable])
            word_ids.append(active[window_ids[is_stable]])
            cursors[active] += RaggedArray(widths * is_stable, tokens.offsets).sums()
        return _group_tokens_by_row(emitted, word_ids, len(words))

    def _rank(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        return self._ranks[
            lookup_sorted(self._pairs, left_ids * self._size + right_ids)
        ]

    def _merge(self, windows: RaggedArray) -> RaggedArray:
        """Apply the lowest-rank matching rule in each window, left to right, until none matches."""
        tokens = windows.values
        window_ids = windows.rows()
        ranks = self._rank(tokens, np.roll(tokens, -1))
        finished_tokens, finished_window_ids = [], []
        while len(tokens):
            starts = find_run_starts(window_ids)
            ranks[starts - 1] = self._no_rule
            sizes = np.diff(starts, append=len(tokens))
            min_ranks = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
            is_active = min_ranks < self._no_rule
            finished_tokens.append(tokens[~is_active])
            finished_window_ids.append(window_ids[~is_active])

            merge_idx = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            tokens[merge_idx] = self._merged[ranks[merge_idx]]
            ranks[merge_idx] = ranks[merge_idx - 1] = -1
            is_active[merge_idx + 1] = False
            tokens = tokens[is_active]
            window_ids = window_ids[is_active]
            ranks = ranks[is_active]
            stale_idx = np.flatnonzero(ranks[:-1] < 0)
            ranks[stale_idx] = self._rank(tokens[stale_idx], tokens[stale_idx + 1])
        return _group_tokens_by_row(finished_tokens, finished_window_ids, len(windows))


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of consecutive positions (as in 'aaaa'), from the first."""
    starts = find_run_starts(positions - np.arange(len(positions)))
    first_in_run = np.repeat(positions[starts], np.diff(starts, append=len(positions)))
    return positions[(positions - first_in_run) % 2 == 0]


def _group_tokens_by_row(
    tokens: list[np.ndarray], row_ids: list[np.ndarray], n_rows: int
) -> RaggedArray:
    flat_row_ids = np.concatenate(row_ids)
    sorted_tokens = np.concatenate(tokens)[np.argsort(flat_row_ids, kind="stable")]
    return RaggedArray.of_lengths(
        sorted_tokens, np.bincount(flat_row_ids, minlength=n_rows)
    )
