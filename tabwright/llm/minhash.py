"""Shingle sets and MinHash LSH bands, using one-permutation hashing with optimal densification."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabwright.llm.arrays import (
    KarpRabin,
    RaggedArray,
    hash_pairs,
    concat_ranges,
    find_run_starts,
)
from tabwright.llm.words import split_words

_BIN_BITS = 8
NUM_BINS = 2**_BIN_BITS

# Maximum probability of missing a pair exactly at the threshold. Bands are as wide as this allows.
MAX_FALSE_NEGATIVE_RATE = 1e-5

_EMPTY_BIN = np.iinfo(np.uint64).max

# `_DENSIFICATION_ORDER[attempt, bin]`: the bin an empty bin probes, in a per-bin random order.
_DENSIFICATION_ORDER = np.argsort(
    hash_pairs(np.arange(NUM_BINS**2, dtype=np.uint64), 1).reshape(NUM_BINS, NUM_BINS),
    axis=0,
)
_DENSIFICATION_ORDER = _DENSIFICATION_ORDER.astype(np.uint8)


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> RaggedArray:
    """Return the sorted, distinct hashes of each text's shingles of `shingle_words` words.

    A-Z is lower-cased first. A shorter text yields one shingle of all its words, and a text with
    no words yields none.
    """
    word_hashes = split_words(pc.ascii_lower(texts)).hashes()
    widths = np.minimum(word_hashes.lengths, shingle_words)
    counts = np.where(widths > 0, word_hashes.lengths - widths + 1, 0)
    hashes = KarpRabin(word_hashes.values).at(
        concat_ranges(word_hashes.offsets[:-1], counts), widths.repeat(counts)
    )
    shingles = RaggedArray.of_lengths(hashes, counts)
    for row in range(len(shingles)):
        shingles[row].sort()
    is_first = np.zeros(len(hashes) + 1, bool)
    is_first[find_run_starts(hashes)] = is_first[shingles.offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return RaggedArray(
        hashes[unique_indices], np.searchsorted(unique_indices, shingles.offsets)
    )


def compute_signatures(shingle_sets: RaggedArray) -> np.ndarray:
    """Compute a MinHash signature of `NUM_BINS` values for each set.

    Two sets match in a bin with probability equal to their Jaccard similarity. Each shingle is
    hashed once, and that hash also selects its bin. An empty bin copies the first non-empty bin in
    its own random probe order, so bins are filled independently (Shrivastava, "Optimal
    Densification for Fast and Accurate Minwise Hashing", 2017).
    """
    flat_bins = shingle_sets.rows() * NUM_BINS + (
        shingle_sets.values >> (64 - _BIN_BITS)
    ).astype(np.int64)
    min_indices = find_run_starts(flat_bins)
    minima = np.full(len(shingle_sets) * NUM_BINS, _EMPTY_BIN)
    minima[flat_bins[min_indices]] = shingle_sets.values[min_indices]

    signatures = minima.copy()
    empty_indices = np.flatnonzero(
        (minima == _EMPTY_BIN) & np.repeat(shingle_sets.lengths > 0, NUM_BINS)
    )
    for probe_bins in _DENSIFICATION_ORDER:
        bins = empty_indices & (NUM_BINS - 1)
        signatures[empty_indices] = probed_values = minima[
            empty_indices - bins + probe_bins[bins]
        ]
        empty_indices = empty_indices[probed_values == _EMPTY_BIN]
    return signatures.reshape(-1, NUM_BINS)


def choose_band_width(threshold: float) -> int:
    """Return the largest band width that meets `MAX_FALSE_NEGATIVE_RATE` at this similarity."""
    valid_widths = (
        w
        for w in range(1, NUM_BINS + 1)
        if (1 - threshold**w) ** (NUM_BINS // w) <= MAX_FALSE_NEGATIVE_RATE
    )
    return max(valid_widths, default=1)


def compute_lsh_buckets(shingle_sets: RaggedArray, width: int) -> RaggedArray:
    """Return each set's LSH buckets, one per band of `width` bins."""
    num_bands = NUM_BINS // width
    bins = compute_signatures(shingle_sets)[:, : num_bands * width].reshape(
        len(shingle_sets), width, num_bands
    )
    buckets = np.tile(
        np.arange(1, num_bands + 1, dtype=np.uint64), (len(shingle_sets), 1)
    )
    for row in range(width):
        buckets = hash_pairs(buckets, bins[:, row])
    return RaggedArray.of_lengths(
        buckets.ravel().view(np.int64), np.full(len(shingle_sets), num_bands)
    )
