"""Two interpolated Kneser-Ney bigram models, one per class, with shared backoff counts.

Independently estimated models differ on every rare n-gram by chance, and that noise masks the
few discriminative n-grams. Here only the part of a count that the other class cannot explain is
treated as class-specific. The rest is pooled and split between both classes, so a rare or
uninformative n-gram is about equally likely under either model. The class-specific part is based
on document frequency, so repeating a word within a single text adds no evidence.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tabwright.llm.arrays import RaggedArray, hash_pairs, lookup_sorted, find_run_starts
from tabwright.llm.words import END_TOKEN

DISCOUNT = 0.75

# Frequency ratio between the classes that an n-gram must exceed to count as evidence.
# Smaller differences mostly reflect the mix of languages and topics among the labelled texts.
PERPLEXITY_TOLERANCE = 10.0

# Additive smoothing for both counts, so that a word seen once or twice carries little weight.
_SHARE_SMOOTHING = 0.5


@dataclass(frozen=True)
class ClassModels:
    """Sorted word and bigram hashes, and parameter tables with a row per hash and column per class.

    Every parameter table ends with an extra row for unseen words or bigrams.
    """

    words: np.ndarray
    word_probabilities: np.ndarray
    backoff_weights: np.ndarray
    bigrams: np.ndarray
    bigram_probabilities: np.ndarray

    def probabilities(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the probability of each word given its context, under both models."""
        bigram_probs = self.bigram_probabilities[
            _lookup_keys(self.bigrams, hash_pairs(contexts, words))
        ]
        backoff = self.backoff_weights[_lookup_keys(self.words, contexts)]
        return (
            bigram_probs
            + backoff * self.word_probabilities[_lookup_keys(self.words, words)]
        )

    def log_likelihoods(self, texts: RaggedArray) -> np.ndarray:
        """Return the natural log probability of each token, under both models."""
        return np.log(
            self.probabilities(np.roll(texts.values, 1), texts.values), dtype=np.float64
        )


def _lookup_keys(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Look up `keys` in a sorted table, searching in ascending order to avoid random access."""
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return lookup_sorted(table, unique_keys)[inverse]


def _sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, min_groups: int
) -> np.ndarray:
    return np.stack(
        [np.bincount(group_ids, column, min_groups) for column in values.T], axis=1
    )


def _compute_class_shares(counts: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Return each n-gram's class shares: excess counts stay in their class, the rest follow `prior`."""
    explained = (
        PERPLEXITY_TOLERANCE
        * (counts[:, ::-1] + _SHARE_SMOOTHING)
        * prior
        / prior[:, ::-1]
        + _SHARE_SMOOTHING
    )
    excess = np.maximum(counts - explained, 0)
    pooled = counts.sum(axis=1, keepdims=True)
    return (excess + prior * (pooled - excess.sum(axis=1, keepdims=True))) / pooled


def _count_document_frequency(
    ngram_ids: np.ndarray, doc_ids: np.ndarray, classes: np.ndarray
) -> np.ndarray:
    """Count the distinct documents of each class that contain each n-gram."""
    pair_keys = np.sort(ngram_ids * len(classes) + doc_ids)
    pair_ngram_ids, pair_doc_ids = np.divmod(
        pair_keys[find_run_starts(pair_keys)], len(classes)
    )
    return _sum_by_group(pair_ngram_ids, np.eye(2)[classes[pair_doc_ids]], 0).astype(
        np.float32
    )


def _distinct_trigrams(
    texts: RaggedArray, classes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the context, word and first text index of each trigram, deduplicated per class.

    Deduplication keeps repeated text from inflating the counts.
    """
    contexts = np.roll(texts.values, 1)
    labels = np.repeat(classes, texts.lengths)
    prev_contexts = np.where(contexts == END_TOKEN, END_TOKEN, np.roll(contexts, 1))
    trigrams = hash_pairs(
        hash_pairs(prev_contexts, contexts), texts.values
    ) + labels.astype(np.uint64)
    _, first_indices = np.unique(trigrams, return_index=True)
    return (
        contexts[first_indices],
        texts.values[first_indices],
        texts.rows()[first_indices],
    )


def fit_class_models(texts: RaggedArray, classes: np.ndarray) -> ClassModels:
    """Fit both models on rows of word hashes, each ending in `END_TOKEN` and labelled 0 or 1."""
    classes = classes.astype(np.uint8)
    contexts, tokens, doc_ids = _distinct_trigrams(texts, classes)
    bigrams, first_indices, bigram_ids = np.unique(
        hash_pairs(contexts, tokens), return_index=True, return_inverse=True
    )
    words, word_ids = np.unique(tokens[first_indices], return_inverse=True)
    context_ids = _lookup_keys(words, contexts[first_indices])

    class_sizes = np.bincount(classes[doc_ids], minlength=2)[None] + 1
    word_counts = _count_document_frequency(word_ids[bigram_ids], doc_ids, classes)
    word_shares = _compute_class_shares(word_counts, class_sizes / class_sizes.sum())
    continuation_counts = np.bincount(word_ids)[:, None]
    total_mass = (continuation_counts * word_shares).sum(
        axis=0
    ) + class_sizes / class_sizes.sum()
    word_probs = (continuation_counts - DISCOUNT) * word_shares / total_mass
    floor_probs = (1 - word_probs.sum(axis=0)) / (len(words) + 1)

    bigram_counts = _count_document_frequency(bigram_ids, doc_ids, classes)
    bigram_shares = _compute_class_shares(
        bigram_counts, word_shares.astype(np.float32)[word_ids]
    )
    pooled_counts = np.bincount(bigram_ids).astype(np.float32)[:, None]
    context_mass = _sum_by_group(
        context_ids, pooled_counts * bigram_shares, len(words)
    ).astype(np.float32)
    backoff = (
        DISCOUNT * _sum_by_group(context_ids, bigram_shares, len(words)) / context_mass
    )
    bigram_probs = (
        (pooled_counts - DISCOUNT) * bigram_shares / context_mass[context_ids]
    )

    def append_unseen_row(values: np.ndarray, unseen_row: np.ndarray) -> np.ndarray:
        return np.vstack([values, unseen_row], dtype=np.float32)

    return ClassModels(
        words,
        append_unseen_row(word_probs + floor_probs, floor_probs),
        append_unseen_row(backoff, np.ones(2)),
        bigrams,
        append_unseen_row(bigram_probs, np.zeros(2)),
    )
