"""Word-level language identification with support for code-switching anywhere in a text.

A linear-chain conditional random field (CRF) labels each word from its affixes, character n-grams
and lexicon membership. Learned transitions resolve ambiguous words from their unambiguous
neighbours. The model has a fixed size per language and is sent to the executors, so labelling a
corpus takes one scan and no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.llm.arrays import (
    KarpRabin,
    RaggedArray,
    lengths_to_offsets,
    hash_pairs,
    concat_ranges,
    find_run_starts,
)
from tabwright.llm.batches import append_columns
from tabwright.llm.crf import LinearChainCrf, train_crf
from tabwright.llm.sampling import collect_texts, sample_classes
from tabwright.llm.words import LETTERS, split_normalized_words

UNDETERMINED = "und"

_NUM_HASHED_FEATURES = 2**17
_NGRAM_SIZES = (1, 2, 3)
_AFFIX_SIZES = (1, 2, 3, 4)
_LEXICON_SIZE = 500

_MEAN_FRAGMENT_WORDS = 12
_FRAGMENTS_PER_SEQUENCE = 3
_SEQUENCES_PER_STEP = 96

_PREDICTION_SCHEMA = (
    "lang_pred STRING, score DOUBLE, "
    "spans ARRAY<STRUCT<first_word: BIGINT, n_words: BIGINT, lang: STRING>>"
)


@dataclass(frozen=True)
class LanguageIdModel:
    """A trained CRF, its language labels, and a lexicon of each language's most frequent words."""

    languages: list[str]
    lexicons: list[pa.Array]
    crf: LinearChainCrf

    def label(self, texts: pa.Array) -> list[pa.Array]:
        """Compute the output columns of `identify_languages` for a batch of texts."""
        label_names = pa.array([*self.languages, UNDETERMINED])
        is_classifiable = pc.and_(
            pc.match_substring_regex(texts, r"\p{L}"), bool(self.languages)
        )
        word_ids, vocabulary = split_normalized_words(
            pc.if_else(is_classifiable, texts, ""), LETTERS
        ).coded()
        marginals = np.zeros((0, 1))
        if len(vocabulary):
            scores = self.crf.word_scores(
                extract_word_features(vocabulary, self.lexicons)
            )
            marginals, _ = self.crf.forward_backward(
                RaggedArray(scores[word_ids.values], word_ids.offsets)
            )

        expected_counts = RaggedArray(marginals, word_ids.offsets).sums(np.float64)
        top_labels = np.where(
            word_ids.lengths > 0, expected_counts.argmax(axis=1), len(self.languages)
        )
        top_shares = np.minimum(
            expected_counts.max(axis=1) / np.maximum(word_ids.lengths, 1), 1.0
        )
        spans = _labels_to_spans(
            RaggedArray(marginals.argmax(axis=1), word_ids.offsets), label_names
        )
        return [label_names.take(top_labels), pa.array(top_shares), spans]


def _labels_to_spans(labels: RaggedArray, label_names: pa.Array) -> pa.Array:
    """Group each text's consecutive words with the same label into spans."""
    text_indices = labels.rows()
    starts = find_run_starts(text_indices * len(label_names) + labels.values)
    span_fields = {
        "first_word": starts - labels.offsets[text_indices[starts]],
        "n_words": np.diff(starts, append=len(text_indices)),
        "lang": label_names.take(labels.values[starts]),
    }
    offsets = pa.array(np.searchsorted(starts, labels.offsets), pa.int32())
    return pa.ListArray.from_arrays(
        offsets, pa.record_batch(span_fields).to_struct_array()
    )


def extract_word_features(
    vocabulary: pa.Array, lexicons: list[pa.Array]
) -> RaggedArray:
    """Return each word's feature ids: hashed word, n-grams and affixes, then lexicon membership."""
    utf32_bytes = (
        RaggedArray.of_bytes(vocabulary).values.tobytes().decode().encode("utf-32-le")
    )
    hasher = KarpRabin(np.frombuffer(utf32_bytes, np.uint32).astype(np.uint64))
    lengths = pc.utf8_length(vocabulary.cast(pa.large_string())).to_numpy()
    starts = lengths_to_offsets(lengths)[:-1]
    ones = np.ones_like(lengths)

    # Each feature group is a pair of (number of values per word, flattened values).
    hashed_groups = [(ones, hasher.at(starts, lengths))]
    for size in _NGRAM_SIZES:
        counts = np.maximum(lengths - size + 1, 0)
        hashed_groups.append((counts, hasher.at(concat_ranges(starts, counts), size)))
    for size in _AFFIX_SIZES:
        sizes = np.minimum(lengths, size)
        hashed_groups += [
            (ones, hasher.at(pos, sizes)) for pos in (starts, starts + lengths - sizes)
        ]
    feature_groups = [
        (counts, hash_pairs(values, group_id) % _NUM_HASHED_FEATURES)
        for group_id, (counts, values) in enumerate(hashed_groups)
    ]
    for feature_id, lexicon in enumerate(lexicons, start=_NUM_HASHED_FEATURES):
        feature_groups.append(
            (pc.is_in(vocabulary, lexicon).cast(pa.int64()).to_numpy(), feature_id)
        )

    offsets = lengths_to_offsets(sum(counts for counts, _ in feature_groups))
    features = np.empty(offsets[-1], np.int64)
    write_offsets = offsets[:-1].copy()
    for counts, values in feature_groups:
        features[concat_ranges(write_offsets, counts)] = values
        write_offsets += counts
    return RaggedArray(features, offsets)


def _generate_code_switched_batches(
    labels: np.ndarray, steps: int, seed: int
) -> Iterator[RaggedArray]:
    """Yield batches of code-switched sequences, as indices into an array of words sorted by label.

    Labels are document-level, so switches are synthesized by concatenating random fragments. Each
    fragment's language is sampled uniformly, so that rare languages are not underrepresented.
    """
    rng = np.random.default_rng(seed)
    bounds = np.append(find_run_starts(labels), len(labels))
    num_fragments = _FRAGMENTS_PER_SEQUENCE * _SEQUENCES_PER_STEP
    for _ in range(steps if len(labels) else 0):
        language_ids = rng.integers(len(bounds) - 1, size=num_fragments)
        starts = rng.integers(bounds[language_ids], bounds[language_ids + 1])
        target_lengths = rng.geometric(1 / _MEAN_FRAGMENT_WORDS, num_fragments)
        lengths = np.minimum(target_lengths, bounds[language_ids + 1] - starts)
        fragments = RaggedArray.of_lengths(concat_ranges(starts, lengths), lengths)
        yield fragments.merge_rows(
            np.arange(0, num_fragments + 1, _FRAGMENTS_PER_SEQUENCE)
        )


def _build_lexicon(word_ids: np.ndarray, vocabulary: pa.Array) -> pa.Array:
    unique_ids, counts = np.unique(word_ids, return_counts=True)
    return vocabulary.take(
        unique_ids[np.argsort(-counts, kind="stable")[:_LEXICON_SIZE]]
    )


def fit_language_id_model(
    docs: DataFrame,
    *,
    max_rows: int = 2000,
    max_bytes: int = 2 * 1024 * 1024,
    steps: int = 150,
    seed: int = 0,
) -> LanguageIdModel:
    """Train a model on the `text` and `lang` columns of a sample of documents.

    `max_rows` and `max_bytes` limit the sample and are split evenly across languages. Rows with a
    null language or no letters are skipped, and duplicate texts count once. If no rows remain,
    the model labels every text as undetermined.
    """
    labelled_docs = docs.select(F.col("lang").cast("string").alias("label"), "text")
    valid_docs = labelled_docs.filter(
        F.col("label").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    sample = collect_texts(
        sample_classes(valid_docs, F.col("text"), max_rows), max_bytes
    )
    encoded_labels = sample["label"].combine_chunks().dictionary_encode()
    languages = encoded_labels.dictionary.to_pylist()

    word_ids, vocabulary = split_normalized_words(
        sample["text"].combine_chunks(), LETTERS
    ).coded()
    labels = np.repeat(encoded_labels.indices.to_numpy(), word_ids.lengths)
    lexicons = [
        _build_lexicon(word_ids.values[labels == i], vocabulary)
        for i in range(len(languages))
    ]
    features = extract_word_features(vocabulary, lexicons)
    batches = (
        (
            features.take(word_ids.values[indices.values]),
            RaggedArray(labels[indices.values], indices.offsets),
        )
        for indices in _generate_code_switched_batches(labels, steps, seed)
    )
    crf = train_crf(batches, len(languages), _NUM_HASHED_FEATURES + len(languages))
    return LanguageIdModel(languages, lexicons, crf)


def identify_languages(docs: DataFrame, model: LanguageIdModel) -> DataFrame:
    """Label every word of each `text`, without truncation, and append three columns.

    - `lang_pred`: the language with the highest expected word count; ties are broken by name.
    - `score`: that language's expected fraction of the words, from 0 to 1.
    - `spans`: consecutive words in the same language. Words are runs of letters, indexed from 0.

    A text that is null or has no letters gets 'und', 0 and no spans. Rows are labelled
    independently, including duplicates, and empty input gives empty output. Other columns pass
    through unless their names collide with the new columns.
    """
    return append_columns(docs, model.label, _PREDICTION_SCHEMA)
