"""Toxicity scoring with two language models, trained on toxic and non-toxic text respectively.

The raw score (evidence) is the per-token log-likelihood ratio of the two models. It is averaged
between the whole text and its most toxic passage, so that a short toxic passage is not diluted in a
long document. Logistic calibration, fitted on out-of-fold scores, converts it to a probability. The
models are trained on a bounded sample and shipped to the executors, so scoring is a single scan
with no shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges
from tabwright.llm.batches import append_columns
from tabwright.llm.kneser_ney import ClassModels, fit_class_models
from tabwright.llm.sampling import collect_texts, sample_classes
from tabwright.llm.words import split_normalized_words, append_end_tokens

THRESHOLD = 0.3

# Smoothing term added to every length, so one unusual word cannot dominate a very short text.
_NEUTRAL_TOKENS = 20
_PASSAGE_TOKENS = 200

# Fixed-point scale. Integer sums are exact, so a score does not depend on position in the batch.
_UNITS_PER_NAT = 2**24

_FOLDS = 5
_SLOPE_BOUNDS = (1e-3, 1e5)


@dataclass(frozen=True)
class ToxicityModel:
    """Per-class language models and the linear calibration that maps their evidence to log-odds."""

    models: ClassModels
    slope: float
    intercept: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return _logistic(
            self.slope * _compute_evidence(self.models, _tokenize(texts))
            + self.intercept
        )


def _tokenize(texts: pa.Array) -> RaggedArray:
    return append_end_tokens(split_normalized_words(texts).hashes())


def max_window_sums(rows: RaggedArray, widths: np.ndarray) -> np.ndarray:
    """Return the maximum sliding-window sum of each row of integers, using that row's width."""
    prefix_sums = lengths_to_offsets(rows.values)
    window_counts = rows.lengths - widths + 1
    starts = concat_ranges(rows.offsets[:-1], window_counts)
    window_sums = (
        prefix_sums[starts + np.repeat(widths, window_counts)] - prefix_sums[starts]
    )
    return np.maximum.reduceat(window_sums, lengths_to_offsets(window_counts)[:-1])


def _compute_evidence(models: ClassModels, tokens: RaggedArray) -> np.ndarray:
    non_toxic_ll, toxic_ll = models.log_likelihoods(tokens).T
    log_ratios = RaggedArray(
        np.rint((toxic_ll - non_toxic_ll) * _UNITS_PER_NAT).astype(np.int64),
        tokens.offsets,
    )
    doc_score, max_passage_score = (
        max_window_sums(log_ratios, widths) / (widths + _NEUTRAL_TOKENS)
        for widths in (tokens.lengths, np.minimum(tokens.lengths, _PASSAGE_TOKENS))
    )
    return (doc_score + max_passage_score) / 2 / _UNITS_PER_NAT


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _out_of_fold_evidence(tokens: RaggedArray, labels: np.ndarray) -> np.ndarray:
    """Compute each text's evidence using models fitted on the other folds."""
    evidence = np.zeros(len(tokens))
    folds = np.arange(len(tokens)) % _FOLDS
    for fold in np.unique(folds):
        holdout_idx = np.flatnonzero(folds == fold)
        train_idx = np.flatnonzero(folds != fold)
        models = fit_class_models(tokens.take(train_idx), labels[train_idx])
        evidence[holdout_idx] = _compute_evidence(models, tokens.take(holdout_idx))
    return evidence


def _calibrate(
    evidence: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> list[float]:
    """Fit the slope and intercept that map evidence to log-odds.

    The intercept is the prior log-odds, so zero evidence predicts the base rate. The slope is the
    positive maximum-likelihood estimate for Platt's smoothed targets. The log-likelihood is concave
    in the slope, so bisection finds it.
    """
    num_non_toxic, num_toxic = np.bincount(labels, minlength=2)
    targets = np.where(
        labels, (num_toxic + 1) / (num_toxic + 2), 1 / (num_non_toxic + 2)
    )
    base_rate = (weights @ labels + 0.5) / (weights.sum() + 1)
    intercept, (low, high) = math.log(base_rate / (1 - base_rate)), _SLOPE_BOUNDS
    while high / low > 1 + 1e-6:
        slope = math.sqrt(low * high)
        residuals = targets - _logistic(slope * evidence + intercept)
        low, high = (
            (slope, high) if (weights * residuals) @ evidence > 0 else (low, slope)
        )
    return [low, intercept]


def fit_sample(
    texts: pa.Array, labels: np.ndarray, class_sizes: np.ndarray
) -> ToxicityModel:
    """Fit a model on texts labeled 0 or 1, each sampled from a class of `class_sizes` rows."""
    tokens = _tokenize(texts)
    if labels.any():
        weights = class_sizes / np.bincount(labels)[labels]
        calibration = _calibrate(
            _out_of_fold_evidence(tokens, labels), labels, weights / weights.mean()
        )
    else:
        calibration = [0.0, -np.inf]
    return ToxicityModel(fit_class_models(tokens, labels), *calibration)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 6000,
    max_bytes: int = 8 * 1024 * 1024,
) -> ToxicityModel:
    """Fit a model on a sample of the documents (`doc_id`, `text`) with a `toxic` label of 0 or 1.

    `max_rows` and `max_bytes` limit the sample, and therefore the model size; each class gets half.
    Scores are calibrated to the true proportion of toxic labels. Null IDs, labels and texts are
    skipped, and texts are deduplicated per class. With no toxic examples, every text scores 0.
    """
    labels_df = labels.select("doc_id", F.col("toxic").cast("int").alias("label"))
    valid_labels_df = labels_df.filter(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    )
    sampled_labels_df = F.broadcast(
        sample_classes(valid_labels_df, F.col("doc_id"), max_rows)
    )
    texts_df = docs.select("doc_id", "text").filter(F.col("text").isNotNull())
    sample = collect_texts(texts_df.join(sampled_labels_df, "doc_id"), max_bytes)
    sample_labels = sample["label"].to_numpy()
    class_sizes = sample["class_rows"].to_numpy()
    return fit_sample(sample["text"].combine_chunks(), sample_labels, class_sizes)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Append `score`, the probability that the whole `text` is toxic, and `predicted`, 0 or 1.

    Scores at or above the threshold predict 1. A null text is scored as an empty string, which
    provides no evidence. Rows are scored independently, including duplicates, and empty input gives
    empty output. Other columns are preserved unless their names collide with the appended columns.
    """
    scored_df = append_columns(docs, lambda texts: [model.score(texts)], "score DOUBLE")
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
