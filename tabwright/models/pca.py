"""Principal component analysis (PCA) of standardized features."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.errors import DataError
from tabwright.functions.numbers import finite_or_null
from tabwright.operators.moments import joint_moments
from tabwright.plans.sizing import create_local_df

# Absolute loadings within this tolerance are treated as tied when choosing a component's sign.
_TIE_TOLERANCE = 1e-10


@dataclass(frozen=True, eq=False)
class PCAModel:
    """A fitted PCA. `loadings` has one unit-norm row per component, by descending eigenvalue."""

    features: tuple[str, ...]
    mean: np.ndarray
    deviation: np.ndarray
    loadings: np.ndarray
    eigenvalues: np.ndarray

    @property
    def retained(self) -> np.ndarray:
        """A mask of the components that meet the Kaiser criterion (eigenvalue above 1)."""
        return self.eigenvalues > 1


def fit_pca(df: DataFrame, cols: Sequence[str]) -> PCAModel:
    """Fit PCA on the correlation matrix of the rows where all `cols` are finite.

    Each component's largest-magnitude loading is positive. Eigenvalues are the population
    variances of the scores, that is, the correlation eigenvalues times (n - 1) / n.
    """
    moments = joint_moments(df, cols)
    norms = np.sqrt(np.diag(moments.scatter))
    constant_cols = [name for name, norm in zip(cols, norms) if norm == 0]
    if constant_cols:
        raise DataError(f"constant features cannot be standardised: {constant_cols}")
    eigenvalues, eigenvectors = np.linalg.eigh(moments.scatter / np.outer(norms, norms))
    loadings = eigenvectors.T[::-1]
    magnitudes = np.abs(loadings)
    max_idx = np.argmax(
        magnitudes >= magnitudes.max(axis=1, keepdims=True) - _TIE_TOLERANCE, axis=1
    )
    signs = np.sign(loadings[np.arange(len(cols)), max_idx])
    return PCAModel(
        features=tuple(cols),
        mean=moments.mean,
        deviation=norms / np.sqrt(moments.n - 1),
        loadings=loadings * signs[:, None],
        eigenvalues=np.maximum(eigenvalues[::-1], 0) * (moments.n - 1) / moments.n,
    )


def pca_eigenvalues(spark: SparkSession, model: PCAModel) -> DataFrame:
    """Return each component's eigenvalue, explained variance and retained flag (scree table)."""
    variance_ratios = model.eigenvalues / model.eigenvalues.sum()
    columns = (
        model.eigenvalues,
        variance_ratios,
        variance_ratios.cumsum(),
        model.retained,
    )
    return create_local_df(
        spark,
        [(component, *row) for component, row in enumerate(zip(*columns), start=1)],
        "component INT, eigenvalue DOUBLE, share DOUBLE, cumulative_share DOUBLE, retained BOOLEAN",
    )


def pca_loadings(spark: SparkSession, model: PCAModel) -> DataFrame:
    """Return one row per component and feature, with the loading and the component's eigenvalue."""
    rows = [
        (i + 1, feature, loading, model.eigenvalues[i], model.retained[i])
        for i, loadings in enumerate(model.loadings)
        for feature, loading in zip(model.features, loadings)
    ]
    schema = "component INT, feature STRING, loading DOUBLE, eigenvalue DOUBLE, retained BOOLEAN"
    return create_local_df(spark, rows, schema)


def pca_scores(df: DataFrame, model: PCAModel) -> DataFrame:
    """Add score columns `pc1`, `pc2`, ..., which are all null for rows with a non-finite feature."""
    feature_stats = zip(model.features, model.mean.tolist(), model.deviation.tolist())
    standardized = {
        f"_z{i}": (finite_or_null(name) - mean) / std
        for i, (name, mean, std) in enumerate(feature_stats)
    }
    scores = {
        f"pc{component}": sum(
            F.col(name) * loading for name, loading in zip(standardized, loadings)
        )
        for component, loadings in enumerate(model.loadings.tolist(), start=1)
    }
    return df.withColumns(standardized).withColumns(scores).drop(*standardized)
