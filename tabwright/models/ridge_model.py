"""Ridge model specification, prediction and persistence."""

from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.errors import MissingInputError
from tabwright.functions.columns import as_column
from tabwright.functions.numbers import double_array_literal
from tabwright.models.polynomials import monomials, term_count, term_name, term_value
from tabwright.operators.reshape import explode_structs, make_struct
from tabwright.plans.concurrency import run_concurrently
from tabwright.plans.sizing import Measured, create_local_df, checkpoint_and_measure
from tabwright.plans.skew import broadcast_or_skew_join
from tabwright.sources.dictionaries import load_dictionary, save_dictionary
from tabwright.sources.files import read_json, write_json
from tabwright.sources.tables import scan_table, write_table

WEIGHTS_SCHEMA = "term STRING, level STRING, weight DOUBLE"

LEVELS_SCHEMA = "level STRING, code INT, own ARRAY<DOUBLE>"

LEVEL_WEIGHTS = "_level_weights"


@dataclass(frozen=True)
class RidgeDesign:
    """Specifies a regression of `target` on all polynomial terms of the features up to `order`.

    The features are one indicator per level of `category`, named `level_prefix` plus the level's
    code, and the `numeric` columns. The intercept is never penalised.

    Without `standardize`, a fit minimises the sum of squared errors plus alpha times the sum of
    squared weights of the unscaled terms. With it, target and terms are first scaled to unit
    population variance, and a fit minimises the mean squared error plus alpha / s times the sum of
    squared weights. s is the unscaled target's standard deviation, so alpha is in the target's unit.
    """

    target: str
    numeric: tuple[str, ...]
    category: str | None = None
    level_prefix: str = "level_"
    order: int = 1
    standardize: bool = False

    def __post_init__(self):
        if self.order < 1 or not self.numeric:
            raise ValueError(
                "a design needs a numeric input and an order of at least 1"
            )

    @property
    def shared_terms(self) -> list[tuple[str, ...]]:
        """The terms without an indicator, which all levels share."""
        return monomials(self.numeric, self.order)

    @property
    def own_terms(self) -> list[tuple[str, ...]]:
        """The per-level terms, which interact with an indicator; a prefix of `shared_terms`."""
        return monomials(self.numeric, self.order - 1 if self.category else 0)

    def copies(self, factors: tuple[str, ...]) -> int:
        """Count a per-level term's copies: an indicator equals its powers, and each has a weight."""
        return self.order - len(factors)

    def own_names(self, code: Column, factors: tuple[str, ...]) -> list[Column]:
        """Return the names of all `copies` of a per-level term for the given level code."""
        level = F.concat(F.lit(self.level_prefix), code)
        powers = range(1, self.copies(factors) + 1)
        return [
            F.concat_ws("*", *[level] * power, *map(F.lit, factors)) for power in powers
        ]

    def value(self, shared_weights: Column, level_weights: Column) -> Column:
        """Build the prediction from two weight arrays, treating null `level_weights` as zeros."""
        return sum(
            (shared_weights[i] + F.coalesce(F.get(level_weights, i), F.lit(0.0)))
            * term_value(factors)
            for i, factors in enumerate(self.shared_terms)
        )


@dataclass(frozen=True, eq=False)
class RidgeModel:
    """A fitted model: a small `shared` weight array and an unbounded table of per-level weights."""

    design: RidgeDesign
    alpha: float | None
    shared: np.ndarray
    levels: Measured

    @classmethod
    def from_terms(
        cls,
        design: RidgeDesign,
        alpha: float | None,
        dictionary: DataFrame,
        weights: DataFrame,
    ) -> "RidgeModel":
        """Build a model from a dictionary (level, code) and a weights table (term, weight).

        Missing terms get weight 0, but an empty weights table raises `MissingInputError`.
        """
        term_names = [
            design.own_names(F.col("code"), factors) for factors in design.own_terms
        ]

        def sum_weights(terms: list) -> Column:
            return F.zeroifnull(
                F.sum(F.when(F.col("term").isin(*terms), F.col("weight")))
            )

        def build_level_weights() -> Measured:
            terms = F.array(*(name for copies in term_names for name in copies)).cast(
                "array<string>"
            )
            levels = (
                dictionary.select("level", F.col("code").cast("int"))
                .withColumn("term", F.explode_outer(terms))
                .join(weights.select("term", "weight"), "term", "left")
                .groupBy("level", "code")
                .agg(
                    F.array(*map(sum_weights, term_names))
                    .cast("array<double>")
                    .alias("own")
                )
            )
            return checkpoint_and_measure(levels).map_batches(iter, LEVELS_SCHEMA)

        shared_sums = (
            sum_weights([term_name(factors)]) for factors in design.shared_terms
        )
        actions = [weights.agg(F.count("*"), *shared_sums).first, build_level_weights]
        (count, *shared), levels = run_concurrently(weights.sparkSession, actions)
        if not count:
            raise MissingInputError("no model to score with: the weight table is empty")
        return cls(design, alpha, np.array(shared), levels)

    @property
    def width(self) -> int:
        """The total number of terms, including products of two indicators, which are always 0."""
        n_indicators = self.levels.rows if self.design.category else 0
        return term_count(n_indicators + len(self.design.numeric), self.design.order)

    def with_level_weights(self, df: DataFrame) -> DataFrame:
        """Add `LEVEL_WEIGHTS`, the weights of each row's level, or null for an unseen level."""
        if self.design.category is None:
            return df.withColumn(LEVEL_WEIGHTS, F.lit(None).cast("array<double>"))
        weights = self.levels.frame.select("level", "own").toDF("_level", LEVEL_WEIGHTS)
        keyed_df = df.withColumn(
            "_level", as_column(self.design.category).cast("string")
        )
        return broadcast_or_skew_join(
            keyed_df, replace(self.levels, frame=weights), ["_level"], "left"
        ).drop("_level")

    def prediction(self) -> Column:
        """Return the prediction expression to apply to the output of `with_level_weights`."""
        return self.design.value(
            double_array_literal(self.shared), F.col(LEVEL_WEIGHTS)
        )

    def predict(self, df: DataFrame, output_col: str = "predicted") -> DataFrame:
        """Add a prediction column. All indicators are 0 for an unseen level."""
        return (
            self.with_level_weights(df)
            .withColumn(output_col, self.prediction())
            .drop(LEVEL_WEIGHTS)
        )


def model_table(spark: SparkSession, model: RidgeModel) -> DataFrame:
    """Return one row per `term`, with its `weight` and the `level` of its indicator, if any."""
    design = model.design
    shared_rows = [
        (term_name(term), None, w) for term, w in zip(design.shared_terms, model.shared)
    ]
    level_terms = [
        make_struct(
            term=name,
            level=F.col("level"),
            weight=F.col("own")[i] / design.copies(factors),
        )
        for i, factors in enumerate(design.own_terms)
        for name in design.own_names(F.col("code"), factors)
    ]
    shared_df = create_local_df(spark, shared_rows, WEIGHTS_SCHEMA)
    return (
        shared_df.union(model.levels.frame.select(explode_structs(level_terms)))
        if level_terms
        else shared_df
    )


def save_model(spark: SparkSession, model: RidgeModel, path: str) -> None:
    """Write the model's weights, dictionary and settings to one directory.

    The settings are cleared first and written last, so a partially saved model cannot be loaded.
    """
    weights, dictionary = model_table(spark, model), model.levels.frame
    if model.levels.is_small:
        weights, dictionary = weights.coalesce(1), dictionary.coalesce(1)
    write_json(spark, f"{path}/model.json", {})
    run_concurrently(
        spark,
        [
            lambda: write_table(weights, f"{path}/weights"),
            lambda: save_dictionary(dictionary, f"{path}/dictionary.json"),
        ],
    )
    write_json(
        spark, f"{path}/model.json", {"alpha": model.alpha, **asdict(model.design)}
    )


def load_model(spark: SparkSession, path: str) -> RidgeModel:
    """Load a saved model. Its order and features come from the saved settings, not the caller."""
    settings = read_json(spark, f"{path}/model.json")
    if not settings:
        raise MissingInputError(f"the model in {path} was not saved completely")
    alpha = settings.pop("alpha")
    design = RidgeDesign(**{**settings, "numeric": tuple(settings["numeric"])})
    dictionary = load_dictionary(spark, f"{path}/dictionary.json")
    weights = scan_table(spark, f"{path}/weights", WEIGHTS_SCHEMA)
    return RidgeModel.from_terms(design, alpha, dictionary, weights)
