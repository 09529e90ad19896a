"""Bounded, deterministic sampling of labelled texts for training classifiers."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.plans.sizing import checkpoint_and_measure
from tabwright.plans.skew import broadcast_or_skew_join

_HASH_BUCKETS = 2**40


def sample_classes(df: DataFrame, sample_key: Column, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` distinct rows, with an equal quota of at least one per `label`.

    Rows are selected by a hash of `sample_key`, independent of row order and partitioning. Adds
    `class_rows`, the size of the row's class before sampling, and `classes`, the number of classes.
    """
    class_sizes = checkpoint_and_measure(
        df.groupBy("label").agg(F.count("*").alias("class_rows"))
    )
    quota = max(max_rows // max(class_sizes.rows, 1), 1)
    hash_fraction = F.pmod(F.xxhash64(sample_key), F.lit(_HASH_BUCKETS)) / _HASH_BUCKETS
    # Prefilter so only about twice the quota reaches the window, however large a class is.
    candidates = broadcast_or_skew_join(df, class_sizes, ["label"]).filter(
        hash_fraction * F.col("class_rows") < 2 * quota + 32
    )
    rank = F.row_number().over(
        Window.partitionBy("label").orderBy(hash_fraction, sample_key)
    )
    sampled = (
        candidates.distinct().withColumn("place", rank).filter(F.col("place") <= quota)
    )
    return sampled.drop("place").withColumn("classes", F.lit(class_sizes.rows))


def collect_texts(sample: DataFrame, max_bytes: int) -> pa.Table:
    """Collect the distinct `label`, `text` and `class_rows` of a `sample_classes` sample.

    Texts are never truncated, so the last text of each class may exceed its share of `max_bytes`.
    """
    text_bytes = F.octet_length("text")
    sort_keys = [F.xxhash64("text"), "text"]
    preceding_bytes = (
        F.sum(text_bytes).over(Window.partitionBy("label").orderBy(*sort_keys))
        - text_bytes
    )
    texts = sample.select("label", "text", "class_rows", "classes").distinct()
    within_budget = texts.withColumn(
        "fits", preceding_bytes * F.col("classes") < max_bytes
    ).filter("fits")
    table = within_budget.select("label", "text", "class_rows").toArrow()
    return table.sort_by([("label", "ascending"), ("text", "ascending")])
