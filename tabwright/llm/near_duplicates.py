"""Near-duplicate detection: MinHash LSH generates candidates, and full shingle sets verify them.

1. Documents with identical shingle sets collapse into one node, so exact duplicates add no work.
2. In each bucket of each band, every node gets one candidate edge to the bucket's smallest node.
   These star graphs are linear in the bucket size, whereas all pairs would be quadratic.
3. Each connected component of the stars is a candidate cluster (`family`), whose edges are
   verified exactly. A member that does not match its star's hub can still match another member.

There are no false positives. An edge is missed only if its endpoints fall into different clusters.
That probability is at most `minhash.MAX_FALSE_NEGATIVE_RATE` at the threshold, and far lower above.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.columns import as_columns
from tabwright.llm.arrays import splitmix64
from tabwright.llm.batches import Batches, rebatch_by_bytes
from tabwright.llm.components import connected_components
from tabwright.llm.confirmation import SimilarityVerifier, build_verified_edges
from tabwright.llm.minhash import (
    compute_lsh_buckets,
    choose_band_width,
    build_shingle_sets,
)
from tabwright.llm.row_keys import ROW_KEY, join_by_row_key, select_with_row_key
from tabwright.llm.storage import delete_materialized, materialize
from tabwright.plans.sizing import checkpoint_and_measure
from tabwright.plans.skew import broadcast_or_skew_join, skew_join
from tabwright.settings import Setting

SHINGLE_WORDS = 5
JACCARD_THRESHOLD = 0.8

# Approximate number of shingles that one task compares at a time. Does not affect results.
BLOCK_SHINGLES = Setting("spark.tabwright.blockShingles", 500_000)

# Each node counts as at least this many shingles, which bounds the number of nodes in a block.
_MIN_NODE_WEIGHT = 128

_SKETCH_SCHEMA = (
    "key_id BIGINT, key_hash BIGINT, has_no_id BOOLEAN, "
    "n_shingles BIGINT, node BIGINT, buckets ARRAY<BIGINT>"
)


def _compute_sketches(batches: Batches, shingle_words: int, width: int) -> Batches:
    """Replace each text with its shingle count, `node` (shingle set hash) and LSH buckets."""
    for batch in rebatch_by_bytes(batches):
        shingle_sets = build_shingle_sets(batch["text"], shingle_words)
        yield (
            batch.drop_columns(["text"])
            .append_column("n_shingles", pa.array(shingle_sets.lengths))
            .append_column(
                "node", pa.array(splitmix64(shingle_sets.sums()).view(np.int64))
            )
            .append_column(
                "buckets", compute_lsh_buckets(shingle_sets, width).to_lists()
            )
        )


def _min_row_key() -> Column:
    """Return an aggregate for a group's smallest row key, which identifies the row to keep."""
    return F.min(F.struct("has_no_id", *ROW_KEY)).alias("first")


def build_star_edges(nodes: DataFrame) -> DataFrame:
    """Return the distinct edges from each `node` to the smallest node (`hub`) of its buckets."""
    node_buckets = nodes.select("node", F.explode("buckets").alias("bucket"))
    hubs = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("hub"), F.count("*").alias("size")
    )
    star_edges = skew_join(
        node_buckets, [materialize(hubs.filter("size > 1"), "hubs")], ["bucket"]
    )
    return star_edges.groupBy("node", "hub").agg(F.sum("size").alias("company"))


def _build_candidate_clusters(nodes: DataFrame) -> DataFrame:
    """Return nodes that have candidates, with their `block` and cluster's `centre` and `blocks`.

    The centre is the node with the most bucket collisions. In a cluster of independently edited
    copies, that is the original.
    """
    star_edges = materialize(build_star_edges(nodes), "stars")
    members = materialize(
        star_edges.groupBy("node")
        .agg(F.sum("company").alias("company"))
        .join(connected_components(star_edges.select("node", "hub")), "node", "left")
        .join(nodes.drop("buckets"), "node")
        .withColumn("family", F.coalesce("root", "node")),
        "members",
    )
    total_weight = F.sum(F.greatest("n_shingles", F.lit(_MIN_NODE_WEIGHT)))
    num_blocks = F.least(
        F.ceil(total_weight / BLOCK_SHINGLES.get(nodes.sparkSession)), F.count("*")
    )
    centre = F.max(F.struct("company", "node"))["node"]
    clusters = members.groupBy("family").agg(
        num_blocks.alias("blocks"), centre.alias("centre")
    )
    block = F.pmod("node", "blocks").alias("block")
    clustered_nodes = broadcast_or_skew_join(
        members, checkpoint_and_measure(clusters), ["family"]
    )
    return clustered_nodes.select(
        *ROW_KEY, "node", "n_shingles", "centre", "blocks", block
    )


def _find_group_representatives(first_rows: DataFrame, edges: DataFrame) -> DataFrame:
    """Map each node to its group's smallest row key (`leader`), for groups with multiple rows."""
    components = first_rows.join(connected_components(edges), "node", "left")
    components = materialize(
        components.withColumn("root", F.coalesce("root", "node")), "nodes"
    )
    groups = components.groupBy("root").agg(
        F.min("first").alias("leader"), F.sum("rows").alias("n")
    )
    return broadcast_or_skew_join(
        components, checkpoint_and_measure(groups.filter("n > 1")), ["root"]
    ).select("node", "leader")


def _assign_groups(docs: DataFrame, shingle_words: int, threshold: float) -> DataFrame:
    """Return `n_shingles`, `component_id`, `is_first` (in its group) and `copies` per row key."""
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )
    keyed_docs = select_with_row_key(
        docs, F.isnull("doc_id").alias("has_no_id"), "text"
    )
    sketch_fn = partial(
        _compute_sketches,
        shingle_words=shingle_words,
        width=choose_band_width(threshold),
    )
    sketches = materialize(
        keyed_docs.mapInArrow(sketch_fn, _SKETCH_SCHEMA).filter("n_shingles > 0"),
        "sets",
    )
    first_rows = materialize(
        sketches.groupBy("node").agg(_min_row_key(), F.count("*").alias("rows")),
        "nodes",
    )
    nodes = sketches.join(first_rows.select("first.*"), ROW_KEY, "semi").dropDuplicates(
        ROW_KEY
    )
    nodes = materialize(nodes, "nodes")

    candidates = (
        _build_candidate_clusters(nodes)
        .join(keyed_docs, ROW_KEY)
        .dropDuplicates(["node"])
    )
    members = materialize(candidates.drop(*ROW_KEY, "has_no_id"), "families")
    verifier = SimilarityVerifier(
        shingle_words, Fraction(threshold).limit_denominator(1_000_000)
    )
    representatives = _find_group_representatives(
        first_rows, build_verified_edges(members, verifier)
    )

    copy_count = F.count("*").alias("copies")
    row_keys = sketches.groupBy(*ROW_KEY, "node", "n_shingles").agg(
        _min_row_key(), copy_count
    )
    representative = F.coalesce("leader", "first")
    assignments = broadcast_or_skew_join(
        row_keys, checkpoint_and_measure(representatives), ["node"], "left"
    ).select(
        *ROW_KEY,
        "n_shingles",
        F.when(~representative["has_no_id"], representative["key_id"]).alias(
            "component_id"
        ),
        (representative == F.col("first")).alias("is_first"),
        "copies",
    )
    assignments = materialize(assignments, "groups")
    delete_materialized(sketches, first_rows, nodes, members)
    return assignments


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
) -> DataFrame:
    """Group documents (`doc_id`, `text`) whose shingle sets meet a Jaccard similarity threshold.

    Words are split on ASCII whitespace, with A-Z lower-cased. The threshold is inclusive, and
    grouping is transitive. Appends `n_shingles`, `component_id` (the group's smallest id) and
    `kept` (whether that is the row's own id).

    A text that is null or has no words matches nothing. Null ids sort last. Duplicate rows all get
    the same result, and empty input gives empty output. Texts are never truncated. Other columns
    pass through unless their names collide with the new columns.
    """
    groups = _assign_groups(docs, shingle_words, threshold).drop("is_first", "copies")
    doc_id = F.col("doc_id").cast("long")
    component_id = F.when(F.isnull("n_shingles"), doc_id).otherwise(
        F.col("component_id")
    )
    return (
        join_by_row_key(docs, groups)
        .withColumns(
            {"n_shingles": F.zeroifnull("n_shingles"), "component_id": component_id}
        )
        .withColumn("kept", doc_id.eqNullSafe(F.col("component_id")))
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
) -> DataFrame:
    """Keep exactly one row, the one with the smallest id, per `find_near_duplicate_groups` group.

    Ties on id are broken by the lowest text hash, then by the sort order of the other columns.
    Rows without words are always kept. The output has the same columns as `docs`.
    """
    groups = _assign_groups(docs, shingle_words, threshold).select(
        *ROW_KEY, "is_first", "copies"
    )
    other_columns = F.struct(*as_columns(docs.drop("text").columns)).alias("others")
    flagged_docs = join_by_row_key(docs.select("doc_id", "text", other_columns), groups)
    deduplicated = flagged_docs.filter(
        "is_first IS NULL OR is_first AND copies = 1"
    ).select("text", "others")
    if not groups.filter("is_first AND copies > 1").isEmpty():
        tied_docs = flagged_docs.filter("is_first AND copies > 1")
        deduplicated = deduplicated.union(
            tied_docs.groupBy("text").agg(F.min("others"))
        )
    return deduplicated.select("text", "others.*").select(*as_columns(docs.columns))
