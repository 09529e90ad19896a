"""Exact similarity verification within near-duplicate candidate clusters of any size.

Each cluster is split into task-sized blocks, and its center (the most central node) is replicated to
every block. Nodes that connect to the center are resolved, so a cluster of duplicates takes a single
pass. The remaining unmatched nodes are compared against other blocks only if they share enough of
their shingles. Tasks return one label per node rather than matching pairs.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.llm.arrays import RaggedArray, find_run_starts
from tabwright.llm.batches import Batches, rebatch_by_bytes, total_text_bytes
from tabwright.llm.minhash import build_shingle_sets
from tabwright.llm.parcels import (
    PAYLOAD_SCHEMA,
    UnpackedPayloads,
    map_shards,
    build_payload_batch,
    rows_of,
    compute_num_shards,
)
from tabwright.llm.storage import delete_materialized, materialize
from tabwright.plans.sizing import checkpoint_and_measure
from tabwright.plans.skew import broadcast_or_skew_join

# Sentinel owner for shingles that are not exclusive to a single unmatched node.
_MULTIPLE_OWNERS = 0

Numbers = TypeVar("Numbers", np.ndarray, Column)


@dataclass(frozen=True)
class SimilarityVerifier:
    """Jaccard similarity settings for near duplicates, and the executor-side steps that use them."""

    shingle_words: int
    threshold: Fraction

    def deal_shingles(self, batches: Batches, shards: int) -> Batches:
        """Shard each batch's distinct shingles, tagging those that occur once with their `holder`."""
        for batch in rebatch_by_bytes(batches):
            shingle_sets = build_shingle_sets(batch["text"], self.shingle_words)
            shingles, first_indices, counts = np.unique(
                shingle_sets.values, return_index=True, return_counts=True
            )
            owners = np.where(
                counts > 1,
                _MULTIPLE_OWNERS,
                batch["holder"].to_numpy()[shingle_sets.rows()[first_indices]],
            )
            yield build_payload_batch(shingles % shards, rows_of(shingles, owners))

    def are_alike(self, overlaps: Numbers, size_sums: Numbers) -> Numbers:
        numerator, denominator = self.threshold.as_integer_ratio()
        return denominator * overlaps >= numerator * (size_sums - overlaps)

    def confirm(self, block: pa.Table) -> pa.Table:
        """Merge the labels of similar nodes in a block, for pairs where at least one node `is_hub`.

        Each hub is compared in turn with the nodes that still have a different label. The number
        of shingles a node shares with other labels is an upper bound on its overlap with any such
        node, which prunes most candidates before an intersection is computed.
        """
        block = block.sort_by([("is_centre", "descending"), ("node", "ascending")])
        shingle_sets = build_shingle_sets(
            block["text"].combine_chunks(), self.shingle_words
        )
        labels = block["label"].to_numpy().copy()
        sizes = shingle_sets.lengths

        order = np.argsort(shingle_sets.values)
        run_starts = find_run_starts(shingle_sets.values[order])
        owner_labels = np.repeat(labels, sizes)[order]
        is_shared = np.minimum.reduceat(
            owner_labels, run_starts
        ) != np.maximum.reduceat(owner_labels, run_starts)
        shingle_ids = np.empty(len(order), np.int64)
        shingle_ids[order] = RaggedArray(
            order, np.append(run_starts, len(order))
        ).rows()
        shared_indices = np.flatnonzero(is_shared[shingle_ids])
        shared_sets = RaggedArray(
            shingle_ids[shared_indices],
            np.searchsorted(shared_indices, shingle_sets.offsets),
        )

        shared_counts = shared_sets.lengths
        in_hub = np.zeros(len(run_starts), bool)
        is_pending = self.are_alike(shared_counts, sizes + shared_counts)
        for hub in np.flatnonzero(is_pending & block["is_hub"].to_numpy()):
            is_pending[hub] = False
            candidates = np.flatnonzero(is_pending & (labels != labels[hub]))
            max_overlaps = np.minimum(shared_counts[candidates], shared_counts[hub])
            candidates = candidates[
                self.are_alike(max_overlaps, sizes[candidates] + sizes[hub])
            ]
            if len(candidates):
                candidate_sets = shared_sets.take(candidates)
                in_hub[shared_sets[hub]] = True
                overlaps = RaggedArray(
                    in_hub[candidate_sets.values], candidate_sets.offsets
                ).sums(np.int64)
                in_hub[shared_sets[hub]] = False
                matches = candidates[
                    self.are_alike(overlaps, sizes[candidates] + sizes[hub])
                ]
                merge_mask = np.isin(labels, labels[[hub, *matches]])
                labels[merge_mask] = labels[merge_mask.argmax()]
        return pa.table({"node": block["node"], "was": block["label"], "label": labels})


def _verify_groups(
    df: DataFrame, group_cols: list[str], verifier: SimilarityVerifier
) -> DataFrame:
    """Return each node's label before and after `confirm`. Merges keep the first label, center first."""

    def verify_block(block: pa.Table) -> pa.Table:
        return verifier.confirm(block)

    blocks = df.select(
        *group_cols, "node", "label", "is_centre", "is_hub", "text"
    ).groupBy(*group_cols)
    return blocks.applyInArrow(verify_block, "node BIGINT, was BIGINT, label BIGINT")


def _explode_range(count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count_col) - 1))


def _link_within_blocks(members: DataFrame, verifier: SimilarityVerifier) -> DataFrame:
    """Label each member with the center if they connect within its block, or else a non-center node."""
    nodes_df = members.withColumns(
        {
            "label": F.col("node"),
            "is_centre": F.expr("node = centre"),
            "is_hub": F.lit(True),
        }
    )
    centers_df = nodes_df.filter("is_centre").withColumn(
        "block", _explode_range("blocks")
    )
    blocks_df = nodes_df.filter("NOT is_centre").unionByName(centers_df)
    return (
        _verify_groups(blocks_df, ["centre", "block"], verifier)
        .select("node", "label")
        .distinct()
    )


def _count_exclusive_shingles(parcels: UnpackedPayloads, shards: int) -> Batches:
    """Count a shard's shingles that are exclusive to each unmatched node, and reshard by node."""
    shingles, owners = map(np.concatenate, zip(*parcels))
    _, first_indices, counts = np.unique(
        shingles, return_index=True, return_counts=True
    )
    nodes, counts = np.unique(owners[first_indices[counts == 1]], return_counts=True)
    yield build_payload_batch(nodes % shards, rows_of(nodes, counts))


def _sum_exclusive_counts(parcels: UnpackedPayloads) -> Batches:
    owners, counts = map(np.concatenate, zip(*parcels))
    nodes, node_indices = np.unique(owners, return_inverse=True)
    yield pa.record_batch({"node": nodes, "private": np.bincount(node_indices, counts)})


def _prune_unmatchable_nodes(
    labeled_df: DataFrame, verifier: SimilarityVerifier
) -> DataFrame:
    """Drop unmatched nodes that have too many exclusive shingles to be similar to any other node.

    This removes the many documents that share only boilerplate, as well as heavily edited copies.
    Pruning takes a single pass, whereas comparing them would take one pass per block.
    """
    nodes_df = materialize(labeled_df, "divided")
    num_shards = compute_num_shards(nodes_df, total_text_bytes(nodes_df))
    owners_df = nodes_df.select(
        "text", F.expr(f"IF(label = centre, {_MULTIPLE_OWNERS}, node) AS holder")
    )
    shingles_df = owners_df.mapInArrow(
        partial(verifier.deal_shingles, shards=num_shards), PAYLOAD_SCHEMA
    )
    partial_counts = map_shards(
        shingles_df,
        partial(_count_exclusive_shingles, shards=num_shards),
        PAYLOAD_SCHEMA,
    )
    exclusive_counts = map_shards(
        partial_counts, _sum_exclusive_counts, "node BIGINT, private DOUBLE"
    )
    max_overlap = F.col("n_shingles") - F.zeroifnull("private")
    can_match = verifier.are_alike(max_overlap, F.col("n_shingles") + max_overlap)
    matchable_df = materialize(
        nodes_df.join(exclusive_counts, "node", "left")
        .filter(can_match)
        .drop("private"),
        "divided",
    )
    delete_materialized(nodes_df)
    return matchable_df


def _link_across_blocks(
    labeled_df: DataFrame, verifier: SimilarityVerifier
) -> DataFrame:
    """Return edges between labels by comparing each batch of a cluster's unmatched nodes with each block."""
    nodes_df = _prune_unmatchable_nodes(labeled_df, verifier).withColumn(
        "is_centre", F.lit(False)
    )
    unmatched_ratio = F.count_if(F.expr("label != centre")) / F.count("*")
    batch_counts = nodes_df.groupBy("centre").agg(
        F.ceil(F.max("blocks") * unmatched_ratio).alias("batches")
    )
    nodes_df = broadcast_or_skew_join(
        nodes_df, checkpoint_and_measure(batch_counts.filter("batches > 0")), ["centre"]
    )
    unmatched_df = (
        nodes_df.filter("label != centre")
        .withColumns(
            {"batch": F.pmod(F.xxhash64("node"), "batches"), "is_hub": F.lit(True)}
        )
        .withColumn("block", _explode_range("blocks"))
    )
    targets_df = nodes_df.withColumn("batch", _explode_range("batches")).withColumn(
        "is_hub", F.lit(False)
    )
    # Avoid adding an unmatched node to its own batch twice, as it would share every shingle with itself.
    targets_df = targets_df.filter(
        "label = centre OR batch != pmod(xxhash64(node), batches)"
    )
    relabeled_df = _verify_groups(
        unmatched_df.unionByName(targets_df), ["centre", "block", "batch"], verifier
    )
    return relabeled_df.filter("was != label").select("was", "label").distinct()


def build_verified_edges(members: DataFrame, verifier: SimilarityVerifier) -> DataFrame:
    """Return edges that connect exactly those members of a cluster that are transitively similar.

    `members` has one row per `node`, with its `text`, `n_shingles` and assigned `block`, plus its
    cluster's `centre` and number of `blocks`.
    """
    labels_df = materialize(_link_within_blocks(members, verifier), "labels")
    multi_block_df = members.filter("blocks > 1")
    if multi_block_df.isEmpty():
        return labels_df
    return labels_df.union(
        _link_across_blocks(multi_block_df.join(labels_df, "node"), verifier)
    )
