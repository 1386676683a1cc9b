"""Candidate generation for a chosen-path set similarity join (Christiani, Pagh and Sivertsen, 2018).

Each tree node samples random sketch positions and, for each position, assigns every set to a child node based on its
MinHash token. It samples just enough positions for a pair at the similarity threshold to share one child on average,
while less similar pairs are quickly separated. Small nodes are compared exhaustively, and multiple independent trees
recover the pairs that a single tree misses.

A large cluster of near-duplicates would never split into small nodes, so a node also stops branching when its members
are so similar that splitting would cost more than comparing them.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    lit,
    log,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from stocktake.llm.frames import prefilter, uniform
from stocktake.llm.shingles import SKETCH_TOKENS, ShingleSimilarity
from stocktake.sinks.workspace import materialize

# Number of tree levels to expand before node sizes are first computed, and between subsequent size checks.
_FIRST_LEVELS, _LATER_LEVELS = 2, 3
_CANDIDATE_DDL = "anchor long, doc_id long, n_shingles long"


@dataclass(frozen=True)
class ForestConfig:
    """Tuning parameters for the chosen-path forest.

    Attributes:
        recall: probability of finding a pair at the threshold, even if all its paths reach the maximum depth.
            Nearly all paths end at the second level, where far fewer pairs are missed.
        leaf_size: maximum number of sets in a node that counts as small.
        block_size: number of texts per block. Each task compares two blocks on their full shingle sets.
    """

    recall: float = 0.995
    leaf_size: int = 256
    block_size: int = 512
    seed: int = 0

    def depths(self, num_sets: int) -> range:
        """Return the depths at which node sizes are checked. The last is deep enough to separate 50% similar sets."""
        required_depth = max(
            _FIRST_LEVELS, math.ceil(math.log2(max(num_sets, 1) / self.leaf_size))
        )
        return range(_FIRST_LEVELS, required_depth + _LATER_LEVELS, _LATER_LEVELS)

    def trees(self, depth: int, similarity: float) -> int:
        """Return the tree count for the target recall, based on the per-tree collision probability at ``depth``."""
        num_samples, extra_sample_prob = divmod(1 / similarity, 1)
        collision_prob = 1.0
        for _ in range(depth):
            miss_prob = 1 - similarity * collision_prob
            collision_prob = 1 - miss_prob**num_samples * (
                1 - extra_sample_prob + extra_sample_prob * miss_prob
            )
        return (
            math.ceil(math.log(1 - self.recall, 1 - collision_prob))
            if collision_prob < 1
            else 1
        )


def find_candidates(
    sketches: DataFrame, metric: ShingleSimilarity, config: ForestConfig
) -> DataFrame:
    """Return candidate groups such that each similar pair in ``sketches`` shares a group, at the configured recall.

    Each row holds a member's ``doc_id`` and ``n_shingles`` and its group's minimum ID as ``anchor``. Different trees
    mostly find the same groups, which get the same anchor and so are compared only once. Pairs are not enumerated.
    """
    depths = config.depths(sketches.count())
    similarity = metric.percent / 100
    num_trees = config.trees(depths[-1], similarity)
    is_small = col("size") <= config.leaf_size
    should_stop = is_small | _should_stop_branching(metric, num_trees, config.leaf_size)

    members = _build_initial_nodes(sketches, num_trees, similarity, config)
    leaves = []
    for depth in depths:
        node_stats = materialize(
            _compute_node_stats(members).withColumn(
                "is_leaf", should_stop | lit(depth == depths[-1])
            ),
            "census",
        )
        members_with_stats = materialize(members.join(node_stats, "node"), "counted")
        leaves.append(members_with_stats.filter("is_leaf"))
        if node_stats.filter("NOT is_leaf").isEmpty():
            break
        members = _branch(
            members_with_stats.filter("NOT is_leaf").select(members.columns),
            similarity,
            _LATER_LEVELS,
        )
    leaves = reduce(DataFrame.union, leaves)
    large_leaves = leaves.filter(~is_small).select("anchor", "doc_id", "n_shingles")
    return (
        _compare_leaf_sketches(leaves.filter(is_small), metric)
        .union(large_leaves)
        .distinct()
    )


def _branch(members: DataFrame, similarity: float, levels: int) -> DataFrame:
    """Assign each member to children of its ``node``. Each node samples 1 / ``similarity`` positions on average."""
    sample_indices = sequence(lit(1), floor(1 / similarity + uniform("node")))
    position = pmod(xxhash64("node", "pick"), lit(SKETCH_TOKENS))
    child = xxhash64("node", "pick", col("tokens")[position])
    for _ in range(levels):
        members = (
            members.withColumn("pick", explode(sample_indices))
            .withColumn("node", child)
            .drop("pick")
        )
    return members


def _build_initial_nodes(
    sketches: DataFrame, num_trees: int, similarity: float, config: ForestConfig
) -> DataFrame:
    """Return node memberships after expanding the first tree levels.

    By then most sets are in singleton nodes, and most small nodes are duplicated across trees. Singletons are dropped
    and small nodes deduplicated before the join, so sketches are shuffled to only one copy of each.
    """
    roots = array(*(xxhash64(lit(config.seed), lit(tree)) for tree in range(num_trees)))
    fingerprinted = sketches.withColumn(
        "mark", xxhash64("doc_id", "n_shingles", "tokens")
    )
    nodes = _branch(
        fingerprinted.withColumn("node", explode(roots)), similarity, _FIRST_LEVELS
    )
    shared_nodes = (
        nodes.groupBy("node")
        .agg(count("*").alias("size"), bit_xor("mark").alias("marks"))
        .filter("size > 1")
    )
    dedup_key = (
        when(col("size") <= config.leaf_size, col("marks"))
        .otherwise(col("node"))
        .alias("content")
    )
    unique_nodes = materialize(
        shared_nodes.groupBy(dedup_key).agg(F.min("node").alias("node")).select("node"),
        "nodes",
    )
    members = prefilter(nodes.select("node", "doc_id"), unique_nodes, "node").join(
        unique_nodes, "node", "semi"
    )
    return materialize(members.join(sketches, "doc_id"), "members")


def _compute_node_stats(members: DataFrame) -> DataFrame:
    """Compute ``size``, ``anchor`` and estimated mean pairwise token ``agreement`` for each non-singleton node.

    Each token maps to +1 or -1 by its lowest bit. In the squared mean, unequal tokens cancel out in expectation.
    """
    squared_means = (
        f"pow(2 * sum(tokens[{position}] & 1) / count(*) - 1, 2)"
        for position in range(SKETCH_TOKENS)
    )
    agreement = expr(f"({' + '.join(squared_means)}) / {SKETCH_TOKENS} AS agreement")
    node_stats = members.groupBy("node").agg(
        count("*").alias("size"), F.min("doc_id").alias("anchor"), agreement
    )
    return node_stats.filter("size > 1")


def _should_stop_branching(
    metric: ShingleSimilarity, num_trees: int, leaf_size: int
) -> Column:
    """Return whether sketches would prune few of a node's pairs and comparing is cheaper than further branching.

    For a node the size of n leaves, comparing costs n per member. Branching costs n ** rho per tree,
    where rho = log(similarity) / log(agreement).
    """
    num_leaves = col("size") / leaf_size
    agreement = col("agreement")
    is_comparison_cheaper = math.log(metric.percent / 100) * log(num_leaves) <= log(
        agreement
    ) * log(num_leaves / num_trees)
    return (
        agreement * SKETCH_TOKENS >= metric.min_equal_tokens
    ) & is_comparison_cheaper


def _compare_leaf_sketches(leaves: DataFrame, metric: ShingleSimilarity) -> DataFrame:
    """Compare sketches pairwise within each small node and group the members that may match."""

    def group_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, shingle_counts, tokens = batch["members"].flatten().flatten()
            sketches = tokens.flatten().to_numpy().reshape(-1, SKETCH_TOKENS)
            anchor_indices = metric.first_alike(
                shingle_counts.to_numpy(),
                sketches,
                batch["members"].value_lengths().to_numpy(),
            )
            candidates = pa.record_batch(
                {
                    "anchor": doc_ids.take(anchor_indices),
                    "doc_id": doc_ids,
                    "n_shingles": shingle_counts,
                }
            )
            yield candidates.filter(np.bincount(anchor_indices)[anchor_indices] > 1)

    members = sort_array(collect_list(struct("doc_id", "n_shingles", "tokens"))).alias(
        "members"
    )
    return (
        leaves.groupBy("node")
        .agg(members)
        .select("members")
        .mapInArrow(group_candidates, _CANDIDATE_DDL)
    )
