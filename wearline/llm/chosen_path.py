"""Candidate generation for a set similarity join, using Chosen Path trees.

The root of a tree holds all documents. Each node samples a few MinHash positions and partitions its
documents by their tokens at those positions, so similar documents tend to share a child. Small
nodes are compared exhaustively and large ones are split again. Splitting never separates
near-duplicates, so a large node's dense core is removed from the tree and compared directly.
Independent trees are added until the target recall is reached (Christiani, Pagh and Sivertsen,
"Scalable and robust set similarity join", 2018).
"""

import math
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline.llm.scratch import Scratch
from wearline.llm.shingle_sets import (
    NUM_MINHASHES,
    cluster_within_groups,
    sketches_agree,
)

# The first batch of trees is sized for this depth, so that most joins need no second batch.
_EXPECTED_DEPTH = 3
# A core is only extracted from its node if the fringe size is at most this multiple of node_limit.
_FRINGE_NODES = 4


@dataclass(frozen=True)
class PathPlan:
    """Tree parameters for finding a pair of similarity ``threshold`` with probability ``recall``."""

    threshold: float
    recall: float

    @property
    def tokens_per_step(self) -> int:
        """Tokens per split, chosen so a threshold pair matches on all about half the time."""
        return min(max(int(math.log(0.5) / math.log(min(self.threshold, 0.99))), 1), 8)

    @property
    def branches(self) -> int:
        """Branching factor, chosen so a threshold pair shares one child node on average."""
        return math.ceil(self.threshold**-self.tokens_per_step)

    @property
    def least_agreement(self) -> int:
        """Minimum matching MinHashes for a candidate pair; uses half the false-negative budget."""
        return int(
            np.searchsorted(np.cumsum(self._agreements()), (1 - self.recall) / 2)
        )

    def trees(self, depth: int) -> int:
        """Return the number of trees needed if a threshold pair is only compared at ``depth``."""
        collision_prob = np.linspace(0, 1, NUM_MINHASHES + 1) ** self.tokens_per_step
        survival_prob = 1.0 * (np.arange(NUM_MINHASHES + 1) >= self.least_agreement)
        for _ in range(depth):
            survival_prob = 1 - (1 - collision_prob * survival_prob) ** self.branches
        match_pmf = self._agreements()
        return next(
            n
            for n in count(1)
            if match_pmf @ (1 - survival_prob) ** n <= 1 - self.recall
        )

    def _agreements(self) -> np.ndarray:
        """Return the binomial distribution of the number of matching MinHashes."""
        matches = np.arange(NUM_MINHASHES + 1)
        p = self.threshold
        coefficients = np.array([math.comb(NUM_MINHASHES, k) for k in matches], float)
        return coefficients * p**matches * (1 - p) ** (NUM_MINHASHES - matches)


def candidate_groups(
    sketches: DataFrame, plan: PathPlan, node_limit: int, scratch: Scratch
) -> DataFrame:
    """Group documents so that a similar pair shares a group, with at least one of them in its core.

    ``sketches`` has ``doc_id`` and ``minhashes``. Returns ``group``, ``pivot`` (a group member),
    ``dense`` (whether the group may exceed ``node_limit``), ``doc_id`` and ``core``.
    """
    leaves = []
    cores = []
    built_trees = 0
    max_depth = _EXPECTED_DEPTH
    while built_trees < (required_trees := plan.trees(max_depth)):
        roots = F.sequence(F.lit(built_trees).cast("long"), F.lit(required_trees - 1))
        children = _branch_nodes(sketches.withColumn("node", F.explode(roots)), plan)
        # Most children of a root are singletons, so join the sketches back only for large nodes.
        members = scratch.store(_with_node_sizes(children.drop("minhashes"), scratch))
        for depth in count(1):
            leaves.append(
                members.filter(F.col("size") <= node_limit).select("node", "doc_id")
            )
            large_nodes = members.filter(F.col("size") > node_limit)
            if large_nodes.isEmpty():
                break
            if depth == 1:
                large_nodes = scratch.store(large_nodes.join(sketches, "doc_id"))
            flagged = _with_cores(large_nodes, plan, node_limit, scratch)
            cores.append(flagged.filter("settled AND (core OR fringe)"))
            children = _branch_nodes(flagged.filter("NOT (settled AND core)"), plan)
            members = scratch.store(_with_node_sizes(children, scratch))
        built_trees = required_trees
        max_depth = max(max_depth, depth)
    leaf_groups = _compare_leaves(reduce(DataFrame.union, leaves), sketches, plan)
    dense_groups = [
        df.selectExpr("node", "pivot", "true", "doc_id", "core") for df in cores
    ]
    return scratch.store(reduce(DataFrame.union, dense_groups, leaf_groups))


def _branch_nodes(members: DataFrame, plan: PathPlan) -> DataFrame:
    """Assign each document to child nodes by hashing its tokens at the node's sampled positions."""

    def hash_child(branch: int) -> Column:
        hashes = (
            F.xxhash64("node", F.lit(branch), F.lit(n))
            for n in range(plan.tokens_per_step)
        )
        tokens = (
            F.col("minhashes")[F.pmod(h, NUM_MINHASHES).cast("int")] for h in hashes
        )
        return F.xxhash64("node", F.lit(branch), *tokens)

    nodes = F.explode(F.array(*map(hash_child, range(plan.branches))))
    return members.select(nodes.alias("node"), "doc_id", "minhashes")


def _with_node_sizes(members: DataFrame, scratch: Scratch) -> DataFrame:
    """Add each node's ``size`` and a pseudorandom ``pivot``, and drop singleton nodes."""
    pivot = F.min_by("doc_id", F.xxhash64("node", "doc_id"))
    sizes = members.groupBy("node").agg(
        F.count("*").alias("size"), pivot.alias("pivot")
    )
    return members.join(scratch.store(sizes.filter("size > 1")), "node")


def _with_cores(
    members: DataFrame, plan: PathPlan, node_limit: int, scratch: Scratch
) -> DataFrame:
    """Flag the ``core`` around each pivot, and whether it is compared directly (``settled``).

    Sketch distance is a metric, so any match of a core document outside the core is in the
    ``fringe``.
    """
    core_radius = round(NUM_MINHASHES * (1 - 0.9 * plan.threshold))
    fringe_radius = core_radius + NUM_MINHASHES - plan.least_agreement
    pivots = scratch.store(
        members.filter("doc_id = pivot").selectExpr("node", "minhashes AS centre")
    )
    mismatches = F.zip_with("minhashes", "centre", lambda x, y: x != y)
    distance = F.size(F.array_remove(mismatches, False)).alias("distance")
    distances = scratch.store(
        members.join(pivots, "node").select(*members.columns, distance)
    )
    distances = distances.withColumns(
        {
            "core": F.col("distance") <= core_radius,
            "fringe": F.col("distance").between(core_radius + 1, fringe_radius),
        }
    )
    has_large_core = 2 * F.count_if("core") >= node_limit
    has_small_fringe = F.count_if("fringe") <= _FRINGE_NODES * node_limit
    node_flags = distances.groupBy("node").agg(
        (has_large_core & has_small_fringe).alias("settled")
    )
    return distances.join(scratch.store(node_flags), "node")


def _compare_leaves(
    leaves: DataFrame, sketches: DataFrame, plan: PathPlan
) -> DataFrame:
    """Compare all sketches within each leaf, deduplicating leaves and results across trees."""

    def explode_groups(groups: DataFrame) -> DataFrame:
        group_cols = F.xxhash64("doc_ids").alias("group"), F.col("doc_ids")[0].alias(
            "pivot"
        )
        unique_groups = (
            groups.select("doc_ids").distinct().select(*group_cols, "doc_ids")
        )
        return unique_groups.select(
            "group", "pivot", F.explode("doc_ids").alias("doc_id")
        )

    leaf_docs = leaves.groupBy("node").agg(
        F.sort_array(F.collect_list("doc_id")).alias("doc_ids")
    )
    members = (
        explode_groups(leaf_docs)
        .join(sketches, "doc_id")
        .select("group", "doc_id", "minhashes")
    )
    clusters = cluster_within_groups(
        members, partial(sketches_agree, least=plan.least_agreement)
    )
    return explode_groups(clusters).selectExpr(
        "group", "pivot", "false AS dense", "doc_id", "true AS core"
    )
