"""Inspect a forest: tree structure, feature importances and per-row feature contributions.

These functions operate on the model, whose size depends on the number and depth of its trees rather
than on the data. Only ``explain`` processes data rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from statistics import fmean

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from whatif.model.forest import Forest
from whatif.model.leaves import read_model_nodes
from whatif.operators.options import LazyCandidates
from whatif.schema import RELAPSED, SHORT_NAMES
from whatif.sources.literals import literal_array


@dataclass(frozen=True)
class TreeNode:
    """A tree node with its sample weights, and its split expressed in terms of the input columns.

    Rows whose ``feature`` equals ``category``, or is at most ``threshold``, go to node ``2n`` and
    the others to ``2n + 1``. ``children`` is in MLlib's order, which determines the leaf indices.
    """

    node_no: int
    weight: float
    ja_weight: float
    feature: str | None = None
    category: str | None = None
    threshold: float | None = None
    children: tuple[TreeNode, ...] = ()

    @property
    def relapse_share(self) -> float:
        return self.ja_weight / self.weight if self.weight else 0.0

    def walk(self) -> Iterator[TreeNode]:
        yield self
        for child in self.children:
            yield from child.walk()


def read_trees(spark: SparkSession, forest: Forest) -> list[TreeNode]:
    """Return the root node of every tree."""
    nodes = read_model_nodes(spark, forest.model)
    slots = forest.vocabulary.slots
    labels = forest.vocabulary.labels

    def build_node(tree_no: int, mllib_id: int, node_no: int) -> TreeNode:
        node = nodes[tree_no, mllib_id]
        weights = sum(node.impurityStats), dict(zip(labels, node.impurityStats)).get(
            RELAPSED, 0.0
        )
        if node.leftChild < 0:
            return TreeNode(node_no, *weights)
        feature, category = slots[node.split.featureIndex]
        left_values = node.split.leftCategoriesOrThreshold
        threshold = left_values[0] if category is None else None
        # MLlib may send rows that match the category (one-hot value 1) to either child.
        is_swapped = category is not None and 1 not in left_values
        children = (
            build_node(tree_no, node.leftChild, 2 * node_no + is_swapped),
            build_node(tree_no, node.rightChild, 2 * node_no + (not is_swapped)),
        )
        return TreeNode(node_no, *weights, feature, category, threshold, children)

    return [build_node(tree_no, 0, 1) for tree_no in range(forest.settings.num_trees)]


def column_importances(forest: Forest) -> list[tuple[str, int, float]]:
    """Return each input column's name, slot count and total impurity-based importance."""
    columns = [name for name, _ in forest.vocabulary.slots]
    importance = dict.fromkeys(columns, 0.0)
    for name, slot_importance in zip(
        columns, forest.model.featureImportances.toArray(), strict=True
    ):
        importance[name] += float(slot_importance)
    return [
        (name, n_slots, importance[name]) for name, n_slots in Counter(columns).items()
    ]


def _leaf_contributions(
    node: TreeNode, path_totals: dict[str, float]
) -> Iterator[dict[str, float]]:
    """Yield each feature's contribution to the relapse rate for every leaf, left to right."""
    if not node.children:
        yield path_totals
    for child in node.children:
        contribution = (
            path_totals.get(node.feature, 0.0)
            + child.relapse_share
            - node.relapse_share
        )
        yield from _leaf_contributions(
            child, path_totals | {node.feature: contribution}
        )


def part_column(feature: str) -> str:
    return f"{SHORT_NAMES[feature]}_part"


def explain(
    spark: SparkSession, forest: Forest, data: DataFrame | LazyCandidates
) -> DataFrame:
    """Add ``p_relapse``, plus a ``base_rate`` and one ``_part`` column per feature that sum to it.

    Each split on a decision path attributes its change in relapse rate to the split feature. A leaf
    determines the whole path, so contributions are precomputed per leaf and looked up for each row.
    """
    trees = read_trees(spark, forest)
    contributions = [list(_leaf_contributions(root, {})) for root in trees]
    leaf_offsets = literal_array(accumulate(map(len, contributions), initial=0), "int")
    # On very small datasets a tree's bootstrap sample can be empty. MLlib gives that tree no vote.
    voting_trees = [root for root in trees if root.weight] or trees

    def sum_contributions(feature: str) -> Column:
        per_leaf = (
            leaf.get(feature, 0.0) / len(voting_trees)
            for tree in contributions
            for leaf in tree
        )
        lookup = literal_array(per_leaf, "double")
        return F.aggregate("leaves", F.lit(0.0), lambda acc, leaf: acc + lookup[leaf])

    def add_contributions(profiles: DataFrame) -> DataFrame:
        global_leaf_ids = F.transform(
            "leaves", lambda leaf, tree: leaf.cast("int") + leaf_offsets[tree]
        )
        return (
            forest.predict(profiles, p_relapse="p_relapse", leaves="leaves")
            .withColumn("leaves", global_leaf_ids)
            .withColumn(
                "base_rate", F.lit(fmean(root.relapse_share for root in voting_trees))
            )
            .withColumns(
                {
                    part_column(name): sum_contributions(name)
                    for name in forest.settings.features
                }
            )
            .drop("leaves")
        )

    return forest.per_profile(data, add_contributions)
