"""Exact Gini splits for relapse versus all other outcomes, and a decision tree built from them.

Unlike the forest, this evaluates every value of every feature on all rows and breaks ties
deterministically, so results can be verified from row counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from whatif.functions.nulls import coalesce_zero
from whatif.functions.outcomes import is_relapse
from whatif.operators.counting import aggregate_by_feature_value
from whatif.schema import FEATURES, NUMERIC_FEATURES
from whatif.sources.literals import literal_array
from whatif.sources.scratch import materialize, scratch_scope

# Gains within this tolerance are treated as equal, and gains at or below it as zero.
TOLERANCE = 1e-12

# Hash buckets per categorical feature. Splits are compared within each bucket, then across buckets.
_SPLIT_BUCKETS = 64


@dataclass
class Node:
    """A tree node. Node ``n`` routes rows matching its split to ``2n``, the rest to ``2n + 1``."""

    node_no: int
    n_rows: int
    ja_rows: int
    feature: str | None = None
    split_value: str | None = None

    def goes_left(self) -> Column:
        if self.feature in NUMERIC_FEATURES:
            return F.col(self.feature) <= int(self.split_value)
        return F.col(self.feature).cast("string") == self.split_value


def _weighted_impurity(n_rows: Column, n_pos: Column) -> Column:
    """Return the Gini impurity weighted by row count."""
    positive_rate = F.try_divide(n_pos, n_rows)
    return 2 * positive_rate * (1 - positive_rate) * n_rows


def _bucket_window() -> WindowSpec:
    return Window.partitionBy("node_no", "feature", "heat")


def _all_splits(counts: DataFrame, nodes: Sequence[Node]) -> DataFrame:
    """Return every split of the nodes that has two non-empty children, with its Gini gain."""
    is_numeric = F.col("feature").isin(*NUMERIC_FEATURES)
    value = F.col("category")
    threshold = F.when(is_numeric, value.cast("bigint"))
    # Numeric features use a single bucket, since their left counts are cumulative over all values.
    bucket = F.when(is_numeric, 0).otherwise(
        F.pmod(F.hash(value), F.lit(_SPLIT_BUCKETS))
    )

    def count_left(name: str) -> Column:
        running_sum = F.sum(name).over(
            _bucket_window().orderBy("number", "split_value")
        )
        return F.when(is_numeric, running_sum).otherwise(F.col(name))

    def get_node_stat(field: str) -> Column:
        node_ids = literal_array([node.node_no for node in nodes], "int")
        stats = literal_array([getattr(node, field) for node in nodes], "bigint")
        return F.map_from_arrays(node_ids, stats)[F.col("node_no")]

    n_rows = get_node_stat("n_rows")
    n_pos = get_node_stat("ja_rows")
    left_rows = F.col("left_rows")
    left_pos = F.col("left_ja")
    right_rows = F.col("right_rows")
    right_pos = F.col("right_ja")
    child_impurity = _weighted_impurity(left_rows, left_pos) + _weighted_impurity(
        right_rows, right_pos
    )
    gain = (_weighted_impurity(n_rows, n_pos) - child_impurity) / n_rows
    return (
        aggregate_by_feature_value(
            counts, FEATURES, ["node_no"], n=F.sum("n_rows"), ja=F.sum("ja_rows")
        )
        .withColumns({"heat": bucket, "number": threshold, "split_value": value})
        .withColumns({"left_rows": count_left("n"), "left_ja": count_left("ja")})
        .withColumns({"right_rows": n_rows - left_rows, "right_ja": n_pos - left_pos})
        .filter(right_rows > 0)
        .withColumn("gain", F.greatest(gain, F.lit(0.0)))
    )


def _best_splits(counts: DataFrame, nodes: Sequence[Node], per: str) -> DataFrame:
    """Return the split with the largest gain per node or per feature.

    Ties go to the earlier feature, then to the smaller value. Splits are first filtered within
    buckets, so that a high-cardinality feature is never shuffled to a single task.
    """
    gain = F.col("gain")

    def is_near_best(window: WindowSpec) -> Column:
        return gain >= F.max(gain).over(window) - TOLERANCE

    preceding = (
        _bucket_window()
        .orderBy("number", "split_value")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_max = gain > F.coalesce(F.max(gain).over(preceding), F.lit(-1.0))
    group_window = Window.partitionBy(per)
    feature_order = F.array_position(
        literal_array(FEATURES, "string"), F.col("feature")
    )
    rank = F.row_number().over(
        group_window.orderBy(feature_order, "number", "split_value")
    )

    splits = _all_splits(counts, nodes)
    for predicate in (
        is_near_best(_bucket_window()) & is_new_max,
        is_near_best(group_window),
        rank == 1,
    ):
        splits = splits.withColumn("stays", predicate).filter("stays")
    return splits


def best_split_per_feature(outcomes: DataFrame) -> DataFrame:
    """Return the best split and child row counts for each feature that can split the outcomes."""
    root = Node(1, *outcomes.agg(F.count("*"), F.count_if(is_relapse())).first())
    counts = outcomes.withColumns(
        {"node_no": F.lit(1), "n_rows": F.lit(1), "ja_rows": is_relapse().cast("int")}
    )
    return _best_splits(counts, [root], per="feature")


def _assign_leaf(nodes: dict[int, Node], node_no: int = 1) -> Column:
    """Return the node number of the leaf that each row reaches in the current tree."""
    node = nodes[node_no]
    if node.feature is None:
        return F.lit(node_no)
    left, right = (_assign_leaf(nodes, 2 * node_no + side) for side in (0, 1))
    return F.when(node.goes_left(), left).otherwise(right)


def grow_tree(outcomes: DataFrame, max_depth: int) -> list[Node]:
    """Grow a tree level by level, with one pass per level over the distinct feature combinations.

    Only the best split of each node is collected to the driver.
    """
    with scratch_scope(outcomes.sparkSession):
        counts = materialize(
            outcomes.groupBy(*FEATURES).agg(
                F.count("*").alias("n_rows"), F.count_if(is_relapse()).alias("ja_rows")
            )
        )
        totals = counts.agg(
            coalesce_zero(F.sum("n_rows")), coalesce_zero(F.sum("ja_rows"))
        ).first()
        nodes = {1: Node(1, *totals)}
        for depth in range(max_depth):
            level = [node for node in nodes.values() if node.node_no >= 2**depth]
            assigned = counts.withColumn("node_no", _assign_leaf(nodes))
            best = _best_splits(
                assigned.filter(F.col("node_no") >= 2**depth), level, per="node_no"
            )
            selected_splits = best.filter(F.col("gain") > TOLERANCE).collect()
            if not selected_splits:
                break
            for split in selected_splits:
                parent, left_no = nodes[split.node_no], 2 * split.node_no
                parent.feature, parent.split_value = split.feature, split.split_value
                nodes[left_no] = Node(left_no, split.left_rows, split.left_ja)
                nodes[left_no + 1] = Node(left_no + 1, split.right_rows, split.right_ja)
    return [nodes[node_no] for node_no in sorted(nodes)]
