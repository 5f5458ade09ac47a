"""Train a random forest from class histograms, for histories too large for MLlib.

Follows MLlib's algorithm: a full-size bootstrap sample per tree, the best Gini split among a random
sqrt-sized subset of feature slots, and pruning of sibling leaves that predict the same class. Spark
aggregates the rows and only per-node counts reach the driver. The result is a standard MLlib model.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from whatif.model.bootstrap import BinnedPatterns, SplitCondition
from whatif.model.forest import ForestSettings
from whatif.model.vocabulary import Vocabulary
from whatif.schema import DOUBLE, INT, STRING, struct_of
from whatif.sources.literals import literal_table
from whatif.sources.outputs import write_json_document
from whatif.sources.scratch import scratch_folder, scratch_scope

# Maximum number of histogram counts per pass (16 MB). Remaining nodes are deferred to the next.
_COUNTS_PER_PASS = 2_000_000

_TREE_METADATA_SCHEMA = struct_of(treeID=INT, metadata=STRING, weights=DOUBLE)
_NODE_DATA_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint,
    gain: double, leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>
"""


class _Split(NamedTuple):
    """A split sending rows with ``slot`` <= ``threshold`` left. ``left`` is its bin condition."""

    slot: int
    threshold: float
    left: SplitCondition


@dataclass
class _Node:
    tree: int
    node_no: int
    steps: tuple[SplitCondition, ...]
    classes: np.ndarray
    split: _Split | None = None
    gain: float = -1.0
    children: tuple[_Node, ...] = ()


def _gini(class_counts: np.ndarray) -> np.ndarray:
    proportions = class_counts / np.maximum(class_counts.sum(axis=-1, keepdims=True), 1)
    return (proportions * (1 - proportions)).sum(axis=-1)


def _splits_by_slot(
    binned: BinnedPatterns, vocabulary: Vocabulary
) -> list[list[_Split]]:
    slot_splits: list[list[_Split]] = []
    for column, known in enumerate(vocabulary.categories.values()):
        for low in range(binned.starts[column], binned.starts[column] + len(known)):
            slot_splits.append(
                [_Split(len(slot_splits), 0.5, (column, low, low + 1, False))]
            )
    for column, thresholds in enumerate(
        binned.thresholds.values(), len(vocabulary.categories)
    ):
        low = binned.starts[column]
        bounds = enumerate(thresholds, low + 1)
        slot_splits.append(
            [
                _Split(len(slot_splits), value, (column, low, high, True))
                for high, value in bounds
            ]
        )
    return slot_splits


def _split_node(
    node: _Node, counts: np.ndarray, slot_splits: list[list[_Split]]
) -> None:
    """Apply the best split from a random subset of slots in place, if it reduces impurity."""
    rng = np.random.default_rng([node.tree, node.node_no])
    sampled_slots = rng.choice(
        len(slot_splits), math.ceil(math.sqrt(len(slot_splits))), replace=False
    )
    splits = [split for slot in sampled_slots for split in slot_splits[slot]]
    if not splits or np.count_nonzero(node.classes) < 2:
        return
    inside_counts = np.array(
        [counts[low:high].sum(axis=0) for _, _, (_, low, high, _) in splits]
    )
    child_counts = np.stack([inside_counts, node.classes - inside_counts])
    child_weights = child_counts.sum(axis=2) / node.classes.sum()
    gains = (child_weights * (_gini(node.classes) - _gini(child_counts))).sum(axis=0)
    best = gains.argmax()
    if gains[best] <= 0:
        return

    def make_child(side: int) -> _Node:
        *bins, left_is_inside = splits[best].left
        inside = left_is_inside != bool(side)
        class_counts = child_counts[0 if inside else 1, best].copy()
        return _Node(
            node.tree,
            2 * node.node_no + side,
            (*node.steps, (*bins, inside)),
            class_counts,
        )

    node.split, node.gain, node.children = (
        splits[best],
        float(gains[best]),
        (make_child(0), make_child(1)),
    )


def _prune_tree(node: _Node, max_depth: int) -> _Node:
    """Copy a tree down to ``max_depth``, merging sibling leaves that predict the same class."""
    children = tuple(
        _prune_tree(child, max_depth - 1) for child in node.children if max_depth > 0
    )
    predictions = {child.classes.argmax() for child in children}
    if len(predictions) > 1 or any(child.children for child in children):
        return replace(node, children=children)
    return replace(node, split=None, gain=-1.0, children=())


def _serialize_nodes(node: _Node, node_id: int = 0) -> list[tuple]:
    """Serialize a node and its descendants to MLlib's storage format, with pre-order IDs."""
    descendants = []
    child_ids = [-1, -1]
    split = (-1, [], -1)
    for side, child in enumerate(node.children):
        child_ids[side] = node_id + 1 + len(descendants)
        descendants += _serialize_nodes(child, child_ids[side])
    if node.split:
        split = (node.split.slot, [node.split.threshold], -1)
    class_counts = node.classes
    stats = (
        float(class_counts.argmax()),
        float(_gini(class_counts)),
        class_counts.astype(float).tolist(),
    )
    return [
        (node_id, *stats, int(class_counts.sum()), node.gain, *child_ids, split),
        *descendants,
    ]


def _to_mllib_model(
    spark: SparkSession, roots: list[_Node], n_slots: int, settings: ForestSettings
) -> RandomForestClassificationModel:
    """Write the trees in MLlib format and load them, as Python cannot pass it nodes directly."""
    params = {
        "impurity": "gini",
        "maxDepth": settings.max_depth,
        "maxBins": settings.max_bins,
        "seed": settings.seed,
    }

    def build_metadata(kind: str, **extra_params: int | str) -> dict:
        return {
            "class": f"org.apache.spark.ml.classification.{kind}ClassificationModel",
            "timestamp": 0,
            "sparkVersion": spark.version,
            "uid": f"{kind}Classifier_{uuid.uuid4().hex[-12:]}",
            "paramMap": params | extra_params,
            "defaultParamMap": {},
        }

    sizes = {
        "numFeatures": n_slots,
        "numClasses": len(roots[0].classes),
        "numTrees": len(roots),
    }
    metadata = (
        build_metadata(
            "RandomForest", numTrees=len(roots), featureSubsetStrategy="sqrt"
        )
        | sizes
    )
    trees = [
        (tree_id, json.dumps(build_metadata("DecisionTree")), 1.0)
        for tree_id in range(len(roots))
    ]
    nodes = [
        (tree_id, node)
        for tree_id, root in enumerate(roots)
        for node in _serialize_nodes(root)
    ]
    with scratch_scope(spark):
        path = scratch_folder(spark)
        write_json_document(spark, f"{path}/metadata", metadata)
        literal_table(spark, trees, _TREE_METADATA_SCHEMA).write.parquet(
            f"{path}/treesMetadata"
        )
        literal_table(
            spark, nodes, StructType.fromDDL(_NODE_DATA_SCHEMA)
        ).write.parquet(f"{path}/data")
        return RandomForestClassificationModel.load(path)


def grow_forests(
    binned: BinnedPatterns, vocabulary: Vocabulary, variants: Sequence[ForestSettings]
) -> dict[ForestSettings, RandomForestClassificationModel]:
    """Grow all trees together, with about one pass over the patterns per level.

    The variants differ only in tree count and depth. A smaller forest is a prefix of a larger one
    and a shallower tree is a truncated deeper one, so each tree is grown once for all variants.

    Only the smaller child of a split is counted. Its sibling is derived by histogram subtraction.
    """
    if any(variant.num_trees < 1 or variant.max_bins < 2 for variant in variants):
        raise ValueError("a forest needs at least one tree and two bins")
    slot_splits = _splits_by_slot(binned, vocabulary)
    nodes_per_pass = max(_COUNTS_PER_PASS // binned.counts_per_node, 1)
    rng = np.random.default_rng(variants[0].seed % 2**64)
    n_trees = max(variant.num_trees for variant in variants)
    tree_seeds = [2 * int(n) + 1 for n in rng.integers(2**63, size=n_trees)]
    max_depths = {
        seed: max(variant.max_depth for variant in variants if i < variant.num_trees)
        for i, seed in enumerate(tree_seeds)
    }
    roots: list[_Node] = []
    pending: list[tuple[_Node, _Node, np.ndarray]] = []

    def expand_node(node: _Node, counts: np.ndarray) -> None:
        if len(node.steps) < max_depths[node.tree]:
            _split_node(node, counts, slot_splits)
        if node.children and len(node.steps) + 1 < max_depths[node.tree]:
            smaller, larger = sorted(
                node.children, key=lambda child: child.classes.sum()
            )
            pending.append((smaller, larger, counts))

    for start in range(0, len(tree_seeds), nodes_per_pass):
        seed_batch = tree_seeds[start : start + nodes_per_pass]
        for seed, counts in zip(
            seed_batch, binned.count([(seed, ()) for seed in seed_batch])
        ):
            roots.append(_Node(seed, 1, (), counts[: binned.starts[1]].sum(axis=0)))
            expand_node(roots[-1], counts)
        while pending:
            # Process the deepest nodes first to limit the number of histograms held in memory.
            batch = pending[-nodes_per_pass:]
            del pending[-nodes_per_pass:]
            histograms = binned.count(
                [(smaller.tree, smaller.steps) for smaller, _, _ in batch]
            )
            for (smaller, larger, parent_counts), counts in zip(batch, histograms):
                expand_node(smaller, counts)
                expand_node(larger, parent_counts - counts)

    def build_model(settings: ForestSettings) -> RandomForestClassificationModel:
        pruned_roots = [
            _prune_tree(root, settings.max_depth)
            for root in roots[: settings.num_trees]
        ]
        return _to_mllib_model(
            binned.table.sparkSession, pruned_roots, len(slot_splits), settings
        )

    return {variant: build_model(variant) for variant in variants}
