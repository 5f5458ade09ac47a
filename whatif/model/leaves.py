"""Vectorized lookup of the leaves that a batch of rows reaches in each tree.

MLlib traverses each tree for each row, searching a sparse vector at every node. Here each column
value has a bitmask of reachable leaves, and the bitwise AND of a row's masks leaves one leaf per
tree. Votes are summed in MLlib's order, so the probabilities match MLlib's exactly.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Column, Row, SparkSession
from pyspark.sql import functions as F

from whatif.model.vocabulary import Vocabulary
from whatif.operators.encoding import index_column
from whatif.schema import NUMERIC_FEATURES
from whatif.sources.scratch import scratch_folder, scratch_scope

# Bits per mask word. Each leaf takes one bit, so larger trees span several words.
_WORD_BITS = 32

# Rows are processed in chunks of about this many words, to fit in the CPU cache.
_WORDS_PER_STEP = 25_000


def read_model_nodes(
    spark: SparkSession, model: RandomForestClassificationModel
) -> dict[tuple[int, int], Row]:
    """Return nodes keyed by (tree id, node id). Python can only read them from a saved model."""
    with scratch_scope(spark):
        model_path = scratch_folder(spark)
        model.save(model_path)
        # One row per node: fewer than 2^(depth + 1) for each tree.
        node_rows = spark.read.parquet(f"{model_path}/data").collect()
    return {(row.treeID, row.nodeData.id): row.nodeData for row in node_rows}


class LeafMasks:
    """Bitmask lookup tables for a forest. Input rows need the vocabulary's ``_index`` columns."""

    def __init__(self, nodes: dict[tuple[int, int], Row], vocabulary: Vocabulary):
        self._columns = [*map(index_column, vocabulary.categories), *NUMERIC_FEATURES]
        categories = list(vocabulary.categories.values())
        slots = [
            (col_idx, n)
            for col_idx, values in enumerate(categories)
            for n in range(len(values))
        ]
        slots += [
            (col_idx, None) for col_idx in range(len(categories), len(self._columns))
        ]

        # Bin edges per column: all values in (edge, next edge] take the same side of every split.
        bin_edges = [{np.inf} for _ in self._columns]
        for split in (node.split for node in nodes.values() if node.leftChild >= 0):
            col_idx, n = slots[split.featureIndex]
            bin_edges[col_idx].update(
                split.leftCategoriesOrThreshold if n is None else (n - 1, n)
            )
        self._edges = [np.array(sorted(edges)) for edges in bin_edges]

        def iter_leaves(
            tree_id: int, node_id: int, bin_masks: list[np.ndarray]
        ) -> Iterator[tuple]:
            node = nodes[tree_id, node_id]
            if node.leftChild < 0:
                yield np.array(node.impurityStats) / (
                    sum(node.impurityStats) or 1
                ), bin_masks
                return
            col_idx, n = slots[node.split.featureIndex]
            values = self._edges[col_idx] if n is None else self._edges[col_idx] == n
            left = node.split.leftCategoriesOrThreshold
            goes_left = (
                values <= left[0]
                if node.split.numCategories < 0
                else np.isin(values, left)
            )
            for child_id, branch_mask in (
                (node.leftChild, goes_left),
                (node.rightChild, ~goes_left),
            ):
                child_masks = [
                    *bin_masks[:col_idx],
                    bin_masks[col_idx] & branch_mask,
                    *bin_masks[col_idx + 1 :],
                ]
                yield from iter_leaves(tree_id, child_id, child_masks)

        masks, votes, leaf_offsets = [], [], []
        for tree_id in sorted({tree_id for tree_id, _ in nodes}):
            leaves = list(
                iter_leaves(
                    tree_id, 0, [np.ones(len(edges), bool) for edges in bin_edges]
                )
            )
            for start in range(0, len(leaves), _WORD_BITS):
                probs, bin_masks = zip(*leaves[start : start + _WORD_BITS])
                masks.append(
                    2 ** np.arange(len(probs)) @ np.stack([*map(np.hstack, bin_masks)])
                )
                # Index _WORD_BITS means that no leaf in this word matched, so its vote is zero.
                votes.append(np.pad(probs, [(0, _WORD_BITS + 1 - len(probs)), (0, 0)]))
                leaf_offsets.append(start)
        column_ends = np.cumsum([len(edges) for edges in bin_edges])
        self._masks = np.split(
            np.stack(masks, axis=1).astype(np.uint32), column_ends[:-1]
        )
        self._votes = np.vstack(votes)
        self._first_leaves = np.array(leaf_offsets)

    def class_shares(self) -> Column:
        """Return an array column of class probabilities."""
        votes = self._votes
        vote_offsets = np.arange(0, len(votes), _WORD_BITS + 1)[:, None]

        def compute_probabilities(bit_positions):
            class_votes = votes.take(bit_positions.T + vote_offsets, axis=0).sum(axis=0)
            total_votes = class_votes.cumsum(axis=1)[:, -1:]
            if not total_votes.all():
                raise ValueError("no tree of the forest drew any training row")
            return class_votes / total_votes

        return self._per_row(compute_probabilities)

    def leaf_numbers(self) -> Column:
        """Return an array column with the left-to-right index of the leaf reached in each tree."""
        leaf_offsets = self._first_leaves

        def compute_leaf_indexes(bit_positions):
            leaf_indexes = np.where(
                bit_positions < _WORD_BITS, bit_positions + leaf_offsets, 0.0
            )
            return np.add.reduceat(
                leaf_indexes, np.flatnonzero(leaf_offsets == 0), axis=1
            )

        return self._per_row(compute_leaf_indexes)

    def _per_row(self, decode_fn) -> Column:
        """Build an array column by applying ``decode_fn`` to each word's set-bit position."""
        bin_edges, masks = self._edges, self._masks
        chunk_size = max(_WORDS_PER_STEP // len(self._first_leaves), 1)

        # Nested functions are pickled by value, so executors do not need the package installed.
        @F.arrow_udf("array<double>")
        def score_batch(*columns: pa.Array) -> pa.Array:
            if any(column.null_count for column in columns):
                raise ValueError("a row without an age or goal flag cannot be scored")
            bins = [
                edges.searchsorted(column.to_numpy())
                for edges, column in zip(bin_edges, columns)
            ]
            results = []
            for start in range(0, max(len(columns[0]), 1), chunk_size):
                words = masks[0].take(bins[0][start : start + chunk_size], axis=0)
                for mask, column_bins in zip(masks[1:], bins[1:]):
                    words &= mask.take(column_bins[start : start + chunk_size], axis=0)
                results.append(decode_fn(np.bitwise_count(words - 1)))
            result = np.vstack(results)
            offsets = np.arange(0, result.size + 1, result.shape[1], dtype=np.int32)
            return pa.ListArray.from_arrays(offsets, result.ravel())

        return score_batch(*self._columns)
