"""Compute bootstrap sample histograms for many trees without materializing the samples.

Each tree gives a row a Poisson(1) sample weight, so ``n`` identical rows have a combined Poisson(n)
weight. The weight is looked up from a hash of the row content and the tree seed, which makes
sampling deterministic across passes, partitionings and task retries.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import accumulate, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from whatif.model.vocabulary import Vocabulary
from whatif.operators.counting import aggregate_by_feature_value
from whatif.operators.encoding import index_column
from whatif.schema import NUMERIC_FEATURES
from whatif.sources.scratch import materialize

# Predicate from a node to a child: column index, bin range [low, high), and whether rows are in it.
SplitCondition = tuple[int, int, int, bool]

# A tree's odd 64-bit sampling seed, and the split conditions leading to one of its nodes.
NodePath = tuple[int, tuple[SplitCondition, ...]]

# Patterns are sampled in chunks of at most this many copies, using this many bits of their hash.
_COPIES_PER_CHUNK = 64
_DRAW_BITS = 16

# Maximum number of chunks packed into one stored row.
_CHUNKS_PER_ROW = 64

# Usable bits in a long, excluding the sign bit.
_WORD_BITS = 63

# Number of chunks a task holds in memory at a time, and number of counts per output row.
_BLOCK_ROWS = 100_000
_COUNTS_PER_ROW = 8192

# Columns share a joint histogram while their bins and classes have at most this many combinations.
_JOINT_CELLS = 1024

# A block's sample weights sum to less than this, so one float holds the sums of two trees exactly.
_PAIR_BASE = 2**26


def _find_bin_thresholds(counts: dict[float, int], max_bins: int) -> list[float]:
    """Return midpoints that split the values into at most ``max_bins`` equal-frequency bins."""
    values = np.array(sorted(counts))
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= max_bins:
        return midpoints.tolist()
    cum_counts = np.cumsum([counts[value] for value in values])
    nearest = {
        np.abs(cum_counts[:-1] - cum_counts[-1] * n / max_bins).argmin()
        for n in range(1, max_bins)
    }
    return midpoints[sorted(nearest)].tolist()


def _draw_frequencies() -> np.ndarray:
    """Return how many hash values map to each Poisson weight (0-255), per copy count from 1."""
    means = np.arange(1, _COPIES_PER_CHUNK + 1)[:, None]
    pmf = np.hstack([np.exp(-means), means / np.arange(1, 256)]).cumprod(axis=1)
    return np.diff(np.rint(pmf.cumsum(axis=1) * 2**_DRAW_BITS), prepend=0).astype(
        np.int32
    )


def _make_histogram_counter(
    node_paths: Sequence[NodePath], starts: list[int], n_classes: int
) -> Callable:
    """Build the task function that aggregates blocks of chunks into counts by node, bin and class.

    A block is a list of arrays: keys, copies, labels, and the bins of each column. Accumulating
    sample weights dominates the runtime, so rows are added to one joint histogram per column group,
    which is then marginalized into per-column bins. Trees that select the same rows are processed
    in pairs. Most nodes have few rows, and those are added directly to the per-column bins.
    """
    n_nodes = len(node_paths)
    n_cells = starts[-1] * n_classes
    frequencies = _draw_frequencies()
    widest_first = np.argsort(np.diff(starts))[::-1]
    trees_by_conditions = defaultdict(list)
    for node_idx, (seed, conditions) in enumerate(node_paths):
        trees_by_conditions[frozenset(conditions)].append((node_idx, np.uint64(seed)))
    all_conditions = frozenset().union(*trees_by_conditions)

    # Nested functions are serialized with the job, so executors don't need the package installed.
    def encode_column_groups(bins, labels):
        """Return each group's joint row codes and cardinality, and the code-to-cell mapping."""
        groups = []
        for column in widest_first:
            n_bins = starts[column + 1] - starts[column]
            local_bins = bins[column] - starts[column]
            for i, (columns, codes) in enumerate(
                [*groups, ([], labels.astype(np.intp))]
            ):
                codes, uniques = pd.factorize(codes * n_bins + local_bins)
                if len(uniques) <= _JOINT_CELLS or not columns:
                    groups[i : i + 1] = [([*columns, column], codes)]
                    break
        sizes, joint_indices, cells = [], [], []
        for columns, codes in groups:
            row_by_code = np.empty(codes.max() + 1, np.intp)
            row_by_code[codes] = np.arange(len(codes))
            joint_indices += [np.arange(len(row_by_code)) + sum(sizes)] * len(columns)
            cells += [
                bins[column][row_by_code] * n_classes + labels[row_by_code]
                for column in columns
            ]
            sizes.append(len(row_by_code))
        codes = [codes.astype(np.min_scalar_type(max(sizes))) for _, codes in groups]
        return codes, sizes, np.hstack(joint_indices), np.hstack(cells).astype(np.intp)

    def find_set_bits(mask):
        """Return the indices of set bits in a packed mask, skipping zero bytes if it is sparse."""
        nonzero_bytes = (mask != 0).nonzero()[0]
        if 2 * len(nonzero_bytes) > len(mask):
            return np.unpackbits(mask).view(bool).nonzero()[0]
        bits = np.unpackbits(mask[nonzero_bytes]).view(bool).nonzero()[0]
        return nonzero_bytes[bits >> 3] << 3 | bits & 7

    def make_aggregator_factory(bins, labels):
        """Return a factory that, given row indices, builds a function summing weights per cell."""
        codes, sizes, joint_indices, cells = encode_column_groups(bins, labels)
        cells_by_row = np.stack(bins, axis=1) * n_classes + labels[:, None]
        cells_by_row = cells_by_row.astype(np.min_scalar_type(n_cells))

        def make_aggregator(rows):
            if len(rows) * len(bins) < len(cells):
                row_cells = cells_by_row.take(rows, axis=0).ravel()
                return lambda weights: np.bincount(
                    row_cells, weights.repeat(len(bins)), n_cells
                )
            row_codes = [group.take(rows).astype(np.intp) for group in codes]

            def aggregate_jointly(weights):
                joint = [
                    np.bincount(group, weights, size)
                    for group, size in zip(row_codes, sizes)
                ]
                return np.bincount(
                    cells, np.concatenate(joint).take(joint_indices), n_cells
                )

            return aggregate_jointly

        return make_aggregator

    def draw_weights(seed, keys, offsets, poisson_table):
        hashed = keys * seed
        hashed >>= 64 - _DRAW_BITS
        hashed = hashed.view(np.int64)
        hashed += offsets
        return poisson_table.take(hashed)

    def accumulate_block(block, poisson_table, totals):
        keys, copies, labels, *bins = block
        keys = keys.astype(np.uint64)
        offsets = (copies.astype(np.int32) - 1) << _DRAW_BITS
        make_aggregator = make_aggregator_factory(bins, labels)
        all_rows_mask = np.packbits(np.ones(len(keys), bool))
        masks = {}
        for column, low, high, inside in all_conditions:
            in_range = (bins[column] >= low) & (bins[column] < high)
            masks[column, low, high, inside] = np.packbits(in_range == inside)

        for conditions, trees in trees_by_conditions.items():
            rows = find_set_bits(
                reduce(np.bitwise_and, map(masks.get, conditions), all_rows_mask)
            )
            if not len(rows):
                continue
            aggregate = make_aggregator(rows)
            draw_args = (keys.take(rows), offsets.take(rows), poisson_table)
            for (node_idx, seed), (other_idx, other_seed) in zip(
                trees[::2], trees[1::2]
            ):
                weights = draw_weights(seed, *draw_args) * float(_PAIR_BASE)
                weights += draw_weights(other_seed, *draw_args)
                totals[[node_idx, other_idx]] += np.divmod(
                    aggregate(weights).astype(np.int64), _PAIR_BASE
                )
            if len(trees) % 2:
                node_idx, seed = trees[-1]
                totals[node_idx] += aggregate(
                    draw_weights(seed, *draw_args).astype(float)
                )

    def count_blocks(blocks):
        outcomes = np.tile(np.arange(256, dtype=np.uint8), len(frequencies))
        poisson_table = outcomes.repeat(frequencies.ravel())
        totals = np.zeros((n_nodes, n_cells))
        for block in blocks:
            accumulate_block(block, poisson_table, totals)
        return totals.astype(np.int64).reshape(n_nodes, starts[-1], n_classes)

    return count_blocks


def _build_index_mapping(stored: Sequence[str], known: Sequence[str]) -> np.ndarray:
    """Map stored values and a trailing unknown to indices in ``known``, or its length if absent."""
    index_by_value = {value: i for i, value in enumerate(known)}
    return np.array(
        [index_by_value.get(value, len(known)) for value in (*stored, None)]
    )


def _build_bit_layout(max_values: dict[str, int]) -> list[list[tuple[str, int, int]]]:
    """Lay out bit fields for these maximum values as a list of (name, shift, mask) per long."""
    words, used_bits = [[]], 0
    for name, max_value in max_values.items():
        bits = max_value.bit_length()
        if used_bits + bits > _WORD_BITS:
            words.append([])
            used_bits = 0
        words[-1].append((name, used_bits, 2**bits - 1))
        used_bits += bits
    return words


@dataclass(frozen=True)
class PackedPatterns:
    """Index-encoded patterns, materialized once and shared by all forests trained on them.

    Each row of ``table`` packs many chunks of one ``part`` into the binary ``pieces`` column, using
    the ``record`` dtype. Transferring chunks to Python individually would take a third of every
    pass. ``number_counts`` holds the row counts per part and numeric feature value.
    """

    table: DataFrame
    record: np.dtype
    values: Vocabulary
    number_counts: list[Row]

    @classmethod
    def of(
        cls, patterns: DataFrame, vocabulary: Vocabulary, part_col: str | None = None
    ) -> PackedPatterns:
        """Pack rows that have a ``copies`` count and are unique across the other columns.

        ``part_col`` is a low-cardinality integer column by which rows can be excluded later.
        """
        # Cast to string so that the width of an integer column does not change the samples.
        hash_cols = [
            F.col(name).cast("string") for name in patterns.columns if name != "copies"
        ]
        patterns = patterns.withColumn(
            "part", F.col(part_col).cast("int") if part_col else F.lit(0)
        )

        # Collects one row per part and age in years, and one per part and goal flag value.
        counts = aggregate_by_feature_value(
            patterns, NUMERIC_FEATURES, ["part"], n_rows=F.sum("copies")
        ).collect()
        numeric_values = {
            n: sorted({row.category for row in counts if row.feature == n})
            for n in NUMERIC_FEATURES
        }
        encoding = Vocabulary(vocabulary.categories | numeric_values, vocabulary.labels)
        sizes = {
            index_column(name): len(known)
            for name, known in encoding.categories.items()
        }
        sizes = {"label": len(encoding.labels)} | sizes
        fields = [(name, np.min_scalar_type(size)) for name, size in sizes.items()]
        record_dtype = np.dtype([("key", np.int64), ("copies", np.uint8), *fields])

        indexed = encoding.with_label_index(encoding.with_indexes(patterns)).select(
            "part",
            F.xxhash64(*hash_cols).alias("key"),
            "copies",
            *[F.col(name).cast("int") for name in sizes],
        )
        remaining = F.explode(
            F.sequence(F.col("copies"), F.lit(1), F.lit(-_COPIES_PER_CHUNK))
        )
        chunks = indexed.withColumn("copies", remaining).withColumns(
            {
                "key": F.xxhash64("key", "copies"),
                "copies": F.least("copies", F.lit(_COPIES_PER_CHUNK)),
            }
        )

        # Transferring rows to Python has a per-column cost, so bit-pack the small integers.
        layout = _build_bit_layout({"copies": _COPIES_PER_CHUNK} | sizes)
        word_cols = [
            sum(
                F.shiftleft(F.col(name).cast("bigint"), shift)
                for name, shift, _ in word
            )
            for word in layout
        ]
        chunks = chunks.select(
            "part", "key", *[w.alias(f"word_{n}") for n, w in enumerate(word_cols)]
        )

        def pack_batches(batches):
            row_size = _CHUNKS_PER_ROW * record_dtype.itemsize
            for batch in batches:
                parts, keys, *words = (column.to_numpy() for column in batch.columns)
                field_values = [
                    word >> shift & mask
                    for word, bit_fields in zip(words, layout)
                    for _, shift, mask in bit_fields
                ]
                records = np.rec.fromarrays([keys, *field_values], record_dtype)
                for part in np.unique(parts):
                    buffer = records[parts == part].tobytes()
                    rows = [
                        buffer[start : start + row_size]
                        for start in range(0, len(buffer), row_size)
                    ]
                    yield pa.record_batch(
                        {"part": np.full(len(rows), part), "pieces": rows}
                    )

        packed = chunks.mapInArrow(pack_batches, "part int, pieces binary")
        return cls(materialize(packed), record_dtype, encoding, counts)

    def without(self, part: int) -> PackedPatterns:
        """Return the patterns excluding ``part``, without materializing them again."""
        counts = [row for row in self.number_counts if row.part != part]
        return replace(
            self, table=self.table.where(F.col("part") != part), number_counts=counts
        )

    def binned(self, vocabulary: Vocabulary, max_bins: int) -> BinnedPatterns:
        """Return a binned view of the patterns for a forest's vocabulary and ``max_bins``."""
        counts = defaultdict(Counter)
        for _, name, value, n_rows in self.number_counts:
            counts[name][float(value)] += n_rows
        thresholds = {
            name: _find_bin_thresholds(counts[name], max_bins)
            for name in NUMERIC_FEATURES
        }
        sizes = [
            len(known) + 1 for known in (vocabulary.categories | thresholds).values()
        ]
        starts = list(accumulate(sizes, initial=0))

        stored = self.values.categories
        bins = [
            _build_index_mapping(stored[name], known)
            for name, known in vocabulary.categories.items()
        ]
        bins += [
            np.searchsorted(thresholds[name], [*map(float, stored[name])])
            for name in NUMERIC_FEATURES
        ]
        lookups = [_build_index_mapping(self.values.labels, vocabulary.labels)]
        lookups += [
            (local_bins + start).astype(np.int32)
            for local_bins, start in zip(bins, starts)
        ]
        n_classes = max(len(vocabulary.labels), 2)
        return BinnedPatterns(
            self.table, self.record, lookups, starts, thresholds, n_classes
        )


@dataclass(frozen=True)
class BinnedPatterns:
    """Packed patterns with binned features. Bin indices run consecutively across columns.

    ``starts`` holds each column's first bin index, followed by the total number of bins.
    ``lookups`` map a record's encoded values to its class and bin indices.
    """

    table: DataFrame
    record: np.dtype
    lookups: list[np.ndarray]
    starts: list[int]
    thresholds: dict[str, list[float]]
    n_classes: int

    @classmethod
    def of(
        cls, patterns: DataFrame, vocabulary: Vocabulary, max_bins: int
    ) -> BinnedPatterns:
        """Pack and bin rows that have a ``copies`` count and are unique across the other columns."""
        return PackedPatterns.of(patterns, vocabulary).binned(vocabulary, max_bins)

    @property
    def counts_per_node(self) -> int:
        return self.starts[-1] * self.n_classes

    def count(self, node_paths: Sequence[NodePath]) -> np.ndarray:
        """Count the sampled rows reaching the given nodes, by node, bin and class, in one pass.

        Task memory, shuffle size and result size scale with the number of nodes, not of rows.
        """
        count_blocks = _make_histogram_counter(node_paths, self.starts, self.n_classes)
        record_dtype, lookups = self.record, self.lookups

        def iter_blocks(batches):
            rows = (row.as_py() for batch in batches for row in batch["pieces"])
            while buffer := b"".join(islice(rows, _BLOCK_ROWS // _CHUNKS_PER_ROW)):
                keys, copies, *indices = (
                    np.frombuffer(buffer, record_dtype)[n] for n in record_dtype.names
                )
                yield keys, copies, *map(np.take, lookups, indices)

        def count_partition(batches):
            flat = count_blocks(iter_blocks(batches)).ravel()
            offsets = range(0, len(flat), _COUNTS_PER_ROW)
            segments = [
                flat[offset : offset + _COUNTS_PER_ROW].tobytes() for offset in offsets
            ]
            yield pa.record_batch({"first": offsets, "counts": segments})

        def merge_counts(group: pa.Table) -> pa.Table:
            total = sum(
                np.frombuffer(segment.as_py(), np.int64) for segment in group["counts"]
            )
            return pa.table({"first": group["first"][:1], "counts": [total.tobytes()]})

        schema = "first long, counts binary"
        partial_counts = self.table.mapInArrow(count_partition, schema)
        merged = sorted(
            partial_counts.groupBy("first").applyInArrow(merge_counts, schema).collect()
        )
        flat = np.frombuffer(b"".join(row.counts for row in merged), np.int64)
        return flat.reshape(len(node_paths), self.starts[-1], self.n_classes)
