"""Tests for per-task bootstrap histograms against naive per-column counts of synthetic rows."""

from unittest.mock import Mock

import numpy as np
import pytest

from whatif.model import bootstrap

TREE_SEED = 0x9E3779B97F4A7C15
N_CLASSES = 3


def make_chunk_columns(n_rows, starts):
    rng = np.random.default_rng(1)
    ranges = [(-(2**63), 2**63), (1, 65), (0, N_CLASSES), *zip(starts, starts[1:])]
    return [rng.integers(low, high, n_rows) for low, high in ranges]


def compute_histograms(columns, starts, nodes):
    blocks = zip(
        *[np.split(column, range(100_000, len(column), 100_000)) for column in columns]
    )
    return bootstrap._make_histogram_counter(nodes, starts, N_CLASSES)(blocks)


@pytest.mark.parametrize("n_rows", [1, 130_003])
@pytest.mark.parametrize("starts", [[0, 4, 6, 38, 39, 120], [0, 4, 6, 70_000]])
def test_counts_are_exact_for_low_and_high_cardinality_columns(n_rows, starts):
    keys, copies, labels, *bins = columns = make_chunk_columns(n_rows, starts)
    hashes = keys.view(np.uint64) * np.uint64(TREE_SEED) >> 48
    cumulative_freqs = bootstrap._draw_frequencies().cumsum(axis=1)
    sample_weights = np.array(
        [
            cumulative_freqs[n - 1].searchsorted(row_hash, "right")
            for n, row_hash in zip(copies, hashes)
        ]
    )
    masks_by_path = {
        (): np.ones(n_rows, bool),
        ((0, 1, 3, True), (1, 4, 5, False)): np.isin(bins[0], [1, 2]) & (bins[1] != 4),
        ((0, 0, 4, False),): np.zeros(n_rows, bool),
    }
    expected = np.zeros((len(masks_by_path), starts[-1], N_CLASSES), int)
    for counts, mask in zip(expected, masks_by_path.values()):
        for column in bins:
            np.add.at(counts, (column, labels), sample_weights * mask)
    assert np.array_equal(
        compute_histograms(
            columns, starts, [(TREE_SEED, path) for path in masks_by_path]
        ),
        expected,
    )


def test_avoids_accumulating_each_row_once_per_column(monkeypatch):
    n_rows, starts = 50_000, list(range(0, 30, 3))
    monkeypatch.setattr(np, "bincount", Mock(wraps=np.bincount))
    compute_histograms(make_chunk_columns(n_rows, starts), starts, [(TREE_SEED, ())])
    assert (
        n_rows
        < sum(len(call.args[0]) for call in np.bincount.call_args_list)
        < 3 * n_rows
    )


@pytest.mark.parametrize("starts", [[0, 1, 2], [0, 300, 310, 330, 370]])
def test_batched_histograms_match_individual_histograms(starts):
    columns = make_chunk_columns(100_000, starts)
    # Use the maximum copy count and a single class to get the largest possible sums per block.
    columns[1][:], columns[2][:] = bootstrap._COPIES_PER_CHUNK, 0
    paths = [(), ((0, 0, 1, True),), ((0, 0, 20, True),)]
    nodes = [(TREE_SEED + 2 * n, path) for path in paths for n in range(5)]
    expected = [compute_histograms(columns, starts, [node])[0] for node in nodes]
    assert np.array_equal(compute_histograms(columns, starts, nodes), expected)
    assert 255 * bootstrap._BLOCK_ROWS < bootstrap._PAIR_BASE <= 2**26


@pytest.mark.parametrize("n_values", [1, 15])
def test_small_node_and_sibling_histograms_sum_to_parent(n_values):
    starts = [0, 300, 310, 330, 370]
    paths = [(), ((0, 0, n_values, True),), ((0, 0, n_values, False),)]
    parent, small_child, sibling = compute_histograms(
        make_chunk_columns(50_003, starts),
        starts,
        [(TREE_SEED, path) for path in paths],
    )
    assert small_child.any() and np.array_equal(small_child + sibling, parent)


def test_shared_and_small_nodes_require_fewer_additions(monkeypatch):
    starts = [0, 300, 310, 330, 370]
    columns = make_chunk_columns(50_000, starts)
    monkeypatch.setattr(np, "bincount", Mock(wraps=np.bincount))

    def count_additions(*nodes):
        np.bincount.reset_mock()
        compute_histograms(columns, starts, nodes)
        return sum(len(call.args[0]) for call in np.bincount.call_args_list)

    assert count_additions((TREE_SEED, ()), (TREE_SEED + 2, ())) == count_additions(
        (TREE_SEED, ())
    )
    assert count_additions((TREE_SEED, ((0, 0, 1, True),))) == 4 * np.count_nonzero(
        columns[3] == 0
    )
