"""Tests for the invariants of rendezvous sharding."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    make_documents_df,
    write_input_tables,
    with_clashing_columns,
)
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    session_settings,
)
from whatif.llm import sharding
from whatif.llm.sharding import (
    assign_shards,
    rendezvous_shard,
    shard_documents,
    write_shards,
)

CORPUS = [
    *[(n, f"text {n % 50}") for n in range(3000)],
    *[
        (None, "no id"),
        (None, None),
        (-1, ""),
        (2**62, "é😀" * 100_000),
        (7, "text 7"),
        (7, "x"),
    ],
]


def assert_contiguous_slots(assignments):
    shard_sizes = Counter(shard for shard, _ in assignments)
    assert set(assignments) == {
        (shard, slot) for shard, size in shard_sizes.items() for slot in range(size)
    }


def test_shard_sizes_follow_weights_and_rebalancing_is_minimal(spark):
    weight_configs = [(1, 2, 5), (1, 2, 5, 2), (1, 0, 5), (4, 2, 5)]
    assignments = collect_rows(
        spark.range(40_000).select(
            *[rendezvous_shard(F.col("id"), w) for w in weight_configs]
        )
    )
    for weights, shards in zip(weight_configs, zip(*assignments)):
        fractions = [shards.count(shard) / len(shards) for shard in range(len(weights))]
        assert fractions == pytest.approx(
            [weight / sum(weights) for weight in weights], abs=0.01
        )
    for original, after_add, after_remove, after_reweight in assignments:
        assert after_add in (original, 3) and after_reweight in (original, 0)
        assert after_remove != 1 and (after_remove == original or original == 1)


def test_shards_documents_by_key(spark, tmp_path):
    sharded_df = shard_documents(
        spark, write_input_tables(tmp_path, documents=make_documents_df(spark, CORPUS))
    )
    contents = [(doc_id, (text or "").encode()) for doc_id, text in CORPUS]
    expected = [
        (doc_id, len(content) + 1, zlib.crc32(content), "key")
        for doc_id, content in contents
    ]
    assert_same_rows(
        collect_rows(sharded_df, "doc_id", "size", "text_crc32", "law"), expected
    )
    assert_contiguous_slots(collect_rows(sharded_df, "shard", "slot"))
    assert set(collect_rows(sharded_df, "shard", "grown_shard")) == {
        (n, m) for n in range(8) for m in (n, 8)
    }
    assert len(set(collect_rows(sharded_df, "doc_id", "shard"))) == len(dict(CORPUS))
    assert "Python" not in get_physical_plan(sharded_df)


def test_slots_are_independent_of_input_partitioning(spark, large_table_plans):
    docs_df = with_clashing_columns(make_documents_df(spark, CORPUS))
    docs_df = docs_df.withColumns(
        {"slot": F.lit("old"), "tags": F.create_map(F.lit(1), F.lit(2))}
    )
    sharded_df = assign_shards(docs_df)
    assert sharded_df.columns == [*docs_df.columns, "shard"]
    assert_same_rows(
        collect_rows(sharded_df.drop("shard", "slot")),
        collect_rows(docs_df.drop("slot")),
    )
    assert_same_rows(
        collect_rows(sharded_df),
        collect_rows(assign_shards(docs_df.repartition(7, "text"))),
    )


def test_splitting_a_hot_key_preserves_slot_assignments(spark, monkeypatch):
    hot_key_rows = [(None, f"text {n}") for n in range(900)] + [(5, "the same")] * 900
    docs_df = make_documents_df(spark, CORPUS + hot_key_rows)
    expected = collect_rows(assign_shards(docs_df))
    original_in_parts = sharding._in_parts
    part_counts = []

    def spy_in_parts(skewed_df):
        parts_df = original_in_parts(skewed_df)
        part_counts.append(
            len(set(collect_rows(parts_df.filter("row.text = 'the same'"), "part")))
        )
        return parts_df

    monkeypatch.setattr(sharding, "MIN_CROWDED_ROWS", 100)
    monkeypatch.setattr(sharding, "_in_parts", spy_in_parts)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_same_rows(collect_rows(assign_shards(docs_df)), expected)
    assert part_counts[0] > 1


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(make_documents_df(spark, CORPUS), (1, 1)),
        str(tmp_path / "out"),
        1000,
    )
    for shard in (0, 1):
        files = sorted(tmp_path.glob(f"out/shard={shard}/*/*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert len(files) == 2 and slots == list(range(len(slots)))


def test_handles_empty_input_and_rejects_invalid_weights(spark):
    assert assign_shards(make_documents_df(spark, [])).isEmpty()
    for weights in ([], [0], [1, -1], [float("nan")]):
        with pytest.raises(ValueError):
            assign_shards(make_documents_df(spark, []), weights)
