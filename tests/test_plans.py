"""Test the query plan properties that jobs rely on at scale."""

import re
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, get_physical_plan, collect_rows
from whatif.cli import discover_jobs
from whatif.operators import partitioning
from whatif.operators.changes import diff_snapshots
from whatif.operators.encoding import index_in_list
from whatif.operators.register import Register
from whatif.schema import FEATURES
from whatif.sources.tables import Tables


def test_date_filters_are_pushed_down(spark, small):
    plan = get_physical_plan(discover_jobs()["subjects_to_rescore"](spark, small))
    for column in ("received_at", "scored_at", "changed_at"):
        assert f"GreaterThanOrEqual({column},2025-02-01T00:00)" in plan


def test_options_are_exploded_after_last_shuffle(spark, small, large_table_plans):
    plan = get_physical_plan(Register.of(Tables(spark, small)).candidates())
    assert plan.index("Generate") < plan.index("Exchange")


def test_hot_subject_and_case_keys_are_detected_in_one_pass(
    spark, small, large_table_plans, monkeypatch
):
    frequent_values_spy = Mock(wraps=partitioning.frequent_values)
    monkeypatch.setattr(partitioning, "frequent_values", frequent_values_spy)
    Register.of(Tables(spark, small)).candidates()
    assert frequent_values_spy.call_count == 1


def test_vectors_support_high_cardinality_without_collecting_categories(
    spark, small, monkeypatch
):
    tables = Tables(spark, small)
    original_collect = type(spark.range(0)).collect
    n_cases = 110_000
    outcome_df = tables["outcome_history"].dropna().limit(1).drop("score_parent_id")
    history_df = (
        spark.range(n_cases)
        .toDF("score_parent_id")
        .withColumns(
            {name: F.lit(value) for name, value in outcome_df.first().asDict().items()}
        )
    )

    def collect_with_size_check(df):
        assert len(rows := original_collect(df)) < 1000
        return rows

    monkeypatch.setattr(type(history_df), "collect", collect_with_size_check)
    vectors_df = discover_jobs()["history_vectors"](
        spark, tables.replace(outcome_history=history_df)
    )
    summary_df = vectors_df.groupBy("width").agg(F.count_distinct("filled"))
    assert collect_rows(summary_df) == [(n_cases + len(FEATURES), n_cases)]
    assert "to_json" not in get_physical_plan(vectors_df)


@pytest.mark.parametrize("low", [-(2**63), -3, 2**63 - 8])
def test_dense_integer_range_is_indexed_without_linear_search(spark, low):
    categories = [str(low + 7), "other", str(low), str(low + 2)]
    values = [None, -(2**63), 2**63 - 1, 2**32 - 3, *range(low, low + 8)]
    df = spark.createDataFrame(list(zip(values)), "value long")
    indexed_df = df.withColumn(
        "place", index_in_list("value", categories, is_integer=True)
    )
    assert_same_rows(
        collect_rows(indexed_df),
        [(n, [*categories, str(n)].index(str(n))) for n in values],
    )
    assert "array_position" not in get_physical_plan(indexed_df)


def test_snapshot_diff_sorts_by_key_columns_and_is_null_safe(spark, large_table_plans):
    schema = "a long, b int, value string"
    before_df = spark.createDataFrame(
        [(1, None, "x"), (None, 0, "x"), (2, None, None)], schema
    )
    after_df = spark.createDataFrame(
        [(1, 0, "x"), (None, 0, "y"), (2, None, None)], schema
    )
    changes_df = diff_snapshots(before_df, after_df, ["a", "b"])
    sorts = re.findall(".* ASC NULLS FIRST", get_physical_plan(changes_df))
    assert sorts and all("a#" in order and "b#" in order for order in sorts)
    expected = [
        (1, None, "delete", "x"),
        (1, 0, "insert", "x"),
        (None, 0, "update", "y"),
    ]
    assert_same_rows(collect_rows(changes_df), expected)
