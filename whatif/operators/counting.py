"""Exact and approximate value counts for several columns, in a single pass over a table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from whatif.sources.literals import literal_array

# Sketches are merged in two stages, so that no task receives one from every input partition.
_MERGE_GROUPS = 256

# 2^14 entries give a relative standard error of 0.8%, and exact counts below that many values.
_DISTINCT_SKETCH_BITS = 14


def aggregate_by_feature_value(
    rows: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    **aggregates: Column
) -> DataFrame:
    """Aggregate by ``feature`` name and ``category`` (its value as a string), including nulls.

    Integers are cast to string after grouping, so the cast runs only once per distinct value.
    """
    is_integer = [
        isinstance(rows.schema[name].dataType, IntegralType) for name in features
    ]
    group_keys = [
        F.struct(
            F.lit(i).alias("_feature"),
            (F.col(name) if is_integer[i] else F.lit(0))
            .cast("bigint")
            .alias("_number"),
            (F.lit("") if is_integer[i] else F.col(name).cast("string")).alias("_text"),
        )
        for i, name in enumerate(features)
    ]
    aggregated_df = (
        rows.select("*", F.inline(F.array(*group_keys)))
        .groupBy(*by, "_feature", "_number", "_text")
        .agg(*[aggregate.alias(name) for name, aggregate in aggregates.items()])
    )
    feature = F.get(literal_array(features, "string"), "_feature")
    is_integer_col = F.get(literal_array(is_integer, "boolean"), "_feature")
    category = F.when(is_integer_col, F.col("_number").cast("string")).otherwise(
        F.col("_text")
    )
    return aggregated_df.select(
        *by, feature.alias("feature"), category.alias("category"), *aggregates
    )


def value_counts(
    rows: DataFrame, features: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return ``n_rows`` per feature and category, summing the ``weight`` column if given."""
    return aggregate_by_feature_value(
        rows, features, n_rows=F.sum(weight) if weight else F.count("*")
    )


def content_digest(rows: DataFrame) -> str:
    """Return a checksum of the rows that is independent of their order and partitioning."""
    # xxhash64 skips nulls, so include null flags to detect a value moving to an adjacent column.
    row_hash = F.xxhash64(*rows.columns, *map(F.isnull, rows.columns)).cast(
        "decimal(28,0)"
    )
    return "{} rows, hash {}".format(*rows.agg(F.count("*"), F.sum(row_hash)).first())


def _merge_group() -> Column:
    return (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")


def estimate_distinct_counts(
    rows: DataFrame, by: Sequence[str], value_col: str
) -> DataFrame:
    """Return the exact ``n_rows`` and approximate ``n_distinct`` of an integer column per group.

    A theta sketch keeps the smallest hashes it has seen, so the estimate does not depend on the
    order or partitioning of the rows.
    """
    partial_sketches = rows.groupBy(*by, _merge_group()).agg(
        F.count("*").alias("n_rows"),
        F.theta_sketch_agg(value_col, _DISTINCT_SKETCH_BITS).alias("sketch"),
    )
    merged_sketch = F.theta_union_agg("sketch", _DISTINCT_SKETCH_BITS)
    return partial_sketches.groupBy(*by).agg(
        F.sum("n_rows").alias("n_rows"),
        F.theta_sketch_estimate(merged_sketch).alias("n_distinct"),
    )


def frequent_values(rows: DataFrame, columns: Sequence[str], share: float) -> DataFrame:
    """Find heavy hitters: values in at least ``share`` of an integer column's non-null rows.

    Returns ``column_name``, ``value``, ``approx_rows`` and the column's ``total_rows``. The
    frequency error is at most ``share / 4``, so values down to ``share / 2`` may be listed too.
    Only fixed-size sketches are shuffled, regardless of cardinality.
    """
    max_items_tracked = F.lit(int(20 / share))
    unpivoted_df = rows.unpivot([], list(columns), "column_name", "value").filter(
        F.isnotnull("value")
    )
    partial_sketches = unpivoted_df.groupBy("column_name", _merge_group()).agg(
        F.count("*").alias("n_rows"),
        F.call_function(
            "approx_top_k_accumulate", F.col("value"), max_items_tracked
        ).alias("sketch"),
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    top_k = F.call_function(
        "approx_top_k_estimate", merged_sketch, F.lit(int(2 / share))
    )
    return (
        partial_sketches.groupBy("column_name")
        .agg(top_k.alias("top"), F.sum("n_rows").alias("total_rows"))
        .select(
            "column_name", F.inline("top").alias("value", "approx_rows"), "total_rows"
        )
        .filter(F.col("approx_rows") >= 0.75 * share * F.col("total_rows"))
    )
