"""Point-in-time (as-of) joins against versioned records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from whatif.operators.partitioning import lookup_join
from whatif.sources.scratch import materialize


def _epoch_hour(time_col: str) -> Column:
    return (F.unix_date(F.col(time_col).cast("date")) * 24 + F.hour(time_col)).alias(
        "hour"
    )


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    time_col: str,
    order_cols: Sequence[str],
) -> DataFrame:
    """Add ``version``: the latest version of each row's key in effect at ``time_col``, or null.

    ``order_cols`` orders the versions, starting with their effective time. To avoid a range join,
    both inputs are reduced to distinct timestamps. Versions are forward-filled first across hours
    and then within each hour, so a key that is skewed in either table is not sorted in one task.
    """
    version_struct = F.struct(
        *order_cols,
        *[name for name in versions.columns if name not in (key, *order_cols)]
    )
    version_starts = versions.select(
        key, F.col(order_cols[0]).alias(time_col), version_struct.alias("version")
    )
    timeline = materialize(
        version_starts.unionByName(df.select(key, time_col), allowMissingColumns=True)
        .dropna(subset=[key, time_col])
        .groupBy(key, time_col, _epoch_hour(time_col))
        .agg(F.max("version").alias("version"))
    )
    prior_hours = (
        Window.partitionBy(key)
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    hourly_versions = timeline.groupBy(key, "hour").agg(
        F.max("version").alias("version")
    )
    prior_versions = hourly_versions.select(
        key, "hour", F.max("version").over(prior_hours).alias("carried")
    )

    latest_in_hour = F.max("version").over(
        Window.partitionBy(key, "hour").orderBy(time_col)
    )
    effective_versions = timeline.join(prior_versions, [key, "hour"]).select(
        key, time_col, F.coalesce(latest_in_hour, "carried").alias("version")
    )
    return lookup_join(df, effective_versions, [key, time_col], "left")
