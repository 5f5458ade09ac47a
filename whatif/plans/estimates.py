"""Fast estimates for sizing a run before allocating a cluster."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whatif.functions.nulls import coalesce_zero
from whatif.operators.counting import estimate_distinct_counts, frequent_values
from whatif.operators.model_input import complete_rows, usable_outcomes
from whatif.operators.options import active_options
from whatif.operators.register import Register
from whatif.schema import (
    ALL_CATEGORICAL_FEATURES,
    INT,
    REPORTING_DATE,
    STRING,
    struct_of,
)
from whatif.sources.literals import literal_table
from whatif.sources.tables import Data, Tables

# ID columns that a catch-all subject or a collective case could skew.
_JOIN_KEYS = {
    "outcome_history": ("subject_id", "case_id"),
    "reports": ("subject_id", "case_id"),
    "domain_scores": ("score_parent_id",),
}

# The relative rank error of approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def approx_feature_width(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate the one-hot encoded width of each categorical feature."""
    history = complete_rows(Tables.of(spark, data)["outcome_history"])
    hashes = F.posexplode(F.array(*map(F.xxhash64, ALL_CATEGORICAL_FEATURES))).alias(
        "feature_no", "value"
    )
    estimates = estimate_distinct_counts(
        history.select(hashes), ["feature_no"], "value"
    )
    feature_names = literal_table(
        spark,
        enumerate(ALL_CATEGORICAL_FEATURES),
        struct_of(feature_no=INT, feature=STRING),
    )
    return feature_names.join(estimates, "feature_no", "left").select(
        "feature",
        coalesce_zero("n_rows").alias("n_rows"),
        coalesce_zero("n_distinct").alias("approx_values"),
    )


def approx_age_bins(
    spark: SparkSession, data: Data, *, as_of: date = REPORTING_DATE, bins: int = 32
) -> DataFrame:
    """Estimate the age thresholds that split the training rows into equal-frequency bins."""
    outcomes = usable_outcomes(Tables.of(spark, data)["outcome_history"], as_of)
    quantiles = F.percentile_approx(
        "age", [i / bins for i in range(1, bins)], _QUANTILE_ACCURACY
    )
    return (
        outcomes.agg(quantiles.alias("cuts"))
        .select(F.posexplode("cuts").alias("position", "age_threshold"))
        .select((F.col("position") + 1).alias("cut_no"), "age_threshold")
    )


def approx_candidate_volume(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate subject and candidate counts per theme for a scoring run over the full register."""
    register = Register.of(Tables.of(spark, data))
    n_options = active_options(register.options).count()
    return (
        estimate_distinct_counts(register.situations(), ["theme_id"], "subject_id")
        .select(
            "theme_id",
            F.col("n_distinct").alias("approx_subjects"),
            (F.col("n_rows") * n_options).alias("approx_candidates"),
        )
        .filter(F.col("approx_candidates") > 0)
    )


def approx_dominant_keys(
    spark: SparkSession, data: Data, *, share: float = 0.01
) -> DataFrame:
    """Find skewed subject and case keys that dominate training or inflate the candidate count.

    Returns every ID with at least ``share`` of a column's rows, and none with less than half that.
    """
    tables = Tables.of(spark, data)
    hot_key_dfs = [
        frequent_values(tables[table], columns, share).select(
            F.lit(table).alias("table_name"),
            "column_name",
            F.col("value").alias("key_value"),
            "approx_rows",
        )
        for table, columns in _JOIN_KEYS.items()
    ]
    return reduce(DataFrame.union, hot_key_dfs)
