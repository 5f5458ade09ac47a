"""Jobs that compute the descriptive statistics underlying the scores, without training a forest."""

from dataclasses import astuple
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whatif.functions.dates import start_of_day
from whatif.functions.nulls import all_not_null, coalesce_zero
from whatif.functions.outcomes import is_relapse
from whatif.operators.model_input import usable_outcomes
from whatif.operators.options import LazyCandidates, cross_join_options
from whatif.operators.peers import peer_counts
from whatif.operators.register import Register
from whatif.operators.splits import best_split_per_feature, grow_tree
from whatif.schema import INT, LABEL, LONG, REPORTING_DATE, STRING, struct_of
from whatif.sources.literals import literal_table
from whatif.sources.tables import Data, Tables


def option_outcome_rates(spark: SparkSession, data: Data) -> DataFrame:
    """Compute the observed relapse rate by intervention and whether its goal was reached."""
    tables = Tables.of(spark, data)
    return (
        tables["outcome_history"]
        .filter(all_not_null(["option_id", "goal_reached", LABEL]))
        .groupBy("option_id", "goal_reached")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("subject_id").alias("n_subjects"),
            F.count_if(is_relapse()).alias("relapsed_rows"),
        )
        .join(tables["intervention_options"], "option_id", "left")
        .select(
            "option_id",
            "goal_reached",
            F.col("is_inactive").eqNullSafe(0).alias("is_active"),
            "n_rows",
            "n_subjects",
            "relapsed_rows",
            (F.col("relapsed_rows") / F.col("n_rows")).alias("relapse_rate"),
        )
    )


def candidate_support(spark: SparkSession, data: Data) -> DataFrame:
    """Count comparable outcomes and relapses among other subjects for each candidate.

    Comparable means the same option, classification, theme and score, with the goal reached.
    """
    tables = Tables.of(spark, data)
    register = Register.of(tables)
    return peer_counts(
        LazyCandidates(register.situations(), register.options),
        tables["outcome_history"],
    )


def prior_option_use(spark: SparkSession, data: Data) -> DataFrame:
    """Return prior usage counts and the latest outcome for each eligible subject and active option.

    Ties on ``recorded_at`` are broken by ``goal_reached`` descending, then by label in ascending
    code point order. Nulls sort last for both.
    """
    tables = Tables.of(spark, data)
    register = Register.of(tables)
    eligible_subjects = register.situations().select("subject_id").distinct()

    # The latest outcome has the minimum key, which allows map-side aggregation and avoids a window.
    recency_key = F.struct(
        (start_of_day(REPORTING_DATE) - F.col("recorded_at")).alias("time_ago"),
        F.isnull("goal_reached").alias("no_goal"),
        (-F.col("goal_reached").cast("bigint")).alias("goal_descending"),
        F.isnull(LABEL).alias("no_label"),
        LABEL,
        "recorded_at",
        "goal_reached",
    )
    prior_usage = (
        tables["outcome_history"]
        .groupBy("subject_id", "option_id", "case_id")
        .agg(F.count("*").alias("n_rows"), F.min(recency_key).alias("last"))
        .groupBy("subject_id", "option_id")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("case_id").alias("n_cases"),
            F.min("last").alias("last"),
        )
    )
    subject_options = cross_join_options(eligible_subjects, register.options)
    return subject_options.join(
        prior_usage, ["subject_id", "option_id"], "left"
    ).select(
        "subject_id",
        "option_id",
        coalesce_zero("n_rows").alias("past_rows"),
        coalesce_zero("n_cases").alias("past_cases"),
        *[
            F.col("last")[c].alias(f"last_{c}")
            for c in ("recorded_at", "goal_reached", LABEL)
        ],
    )


def best_single_splits(
    spark: SparkSession, data: Data, *, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Find the split for each feature that best separates relapse from other outcomes."""
    outcomes = usable_outcomes(Tables.of(spark, data)["outcome_history"], as_of)
    return best_split_per_feature(outcomes).select(
        "feature",
        "split_value",
        "gain",
        "left_rows",
        "right_rows",
        (F.col("left_ja") / F.col("left_rows")).alias("left_rate"),
        (F.col("right_ja") / F.col("right_rows")).alias("right_rate"),
    )


def grow_decision_tree(
    spark: SparkSession, data: Data, *, as_of: date = REPORTING_DATE, max_depth: int = 5
) -> DataFrame:
    """Fit one deterministic decision tree on the full history for case workers to interpret.

    Node ``n`` routes a row to child ``2n`` if its value equals the split value (categorical
    features) or is at most the split value (numeric features).
    """
    outcomes = usable_outcomes(Tables.of(spark, data)["outcome_history"], as_of)
    schema = struct_of(
        node_no=INT, n_rows=LONG, ja_rows=LONG, feature=STRING, split_value=STRING
    )
    nodes = literal_table(spark, map(astuple, grow_tree(outcomes, max_depth)), schema)
    return nodes.select("node_no", "feature", "split_value", "n_rows", "ja_rows")
