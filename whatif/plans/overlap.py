"""Jobs that compare scoring and training data for unseen categories, leakage and drift."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whatif.functions.nulls import coalesce_zero
from whatif.functions.outcomes import is_relapse
from whatif.operators.counting import value_counts
from whatif.operators.holdout import filter_to_subjects
from whatif.operators.model_input import usable_outcomes
from whatif.operators.partitioning import lookup_join
from whatif.operators.register import Register
from whatif.plans.inputs import cohort_register, outsider_outcomes
from whatif.schema import (
    ALL_CATEGORICAL_FEATURES,
    CATEGORICAL_FEATURES,
    REPORTING_DATE,
    STRING,
    struct_of,
)
from whatif.sources.literals import literal_table
from whatif.sources.scratch import materialize
from whatif.sources.tables import Data, Tables


def unseen_categories(spark: SparkSession, data: Data) -> DataFrame:
    """Find category values in the cohort's candidates that are missing from the training data.

    The forest was not trained on these values, so scores for those candidates are less reliable.
    """
    tables = Tables.of(spark, data)
    candidate_counts = cohort_register(tables).candidate_values(
        ALL_CATEGORICAL_FEATURES
    )
    training_counts = value_counts(
        outsider_outcomes(tables, REPORTING_DATE), ALL_CATEGORICAL_FEATURES
    )
    return candidate_counts.join(training_counts, ["feature", "category"], "left_anti")


def shared_case_exposure(spark: SparkSession, data: Data) -> DataFrame:
    """Find cohort cases that leak into the training data through other subjects in the case."""
    tables = Tables.of(spark, data)
    reports = tables["reports"].select("subject_id", "case_id")
    links = filter_to_subjects(reports, tables["cohort_members"]).distinct()
    exposure = (
        outsider_outcomes(tables, REPORTING_DATE)
        .groupBy(F.col("score_parent_id").alias("case_id"))
        .agg(
            F.count("*").alias("training_rows"),
            F.count_distinct("subject_id").alias("other_subjects"),
            F.count_if(is_relapse()).alias("relapsed_rows"),
        )
    )
    leaked_cases = lookup_join(links, exposure, ["case_id"], keys_as_in=reports)
    return leaked_cases.select("subject_id", *exposure.columns)


def candidate_drift(
    spark: SparkSession, data: Data, *, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Measure per-feature distribution drift between all candidates and the history.

    ``distance`` is the total variation distance: 0 if the distributions are identical, 1 if they
    are disjoint, and null if either dataset is empty.
    """
    tables = Tables.of(spark, data)
    features = (*CATEGORICAL_FEATURES, "age")
    history_counts = value_counts(
        usable_outcomes(tables["outcome_history"], as_of), features
    )
    candidate_counts = Register.of(tables).candidate_values(features, as_of)

    # Add a placeholder row per feature so it appears in the result even if both datasets are empty.
    feature_names = literal_table(spark, zip(features), struct_of(feature=STRING))
    counts = materialize(
        history_counts.unionByName(candidate_counts, allowMissingColumns=True)
        .unionByName(feature_names, allowMissingColumns=True)
        .groupBy("feature", "category")
        .agg(F.sum("n_rows").alias("past"), F.sum("n_candidates").alias("offered"))
    )
    n_history, n_candidates = (
        counts.filter("feature = 'age'").agg(F.sum("past"), F.sum("offered")).first()
    )
    abs_diff = F.abs(
        coalesce_zero("past") / F.lit(n_history)
        - coalesce_zero("offered") / F.lit(n_candidates)
    )
    distance = F.sum(abs_diff) / 2
    return counts.groupBy("feature").agg(
        F.count("past").alias("history_values"),
        F.count("offered").alias("candidate_values"),
        F.when(distance > 1, 1.0).otherwise(distance).alias("distance"),
    )
