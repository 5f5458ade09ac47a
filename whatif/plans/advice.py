"""Jobs that rank, compare and explain a cohort's risk scores for case workers.

Each job trains a forest on subjects outside the cohort. Jobs that accept ``forest_path`` can
instead reuse the model saved by ``train_forest`` for the same cohort.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from whatif.functions.outcomes import mean_probability
from whatif.model.forest import DEFAULT_SETTINGS, ForestSettings
from whatif.model.inspection import explain, part_column
from whatif.model.training import train_forests
from whatif.operators.register import with_scenario
from whatif.plans.inputs import cohort_forest, cohort_register, outsider_outcomes
from whatif.schema import CANDIDATE_KEY, REPORTING_DATE
from whatif.sources.outputs import Outputs
from whatif.sources.tables import Data, Tables


def rank_options(
    spark: SparkSession,
    data: Data,
    *,
    top: int = 3,
    as_of: date = REPORTING_DATE,
    settings: ForestSettings = DEFAULT_SETTINGS,
    forest_path: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Return the interventions with the lowest predicted risk for each cohort member and case.

    An option's risk is averaged over the case's distinct scores, with ties broken by lowest option
    ID. Writes the result to ``suggestions`` and the risks of all options to ``option_risks``.
    """
    tables = Tables.of(spark, data)
    outputs = Outputs(spark, out)
    forest = cohort_forest(tables, settings, as_of, forest_path)
    risks = (
        forest.score(cohort_register(tables).offers(as_of))
        .groupBy("subject_id", "case_id", "option_id")
        .agg(
            F.count("*").alias("n_scores"),
            mean_probability(F.col("p_relapse")).alias("risk"),
        )
    )
    risk_window = Window.partitionBy("subject_id", "case_id").orderBy(
        "risk", "option_id"
    )
    suggestions = (
        outputs.table("option_risks", risks)
        .withColumn("rank_no", F.row_number().over(risk_window))
        .filter(F.col("rank_no") <= top)
        .select("subject_id", "case_id", "rank_no", "option_id", "n_scores", "risk")
    )
    return outputs.table("suggestions", suggestions)


def goal_scenarios(
    spark: SparkSession,
    data: Data,
    *,
    reached: int = 1,
    missed: int = 0,
    as_of: date = REPORTING_DATE,
    settings: ForestSettings = DEFAULT_SETTINGS,
    forest_path: str | None = None,
) -> DataFrame:
    """Score the cohort's candidates with the goal reached and missed, holding other features fixed.

    ``difference`` measures how sensitive a score is to assuming success. ``reached`` and ``missed``
    are the values of ``goal_reached`` in the two scenarios.
    """
    tables = Tables.of(spark, data)
    forest = cohort_forest(tables, settings, as_of, forest_path)

    def score_scenarios(df: DataFrame) -> DataFrame:
        df = forest.predict(with_scenario(df, missed), p_missed="p_relapse")
        return forest.predict(with_scenario(df, reached), p_reached="p_relapse")

    candidates = cohort_register(tables).offers(as_of, goal_reached=reached)
    return forest.per_profile(candidates, score_scenarios).select(
        *CANDIDATE_KEY,
        "p_reached",
        "p_missed",
        (F.col("p_missed") - F.col("p_reached")).alias("difference"),
    )


def option_risk_by_theme(
    spark: SparkSession,
    data: Data,
    *,
    as_of: date = REPORTING_DATE,
    settings: ForestSettings = DEFAULT_SETTINGS,
    forest_path: str | None = None,
) -> DataFrame:
    """Aggregate predicted risk by theme and option, as if the whole cohort received each option.

    Observed rates are subject to selection bias because different subjects received each option.
    This compares all options on the same subjects.
    """
    tables = Tables.of(spark, data)
    forest = cohort_forest(tables, settings, as_of, forest_path)
    return (
        forest.score(cohort_register(tables).offers(as_of))
        .groupBy("theme_id", "option_id")
        .agg(
            F.count("*").alias("n_candidates"),
            F.count_distinct("subject_id").alias("n_subjects"),
            F.min("p_relapse").alias("min_risk"),
            mean_probability(F.col("p_relapse")).alias("mean_risk"),
            F.max("p_relapse").alias("max_risk"),
        )
    )


def explain_scores(
    spark: SparkSession,
    data: Data,
    *,
    as_of: date = REPORTING_DATE,
    settings: ForestSettings = DEFAULT_SETTINGS,
    forest_path: str | None = None,
) -> DataFrame:
    """Decompose each cohort candidate's risk into a base rate and per-feature contributions."""
    tables = Tables.of(spark, data)
    forest = cohort_forest(tables, settings, as_of, forest_path)
    return explain(spark, forest, cohort_register(tables).offers(as_of)).select(
        *CANDIDATE_KEY,
        "p_relapse",
        "base_rate",
        *map(part_column, forest.settings.features),
    )


def score_stability(
    spark: SparkSession,
    data: Data,
    *,
    seeds: Sequence[int] = (42, 1_000_003, 2_000_003),
    as_of: date = REPORTING_DATE,
    settings: ForestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Measure score variation across random seeds, to avoid over-interpreting small differences.

    Use widely spaced seeds: MLlib adds the partition index to the seed, so nearby seeds share
    random number sequences.
    """
    if len(set(seeds)) < 2:
        raise ValueError("at least two different seeds are needed")
    tables = Tables.of(spark, data)
    variants = [replace(settings, seed=seed) for seed in seeds]
    forests = train_forests(outsider_outcomes(tables, as_of), variants, as_of)
    score_cols = [f"p_{i}" for i in range(len(forests))]

    def score_with_all_forests(df: DataFrame) -> DataFrame:
        for name, forest in zip(score_cols, forests):
            df = forest.predict(df, **{name: "p_relapse"})
        return df

    p_min = F.least(*score_cols)
    p_max = F.greatest(*score_cols)
    p_mean = F.least(
        F.greatest(sum(map(F.col, score_cols)) / len(score_cols), p_min), p_max
    )
    scored = forests[0].per_profile(
        cohort_register(tables).offers(as_of), score_with_all_forests
    )
    return scored.select(
        *CANDIDATE_KEY,
        p_min.alias("p_min"),
        p_mean.alias("p_mean"),
        p_max.alias("p_max"),
    )
