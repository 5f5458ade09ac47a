"""Audit jobs that reconstruct the inputs of past requests and evaluate suggestions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from whatif.functions.dates import age_in_years_at
from whatif.functions.nulls import all_not_null
from whatif.functions.outcomes import is_relapse
from whatif.functions.text import parse_subject_ref
from whatif.model.forest import DEFAULT_SETTINGS, ForestSettings
from whatif.operators.as_of import as_of_join
from whatif.operators.changes import VERSION, states_from_updates
from whatif.operators.options import active_options, cross_join_options
from whatif.operators.partitioning import (
    lookup_join,
    many_to_many_join,
    repartition_for_parallelism,
)
from whatif.operators.register import (
    REQUIRED_OF_CASE,
    REQUIRED_OF_SUBJECT,
    with_scenario,
)
from whatif.plans.inputs import cohort_forest, cohort_outcomes
from whatif.schema import (
    CANDIDATE_KEY,
    CASE_ATTRIBUTES,
    LABEL,
    REPORTING_DATE,
    SUBJECT_ATTRIBUTES,
)
from whatif.sources.outputs import Outputs
from whatif.sources.scratch import materialize
from whatif.sources.tables import Data, Tables


def _subjects_at_request_time(tables: Tables) -> DataFrame:
    """Join requests to point-in-time subject attributes, keeping subjects eligible at that time."""
    subject_id = parse_subject_ref(F.col("subject_ref")).alias("subject_id")
    requests = tables["score_requests"].select("request_id", subject_id, "requested_at")
    requests = materialize(requests.filter(F.isnotnull("subject_id")).distinct())
    states = states_from_updates(tables["subject_updates"])
    versioned = as_of_join(requests, states, "subject_id", "requested_at", VERSION)
    subjects = tables["subjects"].select("subject_id", *SUBJECT_ATTRIBUTES)
    as_of_attributes = {
        name: F.when(F.isnull("version"), F.col(name)).otherwise(F.col("version")[name])
        for name in SUBJECT_ATTRIBUTES
    }
    return (
        lookup_join(versioned, subjects, ["subject_id"], "left", keys_as_in=requests)
        .withColumns(as_of_attributes | {"update_id": F.col("version.last_update_id")})
        .filter(
            ~F.col("version.is_deleted").eqNullSafe(True)
            & all_not_null(REQUIRED_OF_SUBJECT)
        )
        .drop("version")
    )


def _dated_situations(tables: Tables) -> DataFrame:
    """Return each (subject, case, score) with the time it first appeared in the register."""
    reports = tables["reports"]
    links = reports.groupBy("subject_id", "case_id").agg(
        F.min("received_at").alias("reported")
    )
    scores = tables["domain_scores"].groupBy(
        F.col("score_parent_id").alias("case_id"), "score"
    )
    cases = (
        tables["cases"]
        .select("case_id", *CASE_ATTRIBUTES)
        .filter(all_not_null(REQUIRED_OF_CASE))
    )
    scored_cases = cases.join(scores.agg(F.min("scored_at").alias("scored")), "case_id")
    situations = lookup_join(links, scored_cases, ["case_id"], keys_as_in=reports)
    valid_from = F.greatest("reported", "scored").alias("since")
    return situations.select(
        "subject_id", "case_id", "score", *CASE_ATTRIBUTES, valid_from
    )


def reconstruct_request_inputs(spark: SparkSession, data: Data) -> DataFrame:
    """Reconstruct the candidates for every logged request as of its request time.

    Uses only the reports, scores and updates received by then. ``update_id`` identifies the update
    that supplied the subject's attributes, and is null if they came from ``subjects``.
    Ages are computed as of the request date. Requests with no matching subject produce no rows.
    """
    tables = Tables.of(spark, data)
    inputs = materialize(_subjects_at_request_time(tables)), materialize(
        _dated_situations(tables)
    )
    joined = many_to_many_join(*inputs, "subject_id").filter(
        F.col("since") <= F.col("requested_at")
    )
    joined_with_age = joined.withColumn(
        "age", age_in_years_at("birth_date", "requested_at")
    )
    return cross_join_options(joined_with_age, tables["intervention_options"]).select(
        "request_id",
        *CANDIDATE_KEY,
        "update_id",
        "gender",
        *REQUIRED_OF_SUBJECT,
        *CASE_ATTRIBUTES,
        "age",
    )


def evaluate_suggestions(
    spark: SparkSession,
    data: Data,
    *,
    as_of: date = REPORTING_DATE,
    settings: ForestSettings = DEFAULT_SETTINGS,
    forest_path: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Compare the intervention each cohort member received with the one the forest would suggest.

    For each cohort outcome with an active option, ranks all active options by ascending risk,
    assuming the goal is reached and breaking ties by lowest option ID. Writes the relapse rate per
    rank to ``relapse_by_rank``; the rate should increase with rank if the ranking is predictive.
    """
    tables = Tables.of(spark, data)
    forest = cohort_forest(tables, settings, as_of, forest_path)
    history = tables["outcome_history"]
    options = tables["intervention_options"]
    outcomes = cohort_outcomes(tables, as_of)
    active = active_options(options)
    observed = materialize(
        lookup_join(outcomes, active, ["option_id"], "left_semi", history)
    )

    # Rank options once per distinct combination of the remaining features.
    profile_cols = [
        c for c in forest.settings.features if c not in ("option_id", "goal_reached")
    ]
    profiles = repartition_for_parallelism(
        observed.select(profile_cols).distinct(), *profile_cols
    )
    risks = forest.predict(
        cross_join_options(with_scenario(profiles), options), p_given="p_relapse"
    )
    risk_window = Window.partitionBy(profile_cols).orderBy("p_given", "option_id")
    rank_cols = {
        "given_rank": F.row_number().over(risk_window),
        "p_given": F.col("p_given"),
        "best_option_id": F.first("option_id").over(risk_window),
        "p_best": F.first("p_given").over(risk_window),
    }
    ranked = materialize(risks.drop("goal_reached").withColumns(rank_cols))
    comparison = lookup_join(observed, ranked, [*profile_cols, "option_id"])
    comparison = materialize(
        comparison.select(*CANDIDATE_KEY, "goal_reached", LABEL, *rank_cols)
    )

    relapse_by_rank = comparison.groupBy("given_rank").agg(
        F.count("*").alias("n_rows"),
        F.avg(is_relapse().cast("int")).alias("relapse_rate"),
    )
    Outputs(spark, out).table("relapse_by_rank", relapse_by_rank)
    return comparison
