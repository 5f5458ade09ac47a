"""Champion/challenger retraining: train on newer outcomes and promote only a better forest."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whatif.functions.dates import start_of_day
from whatif.functions.outcomes import is_relapse, mean_probability
from whatif.model.forest import DEFAULT_SETTINGS, Forest, ForestSettings
from whatif.model.service import ForestRegistry
from whatif.operators.csv_lines import accepted_rows, validate_lines, rejected_lines
from whatif.plans.inputs import cohort_forest, cohort_outcomes
from whatif.schema import (
    CANDIDATE_KEY,
    LABEL,
    MODEL_SCHEMA,
    REPORTING_DATE,
    REVIEW_CUTOFF,
    conform,
)
from whatif.sources.outputs import Outputs
from whatif.sources.scratch import materialize
from whatif.sources.tables import Data, Tables


def _with_exports(tables: Tables, outputs: Outputs) -> Tables:
    """Add valid export lines to the history, flagged ``from_export``, and quarantine bad ones."""
    validated = materialize(validate_lines(tables["history_lines"]))
    outputs.table("retraining_quarantine", rejected_lines(validated))
    history = conform(tables["outcome_history"], MODEL_SCHEMA).withColumn(
        "from_export", F.lit(False)
    )
    exported = conform(accepted_rows(validated), MODEL_SCHEMA).withColumn(
        "from_export", F.lit(True)
    )
    return tables.replace(outcome_history=history.unionByName(exported))


def retrain_and_promote(
    spark: SparkSession,
    data: Data,
    *,
    review_no: int = 1,
    cutoff: date = REVIEW_CUTOFF,
    as_of: date = REPORTING_DATE,
    settings: ForestSettings = DEFAULT_SETTINGS,
    out: str | None = None,
) -> DataFrame:
    """Train a challenger on the history and raw exports, and promote it if it beats the champion.

    Both forests are evaluated on the cohort's held-out outcomes. The challenger is promoted only if
    its mean squared error is lower. If the ``service`` registry has no forest yet, a champion is
    first trained on the history before ``cutoff``. The champion is the forest that was serving
    before ``review_no``, so rerunning or resuming the latest review is idempotent.

    Invalid export lines go to ``retraining_quarantine``, and metrics to ``retraining_decision``.
    """
    if review_no < 1:
        raise ValueError(f"reviews are numbered from 1, got {review_no}")
    tables = Tables.of(spark, data)
    outputs = Outputs(spark, out)
    registry = ForestRegistry(spark, outputs.path("service"))
    if registry.forest_path(before=review_no) is None:
        initial_history = tables["outcome_history"].filter(
            F.col("recorded_at") < start_of_day(cutoff)
        )
        registry.appoint(
            cohort_forest(
                tables.replace(outcome_history=initial_history), settings, as_of
            ),
            0,
        )
    champion = Forest.load(spark, registry.forest_path(before=review_no))
    tables = _with_exports(tables, outputs)
    challenger = cohort_forest(tables, settings, as_of)

    def score_with_both_forests(df: DataFrame) -> DataFrame:
        return challenger.predict(
            champion.predict(df, p_old="p_relapse"), p_new="p_relapse"
        )

    widest_forest = max(
        champion, challenger, key=lambda forest: len(forest.settings.features)
    )
    scored = widest_forest.per_profile(
        cohort_outcomes(tables, as_of), score_with_both_forests
    )
    scored = materialize(
        scored.select(
            *CANDIDATE_KEY, "goal_reached", LABEL, "from_export", "p_old", "p_new"
        )
    )
    squared_errors = [
        (F.col(name) - is_relapse().cast("int")) ** 2 for name in ("p_old", "p_new")
    ]
    champion_mse, challenger_mse = scored.agg(
        *map(mean_probability, squared_errors)
    ).first()
    promoted = challenger_mse is not None and challenger_mse < champion_mse

    decision = {
        "old": {
            "training_rows": champion.training_rows,
            "mean_squared_error": champion_mse,
        },
        "new": {
            "training_rows": challenger.training_rows,
            "mean_squared_error": challenger_mse,
        },
        "promoted": promoted,
    }
    outputs.report("retraining_decision", decision)
    registry.appoint(challenger if promoted else champion, review_no)
    return scored.withColumn("promoted", F.lit(promoted))
