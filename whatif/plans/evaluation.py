"""Model evaluation jobs. Prediction metrics are always computed on held-out subjects."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whatif.functions.dates import month_start, start_of_day
from whatif.functions.nulls import coalesce_zero
from whatif.functions.outcomes import is_relapse, mean_probability
from whatif.model.forest import DEFAULT_SETTINGS, ForestSettings
from whatif.model.held_out import FoldTrainer
from whatif.model.inspection import column_importances
from whatif.model.training import map_concurrently, train, train_forests
from whatif.operators.counting import aggregate_by_feature_value
from whatif.operators.holdout import FOLDS, exclude_subjects, split_by_fold
from whatif.operators.metrics import compute_prediction_metrics
from whatif.operators.model_input import usable_outcomes
from whatif.plans.inputs import cohort_forest, cohort_outcomes, outsider_outcomes
from whatif.schema import (
    DOUBLE,
    BOOLEAN,
    INT,
    LABEL,
    LONG,
    REPORTING_DATE,
    REVIEW_CUTOFF,
    STRING,
    struct_of,
)
from whatif.sources.batches import AppendTable
from whatif.sources.literals import literal_table
from whatif.sources.outputs import Outputs
from whatif.sources.scratch import materialize, scratch_folder, scratch_scope
from whatif.sources.tables import Data, Tables

_OUTCOME_TYPES = dict(
    subject_id=LONG,
    case_id=LONG,
    score=INT,
    option_id=LONG,
    goal_reached=INT,
    relapsed=STRING,
)
_FOLD_PREDICTIONS_SCHEMA = struct_of(
    **_OUTCOME_TYPES, fold=INT, p_relapse=DOUBLE, predicted_label=STRING
)
_TUNING_SCHEMA = struct_of(
    num_trees=INT,
    max_depth=INT,
    training_rows=LONG,
    held_out_rows=LONG,
    brier=DOUBLE,
    auc=DOUBLE,
    is_best=BOOLEAN,
)


def cross_validate_forest(
    spark: SparkSession,
    data: Data,
    *,
    as_of: date = REPORTING_DATE,
    settings: ForestSettings = DEFAULT_SETTINGS,
    folds: int = FOLDS,
    out: str | None = None,
) -> DataFrame:
    """Return out-of-fold predictions for all past outcomes, with folds grouped by subject.

    Writes accuracy, Brier score and ROC AUC per fold to ``cross_validation_quality``. The row with
    a null fold holds the overall metrics.
    """
    outcomes = usable_outcomes(Tables.of(spark, data)["outcome_history"], as_of)
    predictions = AppendTable(spark, scratch_folder(spark), _FOLD_PREDICTIONS_SCHEMA)
    with scratch_scope(spark):
        trainer = FoldTrainer(outcomes, settings, as_of, folds)
        held_out = split_by_fold(outcomes, folds)

        def predict_fold(fold: int) -> None:
            forest = trainer.forest_for(fold, held_out[fold])
            predictions.write(forest.score(held_out[fold]), batch=fold)

        map_concurrently(spark, predict_fold, range(folds))

    scored = predictions.read()
    rollup_input = scored.withColumn("fold", F.explode(F.array("fold", F.lit(None))))
    Outputs(spark, out).table(
        "cross_validation_quality", compute_prediction_metrics(rollup_input, ["fold"])
    )
    return scored


def backtest_forest(
    spark: SparkSession,
    data: Data,
    *,
    cutoff: date = REVIEW_CUTOFF,
    as_of: date = REPORTING_DATE,
    settings: ForestSettings = DEFAULT_SETTINGS,
    out: str | None = None,
) -> DataFrame:
    """Train on outcomes recorded before ``cutoff`` and predict later outcomes for unseen subjects.

    Writes predictions to ``backtest`` and monthly metrics to ``backtest_quality``, which shows
    whether model performance degrades over time.
    """
    outputs = Outputs(spark, out)
    outcomes = usable_outcomes(Tables.of(spark, data)["outcome_history"], as_of)
    is_before_cutoff = F.col("recorded_at") < start_of_day(cutoff)
    forest = train(outcomes.filter(is_before_cutoff), settings, as_of)
    held_out = exclude_subjects(
        outcomes.filter(~is_before_cutoff), outcomes.filter(is_before_cutoff)
    )
    predictions = forest.score(held_out).select(
        *_OUTCOME_TYPES,
        month_start(F.col("recorded_at")).alias("month_start"),
        "p_relapse",
        "predicted_label",
    )
    stored = outputs.table("backtest", predictions)
    outputs.table(
        "backtest_quality", compute_prediction_metrics(stored, ["month_start"])
    )
    return stored


def calibration_table(
    spark: SparkSession,
    data: Data,
    *,
    bands: int = 10,
    as_of: date = REPORTING_DATE,
    settings: ForestSettings = DEFAULT_SETTINGS,
    forest_path: str | None = None,
) -> DataFrame:
    """Compare the cohort's predicted risk with its observed relapse rate in equal-width risk bands.

    Scores can be interpreted as probabilities where the two agree. Empty bands are included.
    """
    tables = Tables.of(spark, data)
    forest = cohort_forest(tables, settings, as_of, forest_path)
    p_relapse = F.col("p_relapse")
    band = sum(
        [(p_relapse >= i / bands).cast("int") for i in range(1, bands)], F.lit(0)
    )
    band_stats = (
        forest.score(cohort_outcomes(tables, as_of))
        .groupBy(band.alias("band"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_relapse()).alias("relapsed_rows"),
            mean_probability(p_relapse).alias("mean_predicted"),
        )
    )
    all_bands = literal_table(spark, zip(range(bands)), struct_of(band=INT))
    return all_bands.join(band_stats, "band", "left").select(
        "band",
        coalesce_zero("n_rows").alias("n_rows"),
        coalesce_zero("relapsed_rows").alias("relapsed_rows"),
        "mean_predicted",
        (F.col("relapsed_rows") / F.col("n_rows")).alias("observed_rate"),
    )


def group_error_audit(
    spark: SparkSession,
    data: Data,
    *,
    as_of: date = REPORTING_DATE,
    settings: ForestSettings = DEFAULT_SETTINGS,
    forest_path: str | None = None,
) -> DataFrame:
    """Aggregate predicted risk and errors on cohort outcomes by gender, residence and age decade.

    All three are model inputs, so error rates may differ between these groups. A prediction counts
    as positive if relapse is the most probable class.
    """
    tables = Tables.of(spark, data)
    forest = cohort_forest(tables, settings, as_of, forest_path)
    scored = forest.score(cohort_outcomes(tables, as_of))
    scored = scored.withColumn("age_decade", F.col("age") - F.pmod("age", F.lit(10)))
    predicted_relapse = is_relapse("predicted_label")
    return aggregate_by_feature_value(
        scored,
        ["gender", "residence_id", "age_decade"],
        n_rows=F.count("*"),
        relapsed_rows=F.count_if(is_relapse()),
        mean_predicted=mean_probability(F.col("p_relapse")),
        false_positives=F.count_if(predicted_relapse & ~is_relapse()),
        false_negatives=F.count_if(~predicted_relapse & is_relapse()),
    ).withColumnsRenamed({"feature": "attribute", "category": "group_value"})


def feature_importance(
    spark: SparkSession,
    data: Data,
    *,
    as_of: date = REPORTING_DATE,
    settings: ForestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train a forest on the full history and return its feature importances, which sum to 1."""
    outcomes = usable_outcomes(Tables.of(spark, data)["outcome_history"], as_of)
    schema = struct_of(feature=STRING, n_slots=LONG, importance=DOUBLE)
    return literal_table(
        spark, column_importances(train(outcomes, settings, as_of)), schema
    )


def tune_forest(
    spark: SparkSession,
    data: Data,
    *,
    sizes: Sequence[int] = (50, 200),
    depths: Sequence[int] = (5, 8),
    as_of: date = REPORTING_DATE,
    settings: ForestSettings = DEFAULT_SETTINGS,
    out: str | None = None,
) -> DataFrame:
    """Grid search tree count and depth against cohort outcomes and save the best as ``forest``.

    Selects the model with the lowest Brier score, breaking ties by fewest trees, then lowest depth.
    """
    tables = Tables.of(spark, data)
    # Start the largest forest first so the faster ones can train concurrently with it.
    grid = sorted(set(product(sizes, depths)), reverse=True)
    variants = [
        replace(settings, num_trees=size, max_depth=depth) for size, depth in grid
    ]
    forests = train_forests(outsider_outcomes(tables, as_of), variants, as_of)

    with scratch_scope(spark):
        held_out = materialize(
            cohort_outcomes(tables, as_of).select(*settings.features, LABEL)
        )
        scored_dfs = [
            forest.score(held_out).withColumn("variant", F.lit(i))
            for i, forest in enumerate(forests)
        ]
        metrics_df = compute_prediction_metrics(
            reduce(DataFrame.unionByName, scored_dfs), ["variant"]
        )
        metrics_by_variant = {
            row.variant: (row.n_rows, row.brier, row.auc)
            for row in metrics_df.collect()
        }

    metrics = [metrics_by_variant.get(i, (0, None, None)) for i in range(len(grid))]
    _, _, best_idx = min(
        (brier or 0.0, grid[i], i) for i, (_, brier, _) in enumerate(metrics)
    )
    forests[best_idx].save(spark, Outputs(spark, out).path("forest"))
    rows = [
        (*grid[i], forests[i].training_rows, *metrics[i], i == best_idx)
        for i in range(len(grid))
    ]
    return literal_table(spark, reversed(rows), _TUNING_SCHEMA)
