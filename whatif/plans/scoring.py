"""Jobs that score every active intervention for one subject, a cohort or the full population.

A score is the relapse probability that the forest estimates from similar historical outcomes,
assuming the intervention reaches its goal. It is an association, not a causal effect.
"""

from dataclasses import asdict
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whatif.functions.records import to_json_record
from whatif.functions.text import require_subject_id
from whatif.model.forest import DEFAULT_SETTINGS, Forest, ForestSettings
from whatif.model.held_out import FoldTrainer, hold_out_cohort, hold_out_subject
from whatif.model.inspection import read_trees
from whatif.model.training import map_concurrently, train
from whatif.operators.counting import content_digest
from whatif.operators.holdout import FOLDS, assign_fold, exclude_subjects
from whatif.operators.model_input import usable_outcomes
from whatif.operators.options import active_options
from whatif.operators.register import Register
from whatif.plans.candidates import EXAMPLE_SUBJECT
from whatif.plans.inputs import cohort_forest
from whatif.schema import (
    CANDIDATE_KEY,
    DOUBLE,
    INT,
    LONG,
    REPORTING_DATE,
    STRING,
    struct_of,
)
from whatif.sources.batches import AppendTable
from whatif.sources.literals import literal_table
from whatif.sources.outputs import Outputs
from whatif.sources.scratch import materialize, scratch_scope
from whatif.sources.tables import Data, Tables

# A case shared with other subjects can be predictive, so per-subject forests encode frequent cases.
SUBJECT_SETTINGS = ForestSettings(min_case_share=0.005)

_POPULATION_SCORES_SCHEMA = struct_of(
    subject_id=LONG,
    case_id=LONG,
    score=INT,
    option_id=LONG,
    fold=INT,
    p_relapse=DOUBLE,
    predicted_label=STRING,
)
_TREE_NODES_SCHEMA = struct_of(
    tree_no=INT,
    node_no=INT,
    feature=STRING,
    category=STRING,
    threshold=DOUBLE,
    weight=DOUBLE,
    ja_weight=DOUBLE,
)


def score_subject(
    spark: SparkSession,
    data: Data,
    *,
    subject: str = EXAMPLE_SUBJECT,
    as_of: date = REPORTING_DATE,
    settings: ForestSettings = SUBJECT_SETTINGS,
    on_null: str = "drop",
    out: str | None = None,
) -> DataFrame:
    """Score every active intervention for one subject, using a forest trained on all others.

    The subject's historical outcomes are also scored, with ``is_candidate`` false. ``record`` is
    JSON with the option ID, the class probabilities (most frequent class first) and the predicted
    class index. ``subject`` is the raw ID string and is rejected unless it is a whole number. Rows
    with nulls are dropped, or fail the job with ``on_null="fail"``. Counts go to ``row_counts``.
    """
    subject_id = require_subject_id(subject)
    run = hold_out_subject(Tables.of(spark, data), subject_id, settings, as_of, on_null)
    Outputs(spark, out).report("row_counts", asdict(run.counts))

    scored = run.scores("probabilities", "prediction")
    return scored.withColumn(
        "probability", array_to_vector(F.col("probabilities"))
    ).select(
        *CANDIDATE_KEY,
        "is_candidate",
        "p_relapse",
        "predicted_label",
        to_json_record(["option_id", "probability", "prediction"]).alias("record"),
    )


def score_cohort(
    spark: SparkSession,
    data: Data,
    *,
    members: DataFrame | None = None,
    as_of: date = REPORTING_DATE,
    settings: ForestSettings = DEFAULT_SETTINGS,
    on_null: str = "drop",
    out: str | None = None,
) -> DataFrame:
    """Score every active intervention for a cohort, using one forest with the cohort held out.

    ``members`` is a DataFrame of ``subject_id`` and defaults to ``cohort_members``. The members'
    historical outcomes are also scored. Scores are written to ``cohort_scores`` as JSON Lines, and
    row counts to ``row_counts``.
    """
    tables = Tables.of(spark, data)
    outputs = Outputs(spark, out)
    if members is not None:
        tables = tables.replace(cohort_members=members)
    run = hold_out_cohort(tables, settings, as_of, on_null)
    outputs.report("row_counts", asdict(run.counts))
    return outputs.json_lines("cohort_scores", run.scores())


def score_population(
    spark: SparkSession,
    data: Data,
    *,
    as_of: date = REPORTING_DATE,
    settings: ForestSettings = DEFAULT_SETTINGS,
    folds: int = FOLDS,
    out: str | None = None,
) -> DataFrame:
    """Compute out-of-fold scores for every subject and active intervention.

    Subjects are split into folds, and each fold is written to ``population_scores`` on completion.
    Rerunning with the same ``out`` processes only the missing folds, and fails if the settings or
    any input data that the scores depend on have changed.
    """
    tables = Tables.of(spark, data)
    outputs = Outputs(spark, out)
    outputs.pin(
        "population_settings", asdict(settings) | {"as_of": str(as_of), "folds": folds}
    )
    score_table = AppendTable(
        spark, outputs.path("population_scores"), _POPULATION_SCORES_SCHEMA
    )

    with scratch_scope(spark):
        register = Register.of(tables)
        situations = register.situations(complete=True).withColumn(
            "fold", assign_fold(folds=folds)
        )
        situations = materialize(situations, partition_by=["fold"])
        outcomes = usable_outcomes(tables["outcome_history"], as_of)
        trainer = FoldTrainer(outcomes, settings, as_of, folds)
        inputs = {
            "situations": situations,
            "options": active_options(register.options),
            "outcome patterns": trainer.patterns,
        }
        outputs.pin(
            "population_inputs",
            {name: content_digest(inputs[name]) for name in inputs},
            "inputs",
        )

        def score_fold(fold: int) -> None:
            fold_df = situations.filter(F.col("fold") == fold)
            score_table.write(
                trainer.forest_for(fold, fold_df).score(
                    register.offers(as_of, fold_df)
                ),
                fold,
            )

        map_concurrently(
            spark, score_fold, sorted(set(range(folds)) - set(score_table.batches()))
        )
    return score_table.read()


def train_forest(
    spark: SparkSession,
    data: Data,
    *,
    as_of: date = REPORTING_DATE,
    settings: ForestSettings = DEFAULT_SETTINGS,
    out: str | None = None,
) -> DataFrame:
    """Train a forest with the cohort held out, save it as ``forest``, and return its nodes.

    In each tree, node ``n`` routes rows whose feature equals ``category``, or is at most
    ``threshold``, to node ``2n``. Weights are row counts in the tree's bootstrap sample.
    """
    forest = cohort_forest(Tables.of(spark, data), settings, as_of)
    forest.save(spark, Outputs(spark, out).path("forest"))
    nodes = [
        (tree_no, *[getattr(node, name) for name in _TREE_NODES_SCHEMA.names[1:]])
        for tree_no, root in enumerate(read_trees(spark, forest))
        for node in root.walk()
    ]
    return literal_table(spark, nodes, _TREE_NODES_SCHEMA)


def save_history_forest(
    spark: SparkSession,
    data: Data,
    *,
    out: str,
    as_of: date = REPORTING_DATE,
    settings: ForestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train a forest on the full history, save it as ``forest``, and return a one-row summary."""
    outcomes = usable_outcomes(Tables.of(spark, data)["outcome_history"], as_of)
    forest = train(outcomes, settings, as_of)
    path = Outputs(spark, out).path("forest")
    forest.save(spark, path)
    summary = (path, forest.training_rows, len(forest.vocabulary.slots))
    return literal_table(
        spark, [summary], struct_of(path=STRING, training_rows=LONG, width=INT)
    )


def score_newcomers(
    spark: SparkSession,
    data: Data,
    *,
    forest_path: str,
    members: DataFrame | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Score subjects with a saved forest, without retraining.

    ``members`` selects the subjects and defaults to those with no history. If it is provided, the
    history is not read. ``has_unseen`` flags rows with a category value not seen in training.
    """
    tables = Tables.of(spark, data)
    if members is None:
        all_subjects = tables["subjects"].select("subject_id")
        members = materialize(exclude_subjects(all_subjects, tables["outcome_history"]))
    candidates = Register.of(tables).for_subjects(members).offers(as_of)
    scored = Forest.load(spark, forest_path).score(candidates, "has_unseen")
    return scored.select(*CANDIDATE_KEY, "has_unseen", "p_relapse", "predicted_label")


def score_with_saved_forest(
    spark: SparkSession,
    data: Data,
    *,
    as_of: date = REPORTING_DATE,
    settings: ForestSettings = DEFAULT_SETTINGS,
    out: str | None = None,
) -> DataFrame:
    """Save a forest trained on the full history, then load it to score subjects with no history."""
    outputs = Outputs(spark, out)
    save_history_forest(spark, data, out=outputs.folder, as_of=as_of, settings=settings)
    return score_newcomers(spark, data, forest_path=outputs.path("forest"), as_of=as_of)
