"""Incremental refresh jobs for subjects, candidates and scores. Only changed rows are written."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from whatif.functions.dates import age_in_years, start_of_day
from whatif.model.forest import DEFAULT_SETTINGS, Forest, ForestSettings
from whatif.operators.changes import (
    DELETE,
    INSERT,
    UPDATE,
    diff_snapshots,
    initial_states,
    latest_states,
    non_deleted_subjects,
    filter_newer_states,
)
from whatif.operators.holdout import filter_to_subjects
from whatif.operators.partitioning import lookup_join
from whatif.operators.register import Register
from whatif.plans.inputs import cohort_candidates, cohort_forest
from whatif.schema import (
    CANDIDATE_KEY,
    DOUBLE,
    INT,
    MODEL_SCHEMA,
    PREVIOUS_REPORTING_DATE,
    REPORTING_DATE,
    SUBJECT_ATTRIBUTES,
    STRING,
    struct_of,
)
from whatif.sources.batches import TOMBSTONE_COLUMN, KeyedTable
from whatif.sources.outputs import Outputs
from whatif.sources.scratch import materialize
from whatif.sources.tables import Data, Tables

MONTH_ENDS = (date(2024, 12, 31), PREVIOUS_REPORTING_DATE, REPORTING_DATE)

# Arrival timestamp column of each incrementally loaded table.
_ARRIVAL_TIME_COLUMNS = {
    "reports": "received_at",
    "domain_scores": "scored_at",
    "outcome_history": "recorded_at",
}

# Scores are stored with their inputs and forest ID so that later runs can detect stale scores.
_SCORES_SCHEMA = StructType(
    [
        *MODEL_SCHEMA,
        *struct_of(age=INT, forest_id=STRING, scored_in_run=INT, p_relapse=DOUBLE),
    ]
)


def _is_after_day(column: str, day: date) -> Column:
    """Return whether the timestamp in ``column`` falls on a date after ``day``."""
    return F.col(column) >= start_of_day(day + timedelta(days=1))


def _tables_as_of(tables: Tables, as_of: date) -> Tables:
    """Return the tables without reports, scores and outcomes that arrived after ``as_of``."""
    filtered = {
        name: tables[name].filter(~_is_after_day(column, as_of))
        for name, column in _ARRIVAL_TIME_COLUMNS.items()
    }
    return tables.replace(**filtered)


def apply_subject_updates(
    spark: SparkSession, data: Data, *, out: str | None = None
) -> DataFrame:
    """Merge the change log into ``current_subjects``, a persisted copy of the register's subjects.

    The table is initialized from ``subjects``. Only updates newer than the stored state are
    applied, so partial, out-of-order and duplicate deliveries of the log are safe.
    """
    tables = Tables.of(spark, data)
    initial_snapshot = initial_states(tables["subjects"])
    path = Outputs(spark, out).path("current_subjects")
    target = KeyedTable(spark, path, initial_snapshot.schema, ["subject_id"])
    if not target.exists():
        target.upsert(initial_snapshot)
    target.upsert(
        filter_newer_states(latest_states(tables["subject_updates"]), target.read())
    )
    return non_deleted_subjects(target.read())


def current_candidates(outputs: Outputs) -> KeyedTable:
    """Return the candidate table maintained by ``refresh_candidates``."""
    path = outputs.path("current_candidates")
    return KeyedTable(outputs.spark, path, MODEL_SCHEMA, CANDIDATE_KEY)


def refresh_candidates(
    spark: SparkSession, data: Data, *, out: str | None = None
) -> DataFrame:
    """Apply subject updates to ``current_candidates`` and return the changed rows.

    The table is built from the register if it does not exist. Candidates are rebuilt only for
    subjects in the change log, with the same result as a full rebuild. Each subject's latest update
    is recorded in ``applied_updates`` and only newer ones are applied, so partial, out-of-order and
    duplicate deliveries of the log are safe.
    """
    tables = Tables.of(spark, data)
    outputs = Outputs(spark, out)
    target = current_candidates(outputs)
    if not target.exists():
        target.upsert(Register.of(tables).candidates())

    # Updates count as applied only once the candidate batch is written, so a failed run is retried.
    incoming = latest_states(tables["subject_updates"])
    batch_no = target.next_batch()
    applied = KeyedTable(
        spark, outputs.path("applied_updates"), incoming.schema, ["subject_id"]
    )
    new_states = materialize(
        filter_newer_states(incoming, applied.read(before=batch_no))
    )
    applied.upsert(new_states, batch_no)

    register = Register.of(
        tables.replace(subjects=non_deleted_subjects(new_states))
    ).for_subjects(new_states)
    changes = materialize(
        diff_snapshots(
            filter_to_subjects(target.read(), new_states),
            register.candidates(),
            CANDIDATE_KEY,
        )
    )
    target.upsert(
        changes.withColumn(TOMBSTONE_COLUMN, F.col("change_kind") == DELETE), batch_no
    )
    return changes.select(*CANDIDATE_KEY, "change_kind", *SUBJECT_ATTRIBUTES)


def subjects_to_rescore(
    spark: SparkSession,
    data: Data,
    *,
    last_run: date = PREVIOUS_REPORTING_DATE,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Return subjects whose scores may be stale, with a flag for each reason.

    The reasons are a new report, a new score in one of their cases, a register update or a birthday
    since the last run.
    """
    tables = Tables.of(spark, data)
    subjects = tables["subjects"]
    reports = tables["reports"]
    rescored_cases = (
        tables["domain_scores"]
        .filter(_is_after_day("scored_at", last_run))
        .select(F.col("score_parent_id").alias("case_id"))
        .distinct()
    )
    subject_cases = reports.select("subject_id", "case_id")
    events = {
        "new_report": reports.filter(_is_after_day("received_at", last_run)),
        "new_score": lookup_join(
            subject_cases, rescored_cases, ["case_id"], "left_semi"
        ),
        "updated": tables["subject_updates"].filter(
            _is_after_day("changed_at", last_run)
        ),
    }
    reasons = [
        df.select("subject_id", F.lit(name).alias("why")) for name, df in events.items()
    ]
    flags = (
        reduce(DataFrame.union, reasons)
        .groupBy("subject_id")
        .agg(*[F.bool_or(F.col("why") == name).alias(name) for name in events])
    )
    age_changed = age_in_years("birth_date", as_of) != age_in_years(
        "birth_date", last_run
    )
    return (
        subjects.join(flags, "subject_id", "left")
        .select("subject_id", *events, age_changed.alias("aged"))
        .fillna(False)
        .filter(F.greatest(*events, "aged"))
    )


def _score_table(outputs: Outputs) -> KeyedTable:
    return KeyedTable(
        outputs.spark, outputs.path("current_scores"), _SCORES_SCHEMA, CANDIDATE_KEY
    )


def _score_changes(
    tables: Tables, forest: Forest, target: KeyedTable, run_no: int, as_of: date
) -> DataFrame:
    candidates = cohort_candidates(tables, as_of).withColumn(
        "forest_id", F.lit(forest.model.uid)
    )
    previous_candidates = target.read(before=run_no).select(candidates.columns)
    changes = materialize(
        diff_snapshots(previous_candidates, candidates, CANDIDATE_KEY).withColumns(
            {
                TOMBSTONE_COLUMN: F.col("change_kind") == DELETE,
                "scored_in_run": F.lit(run_no),
            }
        )
    )
    scored = forest.score(changes.filter(~F.col(TOMBSTONE_COLUMN)))
    target.upsert(
        scored.unionByName(changes.filter(TOMBSTONE_COLUMN), allowMissingColumns=True),
        run_no,
    )
    return target.read().select(*CANDIDATE_KEY, "age", "scored_in_run", "p_relapse")


def _run_initial_scoring(
    tables: Tables, outputs: Outputs, settings: ForestSettings, as_of: date
) -> None:
    """Train and save a forest on the data available by ``as_of``, and store its scores as run 1."""
    snapshot = _tables_as_of(tables, as_of)
    forest = cohort_forest(snapshot, settings, as_of)
    forest.save(tables.spark, outputs.path("forest"))
    _score_changes(snapshot, forest, _score_table(outputs), run_no=1, as_of=as_of)


def update_scores(
    spark: SparkSession,
    data: Data,
    *,
    run_no: int,
    out: str,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Incrementally update the cohort's ``current_scores`` with the ``forest`` saved under ``out``.

    Only new candidates and those with changed inputs, such as age, are scored. Replacing the forest
    triggers a full rescore. Candidates that no longer exist are deleted. Changes are computed
    against the state before ``run_no``, so rerunning or resuming the latest run is idempotent.
    """
    outputs = Outputs(spark, out)
    forest = Forest.load(spark, outputs.path("forest"))
    return _score_changes(
        Tables.of(spark, data), forest, _score_table(outputs), run_no, as_of
    )


def refresh_scores(
    spark: SparkSession,
    data: Data,
    *,
    last_run: date = PREVIOUS_REPORTING_DATE,
    as_of: date = REPORTING_DATE,
    settings: ForestSettings = DEFAULT_SETTINGS,
    out: str | None = None,
) -> DataFrame:
    """Score the cohort as of the last run, then update those scores with the same forest.

    Run 1 uses only rows that had arrived by ``last_run``, and is skipped if its scores exist.
    Run 2 uses all rows. Call ``update_scores`` for subsequent runs.
    """
    tables = Tables.of(spark, data)
    outputs = Outputs(spark, out)
    if not _score_table(outputs).exists():
        _run_initial_scoring(tables, outputs, settings, last_run)
    return update_scores(spark, tables, run_no=2, out=outputs.folder, as_of=as_of)


def carry_scores_forward(
    spark: SparkSession,
    data: Data,
    *,
    days: Sequence[date] = MONTH_ENDS,
    settings: ForestSettings = DEFAULT_SETTINGS,
    out: str | None = None,
) -> DataFrame:
    """Backfill ``current_scores`` with one run per date in ``days`` and diff the last two runs.

    Each run uses the rows that had arrived by its date, and the last also applies subject updates.
    Only the first run trains a forest. Completed runs are skipped, except for the last. Returns
    every candidate from the last two runs with its score before and after.
    """
    if len(days) < 2:
        raise ValueError("at least two runs are needed")
    tables = Tables.of(spark, data)
    outputs = Outputs(spark, out)
    target = _score_table(outputs)
    if not target.exists():
        _run_initial_scoring(tables, outputs, settings, days[0])
    forest = Forest.load(spark, outputs.path("forest"))
    for run_no in range(target.next_batch(), len(days)):
        run_date = days[run_no - 1]
        _score_changes(
            _tables_as_of(tables, run_date), forest, target, run_no, run_date
        )
    updated_tables = tables.replace(
        subjects=apply_subject_updates(spark, tables, out=outputs.folder)
    )
    _score_changes(
        _tables_as_of(updated_tables, days[-1]), forest, target, len(days), days[-1]
    )

    def select_for_diff(scores: DataFrame, alias: str) -> DataFrame:
        features = F.struct(*forest.settings.features).alias(alias)
        return scores.select(
            *CANDIDATE_KEY, features, F.col("p_relapse").alias(f"p_{alias}")
        )

    before = select_for_diff(target.read(before=len(days)), "before")
    after = select_for_diff(target.read(), "after")
    change_kind = (
        F.when(F.isnull("before"), INSERT)
        .when(F.isnull("after"), DELETE)
        .when(F.col("before") != F.col("after"), UPDATE)
        .otherwise("keep")
    )
    joined = before.join(after, list(CANDIDATE_KEY), "full")
    return joined.select(
        *CANDIDATE_KEY, change_kind.alias("change_kind"), "p_before", "p_after"
    )
