"""Streaming jobs that ingest and aggregate historical outcomes and detect unseen categories."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whatif.functions.dates import month_start, start_of_day
from whatif.functions.nulls import all_not_null
from whatif.functions.outcomes import is_relapse
from whatif.operators.counting import aggregate_by_feature_value, value_counts
from whatif.operators.csv_lines import validate_lines
from whatif.operators.model_input import complete_rows
from whatif.plans.ingest import HistoryStore
from whatif.schema import CATEGORICAL_FEATURES, LABEL, REVIEW_CUTOFF, STRING, struct_of
from whatif.sources.batches import AppendTable, KeyedTable
from whatif.sources.csv_exports import stream_file_paths, read_batch_lines
from whatif.sources.outputs import Outputs
from whatif.sources.scratch import materialize
from whatif.sources.tables import Data, Tables
from whatif.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream


def stream_history_load(
    spark: SparkSession,
    data: Data,
    *,
    follow: str | None = None,
    out: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest CSV exports incrementally and return an audit log of valid and invalid lines per file.

    Reads from ``history_lines``, or from files in the ``follow`` directory if given. The typed
    rows, quarantined lines and audit log are written under ``streamed_exports``.
    """
    outputs = Outputs(spark, out)
    store = HistoryStore(spark, outputs.path("streamed_exports"))
    checkpoint_path = outputs.path("streamed_exports_progress")

    def ingest_files(files_df: DataFrame, batch_id: int) -> None:
        store.write(materialize(validate_lines(read_batch_lines(files_df))), batch_id)

    if follow is None:
        lines_df = Tables.of(spark, data).stream("history_lines", pace.files_per_batch)
        run_stream(validate_lines(lines_df), checkpoint_path, store.write, pace)
    else:
        run_stream(
            stream_file_paths(spark, follow, pace.files_per_batch),
            checkpoint_path,
            ingest_files,
            pace,
        )
    return store.files()


def stream_outcome_rates(
    spark: SparkSession,
    data: Data,
    *,
    out: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert monthly goal and relapse metrics per intervention into ``outcome_rates``."""
    outputs = Outputs(spark, out)
    rates_df = (
        Tables.of(spark, data)
        .stream("outcome_history", pace.files_per_batch)
        .filter(all_not_null(["option_id", LABEL]))
        .groupBy(month_start(F.col("recorded_at")).alias("month_start"), "option_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("goal_reached") == 1).alias("goal_rows"),
            F.count_if(is_relapse()).alias("relapsed_rows"),
        )
        .withColumn("relapse_rate", F.col("relapsed_rows") / F.col("n_rows"))
    )
    keys = ["month_start", "option_id"]
    table = KeyedTable(spark, outputs.path("outcome_rates"), rates_df.schema, keys)
    run_stream(rates_df, outputs.path("outcome_rates_progress"), table.upsert, pace)
    return table.read()


def stream_new_categories(
    spark: SparkSession,
    data: Data,
    *,
    cutoff: date = REVIEW_CUTOFF,
    out: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Detect categories in incoming outcomes that are missing from the saved encodings.

    Unseen categories are written to ``new_categories`` and signal that the forest needs retraining.
    The first run saves ``known_categories`` from the complete outcomes recorded before ``cutoff``.
    """
    tables = Tables.of(spark, data)
    outputs = Outputs(spark, out)
    category_schema = struct_of(feature=STRING, category=STRING)
    known_table = AppendTable(spark, outputs.path("known_categories"), category_schema)
    if not known_table.batches():
        baseline_df = tables["outcome_history"].filter(
            F.col("recorded_at") < start_of_day(cutoff)
        )
        known_table.write(
            value_counts(complete_rows(baseline_df), CATEGORICAL_FEATURES), batch=0
        )

    # Aggregate first so that the anti join sees one row per category, regardless of its frequency.
    outcomes_df = tables.stream("outcome_history", pace.files_per_batch)
    category_stats_df = aggregate_by_feature_value(
        outcomes_df,
        CATEGORICAL_FEATURES,
        n_rows=F.count("*"),
        first_seen_at=F.min("recorded_at"),
    ).filter(F.isnotnull("category"))
    unseen_table = KeyedTable(
        spark,
        outputs.path("new_categories"),
        category_stats_df.schema,
        category_schema.names,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        unseen_table.upsert(
            batch_df.join(known_table.read(), category_schema.names, "left_anti"),
            batch_id,
        )

    run_stream(
        category_stats_df, outputs.path("new_categories_progress"), process_batch, pace
    )
    return unseen_table.read()
