"""Streaming jobs that process reports and life-area scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whatif.functions.nulls import all_not_null
from whatif.operators.partitioning import lookup_join
from whatif.operators.register import Register
from whatif.schema import CANDIDATE_KEY, INT, LONG, TIMESTAMP_NTZ, struct_of
from whatif.sources.batches import BucketSpec, KeyedTable
from whatif.sources.outputs import Outputs
from whatif.sources.scratch import materialize
from whatif.sources.tables import Data, Tables
from whatif.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream

_LINK_KEY = ["subject_id", "case_id"]
_CANDIDATES_SCHEMA = struct_of(
    subject_id=LONG,
    case_id=LONG,
    score=INT,
    option_id=LONG,
    first_reported_at=TIMESTAMP_NTZ,
)
_FIRST_SCORES_SCHEMA = struct_of(case_id=LONG, first_scored_at=TIMESTAMP_NTZ)
_READINESS_SCHEMA = struct_of(
    subject_id=LONG,
    case_id=LONG,
    first_received_at=TIMESTAMP_NTZ,
    first_scored_at=TIMESTAMP_NTZ,
    ready_at=TIMESTAMP_NTZ,
)


def stream_candidates(
    spark: SparkSession,
    data: Data,
    *,
    out: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert one row per what-if candidate into ``reported_candidates`` as reports arrive.

    The streaming state is one timestamp per subject and case. Only pairs updated in a micro-batch
    are expanded into candidates, so a late report lowers ``first_reported_at`` only for its pair.
    """
    tables = Tables.of(spark, data)
    outputs = Outputs(spark, out)
    register = Register.of(tables)
    table = KeyedTable(
        spark, outputs.path("reported_candidates"), _CANDIDATES_SCHEMA, CANDIDATE_KEY
    )
    first_reports_df = (
        tables.stream("reports", pace.files_per_batch)
        .filter(all_not_null(_LINK_KEY))
        .groupBy(_LINK_KEY)
        .agg(F.min("reported_at").alias("first_reported_at"))
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        situations_df = register.for_reports(batch_df).situations()
        table.upsert(register.with_options(situations_df), batch_id)

    run_stream(
        first_reports_df,
        outputs.path("reported_candidates_progress"),
        process_batch,
        pace,
    )
    return table.read()


def stream_case_readiness(
    spark: SparkSession,
    data: Data,
    *,
    buckets: int = 64,
    out: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Track in ``case_readiness`` when each subject-case pair first had both a report and a score.

    ``ready_at`` is null until both have arrived. They can arrive in either order with unbounded
    delay, so a stream-stream join would have to keep every row in state. Instead, both streams are
    aggregated to their earliest timestamps and the aggregates are joined in each micro-batch.

    Stored rows are hashed by case into ``buckets`` buckets, and a micro-batch reads only those it
    affects. Pruning works best with several times as many buckets as there are cases per batch.
    """
    tables = Tables.of(spark, data)
    outputs = Outputs(spark, out)
    outputs.pin("case_readiness_settings", {"buckets": buckets})
    bucket_spec = BucketSpec("case_id", buckets)
    output_path = outputs.path
    first_scores_table = KeyedTable(
        spark,
        output_path("first_scores"),
        _FIRST_SCORES_SCHEMA,
        ["case_id"],
        bucket_spec,
    )
    readiness_table = KeyedTable(
        spark, output_path("case_readiness"), _READINESS_SCHEMA, _LINK_KEY, bucket_spec
    )

    reports_df = tables.stream("reports", pace.files_per_batch).filter(
        all_not_null(_LINK_KEY)
    )
    scores_df = tables.stream("domain_scores", pace.files_per_batch)
    scores_df = scores_df.filter(all_not_null(["score_parent_id", "score"]))
    # Scores apply to the whole case, so they are marked with a null subject_id.
    first_events_df = (
        reports_df.select(*_LINK_KEY, F.col("received_at").alias("moment"))
        .union(scores_df.select(F.lit(None).cast(LONG), "score_parent_id", "scored_at"))
        .groupBy(_LINK_KEY)
        .agg(F.min("moment").alias("moment"))
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        score_updates_df = batch_df.filter(F.isnull("subject_id")).select(
            "case_id", "moment"
        )
        first_scores_table.upsert(
            score_updates_df.toDF(*_FIRST_SCORES_SCHEMA.names), batch_id
        )

        affected_buckets = bucket_spec.touched_by(batch_df)
        existing_df = readiness_table.read(batch_id, affected_buckets).select(
            *_LINK_KEY, "first_received_at"
        )
        affected_df = lookup_join(
            existing_df, score_updates_df, ["case_id"], "left_semi"
        ).select(existing_df.columns)
        first_reports_df = materialize(
            batch_df.filter(F.isnotnull("subject_id"))
            .union(affected_df)
            .groupBy(_LINK_KEY)
            .agg(F.min("moment").alias("first_received_at"))
        )
        case_ids_df = batch_df.select("case_id").distinct()
        first_scores_df = first_scores_table.read(buckets=affected_buckets).join(
            case_ids_df, "case_id", "left_semi"
        )
        ready_at = F.greatest("first_received_at", "first_scored_at")
        readiness_df = lookup_join(
            first_reports_df, first_scores_df, ["case_id"], "left"
        ).withColumn("ready_at", F.when(F.isnotnull("first_scored_at"), ready_at))
        readiness_table.upsert(readiness_df, batch_id)

    run_stream(
        first_events_df, outputs.path("case_readiness_progress"), process_batch, pace
    )
    return readiness_table.read()
