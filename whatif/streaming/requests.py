"""Streaming jobs that validate and serve requests to score a subject.

Request text is only matched against a pattern and parsed as a number. It is never interpolated into
a query, which prevents SQL injection.
"""

from dataclasses import asdict
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whatif.functions.nulls import coalesce_zero
from whatif.functions.text import parse_subject_ref
from whatif.model.forest import DEFAULT_SETTINGS, Forest, ForestSettings
from whatif.model.held_out import FoldTrainer
from whatif.model.training import map_concurrently
from whatif.operators.holdout import FOLDS, assign_fold, split_by_fold
from whatif.operators.model_input import usable_outcomes
from whatif.operators.partitioning import lookup_join, many_to_many_join
from whatif.operators.register import Register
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
from whatif.sources.outputs import Outputs
from whatif.sources.scratch import materialize, scratch_scope
from whatif.sources.tables import Data, Tables
from whatif.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream

_CHECKS_SCHEMA = struct_of(
    request_id=LONG, subject_id=LONG, status=STRING, n_candidates=LONG
)
_REJECTIONS_SCHEMA = struct_of(request_id=LONG, subject_ref=STRING, status=STRING)
_RESPONSES_SCHEMA = struct_of(
    request_id=LONG,
    subject_id=LONG,
    case_id=LONG,
    score=INT,
    option_id=LONG,
    p_relapse=DOUBLE,
)

# Compressed files are not splittable, so cap the rows per file to limit what one task reads.
_RESPONSES_PER_FILE = 1_000_000


def deduplicate_requests(requests_df: DataFrame) -> DataFrame:
    """Deduplicate a request stream, however late duplicates arrive, and parse ``subject_id``.

    ``dropDuplicates`` would shuffle all duplicates of a request to one task, whereas an aggregation
    combines them before the shuffle. In a stream, ``current_timestamp`` is the batch timestamp,
    even on replay, so a request is new exactly when its min and max batch timestamps are equal.
    """
    return (
        requests_df.withColumn("batch_time", F.current_timestamp())
        .groupBy("request_id", "subject_ref")
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .select("request_id", "subject_ref")
        .withColumn("subject_id", parse_subject_ref(F.col("subject_ref")))
    )


def validate_requests(requests_df: DataFrame, register: Register) -> DataFrame:
    """Add each request's validation ``status`` and expected response size, ``n_candidates``."""
    coverage_df = (
        register.for_subjects(requests_df).coverage().select("subject_id", "n_scorable")
    )
    status = (
        F.when(F.isnull("subject_id"), "malformed")
        .when(F.isnull("n_scorable"), "unknown_subject")
        .when(F.col("n_scorable") == 0, "no_candidates")
        .otherwise("accepted")
    )
    return lookup_join(requests_df, coverage_df, ["subject_id"], "left").select(
        *requests_df.columns,
        status.alias("status"),
        coalesce_zero("n_scorable").alias("n_candidates"),
    )


def stream_request_checks(
    spark: SparkSession,
    data: Data,
    *,
    out: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Validate requests, rejecting those with a malformed ID, an unknown subject or no candidates.

    Writes all results to ``request_checks`` and the raw text of rejections to ``refused_requests``.
    """
    tables = Tables.of(spark, data)
    outputs = Outputs(spark, out)
    register = Register.of(tables)
    checks_table = AppendTable(spark, outputs.path("request_checks"), _CHECKS_SCHEMA)
    rejections_table = AppendTable(
        spark, outputs.path("refused_requests"), _REJECTIONS_SCHEMA
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated_df = materialize(validate_requests(batch_df, register))
        rejections_table.write(
            validated_df.filter(F.col("status") != "accepted"), batch_id
        )
        checks_table.write(validated_df, batch_id)

    requests_df = deduplicate_requests(
        tables.stream("score_requests", pace.files_per_batch)
    )
    run_stream(
        requests_df, outputs.path("request_checks_progress"), process_batch, pace
    )
    return checks_table.read()


def _load_or_train_fold_forests(
    tables: Tables, outputs: Outputs, settings: ForestSettings, as_of: date, folds: int
) -> list[Forest]:
    """Load the saved forest for each subject fold, training and saving any that are missing."""
    spark = tables.spark
    outputs.pin("fold_forests/settings", asdict(settings) | {"folds": folds})
    model_paths = [outputs.path(f"fold_forests/fold_{fold}") for fold in range(folds)]
    missing_folds = [
        fold for fold in range(folds) if not Forest.is_saved(spark, model_paths[fold])
    ]
    trained_forests = {}
    if missing_folds:
        with scratch_scope(spark):
            outcomes_df = usable_outcomes(tables["outcome_history"], as_of)
            trainer = FoldTrainer(outcomes_df, settings, as_of, folds)

            def train_and_save(fold: int) -> Forest:
                fold_subjects_df = tables["subjects"].filter(
                    assign_fold(folds=folds) == fold
                )
                forest = trainer.forest_for(fold, fold_subjects_df)
                forest.save(spark, model_paths[fold])
                return forest

            trained_forests = dict(
                zip(
                    missing_folds,
                    map_concurrently(spark, train_and_save, missing_folds),
                )
            )
    return [
        trained_forests.get(fold) or Forest.load(spark, model_paths[fold])
        for fold in range(folds)
    ]


def score_requests(
    requests_df: DataFrame, register: Register, forests: list[Forest], as_of: date
) -> DataFrame:
    """Return the scored candidates for each request's subject.

    Requests are joined to situations before options are added, to avoid materializing or shuffling
    one row per candidate. When requests are highly repetitive, each distinct feature combination is
    scored only once.
    """
    situations_df = materialize(
        register.for_subjects(requests_df).situations(complete=True)
    )
    request_situations_df = many_to_many_join(
        situations_df, requests_df.select("request_id", "subject_id"), "subject_id"
    )
    fold_predictions = [
        forest.score(register.offers(as_of, fold_df))
        for forest, fold_df in zip(
            forests, split_by_fold(request_situations_df, len(forests))
        )
    ]
    return reduce(DataFrame.unionByName, fold_predictions).select(
        "request_id", *CANDIDATE_KEY, "p_relapse"
    )


def stream_score_requests(
    spark: SparkSession,
    data: Data,
    *,
    as_of: date = REPORTING_DATE,
    settings: ForestSettings = DEFAULT_SETTINGS,
    folds: int = FOLDS,
    compression: str = "gzip",
    out: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Score the options of each requested subject and write them to ``answers`` as JSON Lines.

    One forest per subject fold is saved to ``fold_forests`` before the stream starts. Each subject
    is scored by the forest trained with their fold held out, so no request waits for training.

    Responses are retained indefinitely and consist mostly of repeated field names, so the files are
    compressed unless ``compression`` is ``"none"``. The codec can be changed when resuming.
    """
    tables = Tables.of(spark, data)
    outputs = Outputs(spark, out)
    register = Register.of(tables)
    forests = _load_or_train_fold_forests(tables, outputs, settings, as_of, folds)
    options = {"compression": compression, "maxRecordsPerFile": _RESPONSES_PER_FILE}
    responses_table = AppendTable(
        spark, outputs.path("answers"), _RESPONSES_SCHEMA, "json", write_options=options
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        responses_table.write(
            score_requests(batch_df, register, forests, as_of), batch_id
        )

    requests_df = deduplicate_requests(
        tables.stream("score_requests", pace.files_per_batch)
    )
    run_stream(requests_df, outputs.path("answers_progress"), process_batch, pace)
    return responses_table.read()
