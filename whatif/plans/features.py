"""Jobs that prepare and encode the model's input."""

from datetime import date

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whatif.functions.nulls import first_null_column
from whatif.operators.encoding import CategoryIndex, index_column, position_column
from whatif.operators.holdout import mark_held_out
from whatif.operators.model_input import union_history_and_candidates, complete_rows
from whatif.operators.partitioning import repartition_for_parallelism
from whatif.operators.register import Register
from whatif.plans.inputs import cohort_model_input, cohort_register
from whatif.schema import (
    ALL_CATEGORICAL_FEATURES,
    CANDIDATE_KEY,
    CATEGORICAL_FEATURES,
    INT,
    LABEL,
    MODEL_COLUMNS,
    NUMERIC_FEATURES,
    REPORTING_DATE,
    STRING,
    struct_of,
)
from whatif.sources.literals import literal_table
from whatif.sources.outputs import Outputs
from whatif.sources.scratch import materialize
from whatif.sources.tables import Data, Tables


def build_model_input(
    spark: SparkSession,
    data: Data,
    *,
    as_of: date = REPORTING_DATE,
    out: str | None = None
) -> DataFrame:
    """Union the history and the cohort's candidates under one schema, adding an age column.

    Writes all rows to ``model_input`` in one pass and returns the ``status=complete`` partition.
    Incomplete rows go to ``status=quarantined``, with their first null column in ``null_column``.
    """
    tables = Tables.of(spark, data)
    df = union_history_and_candidates(
        tables["outcome_history"], cohort_register(tables).candidates(), as_of
    )
    with_status = df.withColumn(
        "null_column", first_null_column(MODEL_COLUMNS)
    ).withColumn(
        "status", F.when(F.isnull("null_column"), "complete").otherwise("quarantined")
    )
    stored = Outputs(spark, out).table(
        "model_input", with_status, partition_by=["status"]
    )
    return stored.filter(F.col("status") == "complete").select(df.columns)


def category_index(
    spark: SparkSession, data: Data, *, out: str | None = None
) -> DataFrame:
    """Index the eight categorical features by value frequency over history and cohort candidates.

    The result is written to ``category_index`` and includes each value's feature vector position.
    """
    df = cohort_model_input(Tables.of(spark, data), REPORTING_DATE)
    index = CategoryIndex.fit(df, ALL_CATEGORICAL_FEATURES)
    return Outputs(spark, out).table("category_index", index.table)


def label_index(spark: SparkSession, data: Data) -> DataFrame:
    """Index the outcome labels by frequency, with and without the cohort's candidates.

    Candidates have a placeholder label, so a large cohort can change which class gets index 0.
    Scoring therefore looks up the relapse class by name.
    """
    df = cohort_model_input(Tables.of(spark, data), REPORTING_DATE)
    label_counts = materialize(
        df.groupBy(LABEL).agg(
            F.count_if(~F.col("is_candidate")).alias("history_rows"),
            F.count_if("is_candidate").alias("candidate_rows"),
        )
    )
    frequency_cols = {
        "label_index": F.col("history_rows") + F.col("candidate_rows"),
        "history_index": F.col("history_rows"),
    }
    counts = label_counts.withColumns(frequency_cols).unpivot(
        F.col(LABEL).alias("category"), list(frequency_cols), "feature", "n_rows"
    )
    label_indexes = (
        CategoryIndex.from_counts(
            counts.filter(F.col("n_rows") > 0), list(frequency_cols)
        )
        .table.groupBy(F.col("category").alias(LABEL))
        .pivot("feature", list(frequency_cols))
        .max("category_index")
    )
    return label_counts.join(label_indexes, LABEL)


def build_feature_table(
    spark: SparkSession,
    data: Data,
    *,
    as_of: date = REPORTING_DATE,
    out: str | None = None
) -> DataFrame:
    """Encode history and cohort candidates as sparse vectors with all eight categorical features.

    Writes the rows to ``features``, vector position metadata to ``feature_slots`` and label indexes
    to ``feature_labels``. The returned DataFrame represents each vector by its active positions.
    """
    tables = Tables.of(spark, data)
    outputs = Outputs(spark, out)
    candidates = materialize(cohort_register(tables).candidates(complete=True))
    df = union_history_and_candidates(
        complete_rows(tables["outcome_history"]), candidates, as_of
    )

    # Index the label in the same pass, placing it last so it does not occupy a vector position.
    full_index = CategoryIndex.fit(df, [*ALL_CATEGORICAL_FEATURES, LABEL])
    feature_index = full_index.only(ALL_CATEGORICAL_FEATURES)
    class_index = full_index.only([LABEL])
    numeric_slots = literal_table(
        spark,
        [
            (feature_index.width + i, name, None)
            for i, name in enumerate(NUMERIC_FEATURES)
        ],
        struct_of(vector_pos=INT, feature=STRING, category=STRING),
    )
    outputs.table(
        "feature_slots",
        feature_index.table.select(numeric_slots.columns).union(numeric_slots),
    )
    labels = class_index.table.select("category", "category_index").toDF(
        LABEL, "label_index"
    )
    outputs.table("feature_labels", labels)

    indexed = full_index.with_indexes(repartition_for_parallelism(df))
    encoded = feature_index.with_vectors(indexed, NUMERIC_FEATURES).select(
        "subject_id",
        "case_id",
        "option_id",
        "is_candidate",
        *map(position_column, ALL_CATEGORICAL_FEATURES),
        *NUMERIC_FEATURES,
        F.lit(feature_index.width + len(NUMERIC_FEATURES)).alias("width"),
        F.col(index_column(LABEL)).alias("label_index"),
        "score",
        "features",
    )
    return outputs.table("features", encoded).drop("score", "features")


def read_feature_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the table written by ``build_feature_table``, with ``features`` as MLlib vectors."""
    types = {field.name: field.dataType for field in spark.read.parquet(path).schema}
    return spark.read.schema(struct_of(**types | {"features": VectorUDT()})).parquet(
        path
    )


def encode_with_saved_index(
    spark: SparkSession,
    data: Data,
    *,
    index_path: str | None = None,
    out: str | None = None
) -> DataFrame:
    """Encode all candidates using a saved category index fitted on the history.

    Unseen values map to the feature's first unused index and are counted in ``n_unseen``.
    If ``index_path`` is omitted, the index is first fitted and saved as ``history_index``.
    """
    tables = Tables.of(spark, data)
    if index_path is None:
        outputs = Outputs(spark, out)
        fitted = CategoryIndex.fit(
            complete_rows(tables["outcome_history"]), CATEGORICAL_FEATURES
        )
        outputs.table("history_index", fitted.table)
        index_path = outputs.path("history_index")
    index = CategoryIndex.load(spark, index_path, CATEGORICAL_FEATURES)

    # Encode non-option features once per situation, before the options cross join multiplies rows.
    register = Register.of(tables)
    situations = register.situations(complete=True)
    situation_index = index.only(
        [name for name in CATEGORICAL_FEATURES if name != "option_id"]
    )
    candidates = register.with_options(situation_index.with_indexes(situations))
    encoded = index.only(["option_id"]).with_indexes(candidates)

    unseen_flags = [
        (F.col(index_column(name)) == size).cast("int")
        for name, size in index.sizes.items()
    ]
    n_unseen = sum(unseen_flags).alias("n_unseen")
    return encoded.select(
        *CANDIDATE_KEY, *map(index_column, CATEGORICAL_FEATURES), n_unseen
    )


def cohort_holdout_split(
    spark: SparkSession, data: Data, *, out: str | None = None
) -> DataFrame:
    """Split the history by subject to prevent leakage between training and scoring.

    Writes all columns to ``holdout``, partitioned into ``side=train`` and ``side=score``, and the
    row counts to ``holdout_counts``. Rows with a null ``subject_id`` are dropped.
    """
    tables = Tables.of(spark, data)
    outputs = Outputs(spark, out)
    history = tables["outcome_history"].filter(F.isnotnull("subject_id"))
    split_history = mark_held_out(history, tables["cohort_members"]).select(
        *history.columns,
        F.when(F.col("held_out"), "score").otherwise("train").alias("side"),
    )
    stored = outputs.table("holdout", split_history, partition_by=["side"])
    counts = stored.agg(
        F.count("*").alias("total_rows"),
        F.count_if(F.col("side") == "train").alias("training_rows"),
        F.count_if(F.col("side") == "score").alias("held_out_rows"),
    )
    outputs.report("holdout_counts", counts.first().asDict())
    return stored.select(
        "subject_id", "case_id", "option_id", "score", "goal_reached", LABEL, "side"
    )
