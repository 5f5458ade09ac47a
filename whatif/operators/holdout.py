"""Subject-level holdout and fold splits that prevent leakage between training and scoring."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whatif.operators.partitioning import SkewSource, lookup_join
from whatif.sources.scratch import materialize

FOLDS = 5


class LeakageError(RuntimeError):
    """Raised when a subject to be scored also appears in the forest's training data."""


def distinct_subjects(df: DataFrame) -> DataFrame:
    """Return the distinct non-null ``subject_id`` values."""
    return df.select("subject_id").filter(F.isnotnull("subject_id")).distinct()


def filter_to_subjects(
    df: DataFrame, cohort: DataFrame, keys_as_in: SkewSource = None
) -> DataFrame:
    """Keep rows whose subject is in ``cohort``. See ``lookup_join`` for ``keys_as_in``."""
    return lookup_join(
        df, distinct_subjects(cohort), ["subject_id"], "left_semi", keys_as_in
    )


def exclude_subjects(
    df: DataFrame, cohort: DataFrame, keys_as_in: SkewSource = None
) -> DataFrame:
    """Drop rows whose subject is in ``cohort`` or is null, since a null could be any subject."""
    non_null = df.filter(F.isnotnull("subject_id"))
    return lookup_join(
        non_null, distinct_subjects(cohort), ["subject_id"], "left_anti", keys_as_in
    )


def mark_held_out(
    df: DataFrame, cohort: DataFrame, keys_as_in: SkewSource = None
) -> DataFrame:
    """Add ``held_out``: whether the subject is in ``cohort``, or null if the subject is null."""
    membership = distinct_subjects(cohort).withColumn("is_member", F.lit(True))
    held_out = F.when(F.isnotnull("subject_id"), F.isnotnull("is_member")).alias(
        "held_out"
    )
    joined = lookup_join(df, membership, ["subject_id"], "left", keys_as_in)
    return joined.select(*df.columns, held_out)


def assign_fold(column: str = "subject_id", folds: int = FOLDS) -> Column:
    """Return a zero-based fold number hashed from the id alone, so it is stable across jobs."""
    if folds < 2:
        raise ValueError(f"at least two folds are needed, got {folds}")
    return F.pmod(F.xxhash64(F.col(column).cast("bigint")), F.lit(folds)).cast("int")


def split_by_fold(df: DataFrame, folds: int) -> list[DataFrame]:
    """Return one DataFrame per fold, with a ``fold`` column, scanning the input only once."""
    fold_df = materialize(
        df.withColumn("fold", assign_fold(folds=folds)), partition_by=["fold"]
    )
    return [fold_df.filter(F.col("fold") == fold) for fold in range(folds)]


def require_disjoint(training: DataFrame, scored: DataFrame) -> None:
    """Raise ``LeakageError`` if any subject appears in both DataFrames."""
    overlap = distinct_subjects(scored).join(distinct_subjects(training), "subject_id")
    n_shared, example = overlap.agg(F.count("*"), F.min("subject_id")).first()
    if n_shared:
        raise LeakageError(
            f"{n_shared} subjects are both trained on and scored, such as {example}"
        )
