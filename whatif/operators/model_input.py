"""Conform historical outcomes and candidates to the forest's input schema."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from whatif.functions.dates import age_in_years
from whatif.functions.nulls import all_not_null, first_null_column
from whatif.schema import MODEL_COLUMNS, MODEL_SCHEMA, conform


def with_age(df: DataFrame, as_of: date | None = None) -> DataFrame:
    """Add ``age`` in completed years from ``birth_date`` to ``as_of`` (today by default)."""
    return df.withColumn("age", age_in_years("birth_date", as_of))


def complete_rows(df: DataFrame) -> DataFrame:
    """Drop rows with a null in any model column. Duplicates are kept as separate observations."""
    return df.filter(all_not_null(MODEL_COLUMNS))


def usable_outcomes(history: DataFrame, as_of: date) -> DataFrame:
    """Return the complete history rows, with ``age`` added, for training or evaluation."""
    return with_age(complete_rows(history), as_of)


def union_history_and_candidates(
    history: DataFrame, candidates: DataFrame, as_of: date
) -> DataFrame:
    """Union both inputs in the model schema, adding ``age`` and ``is_candidate``. Keeps nulls."""
    observed = conform(history, MODEL_SCHEMA).withColumn("is_candidate", F.lit(False))
    what_if = conform(candidates, MODEL_SCHEMA).withColumn("is_candidate", F.lit(True))
    return with_age(observed.unionByName(what_if), as_of).select(
        *MODEL_COLUMNS, "age", "is_candidate"
    )


def require_complete(df: DataFrame) -> None:
    """Raise ``ValueError`` on nulls in model columns, counting rows by their first null column."""
    counts = df.groupBy(first_null_column(MODEL_COLUMNS).alias("name")).count()
    if null_counts := sorted(counts.filter(F.isnotnull("name")).collect()):
        summary = ", ".join(f"{name} ({n_rows} rows)" for name, n_rows in null_counts)
        raise ValueError(f"the model input holds nulls in {summary}")
