"""Change data capture: apply the subject change log and diff table snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from whatif.functions.dates import parse_date
from whatif.schema import SUBJECT_ATTRIBUTES

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"

# Sort key for a subject's states. It is null for a subject who was never updated, which sorts first.
VERSION = ("changed_at", "last_update_id")


def initial_states(subjects: DataFrame) -> DataFrame:
    """Return each subject's state before any update, with the schema of ``latest_states``."""
    return subjects.select(
        "subject_id",
        F.lit(None).cast("timestamp_ntz").alias("changed_at"),
        F.lit(None).cast("bigint").alias("last_update_id"),
        F.lit(False).alias("is_deleted"),
        *SUBJECT_ATTRIBUTES,
    )


def states_from_updates(updates: DataFrame) -> DataFrame:
    """Convert each update into the resulting subject state."""
    typed_df = updates.withColumns(
        {
            "last_update_id": F.col("update_id"),
            "birth_date": parse_date(F.col("birth_text")),
        }
    )
    return typed_df.select("subject_id", *VERSION, "is_deleted", *SUBJECT_ATTRIBUTES)


def latest_states(updates: DataFrame) -> DataFrame:
    """Return the latest state of each subject in the log, breaking ties by highest update id.

    Deletes are kept as tombstones, so a late-arriving older update cannot undo them.
    """
    states = states_from_updates(updates)
    state = F.struct(*VERSION, "is_deleted", *SUBJECT_ATTRIBUTES)
    return (
        states.groupBy("subject_id")
        .agg(F.max(state).alias("s"))
        .select("subject_id", "s.*")
    )


def filter_newer_states(states: DataFrame, stored_states: DataFrame) -> DataFrame:
    """Keep the states that are newer than the subject's stored state, or have no stored state."""
    stored_versions = stored_states.select(
        "subject_id", F.struct(*VERSION).alias("stored")
    )
    is_newer = F.isnull("stored") | (F.struct(*VERSION) > F.col("stored"))
    return (
        states.join(stored_versions, "subject_id", "left")
        .filter(is_newer)
        .drop("stored")
    )


def non_deleted_subjects(states: DataFrame) -> DataFrame:
    """Return the subjects that are not deleted, with the id of their last update."""
    active_states = states.filter(~F.col("is_deleted"))
    return active_states.select("subject_id", *SUBJECT_ATTRIBUTES, "last_update_id")


def diff_snapshots(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows that differ between two snapshots, with their ``change_kind``.

    Deletes have the old values, and inserts and updates have the new ones. All comparisons are
    null-safe, including those on the join keys.
    """
    values = F.struct(*[name for name in after.columns if name not in keys])
    # Join on individual columns, as Spark sorts by a struct much more slowly than by its fields.
    key_pairs = {
        key_cols: (F.col(f"before.{key_cols}"), F.col(f"after.{key_cols}"))
        for key_cols in keys
    }
    join_condition = [left.eqNullSafe(right) for left, right in key_pairs.values()]
    key_cols = [F.coalesce(*pair).alias(name) for name, pair in key_pairs.items()]
    old, new = F.col("old"), F.col("new")
    change_kind = (
        F.when(old.isNull(), INSERT).when(new.isNull(), DELETE).otherwise(UPDATE)
    )
    return (
        before.select(*keys, values.alias("old"))
        .alias("before")
        .join(
            after.select(*keys, values.alias("new")).alias("after"),
            join_condition,
            "full",
        )
        .filter(~old.eqNullSafe(new))
        .select(
            *key_cols,
            change_kind.alias("change_kind"),
            F.coalesce(new, old).alias("shown"),
        )
        .select(*keys, "change_kind", "shown.*")
    )
