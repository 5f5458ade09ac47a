"""Jobs that derive ages, birth dates and linked groups for the subjects in the register."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whatif.functions.dates import (
    format_date,
    require_parsed_date,
    parse_date,
    parse_timestamp_date,
)
from whatif.operators.components import linked_groups
from whatif.operators.holdout import mark_held_out
from whatif.operators.model_input import with_age
from whatif.operators.partitioning import lookup_join
from whatif.schema import REPORTING_DATE
from whatif.sources.scratch import materialize
from whatif.sources.tables import Data, Tables


def subject_ages(
    spark: SparkSession, data: Data, *, as_of: date | None = None
) -> DataFrame:
    """Compute each subject's age in completed years on ``as_of``, which defaults to today."""
    return with_age(
        Tables.of(spark, data)["subjects"].select("subject_id", "birth_date"), as_of
    )


def ages_on_reporting_date(spark: SparkSession, data: Data) -> DataFrame:
    """Compute each subject's age on ``REPORTING_DATE``, the default date for the other jobs."""
    return subject_ages(spark, data, as_of=REPORTING_DATE)


def parse_birth_dates(
    spark: SparkSession, data: Data, *, strict: bool = False
) -> DataFrame:
    """Parse the birth dates in the change log into dates and normalized date strings.

    Accepts date and timestamp formats. Unparseable values yield nulls or, if ``strict`` is set,
    fail the job with an error naming the column.
    """
    birth_text = F.col("birth_text")
    parsed = F.coalesce("from_date", "from_timestamp")
    return (
        Tables.of(spark, data)["subject_updates"]
        .select("update_id", "birth_text")
        .distinct()
        .withColumns(
            {
                "from_date": parse_date(birth_text),
                "from_timestamp": parse_timestamp_date(birth_text),
            }
        )
        .withColumn(
            "standard_text",
            format_date(
                require_parsed_date(parsed, "birth_text") if strict else parsed
            ),
        )
        .drop("birth_text")
    )


def linked_subject_groups(spark: SparkSession, data: Data) -> DataFrame:
    """Group subjects into connected components by shared cases, to hold them out together."""
    tables = Tables.of(spark, data)
    return linked_groups(tables["subjects"], tables["reports"], tables["cases"])


def linked_cohort(spark: SparkSession, data: Data) -> DataFrame:
    """Return the cohort members and all subjects transitively linked to them by shared cases.

    Holding out this expanded cohort fully excludes the members' cases from training, provided the
    links are recorded in ``reports``. Subjects missing from the register are omitted.
    """
    tables = Tables.of(spark, data)
    groups = linked_subject_groups(spark, tables)
    groups = materialize(mark_held_out(groups, tables["cohort_members"]))
    cohort_group_ids = groups.filter("held_out").select("group_id").distinct()
    return lookup_join(groups, cohort_group_ids, ["group_id"], "left_semi").select(
        "subject_id", "group_id", F.col("held_out").alias("is_member")
    )
