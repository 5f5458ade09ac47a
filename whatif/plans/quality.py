"""Data quality jobs for the register and the outcome history."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whatif.functions.checks import (
    all_columns_pass,
    all_elements_pass,
    all_rows_pass,
    value_passes,
)
from whatif.functions.nulls import coalesce_zero
from whatif.operators.counting import value_counts
from whatif.operators.partitioning import lookup_join
from whatif.schema import (
    CASE_ATTRIBUTES,
    MODEL_COLUMNS,
    MODEL_SCHEMA,
    SUBJECT_ATTRIBUTES,
    STRING,
    conform,
    struct_of,
)
from whatif.sources.literals import literal_table
from whatif.sources.tables import Data, Tables

# Foreign keys into the register, as {table: {column: referenced table}}.
_FOREIGN_KEYS = {
    "reports": {"subject_id": "subjects", "case_id": "cases"},
    "domain_scores": {"score_parent_id": "cases"},
    "outcome_history": {
        "subject_id": "subjects",
        "case_id": "cases",
        "score_parent_id": "cases",
        "option_id": "intervention_options",
    },
}
_PRIMARY_KEYS = {
    "subjects": "subject_id",
    "cases": "case_id",
    "intervention_options": "option_id",
}


def check_type_and_minimum(spark: SparkSession, data: Data) -> DataFrame:
    """Validate individual fields of each report against an expected type and a minimum.

    Urgency is checked as both float and integer; a float fails the integer check even when whole.
    """
    reports = Tables.of(spark, data)["reports"]
    return reports.select(
        "report_id",
        value_passes(reports, "case_id", int, 1).alias("case_ok"),
        value_passes(reports, "urgency", float, 0).alias("urgency_ok"),
        value_passes(reports, "narrative", str, 15).alias("narrative_ok"),
        value_passes(reports, "keywords", list, 2).alias("keywords_ok"),
        value_passes(reports, "urgency", int, 0).alias("urgency_integer_ok"),
    )


def check_all_values(spark: SparkSession, data: Data) -> DataFrame:
    """Check that all IDs, keywords and case scores of each report are valid.

    A check returns null if it has no values to validate.
    """
    tables = Tables.of(spark, data)
    reports = tables["reports"]
    scores = tables["domain_scores"]
    report_checks = reports.select(
        "report_id",
        "case_id",
        all_columns_pass(reports, ["report_id", "subject_id", "case_id"], int, 1).alias(
            "ids_ok"
        ),
        all_elements_pass(reports, "keywords", str, 1).alias("keywords_ok"),
    )
    case_checks = scores.groupBy(F.col("score_parent_id").alias("case_id")).agg(
        all_rows_pass(scores, "score", int, 1).alias("scores_ok")
    )
    return lookup_join(report_checks, case_checks, ["case_id"], "left").drop("case_id")


def history_profile(spark: SparkSession, data: Data) -> DataFrame:
    """Profile the null count, cardinality and most frequent value of each history column.

    Nulls would block training, and cardinality determines a column's encoded width.
    """
    history = conform(Tables.of(spark, data)["outcome_history"], MODEL_SCHEMA)
    # Placeholder rows with a null count keep every column in the result if the history is empty.
    placeholders = literal_table(spark, zip(MODEL_COLUMNS), struct_of(feature=STRING))
    counts = value_counts(history, MODEL_COLUMNS).unionByName(
        placeholders, allowMissingColumns=True
    )
    n_rows = F.col("n_rows")
    is_not_null = F.isnotnull("category")
    most_frequent = F.min(F.when(is_not_null, F.struct(-n_rows, "category")))
    return counts.groupBy(F.col("feature").alias("column_name")).agg(
        coalesce_zero(F.sum(F.when(~is_not_null, n_rows))).alias("n_null"),
        coalesce_zero(F.sum(F.when(is_not_null, n_rows))).alias("n_filled"),
        F.count("category").alias("n_distinct"),
        most_frequent["category"].alias("top_value"),
        coalesce_zero(F.max(F.when(is_not_null, n_rows))).alias("top_rows"),
    )


def broken_references(spark: SparkSession, data: Data) -> DataFrame:
    """Find foreign keys in reports, scores and history that have no match in the register.

    The candidate joins would silently drop these orphaned rows. Null keys are ignored.
    """
    tables = Tables.of(spark, data)

    def unpivot_foreign_keys(table: str) -> DataFrame:
        key_structs = [
            F.struct(
                F.lit(column).alias("column_name"),
                F.lit(target).alias("target"),
                F.col(column).alias("id"),
            )
            for column, target in _FOREIGN_KEYS[table].items()
        ]
        return tables[table].select(
            F.lit(table).alias("table_name"), F.inline(F.array(*key_structs))
        )

    def select_primary_keys(table: str) -> DataFrame:
        return (
            tables[table]
            .select(F.lit(table), _PRIMARY_KEYS[table])
            .toDF("target", "id")
        )

    foreign_keys = reduce(
        DataFrame.union, map(unpivot_foreign_keys, _FOREIGN_KEYS)
    ).filter(F.isnotnull("id"))
    primary_keys = reduce(DataFrame.union, map(select_primary_keys, _PRIMARY_KEYS))
    return (
        foreign_keys.groupBy(foreign_keys.columns)
        .agg(F.count("*").alias("n_rows"))
        .join(primary_keys, ["target", "id"], "left_anti")
        .select("table_name", "column_name", F.col("id").alias("missing_id"), "n_rows")
    )


def _mismatches(
    history: DataFrame, register: DataFrame, key: str, attributes: tuple[str, ...]
) -> DataFrame:
    versions = history.groupBy(key, *attributes).agg(F.count("*").alias("n_rows"))
    current = register.select(key, F.struct(*attributes).alias("current"))
    comparisons = [
        F.struct(
            F.lit(name).alias("attribute"),
            F.col(key).alias("entity_id"),
            F.col(name).cast("string").alias("history_value"),
            F.col("current")[name].cast("string").alias("register_value"),
        )
        for name in attributes
    ]
    return (
        lookup_join(versions, current, [key], keys_as_in=history)
        .select(F.inline(F.array(*comparisons)), "n_rows")
        .filter(F.col("history_value") != F.col("register_value"))
    )


def history_register_mismatches(spark: SparkSession, data: Data) -> DataFrame:
    """Find subject and case attributes that differ between the history and the register.

    These would cause training-serving skew. A null on either side does not count as a mismatch.
    """
    tables = Tables.of(spark, data)
    history = conform(tables["outcome_history"], MODEL_SCHEMA)
    return (
        _mismatches(history, tables["subjects"], "subject_id", SUBJECT_ATTRIBUTES)
        .unionByName(_mismatches(history, tables["cases"], "case_id", CASE_ATTRIBUTES))
        .groupBy("attribute", "entity_id", "history_value", "register_value")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
