"""Validation and parsing of raw lines from CSV exports of historical outcomes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whatif.functions.dates import parse_any_date, parse_timestamp_date
from whatif.functions.nulls import coalesce_zero
from whatif.functions.text import (
    DECIMAL_PATTERN,
    INTEGER,
    split_csv_line,
    is_full_match,
    parse_integer,
    unquote,
)
from whatif.operators.partitioning import repartition_for_parallelism
from whatif.schema import DATE, MODEL_COLUMNS, MODEL_SCHEMA, STRING

# Export fields, in order. The two that are not model columns are dropped without validation.
EXPORT_FIELDS = (
    "option_id",
    "intervention_parent_id",
    "subject_id",
    "gender",
    "birth_date",
    "marital_status_id",
    "residence_id",
    "case_id",
    "classification",
    "theme_id",
    "score_parent_id",
    "score",
    "problem_option_id",
    "goal_reached",
    "relapsed",
)

HEADER = "header"
ACCEPTED = "accepted"
MALFORMED = "malformed"
BAD_VALUE = "bad_value"

# One bit flag per candidate type for schema inference, in order of preference.
_TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "timestamp": 8, "boolean": 16}


def _with_columns_no_pushdown(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but stop predicate pushdown from inlining them in filters.

    The optimizer would otherwise split a line again for every field that a filter references.
    """
    values = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", F.inline(F.array(values)))


def _parse(name: str, text: Column) -> Column:
    data_type = MODEL_SCHEMA[name].dataType
    if data_type == STRING:
        return F.when(text != "", text)
    return (
        parse_timestamp_date(text)
        if data_type == DATE
        else parse_integer(text, data_type)
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add a validation ``status`` to each line and parse it into the 13 typed model columns.

    The status is ``header`` for line 1, ``malformed`` unless it has exactly 15 RFC 4180 fields,
    ``bad_value`` if a non-empty field fails to parse, and ``accepted`` otherwise. ``bad_column``
    names the first invalid field. Empty fields become null, and whitespace is not trimmed.
    """
    repartitioned_df = repartition_for_parallelism(lines, "file_name", "line_no")
    split_df = _with_columns_no_pushdown(
        repartitioned_df, {"fields": split_csv_line(F.col("line_text"))}
    )
    is_well_formed = F.array_size("fields").eqNullSafe(len(EXPORT_FIELDS))
    text_cols = {
        f"{name}_text": F.when(
            is_well_formed, unquote(F.get("fields", EXPORT_FIELDS.index(name)))
        )
        for name in MODEL_COLUMNS
    }
    typed_df = _with_columns_no_pushdown(
        _with_columns_no_pushdown(split_df, text_cols),
        {name: _parse(name, F.col(f"{name}_text")) for name in MODEL_COLUMNS},
    )

    bad_column = F.coalesce(
        *[
            F.when((F.col(f"{name}_text") != "") & F.isnull(name), name)
            for name in MODEL_COLUMNS
        ]
    )
    status = (
        F.when(F.col("line_no") == 1, HEADER)
        .when(~is_well_formed, MALFORMED)
        .when(bad_column.isNotNull(), BAD_VALUE)
        .otherwise(ACCEPTED)
    )
    return typed_df.select(
        *lines.columns,
        status.alias("status"),
        bad_column.alias("bad_column"),
        *MODEL_COLUMNS,
    )


def _is_rejected() -> Column:
    return F.col("status").isin(MALFORMED, BAD_VALUE)


def accepted_rows(validated_df: DataFrame) -> DataFrame:
    """Return the lines accepted by ``validate_lines`` as typed rows."""
    return validated_df.filter(F.col("status") == ACCEPTED).select(
        "file_name", *MODEL_COLUMNS
    )


def rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines rejected by ``validate_lines``, with their location, reason and raw text."""
    return validated_df.filter(_is_rejected()).select(
        "file_name",
        "line_no",
        F.col("status").alias("reason"),
        "bad_column",
        "line_text",
    )


def summarize_files(validated_df: DataFrame) -> DataFrame:
    """Summarize ``validate_lines`` per file: accepted and rejected counts, latest delivery time."""
    return validated_df.groupBy("file_name").agg(
        F.count_if(F.col("status") == ACCEPTED).alias("accepted_rows"),
        F.count_if(_is_rejected()).alias("rejected_rows"),
        F.max("delivered_at").alias("delivered_at"),
    )


def _compatible_type_mask(value: Column) -> Column:
    """Return a bitmask of all types that can represent the value."""
    bits = _TYPE_BITS
    # Use a range check for int: overflowing casts are slow, and ids beyond 32 bits are common.
    number = value.try_cast("bigint")
    integer_mask = (
        F.when(
            number.between(-(2**31), 2**31 - 1),
            bits["int"] | bits["bigint"] | bits["double"],
        )
        .when(number.isNotNull(), bits["bigint"] | bits["double"])
        .otherwise(bits["double"])
    )
    return (
        F.when(is_full_match(value, INTEGER), integer_mask)
        .when(is_full_match(value, DECIMAL_PATTERN), bits["double"])
        .when(parse_any_date(value).isNotNull(), bits["timestamp"])
        .when(is_full_match(value, "(?i)true|false"), bits["boolean"])
        .otherwise(0)
    )


def infer_columns(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all non-empty values, per file and header field.

    Lines whose field count differs from their header's are ignored. Values are aggregated per field
    count before the join with the header, so the join size is independent of the file size.
    """
    split_df = _with_columns_no_pushdown(
        repartition_for_parallelism(lines, "file_name", "line_no"),
        {"fields": split_csv_line(F.col("line_text"))},
    )
    fields = split_df.select(
        "file_name",
        (F.col("line_no") == 1).alias("in_header"),
        F.array_size("fields").alias("n_fields"),
        F.posexplode("fields").alias("position", "field"),
    )
    fields = _with_columns_no_pushdown(fields, {"value": unquote(F.col("field"))})
    join_keys = ["file_name", "n_fields", "position"]
    type_stats = (
        fields.filter(~F.col("in_header") & (F.col("value") != ""))
        .groupBy(join_keys)
        .agg(
            F.bit_and(_compatible_type_mask(F.col("value"))).alias("fits"),
            F.count("*").alias("n"),
        )
    )
    candidate_types = [
        F.when(F.col("fits").bitwiseAND(bit) != 0, name)
        for name, bit in _TYPE_BITS.items()
    ]
    return (
        fields.filter("in_header")
        .join(type_stats, join_keys, "left")
        .select(
            "file_name",
            (F.col("position") + 1).alias("field_no"),
            F.col("value").alias("column_name"),
            F.coalesce(*candidate_types, F.lit("string")).alias("inferred_type"),
            coalesce_zero("n").alias("n_values"),
        )
    )
