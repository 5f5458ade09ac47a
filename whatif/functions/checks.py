"""Data-quality checks that a value has an expected type and meets a minimum.

The minimum applies to the value of a number and to the length of a string or array. Expected types
are given as Python types. The type is checked against the schema when the query is built; only the
comparison runs per row.
"""

import datetime
import operator
from collections.abc import Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# The Spark types accepted for each Python type. As in Python, a boolean also counts as an integer.
_SPARK_TYPES = {
    int: (IntegralType, BooleanType),
    bool: BooleanType,
    float: (FloatType, DoubleType),
    str: StringType,
    list: ArrayType,
    dict: MapType,
    tuple: StructType,
    bytes: BinaryType,
    Decimal: DecimalType,
    datetime.date: (DateType, TimestampType, TimestampNTZType),
    datetime.datetime: (TimestampType, TimestampNTZType),
    object: DataType,
}


def _comparison_value(value: Column, data_type: DataType) -> Column:
    """Return the number or length to compare with the minimum, or null for null and NaN."""
    if isinstance(data_type, (IntegralType, BooleanType)):
        return value.cast("bigint")
    if isinstance(data_type, (FloatType, DoubleType)):
        # Spark orders NaN above every number, so it would pass any minimum.
        return F.when(~F.isnan(value), value)
    if isinstance(data_type, StringType):
        return F.length(value)
    if isinstance(data_type, ArrayType):
        return F.array_size(value)
    raise ValueError(
        f"{data_type.simpleString()} is no integer, float, text or list; it has no minimum"
    )


def _passes_check(
    value: Column, data_type: DataType, expected_type: type, minimum: float
) -> Column:
    if minimum < 0:
        raise ValueError(f"the minimum cannot be negative, got {minimum}")
    if not isinstance(data_type, _SPARK_TYPES.get(expected_type, ())):
        return F.lit(False)
    return F.coalesce(_comparison_value(value, data_type) >= minimum, F.lit(False))


def value_passes(
    df: DataFrame, column: str, expected_type: type, minimum: float
) -> Column:
    """Check a column's type and minimum. Null, NaN and a type mismatch yield false, never null."""
    return _passes_check(df[column], df.schema[column].dataType, expected_type, minimum)


def all_columns_pass(
    df: DataFrame, columns: Sequence[str], expected_type: type, minimum: float
) -> Column:
    """Return whether a row passes the check in all the given columns."""
    if not columns:
        raise ValueError("at least one column is needed")
    return reduce(
        operator.and_,
        [value_passes(df, name, expected_type, minimum) for name in columns],
    )


def all_elements_pass(
    df: DataFrame, column: str, expected_type: type, minimum: float
) -> Column:
    """Return whether every array element passes the check, or null for a null or empty array."""
    data_type = df.schema[column].dataType
    if not isinstance(data_type, ArrayType):
        raise ValueError(f"column {column} is {data_type.simpleString()}, not a list")
    all_valid = F.forall(
        df[column],
        lambda item: _passes_check(item, data_type.elementType, expected_type, minimum),
    )
    return F.when(F.array_size(df[column]) > 0, all_valid)


def all_rows_pass(
    df: DataFrame, column: str, expected_type: type, minimum: float
) -> Column:
    """Return an aggregate that is true if every row in a group passes, or null for empty input."""
    return F.bool_and(value_passes(df, column, expected_type, minimum))
