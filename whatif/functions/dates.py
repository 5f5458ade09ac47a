"""Date parsing and age calculation. Results are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from whatif.functions.text import is_full_match

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
_TIME_PATTERN = "(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]"

# With both dates as yyyymmdd integers, floor(difference / 10000) is the age in completed years.
_AGE_SQL_TEMPLATE = """cast(floor((
    (year({as_of}) - year({born})) * 10000
    + (month({as_of}) - month({born})) * 100
    + day({as_of}) - day({born})
) / 10000) AS INT)"""


def _parse_date_prefix(text: Column, pattern: str) -> Column:
    return F.when(
        is_full_match(text, pattern), F.substring_index(text, " ", 1).try_cast("date")
    )


def parse_date(text: Column) -> Column:
    """Parse a date like ``1990-03-01`` or ``1990-3-1``; null for other formats or invalid dates."""
    return _parse_date_prefix(text, _DATE_PATTERN)


def parse_timestamp_date(text: Column) -> Column:
    """Parse the date from ``1990-03-01 10:20:30``; null with no time or with fractional seconds."""
    return _parse_date_prefix(text, f"{_DATE_PATTERN} {_TIME_PATTERN}")


def parse_any_date(text: Column) -> Column:
    """Parse the date from a date or timestamp string, allowing fractional seconds."""
    return _parse_date_prefix(
        text, rf"{_DATE_PATTERN}(?: {_TIME_PATTERN}(?:\.[0-9]++)?)?"
    )


def require_parsed_date(parsed: Column, column: str) -> Column:
    """Return ``parsed``, failing the job if ``column`` could not be parsed. Nulls pass through."""
    text = F.col(column)
    message = F.concat(
        F.lit(f"column {column} holds no valid date: '"), text, F.lit("'")
    )
    return F.coalesce(parsed, F.when(text.isNotNull(), F.raise_error(message)))


def format_date(value: Column) -> Column:
    """Format a date or timestamp as zero-padded ``yyyy-MM-dd``."""
    return value.cast("date").cast("string")


def month_start(value: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(value.cast("date"), "month")


def start_of_day(day: date) -> Column:
    """Return midnight as a ``timestamp_ntz`` literal, which allows predicate pushdown."""
    return F.lit(day).cast("timestamp_ntz")


def age_in_years(column: str, as_of: date | None = None) -> Column:
    """Return the completed years from the date in ``column`` to ``as_of`` (today by default).

    A 29 February birthday falls on 1 March in non-leap years. Future dates give negative ages.
    """
    as_of_sql = f"DATE '{as_of.isoformat()}'" if as_of else "current_date()"
    return F.expr(_AGE_SQL_TEMPLATE.format(born=f"`{column}`", as_of=as_of_sql))


def age_in_years_at(column: str, as_of_column: str) -> Column:
    """Return the completed years from ``column`` to the date or timestamp in ``as_of_column``."""
    return F.expr(
        _AGE_SQL_TEMPLATE.format(born=f"`{column}`", as_of=f"`{as_of_column}`")
    )


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``age_in_years(born [, as_of])`` as a SQL function, which Spark inlines."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION"
        " age_in_years(born DATE, as_of DATE DEFAULT current_date())"
        f" RETURNS INT RETURN {_AGE_SQL_TEMPLATE.format(born='born', as_of='as_of')}"
    )
