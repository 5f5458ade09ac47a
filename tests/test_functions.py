"""Test column functions against manually computed values."""

import csv
import io
import json
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.ml.linalg import SparseVector
from pyspark.sql import Column
from pyspark.sql import functions as F

from tests.support import collect_rows, table
from whatif.functions import checks, dates, text
from whatif.functions.outcomes import mean_probability
from whatif.functions.records import to_json_record, sparse_vector
from whatif.plans.features import read_feature_table


def evaluate(spark, data_type, values, expression):
    df = table(spark, f"value {data_type}", zip(values))
    column = expression if isinstance(expression, Column) else expression(df)
    return [result for (result,) in collect_rows(df, column)]


@pytest.mark.parametrize(
    ("born", "as_of", "age"),
    [
        (date(1990, 2, 28), date(2025, 2, 28), 35),
        (date(1990, 3, 1), date(2025, 2, 28), 34),
        (date(1996, 2, 29), date(2025, 2, 28), 28),
        (date(1996, 2, 29), date(2025, 3, 1), 29),
        (date(1996, 2, 29), date(2024, 2, 29), 28),
        (date(1996, 12, 31), date(2025, 2, 28), 28),
        (date(2025, 3, 1), date(2025, 2, 28), -1),
        (date(2026, 2, 28), date(2025, 2, 28), -1),
        (None, date(2025, 2, 28), None),
    ],
)
def test_age_is_completed_years(spark, born, as_of, age):
    dates.register_sql_functions(spark)
    assert evaluate(spark, "date", [born], dates.age_in_years("value", as_of)) == [age]
    assert evaluate(
        spark, "date", [born], F.expr(f"age_in_years(value, DATE '{as_of}')")
    ) == [age]


def test_age_defaults_to_current_date(spark):
    dates.register_sql_functions(spark)
    birth_date_df = spark.range(1).select(
        F.add_months(F.current_date(), -12 * 40 - 1).alias("born")
    )
    assert collect_rows(
        birth_date_df, dates.age_in_years("born"), F.expr("age_in_years(born)")
    ) == [(40, 40)]


@pytest.mark.parametrize(
    ("parse", "pattern"),
    [(dates.parse_date, "%Y-%m-%d"), (dates.parse_timestamp_date, "%Y-%m-%d %H:%M:%S")],
)
def test_date_parsers_match_strptime(spark, parse, pattern):
    def parse_with_strptime(value):
        try:
            return datetime.strptime(value, pattern).date()
        except ValueError:
            return None

    date_strings = [
        f"{year}-{month}-{day}{time_suffix}"
        for year in (
            "0000",
            "0001",
            "1582",
            "1900",
            "2000",
            "2023",
            "9999",
            "990",
            "19900",
        )
        for month in ("0", "2", "02", "4", "10", "13", "002")
        for day in ("0", "1", "10", "29", "31", "32")
        for time_suffix in (
            "",
            " 0:0:0",
            " 23:59:59",
            " 24:00:00",
            " 1:60:00",
            " 1:00:60",
            " 1:2:3.4",
        )
    ]
    assert evaluate(spark, "string", date_strings, parse(F.col("value"))) == list(
        map(parse_with_strptime, date_strings)
    )


def test_strict_parse_allows_null_and_reports_invalid_column(spark):
    strict_date = dates.require_parsed_date(dates.parse_date(F.col("value")), "value")
    assert evaluate(spark, "string", ["1990-3-1", None], strict_date) == [
        date(1990, 3, 1),
        None,
    ]
    with pytest.raises(
        PySparkException, match="column value holds no valid date: '1990-02-30'"
    ):
        evaluate(spark, "string", ["1990-02-30"], strict_date)


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a", \\é\U0001f600'), min_size=2, max_size=6), min_size=20
    )
)
def test_csv_parsing_round_trips_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(records)
    fields = F.transform(text.split_csv_line(F.col("value")), text.unquote)
    assert evaluate(spark, "string", buffer.getvalue().splitlines(), fields) == records


def test_split_csv_line_returns_null_for_malformed_quoting(spark):
    # Synthetic test lines, each deliberately malformed.
    lines = ['"a', 'a"', 'a,"b"c', '"a""', ' "a"', "a\rb", '"' + 'x""' * 50_000]
    assert evaluate(spark, "string", lines, text.split_csv_line(F.col("value"))) == [
        None
    ] * len(lines)


# The SQL fragment is synthetic test input that simulates an injection attempt.
@pytest.mark.parametrize(
    "typed", ["", "6.0", "-6", "+6", "6 or 1=1", "６", "6\n", "1" * 19, None]
)
def test_rejects_invalid_subject_id(spark, typed):
    assert evaluate(
        spark, "string", [typed], text.parse_subject_ref(F.col("value"))
    ) == [None]
    with pytest.raises(ValueError, match="whole number"):
        text.require_subject_id(typed)


def test_accepts_padded_subject_id(spark):
    assert evaluate(
        spark, "string", [" 006 "], text.parse_subject_ref(F.col("value"))
    ) == [6]
    assert text.require_subject_id(" 006 ") == text.require_subject_id(6) == 6


@pytest.mark.parametrize(
    ("kind", "value", "expected", "minimum", "passes"),
    [
        ("int", 5, int, 5, True),
        ("int", 4, int, 5, False),
        ("int", 5, float, 1, False),
        ("double", 5.0, int, 1, False),
        ("boolean", True, int, 1, True),
        ("boolean", False, int, 1, False),
        ("double", float("nan"), float, 0, False),
        ("string", " ", str, 1, True),
        ("string", "", str, 1, False),
        ("string", "\U0001f600", str, 2, False),
        ("string", None, str, 0, False),
        ("array<int>", [1, None], list, 2, True),
        ("array<int>", None, list, 0, False),
        ("date", date(2020, 1, 1), str, 0, False),
    ],
)
def test_value_passes_checks_type_and_minimum(
    spark, kind, value, expected, minimum, passes
):
    def build_check(df):
        return checks.value_passes(df, "value", expected, minimum)

    assert evaluate(spark, kind, [value], build_check) == [passes]


def test_checks_reject_invalid_arguments(spark):
    df = spark.sql("SELECT 1 AS n, map(1, 2) AS pairs, array(1) AS items")
    with pytest.raises(ValueError, match="negative"):
        checks.value_passes(df, "n", str, -1)
    with pytest.raises(ValueError, match="negative"):
        checks.all_elements_pass(df, "items", int, -1)
    with pytest.raises(ValueError, match="has no minimum"):
        checks.value_passes(df, "pairs", dict, 0)
    with pytest.raises(ValueError, match="at least one column"):
        checks.all_columns_pass(df, [], int, 0)
    with pytest.raises(ValueError, match="not a list"):
        checks.all_elements_pass(df, "n", int, 0)


def test_json_record_uses_minimal_escaping(spark):
    value = 'q"\\/\n\t\x1f\x7fé \U0001f600'
    record, null_record = evaluate(
        spark, "string", [value, None], to_json_record(["value"])
    )
    assert record == '{"value":"q\\"\\\\/\\n\\t\\u001F\x7fé \U0001f600"}'
    assert json.loads(record) == {"value": value}
    assert null_record == "{}"


def test_sparse_vector_supports_max_size(spark, tmp_path):
    vector = sparse_vector(2**31 - 1, [F.lit(3), F.lit(2**30)], [F.lit(1), F.lit(-7)])
    spark.range(1).select(vector.alias("features")).write.parquet(
        f"{tmp_path}/features"
    )
    (loaded_vector,) = read_feature_table(spark, f"{tmp_path}/features").first()
    assert loaded_vector == SparseVector(2**31 - 1, {3: 1, 2**30: -7})


def test_mean_probability_does_not_depend_on_row_order(spark):
    df = spark.range(1, 3000).select((1 / F.col("id")).alias("value"))
    mean = mean_probability(F.col("value"))
    means = {df.repartition(n).agg(mean).first()[0] for n in (1, 3, 7)}
    assert len(means) == 1
    assert means.pop() == pytest.approx(sum(1 / n for n in range(1, 3000)) / 2999)
    assert evaluate(spark, "double", [0.1] * 3, mean) == [0.1]
