"""Helpers for writing small tables and comparing results."""

import io
import math
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from whatif.schema import TABLE_SCHEMAS
from whatif.sources.literals import literal_table
from whatif.specifications import build_specification_query

_DUCKDB_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "string": "VARCHAR",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}


def table(spark, schema, rows):
    """Create a DataFrame from tuples, using a StructType or DDL string as the schema."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return literal_table(spark, rows, schema)


def get_physical_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def make_arrow_table(name, rows):
    """Build the named input table in Arrow from tuples; omitted trailing columns are null."""
    schema = to_arrow_schema(TABLE_SCHEMAS[name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(data_dir, rows_by_table):
    """Write all input tables to a directory as Parquet; omitted tables are written empty."""
    Path(data_dir).mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            Path(data_dir) / f"{name}.parquet",
        )
    return str(data_dir)


def sql(data_dir, query):
    """Return a DuckDB relation for a query over the tables in a directory."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection.sql(query)


def query_spec(data_dir, name, select="*", clauses=""):
    """Run the named specification query and return its rows as tuples."""
    return sql(
        data_dir, f"SELECT {select} FROM ({build_specification_query(name)}) {clauses}"
    ).fetchall()


def collect_rows(df, *columns):
    """Collect a DataFrame as tuples, optionally selecting only the given columns."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*[column.to_pylist() for column in arrow_table.columns]))


def _row_sort_key(row):
    return [repr(value) for value in row if not isinstance(value, float)], repr(row)


def _is_close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, counting duplicates and comparing floats with a tolerance."""
    actual = sorted(map(tuple, actual), key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df, data_dir, query):
    """Assert that a DataFrame has the same column names, types and rows as a DuckDB query."""
    expected = sql(data_dir, query)
    actual_schema = [(name, _DUCKDB_TYPES[dtype]) for name, dtype in df.dtypes]
    expected_schema = list(zip(expected.columns, map(str, expected.types)))
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    assert_same_rows(collect_rows(df), expected.fetchall())


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)
