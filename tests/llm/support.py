"""Helpers for building small test corpora. All texts are synthetic."""

import random

import duckdb
import pyarrow.parquet as pq

from tests.support import table

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
PAGE_SCHEMA = "page_id bigint, url string, html string"

# Column names that operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "key",
        "row",
        "size",
        "digest",
        "node",
        "bucket",
        "words",
        "windows",
        "count",
        "start",
    ),
    *(
        "order",
        "range",
        "draw",
        "weight",
        "target",
        "run",
        "score",
        "rule",
        "_salt",
        "_word",
    ),
)


def random_words(seed, n_words, letters="abcdefghijklmnopqrstuvwxyz"):
    """Return a list of random words."""
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n_words)]


def edited(words, *positions, mark="changed"):
    """Join the words with spaces, replacing those at the given positions."""
    return " ".join(
        f"{mark}{i}" if i in positions else word for i, word in enumerate(words)
    )


def make_documents_df(spark, rows):
    """Build a documents DataFrame from tuples, padding missing trailing columns with nulls."""
    return table(
        spark, DOCUMENT_SCHEMA, [(*row, None, None)[:4] for row in rows]
    ).repartition(3)


def with_clashing_columns(frame):
    return frame.selectExpr(
        "*",
        *[f"'own {name}' AS {name}" for name in CONFLICTING_COLUMN_NAMES],
        "1 AS `a.b`",
    )


def read_parquet_rows(data_dir, name, *columns):
    arrow_table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def write_input_tables(data_dir, **tables):
    """Write each DataFrame to ``data_dir/<name>.parquet``, the layout the jobs expect."""
    for name, df in tables.items():
        pq.write_table(df.toArrow(), data_dir / f"{name}.parquet")
    return str(data_dir)


def run_duckdb_query(data_dir, name, query):
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection.sql(query).fetchall()
