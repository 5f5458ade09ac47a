"""Convert small Python collections, such as model nodes, to DataFrames and literal columns."""

import json
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from local rows via Arrow, so reading it starts no Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def literal_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal from one JSON string, avoiding ``lit``'s per-element JVM calls."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
