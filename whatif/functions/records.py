"""Expressions that encode rows as JSON strings and ML vectors."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_json_record(columns: Sequence[str]) -> Column:
    """Serialize the columns, in order, as a compact JSON object. Null fields are omitted.

    ML vectors use their storage layout, e.g. ``{"type":1,"values":[...]}`` for a dense vector.
    """
    return F.to_json(
        F.struct(*columns), {"ignoreNullFields": "true", "dateFormat": "yyyy-MM-dd"}
    )


def sparse_vector(
    size: int, indices: Sequence[Column], values: Sequence[Column]
) -> Column:
    """Build a sparse vector struct from its ``size``, ascending ``indices`` and their ``values``.

    ``VectorAssembler`` stores column metadata for every feature, which does not scale to one
    feature per case. This plain struct matches MLlib's vector storage layout, so it can be written
    to Parquet and read back as ML vectors.
    """
    return F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        F.lit(size).cast("int").alias("size"),
        F.array(*indices).cast("array<int>").alias("indices"),
        F.array(*values).cast("array<double>").alias("values"),
    )
