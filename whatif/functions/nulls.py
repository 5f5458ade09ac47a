"""Column expressions for null handling."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(columns: Sequence[str]) -> Column:
    """Return whether all columns are non-null. Unlike ``dropna``, this allows predicate pushdown."""
    return reduce(operator.and_, [F.isnotnull(name) for name in columns])


def first_null_column(columns: Sequence[str]) -> Column:
    """Return the name of the first null column, or null if there is none."""
    return F.coalesce(*[F.when(F.isnull(name), name) for name in columns])


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0, e.g. for a count from an outer join or an empty group."""
    return F.coalesce(value, F.lit(0))
