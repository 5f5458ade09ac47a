"""Filter, chunk and cross join the catalogue of intervention options."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whatif.operators.counting import value_counts
from whatif.operators.partitioning import lookup_join
from whatif.sources.literals import literal_array

# Size limit for an array of option ids, whether a query plan literal or a chunk.
MAX_LISTED_OPTIONS = 10_000


@dataclass(frozen=True)
class LazyCandidates:
    """Candidates represented as a deferred cross join of situations and active options."""

    situations: DataFrame
    options: DataFrame

    def value_counts(self, features: Sequence[str]) -> DataFrame:
        """Count candidates (``n_rows``) per feature and category without expanding them."""
        counts = value_counts(
            self.situations.withColumn("option_id", F.lit(None)), features
        )
        option_category = F.when(
            F.col("feature") == "option_id", F.col("option_id").cast("string")
        )
        return (
            cross_join_options(counts, self.options)
            .groupBy(
                "feature", F.coalesce(option_category, "category").alias("category")
            )
            .agg(F.sum("n_rows").alias("n_rows"))
        )


def active_options(options: DataFrame) -> DataFrame:
    """Return the ids of active options. A null flag does not count as active."""
    return options.filter(F.col("is_inactive") == 0).select("option_id")


def _assign_option_chunks(options: DataFrame) -> tuple[int, Column]:
    """Return the number of chunks the active options need and a hash-based chunk id column."""
    n_chunks = max(math.ceil(active_options(options).count() / MAX_LISTED_OPTIONS), 1)
    return n_chunks, F.pmod(F.hash("option_id"), F.lit(n_chunks))


def map_option_chunks(
    options: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to each chunk of options and union the results.

    Each chunk's active options fit in one array. A typical catalogue is a single chunk.
    """
    n_chunks, chunk_id = _assign_option_chunks(options)
    results = [transform(options.filter(chunk_id == i)) for i in range(n_chunks)]
    return reduce(DataFrame.unionByName, results)


def cross_join_options(df: DataFrame, options: DataFrame) -> DataFrame:
    """Cross join ``df`` with the active options, adding ``option_id``.

    Up to ``MAX_LISTED_OPTIONS`` ids are inlined as an array literal and exploded without a join or
    shuffle. A larger catalogue is split into chunks, and each row is joined to one chunk at a time.
    """
    active = active_options(options)
    collected = active.limit(MAX_LISTED_OPTIONS + 1).collect()
    if len(collected) <= MAX_LISTED_OPTIONS:
        ids = literal_array(
            sorted({option.option_id for option in collected}), "bigint"
        )
        return df.withColumn("option_id", F.explode(ids))

    n_chunks, chunk_id = _assign_option_chunks(options)
    chunks = active.groupBy(chunk_id.alias("list_no")).agg(
        F.collect_set("option_id").alias("ids")
    )
    replicated = df.withColumn(
        "list_no", F.explode(F.sequence(F.lit(0), F.lit(n_chunks - 1)))
    )
    joined = lookup_join(replicated, chunks, ["list_no"])
    return joined.select(*df.columns, F.explode("ids").alias("option_id"))
