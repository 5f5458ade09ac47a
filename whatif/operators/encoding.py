"""Frequency-based index encoding for categorical columns of any cardinality.

Values are compared as exact strings. The most frequent gets index 0, and ties are broken by code
point order, so "10" comes before "9". This matches MLlib's ``StringIndexer``, but here the index is
a DataFrame and never has to fit in one process: the case column alone has one value per case.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from whatif.functions.nulls import coalesce_zero
from whatif.functions.records import sparse_vector
from whatif.operators.counting import value_counts
from whatif.operators.partitioning import lookup_join
from whatif.schema import SHORT_NAMES
from whatif.sources.literals import literal_array
from whatif.sources.scratch import materialize

# Features up to this cardinality are encoded with an array literal instead of a join.
MAX_LISTED_VALUES = 256

# Integer categories that span less than this use a dense lookup table instead of a linear search.
_MAX_TABLE_SPAN = 4096

# ML vector indices are 32-bit integers.
_MAX_SLOTS = 2**31 - 1


def index_column(feature: str) -> str:
    return f"{SHORT_NAMES.get(feature, feature)}_index"


def position_column(feature: str) -> str:
    return f"{SHORT_NAMES.get(feature, feature)}_pos"


def _parse_canonical_integer(text: str) -> int | None:
    """Parse ``text`` if it is exactly how Spark formats a 64-bit integer, else return None."""
    is_canonical = re.fullmatch("0|-?[1-9][0-9]{0,18}", text)
    return int(text) if is_canonical and -(2**63) <= int(text) < 2**63 else None


def _dense_lookup_index(
    value: Column, indexes: Mapping[int, int], default: int
) -> Column:
    """Look up an integer's index in a dense array that covers the key range of ``indexes``."""
    low, high = min(indexes), max(indexes)
    lookup = literal_array(
        (indexes.get(n, default) for n in range(low, high + 1)), "int"
    )
    index = F.get(lookup, (value - low).cast("int"))
    return F.when(value.between(low, high), index).otherwise(default)


def index_in_list(
    feature: str, categories: Sequence[str], is_integer: bool = False
) -> Column:
    """Return the index of a column's string value in a short list, or the list's length if absent.

    For an integer column, ``is_integer`` gives the same index without casting every row to string.
    """
    values, dtype = categories, "string"
    if is_integer:
        values, dtype = [*map(_parse_canonical_integer, categories)], "bigint"
        indexes = {value: values.index(value) for value in values if value is not None}
        if indexes and max(indexes) - min(indexes) < _MAX_TABLE_SPAN:
            return _dense_lookup_index(
                F.col(feature).cast(dtype), indexes, len(categories)
            )
    position = F.array_position(
        literal_array(values, dtype), F.col(feature).cast(dtype)
    )
    # An unseen value has position 0, which wraps around to the first unused index.
    return F.pmod(coalesce_zero(position) - 1, F.lit(len(categories) + 1)).cast("int")


def _block_offsets(sizes: Sequence[int]) -> list[int]:
    """Return the start offsets of consecutive blocks with the given sizes."""
    return list(accumulate(sizes, initial=0))[:-1]


@dataclass(frozen=True)
class CategoryIndex:
    """A lookup table of ``feature, category, n_rows, category_index, vector_pos``.

    ``sizes`` holds each feature's cardinality, in the order of the feature blocks in the vector.
    """

    table: DataFrame
    sizes: Mapping[str, int]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> CategoryIndex:
        """Build an index from the non-null feature values in ``df``."""
        return cls.from_counts(value_counts(df, features), features)

    @classmethod
    def from_counts(cls, counts: DataFrame, features: Sequence[str]) -> CategoryIndex:
        """Build an index from a DataFrame of ``feature, category, n_rows``.

        A window would rank all values of a feature in one task. Instead the counts are sorted
        globally, and each partition's row numbers are offset by the rows in preceding partitions.
        """
        feature_idx = (
            F.array_position(F.lit(list(features)), F.col("feature")).cast("int") - 1
        )
        sorted_df = materialize(
            counts.filter(F.isnotnull("category"))
            .orderBy(feature_idx, F.desc("n_rows"), "category")
            .withColumn("part", F.spark_partition_id())
            .withColumn("serial", F.monotonically_increasing_id())
        )
        # Collects one row per partition, plus one per feature boundary within a partition.
        blocks = (
            sorted_df.groupBy("part", "feature")
            .agg(F.count("*"), F.min("serial"))
            .collect()
        )

        sizes: Counter[str] = Counter()
        offsets = [0] * (max((block.part for block in blocks), default=0) + 1)
        for partition_id, feature, n_values, first_id in sorted(
            blocks, key=lambda block: block[3]
        ):
            offsets[partition_id] = sizes.total() - first_id
            sizes[feature] += n_values
        if sizes.total() > _MAX_SLOTS:
            raise ValueError(f"too many category values for one vector: {dict(sizes)}")

        position = F.col("serial") + F.get(literal_array(offsets, "bigint"), "part")
        block_start = F.get(
            F.lit(_block_offsets([sizes[name] for name in features])), feature_idx
        )
        table = sorted_df.select(
            "feature",
            "category",
            "n_rows",
            (position - block_start).cast("int").alias("category_index"),
            position.cast("int").alias("vector_pos"),
        )
        return cls(table, {name: sizes[name] for name in features})

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, features: Sequence[str]
    ) -> CategoryIndex:
        """Load an index table from Parquet."""
        table = spark.read.parquet(path)
        sizes = dict(table.groupBy("feature").count().collect())
        return cls(table, {name: sizes.get(name, 0) for name in features})

    @property
    def width(self) -> int:
        """The total number of one-hot dimensions across all features."""
        return sum(self.sizes.values())

    def only(self, features: Sequence[str]) -> CategoryIndex:
        """Filter the index to the given features, preserving their vector positions."""
        table = self.table.filter(F.col("feature").isin(*features))
        return CategoryIndex(table, {name: self.sizes[name] for name in features})

    def with_indexes(self, df: DataFrame) -> DataFrame:
        """Add an ``_index`` column per feature. Unseen values get the first unused index."""
        vocabularies = self._short_lists()
        encoded = df
        for feature, size in self.sizes.items():
            name = index_column(feature)
            if feature in vocabularies:
                encoded = encoded.withColumn(
                    name, index_in_list(feature, vocabularies[feature])
                )
                continue
            key = F.col(feature).cast("string").alias("category")
            index = F.col("category_index").alias(name)
            lookup = self.only([feature]).table.select("category", index)
            joined = lookup_join(
                encoded.select("*", key),
                lookup,
                ["category"],
                "left",
                keys_as_in=df.select(key),
            )
            encoded = joined.drop("category").fillna(size, [name])
        return encoded

    def indicator_block(self, feature: str) -> Column:
        """Return a feature's one-hot vector. Its ``_index`` column must refer to a known value."""
        return sparse_vector(
            self.sizes[feature], [F.col(index_column(feature))], [F.lit(1)]
        )

    def with_vectors(self, df: DataFrame, numeric_cols: Sequence[str]) -> DataFrame:
        """Add the sparse ``features`` vector. The ``_index`` columns must refer to known values.

        The vector has a one-hot block per feature, followed by the unscaled numeric columns. A
        ``_pos`` column per feature holds the vector position of its nonzero entry.
        """
        offsets = _block_offsets(list(self.sizes.values()))
        positions = {
            position_column(feature): F.col(index_column(feature)) + offset
            for feature, offset in zip(self.sizes, offsets)
        }
        vector = sparse_vector(
            self.width + len(numeric_cols),
            [
                *map(F.col, positions),
                *[F.lit(self.width + i) for i in range(len(numeric_cols))],
            ],
            [*[F.lit(1)] * len(positions), *map(F.col, numeric_cols)],
        )
        return df.withColumns(positions).withColumn("features", vector)

    def _short_lists(self) -> dict[str, list[str]]:
        """Collect the vocabulary of each low-cardinality feature, in index order."""
        vocabularies = {
            name: [""] * n for name, n in self.sizes.items() if n <= MAX_LISTED_VALUES
        }
        for row in self.table.filter(
            F.col("feature").isin(list(vocabularies))
        ).collect():
            vocabularies[row.feature][row.category_index] = row.category
        return vocabularies
