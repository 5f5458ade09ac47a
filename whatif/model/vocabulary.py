"""The category values and class labels of a random forest, and the encoding derived from them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from whatif.operators.counting import value_counts
from whatif.operators.encoding import MAX_LISTED_VALUES, index_column, index_in_list
from whatif.schema import INT, LABEL, NUMERIC_FEATURES, SHORT_NAMES, STRING, struct_of
from whatif.sources.literals import literal_table

# MLlib stores a bin index per vector slot per training row, so it cannot train on wider vectors.
MAX_SLOTS = 100_000


def _with_index(
    df: DataFrame, column: str, known_values: Sequence[str], name: str, n_values: int
) -> DataFrame:
    """Add a nominal MLlib column with the index in ``known_values``, or its length if unseen."""
    source_df = df
    if len(known_values) <= MAX_LISTED_VALUES:
        index = index_in_list(
            column, known_values, isinstance(df.schema[column].dataType, IntegralType)
        )
    else:
        # The lookup table has at most MAX_SLOTS rows, so it is safe to broadcast.
        lookup_df = literal_table(
            df.sparkSession, enumerate(known_values), struct_of(_at=INT, _text=STRING)
        )
        join_condition = F.col(column).cast("string") == F.col("_text")
        source_df = df.join(F.broadcast(lookup_df), join_condition, "left")
        index = F.coalesce("_at", F.lit(len(known_values)))
    # Declaring the cardinality saves MLlib a scan. MLlib requires at least two values.
    metadata = {"ml_attr": {"type": "nominal", "num_vals": max(n_values, 2)}}
    return source_df.select(
        *df.columns, index.cast("double").alias(name, metadata=metadata)
    )


@dataclass(frozen=True)
class Vocabulary:
    """Category values and labels as strings, ordered by descending frequency, then code point."""

    categories: dict[str, list[str]]
    labels: list[str]

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], weight: str | None = None
    ) -> Vocabulary:
        """Build a vocabulary by counting feature and label values in one pass, excluding nulls."""
        return cls.from_counts(value_counts(df, [*features, LABEL], weight), features)

    @classmethod
    def from_counts(cls, counts: DataFrame, features: Sequence[str]) -> Vocabulary:
        """Build a vocabulary from a ``feature, category, n_rows`` row per feature or label value."""
        counts = counts.filter(F.isnotnull("category"))
        count_rows = counts.limit(MAX_SLOTS + 1).collect()
        if len(count_rows) > MAX_SLOTS:
            name, n_values = (
                counts.groupBy("feature").count().orderBy(F.desc("count")).first()
            )
            raise ValueError(
                f"a forest takes at most {MAX_SLOTS} category values; {name} has {n_values}"
            )
        values_by_column: dict[str, list[str]] = {
            name: [] for name in (*features, LABEL)
        }
        for row in sorted(count_rows, key=lambda row: (-row.n_rows, row.category)):
            values_by_column[row.feature].append(row.category)
        return cls(labels=values_by_column.pop(LABEL), categories=values_by_column)

    @property
    def slots(self) -> list[tuple[str, str | None]]:
        """The ``(column, category)`` pair per vector slot; category is None for numeric features."""
        indicators = [
            (name, value)
            for name, values in self.categories.items()
            for value in values
        ]
        return indicators + [(name, None) for name in NUMERIC_FEATURES]

    def with_indexes(self, df: DataFrame) -> DataFrame:
        """Add an ``_index`` column per categorical feature; unseen values get the next free index."""
        for name, values in self.categories.items():
            df = _with_index(df, name, values, index_column(name), len(values) + 1)
        return df

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the ``features`` vector, and ``_index`` and ``_block`` columns per categorical feature.

        Unseen values get the index after the known values. One-hot encoding drops that last index,
        so the block is all zeros and every split on the column treats the value as "other".
        """
        df = self.with_indexes(df)
        index_cols = [index_column(name) for name in self.categories]
        one_hot_cols = [f"{SHORT_NAMES[name]}_block" for name in self.categories]
        stages = [
            OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols, dropLast=True),
            VectorAssembler(
                inputCols=[*one_hot_cols, *NUMERIC_FEATURES], outputCol="features"
            ),
        ]
        return Pipeline(stages=stages).fit(df).transform(df)

    def slot_metadata(self, max_bins: int) -> dict:
        """Build ``features`` metadata for training with ``max_bins``, marking indicators as nominal.

        MLlib derives numeric split thresholds from a sample, which would miss rare values, but
        evaluates a nominal slot regardless of frequency. For multiclass labels it uses a slow search
        on low-cardinality slots. Declaring more values than the actual 0 and 1 avoids that search
        and yields the same split.
        """
        n_values = min((max_bins // 2 + 1).bit_length() + 1, max_bins)
        n_indicators = len(self.slots) - len(NUMERIC_FEATURES) if n_values > 1 else 0
        attrs_by_type = {
            "nominal": [{"idx": i, "num_vals": n_values} for i in range(n_indicators)],
            "numeric": [{"idx": i} for i in range(n_indicators, len(self.slots))],
        }
        attrs = {
            attr_type: slots for attr_type, slots in attrs_by_type.items() if slots
        }
        return {"ml_attr": {"attrs": attrs, "num_attrs": len(self.slots)}}

    def with_label_index(self, df: DataFrame) -> DataFrame:
        """Add a ``label`` column with each row's class index."""
        return _with_index(df, LABEL, self.labels, "label", len(self.labels))
