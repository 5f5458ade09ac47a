"""A trained random forest and the metadata needed to score with it."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from datetime import date
from functools import cached_property, partial, reduce

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whatif.model.leaves import LeafMasks, read_model_nodes
from whatif.model.vocabulary import MAX_SLOTS, Vocabulary
from whatif.operators.encoding import index_column
from whatif.operators.options import (
    LazyCandidates,
    cross_join_options,
    map_option_chunks,
)
from whatif.operators.partitioning import (
    is_small,
    lookup_join,
    repartition_for_parallelism,
)
from whatif.schema import (
    ALL_CATEGORICAL_FEATURES,
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    RELAPSED,
)
from whatif.sources.literals import literal_array
from whatif.sources.outputs import read_json_document, write_json_document
from whatif.sources.scratch import materialize, materialize_if_needed


@dataclass(frozen=True)
class ForestSettings:
    """Training hyperparameters for a forest.

    ``min_case_share`` above 0 adds ``score_parent_id`` as an eighth categorical feature. Every case
    with at least that share of the training rows gets its own slot, and rarer ones are pooled.
    See ``whatif.model.training`` for ``bootstrap_units``.
    """

    num_trees: int = 200
    max_depth: int = 5
    max_bins: int = 32
    seed: int = 42
    min_case_share: float = 0.0
    bootstrap_units: int = 200_000_000

    def __post_init__(self) -> None:
        if self.min_case_share and self.min_case_share * MAX_SLOTS < 1:
            raise ValueError(f"min_case_share must be 0 or at least {1 / MAX_SLOTS}")

    @property
    def categories(self) -> tuple[str, ...]:
        return ALL_CATEGORICAL_FEATURES if self.min_case_share else CATEGORICAL_FEATURES

    @property
    def features(self) -> tuple[str, ...]:
        return self.categories + NUMERIC_FEATURES


DEFAULT_SETTINGS = ForestSettings()

AddColumns = Callable[[DataFrame], DataFrame]

# Minimum rows per feature combination for materializing and joining one forest's scores to pay off.
_MIN_REPEATS_FOR_JOIN = 2


def _has_few_duplicates(
    df: DataFrame, features: Sequence[str], min_repeats: float
) -> bool:
    """Estimate whether feature combinations average fewer than ``min_repeats`` rows each."""
    if min_repeats <= 1:
        return False
    n_distinct = F.approx_count_distinct(F.xxhash64(*features))
    return df.agg(F.count("*") < min_repeats * n_distinct).first()[0]


def _compute_distinct_and_join(
    df: DataFrame, features: Sequence[str], compute: AddColumns
) -> DataFrame:
    profiles = repartition_for_parallelism(df.select(*features).distinct(), *features)
    return lookup_join(df, materialize(compute(profiles)), features)


@dataclass(frozen=True)
class Forest:
    """An MLlib forest with its vocabulary, settings and the as-of date for ages in training."""

    model: RandomForestClassificationModel
    vocabulary: Vocabulary
    settings: ForestSettings
    as_of: date
    training_rows: int

    @cached_property
    def _leaves(self) -> LeafMasks:
        return LeafMasks(
            read_model_nodes(SparkSession.active(), self.model), self.vocabulary
        )

    def predict(self, df: DataFrame, **outputs: str) -> DataFrame:
        """Score every row and add a column for each ``name=output`` given.

        - ``p_relapse``: the probability of relapse, regardless of that class's index;
        - ``predicted_label``: the most probable class, and ``prediction`` its index;
        - ``probabilities``: all class probabilities, in vocabulary order;
        - ``has_unseen``: whether the row has a categorical value missing from the vocabulary;
        - ``leaves``: the index of the leaf reached in each tree, numbered left to right.
        """
        labels = self.vocabulary.labels
        probabilities = F.slice("class_shares", 1, len(labels))
        predicted_index = (
            F.array_position(probabilities, F.array_max(probabilities)).cast("int") - 1
        )
        unseen_flags = [
            F.col(index_column(name)) == len(known)
            for name, known in self.vocabulary.categories.items()
        ]
        output_cols = {
            "p_relapse": (
                probabilities[labels.index(RELAPSED)]
                if RELAPSED in labels
                else F.lit(0.0)
            ),
            "predicted_label": F.get(literal_array(labels, "string"), predicted_index),
            "prediction": predicted_index.cast("double"),
            "probabilities": probabilities,
            "has_unseen": reduce(operator.or_, unseen_flags),
            "leaves": self._leaves.leaf_numbers(),
        }
        indexed = self.vocabulary.with_indexes(df)
        return indexed.withColumn("class_shares", self._leaves.class_shares()).select(
            *df.columns,
            *[output_cols[output].alias(name) for name, output in outputs.items()],
        )

    def per_profile(
        self,
        data: DataFrame | LazyCandidates,
        compute: AddColumns,
        min_repeats: float = 1,
    ) -> DataFrame:
        """Add the columns that ``compute`` derives from the features of rows without nulls.

        Evaluating hundreds of trees costs more than a join, and the number of feature combinations
        (profiles) is limited. Large tables are therefore computed once per distinct profile, unless
        they average fewer than ``min_repeats`` rows per profile. The result is the same either way.
        """
        if isinstance(data, LazyCandidates):
            return self._per_offer(data, compute, min_repeats)
        if is_small(data):
            return compute(repartition_for_parallelism(data))
        data = materialize_if_needed(data)
        if _has_few_duplicates(data, self.settings.features, min_repeats):
            return compute(repartition_for_parallelism(data))
        return _compute_distinct_and_join(data, self.settings.features, compute)

    def _per_offer(
        self, candidates: LazyCandidates, compute: AddColumns, min_repeats: float
    ) -> DataFrame:
        """Join the results for all options as one array, so that only situations are shuffled."""
        if is_small(candidates.situations):
            return compute(
                cross_join_options(
                    repartition_for_parallelism(candidates.situations),
                    candidates.options,
                )
            )
        situations = materialize_if_needed(candidates.situations)
        features = [name for name in self.settings.features if name != "option_id"]
        if _has_few_duplicates(situations, features, min_repeats):
            return compute(
                cross_join_options(
                    repartition_for_parallelism(situations), candidates.options
                )
            )

        def compute_option_chunk(options: DataFrame) -> DataFrame:
            def aggregate_results(profiles: DataFrame) -> DataFrame:
                computed = compute(cross_join_options(profiles, options))
                result = F.struct(
                    *[name for name in computed.columns if name not in features]
                )
                return computed.groupBy(features).agg(
                    F.collect_list(result).alias("results")
                )

            joined = _compute_distinct_and_join(situations, features, aggregate_results)
            return joined.select(*situations.columns, F.inline("results"))

        return map_option_chunks(candidates.options, compute_option_chunk)

    def score(self, data: DataFrame | LazyCandidates, *extra_outputs: str) -> DataFrame:
        """Add ``p_relapse``, ``predicted_label`` and any extra outputs of ``predict``."""
        outputs = {
            name: name for name in ("p_relapse", "predicted_label", *extra_outputs)
        }
        return self.per_profile(
            data, partial(self.predict, **outputs), _MIN_REPEATS_FOR_JOIN
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the trees in MLlib format, then the metadata as one JSON document."""
        self.model.write().overwrite().save(f"{path}/trees")
        metadata = {
            "trees_id": self.model.uid,
            "vocabulary": asdict(self.vocabulary),
            "settings": asdict(self.settings),
            "as_of": self.as_of.isoformat(),
            "training_rows": self.training_rows,
        }
        write_json_document(spark, f"{path}/description", metadata)

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        return read_json_document(spark, f"{path}/description") is not None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Forest:
        """Load a saved forest. It produces identical scores and needs no training history."""
        metadata = read_json_document(spark, f"{path}/description")
        if metadata is None:
            raise FileNotFoundError(f"no forest is saved in {path}")
        model = RandomForestClassificationModel.load(f"{path}/trees")
        if model.uid != metadata["trees_id"]:
            raise ValueError(
                f"the forest in {path} was only partly replaced; train it again"
            )
        return cls(
            model,
            Vocabulary(**metadata["vocabulary"]),
            ForestSettings(**metadata["settings"]),
            date.fromisoformat(metadata["as_of"]),
            metadata["training_rows"],
        )
