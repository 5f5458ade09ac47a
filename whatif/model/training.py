"""Reproducible random forest training with MLlib, for training sets of any size.

The training data is first aggregated into *patterns*: distinct combinations of features and label,
each with its row count in ``copies``. This takes one pass, and only the patterns are shuffled.

MLlib's own fit stores about 4 bytes per slot and 8 per tree for every training row: 2 KB for 200
trees, spilled to disk when memory runs out. It is therefore limited to 250,000 rows. Larger
datasets are not expanded into rows at all. Their forests are grown by the same rules from counts
over all patterns (``whatif.model.growth``), which stores nothing per tree. Either way, the same
rows produce the same forest regardless of file layout, ordering or cluster.

MLlib's bootstrap samples depend on partition index and row order, so the patterns are first
repartitioned and sorted deterministically by content. Each copy is sampled independently, unless
``bootstrap_units`` is set low enough to bring a dataset within the MLlib row limit. Copies of a
pattern are then bundled into weighted rows, leaving ``bootstrap_units`` rows plus at most one per
pattern. Every outcome still contributes, but the bootstrap samples whole bundles.

Jobs that train several forests fit three concurrently by default. Set
``spark.whatif.concurrentFits`` on the session to override this.
"""

import math
from collections import ChainMap, defaultdict
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from datetime import date
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whatif.model.bootstrap import PackedPatterns
from whatif.model.forest import Forest, ForestSettings
from whatif.model.growth import grow_forests
from whatif.model.vocabulary import Vocabulary
from whatif.schema import CASE_CATEGORY, LABEL
from whatif.sources.scratch import materialize, scratch_scope

Item = TypeVar("Item")
Result = TypeVar("Result")

# Row limit for MLlib's own fit, which stores about 500 MB at this size with 200 trees.
_MAX_EXPANDED_ROWS = 250_000

# Frequent patterns are shuffled in chunks of this many rows to avoid skew across tasks.
_ROWS_PER_CHUNK = 250

# The partition count is a multiple of _PARTITION_STEP, with at most _PARTITION_ROWS rows each.
_PARTITION_STEP = 8
_PARTITION_ROWS = 100_000


def map_concurrently(
    spark: SparkSession, work: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Map ``work`` over items in threads that inherit the caller's job group and scratch scope."""
    # The cluster idles between the tree levels of a single fit; concurrent fits use that time.
    with ThreadPoolExecutor(
        int(spark.conf.get("spark.whatif.concurrentFits", "3"))
    ) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(work), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def find_frequent_cases(
    training_rows: DataFrame, settings: ForestSettings
) -> list[int]:
    """Return the cases with at least ``min_case_share`` of the rows, bounding their slot count."""
    if not settings.min_case_share:
        return []
    case_counts = materialize(training_rows.groupBy(CASE_CATEGORY).count())
    total_rows = case_counts.agg(F.sum("count")).first()[0] or 1
    frequent_cases = case_counts.filter(
        F.col("count") / total_rows >= settings.min_case_share
    )
    return [case_id for case_id, _ in frequent_cases.collect()]


def pool_rare_cases(df: DataFrame, frequent_cases: Sequence[int]) -> DataFrame:
    """Set the case category to null for cases outside ``frequent_cases``, so they get no slot."""
    case_col = F.col(CASE_CATEGORY)
    pooled_col = (
        F.when(case_col.isin(list(frequent_cases)), case_col)
        if frequent_cases
        else F.lit(None).cast("bigint")
    )
    return df.withColumn(CASE_CATEGORY, pooled_col)


def count_patterns(
    df: DataFrame, settings: ForestSettings, by: Sequence[str] = ()
) -> DataFrame:
    """Count the rows per distinct combination of the ``by`` columns, features and label."""
    grouped = df.groupBy(*by, *settings.features, LABEL)
    return materialize(grouped.agg(F.count("*").alias("copies")))


def is_large(patterns: DataFrame) -> bool:
    """Return whether the patterns' total row count exceeds the limit for MLlib's own fit."""
    return (patterns.agg(F.sum("copies")).first()[0] or 0) > _MAX_EXPANDED_ROWS


def _partition_patterns(
    patterns: DataFrame, columns: Sequence[str], n_rows: int, bundle: int
) -> DataFrame:
    """Split patterns into chunks of bounded size and hash-partition them by content."""
    n_partitions = _PARTITION_STEP * math.ceil(
        n_rows / (_PARTITION_STEP * _PARTITION_ROWS)
    )
    chunk_size = _ROWS_PER_CHUNK * bundle
    chunk_starts = F.sequence(F.lit(0), F.col("copies") - 1, F.lit(chunk_size))
    return (
        patterns.withColumn("start", F.explode(chunk_starts))
        .withColumn(
            "copies", F.least(F.col("copies") - F.col("start"), F.lit(chunk_size))
        )
        .repartition(n_partitions, *columns, "start")
    )


def _expand_weighted_rows(pieces: DataFrame, bundle: int) -> DataFrame:
    """Explode each chunk into rows whose weights are at most ``bundle`` and sum to ``copies``."""
    remaining = F.explode(F.sequence(F.col("copies"), F.lit(1), F.lit(-bundle)))
    exploded_df = pieces.select("features", "label", remaining.alias("weight"))
    return exploded_df.withColumn("weight", F.least("weight", F.lit(bundle)))


def _fit_models(
    patterns: DataFrame,
    variants: Sequence[ForestSettings],
    vocabulary: Vocabulary,
    packed: PackedPatterns | None,
) -> list[RandomForestClassificationModel]:
    """Fit one model per variant. Variants with the same ``max_bins`` and seed share trees."""
    spark = patterns.sparkSession
    variant_groups = defaultdict(list)
    for variant in variants:
        variant_groups[variant.max_bins, variant.seed].append(variant)
    with scratch_scope(spark):
        packed = packed or PackedPatterns.of(patterns, vocabulary)

        def fit_group(group: list[ForestSettings]) -> dict:
            return grow_forests(
                packed.binned(vocabulary, group[0].max_bins), vocabulary, group
            )

        models = ChainMap(*map_concurrently(spark, fit_group, variant_groups.values()))
    return [models[variant] for variant in variants]


def fit_forests(
    patterns: DataFrame,
    variants: Sequence[ForestSettings],
    as_of: date,
    vocabulary: Vocabulary | None = None,
    packed: PackedPatterns | None = None,
) -> list[Forest]:
    """Fit one forest per variant, encoding the patterns only once.

    Variants may differ in tree count, depth, bins and seed. The vocabulary is fitted on the
    patterns unless a superset is given. Pass ``packed`` to reuse a stored copy of the same patterns.
    """
    shared_settings = variants[0]
    if (
        len({(variant.min_case_share, variant.bootstrap_units) for variant in variants})
        > 1
    ):
        raise ValueError("forests that are fitted together must have the same inputs")
    total_rows, n_patterns = patterns.agg(F.sum("copies"), F.count("*")).first()
    if not total_rows:
        raise ValueError(
            "there are no training rows: no complete outcome is left to learn from"
        )
    vocabulary = vocabulary or Vocabulary.fit(
        patterns, shared_settings.categories, weight="copies"
    )

    bundle_size = math.ceil(total_rows / shared_settings.bootstrap_units)
    n_rows = min(total_rows, total_rows // bundle_size + n_patterns)
    if n_rows > _MAX_EXPANDED_ROWS:
        fitted = zip(_fit_models(patterns, variants, vocabulary, packed), variants)
        return [
            Forest(model, vocabulary, settings, as_of, total_rows)
            for model, settings in fitted
        ]

    # Sort with the option as the last feature, so adjacent rows take similar paths in the trees.
    sort_cols = [*reversed(shared_settings.features), LABEL]
    chunks = vocabulary.encode(
        _partition_patterns(patterns, sort_cols, n_rows, bundle_size)
    )
    chunks = vocabulary.with_label_index(chunks).sortWithinPartitions(
        *sort_cols, "start", "copies"
    )
    chunks = chunks.select("features", "label", "copies").persist()

    def fit_variant(settings: ForestSettings) -> Forest:
        classifier = RandomForestClassifier(
            numTrees=settings.num_trees,
            maxDepth=settings.max_depth,
            maxBins=settings.max_bins,
            seed=settings.seed,
            featureSubsetStrategy="sqrt",
            weightCol="weight",
            cacheNodeIds=True,
        )
        # MLlib caps the number of bins at the number of rows.
        metadata = vocabulary.slot_metadata(
            min(settings.max_bins, math.ceil(total_rows / bundle_size))
        )
        model = classifier.fit(
            _expand_weighted_rows(chunks, bundle_size).withMetadata(
                "features", metadata
            )
        )
        return Forest(model, vocabulary, settings, as_of, total_rows)

    try:
        return map_concurrently(patterns.sparkSession, fit_variant, variants)
    finally:
        chunks.unpersist()


def train_forests(
    outcomes: DataFrame, variants: Sequence[ForestSettings], as_of: date
) -> list[Forest]:
    """Run ``fit_forests`` on outcomes that have no nulls and whose ages are as of ``as_of``."""
    with scratch_scope(outcomes.sparkSession):
        pooled_df = pool_rare_cases(
            outcomes, find_frequent_cases(outcomes, variants[0])
        )
        return fit_forests(count_patterns(pooled_df, variants[0]), variants, as_of)


def train(outcomes: DataFrame, settings: ForestSettings, as_of: date) -> Forest:
    """Train a single forest."""
    return train_forests(outcomes, [settings], as_of)[0]
