"""Resampling of corpus sources to target weights, with a cap on epochs per source.

Targets are allocated by capped water-filling. Each source is repeated for a whole number of epochs,
and the remainder of its target is sampled in seeded hash order. This reduces to one cutoff per
source, so applying a mix does not shuffle any text. Only built-in DataFrame functions are used.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from whatif.llm.corpus import WORD_PATTERN, read_table, text_or_empty
from whatif.operators.partitioning import lookup_join
from whatif.sources.scratch import materialize

# Default weights, assigned round-robin to sources sorted by name.
WEIGHT_CYCLE = (5.0, 2.0, 1.0)

# Each source is split into 2^12 hash ranges, so only the range containing the cutoff is sorted.
_RANGE_BITS = 12

Weights = DataFrame | Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MixSettings:
    """Target ``budget`` times the corpus word count, using each source at most ``max_epochs`` times."""

    budget: float = 1.0
    max_epochs: int = 3
    seed: int = 0


def cycled_weights(
    sources: DataFrame, cycle: Sequence[float] = WEIGHT_CYCLE
) -> DataFrame:
    """Assign each distinct ``source`` a ``weight`` round-robin, in code point order, nulls last."""
    order = F.col("source").asc_nulls_last()
    partition_id = F.spark_partition_id().alias("part")
    partitioned = materialize(
        sources.repartitionByRange(order).select("source", partition_id)
    )
    preceding_count = F.sum("count").over(Window.orderBy("part")) - F.col("count")
    offsets = (
        partitioned.groupBy("part")
        .count()
        .select("part", preceding_count.alias("start"))
    )
    rank = (
        F.col("start")
        + F.row_number().over(Window.partitionBy("part").orderBy(order))
        - 1
    )
    weight = F.get(
        F.lit([float(weight) for weight in cycle]), (rank % len(cycle)).cast("int")
    )
    return partitioned.join(offsets, "part").select("source", weight.alias("weight"))


def allocate_targets(
    sources: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Add a ``target`` word count to each source, based on its ``source_size`` and ``weight``.

    Each iteration clamps sources whose share exceeds their cap and redistributes the remaining
    budget among the others by weight. If all weighted sources are clamped, the budget is not met.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * float(settings.max_epochs)
    words_per_weight, n_clamped = 0.0, -1
    while True:
        is_clamped = weight * words_per_weight > cap
        totals = sources.agg(
            F.count_if(is_clamped).alias("n_clamped"),
            F.sum("source_size").alias("size"),
            F.sum(F.when(is_clamped, cap).otherwise(0.0)).alias("clamped_size"),
            F.sum(F.when(~is_clamped, weight)).alias("free_weight"),
        ).first()
        if totals.n_clamped <= n_clamped or not totals.free_weight:
            return sources.withColumn("target", F.least(cap, weight * words_per_weight))
        n_clamped = totals.n_clamped
        words_per_weight = (
            settings.budget * totals.size - totals.clamped_size
        ) / totals.free_weight


def _source_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("source_key")


def _sampling_order(seed: int) -> Column:
    """Return the seeded hash that orders documents within a source for sampling."""
    return F.xxhash64(
        F.lit(seed), F.col("doc_id").cast("string"), text_or_empty()
    ).alias("draw")


def _compute_document_sizes(docs: DataFrame, seed: int) -> DataFrame:
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("bigint")
    return materialize(
        docs.select(
            "doc_id", _source_key(), _sampling_order(seed), word_count.alias("size")
        )
    )


def _find_cutoff_step(steps: DataFrame, order_col: str) -> DataFrame:
    """Find the row where each source's cumulative ``size`` reaches ``rest``, with its remainder."""
    cumulative_size = F.sum("size").over(
        Window.partitionBy("source_key").orderBy(order_col)
    )
    remainders = steps.withColumn(
        "rest", F.col("rest") - (cumulative_size - F.col("size"))
    )
    return remainders.filter((F.col("rest") > 0) & (F.col("rest") <= F.col("size")))


def _build_sampling_plan(
    sizes: DataFrame, weights: Weights, settings: MixSettings
) -> DataFrame:
    """Compute each source's size, target, full ``epochs`` and partial-epoch ``cutoff``."""
    sizes = sizes.withColumn("range", F.shiftright("draw", 64 - _RANGE_BITS))
    sources = materialize(
        sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    )
    if not isinstance(weights, DataFrame):
        weights = weights(sources.select("source_key.source"))
    weight = F.col("weight").cast("double")
    weights = weights.filter((weight > 0) & (weight < float("inf")))
    weights = weights.groupBy(_source_key()).agg(F.max(weight).alias("weight"))
    sources = materialize(
        sources.join(weights, "source_key", "left").fillna(0.0, "weight")
    )

    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = allocate_targets(sources, settings).withColumn("epochs", epochs)
    remainders = targets.select(
        "source_key",
        (F.col("target") - F.col("epochs") * F.col("source_size")).alias("rest"),
    )
    range_sizes = sizes.groupBy("source_key", "range").agg(F.sum("size").alias("size"))
    cutoff_ranges = materialize(
        _find_cutoff_step(range_sizes.join(remainders, "source_key"), "range").drop(
            "size"
        )
    )
    cutoff_candidates = (
        sizes.join(cutoff_ranges, ["source_key", "range"])
        .groupBy("source_key", "rest", "draw")
        .agg(F.sum("size").alias("size"))
    )
    # Include the document that crosses the target unless omitting it gives a closer total.
    cutoffs = _find_cutoff_step(cutoff_candidates, "draw").select(
        "source_key",
        F.col("draw").alias("cutoff"),
        (2 * F.col("rest") >= F.col("size")).alias("takes_cutoff"),
    )
    return materialize(targets.join(cutoffs, "source_key", "left"))


def _repeat_count(has_words: Column) -> Column:
    sample_hash = F.col("draw")
    cutoff = F.col("cutoff")
    in_partial_epoch = (sample_hash < cutoff) | (
        (sample_hash == cutoff) & F.col("takes_cutoff")
    )
    copies = F.col("epochs") + F.when(in_partial_epoch, 1).otherwise(0)
    return F.when(has_words, copies).otherwise(0).cast("int")


def mix_counts(
    docs: DataFrame,
    weights: Weights = cycled_weights,
    settings: MixSettings = MixSettings(),
) -> DataFrame:
    """Compute how many times each document (``doc_id``, ``text``, ``source``) appears in the mix.

    Returns each row's ``doc_id``, ``size`` in words, ``source_size``, source ``target``, sampled
    word count ``taken``, ``source`` and ``copies``. Each source is within half a document of its
    target. The result is deterministic for given rows and seed, regardless of partitioning.

    ``weights`` is a DataFrame of ``source`` and ``weight``, or a function that builds one from the
    distinct sources. Sources without a positive, finite weight are excluded, and duplicate entries
    use the maximum weight. Null is treated as a regular source.

    Null and blank texts have size 0 and no copies. Documents are never truncated. Ids may be null
    or duplicated; rows with the same id and text are sampled together as one document. Empty input
    returns an empty result. Other columns are ignored.
    """
    sizes = _compute_document_sizes(docs, settings.seed)
    copies = _repeat_count(F.col("size") > 0)
    return lookup_join(
        sizes, _build_sampling_plan(sizes, weights, settings), ["source_key"]
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * F.col("size")).alias("taken"),
        "source_key.source",
        copies.alias("copies"),
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights = cycled_weights,
    settings: MixSettings = MixSettings(),
) -> DataFrame:
    """Build the mix by emitting each row, with all its columns, as often as ``mix_counts`` specifies."""
    sizes = _compute_document_sizes(docs, settings.seed)
    keyed_docs = docs.select(
        _source_key(), _sampling_order(settings.seed), F.struct("*").alias("row")
    )
    docs_with_plan = lookup_join(
        keyed_docs,
        _build_sampling_plan(sizes, weights, settings),
        ["source_key"],
        keys_as_in=sizes,
    )
    repeats = F.array_repeat(
        F.lit(0), _repeat_count(text_or_empty("row.text").rlike(WORD_PATTERN))
    )
    return docs_with_plan.select("row", F.explode(repeats)).select("row.*")


def mix_documents(spark: SparkSession, data: str) -> DataFrame:
    """Compute mix counts for ``documents`` with a budget equal to the corpus size."""
    return mix_counts(read_table(spark, data, "documents"))
