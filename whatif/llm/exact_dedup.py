"""Exact text deduplication using a tree merge of sorted digest runs.

Each input partition becomes a run with one entry per digest. Runs form a binomial tree: each round
merges them into their parent in digest order, keeping the smallest id per digest. A merge sees at
most ``fan_in`` entries per text, regardless of how many duplicates it has. Runs are partitioned by
digest range, so even the root merge is distributed across all tasks.

Every level checks for collisions using an independent checksum (the ``witness`` column), and
duplicate texts are compared in full at the end. Only built-in DataFrame functions are used.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from whatif.llm.corpus import (
    document_key,
    deduplicate_by_group,
    read_table,
    text_or_empty,
)
from whatif.operators.partitioning import lookup_join, split_by_bloom_filter
from whatif.sources.scratch import materialize

# Matches any whitespace run except a single space, the common case that needs no replacement.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"

_COLLISION_MESSAGE = "different texts have the same digest"


def normalised_text() -> Column:
    """Collapse each run of ASCII whitespace in ``text`` to one space, treating null as empty."""
    return F.regexp_replace(text_or_empty(), _IRREGULAR_WHITESPACE_PATTERN, " ")


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


@dataclass(frozen=True)
class MergeSettings:
    """Tree merge options. ``fan_in`` is the number of runs merged at a time.

    Disabling ``compare_texts`` avoids shuffling text but leaves collision detection to checksums.
    """

    fan_in: int = 8
    digest: Callable[[Column], Column] = sha256
    compare_texts: bool = True

    def __post_init__(self):
        if self.fan_in < 2:
            raise ValueError("a merge needs at least two runs")


def _witness(text: Column) -> Column:
    return F.struct(
        F.octet_length(text).alias("n_bytes"), F.xxhash64(text).alias("hash")
    )


def _merge(entries: DataFrame) -> DataFrame:
    """Aggregate each run and range to one entry per digest, failing on a checksum mismatch."""
    checksum = F.when(F.min("witness") == F.max("witness"), F.min("witness"))
    return entries.groupBy("run", "range", "digest").agg(
        F.min("keeper").alias("keeper"),
        F.sum("group_size").alias("group_size"),
        checksum.otherwise(F.raise_error(_COLLISION_MESSAGE)).alias("witness"),
    )


def _tree_merge_digests(digests: DataFrame, fan_in: int) -> DataFrame:
    """Merge all runs into one entry per digest, with its smallest key and row count."""
    leaves = digests.withColumns(
        {"range": F.substring("digest", 1, 2), "group_size": F.lit(1)}
    )
    runs = _merge(leaves.withColumnRenamed("key", "keeper"))
    max_run_id = digests.agg(F.max("run")).first()[0] or 0
    span = 1
    while span <= max_run_id:
        span *= fan_in
        parent_run = F.col("run") - F.col("run") % span
        runs = _merge(runs.withColumn("run", parent_run).repartition("run", "range"))
    return runs.drop("run", "range")


def _check_digest_collisions(texts: DataFrame, duplicate_digests: DataFrame) -> None:
    """Raise ``ValueError`` if different texts share a digest."""
    candidates, _ = split_by_bloom_filter(texts, duplicate_digests, "digest")
    compared = candidates.groupBy("digest").agg(
        (F.min("text") != F.max("text")).alias("differ")
    )
    if not compared.filter("differ").isEmpty():
        raise ValueError(_COLLISION_MESSAGE)


def _assign_canonical_keys(docs: DataFrame, settings: MergeSettings) -> DataFrame:
    """Return each row's ``key`` and ``digest`` with its duplicate group's smallest key and size."""
    texts = docs.select(document_key(), normalised_text().alias("text"))
    texts = texts.withColumn("digest", settings.digest(F.col("text")))
    checksum = _witness(F.col("text")).alias("witness")
    run_id = F.spark_partition_id().alias("run")
    digests = materialize(texts.select("key", "digest", checksum, run_id))
    groups = materialize(_tree_merge_digests(digests, settings.fan_in)).drop("witness")
    if settings.compare_texts:
        _check_digest_collisions(texts, groups.filter(F.col("group_size") > 1))
    return lookup_join(digests.select("key", "digest"), groups, ["digest"])


def exact_duplicate_groups(
    docs: DataFrame, settings: MergeSettings = MergeSettings()
) -> DataFrame:
    """Group documents (``doc_id``, ``text``) whose texts are identical after collapsing whitespace.

    For each input row, returns ``doc_id``, ``keep_id`` (the group's smallest id), ``group_size``,
    ``kept`` and the binary ``digest`` of the full normalised text, regardless of length. A digest
    collision raises an error rather than merging different texts.

    Null text is treated as empty. A null id is kept only if its group has no non-null id. Duplicate
    rows are counted and returned individually, so every row with the group's smallest id is marked
    ``kept``. Empty input yields no rows. Other columns are ignored.
    """
    doc_id = F.col("key.doc_id")
    keep_id = F.col("keeper.doc_id")
    is_canonical = doc_id.eqNullSafe(keep_id).alias("kept")
    groups = _assign_canonical_keys(docs, settings)
    return groups.select(
        doc_id, keep_id.alias("keep_id"), "group_size", is_canonical, "digest"
    )


def drop_exact_duplicates(
    docs: DataFrame, settings: MergeSettings = MergeSettings()
) -> DataFrame:
    """Return one ``kept`` row per ``exact_duplicate_groups`` group, with all columns unchanged."""
    return deduplicate_by_group(docs, _assign_canonical_keys(docs, settings))


def group_equal_documents(spark: SparkSession, data: str) -> DataFrame:
    """Map each row of ``documents`` to the canonical document of its exact-duplicate group."""
    groups = exact_duplicate_groups(read_table(spark, data, "documents"))
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    doc_id IS NOT DISTINCT FROM min(doc_id) OVER equal AS kept, sha256(normalised) AS text_sha256
FROM (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normalised
    FROM documents)
WINDOW equal AS (PARTITION BY normalised)
"""
