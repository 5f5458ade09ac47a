"""Shared corpus helpers: table reads, tokenization, and joins that minimize shuffling of text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from whatif.operators.partitioning import is_small, lookup_join, split_by_bloom_filter
from whatif.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read the table ``NAME.parquet`` from a directory on any file system Spark supports."""
    return spark.read.parquet(f"{directory}/{name}.parquet")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, for work that is costly per shuffled byte."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def valid_utf8_text(column: str = "text") -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 replaced by U+FFFD, for use in Python code."""
    return F.make_valid_utf8(text_or_empty(column))


def document_key() -> Column:
    """Build a composite ``key`` that identifies a document even if ``doc_id`` is null or reused.

    Keys sort by id, nulls last. Rows with the same id and text are one document and share a key.
    """
    doc_id = F.col("doc_id")
    return F.struct(
        doc_id.isNull().alias("no_id"),
        doc_id,
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ).alias("key")


def wrap_with_key(docs_df: DataFrame) -> DataFrame:
    """Add each document's ``key``, nesting its columns in ``row`` to avoid name collisions."""
    return docs_df.select(document_key(), F.struct("*").alias("row"))


def prefiltered_join(
    df: DataFrame,
    lookup_df: DataFrame,
    how: str = "inner",
    key: str = "key",
    keys_as_in: DataFrame | None = None,
) -> DataFrame:
    """Join wide rows to a materialized lookup table that matches only some of them.

    Only rows that may have a match are shuffled. If many distinct rows can share a join key, pass
    a narrow DataFrame of their keys as ``keys_as_in`` to salt the hot keys. Exact duplicate rows
    are left to Spark's own skew join optimization.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join needs all rows in one shuffle")
    if is_small(lookup_df):
        return df.join(F.broadcast(lookup_df), key, how)
    candidates_df, unmatched_df = split_by_bloom_filter(df, lookup_df, key)
    if keys_as_in is None:
        joined_df = candidates_df.join(lookup_df, key, how)
    else:
        joined_df = lookup_join(candidates_df, lookup_df, [key], how, keys_as_in)
    if how in ("inner", "left_semi"):
        return joined_df
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)


def fetch_texts(docs_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Join document ``text`` onto a materialized table of keys, deduplicating documents by key."""
    # Materialized keys have nullable fields. An implicit cast in the join would add a shuffle.
    key = document_key().cast(keys_df.schema["key"].dataType).alias("key")
    texts_df = docs_df.select(key, text_or_empty().alias("text"))
    candidates_df, _ = split_by_bloom_filter(texts_df, keys_df, "key")
    return candidates_df.dropDuplicates(["key"]).join(keys_df, "key")


def deduplicate_by_group(docs_df: DataFrame, assignments_df: DataFrame) -> DataFrame:
    """Keep one row per canonical document. ``assignments_df`` has a ``key, keeper`` per input row."""
    key_stats_df = assignments_df.groupBy("key").agg(
        F.bool_and(F.col("key") == F.col("keeper")).alias("stays"),
        F.count("*").alias("n_rows"),
    )
    duplicate_keys_df = materialize(
        key_stats_df.filter(~F.col("stays") | (F.col("n_rows") > 1))
    )
    repeated_canonical_df = prefiltered_join(
        wrap_with_key(docs_df), duplicate_keys_df.filter("stays"), "left_semi"
    )
    deduped_df = repeated_canonical_df.groupBy("key").agg(
        F.min_by("row", F.to_json("row")).alias("row")
    )
    return (
        prefiltered_join(wrap_with_key(docs_df), duplicate_keys_df, "left_anti")
        .unionByName(deduped_df)
        .select("row.*")
    )
