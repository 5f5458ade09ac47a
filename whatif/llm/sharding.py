"""Assign records to weighted shards using rendezvous hashing.

Each shard is scored by hashing the record key with the shard index, and the record goes to the
highest-scoring shard (Thaler and Ravishankar, 1998; weighting from Schindelhauer and Schomaker,
2005). Scores are independent, so adding a shard only moves records into it, and retiring a shard
only moves records out of it. The implementation uses only built-in DataFrame functions.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from whatif.llm.corpus import read_table, text_or_empty
from whatif.sources.literals import literal_array
from whatif.sources.scratch import materialize

EIGHT_EQUAL_SHARDS = (1.0,) * 8

# Rows are numbered within hash ranges so that no task has to sort a whole shard. Capping the range
# count at this value (or two per shard, if larger) also bounds the broadcast range table.
_N_SORT_RANGES = 1 << 15

# A range above this row count and far above the average contains a hot key and is split further.
MIN_CROWDED_ROWS = 10_000

_RANGE_COLUMNS = ("shard", "range")
_SORT_COLUMNS = ("order", "content")


def rendezvous_shard(key: Column, weights: Sequence[float], seed: int = 0) -> Column:
    """Return the shard for ``key`` as an index into ``weights``. A weight of 0 retires a shard.

    Keys are distributed in proportion to the weights. They are hashed as strings, so integer
    width does not affect the result. Null is a valid key.
    """
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "shard weights must be finite and not negative, and one must be positive"
        )

    def compute_score(weight: Column, shard: Column) -> Column:
        hash_bits = F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), key.cast("string"), shard), 12
        )
        return weight / -F.log((hash_bits + 0.5) / float(1 << 52))

    scores = F.transform(
        literal_array(map(float, weights), "double"),
        lambda weight, shard: F.struct(
            compute_score(weight, shard), shard.alias("shard")
        ),
    )
    return F.coalesce(F.array_max(scores)["shard"], F.lit(0))


def _compute_row_offsets(
    df: DataFrame, group_cols: Sequence[str], bucket_col: str
) -> DataFrame:
    """Return each bucket's row ``count`` and its starting offset (``before``) within its group."""
    running_count = F.sum("count").over(
        Window.partitionBy(*group_cols).orderBy(bucket_col)
    )
    return (
        df.groupBy(*group_cols, bucket_col)
        .count()
        .withColumn("before", running_count - F.col("count"))
    )


def _in_parts(crowded: DataFrame) -> DataFrame:
    """Split skewed ranges into ordered partitions, even across duplicates, and adjust offsets."""
    split_df = crowded.repartitionByRange(
        *_RANGE_COLUMNS, *_SORT_COLUMNS, F.spark_partition_id()
    )
    split_df = materialize(split_df.withColumn("part", F.spark_partition_id()))
    offsets_df = _compute_row_offsets(split_df, _RANGE_COLUMNS, "part").select(
        *_RANGE_COLUMNS, "part", F.col("before").alias("shift")
    )
    joined_df = split_df.join(offsets_df, [*_RANGE_COLUMNS, "part"])
    return joined_df.withColumn("before", F.col("before") + F.col("shift")).drop(
        "shift"
    )


def assign_shards(
    df: DataFrame,
    weights: Sequence[float] = EIGHT_EQUAL_SHARDS,
    key: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Slots follow a seeded pseudorandom ordering of the keys. Rows with the same key, including
    null, share a shard and get consecutive slots, ordered only by their content. Hot keys are
    numbered across multiple tasks. Empty input produces empty output. Existing ``shard`` and
    ``slot`` columns are overwritten; all others pass through, including null, empty and long text.
    """
    shard = rendezvous_shard(F.col(key), weights, seed)
    range_bits = max((_N_SORT_RANGES // len(weights)).bit_length() - 1, 1)
    sort_key = F.xxhash64(F.col(key).cast("string"), F.lit(seed))
    hashable_cols = [
        F.col("row")[name] for name, dtype in df.dtypes if "map<" not in dtype
    ]
    assigned_df = df.select(
        F.struct("*").alias("row"),
        shard.alias("shard"),
        F.shiftright(sort_key, 64 - range_bits).alias("range"),
        sort_key.alias("order"),
        F.lit(0).alias("part"),
    ).withColumn("content", F.xxhash64(*hashable_cols))

    avg_range_size = F.sum("count").over(Window.partitionBy("shard")) / (
        1 << range_bits
    )
    is_skewed = F.col("count") > F.greatest(8 * avg_range_size, F.lit(MIN_CROWDED_ROWS))
    ranges_df = materialize(
        _compute_row_offsets(assigned_df, ["shard"], "range").withColumn(
            "is_crowded", is_skewed
        )
    )
    assigned_df = assigned_df.join(F.broadcast(ranges_df), list(_RANGE_COLUMNS))
    if not ranges_df.filter("is_crowded").isEmpty():
        assigned_df = assigned_df.filter("NOT is_crowded").unionByName(
            _in_parts(assigned_df.filter("is_crowded"))
        )

    row_number = F.row_number().over(
        Window.partitionBy(*_RANGE_COLUMNS, "part").orderBy(*_SORT_COLUMNS)
    )
    row = (
        F.col("row").withField("shard", F.col("shard")).withField("slot", F.col("slot"))
    )
    numbered_df = assigned_df.withColumn("slot", F.col("before") + row_number - 1)
    return numbered_df.select(row.alias("row")).select("row.*")


def write_shards(
    sharded_df: DataFrame, output_dir: str, rows_per_file: int = 100_000
) -> None:
    """Write ``assign_shards`` output to a new directory as ``shard=N/block=M`` Parquet partitions.

    Each block holds ``rows_per_file`` consecutive slots in order, so a shard is written in parallel.
    """
    blocks_df = sharded_df.withColumn("block", F.floor(F.col("slot") / rows_per_file))
    sorted_df = blocks_df.repartition("shard", "block").sortWithinPartitions(
        "shard", "block", "slot"
    )
    sorted_df.write.partitionBy("shard", "block").parquet(output_dir)


def shard_documents(
    spark: SparkSession, data: str, weights: Sequence[float] = EIGHT_EQUAL_SHARDS
) -> DataFrame:
    """Assign a shard and slot to every row of the ``documents`` table.

    ``grown_shard`` is the shard the row would get after adding one shard of average weight.
    ``size`` is the text's UTF-8 byte length plus one separator byte; null text counts as empty.
    """
    text_bytes = text_or_empty().cast("binary")
    records_df = read_table(spark, data, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("bigint") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    scale_out_shard = rendezvous_shard(
        F.col("doc_id"), [*weights, sum(weights) / len(weights)]
    )
    return assign_shards(records_df, weights).withColumn("grown_shard", scale_out_shard)
