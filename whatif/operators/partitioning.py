"""Partitioning and join utilities for skewed data.

The register has a catch-all subject and collective cases, and any category can dominate. Sums and
counts tolerate this skew because Spark partially aggregates before the shuffle. Joins do not.
"""

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from whatif.operators.counting import frequent_values

_SALT = "_salt"

# Caps both the number of hot keys and the number of salt buckets per key.
_MAX_SALTS = 1000

# Minimum input size that justifies a separate task.
_MIN_TASK_BYTES = 4096

# Target rows per bucket in a many-to-many join. A bucket pair yields at most about this squared.
_STRIP_ROWS = 1000

# Maximum number of 64-bit words in a Bloom filter, which caps the broadcast size at 16 MB.
_MAX_BITMAP_WORDS = 1 << 20
_BITS_PER_KEY = 16


def _sql_settings(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()


def _input_bytes(df: DataFrame) -> int:
    """Return the total size of the plan's leaf relations, which is very large if unknown to Spark.

    Spark's own estimate for a join is the product of its input sizes, which is not useful here.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def is_small(df: DataFrame) -> bool:
    """Return whether the total input size of ``df`` is within the session's broadcast threshold."""
    return _input_bytes(df) <= _sql_settings(df).autoBroadcastJoinThreshold()


def repartition_for_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small DataFrame across the cluster before expensive per-row work.

    Spark sizes tasks by their input bytes, which leaves cores idle if rows are then exploded or
    scored. A DataFrame with enough input for every core is returned unchanged, without a shuffle.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = _input_bytes(df)
    if size_bytes >= cores * _sql_settings(df).filesMaxPartitionBytes():
        return df
    return df.repartition(min(cores, 1 + size_bytes // _MIN_TASK_BYTES), *keys)


def _key_hash(keys: Sequence[str]) -> Column:
    # Cast to string first, since equal integers of different widths have different hashes.
    return F.xxhash64(*[F.col(key).cast("string") for key in keys])


class KeySkewProfile:
    """The hot keys of a DataFrame (those exceeding one task's share of rows) for several joins.

    They are computed lazily, in a single pass, when the first join needs them.
    """

    def __init__(self, df: DataFrame, *join_keys: Sequence[str]):
        self.tasks = min(max(_sql_settings(df).numShufflePartitions(), 16), _MAX_SALTS)
        self._rows = df
        self._names = {tuple(keys): f"key_{n}" for n, keys in enumerate(join_keys)}

    @cached_property
    def _frequent(self) -> list[Row]:
        hashes = self._rows.select(
            [_key_hash(keys).alias(n) for keys, n in self._names.items()]
        )
        return frequent_values(hashes, hashes.columns, 1 / self.tasks).collect()

    def hot_shares(self, keys: Sequence[str]) -> dict[int, float]:
        """Map each hot key's hash to its approximate fraction of the rows."""
        hot_keys = [
            row for row in self._frequent if row.column_name == self._names[tuple(keys)]
        ]
        return {row.value: row.approx_rows / row.total_rows for row in hot_keys}


SkewSource = DataFrame | KeySkewProfile | None


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    keys_as_in: SkewSource = None,
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with few rows per key.

    The lookup table must have no more rows than its source tables. If those fit within the
    broadcast threshold, it is broadcast. Otherwise a first pass detects hot keys, which exceed one
    task's share of the rows. Their rows are salted across tasks and the matching lookup rows are
    replicated for each salt; all other keys join as usual.

    ``keys_as_in`` is a DataFrame with a similar key distribution to ``df`` that is cheaper to scan,
    or a skew profile shared by several joins. The result does not depend on which keys are salted.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the copied lookup rows")
    join_keys = list(join_keys)
    if is_small(lookup):
        return df.join(F.broadcast(lookup), join_keys, how)

    profile = df if keys_as_in is None else keys_as_in
    if not isinstance(profile, KeySkewProfile):
        profile = KeySkewProfile(profile, join_keys)
    hot_key_shares = profile.hot_shares(join_keys)
    if not hot_key_shares:
        return df.join(lookup, join_keys, how)

    n_salts = min(
        math.ceil(8 * profile.tasks * max(hot_key_shares.values())), _MAX_SALTS
    )
    is_hot = _key_hash(join_keys).isin(list(hot_key_shares))
    # The salt must be deterministic across task retries, so it is not random and does not depend on
    # row order. The partition id spreads out exact duplicates.
    hashable_cols = [name for name, dtype in df.dtypes if "map<" not in dtype]
    salt = F.pmod(F.hash(F.spark_partition_id(), *hashable_cols), F.lit(n_salts))
    all_salts = F.sequence(F.lit(0), F.when(is_hot, n_salts - 1).otherwise(0))
    salted = df.withColumn(_SALT, F.when(is_hot, salt).otherwise(0))
    replicated = lookup.withColumn(_SALT, F.explode(all_salts))
    return salted.join(replicated, [*join_keys, _SALT], how).drop(_SALT)


def split_by_bloom_filter(
    df: DataFrame, lookup: DataFrame, key: str | Column
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into possible matches in ``lookup`` and definite misses.

    Keys are tested against a Bloom filter of bounded size. Saturating it only adds false positives
    to the first DataFrame. ``lookup`` is read more than once, so it should be materialized. The key
    must have the same type in both tables.
    """
    n_words = min(
        1 << (lookup.count() * _BITS_PER_KEY // 64).bit_length(), _MAX_BITMAP_WORDS
    )
    key_hash = F.xxhash64(key)
    one = F.lit(1).cast("bigint")
    word_idx = F.shiftright(key_hash, 32).bitwiseAND(n_words - 1)
    # Each key sets three bits in a single word.
    offsets = [
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    ]
    bit1, bit2, bit3 = (F.call_function("shiftleft", one, offset) for offset in offsets)
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bitmap = F.broadcast(
        lookup.groupBy(word_idx.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    might_contain = (word_idx == F.col("_word")) & (
        mask.bitwiseAND(F.bitwise_not("_bits")) == 0
    )
    return df.join(bitmap, might_contain, "left_semi"), df.join(
        bitmap, might_contain, "left_anti"
    )


def many_to_many_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join two deduplicated DataFrames whose join key may be skewed on both sides.

    This is a fragment-and-replicate join: a key's rows are hashed into buckets on each side, and
    every bucket pair is joined separately. Most keys have one pair; a hot key spans many tasks.
    """
    tagged_keys = left.select(key, F.lit(True).alias("is_left")).union(
        right.select(key, F.lit(False))
    )
    bucket_counts = tagged_keys.groupBy(key).agg(
        F.ceil(F.count_if("is_left") / _STRIP_ROWS).alias("_left_strips"),
        F.ceil(F.count_if(~F.col("is_left")) / _STRIP_ROWS).alias("_right_strips"),
    )
    bucket_counts = bucket_counts.filter(F.least("_left_strips", "_right_strips") > 0)
    join_keys = [key, "_left", "_right"]

    def replicate(df: DataFrame, side: str, other_side: str) -> DataFrame:
        replicated = lookup_join(df, bucket_counts, [key]).select(
            *df.columns,
            F.pmod(F.xxhash64(*df.columns), F.col(f"{side}_strips")).alias(side),
            F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_strips") - 1)).alias(
                other_side
            ),
        )
        return replicated.repartition(
            _sql_settings(df).numShufflePartitions(), *join_keys
        )

    joined = replicate(left, "_left", "_right").join(
        replicate(right, "_right", "_left"), join_keys
    )
    return joined.drop("_left", "_right")
