"""File-based tables that are written incrementally, one directory per batch ID.

A batch is committed once Spark writes its ``_SUCCESS`` marker, and reusing a batch ID overwrites
that batch. Writes are therefore idempotent: a job that fails midway and replays its last batch
neither loses nor duplicates rows. Each table supports only one writer at a time.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from whatif.sources.filesystem import hadoop_path, glob_paths
from whatif.sources.literals import literal_table

TOMBSTONE_COLUMN = "is_removed"
_BUCKET_COLUMN = "bucket"

# Maximum number of change batches that a keyed table merges into its latest snapshot on read.
BATCHES_PER_SNAPSHOT = 32


class AppendTable:
    """An append table, read as the union of its committed batches.

    Each batch is partitioned by the ``partition_by`` columns to allow partition pruning.
    ``write_options`` are passed to the DataFrameWriter. Compression may differ between batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        write_options: Mapping[str, str | int] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.file_format = file_format
        self.partition_by = list(partition_by)
        self.write_options = dict(write_options or {})
        self._written: set[int] = set()

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        markers = glob_paths(self.spark, f"{self.path}/batch=*/_SUCCESS")
        return sorted(
            int(marker.split("/")[-2].removeprefix("batch=")) for marker in markers
        )

    def next_batch(self) -> int:
        return max(self.batches(), default=-1) + 1

    def write(self, df: DataFrame, batch: int) -> None:
        df = df.select(self.schema.names)
        if self.partition_by:
            # Rebalance to avoid small files while still splitting large partitions across tasks.
            df = df.hint("rebalance", *self.partition_by)
        writer = df.write.format(self.file_format).partitionBy(*self.partition_by)
        writer = writer.options(**self.write_options)
        writer.save(
            f"{self.path}/batch={batch}",
            mode="overwrite",
            partitionOverwriteMode="static",
        )
        self._written.add(batch)

    def retire(self, before: int) -> None:
        """Delete batches with an ID below ``before``, but only those written by this instance."""
        for batch in sorted(n for n in self._written if n < before):
            fs, batch_path = hadoop_path(self.spark, f"{self.path}/batch={batch}")
            fs.delete(batch_path, True)
            self._written.remove(batch)

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, with the batch ID in a ``batch`` column."""
        schema = StructType([*self.schema, StructField("batch", LongType())])
        if not batch_ids:
            return literal_table(self.spark, [], schema)
        reader = self.spark.read.format(self.file_format).schema(schema)
        batch_paths = [f"{self.path}/batch={n}" for n in batch_ids]
        return reader.load(batch_paths, basePath=self.path).select(schema.names)

    def read(self) -> DataFrame:
        return self.read_batches(self.batches()).drop("batch")


@dataclass(frozen=True)
class BucketSpec:
    """Hash bucketing on a single key column. Must not change once the table exists."""

    column: str
    count: int

    def number(self) -> Column:
        return F.pmod(F.hash(self.column), F.lit(self.count))

    def touched_by(self, df: DataFrame) -> list[int]:
        """Return the distinct bucket IDs of the rows in ``df``."""
        return [bucket for (bucket,) in df.select(self.number()).distinct().collect()]


class KeyedTable:
    """A merge-on-read table with one row per key, supporting upserts and deletes.

    An upsert writes only the changed rows. Reads merge the changes into the latest snapshot, and
    accumulated changes are periodically compacted into a new snapshot. Key matching is null-safe.

    To bound storage for long-running streams, a run deletes its own batches that predate the last
    ``keep_snapshots`` snapshots. Batches written by earlier runs are not deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        buckets: BucketSpec | None = None,
        keep_snapshots: int = 3,
    ):
        if keep_snapshots < 2:
            raise ValueError("repeating the latest batch needs the snapshot before it")
        self.keys = list(keys)
        self.columns = schema.names
        self.buckets = buckets
        self.keep_snapshots = keep_snapshots
        partition_cols = [_BUCKET_COLUMN] if buckets else []
        snapshot_schema = StructType(
            [*schema, *[StructField(n, IntegerType()) for n in partition_cols]]
        )
        change_schema = StructType(
            [*snapshot_schema, StructField(TOMBSTONE_COLUMN, BooleanType())]
        )
        self._changes = AppendTable(
            spark, f"{path}/changes", change_schema, partition_by=partition_cols
        )
        self._snapshots = AppendTable(
            spark, f"{path}/snapshots", snapshot_schema, partition_by=partition_cols
        )

    def exists(self) -> bool:
        return bool(self._snapshots.batches())

    def next_batch(self) -> int:
        return max(self._changes.next_batch(), self._snapshots.next_batch())

    def upsert(self, df: DataFrame, batch: int | None = None) -> None:
        """Upsert ``df`` as a new batch, or overwrite the latest batch. Keys must be unique.

        A row whose optional ``is_removed`` column is true is a tombstone and deletes its key.
        """
        latest_batch = self.next_batch() - 1
        batch = latest_batch + 1 if batch is None else batch
        if batch < latest_batch:
            raise ValueError(
                f"batch {batch} cannot be written, as batch {latest_batch} builds on it"
            )
        if TOMBSTONE_COLUMN not in df.columns:
            df = df.withColumn(TOMBSTONE_COLUMN, F.lit(False))
        if self.buckets:
            df = df.withColumn(_BUCKET_COLUMN, self.buckets.number())
        snapshot_ids, change_ids = self._parts(before=batch)
        if not snapshot_ids:
            self._snapshots.write(df.filter(~F.col(TOMBSTONE_COLUMN)), batch)
            return
        self._changes.write(df, batch)
        if len(change_ids) + 1 >= BATCHES_PER_SNAPSHOT:
            self._snapshots.write(
                self._merge(snapshot_ids, [*change_ids, batch]), batch
            )
            oldest_retained = self._snapshots.batches()[-self.keep_snapshots :][0]
            self._snapshots.retire(before=oldest_retained)
            self._changes.retire(before=oldest_retained)

    def read(
        self, before: int | None = None, buckets: Sequence[int] | None = None
    ) -> DataFrame:
        """Read the current rows, or those before a recent batch, optionally filtered by bucket."""
        snapshot_ids = self._snapshots.batches()
        needs_retention_check = (
            len(snapshot_ids) >= self.keep_snapshots and before is not None
        )
        if needs_retention_check and before <= snapshot_ids[-self.keep_snapshots]:
            raise ValueError(f"the rows before batch {before} are no longer kept")
        return self._merge(*self._parts(before), buckets).select(self.columns)

    def _parts(self, before: int | None) -> tuple[list[int], list[int]]:
        """Return the batch IDs of the latest snapshot, if any, and of the changes after it."""
        end = float("inf") if before is None else before
        snapshot_ids = [n for n in self._snapshots.batches() if n < end][-1:]
        start = max(snapshot_ids, default=-1)
        return snapshot_ids, [n for n in self._changes.batches() if start < n < end]

    def _merge(
        self,
        snapshot_ids: list[int],
        change_ids: list[int],
        buckets: Sequence[int] | None = None,
    ) -> DataFrame:
        bucket_filter = (
            F.lit(True)
            if buckets is None
            else F.col(_BUCKET_COLUMN).isin(list(buckets))
        )
        snapshot_df = (
            self._snapshots.read_batches(snapshot_ids)
            .filter(bucket_filter)
            .drop("batch")
        )
        if not change_ids:
            return snapshot_df
        value_cols = [name for name in snapshot_df.columns if name not in self.keys]
        latest_changes_df = (
            self._changes.read_batches(change_ids)
            .filter(bucket_filter)
            .groupBy(self.keys)
            .agg(
                F.max_by(F.struct(*value_cols, TOMBSTONE_COLUMN), "batch").alias(
                    "latest"
                )
            )
            .select(*self.keys, "latest.*")
        )
        join_condition = [
            snapshot_df[key].eqNullSafe(latest_changes_df[key]) for key in self.keys
        ]
        unchanged_df = snapshot_df.join(latest_changes_df, join_condition, "left_anti")
        return unchanged_df.unionByName(
            latest_changes_df.filter(~F.col(TOMBSTONE_COLUMN)).select(
                snapshot_df.columns
            )
        )
