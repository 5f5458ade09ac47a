"""Run streaming queries, checkpointing their progress and state between runs."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from whatif.sources.scratch import materialize, scratch_scope

# Data can be arbitrarily late, so state never expires. RocksDB keeps it on disk, off the JVM heap.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a file-based streaming query.

    ``files_per_batch`` limits the micro-batch size. If ``poll_seconds`` is set, the job keeps
    polling for new files at that interval. Otherwise it processes the available files and stops.
    """

    files_per_batch: int | None = None
    poll_seconds: int | None = None


AVAILABLE_NOW = TriggerConfig()


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. A query copies them at startup."""
    unset_keys = [
        key for key in _STATE_STORE_CONFIG if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_CONFIG[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_stream(
    stream_df: DataFrame,
    checkpoint_path: str,
    process_batch: Callable[[DataFrame, int], None],
    pace: TriggerConfig,
) -> None:
    """Run a stream in update mode, passing each micro-batch and its ID to ``process_batch``.

    After a crash, Spark replays the last batch with the same ID, so ``process_batch`` must be
    idempotent and overwrite its output for that ID. It can safely read the batch multiple times.
    """
    spark = stream_df.sparkSession

    def materialize_and_process(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            # Evaluating a stateful batch updates the state store, so evaluate it exactly once.
            process_batch(materialize(batch_df, spark=spark), batch_id)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        materialize_and_process
    )
    if pace.poll_seconds:
        writer = writer.trigger(processingTime=f"{pace.poll_seconds} seconds")
    else:
        writer = writer.trigger(availableNow=True)
    with _state_store_defaults(spark):
        query = writer.start(checkpointLocation=checkpoint_path)
    try:
        query.awaitTermination()
    finally:
        query.stop()
