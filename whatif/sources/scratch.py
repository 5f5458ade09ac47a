"""Scratch space in the cluster's shared checkpoint directory.

Intermediate results are written there as Parquet. This truncates their lineage, protects them from
executor loss, and gives the optimizer accurate size statistics.
"""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from whatif.sources.filesystem import hadoop_path

_scoped_scratch_folders: ContextVar[list[str] | None] = ContextVar(
    "scratch_folders", default=None
)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="whatif-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Return a new, unique scratch directory path."""
    path = f"{_get_checkpoint_dir(spark).rstrip('/')}/whatif-{uuid.uuid4().hex}"
    if (scoped_paths := _scoped_scratch_folders.get()) is not None:
        scoped_paths.append(path)
    return path


def materialize(
    df: DataFrame, partition_by: Sequence[str] = (), spark: SparkSession | None = None
) -> DataFrame:
    """Write ``df`` to scratch space and read it back, so that it is computed only once.

    Use this for results that are reused or built iteratively. Filters on the ``partition_by``
    columns benefit from partition pruning. The result is bound to ``spark``, which defaults to the
    session of ``df``.
    """
    spark = spark or df.sparkSession
    path = scratch_folder(spark)
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_if_needed(df: DataFrame) -> DataFrame:
    """Materialize ``df`` unless its plan is only projections and filters over a Parquet scan."""
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    is_parquet_scan = (
        plan.nodeName() == "LogicalRelation" and plan.relation().toString() == "parquet"
    )
    return df if is_parquet_scan else materialize(df)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created directly in this scope on exit.

    DataFrames backed by those directories must not be used afterwards.
    """
    scoped_paths: list[str] = []
    token = _scoped_scratch_folders.set(scoped_paths)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for path in scoped_paths:
            fs, jvm_path = hadoop_path(spark, path)
            fs.delete(jvm_path, True)
