"""Storage for job outputs."""

import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whatif.sources.filesystem import glob_paths
from whatif.sources.scratch import scratch_folder

log = logging.getLogger(__name__)


def write_json_document(spark: SparkSession, path: str, document: dict) -> None:
    """Write a small dict of settings or metrics as a single JSON line in its own directory."""
    json_df = spark.range(1, numPartitions=1).select(
        F.lit(json.dumps(document)).alias("value")
    )
    json_df.write.mode("overwrite").text(path)


def read_json_document(spark: SparkSession, path: str) -> dict | None:
    """Read the output of ``write_json_document``, or return None if no write has completed."""
    if not glob_paths(spark, f"{path}/_SUCCESS"):
        return None
    return json.loads(spark.read.text(path).first().value)


class Outputs:
    """The named outputs of a job, each stored in its own subdirectory of ``folder``.

    Writing to an existing name overwrites only that output. Methods that write a DataFrame return
    one backed by the written files, so downstream steps avoid recomputing it.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            scratch_folder(spark) if folder is None else str(folder).rstrip("/")
        )
        if not self.folder:
            raise ValueError("the output folder cannot be empty or the root folder")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` as Parquet, partitioned by the ``partition_by`` columns."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(*partition_by).parquet(self.path(name))
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.path(name))
            .select(df.columns)
        )

    def json_lines(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as UTF-8 JSON Lines, omitting null fields."""
        df.write.json(self.path(name), mode="overwrite", ignoreNullFields=True)
        return self.spark.read.json(self.path(name), schema=df.schema, mode="FAILFAST")

    def report(self, name: str, metrics: dict) -> None:
        """Log run metrics and write them as JSON."""
        log.info("%s: %s", name, metrics)
        write_json_document(self.spark, self.path(name), metrics)

    def pin(self, name: str, settings: dict, kind: str = "settings") -> None:
        """Save a resumable job's settings on the first run, and raise if they differ on resume."""
        saved_settings = read_json_document(self.spark, self.path(name))
        if saved_settings is None:
            write_json_document(self.spark, self.path(name), settings)
        elif saved_settings != settings:
            raise ValueError(
                f"{self.folder} holds work that was started with other {kind} ({saved_settings});"
                " use those or another output folder"
            )
