"""Batch and streaming readers for a job's input tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from whatif.schema import REGISTER_COLUMNS, TABLE_SCHEMAS, require_columns, table_schema
from whatif.sources.filesystem import is_file


def file_stream(spark: SparkSession, files_per_batch: int | None) -> DataStreamReader:
    """Return a stream reader that picks up every new file, regardless of modification time."""
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


class Tables:
    """Named input tables, read from ``<folder>/<name>.parquet`` unless overridden by a DataFrame.

    Overrides let any job read its history from CSV files or its register from a database::

        Tables(spark, folder, outcome_history=read_history_csv(spark, exports))
        Tables(spark, folder, **read_register(database))

    Files are read with their declared schema. Declared columns missing from the files are omitted,
    so only jobs that need such a column fail, with an error that names it.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **overrides: DataFrame
    ):
        if unknown_tables := sorted(set(overrides) - set(TABLE_SCHEMAS)):
            raise ValueError(f"unknown tables: {', '.join(unknown_tables)}")
        self.spark = spark
        self.folder = folder
        self._frames = overrides
        self._schemas: dict[str, StructType] = {}

    @classmethod
    def of(cls, spark: SparkSession, data: Data) -> Tables:
        """Convert a job's ``data`` argument to a ``Tables`` instance."""
        return data if isinstance(data, Tables) else cls(spark, str(data))

    def replace(self, **overrides: DataFrame) -> Tables:
        """Return a copy with the given tables overridden."""
        new_tables = Tables(self.spark, self.folder, **self._frames | overrides)
        new_tables._schemas = self._schemas
        return new_tables

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._frames:
            return self._frames[name]
        return self.spark.read.schema(self._schema(name)).parquet(self._path(name))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a streaming DataFrame that picks up new files."""
        if name in self._frames:
            if not self._frames[name].isStreaming:
                raise ValueError(
                    f"table {name} must be a streaming DataFrame for this job"
                )
            return self._frames[name]
        path = self._path(name)
        if is_file(self.spark, path):
            # The file source requires a directory or a glob, so match a single file with a glob.
            path = f"{self.folder}/{{{name}.parquet}}"
        return (
            file_stream(self.spark, files_per_batch)
            .schema(self._schema(name))
            .parquet(path)
        )

    def check_register(self) -> None:
        """Raise if a register column required for candidates is missing or has the wrong type."""
        for name, columns in REGISTER_COLUMNS.items():
            override_df = self._frames.get(name)
            df = (
                self.spark.read.parquet(self._path(name))
                if override_df is None
                else override_df
            )
            require_columns(name, df.schema, table_schema(name, columns))

    def _schema(self, name: str) -> StructType:
        """Return the declared fields present in a table's files, or all if it has no files yet."""
        if name not in self._schemas:
            try:
                file_columns = self.spark.read.parquet(self._path(name)).columns
            except AnalysisException as error:
                if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                    raise
                return TABLE_SCHEMAS[name]
            self._schemas[name] = StructType(
                [f for f in TABLE_SCHEMAS[name] if f.name in file_columns]
            )
        return self._schemas[name]

    def _path(self, name: str) -> str:
        if self.folder is None:
            raise ValueError(
                f"table {name} was not given, and there is no folder to read it from"
            )
        return f"{self.folder}/{name}.parquet"


Data = str | Tables
