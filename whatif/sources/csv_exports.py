"""Readers for CSV exports of historical outcomes."""

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from whatif.functions.dates import parse_any_date
from whatif.functions.text import parse_integer
from whatif.schema import DATE, MODEL_SCHEMA, STRING, require_columns, struct_of
from whatif.sources.tables import file_stream

# The file paths of a micro-batch are collected to the driver, so batch size is always capped.
_MAX_FILES_PER_BATCH = 10_000

_CORRUPT_RECORD_COLUMN = "_damaged_record"


def read_csv(
    spark: SparkSession, path: str, infer_types: bool = False, multi_line: bool = False
) -> DataFrame:
    """Read RFC 4180 CSV files that share the same header.

    Columns are strings unless ``infer_types`` is set, which costs an extra pass. A record whose
    field count differs from the header's fails the consuming job with an error naming the file.
    Quoted line breaks require ``multi_line``, in which case each file is read by a single task.
    """
    # Disable column pruning, or Spark would not validate each record's field count.
    reader = spark.read.options(
        header=True,
        escape='"',
        multiLine=multi_line,
        enforceSchema=False,
        columnPruning=False,
    )
    schema = reader.csv(path, inferSchema=infer_types).schema
    read_schema = StructType([*schema, StructField(_CORRUPT_RECORD_COLUMN, STRING)])
    df = reader.csv(
        path, schema=read_schema, columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN
    )
    error_template = f"%s has a record without exactly {len(schema)} fields: %s"
    error_expr = F.raise_error(
        F.format_string(error_template, "_metadata.file_path", _CORRUPT_RECORD_COLUMN)
    )

    # Apply the check to every column so that no filter can silently drop a corrupt record.
    def fail_if_corrupt(name: str) -> Column:
        value = df["`" + name.replace("`", "``") + "`"]
        return (
            F.when(F.isnull(_CORRUPT_RECORD_COLUMN), value)
            .otherwise(error_expr)
            .alias(name)
        )

    return df.select([fail_if_corrupt(name) for name in schema.names])


def _cast_field(field: StructField) -> Column:
    raw_col = F.col(field.name)
    if field.dataType == STRING:
        return raw_col
    parsed_col = (
        parse_any_date(raw_col)
        if field.dataType == DATE
        else parse_integer(raw_col, field.dataType)
    )
    return parsed_col.alias(field.name)


def read_history_csv(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read the 13 model columns from CSV files by header name, ignoring order and extra columns.

    Corrupt records raise an error, as in ``read_csv``. Empty or unparseable values become null, so
    scoring drops or reports those rows. To quarantine and track both kinds of invalid lines, use
    ``load_history_csv`` instead.

    That job accepts only the export date format. These files may be dumps of any typed table, so
    this reader also accepts year-month-day dates with no time part or with fractional seconds.
    """
    df = read_csv(spark, path, multi_line=multi_line)
    require_columns(
        path, df.schema, struct_of(**dict.fromkeys(MODEL_SCHEMA.names, STRING))
    )
    return df.select([_cast_field(field) for field in MODEL_SCHEMA])


def read_csv_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read files or a directory as a ``history_lines`` table, with one numbered row per line.

    Large files are read in multiple splits. Lines are numbered within each split and then offset by
    the line counts of earlier splits, computed in a first pass. This avoids processing a whole file
    in a single task.
    """
    split_keys = ["file_path", "file_block_start"]
    lines_df = spark.read.text(path).select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        # Spark URI-encodes the file name. Escape literal "+" so it is not decoded as a space.
        F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))).alias(
            "file_name"
        ),
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("delivered_at"),
        F.col("value").alias("line_text"),
        F.monotonically_increasing_id().alias("serial"),
    )
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy(split_keys[0]).orderBy(split_keys[1])
    )
    offsets_df = (
        lines_df.groupBy(split_keys)
        .agg(F.count("*").alias("n_lines"), F.max("serial").alias("last_serial"))
        .select(*split_keys, (cumulative_lines - F.col("last_serial")).alias("shift"))
    )
    line_no = (F.col("serial") + F.col("shift")).alias("line_no")
    return lines_df.join(offsets_df, split_keys).select(
        "file_name", line_no, "line_text", "delivered_at"
    )


def stream_file_paths(
    spark: SparkSession, input_dir: str, files_per_batch: int | None
) -> DataFrame:
    """Stream the ``path`` of each new file in a directory, without reading file contents."""
    reader = file_stream(spark, files_per_batch or _MAX_FILES_PER_BATCH).format(
        "binaryFile"
    )
    schema = "path string, modificationTime timestamp, length long, content binary"
    return reader.schema(schema).load(input_dir).select("path")


def read_batch_lines(files_df: DataFrame) -> DataFrame:
    """Read the lines of a ``stream_file_paths`` batch, collecting only the paths to the driver."""
    # Spark treats paths as glob patterns, so escape any glob metacharacters.
    paths = [re.sub(r"([][{}*?\\])", r"\\\1", row.path) for row in files_df.collect()]
    return read_csv_lines(files_df.sparkSession, paths)
