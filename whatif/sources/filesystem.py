"""File system operations that the DataFrame API lacks, for any Hadoop-compatible storage."""

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, jvm_path = hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(jvm_path) or []]


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file rather than a directory."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.isFile(jvm_path)
