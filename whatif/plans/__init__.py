"""Batch jobs.

Every job takes a SparkSession and ``data`` (a directory of Parquet tables or a ``Tables`` object)
and returns its result as a DataFrame. Jobs that write output also take ``out``, the base directory
for their named outputs. If it is omitted, they write to a new scratch directory.
"""
