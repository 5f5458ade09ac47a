"""Build training shards from raw documents.

    spark-submit --conf spark.checkpoint.dir=SCRATCH corpus_pipeline.py DATA OUT

``DATA`` contains ``documents.parquet`` and ``benchmark.parquet``. Each stage reads the full output
of the previous one. Outputs are materialized, so losing an executor recomputes at most part of one
stage.

All stages handle nulls in any column, texts of any length, duplicate rows and empty input. They
preserve existing values and extra columns; the last stage adds or replaces ``shard`` and ``slot``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from whatif.llm.corpus import read_table
from whatif.llm.decontamination import drop_contaminated
from whatif.llm.language_id import filter_by_language, train_language_model
from whatif.llm.mixing import mix_sources
from whatif.llm.near_dedup import drop_near_duplicates
from whatif.llm.sharding import assign_shards, write_shards
from whatif.sources.scratch import scratch_folder, scratch_scope


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a model on the labelled documents and keep documents at least 50% in one language.

    Texts that are null or contain no letters are dropped. If no document has a ``lang`` label,
    all other texts are kept.
    """
    return filter_by_language(docs, train_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at 80% five-word shingle similarity and keep the smallest id per cluster.

    Texts without words are never clustered. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times, with source weights cycling through 5, 2 and 1.

    The output has roughly the same word count as the input. Null is treated as a separate source,
    and texts without words are dropped.
    """
    return mix_sources(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row to one of eight shards by id (including null) and a unique slot within it."""
    return assign_shards(docs)


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mix", mix),
    ("sharding", shard),
]


def _run_stages(spark: SparkSession, sf_dir: str, n_stages: int) -> DataFrame:
    """Run the first ``n_stages`` stages, materialize the result and clean up intermediate data."""
    if not n_stages:
        return read_table(spark, sf_dir, "documents")
    _, stage = STAGES[n_stages - 1]
    output_dir = scratch_folder(spark)
    with scratch_scope(spark):
        result = stage(spark, _run_stages(spark, sf_dir, n_stages - 1), sf_dir)
        result.write.parquet(output_dir)
    return spark.read.schema(result.schema).parquet(output_dir)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    return _run_stages(spark, sf_dir, len(STAGES))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out", help="new folder for the shards")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    with scratch_scope(spark):
        write_shards(run(spark, args.data), args.out)


if __name__ == "__main__":
    main()
