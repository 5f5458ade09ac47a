"""Command-line interface for the corpus jobs: ``python -m whatif.llm JOB DATA RESULT``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from whatif.llm.decontamination import flag_contaminated_documents
from whatif.llm.exact_dedup import group_equal_documents
from whatif.llm.html_text import extract_page_texts
from whatif.llm.language_id import predict_languages
from whatif.llm.line_dedup import deduplicate_document_lines
from whatif.llm.mixing import mix_documents
from whatif.llm.near_dedup import group_near_copies
from whatif.llm.sharding import shard_documents
from whatif.llm.url_filter import judge_page_urls
from whatif.llm.warc import archive_pages
from whatif.sources.scratch import scratch_scope

JOBS = (
    judge_page_urls,
    archive_pages,
    extract_page_texts,
    predict_languages,
    group_equal_documents,
    group_near_copies,
    deduplicate_document_lines,
    flag_contaminated_documents,
    mix_documents,
    shard_documents,
)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "whatif.llm", description="Prepare text corpora for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        description = inspect.getdoc(job).replace("``", "")
        name = job.__name__.replace("_", "-")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "data", help="folder with the input tables as NAME.parquet"
        )
        subparser.add_argument("result", help="new folder for the result")
        if job is judge_page_urls:
            subparser.add_argument(
                "--rules", help="Parquet table of verdict, host and path"
            )
        if job is archive_pages:
            subparser.add_argument(
                "--out", required=True, help="new folder for the archive"
            )
        subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    job = args.pop("job")
    result_path = args.pop("result")
    spark = SparkSession.builder.appName(f"whatif {job.__name__}").getOrCreate()
    if args.get("rules"):
        args["rules"] = spark.read.parquet(args["rules"])
    with scratch_scope(spark):
        job(spark, **args).write.parquet(result_path)


if __name__ == "__main__":
    main()
