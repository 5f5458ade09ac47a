"""Command-line interface. Each job is a subcommand, with its keyword-only parameters as options."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import asdict, is_dataclass, replace
from datetime import date
from typing import get_type_hints

from pyspark.sql import DataFrame, SparkSession

from whatif.plans import (
    advice,
    audit,
    candidates,
    estimates,
    evaluation,
    evidence,
    features,
    ingest,
    overlap,
    people,
    quality,
    refresh,
    retraining,
    scoring,
    steps,
)
from whatif.sources.csv_exports import read_csv_lines, read_history_csv
from whatif.sources.database import Database, read_register
from whatif.sources.scratch import scratch_scope
from whatif.sources.tables import Tables
from whatif.streaming import outcomes, register, requests

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    scoring,
    advice,
    evaluation,
    audit,
    retraining,
    candidates,
    features,
    ingest,
    refresh,
    people,
    quality,
    overlap,
    evidence,
    estimates,
    outcomes,
    register,
    requests,
    steps,
)

# How to parse an option, by the type of the job parameter. Other types are left as strings, and a
# settings dataclass expands to one option per field.
_ARGPARSE_KWARGS_BY_TYPE = {
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    date: {"type": date.fromisoformat},
    date | None: {"type": date.fromisoformat},
    Sequence[int]: {"type": int, "nargs": "+"},
    Sequence[date]: {"type": date.fromisoformat, "nargs": "+"},
}

# Read credentials from the environment to keep them out of the process list.
_CREDENTIAL_ENV_VARS = {"user": "WHATIF_JDBC_USER", "password": "WHATIF_JDBC_PASSWORD"}


def discover_jobs() -> dict[str, Job]:
    """Return all jobs by name: the functions whose first parameters are ``spark`` and ``data``."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and list(inspect.signature(job).parameters)[:2] == ["spark", "data"]
    }


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        p
        for p in parameters
        if p.kind is p.KEYWORD_ONLY and p.annotation != DataFrame | None
    ]


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    def add_option(name: str, annotation: object, default: object) -> None:
        if default is inspect.Parameter.empty:
            kwargs = {"required": True}
        elif default is None:
            kwargs = {}
        else:
            kwargs = {"default": default, "help": f"default {default}"}
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            **_ARGPARSE_KWARGS_BY_TYPE.get(annotation, {}),
            **kwargs,
        )

    for option in _get_job_options(job):
        if is_dataclass(option.default):
            field_types = get_type_hints(type(option.default))
            for name, default in asdict(option.default).items():
                add_option(name, field_types[name], default)
        else:
            default = date.today() if option.name == "as_of" else option.default
            add_option(option.name, option.annotation, default)


def build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    group = common_parser.add_argument_group("input and result")
    group.add_argument("--data", help="folder with the input tables as NAME.parquet")
    group.add_argument(
        "--cohort", help="Parquet table of subject_id, in place of cohort_members"
    )
    group.add_argument(
        "--history-csv", help="CSV files with a header, in place of outcome_history"
    )
    group.add_argument(
        "--multi-line", action="store_true", help="these have quoted line breaks"
    )
    group.add_argument(
        "--exports", help="folder of raw CSV files, in place of history_lines"
    )
    group.add_argument(
        "--jdbc-url", help="database that holds the five register tables"
    )
    group.add_argument(
        "--result", help="new folder for the result; without it, a sample is shown"
    )
    group.add_argument(
        "--result-format", choices=["parquet", "json"], default="parquet"
    )

    parser = argparse.ArgumentParser(
        "whatif", description="What-if scoring of interventions."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name.replace("_", "-"),
            parents=[common_parser],
            help=description.splitlines()[0],
            description=description,
        )
        _add_job_options(subparser, job)
        subparser.set_defaults(job=job)
    return parser


def _open_tables(spark: SparkSession, args: argparse.Namespace) -> Tables:
    overrides = {}
    if args.jdbc_url:
        credentials = {
            key: os.environ[name]
            for key, name in _CREDENTIAL_ENV_VARS.items()
            if name in os.environ
        }
        overrides |= read_register(Database(spark, args.jdbc_url, credentials))
    if args.cohort:
        overrides["cohort_members"] = spark.read.parquet(args.cohort)
    if args.history_csv:
        overrides["outcome_history"] = read_history_csv(
            spark, args.history_csv, args.multi_line
        )
    if args.exports:
        overrides["history_lines"] = read_csv_lines(spark, args.exports)
    return Tables(spark, args.data, **overrides)


def _build_job_arguments(args: argparse.Namespace) -> dict:
    job_kwargs = {}
    for option in _get_job_options(args.job):
        if is_dataclass(option.default):
            field_values = {
                name: getattr(args, name) for name in asdict(option.default)
            }
            job_kwargs[option.name] = replace(option.default, **field_values)
        else:
            job_kwargs[option.name] = getattr(args, option.name)
    return job_kwargs


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("whatif").setLevel(logging.INFO)

    spark = SparkSession.builder.appName(f"whatif {args.job.__name__}").getOrCreate()
    with scratch_scope(spark):
        result_df = args.job(
            spark, _open_tables(spark, args), **_build_job_arguments(args)
        )
        if args.result:
            result_df.write.save(args.result, format=args.result_format)
        else:
            result_df.show(truncate=False)
