"""Tests for the command-line interface of the corpus jobs."""

import pytest

from tests.llm.support import write_input_tables
from tests.support import collect_rows, table
from whatif.llm.__main__ import JOBS, main
from whatif.llm.url_filter import RULE_SCHEMA


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__.replace("_", "-") in help_text for job in JOBS)


def test_url_filter_reads_rules_from_file(spark, small, tmp_path):
    write_input_tables(
        tmp_path, rules=table(spark, RULE_SCHEMA, [("block", "net", "")])
    )
    main(
        [
            "judge-page-urls",
            small,
            f"{tmp_path}/out",
            "--rules",
            f"{tmp_path}/rules.parquet",
        ]
    )
    verdicts = spark.read.parquet(f"{tmp_path}/out").selectExpr(
        "host LIKE '%.net'", "verdict"
    )
    assert set(collect_rows(verdicts)) == {(True, "block"), (False, "allow")}
