"""Tests for the command-line interface."""

import json
from datetime import date

import pytest
from pyspark.errors import AnalysisException

from tests.support import sql
from whatif.cli import build_parser, discover_jobs, main


@pytest.mark.parametrize("name", discover_jobs())
def test_every_job_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([name.replace("_", "-"), "--help"])
    assert "--data" in capsys.readouterr().out


def test_parses_typed_options_and_defaults_as_of_to_today():
    args = build_parser().parse_args("tune-forest --sizes 10 20 --seed 7".split())
    assert (args.sizes, args.seed, args.num_trees, args.as_of) == (
        [10, 20],
        7,
        200,
        date.today(),
    )


@pytest.mark.usefixtures("spark")
def test_scores_subject_from_csv_history(small, tmp_path):
    sql(small, "FROM outcome_history").write_csv(f"{tmp_path}/history.csv")
    main(
        f"score-subject --data {small} --history-csv {tmp_path}/history.csv --subject 6"
        f" --as-of 2025-02-28 --seed 1 --num-trees 5 --out {tmp_path}/out"
        f" --result {tmp_path}/result --result-format json".split()
    )
    files = (tmp_path / "result").glob("*.json")
    scores = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    assert {score["subject_id"] for score in scores} == {6}
    assert {score["is_candidate"] for score in scores} == {True, False}
    assert (tmp_path / "out" / "row_counts" / "_SUCCESS").exists()


@pytest.mark.usefixtures("spark")
def test_missing_column_fails_only_jobs_that_use_it(small, tmp_path, capsys):
    sql(small, "SELECT subject_id, birth_date FROM subjects").write_parquet(
        f"{tmp_path}/subjects.parquet"
    )
    main(["subject-ages", "--data", str(tmp_path)])
    assert "|age" in capsys.readouterr().out
    with pytest.raises(AnalysisException, match="gender"):
        main(["eligibility-reasons", "--data", str(tmp_path)])
