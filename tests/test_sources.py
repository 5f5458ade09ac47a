"""Tests for file and database sources, and for the tables that jobs persist."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException

from tests.awkward import VALID_LINE, HEADER, make_csv_line
from tests.support import (
    assert_same_rows,
    collect_rows,
    session_settings,
    sql,
    table,
)
from whatif.operators.model_input import usable_outcomes
from whatif.schema import INT, REPORTING_DATE, STRING, conform_by_position, struct_of
from whatif.sources import batches
from whatif.sources.batches import AppendTable, BucketSpec, KeyedTable
from whatif.sources.csv_exports import read_csv, read_csv_lines, read_history_csv
from whatif.sources.outputs import Outputs
from whatif.sources.scratch import materialize, scratch_folder, scratch_scope

KEY_VALUE_SCHEMA = struct_of(key=INT, value=STRING)

REGISTER_SQL = """
CREATE TABLE subjects (subject_id INT, gender VARCHAR(9), birth_date DATE,
                       marital_status_id INT, residence_id INT);
INSERT INTO subjects VALUES (6, 'M ', '1990-03-01', 1, 10), (7, '', '1996-02-29', 2, 20),
    (8, NULL, '1900-01-01', NULL, 10);
CREATE TABLE cases (case_id BIGINT, classification VARCHAR(9), theme_id INT);
INSERT INTO cases VALUES (100, 'A', 1), (101, 'B', NULL), (102, 'A', 2), (103, 'B', 1);
CREATE TABLE reports (report_id INT, subject_id INT, case_id BIGINT);
INSERT INTO reports VALUES (1, 6, 100), (2, 6, 100), (3, 6, 101), (4, 6, 103), (50, 7, 100),
    (60, 7, 102), (70, 8, 102), (80, 9, 102), (90, 6, NULL);
CREATE TABLE domain_scores (score_id INT, score_parent_id BIGINT, score INT);
INSERT INTO domain_scores VALUES (1, 100, 3), (2, 100, 3), (3, 100, 5), (4, 101, 2),
    (5, 102, NULL), (6, NULL, 1);
CREATE TABLE intervention_options (option_id INT, is_inactive INT);
INSERT INTO intervention_options VALUES (1, 0), (2, 0), (3, 1), (4, NULL)
"""


@pytest.fixture(scope="module")
def database_url(spark):
    """Create a small register in an embedded Derby database and return its JDBC URL."""
    url = "jdbc:derby:memory:register"
    connection = spark._jvm.java.sql.DriverManager.getConnection(f"{url};create=true")
    for statement in REGISTER_SQL.split(";"):
        connection.createStatement().execute(statement)
    connection.close()
    return url


def write_files(directory, files):
    directory.mkdir(exist_ok=True)
    for name, lines in files.items():
        (directory / name).write_text(
            "".join(f"{line}\r\n" for line in lines), encoding="utf-8"
        )
    return str(directory)


def test_conform_by_position_rejects_wrong_column_count(spark):
    with pytest.raises(ValueError, match="expected 2 columns"):
        conform_by_position(spark.range(1), KEY_VALUE_SCHEMA)


@pytest.mark.parametrize(
    "line",
    [VALID_LINE + ",", VALID_LINE[:-3], make_csv_line(classification='"two\nlines"')],
)
def test_csv_record_with_wrong_field_count_raises(spark, tmp_path, line):
    input_dir = write_files(tmp_path / "in", {"a.csv": [HEADER, VALID_LINE, line]})
    outcomes_df = usable_outcomes(read_history_csv(spark, input_dir), REPORTING_DATE)
    with pytest.raises(
        PySparkException, match="a.csv has a record without exactly 15 fields"
    ):
        outcomes_df.select("option_id").collect()


def test_multi_line_csv_preserves_quoted_line_breaks(spark, tmp_path):
    texts = ["a\nb", 'c,\n\n"d"', "e\rf", "g\r\nh"]
    lines = [
        make_csv_line(classification='"' + text.replace('"', '""') + '"')
        for text in texts
    ]
    (tmp_path / "a.csv").write_bytes("\n".join([HEADER, *lines]).encode())
    history_df = read_history_csv(spark, str(tmp_path), multi_line=True)
    assert collect_rows(history_df, "classification") == list(zip(texts))


def test_history_csv_is_read_by_header_name(spark, tmp_path):
    def reverse_fields(line):
        return ",".join(reversed(line.split(",")))

    lines = [
        reverse_fields(HEADER),
        reverse_fields(VALID_LINE),
        reverse_fields(VALID_LINE.replace(",6,", ",6.0,")),
    ]
    input_dir = write_files(tmp_path / "in", {"a.csv": lines})
    valid_row, malformed_row = collect_rows(read_history_csv(spark, input_dir))
    assert valid_row == (
        1,
        6,
        "M",
        date(1990, 3, 1),
        1,
        10,
        100,
        "A",
        1,
        100,
        3,
        1,
        "Ja",
    )
    assert malformed_row == (1, None, *valid_row[2:])
    assert (
        dict(read_csv(spark, input_dir, infer_types=True).dtypes)["subject_id"]
        == "double"
    )
    with pytest.raises(ValueError, match="option_id is missing"):
        read_history_csv(
            spark, write_files(tmp_path / "other", {"a.csv": ["a,b", "1,2"]})
        )


def test_line_numbers_continue_across_file_splits(spark, tmp_path):
    files = {
        "a+b c%.csv": [f"line {n}" if n % 7 else "" for n in range(400)],
        "d.csv": ["only"],
    }
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        lines_df = read_csv_lines(spark, write_files(tmp_path / "in", files))
        actual = collect_rows(lines_df, "file_name", "line_no", "line_text")
    expected = [
        (name, *line) for name, texts in files.items() for line in enumerate(texts, 1)
    ]
    assert_same_rows(actual, expected)


def test_uncommitted_batch_is_ignored_and_can_be_retried(spark, tmp_path):
    append_table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    assert append_table.read().schema == KEY_VALUE_SCHEMA
    append_table.write(table(spark, KEY_VALUE_SCHEMA, [(1, "a")]), 0)
    append_table.write(table(spark, KEY_VALUE_SCHEMA, [(2, "half")]), 1)
    (tmp_path / "batch=1" / "_SUCCESS").unlink()
    assert collect_rows(append_table.read()) == [(1, "a")]
    append_table.write(
        table(spark, KEY_VALUE_SCHEMA, [(2, "b")]), append_table.next_batch()
    )
    assert sorted(collect_rows(append_table.read())) == [(1, "a"), (2, "b")]


def test_keyed_table_upserts_match_reference_dict_across_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "BATCHES_PER_SNAPSHOT", 2)
    keyed_table, expected = (
        KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"]),
        {},
    )
    change_batches = [
        {1: "a", None: "n", 9: None},
        {1: "b", 2: "c"},
        {None: "m", 2: None},
        {},
        {2: "back", None: None},
        {1: None},
    ]
    for batch_id, changes in enumerate(change_batches):
        change_rows = [(key, value, value is None) for key, value in changes.items()]
        keyed_table.upsert(
            table(spark, "key int, value string, is_removed boolean", change_rows)
        )
        assert_same_rows(
            collect_rows(keyed_table.read(before=batch_id)), expected.items()
        )
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert_same_rows(collect_rows(keyed_table.read()), expected.items())
    assert len(list((tmp_path / "snapshots").iterdir())) == 3
    with pytest.raises(ValueError, match="batch 5 builds on it"):
        keyed_table.upsert(keyed_table.read(), batch=4)


def test_retention_deletes_only_superseded_batches_from_current_run(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "BATCHES_PER_SNAPSHOT", 1)
    KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"]).upsert(
        table(spark, KEY_VALUE_SCHEMA, [(0, "earlier")])
    )
    keyed_table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], keep_snapshots=2
    )
    for batch_id in (1, 2, 3, 4, 4):
        keyed_table.upsert(
            table(spark, KEY_VALUE_SCHEMA, [(batch_id, "later")]), batch_id
        )
    assert sorted(str(path.relative_to(tmp_path)) for path in tmp_path.glob("*/*")) == [
        *[f"changes/batch={n}" for n in (3, 4)],
        *[f"snapshots/batch={n}" for n in (0, 3, 4)],
    ]
    assert (keyed_table.read().count(), keyed_table.read(before=4).count()) == (5, 4)
    with pytest.raises(ValueError, match="no longer kept"):
        keyed_table.read(before=3)


def test_read_prunes_unrequested_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "BATCHES_PER_SNAPSHOT", 2)
    bucket_spec = BucketSpec("key", 4)
    keyed_table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], bucket_spec
    )
    for value in ("a", "b", "c", "d"):
        keyed_table.upsert(
            table(spark, KEY_VALUE_SCHEMA, [(key, value) for key in range(40)])
        )
    assert_same_rows(
        collect_rows(keyed_table.read()), [(key, "d") for key in range(40)]
    )

    (bucket_id,) = bucket_spec.touched_by(table(spark, KEY_VALUE_SCHEMA, [(7, "e")]))
    for file in tmp_path.glob(f"*/*/bucket=[!{bucket_id}]/*.parquet"):
        file.write_text("damaged for the test")
    actual = collect_rows(keyed_table.read(buckets=[bucket_id]))
    assert (7, "d") in actual and len(actual) < 20


def test_overwriting_output_table_preserves_other_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    outputs = Outputs(spark, tmp_path)
    outputs.table(
        "pairs", table(spark, KEY_VALUE_SCHEMA, [(1, "a")]), partition_by=["value"]
    )
    result_df = outputs.table(
        "pairs", table(spark, KEY_VALUE_SCHEMA, [(2, "b")]), partition_by=["value"]
    )
    assert collect_rows(result_df) == [(2, "b")]
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_resuming_with_different_settings_raises(spark, tmp_path):
    outputs = Outputs(spark, tmp_path)
    outputs.pin("settings", {"seed": 1})
    outputs.pin("settings", {"seed": 1})
    with pytest.raises(ValueError, match="other settings"):
        outputs.pin("settings", {"seed": 2})


def test_scratch_uses_checkpoint_dir_and_scope_deletes_only_its_own_files(spark):
    def get_data_dir(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    assert scratch_folder(spark).startswith(
        checkpoint_dir or spark.sparkContext.getCheckpointDir()
    )
    unscoped_dir = get_data_dir(materialize(spark.range(3)))
    with scratch_scope(spark):
        scoped_dir = get_data_dir(materialize(spark.range(3)))
        assert scoped_dir.exists()
    assert unscoped_dir.exists() and not scoped_dir.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(mock_spark)
