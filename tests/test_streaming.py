"""Streaming results must match a single clean run despite out-of-order input, crashes and restarts."""

import gzip
import json
import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import BIG_ID, VALID_LINE, HEADER, TIMESTAMPS, make_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    collect_rows,
    query_spec,
    table,
)
from whatif.cli import discover_jobs
from whatif.model.forest import ForestSettings
from whatif.plans.scoring import score_population
from whatif.sources.batches import AppendTable, BucketSpec
from whatif.streaming.requests import stream_score_requests
from whatif.streaming.runner import TriggerConfig

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)

STREAMED_TABLES = {
    "stream_history_load": ["history_lines"],
    "stream_outcome_rates": ["outcome_history"],
    "stream_new_categories": ["outcome_history"],
    "stream_candidates": ["reports"],
    "stream_case_readiness": ["reports", "domain_scores"],
    "stream_request_checks": ["score_requests"],
}


class IncrementalSource:
    """Writes the edge-case tables to a directory, delivering streamed tables in three parts."""

    def __init__(self, folder, streamed_tables):
        self.folder = str(folder)
        self.pending = {}
        for name, rows in make_edge_case_tables().items():
            Path(f"{folder}/{name}.parquet").mkdir(parents=True)
            if name in streamed_tables:
                self.pending[name] = self._parts(name, rows)
            else:
                self._write(name, rows)

    @staticmethod
    def _parts(name, rows):
        rows = random.Random(2).sample(rows, len(rows))
        if name != "outcome_history":
            return [rows[n::3] for n in range(3)]
        # The rows that define the known categories must be present when the stream first starts.
        rows.sort(key=lambda row: None in row or row[-1].year == 2025)
        return [rows[:400], rows[400::2], rows[401::2]]

    def _write(self, name, rows, part=0):
        """Write a part file atomically. The last part's modification time is backdated 90 days."""
        staging_path = f"{self.folder}/unfinished"
        pq.write_table(make_arrow_table(name, rows), staging_path)
        if part == 2:
            os.utime(staging_path, (0, time.time() - 90 * 24 * 3600))
        os.rename(staging_path, f"{self.folder}/{name}.parquet/part-{part}.parquet")

    def deliver(self, part):
        for name, parts in self.pending.items():
            self._write(name, parts[part], part)


def run_with_crash_and_restart(run_job, source, monkeypatch):
    """Process the first part, crash after the second's first write, then restart with the third."""
    source.deliver(0)
    run_job()
    source.deliver(1)
    original_write = AppendTable.write

    def write_and_crash(*args, **kwargs):
        original_write(*args, **kwargs)
        raise InterruptedError("stopped for the test")

    with monkeypatch.context() as patch:
        patch.setattr(AppendTable, "write", write_and_crash)
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            run_job()
    source.deliver(2)
    return run_job()


def test_case_readiness_batch_reads_only_affected_buckets(spark, tmp_path):
    source = IncrementalSource(tmp_path / "in", ["reports"])
    source.pending["reports"][1] = [(999, 777, BIG_ID, None, TIMESTAMPS[0])]
    source.deliver(0)
    discover_jobs()["stream_case_readiness"](
        spark, source.folder, buckets=8, out=tmp_path
    )

    (bucket_id,) = BucketSpec("case_id", 8).touched_by(
        table(spark, "case_id bigint", [(BIG_ID,)])
    )
    other_bucket_files = list(
        tmp_path.glob(f"*/snapshots/*/bucket=[!{bucket_id}]/*.parquet")
    )
    for file in other_bucket_files:
        file.write_text("damaged for the test")
    source.deliver(1)
    discover_jobs()["stream_case_readiness"](
        spark, source.folder, buckets=8, out=tmp_path
    )
    changes_df = spark.read.parquet(f"{tmp_path}/case_readiness/changes").filter(
        "ready_at IS NOT NULL"
    )
    assert other_bucket_files and collect_rows(changes_df, "subject_id", "case_id") == [
        (777, BIG_ID)
    ]


def test_polling_stream_processes_new_files_until_stopped(spark, awkward, tmp_path):
    job_name = "stream_outcome_rates"
    source = IncrementalSource(tmp_path / "in", STREAMED_TABLES[job_name])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            discover_jobs()[job_name],
            spark,
            source.folder,
            out=tmp_path,
            pace=TriggerConfig(poll_seconds=1),
        )
        deadline = time.monotonic() + 120
        try:
            for part in range(3):
                source.deliver(part)
                while not (
                    tmp_path / "outcome_rates_progress" / "commits" / str(part)
                ).exists():
                    assert not future.done() and time.monotonic() < deadline
                    time.sleep(0.1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_same_rows(collect_rows(future.result()), query_spec(awkward, job_name))


def test_history_load_ingests_csv_directory_incrementally(spark, empty, tmp_path):
    def ingest_file(name, text):
        (tmp_path / "in" / name).write_text(text)
        file_stats_df = discover_jobs()["stream_history_load"](
            spark, empty, follow=f"{tmp_path}/in", out=tmp_path
        )
        return sorted(
            collect_rows(file_stats_df, "file_name", "accepted_rows", "rejected_rows")
        )

    (tmp_path / "in").mkdir()
    first_stats = ("a [1] 5%.csv", 2, 1)
    assert ingest_file(first_stats[0], f"{HEADER}\n{VALID_LINE}\n\n{VALID_LINE}\n") == [
        first_stats
    ]
    assert ingest_file("nothing.csv", "") == [first_stats]
    assert ingest_file("b.csv", HEADER) == [first_stats, ("b.csv", 0, 0)]


def test_rejected_requests_preserve_raw_text(spark, awkward, tmp_path):
    checks_df = discover_jobs()["stream_request_checks"](spark, awkward, out=tmp_path)
    rejected = collect_rows(
        spark.read.parquet(f"{tmp_path}/refused_requests"), "subject_ref", "status"
    )
    assert len(rejected) == checks_df.filter("status <> 'accepted'").count()
    assert {("6.0", "malformed"), ("999", "unknown_subject")} <= set(rejected)


def test_gzip_jsonl_responses_can_be_appended_to_uncompressed_batches(spark, tmp_path):
    source = IncrementalSource(tmp_path / "in", ["score_requests"])
    options = {
        "settings": ForestSettings(num_trees=3, max_depth=1),
        "folds": 2,
        "out": tmp_path,
    }
    source.deliver(0)
    stream_score_requests(spark, source.folder, compression="none", **options)
    source.deliver(1)
    source.deliver(2)
    responses_df = stream_score_requests(spark, source.folder, **options)

    uncompressed = b"".join(
        map(Path.read_bytes, tmp_path.glob("answers/batch=0/*.json"))
    )
    compressed = b"".join(
        map(Path.read_bytes, tmp_path.glob("answers/batch=1/*.json.gz"))
    )
    assert uncompressed and 0 < len(compressed) < len(gzip.decompress(compressed)) / 2
    lines = (uncompressed + gzip.decompress(compressed)).splitlines()
    assert sorted(tuple(json.loads(line).values()) for line in lines) == sorted(
        collect_rows(responses_df)
    )
