"""Test that incremental updates match a full rebuild, regardless of batching or replays."""

from datetime import date, datetime

from tests.support import assert_same_rows, collect_rows, query_spec, table
from whatif.model.forest import Forest, ForestSettings
from whatif.plans import refresh
from whatif.plans.inputs import cohort_candidates
from whatif.plans.scoring import train_forest
from whatif.schema import (
    CANDIDATE_KEY,
    FEATURES,
    PREVIOUS_REPORTING_DATE,
    REPORTING_DATE,
)
from whatif.sources.tables import Tables

FAST_SETTINGS = ForestSettings(num_trees=12)


def filter_subject_updates(tables, condition):
    return tables.replace(subject_updates=tables["subject_updates"].filter(condition))


def test_subject_updates_handle_out_of_order_and_replayed_batches(
    spark, awkward, tmp_path
):
    tables = Tables(spark, awkward)
    for batch_filter in (
        "changed_at >= '2025-01-01'",
        "update_id < 20",
        "update_id >= 10",
        "true",
    ):
        result_df = refresh.apply_subject_updates(
            spark, filter_subject_updates(tables, batch_filter), out=tmp_path
        )
        if batch_filter in ("update_id >= 10", "true"):
            assert_same_rows(
                collect_rows(result_df), query_spec(awkward, "apply_subject_updates")
            )


def test_carry_scores_forward_reports_latest_run_changes(spark, medium, tmp_path):
    def run_job():
        return collect_rows(
            refresh.carry_scores_forward(
                spark, medium, settings=FAST_SETTINGS, out=tmp_path
            )
        )

    def recompute_scores(tables, as_of):
        snapshot_tables = tables.replace(
            reports=tables["reports"].filter(f"to_date(received_at) <= '{as_of}'"),
            domain_scores=tables["domain_scores"].filter(
                f"to_date(scored_at) <= '{as_of}'"
            ),
        )
        scored_df = Forest.load(spark, f"{tmp_path}/forest").score(
            cohort_candidates(snapshot_tables, as_of)
        )
        return {
            row[:4]: row[4:]
            for row in collect_rows(scored_df, *CANDIDATE_KEY, "p_relapse", *FEATURES)
        }

    tables, actual = Tables(spark, medium), run_job()
    updated_tables = tables.replace(
        subjects=refresh.apply_subject_updates(spark, tables)
    )
    before = recompute_scores(tables, PREVIOUS_REPORTING_DATE)
    after = recompute_scores(updated_tables, REPORTING_DATE)
    expected = [
        (*key, "delete", before[key][0], None) for key in before.keys() - after.keys()
    ]
    expected += [
        (*key, "insert", None, after[key][0]) for key in after.keys() - before.keys()
    ]
    for key in before.keys() & after.keys():
        change_type = "keep" if before[key] == after[key] else "update"
        expected.append((*key, change_type, before[key][0], after[key][0]))
    assert {row[4] for row in expected} == {"delete", "insert", "keep", "update"}
    assert_same_rows(actual, expected)
    assert_same_rows(run_job(), expected)


def test_incremental_refresh_matches_full_recompute(spark, medium, tmp_path):
    def run_job():
        return sorted(
            collect_rows(
                refresh.refresh_scores(
                    spark, medium, settings=FAST_SETTINGS, out=tmp_path
                )
            )
        )

    def recompute_scores(tables, as_of):
        scored_df = Forest.load(spark, f"{tmp_path}/forest").score(
            cohort_candidates(tables, as_of)
        )
        return sorted(collect_rows(scored_df, *CANDIDATE_KEY, "age", "p_relapse"))

    tables, scores = Tables(spark, medium), run_job()
    previous_tables = tables.replace(
        reports=tables["reports"].filter("received_at < '2025-02-01'"),
        domain_scores=tables["domain_scores"].filter("scored_at < '2025-02-01'"),
    )
    previous_scores = set(recompute_scores(previous_tables, PREVIOUS_REPORTING_DATE))
    current_scores = recompute_scores(tables, REPORTING_DATE)
    assert scores == [
        (*row[:5], 1 if row in previous_scores else 2, row[5]) for row in current_scores
    ]
    assert {row[5] for row in scores} == {1, 2}
    assert run_job() == scores

    filtered_tables = tables.replace(
        cohort_members=tables["cohort_members"].filter("subject_id <> 6")
    )
    march_end = date(2025, 3, 31)
    third_run_df = refresh.update_scores(
        spark, filtered_tables, run_no=3, out=tmp_path, as_of=march_end
    )
    assert sorted(collect_rows(third_run_df.drop("scored_in_run"))) == recompute_scores(
        filtered_tables, march_end
    )

    train_forest(spark, tables, settings=ForestSettings(num_trees=3), out=tmp_path)
    fourth_run_df = refresh.update_scores(
        spark, filtered_tables, run_no=4, out=tmp_path, as_of=march_end
    )
    assert sorted(
        collect_rows(fourth_run_df.drop("scored_in_run"))
    ) == recompute_scores(filtered_tables, march_end)
