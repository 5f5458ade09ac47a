"""Tests for jobs that train a random forest.

Predicted probabilities have no exact specification, so these tests check which rows are scored,
recompute every derived metric from the raw scores, and measure accuracy on held-out subjects.
"""

import json
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import date
from statistics import fmean

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    session_settings,
    sql,
    table,
)
from whatif.model.forest import Forest, ForestSettings
from whatif.model.held_out import HeldOutRun, hold_out_subject
from whatif.operators import options
from whatif.plans import advice, audit, evaluation, scoring, steps
from whatif.plans.inputs import cohort_candidates, cohort_register, cohort_outcomes
from whatif.schema import CANDIDATE_KEY, REPORTING_DATE
from whatif.sources.outputs import read_json_document
from whatif.sources.tables import Tables

FAST_SETTINGS = ForestSettings(num_trees=12)
CANDIDATE_KEY_SQL = ", ".join(CANDIDATE_KEY)
COHORT_FILTER = "WHERE subject_id IN (FROM cohort_members)"


@pytest.fixture(scope="module")
def forest_path(spark, awkward, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("trained")
    scoring.train_forest(spark, awkward, settings=FAST_SETTINGS, out=output_dir)
    return f"{output_dir}/forest"


@pytest.fixture(scope="module")
def candidate_scores(spark, awkward, forest_path):
    candidates = cohort_candidates(Tables(spark, awkward), REPORTING_DATE)
    return (
        Forest.load(spark, forest_path).score(candidates).drop("birth_date").collect()
    )


@pytest.fixture(scope="module")
def outcome_scores(spark, awkward, forest_path):
    outcomes_df = cohort_outcomes(Tables(spark, awkward), REPORTING_DATE)
    return (
        Forest.load(spark, forest_path).score(outcomes_df).drop("birth_date").collect()
    )


def get_candidate_key(row):
    return tuple(row[name] for name in CANDIDATE_KEY)


def group_by_key(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def mean_risk(scored_rows):
    return fmean(row.p_relapse for row in scored_rows)


def flip_labels(tables, subject_id):
    flipped_label = F.expr(
        f"if(subject_id = {subject_id} AND relapsed = 'Ja', 'Nee', relapsed)"
    )
    return tables.replace(
        outcome_history=tables["outcome_history"].withColumn("relapsed", flipped_label)
    )


def test_score_subject_handles_invalid_inputs(spark, awkward, empty):
    with pytest.raises(ValueError, match="whole number"):
        scoring.score_subject(spark, awkward, subject="6.5")
    with pytest.raises(ValueError, match=r"nulls in .*gender \(\d+ rows\)"):
        scoring.score_subject(spark, awkward, on_null="fail")
    with pytest.raises(ValueError, match="no training rows"):
        scoring.score_subject(spark, empty)
    assert scoring.score_subject(
        spark, awkward, subject="4321", settings=FAST_SETTINGS
    ).isEmpty()


def test_single_member_cohort_matches_score_subject(spark, awkward):
    settings = replace(FAST_SETTINGS, min_case_share=0.02)
    members_df = table(spark, "subject_id long", [(6,), (6,), (None,)])
    columns = [*CANDIDATE_KEY, "is_candidate", "p_relapse", "predicted_label"]
    assert_same_rows(
        collect_rows(
            scoring.score_cohort(spark, awkward, members=members_df, settings=settings),
            *columns,
        ),
        collect_rows(
            scoring.score_subject(spark, awkward, settings=settings), *columns
        ),
    )


def test_vocabulary_filters_cases_by_training_frequency(spark, awkward):
    tables = Tables(spark, awkward)
    template_df = tables["outcome_history"].dropna().filter("subject_id = 1").limit(1)

    def make_case_outcomes(first_id, last_id, copies=1):
        case_ids = F.flatten(
            F.array_repeat(F.sequence(F.lit(first_id), F.lit(last_id)), copies)
        )
        return template_df.withColumn("score_parent_id", F.explode(case_ids))

    history_df = (
        make_case_outcomes(1, 40, copies=10)
        .union(make_case_outcomes(41, 140))
        .union(
            make_case_outcomes(200, 200, copies=5000).withColumn("gender", F.lit(None))
        )
        .union(
            make_case_outcomes(201, 201, copies=5000).withColumn("subject_id", F.lit(6))
        )
    )
    settings = replace(scoring.SUBJECT_SETTINGS, num_trees=2)
    run = hold_out_subject(
        tables.replace(outcome_history=history_df), 6, settings, REPORTING_DATE
    )
    assert sorted(map(int, run.forest.vocabulary.categories["score_parent_id"])) == [
        *range(1, 41)
    ]


@pytest.mark.parametrize("job", [scoring.score_subject, scoring.score_cohort])
def test_large_table_plans_do_not_materialize_history_or_exploded_candidates(
    spark, small, large_table_plans, monkeypatch, job
):
    written_dfs = []
    plans = []
    original_write = DataFrameWriter.parquet
    original_scores = HeldOutRun.scores

    def spy_write(writer, path):
        original_write(writer, path)
        written_dfs.append(spark.read.parquet(path))

    def spy_scores(run, *args):
        result_df = original_scores(run, *args)
        plans.append(get_physical_plan(result_df))
        return result_df

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    monkeypatch.setattr(HeldOutRun, "scores", spy_scores)
    n_held_out_outcomes = (
        job(spark, small, settings=FAST_SETTINGS).filter("NOT is_candidate").count()
    )
    subject_option_dfs = [
        df for df in written_dfs if {"subject_id", "option_id"} <= set(df.columns)
    ]
    assert [df.count() for df in subject_option_dfs] == [n_held_out_outcomes]
    assert plans[0].index("Generate") < plans[0].index("Exchange")


def test_cohort_scores_are_unchanged_without_broadcast(spark, awkward, tmp_path):
    def get_scores_and_counts():
        scores = collect_rows(
            scoring.score_cohort(spark, awkward, settings=FAST_SETTINGS, out=tmp_path)
        )
        return sorted(scores), read_json_document(spark, f"{tmp_path}/row_counts")

    expected = get_scores_and_counts()
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert get_scores_and_counts() == expected


def test_relapse_label_is_resolved_by_name_when_placeholders_make_it_the_minority_class(
    spark, small
):
    tables = Tables(spark, small)
    history_df = tables["outcome_history"].withColumn("relapsed", F.lit("Ja"))
    members_df = tables["subjects"].filter("subject_id > 1")
    scored_df = scoring.score_cohort(
        spark,
        tables.replace(outcome_history=history_df),
        members=members_df,
        settings=FAST_SETTINGS,
    )
    assert scored_df.filter("is_candidate").count() > history_df.count()
    assert set(collect_rows(scored_df, "p_relapse", "predicted_label")) == {(1.0, "Ja")}


def test_trained_trees_are_valid_and_independent_of_cohort_labels(spark, awkward):
    nodes = scoring.train_forest(spark, awkward, settings=FAST_SETTINGS).collect()
    for tree in group_by_key(nodes, lambda node: node.tree_no).values():
        split_nodes = [node for node in tree if node.feature]
        child_ids = [2 * node.node_no + side for node in split_nodes for side in (0, 1)]
        assert sorted(node.node_no for node in tree) == sorted([1, *child_ids])
        assert all(
            (node.category is None) != (node.threshold is None) for node in split_nodes
        )
    flipped_tables = flip_labels(Tables(spark, awkward), subject_id=6)
    assert (
        scoring.train_forest(spark, flipped_tables, settings=FAST_SETTINGS).collect()
        == nodes
    )


def test_suggests_options_with_lowest_mean_risk(
    spark, awkward, forest_path, candidate_scores
):
    expected = []
    for case_key, scored_rows in group_by_key(
        candidate_scores, lambda row: get_candidate_key(row)[:2]
    ).items():
        by_option = group_by_key(scored_rows, lambda row: row.option_id)
        ranked = sorted(
            (mean_risk(rows), option, len(rows)) for option, rows in by_option.items()
        )
        expected += [
            (*case_key, rank, option, count, risk)
            for rank, (risk, option, count) in enumerate(ranked[:3], 1)
        ]
    assert expected
    assert_same_rows(
        collect_rows(advice.rank_options(spark, awkward, forest_path=forest_path)),
        expected,
    )


def test_assigned_options_are_ranked_among_active_options(
    spark, awkward, forest_path, tmp_path
):
    tables = Tables(spark, awkward)
    active_ids = [
        option
        for (option,) in collect_rows(
            options.active_options(tables["intervention_options"])
        )
    ]
    outcomes_df = cohort_outcomes(tables, REPORTING_DATE).filter(
        F.col("option_id").isin(active_ids)
    )
    observed_outcome = F.struct(
        F.monotonically_increasing_id(), *CANDIDATE_KEY, "goal_reached", "relapsed"
    )
    counterfactuals_df = outcomes_df.withColumns(
        {"own": observed_outcome, "goal_reached": F.lit(1)}
    )
    counterfactuals_df = counterfactuals_df.withColumn(
        "option_id", F.explode(F.lit(active_ids))
    )
    scored_df = (
        Forest.load(spark, forest_path)
        .score(counterfactuals_df)
        .select("own", "p_relapse", "option_id")
    )
    expected = []
    for outcome, scored_rows in group_by_key(
        scored_df.collect(), lambda row: row.own
    ).items():
        ranked = sorted(row[1:] for row in scored_rows)
        rank = [option for _, option in ranked].index(outcome.option_id)
        expected.append((*outcome[1:], rank + 1, ranked[rank][0], *reversed(ranked[0])))

    result_df = audit.evaluate_suggestions(
        spark, awkward, forest_path=forest_path, out=tmp_path
    )
    assert expected
    assert_same_rows(collect_rows(result_df), expected)
    by_rank = group_by_key(expected, lambda row: row[6])
    assert_same_rows(
        collect_rows(spark.read.parquet(f"{tmp_path}/relapse_by_rank")),
        [
            (rank, len(rows), fmean(row[5] == "Ja" for row in rows))
            for rank, rows in by_rank.items()
        ],
    )


def test_risk_by_theme_aggregates_candidate_scores(
    spark, awkward, forest_path, candidate_scores
):
    expected = []
    for group_key, scored_rows in group_by_key(
        candidate_scores, lambda r: (r.theme_id, r.option_id)
    ).items():
        risks = [row.p_relapse for row in scored_rows]
        subject_ids = {row.subject_id for row in scored_rows}
        expected.append(
            (
                *group_key,
                len(risks),
                len(subject_ids),
                min(risks),
                fmean(risks),
                max(risks),
            )
        )
    result_df = advice.option_risk_by_theme(spark, awkward, forest_path=forest_path)
    assert_same_rows(collect_rows(result_df), expected)


def test_scenarios_differ_only_in_goal_reached(
    spark, awkward, forest_path, candidate_scores, large_table_plans
):
    def run_scenarios(**overrides):
        result_df = advice.goal_scenarios(
            spark, awkward, forest_path=forest_path, **overrides
        )
        return {row[:4]: row[4:] for row in collect_rows(result_df)}

    baseline = run_scenarios()
    swapped = run_scenarios(reached=0, missed=1)
    assert len(baseline) == len(candidate_scores) and any(
        row[2] for row in baseline.values()
    )
    for row in candidate_scores:
        risk_if_reached, risk_if_missed, difference = baseline[get_candidate_key(row)]
        assert (risk_if_reached, difference) == (
            row.p_relapse,
            risk_if_missed - risk_if_reached,
        )
        assert swapped[get_candidate_key(row)] == (
            risk_if_missed,
            risk_if_reached,
            -difference,
        )


def test_explanation_contributions_sum_to_scores(
    spark, awkward, forest_path, candidate_scores, large_table_plans
):
    explanations = collect_rows(
        advice.explain_scores(spark, awkward, forest_path=forest_path)
    )
    assert_same_rows(
        [(*row[:5], sum(row[5:])) for row in explanations],
        [
            (*get_candidate_key(row), row.p_relapse, row.p_relapse)
            for row in candidate_scores
        ],
    )


def test_chunked_option_catalogue_produces_same_scores(
    spark, awkward, forest_path, candidate_scores, large_table_plans, monkeypatch
):
    monkeypatch.setattr(options, "MAX_LISTED_OPTIONS", 2)
    offers = cohort_register(Tables(spark, awkward)).offers(REPORTING_DATE)
    assert_same_rows(
        collect_rows(
            Forest.load(spark, forest_path).score(offers), *CANDIDATE_KEY, "p_relapse"
        ),
        [(*get_candidate_key(row), row.p_relapse) for row in candidate_scores],
    )


def test_stability_range_contains_default_seed_score(spark, awkward, candidate_scores):
    ranges = {
        r[:4]: r[4:]
        for r in collect_rows(
            advice.score_stability(spark, awkward, settings=FAST_SETTINGS)
        )
    }
    assert len(ranges) == len(candidate_scores)
    for row in candidate_scores:
        low, mean, high = ranges[get_candidate_key(row)]
        assert low <= row.p_relapse <= high and low < mean < high


def test_audit_counts_errors_per_group(spark, awkward, forest_path, outcome_scores):
    attribute_getters = {
        "gender": lambda row: row.gender,
        "residence_id": lambda row: str(row.residence_id),
        "age_decade": lambda row: str(row.age // 10 * 10),
    }
    expected = []
    for attribute, get_value in attribute_getters.items():
        for value, scored_rows in group_by_key(outcome_scores, get_value).items():
            confusion_matrix = Counter(
                (row.relapsed == "Ja", row.predicted_label == "Ja")
                for row in scored_rows
            )
            counts = (
                len(scored_rows),
                confusion_matrix[True, True] + confusion_matrix[True, False],
            )
            errors = confusion_matrix[False, True], confusion_matrix[True, False]
            expected.append(
                (attribute, value, *counts, mean_risk(scored_rows), *errors)
            )
    result_df = evaluation.group_error_audit(spark, awkward, forest_path=forest_path)
    assert_same_rows(collect_rows(result_df), expected)


def test_backtest_predicts_future_outcomes_for_unseen_subjects(spark, medium, tmp_path):
    scored_df = evaluation.backtest_forest(spark, medium, out=tmp_path)
    expected = sql(
        medium,
        f"""WITH usable AS (FROM outcome_history WHERE COLUMNS(*) IS NOT NULL)
        SELECT {CANDIDATE_KEY_SQL}, goal_reached, relapsed, date_trunc('month', recorded_at)::DATE FROM usable
        ANTI JOIN (FROM usable WHERE recorded_at < '2024-07-01') USING (subject_id)""",
    ).fetchall()
    assert_same_rows([row[:7] for row in collect_rows(scored_df)], expected)
    monthly_metrics = spark.read.parquet(f"{tmp_path}/backtest_quality").collect()
    assert min(month.month_start for month in monthly_metrics) == date(2024, 7, 1)
    assert (
        sum(month.auc * month.n_rows for month in monthly_metrics) / len(expected) > 0.6
    )


def test_tuning_without_held_out_rows_selects_smallest_forest(spark, awkward, empty):
    tables = Tables(
        spark, awkward, cohort_members=Tables(spark, empty)["cohort_members"]
    )
    result_df = evaluation.tune_forest(spark, tables, sizes=(3, 2), depths=(2,))
    assert collect_rows(
        result_df, "num_trees", "held_out_rows", "brier", "auc", "is_best"
    ) == [
        (2, 0, None, None, True),
        (3, 0, None, None, False),
    ]


def test_tree_summaries_and_class_probabilities(
    spark, awkward, forest_path, outcome_scores
):
    trees = steps.tree_summaries(spark, awkward, settings=FAST_SETTINGS).collect()
    assert [tree.tree_no for tree in trees] == list(range(FAST_SETTINGS.num_trees))
    assert all(
        2 * tree.depth < tree.n_nodes < 2 ** (tree.depth + 1) <= 64 for tree in trees
    )

    probabilities_df = steps.class_probabilities(
        spark, awkward, forest_path=forest_path
    )
    assert sum(
        p for (p,) in collect_rows(probabilities_df, "probability")
    ) == pytest.approx(len(outcome_scores))
    assert_same_rows(
        collect_rows(
            probabilities_df.filter("label = 'Ja'"), *CANDIDATE_KEY, "probability"
        ),
        [(*get_candidate_key(row), row.p_relapse) for row in outcome_scores],
    )
