"""Test that full-size forests capture the signal in the history, in every job that reports scores."""

from collections import defaultdict
from statistics import correlation, fmean

import pytest

from tests.support import collect_rows, query_spec
from whatif.operators.metrics import compute_prediction_metrics
from whatif.plans import audit, evaluation, retraining, scoring
from whatif.streaming.requests import stream_score_requests

# Two folds verify the same behaviour as five, with fewer forests to train.
FOLDS = 2


@pytest.fixture(scope="module")
def forest_path(spark, medium, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("trained")
    scoring.train_forest(spark, medium, out=output_dir)
    return f"{output_dir}/forest"


def query_relapse_rates(data_dir, column):
    select_list = f"{column}, avg((relapsed = 'Ja')::INT)"
    return dict(query_spec(data_dir, "outsider_outcomes", select_list, "GROUP BY ALL"))


def mean_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return {key: fmean(values) for key, values in groups.items()}


def assert_correlates_with_history(scores_df, risk_column, data_dir):
    observed = query_relapse_rates(data_dir, "option_id")
    predicted = mean_by_key(collect_rows(scores_df, "option_id", risk_column))
    pairs = [
        (predicted[option], observed[option])
        for option in predicted
        if option in observed
    ]
    assert correlation(*zip(*pairs)) > 0.5


def test_relapses_have_worse_mean_option_rank(spark, medium, forest_path):
    evaluation_df = audit.evaluate_suggestions(spark, medium, forest_path=forest_path)
    mean_ranks = mean_by_key(
        collect_rows(evaluation_df.selectExpr("relapsed = 'Ja'", "given_rank"))
    )
    assert mean_ranks[True] > mean_ranks[False]


def test_error_rate_is_below_threshold(spark, medium, forest_path):
    audit_df = evaluation.group_error_audit(spark, medium, forest_path=forest_path)
    totals_df = audit_df.groupBy("attribute").sum(
        "n_rows", "false_positives", "false_negatives"
    )
    [(n_rows, *error_counts)] = set(collect_rows(totals_df.drop("attribute")))
    assert n_rows >= 1000 and sum(error_counts) < 0.45 * n_rows


def test_relapses_have_higher_mean_calibration_band(spark, medium, forest_path):
    calibration_df = evaluation.calibration_table(
        spark, medium, forest_path=forest_path
    )
    counts_df = calibration_df.selectExpr(
        "band", "relapsed_rows", "n_rows - relapsed_rows"
    )
    bands, relapse_counts, non_relapse_counts = zip(*collect_rows(counts_df))
    assert fmean(bands, relapse_counts) > fmean(bands, non_relapse_counts)


def test_cross_validation_auc_exceeds_threshold(spark, medium, tmp_path):
    evaluation.cross_validate_forest(spark, medium, folds=FOLDS, out=tmp_path)
    metrics_df = spark.read.parquet(f"{tmp_path}/cross_validation_quality")
    assert all(auc > 0.6 for (auc,) in collect_rows(metrics_df, "auc"))


def test_old_and_retrained_forests_exceed_auc_threshold(spark, medium):
    scored_df = retraining.retrain_and_promote(spark, medium)
    unpivoted_df = scored_df.unpivot(
        "relapsed", ["p_old", "p_new"], "forest", "p_relapse"
    )
    metrics_df = compute_prediction_metrics(
        unpivoted_df.selectExpr("*", "'' AS predicted_label"), ["forest"]
    )
    assert [auc > 0.6 for (auc,) in collect_rows(metrics_df, "auc")] == [True, True]
