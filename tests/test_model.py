"""Test random forest training, persistence and inspection."""

import math
from collections import defaultdict
from dataclasses import replace
from statistics import fmean, pstdev

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_rows, session_settings
from whatif.model import vocabulary
from whatif.model.forest import Forest, ForestSettings
from whatif.model.inspection import column_importances, explain, part_column, read_trees
from whatif.model.training import train
from whatif.operators.model_input import usable_outcomes
from whatif.schema import CATEGORICAL_FEATURES, FEATURES, REPORTING_DATE
from whatif.sources.tables import Tables

SETTINGS = ForestSettings(num_trees=30)


@pytest.fixture(scope="module")
def outcomes(spark, small):
    return usable_outcomes(Tables(spark, small)["outcome_history"], REPORTING_DATE)


@pytest.fixture(scope="module")
def forest(outcomes):
    return train(outcomes, SETTINGS, REPORTING_DATE)


@pytest.fixture(scope="module")
def trees(spark, forest):
    return read_trees(spark, forest)


def two_options(spark, rows_per_option):
    """Build outcomes whose only varying feature is option_id (relapse rate: 20% for 1, 70% for 2)."""
    constants = {name: F.lit(1) for name in FEATURES}
    return (
        spark.range(2 * rows_per_option)
        .withColumns(
            constants | {"option_id": F.col("id") % 2 + 1, "gender": F.lit("")}
        )
        .withColumn(
            "relapsed", F.expr("if(id DIV 2 % 10 < 5 * option_id - 3, 'Ja', 'Nee')")
        )
    )


def path_of(root, row):
    """Return a row's decision path, following the documented node numbering scheme."""
    nodes = {node.node_no: node for node in root.walk()}
    path = [root]
    while (node := path[-1]).feature:
        value = row[node.feature]
        is_left = (
            str(value) == node.category
            if node.threshold is None
            else value <= node.threshold
        )
        path.append(nodes[2 * node.node_no + (not is_left)])
    return path


def test_training_is_deterministic_across_partitioning_and_row_order(
    spark, outcomes, trees
):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        shuffled_df = outcomes.repartition(5).sortWithinPartitions(
            F.desc("recorded_at")
        )
        assert read_trees(spark, train(shuffled_df, SETTINGS, REPORTING_DATE)) == trees
    assert (
        read_trees(spark, train(outcomes, replace(SETTINGS, seed=7), REPORTING_DATE))
        != trees
    )


def test_node_weights_are_consistent_with_bootstrap_sampling(outcomes, trees):
    records = outcomes.toArrow().to_pylist()
    assert len(set(trees)) == SETTINGS.num_trees
    for root in trees:
        labels_by_node = defaultdict(list)
        for row in records:
            for node in path_of(root, row):
                labels_by_node[node.node_no].append(row["relapsed"] == "Ja")
        for node in root.walk():
            assert node.node_no < 64
            n_rows = len(labels_by_node[node.node_no])
            n_relapses = sum(labels_by_node[node.node_no])
            assert abs(node.weight - n_rows) <= 6 * math.sqrt(n_rows)
            assert abs(node.ja_weight - n_relapses) <= 6 * math.sqrt(n_relapses)
            assert not node.children or node.weight == sum(
                c.weight for c in node.children
            )


def test_scores_and_explanations_match_tree_traversal(spark, outcomes, forest, trees):
    for row in (
        explain(spark, forest, outcomes.filter("option_id IN (3, 4)"))
        .toArrow()
        .to_pylist()
    ):
        paths = [path_of(root, row) for root in trees]
        assert row["p_relapse"] == pytest.approx(
            fmean(path[-1].relapse_share for path in paths)
        )
        assert row["base_rate"] == pytest.approx(
            fmean(root.relapse_share for root in trees)
        )
        contributions = defaultdict(float)
        for path in paths:
            for parent, child in zip(path, path[1:]):
                contributions[parent.feature] += (
                    child.relapse_share - parent.relapse_share
                ) / len(trees)
        for feature in FEATURES:
            assert row[part_column(feature)] == pytest.approx(contributions[feature])


def test_save_and_load_preserve_scores(spark, outcomes, forest, tmp_path):
    assert not Forest.is_saved(spark, str(tmp_path))
    forest.save(spark, str(tmp_path))
    loaded = Forest.load(spark, str(tmp_path))
    assert replace(loaded, model=None) == replace(forest, model=None)
    assert sorted(collect_rows(loaded.score(outcomes))) == sorted(
        collect_rows(forest.score(outcomes))
    )


def test_load_rejects_partially_overwritten_forest(spark, forest, tmp_path):
    forest.save(spark, str(tmp_path))
    other_forest = train(two_options(spark, 10), SETTINGS, REPORTING_DATE)
    other_forest.model.write().overwrite().save(f"{tmp_path}/trees")
    with pytest.raises(ValueError, match="partly replaced"):
        Forest.load(spark, str(tmp_path))


def test_deduplicated_scoring_matches_per_row_scoring(
    outcomes, forest, large_table_plans
):
    direct_df = forest.predict(
        outcomes, p_relapse="p_relapse", predicted_label="predicted_label"
    )
    assert sorted(collect_rows(forest.score(outcomes), *direct_df.columns)) == sorted(
        collect_rows(direct_df)
    )


def test_unseen_categories_are_scored_and_flagged(outcomes, forest):
    def score_with_gender(gender):
        modified_df = outcomes.withColumn("gender", F.lit(gender))
        return sorted(
            collect_rows(
                forest.score(modified_df, "has_unseen"), "has_unseen", "p_relapse"
            )
        )

    assert (
        score_with_gender("new") == score_with_gender("other") != score_with_gender("M")
    )
    assert all(has_unseen for has_unseen, _ in score_with_gender("new"))
    assert not any(has_unseen for has_unseen, _ in score_with_gender("M"))


@pytest.mark.parametrize("units", [10**9, 1500], ids=["row by row", "bundled"])
def test_bootstrap_preserves_weight_of_duplicate_rows(spark, units):
    history_df = two_options(spark, 20_000)
    forest = train(history_df, replace(SETTINGS, bootstrap_units=units), REPORTING_DATE)
    roots = read_trees(spark, forest)
    assert forest.training_rows == 40_000
    assert fmean(root.weight for root in roots) == pytest.approx(40_000, rel=0.02)
    relative_stddev = pstdev(root.weight / 40_000 for root in roots)
    assert relative_stddev == pytest.approx(min(units, 40_000) ** -0.5, rel=0.4)
    split_roots = [root for root in roots if root.children]
    relapse_rates = [
        sorted(leaf.relapse_share for leaf in root.children) for root in split_roots
    ]
    assert split_roots and relapse_rates == [pytest.approx([0.2, 0.7], abs=0.07)] * len(
        split_roots
    )


def test_only_varying_feature_has_nonzero_importance(spark):
    forest = train(two_options(spark, 200), SETTINGS, REPORTING_DATE)
    expected = [(name, 1, 0.0) for name in FEATURES[1:]]
    assert_same_rows(column_importances(forest), [("option_id", 2, 1.0), *expected])


@pytest.mark.parametrize(("label", "p_relapse"), [("Ja", 1.0), ("Nee", 0.0)])
def test_trains_on_single_row_with_single_class(spark, label, p_relapse):
    history_df = (
        two_options(spark, 1).filter("id = 0").withColumn("relapsed", F.lit(label))
    )
    forest = train(history_df, SETTINGS, REPORTING_DATE)
    (row,) = forest.score(history_df, "probabilities").collect()
    assert (row.p_relapse, row.predicted_label, row.probabilities) == (
        p_relapse,
        label,
        [1],
    )
    assert collect_rows(explain(spark, forest, history_df), "base_rate") == [
        (p_relapse,)
    ]
    assert {importance for _, _, importance in column_importances(forest)} == {0.0}


def test_vocabulary_includes_only_frequent_cases(outcomes):
    forest = train(outcomes, replace(SETTINGS, min_case_share=0.01), REPORTING_DATE)
    case_counts = collect_rows(outcomes.groupBy("score_parent_id").count())
    frequent_cases = {
        str(case_id)
        for case_id, count in case_counts
        if 100 * count >= forest.training_rows
    }
    categories = forest.vocabulary.categories
    assert set(categories["score_parent_id"]) == frequent_cases and 0 < len(
        frequent_cases
    ) < len(case_counts)
    assert len(categories) == len(CATEGORICAL_FEATURES) + 1
    assert forest.training_rows == outcomes.count()


def test_splits_on_rare_categories_in_large_history(spark):
    is_rare = F.col("id") < 100
    history_df = two_options(spark, 150_000).withColumns(
        {
            "option_id": F.when(is_rare, 10 + F.col("id") % 10).otherwise(
                F.col("option_id")
            ),
            "relapsed": F.when(is_rare, "Ja")
            .when(F.col("id") == 100, "Onbekend")
            .otherwise("Nee"),
        }
    )
    forest = train(history_df, ForestSettings(num_trees=40), REPORTING_DATE)
    nodes = [node for root in read_trees(spark, forest) for node in root.walk()]
    split_categories = {
        int(node.category) for node in nodes if node.feature == "option_id"
    }
    assert split_categories >= set(range(10, 20))
    assert min(collect_rows(forest.score(history_df.filter(is_rare)), "p_relapse")) > (
        0.05,
    )


def test_join_encoding_matches_literal_list_encoding(
    spark, outcomes, forest, trees, monkeypatch
):
    input_df = outcomes.withColumn("theme_id", F.col("theme_id") * 2)
    expected = sorted(collect_rows(forest.score(input_df, "has_unseen")))
    monkeypatch.setattr(vocabulary, "MAX_LISTED_VALUES", 2)
    assert sorted(collect_rows(forest.score(input_df, "has_unseen"))) == expected
    assert read_trees(spark, train(outcomes, SETTINGS, REPORTING_DATE)) == trees


def test_training_rejects_empty_input(outcomes):
    with pytest.raises(ValueError, match="no training rows"):
        train(outcomes.filter("age > 5000"), SETTINGS, REPORTING_DATE)


def test_oversized_vocabulary_raises_with_column_name(outcomes, monkeypatch):
    monkeypatch.setattr(vocabulary, "MAX_SLOTS", 50)
    with pytest.raises(ValueError, match="residence_id has"):
        train(outcomes, SETTINGS, REPORTING_DATE)
