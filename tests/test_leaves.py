"""Test leaf-mask scoring against MLlib's tree traversal."""

from unittest.mock import Mock

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tests.support import get_physical_plan, collect_rows
from whatif.model import training
from whatif.model.forest import ForestSettings
from whatif.operators.model_input import usable_outcomes
from whatif.operators.options import LazyCandidates
from whatif.schema import FEATURES, REPORTING_DATE
from whatif.sources.scratch import materialize
from whatif.sources.tables import Tables


@pytest.mark.parametrize("expanded_rows", [10**6, 0], ids=["fitted", "grown"])
def test_scores_match_mllib_without_per_row_traversal(
    spark, small, monkeypatch, expanded_rows
):
    monkeypatch.setattr(training, "_MAX_EXPANDED_ROWS", expanded_rows)
    outcomes_df = usable_outcomes(
        Tables(spark, small)["outcome_history"], REPORTING_DATE
    )
    forest = training.train(
        outcomes_df, ForestSettings(num_trees=20, max_depth=10), REPORTING_DATE
    )
    partly_unseen_df = outcomes_df.withColumn("theme_id", F.col("theme_id") * 2).select(
        *FEATURES
    )
    model = forest.model
    mllib_df = model.transform(
        forest.vocabulary.encode(partly_unseen_df), {model.leafCol: "leaves"}
    )
    array_columns = [
        vector_to_array(F.col(name)).alias(name) for name in ("probability", "leaves")
    ]
    expected = sorted(collect_rows(mllib_df, *FEATURES, *array_columns))
    assert max(max(row[-1]) for row in expected) > 32

    monkeypatch.setattr(type(model), "transform", Mock(side_effect=AssertionError))
    actual_df = forest.predict(
        partly_unseen_df, shares="probabilities", leaves="leaves"
    )
    assert sorted(collect_rows(actual_df)) == expected


def test_scores_are_materialized_and_joined_only_for_duplicate_features(
    spark, small, large_table_plans
):
    tables = Tables(spark, small)
    outcomes_df = usable_outcomes(tables["outcome_history"], REPORTING_DATE)
    forest = training.train(outcomes_df, ForestSettings(num_trees=5), REPORTING_DATE)
    distinct_df = materialize(
        outcomes_df.select(*FEATURES).dropDuplicates(["residence_id", "age"])
    )
    duplicated_df = distinct_df.crossJoin(spark.range(5)).drop("id")

    def build_candidates(profiles_df):
        return LazyCandidates(
            profiles_df.drop("option_id"), tables["intervention_options"]
        )

    for distinct, duplicated in [
        (distinct_df, duplicated_df),
        (build_candidates(distinct_df), build_candidates(duplicated_df)),
    ]:
        direct_df = forest.score(distinct)
        joined_df = forest.score(duplicated)
        assert "Join" not in get_physical_plan(
            direct_df
        ) and "Join" in get_physical_plan(joined_df)
        assert (
            sorted(collect_rows(joined_df, *direct_df.columns))
            == sorted(collect_rows(direct_df) * 5)
            != []
        )
