"""Tests for joins that prefilter rows to reduce shuffling, compared against plain joins."""

import pytest
from pyspark.sql import functions as F

from tests.llm.support import make_documents_df
from tests.support import assert_same_rows, get_physical_plan, collect_rows
from whatif.llm.corpus import document_key, fetch_texts, prefiltered_join
from whatif.sources.scratch import materialize


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_prefiltered_join_matches_plain_join(spark, large_table_plans, how):
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 50 > 0, F.col("id"))
    left = spark.range(2000).withColumn("key", key)
    right = spark.range(0, 3000, 7).selectExpr("id AS key", "-id AS value")
    actual = prefiltered_join(left, right, how, keys_as_in=left)
    expected = left.join(right, "key", how)
    assert_same_rows(collect_rows(actual, *expected.columns), collect_rows(expected))


def test_fetched_texts_are_shuffled_once(spark, large_table_plans):
    docs = materialize(
        make_documents_df(spark, [(1, "a"), (1, "a"), (2, "b"), (None, None)])
    )
    lookup_keys = materialize(
        docs.filter("doc_id IS DISTINCT FROM 2").select(document_key()).distinct()
    )
    fetched = fetch_texts(docs, lookup_keys)
    shuffles = [
        line
        for line in get_physical_plan(fetched).splitlines()
        if "hashpartitioning(" in line
    ]
    # One shuffle for the texts and one for the lookup keys.
    assert sum("key#" in line for line in shuffles) == 2
    assert sorted(collect_rows(fetched, "text")) == [("",), ("a",)]
