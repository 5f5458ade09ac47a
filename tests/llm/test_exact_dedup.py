"""Tests for exact deduplication, compared against grouping directly by text."""

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    make_documents_df,
    run_duckdb_query,
    write_input_tables,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_physical_plan, collect_rows
from whatif.llm import exact_dedup
from whatif.llm.exact_dedup import (
    EXACT_DUPLICATES_SQL,
    MergeSettings,
    drop_exact_duplicates,
    exact_duplicate_groups,
    group_equal_documents,
)

LONG_TEXT = "long " * 200_000
TEXTS = [
    *(
        None,
        "",
        " ",
        "\t\r\n",
        "a b",
        "a\vb",
        "a \f b",
        "a  b",
        " a b",
        "a b\n",
        "A b",
        "a\u00a0b",
    ),
    *(LONG_TEXT, LONG_TEXT.replace(" ", "\n"), LONG_TEXT + "x"),
]
CORPUS = [
    *enumerate(TEXTS),
    *[(900 - n, "hot" if n % 3 else f"text {n % 60}") for n in range(300)],
    *[(None, "a b"), (None, "only without id"), (4, "a b"), (4, "same id, other text")],
]


def first_letter(text):
    return text.substr(1, 1).cast("binary")


def test_groups_match_duckdb_on_medium_dataset(spark, medium):
    expected = run_duckdb_query(medium, "documents", EXACT_DUPLICATES_SQL)
    assert_same_rows(collect_rows(group_equal_documents(spark, medium)), expected)


@pytest.mark.parametrize("runs, fan_in", [(1, 8), (9, 2), (10, 3)])
def test_groups_are_independent_of_merge_tree_shape(
    spark, large_table_plans, tmp_path, runs, fan_in
):
    docs = with_clashing_columns(make_documents_df(spark, CORPUS))
    groups = exact_duplicate_groups(docs.repartition(runs), MergeSettings(fan_in))
    expected = run_duckdb_query(
        write_input_tables(tmp_path, documents=docs), "documents", EXACT_DUPLICATES_SQL
    )
    assert_same_rows(
        collect_rows(groups.withColumn("digest", F.lower(F.hex("digest")))), expected
    )


def test_keeps_one_row_per_duplicate_group(spark):
    corpus = [
        (2, "a b"),
        (1, "a\nb"),
        (1, "a\nb"),
        (4, ""),
        (3, None),
        (None, "c"),
        (None, "c"),
    ]
    deduplicated = drop_exact_duplicates(
        with_clashing_columns(make_documents_df(spark, corpus))
    )
    expected = [(1, "a\nb", "own key"), (3, None, "own key"), (None, "c", "own key")]
    assert_same_rows(collect_rows(deduplicated, "doc_id", "text", "key"), expected)


def test_runs_are_sort_merged_in_logarithmic_rounds(spark):
    digests = spark.range(9).select(
        *[F.col("id").alias(name) for name in ("key", "run")],
        F.encode(F.col("id").cast("string"), "utf-8").alias("digest"),
        exact_dedup._witness(F.col("id").cast("string")).alias("witness"),
    )
    plan = get_physical_plan(exact_dedup._tree_merge_digests(digests, fan_in=2))
    assert plan.count("REPARTITION_BY_COL") == 4 and "HashAggregate" not in plan


def test_merge_detects_digest_collision(spark):
    docs = make_documents_df(spark, [(1, "ab"), (2, "ac")])
    with pytest.raises(Exception, match="same digest"):
        exact_duplicate_groups(
            docs, MergeSettings(digest=first_letter, compare_texts=False)
        )


def test_text_comparison_detects_collision_missed_by_merge(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_witness", F.octet_length)
    docs = make_documents_df(spark, [(1, "ab"), (2, "ac")])
    with pytest.raises(ValueError, match="same digest"):
        exact_duplicate_groups(docs, MergeSettings(digest=first_letter))


def test_handles_empty_input(spark):
    assert exact_duplicate_groups(make_documents_df(spark, [])).isEmpty()
