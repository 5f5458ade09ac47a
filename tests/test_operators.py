"""Test distributed operators against brute-force reference implementations."""

import random
from datetime import date, datetime, timedelta
from fractions import Fraction

import pytest
from pyspark.errors import PySparkException
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    collect_rows,
    session_settings,
    query_spec,
    sql,
    table,
)
from whatif.operators import options, partitioning
from whatif.operators.as_of import as_of_join
from whatif.operators.components import linked_groups
from whatif.operators.counting import estimate_distinct_counts, frequent_values
from whatif.operators.encoding import CategoryIndex, index_in_list
from whatif.operators.holdout import LeakageError, assign_fold, require_disjoint
from whatif.operators.metrics import compute_prediction_metrics
from whatif.operators.partitioning import (
    lookup_join,
    many_to_many_join,
    split_by_bloom_filter,
)
from whatif.plans import steps
from whatif.plans.evidence import candidate_support, grow_decision_tree
from whatif.plans.features import (
    build_feature_table,
    build_model_input,
    cohort_holdout_split,
)
from whatif.plans.people import (
    linked_cohort,
    linked_subject_groups,
    parse_birth_dates,
    subject_ages,
)
from whatif.schema import FEATURES, NUMERIC_FEATURES
from whatif.sources.outputs import read_json_document

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def largest_partition_share(df):
    sizes = [n for _, n in collect_rows(df.groupBy(F.spark_partition_id()).count())]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, large_table_plans, how):
    facts_df = spark.range(3000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE int(id % 500) END AS key",
        "id % 5 AS n",
    )
    lookup_df = spark.range(600).selectExpr("id % 300 AS key", "id AS detail")
    expected = collect_rows(facts_df.join(lookup_df, "key", how))
    assert_same_rows(
        collect_rows(lookup_join(facts_df, lookup_df, ["key"], how)), expected
    )


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
@pytest.mark.parametrize("detail", ["id", "0"], ids=["distinct rows", "exact copies"])
def test_salted_join_distributes_hot_key_across_partitions(
    spark, large_table_plans, hot_key, detail
):
    facts_df = spark.range(60_000, numPartitions=64).selectExpr(
        f"if(id % 2 = 0, {hot_key}, id) AS key", f"{detail} AS detail"
    )
    with session_settings(spark, NO_COALESCE_CONF):
        lookup_df = spark.range(1000).toDF("key")
        assert largest_partition_share(facts_df.join(lookup_df, "key", "left")) > 0.5
        assert (
            largest_partition_share(lookup_join(facts_df, lookup_df, ["key"], "left"))
            < 0.25
        )


def test_many_to_many_join_handles_skew_on_both_sides(
    spark, large_table_plans, monkeypatch
):
    monkeypatch.setattr(partitioning, "_STRIP_ROWS", 10)
    left_df = spark.range(300).selectExpr(
        "if(id < 150, 1, nullif(id % 40, 0)) AS key", "id AS a"
    )
    right_df = spark.range(200).selectExpr(
        "if(id < 100, 1, nullif(id % 60, 0)) AS key", "id AS b"
    )
    joined_df = many_to_many_join(left_df, right_df, "key")
    assert_same_rows(
        collect_rows(joined_df), collect_rows(left_df.join(right_df, "key"))
    )
    assert largest_partition_share(joined_df) < 0.25


def test_cross_join_options_handles_catalogue_above_list_limit(spark, monkeypatch):
    catalogue_df = spark.range(30).selectExpr(
        "id AS option_id", "nullif(id % 3, 2) AS is_inactive"
    )
    expected = [(n, option) for n in range(5) for option in range(0, 30, 3)]
    assert_same_rows(
        collect_rows(options.cross_join_options(spark.range(5), catalogue_df)), expected
    )
    monkeypatch.setattr(options, "MAX_LISTED_OPTIONS", 3)
    assert_same_rows(
        collect_rows(options.cross_join_options(spark.range(5), catalogue_df)), expected
    )


def test_candidate_support_matches_spec_with_chunked_catalogue(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr(options, "MAX_LISTED_OPTIONS", 2)
    expected = query_spec(awkward, "candidate_support")
    assert_same_rows(collect_rows(candidate_support(spark, awkward)), expected)


def test_category_index_matches_string_indexer_order_across_partitions(spark):
    df = spark.range(5000).selectExpr(
        "id * id % 1201 AS wide", "string(id % 7 % 4) AS narrow"
    )
    with session_settings(spark, NO_COALESCE_CONF):
        index = CategoryIndex.fit(df, ["narrow", "wide"])
    indexer_model = StringIndexer(
        inputCols=["narrow", "wide"], outputCols=["a", "b"]
    ).fit(df)
    narrow_labels, wide_labels = indexer_model.labelsArray
    assert collect_rows(
        index.table.orderBy("vector_pos"), "vector_pos", "category"
    ) == list(enumerate(narrow_labels + wide_labels))
    encoded_df = index.with_indexes(
        table(spark, "wide long, narrow string", [(4, "2"), (-1, None)])
    )
    assert sorted(collect_rows(encoded_df, "wide_index", "narrow_index")) == [
        (wide_labels.index("4"), narrow_labels.index("2")),
        (len(wide_labels), len(narrow_labels)),
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    all_df = spark.range(50_000)
    keys_df = spark.range(0, 50_000, 50)
    possible_matches, unmatched = (
        set(collect_rows(df)) for df in split_by_bloom_filter(all_df, keys_df, "id")
    )
    assert (
        possible_matches >= set(collect_rows(keys_df))
        and len(possible_matches) < 1000 + 0.02 * 49_000
    )
    assert unmatched == set(collect_rows(all_df)) - possible_matches


def test_as_of_join_returns_latest_effective_version(spark, large_table_plans):
    rng = random.Random(3)

    def generate_event():
        timestamp = datetime(1969, 12, 31, 22) + timedelta(
            minutes=10 * rng.randrange(30)
        )
        return rng.choice([1, 1, 1, 2, 3, None]), timestamp

    events = [generate_event() for _ in range(200)]
    versions = [(*generate_event(), n) for n in range(40)]
    joined_df = as_of_join(
        table(spark, "key int, at timestamp_ntz", events),
        table(spark, "key int, since timestamp_ntz, number int", versions),
        "key",
        "at",
        ["since", "number"],
    )

    def get_latest_version(key, as_of):
        eligible = [
            (valid_from, n)
            for version_key, valid_from, n in versions
            if key and version_key == key and valid_from <= as_of
        ]
        return max(eligible)[1] if eligible else None

    assert_same_rows(
        collect_rows(joined_df, "key", "at", "version.number"),
        [(*event, get_latest_version(*event)) for event in events],
    )


def test_holdout_split_partition_retains_all_columns(spark, awkward, tmp_path):
    cohort_holdout_split(spark, awkward, out=tmp_path)
    held_out = sql(
        awkward, "FROM outcome_history SEMI JOIN cohort_members USING (subject_id)"
    )
    written_rows = collect_rows(spark.read.parquet(f"{tmp_path}/holdout/side=score"))
    assert_same_rows(written_rows, held_out.fetchall())
    counts = read_json_document(spark, f"{tmp_path}/holdout_counts")
    assert (
        counts["held_out_rows"]
        == counts["total_rows"] - counts["training_rows"]
        == len(written_rows)
    )


def brute_force_groups(subjects, links):
    components = {subject: {subject} for subject in subjects}
    first_subject_by_case = {}
    for subject, case_id in links:
        merged = (
            components[subject]
            | components[first_subject_by_case.setdefault(case_id, subject)]
        )
        components |= dict.fromkeys(merged, merged)
    return [
        (subject, min(members), len(members)) for subject, members in components.items()
    ]


def test_linked_groups_handle_long_chains_and_large_cases(spark):
    subjects = list(range(-100, 1400))
    random.Random(3).shuffle(subjects)
    chain_subjects = subjects[:900]
    large_case_subjects = subjects[900:1300]
    links = [
        (subject, n + offset)
        for n, subject in enumerate(chain_subjects)
        for offset in (0, 1)
    ]
    links += [(subject, 5000) for subject in large_case_subjects]
    groups_df = linked_groups(
        table(spark, "subject_id long", zip(subjects)),
        table(spark, "subject_id long, case_id long", links * 2),
        spark.range(6000).toDF("case_id"),
    )
    assert_same_rows(collect_rows(groups_df), brute_force_groups(subjects, links))


@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_linked_groups_ignore_unknown_subjects_and_cases(
    spark, large_table_plans, request, tables
):
    data_dir = request.getfixturevalue(tables)
    subjects = [
        n for (n,) in sql(data_dir, "SELECT subject_id FROM subjects").fetchall()
    ]
    links = query_spec(data_dir, "reported_cases", "subject_id, case_id")
    assert_same_rows(
        collect_rows(linked_subject_groups(spark, data_dir)),
        brute_force_groups(subjects, links),
    )


def test_linked_cohort_includes_entire_groups(spark, small):
    subjects = [n for (n,) in sql(small, "SELECT subject_id FROM subjects").fetchall()]
    members = {n for (n,) in sql(small, "FROM cohort_members").fetchall()}
    groups = brute_force_groups(
        subjects, query_spec(small, "reported_cases", "subject_id, case_id")
    )
    cohort_groups = {group for subject, group, _ in groups if subject in members}
    expected = [
        (n, group, n in members) for n, group, _ in groups if group in cohort_groups
    ]
    assert len(members) < len(expected) < len(subjects)
    assert_same_rows(collect_rows(linked_cohort(spark, small)), expected)


def brute_force_tree(outcomes, node_no=1):
    """Yield tree nodes using exact fractions. Each outcome is (*features, relapsed)."""

    def compute_weighted_gini(rows):
        relapses = sum(row[-1] for row in rows)
        return Fraction(2 * relapses * (len(rows) - relapses), len(rows))

    best_split, best_gain = None, 0
    for i, feature in enumerate(FEATURES if node_no < 32 else ()):
        is_numeric = feature in NUMERIC_FEATURES
        for value in sorted(
            {row[i] for row in outcomes}, key=None if is_numeric else str
        ):
            branches = [], []
            for row in outcomes:
                branches[row[i] > value if is_numeric else row[i] != value].append(row)
            gain = branches[1] and compute_weighted_gini(outcomes) - sum(
                map(compute_weighted_gini, branches)
            )
            if gain and gain > best_gain:
                best_split = (feature, str(value), branches)
                best_gain = gain
    feature, value, branches = best_split or (None, None, ())
    yield node_no, feature, value, len(outcomes), sum(row[-1] for row in outcomes)
    for branch_index, branch_rows in enumerate(branches):
        yield from brute_force_tree(branch_rows, 2 * node_no + branch_index)


def test_prediction_metrics_match_brute_force(spark):
    rng = random.Random(5)
    probabilities = [
        0.0,
        1.0,
        0.5,
        0.5 + 1e-9,
        0.5 + 2e-9,
        *[rng.random() for _ in range(30)],
    ]
    scored_rows = [
        (
            1,
            rng.choice(probabilities),
            rng.choice(["Ja", "Nee", "ja"]),
            rng.choice(["Ja", "Nee"]),
        )
        for _ in range(400)
    ]
    positives = [p for _, p, label, _ in scored_rows if label == "Ja"]
    negatives = [p for _, p, label, _ in scored_rows if label != "Ja"]
    u_statistic = sum((a > b) + (a == b) / 2 for a in positives for b in negatives)
    brier = (sum((1 - p) ** 2 for p in positives) + sum(p**2 for p in negatives)) / 400
    accuracy = sum(row[2] == row[3] for row in scored_rows) / 400

    schema = "part int, p_relapse double, relapsed string, predicted_label string"
    df = table(spark, schema, [*scored_rows, (2, 0.5, "Ja", "Ja")])
    assert_same_rows(
        collect_rows(compute_prediction_metrics(df, ["part"])),
        [
            (1, 400, accuracy, brier, u_statistic / len(positives) / len(negatives)),
            (2, 1, 1.0, 0.25, None),
        ],
    )


def test_folds_are_balanced_and_overlap_raises_leakage_error(spark):
    subjects_df = spark.range(0, 50_000, 5).toDF("subject_id")
    fold_sizes = dict(collect_rows(subjects_df.groupBy(assign_fold()).count()))
    assert sorted(fold_sizes) == [0, 1, 2, 3, 4]
    assert all(1800 < size < 2200 for size in fold_sizes.values())
    require_disjoint(
        subjects_df.filter(assign_fold() != 0), subjects_df.filter(assign_fold() == 0)
    )
    with pytest.raises(LeakageError, match="such as 10"):
        require_disjoint(
            subjects_df, table(spark, "subject_id long", [(10,), (11,), (None,)])
        )


def test_distinct_estimate_is_accurate_and_deterministic_above_sketch_size(spark):
    def estimate(num_partitions):
        df = spark.range(600_000, numPartitions=num_partitions)
        return estimate_distinct_counts(
            df.selectExpr("1 AS g", "id DIV 2 AS v"), ["g"], "v"
        ).first()

    assert estimate(1) == estimate(7)
    assert estimate(3).n_distinct == pytest.approx(300_000, rel=0.03)


def test_frequent_values_finds_heavy_hitter_in_high_cardinality_column(spark):
    df = spark.range(400_000, numPartitions=5).selectExpr(
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 201 = 1 THEN -2 ELSE id END AS key"
    )
    (heavy_hitter,) = frequent_values(df, ["key"], 0.01).collect()
    assert heavy_hitter.value == -1
    assert heavy_hitter.approx_rows == pytest.approx(4000, abs=1000)


def test_strict_birth_date_parsing_raises_with_column_name(spark, awkward):
    with pytest.raises(PySparkException, match="column birth_text holds no valid date"):
        parse_birth_dates(spark, awkward, strict=True).collect()


def test_subject_ages_use_as_of_date(spark, awkward):
    ages_df = subject_ages(spark, awkward, as_of=date(2000, 2, 13))
    assert dict(collect_rows(ages_df, "subject_id", "age"))[6] == 9


def test_integer_lookup_matches_string_lookup(spark):
    near_misses = ["07", "+7", " 7", "7.0", "7\n", "-0", "", "\u0667", str(2**63)]
    numbers = [7, 0, -3, 2**63 - 1, -(2**63)]
    categories = [*near_misses, *map(str, numbers)]
    df = table(spark, "n long", zip([*numbers, 8, None]))
    actual = collect_rows(
        df.select(
            index_in_list("n", categories, is_integer=True),
            index_in_list("n", categories),
        )
    )
    expected_indexes = [
        *range(len(near_misses), len(categories)),
        len(categories),
        len(categories),
    ]
    assert actual == list(zip(expected_indexes, expected_indexes))
