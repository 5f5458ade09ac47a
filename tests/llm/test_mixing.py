"""Tests for source mixing, compared against a water-filling reference using exact fractions."""

from collections import Counter
from fractions import Fraction

from tests.llm.support import (
    make_documents_df,
    random_words,
    read_parquet_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_physical_plan, collect_rows, table
from whatif.llm.mixing import MixSettings, mix_counts, mix_documents, mix_sources

# Skewed towards one source; the small sources reach their epoch caps in different iterations.
DOC_COUNTS_BY_SOURCE = {
    "Z": 3,
    "a": 400,
    "b": 10,
    "é": 70,
    "\uffff": 60,
    "😀": 1,
    "": 20,
    None: 30,
}
CORPUS = [
    (1000 * n + k, " ".join(random_words(1000 * n + k, 1 + k % 17)), None, source)
    for n, (source, count) in enumerate(DOC_COUNTS_BY_SOURCE.items())
    for k in range(count)
]
EDGE_CASE_DOCS = [
    *[(-1, None, None, "a"), (-2, " \t\v\r\n", None, "Z"), (-3, "", None, "no words")],
    *[
        (-4, "no\u00a0break", None, "b"),
        (None, "no id", None, "b"),
        (-5, "long " * 900, None, "a"),
    ],
    *[(-6, "said twice", None, "é")] * 2,
]


def exact_targets(sizes, weights, budget=1, max_epochs=3):
    targets, remaining, uncapped = (
        {},
        Fraction(budget) * sum(sizes.values()),
        set(weights),
    )
    while uncapped:
        level = remaining / sum(weights[source] for source in uncapped)
        capped = {
            source
            for source in uncapped
            if level * weights[source] > max_epochs * sizes[source]
        }
        if not capped:
            return targets | {source: level * weights[source] for source in uncapped}
        targets |= {source: max_epochs * sizes[source] for source in capped}
        remaining, uncapped = (
            remaining - sum(targets[source] for source in capped),
            uncapped - capped,
        )
    return targets


def assert_valid_mix(actual, corpus, weights=None, **settings):
    word_counts = [
        (n, len((text or "").encode().split()), source) for n, text, _, source in corpus
    ]
    sizes = Counter()
    max_doc_sizes = Counter()
    sampled_words = Counter()
    for _, size, source in word_counts:
        sizes[source] += size
        max_doc_sizes[source] = max(max_doc_sizes[source], size)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = weights or {
        source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)
    }
    targets = Counter(exact_targets(sizes, weights, **settings))

    expected = [
        (n, size, sizes[source], float(targets[source]))
        for n, size, source in word_counts
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    for _, size, _, _, words_taken, source, copies in actual:
        assert words_taken == copies * size and copies <= settings.get("max_epochs", 3)
        assert (
            copies - targets[source] // sizes[source] in (0, 1) if size else copies == 0
        )
        sampled_words[source] += words_taken
    assert all(
        abs(sampled_words[source] - targets[source]) <= max_doc_sizes[source] / 2
        for source in sizes
    )


def test_edge_case_mix_is_independent_of_partitioning(spark, large_table_plans):
    docs = with_clashing_columns(make_documents_df(spark, CORPUS + EDGE_CASE_DOCS))
    counts = mix_counts(docs)
    actual = collect_rows(counts)
    assert_valid_mix(actual, CORPUS + EDGE_CASE_DOCS)
    assert "Python" not in get_physical_plan(counts)

    copies = {row[0]: row[-1] for row in actual}
    expected = [row for row in collect_rows(docs) for _ in range(copies[row[0]])]
    assert_same_rows(collect_rows(mix_sources(docs.repartition(5, "text"))), expected)


def test_respects_custom_weights_and_seed(spark):
    weight_rows = [
        ("a", 1.0),
        ("a", 3.0),
        (None, 1.0),
        ("b", float("nan")),
        ("Z", -1.0),
        ("else", 9.0),
    ]
    weights = table(spark, "source string, weight double", weight_rows)
    docs = make_documents_df(spark, CORPUS)
    mixes = [
        collect_rows(mix_counts(docs, weights, MixSettings(0.5, 2, seed)))
        for seed in (1, 2)
    ]
    for actual in mixes:
        assert_valid_mix(actual, CORPUS, {"a": 3, None: 1}, budget=0.5, max_epochs=2)
    assert set(mixes[0]) != set(mixes[1])


def test_oversized_budget_is_capped_at_max_epochs(spark):
    actual = mix_counts(
        make_documents_df(spark, CORPUS), settings=MixSettings(budget=10)
    )
    assert set(collect_rows(actual, "copies")) == {(3,)}


def test_handles_empty_input(spark):
    assert mix_counts(make_documents_df(spark, [])).isEmpty()


def test_mix_is_valid_on_medium_dataset(spark, medium):
    corpus = read_parquet_rows(medium, "documents", "doc_id", "text", "lang", "source")
    assert_valid_mix(collect_rows(mix_documents(spark, medium)), corpus)
