"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    make_documents_df,
    edited,
    random_words,
    read_parquet_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows, table
from whatif.llm import near_dedup
from whatif.llm.graph import star_components
from whatif.llm.minhash import shingle_sets, minhash_signatures
from whatif.llm.near_dedup import (
    NearDuplicateSettings,
    drop_near_duplicates,
    near_duplicate_groups,
)


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width, 0) + 1)
        if words
    }


def find_connected_components(n_nodes, edges):
    components = [{node} for node in range(n_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for node in components[a]:
                components[node] = components[a]
    return components


def brute_force_groups(corpus, width, min_percent):
    doc_shingles = [shingles(text, width) for _, text in corpus]

    def is_similar(a, b):
        overlap = len(a & b)
        return overlap and 100 * overlap >= min_percent * (len(a) + len(b) - overlap)

    edges = [
        (a, b)
        for a, b in combinations(range(len(doc_shingles)), 2)
        if is_similar(doc_shingles[a], doc_shingles[b])
    ]
    for (doc_id, _), shingle_set, component in zip(
        corpus, doc_shingles, find_connected_components(len(doc_shingles), edges)
    ):
        min_doc_id = min({corpus[n][0] for n in component} - {None}, default=None)
        yield doc_id, len(shingle_set), min_doc_id, doc_id == min_doc_id


def make_edge_case_corpus():
    long_words = random_words(1, 30_000)
    chain_words = random_words(2, 400)
    boundary_words = random_words(3, 104)
    texts = [
        *(
            None,
            "",
            " \n",
            "one",
            " ONE\t",
            "one two",
            "two one",
            "É",
            "é",
            "a " * 7,
            "a " * 9,
        ),
        *(
            edited(long_words),
            edited(long_words, 5, 29_999),
            edited(long_words[:15_000]),
        ),
        *[edited(chain_words[start : start + 100]) for start in range(0, 300, 7)],
        # The first two share exactly 80% of their shingles; the third is one shingle below the threshold.
        *(
            edited(boundary_words),
            edited(boundary_words[:84]),
            edited(boundary_words[21:]),
        ),
        *[edited(random_words(4, 50))] * 30,
    ]
    return [
        *enumerate(texts),
        (None, "one"),
        (None, "alone"),
        (None, None),
        (3, "one"),
        (3, "b"),
    ]


def test_edge_case_documents_match_brute_force(spark, large_table_plans):
    corpus = make_edge_case_corpus()
    groups_df = near_duplicate_groups(
        with_clashing_columns(make_documents_df(spark, corpus))
    )
    assert_same_rows(collect_rows(groups_df), brute_force_groups(corpus, 5, 80))


def test_finds_similar_pairs_that_do_not_match_bucket_centres(spark):
    # Each text is a shared passage plus a suffix. The centre of nearly every bucket is the passage
    # alone, which is too short to match; the others match if their suffixes overlap enough.
    passage = random_words(5, 400)
    suffix_words = random_words(6, 1200)
    rng = random.Random(0)
    starts = [rng.randrange(1150) for _ in range(150)]
    texts = [passage, *[passage + suffix_words[start : start + 9] for start in starts]]
    corpus = list(enumerate(map(edited, texts)))
    settings = NearDuplicateSettings(
        1, min_percent=98, band_rows=1, cell_shingles=20_000
    )
    expected = list(brute_force_groups(corpus, 1, 98))
    assert 40 < sum(is_kept for *_, is_kept in expected) < 120
    assert_same_rows(
        collect_rows(near_duplicate_groups(make_documents_df(spark, corpus), settings)),
        expected,
    )


def test_shared_passage_does_not_trigger_extra_comparisons(spark, monkeypatch):
    monkeypatch.delattr(near_dedup, "_remaining_links")
    corpus = [
        (n, edited(random_words(0, 120) + random_words(n, 40))) for n in range(1, 300)
    ]
    assert near_duplicate_groups(make_documents_df(spark, corpus)).filter(
        "kept"
    ).count() == len(corpus)


def test_keeps_one_row_per_duplicate_group(spark):
    words = random_words(7, 200)
    corpus = [
        (2, edited(words)),
        *[(1, edited(words, position)) for position in (9, 9, 50)],
    ]
    docs_df = with_clashing_columns(
        make_documents_df(spark, [*corpus, (3, None), (4, None), (None, "else")])
    )
    deduplicated = collect_rows(drop_near_duplicates(docs_df))
    assert sorted(row[0] or 0 for row in deduplicated) == [0, 1, 3, 4] and set(
        deduplicated
    ) <= set(collect_rows(docs_df))


def test_handles_empty_input(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).isEmpty()


def test_sample_documents_match_brute_force(spark, small):
    expected = brute_force_groups(
        read_parquet_rows(small, "documents", "doc_id", "text"), 3, 85
    )
    assert_same_rows(collect_rows(near_dedup.group_near_copies(spark, small)), expected)


@pytest.mark.parametrize("n_words", [4, 40, 2000])
def test_signatures_estimate_jaccard_regardless_of_empty_bins(n_words):
    texts = [random_words(seed, n_words) for seed in range(150)]
    variants = [
        [edited(words[: len(words) // divisor]) for words in texts]
        for divisor in (1, 2)
    ]
    full_signatures, half_signatures = (
        minhash_signatures(shingle_sets(pa.array(variant), 1), 180)
        for variant in variants
    )
    assert full_signatures.all() and np.mean(
        full_signatures == half_signatures
    ) == pytest.approx(0.5, abs=0.03)


def test_finds_connected_components_across_blocks(spark):
    edges = [
        *[(0, n) for n in range(1, 40)],
        *[(n, n + 1) for n in range(40, 70)],
        (80, 81),
    ]
    actual = star_components(
        table(spark, "a bigint, b bigint", edges), edges_per_block=9
    )
    actual, expected = dict(collect_rows(actual)), find_connected_components(82, edges)
    assert len(actual) == 73 and len(set(actual.values())) == 3
    assert all(component in expected[node] for node, component in actual.items())
