"""Tests for benchmark decontamination, compared against brute-force sliding-window matching."""

import math
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from tests.llm.support import (
    make_documents_df,
    edited,
    random_words,
    read_parquet_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows, table
from whatif.llm.decontamination import (
    FINGERPRINT_BITS,
    MatchSettings,
    drop_contaminated,
    find_benchmark_items,
    flag_contaminated_documents,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"

# Synthetic items. The last three share an instruction that is weighted below their unique text.
INSTRUCTION = random_words(99, 30)
ITEMS_WITH_INSTRUCTION = [INSTRUCTION + random_words(seed, 7) for seed in (4, 5, 6)]
ITEM_WORDS = [
    random_words(1, 5),
    random_words(2, 16),
    random_words(3, 60),
    *ITEMS_WITH_INSTRUCTION,
]
ITEMS = [
    *enumerate(map(edited, ITEM_WORDS)),
    *[(10, None), (11, ""), (12, "too short"), (13, edited(ITEM_WORDS[1]).upper())],
    (None, edited(random_words(7, 9))),
]


def make_corpus():
    filler = random_words(50, 200)
    long_item = ITEM_WORDS[2]
    texts = [
        *(
            None,
            "",
            "too short",
            edited(filler),
            edited(ITEM_WORDS[0]),
            edited(random_words(7, 9)),
        ),
        *[
            edited(filler[:offset] + long_item + filler[offset:])
            for offset in (0, 59, 60, 61, 200)
        ],
        *[edited(filler[:9] + long_item[:end] + filler[9:]) for end in range(44, 54)],
        *(
            edited(long_item, 30),
            edited(long_item, 20, 40),
            edited(long_item, 15, 30, 45),
            edited(long_item[::-1]),
        ),
        " | ".join(ITEM_WORDS[1] * 3).upper() + "!\n" + edited(ITEM_WORDS[4]),
        edited(INSTRUCTION + filler),
    ]
    return [*enumerate(texts), (None, texts[6]), (4, texts[4]), (4, texts[3])]


def tokenize(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def shingles(words):
    return set(zip(*[words[n:] for n in range(min(5, len(words)))]))


def fingerprint(words):
    hashes = np.array(
        [xxhash.xxh64_intdigest(word.encode(), 42) for word in words], np.uint64
    )
    bits = hashes[:, None] >> np.arange(FINGERPRINT_BITS, dtype=np.uint64) & np.uint64(
        1
    )
    return 2 * bits.sum(axis=0) > len(words)


def brute_force_matches(text, items=ITEMS):
    items = [
        (item_id, tokenize(item))
        for item_id, item in items
        if item_id not in (10, 11, 13)
    ]
    item_freq = Counter(shingle for _, item in items for shingle in shingles(item))
    words = tokenize(text)
    for item_id, item in items:
        weights = {
            s: round(1000 * math.log1p(len(items) / item_freq[s]))
            for s in shingles(item)
        }
        total_weight = sum(weights.values())
        item_fingerprint = fingerprint(item)
        windows = []
        for start in range(max(len(words) - len(item), 0) + 1):
            window = words[start : start + len(item)]
            matched_weight = sum(
                weights.get(shingle, 0) for shingle in shingles(window)
            )
            distance = int((fingerprint(window) != item_fingerprint).sum())
            if 100 * matched_weight >= 80 * total_weight:
                windows.append((-matched_weight, distance, start))
        if windows:
            matched_weight, distance, start = min(windows)
            yield item_id, start, min(
                len(item), len(words)
            ), distance, -matched_weight / total_weight


@pytest.mark.parametrize(
    "settings",
    [
        MatchSettings(),
        MatchSettings(screen=False),
        MatchSettings(radius=7, blocks=4, max_broadcast_rows=0),
    ],
    ids=["default", "unscreened", "shuffled"],
)
def test_matches_brute_force_reference(spark, large_table_plans, settings):
    docs = make_documents_df(spark, make_corpus())
    items = table(spark, BENCHMARK_SCHEMA, ITEMS)
    actual = collect_rows(
        find_benchmark_items(*map(with_clashing_columns, (docs, items)), settings)
    )
    expected = [
        (doc_id, list(brute_force_matches(text))) for doc_id, text in make_corpus()
    ]
    assert_same_rows(
        [row[:2] for row in actual],
        [(doc_id, bool(matches)) for doc_id, matches in expected],
    )
    assert_same_rows(
        [
            (doc_id, *match.values())
            for doc_id, _, matches in actual
            for match in matches
        ],
        [(doc_id, *match) for doc_id, matches in expected for match in matches],
    )
    assert any(match[-1] < 1 for _, matches in expected for match in matches)


def test_finds_truncated_items_at_any_offset_and_hamming_distance(spark):
    # Synthetic items, truncated by one word and to the threshold, with and without surrounding text.
    items = {size: random_words(100 + size, size) for size in range(15, 60, 2)}
    corpus, expected = [], []
    for size, item in items.items():
        min_words = 4 + math.ceil(4 * (size - 4) / 5)
        prefix = random_words(size, 70)
        suffix = random_words(1, 70)
        for part in (
            item[:-1],
            item[:min_words],
            item[-min_words:],
            item[: min_words - 1],
        ):
            for text in map(
                edited, (part, prefix + part, part + suffix, prefix + part + suffix)
            ):
                matches = [
                    (len(corpus), *m)
                    for m in brute_force_matches(text, [(size, edited(item))])
                ]
                assert len(matches) == (len(part) >= min_words)
                corpus.append((len(corpus), text))
                expected += matches
    assert any(distance > MatchSettings().radius for *_, distance, _ in expected)
    benchmark = table(
        spark, BENCHMARK_SCHEMA, [(size, edited(item)) for size, item in items.items()]
    )
    actual = collect_rows(
        find_benchmark_items(make_documents_df(spark, corpus), benchmark)
    )
    assert sum(contaminated for _, contaminated, _ in actual) == len(expected)
    assert_same_rows(
        [(n, *match.values()) for n, _, matches in actual for match in matches],
        expected,
    )


@pytest.mark.parametrize(
    "items, texts, expected",
    [
        (
            ["zork", "red blue", "one two three four", "?!"],
            [
                "Zork",
                "a RED, blue red blue",
                "x one two three four",
                "one two three",
                "zorks ?!",
            ],
            [(0, 0, 0, 1), (1, 1, 1, 2), (2, 2, 1, 4)],
        ),
        (
            ["小明有三个苹果，还剩几个？", "红色"],
            ["请问小明有三个苹果，还剩几个呢", "abc红色的花", "小明有三个朋友"],
            [(0, 0, 2, 11), (1, 1, 1, 2)],
        ),
    ],
    ids=["few words", "no spaces"],
)
def test_finds_short_and_cjk_items(spark, items, texts, expected):
    # The items and texts are synthetic.
    benchmark = table(spark, BENCHMARK_SCHEMA, list(enumerate(items)))
    actual = collect_rows(
        find_benchmark_items(make_documents_df(spark, enumerate(texts)), benchmark)
    )
    assert_same_rows(
        [(n, *match.values()) for n, _, matches in actual for match in matches],
        [(*match, 0, 1.0) for match in expected],
    )


def test_drops_long_document_ending_in_long_item(spark):
    item = random_words(8, 600)
    filler = random_words(9, 50_000)
    corpus = [
        (1, edited(filler + item)),
        (2, edited(filler + item[:300])),
        (3, None),
        (3, None),
    ]
    docs = with_clashing_columns(make_documents_df(spark, corpus))
    clean_docs = drop_contaminated(
        docs, table(spark, BENCHMARK_SCHEMA, [(1, edited(item))])
    )
    assert_same_rows(collect_rows(clean_docs), collect_rows(docs.filter("doc_id > 1")))


def test_repeated_shingle_counts_once_per_window(spark):
    phrase = random_words(10, 8)
    body = random_words(11, 30)
    item = phrase * 2 + body + phrase * 2
    texts = [
        item * 2,
        phrase * 9,
        phrase * 5 + body,
        phrase * 4 + body[:20] + phrase * 2,
    ]
    corpus = list(enumerate(map(edited, texts)))
    items = [(1, edited(item))]
    actual = collect_rows(
        find_benchmark_items(
            make_documents_df(spark, corpus), table(spark, BENCHMARK_SCHEMA, items)
        )
    )
    expected = [
        (n, *match) for n, text in corpus for match in brute_force_matches(text, items)
    ]
    assert 0 < len(expected) < len(corpus)
    assert_same_rows(
        [(n, *match.values()) for n, _, matches in actual for match in matches],
        expected,
    )


def test_finds_very_long_item(spark):
    item = random_words(12, 30_000)
    filler = random_words(13, 9_000)
    docs = make_documents_df(spark, [(1, edited(filler + item + filler))])
    items = table(spark, BENCHMARK_SCHEMA, [(7, edited(item))])
    ((_, _, matches),) = collect_rows(find_benchmark_items(docs, items))
    assert [tuple(match.values()) for match in matches] == [(7, 9_000, 30_000, 0, 1.0)]


def test_handles_empty_input(spark):
    docs = make_documents_df(spark, [(1, "a b c d e f")])
    empty_benchmark = table(spark, BENCHMARK_SCHEMA, [])
    assert collect_rows(find_benchmark_items(docs, empty_benchmark)) == [(1, False, [])]
    assert find_benchmark_items(
        make_documents_df(spark, []), table(spark, BENCHMARK_SCHEMA, ITEMS)
    ).isEmpty()


def test_flags_match_substring_search_on_medium_dataset(spark, medium):
    items = [text for (text,) in read_parquet_rows(medium, "benchmark", "text")]
    texts = read_parquet_rows(medium, "documents", "doc_id", "text")
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in texts]
    assert any(contaminated for _, contaminated in expected)
    actual = flag_contaminated_documents(spark, medium)
    assert_same_rows(collect_rows(actual, "doc_id", "contaminated"), expected)
