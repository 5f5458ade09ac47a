"""Tests for URL filtering against a brute-force match of every rule to every URL."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    PAGE_SCHEMA,
    run_duckdb_query,
    write_input_tables,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_physical_plan, collect_rows, table
from whatif.llm import url_filter
from whatif.llm.url_filter import (
    RULE_SCHEMA,
    DigestArray,
    build_rule_index,
    apply_url_rules,
)

# Synthetic test URLs.
URLS = [
    *(None, "", "example.org/es/", "://", "http://org", "http://ORG/", "http://borg/"),
    *(
        "http://a.Example.ORG/es/x?q=/en/1",
        "http://example.org/en/12#/es/",
        "http://x.org?/es/",
    ),
    *(
        "http://badexample.org/es/",
        "http://x.com/DE/",
        "http://x.com/de/",
        "http://x.com:80/de/",
    ),
    *("a://b://c.org/", "http://É.com/fr/é", "http://x.org./", "http://a\n.com/de/\n"),
    "http://" + "a." * 50_000 + "com/fr/" + "b" * 100_000,
]


def test_site_rules_match_reference_sql(spark, small, tmp_path):
    pages = [(n, url, None) for n, url in enumerate(URLS)] + [(None, URLS[7], "")] * 2
    for data_dir in (
        small,
        write_input_tables(tmp_path, pages=table(spark, PAGE_SCHEMA, pages)),
    ):
        expected = run_duckdb_query(data_dir, "pages", url_filter.URL_VERDICTS_SQL)
        assert_same_rows(
            collect_rows(url_filter.judge_page_urls(spark, data_dir)), expected
        )


@pytest.mark.parametrize("copy_index", [False, True])
def test_multi_file_rule_index_matches_brute_force(spark, copy_index):
    rng = random.Random(1)

    def generate_host_and_path(max_labels, max_segments):
        host = ".".join(
            rng.choices(["a", "b", "cc", "é"], k=rng.randint(1, max_labels))
        )
        return host, "".join(
            rng.choices(["/", "/x", "/y/"], k=rng.randint(0, max_segments))
        )

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(3, 2))
        for _ in range(150)
    ]
    url_parts = [generate_host_and_path(5, 4) for _ in range(500)]

    def get_expected_row(host, path):
        matching_rules = [
            (len(h + p), len(h), verdict, h + p)
            for verdict, h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        *_, verdict, rule = max(matching_rules, default=("block", None))
        return host, path, rule, verdict

    index = build_rule_index(table(spark, RULE_SCHEMA, rules), rules_per_file=40)
    urls_df = table(
        spark, "url string", [(f"https://{host}{path}",) for host, path in url_parts]
    )
    result_df = apply_url_rules(
        urls_df, index, default="block", copy_index=copy_index
    ).drop("url")
    assert len(index.files) == 4
    assert_same_rows(
        collect_rows(result_df), [get_expected_row(*parts) for parts in url_parts]
    )


def test_hash_collisions_are_resolved_by_string_comparison(tmp_path):
    keys = np.array([-5, 7, 7, 7])
    verdicts = np.array([2, 1, 3, 2])
    buffers = DigestArray.encode(keys, [b"w", b"x", b"yy", b"z"], verdicts)
    (tmp_path / "rules").write_bytes(b"".join(buffers))
    probe_strings = pa.array([b"z", b"yy", b"w", b"w", b"x"], pa.large_binary())
    actual = DigestArray(str(tmp_path / "rules")).probe(
        np.array([7, 7, 7, -5, 9]), probe_strings
    )
    assert actual.tolist() == [2, 3, 0, 2, 0]


def test_handles_edge_case_rules_and_clashing_columns(spark):
    rules = [
        ("block", "A.org", None),
        ("allow", None, "/"),
        (None, "org", "/"),
        ("allow", "", ""),
    ]
    pages_df = with_clashing_columns(
        table(spark, PAGE_SCHEMA, [(1, "x://a.org", None), (2, None, None)])
    )
    result_df = apply_url_rules(
        pages_df, build_rule_index(table(spark, RULE_SCHEMA, rules))
    )
    assert collect_rows(result_df, "rule", "verdict") == [
        ("a.org", "block"),
        (None, "allow"),
    ]
    assert set(collect_rows(result_df, "key")) == {("own key",)}
    assert "Exchange" not in get_physical_plan(result_df)
    with pytest.raises(Exception, match="allow or block"):
        build_rule_index(table(spark, RULE_SCHEMA, [("deny", "org", "/")]))


def test_handles_empty_tables(spark):
    index = build_rule_index(table(spark, RULE_SCHEMA, []))
    pages_df = table(spark, PAGE_SCHEMA, [(1, "x://a.org/", None)])
    assert collect_rows(apply_url_rules(pages_df, index), "rule", "verdict") == [
        (None, "allow")
    ]
    assert apply_url_rules(pages_df.limit(0), index).isEmpty()


def test_rule_matching_respects_host_path_boundary(spark):
    rules = [
        ("allow", "a.com", "/"),
        ("block", "a.co", "m/x"),
        ("block", "a.com/y", None),
    ]
    index = build_rule_index(
        table(spark, "verdict string, host string, path string", rules)
    )
    urls_df = table(spark, "url string", [("http://a.com/x",), ("http://a.com/y",)])
    assert (
        collect_rows(apply_url_rules(urls_df, index), "rule", "verdict")
        == [("a.com/", "allow")] * 2
    )
