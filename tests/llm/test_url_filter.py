"""Test URL verdicts against a brute-force match of every rule on every URL. All hosts are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import lit, xxhash64

from airside.llm.digest_index import DigestIndex, distribute_index_files
from airside.llm.url_filter import MAX_INDEX_BYTES, with_url_verdict
from airside.sources.scratch import materialize
from tests.comparison import collect_sorted_rows
from tests.llm import corpus

PAGE = "page_id long, url string"
RULE = "host string, path string, verdict string"
EDGE_CASE_URLS = [
    None,
    "",
    "a.b/a",
    "://",
    "x://?a/b",
    "x://a.b",
    "x://a.b#/a",
    "x://A.B:80/a",
    "x://É.b/\n",
    "x://.b./",
]


def compute_expected_verdict(url, rules):
    url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (corpus.lowercase_ascii(url_match[1]), url_match[2]) if url_match else ("", "")
    )
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


@pytest.mark.parametrize("max_index_bytes", [MAX_INDEX_BYTES, 0])
def test_longest_matching_rule_takes_precedence(spark, max_index_bytes):
    rng = random.Random(14)

    def make_host(max_labels):
        return ".".join(
            rng.choices(["a", "b", "ab", "é"], k=rng.randint(1, max_labels))
        )

    def make_path(max_segments):
        return "".join(
            rng.choices(["/", "/a", "/é😀", "/ab"], k=rng.randint(0, max_segments))
        )

    rules = [
        (make_host(3), make_path(2), rng.choice(["allow", "block"])) for _ in range(90)
    ]
    urls = [
        f"http://{make_host(5)}{make_path(4)}{rng.choice(['', '?q=/a', '#b'])}"
        for _ in range(600)
    ]
    urls += [*EDGE_CASE_URLS, f"x://{'a.' * 100_000}b{'/a' * 100_000}"]
    pages_df = corpus.table(spark, list(enumerate(urls)), PAGE)
    result_df = with_url_verdict(
        pages_df, corpus.table(spark, rules, RULE), max_index_bytes=max_index_bytes
    )
    expected = [
        (page_id, *compute_expected_verdict(url, rules))
        for page_id, url in enumerate(urls)
    ]
    assert (
        collect_sorted_rows(
            result_df.select("page_id", "host", "path", "rule", "verdict")
        )
        == expected
    )


def test_digest_collision_does_not_produce_false_match(spark):
    keys_df = corpus.table(
        spark, [("first",), ("wanted",), ("last",)], "key string"
    ).coalesce(1)
    colliding_df = keys_df.withColumn("digest", xxhash64(lit("wanted")))
    assert list(
        DigestIndex(distribute_index_files(materialize(colliding_df))).find(
            ["wanted", "last"]
        )["key"]
    ) == ["wanted"]


def test_handles_edge_case_rules_duplicate_rows_and_extra_columns(spark):
    rules = [
        ("A.Test", None, "allow"),
        (None, "/", "allow"),
        ("", "", "allow"),
        ("b.test", "/", None),
    ]
    rules += [("b.tes", "t", "allow")]
    rows = [(1, "x://a.test"), (1, "x://a.test"), (None, "x://b.test/"), (2, None)]
    pages_df = corpus.with_conflicting_columns(
        corpus.table(spark, rows, PAGE), "host", "verdict"
    )
    result_df = with_url_verdict(
        pages_df, corpus.table(spark, rules, RULE), default="block"
    )
    expected = [
        (None, None, "block"),
        *[(1, "a.test", "allow")] * 2,
        (2, None, "block"),
    ]
    assert (
        collect_sorted_rows(result_df.select("page_id", "rule", "verdict")) == expected
    )
    corpus.assert_conflicting_columns_preserved(result_df)


def test_handles_empty_pages_or_rules(spark):
    pages_df = corpus.table(spark, [(1, "x://a/")], PAGE)
    rules_df = corpus.table(spark, [("a", "/", "block")], RULE)
    assert collect_sorted_rows(
        with_url_verdict(pages_df, rules_df.limit(0)).select("rule", "verdict")
    ) == [(None, "allow")]
    assert with_url_verdict(pages_df.filter("page_id < 0"), rules_df).collect() == []
