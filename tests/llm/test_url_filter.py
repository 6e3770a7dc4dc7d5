"""Tests for URL filtering, checked against a brute-force scan of all rules."""

import random

import pytest

from matinee.llm import url_filter
from matinee.llm.digest_array import DigestArray
from tests.llm import brute_force
from tests.llm.support import collect_sorted, sort_rows, with_conflicting_columns
from tests.support import make_df

RULE_SCHEMA = "host string, path string, verdict string"
PAGE_SCHEMA = "page_id long, url string"


def test_digest_lookup_handles_hash_collisions_across_shards(spark):
    entries_df = spark.range(0, 600, 2).selectExpr(
        "concat('é', id) AS key", "id AS value"
    )
    index = DigestArray(entries_df, shard_entries=100, digest_bits=5)
    actual = index.lookup([f"é{i}".encode() for i in range(600)])
    assert actual.to_pylist() == [None if i % 2 else i for i in range(600)]


def test_longest_matching_rule_takes_precedence(spark):
    rng = random.Random(11)

    def random_host():
        return ".".join(rng.choices(["a", "b", "ab", "é", "test"], k=rng.randint(1, 4)))

    def random_path():
        return "".join(
            "/" + "".join(rng.choices("xé", k=rng.randrange(3)))
            for _ in range(rng.randrange(3))
        )

    rules = [
        (random_host(), random_path(), rng.choice(["allow", "block"]))
        for _ in range(150)
    ]
    urls = [
        f"https://{random_host()}{random_path()}{rng.choice(['', '?q=/x', '#/x'])}"
        for _ in range(1_500)
    ]
    urls += [
        None,
        "",
        "a.test/x",
        "://",
        "x://A.TEST/X",
        "x://É/",
        "x://a:80/",
        "x://u@a/",
        "x://a./",
        "x://.a/\n/x",
    ]
    urls += ["x://b?u=y://a/", f"x://{'a.' * 100_000}test/{'x' * 100_000}"]
    pages = [*enumerate(urls), (0, urls[0]), (None, urls[1])]
    actual_df = url_filter.classify_urls(
        with_conflicting_columns(make_df(spark, pages, PAGE_SCHEMA)),
        make_df(spark, rules, RULE_SCHEMA),
    )
    assert collect_sorted(actual_df) == sort_rows(
        (page_id, *brute_force.evaluate_url(url, rules)) for page_id, url in pages
    )


def test_allowlist_handles_edge_case_rules_and_preserves_columns(spark):
    rules = [
        ("A.Test", None, "allow"),
        ("b.test", "/", "allow"),
        ("b.test", "/", "block"),
        (None, "/", "allow"),
    ]
    urls = [
        "x://a.test",
        "x://www.a.test/x",
        "x://b.test/",
        "x://c.test/",
        "x://aa.test/",
        None,
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, list(enumerate(urls)), PAGE_SCHEMA)
    )
    allowed_df = url_filter.filter_allowed_pages(
        pages_df,
        make_df(spark, [*rules, ("c.test", "/", None)], RULE_SCHEMA),
        default="block",
    )
    assert collect_sorted(allowed_df) == collect_sorted(pages_df)[:2]


def test_handles_empty_inputs_and_rejects_invalid_rules(spark):
    page_df = make_df(spark, [(1, "x://a/b")], PAGE_SCHEMA)
    empty_rules_df = make_df(spark, [], RULE_SCHEMA)
    assert collect_sorted(url_filter.classify_urls(page_df, empty_rules_df)) == [
        (1, "a", "/b", None, "allow")
    ]
    assert (
        url_filter.classify_urls(
            make_df(spark, [], PAGE_SCHEMA), empty_rules_df
        ).collect()
        == []
    )
    for rule in (("a", "b", "block"), ("a/", "/", "block"), ("a", "/", "maybe")):
        with pytest.raises(ValueError):
            url_filter.classify_urls(page_df, make_df(spark, [rule], RULE_SCHEMA))
