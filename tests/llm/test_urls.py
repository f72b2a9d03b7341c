"""Tests for URL rule matching against a brute-force reference. All URLs are synthetic."""

import re
from random import Random

import pytest

from tests.building import multiset, make_df, collect_row_counts
from tests.comparing import assert_same_rows, run_sql
from tests.llm.texts import preserves_colliding_columns, with_colliding_columns
from wardlight.llm.queries import url_verdicts
from wardlight.llm.urls import judge_urls
from wardlight.statements import get_statement

PAGES = "page_id bigint, url string"
RULES = "host string, path string, verdict string"


def brute_force_rule_match(url, rules):
    host, path = re.search(r"://([^/?#]*)([^?#]*)", url).groups()
    matches = [
        (
            len(host_suffix + path_prefix),
            len(host_suffix),
            host_suffix + path_prefix,
            verdict,
        )
        for host_suffix, path_prefix, verdict in rules
        if f".{host.lower()}".endswith(f".{host_suffix.lower()}")
        and path.startswith(path_prefix)
    ]
    return host.lower(), path, *max(matches, default=(0, 0, None, "block"))[2:]


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_selects_longest_matching_rule_despite_hash_prefix_collisions(
    spark, configure, threshold
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    rng = Random(0)

    def random_host_and_path(labels):
        host = ".".join(rng.choices(labels, k=rng.randint(1, 4)))
        return host, ("/" + "".join(rng.choices("xé/", k=5)))[: rng.randint(0, 6)]

    rules = [
        (*random_host_and_path(["a", "b", "ab"]), rng.choice(["allow", "block"]))
        for _ in range(300)
    ]
    urls = [
        "http://"
        + "".join(random_host_and_path(["a", "B", "ab", "c"]))
        + rng.choice(["", "?/x", "#/"])
        for _ in range(500)
    ]
    result = judge_urls(
        make_df(spark, list(enumerate(urls)), PAGES),
        make_df(spark, rules, RULES),
        "block",
        prefix_bytes=1,
    )
    assert collect_row_counts(result) == multiset(
        *(
            (page_id, url, *brute_force_rule_match(url, rules))
            for page_id, url in enumerate(urls)
        )
    )


def test_handles_edge_case_urls_and_rules(spark):
    rules = [("Test", "/a", "allow"), ("test", "/a", "block"), ("open", None, "block")]
    rules += [(None, "/", "block"), ("test", "/", None)]
    long_path = "/a" * 200_000
    expected = [
        (1, None, "", "", None, "allow"),
        (2, "x.test/a", "", "", None, "allow"),
        (3, "://", "", "", None, "allow"),
        *[(4, "h://É.TEST/ab?u=h://open", "É.test", "/ab", "test/a", "block")] * 2,
        (4, "h://latest/a", "latest", "/a", None, "allow"),
        (None, "h://open#/a", "open", "", "open", "block"),
        (5, f"h://test{long_path}", "test", long_path, "test/a", "block"),
    ]
    pages = with_colliding_columns(
        make_df(spark, [row[:2] for row in expected], PAGES)
    ).withColumnRenamed("row", "verdict")
    result = judge_urls(with_colliding_columns(pages), make_df(spark, rules, RULES))
    assert collect_row_counts(
        result, "page_id", "url", "host", "path", "rule", "verdict"
    ) == multiset(*expected)
    assert preserves_colliding_columns(result.collect())


def test_handles_empty_pages_or_rules(spark):
    assert judge_urls(
        make_df(spark, [], PAGES), make_df(spark, [("a", "/", "block")], RULES)
    ).isEmpty()
    unmatched = judge_urls(
        make_df(spark, [(1, "h://a/")], PAGES), make_df(spark, [], RULES)
    )
    assert collect_row_counts(unmatched, "rule", "verdict") == multiset((None, "allow"))


def test_query_matches_sql_and_uses_no_python_udfs(spark, medium_dir, capsys):
    result = url_verdicts(spark, medium_dir)
    assert_same_rows(result, run_sql(medium_dir, get_statement("url_verdicts")))
    result.explain()
    assert not re.search(
        "Python|Arrow|ExistingRDD|NestedLoop|html", capsys.readouterr().out
    )
