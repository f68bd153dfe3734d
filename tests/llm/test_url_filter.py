"""Tests for URL rule matching against hand-computed cases and a brute-force reference."""

from __future__ import annotations

import random

from starmart.llm import jobs, url_filter
from starmart.llm.url_filter import apply_url_rules
from tests.llm.support import assert_matches_definition, collect_by_id
from tests.support import (
    NO_COALESCING,
    sort_rows,
    largest_task_share,
    collect_sorted_rows,
    settings,
)

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"


def test_longest_matching_rule_takes_precedence(table):
    cases = {
        "HTTP://Blog.Example.NET/en/1?x=/de/": (
            "blog.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net?q=/en/": ("example.net", "", None, "allow"),
        "http://a.internet/x#y": ("a.internet", "/x", None, "allow"),
        "://É.org/fr/a://b": ("É.org", "/fr/a://b", "org/fr/", "allow"),
        "example.com/de/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = table(
        f"{PAGES}, host int",
        [(page_id or None, url, 0) for page_id, url in enumerate(cases)] * 2,
    )
    rules_df = table(
        RULES, [*jobs.URL_RULES, (None, "/", "block"), ("internet", "/", None)]
    )
    expected = [
        (page_id or None, *verdict) for page_id, verdict in enumerate(cases.values())
    ]
    assert collect_sorted_rows(apply_url_rules(pages_df, rules_df)) == sort_rows(
        expected * 2
    )


def test_as_fetched_strips_userinfo_port_and_trailing_dot_from_host(table):
    # The username and password are dummy test values.
    hosts = [
        "me:pw@Bad.net",
        "bad.net:8080",
        "bad.net.",
        "example.net@bad.net.:",
        "bad.net?q",
    ]
    pages_df = table(PAGES, [(1, f"http://{host}") for host in hosts] + [(0, None)])
    verdicts_df = apply_url_rules(
        pages_df, table(RULES, jobs.URL_RULES), as_fetched=True
    )
    blocked_rows = [(1, "bad.net", "/", "net/", "block")] * len(hosts)
    assert collect_sorted_rows(verdicts_df) == [
        (0, "", "", None, "allow"),
        *blocked_rows,
    ]


def test_duplicate_rows_are_preserved_and_distributed_across_tasks(spark, table):
    pages_df = table(PAGES, [(None, "http://a.example.net/en/")] * 2000)
    with settings(spark, NO_COALESCING):
        verdicts_df = apply_url_rules(pages_df, table(RULES, jobs.URL_RULES))
        assert largest_task_share(verdicts_df) < 0.25
    assert collect_sorted_rows(verdicts_df.groupBy("rule").count()) == [
        ("example.net/en/", 2000)
    ]


def test_nested_rules_and_hot_url_match_brute_force(table, monkeypatch):
    rng = random.Random(2)

    def generate_host_and_path(depth):
        host = ".".join(
            rng.choices(["a", "b", "ab", "a-b", "é"], k=rng.randint(1, depth))
        )
        return host, "".join(rng.choices(["/", "/x", "/xy"], k=rng.randrange(depth)))

    rules = [
        (*generate_host_and_path(3), rng.choice(["allow", "block"])) for _ in range(300)
    ]
    urls = (
        [generate_host_and_path(5) for _ in range(1500)]
        + [("a.b.a", "/x/xy")] * 1500
        + [("b", "/x" * 9000)]
    )
    task_shares = []
    original_in_sorted_ranges = url_filter._in_sorted_ranges

    def in_sorted_ranges_spy(entries_df):
        task_shares.append(
            largest_task_share(result_df := original_in_sorted_ranges(entries_df))
        )
        return result_df

    monkeypatch.setattr(url_filter, "_in_sorted_ranges", in_sorted_ranges_spy)
    pages_df = table(
        PAGES,
        [
            (page_id, f"https://{host}{path}")
            for page_id, (host, path) in enumerate(urls)
        ],
    )
    verdicts_by_id = collect_by_id(
        apply_url_rules(pages_df, table(RULES, rules), default="block")
    )
    for page_id, (host, path) in enumerate(urls):
        matching_rules = [
            (len(h + p), len(h), h + p, verdict)
            for h, p, verdict in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        assert (
            verdicts_by_id[page_id][3:]
            == max(matching_rules, default=(0, 0, None, "block"))[2:]
        )
    assert task_shares[0] < 0.25


def test_empty_tables(table):
    assert (
        apply_url_rules(table(PAGES, []), table(RULES, jobs.URL_RULES)).collect() == []
    )
    unmatched_df = apply_url_rules(table(PAGES, [(1, "x://h/p")]), table(RULES, []))
    assert collect_sorted_rows(unmatched_df) == [(1, "h", "/p", None, "allow")]


def test_job_matches_sql_definition(spark, medium_dir):
    assert_matches_definition(
        jobs.url_verdicts(spark, medium_dir), medium_dir, "url_verdicts"
    )
