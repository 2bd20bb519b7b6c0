"""Test URL verdicts against brute-force evaluation of every rule on every URL."""

import itertools
import random

import pytest

from starloom.llm.url_rules import (
    CRAWL_RULES,
    RULE_SCHEMA,
    apply_url_rules,
    page_verdicts,
)
from starloom.llm.url_rules_sql import PAGE_VERDICTS
from tests.llm.support import with_conflicting_columns
from tests.support import assert_matches_sql, rows_of, table


def evaluate_url_rules(spark, urls, rules, **options):
    urls_df = table(spark, "n int, url string", *enumerate(urls))
    return [
        row[2:]
        for row in rows_of(
            apply_url_rules(urls_df, table(spark, RULE_SCHEMA, *rules), **options)
        )
    ]


def test_url_parsing_and_rule_precedence(spark):
    cases = {
        "https://WWW.Example.ORG/en/123?x=/es/": (
            "www.example.org",
            "/en/123",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/EN/1#top": ("example.org", "/EN/1", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://É.com/de/a\nb://org/": ("É.com", "/de/a\nb://org/", "com/de/", "block"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "http://com/de/"
        + "x" * 100_000: ("com", "/de/" + "x" * 100_000, "com/de/", "block"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert evaluate_url_rules(spark, cases, CRAWL_RULES) == list(cases.values())


@pytest.mark.parametrize("prefix_bytes", [1, 4])
def test_large_rule_set_matches_brute_force_despite_prefix_collisions(
    at_scale, prefix_bytes
):
    rng = random.Random(0)
    hosts = [
        ".".join(labels)
        for count in (1, 2, 3)
        for labels in itertools.product(["a", "b", "ab"], repeat=count)
    ]
    paths = [
        "",
        *(
            "/" + "".join(chars)
            for count in range(4)
            for chars in itertools.product("xy/", repeat=count)
        ),
    ]
    rules = [
        (rng.choice(["allow", "block"]), rng.choice(hosts), rng.choice(paths))
        for _ in range(300)
    ]

    def reference_verdict(host, path):
        matching_rules = [
            (v, h + p)
            for v, h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        verdict, rule = max(
            matching_rules,
            key=lambda match: (len(match[1]), match),
            default=("unsure", None),
        )
        return host, path, rule, verdict

    host_path_pairs = list(itertools.product(hosts, paths))
    actual = evaluate_url_rules(
        at_scale,
        [f"ftp://{h}{p}" for h, p in host_path_pairs],
        rules,
        default="unsure",
        prefix_bytes=prefix_bytes,
    )
    assert actual == [reference_verdict(*pair) for pair in host_path_pairs]


def test_incomplete_rules_and_empty_tables(spark):
    invalid_rules = [
        (None, "a", "/"),
        ("block", None, "/"),
        ("block", "", ""),
        ("block", "a", "b"),
    ]
    assert evaluate_url_rules(spark, ["x://a/", "x://ab"], invalid_rules) == [
        ("a", "/", None, "allow"),
        ("ab", "", None, "allow"),
    ]
    assert evaluate_url_rules(spark, ["x://a"], [("block", "A", None)]) == [
        ("a", "", "a", "block")
    ]
    assert evaluate_url_rules(spark, [], CRAWL_RULES) == []


def test_duplicate_rows_and_conflicting_columns(spark):
    urls_df = with_conflicting_columns(
        table(spark, "url string", *[("x://com/de/",)] * 2),
        "rule",
        "_place",
        "_route",
        "place",
    )
    result_df = apply_url_rules(urls_df, table(spark, RULE_SCHEMA, *CRAWL_RULES))
    assert result_df.columns == [
        "url",
        "_place",
        "_route",
        "place",
        "dotted.name",
        "host",
        "path",
        "rule",
        "verdict",
    ]
    assert rows_of(result_df.select("rule", "verdict")) == [("com/de/", "block")] * 2


def test_page_verdicts_match_reference_sql_without_python_udfs(spark, large_exports):
    verdicts_df = page_verdicts(spark, large_exports)
    assert_matches_sql(verdicts_df, PAGE_VERDICTS, large_exports)
    assert "Python" not in verdicts_df._jdf.queryExecution().executedPlan().toString()
