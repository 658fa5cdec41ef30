"""Tests for URL filtering. All URLs and rules are synthetic."""

import random
import re

import pytest

from stopclock.errors import ValidationError
from stopclock.llm.url_filter import with_url_verdicts
from tests.llm.corpus import documents, get_physical_plan, collect_records
from tests.support import create_dataframe

PAGE_SCHEMA = "page_id bigint, url string"
RULE_SCHEMA = "host string, path string, verdict string"


def collect_url_verdicts(spark, urls, rules, **options):
    result = with_url_verdicts(
        documents(spark, enumerate(urls), PAGE_SCHEMA),
        create_dataframe(spark, RULE_SCHEMA, rules),
        **options,
    )
    rows = sorted(collect_records(result), key=lambda row: row["page_id"])
    return [(row["host"], row["path"], row["rule"], row["verdict"]) for row in rows]


@pytest.mark.parametrize("prefix_bytes", [1, 4])
def test_verdicts_match_brute_force_even_when_prefixes_collide(spark, prefix_bytes):
    rng = random.Random(3)

    def generate_host_path(max_labels, max_path_chars):
        host = ".".join(
            rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, max_labels))
        )
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, max_path_chars)))

    rules = [
        (*generate_host_path(4, 3), rng.choice(["allow", "block"])) for _ in range(300)
    ]
    host_paths = [generate_host_path(5, 5) for _ in range(500)]
    expected = []
    for host, path in host_paths:
        matching_rules = [
            (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
            for rule_host, rule_path, verdict in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
        ]
        *_, verdict, rule = max(matching_rules, default=("allow", None))
        expected.append((host, path, rule, verdict))
    urls = [f"https://{host}{path}?q=1" for host, path in host_paths]
    assert (
        collect_url_verdicts(spark, urls, rules, prefix_bytes=prefix_bytes) == expected
    )


def test_edge_case_urls_and_rules(spark):
    rules = [
        ("Site.test", "/en/", "allow"),
        ("site.test", "/en/", "allow"),
        ("any.test", None, "allow"),
    ]
    rules += [
        (None, "/", "allow"),
        ("tie.test", "/", "allow"),
        ("tie.test", "/", "block"),
    ]
    long_host = "a." * 100_000 + "site.test"
    long_path = "/en/" + "x/" * 100_000
    cases = {
        None: ("", "", None, "block"),
        "": ("", "", None, "block"),
        "site.test/en/": ("", "", None, "block"),
        "http://Ä.SITE.test/en/A?u=http://b/": (
            "Ä.site.test",
            "/en/A",
            "site.test/en/",
            "allow",
        ),
        "http://site.test/EN/": ("site.test", "/EN/", None, "block"),
        "http://mysite.test/en/": ("mysite.test", "/en/", None, "block"),
        "http://any.test#/x": ("any.test", "", "any.test", "allow"),
        "http://tie.test/\nx": ("tie.test", "/\nx", "tie.test/", "block"),
        f"http://{long_host}{long_path}": (
            long_host,
            long_path,
            "site.test/en/",
            "allow",
        ),
    }
    assert (
        collect_url_verdicts(spark, list(cases) * 2, rules, default="block")
        == list(cases.values()) * 2
    )


def test_empty_tables(spark):
    assert collect_url_verdicts(spark, [], [("a", "/", "block")]) == []
    assert collect_url_verdicts(spark, ["x://a/"], []) == [("a", "/", None, "allow")]


def test_rejects_rule_with_invalid_verdict(spark):
    with pytest.raises(ValidationError):
        collect_url_verdicts(spark, [], [("a", "/", "maybe")])


def test_ignores_rule_with_null_verdict(spark):
    assert collect_url_verdicts(
        spark, ["x://a/b"], [("a", "/b", None), ("a", "/", "block")]
    ) == [("a", "/b", "a/", "block")]


def test_plan_has_no_python_udfs_and_only_equi_joins(spark):
    pages = documents(spark, [(1, "x://a/")], PAGE_SCHEMA)
    plan = get_physical_plan(
        with_url_verdicts(
            pages, create_dataframe(spark, RULE_SCHEMA, [("a", "/", "block")])
        )
    )
    assert not re.search("Python|Arrow|Pandas|NestedLoop|Cartesian", plan)
