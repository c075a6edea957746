"""Tests for URL filtering. All URLs are synthetic."""

import random
import re
from collections import Counter

import pytest

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    collect_row_counts,
    with_conflicting_columns,
)
from tillhouse.llm.queries import URL_RULES
from tillhouse.llm.url_filter import classify_urls, create_rule_table
from tillhouse.sources.tables import create_local_dataframe


def create_urls_df(spark, urls):
    return create_local_dataframe(spark, [(url,) for url in urls], "url string")


def reference_url_verdict(url, rules):
    host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
    matching_rules = [
        (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
        for verdict, domain, path_prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return url, host, path, rule, verdict


def test_classifies_known_urls(spark):
    expected = [
        (
            "http://WWW.Example.NET/en/1?a=/b#c",
            "www.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("x://net/://org/fr/", "net", "/://org/fr/", "net/", "block"),
        (
            "http://É.org/fr/\n" + "x" * 50_000,
            "É.org",
            "/fr/\n" + "x" * 50_000,
            "org/fr/",
            "allow",
        ),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        ("http://example.com/de", "example.com", "/de", None, "allow"),
        ("http://magnet/", "magnet", "/", None, "allow"),
        ("example.net/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    result_df = classify_urls(
        create_urls_df(spark, [row[0] for row in expected]),
        create_rule_table(spark, URL_RULES),
    )
    assert collect_row_counts(result_df) == Counter(expected)


@pytest.mark.parametrize("session_name", ["spark", "wide_spark"])
def test_deeply_nested_rules_of_varying_length_match_brute_force(request, session_name):
    session = request.getfixturevalue(session_name)
    rng = random.Random(6)

    def generate_host_and_path(max_depth):
        host = ".".join(
            rng.choices(["a", "a-b", "", "ü" * 11], k=rng.randint(1, max_depth))
        )
        return host, "".join(
            rng.choices(["/", "/a", "/😀" * 9], k=rng.randint(0, max_depth))
        )

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(4)) for _ in range(300)
    ]
    urls = ["http://" + "".join(generate_host_and_path(5)) for _ in range(1000)] + [
        "http://a.a/a"
    ] * 500
    assert len({len(host + path) for _, host, path in rules}) > 32
    result_df = classify_urls(
        create_urls_df(session, urls),
        create_local_dataframe(
            session, rules, "verdict string, host string, path string"
        ),
    )
    assert collect_row_counts(result_df) == Counter(
        reference_url_verdict(url, rules) for url in urls
    )


def test_handles_incomplete_rules_and_conflicting_columns(wide_spark):
    rules_df = create_rule_table(
        wide_spark, [("allow", "A", None), ("block", None, "/"), (None, "b", "/")]
    )
    result_df = classify_urls(
        with_conflicting_columns(create_urls_df(wide_spark, ["s://a", "s://b/"])),
        rules_df,
        default="block",
    )
    assert collect_row_counts(result_df, "rule", "verdict") == Counter(
        [("a", "allow"), (None, "block")]
    )
    assert_conflicting_columns_preserved(result_df)


def test_handles_empty_url_and_rule_tables(spark):
    assert (
        classify_urls(
            create_urls_df(spark, []), create_rule_table(spark, URL_RULES)
        ).collect()
        == []
    )
    assert (
        classify_urls(create_urls_df(spark, ["s://a/"]), create_rule_table(spark, []))
        .first()
        .verdict
        == "allow"
    )
