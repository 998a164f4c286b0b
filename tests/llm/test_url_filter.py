"""All hostnames in these tests are synthetic."""

import random

import duckdb
import pytest

from stampbook.llm.url_filter import (
    CRAWL_RULES,
    PAGE_VERDICTS_SQL,
    apply_url_rules,
    page_verdicts,
)
from tests.llm.support import add_conflicting_columns
from tests.support import collect_multiset, create_df, collect_rows

RULES_SCHEMA = "verdict string, host string, path string"


def create_urls_df(*urls):
    return create_df("url string", [(url,) for url in urls])


def test_url_parsing_and_rule_precedence():
    expected = [
        (
            "http://A.Example.NET/en/x?q=/de/",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.com/de", "example.com", "/de", None, "allow"),
        ("http://example.com/de/#x", "example.com", "/de/", "example.com/de/", "block"),
        ("http://example.net", "example.net", "", None, "allow"),
        ("http://example.net?u=x://org/fr/", "example.net", "", None, "allow"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        ("x://É.org/fr/\n1", "É.org", "/fr/\n1", "org/fr/", "allow"),
        ("file:///en/", "", "/en/", None, "allow"),
        ("example.net/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    verdicts_df = apply_url_rules(
        create_urls_df(*[row[0] for row in expected]),
        create_df(RULES_SCHEMA, CRAWL_RULES),
    )
    assert collect_multiset(verdicts_df) == collect_multiset(expected)


@pytest.mark.parametrize("prefix_bytes", [1, 4])
def test_random_rules_match_brute_force_despite_prefix_collisions(
    like_a_cluster, prefix_bytes
):
    rng = random.Random(0)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 5)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(200)
    ]
    host_path_pairs = [generate_host_and_path() for _ in range(500)]
    expected = []
    for host, path in host_path_pairs:
        matching_rules = [
            (len(h + p), len(h), verdict, h + p)
            for verdict, h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        expected.append(
            (host, path, *max(matching_rules, default=(0, 0, "allow", None))[2:])
        )
    urls_df = create_urls_df(
        *[f"http://{host}{path}" for host, path in host_path_pairs]
    )
    verdicts_df = apply_url_rules(
        urls_df, create_df(RULES_SCHEMA, rules), prefix_bytes=prefix_bytes
    )
    assert collect_multiset(
        verdicts_df, "host", "path", "verdict", "rule"
    ) == collect_multiset(expected)


def test_handles_edge_case_rules_and_long_urls():
    rules = [
        ("allow", "ORG", None),
        ("block", "org", ""),
        (None, "org", "/"),
        ("block", None, "/"),
    ]
    urls_df = create_urls_df(
        "http://org", "http://" + "a." * 50_000 + "org" + "/b" * 50_000, "http://com/"
    )
    verdicts_df = apply_url_rules(urls_df, create_df(RULES_SCHEMA, rules))
    assert collect_multiset(verdicts_df, "rule", "verdict") == collect_multiset(
        [("org", "block")] * 2 + [(None, "allow")]
    )


def test_handles_duplicates_column_conflicts_and_empty_input():
    duplicated_df = add_conflicting_columns(
        create_urls_df("http://a.net/", "http://a.net/"), "Host", "verdict", "digest"
    )
    verdicts_df = apply_url_rules(
        duplicated_df, create_df(RULES_SCHEMA, CRAWL_RULES * 2)
    )
    assert (
        collect_rows(verdicts_df, "host", "verdict", "digest")
        == [("a.net", "block", "clash")] * 2
    )
    assert (
        collect_rows(
            apply_url_rules(duplicated_df, create_df(RULES_SCHEMA, []), "block"),
            "verdict",
        )
        == [("block",)] * 2
    )
    assert (
        apply_url_rules(
            create_urls_df(), create_df(RULES_SCHEMA, CRAWL_RULES)
        ).collect()
        == []
    )


def test_page_verdicts_match_reference_sql(spark, large):
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW pages AS FROM '{large}/pages.parquet'")
        expected = connection.sql(PAGE_VERDICTS_SQL)
        verdicts_df = page_verdicts(spark, large)
        assert verdicts_df.columns == expected.columns
        assert collect_multiset(verdicts_df) == collect_multiset(expected.fetchall())
