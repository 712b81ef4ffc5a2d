"""Test URL filtering against a brute-force check of every rule on every URL."""

import re
from random import Random

from pyspark.sql.functions import lit, spark_partition_id

from tests.builders import make_df, collect_tuples
from tests.llm.corpus import add_conflicting_columns
from tickloom.llm.prefix_sweep import with_active_prefixes
from tickloom.llm.queries import URL_RULES
from tickloom.llm.url_filter import filter_urls, create_rule_table

RULE_SCHEMA = "verdict string, host string, path string"
EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://example.com",
    "http://example.com?x=/en/",
    "HTTP://WWW.Example.COM/en/a#b",
    "http://example.com/EN/",
    "http://example.com:80/en/",
    "http://example.com./en/",
    "http://notexample.com/en/",
    "http://É.example.com/en/\nx",
    "http://a.org/?to=http://b.net/es/",
    "http://" + "a." * 3000 + "net/fr/" + "b" * 50_000,
]


def brute_force_url_verdict(url, rules):
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = match.groups() if match else ("", "")
    host = host.encode().lower().decode()
    matching_rules = [
        (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
        for verdict, domain, path_prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


def run_url_filter(spark, urls, rules):
    pages = add_conflicting_columns(
        make_df(spark, "page_id bigint, url string", list(enumerate(urls)))
    )
    verdicts = filter_urls(pages, rules)
    return [
        row[1:]
        for row in collect_tuples(
            verdicts, "page_id", "host", "path", "rule", "verdict"
        )
    ]


def test_edge_case_urls_with_production_rules(spark):
    expected = [brute_force_url_verdict(url, URL_RULES) for url in EDGE_CASE_URLS]
    assert (
        run_url_filter(spark, EDGE_CASE_URLS, create_rule_table(spark, URL_RULES))
        == expected
    )


def test_deeply_nested_and_conflicting_rules_across_partitions(spark, scattered):
    rng = Random(4)

    def generate_host():
        return ".".join(rng.choices(["a", "ab", "b", "a-", "é"], k=rng.randint(1, 4)))

    def generate_path():
        return "".join(rng.choices(["/", "/a", "/ab", "/~"], k=rng.randint(0, 3)))

    rules = [
        (rng.choice(["allow", "block"]), generate_host(), generate_path())
        for _ in range(300)
    ]
    urls = [f"http://{generate_host()}{generate_path()}" for _ in range(600)] + [
        "http://a.a/a/a"
    ] * 300
    expected = [brute_force_url_verdict(url, rules) for url in urls]
    assert run_url_filter(spark, urls, make_df(spark, RULE_SCHEMA, rules)) == expected


def test_skewed_key_is_split_across_partitions(spark, scattered, configure, capsys):
    configure("spark.sql.shuffle.partitions", 8)
    probes = spark.range(2000).withColumn("key", lit("abc"))
    prefixes = make_df(
        spark, "prefix string, entry int", [("", 0), ("ab", 1), ("abd", 2)]
    )
    matched = with_active_prefixes(probes, prefixes)
    partition_counts = matched.groupBy(spark_partition_id(), "stack").count().collect()
    assert all(row.stack == [0, 1] and row["count"] < 1000 for row in partition_counts)
    matched.explain()
    assert not re.search("Python|Arrow|Join", capsys.readouterr().out)


def test_incomplete_rules_and_duplicate_pages(spark):
    incomplete_rules = [
        ("allow", "A.org", None),
        (None, "org", ""),
        ("allow", None, ""),
    ]
    rules = make_df(spark, RULE_SCHEMA, incomplete_rules)
    pages = make_df(
        spark, "url string", [("ftp://a.org",), ("ftp://a.org",), ("ftp://b.org",)]
    )
    verdicts = filter_urls(pages, rules, default="block")
    assert collect_tuples(verdicts, "rule", "verdict") == [
        (None, "block"),
        *[("a.org", "allow")] * 2,
    ]


def test_empty_tables(spark):
    assert run_url_filter(spark, [], create_rule_table(spark, URL_RULES)) == []
    assert run_url_filter(spark, ["x://a/"], make_df(spark, RULE_SCHEMA, [])) == [
        ("a", "/", None, "allow")
    ]
