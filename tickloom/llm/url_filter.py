"""Allow and block URLs by nested host and path rules, with built-in functions only.

Reversing a host turns its parent domains into prefixes. One prefix sweep finds the domains that
have rules, and a second matches paths within each domain. Neither the URLs nor the rules are
broadcast, and the number of rules per row is bounded by the nesting depth of a single URL.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    explode,
    ifnull,
    inline,
    length,
    lit,
    reverse,
    split,
    struct,
    try_element_at,
)

from tickloom.llm.prefix_sweep import with_active_prefixes
from tickloom.llm.urls import ascii_lower, host_of, path_of
from tickloom.operators.skew import lookup_join
from tickloom.workspace import materialize

ALLOW, BLOCK = "allow", "block"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from one or more `(verdict, host, path)` rules."""
    rows = array(*(struct(*map(lit, rule)) for rule in rules))
    return (
        spark.range(1, numPartitions=1)
        .select(inline(rows))
        .toDF("verdict", "host", "path")
    )


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Add the `host` and `path` of each `url`, its best matching `rule`, and the `verdict`.

    `rules` has `host`, `path` and `verdict`. A rule matches URLs on its host or any subdomain whose
    path starts with the rule's path. The longest rule (host plus path) takes precedence, with ties
    broken by the longer host. For identical rules, block overrides allow. If no rule matches,
    `rule` is null and the verdict is `default`.

    A URL that is null or lacks `://` has an empty host and path and matches no rule. A rule without
    a host or verdict is ignored, and one without a path matches every path. All rows are preserved,
    including duplicates. The four output columns replace any input columns of the same name.
    """
    rules = materialize(
        rules.filter((col("host") != "") & col("verdict").isNotNull())
        .groupBy(
            ascii_lower("host").alias("host"), ifnull("path", lit("")).alias("path")
        )
        .agg(F.max("verdict").alias("verdict"))
        .withColumn("domain", _reverse_host("host"))
    )
    parsed_pages = pages.drop("rule", "verdict").withColumns(
        {"host": host_of("url"), "path": path_of("url")}
    )

    host_paths = (
        parsed_pages.select("host", "path")
        .distinct()
        .withColumn("key", _reverse_host("host"))
    )
    domains = rules.select(col("domain").alias("prefix"), col("domain").alias("entry"))
    domain_matches = with_active_prefixes(materialize(host_paths), domains.distinct())
    domain_matches = domain_matches.select(
        "host", "path", explode("stack").alias("domain")
    )

    rule = concat("host", "path")
    ranked_rule = struct(length(rule), length("host"), rule.alias("rule"), "verdict")
    path_matches = with_active_prefixes(
        materialize(domain_matches.select("host", "path", _path_key().alias("key"))),
        rules.select(_path_key().alias("prefix"), ranked_rule.alias("entry")),
    )
    best_match = F.max(try_element_at("stack", lit(-1)))
    verdicts = path_matches.groupBy("host", "path").agg(
        best_match["rule"].alias("rule"), best_match["verdict"].alias("verdict")
    )
    joined = lookup_join(parsed_pages, verdicts.dropna(), ["host", "path"], "left")
    verdict = ifnull("verdict", lit(default))
    return joined.select(*parsed_pages.columns, "rule", verdict.alias("verdict"))


def _reverse_host(host: str) -> Column:
    """Reverse `www.example.com` to `com.example.www.`; the last dot prevents partial label matches."""
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _path_key() -> Column:
    """Build a `domain/path` key. Hosts contain no slash, so prefixes never match across domains."""
    return concat_ws("/", "domain", "path")
