"""Resolve "not modified" WARC revisit records to the content they refer to.

A crawler stores no payload for a 304 response. The content comes from the latest earlier full
response for the same URL, provided that their validators match (RFC 9111, section 4.3.4).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    ifnull,
    last,
    lit,
    regexp_replace,
    struct,
    substring,
    when,
)

from tickloom.llm.urls import canonical_url
from tickloom.llm.warc import header_value, parse_records
from tickloom.operators.skew import SALT_COLUMN, salt_hot_keys
from tickloom.workspace import materialize

# The headers that a 304 may update. The rest describe the connection or the stored bytes.
PERMITTED_HEADERS = (
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)
RESOLVED = "resolved"
MISMATCH = "mismatch"
UNVERIFIED = "unverified"
NO_RESPONSE = "no_response"
# Revisits per salt bucket. A frequently revisited payload is replicated once per bucket.
REVISITS_PER_PAYLOAD_COPY = 256


def resolve_revisits(
    records: DataFrame, permitted_headers: Sequence[str] = PERMITTED_HEADERS
) -> DataFrame:
    """Resolve every not-modified revisit among the raw WARC records in the `record` column.

    Returns each revisit's `record_id`, `url`, `canonical_url` and `date`, the `response_id` and
    `response_date` of the latest strictly earlier full response, an `outcome`, `headers` and
    `payload`. A response is full if it has status 200 and is not truncated. Timestamp ties are
    broken by the highest id.

    The strongest validator present in both records is compared: payload digest, ETag, then
    Last-Modified. If it matches, the outcome is `resolved`, and the revisit gets the response's
    payload and headers, with the permitted headers overridden by its own. Otherwise `headers` and
    `payload` are null, and the outcome is `mismatch`, `unverified` (no validator in common) or
    `no_response` (also used when the URL or date is missing).

    Records are deduplicated. Null and malformed records, and other columns, are ignored. Payloads
    are never truncated and are only included in the final join.
    """
    parsed = parse_records(records)
    is_full = (
        (col("record_type") == "response") & (col("status") == 200) & ~col("truncated")
    )
    not_modified = col("profile").endswith("server-not-modified") | (
        col("status") == 304
    )
    is_revisit = col("record_type").isin("revisit", "response") & not_modified
    validators = struct(
        col("payload_digest").alias("digest"),
        ifnull(header_value("headers", "etag"), "etag").alias("etag"),
        header_value("headers", "last-modified").alias("modified"),
    )
    captures = materialize(
        parsed.select(
            "record_id",
            "url",
            canonical_url(col("url")).alias("canonical_url"),
            "date",
            "headers",
            validators.alias("validators"),
            is_revisit.alias("is_revisit"),
            is_full.alias("is_full"),
            "fingerprint",
        )
    )

    revisits = captures.filter("is_revisit").distinct()
    matched = revisits.join(
        _find_latest_prior_responses(captures), ["canonical_url", "date"], "left"
    )
    is_validated = _validators_match(col("validators"), col("response.validators"))
    outcome = (
        when(col("response").isNull(), NO_RESPONSE)
        .when(is_validated, RESOLVED)
        .when(~is_validated, MISMATCH)
        .otherwise(UNVERIFIED)
    )
    headers = _merge_headers(col("response.headers"), col("headers"), permitted_headers)
    # Unresolved revisits keep their own join key, since null keys would all shuffle to one task.
    join_key = when(is_validated, col("response.fingerprint")).otherwise(
        col("fingerprint")
    )
    return _with_payloads(matched.withColumn("fingerprint", join_key), parsed).select(
        "record_id",
        "url",
        "canonical_url",
        "date",
        col("response.record_id").alias("response_id"),
        col("response.date").alias("response_date"),
        outcome.alias("outcome"),
        when(is_validated, headers).alias("headers"),
        when(is_validated, col("payload")).alias("payload"),
    )


def _find_latest_prior_responses(captures: DataFrame) -> DataFrame:
    """Return the latest earlier full `response` for each revisit URL and timestamp.

    Captures are first aggregated by URL and timestamp. To limit skew, one window is partitioned by
    URL and hour, and a second covers one row per hour of each URL. Even a URL with a third of all
    records is therefore spread across many tasks.
    """
    is_full = col("is_full")
    response = struct("date", "record_id", "fingerprint", "validators", "headers")
    by_timestamp = materialize(
        captures.dropna(subset=["canonical_url", "date"])
        .filter(is_full | col("is_revisit"))
        .groupBy("canonical_url", "date")
        .agg(
            F.max(when(is_full, response)).alias("own"),
            F.max("is_revisit").alias("asked"),
        )
        .withColumn(
            "hour", substring(col("date").cast("string"), 1, len("yyyy-MM-dd HH"))
        )
    )

    def get_prior_response(order_col: str, *partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        return last("own", True).over(window.rowsBetween(Window.unboundedPreceding, -1))

    by_hour = by_timestamp.groupBy("canonical_url", "hour").agg(
        F.max("own").alias("own")
    )
    forward_filled = by_hour.withColumn(
        "carried", get_prior_response("hour", "canonical_url")
    ).drop("own")
    return materialize(
        by_timestamp.withColumn(
            "recent", get_prior_response("date", "canonical_url", "hour")
        )
        .filter("asked")
        .join(forward_filled, ["canonical_url", "hour"])
        .select("canonical_url", "date", ifnull("recent", "carried").alias("response"))
    )


def _with_payloads(revisits: DataFrame, parsed: DataFrame) -> DataFrame:
    """Join payloads on `fingerprint`. Payload deduplication and the join share one shuffle."""
    payloads = parsed.select("fingerprint", "payload")
    join_keys = ["fingerprint", SALT_COLUMN]
    salted, replicated = salt_hot_keys(
        revisits, payloads, ["fingerprint"], REVISITS_PER_PAYLOAD_COPY
    )
    return salted.join(replicated.dropDuplicates(join_keys), join_keys, "left")


def _validators_match(revisit: Column, response: Column) -> Column:
    """Compare the strongest shared validator, or return null if there is none.

    A weak ETag in the revisit triggers weak comparison.
    """
    weak_etag = concat(lit("W/"), regexp_replace(response["etag"], "^W/", ""))
    return coalesce(
        revisit["digest"] == response["digest"],
        (revisit["etag"] == response["etag"]) | (revisit["etag"] == weak_etag),
        revisit["modified"] == response["modified"],
    )


def _merge_headers(
    stored: Column, incoming: Column, permitted: Sequence[str]
) -> Column:
    """Append the permitted incoming headers, replacing any stored headers with the same name."""
    names = [name.lower() for name in permitted]
    updates = F.filter(
        ifnull(incoming, array()), lambda header: header["name"].isin(names)
    )
    unchanged = F.filter(
        stored, lambda header: ~array_contains(updates["name"], header["name"])
    )
    return concat(unchanged, updates)
