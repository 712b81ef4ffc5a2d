"""Test WARC parsing and revisit resolution. All records are synthetic."""

import gzip
from datetime import datetime, timedelta
from random import Random

from pyspark.sql.functions import col

from tests.builders import collect_column, make_df, collect_tuples
from tests.llm.corpus import collect_by_key, add_conflicting_columns
from tickloom.llm.revisits import resolve_revisits
from tickloom.llm.urls import canonical_url
from tickloom.llm.warc import parse_records, read_warc

START = datetime(2026, 10, 3, 15)
TRUNCATED_HEADER = "WARC-Truncated: time"
PROFILE_HEADER = (
    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified"
)


def make_warc_record(record_type, record_id, url, minute, block, *fields):
    date = (START + timedelta(minutes=minute)).isoformat()
    lines = [
        "WARC/1.1",
        f"WARC-Type: {record_type}",
        f"WARC-Record-ID: {record_id}",
        f"WARC-Target-URI: {url}",
        f"WARC-Date: {date}Z",
        *fields,
        f"Content-Length: {len(block)}",
    ]
    return encode_headers(*lines) + block


def encode_headers(*lines):
    return "\r\n".join([*lines, "", ""]).encode()


def make_response(record_id, url, minute, *headers, body=b"", status=200, fields=()):
    block = encode_headers(f"HTTP/1.1 {status} X", *headers) + body
    return make_warc_record("response", record_id, url, minute, block, *fields)


def make_revisit(record_id, url, minute, *headers, fields=()):
    block = encode_headers("HTTP/1.1 304 X", *headers)
    return make_warc_record(
        "revisit", record_id, url, minute, block, PROFILE_HEADER, *fields
    )


def resolve_records(spark, records):
    return resolve_revisits(
        add_conflicting_columns(
            make_df(spark, "record binary", [(raw,) for raw in records])
        )
    )


def test_reads_records_from_plain_gzipped_and_truncated_files(spark, tmp_path):
    body = bytes(range(256)) + b"\r\n\r\nWARC/1.1\r\n"
    records = [
        make_response("é", "<http://a/>", 0.01, "A: b", " c", body=body),
        make_revisit("v", "x", 1),
    ]
    serialized = [raw + b"\r\n\r\n" for raw in records]
    (tmp_path / "plain.warc").write_bytes(b"".join(serialized))
    (tmp_path / "members.warc.gz").write_bytes(b"".join(map(gzip.compress, serialized)))
    (tmp_path / "cut.warc").write_bytes(b"".join(serialized)[:-9])
    records_df = read_warc(spark, str(tmp_path))
    assert collect_column(records_df, "record", "file") == [
        None,
        records[0],
        *records,
        *records,
    ]

    parsed = parse_records(records_df).filter("status = 200").first()
    assert parsed[:4] == ("é", "response", "http://a/", START + timedelta(seconds=0.6))
    assert (parsed.headers, parsed.payload) == ([("a", "b c")], body)


def test_canonicalizes_urls(spark):
    expected = {
        "HTTP://Example.COM:80": "http://example.com/",
        "https://a.org:443/P?b=2&utm_source=x&a=1#top": "https://a.org/P?a=1&b=2",
        "https://a.org:80/?": "https://a.org:80/",
        "dns:A.org": "dns:A.org",
        None: None,
    }
    urls = make_df(spark, "url string", [(url,) for url in expected])
    assert (
        dict(urls.withColumn("canonical", canonical_url(col("url"))).collect())
        == expected
    )


def test_revisit_resolves_to_latest_strictly_earlier_full_response(spark, scattered):
    rng = Random(14)
    captures = [
        (f"{n:03}", rng.choice("aaaabc"), rng.randrange(40) * 20) for n in range(300)
    ]
    full = captures[:40]
    partial = captures[40:80]
    revisits = captures[80:]
    records = [
        make_response(n, f"http://{u}", t, 'ETag: "1"', body=n.encode())
        for n, u, t in full
    ]
    records += [
        make_response(n, f"http://{u}", t, status=206) for n, u, t in partial[:20]
    ]
    records += [
        make_response(n, f"http://{u}", t, fields=[TRUNCATED_HEADER])
        for n, u, t in partial[20:]
    ]
    records += [
        make_revisit(n, f"HTTP://{u.upper()}/#x", t, 'ETag: "1"')
        for n, u, t in revisits
    ]

    expected = []
    for record_id, url, minute in revisits:
        _, response_id = max(
            ((t, n) for n, u, t in full if u == url and t < minute), default=(0, None)
        )
        expected.append((record_id, response_id, response_id and response_id.encode()))
    assert (
        collect_tuples(
            resolve_records(spark, records * 2), "record_id", "response_id", "payload"
        )
        == expected
    )


def test_strongest_shared_validator_determines_outcome(spark):
    old_date_header = "Last-Modified: then"
    new_date_header = "Last-Modified: now"
    digest_prefix = "WARC-Payload-Digest: sha1:"
    records = [
        make_response(
            "strong",
            "http://a",
            0,
            'ETag: "1"',
            old_date_header,
            fields=[digest_prefix + "A"],
        ),
        make_response("weak", "http://b", 0, 'ETag: W/"1"'),
        make_revisit("resolved by etag", "http://a", 1, 'etag:"1"', new_date_header),
        make_revisit("resolved by weak comparison", "http://a", 1, 'ETag: W/"1"'),
        make_revisit("resolved by date", "http://a", 1, old_date_header),
        make_revisit(
            "resolved by digest",
            "http://a",
            1,
            'ETag: "2"',
            fields=[digest_prefix + "A"],
        ),
        make_warc_record(
            "revisit",
            "resolved by field",
            "http://a",
            1,
            b"",
            PROFILE_HEADER,
            'WARC-Etag: "1"',
        ),
        make_revisit("mismatch of etag", "http://a", 1, 'ETag: "2"', old_date_header),
        make_revisit("mismatch of strength", "http://b", 1, 'ETag: "1"'),
        make_revisit("mismatch of date", "http://a", 1, new_date_header),
        make_revisit(
            "mismatch of digest",
            "http://a",
            1,
            'ETag: "1"',
            fields=[digest_prefix + "B"],
        ),
        make_revisit("unverified", "http://b", 1, old_date_header),
        make_revisit("no_response", "http://c", 1, old_date_header),
    ]
    outcomes = collect_tuples(
        resolve_records(spark, records), "record_id", "outcome", "payload"
    )
    assert len(outcomes) == len(records) - 2
    for record_id, outcome, payload in outcomes:
        assert (outcome, payload is not None) == (
            record_id.split()[0],
            outcome == "resolved",
        )


def test_merges_only_allowed_headers_and_tolerates_malformed_records(spark):
    body = b"\xff\x00" * 2_000_000
    response_headers = [
        'ETag: "1"',
        "Vary: a",
        "Content-Type: x",
        "Vary: b",
        "Link: 1",
        "Link: 2",
    ]
    revisit_headers = [
        'ETag: "1"',
        "VARY: c",
        "Content-Type: y",
        "Set-Cookie: z",
        "Age: 3",
    ]
    invalid_date_record = make_revisit("undated", "http://a", 1).replace(
        b"2026-10", b"2026-13"
    )
    valid_records = [
        make_response("r", "http://a", 0, *response_headers, body=body),
        make_revisit("v", "http://a", 1, *revisit_headers),
    ]
    malformed_records = [
        invalid_date_record,
        make_revisit("nowhere", "", 1),
        None,
        b"",
        b"\xff",
    ]
    rows_by_id = collect_by_key(
        resolve_records(spark, valid_records + malformed_records), "record_id"
    )
    assert rows_by_id["v"].payload == body
    assert [f"{name}={value}" for name, value in rows_by_id["v"].headers] == (
        'content-type=x link=1 link=2 etag="1" vary=c age=3'.split()
    )
    assert [rows_by_id[record_id].outcome for record_id in sorted(rows_by_id)] == [
        "no_response"
    ] * 2 + ["resolved"]


def test_empty_input_returns_no_rows(spark):
    assert resolve_records(spark, []).isEmpty()
