"""Tests for lossless WARC round trips and the on-disk format. All pages are synthetic."""

import base64
import gzip
import hashlib
import zlib
from random import Random

import pytest
from pyspark.sql import DataFrameWriter

from billwright.errors import MissingInputError
from billwright.llm import warc
from billwright.llm.warc_format import decode_archive
from tests.building import NOW, make_df, shuffled_columns, values
from tests.llm.corpus import prose, with_clashing_columns

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00" * 5


def round_trip_warc(spark, rows, output_dir):
    records = warc.build_response_records(
        with_clashing_columns(make_df(spark, PAGES_SCHEMA, rows)), NOW
    )
    warc.write_archives(warc.mark_revisits(records), str(output_dir))
    return warc.read_archives(spark, str(output_dir))


def members(path):
    remaining = path.read_bytes()
    while remaining:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(remaining)
        assert decompressor.eof
        remaining = decompressor.unused_data


def test_round_trip_preserves_all_payloads(spark, tmp_path, either_join):
    expected = [
        (None, WARC_LIKE_PAYLOAD, "revisit", -3),
        (-3, WARC_LIKE_PAYLOAD, "response", None),
        *[(1, "é" * 50, "response", None), (2, "é" * 50, "revisit", 1)],
        *[(3, "x" * 99, "response", None), (4, "x" * 99, "response", None)],
        *[(5, None, "response", None), (6, "", "response", None)],
        *[(7, prose(7), "response", None), (7, prose(7), "revisit", 7)],
        *[(10, prose("hot"), "response", None)],
        *[(page_id, prose("hot"), "revisit", 10) for page_id in range(11, 200)],
    ]
    rows = [(page_id, None, html) for page_id, html, *_ in reversed(expected)]
    resolved = warc.resolve_revisits(round_trip_warc(spark, rows, tmp_path / "crawl"))
    columns = (
        "page_id",
        "record_type",
        "refers_to",
        "payload",
        "payload_bytes",
        "payload_digest",
    )
    assert values(resolved, *columns) == [
        (
            page_id,
            record_type,
            refers_to,
            payload,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
        )
        for page_id, html, record_type, refers_to in expected
        for payload in [(html or "").encode()]
    ]
    assert len(set(values(resolved, "record_id"))) == len(rows)


def test_random_pages_match_reference_implementation(spark, tmp_path):
    rng = Random(0)
    payloads = [prose(n, 30)[: rng.randint(95, 105)] for n in range(60)]
    rows = [
        (page_id, None, rng.choice(payloads)) for page_id in rng.sample(range(999), 200)
    ]
    first_id_by_html, expected = {}, []
    for page_id, _, html in sorted(rows):
        first_id = (
            first_id_by_html.setdefault(html, page_id) if len(html) >= 100 else page_id
        )
        expected.append(
            (page_id, None if first_id == page_id else first_id, html.encode())
        )
    resolved = warc.resolve_revisits(round_trip_warc(spark, rows, tmp_path / "crawl"))
    assert values(resolved, "page_id", "refers_to", "payload") == expected


def test_no_payload_is_shuffled_or_broadcast(spark, tmp_path, either_join, monkeypatch):
    def parquet_spy(writer, *args, **kwargs):
        exchanged_columns.update(shuffled_columns(writer._df))
        original_parquet(writer, *args, **kwargs)

    exchanged_columns, original_parquet = set(), DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    pages = make_df(spark, PAGES_SCHEMA, [(n, None, prose(n // 2)) for n in range(100)])
    marked = warc.mark_revisits(warc.build_response_records(pages, NOW))
    warc.write_archives(marked, str(tmp_path / "crawl"))
    resolved = warc.resolve_revisits(warc.read_archives(spark, str(tmp_path / "crawl")))
    exchanged_columns |= shuffled_columns(marked) | shuffled_columns(
        resolved.drop("payload")
    )
    assert "payload_digest" in exchanged_columns and "payload" not in exchanged_columns
    assert values(resolved, "page_id", "refers_to") == [
        (n, n - 1 if n % 2 else None) for n in range(100)
    ]


def test_writes_one_standard_record_per_gzip_member(spark, tmp_path):
    rows = [
        (1, "http://a.test/x y\r\nForged: 1", prose(1)),
        (2, "http://b.test/", prose(1)),
    ]
    round_trip_warc(spark, rows, tmp_path / "crawl")
    paths = (tmp_path / "crawl").glob("*.warc.gz")
    response, revisit = sorted(member for path in paths for member in members(path))
    headers = []
    for record, payload in ((response, prose(1).encode()), (revisit, b"")):
        header, _, block = record.removesuffix(b"\r\n\r\n").partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        headers.append(dict(line.split(": ", 1) for line in lines))
        assert version == "WARC/1.1" and int(headers[-1]["Content-Length"]) == len(
            block
        )
        assert (
            headers[-1]["WARC-Block-Digest"]
            == f"sha256:{hashlib.sha256(block).hexdigest()}"
        )
        assert block.partition(b"\r\n\r\n")[2] == payload
    assert headers[0]["WARC-Target-URI"] == "http://a.test/x%20y%0D%0AForged:%201"
    assert headers[1]["WARC-Refers-To"] == headers[0]["WARC-Record-ID"]
    assert headers[1]["WARC-Refers-To-Date"] == "2025-06-30T18:00:00Z"
    assert headers[1]["WARC-Payload-Digest"] == headers[0]["WARC-Payload-Digest"]
    assert headers[1]["WARC-Profile"].endswith("identical-payload-digest")


def test_merges_archives_and_leaves_orphaned_revisits_unresolved(spark, tmp_path):
    later = round_trip_warc(
        spark, [(5, None, prose(1)), (6, None, prose(1))], tmp_path / "later"
    )
    earlier = round_trip_warc(spark, [(2, None, prose(1))], tmp_path / "earlier")
    warc.write_archives(
        warc.mark_revisits(later.union(earlier)), str(tmp_path / "merged")
    )
    merged = warc.read_archives(spark, str(tmp_path / "merged"))
    resolved = warc.resolve_revisits(merged)
    assert values(resolved, "page_id", "refers_to") == [(2, None), (5, 2), (6, 2)]
    orphans = warc.resolve_revisits(merged.filter("page_id = 6"))
    assert values(orphans, "record_type", "refers_to", "payload") == [
        ("revisit", None, None)
    ]


def test_revisit_without_original_id_is_resolved_by_digest(spark, either_join):
    schema = """
        page_id BIGINT, record_id STRING, record_type STRING, payload_digest STRING,
        original_id STRING
    """
    records = [
        (1, "<z>", "response", "aa", None),
        (2, "<y>", "response", "aa", None),
        (3, "<x>", "revisit", "aa", None),
        (4, "<w>", "revisit", "aa", "<y>"),
        (5, "<v>", "revisit", "bb", None),
        (6, "<u>", "revisit", None, None),
    ]
    stored = make_df(spark, schema, records).selectExpr(
        "*", "IF(record_type = 'response', binary('page'), NULL) AS payload"
    )
    revisits = warc.resolve_revisits(stored).filter("record_type = 'revisit'")
    assert values(revisits, "page_id", "refers_to", "payload") == [
        *[(3, 1, b"page"), (4, 2, b"page")],
        *[(5, None, None), (6, None, None)],
    ]


def test_read_rejects_partially_written_directory(spark, tmp_path, monkeypatch):
    def fail_rename(*_):
        raise OSError

    monkeypatch.setattr(warc.files, "rename", fail_rename)
    with pytest.raises(OSError):
        round_trip_warc(spark, [(1, None, prose(1))], tmp_path / "crawl")
    with pytest.raises(MissingInputError):
        warc.read_archives(spark, str(tmp_path / "crawl"))


def test_deduplication_preserves_http_headers_of_each_record(spark, tmp_path):
    headers = [
        b"HTTP/1.0 200 OK\r\nContent-Type: image/png\r\n\r\n",
        b"HTTP/1.1 404 Not Found\n\n",
    ]
    template = b"WARC/1.0\nWARC-Type: response\nWARC-Record-ID: <%d>\nContent-Length: %d\n\n%b\n\n"
    blocks = enumerate(header + bytes(range(256)) for header in headers)
    (tmp_path / "a.warc").write_bytes(
        b"".join(template % (n, len(b), b) for n, b in blocks)
    )
    crawl = warc.read_archives(spark, str(tmp_path))
    warc.write_archives(warc.mark_revisits(crawl), str(tmp_path / "lean"))
    deduplicated = warc.read_archives(spark, str(tmp_path / "lean"))
    assert values(deduplicated, "http_head", "payload") == [
        (headers[0], bytes(range(256))),
        (headers[1], None),
    ]


def test_large_pages_are_not_truncated(spark, tmp_path):
    large_pages = spark.range(2, numPartitions=1).selectExpr(
        "id AS page_id", "'' AS url", "repeat(string(id), 17 * 1024 * 1024) AS html"
    )
    warc.write_archives(
        warc.build_response_records(large_pages, NOW), str(tmp_path / "crawl")
    )
    records = warc.read_archives(spark, str(tmp_path / "crawl"), payloads=False)
    assert values(records, "page_id", "payload_digest") == values(
        large_pages, "page_id", "sha2(html, 256)"
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    assert warc.resolve_revisits(
        round_trip_warc(spark, [], tmp_path / "crawl")
    ).isEmpty()


def test_decodes_third_party_archives_and_detects_corruption():
    digest = hashlib.sha256(b"hello")
    declared_digest = b"sha256:" + base64.b32encode(digest.digest()).rstrip(b"=")
    content = (
        b"WARC/1.0\r\nwarc-type: warcinfo\r\ncontent-length: 2\r\n\r\nhi\r\n\r\n"
        b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Payload-Digest: %b\r\n"
        b"Content-Length: 0\r\n\r\n\r\n\r\n"
        b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Block-Digest: %b\r\n"
        b"Content-Length: 5\r\n\r\nhello"
    ) % (declared_digest, declared_digest)
    for archive in (content, gzip.compress(content)):
        assert [r["payload_digest"] for r in decode_archive(archive)] == [
            digest.hexdigest()
        ] * 2
    # These archives are deliberately corrupted.
    for corrupted in (content[:-1], content[:-1] + b"p", b"<html>" + content):
        with pytest.raises(ValueError):
            list(decode_archive(corrupted))
