"""Tests for WARC archives and their derived records. All pages, including the corrupted ones, are synthetic."""

import base64
import gzip
import hashlib
import json
import random
import zlib
from itertools import product

import pytest

from nightledger.llm.derivatives import build_derivatives
from nightledger.llm.warc import (
    headers_to_dict,
    format_record,
    read_warc,
    split_message,
    write_warc,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import create_test_df

PAGE = (
    '<html><head><title>Caf&eacute;\n menu</title><meta name="robots" content=none><script>"<p>no"</script></head>'
    '<body><h1>Soup</h1><p>Hot <a href="/a?x=1&amp;y=2">and</a> thick<img src=s.png></body>'
).encode()


def sha1(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def response(
    name,
    body,
    http_headers="Content-Type: text/html",
    kind="response",
    **digest_overrides,
):
    block = f"HTTP/1.1 200 OK\r\n{http_headers}\r\n\r\n".encode() + body
    headers = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:test:{name}>",
        "WARC-Date": "2025-02-03T04:05:06Z",
        "WARC-Target-URI": f"https://example.org/{name}",
        "WARC-Block-Digest": digest_overrides.get("block_digest", sha1(block)),
        "WARC-Payload-Digest": digest_overrides.get(
            "payload_digest", "sha256:" + hashlib.sha256(body).hexdigest()
        ),
    }
    return format_record(headers.items(), block)


def build_derivatives_from_records(spark, *records):
    return build_derivatives(
        create_test_df(spark, [(record,) for record in records], "record binary")
    )


def opened(row):
    _, headers, rest = split_message(row.record)
    block = rest.removesuffix(b"\r\n\r\n")
    assert headers_to_dict(headers)["content-length"] == str(len(block))
    assert (
        headers_to_dict(headers)["warc-block-digest"] == row.block_digest == sha1(block)
    )
    return headers_to_dict(headers), block


def test_derived_records_reference_response_and_preserve_headers_and_digests(spark):
    source = response(
        "a",
        PAGE,
        "Content-Type: text/html\r\nSet-Cookie: a\r\nSet-Cookie: b,\r\n folded",
    )
    source_headers = split_message(source)[1]
    rows = {
        row.record_type: row
        for row in build_derivatives_from_records(spark, source).collect()
    }
    for record_type, other_type in [
        ("metadata", "conversion"),
        ("conversion", "metadata"),
    ]:
        headers, _ = opened(rows[record_type])
        assert rows[record_type].problem is None
        assert (
            headers["warc-refers-to"] == rows[record_type].refers_to == "<urn:test:a>"
        )
        assert (
            headers["warc-concurrent-to"]
            == rows[other_type].record_id
            != headers["warc-record-id"]
        )
        assert (headers["warc-date"], headers["warc-target-uri"]) == (
            "2025-02-03T04:05:06Z",
            "https://example.org/a",
        )
        for part in ("block", "payload"):
            assert (
                headers[f"source-{part}-digest"]
                == headers_to_dict(source_headers)[f"warc-{part}-digest"]
            )

    assert opened(rows["conversion"])[1] == b"Soup\nHot and thick"
    assert json.loads(opened(rows["metadata"])[1]) == {
        "warc_headers": list(map(list, source_headers)),
        "status_line": "HTTP/1.1 200 OK",
        "http_headers": [
            ["Content-Type", "text/html"],
            ["Set-Cookie", "a"],
            ["Set-Cookie", "b, folded"],
        ],
        "html": {
            "title": "Café menu",
            "metas": [{"name": "robots", "content": "none"}],
            "links": [
                {"tag": "a", "url": "/a?x=1&y=2"},
                {"tag": "img", "url": "s.png"},
            ],
        },
    }


def test_decompresses_and_decodes_bodies_without_truncation(spark):
    compressed = gzip.compress("<p>größer</p>".encode("latin-1"))
    chunked = b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk)
        for chunk in (compressed[:5], compressed[5:], b"")
    )
    chunked_headers = "Content-Type: text/html; charset=latin-1\r\nContent-Encoding: gzip\r\nTransfer-Encoding: chunked"
    cases = {
        "transfer": (chunked, chunked_headers, "größer"),
        "deflated": (
            zlib.compress(b"a <b>"),
            "Content-Type: text/plain\r\nContent-Encoding: deflate",
            "a <b>",
        ),
        "meta": (b'<meta charset="cp1252">\x80', "Content-Type: text/html", "€"),
        "unknown": (
            b"caf\xc3\xa9 \xff",
            "Content-Type: text/plain; charset=nonsense",
            "café \ufffd",
        ),
        "empty": (b"", "Content-Type: text/html", ""),
        "long": (
            b"<p>word" * 200_000,
            "Content-Type: text/html",
            "\n".join(["word"] * 200_000),
        ),
    }
    derived_df = build_derivatives_from_records(
        spark,
        *[response(name, body, headers) for name, (body, headers, _) in cases.items()],
    )
    texts = {
        row.refers_to: opened(row)[1].decode()
        for row in derived_df.filter("record_type = 'conversion'").collect()
    }
    assert texts == {f"<urn:test:{name}>": text for name, (_, _, text) in cases.items()}


def test_malformed_records_are_reported_and_duplicates_produce_identical_output(spark):
    derived_df = build_derivatives_from_records(
        spark,
        *[None, b"", b"no record"],
        response("cut", PAGE)[:-20],
        response("request", b"", kind="request"),
        response("altered", PAGE, payload_digest=sha1(b"other")),
        response(
            "broken", b"not gzip", "Content-Type: text/html\r\nContent-Encoding: gzip"
        ),
        *[response("image", b"\x89PNG", "Content-Type: image/png", payload_digest=None)]
        * 2,
    )
    assert_same_rows(
        derived_df.select("refers_to", "record_type", "problem"),
        [
            *[(None, None, "unreadable record")] * 3,
            ("<urn:test:cut>", None, "truncated record"),
            ("<urn:test:altered>", "metadata", "wrong payload digest"),
            ("<urn:test:altered>", "conversion", "wrong payload digest"),
            ("<urn:test:broken>", "metadata", "body cannot be unpacked"),
            *[("<urn:test:image>", "metadata", None)] * 2,
        ],
    )
    (image_row,) = (
        derived_df.filter("refers_to = '<urn:test:image>'").distinct().collect()
    )
    assert image_row.source_payload_digest == sha1(b"\x89PNG")
    assert build_derivatives_from_records(spark).isEmpty()


def test_archives_round_trip_and_truncation_yields_empty_record(spark, tmp_path):
    records = [
        response(i, bytes(range(256)) + b"\r\n\r\nWARC/1.1\r\n" * i) for i in range(5)
    ]
    write_warc(
        create_test_df(
            spark, [(record,) for record in [*records, None]], "record binary"
        ),
        str(tmp_path / "out"),
    )
    assert_same_rows(
        read_warc(spark, str(tmp_path / "out")).select("record"),
        [(record,) for record in records],
    )

    (tmp_path / "cut.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[:3]))[:-40]
    )
    assert_same_rows(
        read_warc(spark, str(tmp_path / "cut.warc.gz")).select("record"),
        zip([*records[:2], b""]),
    )


@pytest.mark.parametrize("piecewise", [False, True])
def test_both_read_modes_preserve_record_bytes(spark, tmp_path, configure, piecewise):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )
    bodies = [
        bytes(byte_values)
        for length in range(6)
        for byte_values in product(b"\r\n\xff", repeat=length)
    ]
    records = [response(i, body) for i, body in enumerate([*bodies, bytes(300_000)])]
    eof_records = [response("last", body) for body in (b"", b"\r\n", b"\r\n\r\n")]
    archives = {
        "members.warc.gz": records,
        "plain.warc": records[:50],
        "empty.warc.gz": [],
    }
    archives |= {
        f"ending {i}.warc.gz": [record] for i, record in enumerate(eof_records)
    }
    for name, file_records in archives.items():
        (tmp_path / name).write_bytes(
            b"".join(
                map(gzip.compress, file_records)
                if name.endswith(".gz")
                else file_records
            )
        )

    records_df = read_warc(spark, str(tmp_path), piecewise)
    expected = [
        (name, record)
        for name, file_records in archives.items()
        for record in file_records
    ]
    assert_same_rows(
        records_df.selectExpr(
            "url_decode(substring_index(file_path, '/', -1))", "record"
        ),
        expected,
    )


def test_piecewise_read_raises_on_truncated_gzip(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(response("cut", PAGE))[:-40])
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_warc(spark, str(tmp_path), piecewise=True).collect()


def test_archives_use_fast_gzip_compression_level(spark, tmp_path):
    rng = random.Random(3)
    words = [rng.randbytes(3).hex() for _ in range(300)]
    record = response(
        "long", " ".join(rng.choices(words, range(1, 301), k=50_000)).encode()
    )
    write_warc(
        spark.createDataFrame([(record,)], "record binary").coalesce(1),
        str(tmp_path / "out"),
    )
    (archive,) = [path.read_bytes() for path in (tmp_path / "out").glob("*.gz")]
    assert gzip.decompress(archive) == record
    level_3_size, level_6_size = (len(gzip.compress(record, level)) for level in (3, 6))
    assert abs(len(archive) - level_3_size) < abs(len(archive) - level_6_size)
