"""Extraction of metadata and plain-text records from WARC responses.

Most consumers of a crawl need a page's links or text rather than its raw bytes. Each derived record references its
source response in ``WARC-Refers-To`` and includes that response's digests for lineage and integrity checks.
"""

import base64
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from nightledger.llm.documents import configure_arrow_batch_size, text_slices
from nightledger.llm.markup import (
    OPEN,
    RAW,
    parse_attributes,
    decode,
    extract_text_blocks,
    tokenize,
)
from nightledger.llm.warc import (
    headers_to_dict,
    parse_content_length,
    format_record,
    split_message,
)

MAX_DECOMPRESSED_BYTES = 256 << 20

_SCHEMA = pa.schema(
    {
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "target_uri": pa.string(),
        "block_digest": pa.string(),
        "source_block_digest": pa.string(),
        "source_payload_digest": pa.string(),
        "problem": pa.string(),
        "record": pa.binary(),
    }
)
_SLICE_BYTES = 4 << 20
_HTML_TYPES = ("text/html", "application/xhtml+xml")
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "img": "src",
    "form": "action",
}
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_CHUNK_HEADER = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]{1,8})[^\r\n]*\r?\n")


def build_derivatives(records: DataFrame) -> DataFrame:
    """Build a ``metadata`` record for each response in the binary ``record`` column, plus a ``conversion`` for text.

    The metadata is JSON with all WARC and HTTP headers in order and, for HTML, the title, meta tags and links. The
    conversion is the visible text in UTF-8, one line per block. Each output row contains the full derived ``record``,
    its ``record_type, record_id, refers_to, target_uri, block_digest``, the response's ``source_block_digest`` and
    ``source_payload_digest`` (computed if not declared), and any ``problem``. No shuffle is required.

    A null, empty, truncated or otherwise unreadable record produces one row with a ``problem`` and a null record.
    Digest mismatches and undecodable bodies are also reported in ``problem``; an undecodable body produces no
    conversion. Non-response records are skipped. An empty page converts to an empty block, and long pages are not
    truncated. Ids are derived from the response id, so duplicate rows and reruns produce identical records. Empty
    input produces empty output, and other columns are not read.
    """

    def derive_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["record"], _SLICE_BYTES):
                rows = [
                    row
                    for record in batch["record"][row_slice].to_pylist()
                    for row in _derive_records(record or b"")
                ]
                yield pa.RecordBatch.from_pylist(rows, _SCHEMA)

    configure_arrow_batch_size(records.sparkSession)
    return records.select("record").mapInArrow(
        derive_batches, from_arrow_schema(_SCHEMA)
    )


def _derive_records(record: bytes) -> list[dict]:
    version, headers, body = split_message(record)
    warc_fields = headers_to_dict(headers)
    content_length = parse_content_length(headers)
    base_row = {
        "refers_to": warc_fields.get("warc-record-id"),
        "target_uri": warc_fields.get("warc-target-uri"),
    }
    if (
        not version.startswith("WARC/")
        or not base_row["refers_to"]
        or content_length is None
    ):
        return [base_row | {"problem": "unreadable record"}]
    if len(body) < content_length:
        return [base_row | {"problem": "truncated record"}]
    if warc_fields.get("warc-type", "").lower() != "response":
        return []

    block = body[:content_length]
    status_line, http_headers, payload = (
        split_message(block) if block.startswith(b"HTTP/") else (None, [], block)
    )
    for part, content in (("block", block), ("payload", payload)):
        declared_digest = warc_fields.get(f"warc-{part}-digest")
        base_row[f"source_{part}_digest"] = declared_digest or _digest(content)
        if declared_digest and _has_digest_mismatch(declared_digest, content):
            base_row.setdefault("problem", f"wrong {part} digest")

    http_fields = (
        headers_to_dict(http_headers)
        if status_line
        else {"content-type": warc_fields.get("content-type", "")}
    )
    try:
        text, html_metadata = _parse_body(
            _decode_http_payload(payload, http_fields),
            http_fields.get("content-type", ""),
        )
    except (ValueError, zlib.error):
        text, html_metadata, base_row["problem"] = None, None, "body cannot be unpacked"
    metadata = {
        "warc_headers": headers,
        "status_line": status_line,
        "http_headers": http_headers,
        "html": html_metadata,
    }
    blocks = {
        "metadata": (
            "application/json",
            json.dumps(metadata, ensure_ascii=False, separators=(",", ":")),
        )
    }
    if text is not None:
        blocks["conversion"] = ("text/plain; charset=utf-8", text)
    return list(_build_linked_records(base_row, warc_fields.get("warc-date"), blocks))


def _build_linked_records(
    base_row: dict, date: str | None, blocks: dict[str, tuple[str, str]]
) -> Iterator[dict]:
    """Yield a row for each record derived from one response, cross-referenced via ``WARC-Concurrent-To``."""
    record_ids = {
        record_type: f"<{uuid.uuid5(uuid.NAMESPACE_URL, base_row['refers_to'] + record_type).urn}>"
        for record_type in blocks
    }
    for record_type, (content_type, content) in blocks.items():
        block = content.encode(errors="replace")
        digest = _digest(block)
        headers = [
            ("WARC-Type", record_type),
            ("WARC-Record-ID", record_ids[record_type]),
            ("WARC-Date", date),
            ("WARC-Target-URI", base_row["target_uri"]),
            ("WARC-Refers-To", base_row["refers_to"]),
            *[
                ("WARC-Concurrent-To", record_ids[other_type])
                for other_type in record_ids
                if other_type != record_type
            ],
            ("WARC-Block-Digest", digest),
            ("Source-Block-Digest", base_row["source_block_digest"]),
            ("Source-Payload-Digest", base_row["source_payload_digest"]),
            ("Content-Type", content_type),
        ]
        record = format_record(headers, block)
        yield base_row | {
            "record_type": record_type,
            "record_id": record_ids[record_type],
            "block_digest": digest,
            "record": record,
        }


def _digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _has_digest_mismatch(declared_digest: str, content: bytes) -> bool:
    """Return whether a base32 or hex digest differs from the content's digest. Unknown algorithms return False."""
    algorithm, _, expected = (
        declared_digest.lower().replace("-", "").rstrip("=").partition(":")
    )
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    actual = hashlib.new(algorithm, content).digest()
    return expected != actual.hex() and expected != base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def _decode_http_payload(payload: bytes, http_fields: dict[str, str]) -> bytes:
    """Return the HTTP body after decoding any chunked transfer encoding and compression."""
    if "chunked" in http_fields.get(
        "transfer-encoding", ""
    ).lower() and _CHUNK_HEADER.match(payload):
        chunks, position = [], 0
        while (chunk_header := _CHUNK_HEADER.match(payload, position)) and (
            size := int(chunk_header[1], 16)
        ):
            position = chunk_header.end() + size
            chunks.append(payload[chunk_header.end() : position])
        payload = b"".join(chunks)
    encoding = http_fields.get("content-encoding", "").lower()
    if encoding in ("", "identity") or not payload:
        return payload
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"Unknown content encoding {encoding}")
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 32)
    body = decompressor.decompress(payload, MAX_DECOMPRESSED_BYTES)
    if not decompressor.eof:
        raise ValueError("The body is cut short or is a compression bomb")
    return body


def _parse_body(body: bytes, content_type: str) -> tuple[str | None, dict | None]:
    """Return the plain text (None for non-text bodies) and the page metadata (None for non-HTML bodies)."""
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in _HTML_TYPES:
        return (
            _decode_text(body, content_type) if media_type.startswith("text/") else None
        ), None
    tokens = list(tokenize(_decode_text(body, content_type)))
    html_metadata = {"title": None, "metas": [], "links": []}
    for token_type, tag, value in tokens:
        if token_type == OPEN and tag in _LINK_ATTRIBUTES:
            if url := parse_attributes(value).get(_LINK_ATTRIBUTES[tag]):
                html_metadata["links"].append({"tag": tag, "url": url})
        elif token_type == OPEN and tag == "meta":
            html_metadata["metas"].append(parse_attributes(value))
        elif token_type == RAW and tag == "title" and html_metadata["title"] is None:
            html_metadata["title"] = " ".join(decode(value).split())
    return "\n".join(block.text for block in extract_text_blocks(tokens)), html_metadata


def _decode_text(body: bytes, content_type: str) -> str:
    """Decode using the charset declared in the header or, failing that, at the start of the body. Default to UTF-8."""
    charset_match = _CHARSET.search(content_type.encode()) or _CHARSET.search(
        body, endpos=1024
    )
    try:
        return body.decode(
            charset_match[1].decode() if charset_match else "utf-8", "replace"
        ).removeprefix("\ufeff")
    except (LookupError, UnicodeError):
        return body.decode(errors="replace")
