"""WARC derivatives: metadata and plain-text conversion records of responses.

Each stored response gives two records that refer to it by its record id: a
``metadata`` record, which describes the response and lists its title and
links as JSON, and a ``conversion`` record with its readable text.  Both carry the
headers and the payload digest of their source, and a digest of their own.
"""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from rosterlens.session import ship_package

RECORD = (
    "record_type string, record_id string, refers_to string, concurrent_to string, target_uri string, "
    "record_date string, content_type string, source_headers string, source_digest string, block_digest string, "
    "content_length long, content string"
)
_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|title)\b.*?(?:</\1\s*>|\Z)", re.I | re.S)
_BREAK = re.compile(
    r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre|"
    r"section|table|tr|ul)\b(?:[^<>\"']|\"[^\"]*\"|'[^']*')*>",
    re.I,
)
_TAG = re.compile(r"</?[a-z!?](?:[^<>\"']|\"[^\"]*\"|'[^']*')*>", re.I)
_TITLE = re.compile(r"<title\b[^<>]*>", re.I)
_TITLE_END = re.compile(r"</title", re.I)
_LINK = re.compile(r"<a\s(?:[^<>]*?\s)?href\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)


def digest(data: bytes) -> str:
    """The labelled base-32 SHA-1 that WARC headers carry."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def plain_text(page: str) -> str:
    """The readable text of a page, one line for each block, without blank lines."""
    text = html.unescape(_TAG.sub("", _BREAK.sub("\n", _HIDDEN.sub(" ", page).replace("\n", " "))))
    return "\n".join(line for part in text.split("\n") if (line := " ".join(part.split())))


def page_title(page: str) -> str | None:
    """The text of the first title, if that ends."""
    start = _TITLE.search(page)
    end = _TITLE_END.search(page, start.end()) if start else None
    return " ".join(html.unescape(page[start.end() : end.start()]).split()) if end else None


def _records(response: dict) -> Iterator[dict]:
    page, source = response["payload"] or "", response["record_id"] or ""
    ids = {kind: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {kind}')}>" for kind in ("metadata", "conversion")}
    payload_digest = response["payload_digest"] or digest(page.encode())
    described = {
        "title": page_title(page),
        "links": [html.unescape(next(filter(None, m.groups()), "")) for m in _LINK.finditer(page)],
        "payload_digest": payload_digest,
        "payload_length": len(page.encode()),
    }
    for kind, type_, content in (
        ("metadata", "application/json", json.dumps(described, ensure_ascii=False)),
        ("conversion", "text/plain", plain_text(page)),
    ):
        block = content.encode()
        yield {
            "record_type": kind,
            "record_id": ids[kind],
            "refers_to": response["record_id"],
            "concurrent_to": ids["conversion" if kind == "metadata" else "metadata"],
            "target_uri": response["target_uri"],
            "record_date": response["record_date"],
            "content_type": type_,
            "source_headers": response["http_headers"],
            "source_digest": payload_digest,
            "block_digest": digest(block),
            "content_length": len(block),
            "content": content,
        }


def derivatives(responses: DataFrame, key: str) -> DataFrame:
    """Two linked records for every response.

    ``responses`` needs the strings ``record_id``, ``target_uri``, ``record_date``,
    ``http_headers``, ``payload`` and ``payload_digest``, and the column ``key``, which is
    carried along; other columns are dropped.  A null payload counts as empty, a missing
    digest is computed, and other nulls stay null.  The same response always gives the same ids.
    """
    ship_package(responses.sparkSession)
    names = ["record_id", "target_uri", "record_date", "http_headers", "payload", "payload_digest"]
    rows = responses.select(key, *names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                made = [[*_records(r)] for r in part.select(names).to_pylist()]
                flat = [record for records in made for record in records]
                owner = [i for i, records in enumerate(made) for _ in records]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(owner, pa.int64())),
                     *(pa.array([f[c] for f in flat], pa.int64() if c == "content_length" else pa.string()) for c in columns)],
                    names=[key, *columns],
                )

    columns = [c.split()[0] for c in RECORD.split(", ")]
    return rows.mapInArrow(run, f"{key} {rows.schema[key].dataType.simpleString()}, {RECORD}")
