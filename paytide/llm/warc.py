"""Derived WARC records: link metadata and plain text for each archived response.

A response record becomes two records that refer to it by its id: a `metadata` record with the source's
headers, title and outgoing links, and a `conversion` record with the page's plain text. Both keep the
response's address and date, and carry digests of their own blocks and the digests of the source's block and
payload.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from html import unescape
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytide.llm.html_text import Block, blocks

_LINK = re.compile(rb"""<a\b[^>]*?\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_TITLE = re.compile(r"<title\b[^>]*>(.*?)</title", re.I | re.S)
_CHUNK = re.compile(rb"[ \t]*([0-9a-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n", re.I)
_CHARSET = re.compile(r"charset\s*=\s*\"?([\w-]+)", re.I)

SCHEMA = "source_id string, record_id string, warc_type string, refers_to string, target_uri string, date string, content_type string, block_digest string, source_digest string, content_length long, record binary"


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def headers(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """First line, headers in their order with lower-case names, and what follows the empty line."""
    head, _, body = block.partition(b"\r\n\r\n")
    first, *lines = re.sub(r"\r\n[ \t]+", " ", head.decode("utf-8", "replace")).split("\r\n")
    named = (x.partition(":") for x in lines if ":" in x)
    return first, [(k.strip().lower(), v.strip()) for k, _, v in named], body


def joined(data: bytes) -> bytes:
    """The content of a chunked body; data that isn't chunked stays."""
    out, at = [], 0
    while size := _CHUNK.match(data, at):
        length = int(size[1], 16)
        if not length:
            return b"".join(out)
        out.append(data[size.end() : size.end() + length])
        at = size.end() + length + 2
    return b"".join([*out, data[at:]])


def inflated(data: bytes, *formats: int) -> bytes:
    """Decompressed data, as far as it is intact; data in none of the zlib formats stays."""
    for kind in formats:
        out, rest, ended = [], data, False
        try:
            while rest:
                stream = zlib.decompressobj(kind)
                for a in range(0, len(rest), 1 << 16):
                    out.append(stream.decompress(rest[a : a + (1 << 16)]))
                    if stream.eof:
                        break
                ended |= stream.eof
                rest = stream.unused_data + rest[a + (1 << 16) :]
        except zlib.error:  # damaged, or followed by something else
            pass
        if ended or any(out):
            return b"".join(out)
    return data


def decoded(fields: list[tuple[str, str]], body: bytes) -> bytes:
    """The body without its transfer and content encodings.

    Many archives store bodies decoded but keep the headers. Of encodings other than gzip and deflate, only such bodies
    can be read; others come out empty.
    """
    codings = [x.strip().lower() for name in ("content-encoding", "transfer-encoding") for k, v in fields if k == name for x in v.split(",")]
    for coding in reversed(codings):
        if coding == "chunked":
            body = joined(body)
        elif coding in ("gzip", "x-gzip"):
            body = inflated(body, 31)
        elif coding == "deflate":
            body = inflated(body, 15, -15)
        elif coding not in ("", "identity", "none", "utf-8") and not body.lstrip(b"\xef\xbb\xbf \t\r\n").startswith(b"<"):
            return b""
    return body


def build(fields: list[tuple[str, str | None]], block: bytes) -> bytes:
    """A whole record but for the two line ends that follow every record."""
    lines = [f"{k}: {v}" for k, v in [*fields, ("Content-Length", str(len(block)))] if v is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block


def derived(record: bytes | None) -> list[tuple]:
    """Metadata and conversion record of a response; none for other records."""
    _, lines, block = headers(record or b"")
    source = dict(reversed(lines))
    if source.get("warc-type", "").lower() != "response" or "warc-record-id" not in source:
        return []
    block = block[: int(source["content-length"])] if source.get("content-length", "").isdigit() else block
    status, fields, body = headers(block)
    body = decoded(fields, body)
    charset = _CHARSET.search(dict(reversed(fields)).get("content-type", ""))
    try:
        page = body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        page = body.decode("utf-8", "replace")
    uri, source_id, own_digest = source.get("warc-target-uri"), source["warc-record-id"], source.get("warc-block-digest") or digest(block)
    title = _TITLE.search(page)
    notes = [("source-status", status), *((f"source-{k}", v) for k, v in fields), *([("title", " ".join(unescape(title[1]).split()))] if title else [])]
    for link in _LINK.findall(body):
        target = " ".join(unescape(b"".join(link).decode("utf-8", "replace")).split())
        try:
            notes.append(("outlink", urljoin(uri or "", target)))
        except ValueError:  # not an address
            notes.append(("outlink", target))
    text = "\n".join(x.text for x in blocks(page) if isinstance(x, Block))
    out = []
    for kind, content_type, data in (("metadata", "application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in notes)), ("conversion", "text/plain; charset=utf-8", text)):
        data = data.encode("utf-8", "replace")
        name = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id} {kind}')}>"
        lines = [("WARC-Type", kind), ("WARC-Record-ID", name), ("WARC-Refers-To", source_id), ("WARC-Target-URI", uri), ("WARC-Date", source.get("warc-date")), ("WARC-Block-Digest", digest(data)), ("WARC-Source-Block-Digest", own_digest), ("WARC-Source-Payload-Digest", source.get("warc-payload-digest")), ("Content-Type", content_type)]
        out.append((source_id, name, kind, source_id, uri, source.get("warc-date"), content_type, digest(data), own_digest, len(data), build(lines, data)))
    return out


def derive_records(records: DataFrame, record_col: str = "record") -> DataFrame:
    """Two records for each response among records, as columns and as finished WARC bytes.

    record_col holds one WARC record in each row, headers first. Record ids are computed from the
    source's, so reruns agree. Null values and records other than responses give nothing; a response with an
    empty page gives records with empty text. Repeated rows give repeated records. Other columns are
    ignored. An empty table gives an empty result.
    """
    names = [x.split()[0] for x in SCHEMA.split(", ")]
    kinds = [pa.int64() if " long" in x else pa.binary() if " binary" in x else pa.string() for x in SCHEMA.split(", ")]

    def derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, 500):
                rows = [x for record in batch["record"].slice(a, 500) for x in derived(record.as_py())]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows) if rows else [[]] * len(kinds), kinds)], names)

    return records.select(F.col(record_col).cast("binary").alias("record")).mapInArrow(derive, SCHEMA)


def write_warc(records: DataFrame, path: str) -> None:
    """Write the record column as gzip-compressed WARC files, one for each partition."""
    lines = records.select(F.col("record").cast("string").alias("value"))
    lines.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)
