"""Derived WARC records: a metadata and a plain-text conversion record for each response."""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECORD = ("record_type string, record_id string, refers_to string, target_uri string, date timestamp, "
          "content_type string, block string, block_digest string")
_HIDDEN = re.compile(r"<(!--|(?:script|style|noscript|template)\b)", re.I)
_BREAK = re.compile(r"</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|article|section|title|nav|pre|blockquote)\b[^>]*>", re.I)
_TAG = re.compile(r"</?[a-z!?][^>]*>", re.I)
_BLANK = re.compile(r"[^\S\n]+")
_LINES = re.compile(r"\s*\n\s*")
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w-]+)", re.I)

_CHUNK = re.compile(rb"([0-9a-f]+)[ \t]*(?:;[^\r\n]*)?\r\n", re.I)
# Window settings of zlib: gzip or zlib by their headers, then deflate without any.
_WINDOWS = (47, -15)
# Compressions without a decoder here.
_CLOSED = ("br", "zstd", "compress", "x-compress")


def without_hidden(page: str) -> str:
    """The page without comments, scripts and styles; one that is never closed stays as it is."""
    parts, done, at = [], 0, 0
    ends: dict[str, re.Pattern | None] = {}
    while found := _HIDDEN.search(page, at):
        name, at = found[1].lower(), found.end()
        close = ends.setdefault(name, re.compile("-->" if name == "!--" else rf"</{name}\s*>", re.I))
        if close and (end := close.search(page, at)):
            parts += page[done:found.start()], " "
            done = at = end.end()
        else:
            # No later one is closed either, so the rest of the page is searched only once.
            ends[name] = None
    return "".join(parts) + page[done:]


def html_to_text(page: str) -> str:
    """Visible text of a page: one line per block element, entities decoded."""
    page = without_hidden(page)
    # Nothing after the last ">" is a tag; looking for one from every "<" there would take very long.
    last = page.rfind(">") + 1
    text = html.unescape(_TAG.sub("", _BREAK.sub("\n", page[:last])) + page[last:])
    return _LINES.sub("\n", _BLANK.sub(" ", text)).strip()


def digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def split_response(block: bytes) -> tuple[str, dict[str, str], bytes]:
    """Status line, headers (names in lower case, repeated ones comma-joined) and payload."""
    head, _, payload = block.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    headers: dict[str, str] = {}
    for line in lines:
        name, _, value = line.partition(":")
        name = name.strip().lower()
        headers[name] = f"{headers[name]}, {value.strip()}" if name in headers else value.strip()
    return status, headers, payload


def join_chunks(payload: bytes) -> bytes:
    """The payload without chunk sizes; unchanged where it has none, as some archives store it joined."""
    parts, at = [], 0
    while found := _CHUNK.match(payload, at):
        size = int(found[1], 16)
        if not size:
            return b"".join(parts)
        parts.append(payload[found.end():found.end() + size])
        at = found.end() + size + 2
    return b"".join(parts) if parts and at >= len(payload) else payload


def inflate(payload: bytes) -> bytes:
    """The payload decompressed, as far as it goes if cut short; unchanged where it isn't compressed."""
    for window in _WINDOWS:
        parts, rest = [], payload
        try:
            while rest:
                stream = zlib.decompressobj(window)
                parts.append(stream.decompress(rest))
                rest = stream.unused_data
        except zlib.error:
            if not parts:
                continue
        return b"".join(parts)
    return payload


def is_utf8(payload: bytes) -> bool:
    try:
        payload.decode()
    except UnicodeDecodeError:
        return False
    return True


def undo_encodings(payload: bytes, headers: dict[str, str]) -> bytes | None:
    """The payload without its transfer and content encodings, last one first.

    None if it is compressed in a way that can't be undone here.  Names that aren't encodings, such
    as a charset, and encodings that the archive has undone already change nothing.
    """
    names = f"{headers.get('content-encoding', '')},{headers.get('transfer-encoding', '')}".lower().split(",")
    for name in reversed([n.strip() for n in names]):
        if name == "chunked":
            payload = join_chunks(payload)
        elif name in ("gzip", "x-gzip", "deflate"):
            payload = inflate(payload)
        elif name in _CLOSED and not is_utf8(payload):
            return None
    return payload


def decode(payload: bytes, content_type: str) -> str:
    found = _CHARSET.search(content_type)
    try:
        return payload.decode(found[1] if found else "utf-8", "replace")
    except LookupError:
        return payload.decode("utf-8", "replace")


def derive(record_id: str | None, target_uri: str | None, date: object, payload_digest: str | None,
           block: bytes | None) -> list[dict]:
    """The records derived from one response; their ids depend on its id alone, so a rerun repeats them."""
    status, headers, payload = split_response(block or b"")
    content_type = headers.get("content-type", "")
    fields = {"http-status": status, **{f"http-header-{k}": v for k, v in headers.items()},
              "source-payload-digest": payload_digest or digest(payload), "source-payload-length": str(len(payload))}
    blocks = {"metadata": ("application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in fields.items()))}
    kind = content_type.lower()
    if "html" in kind or kind.startswith("text/"):
        plain = undo_encodings(payload, headers)
        if plain is not None:
            text = decode(plain, content_type)
            blocks["conversion"] = "text/plain; charset=utf-8", html_to_text(text) if "html" in kind else text
    return [{
        "record_type": kind, "record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_id} {kind}')}>",
        "refers_to": record_id, "target_uri": target_uri, "date": date, "content_type": mime, "block": text,
        "block_digest": digest(text.encode("utf-8", "surrogatepass")),
    } for kind, (mime, text) in blocks.items()]


def derive_records(responses: DataFrame) -> DataFrame:
    """Metadata and conversion records of ``responses``.

    ``responses`` has ``record_id``, ``target_uri``, ``date``, ``payload_digest`` and ``block``, the
    HTTP response as bytes; other columns are dropped.  Both records refer to the response by its
    id and keep its address and date.  The metadata record holds the status line, all HTTP
    headers, and the payload's digest (computed if the response has none) and length.  The
    conversion record holds the payload's text, without chunks and compression (gzip, deflate); only
    HTML and other text types have one, and none in another compression.  A null or empty block gives
    a metadata record without headers.  Repeated responses give repeated records.
    """

    @F.pandas_udf(f"array<struct<{RECORD.replace(' string', ': string').replace(' timestamp', ': timestamp')}>>")
    def records(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for columns in batches:
            rows = zip(*(c.astype(object).where(c.notna(), None) for c in columns))
            yield pd.Series([derive(*row) for row in rows], dtype=object)

    made = records("record_id", "target_uri", "date", "payload_digest", "block")
    return responses.select(F.explode(made).alias("record")).select("record.*")


def serialised(zone: str = "UTC") -> Column:
    """A derived record as it stands in a WARC file."""
    stamp = F.date_format(F.convert_timezone(F.current_timezone(), F.lit(zone), F.col("date").cast("timestamp_ntz")),
                          "yyyy-MM-dd'T'HH:mm:ss'Z'")
    names = {"WARC-Type": F.col("record_type"), "WARC-Record-ID": F.col("record_id"), "WARC-Date": stamp,
             "WARC-Refers-To": F.col("refers_to"), "WARC-Target-URI": F.col("target_uri"),
             "WARC-Block-Digest": F.col("block_digest"), "Content-Type": F.col("content_type"),
             "Content-Length": F.octet_length("block").cast("string")}
    # A null header makes its line null, and concat_ws leaves that out.
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in names.items()]
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit("\r\n\r\n"), F.col("block"), F.lit("\r\n\r\n"))
