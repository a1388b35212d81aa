"""Secret scan: keyword automaton first, anchored patterns at its hits, then embedded checksums."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import product
from zlib import crc32

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantmetrics.llm.text import read_corpus

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "github", "npm")
SPANS = "array<struct<start: int, end: int, kind: string>>"

# Keywords in lower case that start a match of each kind.  A run of hex digits has no
# keyword of its own, so all runs of four digits serve as its keywords.
KEYWORDS = {
    "assign": ["password", "passwd", "secret", "token", "apikey", "api_key"],
    "access": ["akia"],
    "hex": ["".join(d) for d in product("0123456789abcdef", repeat=4)],
    "github": ["ghp_", "gho_", "ghu_", "ghs_", "ghr_"],
    "npm": ["npm_"],
}
PATTERNS = {
    "assign": re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A),
    "access": re.compile("AKIA[A-Z0-9]+"),
    "hex": re.compile("[0-9a-f]+"),
    "github": re.compile("gh[oprsu]_[A-Za-z0-9]+"),
    "npm": re.compile("npm_[A-Za-z0-9]+"),
}
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def checksum(body: str) -> str:
    """CRC-32 of a token's random part as six base-62 digits, as GitHub and npm tokens end."""
    n, out = crc32(body.encode()), ""
    for _ in range(6):
        n, digit = divmod(n, 62)
        out = BASE62[digit] + out
    return out


def _accepted(kind: str, found: re.Match) -> bool:
    if kind == "assign":
        return len(found[1]) >= 12
    if kind == "access":
        return len(found[0]) >= 18
    if kind == "hex":
        return len(found[0]) >= 16
    body = found[0].partition("_")[2]
    return len(body) == 36 and checksum(body[:30]) == body[30:]


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    out = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            out.add_word(word, (kind, len(word)))
    out.make_automaton()
    return out


def _lower(text: str) -> str:
    """Lower case of the same length, so that places agree with ``text``."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def scan_text(text: str | None) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the secrets in ``text``, by start, then kind.

    Matches of one kind never overlap and are taken from the left; one that
    fails its length or checksum is dropped, but still covers its characters.
    """
    spans, past = [], dict.fromkeys(KINDS, 0)
    for last, (kind, size) in _automaton().iter(_lower(text or "")):
        start = last + 1 - size
        if start >= past[kind] and (found := PATTERNS[kind].match(text, start)):
            past[kind] = found.end()
            if _accepted(kind, found):
                spans.append((start, found.end(), kind))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def find_secrets(docs: DataFrame, text: str = "text", into: str = "secrets") -> DataFrame:
    """``docs`` with an array column ``into`` of secret spans (start, end, kind) in ``text``.

    Places count code points and ends are exclusive.  A null or empty text has
    an empty array.  Rows are scanned one by one, so copies, ties and other
    columns make no difference; a column already named ``into`` is replaced.
    """

    @F.pandas_udf(SPANS)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[dict(zip(("start", "end", "kind"), s)) for s in scan_text(t)] for t in texts], dtype=object)

    return docs.withColumn(into, scan(F.col(text)))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document: counts by kind, a digest of the general kinds' spans, and all spans."""
    found = find_secrets(read_corpus(spark, folder).select("doc_id", "text"))

    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s.kind.isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(spans_text(of(*BASE_KINDS)), 256).alias("base_sha256"),
                        spans_text(F.col("secrets")).alias("spans"))
