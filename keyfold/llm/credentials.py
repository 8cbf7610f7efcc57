"""Secrets in texts, and the parts of credentials that belong together.

Strict patterns give spans that count by themselves: a value assigned to a name such as
``token``, an access key id, a long hexadecimal string.  Other parts mean little alone:
a login name, a random-looking string, a server's address.  They are reported only
where what completes them stands nearby: an interval join finds for each weak part
whether parts of the other sorts lie within reach and within the same scope, which is
a stretch of text without a blank line.  All parts of a text come from one row, so the join
runs where the text is and moves nothing.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.common import column, read

_GIVEN = r"""["']?\x20{0,8}[:=]\x20{0,8}["']?"""
# Kinds in the order of their listing.  The first three count by themselves.
PATTERNS = {
    "assign": r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]{24,}",
    "login": rf"(?<![A-Za-z0-9])(?:user(?:_?name)?|login|account|client_?id){_GIVEN}[A-Za-z0-9@._+-]+",
    "key": r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{12,}+={0,2}"
           rf"|(?<![A-Za-z0-9])(?:pass|pwd|auth|credentials?|private_?key){_GIVEN}[^\s\"']+",
    "endpoint": r"(?<![a-z0-9+.-])[a-z][a-z0-9+.-]{1,20}://[^\s\"'<>]+"
                rf"|(?<![A-Za-z0-9])(?:host(?:_?name)?|server|endpoint){_GIVEN}[A-Za-z0-9.:-]+",
}
KINDS = list(PATTERNS)
_BASE = 3
_CASELESS = {"assign", "login", "key", "endpoint"}
_FOUND = {kind: re.compile(p, re.ASCII | (re.IGNORECASE if kind in _CASELESS else 0)) for kind, p in PATTERNS.items()}
# A text without any of these words, in lower case, has no match of the kind.
_WORDS = {"assign": ("passw", "secret", "token", "apikey", "api_key"), "login": ("user", "login", "account", "client")}
_BLANK_LINE = re.compile(r"\n[\x20\t\r]*\n")
# What must be near a weak part: one kind of each group.
COMPLETED_BY = {"login": [("assign", "hex", "key")], "key": [("access", "login")],
                "endpoint": [("assign", "hex", "key"), ("access", "login")]}


def _parts(text: str, lower: str, kind: str) -> np.ndarray:
    """Start and end of all matches that pass their kind's check."""
    if kind in _WORDS and not any(word in lower for word in _WORDS[kind]):
        return np.zeros((0, 2), np.int64)
    found = _FOUND[kind].finditer(text)
    if kind == "assign":
        found = (m for m in found if len(m[2]) >= 6)
    elif kind == "access":
        found = (m for m in found if len(m[0]) >= 20)
    return np.array([m.span() for m in found], np.int64).reshape(-1, 2)


def _near(parts: np.ndarray, others: np.ndarray, edges: np.ndarray, reach: int) -> np.ndarray:
    """For each part whether one of ``others`` lies within ``reach`` of it and between
    the same ``edges``, without overlapping it.

    The spans of either side are in order and apart from each other, so the nearest
    ones before and after a part decide.
    """
    if not len(others):
        return np.zeros(len(parts), bool)
    start, end = parts.T
    scope = np.searchsorted(edges, start, "right")
    before = np.searchsorted(others[:, 1], start, "right") - 1
    after = np.searchsorted(others[:, 0], end)
    left, right = others[before], others[np.minimum(after, len(others) - 1)]
    return ((before >= 0) & (left[:, 1] >= start - reach) & (left[:, 0] >= edges[scope - 1])) | (
        (after < len(others)) & (right[:, 0] <= end + reach) & (right[:, 1] <= edges[scope]))


def find_parts(text: str, reach: int) -> list[dict]:
    """All base spans of a text, and its weak parts that others complete."""
    lower = text.lower()
    parts = {kind: _parts(text, lower, kind) for kind in KINDS[:_BASE + 1]}
    # Without an identifier no weak part is complete.
    if len(parts["access"]) or len(parts["login"]):
        parts |= {kind: _parts(text, lower, kind) for kind in KINDS[_BASE + 1:]}
        edges = np.array([-1, *[m.end() for m in _BLANK_LINE.finditer(text)], len(text) + 1])
        base = np.concatenate([parts[kind] for kind in KINDS[:_BASE]])
        base = base[np.argsort(base[:, 0])]
        # The ends that come first are not always of the spans that start first.
        last = np.maximum.accumulate(base[:, 1]) if len(base) else base[:, 1]
        for kind in COMPLETED_BY:
            start, end = parts[kind].T
            at = np.searchsorted(base[:, 0], end) - 1
            parts[kind] = parts[kind][(at < 0) | (last[at] <= start)] if len(base) else parts[kind]
        whole = {kind: np.all([np.any([_near(parts[kind], parts[other], edges, reach) for other in group], axis=0)
                               for group in groups], axis=0) for kind, groups in COMPLETED_BY.items()}
        parts |= {kind: parts[kind][keep] for kind, keep in whole.items()}
    else:
        parts["login"] = parts["login"][:0]
    return [{"start": a, "kind": KINDS.index(kind), "end": b} for kind, some in parts.items() for a, b in some.tolist()]


def find_credentials(docs: DataFrame, reach: int = 300, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Rows (doc_id, spans), one for each row of ``docs``.

    ``spans`` holds structs of start, kind (a position in ``KINDS``) and end, by start and
    kind, in code points with an exclusive end.  Base spans are always there; weak parts are if others
    within ``reach`` characters and without a blank line between complete them, and never over a
    base span.  A null or empty text has no spans.  Repeated rows are searched each; other
    columns are not read.
    """
    def search(frames):
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"], "spans": [find_parts(text, reach) for text in frame["text"]]})

    kind = docs.select(column(docs, id_column).alias("doc_id")).schema["doc_id"].dataType.simpleString()
    return (docs.select(column(docs, id_column).alias("doc_id"), F.coalesce(column(docs, text_column), F.lit("")).alias("text"))
            .mapInPandas(search, f"doc_id {kind}, spans array<struct<start:int,kind:int,end:int>>")
            .select("doc_id", F.array_sort("spans").alias("spans")))


def find_credentials_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find secrets in all documents."""
    found = find_credentials(read(spark, tables_dir, "documents"))

    def listed(spans):
        names = F.array(*[F.lit(k) for k in KINDS])
        return F.array_join(F.transform(spans, lambda m: F.concat_ws(
            ":", F.get(names, m["kind"]), m["start"].cast("string"), m["end"].cast("string"))), ",")

    def number_of(kind: int):
        return F.size(F.filter("spans", lambda m: m["kind"] == kind)).cast("long")

    return found.select("doc_id", *[number_of(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS[:_BASE])],
                        F.sha2(listed(F.filter("spans", lambda m: m["kind"] < _BASE)), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
