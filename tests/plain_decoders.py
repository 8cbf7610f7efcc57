"""Plain-Python decoders written from the message rules, for comparisons."""

from __future__ import annotations

import json
import re

_INT = re.compile(r"-?[0-9]+")


class _Dup(Exception):
    pass


def _no_constants(name):
    raise ValueError(name)


def _parse_one(text):
    return json.loads(text, parse_constant=_no_constants,
                      object_pairs_hook=lambda pairs: pairs)


def _scalar_text(v):
    if isinstance(v, str):
        return v
    return json.dumps(_plain(v), separators=(",", ":"), ensure_ascii=False)


def _plain(v):
    if isinstance(v, list) and v and all(isinstance(p, tuple) and len(p) == 2 for p in v):
        return {k: _plain(x) for k, x in v}
    if isinstance(v, list):
        return [_plain(x) for x in v]
    return v


def _int32(v):
    if v is None:
        return 0
    if isinstance(v, bool):
        raise ValueError
    if isinstance(v, int):
        n = v
    elif isinstance(v, str) and _INT.fullmatch(v):
        n = int(v)
    else:
        raise ValueError
    if not -2**31 <= n < 2**31:
        raise ValueError
    return n


def decode_student(value: bytes | None):
    """(reason, id, name, password, age); reason None when it decodes."""
    if value is None:
        return ("null", None, None, None, None)
    text = value.decode("utf-8", "replace")
    if text.strip() == "":
        return ("empty", None, None, None, None)
    try:
        doc = _parse_one(text)
    except ValueError:
        return ("malformed", None, None, None, None)
    if not (isinstance(doc, list) and all(isinstance(p, tuple) for p in doc)):
        return ("not_object", None, None, None, None)
    fields = {}
    for k, v in doc:
        lk = k.lower()
        if lk in ("id", "name", "password", "age"):
            if lk in fields:
                return ("repeated_field", None, None, None, None)
            fields[lk] = v
    try:
        id_, age = _int32(fields.get("id")), _int32(fields.get("age"))
    except ValueError:
        return ("bad_number", None, None, None, None)

    def text_of(key):
        v = fields.get(key)
        return None if v is None else _scalar_text(v)
    return (None, id_, text_of("name"), text_of("password"), age)


_NUMERIC = re.compile(r"\s*[-+]?(\d+(\.\d*)?|\.\d+)([eE][-+]?\d+)?\s*")


def _as_double(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and _NUMERIC.fullmatch(v):
        return float(v)
    return None


def _object(v):
    return isinstance(v, list) and all(isinstance(p, tuple) for p in v)


def decode_metric(value: bytes | None):
    """(reason, name, timestamp_ms, fields, tags); reason None when it decodes."""
    bad = (None, None, None, None)
    if value is None:
        return ("null", *bad)
    text = value.decode("utf-8", "replace")
    if text.strip() == "":
        return ("empty", *bad)
    try:
        doc = _parse_one(text)
    except ValueError:
        return ("malformed", *bad)
    if not _object(doc):
        return ("not_object", *bad)
    found = {}
    for k, v in doc:
        lk = k.lower()
        if lk in ("name", "timestamp", "fields", "tags"):
            if lk in found:
                return ("repeated_field", *bad)
            found[lk] = v
    ts = found.get("timestamp")
    if ts is None:
        ts_ms = 0
    elif isinstance(ts, bool):
        return ("bad_timestamp", *bad)
    elif isinstance(ts, int):
        ts_ms = ts
    elif isinstance(ts, str) and _INT.fullmatch(ts):
        ts_ms = int(ts)
    else:
        return ("bad_timestamp", *bad)
    fields = found.get("fields")
    if fields is not None:
        if not _object(fields):
            return ("bad_fields", *bad)
        fields = {k: _as_double(v) for k, v in fields}
    tags = found.get("tags")
    if tags is not None:
        if not _object(tags):
            return ("bad_tags", *bad)
        tags = {k: (None if v is None else _scalar_text(v)) for k, v in tags}
    name = found.get("name")
    name = None if name is None else _scalar_text(name)
    return (None, name, ts_ms, fields, tags)
