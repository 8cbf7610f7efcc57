"""More jobs over whole test tables, each checked against plain Python."""

from __future__ import annotations

import bisect
import datetime as dt
import math
import os
import statistics
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from keyfold.plans import metrics, students, windows
from test_metric_jobs import _key, _points

UTC = dt.timezone.utc


def _ms(ts):
    return int(ts.replace(tzinfo=UTC).timestamp() * 1000) if ts.tzinfo is None else int(
        ts.timestamp() * 1000)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip("missing tables")
    return folder, _points(folder)


def test_memory_alerts(spark, case):
    folder, points = case
    want = {_key(p) for p in points if p["kind"] == "mem" and (p["fields"] or {}).get("used_percent")
            is not None and p["fields"]["used_percent"] >= 90.0}
    assert {_key(r) for r in metrics.memory_alerts(spark, folder).collect()} == want


def test_cluster_memory_rollup(spark, case):
    folder, points = case
    groups = defaultdict(list)
    for p in points:
        if p["kind"] == "mem" and p["cluster"] is not None:
            groups[(p["cluster"], p["timestamp_ms"] // 3_600_000)].append(p)
    got = {(r["cluster"], _ms(r["window_start"]) // 3_600_000): r
           for r in metrics.cluster_memory_rollup(spark, folder).collect()}
    assert got.keys() == groups.keys()
    for k, ps in groups.items():
        used = [p["fields"].get("used_percent") for p in ps if p["fields"]]
        used = [u for u in used if u is not None]
        r = got[k]
        assert r["points"] == len(ps)
        assert r["hosts"] == len({p["host_ip"] for p in ps if p["host_ip"] is not None})
        assert r["max_used_percent"] == (max(used) if used else None)
        if used:
            assert math.isclose(r["mean_used_percent"], sum(used) / len(used))


def test_anomaly_scores(spark, case):
    folder, points = case
    cut = int(dt.datetime(2026, 3, 7, tzinfo=UTC).timestamp() * 1000)
    mem = [p for p in points if p["kind"] == "mem" and p["host_ip"] is not None
           and (p["fields"] or {}).get("used_percent") is not None]
    train = defaultdict(list)
    for p in mem:
        if p["timestamp_ms"] < cut:
            train[p["host_ip"]].append(p["fields"]["used_percent"])
    got = {_key(r): r for r in metrics.metric_anomaly_zscore(spark, folder).collect()}
    want_keys = {_key(p) for p in mem if p["timestamp_ms"] >= cut}
    assert got.keys() == want_keys
    for p in mem:
        if p["timestamp_ms"] < cut:
            continue
        vals = train.get(p["host_ip"], [])
        r = got[_key(p)]
        if len(vals) < 10 or statistics.stdev(vals) == 0:
            assert r["z"] is None and r["anomaly"] is False
        else:
            z = (p["fields"]["used_percent"] - statistics.mean(vals)) / statistics.stdev(vals)
            assert math.isclose(r["z"], z, rel_tol=1e-9, abs_tol=1e-9)
            assert r["anomaly"] == (abs(z) > 3)


def test_delivery_delay(spark, case):
    folder, points = case
    delays = defaultdict(list)
    for p in points:
        if p["cluster"] is not None:
            delays[(p["topic"], p["cluster"])].append(_ms(p["timestamp"]) - p["timestamp_ms"])
    got = {(r["topic"], r["cluster"]): r for r in metrics.approx_delivery_delay(spark, folder).collect()}
    assert got.keys() == delays.keys()
    for k, ds in delays.items():
        ds.sort()
        n, r = len(ds), got[k]
        assert r["n"] == n and r["max_ms"] == ds[-1]
        for q, v in ((0.5, r["p50_ms"]), (0.99, r["p99_ms"])):
            lo, hi = bisect.bisect_left(ds, v) + 1, bisect.bisect_right(ds, v)
            assert lo <= hi and lo - 0.01 * n <= math.ceil(q * n) <= hi + 0.01 * n


def test_last_value_per_host(spark, case):
    folder, points = case
    best = {}
    counts = defaultdict(int)
    for p in points:
        if p["host_ip"] is None:
            continue
        for f, v in (p["fields"] or {}).items():
            if v is None:
                continue
            k = (p["host_ip"], p["kind"], f)
            counts[k] += 1
            rank = (p["timestamp_ms"], p["timestamp"], p["topic"], p["partition"], p["offset"])
            if k not in best or rank > best[k][0]:
                best[k] = (rank, v, p["timestamp_ms"])
    got = {(r["host_ip"], r["kind"], r["field"]): (r["value"], r["timestamp_ms"], r["points"])
           for r in metrics.metric_last_value_per_host(spark, folder).collect()}
    assert got == {k: (b[1], b[2], counts[k]) for k, b in best.items()}


def test_window_stats(spark, case):
    folder, points = case
    groups = defaultdict(list)
    for p in points:
        if p["host_ip"] is None:
            continue
        for f, v in (p["fields"] or {}).items():
            groups[(p["host_ip"], p["kind"], f, p["timestamp_ms"] // 60000)].append(v)
    got = {(r["host_ip"], r["kind"], r["field"], _ms(r["window_start"]) // 60000): r
           for r in metrics.metric_window_stats(spark, folder).collect()}
    assert got.keys() == groups.keys()
    for k, vs in groups.items():
        vals = [v for v in vs if v is not None]
        r = got[k]
        assert r["n"] == len(vals)
        assert r["min_value"] == (min(vals) if vals else None)
        assert r["max_value"] == (max(vals) if vals else None)


def _java_double(d):
    """Java's Double.toString: plain from 1e-3 up to 1e7, else d.dddE<n>."""
    if d is None:
        return "null"
    if d == 0:
        return "0.0" if math.copysign(1, d) > 0 else "-0.0"
    a = abs(d)
    if 1e-3 <= a < 1e7:
        s = repr(d)
        return s if ("." in s or "e" in s) else s + ".0"
    r = repr(d)
    digits = r.replace("-", "").replace(".", "").lstrip("0").split("e")[0].rstrip("0") or "0"
    mant = digits[0] + "." + (digits[1:] or "0")
    exp = math.floor(math.log10(a))
    if float(f"{mant}e{exp}") != a:
        exp += 1 if float(f"{mant}e{exp}") < a else -1
    return ("-" if d < 0 else "") + f"{mant}E{exp}"


def test_rendered_metric_lines(spark, case):
    folder, points = case

    def fmt(m, doubles):
        if m is None:
            return "null"
        items = sorted(m.items())
        return "{" + ", ".join(f"{k}={_java_double(v) if doubles else ('null' if v is None else v)}"
                               for k, v in items) + "}"
    want = {_key(p): (f"Metric{{name='{p['name'] if p['name'] is not None else 'null'}', "
                      f"timestamp='{p['timestamp_ms']}', fields={fmt(p['fields'], True)}, "
                      f"tags={fmt(p['tags'], False)}}}") for p in points}
    got = {_key(r): r["line"] for r in metrics.render_metric_lines(spark, folder).collect()}
    bad = [k for k in want if want[k] != got[k]]
    assert not bad, [(want[k], got[k]) for k in bad[:2]]


def test_age_counts_reconcile_and_windows(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = students.decoded_students(spark, folder, with_time=True).collect()
    by_age = defaultdict(list)
    for r in rows:
        by_age[r["age"]].append(r["id"])
    got = {r["key_age"]: (r["messages"], r["students"])
           for r in students.student_age_counts(spark, folder).collect()}
    assert got == {a: (len(ids), len(set(ids))) for a, ids in by_age.items()}

    table = pq.read_table(os.path.join(folder, "student_table.parquet")).to_pylist()
    table_ids = defaultdict(int)
    for r in table:
        if r["id"] is not None:
            table_ids[r["id"]] += 1
    topic_ids = defaultdict(int)
    for r in rows:
        if r["id"] > 0:
            topic_ids[r["id"]] += 1
    want = {i: ("table_only", 0, n) for i, n in table_ids.items() if i not in topic_ids}
    want.update({i: ("topic_only", n, 0) for i, n in topic_ids.items() if i not in table_ids})
    got = {r["id"]: (r["side"], r["messages"], r["table_rows"])
           for r in students.reconcile_table_and_topic(spark, folder).collect()}
    assert got == want

    win = defaultdict(list)
    for r in rows:
        win[(r["age"], _ms(r["timestamp"]) // 10000)].append(r)
    got = {(r["key_age"], _ms(r["window_start"]) // 10000): r
           for r in windows.window_apply_students(spark, folder).collect()}
    assert got.keys() == win.keys()
    for k, rs in win.items():
        rs.sort(key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
        assert got[k]["ids"] == [r["id"] for r in rs]
        assert got[k]["names"] == [r["name"] for r in rs]


def test_host_inventory(spark, case):
    folder, points = case
    hosts = defaultdict(lambda: {"n": 0, "kinds": set(), "clusters": set(), "topics": set(), "ts": []})
    for p in points:
        if p["host_ip"] is None:
            continue
        h = hosts[p["host_ip"]]
        h["n"] += 1
        h["ts"].append(p["timestamp_ms"])
        h["topics"].add(p["topic"])
        if p["kind"] is not None:
            h["kinds"].add(p["kind"])
        if p["cluster"] is not None:
            h["clusters"].add(p["cluster"])
    got = {r["host_ip"]: r for r in metrics.host_inventory(spark, folder).collect()}
    assert got.keys() == hosts.keys()
    for k, h in hosts.items():
        r = got[k]
        assert r["points"] == h["n"]
        assert (r["kinds"], r["clusters"], r["topics"]) == (
            sorted(h["kinds"]), sorted(h["clusters"]), sorted(h["topics"]))
        assert (_ms(r["first_seen"]), _ms(r["last_seen"])) == (min(h["ts"]), max(h["ts"]))
