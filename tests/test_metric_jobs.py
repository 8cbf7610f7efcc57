"""Metric jobs over whole test tables, checked against plain Python."""

from __future__ import annotations

import bisect
import datetime as dt
import math
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from keyfold.plans import metrics
from plain_decoders import decode_metric

TRIM = "".join(chr(c) for c in range(0x21))


def _folders(data_root):
    return [os.path.join(data_root, n) for n in ("sf0.001", "odd")
            if os.path.isdir(os.path.join(data_root, n))]


def _points(folder):
    """Decoded points as dicts, from the raw table."""
    out = []
    for r in pq.read_table(os.path.join(folder, "metric_topic.parquet")).to_pylist():
        reason, name, ts_ms, fields, tags = decode_metric(r["value"])
        if reason is None:
            out.append({"topic": r["topic"], "partition": r["partition"], "offset": r["offset"],
                        "timestamp": r["timestamp"], "name": name, "timestamp_ms": ts_ms,
                        "fields": fields, "tags": tags,
                        "host_ip": (tags or {}).get("host_ip"), "cluster": (tags or {}).get("cluster"),
                        "kind": None if name is None else name.strip(TRIM).lower()})
    return out


def _key(r):
    return (r["topic"], r["partition"], r["offset"])


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip("missing tables")
    return folder, _points(folder)


def test_decode_matches_python(spark, case):
    folder, points = case
    got = {_key(r): (r["name"], r["timestamp_ms"], r["fields"], r["tags"])
           for r in metrics.decode_metric_messages(spark, folder).collect()}
    want = {_key(p): (p["name"], p["timestamp_ms"], p["fields"], p["tags"]) for p in points}
    assert got.keys() == want.keys()
    bad = [k for k in want if got[k] != want[k]]
    assert not bad, [(got[k], want[k]) for k in bad[:3]]


def test_hot_hosts(spark, case):
    folder, points = case
    counts = defaultdict(int)
    for p in points:
        if p["host_ip"] is not None:
            counts[p["host_ip"]] += 1
    total = sum(counts.values())
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = [(r["rank"], r["host_ip"], r["points"], r["share"])
           for r in metrics.hot_hosts_top_k(spark, folder).orderBy("rank").collect()]
    assert [(g[0], g[1], g[2]) for g in got] == [(i + 1, h, n) for i, (h, n) in enumerate(ranked)]
    assert all(math.isclose(g[3], g[2] / total) for g in got)


def test_percentiles_within_rank_bound(spark, case):
    folder, points = case
    values = defaultdict(list)
    for p in points:
        for f, v in (p["fields"] or {}).items():
            if v is not None:
                values[(p["kind"], f)].append(v)
    for r in metrics.approx_field_percentiles(spark, folder).collect():
        vs = sorted(values[(r["kind"], r["field"])])
        n = len(vs)
        assert r["n"] == n
        for q, got in ((0.5, r["p50"]), (0.95, r["p95"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            lo, hi = bisect.bisect_left(vs, got) + 1, bisect.bisect_right(vs, got)
            assert lo <= hi and lo - 0.01 * n <= target <= hi + 0.01 * n
        assert r["p50"] <= r["p95"] <= r["p99"]


def test_distinct_hosts_within_five_percent(spark, case):
    folder, points = case
    hosts = defaultdict(set)
    n = defaultdict(int)
    for p in points:
        if p["cluster"] is not None:
            n[p["cluster"]] += 1
            if p["host_ip"] is not None:
                hosts[p["cluster"]].add(p["host_ip"])
    got = {r["cluster"]: r for r in metrics.approx_distinct_hosts_per_cluster(spark, folder).collect()}
    assert got.keys() == n.keys()
    for c, r in got.items():
        assert r["points"] == n[c]
        assert abs(r["hosts_estimate"] - len(hosts[c])) <= 0.05 * len(hosts[c]) + 0.5


def test_tag_cardinality(spark, case):
    folder, points = case
    pts, vals, longest = defaultdict(int), defaultdict(set), {}
    for p in points:
        for k, v in (p["tags"] or {}).items():
            pts[k] += 1
            if v is not None:
                vals[k].add(v)
                longest[k] = max(longest.get(k, 0), len(v))
    got = {r["tag"]: (r["points"], r["distinct_values"], r["max_length"])
           for r in metrics.metric_tag_cardinality(spark, folder).collect()}
    assert got == {k: (pts[k], len(vals[k]), longest.get(k)) for k in pts}


def test_reporting_gaps(spark, case):
    folder, points = case
    times = defaultdict(set)
    for p in points:
        if p["host_ip"] is not None:
            times[p["host_ip"]].add(p["timestamp_ms"])
    want = set()
    for h, ts in times.items():
        ts = sorted(ts)
        for a, b in zip(ts, ts[1:]):
            if b - a > 15 * 60 * 1000:
                want.add((h, a, b))
    got = {(r["host_ip"], int(r["gap_start"].replace(tzinfo=dt.timezone.utc).timestamp() * 1000),
            int(r["gap_end"].replace(tzinfo=dt.timezone.utc).timestamp() * 1000))
           for r in metrics.host_reporting_gaps(spark, folder).collect()}
    assert got == want


def test_dedupe_points(spark, case):
    folder, points = case
    groups = defaultdict(list)
    for p in points:
        groups[(p["host_ip"], p["name"], p["timestamp_ms"],
                tuple(sorted((p["tags"] or {}).items())) if p["tags"] is not None else None)].append(p)
    want = {}
    for g in groups.values():
        first = min(g, key=lambda p: (p["timestamp"], p["topic"], p["partition"], p["offset"]))
        want[_key(first)] = len(g)
    got = {_key(r): r["copies"] for r in metrics.dedupe_metric_points(spark, folder).collect()}
    assert got == want


def test_late_points(spark, case):
    folder, points = case
    by_partition = defaultdict(list)
    for p in points:
        by_partition[(p["topic"], p["partition"])].append(p)
    want = set()
    for rows in by_partition.values():
        seen = None
        for p in sorted(rows, key=lambda p: p["offset"]):
            if seen is not None and p["timestamp_ms"] < seen - 600_000:
                want.add((_key(p), seen - p["timestamp_ms"]))
            seen = p["timestamp_ms"] if seen is None else max(seen, p["timestamp_ms"])
    got = {(_key(r), r["lateness_ms"]) for r in metrics.metric_late_points(spark, folder).collect()}
    assert got == want


def test_running_max_and_counts(spark, case):
    folder, points = case
    rows = []
    for p in points:
        if p["host_ip"] is None:
            continue
        for f, v in (p["fields"] or {}).items():
            rows.append((p["host_ip"], p["name"], f, p["timestamp_ms"], p["topic"], p["partition"],
                         p["offset"], v))
    rows.sort(key=lambda r: (r[0], r[1] is None, r[1] or "", r[2], r[3], r[4], r[5], r[6]))
    want, state = {}, {}
    for h, n, f, ts, t, part, off, v in rows:
        mx, cnt = state.get((h, n, f), (None, 0))
        if v is not None:
            mx, cnt = (v if mx is None else max(mx, v)), cnt + 1
        state[(h, n, f)] = (mx, cnt)
        want[(t, part, off, f)] = (mx, cnt)
    got = {(r["topic"], r["partition"], r["offset"], r["field"]): (r["running_max"], r["running_count"])
           for r in metrics.metric_running_max_by_host(spark, folder, bucket_rows=50).collect()}
    assert got == want

    hosts = sorted([p for p in points if p["host_ip"] is not None],
                   key=lambda p: (p["timestamp_ms"], p["topic"], p["partition"], p["offset"]))
    per_host, want_counts = defaultdict(int), {}
    for i, p in enumerate(hosts):
        per_host[p["host_ip"]] += 1
        want_counts[_key(p)] = (per_host[p["host_ip"]], i + 1)
    got_counts = {_key(r): (r["host_points"], r["all_points"])
                  for r in metrics.rolling_count_by_host(spark, folder, bucket_rows=40).collect()}
    assert got_counts == want_counts


def test_max_by_point(spark, case):
    folder, points = case
    mem = sorted([p for p in points if p["kind"] == "mem" and p["host_ip"] is not None],
                 key=lambda p: (p["timestamp_ms"], p["topic"], p["partition"], p["offset"]))
    best, want = {}, {}
    for p in mem:
        v = (p["fields"] or {}).get("used_percent")
        b = best.get(p["host_ip"])
        if v is not None and (b is None or v > b[1]):
            best[p["host_ip"]] = (_key(p), v)
        b = best.get(p["host_ip"])
        want[_key(p)] = None if b is None else (*b[0], b[1])
    got = {}
    for r in metrics.metric_max_by_point(spark, folder, bucket_rows=20).collect():
        held = None if r["held_offset"] is None else (
            r["held_topic"], r["held_partition"], r["held_offset"], r["held_used_percent"])
        got[_key(r)] = held
    assert got == want


def test_field_catalog(spark, case):
    folder, points = case
    kinds, fields = defaultdict(int), defaultdict(lambda: [0, 0])
    for p in points:
        if p["fields"] is None:
            continue
        kinds[p["kind"]] += 1
        for f, v in p["fields"].items():
            fields[(p["kind"], f)][0] += 1
            fields[(p["kind"], f)][1] += v is None
    got = {(r["kind"], r["field"]): (r["points"], r["null_values"], round(r["share_of_kind"], 9))
           for r in metrics.metric_field_catalog(spark, folder).collect()}
    assert got == {k: (n, nulls, round(n / kinds[k[0]], 9)) for k, (n, nulls) in fields.items()}


def test_rejected_messages_are_set_aside(spark, tmp_path, case):
    folder, points = case
    out = str(tmp_path / "points")
    decoded = metrics.decode_metric_messages(spark, folder, out_dir=out)
    rejected = metrics.rejected_metric_messages(spark, out)
    total = pq.read_metadata(os.path.join(folder, "metric_topic.parquet")).num_rows
    assert decoded.count() == len(points)
    assert decoded.count() + rejected.count() == total
    assert rejected.where("reason is null").count() == 0
