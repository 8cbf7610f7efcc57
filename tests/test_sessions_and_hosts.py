"""Sessions, snapshots, memory timelines and incident context against plain loops."""

from __future__ import annotations

import datetime as dt
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from keyfold.plans import hosts, metrics, students

HOUR = dt.timedelta(hours=1)


def test_sessions_end_after_a_long_pause(spark, small):
    times = defaultdict(list)
    for r in students.decoded_students(spark, small, with_time=True).where("id > 0").collect():
        times[r.id].append(r.timestamp)
    want = []
    for id_, all_ in times.items():
        runs = []
        for t in sorted(all_):
            if runs and t - runs[-1][-1] <= dt.timedelta(minutes=30):
                runs[-1].append(t)
            else:
                runs.append([t])
        for i, run in enumerate(runs):
            idle = (run[0] - runs[i - 1][-1]).total_seconds() if i else None
            want.append((id_, i + 1, run[0], run[-1], len(run), idle))
    assert sorted(tuple(r) for r in students.student_sessions(spark, small).collect()) == sorted(want)


def test_one_student_with_all_messages_is_cut_into_buckets(spark):
    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    minutes = [0, 30, 61, 61, 200, 229, 260, 290, 321]
    rows = spark.createDataFrame([(1, start + dt.timedelta(minutes=m), 0, i) for i, m in enumerate(minutes)],
                                 "id int, timestamp timestamp, partition int, offset bigint")
    found = sorted(students.sessions_of(rows, bucket_rows=2).select("session", "messages", "idle_seconds").collect())
    assert [tuple(r) for r in found] == [(1, 2, None), (2, 2, 1860.0), (3, 2, 8340.0), (4, 2, 1860.0), (5, 1, 1860.0)]


def test_rows_that_the_target_lacks_are_repeated(spark):
    schema = "id bigint, name string"
    source = spark.createDataFrame([(1, "a")] * 2500 + [(2, None)] * 3 + [(3, "c")], schema)
    target = spark.createDataFrame([(2, None), (3, "c"), (3, "c"), (4, "d")], schema)
    missing = students.missing_rows(source, target)
    assert Counter(tuple(r) for r in missing.collect()) == {(1, "a"): 2500, (2, None): 2}
    assert students.missing_rows(source, target.union(missing)).collect() == []


def _points(spark, folder):
    return metrics.decoded_metrics(spark, folder).where(F.col("host_ip").isNotNull()).collect()


def test_snapshots_hold_the_largest_value(spark, small):
    groups = defaultdict(list)
    for r in _points(spark, small):
        groups[r.host_ip, r.event_time].append(r)
    found = hosts.host_snapshots(spark, small).collect()
    assert len(found) == len(groups)
    for r in found:
        mine = groups[r.host_ip, r.event_time]
        assert r.kinds == len({p.kind for p in mine} - {None})
        assert r.cluster == max((p.cluster for p in mine if p.cluster is not None), default=None)
        for kind, fields in hosts.FIELDS.items():
            for field in fields:
                values = [p.fields[field] for p in mine if p.kind == kind and p.fields and p.fields.get(field) is not None]
                assert r[f"{kind}_{field}"] == max(values, default=None)


def test_memory_timeline_counts_latest_readings(spark, small):
    by_host, last = defaultdict(list), None
    for p in _points(spark, small):
        used, most = ((p.fields or {}).get(f) for f in ("used", "max"))
        if p.kind == "mem" and None not in (p.cluster, used, most) and abs(p.timestamp - p.event_time) <= 24 * HOUR:
            by_host[p.host_ip].append((p.event_time, p.timestamp, p.topic, p.partition, p.offset, p.cluster, used, most))
            last = max(last or p.event_time, p.event_time)
    hour = min(x[0] for all_ in by_host.values() for x in all_).replace(minute=0, second=0, microsecond=0)
    want = defaultdict(list)
    while hour <= last:
        for all_ in by_host.values():
            known = [x for x in all_ if x[0] <= hour]
            if known and hour - max(known)[0] <= 24 * HOUR:
                want[max(known)[5], hour].append(max(known)[6:])
        hour += HOUR
    found = hosts.cluster_memory_timeline(spark, small).collect()
    assert {(r.cluster, r.hour): r.hosts for r in found} == {k: len(v) for k, v in want.items()}
    for r in found:
        used, most = (sum(x[i] for x in want[r.cluster, r.hour]) for i in (0, 1))
        assert (r.used, r.capacity) == pytest.approx((used, most))
        assert r.used_percent == (pytest.approx(100 * used / most) if most else None)


def test_context_of_incidents(spark, small):
    spans = defaultdict(list)
    for r in metrics.memory_incidents(spark, small).collect():
        spans[r.host_ip].append((r.started_at, r.last_high_at))
    inside, usual = defaultdict(list), defaultdict(list)
    for p in _points(spark, small):
        for field, value in (p.fields or {}).items():
            if p.kind not in (None, "mem") and value is not None:
                at = [a for a, b in spans[p.host_ip] if a <= p.event_time <= b]
                (inside[p.host_ip, at[0], p.kind, field] if at else usual[p.host_ip, p.kind, field]).append(value)
    found = hosts.memory_incident_context(spark, small).collect()
    assert {(r.host_ip, r.started_at, r.kind, r.field): r.inside_values for r in found} == {k: len(v) for k, v in inside.items()}
    for r in found:
        values, mean = usual[r.host_ip, r.kind, r.field], statistics.fmean(inside[r.host_ip, r.started_at, r.kind, r.field])
        assert r.inside_mean == pytest.approx(mean)
        assert r.usual_mean == (pytest.approx(statistics.fmean(values)) if values else None)
        deviation = statistics.stdev(values) if len(values) > 1 else None
        assert r.usual_deviation == (None if deviation is None else pytest.approx(deviation))
        assert r.score == (pytest.approx((mean - statistics.fmean(values)) / deviation, rel=1e-6, abs=1e-9) if deviation else None)
