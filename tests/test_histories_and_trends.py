"""Histories, merges, incidents, forecasts and lag on small rows made up for the tests,
with expected rows written by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import topic_rows
from keyfold.operators import rolling
from keyfold.plans import metrics, students, topics

START = dt.datetime(2026, 3, 2)
STUDENT = "id int, partition int, offset bigint, timestamp timestamp, name string, password string, age int"


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


def rows_of(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


@pytest.mark.parametrize("bucket_rows", [1, 1000])
def test_largest_row_of_a_text_field(spark, bucket_rows):
    names = [None, "b", "B", "ba", "ba", None]
    df = spark.createDataFrame([(1, i + 1, n) for i, n in enumerate(names)], "k int, o int, name string")
    held = rolling.Running("held", "max", rolling.largest_row(df, "name", ["o"], ["o", "name"]))
    out = rolling.running(df, ["k"], ["o"], [held], bucket_rows=bucket_rows).select("o", "held.o")
    assert rows_of(out, "seq") == [(1, 1), (2, 2), (3, 2), (4, 4), (5, 4), (6, 4)]


def test_max_by_the_smallest_integer_and_text(spark):
    df = spark.createDataFrame([(1, 1, -2**31, "b"), (1, 2, 5, "a"), (1, 3, 5, "b")], "k int, o int, v int, t string")
    assert [r[1] for r in rows_of(rolling.rolling_max_by(df, ["k"], ["o"], "v"), "seq")] == [1, 2, 2]
    assert [r[1] for r in rows_of(rolling.rolling_max_by(df, ["k"], ["o"], "t"), "seq")] == [1, 1, 1]


@pytest.mark.parametrize("bucket_rows", [1, 1000])
def test_versions_of_students(spark, bucket_rows):
    messages = [(1, 0, 1, at(0), "a", "p", 20), (1, 0, 2, at(1), None, "p", 20), (1, 0, 3, at(2), "b", None, 20),
                (1, 0, 4, at(3), "a", "p", 20), (2, 0, 5, at(4), None, None, 0), (2, 1, 1, at(4), None, "q", 0)]
    out = students.versions_of_students(spark.createDataFrame(messages, STUDENT), bucket_rows)
    assert rows_of(out, "id", "version") == [
        (1, 1, "a", "p", 20, at(0), at(2), 2), (1, 2, "b", "p", 20, at(2), at(3), 1), (1, 3, "a", "p", 20, at(3), None, 1),
        (2, 1, None, None, 0, at(4), at(4), 1), (2, 2, None, "q", 0, at(4), None, 1)]


def test_versions_end_in_the_latest_state(spark, tiny):
    history = students.student_history(spark, tiny)
    ends = history.where("valid_to is null").select("id", "name", "password", "age")
    counts = history.groupBy("id").agg(F.sum("messages").alias("messages"))
    latest = students.latest_student_per_id(spark, tiny).select("id", "name", "password", "age", "messages")
    assert rows_of(ends.join(counts, "id"), "id") == rows_of(latest, "id")


def test_merge_of_students(spark):
    table = spark.createDataFrame(
        [(1, "a", "p", 20, "c", at(0)), (1, " a", None, 20, None, None), (2, "b", "q", 30, None, None), (None, "n", None, 1, None, None)],
        "id bigint, name string, password string, age int, class_code string, created_at timestamp")
    latest = spark.createDataFrame([(1, "a", None, 20), (3, None, "r", 5)], "id int, name string, password string, age int")
    merged = students.merge_students(table, latest)
    assert rows_of(merged, "id", "password") == [
        (None, "n", None, 1, None, None, "kept"), (1, "a", None, 20, None, None, "updated"), (1, "a", "p", 20, "c", at(0), "kept"),
        (2, "b", "q", 30, None, None, "kept"), (3, None, "r", 5, None, None, "inserted")]
    again = students.merge_students(merged.drop("action"), latest)
    assert rows_of(again.drop("action"), "id", "password") == rows_of(merged.drop("action"), "id", "password")


def test_messages_behind_earlier_polls(spark):
    rows = [("t", 0, 1, at(0), at(3600)), ("t", 0, 2, at(0), at(0)), ("t", 0, 3, at(9000), at(2699)),
            ("t", 0, 4, at(9000), at(2700)), ("t", 1, 1, at(9000), at(0))]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, polled_at timestamp, timestamp timestamp")
    assert rows_of(students.behind_earlier_polls(df).select("partition", "offset", "seen"), "offset") == [(0, 3, at(3600))]


def test_incidents(spark):
    values = [(0, 95.0), (1, 91.0), (1, 91.0), (2, 50.0), (3, 10.0), (4, 80.0), (4, 93.0), (5, 93.0)]
    df = spark.createDataFrame([("h", at(t), v) for t, v in values] + [("low", at(0), 1.0)], "host_ip string, event_time timestamp, value double")
    assert rows_of(metrics.incidents(df), "started_at") == [
        ("h", at(0), at(1), at(2), 2, 95.0, at(0)), ("h", at(4), at(5), None, 2, 93.0, at(4))]


def test_fill_forecast(spark):
    def disk(path, *values):
        return [("h", path, at(86400 * i), v) for i, v in enumerate(values)]
    points = disk("grows", 50.0, 60.0, 70.0) + disk("flat", 40.1, 40.1) + disk("full", 100.0, 100.0) + disk("once", 9.0) + disk("falls", 9.0, 8.0)
    out = metrics.fill_forecast(spark.createDataFrame(points, "host_ip string, path string, event_time timestamp, value double"))
    found = {r.path: r for r in out.collect()}
    assert set(found) == {"grows", "flat", "full", "falls"}
    assert (found["grows"].slope_per_day, found["grows"].level, found["grows"].days_to_full) == pytest.approx((10, 70, 3))
    assert (found["flat"].slope_per_day, found["flat"].level, found["flat"].days_to_full) == (0, 40.1, None)
    assert found["full"].days_to_full == 0 and found["falls"].days_to_full is None


def test_lag_at_commits(spark):
    rows = [("t", 0, 0, at(0)), ("t", 0, 1, at(10)), ("t", 0, 2, at(20)), ("t", 0, 3, at(30)), ("t", 0, 4, at(5))]
    messages = spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp")
    commits = [("g", "t", 0, at(15), 1), ("g", "t", 0, at(15), 1), ("g", "t", 0, at(25), 5), ("g", "t", 0, at(-5), 0),
               ("h", "t", 0, at(2), 9), ("h", "t", 1, at(40), 0)]
    df = spark.createDataFrame(commits, "group_id string, topic string, partition int, commit_time timestamp, committed_offset bigint")
    assert rows_of(topics.lag_at_commits(df, messages), "group_id", "partition", "commit_time") == [
        ("g", "t", 0, at(-5), 0, None, None, None, None), ("g", "t", 0, at(15), 1, 5, 4, at(5), 10.0),
        ("g", "t", 0, at(25), 5, 5, 0, None, None), ("h", "t", 0, at(2), 9, 1, -8, None, None),
        ("h", "t", 1, at(40), 0, None, None, None, None)]


def test_strict_decoding_of_a_clean_topic(spark):
    from keyfold.functions import decode_students
    good = topic_rows(spark, ['{"id":1,"name":"a"}', '{"ID":"2"}'])
    out = students.require_decoded(decode_students(good)).select("offset", "id", "name")
    assert rows_of(out, "offset") == [(0, 1, "a"), (1, 2, None)]
