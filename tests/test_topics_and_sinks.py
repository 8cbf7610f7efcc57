"""Publishing, printing and offset jobs on small inputs and whole tables."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from keyfold.functions import decode_metrics, decode_students
from keyfold.plans import metrics, students, topics
from keyfold.sinks.text import tagged


def test_tagged_lines_prefix_only_with_several_writers(spark):
    df = spark.createDataFrame([("a",), ("b",)], "line string")
    one_sub, one_text = tagged("line", 1)
    rows = df.coalesce(1).select(one_sub.alias("s"), one_text.alias("t")).collect()
    assert [(r["s"], r["t"]) for r in rows] == [(None, "a"), (None, "b")]
    two_sub, two_text = tagged("line", 2)
    rows = df.repartition(2).select(two_sub.alias("s"), two_text.alias("t")).collect()
    assert sorted(r["s"] for r in rows) == [1, 2]
    assert all(r["t"] == f"{r['s']}> " + r["t"].split("> ", 1)[1] for r in rows)


def test_published_students_decode_back(spark, tiny):
    published = topics.publish_student_table_to_topic(spark, tiny)
    assert published.where(F.col("key").isNotNull()).count() == 0
    back = decode_students(published.withColumn("partition", F.lit(0)).withColumn("offset", F.lit(0)))
    assert back.where(F.col("reason").isNotNull()).count() == 0
    got = sorted(map(repr, back.select("id", "name", "password", "age").collect()))
    want = sorted(map(repr, students.normalize_student_table(spark, tiny).collect()))
    assert got == want


def test_published_metrics_decode_back(spark, tiny):
    published = topics.publish_host_samples_as_metrics(spark, tiny)
    points = {r["sample_id"]: r for r in metrics.metric_points_from_wide(spark, tiny).collect()}
    back = decode_metrics(published).collect()
    assert len(back) == len(points)
    for r in back:
        p = points[r["sample_id"]]
        assert r["reason"] is None
        assert (r["name"], r["fields"], r["tags"]) == (p["name"], p["fields"], p["tags"])
        if p["timestamp_ms"] is not None and r["timestamp_ms"] != p["timestamp_ms"]:
            # Only unstamped readings may differ: they carry each run's time.
            assert p["sample_id"] in {x["sample_id"] for x in
                                      spark.read.parquet(os.path.join(tiny, "host_samples.parquet"))
                                      .where("collected_at is null").collect()}


def test_resume_positions(spark, tiny):
    rows = topics.resume_from_committed_offsets(spark, tiny).collect()
    assert all(r["topic"] == "student1" for r in rows)


def test_partition_stats_count_every_row(spark, tiny):
    stats = topics.topic_partition_stats(spark, tiny).collect()
    total = sum(pq.read_metadata(os.path.join(tiny, f"{t}.parquet")).num_rows
                for t in ("student_topic", "metric_topic"))
    assert sum(r["messages"] for r in stats) == total


def test_row_sink_retries_replace_and_failures_leave_nothing(tmp_path):
    import json as _json

    from pyspark.sql import Row

    from keyfold.sinks.foreach import JsonLinesSink
    folder = str(tmp_path / "sink")
    rows = [Row(id=1, name="a"), Row(id=2, name=None)]
    for _ in range(2):                          # a task attempt and its retry
        sink = JsonLinesSink(folder)
        sink.open(3, 7)
        for r in rows:
            sink.process(r)
        sink.close(None)
    failed = JsonLinesSink(folder)
    failed.open(4, 7)
    failed.process(Row(id=9, name="x"))
    failed.close(RuntimeError("task failed"))
    files = sorted(os.listdir(folder))
    assert files == ["part-000007-00003.jsonl"]
    lines = [_json.loads(x) for x in open(os.path.join(folder, files[0]))]
    assert lines == [{"id": 1, "name": "a"}, {"id": 2, "name": None}]


def test_starting_offsets_for_kafka(spark):
    import json as _json
    positions = spark.createDataFrame([("student1", 0, 10), ("student1", 2, 7), ("metric3", 1, 0)],
                                      "topic string, partition int, start_offset bigint")
    assert _json.loads(topics.starting_offsets_json(positions)) == {
        "student1": {"0": 10, "2": 7}, "metric3": {"1": 0}}


def test_preview_goes_to_the_chosen_stream(spark, capsys):
    from keyfold.sinks.text import preview
    df = spark.createDataFrame([(f"line{i}",) for i in range(30)], "line string").coalesce(1)
    preview(df, "line", rows=3, stream="stderr")
    out = capsys.readouterr()
    assert out.out == "" and len(out.err.strip().splitlines()) == 3
    preview(df, "line", rows=2)
    assert len(capsys.readouterr().out.strip().splitlines()) == 2
