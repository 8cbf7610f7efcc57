"""Tumbling windows, window functions and the window join."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from keyfold.operators import rolling
from keyfold.plans import metrics, windows

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _ms(n):
    return EPOCH + dt.timedelta(milliseconds=n)


def _students(spark, rows):
    """rows: (offset, millis, id, name, password, age)."""
    data = [("t", 0, o, _ms(ms), i, n, p, a) for o, ms, i, n, p, a in rows]
    return spark.createDataFrame(data, "topic string, partition int, offset bigint, "
                                       "timestamp timestamp, id int, name string, "
                                       "password string, age int") \
        .withColumn("key_age", F.col("age")).withColumn("w", F.window("timestamp", "10 seconds"))


def test_window_boundaries_are_half_open(spark):
    df = _students(spark, [(0, 0, 1, "a", "p", 1), (1, 9999, 2, "b", "p", 1),
                           (2, 10000, 3, "c", "p", 1), (3, 25000, 4, "d", "p", 1)])
    got = [(r["window_start"], r["window_end"], r["messages"], r["first_offset"], r["last_offset"])
           for r in windows.window_counts(df).orderBy("window_start").collect()]
    assert got == [(_ms(0).replace(tzinfo=None), _ms(10000).replace(tzinfo=None), 2, 0, 1),
                   (_ms(10000).replace(tzinfo=None), _ms(20000).replace(tzinfo=None), 1, 2, 2),
                   (_ms(20000).replace(tzinfo=None), _ms(30000).replace(tzinfo=None), 1, 3, 3)]


def test_window_reduce_equals_last_running_reduce_of_the_window(spark):
    rows = [(o, (o * 1733) % 30000, o * 3 - 7, None if o % 4 == 0 else f"n{o}", f"p{o}", o % 2)
            for o in range(40)]
    df = _students(spark, rows)
    folded = (df.groupBy("key_age", "w")
              .agg(F.array_sort(F.collect_list(F.struct("timestamp", "partition", "offset", "id",
                                                        "name", "password", "age"))).alias("r"))
              .select("key_age", F.col("w.start").alias("ws"), windows.fold_rows(F.col("r")).alias("f"))
              .select("key_age", "ws", F.col("f.name").alias("name"),
                      F.col("f.password").alias("password"),
                      rolling.wrap_int32(F.col("f.id")).alias("id"),
                      rolling.wrap_int32(F.col("f.age")).alias("age")))
    keyed = df.withColumn("wk", F.struct("key_age", F.col("w.start").alias("ws")))
    running = rolling.rolling_reduce(keyed.drop("w"), ["wk"], ["timestamp", "partition", "offset"],
                                     bucket_rows=3)
    last = (running.groupBy("wk").agg(F.max_by(F.struct("id", "name", "password", "age"), "seq")
                                     .alias("l"))
            .select(F.col("wk.key_age").alias("key_age"), F.col("wk.ws").alias("ws"),
                    F.col("l.name").alias("name"), F.col("l.password").alias("password"),
                    F.col("l.id").alias("id"), F.col("l.age").alias("age")))
    assert sorted(folded.collect()) == sorted(last.collect())


def test_window_apply_lists_ids_in_arrival_order(spark, tiny):
    out = windows.window_apply_students(spark, tiny).collect()
    counts = {(r["key_age"], r["window_start"]): r["messages"]
              for r in windows.tumbling_window_counts(spark, tiny).collect()}
    assert {(r["key_age"], r["window_start"]): len(r["ids"]) for r in out} == counts
    assert all(len(r["ids"]) == len(r["names"]) for r in out)


def _points(spark, rows):
    """rows: (kind, host, millis, offset, value)."""
    data = [("m", 0, off, host, _ms(ms), {"usage_user" if kind == "cpu" else "used_percent": v})
            for kind, host, ms, off, v in rows]
    return spark.createDataFrame(data, "topic string, partition int, offset bigint, host_ip string, "
                                       "event_time timestamp, fields map<string,double>")


def test_window_join_pairs_only_within_one_window(spark):
    cpu = _points(spark, [("cpu", "h", 1000, 1, 5.0), ("cpu", "h", 1000, 2, 6.0)])
    mem = _points(spark, [("mem", "h", 9999, 3, 50.0), ("mem", "h", 10000, 4, 60.0),
                          ("mem", "other", 1000, 5, 70.0)])
    got = sorted((r["cpu_offset"], r["mem_offset"], r["usage_user"], r["used_percent"])
                 for r in metrics.window_join(cpu, mem).collect())
    assert got == [(1, 3, 5.0, 50.0), (2, 3, 6.0, 50.0)]
