"""Running aggregates and the running reduce, checked against plain folds."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyfold.operators import rolling

BASE = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
SCHEMA = ("topic string, partition int, offset bigint, timestamp timestamp, "
          "id int, name string, password string, age int")
ORDER = ["timestamp", "partition", "offset"]


def _frame(spark, records):
    """records: (id, name, password, age); arrival order is list order."""
    rows = [("t", 0, i, BASE + dt.timedelta(seconds=i), *r) for i, r in enumerate(records)]
    return spark.createDataFrame(rows, SCHEMA).withColumn("key_age", F.col("age"))


def _python_fold(records):
    out, acc_by_key, seq_by_key = [], {}, {}
    for r in records:
        row = dict(zip(["id", "name", "password", "age"], r))
        key = row["age"]
        acc = acc_by_key.get(key)
        acc = row if acc is None else rolling.fold_students(acc, row)
        acc_by_key[key] = acc
        seq_by_key[key] = seq_by_key.get(key, 0) + 1
        out.append((key, seq_by_key[key], acc["id"], acc["name"], acc["password"], acc["age"]))
    return out


def _reduce(spark, records, bucket_rows=rolling.DEFAULT_BUCKET_ROWS):
    out = rolling.rolling_reduce(_frame(spark, records), ["key_age"], ORDER, bucket_rows=bucket_rows)
    return [(r["key_age"], r["seq"], r["id"], r["name"], r["password"], r["age"])
            for r in out.orderBy("offset").collect()]


NINE = [(i, f"user{i}", f"password{i}", 18) for i in (1, 2, 3)] + \
       [(i, f"user{i}", f"password{i}", 20) for i in (5, 6, 7, 8, 9, 10)]


@pytest.mark.parametrize("bucket_rows", [rolling.DEFAULT_BUCKET_ROWS, 2])
def test_golden_nine_students(spark, bucket_rows):
    got = _reduce(spark, NINE, bucket_rows)
    assert [(g[2], g[5], len(g[3]), len(g[4])) for g in got] == [
        (1, 18, 5, 9), (6, 72, 43, 18), (18, 180, 81, 27),
        (5, 20, 5, 9), (22, 80, 43, 18), (58, 200, 81, 27), (132, 440, 119, 36),
        (282, 920, 157, 45), (584, 1880, 196, 55)]
    dashes = "-" * 33
    assert got[2][3] == f"user1user2{dashes}user3{dashes}"
    assert got[2][4] == "password1password2password3"


def test_reduce_edge_cases(spark):
    got = _reduce(spark, [
        (1, None, "p", 30),                       # one row, null name: unchanged
        (1, None, None, 31), (1, "b", None, 31),  # null, then b
        (2147483647, "x", "y", 32), (1, "x", "y", 32),
        (-1, "x", "y", 33), (0, "x", "y", 33),
    ])
    dashes = "-" * 33
    assert got[0][3] is None
    assert got[1][3] is None and got[2][3] == "nullb" + dashes and got[2][4] == "nullnull"
    assert (got[3][2], got[4][2]) == (2147483647, 0)
    assert (got[5][2], got[6][2]) == (-1, -2)


@pytest.mark.parametrize("bucket_rows", [rolling.DEFAULT_BUCKET_ROWS, 5, 1])
def test_forty_rows_in_one_key_equal_a_full_fold(spark, bucket_rows):
    records = [(i * 7919 - 123456 if i % 2 else i, f"n{i}", f"p{i}", 40) for i in range(40)]
    assert _reduce(spark, records, bucket_rows) == _python_fold(records)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(-2**31, 2**31 - 1),
                          st.one_of(st.none(), st.text(max_size=3)),
                          st.one_of(st.none(), st.text(max_size=3)),
                          st.integers(0, 2)), min_size=1, max_size=45),
       st.sampled_from([1, 3, 50]))
def test_reduce_matches_python_fold(spark, records, bucket_rows):
    assert _reduce(spark, records, bucket_rows) == _python_fold(records)


@pytest.mark.parametrize("broadcast_bytes", [rolling.BROADCAST_BYTES, -1])
def test_running_texts_are_held_once_a_key(spark, monkeypatch, broadcast_bytes):
    """What is stored grows with the rows, not with the square of a key's rows."""
    monkeypatch.setattr(rolling, "PART_ROWS", 7)
    monkeypatch.setattr(rolling, "RUN_ROWS", 3)
    records = [(i, None if i % 9 == 4 else f"né{i}", f"p{i}", i % 2) for i in range(40)]
    want = _python_fold(records)
    reduced = rolling.running_texts(_frame(spark, records), ["key_age"], ORDER, bucket_rows=5,
                                    broadcast_bytes=broadcast_bytes)
    for in_order in (False, True):
        got = reduced.read(in_order).orderBy("offset").collect()
        assert [(r["key_age"], r["seq"], r["id"], r["name"], r["password"], r["age"]) for r in got] == want
    assert [r["name"] for r in reduced.rows.orderBy("offset").collect()] == [r[1] for r in records]
    last = {key: name for key, _, _, name, _, _ in want}
    texts = {bytes(r["_w_name"]).decode() for r in reduced.texts.collect()}
    assert texts == set(last.values())


SCORES = [(1, 5), (2, 3), (3, 3), (4, 9), (5, 9)]


@pytest.mark.parametrize("bucket_rows", [rolling.DEFAULT_BUCKET_ROWS, 2, 1])
def test_running_sum_min_max_and_by(spark, bucket_rows):
    rows = [(1, i, BASE + dt.timedelta(seconds=i), id_, score) for i, (id_, score) in enumerate(SCORES)]
    df = spark.createDataFrame(rows, "k int, offset bigint, timestamp timestamp, id int, score int")
    order = ["timestamp", "offset"]
    out = rolling.running(df, ["k"], order, [
        rolling.Running("sum", "sum", F.col("score").cast("bigint")),
        rolling.Running("min", "min", F.col("score")),
        rolling.Running("max", "max", F.col("score")),
        rolling.Running("min_by", "min", rolling.min_by_row(F.col("score"), order, ["id", "score"])),
        rolling.Running("max_by", "min", rolling.max_by_row(F.col("score"), order, ["id", "score"])),
        rolling.Running("first", "min", rolling.first_row(order, ["id"])),
        rolling.Running("prev", "max", F.col("score"), exclusive=True),
    ], bucket_rows=bucket_rows).orderBy("offset").collect()
    assert [r["seq"] for r in out] == [1, 2, 3, 4, 5]
    assert [(r["first"]["id"], r["sum"]) for r in out] == [(1, 5), (1, 8), (1, 11), (1, 20), (1, 29)]
    assert [r["min"] for r in out] == [5, 3, 3, 3, 3]
    assert [r["max"] for r in out] == [5, 5, 5, 9, 9]
    assert [(r["min_by"]["id"], r["min_by"]["score"]) for r in out] == [
        (1, 5), (2, 3), (2, 3), (2, 3), (2, 3)]
    assert [(r["max_by"]["id"], r["max_by"]["score"]) for r in out] == [
        (1, 5), (1, 5), (1, 5), (4, 9), (4, 9)]
    assert [r["prev"] for r in out] == [None, 5, 5, 5, 9]


def test_running_over_null_keys_and_null_values(spark):
    rows = [(None, 0, 1.0), (None, 1, None), ("a", 2, None), ("a", 3, 2.0)]
    df = spark.createDataFrame(rows, "k string, offset bigint, v double")
    out = rolling.running(df, ["k"], ["offset"], [
        rolling.Running("mx", "max", F.col("v")),
        rolling.Running("n", "sum", F.when(F.col("v").isNotNull(), 1).otherwise(0).cast("bigint")),
    ], bucket_rows=1).orderBy("offset").collect()
    assert [(r["seq"], r["mx"], r["n"]) for r in out] == [(1, 1.0, 1), (2, 1.0, 1), (1, None, 0),
                                                        (2, 2.0, 1)]


def test_sampled_statistics_do_not_change_rows(spark):
    records = [(i * 31 - 500, f"n{i}", None if i % 5 == 0 else f"p{i}", i % 3) for i in range(60)]
    df = _frame(spark, records)
    full = rolling.rolling_reduce(df, ["key_age"], ORDER, bucket_rows=4)
    sampled = rolling.rolling_reduce(df, ["key_age"], ORDER, bucket_rows=4,
                                     stats_input=df.sample(fraction=0.3, seed=1),
                                     stats_fraction=0.3)
    cols = ["offset", "seq", "id", "name", "password", "age"]
    assert sorted(full.select(cols).collect()) == sorted(sampled.select(cols).collect())


def test_custom_reducer_equals_builtin_reduce(spark):
    records = [(i * 7 - 20, f"n{i}", f"p{i}", i % 4) for i in range(30)]
    df = _frame(spark, records)
    schema = SCHEMA + ", key_age int, seq bigint"
    custom = rolling.rolling_reduce_custom(df, ["key_age"], ORDER, rolling.fold_students,
                                           ["id", "name", "password", "age"], schema)
    cols = ["offset", "seq", "id", "name", "password", "age"]
    assert sorted(custom.select(cols).collect()) == sorted(
        [(o, s, i, n, p, a) for o, (_, s, i, n, p, a) in enumerate(_python_fold(records))])


def test_field_addressed_wrappers_by_name_and_position(spark):
    rows = [(1, i, id_, score) for i, (id_, score) in enumerate(SCORES)]
    df = spark.createDataFrame(rows, "k int, offset bigint, id int, score int")
    order = ["offset"]

    def pairs(out):
        # Fields other than the aggregated one come from the key's first row,
        # offset included, so rows are put in order by their position.
        return [(r["id"], r["score"]) for r in out.orderBy("seq").collect()]
    assert pairs(rolling.rolling_sum(df, ["k"], order, "score")) == [
        (1, 5), (1, 8), (1, 11), (1, 20), (1, 29)]
    assert pairs(rolling.rolling_min(df, ["k"], order, 3, bucket_rows=2)) == [
        (1, 5), (1, 3), (1, 3), (1, 3), (1, 3)]
    assert pairs(rolling.rolling_max(df, ["k"], order, "score")) == [
        (1, 5), (1, 5), (1, 5), (1, 9), (1, 9)]
    assert pairs(rolling.rolling_min_by(df, ["k"], order, "score", bucket_rows=1)) == [
        (1, 5), (2, 3), (2, 3), (2, 3), (2, 3)]
    assert pairs(rolling.rolling_max_by(df, ["k"], order, 3)) == [
        (1, 5), (1, 5), (1, 5), (4, 9), (4, 9)]


def test_buckets_stay_even_when_some_rows_lie_decades_away(spark):
    """Points stamped in seconds read as 1970; they must not squeeze the rest."""
    from pyspark.sql import functions as F
    from keyfold.operators.rolling import BUCKET, assign_buckets
    rows = spark.range(10_000).withColumn(
        "at", F.when(F.col("id") < 50, F.col("id")).otherwise(F.lit(1.77e12) + F.col("id"))).withColumn("k", F.lit(1))
    bucketed, planned = assign_buckets(rows, ["k"], F.col("at"), bucket_rows=500)
    sizes = [r["count"] for r in bucketed.groupBy(BUCKET).count().collect()]
    assert planned == 20 and sum(sizes) == 10_000 and max(sizes) <= 1000


def test_running_counts_with_null_groups_and_times_over_many_buckets(spark):
    times = [None, None, 3, 3, 3, 4, 9, 9, 12, 40, 41, 41, 41, 900, -5]
    rows = [(None if i % 4 == 0 else f"h{i % 3}", t, i) for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, "host string, at bigint, offset bigint")
    seen, want = {}, []
    for place, (host, at, offset) in enumerate(sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2])), 1):
        seen[host] = seen.get(host, 0) + 1
        want.append((offset, seen[host], place))
    for bucket_rows in (1, 4, 100):
        out = rolling.running_counts(df, ["host"], ["at", "offset"], "n", "place", bucket_rows=bucket_rows)
        assert sorted(map(tuple, out.select("offset", "n", "place").collect())) == sorted(want)
    assert rolling.running_counts(df.limit(0), ["host"], ["at", "offset"], "n", "place").count() == 0


def test_running_counts_move_each_row_once(spark):
    df = spark.range(1000).select(F.col("id").alias("at"), (F.col("id") % 7).cast("string").alias("host"))
    out = rolling.running_counts(df, ["host"], ["at"], "n", "place", bucket_rows=100)
    plan = out._jdf.queryExecution().executedPlan().toString()
    # Sort-merge joins would move the rows again, and lambda functions run outside generated code.
    assert plan.count("REPARTITION_BY_COL") == 1 and "SortMergeJoin" not in plan and "lambda" not in plan


def test_only_split_keys_get_split_points(spark, monkeypatch):
    df = spark.range(1200).select(F.when(F.col("id") >= 200, F.col("id") % 2 - 1).otherwise(F.col("id")).alias("k"), "id")
    plain, stored = type(df).checkpoint, []

    def checkpoint(self, *how, **options):
        stored.append(self)
        return plain(self, *how, **options)
    monkeypatch.setattr(type(df), "checkpoint", checkpoint)
    bucketed, planned = rolling.assign_buckets(df, ["k"], F.col("id"), bucket_rows=100)
    # Half of the last 1000 rows have the key -1 and half the key 0, which has one row more.
    assert planned == 199 + 5 + 6 and bucketed.select("k", rolling.BUCKET).distinct().count() == planned
    sketched = ["percentile_approx" in frame._jdf.queryExecution().analyzed().toString() for frame in stored]
    assert [(frame.count(), s) for frame, s in zip(stored, sketched)] == [(201, False), (2, True)]

    stored.clear()
    bucketed, planned = rolling.assign_buckets(df, ["k"], F.col("id"), bucket_rows=1000)
    assert planned == 201 and bucketed.where(F.col(rolling.BUCKET) == 0).count() == 1200
    assert [frame.count() for frame in stored] == [201]
