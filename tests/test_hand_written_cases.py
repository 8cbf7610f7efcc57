"""Jobs on small tables whose results are written out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import topic_rows
from keyfold.functions import decode_students
from keyfold.functions.text import double_text
from keyfold.plans import students, topics

COMMITS = "group_id string, topic string, partition int, commit_time timestamp, committed_offset long"


def at(minute: int) -> dt.datetime:
    return dt.datetime(2026, 3, 2, 0, minute, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def commits(spark):
    return spark.createDataFrame([
        ("a", "t", 0, at(1), 11), ("a", "t", 0, at(2), 13), ("a", "t", 0, at(2), 13),   # a repeated row
        ("a", "t", 0, at(3), 12), ("b", "t", 0, at(1), 10), ("b", "t", 0, at(1), 14),   # a tie in time
        ("b", "t", 1, at(5), 99)], COMMITS)


@pytest.fixture(scope="module")
def rows(spark):
    # Partition 0 holds offsets 10 to 14, partition 1 holds 7 and 8.
    zero = topic_rows(spark, ["x", None, "", "y", "z"], start=10, timestamps=[at(1), at(3), at(2), at(4), at(4)])
    return zero.union(topic_rows(spark, ["x", "y"], partition=1, start=7, timestamps=[at(1), at(2)]))


def test_positions_and_resets(commits):
    got = topics.current_positions(commits).drop("topic", "commit_time").collect()
    assert sorted(map(tuple, got)) == [("a", 0, 12, 3, 1), ("b", 0, 14, 2, 0), ("b", 1, 99, 1, 0)]


def test_listed_resets(spark, commits, tmp_path):
    commits.write.parquet(str(tmp_path / "offset_commits.parquet"))
    got = topics.offset_resets(spark, str(tmp_path)).select("group_id", "committed_offset", "previous_offset", "rewound")
    assert list(map(tuple, got.collect())) == [("a", 12, 13, 1)]


def test_lag_counts_messages_from_each_position(commits, rows):
    got = topics.consumer_lag(commits, rows).drop("topic").collect()
    # Group a never committed for partition 1, so all its messages wait.
    assert sorted(map(tuple, got), key=lambda r: r[:2]) == [
        ("a", 0, 15, 12, 3, 3), ("a", 1, 9, None, None, 2), ("b", 0, 15, 14, 1, 1), ("b", 1, 9, 99, -90, 0)]


def test_reading_starts_at_a_valid_commit_or_the_end(commits, rows):
    def start(group):
        return {r["partition"]: r["start_offset"] for r in topics.resume_positions(commits, rows, group, "t").collect()}
    assert start("a") == {0: 12, 1: 9}
    assert start("b") == {0: 14, 1: 9}


def test_partition_statistics(rows):
    got = {r["partition"]: r for r in topics.partition_stats(rows.where("offset <> 13")).collect()}
    assert tuple(got[0])[1:] == (0, 4, 10, 14, 1, 1, 1, at(1).replace(tzinfo=None), at(4).replace(tzinfo=None), 1)
    assert tuple(got[1])[1:7] == (1, 2, 7, 8, 0, 0)


def test_copies_within_ten_minutes_go(spark):
    sent = topic_rows(spark, ["x", "x", "x", None, None], timestamps=[at(0), at(9), at(30), at(31), at(31)])
    assert sorted(r["offset"] for r in topics.drop_redeliveries(sent).collect()) == [0, 2, 3, 4]


def test_repeated_sink_rows(spark, tmp_path):
    spark.createDataFrame([(1, "a", None, 9), (1, "a", None, 9), (1, "a", "p", 9), (2, None, None, 0)],
                          "id long, name string, password string, age int").write.parquet(str(tmp_path / "student_sink.parquet"))
    assert list(map(tuple, students.find_sink_duplicates(spark, str(tmp_path)).collect())) == [(1, "a", None, 9, 2)]


def test_strict_decoding_returns_rows_when_all_decode(spark, tmp_path):
    topic_rows(spark, ['{"age":20,"id":1,"name":"n","password":"p"}', '{"ID":"7"}']).write.parquet(
        str(tmp_path / "student_topic.parquet"))
    got = students.decode_student_messages_strict(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got)) == [("t", 0, 0, 1, "n", "p", 20), ("t", 0, 1, 7, None, None, 0)]


def test_numbers_given_as_names_keep_their_digits(spark):
    sent = topic_rows(spark, ['{"name":1.50}', '{"name":"1.50"}', '{"name":12}', '{"x":{"name":2.50},"name":"2.5"}'])
    assert [r["name"] for r in decode_students(sent).orderBy("offset").collect()] == ["1.50", "1.50", "12", "2.5"]


def test_doubles_have_the_fewest_digits(spark):
    cases = {1e23: "1.0E23", 2e-3: "0.002", 90.0: "90.0", -0.0: "-0.0", 0.1 + 0.2: "0.30000000000000004",
             12345.678901234567: "12345.678901234567", 9007199254740993.0: "9.007199254740992E15", -1e23: "-1.0E23",
             1.7976931348623157e308: "1.7976931348623157E308", 5e-324: "4.9E-324", float("inf"): "Infinity"}
    df = spark.createDataFrame([(x, want) for x, want in cases.items()], "x double, want string")
    bad = [tuple(r) for r in df.select("x", "want", double_text("x").alias("got")).collect()
           if r["got"] != r["want"]]
    assert not bad


def test_user_source_deals_bytes_without_opening_files():
    from keyfold.sources.custom import deal
    files = [("a", 10), ("b", 0), ("c", 3), ("d", 90), ("e", 1)]
    for readers in (1, 3, 7, 500):
        dealt = deal(files, readers)
        assert 0 < len(dealt) <= readers
        held = [sum(end - begin for _, begin, end in ranges) for ranges in dealt]
        assert max(held) <= -(-104 // readers)
        taken = [(path, byte) for ranges in dealt for path, begin, end in ranges for byte in range(begin, end)]
        assert taken == [(path, byte) for path, size in files for byte in range(size)]
    assert deal([], 4) == []
