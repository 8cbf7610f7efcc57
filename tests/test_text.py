"""Java-style rendering: trim, string concatenation, Student and Metric lines."""

from __future__ import annotations

import random
from decimal import Decimal

from pyspark.sql import functions as F

from keyfold.functions import text
from keyfold.functions import java_concat, java_trim, metric_line, student_line, wrap_int32


def test_java_trim_strips_controls_but_keeps_nbsp(spark):
    df = spark.createDataFrame([("\t a \n",), ("\x00\x1fb\x20",), (" c ",), ("   ",), (None,)],
                               "s string")
    assert [r[0] for r in df.select(java_trim("s")).collect()] == [
        "a", "b", " c ", "", None]


def test_java_concat_reads_null_as_text(spark):
    df = spark.createDataFrame([(None, "b")], "a string, b string")
    assert df.select(java_concat("a", "b")).first()[0] == "nullb"


def test_wrap_int32(spark):
    df = spark.createDataFrame([(2147483648,), (-2147483649,), (4294967296 + 5,), (-1,)], "x bigint")
    assert [r[0] for r in df.select(wrap_int32("x")).collect()] == [-2147483648, 2147483647, 5, -1]


def test_student_line(spark):
    df = spark.createDataFrame([(1, "user1", "password1", 18), (-2, None, "p", 0)],
                               "id int, name string, password string, age int")
    assert [r[0] for r in df.select(student_line()).collect()] == [
        "Student{id=1, name='user1', password='password1', age=18}",
        "Student{id=-2, name='null', password='p', age=0}",
    ]


def test_metric_line_orders_keys_and_formats_doubles(spark):
    df = spark.createDataFrame(
        [("mem", 1704067200000, {"used_percent": 90.0, "init": 2.7244873e7, "tiny": 1e-4,
                                 "small": 0.003, "big": 1e7, "none": None},
          {"host_ip": "192.0.2.1", "cluster": "demo"}),
         (None, 0, None, None)],
        "name string, timestamp_ms bigint, fields map<string,double>, tags map<string,string>")
    lines = [r[0] for r in df.select(metric_line()).collect()]
    assert lines[0] == ("Metric{name='mem', timestamp='1704067200000', fields={big=1.0E7, "
                        "init=2.7244873E7, none=null, small=0.003, tiny=1.0E-4, used_percent=90.0}, "
                        "tags={cluster=demo, host_ip=192.0.2.1}}")
    assert lines[1] == "Metric{name='null', timestamp='0', fields=null, tags=null}"


def test_map_keys_sort_by_code_point(spark):
    df = spark.createDataFrame([({"b": "1", "B": "2", "é": "3", "a": "4"},)], "m map<string,string>")
    from keyfold.functions import map_text
    assert df.select(map_text(F.col("m"))).first()[0] == "{B=2, a=4, b=1, é=3}"


def test_pandas_filter_and_partition_sink(spark, tmp_path):
    import json
    import os

    from keyfold.operators.transforms import filter_in_pandas
    from keyfold.sinks.foreach import JsonLinesSink, write_partitions
    df = spark.range(100).repartition(4)
    kept = filter_in_pandas(df, lambda s: s % 7 == 0, ["id"])
    assert sorted(r[0] for r in kept.collect()) == list(range(0, 100, 7))
    folder = str(tmp_path / "sink")
    write_partitions(kept, JsonLinesSink(folder))
    ids = [json.loads(line)["id"] for f in sorted(os.listdir(folder))
           for line in open(os.path.join(folder, f))]
    assert sorted(ids) == list(range(0, 100, 7))


def _shortest(value: float) -> str:
    """The fewest digits that read back, laid out as Java does."""
    sign, digits, power = Decimal(repr(value)).as_tuple()
    while len(digits) > 1 and not digits[-1]:
        digits, power = digits[:-1], power + 1
    if 1e-3 <= abs(value) < 1e7:
        plain = format(Decimal((sign, digits, power)), "f")
        return plain if "." in plain else plain + ".0"
    rest = "".join(map(str, digits[1:])) or "0"
    return f"{'-' * sign}{digits[0]}.{rest}E{len(digits) + power - 1}"


def test_doubles_have_the_fewest_digits(spark):
    draw = random.Random(1)
    values = [1.9726390119107946e17, 8.108140545029076e17, 1e23, 2e-3, -1e16, 9007199254740993.0]
    values += [draw.uniform(-1, 1) * 10 ** draw.uniform(-5, 20) for _ in range(20_000)]
    values += [draw.uniform(1e16, 9e18) for _ in range(10_000)]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", text.double_text("v").alias("t")).collect()
    assert [(r.v, r.t) for r in rows if r.t != _shortest(r.v)] == []
