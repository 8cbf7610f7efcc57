"""Tumbling event-time windows over decoded students.

Windows are ``[start, start + size)`` aligned to the epoch.  Grouping is by
(age key, window), so even a hot age is spread over its many windows; a
single window of a single key is the largest unit any task sees.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.functions.text import low32, wrap_int32
from keyfold.operators.rolling import NAME_SEPARATOR
from keyfold.plans.students import decoded_students

SIZE = "10 seconds"


def _windowed(spark: SparkSession, tables_dir: str, size: str) -> DataFrame:
    return (decoded_students(spark, tables_dir, with_time=True)
            .withColumn("key_age", F.col("age"))
            .withColumn("w", F.window("timestamp", size)))


def window_counts(rows: DataFrame) -> DataFrame:
    """Rows per (key_age, window ``w``) with their first and last offset."""
    return (rows.groupBy("key_age", "w")
            .agg(F.count(F.lit(1)).alias("messages"), F.min("offset").alias("first_offset"),
                 F.max("offset").alias("last_offset"))
            .select("key_age", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "messages", "first_offset", "last_offset"))


def tumbling_window_counts(spark: SparkSession, tables_dir: str, size: str = SIZE) -> DataFrame:
    return window_counts(_windowed(spark, tables_dir, size))


def _arrivals(cols) -> Column:
    """The window's rows as an array of structs in arrival order."""
    return F.array_sort(F.collect_list(F.struct("timestamp", "partition", "offset", *cols)))


def window_apply_students(spark: SparkSession, tables_dir: str, size: str = SIZE) -> DataFrame:
    """Ids and names of each window's rows in arrival order."""
    rows = _windowed(spark, tables_dir, size)
    return (rows.groupBy("key_age", "w").agg(_arrivals(["id", "name"]).alias("_rows"))
            .select("key_age", F.col("w.start").alias("window_start"),
                    F.transform("_rows", lambda r: r["id"]).alias("ids"),
                    F.transform("_rows", lambda r: r["name"]).alias("names")))


def _text(c: Column) -> Column:
    return F.coalesce(c, F.lit("null"))


def fold_rows(rows: Column) -> Column:
    """The student reducer over an array of row structs, as one expression."""
    first = rows[0]
    rest = F.slice(rows, 2, F.greatest(F.size(rows) - 1, F.lit(0)))

    def step(acc, x):
        return F.struct(
            (low32(acc["id"]) + low32(x["id"])).__mul__(F.lit(2)).bitwiseAND(F.lit(0xFFFFFFFF))
            .alias("id"),
            F.concat(_text(acc["name"]), _text(x["name"]), F.lit(NAME_SEPARATOR)).alias("name"),
            F.concat(_text(acc["password"]), _text(x["password"])).alias("password"),
            (low32(acc["age"]) + low32(x["age"])).__mul__(F.lit(2)).bitwiseAND(F.lit(0xFFFFFFFF))
            .alias("age"))

    start = F.struct(low32(first["id"]).alias("id"), first["name"].alias("name"),
                     first["password"].alias("password"), low32(first["age"]).alias("age"))
    return F.aggregate(rest, start, step)


def window_reduce_students(spark: SparkSession, tables_dir: str, size: str = SIZE) -> DataFrame:
    """One reduced student per key and window, folded in arrival order."""
    rows = _windowed(spark, tables_dir, size)
    folded = (rows.groupBy("key_age", "w")
              .agg(_arrivals(["id", "name", "password", "age"]).alias("_rows"))
              .withColumn("_r", fold_rows(F.col("_rows"))))
    return folded.select("key_age", F.col("w.start").alias("window_start"),
                         wrap_int32(F.col("_r.id")).alias("id"), F.col("_r.name").alias("name"),
                         F.col("_r.password").alias("password"), wrap_int32(F.col("_r.age")).alias("age"))
