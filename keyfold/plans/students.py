"""Jobs over the student topic and the relational student tables.

The student topic carries JSON records ``{"age":..,"id":..,"name":..,
"password":..}``.  Every job starts from the same decode step
(``keyfold.functions.decode_students``), keyed by
``(topic, partition, offset)``; rows that do not decode are set aside with a
reason instead of becoming rows of zeros.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold.functions import (
    decode_students,
    encode_student_json,
    java_trim,
    only_decoded,
    only_rejected,
    student_line,
)
from keyfold.operators import rolling, transforms
from keyfold.session import DELTA_TEXTS, fresh_dir, materialized, read_table, session_with, work_dir

MESSAGE_KEY = ["topic", "partition", "offset"]
STUDENT = ["id", "name", "password", "age"]
# Arrival order within a key: producer time, then partition, then offset.
ARRIVAL = ["timestamp", "partition", "offset"]


def student_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every student message with its decode result (``reason`` null = ok)."""
    return decode_students(read_table(spark, tables_dir, "student_topic"))


def decoded_students(spark: SparkSession, tables_dir: str, with_time: bool = False) -> DataFrame:
    """The typed student rows of the topic, one per decodable message."""
    cols = MESSAGE_KEY + (["timestamp"] if with_time else []) + STUDENT
    return only_decoded(student_messages(spark, tables_dir), cols)


def decode_student_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of every decodable student message."""
    return decoded_students(spark, tables_dir)


def require_decoded(messages: DataFrame) -> DataFrame:
    """Fail the job on the first message that does not decode.

    The check is a filter, so it cannot be pruned away; the error names the
    message.  A failing job commits no output files.
    """
    bad = F.col("reason").isNotNull()
    message = F.concat(F.lit("undecodable message at topic="), F.col("topic"),
                       F.lit(" partition="), F.col("partition").cast("string"),
                       F.lit(" offset="), F.col("offset").cast("string"),
                       F.lit(": "), F.col("reason"))
    return messages.where(F.when(bad, F.raise_error(message).cast("boolean")).otherwise(F.lit(True)))


def decode_student_messages_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``decode_student_messages`` but any undecodable message fails the job."""
    return require_decoded(student_messages(spark, tables_dir)).select(*MESSAGE_KEY, *STUDENT)


def bad_student_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return only_rejected(student_messages(spark, tables_dir), [*MESSAGE_KEY, "text", "reason"])


def quarantine_bad_student_messages(spark: SparkSession, tables_dir: str,
                                    quarantine_dir: str | None = None) -> DataFrame:
    """Write undecodable messages with their reason to a quarantine folder
    and return what was written."""
    path = quarantine_dir or fresh_dir(spark, "student-quarantine")
    bad_student_messages(spark, tables_dir).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def student_message_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded and rejected message counts per partition and status."""
    status = F.coalesce(F.col("reason"), F.lit("ok"))
    return (student_messages(spark, tables_dir)
            .groupBy("partition", status.alias("status"))
            .agg(F.count(F.lit(1)).alias("messages")))


def _int32_or_fail(c: str):
    col = F.col(c)
    out_of_range = (col < F.lit(-(1 << 31))) | (col > F.lit((1 << 31) - 1))
    return (F.when(out_of_range, F.raise_error(
        F.concat(F.lit(f"{c} outside 32 bits: "), col.cast("string"))))
        .otherwise(F.coalesce(col, F.lit(0)).cast("int")))


def normalize_students(table: DataFrame) -> DataFrame:
    """Relational rows -> four typed, trimmed columns.

    Integers outside 32 bits fail the job; null integers read as 0.  Names
    and passwords lose characters up to U+0020 at both ends; nulls stay.
    """
    return table.select(_int32_or_fail("id").alias("id"),
                        java_trim("name").alias("name"),
                        java_trim("password").alias("password"),
                        _int32_or_fail("age").alias("age"))


def normalize_student_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize_students(read_table(spark, tables_dir, "student_table"))


def print_student_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Normalized table rows with their ``Student{...}`` line; the lines are
    written to a text folder."""
    rows = normalize_student_table(spark, tables_dir).withColumn("line", student_line())
    path = out_dir or fresh_dir(spark, "student-table-lines")
    rows.write.parquet(path)
    written = spark.read.parquet(path)
    written.select("line").write.text(path + "-text")
    return written


def render_student_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decoded_students(spark, tables_dir).select(*MESSAGE_KEY, student_line().alias("line"))


def encode_students_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decoded_students(spark, tables_dir).select(*MESSAGE_KEY,
                                                      encode_student_json().alias("json"))


def map_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transforms.map_rows(decoded_students(spark, tables_dir))


def flat_map_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transforms.flat_map_rows(decoded_students(spark, tables_dir))


def flat_map_even_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transforms.flat_map_rows(decoded_students(spark, tables_dir), transforms.keep_even_ids)


def filter_positive_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transforms.filter_rows(decoded_students(spark, tables_dir), F.col("id") > 0)


def transform_students(df: DataFrame) -> DataFrame:
    """The map -> flat map -> filter chain: copy, emit once, keep id > 0."""
    return transforms.transform_chain(df, [
        transforms.map_rows,
        transforms.flat_map_rows,
        lambda d: transforms.filter_rows(d, F.col("id") > 0),
    ])


def student_transform_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transform_students(decoded_students(spark, tables_dir))


def student_age_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (decoded_students(spark, tables_dir)
            .groupBy(F.col("age").alias("key_age"))
            .agg(F.count(F.lit(1)).alias("messages"), F.countDistinct("id").alias("students")))


def latest_student_per_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per student id; the last message wins, and a null
    name or password does not overwrite an earlier value."""
    rows = decoded_students(spark, tables_dir, with_time=True).where(F.col("id") > 0)
    order = F.struct(*[F.col(c) for c in ARRIVAL])

    def last_non_null(c):
        return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order))

    last = F.max_by(F.struct("age", "partition", "offset", "timestamp"), order)
    return (rows.groupBy("id")
            .agg(last_non_null("name").alias("name"), last_non_null("password").alias("password"),
                 last.alias("_last"), F.count(F.lit(1)).alias("messages"))
            .select("id", "name", "password", F.col("_last.age").alias("age"), "messages",
                    F.col("_last.partition").alias("last_partition"),
                    F.col("_last.offset").alias("last_offset"),
                    F.col("_last.timestamp").alias("last_timestamp")))


def reconcile_table_and_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids present in only one of the relational table and the topic."""
    table = (read_table(spark, tables_dir, "student_table").where(F.col("id").isNotNull())
             .groupBy(F.col("id").cast("bigint").alias("id"))
             .agg(F.count(F.lit(1)).alias("table_rows")))
    topic = (decoded_students(spark, tables_dir).where(F.col("id") > 0)
             .groupBy(F.col("id").cast("bigint").alias("id"))
             .agg(F.count(F.lit(1)).alias("messages")))
    both = table.join(topic, "id", "full_outer")
    return (both.where(F.col("table_rows").isNull() | F.col("messages").isNull())
            .select("id",
                    F.when(F.col("messages").isNull(), F.lit("table_only"))
                    .otherwise(F.lit("topic_only")).alias("side"),
                    F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"),
                    F.coalesce("table_rows", F.lit(0)).cast("bigint").alias("table_rows")))


def find_sink_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows repeated in the append target (nulls compare equal)."""
    sink = read_table(spark, tables_dir, "student_sink")
    return (sink.groupBy(F.col("id").cast("int").alias("id"), "name", "password",
                         F.col("age").cast("int").alias("age"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


# ---------------------------------------------------------------------------
# Running aggregates keyed by the decoded age.
# ---------------------------------------------------------------------------

_ROLL_OUT = ["topic", "partition", "offset", "key_age", "seq"]

# Writes text of many megabytes a row.
LONG_LINES = {"compression": "zstd", "parquet.enable.dictionary": "false", "parquet.page.size": str(32 << 20),
              "parquet.page.size.row.check.min": "4"}


def _keyed(spark: SparkSession, tables_dir: str, session: SparkSession | None = None) -> DataFrame:
    """Decoded students with their age as key, decoded once and stored: the running
    operators read them for the bucket sizes, the totals and the rows."""
    rows = decoded_students(spark, tables_dir, with_time=True).withColumn("key_age", F.col("age"))
    return materialized(rows, "keyed-students", session)


def rolling_reduce_students(spark: SparkSession, tables_dir: str,
                            bucket_rows: int = rolling.DEFAULT_BUCKET_ROWS,
                            lines_dir: str | None = None) -> DataFrame:
    """The running student reduce per age key, one output row per message.

    Every output row is also printed as a whole ``Student{...}`` line to ``lines_dir``.
    """
    rows = _keyed(spark, tables_dir)
    reduced = rolling.running_texts(rows, ["key_age"], ARRIVAL, bucket_rows=bucket_rows)
    # The text of a key grows with the square of its rows, but each line repeats the one
    # before, which zstd finds over long distances.  Pages end by size, as a hundred
    # lines, the usual least, can be too much for memory.
    (reduced.read(in_order=True).select(student_line().alias("line")).write.options(**LONG_LINES)
     .parquet(lines_dir or fresh_dir(spark, "rolling-reduce-lines")))
    return reduced.read().select(*_ROLL_OUT, *STUDENT)


def _first_fields(fields):
    return rolling.Running("_first", "min", rolling.first_row(ARRIVAL, fields))


def _rolling_with_first(spark, tables_dir, agg: rolling.Running, value_field: str,
                        bucket_rows: int):
    others = [f for f in STUDENT if f != value_field]
    rows = _keyed(spark, tables_dir)
    out = rolling.running(rows, ["key_age"], ARRIVAL, [agg, _first_fields(others)],
                          bucket_rows=bucket_rows)
    cols = {f: F.col(f"_first.{f}") for f in others}
    cols[value_field] = F.col(agg.name)
    return out.select(*_ROLL_OUT, *[cols[f].alias(f) for f in STUDENT])


def rolling_sum_age(spark: SparkSession, tables_dir: str,
                    bucket_rows: int = rolling.DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Running sum of age (wrapped to 32 bits); other fields of the first row."""
    from keyfold.functions import wrap_int32
    out = _rolling_with_first(spark, tables_dir,
                              rolling.Running("_sum", "sum", F.col("age").cast("bigint")),
                              "age", bucket_rows)
    return out.withColumn("age", wrap_int32(F.col("age")))


def rolling_min_id(spark: SparkSession, tables_dir: str,
                   bucket_rows: int = rolling.DEFAULT_BUCKET_ROWS) -> DataFrame:
    return _rolling_with_first(spark, tables_dir, rolling.Running("_min", "min", F.col("id")),
                               "id", bucket_rows)


def rolling_max_id(spark: SparkSession, tables_dir: str,
                   bucket_rows: int = rolling.DEFAULT_BUCKET_ROWS) -> DataFrame:
    return _rolling_with_first(spark, tables_dir, rolling.Running("_max", "max", F.col("id")),
                               "id", bucket_rows)


_HELD = ["partition", "offset", *STUDENT]


def _rolling_held(spark, tables_dir, held_expr, bucket_rows):
    rows = _keyed(spark, tables_dir)
    out = rolling.running(rows, ["key_age"], ARRIVAL, [rolling.Running("_held", "min", held_expr)],
                          bucket_rows=bucket_rows)
    return out.select(*_ROLL_OUT, F.col("_held.partition").alias("held_partition"),
                      F.col("_held.offset").alias("held_offset"),
                      *[F.col(f"_held.{f}").alias(f) for f in STUDENT])


def rolling_min_by_id(spark: SparkSession, tables_dir: str,
                      bucket_rows: int = rolling.DEFAULT_BUCKET_ROWS) -> DataFrame:
    """The whole row with the smallest id so far (earliest on a tie)."""
    return _rolling_held(spark, tables_dir,
                         rolling.min_by_row(F.col("id"), ARRIVAL, _HELD), bucket_rows)


def rolling_max_by_id(spark: SparkSession, tables_dir: str,
                      bucket_rows: int = rolling.DEFAULT_BUCKET_ROWS) -> DataFrame:
    """The whole row with the largest id so far (earliest on a tie)."""
    return _rolling_held(spark, tables_dir,
                         rolling.max_by_row(F.col("id").cast("bigint"), ARRIVAL, _HELD), bucket_rows)


def rolling_max_by_age(spark: SparkSession, tables_dir: str,
                       bucket_rows: int = rolling.DEFAULT_BUCKET_ROWS) -> DataFrame:
    """The whole row with the largest age so far within the age key."""
    return _rolling_held(spark, tables_dir,
                         rolling.max_by_row(F.col("age").cast("bigint"), ARRIVAL, _HELD), bucket_rows)


def rolling_max_by_name(spark: SparkSession, tables_dir: str,
                        bucket_rows: int = rolling.DEFAULT_BUCKET_ROWS) -> DataFrame:
    """The whole row with the largest name so far (by code point, null smallest)."""
    rows = _keyed(spark, tables_dir)
    held = rolling.Running("_held", "max", rolling.largest_row(rows, "name", ARRIVAL, _HELD))
    out = rolling.running(rows, ["key_age"], ARRIVAL, [held], bucket_rows=bucket_rows)
    return out.select(*_ROLL_OUT, F.col("_held.partition").alias("held_partition"),
                      F.col("_held.offset").alias("held_offset"), *[F.col(f"_held.{f}").alias(f) for f in STUDENT])


ROLLING_REDUCE_SCHEMA = ("topic string, partition int, offset bigint, timestamp timestamp, "
                         "id int, name string, password string, age int, key_age int, seq bigint")


def rolling_reduce_custom(spark: SparkSession, tables_dir: str, reducer=None) -> DataFrame:
    """Running fold under a caller-supplied reducer (default: the student
    reducer), computed by a streaming per-partition fold.

    A reducer may append to a text with every row, so that the texts of a key grow with
    the square of its rows.  Rows come in the order of the fold, and the result has a session
    of its own that writes Parquet with ``DELTA_TEXTS``: files then hold about one whole
    text for every hundred rows.
    To query a temporary view of the result, use the result's ``sparkSession``.
    """
    out = rolling.rolling_reduce_custom(
        _keyed(spark, tables_dir, session_with(spark, DELTA_TEXTS)), ["key_age"], ARRIVAL, reducer or rolling.fold_students,
        STUDENT, ROLLING_REDUCE_SCHEMA)
    return out.select(*_ROLL_OUT, *STUDENT)


def student_age_changes(spark: SparkSession, tables_dir: str,
                        bucket_rows: int = rolling.DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Messages whose decoded age differs from the previous message of the
    same student id (ids above 0, arrival order), with the previous age.

    A student's age may grow by one between messages; larger steps,
    decreases and zeros show producer or data-entry faults.  The previous
    message is an exclusive running maximum over the arrival order, so a
    student with very many messages is still split over several tasks.
    """
    rows = materialized(decoded_students(spark, tables_dir, with_time=True).where(F.col("id") > 0)
                        .select("id", *MESSAGE_KEY, "timestamp", "age"), "student-ages")
    prev = rolling.Running("_prev", "max", F.struct(*ARRIVAL, "age"), exclusive=True)
    out = rolling.running(rows, ["id"], ARRIVAL, [prev], bucket_rows=bucket_rows)
    return (out.where(F.col("_prev").isNotNull() & (F.col("age") != F.col("_prev.age")))
            .select("id", *MESSAGE_KEY, "timestamp", F.col("_prev.age").alias("previous_age"),
                    "age", (F.col("age") - F.col("_prev.age")).alias("change"),
                    F.col("_prev.partition").alias("previous_partition"),
                    F.col("_prev.offset").alias("previous_offset")))


def versions_of_students(rows: DataFrame, bucket_rows: int = rolling.DEFAULT_BUCKET_ROWS) -> DataFrame:
    """One row per version of a student: a run of messages with equal name, password
    and age, where a null name or password keeps the last known one.

    A student with very many messages is split over several tasks, and versions meet
    the next one by (id, version), so no task holds all of a student.
    """
    spark = rows.sparkSession
    work_dir(spark)
    rows = rows.select("id", *ARRIVAL, "name", "password", "age").checkpoint()
    last = {c: F.when(F.col(c).isNotNull(), F.struct(*ARRIVAL, c)) for c in ("name", "password")}
    last["age"] = F.struct(*ARRIVAL, "age")
    steps = rolling.running(
        rows, ["id"], ARRIVAL,
        [rolling.Running(f"{when}_{c}", "max", x, exclusive=when == "old") for c, x in last.items() for when in ("old", "new")],
        seq="first_seq", bucket_rows=bucket_rows)
    same = [F.col(f"old_{c}.{c}").eqNullSafe(F.col(f"new_{c}.{c}")) for c in last]
    opened = (steps.where(F.col("old_age").isNull() | ~(same[0] & same[1] & same[2]))
              .select("id", "first_seq", F.col("timestamp").alias("valid_from"),
                      *[F.col(f"new_{c}.{c}").alias(c) for c in last]).checkpoint())
    versions = rolling.running(opened, ["id"], ["first_seq"], [], seq="version", bucket_rows=bucket_rows).checkpoint()
    later = versions.select("id", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"),
                            F.col("first_seq").alias("next_seq"))
    totals = rows.groupBy("id").agg(F.count("*").alias("total"))
    return (versions.join(later, ["id", "version"], "left").join(totals, "id")
            .select("id", "version", "name", "password", "age", "valid_from", "valid_to",
                    (F.coalesce("next_seq", F.col("total") + 1) - F.col("first_seq")).alias("messages")))


def student_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every student's versions of name, password and age with their valid time."""
    return versions_of_students(decoded_students(spark, tables_dir, with_time=True).where(F.col("id") > 0))


def merge_students(table: DataFrame, latest: DataFrame) -> DataFrame:
    """``table`` with the age and the non-null name and password of ``latest`` where
    the ids are equal, and a row for each student it lacks.  ``action`` tells which
    rows were inserted, updated or kept."""
    new = latest.select(F.col("id").cast("bigint").alias("_id"), *[F.col(c).alias(f"_{c}") for c in ("name", "password", "age")])
    both = table.withColumn("_stored", F.lit(True)).join(new, F.col("id") == F.col("_id"), "full_outer")
    known = F.col("_id").isNotNull()
    merged = {c: F.coalesce(f"_{c}", c) for c in ("name", "password")}
    merged["age"] = F.when(known, F.col("_age")).otherwise(F.col("age"))
    changed = ~(merged["name"].eqNullSafe(F.col("name")) & merged["password"].eqNullSafe(F.col("password"))
                & merged["age"].eqNullSafe(F.col("age")))
    return both.select(
        F.coalesce("id", "_id").alias("id"), *[c.alias(name) for name, c in merged.items()], "class_code", "created_at",
        F.when(F.col("_stored").isNull(), "inserted").when(changed, "updated").otherwise("kept").alias("action"))


def upsert_students_into_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the latest state of all students in the topic into the table, write the
    merged table to a new folder and return it."""
    path = out_dir or fresh_dir(spark, "merged-students")
    merge_students(read_table(spark, tables_dir, "student_table"), latest_student_per_id(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def missing_rows(source: DataFrame, target: DataFrame) -> DataFrame:
    """The rows that ``target`` lacks to hold each row of ``source`` at least as often.

    Equal rows are counted, never paired; a null equals a null.  A row that is missing very
    often is repeated in two steps, so no task holds a long list.
    """
    columns, step = source.columns, 1000
    counts = source.select("*", F.lit(1).alias("_n")).unionByName(target.select(*columns, F.lit(-1).alias("_n")))
    lacking = counts.groupBy(*columns).agg(F.sum("_n").alias("_n")).where("_n > 0")
    runs = lacking.withColumn("_from", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_n") - 1, F.lit(step).cast("bigint"))))
    return runs.withColumn("_copy", F.explode(F.sequence(
        F.col("_from"), F.least(F.col("_from") + step, F.col("_n")) - 1))).select(*columns)


def copy_student_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the source table's missing rows to a copy of the target, and return all of it."""
    path = fresh_dir(spark, "copied-students")
    target = read_table(spark, tables_dir, "student_sink").select(*STUDENT)
    target.write.parquet(f"{path}/added=false")
    source = normalize_student_table(spark, tables_dir).withColumn("id", F.col("id").cast("bigint"))
    missing_rows(source, target).write.parquet(f"{path}/added=true")
    schema = "id bigint, name string, password string, age int, added boolean"
    return spark.read.schema(schema).option("basePath", path).parquet(f"{path}/added=false", f"{path}/added=true")


COPY_STUDENT_TABLE_SQL = r"""
WITH source AS (
  SELECT CAST(COALESCE(id, 0) AS BIGINT) AS id,
         regexp_replace(name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name,
         regexp_replace(password, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS password,
         CAST(COALESCE(age, 0) AS INTEGER) AS age
  FROM student_table),
numbered AS (SELECT *, row_number() OVER (PARTITION BY id, name, password, age) AS n FROM source),
held AS (SELECT *, row_number() OVER (PARTITION BY id, name, password, age) AS n FROM student_sink)
SELECT id, name, password, age, false AS added FROM student_sink
UNION ALL
SELECT id, name, password, age, true FROM numbered s WHERE NOT EXISTS (
  SELECT 1 FROM held t WHERE t.id IS NOT DISTINCT FROM s.id AND t.name IS NOT DISTINCT FROM s.name
    AND t.password IS NOT DISTINCT FROM s.password AND t.age IS NOT DISTINCT FROM s.age AND t.n = s.n)
"""


def sessions_of(rows: DataFrame, idle_minutes: int = 30, bucket_rows: int = rolling.DEFAULT_BUCKET_ROWS) -> DataFrame:
    """One row per id and session, which ends where no message follows for longer than
    ``idle_minutes``.

    The time before a message is a running maximum and a session's number a running
    count, so an id with very many messages is spread over several tasks.
    """
    before = rolling.Running("_before", "max", F.col("timestamp"), exclusive=True)
    timed = rolling.running(rows, ["id"], ARRIVAL, [before], seq="_place", bucket_rows=bucket_rows)
    idle = (F.unix_micros("timestamp") - F.unix_micros("_before")) / 1e6
    opens = F.col("_before").isNull() | (idle > idle_minutes * 60)
    timed = materialized(timed.select("id", *ARRIVAL, F.when(opens, 1).otherwise(0).cast("bigint").alias("opens"),
                                      F.when(opens, idle).alias("idle")), "session-starts")
    numbered = rolling.running(timed, ["id"], ARRIVAL, [rolling.Running("session", "sum", F.col("opens"))],
                               seq="_place", bucket_rows=bucket_rows)
    return numbered.groupBy("id", "session").agg(
        F.min("timestamp").alias("started_at"), F.max("timestamp").alias("ended_at"), F.count("*").alias("messages"),
        F.max("idle").alias("idle_seconds"))


def student_sessions(spark: SparkSession, tables_dir: str, idle_minutes: int = 30) -> DataFrame:
    """Every student's messages in sessions of activity."""
    rows = decoded_students(spark, tables_dir, with_time=True).where(F.col("id") > 0).select("id", *ARRIVAL)
    return sessions_of(materialized(rows, "student-times"), idle_minutes)


def behind_earlier_polls(messages: DataFrame, minutes: int = 15) -> DataFrame:
    """Messages stamped more than ``minutes`` before the latest one that an earlier
    poll brought from the same partition."""
    part = ["topic", "partition"]
    before = Window.partitionBy(*part).orderBy("polled_at").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition and poll.
    polls = (messages.groupBy(*part, "polled_at").agg(F.max("timestamp").alias("latest"))
             .select(*part, "polled_at", F.max("latest").over(before).alias("seen")))
    return (messages.join(polls, [*part, "polled_at"])
            .where(F.col("timestamp") < F.col("seen") - F.expr(f"INTERVAL {minutes} MINUTES")))


def student_stream_late_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that a windowed stream drops when it reads one poll at a time."""
    polled = decode_students(read_table(spark, tables_dir, "student_polls"))
    late = behind_earlier_polls(only_decoded(polled, [*MESSAGE_KEY, "polled_at", "timestamp", "age"]))
    behind = F.floor((F.unix_micros("seen") - F.unix_micros("timestamp")) / 1000)
    return late.select(*MESSAGE_KEY, "polled_at", "timestamp", "seen", behind.alias("lateness_ms"),
                       F.col("age").alias("key_age"), F.window("timestamp", "10 seconds")["start"].alias("window_start"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables registered as views under their
# names) stating what some of these jobs return; the tests compare with it.
# ---------------------------------------------------------------------------

FIND_SINK_DUPLICATES_SQL = """
SELECT CAST(id AS INTEGER) AS id, name, password, CAST(age AS INTEGER) AS age,
       COUNT(*) AS occurrences
FROM student_sink GROUP BY id, name, password, age HAVING COUNT(*) > 1
"""

NORMALIZE_STUDENT_TABLE_SQL = r"""
SELECT CAST(COALESCE(id, 0) AS INTEGER) AS id,
       regexp_replace(name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name,
       regexp_replace(password, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS password,
       CAST(COALESCE(age, 0) AS INTEGER) AS age
FROM student_table
"""
