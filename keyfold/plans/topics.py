"""Jobs over raw topic rows and the consumer-group offset commit log.

These work on Kafka's row shape and need no decoding: partition health,
producer-retry copies, committed positions, consumer lag and the messages a
group reads when it resumes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.functions import encode_student_json
from keyfold.operators import rolling
from keyfold.operators.joins import join_small
from keyfold.plans.metrics import encode_wide_points, metric_points_from_wide
from keyfold.plans.students import normalize_student_table
from keyfold.session import read_table
from keyfold.sinks.topic import write_topic_files

TOPIC_TABLES = ("student_topic", "metric_topic")
PARTITION = ["topic", "partition"]


def all_topic_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ["key", "value", "topic", "partition", "offset", "timestamp"]
    frames = [read_table(spark, tables_dir, t).select(*cols) for t in TOPIC_TABLES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def partition_stats(rows: DataFrame) -> DataFrame:
    """Per topic partition: counts, offset range and gaps, null and empty
    values, time range and timestamp regressions (a row stamped earlier than
    some row at a smaller offset)."""
    seen = rolling.Running("_seen", "max", F.col("timestamp"), exclusive=True)
    # Two flags stand for the message body, which is never shuffled.
    rows = rows.select("topic", "partition", "offset", "timestamp", F.col("value").isNull().alias("no_value"),
                       (F.length("value") == 0).alias("empty_value"))
    ordered = rolling.running(rows,
                              PARTITION, ["offset"], [seen], seq="_seq")
    regress = F.when(F.col("timestamp") < F.col("_seen"), 1).otherwise(0)
    return (ordered.groupBy(*PARTITION)
            .agg(F.count(F.lit(1)).alias("messages"), F.min("offset").alias("min_offset"),
                 F.max("offset").alias("max_offset"),
                 F.sum(F.when(F.col("no_value"), 1).otherwise(0)).cast("bigint").alias("null_values"),
                 F.sum(F.when(F.col("empty_value"), 1).otherwise(0)).cast("bigint").alias("empty_values"),
                 F.min("timestamp").alias("min_timestamp"), F.max("timestamp").alias("max_timestamp"),
                 F.sum(regress).cast("bigint").alias("regressions"))
            .select(*PARTITION, "messages", "min_offset", "max_offset",
                    (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages"))
                    .alias("missing_offsets"),
                    "null_values", "empty_values", "min_timestamp", "max_timestamp", "regressions"))


def topic_partition_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return partition_stats(all_topic_rows(spark, tables_dir))


def distinct_commits(commits: DataFrame) -> DataFrame:
    return commits.select("group_id", "topic", "partition", "commit_time", "committed_offset").distinct()


def commit_steps(commits: DataFrame) -> DataFrame:
    """Distinct commits with the previous commit of their group partition
    (order: commit time, then offset)."""
    order = ["commit_time", "committed_offset"]
    prev = rolling.Running("_prev", "max", F.struct("commit_time", "committed_offset"), exclusive=True)
    return rolling.running(distinct_commits(commits), ["group_id", "topic", "partition"], order,
                           [prev], seq="_seq")


def current_positions(commits: DataFrame) -> DataFrame:
    """Latest commit per group, topic and partition (largest offset on a
    time tie), with the number of distinct commits and of resets."""
    steps = commit_steps(commits)
    reset = F.when(F.col("committed_offset") < F.col("_prev.committed_offset"), 1).otherwise(0)
    last = F.max_by(F.struct("committed_offset", "commit_time"),
                    F.struct("commit_time", "committed_offset"))
    return (steps.groupBy("group_id", "topic", "partition")
            .agg(last.alias("_last"), F.count(F.lit(1)).alias("commits"),
                 F.sum(reset).cast("bigint").alias("resets"))
            .select("group_id", "topic", "partition",
                    F.col("_last.committed_offset").alias("committed_offset"),
                    F.col("_last.commit_time").alias("commit_time"), "commits", "resets"))


def latest_committed_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_positions(read_table(spark, tables_dir, "offset_commits"))


def offset_resets(spark: SparkSession, tables_dir: str) -> DataFrame:
    steps = commit_steps(read_table(spark, tables_dir, "offset_commits"))
    return (steps.where(F.col("committed_offset") < F.col("_prev.committed_offset"))
            .select("group_id", "topic", "partition", "commit_time", "committed_offset",
                    F.col("_prev.committed_offset").alias("previous_offset"),
                    F.col("_prev.commit_time").alias("previous_time"),
                    (F.col("_prev.committed_offset") - F.col("committed_offset")).alias("rewound")))


def consumer_lag(commits: DataFrame, rows: DataFrame) -> DataFrame:
    """Lag and pending messages of every group on every partition of the
    topics it commits for."""
    positions = current_positions(commits).select("group_id", "topic", "partition", "committed_offset")
    groups = commits.select("group_id", "topic").distinct()
    ends = rows.groupBy(*PARTITION).agg((F.max("offset") + 1).alias("end_offset"),
                                        F.count(F.lit(1)).alias("_rows"))
    targets = (groups.join(ends, "topic")
               .join(positions, ["group_id", "topic", "partition"], "left"))
    # The positions of all groups cut a partition into intervals.  A message is
    # counted once, in its interval; a group then sums those from its position on.
    marks = positions.groupBy(*PARTITION).agg(F.collect_set("committed_offset").alias("_marks"))
    passed = F.array_max(F.filter("_marks", lambda mark: mark <= F.col("offset")))
    intervals = (join_small(rows.select(*PARTITION, "offset"), marks, PARTITION)
                 .groupBy(*PARTITION, passed.alias("_from")).agg(F.count(F.lit(1)).alias("_messages")))
    counted = (positions.join(intervals, PARTITION).where(F.col("_from") >= F.col("committed_offset"))
               .groupBy("group_id", *PARTITION).agg(F.sum("_messages").alias("_pending")))
    out = targets.join(counted, ["group_id", *PARTITION], "left")
    return out.select("group_id", "topic", "partition", "end_offset", "committed_offset",
                      (F.col("end_offset") - F.col("committed_offset")).alias("lag"),
                      F.when(F.col("committed_offset").isNull(), F.col("_rows"))
                      .otherwise(F.coalesce("_pending", F.lit(0))).cast("bigint").alias("pending"))


def consumer_lag_by_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return consumer_lag(read_table(spark, tables_dir, "offset_commits"),
                        all_topic_rows(spark, tables_dir))


def _with_running(commits: DataFrame, rows: DataFrame, at_commit, at_row, agg: rolling.Running) -> DataFrame:
    """``commits`` with ``agg`` over the rows of their partition that come no later
    on a common number line."""
    names = [f.name for f in commits.schema.fields if f.name not in PARTITION]
    line = (rows.select(*PARTITION, at_row.alias("_at"), F.lit(0).alias("_late"), "offset", "timestamp")
            .unionByName(commits.select(*PARTITION, at_commit.alias("_at"), F.lit(1).alias("_late"),
                                        F.struct(*names).alias("_commit")), allowMissingColumns=True))
    out = rolling.running(line, PARTITION, ["_at", "_late"], [agg], seq="_seq")
    return out.where("_late = 1").select(*PARTITION, "_commit.*", agg.name)


def lag_at_commits(commits: DataFrame, rows: DataFrame) -> DataFrame:
    """For each distinct commit, how far its group trailed the partition when it was
    made, in messages and in time.

    The end of the partition is a running maximum along time.  The oldest unread
    message is a running minimum from the last offset down to the committed one; if it
    is younger than the commit, all unread ones are.
    """
    rows = rows.select(*PARTITION, "offset", "timestamp")
    ended = _with_running(distinct_commits(commits), rows, F.unix_micros("commit_time"), F.unix_micros("timestamp"),
                          rolling.Running("_last", "max", F.col("offset")))
    found = _with_running(ended, rows, -F.col("committed_offset"), -F.col("offset"),
                          rolling.Running("_oldest", "min", F.col("timestamp")))
    found = found.withColumn("oldest_unread", F.when(F.col("_oldest") <= F.col("commit_time"), F.col("_oldest")))
    end = F.col("_last") + 1
    return found.select(
        "group_id", *PARTITION, "commit_time", "committed_offset", end.alias("end_offset"),
        (end - F.col("committed_offset")).alias("lag"), "oldest_unread",
        ((F.unix_micros("commit_time") - F.unix_micros("oldest_unread")) / 1e6).alias("wait_seconds"))


def consumer_lag_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lag_at_commits(read_table(spark, tables_dir, "offset_commits"), all_topic_rows(spark, tables_dir))


def drop_redeliveries(rows: DataFrame, window_minutes: int = 10) -> DataFrame:
    """Drop producer-retry copies: a row is a copy when its partition holds,
    at a smaller offset and within ``window_minutes`` of its timestamp, a
    row with byte-equal key and value.  A null value is never a copy.

    1. Payloads seen more than once in a partition are found by a partial
       aggregate over a 64-bit hash of (topic, partition, key, value); only
       hashes, never rows, cross the network.
    2. Rows with such a hash (a small share) meet their candidates through
       an equi-join on the payload and a time bucket of the window's width,
       each row probing its own and both neighbouring buckets, with the
       exact byte and time conditions; no group of equal payloads is paired
       wholesale.
    3. The copies found are removed from all rows by an anti join on
       (topic, partition, offset) against that small set.
    """
    width = window_minutes * 60 * 1_000_000
    digest = F.xxhash64("topic", "partition", F.coalesce(F.col("key"), F.lit(b"")),
                        F.col("key").isNull(), "value")
    hashed = rows.withColumn("_h", digest)
    repeated = (hashed.where(F.col("value").isNotNull()).groupBy("_h")
                .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_h"))
    candidates = join_small(hashed.where(F.col("value").isNotNull()), repeated, "_h", "left_semi")
    micros = F.unix_micros("timestamp")
    left = candidates.select("topic", "partition", "offset", "key", "value", "_h",
                             micros.alias("_us"), F.floor(micros / F.lit(width)).alias("_b"))
    right = left.select(*[F.col(c).alias(f"r{c}") for c in ("topic", "partition", "offset", "key",
                                                           "value", "_h", "_us")],
                        F.explode(F.array(*[F.col("_b") + d for d in (-1, 0, 1)])).alias("r_b"))
    cond = ((F.col("_h") == F.col("r_h")) & (F.col("_b") == F.col("r_b")) &
            (F.col("topic") == F.col("rtopic")) & (F.col("partition") == F.col("rpartition")) &
            (F.col("value") == F.col("rvalue")) & F.col("key").eqNullSafe(F.col("rkey")) &
            (F.col("roffset") < F.col("offset")) &
            (F.abs(F.col("_us") - F.col("r_us")) <= F.lit(width)))
    copies = left.join(right, cond, "left_semi").select("topic", "partition", "offset")
    return join_small(rows, copies, ["topic", "partition", "offset"], "left_anti")


def dedupe_student_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = read_table(spark, tables_dir, "student_topic")
    return drop_redeliveries(rows).select("topic", "partition", "offset", "key", "value", "timestamp")


def resume_positions(commits: DataFrame, rows: DataFrame, group: str, topic: str) -> DataFrame:
    """Start offset of each partition of ``topic`` for ``group``: its latest
    commit when it lies within the partition's offsets (up to the end),
    otherwise the partition's end (nothing to read)."""
    bounds = (rows.where(F.col("topic") == topic).groupBy(*PARTITION)
              .agg(F.min("offset").alias("_lo"), (F.max("offset") + 1).alias("_end")))
    latest = (current_positions(commits.where((F.col("group_id") == group) & (F.col("topic") == topic)))
              .select(*PARTITION, "committed_offset"))
    pos = bounds.join(latest, PARTITION, "left")
    valid = (F.col("committed_offset").isNotNull() & (F.col("committed_offset") >= F.col("_lo")) &
             (F.col("committed_offset") <= F.col("_end")))
    return pos.select(*PARTITION, F.when(valid, F.col("committed_offset"))
                      .otherwise(F.col("_end")).alias("start_offset"))


def starting_offsets_json(positions: DataFrame) -> str:
    """Kafka ``startingOffsets`` JSON for ``positions`` (one row per
    partition, so this small table is fine to bring to the driver)."""
    import json
    spec: dict = {}
    for r in positions.collect():
        spec.setdefault(r["topic"], {})[str(r["partition"])] = int(r["start_offset"])
    return json.dumps(spec)


def resume_from_committed_offsets(spark: SparkSession, tables_dir: str,
                                  group: str = "metric-group", topic: str = "student1") -> DataFrame:
    rows = read_table(spark, tables_dir, "student_topic")
    positions = resume_positions(read_table(spark, tables_dir, "offset_commits"), rows, group, topic)
    picked = join_small(rows.where(F.col("topic") == topic), positions, PARTITION)
    return (picked.where(F.col("offset") >= F.col("start_offset"))
            .select("topic", "partition", "offset", "value", "timestamp"))


def publish_student_table_to_topic(spark: SparkSession, tables_dir: str,
                                   topic: str = "student1", out_dir: str | None = None) -> DataFrame:
    """Normalized table rows as keyless JSON messages, written to the topic."""
    messages = normalize_student_table(spark, tables_dir).select(
        F.lit(None).cast("binary").alias("key"),
        F.encode(encode_student_json(), "UTF-8").alias("value"), F.lit(topic).alias("topic"))
    return write_topic_files(spark, messages, out_dir, label="student-table-topic") \
        .select("key", "value", "topic")


def publish_host_samples_as_metrics(spark: SparkSession, tables_dir: str,
                                    topic: str = "metric3", out_dir: str | None = None) -> DataFrame:
    messages = encode_wide_points(metric_points_from_wide(spark, tables_dir)) \
        .withColumn("topic", F.lit(topic))
    return write_topic_files(spark, messages, out_dir, label="host-sample-metrics") \
        .select("sample_id", "key", "value")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables registered as views under their
# names) stating what some of these jobs return; the tests compare with it.
# ---------------------------------------------------------------------------

_DISTINCT_COMMITS = """
    SELECT DISTINCT group_id, topic, "partition", commit_time, committed_offset FROM offset_commits
"""

LATEST_COMMITTED_OFFSETS_SQL = f"""
WITH d AS ({_DISTINCT_COMMITS}),
s AS (
    SELECT *, LAG(committed_offset) OVER (
        PARTITION BY group_id, topic, "partition" ORDER BY commit_time, committed_offset) AS prev
    FROM d),
g AS (
    SELECT group_id, topic, "partition", COUNT(*) AS commits,
           CAST(SUM(CASE WHEN committed_offset < prev THEN 1 ELSE 0 END) AS BIGINT) AS resets
    FROM s GROUP BY group_id, topic, "partition"),
l AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                                     ORDER BY commit_time DESC, committed_offset DESC) AS rn
        FROM d) WHERE rn = 1)
SELECT g.group_id, g.topic, g."partition", l.committed_offset, l.commit_time, g.commits, g.resets
FROM g JOIN l ON g.group_id = l.group_id AND g.topic = l.topic AND g."partition" = l."partition"
"""

OFFSET_RESETS_SQL = f"""
WITH d AS ({_DISTINCT_COMMITS}),
s AS (
    SELECT *,
        LAG(committed_offset) OVER w AS previous_offset,
        LAG(commit_time) OVER w AS previous_time
    FROM d
    WINDOW w AS (PARTITION BY group_id, topic, "partition" ORDER BY commit_time, committed_offset))
SELECT group_id, topic, "partition", commit_time, committed_offset, previous_offset, previous_time,
       previous_offset - committed_offset AS rewound
FROM s WHERE committed_offset < previous_offset
"""

_TOPIC_ROWS = """
    SELECT key, value, topic, "partition", "offset", "timestamp" FROM student_topic
    UNION ALL
    SELECT key, value, topic, "partition", "offset", "timestamp" FROM metric_topic
"""

TOPIC_PARTITION_STATS_SQL = f"""
WITH r AS ({_TOPIC_ROWS}),
w AS (
    SELECT *, MAX("timestamp") OVER (
        PARTITION BY topic, "partition" ORDER BY "offset"
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
    FROM r)
SELECT topic, "partition", COUNT(*) AS messages, MIN("offset") AS min_offset,
       MAX("offset") AS max_offset, MAX("offset") - MIN("offset") + 1 - COUNT(*) AS missing_offsets,
       COUNT(*) FILTER (WHERE value IS NULL) AS null_values,
       COUNT(*) FILTER (WHERE octet_length(value) = 0) AS empty_values,
       MIN("timestamp") AS min_timestamp, MAX("timestamp") AS max_timestamp,
       COUNT(*) FILTER (WHERE "timestamp" < seen) AS regressions
FROM w GROUP BY topic, "partition"
"""

CONSUMER_LAG_BY_PARTITION_SQL = f"""
WITH d AS ({_DISTINCT_COMMITS}),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                                     ORDER BY commit_time DESC, committed_offset DESC) AS rn
        FROM d) WHERE rn = 1),
r AS ({_TOPIC_ROWS}),
ends AS (SELECT topic, "partition", MAX("offset") + 1 AS end_offset, COUNT(*) AS n
         FROM r GROUP BY topic, "partition"),
g AS (SELECT DISTINCT group_id, topic FROM offset_commits),
t AS (
    SELECT g.group_id, e.topic, e."partition", e.end_offset, e.n, l.committed_offset
    FROM g JOIN ends e ON g.topic = e.topic
    LEFT JOIN latest l ON l.group_id = g.group_id AND l.topic = e.topic
                      AND l."partition" = e."partition")
SELECT group_id, topic, "partition", end_offset, committed_offset,
       end_offset - committed_offset AS lag,
       CASE WHEN committed_offset IS NULL THEN n ELSE (
           SELECT COUNT(*) FROM r WHERE r.topic = t.topic AND r."partition" = t."partition"
                                    AND r."offset" >= t.committed_offset) END AS pending
FROM t
"""

DEDUPE_STUDENT_REDELIVERIES_SQL = """
SELECT a.topic, a."partition", a."offset", a.key, a.value, a."timestamp"
FROM student_topic a
WHERE a.value IS NULL OR NOT EXISTS (
    SELECT 1 FROM student_topic b
    WHERE b.topic = a.topic AND b."partition" = a."partition" AND b."offset" < a."offset"
      AND b.value = a.value AND b.key IS NOT DISTINCT FROM a.key
      AND abs(epoch_us(a."timestamp") - epoch_us(b."timestamp")) <= 600000000)
"""

RESUME_FROM_COMMITTED_OFFSETS_SQL = f"""
WITH d AS (SELECT DISTINCT group_id, topic, "partition", commit_time, committed_offset
           FROM offset_commits WHERE group_id = 'metric-group' AND topic = 'student1'),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY "partition"
                                     ORDER BY commit_time DESC, committed_offset DESC) AS rn
        FROM d) WHERE rn = 1),
b AS (SELECT "partition", MIN("offset") AS lo, MAX("offset") + 1 AS hi
      FROM student_topic WHERE topic = 'student1' GROUP BY "partition"),
p AS (SELECT b."partition",
             CASE WHEN l.committed_offset BETWEEN b.lo AND b.hi THEN l.committed_offset
                  ELSE b.hi END AS start_offset
      FROM b LEFT JOIN latest l ON l."partition" = b."partition")
SELECT s.topic, s."partition", s."offset", s.value, s."timestamp"
FROM student_topic s JOIN p ON s."partition" = p."partition"
WHERE s.topic = 'student1' AND s."offset" >= p.start_offset
"""
