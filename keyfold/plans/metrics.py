"""Jobs over the metric topics (``metric3`` / ``metric2``) and host readings.

A metric point is ``{"fields":{..},"name":..,"tags":{..},"timestamp":ms}``.
All jobs start from ``decoded_metrics``; ``host_ip`` and ``cluster`` are the
tags of that name and ``kind`` is the name trimmed and lower-cased.
Aggregations are plain ``groupBy`` with partial (map-side) aggregation, so a
host that sends a large share of the points does not pile up in one task;
order-dependent results use the bucketed running operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold.functions import (
    decode_metrics,
    encode_metric_json,
    java_trim,
    metric_line,
    only_decoded,
)
from keyfold.operators import rolling
from keyfold.operators.joins import join_small
from keyfold.session import fresh_dir, materialized, read_table

MESSAGE_KEY = ["topic", "partition", "offset"]
POINT = ["name", "timestamp_ms", "event_time", "fields", "tags"]
# Order of points within a host: event time, then topic, partition, offset.
POINT_ORDER = ["timestamp_ms", "topic", "partition", "offset"]


def metric_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every metric message with its decode result (``reason`` null = ok)."""
    return decode_metrics(read_table(spark, tables_dir, "metric_topic"))


def points_of(topic: DataFrame) -> DataFrame:
    """Decoded points of topic rows with ``host_ip``, ``cluster`` and ``kind``."""
    m = only_decoded(decode_metrics(topic), [*MESSAGE_KEY, "timestamp", *POINT])
    return m.select("*", F.col("tags").getItem("host_ip").alias("host_ip"),
                    F.col("tags").getItem("cluster").alias("cluster"),
                    F.lower(java_trim("name")).alias("kind"))


def decoded_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded points with ``host_ip``, ``cluster`` and ``kind`` added."""
    return points_of(read_table(spark, tables_dir, "metric_topic"))


def decode_metric_messages(spark: SparkSession, tables_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Decoded points; undecodable messages are set aside with their topic,
    partition, offset, text and reason.

    Every message is decoded once and written to one folder partitioned by
    status: ``status=rejected`` is the set-aside folder and the result is a
    read of ``status=ok`` (partition pruning skips the rest).
    """
    path = out_dir or fresh_dir(spark, "metric-points")
    messages = metric_messages(spark, tables_dir)
    rejected = F.col("reason").isNotNull()
    (messages.select(*MESSAGE_KEY, *POINT, F.when(rejected, F.col("text")).alias("text"), "reason",
                     F.when(rejected, F.lit("rejected")).otherwise(F.lit("ok")).alias("status"))
     .write.partitionBy("status").parquet(path))
    return spark.read.parquet(path).where(F.col("status") == "ok").select(*MESSAGE_KEY, *POINT)


def rejected_metric_messages(spark: SparkSession, points_dir: str) -> DataFrame:
    """The set-aside messages of a ``decode_metric_messages`` output folder."""
    return (spark.read.parquet(points_dir).where(F.col("status") == "rejected")
            .select(*MESSAGE_KEY, "text", "reason"))


def render_metric_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decoded_metrics(spark, tables_dir).select(*MESSAGE_KEY, metric_line().alias("line"))


def explode_fields(points: DataFrame) -> DataFrame:
    """One row per entry of the ``fields`` map (none for a null/empty map)."""
    return points.select("*", F.explode("fields").alias("field", "value"))


def explode_metric_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (explode_fields(decoded_metrics(spark, tables_dir))
            .select(*MESSAGE_KEY, "name", "timestamp_ms", "host_ip", "field", "value"))


def wide_to_points(samples: DataFrame) -> DataFrame:
    """Wide memory readings -> metric points (null readings/tags left out).

    An unstamped reading takes the job's run time.
    """
    def entries(pairs):
        arr = F.array(*[F.struct(F.lit(k).alias("key"), F.col(c).alias("value")) for k, c in pairs])
        return F.map_from_entries(F.filter(arr, lambda e: e["value"].isNotNull()))

    fields = entries([("init", "mem_init"), ("max", "mem_max"), ("used", "mem_used"),
                      ("used_percent", "mem_used_percent")])
    tags = entries([("cluster", "cluster"), ("host_ip", "host_ip")])
    ts = F.coalesce(F.unix_millis("collected_at"), F.unix_millis(F.current_timestamp()))
    return samples.select("sample_id", F.lit("mem").alias("name"), ts.alias("timestamp_ms"),
                          fields.alias("fields"), tags.alias("tags"))


def metric_points_from_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wide_to_points(read_table(spark, tables_dir, "host_samples"))


def encode_wide_points(points: DataFrame) -> DataFrame:
    """Points -> (sample_id, key, value) metric messages with a null key."""
    return points.select("sample_id", F.lit(None).cast("binary").alias("key"),
                         F.encode(encode_metric_json(), "UTF-8").alias("value"))


def hot_hosts_top_k(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` hosts with the most points and their share of all points.

    Points are counted per host once (a partial aggregate, one row per
    host); that small result is checkpointed and both the top ``k`` (a
    per-partition top-k merge) and the grand total are read from it.
    """
    from keyfold.operators.joins import checked_small
    per_host = (decoded_metrics(spark, tables_dir).where(F.col("host_ip").isNotNull())
                .groupBy("host_ip").agg(F.count(F.lit(1)).alias("points")))
    per_host, _ = checked_small(per_host)
    top = per_host.orderBy(F.col("points").desc(), F.col("host_ip").asc()).limit(k)
    total = per_host.agg(F.sum("points").alias("_all")).withColumn("_one", F.lit(1))
    ranked = top.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
    w = Window.partitionBy("_one").orderBy(F.col("points").desc(), F.col("host_ip").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "host_ip", "points",
                         (F.col("points") / F.col("_all")).alias("share"))


def approx_distinct_hosts_per_cluster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct hosts per cluster by HyperLogLog++ (1% relative error)."""
    return (decoded_metrics(spark, tables_dir).where(F.col("cluster").isNotNull())
            .groupBy("cluster")
            .agg(F.approx_count_distinct("host_ip", rsd=0.01).alias("hosts_estimate"),
                 F.count(F.lit(1)).alias("points")))


# Rank accuracy of the percentile sketches: error at most n / 10000.
PERCENTILE_ACCURACY = 10000


def approx_field_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    values = explode_fields(decoded_metrics(spark, tables_dir)).where(F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.5, 0.95, 0.99], PERCENTILE_ACCURACY)
    return (values.groupBy("kind", "field")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("kind", "field", "n", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99")))


def memory_alerts(spark: SparkSession, tables_dir: str, threshold: float = 90.0) -> DataFrame:
    used = F.col("fields").getItem("used_percent")
    return (decoded_metrics(spark, tables_dir)
            .where((F.col("kind") == "mem") & used.isNotNull() & (used >= F.lit(threshold)))
            .select(*MESSAGE_KEY, "host_ip", "cluster", "event_time", used.alias("used_percent")))


def incidents(points: DataFrame, threshold: float = 90.0) -> DataFrame:
    """One row per host and unbroken run of readings at or above ``threshold``.

    ``points`` has host_ip, event_time and value.  A run and the low reading that
    ends it have equally many low readings before them, which makes them one group.
    """
    readings = points.groupBy("host_ip", "event_time").agg(F.max("value").alias("value"))
    high = F.col("value") >= threshold
    lows = rolling.Running("_lows", "sum", F.when(high, 0).otherwise(1).cast("bigint"), exclusive=True)
    steps = rolling.running(readings, ["host_ip"], ["event_time"], [lows])
    time = F.when(high, F.col("event_time"))
    peak = F.max(F.when(high, F.struct("value", (-F.unix_micros("event_time")).alias("back"), "event_time")))
    return (steps.groupBy("host_ip", F.coalesce("_lows", F.lit(0)).alias("_run"))
            .agg(F.min(time).alias("started_at"), F.max(time).alias("last_high_at"),
                 F.min(F.when(~high, F.col("event_time"))).alias("ended_at"), F.count(time).alias("readings"), peak.alias("_peak"))
            .where("readings > 0")
            .select("host_ip", "started_at", "last_high_at", "ended_at", "readings",
                    F.col("_peak.value").alias("peak_percent"), F.col("_peak.event_time").alias("peak_at")))


def _used_percent(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    return (decoded_metrics(spark, tables_dir).withColumn("value", F.col("fields").getItem("used_percent"))
            .where((F.col("kind") == kind) & F.col("host_ip").isNotNull() & F.col("value").isNotNull()))


def memory_incidents(spark: SparkSession, tables_dir: str, threshold: float = 90.0) -> DataFrame:
    """Periods in which a host's memory use stayed high."""
    return incidents(_used_percent(spark, tables_dir, "mem"), threshold)


def fill_forecast(points: DataFrame) -> DataFrame:
    """Least-squares trend of ``value`` (percent used) per host and path, and the days
    from the last point until it reaches 100.  A trend needs two different times."""
    day = F.unix_micros("event_time") / 86_400e6
    trend = (points.groupBy("host_ip", "path")
             .agg(F.count("*").alias("points"), F.regr_slope("value", day).alias("_slope"), F.avg(day).alias("_day"),
                  F.avg("value").alias("_mean"), F.min("value").alias("_least"), F.max("value").alias("_most"),
                  F.min("event_time").alias("_first"), F.max("event_time").alias("last_time"))
             .where(F.col("_first") < F.col("last_time")))
    flat = F.col("_least") == F.col("_most")
    last = F.unix_micros("last_time") / 86_400e6
    fitted = trend.withColumn("slope_per_day", F.when(flat, 0.0).otherwise(F.col("_slope"))).withColumn(
        "level", F.when(flat, F.col("_least")).otherwise(F.col("_mean") + F.col("_slope") * (last - F.col("_day"))))
    days = F.when(F.col("level") >= 100, 0.0).when(F.col("slope_per_day") > 0.001, (100 - F.col("level")) / F.col("slope_per_day"))
    return fitted.select("host_ip", "path", "points", "slope_per_day", "last_time", "level", days.alias("days_to_full"))


def disk_full_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In how many days each disk is full.  Points whose event time is over a day from
    their arrival are in another unit or wrong, and are left out."""
    points = _used_percent(spark, tables_dir, "disk").withColumn("path", F.col("tags").getItem("path"))
    apart = F.abs(F.unix_micros("timestamp") - F.unix_micros("event_time"))
    return fill_forecast(points.where(F.col("path").isNotNull() & (apart <= 86_400_000_000)))


def metric_tag_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    tags = (decoded_metrics(spark, tables_dir).where(F.col("tags").isNotNull())
            .select(F.explode("tags").alias("tag", "value")))
    return (tags.groupBy("tag")
            .agg(F.count(F.lit(1)).alias("points"), F.countDistinct("value").alias("distinct_values"),
                 F.max(F.length("value")).cast("int").alias("max_length")))


def metric_last_value_per_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = (explode_fields(decoded_metrics(spark, tables_dir))
            .where(F.col("host_ip").isNotNull() & F.col("value").isNotNull()))
    order = F.struct("timestamp_ms", "timestamp", "topic", "partition", "offset")
    last = F.max_by(F.struct("value", "timestamp_ms"), order)
    return (rows.groupBy("host_ip", "kind", "field")
            .agg(last.alias("_last"), F.count(F.lit(1)).alias("points"))
            .select("host_ip", "kind", "field", F.col("_last.value").alias("value"),
                    F.col("_last.timestamp_ms").alias("timestamp_ms"), "points"))


def host_reporting_gaps(spark: SparkSession, tables_dir: str, gap_minutes: int = 15) -> DataFrame:
    """Silences longer than ``gap_minutes`` between a host's distinct times."""
    times = materialized(decoded_metrics(spark, tables_dir).where(F.col("host_ip").isNotNull())
                         .select("host_ip", "event_time").distinct(), "host-times")
    prev = rolling.Running("gap_start", "max", F.col("event_time"), exclusive=True)
    out = rolling.running(times, ["host_ip"], ["event_time"], [prev])
    seconds = (F.unix_micros("event_time") - F.unix_micros("gap_start")) / F.lit(1e6)
    return (out.where(F.col("gap_start").isNotNull() & (seconds > F.lit(gap_minutes * 60.0)))
            .select("host_ip", "gap_start", F.col("event_time").alias("gap_end"),
                    seconds.alias("gap_seconds")))


def cluster_memory_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    used = F.col("fields").getItem("used_percent")
    mem = decoded_metrics(spark, tables_dir).where((F.col("kind") == "mem") & F.col("cluster").isNotNull())
    return (mem.groupBy("cluster", F.window("event_time", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("points"), F.countDistinct("host_ip").alias("hosts"),
                 F.avg(used).alias("mean_used_percent"), F.max(used).alias("max_used_percent"))
            .select("cluster", F.col("w.start").alias("window_start"), "points", "hosts",
                    "mean_used_percent", "max_used_percent"))


def metric_anomaly_zscore(spark: SparkSession, tables_dir: str,
                          cutoff: str = "2026-03-07 00:00:00", min_points: int = 10,
                          threshold: float = 3.0) -> DataFrame:
    """Score memory points after ``cutoff`` (UTC) against each host's mean and
    sample deviation before it."""
    used = F.col("fields").getItem("used_percent")
    cut = F.to_timestamp(F.lit(cutoff + "+00:00"), "yyyy-MM-dd HH:mm:ssXXX")
    mem = (decoded_metrics(spark, tables_dir)
           .where((F.col("kind") == "mem") & F.col("host_ip").isNotNull() & used.isNotNull())
           .select(*MESSAGE_KEY, "host_ip", "event_time", used.alias("used_percent")))
    train = (mem.where(F.col("event_time") < cut).groupBy("host_ip")
             .agg(F.count(F.lit(1)).alias("_n"), F.avg("used_percent").alias("_mean"),
                  F.stddev_samp("used_percent").alias("_sd")))
    scored = join_small(mem.where(F.col("event_time") >= cut), train, "host_ip", "left")
    z = F.when((F.col("_n") >= min_points) & (F.col("_sd") != 0),
               (F.col("used_percent") - F.col("_mean")) / F.col("_sd"))
    return scored.select(*MESSAGE_KEY, "host_ip", "event_time", "used_percent", z.alias("z"),
                         F.coalesce(F.abs(z) > F.lit(threshold), F.lit(False)).alias("anomaly"))


def approx_delivery_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    delay = F.unix_millis("timestamp") - F.col("timestamp_ms")
    q = F.percentile_approx("delay_ms", [0.5, 0.99], PERCENTILE_ACCURACY)
    return (decoded_metrics(spark, tables_dir).where(F.col("cluster").isNotNull())
            .withColumn("delay_ms", delay)
            .groupBy("topic", "cluster")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"), F.max("delay_ms").alias("max_ms"))
            .select("topic", "cluster", "n", F.col("_q")[0].alias("p50_ms"),
                    F.col("_q")[1].alias("p99_ms"), "max_ms"))


def dedupe_metric_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One point per (host_ip, name, timestamp_ms, tags); the first received
    wins and ``copies`` counts the group."""
    points = decoded_metrics(spark, tables_dir).withColumn(
        "_tags", F.array_sort(F.map_entries("tags")))
    first = F.min_by(F.struct(*MESSAGE_KEY, "fields"),
                     F.struct("timestamp", "topic", "partition", "offset"))
    return (points.groupBy("host_ip", "name", "timestamp_ms", "_tags")
            .agg(first.alias("_f"), F.count(F.lit(1)).alias("copies"))
            .select(*[F.col(f"_f.{c}").alias(c) for c in MESSAGE_KEY], "host_ip", "name",
                    "timestamp_ms", F.col("_f.fields").alias("fields"), "copies"))


def late_points(points: DataFrame, allowed_minutes: int = 10) -> DataFrame:
    """Points more than ``allowed_minutes`` behind the largest event time seen
    at smaller offsets of their partition."""
    seen = rolling.Running("seen", "max", F.col("event_time"), exclusive=True)
    out = rolling.running(points, ["topic", "partition"], ["offset"], [seen])
    lateness = (F.unix_micros("seen") - F.unix_micros("event_time")) / F.lit(1000)
    return (out.where(F.col("seen").isNotNull() &
                      (F.col("event_time") < F.col("seen") - F.expr(f"INTERVAL {allowed_minutes} MINUTES")))
            .select(*MESSAGE_KEY, "host_ip", "name", "event_time", "seen",
                    F.floor(lateness).cast("bigint").alias("lateness_ms")))


def metric_late_points(spark: SparkSession, tables_dir: str, side_dir: str | None = None) -> DataFrame:
    """Late points, written to a side folder and read back."""
    path = side_dir or fresh_dir(spark, "metric-late-points")
    points = decoded_metrics(spark, tables_dir).select(*MESSAGE_KEY, "host_ip", "name", "event_time")
    late_points(materialized(points, "metric-times")).write.parquet(path)
    return spark.read.parquet(path)


def metric_window_stats(spark: SparkSession, tables_dir: str, size: str = "1 minute") -> DataFrame:
    rows = explode_fields(decoded_metrics(spark, tables_dir)).where(F.col("host_ip").isNotNull())
    return window_stats(rows, size)


def window_stats(rows: DataFrame, size: str) -> DataFrame:
    """Per host, kind, field and tumbling window: count, min, max and mean."""
    return (rows.groupBy("host_ip", "kind", "field", F.window("event_time", size).alias("w"))
            .agg(F.count("value").alias("n"), F.min("value").alias("min_value"),
                 F.max("value").alias("max_value"), F.avg("value").alias("mean_value"))
            .select("host_ip", "kind", "field", F.col("w.start").alias("window_start"), "n",
                    "min_value", "max_value", "mean_value"))


def metric_running_max_by_host(spark: SparkSession, tables_dir: str,
                               bucket_rows: int = rolling.DEFAULT_BUCKET_ROWS) -> DataFrame:
    rows = (explode_fields(decoded_metrics(spark, tables_dir)).where(F.col("host_ip").isNotNull())
            .select(*MESSAGE_KEY, "timestamp_ms", "host_ip", "name", "field", "value"))
    out = rolling.running(materialized(rows, "host-measurements"), ["host_ip", "name", "field"], POINT_ORDER, [
        rolling.Running("running_max", "max", F.col("value")),
        rolling.Running("running_count", "sum", F.when(F.col("value").isNotNull(), 1).otherwise(0)
                        .cast("bigint")),
    ], bucket_rows=bucket_rows)
    return out.select(*MESSAGE_KEY, "field", "host_ip", "name", "value", "running_max",
                      "running_count")


def metric_max_by_point(spark: SparkSession, tables_dir: str,
                        bucket_rows: int = rolling.DEFAULT_BUCKET_ROWS) -> DataFrame:
    memory = (decoded_metrics(spark, tables_dir).where((F.col("kind") == "mem") & F.col("host_ip").isNotNull())
              .select(*MESSAGE_KEY, "timestamp_ms", "host_ip", F.col("fields").getItem("used_percent").alias("used_percent")))
    held = rolling.max_by_row(F.col("used_percent"), POINT_ORDER,
                              ["topic", "partition", "offset", "used_percent"])
    out = rolling.running(materialized(memory, "memory-points"), ["host_ip"], POINT_ORDER,
                          [rolling.Running("_held", "min", held)], bucket_rows=bucket_rows)
    return out.select(*MESSAGE_KEY, "host_ip", F.col("_held.topic").alias("held_topic"),
                      F.col("_held.partition").alias("held_partition"),
                      F.col("_held.offset").alias("held_offset"),
                      F.col("_held.used_percent").alias("held_used_percent"))


def rolling_count_by_host(spark: SparkSession, tables_dir: str,
                          bucket_rows: int = rolling.DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Running point count per host and over all hosts, in one global order."""
    points = (decoded_metrics(spark, tables_dir).where(F.col("host_ip").isNotNull())
              .select(*MESSAGE_KEY, "host_ip", "timestamp_ms"))
    out = rolling.running_counts(materialized(points, "host-points"), ["host_ip"], POINT_ORDER, "host_points",
                                 "all_points", bucket_rows=bucket_rows)
    return out.select(*MESSAGE_KEY, "host_ip", "host_points", "all_points")


def window_join(left: DataFrame, right: DataFrame, size: str = "10 seconds") -> DataFrame:
    """Pair CPU (left) and memory (right) points of one host in one window."""
    def side(df, prefix, value_field, value_name):
        return df.select(
            F.col("host_ip"), F.window("event_time", size).getField("start").alias("window_start"),
            F.col("topic").alias(f"{prefix}_topic"), F.col("partition").alias(f"{prefix}_partition"),
            F.col("offset").alias(f"{prefix}_offset"),
            F.col("fields").getItem(value_field).alias(value_name))
    l = side(left, "cpu", "usage_user", "usage_user")
    r = side(right, "mem", "used_percent", "used_percent")
    return (l.join(r, ["host_ip", "window_start"])
            .select("host_ip", "window_start", "cpu_topic", "cpu_partition", "cpu_offset",
                    "mem_topic", "mem_partition", "mem_offset", "usage_user", "used_percent"))


def window_join_cpu_mem(spark: SparkSession, tables_dir: str) -> DataFrame:
    points = (decoded_metrics(spark, tables_dir).where(F.col("host_ip").isNotNull() & F.col("kind").isin("cpu", "mem"))
              .select(*MESSAGE_KEY, "event_time", "host_ip", "kind", "fields"))
    points = materialized(points, "cpu-and-memory-points")
    return window_join(points.where(F.col("kind") == "cpu"), points.where(F.col("kind") == "mem"))


def metric_field_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which measurement fields each metric kind carries, and how often.

    One row per kind and field: the points carrying the field, the share of
    the kind's points that do, how many of those values are null, and the
    first and last event time the field was seen.  A field that appears on
    only part of a kind's points, or only lately, shows schema drift between
    producer versions.

    One aggregation does it all: every point also contributes a marker
    entry (a null field name, which no map key can be), so the same
    grouping counts each kind's points.  The small result is checkpointed
    and split into field rows and kind totals.
    """
    from keyfold.operators.joins import checked_small
    points = decoded_metrics(spark, tables_dir).where(F.col("fields").isNotNull())
    marker = F.array(F.struct(F.lit(None).cast("string").alias("key"),
                              F.lit(None).cast("double").alias("value")))
    entries = points.select("kind", "event_time",
                            F.inline(F.concat(F.map_entries("fields"), marker)))
    counted = (entries.groupBy("kind", F.col("key").alias("field"))
               .agg(F.count(F.lit(1)).alias("points"),
                    F.sum(F.when(F.col("value").isNull(), 1).otherwise(0)).cast("bigint")
                    .alias("_nulls"),
                    F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen")))
    counted, _ = checked_small(counted)
    per_kind = (counted.where(F.col("field").isNull())
                .select(F.col("kind").alias("_kind"), F.col("points").alias("_kind_points")))
    fields = counted.where(F.col("field").isNotNull())
    return (fields.join(F.broadcast(per_kind), fields["kind"].eqNullSafe(per_kind["_kind"]))
            .select("kind", "field", "points",
                    (F.col("points") / F.col("_kind_points")).alias("share_of_kind"),
                    F.col("_nulls").alias("null_values"), "first_seen", "last_seen"))


def host_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per reporting host: its points, the metric kinds, clusters and
    topics it reported under (sorted, distinct), and the first and last event
    time seen.

    A host that reports under two clusters, misses a kind the others send,
    or whose last point is old stands out here.  The lists hold distinct
    labels (a handful per host), gathered with partial aggregation.
    """
    points = decoded_metrics(spark, tables_dir).where(F.col("host_ip").isNotNull())
    return (points.groupBy("host_ip")
            .agg(F.count(F.lit(1)).alias("points"),
                 F.array_sort(F.collect_set("kind")).alias("kinds"),
                 F.array_sort(F.collect_set("cluster")).alias("clusters"),
                 F.array_sort(F.collect_set("topic")).alias("topics"),
                 F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen")))
