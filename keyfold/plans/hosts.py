"""Jobs that put a host's metric points in relation: with each other, with the hour, and
with the incidents of the host."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold.operators import rolling
from keyfold.plans.metrics import MESSAGE_KEY, decoded_metrics, explode_fields, incidents
from keyfold.session import materialized

# Kinds of points and their fields.
FIELDS = {
    "mem": ["init", "max", "used", "used_percent"],
    "cpu": ["usage_idle", "usage_iowait", "usage_system", "usage_user"],
    "disk": ["free", "total", "used", "used_percent"],
    "net": ["bytes_recv", "bytes_sent", "packets_recv", "packets_sent"],
    "swap": ["total", "used", "used_percent"],
    "load": ["load1", "load5", "load15"],
}
_HOUR = 3_600_000_000


def snapshots(points: DataFrame, fields: dict[str, list[str]]) -> DataFrame:
    """One wide row per host and event time, with a column ``kind_field`` for each of
    ``fields``.  Maxima make repeated points and their order irrelevant."""
    wide = [F.max(F.when(F.col("kind") == kind, F.col("fields").getItem(field))).alias(f"{kind}_{field}")
            for kind, names in fields.items() for field in names]
    return points.groupBy("host_ip", "event_time").agg(
        F.max("cluster").alias("cluster"), F.size(F.collect_set("kind")).cast("bigint").alias("kinds"), *wide)


def host_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The points that a host sent for one moment, joined into one row."""
    return snapshots(decoded_metrics(spark, tables_dir).where(F.col("host_ip").isNotNull()), FIELDS)


def _hour_from(micros: Column) -> Column:
    """The first full hour at or after a time, both in microseconds."""
    return micros + F.pmod(-micros, F.lit(_HOUR))


def memory_timeline(points: DataFrame, valid_hours: int = 24) -> DataFrame:
    """Hosts, memory used and capacity per cluster and full hour.

    A host counts with its latest point, for at most ``valid_hours``.  Its points shrink to
    one per hour first; only those rows are repeated for the hours that they cover.
    """
    time = F.unix_micros("event_time")
    last_hour = points.agg((F.max(time) - F.pmod(F.max(time), F.lit(_HOUR))).alias("last_hour"))
    latest = F.max_by(F.struct("cluster", "used", "max", time.alias("time")), F.struct("event_time", "timestamp", *MESSAGE_KEY))
    hourly = points.groupBy("host_ip", _hour_from(time).alias("hour")).agg(latest.alias("point"))
    later = F.lead("hour").over(Window.partitionBy("host_ip").orderBy("hour"))
    valid = F.col("point.time") + valid_hours * _HOUR
    until = F.least(F.coalesce(later - _HOUR, F.col("last_hour")), F.col("last_hour"), valid - F.pmod(valid, F.lit(_HOUR)))
    covered = (hourly.crossJoin(F.broadcast(last_hour)).withColumn("until", until).where("until >= hour")
               .select("point", F.explode(F.sequence("hour", "until", F.lit(_HOUR))).alias("hour")))
    sums = covered.groupBy(F.col("point.cluster").alias("cluster"), F.timestamp_micros("hour").alias("hour")).agg(
        F.count("*").alias("hosts"), F.sum("point.used").alias("used"), F.sum("point.max").alias("capacity"))
    return sums.withColumn("used_percent", F.when(F.col("capacity") != 0, 100 * F.col("used") / F.col("capacity")))


def cluster_memory_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Memory of every cluster hour by hour.  Points whose event time is over a day from
    their arrival are in another unit or wrong, and are left out."""
    apart = F.abs(F.unix_micros("timestamp") - F.unix_micros("event_time"))
    points = (decoded_metrics(spark, tables_dir).where(F.col("kind") == "mem")
              .select("host_ip", "cluster", "event_time", "timestamp", *MESSAGE_KEY,
                      *[F.col("fields").getItem(f).alias(f) for f in ("used", "max")])
              .dropna(subset=["host_ip", "cluster", "used", "max"]).where(apart <= 24 * _HOUR))
    return memory_timeline(materialized(points, "memory-points"))


def incident_context(found: DataFrame, values: DataFrame) -> DataFrame:
    """For every incident how a host's other measurements differed from usual.

    ``values`` has host_ip, event_time, kind, field and value.  Incidents of a host do not
    overlap, so the latest one begun tells whether a value lies inside; it is a running
    maximum, which stays spread when one host has a large share of the values.
    """
    none = {c: F.lit(None) for c in ("kind", "field", "value")}
    span = F.struct("started_at", "last_high_at")
    begins = found.select("host_ip", F.col("started_at").alias("event_time"), span.alias("begun"), F.lit(0).alias("after"), *[
        c.cast("double" if name == "value" else "string").alias(name) for name, c in none.items()])
    every = begins.unionByName(values.select("host_ip", "event_time", "kind", "field", "value", F.lit(1).alias("after")),
                               allowMissingColumns=True)
    placed = rolling.running(materialized(every, "incident-values"), ["host_ip"], ["event_time", "after"],
                             [rolling.Running("latest", "max", F.col("begun"))])
    inside = F.when(F.col("event_time") <= F.col("latest.last_high_at"), F.col("latest.started_at"))
    # One row per host, field and incident, and one for the values outside all incidents.
    moments = materialized(
        placed.where("after = 1").groupBy("host_ip", "kind", "field", inside.alias("started_at"))
        .agg(F.count("value").alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("deviation"),
             (F.min("value") == F.max("value")).alias("equal")), "incident-fields")
    usual = moments.where("started_at is null").select(
        "host_ip", "kind", "field", F.col("mean").alias("usual_mean"),
        F.when(F.col("n") > 1, F.when(F.col("equal"), 0.0).otherwise(F.col("deviation"))).alias("usual_deviation"), "equal")
    return (moments.where("started_at is not null").drop("equal").join(usual, ["host_ip", "kind", "field"], "left")
            .select("host_ip", "started_at", "kind", "field", F.col("n").alias("inside_values"), F.col("mean").alias("inside_mean"),
                    "usual_mean", "usual_deviation",
                    F.when(~F.col("equal"), (F.col("mean") - F.col("usual_mean")) / F.col("usual_deviation")).alias("score")))


def memory_incident_context(spark: SparkSession, tables_dir: str, threshold: float = 90.0) -> DataFrame:
    """Measurements that were unusual while a host's memory use stayed high."""
    rows = explode_fields(decoded_metrics(spark, tables_dir)).where(
        F.col("host_ip").isNotNull() & F.col("kind").isNotNull() & F.col("value").isNotNull())
    rows = materialized(rows.select("host_ip", "event_time", "kind", "field", "value"), "host-values")
    memory = rows.where((F.col("kind") == "mem") & (F.col("field") == "used_percent"))
    return incident_context(incidents(memory, threshold), rows.where(F.col("kind") != "mem"))
