"""Windowed aggregations and joins on streams, emitting closed windows only.

The watermark trails the largest event time seen in earlier micro-batches
by a caller-chosen delay.  Aggregations run in append mode, so a window is
written once, when the watermark passes its end, and its state is dropped.
The stream-stream join watermarks both sides and joins on the window, which
lets Spark evict join state once a window can no longer match.  Adaptive execution does
not split skewed joins of streams, so the join deals out busy hosts itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.plans.metrics import window_stats
from keyfold.plans.windows import window_counts


def tumbling_counts_stream(decoded: DataFrame, delay: str = "15 minutes",
                           size: str = "10 seconds") -> DataFrame:
    rows = (decoded.withWatermark("timestamp", delay)
            .withColumn("key_age", F.col("age"))
            .withColumn("w", F.window("timestamp", size)))
    return window_counts(rows)


def window_stats_stream(points: DataFrame, delay: str = "4 hours", size: str = "1 minute") -> DataFrame:
    """Window statistics of every field of decoded points that have a host.

    All points advance the watermark, also those without a host or fields.  They
    are dropped after an outer explode, since Spark would move an earlier filter
    below the watermark.
    """
    hosted = F.when(F.col("host_ip").isNotNull(), F.col("fields"))
    fields = (points.withWatermark("event_time", delay)
              .select("*", F.explode_outer(hosted).alias("field", "value")).where(F.col("field").isNotNull()))
    return window_stats(fields, size)


def window_join_stream(cpu: DataFrame, mem: DataFrame, delay: str = "4 hours",
                       size: str = "10 seconds", spread: int = 4) -> DataFrame:
    """Pairs of CPU and memory points of one host in one window.

    A live stream brings few windows at a time, so all points of a busy host would meet in
    one task.  Its CPU points are dealt to ``spread`` places instead, each of which gets all
    of its memory points, so the state holds those ``spread`` times.  A checkpoint
    belongs to one value of ``spread``.
    """
    def side(df, prefix, field, name):
        return (df.withWatermark("event_time", delay)
                .select(F.col("host_ip").alias(f"{prefix}_host"),
                        F.window("event_time", size).alias(f"{prefix}_w"),
                        F.col("topic").alias(f"{prefix}_topic"),
                        F.col("partition").alias(f"{prefix}_partition"),
                        F.col("offset").alias(f"{prefix}_offset"),
                        F.col("fields").getItem(field).alias(name)))
    dealt = F.pmod(F.xxhash64("cpu_topic", "cpu_partition", "cpu_offset"), F.lit(spread).cast("bigint"))
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(spread - 1)).cast("array<bigint>"))
    left = side(cpu, "cpu", "usage_user", "usage_user").withColumn("cpu_place", dealt)
    right = side(mem, "mem", "used_percent", "used_percent").withColumn("mem_place", everywhere)
    joined = left.join(right, (F.col("cpu_host") == F.col("mem_host")) &
                       (F.col("cpu_w") == F.col("mem_w")) & (F.col("cpu_place") == F.col("mem_place")))
    return joined.select(F.col("cpu_host").alias("host_ip"),
                         F.col("cpu_w.start").alias("window_start"),
                         "cpu_topic", "cpu_partition", "cpu_offset", "mem_topic", "mem_partition",
                         "mem_offset", "usage_user", "used_percent")
