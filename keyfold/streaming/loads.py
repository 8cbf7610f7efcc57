"""Streaming loads: one read of the topic feeding several sinks.

Each micro-batch is decoded once, persisted for the duration of the batch,
and written to every sink of the job.  Row logs are JSON lines of
``(topic, partition, offset, line)``: one physical line per row even when a
name holds a line break, and keyed so a log can be matched to its rows.  Outputs are written per batch id with
overwrite, so a micro-batch replayed after a failure replaces its own output
instead of appending it twice: every message lands in each sink exactly
once across stops and restarts.
"""

from __future__ import annotations

from typing import Callable, Optional

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.functions import decode_metrics, decode_students, only_decoded, student_line
from keyfold.sinks.text import tagged
from keyfold.sinks.whole_batches import append_whole
from keyfold.streaming.runner import batch_path, run_batches

STUDENT = ["id", "name", "password", "age"]
MESSAGE_KEY = ["topic", "partition", "offset"]


def _each_batch(work: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    def handler(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            work(batch, batch_id)
        finally:
            batch.unpersist()
    return handler


def load_students(source: DataFrame, table_dir: str, quarantine_dir: str, log_dir: str,
                  checkpoint: str) -> None:
    """Decode student messages and append them to a table folder; bad
    messages go to quarantine and every loaded row is logged as a line."""
    def work(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_students(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            ok = decoded.where(F.col("reason").isNull())
            ok.select(*STUDENT).write.mode("overwrite").parquet(batch_path(table_dir, batch_id))
            ok.select(*MESSAGE_KEY, student_line().alias("line")).write.mode("overwrite") \
                .json(batch_path(log_dir, batch_id))
            (decoded.where(F.col("reason").isNotNull()).select(*MESSAGE_KEY, "text", "reason")
             .write.mode("overwrite").parquet(batch_path(quarantine_dir, batch_id)))
        finally:
            decoded.unpersist()
    run_batches(source, _each_batch(work), checkpoint)


def load_metric_points(source: DataFrame, table_dir: str, reject_dir: str, checkpoint: str) -> None:
    """Decode metric messages and append one row per measurement."""
    def work(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_metrics(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rows = (decoded.where(F.col("reason").isNull())
                    .select(*MESSAGE_KEY, "name", "event_time",
                            F.col("tags").getItem("host_ip").alias("host_ip"),
                            F.col("tags").getItem("cluster").alias("cluster"),
                            F.explode("fields").alias("field", "value")))
            rows.write.mode("overwrite").parquet(batch_path(table_dir, batch_id))
            (decoded.where(F.col("reason").isNotNull()).select(*MESSAGE_KEY, "text", "reason")
             .write.mode("overwrite").parquet(batch_path(reject_dir, batch_id)))
        finally:
            decoded.unpersist()
    run_batches(source, _each_batch(work), checkpoint)


def fan_out_students(source: DataFrame, chain_dir: str, load_dir: str, decoded_dir: str,
                     checkpoint: str, chain: Callable[[DataFrame], DataFrame]) -> None:
    """Decode each micro-batch once and deliver it to the filter chain, the
    table load and the decoded feed of the (separately checkpointed)
    running reduce."""
    def work(batch: DataFrame, batch_id: int) -> None:
        decoded = (only_decoded(decode_students(batch), [*MESSAGE_KEY, "timestamp", *STUDENT])
                   .persist(StorageLevel.MEMORY_AND_DISK))
        try:
            chain(decoded.drop("timestamp")).write.mode("overwrite") \
                .parquet(batch_path(chain_dir, batch_id))
            decoded.select(*MESSAGE_KEY, *STUDENT).write.mode("overwrite") \
                .parquet(batch_path(load_dir, batch_id))
            decoded.write.mode("overwrite").parquet(batch_path(decoded_dir, batch_id))
        finally:
            decoded.unpersist()
    run_batches(source, _each_batch(work), checkpoint)


def load_deliveries(source: DataFrame, table_dir: str, refused_dir: str, checkpoint: str) -> None:
    """Load polled student messages delivery by delivery, which is all messages of one
    partition and poll.

    A delivery with a message that does not decode is refused as a whole and listed with
    the first such message.  The source must deliver polls whole, so that no delivery is
    spread over micro-batches.  Each micro-batch appears in the table in one step.
    """
    delivery = ["topic", "partition", "polled_at"]

    def work(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_students(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            refused = (decoded.where(F.col("reason").isNotNull()).groupBy(*delivery)
                       .agg(F.min("offset").alias("offset"), F.min_by("reason", "offset").alias("reason"),
                            F.count("*").alias("bad_messages")))
            append_whole(decoded.where(F.col("reason").isNull()).join(refused, delivery, "left_anti")
                         .select(*MESSAGE_KEY, "polled_at", *STUDENT), table_dir, batch_id)
            append_whole(refused, refused_dir, batch_id)
        finally:
            decoded.unpersist()
    run_batches(source, work, checkpoint)


def tap_students(source: DataFrame, main_dir: str, log_dir: str, checkpoint: str) -> None:
    """Forward decoded students unchanged and log each as a text line."""
    def work(batch: DataFrame, batch_id: int) -> None:
        decoded = (only_decoded(decode_students(batch), [*MESSAGE_KEY, *STUDENT])
                   .persist(StorageLevel.MEMORY_AND_DISK))
        try:
            decoded.write.mode("overwrite").parquet(batch_path(main_dir, batch_id))
            decoded.select(*MESSAGE_KEY, student_line().alias("line")).write.mode("overwrite") \
                .json(batch_path(log_dir, batch_id))
        finally:
            decoded.unpersist()
    run_batches(source, _each_batch(work), checkpoint)


def print_lines(source: DataFrame, rows_dir: str, text_dir: str, checkpoint: str,
                writers: Optional[int] = None, writer_bytes: Optional[int] = None) -> None:
    """Write each non-null message value as a text line.

    With ``writers`` the lines are written by that many tasks and tagged
    ``N> `` when there is more than one; the rows folder records the
    subtask of every message.  With ``writer_bytes`` there are more writers where
    each would otherwise get more text than that.
    """
    from keyfold.functions.text import utf8_text

    def work(batch: DataFrame, batch_id: int) -> None:
        lines = (batch.where(F.col("value").isNotNull())
                 .select(*MESSAGE_KEY, utf8_text("value").alias("line")))
        n = writers
        if n is not None and writer_bytes is not None:
            size = batch.agg(F.sum(F.octet_length("value"))).first()[0] or 0
            n = max(n, -(-size // writer_bytes))
        if n is not None:
            lines = lines.repartition(n)
        subtask, text = tagged("line", n or 1)
        out = lines.select(*MESSAGE_KEY, subtask.alias("subtask"), "line", text.alias("text"))
        out = out.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            out.drop("text").write.mode("overwrite").parquet(batch_path(rows_dir, batch_id))
            out.select(F.col("text").alias("value")).write.mode("overwrite") \
                .text(batch_path(text_dir, batch_id))
        finally:
            out.unpersist()
    run_batches(source, _each_batch(work), checkpoint)


def write_through(source: DataFrame, writer_factory, checkpoint: str) -> None:
    """Hand every decoded student to a user-defined row sink
    (``open``/``process``/``close``), once per task and micro-batch."""
    decoded = only_decoded(decode_students(source), [*MESSAGE_KEY, *STUDENT])
    (decoded.writeStream.foreach(writer_factory).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
