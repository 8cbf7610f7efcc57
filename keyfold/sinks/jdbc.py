"""JDBC append sink.

Rows are inserted in batches (``batchsize``) by every task over its own
connection; nothing is updated or de-duplicated, like a plain ``INSERT``.
A retried task can insert its rows again, so for exactly-once loads write
each micro-batch to a staging table keyed by batch id and merge it.
"""

from __future__ import annotations

from typing import Mapping, Optional

from pyspark.sql import DataFrame


def append_jdbc(df: DataFrame, url: str, table: str, properties: Optional[Mapping[str, str]] = None,
                batch_size: int = 1000, num_partitions: Optional[int] = None) -> None:
    """Append ``df`` to a JDBC table, creating it if needed."""
    writer = df.write.mode("append").option("batchsize", batch_size)
    if num_partitions:
        writer = writer.option("numPartitions", num_partitions)
    writer.jdbc(url, table, properties=dict(properties or {}))


def append_jdbc_stream(stream: DataFrame, url: str, table: str, checkpoint: str,
                       properties: Optional[Mapping[str, str]] = None,
                       batch_size: int = 1000) -> None:
    """Append every micro-batch of a stream to a JDBC table.

    Spark's JDBC writer is batch-only, so each micro-batch is appended with
    ``foreachBatch``.  A batch replayed after a failure is appended again
    (at-least-once); a database-side key or a merge makes it exactly once.
    """
    def append(batch: DataFrame, batch_id: int) -> None:
        append_jdbc(batch, url, table, properties, batch_size)

    (stream.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
     .start().awaitTermination())
