"""Publishing messages to a topic.

``write_kafka`` sends ``key``/``value`` rows with the Kafka connector (the
broker picks the partition when none is given).  ``write_topic_files``
writes the same rows as Kafka-shaped Parquet files, which is how captured
topics are stored and how a publish job runs where no broker is reachable.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame, SparkSession

from keyfold.session import fresh_dir


def write_kafka(messages: DataFrame, bootstrap_servers: str, topic: Optional[str] = None,
                **options: str) -> None:
    """Batch-write ``key``/``value`` (and optional ``topic``) rows to Kafka."""
    writer = messages.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    if topic:
        writer = writer.option("topic", topic)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save()


def write_topic_files(spark: SparkSession, messages: DataFrame, out_dir: Optional[str] = None,
                      label: str = "topic") -> DataFrame:
    """Append messages to a Parquet topic folder and return its content."""
    path = out_dir or fresh_dir(spark, label)
    messages.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def publish_stream(messages: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str,
                   available_now: bool = True, **options: str):
    """Stream ``key``/``value`` rows to a Kafka topic with a checkpoint.

    Returns the started query; with ``available_now`` it stops after the
    data present at start.
    """
    writer = (messages.writeStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic)
              .option("checkpointLocation", checkpoint))
    for k, v in options.items():
        writer = writer.option(k, v)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
