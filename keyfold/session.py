"""Session helpers: table loading and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Number of tasks over which rows are spread as they are read; unset, files are read as
# Spark splits them.  For tables of few large row groups, each of which one task reads.
READERS_CONF = "spark.keyfold.readers"
# Parquet's delta encoding: of each text only what differs from the row before is written.
# Readers put the texts of a row group together in memory, so it ends after the hundred rows
# that one has at least in any file of long texts.
DELTA_TEXTS = {"parquet.writer.version": "v2", "parquet.enable.dictionary": "false", "parquet.block.row.count.limit": "100"}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``, a file or a folder.

    Filters and column choices of the caller reach the scan, also with ``READERS_CONF``,
    which moves the needed columns only, before any decoding.
    """
    table = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    readers = spark.conf.get(READERS_CONF, None)
    return table.repartition(int(readers)) if readers else table


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and job outputs.

    The folder comes from ``spark.checkpoint.dir`` (or the context's
    checkpoint directory).  On a cluster it must be set, since a machine-local
    folder is not visible to every executor.  Only in local mode, and only
    when nothing is configured, a private temporary folder is created and
    registered as the context's checkpoint directory.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    context_dir = spark.sparkContext.getCheckpointDir()
    if configured and not context_dir:
        # DataFrame.checkpoint writes where the context points.
        spark.sparkContext.setCheckpointDir(configured)
    if not configured:
        configured = context_dir
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    path = tempfile.mkdtemp(prefix="keyfold-")
    spark.sparkContext.setCheckpointDir(path)
    return path


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the work folder for one run."""
    base = work_dir(spark)
    return f"{base}/{label}-{uuid.uuid4().hex[:12]}"


def materialized(df: DataFrame, label: str, session: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a new folder on shared storage and read it back.

    For results that several steps read: costly work such as decoding runs once,
    and each step reads only the columns it needs.  ``session`` reads it if given, else
    that of ``df``.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return (session or df.sparkSession).read.schema(df.schema).parquet(path)


def session_with(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """A session like ``spark`` that also has those of ``settings`` that ``spark`` leaves open.

    For frames whose files need other settings than usual: whoever writes such a frame
    gets them, while ``spark`` and everything else it writes stay as they are.
    """
    session = spark.newSession()
    for name, value in {**settings, **spark.conf.getAll}.items():
        fixed = name.startswith("spark.") and not session.conf.isModifiable(name)  # such as folders of the application
        if session.conf.get(name, None) != value and not fixed:
            session.conf.set(name, value)
    return session


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can open the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def ensure_local_dir(path: str) -> None:
    """Create a local folder (used only for local-mode side outputs)."""
    os.makedirs(local_path(path), exist_ok=True)
