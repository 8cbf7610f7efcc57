"""A user-defined row sink with per-task setup.

``JsonLinesSink`` follows Spark's ``foreach`` writer protocol: ``open`` is
called once per task and micro-batch, ``process`` once per row and
``close`` after success or failure.  Rows go to a temporary file that is
renamed to a name fixed by (batch, partition) only on success, so a retried
attempt replaces its earlier output and the sink's final content holds each
row once.  The folder is a local path or a filesystem URI (through pyarrow)
that every executor can reach.
"""

from __future__ import annotations

import json
import os
import uuid


def _filesystem(folder: str):
    """(pyarrow filesystem, path inside it) for a local path or a URI."""
    from pyarrow import fs
    if folder.startswith("file:"):
        folder = "/" + folder[len("file:"):].lstrip("/")
    elif "://" in folder:
        return fs.FileSystem.from_uri(folder)
    return fs.LocalFileSystem(), os.path.abspath(folder)


class JsonLinesSink:
    """Write rows as JSON lines under ``folder`` (a path or a filesystem URI)."""

    def __init__(self, folder: str):
        self.folder = folder
        self._fs = None
        self._handle = None
        self._tmp = None
        self._final = None

    def open(self, partition_id: int, epoch_id: int) -> bool:
        self._fs, base = _filesystem(self.folder)
        self._fs.create_dir(base, recursive=True)
        self._final = f"{base}/part-{epoch_id:06d}-{partition_id:05d}.jsonl"
        self._tmp = f"{base}/.tmp-{uuid.uuid4().hex}"
        self._handle = self._fs.open_output_stream(self._tmp)
        return True

    def process(self, row) -> None:
        line = json.dumps(row.asDict(), ensure_ascii=False, default=str) + "\n"
        self._handle.write(line.encode("utf-8"))

    def close(self, error) -> None:
        if self._handle is not None:
            self._handle.close()
        if error is None:
            self._fs.move(self._tmp, self._final)
        elif self._tmp:
            info = self._fs.get_file_info(self._tmp)
            if info.type.name != "NotFound":
                self._fs.delete_file(self._tmp)


def write_partitions(df, sink) -> None:
    """Hand every row of a batch DataFrame to a row sink, once per task.

    ``sink`` follows the ``open(partition_id, epoch_id)`` / ``process(row)``
    / ``close(error)`` protocol; each task opens it once and closes it after
    success or failure (the batch counts as epoch 0).
    """
    def run(rows):
        from pyspark import TaskContext
        pid = TaskContext.get().partitionId()
        if not sink.open(pid, 0):
            return
        try:
            for row in rows:
                sink.process(row)
        except Exception as exc:
            sink.close(exc)
            raise
        sink.close(None)

    df.foreachPartition(run)
