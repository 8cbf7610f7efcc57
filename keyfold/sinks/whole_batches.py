"""A user-defined sink with one commit for all tasks.

Tasks write Parquet files to a hidden folder and report their names.  When all are done,
the commit drops files of attempts that failed and renames the folder to that of the
batch.  Readers of the table see a batch whole or not at all, and a batch that is written
again after its commit changes nothing.  The table's file system must rename folders in
one step, as local ones and HDFS do.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceStreamArrowWriter,
                                    WriterCommitMessage)

from keyfold.sinks.foreach import _filesystem

FORMAT = "whole_batches"


@dataclass
class Written(WriterCommitMessage):
    """The file that one task wrote, if it had rows."""
    file: str | None


class _Staged:
    def __init__(self, path: str):
        self.path = path
        self.staged = f"_staged-{uuid.uuid4().hex}"

    def write(self, iterator) -> Written:
        import pyarrow.parquet as pq
        fs, base = _filesystem(self.path)
        name, writer = f"{uuid.uuid4().hex}.parquet", None
        try:
            for batch in iterator:
                if writer is None:
                    self.prepare(fs, f"{base}/{self.staged}")
                    writer = pq.ParquetWriter(f"{base}/{self.staged}/{name}", batch.schema, filesystem=fs)
                writer.write_batch(batch)
        finally:
            if writer is not None:
                writer.close()
        return Written(name if writer is not None else None)

    def prepare(self, fs, folder: str) -> None:
        fs.create_dir(folder, recursive=True)

    def publish(self, messages, batch: int) -> None:
        from pyarrow.fs import FileSelector
        fs, base = _filesystem(self.path)
        staged, final = f"{base}/{self.staged}", f"{base}/batch_id={batch}"
        done = {m.file for m in messages if m is not None and m.file}
        if not done:
            self.discard()
            return
        if fs.get_file_info(final).type.name != "NotFound":
            self.discard()  # committed before a restart
            return
        for info in fs.get_file_info(FileSelector(staged)):
            if info.base_name not in done:
                fs.delete_file(info.path)
        fs.move(staged, final)

    def discard(self) -> None:
        fs, base = _filesystem(self.path)
        if fs.get_file_info(f"{base}/{self.staged}").type.name != "NotFound":
            fs.delete_dir(f"{base}/{self.staged}")


class BatchWriter(_Staged, DataSourceArrowWriter):
    def __init__(self, path: str, batch: int):
        super().__init__(path)
        self.batch = batch
        fs, base = _filesystem(path)
        fs.create_dir(f"{base}/{self.staged}", recursive=True)

    def prepare(self, fs, folder: str) -> None:
        """Nothing: a task that outlives a failed write must not make its folder again."""

    def commit(self, messages) -> None:
        self.publish(messages, self.batch)

    def abort(self, messages) -> None:
        self.discard()


class StreamWriter(_Staged, DataSourceStreamArrowWriter):
    def commit(self, messages, batchId: int) -> None:
        self.publish(messages, batchId)

    def abort(self, messages, batchId: int) -> None:
        self.discard()


class WholeBatches(DataSource):
    """Options: ``path`` of the table and, for a batch write, its number ``batch``."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def writer(self, schema, overwrite):
        return BatchWriter(self.options["path"], int(self.options["batch"]))

    def streamWriter(self, schema, overwrite):
        return StreamWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    spark.dataSource.register(WholeBatches)


def append_whole(rows: DataFrame, path: str, batch: int) -> None:
    """Add ``rows`` to the table as batch number ``batch``, all at once; a number that
    the table has already is left as it is."""
    register(rows.sparkSession)
    rows.write.format(FORMAT).option("path", path).option("batch", batch).mode("append").save()
