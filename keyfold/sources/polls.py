"""A user-defined streaming source: a captured topic that grows poll by poll.

``polled_messages`` reads a folder of Parquet files whose rows tell when they were polled.
Its offset is the time of the latest poll delivered, so a restart goes on after it, and a
poll is delivered whole.  Each task opens the row groups it reads; the reader itself looks
at the footers of new files only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from keyfold.sources.custom import _files, _open
from keyfold.sources.topic import TOPIC_SCHEMA

FORMAT = "polled_messages"
SCHEMA = TOPIC_SCHEMA + ", polled_at timestamp"
TIME = "polled_at"


def _micros(value) -> int:
    import pyarrow as pa
    return pa.scalar(value, pa.timestamp("us", tz="UTC")).value


class PollRange(InputPartition):
    def __init__(self, path: str, group: int, after: int, until: int):
        super().__init__((path, group, after, until))
        self.path, self.group, self.after, self.until = path, group, after, until


class PollReader(DataSourceStreamReader):
    def __init__(self, path: str):
        self.path = path
        self.groups: dict[str, list[tuple[int, int]]] = {}

    def _times(self) -> dict[str, list[tuple[int, int]]]:
        """The first and last poll of every row group by file."""
        for path, _ in _files(self.path):
            if path in self.groups:
                continue
            with _open(path) as handle:
                at = handle.schema_arrow.get_field_index(TIME)
                found = []
                for i in range(handle.metadata.num_row_groups):
                    known = handle.metadata.row_group(i).column(at).statistics
                    if known and known.has_min_max:
                        found.append((_micros(known.min), _micros(known.max)))
                    else:
                        times = handle.read_row_group(i, columns=[TIME])[TIME].drop_null().to_pylist()
                        found.append((_micros(min(times)), _micros(max(times))) if times else (0, -1))
                self.groups[path] = found
        return self.groups

    def initialOffset(self) -> dict:
        return {"until": -2**62}

    def latestOffset(self) -> dict:
        return {"until": max((last for groups in self._times().values() for _, last in groups), default=-2**62)}

    def partitions(self, start: dict, end: dict):
        after, until = start["until"], end["until"]
        return [PollRange(path, i, after, until) for path, groups in self._times().items()
                for i, (first, last) in enumerate(groups) if first <= until and last > after]

    def read(self, partition: PollRange):
        import pyarrow as pa
        import pyarrow.compute as pc
        stamp = pa.timestamp("us", tz="UTC")
        schema = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()),
                            ("offset", pa.int64()), ("timestamp", stamp), ("timestampType", pa.int32()), (TIME, stamp)])
        with _open(partition.path) as handle:
            for batch in handle.iter_batches(row_groups=[partition.group], columns=schema.names):
                rows = pa.Table.from_batches([batch]).select(schema.names).cast(schema)
                time = rows[TIME].cast(pa.int64())
                yield from rows.filter(pc.and_(pc.greater(time, partition.after), pc.less_equal(time, partition.until))).to_batches()


class PolledMessages(DataSource):
    """Option ``path``: a Parquet file or folder with the columns of a topic and ``polled_at``."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema):
        return PollReader(self.options["path"])


def stream_polls(spark: SparkSession, path: str) -> DataFrame:
    """The messages of a captured topic as a stream that delivers every new poll."""
    spark.dataSource.register(PolledMessages)
    return spark.readStream.format(FORMAT).option("path", path).load()
