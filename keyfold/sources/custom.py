"""A user-defined source that holds its own connection per reader.

``StudentRowsSource`` is a Python data source (``spark.read.format(...)``)
over a Parquet table, a file or a folder of files.  ``partitions`` lists the files and
deals their bytes evenly to readers, without opening any.  Each reader opens its own
handle on a file, takes the row groups that begin in its bytes, hands over their rows in
Arrow batches, and closes the handle when it finishes, fails or is cancelled.  Errors
opening the table are raised, not swallowed.  Every row group belongs to exactly one
reader.  Spark schedules the readers as tasks; typing and trimming happen afterwards
with ordinary column expressions.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = "id bigint, name string, password string, age int"
FORMAT = "student_rows"


def _place(path: str):
    """The filesystem and inner path of a local path or a URI, such as one of an
    object store that every executor can reach."""
    from pyarrow import fs
    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def _open(path: str):
    import pyarrow.parquet as pq
    filesystem, inner = _place(path)
    return pq.ParquetFile(filesystem.open_input_file(inner))


def _files(path: str) -> list[tuple[str, int]]:
    """The data files of a table with their sizes, without hidden ones and markers."""
    from pyarrow import fs
    filesystem, inner = _place(path)
    info = filesystem.get_file_info(inner)
    if info.type == fs.FileType.NotFound:
        raise FileNotFoundError(path)
    if info.type != fs.FileType.Directory:
        return [(path, info.size)]
    found = filesystem.get_file_info(fs.FileSelector(inner, recursive=True))
    names = sorted((f.path[len(inner.rstrip("/")) + 1:], f.size) for f in found if f.is_file)
    return [(f"{path.rstrip('/')}/{name}", size) for name, size in names if not any(x[0] in "._" for x in name.split("/"))]


class FileRanges(InputPartition):
    """Ranges of bytes, each as (path, begin, end)."""

    def __init__(self, ranges: list[tuple[str, int, int]]):
        super().__init__(ranges)
        self.ranges = ranges


def deal(files: list[tuple[str, int]], readers: int) -> list[list[tuple[str, int, int]]]:
    """Cut files (path, size) into at most ``readers`` lists of ranges with equal numbers of bytes."""
    room = max(1, -(-sum(size for _, size in files) // readers))
    dealt, free = [], 0
    for path, size in files:
        begin = 0
        while begin < size:
            if not free:
                dealt.append([])
                free = room
            end = min(size, begin + free)
            dealt[-1].append((path, begin, end))
            free -= end - begin
            begin = end
    return dealt


def _begin(group) -> int:
    """The first byte of a row group."""
    chunk = group.column(0)
    return min(at for at in (chunk.dictionary_page_offset, chunk.data_page_offset) if at)


class StudentRowsReader(DataSourceReader):
    def __init__(self, path: str, readers: int):
        self.path = path
        self.readers = readers

    def partitions(self):
        return [FileRanges(ranges) for ranges in deal(_files(self.path), self.readers)] or [FileRanges([])]

    def read(self, partition: FileRanges):
        import pyarrow as pa
        schema = pa.schema([("id", pa.int64()), ("name", pa.string()), ("password", pa.string()), ("age", pa.int32())])
        for path, begin, end in partition.ranges:
            with _open(path) as handle:
                groups = [i for i in range(handle.metadata.num_row_groups)
                          if begin <= _begin(handle.metadata.row_group(i)) < end]
                for batch in handle.iter_batches(row_groups=groups, columns=schema.names) if groups else ():
                    yield from pa.Table.from_batches([batch]).select(schema.names).cast(schema).to_batches()


class StudentRowsSource(DataSource):
    """Options: ``path`` (a Parquet file or folder) and ``readers`` (default 8)."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema):
        return StudentRowsReader(self.options["path"], int(self.options.get("readers", 8)))


def register(spark: SparkSession) -> None:
    spark.dataSource.register(StudentRowsSource)
