"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.session import fresh_dir

# Text that one vectorised step inside a task handles at a time.  Its arrays take up to
# a hundred times as much, which the worker's process keeps.
CHUNK_BYTES = 1 << 18


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def column(df: DataFrame, name: str):
    """The column called exactly ``name``, whatever characters it holds."""
    return df["`" + name.replace("`", "``") + "`"]


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder on shared storage and read it back.

    Later steps then start from files that every executor can reach, so a lost
    executor costs only its own tasks.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def by_bytes(texts: Iterable[bytes], limit: int = CHUNK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Cut ``texts`` into runs of about ``limit`` bytes, with the position of
    each run's first text.  A longer text is a run of its own."""
    run: list[bytes] = []
    size = first = 0
    for i, text in enumerate(texts):
        if run and size + len(text) > limit:
            yield first, run
            run, size, first = [], 0, i
        run.append(text)
        size += len(text)
    if run:
        yield first, run


def in_part(id_column, parts: int, part: int):
    """Whether a row falls in ``part`` of ``parts`` by the checksum of its id.

    A null id counts as the empty text.
    """
    return F.crc32(F.coalesce(id_column.cast("string"), F.lit("")).cast("binary")) % parts == part
