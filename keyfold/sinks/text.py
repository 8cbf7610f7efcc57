"""Text sinks: one line per record.

Full outputs go to text folders written by the executors.  A console preview
is a bounded number of rows brought to the driver and printed to standard
output or standard error, as the caller chooses.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_lines(df: DataFrame, line: Column | str, path: str, mode: str = "append") -> None:
    """Write ``line`` of every row to a text folder."""
    col = F.col(line) if isinstance(line, str) else line
    df.select(col.alias("value")).write.mode(mode).text(path)


def tagged(line: Column | str, writers: int) -> tuple[Column, Column]:
    """(subtask, text) for a line written by one of ``writers`` tasks.

    With several writing tasks each line is prefixed ``N> `` where N is the
    1-based task number; with a single task there is no prefix and no
    subtask.
    """
    col = F.col(line) if isinstance(line, str) else line
    if writers <= 1:
        return F.lit(None).cast("int"), col
    subtask = (F.spark_partition_id() + F.lit(1)).cast("int")
    return subtask, F.concat(subtask.cast("string"), F.lit("> "), col)


def preview(df: DataFrame, line: Column | str, rows: int = 20, stream: str = "stdout") -> None:
    """Print up to ``rows`` lines on the driver to ``stdout`` or ``stderr``."""
    out = sys.stderr if stream == "stderr" else sys.stdout
    col = F.col(line) if isinstance(line, str) else line
    for r in df.select(col.alias("v")).limit(rows).collect():
        print(r["v"], file=out)
