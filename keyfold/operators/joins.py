"""Joins against small derived tables with a checked broadcast.

Spark's planner cannot know how many rows an aggregate of a large input
returns, so it would plan a shuffle join that sends every row of the large
side across the network.  ``join_small`` materialises the small side once
(checkpointed, so its lineage is cut), measures its rows and bytes, and
broadcasts it only when both are under their limits; above the limit it falls back to a regular
shuffle join, where adaptive execution can still split skewed partitions.
"""

from __future__ import annotations

from typing import Sequence, Union

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows of a derived table that may be sent to every task.
BROADCAST_LIMIT = 1_000_000


# Bytes of a derived table that may be sent to every task.
BROADCAST_BYTES = 256 << 20


def _row_bytes(df: DataFrame) -> Column:
    """A per-row size estimate: text and binary by their bytes, collections
    by their element count, everything else as one 16-byte word."""
    parts = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        kind = field.dataType.typeName()
        if kind in ("string", "binary"):
            parts.append(F.coalesce(F.octet_length(c), F.lit(0)))
        elif kind in ("array", "map"):
            parts.append(F.coalesce(F.size(c), F.lit(0)) * F.lit(16))
        else:
            parts.append(F.lit(16))
    return sum(parts, F.lit(0)).cast("bigint")


def checked_small(small: DataFrame, limit: int = BROADCAST_LIMIT,
                  limit_bytes: int = BROADCAST_BYTES) -> tuple[DataFrame, bool]:
    """Checkpoint ``small`` and tell whether it may be broadcast: at most
    ``limit`` rows and about ``limit_bytes`` bytes, both measured on the
    checkpointed data in one pass."""
    from keyfold.session import work_dir
    work_dir(small.sparkSession)
    frozen = small.checkpoint(eager=True)
    measured = frozen.agg(F.count(F.lit(1)).alias("rows"),
                          F.sum(_row_bytes(frozen)).alias("bytes")).first()
    rows, size = int(measured["rows"] or 0), int(measured["bytes"] or 0)
    return frozen, rows <= limit and size <= limit_bytes


def join_small(big: DataFrame, small: DataFrame, on: Union[str, Sequence[str], Column],
               how: str = "inner", limit: int = BROADCAST_LIMIT) -> DataFrame:
    """Join ``big`` with a derived ``small`` table, broadcasting it if small."""
    frozen, ok = checked_small(small, limit)
    return big.join(F.broadcast(frozen) if ok else frozen, on, how)
