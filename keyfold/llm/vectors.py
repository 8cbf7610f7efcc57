"""Vectors as whole numbers, so that sums over any number of tasks are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm.common import column, stored

# Steps of the whole numbers within 1.
SCALE = 256
# Components from here on count as not finite, so that squares and sums fit 64 bits.
LIMIT = float(1 << 19)


def matrix(lists: pa.Array, size: int) -> np.ndarray:
    """Equally long lists of numbers as the rows of a matrix."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def lists_of(rows: np.ndarray) -> pa.Array:
    """The rows of a matrix as a column of lists."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.ravel()))


def whole_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                  kept_column: str | None = None) -> tuple[DataFrame, int]:
    """Rows (vec_id, x, kept) with ``x = floor(256 * component)``, and the length of ``x``.

    Vectors that are null, empty, of another length than most (the longer length on a
    tie), or that hold null, non-finite or huge components are left out.  ``kept`` is
    the value of ``kept_column``, if one is named; other columns are not read.
    """
    kept = column(vectors, kept_column) if kept_column else F.lit(None).cast("int")
    given = vectors.select(column(vectors, id_column).cast("long").alias("vec_id"),
                           column(vectors, vector_column).cast("array<double>").alias("vector"), kept.alias("kept"))

    def scaled(batches):
        for batch in batches:
            lists = batch.column("vector")
            length = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            flat = lists.flatten().to_numpy(zero_copy_only=False)
            owner = np.repeat(np.arange(len(length)), length)
            whole = length > 0
            # A null reads as NaN, which is below no limit.
            whole[owner[~(np.abs(flat) < LIMIT)]] = False
            x = np.floor(SCALE * flat[whole[owner]]).astype(np.int64)
            offsets = np.concatenate([[0], np.cumsum(length[whole])]).astype(np.int32)
            rows = batch.filter(pa.array(whole))
            yield pa.RecordBatch.from_arrays(
                [rows.column("vec_id"), pa.array(length[whole].astype(np.int32)),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(x)), rows.column("kept")],
                names=["vec_id", "size", "x", "kept"])

    kind = given.schema["kept"].dataType.simpleString()
    table = stored(given.mapInArrow(scaled, f"vec_id long, size int, x array<long>, kept {kind}"), "whole-vectors")
    usual = table.groupBy("size").count().orderBy(F.desc("count"), F.desc("size")).first()
    size = usual["size"] if usual else 0
    return table.where(F.col("size") == size).drop("size"), size
