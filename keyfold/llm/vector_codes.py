"""Compression of vectors to short codes by product quantisation.

A vector is cut into equal parts.  Each part position has a codebook, and a part is
stored as the index of its nearest entry.  Lloyd's rounds fit the codebooks: assign all
parts, then move each entry to the mean of its parts.

After the first round only some entries move.  A part whose own entry stayed where it
was keeps its exact distance, so it is compared with the moved entries alone: no other
one can have come closer.  Parts whose entry moved look at all entries again.  All
numbers are whole, so codes and codebooks are the same however Spark deals the rows.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.common import read, stored
from keyfold.llm.vectors import lists_of, matrix, whole_vectors

# Parts that are compared with a codebook at a time.
RUN = 4096


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The position of each part's nearest entry, the first on a tie, and its squared
    distance."""
    at, distance = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
    for i in range(0, len(parts), RUN):
        some = ((parts[i: i + RUN, None, :] - entries[None, :, :]) ** 2).sum(axis=2)
        at[i: i + RUN] = some.argmin(axis=1)
        distance[i: i + RUN] = np.take_along_axis(some, at[i: i + RUN, None], axis=1)[:, 0]
    return at, distance


def assign(parts: np.ndarray, entries: np.ndarray, codes: np.ndarray, distance: np.ndarray,
           moved: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """New codes and squared distances of one position's parts, after some entries moved."""
    codes, distance = codes.copy(), distance.copy()
    again = moved[codes]
    codes[again], distance[again] = nearest(parts[again], entries)
    rest, among = np.flatnonzero(~again), np.flatnonzero(moved)
    if len(rest) and len(among):
        at, d = nearest(parts[rest], entries[among])
        at = among[at]
        better = (d < distance[rest]) | ((d == distance[rest]) & (at < codes[rest]))
        codes[rest[better]], distance[rest[better]] = at[better], d[better]
    return codes, distance


def _assigned(table: DataFrame, books: np.ndarray, moved: np.ndarray | None) -> DataFrame:
    """``table`` with the code and squared distance of each part; without ``moved``
    all entries are new."""
    parts, _, width = books.shape
    sent = table.sparkSession.sparkContext.broadcast((books, moved))

    def codes_of(batches):
        books, moved = sent.value
        for batch in batches:
            x = matrix(batch.column("x"), parts * width).reshape(-1, parts, width)
            if moved is None:
                found = [nearest(x[:, p], books[p]) for p in range(parts)]
            else:
                codes, distance = matrix(batch.column("codes"), parts), matrix(batch.column("distance"), parts)
                found = [assign(x[:, p], books[p], codes[:, p], distance[:, p], moved[p]) for p in range(parts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("kept"), batch.column("x"),
                 lists_of(np.stack([c for c, _ in found], axis=1)), lists_of(np.stack([d for _, d in found], axis=1))],
                names=["vec_id", "kept", "x", "codes", "distance"])

    kind = table.schema["kept"].dataType.simpleString()
    return table.mapInArrow(codes_of, f"vec_id long, kept {kind}, x array<long>, codes array<long>, distance array<long>")


def _means(assigned: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with each entry moved to the mean of its parts, rounded down;
    tasks send one row for each entry that they use."""
    parts, size, width = books.shape

    def summed(batches):
        count, total = np.zeros((parts, size), np.int64), np.zeros((parts, size, width), np.int64)
        for batch in batches:
            x = matrix(batch.column("x"), parts * width).reshape(-1, parts, width)
            codes = matrix(batch.column("codes"), parts)
            for p in range(parts):
                count[p] += np.bincount(codes[:, p], minlength=size)
                np.add.at(total[p], codes[:, p], x[:, p])
        p, e = np.nonzero(count)
        frame = {"part": p, "entry": e, "count": count[p, e]} | {f"t{i}": total[p, e, i] for i in range(width)}
        yield pa.RecordBatch.from_pandas(pd.DataFrame(frame), preserve_index=False)

    sums = [f"t{i}" for i in range(width)]
    found = (assigned.select("x", "codes").mapInArrow(summed, "part long, entry long, count long, " + ", ".join(f"{t} long" for t in sums))
             .groupBy("part", "entry").agg(*[F.sum(c).alias(c) for c in ["count", *sums]]).toArrow().to_pandas())
    books = books.copy()
    books[found["part"], found["entry"]] = found[sums].to_numpy(np.int64) // found["count"].to_numpy(np.int64)[:, None]
    return books


def compress(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, id_column: str = "vec_id",
             vector_column: str = "embedding", kept_column: str | None = None) -> tuple[DataFrame, np.ndarray]:
    """Rows (vec_id, kept, codes, error), one for each vector, and the codebooks as an
    array of part, entry and position within the part.

    Vectors are first rounded down to 256ths; ``error`` is the squared distance from
    the decoded vector, in units of 1/256 squared.  Codebooks start from the vectors
    with the ``entries`` smallest ids; fewer vectors make smaller codebooks.  An entry
    that no part uses stays.  ``kept`` is the value of ``kept_column``, if one is named.

    Null, empty and unusually long or short vectors and those with null, non-finite or
    huge components give no rows.  Repeated rows and ids give rows each.  The usual length must be a
    multiple of ``parts``.  Other columns are not read.
    """
    table, size = whole_vectors(vectors, id_column, vector_column, kept_column)
    if size % parts:
        raise ValueError(f"vectors of length {size} can't be cut into {parts} equal parts")
    first = table.select("vec_id", "x").orderBy(F.asc_nulls_last("vec_id"), "x").limit(entries).collect()
    books = np.array([r["x"] for r in first], np.int64).reshape(len(first), parts, size // parts).swapaxes(0, 1)
    moved = None
    for _ in range(rounds if len(first) else 0):
        table = stored(_assigned(table, books, moved), "vector-codes")
        after = _means(table, books)
        books, moved = after, (after != books).any(axis=2)
    final = _assigned(table, books, moved)
    error = F.aggregate("distance", F.lit(0).cast("long"), lambda a, b: a + b)
    return final.select("vec_id", "kept", "codes", error.alias("error")), books


def book_text(books: np.ndarray) -> str:
    """All entries' components by part, entry and position, with commas between."""
    return ",".join(map(str, books.ravel().tolist()))


def compress_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings in 16 codes of two hex digits each, with the total error of the
    embeddings that share a label."""
    codes, books = compress(read(spark, tables_dir, "embeddings"), kept_column="label")
    digits = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    codes = stored(codes.select("vec_id", F.col("kept").alias("label"), digits.alias("code"), "error"), "embedding-codes")
    by_label = codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error",
        F.lit(hashlib.sha256(book_text(books).encode()).hexdigest()).alias("codebooks_sha256"))
