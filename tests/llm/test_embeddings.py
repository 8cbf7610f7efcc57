"""Whitening and vector codes against plain computations over all vectors.

All vectors are made up.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyfold.llm import vector_codes

ODD = [(900, None), (901, []), (902, [None] + [1.0] * 7), (903, [float("nan")] * 8), (904, [float("inf")] + [0.0] * 7),
       (905, [1.0] * 5), (906, [1e30] * 8)]
SCHEMA = "vec_id long, embedding array<float>"


def _table(spark, vectors, more=()):
    rows = [(i, list(map(float, v))) for i, v in enumerate(vectors)] + list(more)
    # Columns of other names must not matter, not even those that the code uses itself.
    return spark.createDataFrame(rows, SCHEMA).withColumns({"x": F.lit("x"), "n": F.lit(1), "kept": F.lit(None)})


def _whole(vectors):
    return np.floor(256 * np.asarray(vectors, np.float32).astype(float)).astype(np.int64)


def _plain_codes(x, parts, entries, rounds):
    """Lloyd's rounds that compare every part with every entry."""
    x = x.reshape(len(x), parts, -1)
    books = x[:entries].swapaxes(0, 1).copy()

    def codes():
        return ((x[:, :, None] - books[None]) ** 2).sum(axis=3)

    for _ in range(rounds):
        nearest = codes().argmin(axis=2)
        for p in range(parts):
            for e in set(nearest[:, p]):
                mine = x[nearest[:, p] == e, p]
                books[p, e] = mine.sum(axis=0) // len(mine)
    every = codes()
    return every.argmin(axis=2), every.min(axis=2).sum(axis=1), books


@pytest.mark.parametrize("spread, rounds", [(1.0, 2), (0.01, 5)])
def test_codes_are_those_of_full_scans(spark, spread, rounds):
    # With little spread many parts and entries are equal, so ties decide.
    vectors = np.random.default_rng(1).normal(size=(400, 8)) * spread
    found, books = vector_codes.compress(_table(spark, vectors, ODD), parts=4, entries=16, rounds=rounds)
    codes, errors, want = _plain_codes(_whole(vectors), 4, 16, rounds)
    assert (books == want).all()
    rows = sorted(found.collect())
    assert [r.codes for r in rows] == codes.tolist() and [r.error for r in rows] == errors.tolist()


def test_moved_entries_are_compared_alone():
    parts, entries = np.array([[0], [10], [20]]), np.array([[4], [10], [16]])
    codes, distance = vector_codes.nearest(parts, entries)
    moved = np.array([True, False, False])
    after = vector_codes.assign(parts, np.array([[10], [10], [16]]), codes, distance, moved)
    # The first part looks at all entries again; the second one is now as near to the moved entry.
    assert [a.tolist() for a in after] == [[0, 0, 2], [100, 0, 16]]


def test_code_job(spark, tmp_path):
    vectors = np.random.default_rng(2).normal(size=(40, 16))
    labels = [None if i % 5 == 0 else i % 3 for i in range(40)]
    table = _table(spark, vectors).drop("x", "n", "kept").join(
        spark.createDataFrame(list(enumerate(labels)), "vec_id long, label int"), "vec_id")
    table.write.parquet(str(tmp_path / "embeddings.parquet"))
    rows = sorted(vector_codes.compress_job(spark, str(tmp_path)).collect())
    codes, errors, books = _plain_codes(_whole(vectors), 16, 64, 2)
    assert [r.code for r in rows] == ["".join(f"{c:02x}" for c in row) for row in codes]
    assert [r.label_error for r in rows] == [sum(e for e, other in zip(errors, labels) if other == mine) for mine in labels]
    assert {r.codebooks_sha256 for r in rows} == {hashlib.sha256(",".join(str(v) for v in books.ravel()).encode()).hexdigest()}


def test_codes_of_no_vectors(spark):
    found, books = vector_codes.compress(_table(spark, [], ODD[:1]))
    assert found.collect() == [] and books.size == 0
