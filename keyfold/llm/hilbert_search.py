"""Nearest neighbours by several shifted Hilbert orderings.

Each ordering projects the vectors on a few random directions, shifts them and
sorts them along a Hilbert curve, so that near vectors are often near in the
order.  The order is cut into equal ranges, which Spark spreads over tasks.  A query
is compared exactly with every vector in its own and the two neighbouring ranges.
The best of all orderings are merged.

How many orderings and how narrow ranges it takes depends on the vectors: few and narrow
ones where they form clusters, more comparisons than a full scan has where they are random
in many dimensions.  A sample is searched exactly to choose the cheapest.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold.llm.common import column, read, stored

# Vectors that the projections and range limits are fitted on.
SAMPLE = 20_000
# Vectors of the sample whose nearest others are compared with those that orderings find.
TRIED = 400
# Numbers of ranges to choose from.
RANGES = (30, 60, 120, 240, 480, 960)
# Vectors that one search task compares with.
TASK_VECTORS = 20_000


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions along the Hilbert curve of grid cells, one row each, with
    coordinates below ``2 ** bits``."""
    x = cells.astype(np.uint32).T.copy()
    for power in range(bits - 1, 0, -1):
        low = np.uint32((1 << power) - 1)
        for i in range(len(x)):
            high = (x[i] >> np.uint32(power)) & np.uint32(1) == 1
            swap = np.where(high, np.uint32(0), (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros(len(cells), np.uint32)
    for power in range(bits - 1, 0, -1):
        high = (x[-1] >> np.uint32(power)) & np.uint32(1) == 1
        turn ^= np.where(high, np.uint32((1 << power) - 1), np.uint32(0))
    x ^= turn
    keys = np.zeros(len(cells), np.uint64)
    for bit in range(bits - 1, -1, -1):
        for row in x:
            keys = keys << np.uint64(1) | ((row >> np.uint32(bit)) & np.uint32(1)).astype(np.uint64)
    return keys


def limits(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Keys that cut a sample into ranges of about equal numbers."""
    return np.unique(np.sort(keys)[np.arange(1, ranges) * len(keys) // ranges])


def cheapest(sample: np.ndarray, keys: np.ndarray, k: int, recall: float) -> tuple[int, int, float]:
    """The number of orderings and of ranges that find the share ``recall`` of the sample's own
    ``k`` nearest vectors with the fewest comparisons, and the share of all vectors that
    a query is compared with, added over the orderings.

    ``keys`` has a column for each ordering.  Where no choice finds enough, all orderings
    are taken with the widest ranges.  A whole table has nearer neighbours than its
    sample, and these are found more often.
    """
    n, number = keys.shape
    tried, k = min(n, TRIED), min(k, n - 1)
    if k < 1:
        return number, RANGES[0], 1.0
    scores = sample[:tried] @ sample.T
    scores[np.arange(tried), np.arange(tried)] = -np.inf
    near = np.argpartition(scores, n - k, axis=1)[:, n - k:]
    options = []
    for ranges in RANGES:
        place = np.stack([np.searchsorted(limits(one, ranges), one, side="right") for one in keys.T], axis=1)
        together = np.abs(place[:tried, None] - place[near]) <= 1
        found = np.logical_or.accumulate(together, axis=2).mean(axis=(0, 1))
        held = np.stack([np.convolve(np.bincount(one, minlength=ranges), [1, 1, 1], "same")[one[:tried]] for one in place.T])
        share = np.cumsum(held.mean(axis=1)) / n
        options += [(found[i] < recall, share[i], i + 1, ranges) for i in range(number)
                    if found[i] >= recall or (ranges == RANGES[0] and i + 1 == number)]
    _, share, number, ranges = min(options)
    return number, ranges, float(share)


class Orderings:
    """Shifted Hilbert orderings, each cut into ranges of about equal numbers of
    vectors by a sample.

    With ``ranges`` there are ``number`` orderings of that many ranges; without, at most
    ``number``, chosen by ``cheapest``.
    """

    def __init__(self, sample: np.ndarray, number: int, ranges: int | None = None, k: int = 20, recall: float = 0.95,
                 directions: int = 8, bits: int = 4, seed: int = 1):
        rng = np.random.default_rng(seed)
        size = sample.shape[1]
        self.bits = bits
        self.ways = []
        for _ in range(number):
            way = np.linalg.qr(rng.normal(size=(size, size)))[0][:, : min(directions, size)]
            shift = rng.random(way.shape[1])
            steps = np.quantile(sample @ way, np.linspace(0, 1, 257), axis=0)
            self.ways.append([way, shift, steps, None])
        keys = np.stack([self._keys(sample, way) for way in self.ways], axis=1)
        self.share = None
        if ranges is None:
            number, ranges, self.share = cheapest(sample, keys, k, recall)
        self.count = ranges
        self.ways = self.ways[:number]
        for way, one in zip(self.ways, keys.T):
            way[3] = limits(one, ranges)

    def _keys(self, vectors: np.ndarray, way: list) -> np.ndarray:
        turned = vectors @ way[0]
        # Evenly spread coordinates take half the grid; the shift places that half.
        share = np.stack([np.searchsorted(s, t) for s, t in zip(way[2].T, turned.T)], axis=1) / 257
        return hilbert_keys(((share + way[1]) / 2 * (1 << self.bits)).astype(np.uint32), self.bits)

    def ranges(self, vectors: np.ndarray) -> np.ndarray:
        """The range of each vector (row) in each ordering (column)."""
        return np.stack([np.searchsorted(way[3], self._keys(vectors, way), side="right") for way in self.ways], axis=1)


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, orderings: int = 16, ranges: int | None = None,
            id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Rows (query_id, rank, vec_id, score): the ``k`` vectors found nearest to each
    query by inner product, nearest first, equal ones by id.

    Vectors that are null, empty, all zero or hold null or non-finite components
    take no part; all others must have one length.  Equal vectors are searched
    once, so any number of copies costs no more than one; a query never finds its
    own id.  Other columns are not read.  An ordering compares a query with three of its
    ``ranges``.  Unless they are given, a sample tells how many ranges and orderings
    find about 95% of the nearest vectors at the least cost; ``orderings`` is the most.
    """
    spark = vectors.sparkSession
    v = column(vectors, vector_column)
    rows = vectors.select(column(vectors, id_column).cast("long").alias("id"),
                          F.transform(v, lambda x: x.cast("double") + F.lit(0.0)).alias("vector"), is_query.alias("query"))
    rows = rows.where("id is not null and size(vector) > 0 and exists(vector, x -> x <> 0) and "
                      "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))")
    # Of equal vectors, k + 1 with the smallest ids can be among a query's nearest.
    same = Window.partitionBy("vector").orderBy("id")
    first = (rows.select("id", "vector").distinct().withColumn("place", F.row_number().over(same))
             .where(F.col("place") <= k + 1))
    distinct = stored(first.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
                      .withColumn("rep", F.col("ids")[0]), "distinct-vectors")
    total = distinct.count()
    sample = distinct.select("vector").orderBy(F.xxhash64("rep")).limit(SAMPLE).toPandas()["vector"]
    fitted = Orderings(np.stack(sample), orderings, ranges, k) if total else None
    order = spark.sparkContext.broadcast(fitted)
    parts = max(1, -(-3 * total // fitted.count // TASK_VECTORS)) if total else 1

    queries = rows.where("query").select("id", "vector").distinct().join(distinct.select("vector", "rep"), "vector")
    asked = stored(queries.select("id", "rep"), "vector-queries")
    asking = distinct.join(asked.select("rep").distinct(), "rep", "left_semi")

    def spread(neighbours: bool):
        """Each vector once for every ordering; queries also in the ranges beside."""
        def rows_of(frames):
            for frame in frames:
                if not len(frame):
                    continue
                at = order.value.ranges(np.stack(frame["vector"]))
                for one in range(at.shape[1]):
                    for step in (-1, 0, 1) if neighbours else (0,):
                        yield frame.assign(ordering=one, place=at[:, one] + step)
        return rows_of

    schema = "rep long, vector array<double>, ordering int, place int"
    placed = (distinct.select("rep", "vector").mapInPandas(spread(False), schema)
              .withColumn("part", F.pmod(F.xxhash64("rep"), F.lit(parts))))
    asking = (asking.select("rep", "vector").mapInPandas(spread(True), schema)
              .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<long>"))))

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"asker": [], "rep": [], "score": []})
        reps, found = right["rep"].to_numpy(), np.stack(right["vector"])
        best = []
        for i in range(0, len(left), 500):
            some = left.iloc[i: i + 500]
            scores = np.stack(some["vector"]) @ found.T
            # All that score at least as well as the last place, ties included.
            last = np.partition(scores, -min(k + 1, len(reps)), axis=1)[:, -min(k + 1, len(reps))]
            row, at = np.nonzero(scores >= last[:, None])
            best.append(pd.DataFrame({"asker": some["rep"].to_numpy()[row], "rep": reps[at], "score": scores[row, at]}))
        return pd.concat(best)

    key = ["ordering", "place", "part"]
    found = (asking.groupBy(*key).cogroup(placed.groupBy(*key))
             .applyInPandas(compare, "asker long, rep long, score double")
             .groupBy("asker", "rep").agg(F.max("score").alias("score")))
    top = Window.partitionBy("asker").orderBy(F.desc("score"), "rep")
    # A vector's own copies may be among its nearest, and its own id leaves a gap.
    found = found.withColumn("place", F.row_number().over(top)).where(F.col("place") <= k + 1)
    offered = found.join(distinct.select("rep", "ids"), "rep").select(
        F.col("asker").alias("rep"), "score", F.explode("ids").alias("vec_id"))
    best = Window.partitionBy("rep").orderBy(F.desc("score"), "vec_id")
    offered = offered.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    final = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (asked.withColumnRenamed("id", "query_id").join(offered, "rep").where("query_id <> vec_id")
            .withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
