"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.session import work_dir


def _to_smallest(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Reconnect the neighbours of every node to the smallest of them.

    With ``both_ways`` a node hands its larger neighbours to the smallest node
    it knows; without, it hands over its smaller neighbours and itself.  Either
    step keeps the components.
    """
    seen = edges
    if both_ways:
        seen = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = seen.groupBy("a").agg(F.min("b").alias("m"))
    least = least.select("a", F.least("a", "m").alias("m"))
    moved = seen.join(least, "a")
    if both_ways:
        out = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.select("a", F.col("m").alias("b")))
    return out.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Rows (a, b): every node ``a`` that is not the smallest of its component,
    with that smallest node ``b``.

    ``edges`` has two columns of one integer type.  Large and small star steps
    alternate until nothing changes, which takes about the logarithm of the
    longest path.  Each round is written to the checkpoint folder.
    """
    work_dir(edges.sparkSession)
    left, right = edges.columns
    now = edges.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
    now = now.where("a <> b").distinct().checkpoint()
    print_of = [F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))]
    before = tuple(now.agg(*print_of).first())
    while before[0]:
        now = _to_smallest(_to_smallest(now, True), False).checkpoint()
        after = tuple(now.agg(*print_of).first())
        if after == before:
            break
        before = after
    return now
