"""Mixing of sources to target weights in whole blocks of words.

Targets follow the sources' weights, but no source is used more often than a
limit.  Sainte-Laguë apportionment turns the targets into whole numbers of equal
blocks, first for each source, then for each shard of a source: every next block
goes to whoever has the highest quotient of its weight and 2k + 1, where k is the
number of blocks it has.  In a shard the documents stand in a seeded random order
and the first blocks of that order are taken, from the start again if a shard is
used more than once.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold.llm.common import column, read, stored

# Words that a source's shards hold on average.
SHARD_WORDS = 2_000_000


def sainte_lague(weights: np.ndarray, seats: int, most: np.ndarray) -> np.ndarray:
    """Whole numbers that sum to ``seats``, by highest quotients, none above
    ``most`` (the sum stays below ``seats`` only if all reach it)."""
    weights = np.asarray(weights, float)
    got = np.zeros(len(weights), np.int64)
    if not weights.sum() or seats <= 0:
        return got
    # Every weight is sure of nearly its share; only the last seats are dealt singly.
    sure = weights / weights.sum() * max(0, seats - len(weights)) - 0.5
    got = np.minimum(np.maximum(sure, 0).astype(np.int64), most)
    queue = [(-w / (2 * k + 1), i) for i, (w, k) in enumerate(zip(weights, got)) if w and k < most[i]]
    heapq.heapify(queue)
    for _ in range(seats - int(got.sum())):
        if not queue:
            break
        _, i = heapq.heappop(queue)
        got[i] += 1
        if got[i] < most[i]:
            heapq.heappush(queue, (-weights[i] / (2 * got[i] + 1), i))
    return got


def capped_targets(sizes: np.ndarray, weights: np.ndarray, total: float, repeats: float) -> np.ndarray:
    """``total`` shared by weight, where no target exceeds ``repeats`` times its
    size and what a full one can't take goes to the others by weight."""
    limit = repeats * sizes.astype(float)
    target, open_ = np.zeros(len(sizes)), np.ones(len(sizes), bool)
    while open_.any():
        share = (total - limit[~open_].sum()) * weights / weights[open_].sum()
        over = open_ & (share > limit)
        if not over.any():
            target[open_] = share[open_]
            break
        open_ &= ~over
    target[~open_] = limit[~open_]
    return target


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, repeats: int = 2,
                block: int = 16, seed: int = 7, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source") -> DataFrame:
    """Rows (doc_id, size, source_size, target, taken), one per document.

    Sizes are words.  Sources in code point order, null last, take ``weights`` in
    turn; the mix has ``share`` times all words.  ``taken`` counts the words that
    the mix takes from a document, repeats included, at most ``repeats`` times its
    size.  A null text has size 0.  Other columns are not read.
    """
    sized = stored(docs.select(
        column(docs, id_column).alias("doc_id"), column(docs, source_column).cast("string").alias("source"),
        F.coalesce(F.regexp_count(column(docs, text_column), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
        .cast("long").alias("size")), "document-sizes")

    def targets(frame: pd.DataFrame) -> pd.DataFrame:
        """Of all sources, one row each."""
        named = frame[frame["source"].notna()].sort_values("source")
        frame = pd.concat([named, frame[frame["source"].isna()]], ignore_index=True)
        size = frame["source_size"].to_numpy()
        weight = np.array([float(weights[i % len(weights)]) for i in range(len(frame))])
        target = capped_targets(size, weight, share * size.sum(), repeats)
        # A source at its limit is used whole; the others share the remaining blocks.
        full, most = target >= repeats * size, -(-repeats * size // block)
        dealt = sainte_lague(np.where(full, 0, target), round(target[~full].sum() / block), most)
        return frame.assign(source_no=np.arange(len(frame)), target=target, blocks=np.where(full, most, dealt),
                            shards=-(-size // SHARD_WORDS) + 1)

    sources = (sized.groupBy("source").agg(F.sum("size").alias("source_size")).groupBy()
               .applyInPandas(targets, "source string, source_size long, source_no long, target double, "
                                       "blocks long, shards long"))
    sources = stored(sources, "source-targets")
    placed = sized.join(sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
    placed = placed.withColumn("shard", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.col("shards")))

    def quotas(frame: pd.DataFrame) -> pd.DataFrame:
        """Of one source's shards."""
        frame = frame.sort_values("shard", ignore_index=True)
        size = frame["shard_size"].to_numpy()
        blocks, most = int(frame["blocks"].iloc[0]), -(-repeats * size // block)
        got = most if blocks * block >= repeats * size.sum() else sainte_lague(size, blocks, most)
        return frame[["source_no", "shard", "shard_size"]].assign(quota=np.minimum(got * block, repeats * size))

    shards = (placed.groupBy("source_no", "shard", "blocks").agg(F.sum("size").alias("shard_size"))
              .groupBy("source_no").applyInPandas(quotas, "source_no long, shard long, shard_size long, quota long"))
    earlier = (Window.partitionBy("source_no", "shard").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id", "size")
               .rowsBetween(Window.unboundedPreceding, -1))
    ordered = placed.withColumn("before", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
    whole = F.when(F.col("shard_size") > 0, F.floor(F.col("quota") / F.col("shard_size"))).otherwise(0)
    rest = F.col("quota") - whole * F.col("shard_size") - F.col("before")
    return ordered.join(shards, ["source_no", "shard"]).select(
        "doc_id", "size", "source_size", "target",
        (whole * F.col("size") + F.greatest(F.lit(0), F.least(rest, "size"))).cast("long").alias("taken"))


def take_mix(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
             source_column: str = "source", **options) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them.

    A document of which the mix takes a part counts as taken if that is at least
    half.  Rows without an id are told apart by their text and source.
    """
    own, text, source = (column(docs, c) for c in (id_column, text_column, source_column))
    key = F.struct(own.alias("id"), F.when(own.isNull(), F.xxhash64(text, source)).alias("content"))
    keyed = docs.select(key.alias("doc_id"), text.alias("text"), source.alias("source"))
    mixed = mix_sources(keyed, **options).where("size > 0")
    copies = mixed.groupBy("doc_id").agg(F.max(F.round(F.col("taken") / F.col("size"))).cast("int").alias("n"))
    wanted = copies.where("n > 0").select(F.col("doc_id").alias("wanted_id"), F.sequence(F.lit(1), "n").alias("copies"))
    rows = docs.select(F.struct(*[column(docs, c).alias(f"c{i}") for i, c in enumerate(docs.columns)]).alias("row"),
                       key.alias("own_id"))
    return (rows.join(wanted, F.col("own_id") == F.col("wanted_id")).select("row", F.explode("copies"))
            .select(*[F.col(f"row.c{i}").alias(c) for i, c in enumerate(docs.columns)]))


def mix_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents to one and a half times their words."""
    return mix_sources(read(spark, tables_dir, "documents"))
