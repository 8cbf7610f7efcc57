"""Documents whose sets of word n-grams are nearly the same.

Two texts link when the Jaccard similarity of their shingle sets reaches a
threshold.  The join finds every link without comparing all pairs:

1. Texts with the same set are folded into one.
2. Sets that reach the threshold must share one of their first shingles in any
   fixed order (prefix filter).  The order goes from long to short shingles, as
   long ones are rare, and those found in many texts come last, so common words
   and passages do not bring unrelated texts together.
3. Texts that share such a shingle are compared by small samples of their sets.  A
   pair at the threshold shares most of its samples, so a far lower bar drops
   unrelated texts and in effect no pair that links.
4. What remains forms small blocks of texts, which are searched by their whole sets:
   each text searches the inverted lists for partners with the required overlap
   (DivideSkip).  Short lists are merged and counted, and long lists are only
   probed for the candidates that remain.

Blocks beyond a size are cut into pieces, and every pair of pieces is searched.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.common import by_bytes, column, read, stored
from keyfold.llm.components import components
from keyfold.llm.words import mix, shingle_sets

# Shingles in more than one of so many texts count as common.
COMMON_SHARE = 1000
# Shingles that one search holds at a time.  Small blocks are searched together up to a quarter of it.
BLOCK_SHINGLES = 1_000_000
# Shingles in a sample, more for low thresholds.
SAMPLE_SHINGLES = 96
# A pair at the threshold is lost with a chance of less than one in so many.
SAMPLE_TRUST = 10**12


def _common_shingles(texts: DataFrame, width: int) -> np.ndarray:
    """Shingles that at least one in ``COMMON_SHARE`` texts holds, sorted.

    Each task reports those that are frequent among its own texts.  A text has
    few shingles, so at most ``COMMON_SHARE`` times an average text's number
    can reach the share: the list stays bounded however large the table is.
    """
    def frequent(frames):
        seen, n = [], 0
        keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

        def merged():
            every = np.concatenate([keys, *seen])
            weight = np.concatenate([counts, np.ones(len(every) - len(keys), np.int64)])
            order = np.argsort(every)
            every = every[order]
            first = np.flatnonzero(np.diff(every, prepend=~every[:1]))
            return every[first], np.add.reduceat(weight[order], first)

        for frame in frames:
            for _, run in by_bytes(frame["text"]):
                seen += shingle_sets(run, width)
                n += len(run)
                if sum(map(len, seen)) > BLOCK_SHINGLES:
                    keys, counts = merged()
                    seen = []
                    if len(keys) > 2 * BLOCK_SHINGLES:
                        # Far from the share so far; one that turns frequent later counts from there.
                        keep = counts > n / COMMON_SHARE / 2
                        keys, counts = keys[keep], counts[keep]
        if seen and sum(map(len, seen)) + len(keys):
            keys, counts = merged()
        often = counts >= max(3, n / COMMON_SHARE)
        yield pd.DataFrame({"shingle": keys[often].view(np.int64), "n": counts[often]})

    texts = texts.select("text")
    total = texts.count()
    found = (texts.mapInPandas(frequent, "shingle long, n long").groupBy("shingle")
             .agg(F.sum("n").alias("n")).where(F.col("n") >= max(3, total / COMMON_SHARE)))
    return np.sort(found.select("shingle").toArrow().to_pandas()["shingle"].to_numpy(np.int64).view(np.uint64))


def _overlap(n: int, share: Fraction) -> int:
    """The fewest shingles that a set of ``n`` shares with any partner."""
    return -(-n * share.numerator // share.denominator)


def _sampling(share: Fraction) -> tuple[int, Fraction]:
    """The size of samples, and their similarity below which texts can't link.

    Among the first shingles of two texts together, each is in both with a chance of
    ``share``, and then in both samples.
    """
    size = SAMPLE_SHINGLES
    both, every = share.numerator, share.denominator
    while True:
        need = lost = 0
        while True:
            lost += math.comb(size, need) * both**need * (every - both) ** (size - need)
            if lost * SAMPLE_TRUST >= every**size:
                break
            need += 1
        # With a low bar, unrelated texts would meet too often.
        if 4 * need * every >= size * both:
            return size, Fraction(need, 2 * size - need)
        size *= 2


def divide_skip(sets: list[np.ndarray], share: Fraction, apart: np.ndarray | None = None) -> np.ndarray:
    """For each set the position of one member of its group, the same for all
    sets that are linked directly or through others.

    ``share`` is the Jaccard similarity that links two sets.  With ``apart``
    (a side for each set) only sets of different sides are compared.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    order = np.argsort(sizes, kind="stable")
    sizes, n = sizes[order], len(sets)
    owner = np.repeat(np.arange(n), sizes)
    shingle = np.concatenate([sets[i] for i in order]) if n else np.zeros(0, np.uint64)
    _, token = np.unique(shingle, return_inverse=True)
    # One sorted array holds all inverted lists: list number, then text.
    lists = np.sort(token.astype(np.int64) * n + owner)
    length = np.bincount(token)
    begin = np.concatenate([[0], np.cumsum(length)])
    own = np.concatenate([[0], np.cumsum(sizes)])
    root = np.arange(n)

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    side = apart[order] if apart is not None else None
    # Most texts have too few shingles that any other text holds.
    shared = np.bincount(owner, length[token] > 1, n) if n else sizes
    for i in np.flatnonzero((sizes > 0) & (shared * share.denominator >= sizes * share.numerator)):
        need = _overlap(int(sizes[i]), share)
        mine = token[own[i]: own[i + 1]]
        mine = mine[length[mine] > 1]
        smallest = np.searchsorted(sizes, need)
        mine = mine[np.argsort(length[mine], kind="stable")]
        # All lists but `need - 1` could be merged at most; long ones are skipped.
        longest = int(length[mine[-1]])
        skipped = min(need - 1, int(need / (0.01 * np.log2(longest + 1) + 1)))
        short, long = mine[: len(mine) - skipped], mine[len(mine) - skipped:]
        merged = np.concatenate([lists[begin[t]: begin[t + 1]] - t * n for t in short])
        merged = merged[(merged >= smallest) & (merged < i)]
        if side is not None:
            merged = merged[side[merged] != side[i]]
        found, counts = np.unique(merged, return_counts=True)
        enough = counts >= need - skipped
        found, counts = found[enough], counts[enough]
        step = 16
        while len(found):
            # Texts already joined to this one need no comparison.
            mine_now = top(i)
            open_ = np.array([top(j) != mine_now for j in found])
            found, counts = found[open_], counts[open_]
            some, have = found[:step], counts[:step]
            found, counts, step = found[step:], counts[step:], step * 4
            if len(some) and len(long):
                keys = long.astype(np.int64)[:, None] * n + some[None, :]
                at = np.minimum(np.searchsorted(lists, keys.ravel()), len(lists) - 1)
                have = have + (lists[at] == keys.ravel()).reshape(keys.shape).sum(axis=0)
            union = sizes[i] + sizes[some] - have
            for j in some[have * share.denominator >= union * share.numerator]:
                a, b = top(i), top(j)
                root[max(a, b)] = min(a, b)
    group = np.empty(n, np.int64)
    group[order] = order[[top(i) for i in range(n)]]
    return group


def _in_blocks(members: DataFrame, payload: DataFrame, sets_of, share: Fraction) -> DataFrame:
    """Links (a, b) between texts of one block, enough to connect all that link.

    ``members`` has doc_id, block and the number of shingles held; ``payload`` has
    doc_id and what ``sets_of`` makes the sets from.
    """
    pieces = (members.groupBy("block").agg(F.sum("held").alias("held"))
              .select("block", F.ceil(F.col("held") / BLOCK_SHINGLES).cast("int").alias("pieces")))
    # A piece meets every piece of its block once; nearly all blocks are one piece.
    placed = (members.join(pieces, "block")
              .withColumn("piece", F.pmod(F.xxhash64("doc_id"), F.col("pieces")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
              .select("doc_id", "block", "piece", "held", F.least("piece", "other").alias("low"),
                      F.greatest("piece", "other").alias("high")))
    key = ["block", "low", "high"]

    def search(frame: pd.DataFrame) -> pd.DataFrame:
        """Links in whole blocks; the block is mixed into the shingles, so texts of
        different blocks share none."""
        place = mix(frame["block"].to_numpy(np.int64).view(np.uint64) + np.uint64(1))
        place = mix(place + (frame["low"] * 65_536 + frame["high"]).to_numpy(np.int64).view(np.uint64))
        sets = [mix(s ^ at) for s, at in zip(sets_of(frame["payload"]), place)]
        side = np.where(frame["low"] == frame["high"], -1 - np.arange(len(frame)), frame["piece"])
        group = divide_skip(sets, share, side)
        ids = frame["doc_id"].to_numpy()
        return pd.DataFrame({"a": ids, "b": ids[group]})[ids != ids[group]]

    def blocks(frames):
        """Whole blocks, as many at a time as reach the limit together.  An Arrow batch can
        hold far more, so it is cut where blocks end."""
        waiting, held, last = [], 0, None
        for frame in frames:
            if not len(frame):
                continue
            keys = frame[key].to_numpy()
            begins = np.flatnonzero(np.concatenate([[last is None or (keys[0] != last).any()],
                                                    (keys[1:] != keys[:-1]).any(axis=1)]))
            last, at = keys[-1], 0
            before = np.concatenate([[0], np.cumsum(frame["held"].to_numpy(np.int64))])
            while True:
                full = begins[(begins >= at) & (held + before[begins] - before[at] >= BLOCK_SHINGLES // 4)]
                end = full[0] if len(full) else len(frame)
                waiting.append(frame[at:end])
                held += before[end] - before[at]
                if not len(full):
                    break
                yield search(pd.concat(waiting, ignore_index=True))
                waiting, held, at = [], 0, end
        if waiting:
            yield search(pd.concat(waiting, ignore_index=True))

    return (placed.join(payload, "doc_id").repartition(*key).sortWithinPartitions(*key, "doc_id")
            .mapInPandas(blocks, "a long, b long"))


def link_documents(docs: DataFrame, width: int = 5, percent: int = 80,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Rows (doc_id, n_shingles, component_id) of all documents.

    ``component_id`` is the smallest id that a document reaches over links, and
    its own id if it has none.  Null and empty texts have no shingles and no
    links.  Rows with the same id are one document each; a row without an id
    never links.  Other columns are not read.
    """
    share = Fraction(percent, 100)
    sample_size, sample_share = _sampling(share)
    texts = docs.select(column(docs, id_column).cast("long").alias("doc_id"),
                        F.coalesce(column(docs, text_column), F.lit("")).cast("binary").alias("text"))
    common = docs.sparkSession.sparkContext.broadcast(_common_shingles(texts, width))

    def prefixes(frames):
        late = common.value
        for frame in frames:
            for at, run in by_bytes(frame["text"]):
                rows = []
                for s in shingle_sets(run, width):
                    some = mix(s)
                    if len(some) > sample_size:
                        some = np.partition(some, sample_size)[:sample_size]
                    n = len(s)
                    first = s[: 0]
                    if n:
                        keep = n - _overlap(n, share) + 1
                        known = np.searchsorted(late, s)
                        known = (late[np.minimum(known, len(late) - 1)] == s) if len(late) else np.zeros(n, bool)
                        first = np.concatenate([s[~known][:keep], s[known]])[:keep]
                    digest = xxhash.xxh3_128_intdigest(s.tobytes())
                    rows.append((n, (digest >> 64) - 2**63, (digest & (2**64 - 1)) - 2**63, first.view(np.int64),
                                 (some >> np.uint64(20)).astype(np.uint32).view(np.int32)))
                out = pd.DataFrame(rows, columns=["n_shingles", "print1", "print2", "prefix", "sample"])
                out.insert(0, "doc_id", frame["doc_id"].iloc[at: at + len(run)].to_numpy())
                yield out

    sets = stored(texts.mapInPandas(
        prefixes, "doc_id long, n_shingles long, print1 long, print2 long, prefix array<long>, sample array<int>"), "shingle-prefixes")
    same = ["print1", "print2", "n_shingles"]
    filled = sets.where("n_shingles > 0 and doc_id is not null")
    first = filled.groupBy(*same).agg(F.min("doc_id").alias("first_id"))
    entries = (filled.join(first, same).where("doc_id = first_id")
               .select("doc_id", "n_shingles", F.explode("prefix").alias("shingle")))
    shared = (entries.groupBy("shingle").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
              .where("least < most").select("shingle", "least"))
    near = entries.join(shared, "shingle").select("doc_id", F.col("least").alias("block")).distinct()
    maybe = _in_blocks(near.withColumn("held", F.lit(sample_size)), filled.select("doc_id", F.col("sample").alias("payload")),
                       lambda samples: [np.unique(x).astype(np.uint64) for x in samples], sample_share)
    blocks = components(maybe)
    members = blocks.select(F.col("a").alias("doc_id"), F.col("b").alias("block")).union(
        blocks.select("b", "b").distinct())
    links = _in_blocks(members.join(filled.select("doc_id", F.col("n_shingles").alias("held")), "doc_id"),
                       texts.select("doc_id", F.col("text").alias("payload")),
                       lambda whole: [s for _, run in by_bytes(whole) for s in shingle_sets(run, width)], share)
    joined = components(links)
    labels = first.join(joined, F.col("first_id") == F.col("a"), "left").select(
        *same, F.coalesce("b", "first_id").alias("component"))
    return (sets.join(labels, same, "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")))


def keep_one_of_each(docs: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` without those that link to a smaller id."""
    dropped = link_documents(docs, id_column=id_column, **options).where("component_id <> doc_id").select(
        F.col("doc_id").alias("dropped_id"))
    return docs.join(dropped, column(docs, id_column) == F.col("dropped_id"), "left_anti")


def link_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link the documents that share 90% of their 3-word shingles."""
    return link_documents(read(spark, tables_dir, "documents"), width=3, percent=90)
