"""Scoring of texts by context-tree weighting over bytes.

A text is its lower-cased words with one space between them and a line end after the
last.  Each byte is eight binary decisions.  For every decision the model knows how
often either value followed each context of up to ``DEPTH`` bytes, and estimates it
by Krichevsky-Trofimov at every depth.  The estimates are mixed by how well each
depth, against all deeper ones, has described the training texts.  Where a context
never occurred in training, the mix ends at the longest one that did.

The tree holds every context of the training texts and is never in one place.  Below
contexts of two bytes it falls apart into subtrees, which Spark spreads over tasks.
Only the levels above them, whose size the 256 byte values bound, are shared.  The
tasks score each distinct pair of context and byte once; texts then look up frequent
pairs in a shared table of bounded size and the others by a join.

An add-one word model serves as the base to compare with.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.common import by_bytes, column, in_part, read, stored
from keyfold.llm.words import hash_words

DEPTH = 6
# So many of the most frequent pairs and words at most are looked up inside the tasks; a
# join finds the others.
COMMON_PAIRS = 1 << 21
COMMON_WORDS = 1 << 18
# Distinct pairs or words that a task counts before it passes them on.
TALLY_KEYS = 3_000_000
# Pairs of whole subtrees that a task weighs at a time.
SUBTREE_PAIRS = 300_000
_END_WORD = 1  # stands for the end of a text among word hashes


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for positive values."""
    out = np.empty(len(x))
    for i in range(0, len(x), 100_000):
        some = x[i: i + 100_000]
        y = some + 8
        out[i: i + 100_000] = ((y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
                               - np.log(np.prod([some + j for j in range(8)], axis=0)))
    return out


def _normal(text: bytes) -> bytes:
    return b" ".join(text.lower().split()) + b"\n"


def _grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of each normalised text its ``DEPTH`` bytes of context and
    itself as one number, and where each text begins."""
    pad = b"\n" * DEPTH
    raw = np.frombuffer(pad + pad.join(texts), np.uint8).astype(np.int64)
    n = len(raw) - DEPTH
    key = raw[:n].copy()
    for i in range(1, DEPTH + 1):
        key <<= 8
        key |= raw[i: n + i]
    sizes = np.array([len(t) for t in texts])
    # The padding between texts is no text.
    keep = np.ones(n, bool)
    gaps = np.cumsum(sizes[:-1]) + DEPTH * np.arange(len(sizes) - 1)
    keep[(gaps[:, None] + np.arange(DEPTH)).ravel()] = False
    return key[keep], np.concatenate([[0], np.cumsum(sizes)[:-1]])


def _sums(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """The sorted distinct keys and the sums of their values."""
    if not len(keys):
        return keys, *values
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], *[np.add.reduceat(v[order], first) for v in values]


def _at(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where sorted ``keys`` hold the wanted ones, and whether they do."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _node(pairs: np.ndarray, bit: int) -> np.ndarray:
    """The context and the byte's first ``bit`` bits behind a leading 1."""
    return (pairs >> 8 << 8) | (1 << bit) | ((pairs & 255) >> (8 - bit))


class Levels:
    """Neighbouring levels of the tree from depth ``top`` down.

    A node is a context with a known start of the next byte's bits.  ``nodes`` has for
    each depth the sorted nodes and how often a 0 and a 1 came next; ``below`` is the
    evidence of what lies under the deepest ones, if anything does.
    """

    def __init__(self, top: int, nodes: list[tuple[np.ndarray, np.ndarray, np.ndarray]], below: np.ndarray | None = None):
        self.top, self.nodes, self.weights = top, nodes, [None] * len(nodes)
        for i in range(len(nodes) - 1, -1, -1):
            keys, zeros, ones = nodes[i]
            alone = (_log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0)
                     - math.log(math.pi))
            self.evidence, self.weights[i] = alone, np.ones(len(keys))
            if below is not None:
                self.evidence = np.logaddexp(alone, below) + math.log(0.5)
                self.weights[i] = np.exp(alone + math.log(0.5) - self.evidence)
            if i:
                below = np.bincount(_at(nodes[i - 1][0], self._shorter(keys, top + i))[0], self.evidence, len(nodes[i - 1][0]))

    @classmethod
    def of_pairs(cls, pairs: np.ndarray, counts: np.ndarray, top: int) -> Levels:
        """All levels from ``top`` to the full depth, from counts of pairs."""
        nodes = []
        for depth in range(DEPTH, top - 1, -1):
            pairs, counts = _sums(pairs & ((1 << 8 * (depth + 1)) - 1), counts)
            found = []
            for bit in range(8):
                one = counts * ((pairs >> (7 - bit)) & 1)
                found.append(_sums(_node(pairs, bit), counts - one, one))
            every = [np.concatenate(x) for x in zip(*found)]
            order = np.argsort(every[0])
            nodes.append((every[0][order], every[1][order].astype(float), every[2][order].astype(float)))
        return cls(top, nodes[::-1])

    @staticmethod
    def _shorter(nodes: np.ndarray, depth: int) -> np.ndarray:
        """The same nodes without the oldest of their ``depth`` context bytes."""
        return nodes & ((1 << 8 * depth) - 1)

    def mix(self, above: Levels | None = None) -> Levels:
        """From the first level down: the chance of a 1 if a node is the last known."""
        self.above, self.chance = above, []
        for i, (keys, zeros, ones) in enumerate(self.nodes):
            estimate = (ones + 0.5) / (zeros + ones + 1.0)
            left, so_far = np.ones(len(keys)), np.zeros(len(keys))
            if i or above:
                parents = self.nodes[i - 1][0] if i else above.nodes[-1][0]
                if not i:
                    left_above, so_far_above = above.rest
                at, _ = _at(parents, self._shorter(keys, self.top + i))
                left, so_far = left_above[at], so_far_above[at]
            self.chance.append(so_far + left * estimate)
            left_above, so_far_above = left * (1 - self.weights[i]), so_far + left * self.weights[i] * estimate
        self.rest = left_above, so_far_above
        return self

    def score(self, pairs: np.ndarray) -> np.ndarray:
        """Log10 probability of each pair's byte after its context."""
        levels = [(self.top + i, keys[0], chance) for i, (keys, chance) in enumerate(zip(self.nodes, self.chance))]
        if self.above:
            levels = [(i, keys[0], chance) for i, (keys, chance) in enumerate(zip(self.above.nodes, self.above.chance))] + levels
        total = np.zeros(len(pairs))
        for bit in range(8):
            node, chance, open_ = _node(pairs, bit), np.full(len(pairs), 0.5), np.arange(len(pairs))
            for depth, keys, chances in reversed(levels):
                at, hit = _at(keys, node[open_] & ((1 << 8 * (depth + 1)) - 1))
                chance[open_[hit]] = chances[at[hit]]
                open_ = open_[~hit]
                if not len(open_):
                    break
            total += np.log10(np.where((pairs >> (7 - bit)) & 1 == 1, chance, 1 - chance))
        return total


class _Tally:
    """Counts of whole numbers, kept small by merging."""

    def __init__(self):
        self.keys, self.counts, self.new = np.zeros(0, np.int64), np.zeros(0, np.int64), []

    def add(self, values: np.ndarray) -> None:
        self.new.append(np.unique(values, return_counts=True))
        if sum(len(k) for k, _ in self.new) > 1_000_000:
            self.merge()

    def merge(self) -> None:
        self.keys, self.counts = _sums(np.concatenate([self.keys, *[k for k, _ in self.new]]),
                                       np.concatenate([self.counts, *[c for _, c in self.new]]))
        self.new = []

    def take(self):
        """All counts in pieces; the tally starts anew."""
        self.merge()
        keys, counts = self.keys, self.counts
        self.__init__()
        for i in range(0, len(keys), 200_000):
            yield keys[i: i + 200_000], counts[i: i + 200_000]


def _count(texts: DataFrame) -> DataFrame:
    """Rows (word, key, learned, seen): how often each word hash and each context
    and byte pair occurs in the texts to learn from, and in all texts."""
    def tally(frames):
        # The last bit of a counted pair tells whether its text is one to learn from.
        pairs, words = _Tally(), _Tally()

        def taken(word):
            for keys, counts in (words if word else pairs).take():
                learned = counts
                if not word:
                    keys, learned, counts = _sums(keys >> 1, counts * (keys & 1), counts)
                yield pd.DataFrame({"word": word, "key": keys, "learned": learned, "seen": counts})

        for frame in frames:
            learn = frame["learn"].to_numpy(bool)
            for at, run in by_bytes(frame["text"]):
                some = learn[at: at + len(run)]
                grams, begin = _grams([_normal(t) for t in run])
                pairs.add(grams << 1 | np.repeat(some, np.diff(begin, append=len(grams))))
                hashes, first, _ = hash_words(run)
                words.add(hashes[np.repeat(some, np.diff(first))].view(np.int64))
                words.add(np.full(some.sum(), _END_WORD, np.int64))
            for word, one in enumerate((pairs, words)):
                if len(one.keys) > TALLY_KEYS:
                    yield from taken(bool(word))
        yield from taken(False)
        yield from taken(True)

    return (texts.select("learn", "text").mapInPandas(tally, "word boolean, key long, learned long, seen long")
            .groupBy("word", "key").agg(F.sum("learned").alias("learned"), F.sum("seen").alias("seen")))


def _whole_subtrees(frames):
    """Rows in pieces that hold all pairs of each of their two-byte contexts."""
    waiting, held, enough = [], 0, SUBTREE_PAIRS
    for frame in frames:
        if not len(frame):
            continue
        waiting.append(frame)
        held += len(frame)
        if held >= enough:
            every = pd.concat(waiting, ignore_index=True)
            last = every["context"] == every["context"].iloc[-1]
            if not last.all():
                yield every[~last]
            waiting, held = [every[last]], int(last.sum())
            enough = max(SUBTREE_PAIRS, 2 * held)
    if waiting:
        yield pd.concat(waiting, ignore_index=True)


def score_pairs(counts: DataFrame) -> DataFrame:
    """Rows (key, seen, worth): the log10 probability of every pair in ``counts``,
    from how often each was ``learned``."""
    context = F.shiftright("key", 8).bitwiseAND(F.lit(0xFFFF))
    placed = (counts.select("key", "learned", "seen", context.alias("context"))
              .repartition("context").sortWithinPartitions("context"))

    def subtrees(frame: pd.DataFrame) -> Levels:
        known = frame[frame["learned"] > 0]
        return Levels.of_pairs(known["key"].to_numpy(np.int64), known["learned"].to_numpy(np.int64), top=2)

    def upwards(frames):
        for frame in _whole_subtrees(frames):
            tree = subtrees(frame)
            keys, zeros, ones = tree.nodes[0]
            node, zeros, ones, below = _sums(keys & 0xFFFF, zeros, ones, tree.evidence)
            yield pd.DataFrame({"node": node, "zeros": zeros, "ones": ones, "below": below})

    # At most 256 contexts of one byte with 255 nodes each.
    first = (placed.mapInPandas(upwards, "node long, zeros double, ones double, below double").groupBy("node")
             .agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "below")]).toArrow().to_pandas().sort_values("node"))
    node, zeros, ones, below = [first[c].to_numpy() for c in first]
    top = counts.sparkSession.sparkContext.broadcast(
        Levels(0, [_sums(node & 0xFF, zeros, ones), (node, zeros, ones)], below).mix())

    def downwards(frames):
        for frame in _whole_subtrees(frames):
            tree = subtrees(frame).mix(top.value)
            yield pd.DataFrame({"key": frame["key"], "seen": frame["seen"], "worth": tree.score(frame["key"].to_numpy(np.int64))})

    return placed.mapInPandas(downwards, "key long, seen long, worth double")


class _Common:
    """Values of frequent keys: a hash table with one key a slot, and a sorted list
    for those that found their slot taken.

    Keys are taken by how often they are ``seen``, in steps of a fifth, as long as there
    are at most ``most`` together.
    """

    def __init__(self, table: DataFrame, most: int):
        step = F.floor(4 * F.log2("seen"))
        held, least = 0, math.inf
        for row in sorted(table.groupBy(step.alias("step")).count().collect(), reverse=True):
            held += row["count"]
            if held > most:
                break
            least = row["step"]
        found = table.where(step >= F.lit(least)).select("key", "worth").toArrow().to_pandas().sort_values("key")
        self.keys, self.worth = found["key"].to_numpy(np.int64), found["worth"].to_numpy(float)
        self.bits = max(10, len(self.keys).bit_length() + 1)
        self.slots = np.full(1 << self.bits, -1, np.int32)
        self.slots[self._slot(self.keys)] = np.arange(len(self.keys))

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).view(np.int64)

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value of each key, 0 if it is not frequent, and whether it is."""
        if not len(self.keys):
            return np.zeros(len(keys)), np.zeros(len(keys), bool)
        at = self.slots[self._slot(keys)]
        hit = self.keys[at] == keys
        missed = np.flatnonzero(~hit & (at >= 0))
        at[missed], hit[missed] = _at(self.keys, keys[missed])
        return np.where(hit, self.worth[at], 0.0), hit


def score_documents(docs: DataFrame, learn_from: Column, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Rows (doc_id, n_tokens, n_known, train_tokens, base_score, score,
    bits_per_byte), one per row of ``docs``.

    The model learns from rows where ``learn_from`` holds.  ``score`` and
    ``base_score`` are log10 probabilities by the context tree and by the word
    model; tokens are words and one end per text.  A null text counts as empty and
    is an end alone.  Rows with equal or null ids are scored each by itself; other
    columns are not read.
    """
    spark = docs.sparkSession
    texts = docs.select(column(docs, id_column).cast("long").alias("doc_id"), F.coalesce(learn_from, F.lit(False)).alias("learn"),
                        F.coalesce(column(docs, text_column), F.lit("")).cast("binary").alias("text"))
    counts = stored(_count(texts), "language-counts")
    words = counts.where("word")
    total, known = (int(x or 0) for x in words.agg(F.sum("learned"), F.count("*")).first())
    below = float(total + known + 1)
    words = words.select("key", "seen", F.log10((F.col("learned") + 1) / F.lit(below)).alias("worth"))
    pairs = stored(score_pairs(counts.where("not word")), "pair-scores")
    sent = spark.sparkContext.broadcast((_Common(pairs, COMMON_PAIRS), _Common(words, COMMON_WORDS)))

    def score(frames):
        often_pairs, often_words = sent.value
        for frame in frames:
            for at, run in by_bytes(frame["text"]):
                plain = [_normal(t) for t in run]
                grams, begin = _grams(plain)
                worth, hit = often_pairs.look_up(grams)
                ends = np.append(begin[1:], len(grams))
                hashes, first, _ = hash_words(run)
                hashes = hashes.view(np.int64)
                word_worth, word_hit = often_words.look_up(hashes)
                yield pd.DataFrame({
                    "doc_id": frame["doc_id"].iloc[at: at + len(run)].to_numpy(), "n_bytes": ends - begin,
                    "n_tokens": np.diff(first) + 1, "pair_score": np.add.reduceat(worth, begin),
                    "word_score": [word_worth[a:b].sum() for a, b in zip(first[:-1], first[1:])],
                    "word_known": [int(word_hit[a:b].sum()) for a, b in zip(first[:-1], first[1:])],
                    "rare_pairs": [grams[a:b][~hit[a:b]] for a, b in zip(begin, ends)],
                    "rare_words": [hashes[a:b][~word_hit[a:b]] for a, b in zip(first[:-1], first[1:])]})

    parts = stored(texts.select("doc_id", "text").mapInPandas(
        score, "doc_id long, n_bytes long, n_tokens long, pair_score double, word_score double, word_known long, "
               "rare_pairs array<long>, rare_words array<long>").withColumn("row", F.monotonically_increasing_id()),
        "document-scores")
    rare = (parts.select("row", F.lit(False).alias("word"), F.explode("rare_pairs").alias("key"))
            .union(parts.select("row", F.lit(True), F.explode("rare_words")))
            .join(pairs.select(F.lit(False).alias("word"), "key", "worth").union(words.select(F.lit(True), "key", "worth")),
                  ["word", "key"], "left")
            .groupBy("row").agg(
                F.sum(F.when(~F.col("word"), F.col("worth"))).alias("rare_pair_score"),
                F.sum(F.when(F.col("word"), F.coalesce("worth", F.lit(-math.log10(below))))).alias("rare_word_score"),
                F.count(F.when(F.col("word"), F.col("worth"))).alias("rare_known")))
    end = words.where(F.col("key") == _END_WORD).first()
    score = F.col("pair_score") + F.coalesce("rare_pair_score", F.lit(0.0))
    return parts.drop("rare_pairs", "rare_words").join(rare, "row", "left").select(
        "doc_id", "n_tokens",
        (F.col("word_known") + F.coalesce("rare_known", F.lit(0)) + int(end is not None)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("word_score") + F.coalesce("rare_word_score", F.lit(0.0))
         + (end["worth"] if end else -math.log10(below))).alias("base_score"),
        score.alias("score"), (-score * math.log2(10) / F.col("n_bytes")).alias("bits_per_byte"))


def score_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents; a seventh of them, by a checksum of their ids, is held
    out from training."""
    held_out = in_part(F.col("doc_id"), 7, 2)
    scored = score_documents(read(spark, tables_dir, "documents"), ~held_out)
    return scored.withColumn("held_out", held_out)
