"""Language identification from averaged subword embeddings.

Every sequence of three or four letters, word ends included, is hashed to one of a
fixed number of embeddings.  A text is the average of its embeddings, and a linear
softmax over that average gives the language.  Embeddings and classifier are
trained together by stochastic gradient descent on a bounded sample of labelled
texts.  A part of the sample is held back to scale the probabilities and to set the
least confidence with which a prediction is accepted.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold.llm.common import column, in_part, read

BUCKET_BITS = 15
NO_LANGUAGE = "und"
_WORD_CHARACTER = re.compile(r"[^\W\d_]")

_rng = np.random.default_rng(5)
# ASCII other than letters separates words; letters count in lower case.
_CODES = np.full(256, _rng.integers(1, 2**32, dtype=np.uint32))
_CODES[97:123] = _rng.integers(1, 2**32, 26, dtype=np.uint32)
_CODES[65:91] = _CODES[97:123]
_CODES[128:] = _rng.integers(1, 2**32, 128, dtype=np.uint32)
_TURNS = np.array([0x85EBCA6B, 0xC2B2AE35, 0x27D4EB2F, 0x165667B1], np.uint32)


def subwords(text: bytes) -> np.ndarray:
    """Buckets of all three- and four-byte sequences of a whole text."""
    codes = _CODES[np.frombuffer(b" " + text + b" ", np.uint8)]
    n = len(codes)
    if n < 3:
        return np.zeros(0, np.uint32)
    three = codes[: n - 2] * _TURNS[0] + codes[1: n - 1] * _TURNS[1] + codes[2:] * _TURNS[2]
    four = three[:-1] + codes[3:] * _TURNS[3]
    both = np.concatenate([three, four])
    return (both ^ (both >> np.uint32(15))) * np.uint32(0x9E3779B1) >> np.uint32(32 - BUCKET_BITS)


def has_letter(text: str) -> bool:
    """Whether a text has a letter; numerals such as a half sign are none."""
    return any(m[0].isalpha() for m in _WORD_CHARACTER.finditer(text))


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


class LanguageModel:
    """Trained from (buckets, shares) pairs, the share of a text's subwords in
    each bucket, and their languages."""

    def __init__(self, texts: list[tuple[np.ndarray, np.ndarray]], names: list[str],
                 size: int = 16, epochs: int = 6, rate: float = 0.5, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.languages = sorted(set(names))
        truth = np.searchsorted(self.languages, names)
        embedding = rng.normal(0, 1 / size, (1 << BUCKET_BITS, size)).astype(np.float32)
        weights = np.zeros((size, len(self.languages)), np.float32)
        held = rng.random(len(texts)) < 0.2 if len(texts) >= 50 else np.zeros(len(texts), bool)
        for epoch in range(epochs):
            for i in rng.permutation(np.flatnonzero(~held)):
                buckets, shares = texts[i][0], texts[i][1].astype(float)
                mean = shares @ embedding[buckets]
                error = _softmax(mean @ weights)
                error[truth[i]] -= 1
                step = rate * (1 - epoch / epochs)
                pull = weights @ error
                weights -= step * np.outer(mean, error)
                # Shares are small, so embeddings take longer steps than weights.
                embedding[buckets] -= (step * 20) * np.outer(shares, pull)
        # Both layers are linear: an average of scores equals the score of the average.
        self.scores = embedding @ weights
        self.scale, self.least = 1.0, 0.0
        if held.any():
            raw = np.array([shares.astype(float) @ self.scores[buckets] for (buckets, shares), h in zip(texts, held) if h])
            known = truth[held]
            loss = {s: -np.log(_softmax(raw * s)[np.arange(len(raw)), known] + 1e-12).mean()
                    for s in 2.0 ** np.arange(-4, 3)}
            self.scale = min(loss, key=loss.get)
            sure = _softmax(raw * self.scale)
            right = sure.max(axis=1)[sure.argmax(axis=1) == known]
            # Of texts like those held back, all but one in a thousand right ones are accepted.
            self.least = min(0.5, float(np.quantile(right, 0.001))) if len(right) else 0.0

    def predict(self, text: bytes) -> tuple[str, float, bool]:
        """Language, probability, and whether the prediction is accepted."""
        if not has_letter(text.decode("utf-8", "replace")):
            return NO_LANGUAGE, 0.0, False
        chance = _softmax(self.scores[subwords(text)].mean(axis=0) * self.scale)
        best = int(chance.argmax())
        return self.languages[best], float(chance[best]), bool(chance[best] >= self.least)


def train(docs: DataFrame, per_language: int = 400, id_column: str = "doc_id",
          text_column: str = "text", language_column: str = "lang") -> LanguageModel | None:
    """A model of at most ``per_language`` labelled texts of each language,
    picked by a hash of their ids, each with short pieces of it; None without
    labelled texts.

    What reaches the driver of each text is the share of its subwords in each
    bucket, which is bounded however long the text is.
    """
    labelled = docs.select(column(docs, id_column).alias("id"), column(docs, language_column).alias("lang"),
                           column(docs, text_column).alias("text")).where("lang is not null and text is not null")
    # Four times the rows asked for fall below the bound, so that in effect never too few do,
    # and the rows that meet in one task stay as few however many there are.
    bounds = [(r["lang"], int(min(2**63 - 1, -2**63 + 2**64 * 4 * per_language // r["count"])))
              for r in labelled.groupBy("lang").count().collect()]
    below = F.broadcast(docs.sparkSession.createDataFrame(bounds, "lang string, bound long"))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = (labelled.select("id", "lang").join(below, "lang").where(F.xxhash64("id") <= F.col("bound"))
              .withColumn("place", F.row_number().over(order))
              .where(F.col("place") <= per_language).select("id", "lang").distinct())

    def shares(frames):
        for frame in frames:
            rows = []
            for i, lang, text in zip(frame["id"], frame["lang"], frame["text"]):
                words = text.split()
                for n in (0, 2, 5, 10):  # the text, and short pieces of it
                    at = zlib.crc32(b"%d %d" % (i, n)) % max(1, len(words) - n)
                    some = b" ".join(words[at: at + n]) if n else text
                    buckets, counts = np.unique(subwords(some), return_counts=True)
                    rows.append((i, n, lang, buckets.astype(np.int32),
                                 (counts / max(1, counts.sum())).astype(np.float32)))
            yield pd.DataFrame(rows, columns=["id", "n", "lang", "buckets", "shares"])

    # `chosen` has at most `per_language` rows for each language.
    sample = (labelled.join(F.broadcast(chosen), ["id", "lang"]).withColumn("text", F.col("text").cast("binary"))
              .mapInPandas(shares, "id long, n int, lang string, buckets array<int>, shares array<float>")
              .toArrow().to_pandas().sort_values(["lang", "id", "n"]))
    sample = sample[sample["buckets"].str.len() > 0]
    if not len(sample):
        return None
    return LanguageModel(list(zip(sample["buckets"], sample["shares"])), list(sample["lang"]))


def identify(docs: DataFrame, learn_from: Column | None = None, id_column: str = "doc_id",
             text_column: str = "text", language_column: str = "lang",
             per_language: int = 400) -> DataFrame:
    """Rows (doc_id, lang_pred, score, accepted), one per document.

    The model learns from rows where ``learn_from`` holds (all by default).
    Predictions see the whole text and nothing else.  A null text, or one without
    a letter, gets ``und`` with score 0 and is not accepted; so does every text if
    no row has a label.
    """
    model = train(docs if learn_from is None else docs.where(learn_from), per_language,
                  id_column, text_column, language_column)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def predict(frames):
        known = sent.value
        for frame in frames:
            yield pd.DataFrame([known.predict(t) if known and t else (NO_LANGUAGE, 0.0, False) for t in frame["text"]],
                               columns=["lang_pred", "score", "accepted"]).assign(doc_id=frame["doc_id"])

    return docs.select(column(docs, id_column).alias("doc_id"), column(docs, text_column).cast("binary").alias("text")) \
        .mapInPandas(predict, "doc_id long, lang_pred string, score double, accepted boolean")


def keep_identified(docs: DataFrame, text_column: str = "text", id_column: str = "doc_id",
                    language_column: str = "lang") -> DataFrame:
    """The rows of ``docs`` whose language prediction is accepted.

    The model learns from all labelled rows.  Rows are filtered where they are,
    without a shuffle.  If no row has a label, every text with a letter stays.
    """
    sent = docs.sparkSession.sparkContext.broadcast(
        train(docs, id_column=id_column, text_column=text_column, language_column=language_column))
    at = docs.columns.index(text_column)

    def keep(batches):
        known = sent.value
        for batch in batches:
            texts = [(t or "").encode() for t in batch.column(at).to_pylist()]
            yield batch.filter(pa.array([known.predict(t)[2] if known else has_letter(t.decode())
                                         for t in texts], pa.bool_()))

    # Plain names on the way, as column names may hold dots.
    plain = docs.select(*[column(docs, c).alias(f"c{i}") for i, c in enumerate(docs.columns)])
    return plain.mapInArrow(keep, plain.schema).toDF(*docs.columns)


def identify_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of all documents; a quarter of them, by a checksum of
    their ids, is held out from training."""
    docs = read(spark, tables_dir, "documents")
    held_out = in_part(F.col("doc_id"), 4, 2)
    return identify(docs, learn_from=~held_out).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
