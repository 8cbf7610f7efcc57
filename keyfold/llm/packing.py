"""Packing of documents into training sequences of a fixed number of tokens.

Documents are cut into full sequences and one rest each.  Shortest-pack-first
packing then works on the histogram of lengths, never on single documents:
lengths are placed longest first, each into the packs with most room left, and
the plan counts how often every pattern of lengths occurs.  Pieces of one length
are numbered, and their number says which pack and place they take.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold.llm.common import by_bytes, column, read, stored
from keyfold.llm.tokens import byte_pair_ids, vocabulary_path

# Pieces of one length that one task numbers, about.
NUMBERED_TOGETHER = 100_000


def plan_packs(lengths: dict[int, int], room: int) -> list[tuple[int, tuple[int, ...]]]:
    """Patterns of lengths with the number of packs that follow each.

    ``lengths`` gives the number of pieces of each length up to ``room``.
    """
    packs: dict[int, list[tuple[int, tuple[int, ...]]]] = defaultdict(list)  # by room left
    for length in sorted(lengths, reverse=True):
        left = lengths[length]
        placed = []
        for space in sorted((s for s in packs if s >= length), reverse=True):
            while left and packs[space]:
                count, pattern = packs[space].pop()
                used = min(left, count)
                if used < count:
                    packs[space].append((count - used, pattern))
                placed.append((space - length, used, pattern + (length,)))
                left -= used
            if not left:
                break
        while left:
            # New packs hold the length as often as it fits.
            times = min(left, room // length)
            used = left // times
            placed.append((room - times * length, used, (length,) * times))
            left -= used * times
        for space, count, pattern in placed:
            packs[space].append((count, pattern))
    return [pack for space in sorted(packs) for pack in packs[space]]


def _places(plan: list[tuple[int, tuple[int, ...]]]) -> pd.DataFrame:
    """For each length the runs of piece numbers that go to one pattern place."""
    taken: dict[int, int] = defaultdict(int)
    rows, sequence = [], 0
    for count, pattern in plan:
        offset = 0
        for length in pattern:
            rows.append((length, taken[length], sequence, offset))
            taken[length] += count
            offset += length
        sequence += count
    return pd.DataFrame(rows, columns=["length", "first", "sequence", "offset"]).sort_values(
        ["length", "first"], ignore_index=True)


def pack_documents(docs: DataFrame, vocabulary: str, room: int = 2048, end_id: int = 1, with_ids: bool = False,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Rows (doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset),
    one for each piece of a document.

    A document is its token ids, then ``end_id``; ``start`` counts the ids before
    the piece, ``offset`` those before it in its sequence.  A null or empty text
    is ``end_id`` alone.  Repeated rows are packed each.  ``with_ids`` adds the
    ids themselves.  Other columns are not read.  ``vocabulary`` is a file of the
    tokenizers library that every worker can open.
    """
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"

    def cut(frames):
        words = byte_pair_ids(vocabulary)
        end = np.array([end_id], "<u4").tobytes()
        for frame in frames:
            for at, run in by_bytes(frame["text"]):
                rows = []
                for doc_id, text in zip(frame["doc_id"].iloc[at: at + len(run)], run):
                    ids = b"".join(words.of(text.decode("utf-8", "replace"))) + end
                    for i in range(0, len(ids), 4 * room):
                        piece = ids[i: i + 4 * room]
                        rows.append((doc_id, i // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4)
                                    + ((np.frombuffer(piece, "<u4").astype(np.int32),) if with_ids else ()))
                yield pd.DataFrame(rows, columns=names)

    if with_ids:
        schema += ", ids array<int>"
    names = [field.split()[0] for field in schema.split(", ")]
    pieces = stored(
        docs.select(column(docs, id_column).cast("long").alias("doc_id"),
                    F.coalesce(column(docs, text_column), F.lit("")).cast("binary").alias("text"))
        .mapInPandas(cut, schema), "token-pieces")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = _places(plan_packs(histogram, room))
    # One row for each length, of which there are at most `room`.
    parts = F.broadcast(docs.sparkSession.createDataFrame(
        [(length, 1 + n // NUMBERED_TOGETHER) for length, n in histogram.items()], "length long, parts long"))
    pieces = pieces.join(parts, "length").withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), F.col("parts")))
    counts = stored(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "piece-lengths")

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "start", "ids_crc32")
    numbered = (pieces.withColumn("number", F.row_number().over(within) - 1).join(before, ["length", "part"])
                .withColumn("number", F.col("number") + F.col("before")).select(*names, "number"))

    def place(frames):
        # One sorted key for length and piece number.
        key = places["length"].to_numpy(np.int64) << 48 | places["first"].to_numpy(np.int64)
        for frame in frames:
            number = frame.pop("number").to_numpy()
            at = np.searchsorted(key, frame["length"].to_numpy(np.int64) << 48 | number, side="right") - 1
            yield frame.assign(sequence_id=places["sequence"].to_numpy()[at] + number - places["first"].to_numpy()[at],
                               offset=places["offset"].to_numpy()[at])

    return numbered.mapInPandas(place, schema + ", sequence_id long, offset long")


def pack_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return pack_documents(read(spark, tables_dir, "documents"), vocabulary_path("byte_bpe_50k.json"))
