"""Exact token counts of texts and of all their prefixes.

A running total over a text's words gives the number of tokens up to every word
end.  Inside a word, dynamic programming over its characters finds the last
token of each prefix from those of shorter prefixes.  Questions such as "how
much of this text fits in 4096 tokens" are then answered without encoding the
text again.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.common import by_bytes, column, read
from keyfold.llm.tokens import parts, piece_counts, piece_model, vocabulary_path

# A character that no piece of the vocabulary joins to others.
_GUARD = "\n"


class PrefixCounts:
    """Token counts of every prefix of a text, for one sentencepiece model.

    The model must encode by merging pairs, fall back to bytes for unknown
    characters and not join a space to the character before it.
    """

    def __init__(self, path: str):
        self.model = piece_model(path)
        self.words = piece_counts(path)
        self.guard = len(self.model.encode(_GUARD))
        self.longest = max(len(self.model.id_to_piece(i)) for i in range(self.model.get_piece_size()))
        self.stays: dict[tuple[str, str], bool] = {}

    def word_ends(self, text: str) -> np.ndarray:
        """The number of tokens up to the end of each word."""
        return np.cumsum(self.words.of(text))

    def _kept(self, left: str, right: str) -> bool:
        """Whether two neighbouring tokens stay as they are when encoded."""
        pair = left, right
        if pair not in self.stays:
            if len(self.stays) > 500_000:
                self.stays.clear()
            pieces = self.model.encode(_GUARD + left + right, out_type=str)[self.guard:]
            self.stays[pair] = [p.replace("▁", " ") for p in pieces] == [p for p in pair if p]
        return self.stays[pair]

    def inside(self, word: str) -> list[int]:
        """Token counts of all prefixes of a word that follows a space.

        The first entry is for the space alone.
        """
        marked = " " + word.replace("▁", " ")
        counts, last = [0], [""]
        for end in range(1, len(marked) + 1):
            for start in range(max(0, end - self.longest), end):
                piece = marked[start:end]
                if self.model.piece_to_id(piece.replace(" ", "▁")) != self.model.unk_id() and self._kept(last[start], piece):
                    counts.append(counts[start] + 1)
                    last.append(piece)
                    break
            else:  # an unknown character, written as its bytes
                counts.append(counts[-1] + len(marked[end - 1].encode()))
                last.append("")
        return counts[1:]

    def fitting(self, text: str, ends: np.ndarray, limit: int) -> int:
        """Characters of the longest prefix, cut after a whole character, that
        has at most ``limit`` tokens when everything before its last word does."""
        if not len(text) or ends[-1] <= limit:
            return len(text)
        words = parts(text)
        full = int(np.searchsorted(ends, limit, side="right"))
        if not full:  # the first part alone is too long
            counts = self.inside(words[0])
            return max((i for i, n in enumerate(counts) if n <= limit), default=0)
        used = sum(map(len, words[:full])) + full - 1
        left = limit - int(ends[full - 1])
        return used + max((i + 1 for i, n in enumerate(self.inside(words[full])) if n <= left), default=0)


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 4096,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Rows (doc_id, n_bytes, n_tokens, over_limit, fitting_chars) of all texts.

    ``vocabulary`` is a sentencepiece model file that every worker can open.
    ``fitting_chars`` says how many leading characters stay within ``limit``
    tokens.  A null text counts as empty and has no tokens.  Repeated rows are
    counted each; other columns are not read.
    """
    def count(frames):
        counter = PrefixCounts(vocabulary)
        for frame in frames:
            sizes = frame["text"].str.len().to_numpy()
            for at, run in by_bytes(frame["text"]):
                texts = [x.decode("utf-8", "replace") for x in run]
                ends = [counter.word_ends(t) for t in texts]
                n = np.array([e[-1] if t else 0 for t, e in zip(texts, ends)], np.int64)
                yield pd.DataFrame({
                    "doc_id": frame["doc_id"].iloc[at: at + len(run)].to_numpy(), "n_bytes": sizes[at: at + len(run)],
                    "n_tokens": n, "over_limit": n > limit,
                    "fitting_chars": [counter.fitting(t, e, limit) for t, e in zip(texts, ends)]})

    return docs.select(column(docs, id_column).alias("doc_id"),
                       F.coalesce(column(docs, text_column), F.lit("")).cast("binary").alias("text")).mapInPandas(
        count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean, fitting_chars long")


def count_tokens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, and which exceed 4096 tokens."""
    return count_tokens(read(spark, tables_dir, "documents"), vocabulary_path("piece_bpe_32k.model"))
