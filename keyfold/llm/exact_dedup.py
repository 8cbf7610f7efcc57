"""Exact duplicates: equal texts, of which the row with the largest id stays.

Texts are grouped by a 128-bit hash and by the text itself, so two texts with
the same hash stay apart.  Copies are combined inside each task before the
shuffle; a text with very many copies moves once per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.common import column, read


def _hash128(text) -> list:
    """Two independent 64-bit hashes of a text."""
    return [F.xxhash64(text).alias("hash1"), F.xxhash64(F.lit(1), text, F.length(text)).alias("hash2")]


def duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Rows (doc_id, keep_id, group_size, kept, text_sha256), one per document.

    A null text counts as empty.  Rows without an id rank last in their group;
    if none has an id, ``keep_id`` is null.  Rows that repeat an id and a text
    are all marked kept; ``drop_duplicates`` leaves one of them.  Other columns
    are not read.
    """
    text = F.coalesce(column(docs, text_column), F.lit(""))
    texts = docs.select(column(docs, id_column).alias("doc_id"), text.alias("text"))
    groups = (texts.groupBy(*_hash128(F.col("text")), "text")
              .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
              .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    rows = texts.select("doc_id", F.sha2("text", 256).alias("text_sha256"))
    return rows.join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One whole row of ``docs`` for each different text, that with the largest
    id.  Null and empty texts are one group."""
    row = F.struct(*[column(docs, c).alias(f"c{i}") for i, c in enumerate(docs.columns)])
    text = F.coalesce(column(docs, text_column), F.lit(""))
    rank = F.struct(column(docs, id_column).isNotNull(), column(docs, id_column), F.xxhash64(row))
    at = docs.columns.index(text_column)
    rest = F.struct(*[column(docs, c).alias(f"c{i}") for i, c in enumerate(docs.columns) if i != at],
                    column(docs, text_column).isNull().alias("empty"))
    best = docs.groupBy(*_hash128(text), text.alias("text")).agg(F.max_by(rest, rank).alias("row"))
    return best.select(*[(F.when(~F.col("row.empty"), F.col("text")) if i == at else F.col(f"row.c{i}")).alias(c)
                         for i, c in enumerate(docs.columns)])


def duplicate_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents by equal text."""
    return duplicate_groups(read(spark, tables_dir, "documents"))
