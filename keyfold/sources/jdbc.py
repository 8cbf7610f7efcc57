"""Partitioned JDBC scan of a relational table.

The table is read by ``num_partitions`` parallel queries, each over one
range of a numeric column, so every row is read once and no single
connection streams the whole table.  Rows whose split column is null are
read by the first range (Spark adds ``OR col IS NULL`` to it).
"""

from __future__ import annotations

from typing import Mapping, Optional

from pyspark.sql import DataFrame, SparkSession


def scan_jdbc(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
              num_partitions: int, properties: Optional[Mapping[str, str]] = None,
              fetch_size: int = 1000) -> DataFrame:
    """Read ``table`` in ``num_partitions`` ranges of ``column``."""
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=num_partitions, properties=props)


def column_bounds(spark: SparkSession, url: str, table: str, column: str,
                  properties: Optional[Mapping[str, str]] = None) -> tuple[int, int]:
    """Smallest and largest value of ``column`` (one pushed-down query)."""
    q = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b"
    row = spark.read.jdbc(url, q, properties=dict(properties or {})).first()
    return int(row["lo"] or 0), int(row["hi"] or 0)
