"""Row transforms: map, flat map and filter over typed records.

Each takes Column expressions, so the work stays inside Spark's generated
code.  A Python callable is accepted only where no expression can state the
logic; it then runs as a vectorised ``mapInPandas`` step.
"""

from __future__ import annotations

from typing import Callable, Mapping, Optional, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def map_rows(df: DataFrame, mapping: Optional[Mapping[str, Column]] = None) -> DataFrame:
    """One row in, one row out.  ``mapping`` replaces or adds columns; with
    no mapping every field is copied unchanged."""
    if not mapping:
        return df.select(*df.columns)
    return df.withColumns(dict(mapping))


def flat_map_rows(df: DataFrame, expand: Optional[Callable[[Column], Column]] = None) -> DataFrame:
    """One row in, zero or more out.

    ``expand`` receives the row as a struct Column and returns an array of
    structs with the same fields; the default emits the row once.  The
    array is flattened with ``inline``, a generator that runs in the JVM.
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    rows = expand(row) if expand is not None else F.array(row)
    return df.select(F.inline(rows))


def keep_even_ids(row: Column) -> Column:
    """Expansion emitting the row only when its ``id`` is even (0 included)."""
    return F.filter(F.array(row), lambda r: (r["id"] % 2) == 0)


def filter_rows(df: DataFrame, predicate: Column) -> DataFrame:
    """Keep rows where ``predicate`` is true (null counts as false)."""
    return df.where(predicate)


def map_in_pandas(df: DataFrame, fn: Callable, schema: str) -> DataFrame:
    """Apply a Python function to Arrow batches (pandas frames) of rows.

    For mappings that cannot be written as Column expressions.
    """
    def run(batches):
        for pdf in batches:
            yield fn(pdf)
    return df.mapInPandas(run, schema)


def transform_chain(df: DataFrame, steps: Sequence[Callable[[DataFrame], DataFrame]]) -> DataFrame:
    """Apply ``DataFrame -> DataFrame`` steps in order."""
    for step in steps:
        df = df.transform(step)
    return df


def filter_in_pandas(df: DataFrame, predicate: Callable, columns: Sequence[str]) -> DataFrame:
    """Keep rows for which a vectorised Python predicate holds.

    ``predicate`` receives one pandas Series per name in ``columns`` and
    returns a boolean Series; it runs as an Arrow-batched pandas UDF.
    """
    from pyspark.sql.functions import pandas_udf

    @pandas_udf("boolean")
    def keep(frame: pd.DataFrame) -> pd.Series:
        return predicate(*[frame[c] for c in columns]).astype(bool)

    return df.where(keep(F.struct(*[F.col(c) for c in columns])))
