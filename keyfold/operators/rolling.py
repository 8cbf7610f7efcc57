"""Running (rolling) aggregates that emit one result for every input row.

A keyed running aggregate is a prefix scan: row ``n`` of a key sees the
aggregate of rows ``1..n`` in the key's order.  The textbook Spark plan is a
window ``partitionBy(key).orderBy(order)``, which sends every row of a key to
one task.  When one key holds a large share of the data, that task has to
sort and scan it alone.

``running`` splits each key into *buckets* of consecutive rows instead:

1. Small per-key aggregates (a count, and for keys of several buckets quantiles of the
   first order column) decide how many buckets a key needs (``ceil(rows / bucket_rows)``)
   and where they end, so the bucket id is a monotone function of that column.  Small keys get one bucket; a hot key is split.
2. A window over ``(key, bucket)`` computes the bucket-local running values.
   This is the only full-data shuffle.
3. Per-bucket totals (a second read of the input, combined before its small
   shuffle) are turned into exclusive prefixes over the buckets of a
   key.  That table has one row per bucket, so it is small.
4. Local values are combined with the bucket prefix (``+``, ``least``,
   ``greatest``).  Adaptive execution broadcasts the prefix table when its
   measured size is small, and shuffles it otherwise.

The input is read three times, and once more if a key is split, so callers store costly inputs first
(``session.materialized``).

Any aggregate that combines associatively works: counts, sums, minima,
maxima, and min-by / max-by / first-row expressed as ``min`` over structs.
The doubling integer fold of the student reducer is affine and therefore
also associative (see ``rolling_reduce``); of its string concatenation only the
lengths are combined, and the texts are cut from one whole text for each key.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyfold.functions.text import low32, wrap_int32
from keyfold.operators.joins import BROADCAST_BYTES, checked_small

# Rows per bucket.  A bucket is sorted and scanned by one task, so this is
# the most rows any task handles for one key.
DEFAULT_BUCKET_ROWS = 2_000_000

# Running text that a task puts together, and the most tasks for it.
TASK_TEXT = 512 << 20
MOST_TASKS = 10_000

# Rows of a key that meet in one task when their texts are joined or put together.
PART_ROWS = 10_000

# Rows of a key that follow each other in a task where order is asked for.
RUN_ROWS = 128

# Text that a caller's reducer emits at a time.
OUTPUT_BYTES = 32 << 20

# Points at which a key's order values are cut into equal shares of its rows.
SPLIT_POINTS = 64

_MASK32 = 0xFFFFFFFF

KEY = "_rk"
BUCKET = "_rb"
LSEQ = "_rl"
PCNT = "_rp"


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``kind`` is ``sum``, ``min`` or ``max``.

    With ``exclusive`` the aggregate covers only the rows before the current
    one (null for a key's first row).  An exclusive ``max`` over a struct
    that starts with the order columns is the previous row (a lag).
    """

    name: str
    kind: str
    expr: Column
    exclusive: bool = False


def _agg(kind: str, c: Column) -> Column:
    return {"sum": F.sum, "min": F.min, "max": F.max}[kind](c)


def _combine(kind: str, prefix: Column, local: Column) -> Column:
    if kind == "sum":
        return (F.when(prefix.isNull(), local).when(local.isNull(), prefix)
                .otherwise(prefix + local))
    if kind == "min":
        return F.least(prefix, local)
    return F.greatest(prefix, local)


def _ordering_number(df: DataFrame, name_or_col) -> Column:
    c = F.col(name_or_col) if isinstance(name_or_col, str) else name_or_col
    if isinstance(name_or_col, str):
        dtype = dict(df.dtypes)[name_or_col]
        if dtype.startswith("timestamp"):
            return F.unix_micros(c.cast("timestamp"))
        if dtype in ("date",):
            return F.unix_date(c).cast("bigint")
    return c.cast("double")


def assign_buckets(df: DataFrame, keys: Sequence[str], order_value: Column,
                   bucket_rows: int = DEFAULT_BUCKET_ROWS,
                   stats_input: DataFrame | None = None,
                   stats_fraction: float = 1.0) -> tuple[DataFrame, int]:
    """Add the key struct ``_rk`` and an order-preserving bucket id ``_rb``.

    Returns the frame and the number of buckets the statistics plan for.
    Rows are counted per key; the few keys with more than ``bucket_rows`` are
    split.  Their buckets end at quantiles of the order value, so bursts and
    outliers in time leave them even.  The counts are checkpointed and the
    bytes of split keys measured, so the decision to broadcast those rests on
    their actual size.

    The statistics only steer the balance, never the result: any bucket id
    that does not decrease along the order gives the same output.  So they
    may come from ``stats_input``, a sample of the input holding the fraction
    ``stats_fraction`` of its rows (counts are scaled back up).  A key absent
    from the sample gets one bucket, and ids are clamped to ``[0, n)`` so a
    key's first row always falls in bucket 0.
    """
    def keyed(frame: DataFrame) -> DataFrame:
        key = F.struct(*[F.col(k) for k in keys]) if keys else F.lit(0)
        return frame.withColumn(KEY, key).withColumn("_rv", order_value.cast("double"))

    source = keyed(stats_input if stats_input is not None else df)
    rows = F.count(F.lit(1)) / F.lit(float(stats_fraction))
    from keyfold.session import work_dir
    work_dir(df.sparkSession)
    counts = (source.groupBy(KEY)
              .agg(F.greatest(F.lit(1), F.ceil(rows / F.lit(bucket_rows))).cast("bigint").alias("_rnb")).checkpoint(eager=True))
    split = F.col("_rnb") > 1
    held = F.octet_length(F.col(KEY).cast("string")) + SPLIT_POINTS * 8 + 64
    summary = counts.agg(F.sum(F.when(split, held)).alias("bytes"), F.sum("_rnb").alias("buckets")).first()
    n_buckets = int(summary["buckets"] or 0)

    def joinable(per_key: DataFrame) -> DataFrame:
        return F.broadcast(per_key) if int(summary["bytes"] or 0) <= BROADCAST_BYTES else per_key
    # Tasks hold few quantile sketches at a time and sort their rows for more, so only keys that are split get one.
    stats = counts.where(split).withColumn("_rq", F.lit(None).cast("array<double>"))
    if summary["bytes"]:
        points = F.percentile_approx("_rv", [i / SPLIT_POINTS for i in range(SPLIT_POINTS + 1)], 10_000)
        stats = (source.select(KEY, "_rv").join(joinable(counts.where(split)), KEY)
                 .groupBy(KEY).agg(points.alias("_rq"), F.first("_rnb").alias("_rnb")).checkpoint(eager=True))
    side = joinable(stats)
    # Position among the split points, with the share of the way to the next one.  Sorting the value
    # in runs as generated code, and a column of its own runs it once for each row.
    sorted_in = F.sort_array(F.concat("_rq", F.array("_rv")))
    passed = F.col("_rs")
    low, high = F.get("_rq", passed - 1), F.get("_rq", passed)
    position = (F.when(passed == 0, 0.0).when(passed > SPLIT_POINTS, float(SPLIT_POINTS))
                .otherwise(passed - 1 + (F.col("_rv") - low) / (high - low)))
    raw = F.floor(position / SPLIT_POINTS * F.col("_rnb"))
    bucket = F.when(F.col("_rnb").isNull() | (F.col("_rnb") <= 1), F.lit(0)).otherwise(
        F.least(F.greatest(raw, F.lit(0)), F.col("_rnb") - 1)).cast("bigint")
    out = (keyed(df).join(side, KEY, "left")
           .withColumn("_rs", F.coalesce(F.array_position(sorted_in, F.col("_rv")) - 1, F.lit(0)).cast("int"))
           .withColumn(BUCKET, F.coalesce(bucket, F.lit(0).cast("bigint")))
           .drop("_rv", "_rs", "_rq", "_rnb"))
    return out, n_buckets


def _order_cols(order: Sequence) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def running(df: DataFrame, keys: Sequence[str], order: Sequence, aggs: Iterable[Running],
            seq: str = "seq", bucket_rows: int = DEFAULT_BUCKET_ROWS,
            stats_input: DataFrame | None = None, stats_fraction: float = 1.0) -> DataFrame:
    """Add ``seq`` (1-based position in the key) and one column per aggregate.

    ``order`` must be unique within a key for a deterministic result; its
    first column drives the bucketing.  ``stats_input`` / ``stats_fraction``
    optionally give a sample for the bucket statistics (see
    ``assign_buckets``).
    """
    aggs = list(aggs)
    order_cols = _order_cols(order)
    bucketed, _ = assign_buckets(df, keys, _ordering_number(df, order[0]), bucket_rows,
                                 stats_input=stats_input, stats_fraction=stats_fraction)
    # The windows need whole buckets in one task.  The totals are combined in
    # the tasks that read the input, so only one row per bucket and task moves.
    exchanged = bucketed.repartition(KEY, BUCKET)
    w_rows = Window.partitionBy(KEY, BUCKET).orderBy(*order_cols)
    w_run = w_rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_before = w_rows.rowsBetween(Window.unboundedPreceding, -1)
    local = exchanged.select(
        "*", F.row_number().over(w_rows).alias(LSEQ),
        *[_agg(a.kind, a.expr).over(w_before if a.exclusive else w_run).alias(f"_l_{a.name}")
          for a in aggs])
    totals = bucketed.groupBy(KEY, BUCKET).agg(
        F.count(F.lit(1)).alias("_tc"),
        *[_agg(a.kind, a.expr).alias(f"_t_{a.name}") for a in aggs])
    w_prev = (Window.partitionBy(KEY).orderBy(BUCKET)
              .rowsBetween(Window.unboundedPreceding, -1))
    prefix = totals.select(
        F.col(KEY).alias("_pk"), F.col(BUCKET).alias("_pb"),
        F.coalesce(F.sum("_tc").over(w_prev), F.lit(0)).alias(PCNT),
        *[_agg(a.kind, F.col(f"_t_{a.name}")).over(w_prev).alias(f"_p_{a.name}") for a in aggs])
    # The prefix table is joined without a hint: adaptive execution
    # broadcasts it when its measured size is under the broadcast threshold,
    # and otherwise shuffles it (the local side already has the partitioning).
    joined = local.join(prefix, (F.col(KEY) == F.col("_pk")) & (F.col(BUCKET) == F.col("_pb")))
    out = joined.select(
        "*", (F.col(PCNT) + F.col(LSEQ)).cast("bigint").alias(seq),
        *[_combine(a.kind, F.col(f"_p_{a.name}"), F.col(f"_l_{a.name}")).alias(a.name)
          for a in aggs])
    helper = [KEY, BUCKET, LSEQ, PCNT, "_pk", "_pb"]
    helper += [f"_{p}_{a.name}" for a in aggs for p in ("l", "p")]
    return out.drop(*helper)


def first_row(order: Sequence, payload: Sequence[str]) -> Column:
    """Struct whose ``min`` over a frame is the frame's first row."""
    return F.struct(*[F.col(o).alias(f"_order{i}") if isinstance(o, str) else o.alias(f"_order{i}")
                      for i, o in enumerate(order)],
                    *[F.col(p).alias(p) for p in payload])


def min_by_row(value: Column, order: Sequence, payload: Sequence[str]) -> Column:
    """Struct whose ``min`` is the row with the smallest ``value``, the
    earliest in ``order`` on a tie; null when ``value`` is null."""
    s = F.struct(value.alias("_value"),
                 *[(F.col(o) if isinstance(o, str) else o).alias(f"_order{i}")
                   for i, o in enumerate(order)],
                 *[F.col(p).alias(p) for p in payload])
    return F.when(value.isNotNull(), s)


def max_by_row(value: Column, order: Sequence, payload: Sequence[str]) -> Column:
    """As ``min_by_row`` for the largest ``value`` (earliest on a tie)."""
    return min_by_row(-value, order, payload)


def largest_row(df: DataFrame, value: str, order: Sequence[str], payload: Sequence[str]) -> Column:
    """Struct whose ``max`` is the row with the largest ``value`` of any type, the
    earliest in ``order`` on a tie.  A null is smaller than any value.  The order
    columns are whole numbers, times or dates."""
    types = dict(df.dtypes)

    def backwards(name: str) -> Column:
        whole = types[name] in ("tinyint", "smallint", "int", "bigint")
        return F.bitwise_not(F.col(name) if whole else _ordering_number(df, name))
    return F.struct(F.col(value).alias("_value"), *[backwards(o).alias(f"_order{i}") for i, o in enumerate(order)],
                    *[F.col(p).alias(p) for p in payload])


# ---------------------------------------------------------------------------
# The student reducer: a doubling 32-bit fold on integers, concatenation on
# strings.  Both are combined per bucket like the aggregates above.
# ---------------------------------------------------------------------------

# Suffix appended to every name folded after the key's first row.
NAME_SEPARATOR = "-" * 33

# A 32-bit value doubled 32 times is 0 modulo 2**32, so only the latest 32
# folded rows influence the integer result.
_HORIZON = 32


def _shifted(x: Column, exp: Column) -> Column:
    """``(x << exp) mod 2**32`` for ``0 <= exp``; zero once exp >= 32."""
    return F.when(exp < F.lit(_HORIZON), F.call_function("shiftleft", x, exp.cast("int")).bitwiseAND(F.lit(_MASK32))) \
            .otherwise(F.lit(0).cast("bigint"))


def _local_fold(values: Column, lseq: Column) -> Column:
    """Fold ``a = 2a + 2x`` (``a = x`` on the key's first row) over the
    bucket-local frame of the latest 33 rows, seeded with 0."""
    return F.aggregate(
        values, F.lit(0).cast("bigint"),
        lambda acc, e: (acc + _shifted(e["x"], lseq - e["i"] + F.lit(1) - e["f"]))
        .bitwiseAND(F.lit(_MASK32)))


def _fold_numbers(df: DataFrame, keys: Sequence[str], order: Sequence, int_fields: Sequence[str],
                  sum_fields: Sequence[str], seq: str, bucket_rows: int,
                  stats_input: DataFrame | None, stats_fraction: float) -> DataFrame:
    """The whole numbers of the running reduce; other columns keep their row's own values."""
    order_cols = _order_cols(order)
    bucketed, _ = assign_buckets(df, keys, _ordering_number(df, order[0]), bucket_rows,
                                 stats_input=stats_input, stats_fraction=stats_fraction)
    w_rows = Window.partitionBy(KEY, BUCKET).orderBy(*order_cols)
    w_run = w_rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_recent = w_rows.rowsBetween(-_HORIZON, Window.currentRow)

    exchanged = bucketed.repartition(KEY, BUCKET)
    local = exchanged.withColumn(LSEQ, F.row_number().over(w_rows))
    is_first = (F.col(BUCKET) == 0) & (F.col(LSEQ) == 1)
    local = local.withColumn("_rf", is_first.cast("bigint"))
    folded = []
    for f in int_fields:
        items = F.collect_list(F.struct(F.col(LSEQ).alias("i"), low32(F.col(f)).alias("x"),
                                        F.col("_rf").alias("f"))).over(w_recent)
        folded.append(_local_fold(items, F.col(LSEQ)).alias(f"_l_{f}"))
    folded += [F.sum(f).over(w_run).alias(f"_l_{f}") for f in sum_fields]
    local = local.select("*", *folded)

    # Bucket totals straight from the bucketed input and only its folded columns: each
    # bucket's last 33 rows in order give the integer fold value at its end.
    ordered = F.array_sort(F.collect_list(F.struct(
        *[c.alias(f"_o{i}") for i, c in enumerate(order_cols)],
        *[low32(F.col(f)).alias(f"_x_{f}") for f in int_fields])))
    totals = bucketed.groupBy(KEY, BUCKET).agg(ordered.alias("_rows"), *[F.sum(f).alias(f"_t_{f}") for f in sum_fields])
    count = F.size("_rows")
    start = F.greatest(count - F.lit(_HORIZON), F.lit(1))
    tail = F.slice("_rows", start, F.lit(_HORIZON + 1))
    first_bucket = (F.col(BUCKET) == 0).cast("bigint")
    ends = []
    for f in int_fields:
        items = F.transform(tail, lambda r, j: F.struct(
            r[f"_x_{f}"].alias("x"), (start + j).cast("bigint").alias("i"),
            (first_bucket * ((start + j) == 1).cast("bigint")).alias("f")))
        ends.append(F.aggregate(
            items, F.lit(0).cast("bigint"),
            lambda acc, e: (acc + _shifted(e["x"], count.cast("bigint") - e["i"] + F.lit(1) - e["f"]))
            .bitwiseAND(F.lit(_MASK32))).alias(f"_t_{f}"))
    totals = totals.select(
        KEY, BUCKET, count.cast("bigint").alias("_tc"), *ends, *[f"_t_{f}" for f in sum_fields])
    w_b = Window.partitionBy(KEY).orderBy(BUCKET)
    w_before = w_b.rowsBetween(Window.unboundedPreceding, -1)
    w_last = w_b.rowsBetween(-_HORIZON - 1, -1)
    totals = totals.withColumn("_tp", F.coalesce(F.sum("_tc").over(w_before), F.lit(0)))
    prev_cols = []
    for f in int_fields:
        items = F.collect_list(F.struct((F.col("_tp") + F.col("_tc")).alias("through"),
                                        F.col(f"_t_{f}").alias("v"))).over(w_last)
        # Accumulator after the previous buckets: each earlier bucket's end
        # value doubled once per row that came after it.
        acc = F.aggregate(items, F.lit(0).cast("bigint"),
                          lambda a, e: (a + _shifted(e["v"], F.col("_tp") - e["through"]))
                          .bitwiseAND(F.lit(_MASK32)))
        prev_cols.append(acc.alias(f"_p_{f}"))
    prev_cols += [F.coalesce(F.sum(f"_t_{f}").over(w_before), F.lit(0)).alias(f"_p_{f}") for f in sum_fields]
    prefix = totals.select(F.col(KEY).alias("_pk"), F.col(BUCKET).alias("_pb"),
                           F.col("_tp").alias(PCNT), *prev_cols)
    # Joined without a hint: adaptive execution broadcasts the prefix table
    # only when its measured size is small.
    joined = local.join(prefix, (F.col(KEY) == F.col("_pk")) & (F.col(BUCKET) == F.col("_pb")))
    first = F.col("_rf") == 1
    outs = {}
    for f in int_fields:
        total = (_shifted(F.col(f"_p_{f}"), F.col(LSEQ).cast("bigint")) + F.col(f"_l_{f}"))
        outs[f] = F.when(first, F.col(f)).otherwise(wrap_int32(total))
    for f in sum_fields:
        outs[f] = F.col(f"_p_{f}") + F.col(f"_l_{f}")
    base = [c for c in df.columns if c not in outs]
    return joined.select(
        *[F.col(c) for c in base],
        (F.col(PCNT) + F.col(LSEQ)).cast("bigint").alias(seq),
        *[outs[c].alias(c) for c in outs])


@dataclass(frozen=True)
class RunningTexts:
    """Reduced rows whose running texts are still to be put together.

    A running text only grows at its end.  So ``rows`` hold their own texts and the lengths
    of the running ones, and ``texts`` the whole text once for each key: both grow
    with the input, not with the square of a key's rows.
    """

    rows: DataFrame
    texts: DataFrame
    on: list[str]
    fields: list[str]
    seq: str
    columns: list[str]

    def read(self, in_order: bool = False) -> DataFrame:
        """All rows with their whole running texts, cut from those of the key as rows are read.

        With ``in_order`` texts that continue each other follow each other in a task, which
        compresses best.  Otherwise short and long ones are mixed, which needs less memory
        where a writer gathers a fixed number of rows.
        """
        # Rows are small for the text they stand for, so they are dealt to tasks by the latter.
        size = self.rows.agg(F.sum(sum((F.col(_end(t)) for t in self.fields), F.lit(0)))).first()[0] or 0
        tasks = min(MOST_TASKS, max(self.rows.sparkSession.sparkContext.defaultParallelism, size // TASK_TEXT))
        run = [KEY, F.floor((F.col(self.seq) - 1) / RUN_ROWS)] if in_order else []
        rows = self.rows.repartition(tasks, *(self.on if PART in self.on else run))
        if in_order:
            rows = rows.sortWithinPartitions(*self.on, self.seq)
        both = rows.join(self.texts, self.on)
        whole = {t: F.when(F.col(self.seq) == 1, F.col(t)).otherwise(
            F.substring(F.col(_whole(t)), F.lit(1), F.col(_end(t)).cast("int")).cast("string")) for t in self.fields}
        return both.select(*[whole.get(c, F.col(c)).alias(c) for c in self.columns])


PART = "_rt"


def _end(text: str) -> str:
    return f"_e_{text}"


def _whole(text: str) -> str:
    return f"_w_{text}"


def running_texts(df: DataFrame, keys: Sequence[str], order: Sequence,
                  int_fields: Sequence[str] = ("id", "age"),
                  name_field: str | None = "name", text_fields: Sequence[str] = ("password",),
                  sum_fields: Sequence[str] = (), seq: str = "seq", bucket_rows: int = DEFAULT_BUCKET_ROWS,
                  stats_input: DataFrame | None = None, stats_fraction: float = 1.0,
                  broadcast_bytes: int = BROADCAST_BYTES) -> RunningTexts:
    """The running reduce (see ``rolling_reduce``), stored without its running texts.

    For results that are read more than once, such as rows that are also printed.  The
    whole texts of the keys go to every task up to ``broadcast_bytes``; larger ones meet
    their rows in parts of ``PART_ROWS`` rows.
    """
    from keyfold.session import materialized
    fields = [*([name_field] if name_field else []), *text_fields]
    pieces = {t: F.coalesce(F.col(t), F.lit("null")) for t in fields}
    # Separators are counted by the row's number in the key, as the first row has none.
    sized = df.withColumns({_end(t): F.octet_length(piece).cast("bigint") for t, piece in pieces.items()})
    folded = _fold_numbers(sized, keys, order, int_fields, [*sum_fields, *map(_end, fields)], seq, bucket_rows,
                           stats_input, stats_fraction)
    columns = [c for c in folded.columns if c not in {*fields, *map(_end, fields)}] + fields
    if name_field:
        folded = folded.withColumn(_end(name_field), F.col(_end(name_field)) + len(NAME_SEPARATOR) * (F.col(seq) - 1))
        pieces[name_field] = F.concat(pieces[name_field], F.when(F.col(seq) > 1, NAME_SEPARATOR).otherwise(""))
    part = F.floor((F.col(seq) - 1) / PART_ROWS)
    rows = materialized(folded.withColumns({KEY: F.struct(*keys) if keys else F.lit(0), PART: part}), "running-reduce")

    def joined(frame: DataFrame, by: list[str], place: str) -> DataFrame:
        texts = F.array_sort(F.collect_list(F.struct(place, *map(_whole, fields))))
        return frame.groupBy(*by).agg(texts.alias("_texts")).select(
            *by, *[F.array_join(f"_texts.{_whole(t)}", "").alias(_whole(t)) for t in fields])

    parts = joined(rows.select(KEY, PART, seq, *[piece.alias(_whole(t)) for t, piece in pieces.items()]), [KEY, PART], seq)
    # Binary is cut by bytes, without counting characters.
    texts, small = checked_small(joined(parts, [KEY], PART).select(
        KEY, *[F.col(_whole(t)).cast("binary").alias(_whole(t)) for t in fields]), limit_bytes=broadcast_bytes)
    if small:
        return RunningTexts(rows, F.broadcast(texts), [KEY], fields, seq, columns)
    # A copy of the text for each part of a key spreads a frequent key over tasks.
    copies = rows.select(KEY, PART).distinct().join(texts, KEY)
    return RunningTexts(rows, copies, [KEY, PART], fields, seq, columns)


def rolling_reduce(df: DataFrame, keys: Sequence[str], order: Sequence,
                   int_fields: Sequence[str] = ("id", "age"),
                   name_field: str | None = "name", text_fields: Sequence[str] = ("password",),
                   sum_fields: Sequence[str] = (), seq: str = "seq", bucket_rows: int = DEFAULT_BUCKET_ROWS,
                   stats_input: DataFrame | None = None, stats_fraction: float = 1.0) -> DataFrame:
    """Running reduce of the student record, one output per input row.

    For every later row ``x`` of a key the accumulator ``a`` becomes:
    ``name = a.name + x.name + 33 hyphens``, ``text = a.text + x.text``
    (a null operand reads as ``null``), and ``int = (a.int + x.int) * 2``
    wrapped to 32 bits; the first row is emitted unchanged.  The reduce is
    not associative as a whole, but each field's update is: the integer
    step is the affine map ``a -> 2a + 2x`` and the string step appends.
    So each bucket folds locally from a zero seed and is corrected with the
    accumulator of the buckets before it.  Output text still grows with the
    square of a key's rows; that is the result being asked for.  It is put together
    as rows are read and takes no space before (see ``RunningTexts``).

    ``sum_fields`` are whole numbers that are only added up.  Without a ``name_field``
    and ``text_fields`` the output grows with the rows.
    """
    if not name_field and not text_fields:
        return _fold_numbers(df, keys, order, int_fields, sum_fields, seq, bucket_rows, stats_input, stats_fraction)
    return running_texts(df, keys, order, int_fields, name_field, text_fields, sum_fields, seq, bucket_rows,
                         stats_input, stats_fraction).read()


# ---------------------------------------------------------------------------
# Caller-supplied reducers.
# ---------------------------------------------------------------------------

def rolling_reduce_custom(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                          reducer: Callable[[dict, dict], dict], fields: Sequence[str],
                          output_schema: str, seq: str = "seq") -> DataFrame:
    """Running fold of each key under an arbitrary, order-dependent reducer.

    ``reducer(acc, row) -> acc`` works on dicts of ``fields``; the first row
    of a key is emitted unchanged.  A general reducer is neither associative
    nor commutative, so a key cannot be split: rows are hash-partitioned by
    key, sorted within partitions and folded by a streaming pass over Arrow
    batches that carries one accumulator per key.  Results leave in pieces of
    ``OUTPUT_BYTES`` of text, so memory does not grow with a key's rows; a hot key still runs in a
    single task, which no exact method for an arbitrary fold can avoid.

    ``output_schema`` lists the input columns followed by ``seq`` and must
    keep the types of ``fields``.
    """
    keys = list(keys)
    order = list(order)
    ordered = df.repartition(*[F.col(k) for k in keys]).sortWithinPartitions(*keys, *order)
    columns = df.columns

    def fold(batches):
        import pandas as pd
        state_key = None
        acc = None
        n = 0
        for pdf in batches:
            out, size = [], 0
            for rec in pdf.to_dict("records"):
                k = tuple(rec[c] for c in keys)
                if k != state_key:
                    state_key, acc, n = k, {f: rec[f] for f in fields}, 1
                else:
                    acc = reducer(dict(acc), {f: rec[f] for f in fields})
                    n += 1
                row = dict(rec)
                row.update(acc)
                row[seq] = n
                out.append(row)
                size += sum(len(v) for v in acc.values() if isinstance(v, (str, bytes)))
                if size > OUTPUT_BYTES:
                    yield pd.DataFrame(out, columns=[*columns, seq])
                    out, size = [], 0
            yield pd.DataFrame(out, columns=[*columns, seq])

    return ordered.mapInPandas(fold, output_schema)


def fold_students(acc: dict, row: dict) -> dict:
    """The student reducer as a plain Python function (for custom folds)."""
    def text(v):
        return "null" if v is None else v

    def wrap(v):
        v &= _MASK32
        return v - (1 << 32) if v >= (1 << 31) else v

    return {
        "name": text(acc["name"]) + text(row["name"]) + NAME_SEPARATOR,
        "id": wrap((acc["id"] + row["id"]) * 2),
        "password": text(acc["password"]) + text(row["password"]),
        "age": wrap((acc["age"] + row["age"]) * 2),
    }


# ---------------------------------------------------------------------------
# Field-addressed running aggregates over whole records.
# ---------------------------------------------------------------------------

def _field_name(df: DataFrame, field) -> str:
    """A column name, or a 0-based position among the frame's columns."""
    return df.columns[field] if isinstance(field, int) else field


def _rolling_field(df: DataFrame, keys: Sequence[str], order: Sequence[str], field, kind: str,
                   seq: str, bucket_rows: int) -> DataFrame:
    name = _field_name(df, field)
    others = [c for c in df.columns if c != name]
    value = F.col(name).cast("bigint") if kind == "sum" else F.col(name)
    out = running(df, keys, order, [Running("_v", kind, value),
                                    Running("_first", "min", first_row(order, others))],
                  seq=seq, bucket_rows=bucket_rows)
    cols = [F.col("_v").cast(dict(df.dtypes)[name]).alias(c) if c == name
            else F.col(f"_first.{c}").alias(c) for c in df.columns]
    return out.select(*cols, seq)


def rolling_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str], field,
                seq: str = "seq", bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Running sum of ``field`` per key, one row per input row; the other
    fields are those of the key's first row.  Integer sums wrap to the
    field's type."""
    name = _field_name(df, field)
    out = _rolling_field(df, keys, order, field, "sum", seq, bucket_rows)
    if dict(df.dtypes)[name] == "int":
        out = out.withColumn(name, wrap_int32(F.col(name)))
    return out


def rolling_min(df: DataFrame, keys: Sequence[str], order: Sequence[str], field,
                seq: str = "seq", bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Running minimum of ``field``; other fields from the key's first row."""
    return _rolling_field(df, keys, order, field, "min", seq, bucket_rows)


def rolling_max(df: DataFrame, keys: Sequence[str], order: Sequence[str], field,
                seq: str = "seq", bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Running maximum of ``field``; other fields from the key's first row."""
    return _rolling_field(df, keys, order, field, "max", seq, bucket_rows)


def _rolling_by(df, keys, order, field, largest, seq, bucket_rows):
    name = _field_name(df, field)
    if largest:
        held = Running("_held", "max", F.when(F.col(name).isNotNull(), largest_row(df, name, order, df.columns)))
    else:
        held = Running("_held", "min", min_by_row(F.col(name), order, df.columns))
    out = running(df, keys, order, [held], seq=seq, bucket_rows=bucket_rows)
    return out.select(*[F.col(f"_held.{c}").alias(c) for c in df.columns], seq)


def rolling_min_by(df: DataFrame, keys: Sequence[str], order: Sequence[str], field,
                   seq: str = "seq", bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """The whole row holding the smallest ``field`` so far (earliest on a tie)."""
    return _rolling_by(df, keys, order, field, False, seq, bucket_rows)


def rolling_max_by(df: DataFrame, keys: Sequence[str], order: Sequence[str], field,
                   seq: str = "seq", bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """The whole row holding the largest ``field`` so far (earliest on a tie)."""
    return _rolling_by(df, keys, order, field, True, seq, bucket_rows)


def running_counts(df: DataFrame, group: Sequence[str], order: Sequence, group_seq: str,
                   all_seq: str, bucket_rows: int = DEFAULT_BUCKET_ROWS,
                   stats_input: DataFrame | None = None,
                   stats_fraction: float = 1.0) -> DataFrame:
    """Position of every row in one global order, overall and within its group.

    ``all_seq`` is the row's 1-based position among all rows, ``group_seq``
    its position among the rows of its ``group``.  Rows are bucketed once
    along the global order; within a bucket both positions come from
    windows over one exchange (the group window partitions by bucket and
    group, which the bucket partitioning already satisfies).  Counts per bucket
    and group are stored, so that Spark knows their size when it joins the
    prefixes made of them: small ones are broadcast and the rows stay where they are.
    A hot group is split over the buckets like everything else.
    """
    from keyfold.session import materialized
    order_cols = _order_cols(order)
    bucketed, _ = assign_buckets(df, [], _ordering_number(df, order[0]), bucket_rows,
                                 stats_input=stats_input, stats_fraction=stats_fraction)
    # All rows have the same key here, and the windows need whole buckets in one task.
    w_all = Window.partitionBy(BUCKET).orderBy(*order_cols)
    w_grp = Window.partitionBy(BUCKET, *group).orderBy(*order_cols)
    local = bucketed.drop(KEY).repartition(BUCKET).select(
        "*", F.row_number().over(w_all).alias("_la"), F.row_number().over(w_grp).alias("_lg"))

    # Rows per group and bucket, combined where they are read; the overall
    # per-bucket counts are summed from them.
    totals = materialized(bucketed.groupBy(BUCKET, *group).agg(F.count(F.lit(1)).alias("_n")), "bucket-counts")

    def before(*keys: str) -> Column:
        w_prev = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("_n").over(w_prev), F.lit(0))
    grp_prefix = totals.select(F.col(BUCKET).alias("_gb"), *[F.col(c).alias(f"_g_{c}") for c in group], before(*group).alias("_pg"))
    all_prefix = (totals.groupBy(BUCKET).agg(F.sum("_n").alias("_n"))
                  .select(F.col(BUCKET).alias("_ab"), before().alias("_pa")))
    same_group = [F.col(c).eqNullSafe(F.col(f"_g_{c}")) for c in group]
    joined = (local.join(all_prefix, F.col(BUCKET) == F.col("_ab"))
              .join(grp_prefix, [F.col(BUCKET) == F.col("_gb"), *same_group]))
    return joined.select(*df.columns, (F.col("_pg") + F.col("_lg")).cast("bigint").alias(group_seq),
                         (F.col("_pa") + F.col("_la")).cast("bigint").alias(all_seq))
