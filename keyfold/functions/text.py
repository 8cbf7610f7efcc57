"""Scalar text and integer expressions with Java semantics.

The records these pipelines carry were produced and printed by JVM programs,
so rendering follows Java's rules: ``String.trim`` strips every character up
to U+0020, ``a + b`` on strings turns a null operand into the text ``null``,
``int`` arithmetic wraps at 32 bits and ``Double.toString`` decides how a
double looks.  Everything here is a built-in Spark expression, so it runs
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by Java's String.trim(): U+0000 through U+0020.
JAVA_TRIM_CHARS = "".join(chr(code) for code in range(0x21))

_MASK32 = 0xFFFFFFFF
_SIGN32 = 0x80000000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(value) -> Column:
    """Binary message value as UTF-8 text, invalid bytes replaced by U+FFFD."""
    return F.make_valid_utf8(_col(value).cast("string"))


def java_trim(c) -> Column:
    """Strip characters U+0000..U+0020 from both ends; null stays null."""
    return F.btrim(_col(c), F.lit(JAVA_TRIM_CHARS))


def java_concat(*cols) -> Column:
    """Concatenate like Java's ``+`` on strings: null reads as ``null``."""
    return F.concat(*[F.coalesce(_col(c).cast("string"), F.lit("null")) for c in cols])


def wrap_int32(c) -> Column:
    """Wrap a BIGINT expression to a signed 32-bit INT (two's complement)."""
    low = _col(c).cast("bigint").bitwiseAND(F.lit(_MASK32))
    return F.when(low >= F.lit(_SIGN32), low - F.lit(_MASK32 + 1)).otherwise(low).cast("int")


def low32(c) -> Column:
    """The low 32 bits of a BIGINT expression as a non-negative BIGINT."""
    return _col(c).cast("bigint").bitwiseAND(F.lit(_MASK32))


def student_line(id_col="id", name="name", password="password", age="age") -> Column:
    """``Student{id=1, name='a', password='b', age=18}``; null text is ``null``."""
    return java_concat(F.lit("Student{id="), id_col, F.lit(", name='"), name, F.lit("', password='"), password,
                       F.lit("', age="), age, F.lit("}"))


def _whole_text(size: Column) -> Column:
    """A whole double from 1e16 to below 9e18 as ``d.dddE17``."""
    whole = size.cast("bigint")

    def rounded(digits: int) -> Column:
        unit = F.pow(F.lit(10.0), F.length(whole.cast("string")) - digits).cast("bigint")
        near = F.call_function("div", whole + F.call_function("div", unit, F.lit(2)), unit) * unit
        return F.when(near.cast("double") == size, near.cast("string"))

    def scientific(number: Column) -> Column:
        rest = F.regexp_replace(F.substring(number, 2, 20), "(?<=.)0+$", "")
        return F.concat(F.left(number, F.lit(1)), F.lit("."), rest, F.lit("E"), (F.length(number) - 1).cast("string"))

    return F.get(F.transform(F.array(F.coalesce(rounded(15), rounded(16), rounded(17), whole.cast("string"))), scientific), F.lit(0))


def double_text(c) -> Column:
    """A double as Java writes it, with the fewest digits that read back to it.

    The JVM itself writes a few values with too many (1.0E23 as
    9.999999999999999E22), so long ones are tried with 15, 16 and 17 digits.  Large whole
    numbers are rounded from their exact value, since the JVM's text is rounded already.
    Numbers below 1e-300 keep the JVM's text.
    """
    value = _col(c)
    text = value.cast("string")

    def reads_back(form: str) -> Column:
        shorter = F.format_string(form, value)
        return F.when(shorter.try_cast("double") == value, shorter)
    size = F.abs(value)

    def java_form(short: Column) -> Column:
        # Trailing zeros go, but one digit stays after the point.
        plain = F.regexp_replace(short.try_cast("decimal(38,19)").cast("string"), r"(\.[0-9]+?)0+$", "$1")
        power = F.concat(F.regexp_extract(short, r"^(-?[0-9]\.[0-9]+?)0*e", 1), F.lit("E"),
                         F.regexp_extract(short, "e(.*)$", 1).cast("int").cast("string"))
        return F.when((size >= 1e-3) & (size < 1e7), plain).otherwise(power)
    # An array of one binds the shorter form, so it is worked out once.
    found = F.transform(F.array(F.coalesce(reads_back("%.14e"), F.when(F.length(text) > 17, F.coalesce(
        reads_back("%.15e"), reads_back("%.16e"))))), java_form)
    return F.when((F.length(text) <= 16) | F.isnan(value) | (size == float("inf")), text).when(
        (size >= 1e16) & (size < 9e18), F.concat(F.when(value < 0, "-").otherwise(""), _whole_text(size))).otherwise(
        F.coalesce(F.get(found, F.lit(0)), text))


def map_text(m, value_text=lambda value: value.cast("string")) -> Column:
    """Render a map as ``{k1=v1, k2=v2}`` in ascending key order.

    Keys sort by code point (Spark compares UTF-8 bytes, which orders the
    same way).  A null map or value is written ``null``.
    """
    m = _col(m)
    entries = F.array_sort(F.map_entries(m))
    body = F.array_join(
        F.transform(entries, lambda e: F.concat(
            e["key"], F.lit("="), F.coalesce(value_text(e["value"]), F.lit("null")))),
        ", ")
    return F.when(m.isNull(), F.lit("null")).otherwise(F.concat(F.lit("{"), body, F.lit("}")))


def metric_line(name="name", timestamp_ms="timestamp_ms", fields="fields", tags="tags") -> Column:
    """``Metric{name='mem', timestamp='1704067200000', fields={...}, tags={...}}``."""
    return F.concat(
        F.lit("Metric{name='"), F.coalesce(_col(name), F.lit("null")),
        F.lit("', timestamp='"), _col(timestamp_ms).cast("string"),
        F.lit("', fields="), map_text(fields, double_text),
        F.lit(", tags="), map_text(tags), F.lit("}"))
