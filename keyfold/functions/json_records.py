"""Decode and encode flat JSON records with built-in Spark expressions.

Messages are decoded leniently, the way a JVM JSON binder fills a class:
keys match field names ignoring case, numbers may arrive as quoted text,
absent integers read as 0 and absent strings as null.  It is
strict where silently accepting input would hide data loss: a message must
be exactly one JSON object, a field may not appear twice, and an integer
field must hold a value that fits its type.  Every rejected message carries
a reason so callers can route it aside instead of producing a row of zeros.

All parsing is JVM-side (``from_json`` / ``json_object_keys``); no Python
runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.functions.text import utf8_text

# Parser options: standard JSON only (no single quotes, no NaN literals).
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

STUDENT_FIELDS = ("id", "name", "password", "age")
METRIC_FIELDS = ("name", "timestamp", "fields", "tags")

# Rejection reasons of student messages, in the order they are tested.
REASONS = ("null", "empty", "malformed", "not_object", "repeated_field", "bad_number")
# Metric messages share the first five and then test their own fields.
METRIC_REASONS = ("null", "empty", "malformed", "not_object", "repeated_field",
                  "bad_name", "bad_timestamp", "bad_fields", "bad_tags")

_INT_TEXT = r"^-?[0-9]+\z"
_NUMBER_TEXT = r"^\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*$"
# Messages as producers usually write them: all fields once and in order, no white space,
# no escapes.  They are known to decode, so one typed parse reads them.
_STRING = r'"[^"\\\x00-\x1f]*+"'
_INTEGER = r"-?(?:0|[1-9][0-9]*+)"
_ENTRY, _TAG = rf"{_STRING}:{_INTEGER}(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+", f"{_STRING}:{_STRING}"
_USUAL_STUDENT = rf'^\{{"age":{_INTEGER},"id":{_INTEGER},"name":{_STRING},"password":{_STRING}\}}\z'
_USUAL_METRIC = (rf'^\{{"fields":\{{(?:{_ENTRY}(?:,{_ENTRY})*+)?+\}},"name":{_STRING},'
                 rf'"tags":\{{(?:{_TAG}(?:,{_TAG})*+)?+\}},"timestamp":{_INTEGER}\}}\z')
# What the parser makes of a number with a fraction or an exponent, or text that looks so.
_REWRITTEN = r'^(?:-?[0-9]+(?=[.eE])(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|"-?Infinity")\z'
# Everything up to the next number outside a string, then that number.
_NEXT_NUMBER = r'\G((?:"(?:[^"\\]|\\.)*+"|[^"0-9-])*+)(-?[0-9][0-9.eE+-]*+)'
_WRITTEN = "\x01"
_BLANK = r"(?U)^\s*$"
# Text that may have been a number, a truth value, an object or an array in JSON.
_NOT_PLAIN = r"^(-?[0-9]|true$|false$|\{|\[)"


def _mark(text: Column) -> Column:
    """A key that no message can hold by itself: the hash of its whole text."""
    return F.xxhash64(text).cast("string")


def _wrapped(text: Column) -> Column:
    """``text`` parsed inside ``[...]`` as an array of objects (string values).

    An object with the text's mark follows it.  The text is one object exactly
    when the array holds one map and then the mark: several values give more
    entries, and a text that closes the array itself (``{"a":1}] x``) hides the
    mark.  Nested values come back as their JSON text; strings come back
    unescaped.
    """
    return F.from_json(F.concat(F.lit("["), text, F.lit(',{"'), _mark(text), F.lit('":""}]')),
                       "array<map<string,string>>", STRICT_JSON)


def _is_single_value(text: Column) -> Column:
    wrapped = F.from_json(F.concat(F.lit("["), text, F.lit(',"'), _mark(text), F.lit('"]')),
                          "array<string>", STRICT_JSON)
    return F.coalesce((F.size(wrapped) == 2) & (F.get(wrapped, F.lit(1)) == _mark(text)), F.lit(False))


def _stage_object(df: DataFrame, fields, usual: str) -> DataFrame:
    """Add ``_usual`` (the text matches that pattern) and for other texts ``_obj`` (the
    top-level object), ``_rep`` (a field appears twice ignoring case) and ``_fm`` (the
    fields with lower-cased keys).

    Each costly step gets its own column so that it runs once per message:
    Spark does not share a JSON parse written twice in one expression.
    ``json_object_keys`` lists keys as written, duplicates included, so both
    ``{"id":1,"id":2}`` and ``{"id":1,"ID":2}`` count as repeats; the object
    is filtered once to the keys that match a field and those keys are
    lower-cased only when nothing repeats, so they are unique.
    """
    text = F.col("text")
    staged = (df.withColumn("_usual", F.coalesce(text.rlike(usual), F.lit(False)))
              .withColumn("_w", F.when(~F.col("_usual"), _wrapped(text)))
              .withColumn("_obj", F.when(
                  (F.size("_w") == 2) & F.map_contains_key(F.get("_w", F.lit(1)), _mark(text)), F.get("_w", F.lit(0))))
              .withColumn("_lk", F.when(F.col("_obj").isNotNull(), F.filter(
                  F.transform(F.json_object_keys(text), lambda k: F.lower(k)),
                  lambda k: k.isin(*fields)))))
    repeated = F.coalesce(F.size("_lk") > F.size(F.array_distinct("_lk")), F.lit(False))
    matched = F.map_filter("_obj", lambda k, v: F.lower(k).isin(*fields))
    return (staged.withColumn("_rep", F.when(F.col("_obj").isNotNull(), repeated))
            .withColumn("_fm", F.when(~F.col("_rep"),
                                      F.transform_keys(matched, lambda k, v: F.lower(k))))
            .drop("_w", "_lk"))


def _reason(value: Column, text: Column, obj: Column, repeated: Column, numbers_ok: Column,
            number_reason: str = "bad_number") -> Column:
    return (F.when(value.isNull(), F.lit("null"))
            .when(text.rlike(_BLANK), F.lit("empty"))
            .when(obj.isNull() & ~F.col("_usual"), F.when(_is_single_value(text), F.lit("not_object"))
                  .otherwise(F.lit("malformed")))
            .when(repeated, F.lit("repeated_field"))
            .when(~numbers_ok, F.lit(number_reason)))


def decode_students(topic: DataFrame, value: str = "value") -> DataFrame:
    """Decode student messages; adds ``text``, ``id``, ``name``, ``password``,
    ``age`` and ``reason`` (null for a decoded row).

    Keep ``reason IS NULL`` for the typed rows and the rest for quarantine.
    The other input columns pass through unchanged.
    """
    v = F.col(value)
    staged = _stage_object(topic.withColumn("text", utf8_text(v)), STUDENT_FIELDS, _USUAL_STUDENT)
    obj = F.col("_obj")
    fm = F.col("_fm")
    staged = staged.withColumn("_typed", F.when(F.col("_usual"), F.from_json(F.col("text"), _STUDENT_SCHEMA, STRICT_JSON)))
    staged = staged.select("*", *[F.coalesce(F.col("_typed").getField(f), fm.getItem(f)).alias(f"_{f}") for f in STUDENT_FIELDS])
    numbers_ok = _int_text_ok(F.col("_id"), "int") & _int_text_ok(F.col("_age"), "int")
    reason = _reason(v, F.col("text"), obj, F.col("_rep"), numbers_ok)
    return (staged
            .withColumn("reason", reason)
            .withColumn("id", F.coalesce(F.col("_id").try_cast("int"), F.lit(0)))
            .withColumn("name", _as_written(F.col("_name"), "name"))
            .withColumn("password", _as_written(F.col("_password"), "password"))
            .withColumn("age", F.coalesce(F.col("_age").try_cast("int"), F.lit(0)))
            .drop("_usual", "_typed", "_obj", "_fm", "_id", "_name", "_password", "_age", "_rep"))


def _numbers_marked(field: str) -> Column:
    """The text of a top-level field, where numbers are strings that begin with a mark and
    keep their digits.  Costs two passes, so it is asked only where digits are in doubt."""
    text = F.regexp_replace("text", _NEXT_NUMBER, r'$1"\\u0001$2"')
    top = F.map_filter(F.from_json(text, "map<string,string>", STRICT_JSON), lambda k, v: F.lower(k) == field)
    return F.get(F.map_values(top), F.lit(0))


def _unless_number(value: Column, marked: Column) -> Column:
    """``value``, or the digits of ``marked`` if it is a number: the parser alone turns
    ``1.50`` into ``1.5``."""
    return F.when(marked.startswith(_WRITTEN), F.substring(marked, 2, 2**31 - 1)).otherwise(value)


def _as_written(value: Column, field: str) -> Column:
    """A text field's value, where a number keeps its digits."""
    return F.when(value.rlike(_REWRITTEN), _unless_number(value, _numbers_marked(field))).otherwise(value)


def _tags_as_written() -> Column:
    """The tags, where numbers keep their digits."""
    in_doubt = F.exists(F.map_values("_tags"), lambda v: F.coalesce(v.rlike(_REWRITTEN), F.lit(False)))
    # An array of one binds the marked tags, so they are parsed once.
    fixed = F.transform(F.array(_nested_map(_numbers_marked("tags"))), lambda marked: F.transform_values(
        "_tags", lambda k, v: _unless_number(v, F.try_element_at(marked, k))))
    return F.when(in_doubt, F.get(fixed, F.lit(0))).otherwise(F.col("_tags"))


def _int_text_ok(txt: Column, type_name: str) -> Column:
    return txt.isNull() | (txt.rlike(_INT_TEXT) & txt.try_cast(type_name).isNotNull())


_STUDENT_SCHEMA = "struct<id:string,name:string,password:string,age:string>"
# Metric points are read in one pass when the message spells their keys in lower case.
_METRIC_SCHEMA = "struct<name:string,timestamp:string,fields:map<string,string>,tags:map<string,string>>"


def _nested(key: str, text_col: str) -> Column:
    """A nested object as map<string,string>: from the typed pass when the
    message uses the lower-case key ``key``, else by parsing its text."""
    typed = F.col("_typed").getField(key)
    use_typed = F.col("_usual") | (F.map_contains_key("_obj", key) & F.col("_typed").isNotNull())
    return F.when(use_typed, typed).otherwise(_nested_map(F.col(text_col)))


def _nested_map(txt: Column) -> Column:
    return F.from_json(txt, "map<string,string>", STRICT_JSON)


def _json_types(txt: Column, key: Column | None = None) -> Column:
    """The JSON types of an object's values, or of those whose key is ``key``
    ignoring case.  Costs a parse, so it is asked only where text is in doubt."""
    entries = F.from_json(txt, "map<string,variant>", STRICT_JSON)
    if key is not None:
        entries = F.map_filter(entries, lambda k, v: F.lower(k) == key)
    return F.transform(F.map_values(entries), lambda v: F.schema_of_variant(v))


def _is_nested_object(key: str, text_col: str) -> Column:
    """Whether the field is absent, null or an object; quoted text of an object isn't
    one.  The typed pass has already told for keys in lower case."""
    plain = F.col(text_col).isNull() | F.map_contains_key("_obj", key)
    return F.when(plain, True).otherwise(
        F.exists(_json_types(F.col("text"), F.lit(key)), lambda t: t.startswith("OBJECT")))


def decode_metrics(topic: DataFrame, value: str = "value") -> DataFrame:
    """Decode metric points; adds ``text``, ``name``, ``timestamp_ms``,
    ``event_time``, ``fields`` (map<string,double>), ``tags``
    (map<string,string>) and ``reason`` (null for a decoded row).

    ``timestamp_ms`` is taken as given (a value in seconds is not repaired);
    field values that are numbers or numeric text become doubles, anything
    else a null entry.
    """
    v = F.col(value)
    staged = _stage_object(topic.withColumn("text", utf8_text(v)), METRIC_FIELDS, _USUAL_METRIC)
    obj = F.col("_obj")
    fm = F.col("_fm")
    staged = staged.select("*", fm.getItem("fields").alias("_fields_txt"), fm.getItem("tags").alias("_tags_txt"))
    staged = (staged
              .withColumn("_typed", F.when(
                  F.col("_usual") | F.map_contains_key("_obj", "fields") | F.map_contains_key("_obj", "tags"),
                  F.from_json(F.col("text"), _METRIC_SCHEMA, STRICT_JSON)))
              .withColumn("_name", F.when(F.col("_usual"), F.col("_typed.name")).otherwise(fm.getItem("name")))
              .withColumn("_ts", F.when(F.col("_usual"), F.col("_typed.timestamp")).otherwise(fm.getItem("timestamp")))
              .withColumn("_fields_raw", _nested("fields", "_fields_txt"))
              .withColumn("_tags", _nested("tags", "_tags_txt")))
    ts_ok = _int_text_ok(F.col("_ts"), "bigint")
    name_ok = F.when(F.col("_name").rlike(_NOT_PLAIN), F.exists(
        _json_types(F.col("text"), F.lit("name")), lambda t: t == "STRING")).otherwise(True)
    fields_ok = F.col("_fields_txt").isNull() | (F.col("_fields_raw").isNotNull() & _is_nested_object("fields", "_fields_txt"))
    nested = F.exists(F.map_values("_tags"), lambda x: F.coalesce(x.rlike(r"^[\[{]"), F.lit(False)))
    flat_tags = F.when(nested, ~F.exists(_json_types(F.col("_tags_txt")), lambda t: t.rlike("^(OBJECT|ARRAY)"))).otherwise(True)
    tags_ok = F.col("_tags_txt").isNull() | (
        F.col("_tags").isNotNull() & _is_nested_object("tags", "_tags_txt") & flat_tags)
    reason = (F.when(v.isNull(), F.lit("null"))
              .when(F.col("text").rlike(_BLANK), F.lit("empty"))
              .when(obj.isNull() & ~F.col("_usual"), F.when(_is_single_value(F.col("text")), F.lit("not_object"))
                    .otherwise(F.lit("malformed")))
              .when(F.col("_rep"), F.lit("repeated_field"))
              .when(~name_ok, F.lit("bad_name"))
              .when(~ts_ok, F.lit("bad_timestamp"))
              .when(~fields_ok, F.lit("bad_fields"))
              .when(~tags_ok, F.lit("bad_tags")))
    ts_ms = F.coalesce(F.col("_ts").try_cast("bigint"), F.lit(0).cast("bigint"))
    return (staged
            .withColumn("reason", reason)
            .withColumn("name", F.col("_name"))
            .withColumn("timestamp_ms", ts_ms)
            .withColumn("event_time", F.timestamp_millis(ts_ms))
            .withColumn("fields", F.transform_values(
                F.col("_fields_raw"), lambda k, x: F.when(x.rlike(_NUMBER_TEXT), x.try_cast("double"))))
            .withColumn("tags", _tags_as_written())
            .drop("_usual", "_obj", "_fm", "_name", "_ts", "_fields_txt", "_tags_txt", "_rep",
                  "_typed", "_fields_raw", "_tags"))


def only_decoded(decoded: DataFrame, columns) -> DataFrame:
    """Keep the rows that decoded (``reason`` null), projected to ``columns``.

    Written as a conditional flat map (``inline`` over a zero- or one-element
    array) rather than a filter: a filter on ``reason`` would be pushed below
    the decoding projection and parse every message a second time.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    row = F.struct(*cols)
    kept = F.filter(F.array(F.struct(row.alias("r"), F.col("reason").alias("reason"))),
                    lambda e: e["reason"].isNull())
    return decoded.select(F.inline(F.transform(kept, lambda e: e["r"])))


def only_rejected(decoded: DataFrame, columns) -> DataFrame:
    """Keep the rows that did not decode, projected to ``columns``."""
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    kept = F.filter(F.array(F.struct(F.struct(*cols).alias("r"), F.col("reason").alias("reason"))),
                    lambda e: e["reason"].isNotNull())
    return decoded.select(F.inline(F.transform(kept, lambda e: e["r"])))


# JSON short escapes for control characters; the rest use \u00xx (lower case).
_SHORT_ESCAPES = {0x08: "\\b", 0x0C: "\\f", 0x0A: "\\n", 0x0D: "\\r", 0x09: "\\t"}


def json_string_literal(c) -> Column:
    """A string as a JSON string literal (quotes included), UTF-8 kept raw.

    Quote and backslash are escaped with a backslash; control characters
    below U+0020 use the short escapes or ``\\u00xx`` with lower-case hex.
    The per-character replacements only run on the rare values that contain
    a control character.
    """
    s = F.col(c) if isinstance(c, str) else c
    basic = F.replace(F.replace(s, F.lit("\\"), F.lit("\\\\")), F.lit('"'), F.lit('\\"'))
    controls = basic
    for code in range(0x20):
        escape = _SHORT_ESCAPES.get(code, "\\u%04x" % code)
        controls = F.replace(controls, F.lit(chr(code)), F.lit(escape))
    body = F.when(s.rlike("[\\x00-\\x1f]"), controls).otherwise(basic)
    return F.concat(F.lit('"'), body, F.lit('"'))


def encode_student_json(id_col="id", name="name", password="password", age="age") -> Column:
    """``{"age":18,"id":1,"name":"a","password":"b"}``: keys in alphabetical
    order, no white space, null strings left out."""
    def opt(key, c):
        col = F.col(c) if isinstance(c, str) else c
        return F.when(col.isNull(), F.lit("")).otherwise(
            F.concat(F.lit(f',"{key}":'), json_string_literal(col)))
    age_c = F.col(age) if isinstance(age, str) else age
    id_c = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.concat(F.lit('{"age":'), age_c.cast("string"), F.lit(',"id":'), id_c.cast("string"),
                    opt("name", name), opt("password", password), F.lit("}"))


def encode_metric_json(fields="fields", name="name", tags="tags", timestamp_ms="timestamp_ms") -> Column:
    """``{"fields":{...},"name":"mem","tags":{...},"timestamp":123}``."""
    def c(x):
        return F.col(x) if isinstance(x, str) else x
    return F.to_json(F.struct(c(fields).alias("fields"), c(name).alias("name"),
                              c(tags).alias("tags"), c(timestamp_ms).alias("timestamp")))
