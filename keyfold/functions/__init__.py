"""Column expressions shared by the operators and jobs."""

from keyfold.functions.text import (
    java_concat,
    java_trim,
    map_text,
    metric_line,
    student_line,
    utf8_text,
    wrap_int32,
)
from keyfold.functions.json_records import (
    decode_metrics,
    decode_students,
    encode_metric_json,
    encode_student_json,
    json_string_literal,
    only_decoded,
    only_rejected,
)

__all__ = [
    "decode_metrics",
    "decode_students",
    "encode_metric_json",
    "encode_student_json",
    "java_concat",
    "java_trim",
    "json_string_literal",
    "map_text",
    "metric_line",
    "only_decoded",
    "only_rejected",
    "student_line",
    "utf8_text",
    "wrap_int32",
]
