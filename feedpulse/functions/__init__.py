"""Column expressions used by the operators (JSON typing, text, time).

Functions take SQL expressions (usually column names) and return Columns;
the ``*_sql`` forms return the SQL text itself, for building whole
projections in one call.
"""

from feedpulse.functions.json import (
    coerce_bigint,
    coerce_bigint_sql,
    coerce_double,
    coerce_double_sql,
    coerce_flag,
    coerce_flag_sql,
    document_text,
    document_value_sql,
    field,
    field_sql,
    json_type,
    json_type_sql,
    parse_json_text,
    scalar_text,
    scalar_text_sql,
    sql_str,
    text_to_bigint,
    text_to_bigint_sql,
    text_to_double,
    text_to_double_sql,
)
from feedpulse.functions.text import SEPARATOR_CLASS, tokenize, tokenize_sql
from feedpulse.functions.time import (
    as_float32,
    epoch_seconds_to_timestamp,
    number_text,
    number_text_sql,
    utc_day,
    window_end,
    window_start,
)

__all__ = [
    "coerce_bigint", "coerce_bigint_sql", "coerce_double", "coerce_double_sql",
    "coerce_flag", "coerce_flag_sql", "document_text", "document_value_sql", "field",
    "field_sql", "json_type", "json_type_sql", "parse_json_text", "scalar_text",
    "scalar_text_sql", "sql_str", "text_to_bigint", "text_to_bigint_sql", "text_to_double",
    "text_to_double_sql", "SEPARATOR_CLASS", "tokenize", "tokenize_sql", "as_float32",
    "epoch_seconds_to_timestamp", "number_text", "number_text_sql", "utc_day", "window_end", "window_start",
]
