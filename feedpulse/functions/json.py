"""JSON typing and the coercions applied to post fields.

Bodies are parsed once into a VARIANT (``try_parse_json``), which keeps the
JSON type of every value.  The helpers below read a field out of a variant
and coerce it the way the post metrics expect:

* text fields take any scalar as its text, and are null for a missing key,
  a JSON null, an object or an array;
* flags are true only for JSON ``true`` or the text "true" in any case, and
  false for any other scalar (so ``1`` is false);
* numbers accept JSON numbers and numeric text; integers truncate toward zero.

Every helper has two forms: ``*_sql`` builds Spark SQL text from SQL
arguments (column names or expressions), and the plain form wraps that text
in a Column.  Building expressions as SQL text costs one call into the JVM
per projection instead of one per sub-expression.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sql_str(text: str) -> str:
    """A Spark SQL string literal holding ``text``."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def field_sql(v: str, path: str) -> str:
    """The value at a JSON path as a VARIANT (SQL NULL if absent)."""
    return f"variant_get({v}, {sql_str(path)}, 'variant')"


def json_type_sql(v: str) -> str:
    """JSON type of a variant: string, number, boolean, null, object, array.

    SQL NULL when the value itself is SQL NULL (an absent key).
    """
    s = f"schema_of_variant({v})"
    return (f"CASE WHEN {v} IS NULL THEN NULL WHEN {s} = 'STRING' THEN 'string' "
            f"WHEN {s} = 'BOOLEAN' THEN 'boolean' WHEN {s} = 'VOID' THEN 'null' "
            f"WHEN startswith({s}, 'OBJECT') THEN 'object' "
            f"WHEN startswith({s}, 'ARRAY') THEN 'array' ELSE 'number' END")


def text_to_double_sql(text: str) -> str:
    """Numeric text as a finite DOUBLE, else null."""
    d = f"try_cast({text} AS DOUBLE)"
    return f"CASE WHEN NOT isnan({d}) AND abs({d}) != double('infinity') THEN {d} END"


def text_to_bigint_sql(text: str) -> str:
    """Numeric text truncated toward zero to BIGINT, else null.

    Whole-number text converts exactly; other numeric text (fractions,
    exponents) goes through DOUBLE.
    """
    return f"coalesce(try_cast({text} AS BIGINT), try_cast({text_to_double_sql(text)} AS BIGINT))"


def scalar_text_sql(v: str, t: str) -> str:
    """A scalar as its text (strings unchanged); null otherwise.

    ``t`` is the value's JSON type (see :func:`json_type_sql`).
    """
    return f"CASE WHEN {t} IN ('string', 'number', 'boolean') THEN variant_get({v}, '$', 'string') END"


def coerce_flag_sql(v: str, t: str) -> str:
    """Boolean flag: JSON true or text 'true' in any case; other scalars false."""
    return (f"CASE WHEN {t} = 'boolean' THEN variant_get({v}, '$', 'boolean') "
            f"WHEN {t} = 'string' THEN lower(variant_get({v}, '$', 'string')) = 'true' "
            f"WHEN {t} = 'number' THEN false END")


def _as_text(v: str) -> str:
    return f"variant_get({v}, '$', 'string')"


def coerce_double_sql(v: str, t: str) -> str:
    """A JSON number or numeric text as a finite DOUBLE; null otherwise."""
    return f"CASE WHEN {t} IN ('number', 'string') THEN {text_to_double_sql(_as_text(v))} END"


def coerce_bigint_sql(v: str, t: str) -> str:
    """A JSON number or numeric text truncated toward zero; null otherwise."""
    return f"CASE WHEN {t} IN ('number', 'string') THEN {text_to_bigint_sql(_as_text(v))} END"


def document_value_sql(v: str) -> str:
    """Archive form of one top-level post value, as a VARIANT.

    Strings stay strings, arrays stay arrays, numbers and booleans become
    their text (whole numbers without a fraction), nested objects become
    compact JSON text with sorted keys.  JSON null maps to SQL NULL so that
    the caller can drop it.
    """
    s = f"schema_of_variant({v})"
    d = f"variant_get({v}, '$', 'double')"
    return (f"CASE WHEN {s} = 'VOID' THEN CAST(NULL AS VARIANT) "
            f"WHEN {s} = 'STRING' OR startswith({s}, 'ARRAY') THEN {v} "
            f"WHEN startswith({s}, 'OBJECT') THEN CAST(to_json({v}) AS VARIANT) "
            f"WHEN {s} = 'DOUBLE' AND {d} % 1 = 0 "
            f"THEN CAST(format_string('%.0f', {d} + 0D) AS VARIANT) "
            f"ELSE CAST(variant_get({v}, '$', 'string') AS VARIANT) END")


# Column forms, taking SQL arguments.

def parse_json_text(text: str) -> Column:
    """Parse standard JSON text into a VARIANT; null for invalid text."""
    return F.expr(f"try_parse_json({text})")


def field(v: str, path: str) -> Column:
    """Column form of :func:`field_sql`."""
    return F.expr(field_sql(v, path))


def json_type(v: str) -> Column:
    """Column form of :func:`json_type_sql`."""
    return F.expr(json_type_sql(v))


def scalar_text(v: str) -> Column:
    """Column form of :func:`scalar_text_sql`, typing the value itself."""
    return F.expr(scalar_text_sql(v, json_type_sql(v)))


def coerce_flag(v: str) -> Column:
    """Column form of :func:`coerce_flag_sql`, typing the value itself."""
    return F.expr(coerce_flag_sql(v, json_type_sql(v)))


def coerce_double(v: str) -> Column:
    """Column form of :func:`coerce_double_sql`, typing the value itself."""
    return F.expr(coerce_double_sql(v, json_type_sql(v)))


def coerce_bigint(v: str) -> Column:
    """Column form of :func:`coerce_bigint_sql`, typing the value itself."""
    return F.expr(coerce_bigint_sql(v, json_type_sql(v)))


def text_to_double(text: str) -> Column:
    """Column form of :func:`text_to_double_sql`."""
    return F.expr(text_to_double_sql(text))


def text_to_bigint(text: str) -> Column:
    """Column form of :func:`text_to_bigint_sql`."""
    return F.expr(text_to_bigint_sql(text))


def document_text(v: str) -> Column:
    """Column form of :func:`document_value_sql`."""
    return F.expr(document_value_sql(v))
