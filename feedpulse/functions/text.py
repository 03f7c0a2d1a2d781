"""Title tokenizer."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The separators: ASCII space, tab, line feed, vertical tab, form feed and
# carriage return.  No-break and zero-width spaces stay inside words.
SEPARATOR_CLASS = r"[ \t\n\x0B\f\r]"


def tokenize_sql(title: str) -> str:
    """SQL text of :func:`tokenize` for a SQL argument."""
    stripped = f"regexp_replace({title}, r'{SEPARATOR_CLASS}+\\z', '')"
    return (f"CASE WHEN {title} IS NULL THEN CAST(NULL AS ARRAY<STRING>) "
            f"WHEN {stripped} = '' AND {title} != '' THEN CAST(array() AS ARRAY<STRING>) "
            f"ELSE split({stripped}, r'{SEPARATOR_CLASS}+', -1) END")


def tokenize(title: str) -> Column:
    """Split a title into words on runs of ASCII white space.

    ``title`` is a SQL expression, usually a column name.  Case,
    punctuation and every other character are kept.  Trailing separators
    give no token, a leading separator gives one empty token first, a title
    of separators only gives an empty array, the empty title gives ``[""]``
    and a null title gives null.
    """
    return F.expr(tokenize_sql(title))
