"""Time windows and numeric formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The largest epoch seconds that a TIMESTAMP, in 64-bit microseconds, can hold.
_MAX_EPOCH_SECONDS = 9.2e12


def window_start(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned tumbling window holding ``ts``.

    Windows are half-open: a time on a boundary belongs to the later window.
    """
    return F.window(ts, f"{int(seconds)} seconds").start


def window_end(start: Column, seconds: int) -> Column:
    """End of the window that starts at ``start``."""
    return start + F.expr(f"INTERVAL {int(seconds)} SECONDS")


def epoch_seconds_to_timestamp(seconds: str) -> Column:
    """Epoch seconds (a DOUBLE SQL expression) as a TIMESTAMP; null when out of range."""
    return F.expr(f"CASE WHEN abs({seconds}) < {_MAX_EPOCH_SECONDS} THEN timestamp_seconds({seconds}) END")


def as_float32(x: str) -> Column:
    """Round a DOUBLE to the nearest 32-bit float (ties to even)."""
    return F.expr(f"CAST({x} AS FLOAT)")


def number_text_sql(x: str) -> str:
    """A number as plain decimal text, never in exponent notation."""
    s = f"CAST({x} AS STRING)"
    exact = (f"CAST(CASE WHEN abs({x}) < 1.0 THEN try_cast({x} AS DECIMAL(38,30)) "
             f"ELSE try_cast({x} AS DECIMAL(38,6)) END AS STRING)")
    plain = f"regexp_replace(regexp_replace({exact}, r'0+\\z', ''), r'\\.\\z', '')"
    return f"CASE WHEN contains({s}, 'E') AND {exact} IS NOT NULL THEN {plain} ELSE {s} END"


def number_text(x: str) -> Column:
    """Column form of :func:`number_text_sql`."""
    return F.expr(number_text_sql(x))


def utc_day(ts: str) -> Column:
    """The UTC calendar date of a TIMESTAMP, whatever the session time zone."""
    return F.expr(f"date_from_unix_date(CAST(floor(unix_seconds({ts}) / 86400) AS INT))")
