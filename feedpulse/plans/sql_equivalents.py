"""Plain SQL statements of the batch queries, for DuckDB.

Each file in ``sql/`` states one query's result in DuckDB SQL over the raw
tables, registered as views under their table names.  They are an
independent statement of the parse, dedup and metric rules, used to check
the Spark jobs; ``classified_posts.sql`` is the shared WITH prefix.
"""

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")
_PREFIX = "classified_posts"

# Window settings of the shared prefix: length, extra grouping key, time.
_ARRIVAL = {
    "{{seconds}}": "500",
    "{{group}}": "''",
    "{{start}}": "to_timestamp(epoch_us(ingest_ts) // 500000000 * 500)",
    "{{filter}}": "true",
}
_WINDOW_SETTINGS = {
    "six_hour_window_metrics": {
        "{{seconds}}": "21600",
        "{{start}}": "to_timestamp(epoch_us(ingest_ts) // 21600000000 * 21600)",
    },
    "feed_window_metrics": {"{{group}}": "feed"},
    "created_time_window_metrics": {
        "{{start}}": "to_timestamp(floor(created_utc / 500) * 500)",
        "{{filter}}": "created_utc IS NOT NULL",
    },
}

# Statements over the raw tables only, without the shared prefix.
_STANDALONE = ("drop_forbidden_literal", "source_responses", "ingest_responses", "kafka_records",
               "stored_metric_conflicts", "archive_post_fields",
               "compact_post_archive", "late_landing_report", "delivery_ledger")


def sql_text(name: str) -> str:
    """The runnable SQL of one query (prefix included where needed)."""
    body = (_SQL_DIR / f"{name}.sql").read_text()
    if name in _STANDALONE:
        return body
    prefix = (_SQL_DIR / f"{_PREFIX}.sql").read_text()
    for key, value in {**_ARRIVAL, **_WINDOW_SETTINGS.get(name, {})}.items():
        prefix = prefix.replace(key, value)
    return prefix + "\n" + body


def sql_queries() -> dict[str, str]:
    """All query statements, keyed by query name."""
    return {p.stem: sql_text(p.stem) for p in sorted(_SQL_DIR.glob("*.sql")) if p.stem != _PREFIX}
