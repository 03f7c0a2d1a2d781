"""Batch jobs over a folder of tables.

Each function takes a Spark session and the folder that holds the tables
(``feed_messages``, ``topic_records``, ``archived_posts``,
``stored_metrics``, each ``<name>.parquet``) and returns a DataFrame.
Nothing is collected to the driver; the caller decides how to write or
show the result.
"""

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.operators import heavy_hitters, reports, sequences, word_rollup
from feedpulse.operators.archive import merge_post_archive as _merge_archive
from feedpulse.operators.archive import new_post_documents, upsert_metric_documents
from feedpulse.operators.dedup import first_copies
from feedpulse.operators.documents import archive_post_fields as _archive_post_fields
from feedpulse.operators.documents import metric_documents as _metric_documents
from feedpulse.operators.documents import post_documents as _post_documents
from feedpulse.operators.metrics import (
    assign_windows,
    flag_metrics,
    latest_gap,
    title_word_counts as _title_word_counts,
    top_values,
    window_metrics as _window_metrics,
    window_post_counts as _window_post_counts,
)
from feedpulse.operators.parse import (
    classify,
    drop_api_errors as _drop_api_errors,
    drop_forbidden_literal as _drop_forbidden_literal,
    drop_malformed as _drop_malformed,
    drop_postless as _drop_postless,
    extract_posts as _extract_posts,
    parse_responses as _parse_responses,
    title_tokens as _title_tokens,
)
from feedpulse.plans.flows import (
    ARRIVAL_ORDER,
    first_post_documents,
    first_posts,
    posts_by_arrival,
    posts_by_creation,
    slim_posts,
)
from feedpulse.sources.commits import append_once, create_archive, read_newest
from feedpulse.sources.kafka import decode_records, to_kafka_records
from feedpulse.sources.sinks import append_documents, fresh_target, read_documents
from feedpulse.sources.messages import (
    read_archived_posts,
    read_messages,
    read_stored_metrics,
    read_topic_records,
    table_path,
)
from feedpulse.schema import DEFAULT_WINDOW_SECONDS

SIX_HOURS = 6 * 3600
DEFAULT_TOPIC = "posts.raw"

# Arrival-time range repaired by the backfill entry point when none is given:
# the first day of the feed span, widened to whole 500-second windows
# (a day is not a whole number of windows).
BACKFILL_START = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
BACKFILL_END = BACKFILL_START + dt.timedelta(seconds=173 * DEFAULT_WINDOW_SECONDS)


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed responses (seq, ingest_ts, feed, value) of a folder of tables.

    The setting ``spark.feedpulse.minPartitions`` spreads them over so many
    tasks, for tables of a few files that a scan cannot split.
    """
    return read_messages(spark, table_path(data_dir, "feed_messages"),
                         min_partitions=int(spark.conf.get("spark.feedpulse.minPartitions", "0")))


def _appended(rows: DataFrame, target: str | None, name: str) -> DataFrame:
    """Append ``rows`` to the folder ``target``, by default a new one under the session's checkpoint folder; read it back."""
    target = target or fresh_target(rows.sparkSession, name)
    append_documents(rows, target, "parquet")
    return read_documents(rows.sparkSession, target, rows.schema, "parquet")


def classified(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed responses with their status and post VARIANT."""
    return classify(messages(spark, data_dir))


# -- sources and message filters -------------------------------------------

def source_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed responses with their declared schema, unchanged."""
    return messages(spark, data_dir)


def drop_forbidden_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed bodies minus null bodies and the exact compact 403 text."""
    return _drop_forbidden_literal(messages(spark, data_dir))


def kafka_records(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Landed bodies shaped as bus records (value bytes, no key)."""
    return to_kafka_records(messages(spark, data_dir), topic)


def ingest_responses(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC,
                     target: str | None = None) -> DataFrame:
    """Ingest job: drop the compact 403 body, append the rest unchanged to the topic's landing folder ``target``.

    To publish to a broker, pass the rows of :func:`kafka_records` to ``write_kafka``.
    """
    kept = _drop_forbidden_literal(messages(spark, data_dir))
    return _appended(kept.select("seq", "ingest_ts", F.lit(topic).alias("topic"),
                                 F.lit(None).cast("binary").alias("key"), "value"), target, "topic")


def kafka_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bus records as messages: UTF-8 text, record time, offset as seq."""
    return decode_records(read_topic_records(spark, table_path(data_dir, "topic_records")))


def parse_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every landed row: ok, malformed, api_error or no_post."""
    return _parse_responses(messages(spark, data_dir))


def drop_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows whose body is a JSON object."""
    return _drop_malformed(messages(spark, data_dir))


def drop_api_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows that are JSON objects but not 403 or 429 errors."""
    return _drop_api_errors(messages(spark, data_dir))


def drop_postless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows that carry a post (status ok)."""
    return _drop_postless(messages(spark, data_dir))


def extract_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed post fields of every ok row, repeats included."""
    return _extract_posts(classified(spark, data_dir))


def title_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The title words of every ok row."""
    return _title_tokens(_extract_posts(classified(spark, data_dir)))


# -- posts and window metrics ----------------------------------------------

def dedup_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """First copy of every post id by (ingest_ts, seq)."""
    posts = first_posts(messages(spark, data_dir))
    return posts.select("id", *[c for c in posts.columns if c != "id"])


def _arrival_posts(spark: SparkSession, data_dir: str, seconds: int = DEFAULT_WINDOW_SECONDS):
    return posts_by_arrival(dedup_posts(spark, data_dir), seconds)


def window_post_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-copy posts per non-empty 500-second arrival window."""
    return _window_post_counts(_arrival_posts(spark, data_dir))


def title_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every title word per 500-second arrival window."""
    return _title_word_counts(_arrival_posts(spark, data_dir))


def most_popular_word_in_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent title word per window (ties to the smallest)."""
    return _top_metric(spark, data_dir, "most_popular_word_in_title")


def most_frequent_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent non-null author per window (ties to the smallest)."""
    return _top_metric(spark, data_dir, "most_frequent_author")


def most_frequent_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent non-null link domain per window (ties to the smallest)."""
    return _top_metric(spark, data_dir, "most_frequent_domain")


def _top_metric(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    posts = _arrival_posts(spark, data_dir)
    counts = _window_post_counts(posts)
    return (counts.join(top_values(posts).select("window_start", column), "window_start", "left")
            .select("window_start", "window_end", column))


def _flag_metric(spark: SparkSession, data_dir: str, column: str, compat: bool = False):
    posts = _arrival_posts(spark, data_dir)
    flags = flag_metrics(posts, compat=compat, order=ARRIVAL_ORDER)
    return flags.select("window_start",
                        (F.col("window_start") + F.expr(f"INTERVAL {DEFAULT_WINDOW_SECONDS} SECONDS"))
                        .alias("window_end"), column)


def percentage_18plus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of posts marked adult per window, 0 to 100."""
    return _flag_metric(spark, data_dir, "percentage_18plus")


def percentage_original_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of posts marked original content per window, 0 to 100."""
    return _flag_metric(spark, data_dir, "percentage_original_content")


def subscribers_since_last_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range of the subscriber count per window."""
    return _flag_metric(spark, data_dir, "subscribers_since_last_stream")


def subscribers_since_last_stream_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legacy subscriber range per window: 0 when a bound is 0 or the first post lacks the count."""
    return _flag_metric(spark, data_dir, "subscribers_since_last_stream", compat=True)


def _gap_metric(spark: SparkSession, data_dir: str, compat: bool) -> DataFrame:
    posts = _arrival_posts(spark, data_dir)
    counts = _window_post_counts(posts)
    gap = latest_gap(posts, compat=compat)
    return (counts.join(gap, "window_start", "left")
            .select("window_start", "window_end",
                    F.coalesce("minutes_since_last_post", F.lit(0).cast("bigint"))
                    .alias("minutes_since_last_post")))


def minutes_since_last_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole minutes between the two newest creation times per window."""
    return _gap_metric(spark, data_dir, compat=False)


def minutes_since_last_post_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legacy time gap per window, creation times held as 32-bit floats."""
    return _gap_metric(spark, data_dir, compat=True)


def window_metrics(spark: SparkSession, data_dir: str,
                   seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """All seven metrics per non-empty arrival window."""
    return _window_metrics(_arrival_posts(spark, data_dir, seconds), seconds)


def window_metrics_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide metrics with the legacy time-gap and subscriber-range figures."""
    return _window_metrics(_arrival_posts(spark, data_dir), compat=True, order=ARRIVAL_ORDER)


def feed_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven metrics per (feed, window); dedup stays across all feeds."""
    return _window_metrics(_arrival_posts(spark, data_dir), keys=("feed",))


def six_hour_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven metrics over six-hour arrival windows."""
    return window_metrics(spark, data_dir, SIX_HOURS)


def created_time_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven metrics over windows of post creation time."""
    return _window_metrics(posts_by_creation(dedup_posts(spark, data_dir)))


def backfill_window_metrics(spark: SparkSession, data_dir: str,
                            start: dt.datetime = BACKFILL_START,
                            end: dt.datetime = BACKFILL_END,
                            seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Window metrics for windows starting in [start, end) only.

    First copies are still decided over the whole input, so a post whose
    first copy arrived before ``start`` is not counted again.  ``start`` and
    ``end`` must be multiples of the window length; the range filter is on
    the arrival time of the first copies, before the metric aggregations.
    """
    for bound in (start, end):
        if int(bound.timestamp()) % seconds:
            raise ValueError(f"{bound} is not a multiple of {seconds} seconds")
    posts = dedup_posts(spark, data_dir).where(
        (F.col("ingest_ts") >= F.lit(start)) & (F.col("ingest_ts") < F.lit(end)))
    return _window_metrics(assign_windows(posts, seconds), seconds)


# -- heavy hitters -----------------------------------------------------------

def approx_title_word_counts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title words holding at least 0.1% of a UTC day's words, with exact counts."""
    return heavy_hitters.daily_title_word_heavy_hitters(dedup_posts(spark, data_dir))


def approx_most_frequent_author_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent author per UTC day, with the day's post counts."""
    return heavy_hitters.daily_top_author(dedup_posts(spark, data_dir))


# -- documents and archives --------------------------------------------------

def post_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive document of every distinct ok message."""
    return _post_documents(classified(spark, data_dir))


def metric_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven metric documents per non-empty window, values as text."""
    return _metric_documents(window_metrics(spark, data_dir))


def _first_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_post_documents(classified(spark, data_dir))


def archive_posts_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Archive job: append id and document of the first copy of every post to ``target``."""
    return _appended(_first_documents(spark, data_dir), target, "post-archive")


def window_metrics_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Metrics job: append seven metric documents per non-empty arrival window to ``target``."""
    return _appended(metric_documents(spark, data_dir), target, "metric-archive")


def post_archive(spark: SparkSession, data_dir: str, target: str | None = None,
                 fmt: str = "json", options: dict | None = None) -> DataFrame:
    """Append the first-copy post documents to an archive folder; read it back.

    ``target`` defaults to a new folder under the session's checkpoint
    folder.  Appending again adds the same documents again (no upsert).
    """
    target = target or fresh_target(spark, "post-archive")
    docs = _first_documents(spark, data_dir)
    append_documents(docs, target, fmt, options)
    return read_documents(spark, target, docs.schema, fmt, options)


def metric_archive(spark: SparkSession, data_dir: str, target: str | None = None,
                   fmt: str = "json", options: dict | None = None) -> DataFrame:
    """Append the metric documents of all seven metrics to one archive; read it back."""
    target = target or fresh_target(spark, "metric-archive")
    docs = metric_documents(spark, data_dir)
    append_documents(docs, target, fmt, options)
    return read_documents(spark, target, docs.schema, fmt, options)


def _topic_classified(spark: SparkSession, data_dir: str) -> DataFrame:
    decoded = decode_records(read_topic_records(spark, table_path(data_dir, "topic_records")))
    return classify(decoded)


def topic_consumer_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Append post documents from bus records to ``target``, first copy by (time, partition, offset)."""
    from feedpulse.plans.flows import RECORD_ORDER
    return _appended(first_post_documents(_topic_classified(spark, data_dir), RECORD_ORDER), target, "post-archive")


def topic_window_metrics_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Append seven metric documents per 500-second window of bus record time to ``target``."""
    from feedpulse.plans.flows import RECORD_ORDER, first_typed_posts
    first = first_typed_posts(_topic_classified(spark, data_dir), ("seq", "ingest_ts", "kafka_partition"), RECORD_ORDER)
    return _appended(_metric_documents(_window_metrics(assign_windows(first))), target, "metric-archive")


def archived_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored post documents of a folder of tables."""
    return read_archived_posts(spark, table_path(data_dir, "archived_posts"))


def stored_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored metric documents of a folder of tables."""
    return read_stored_metrics(spark, table_path(data_dir, "stored_metrics"))


def resume_archive_after_stop(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Append the documents of posts that the stopped run has not archived yet to ``target``."""
    return _appended(new_post_documents(_first_documents(spark, data_dir), archived_posts(spark, data_dir)), target, "post-archive")


def merge_post_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive after an insert-only merge of the new posts."""
    return _merge_archive(archived_posts(spark, data_dir), _first_documents(spark, data_dir))


def upsert_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored metric documents with recomputed windows replaced."""
    fresh = metric_documents(spark, data_dir)
    return upsert_metric_documents(stored_metrics(spark, data_dir), fresh)


def compact_post_archive(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the post archive with the first stored document of every post only; read it back.

    ``target`` defaults to a new folder under the session's checkpoint folder.
    """
    target = target or fresh_target(spark, "compact-post-archive")
    kept = first_copies(archived_posts(spark, data_dir), "id", ("archived_at", "object_id"))
    append_documents(kept, target, "parquet")
    return read_documents(spark, target, kept.schema, "parquet")


def archive_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post ids stored more than once, and whether their documents differ."""
    return reports.archive_duplicate_ids(archived_posts(spark, data_dir))


def stored_metric_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows and metrics stored more than once, and whether the values differ."""
    return reports.stored_metric_conflicts(stored_metrics(spark, data_dir))


def archive_post_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed post fields read back from the stored post documents."""
    return _archive_post_fields(archived_posts(spark, data_dir))


# -- reports -----------------------------------------------------------------

def message_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct messages per (feed, status)."""
    return reports.message_status_counts(classified(spark, data_dir))


def quarantine_messages(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Append every non-ok message once, with its status and raw body, to the quarantine table ``target``."""
    return _appended(reports.quarantine_messages(classified(spark, data_dir)), target, "quarantine")


def post_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many ok messages carry each top-level post key with each JSON type."""
    return reports.post_key_profile(classified(spark, data_dir))


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post id: ok rows, distinct copies, first and last arrival."""
    return reports.repeat_report(_extract_posts(classified(spark, data_dir)))


def window_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct messages per (500-second arrival window, status)."""
    return reports.window_status_counts(classified(spark, data_dir))


def feed_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (feed, UTC day): messages, ok messages and posts first seen."""
    c = classified(spark, data_dir)
    return reports.feed_daily_activity(c, first_posts(messages(spark, data_dir)))


def feed_subscriber_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily low, high and last subscriber count per feed, over first copies."""
    return reports.feed_subscriber_daily(dedup_posts(spark, data_dir))


def post_fetch_delay_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts of posts first fetched long after creation, per feed."""
    return reports.post_fetch_delay_daily(dedup_posts(spark, data_dir))


def late_landing_report(spark: SparkSession, data_dir: str, allowance: int = 3600) -> DataFrame:
    """Daily counts of messages that landed after their window had closed, to size the streaming lateness."""
    return reports.late_landings(messages(spark, data_dir), allowance)


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stretch of polls of a feed that brought no usable post, and when the feed recovered."""
    return sequences.feed_outages(classified(spark, data_dir))


def post_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What changed in a post between two fetches, such as a deleted author or a later adult mark."""
    return sequences.post_revisions(_extract_posts(reports.one_per_seq(slim_posts(classified(spark, data_dir)))))


def delivery_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message numbers that never arrived or came again, per bus partition and for the landed responses."""
    records = read_topic_records(spark, table_path(data_dir, "topic_records"))
    return sequences.delivery_ledger(
        records.selectExpr("concat(topic, '/', kafka_partition) AS log", "kafka_offset AS number")
        .unionByName(messages(spark, data_dir).selectExpr("'landing' AS log", "seq AS number")))


def top_posts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten posts of each feed and day with the highest score, by the last score seen."""
    return reports.top_posts_daily(classified(spark, data_dir))


def title_word_rollup(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Top title words per day, built from the word summaries that are stored once per window.

    ``target`` is an archive of summaries (a new one under the session's
    checkpoint folder by default).  Summaries of windows that it has already
    are replaced, so that a window never counts twice.
    """
    if target is None:
        target = fresh_target(spark, "word-summaries")
        create_archive(spark, target, word_rollup.SUMMARY_SCHEMA)
    summaries = word_rollup.word_summaries(title_word_counts(spark, data_dir))
    append_once(summaries.select(*word_rollup.SUMMARY_SCHEMA.names), target, uuid.uuid4().hex)
    return word_rollup.daily_top_words(read_newest(spark, target, word_rollup.SUMMARY_SCHEMA, ["window_start"]))
