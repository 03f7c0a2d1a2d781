"""Operational reports over the raw messages, the posts and the archives.

All are plain aggregations.  Counts of distinct ``seq`` are taken on rows
that are already reduced to one per ``seq`` (copies of a message are
identical), which Spark plans as ordinary hash aggregates.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions import json_type, utc_day, window_end, window_start
from feedpulse.functions.json import coerce_bigint_sql, field_sql, json_type_sql, scalar_text_sql
from feedpulse.schema import DEFAULT_WINDOW_SECONDS, STATUS_OK


def one_per_seq(classified: DataFrame) -> DataFrame:
    """One row per distinct seq; copies of a message are identical."""
    return classified.dropDuplicates(["seq"])


def message_status_counts(classified: DataFrame) -> DataFrame:
    """Per (feed, status): input rows and distinct messages."""
    per_seq = classified.groupBy("feed", "status", "seq").agg(F.count(F.lit(1)).alias("_rows"))
    return per_seq.groupBy("feed", "status").agg(
        F.sum("_rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_messages"),
    )


def quarantine_messages(classified: DataFrame) -> DataFrame:
    """Every non-ok message once per seq, with its status and raw body."""
    bad = classified.where(F.col("status") != STATUS_OK)
    return one_per_seq(bad.select("seq", "ingest_ts", "feed", "value", "status"))


def quarantine_stream_rows(classified: DataFrame) -> DataFrame:
    """Every non-ok input row with its status (no dedup; for streams)."""
    return classified.where(F.col("status") != STATUS_OK) \
        .select("seq", "ingest_ts", "feed", "value", "status")


def post_key_profile(classified: DataFrame) -> DataFrame:
    """How many messages carry each top-level post key with each JSON type."""
    ok = classified.where(F.col("status") == STATUS_OK)
    entries = F.try_variant_get(F.col("post"), "$", "map<string,variant>")
    keyed = ok.select("seq", F.explode(entries).alias("key_name", "v"))
    typed = keyed.select("seq", "key_name", json_type("v").alias("json_type"))
    per_seq = typed.groupBy("key_name", "json_type", "seq").agg(F.count(F.lit(1)).alias("_c"))
    return per_seq.groupBy("key_name", "json_type").agg(F.count(F.lit(1)).alias("n_messages"))


def repeat_report(posts: DataFrame) -> DataFrame:
    """Per post id: ok rows, distinct copies, first and last arrival."""
    per_seq = posts.groupBy("id", "seq").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("ingest_ts").alias("_ts"))
    return per_seq.groupBy("id").agg(
        F.sum("_rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_copies"),
        F.min("_ts").alias("first_ingest_ts"),
        F.max("_ts").alias("last_ingest_ts"),
    )


def window_status_counts(classified: DataFrame,
                         seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Distinct messages per (arrival window, status)."""
    ws = window_start(F.col("ingest_ts"), seconds)
    per_seq = classified.select(ws.alias("window_start"), "status", "seq").dropDuplicates()
    counts = per_seq.groupBy("window_start", "status").agg(F.count(F.lit(1)).alias("n_messages"))
    return counts.select("window_start", window_end(F.col("window_start"), seconds).alias("window_end"),
                         "status", "n_messages")


def feed_daily_activity(classified: DataFrame, first_posts: DataFrame) -> DataFrame:
    """Per (feed, UTC day): messages, ok messages, posts first seen."""
    day = utc_day("ingest_ts")
    msgs = classified.select("feed", day.alias("day"), "seq",
                             (F.col("status") == STATUS_OK).alias("_ok")).dropDuplicates()
    counts = msgs.groupBy("feed", "day").agg(
        F.count(F.lit(1)).alias("n_messages"), F.count_if("_ok").alias("n_ok"))
    new = first_posts.groupBy("feed", day.alias("day")).agg(F.count(F.lit(1)).alias("n_new_posts"))
    return (counts.join(new, ["feed", "day"], "left")
            .select("feed", "day", "n_messages", "n_ok",
                    F.coalesce("n_new_posts", F.lit(0)).cast("bigint").alias("n_new_posts")))


def archive_duplicate_ids(archived: DataFrame) -> DataFrame:
    """Ids stored more than once, with how many distinct documents.

    Documents compare as parsed JSON: each is normalized to compact JSON
    with sorted keys before counting distinct values.
    """
    normalized = F.coalesce(F.to_json(F.try_parse_json("document")), F.col("document"))
    per_doc = archived.groupBy("id", normalized.alias("_doc")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("archived_at").alias("_first"),
        F.max("archived_at").alias("_last"))
    return (per_doc.groupBy("id").agg(
        F.sum("_n").cast("bigint").alias("n_documents"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.min("_first").alias("first_archived_at"),
        F.max("_last").alias("last_archived_at"))
        .where(F.col("n_documents") > 1))


def stored_metric_conflicts(stored: DataFrame) -> DataFrame:
    """(window_start, metric) pairs stored more than once.

    ``n_values`` counts distinct values, null being a value of its own.
    ``latest_value`` is the value of the row written last, ties going to
    the smallest object_id.
    """
    rows = stored.where(F.col("window_start").isNotNull())
    latest_first = F.struct((-F.unix_micros("written_at")).alias("_age"), F.col("object_id"))
    return (
        rows.groupBy("window_start", "metric").agg(
            F.count(F.lit(1)).alias("n_documents"),
            (F.count_distinct("value") + F.max(F.col("value").isNull().cast("int")))
            .cast("bigint").alias("n_values"),
            F.min_by(F.col("value"), latest_first).alias("latest_value"),
        )
        .where(F.col("n_documents") > 1)
    )


def feed_subscriber_daily(first_posts: DataFrame) -> DataFrame:
    """Per (feed, UTC day of arrival): posts and the subscriber count's low, high and last.

    ``last_subscribers`` is the count of the day's latest first copy (by
    arrival, then seq) among those that carry one.
    """
    latest = F.expr("max_by(subreddit_subscribers, CASE WHEN subreddit_subscribers IS NOT NULL "
                    "THEN named_struct('t', ingest_ts, 's', seq) END)")
    return first_posts.groupBy("feed", utc_day("ingest_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.min("subreddit_subscribers").alias("min_subscribers"),
        F.max("subreddit_subscribers").alias("max_subscribers"),
        latest.alias("last_subscribers"),
    )


def post_fetch_delay_daily(first_posts: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per (feed, UTC day of arrival): how long after creation posts were first fetched.

    Counts first copies with a creation time, those fetched more than
    ``late_after_seconds`` after it (backlogged posts, which land in a
    later arrival window than their creation window), and the largest
    delay in whole minutes.
    """
    delay = F.expr("(unix_micros(ingest_ts) / 1e6) - created_utc")
    with_delay = first_posts.where(F.col("created_utc").isNotNull()) \
        .select("feed", utc_day("ingest_ts").alias("day"), delay.alias("_delay"))
    return with_delay.groupBy("feed", "day").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_if(F.col("_delay") > late_after_seconds).alias("n_late"),
        F.floor(F.max("_delay") / 60).cast("bigint").alias("max_delay_minutes"),
    )


def landing_delays(messages: DataFrame, seconds: int = DEFAULT_WINDOW_SECONDS, block: int = 1 << 18) -> DataFrame:
    """Per message, ``behind``: microseconds from the end of its window to the newest arrival time landed before it.

    A message is late under an allowance if it is at least that far behind.
    The newest arrival time so far is taken in two steps, within blocks of
    seq numbers and over the blocks, so that only one row per block is
    ordered in a single task.
    """
    slim = one_per_seq(messages.select("seq", "feed", "ingest_ts")).selectExpr(
        "seq", "feed", "ingest_ts", "unix_micros(ingest_ts) AS at", f"seq DIV {block} AS block")
    so_far = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    earlier = slim.groupBy("block").agg(F.max("at").alias("newest")).select(
        "block", F.max("newest").over(so_far).alias("earlier"))
    before = Window.partitionBy("block").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    micros = seconds * 1_000_000
    return slim.withColumn("newest", F.max("at").over(before)).join(earlier, "block").selectExpr(
        "seq", "feed", "ingest_ts", f"greatest(newest, earlier) - (floor(at / {micros}) + 1) * {micros} AS behind")


def late_seqs(messages: DataFrame, allowance: int = 3600, seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """``seq`` of every message that is late under an allowance in seconds."""
    return landing_delays(messages, seconds).where(F.col("behind") >= allowance * 1_000_000).select("seq")


def late_landings(messages: DataFrame, allowance: int = 3600, seconds: int = DEFAULT_WINDOW_SECONDS,
                  block: int = 1 << 18) -> DataFrame:
    """Per (feed, UTC day): messages, late ones, and the allowance in seconds that leaves none late."""
    return landing_delays(messages, seconds, block).groupBy("feed", utc_day("ingest_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(F.coalesce(F.col("behind") >= allowance * 1_000_000, F.lit(False))).alias("n_late"),
        F.expr("CAST(coalesce(max(IF(behind >= 0, behind DIV 1000000 + 1, 0)), 0) AS BIGINT)").alias("needed_allowance_s"),
    )


def top_posts_daily(classified: DataFrame, n: int = 10) -> DataFrame:
    """Per (feed, UTC day) of the first copy, the ``n`` posts with the highest last known score.

    The first copy and the last score come out of one aggregate, and the
    ranking keeps ``n`` posts per group and task before it shuffles.
    """
    ok = classified.where(F.col("status") == STATUS_OK).selectExpr(
        "seq", "ingest_ts", "feed", *[f"{field_sql('post', '$.' + c)} AS _{c}" for c in ("id", "title", "score")])
    typed = ok.selectExpr("seq", "ingest_ts", "feed", f"{scalar_text_sql('_id', json_type_sql('_id'))} AS id",
                          f"{scalar_text_sql('_title', json_type_sql('_title'))} AS title",
                          f"{coerce_bigint_sql('_score', json_type_sql('_score'))} AS score")
    posts = typed.groupBy("id").agg(
        F.expr("min_by(struct(feed, ingest_ts, title), struct(ingest_ts, seq)) AS first"),
        F.expr("max_by(score, struct(ingest_ts, seq)) FILTER (WHERE score IS NOT NULL) AS score"))
    best = Window.partitionBy("feed", "day").orderBy(F.col("score").desc(), "id")
    dated = posts.where("score IS NOT NULL").select("id", "first.*", "score").withColumn("day", utc_day("ingest_ts"))
    return dated.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n).select(
        "feed", "day", "rank", "id", "title", "score")
