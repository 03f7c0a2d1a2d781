"""Streaming jobs over landed responses, bus records and the posts table.

Builders turn an input stream into the stream to write; :func:`start`
writes it with a checkpoint, so that a stopped job resumes where it
stopped: file sinks commit each micro-batch exactly once, and stateful
operators (first copies, windows) restore their state from the checkpoint.

Finalizing streams (first copies and closed windows) wait for the
watermark: the largest event time seen minus the lateness allowance.  Any
landed message advances it, including error bodies, so a live feed that is
polled regularly closes its windows on time; a finite replay ends with a
message stamped after its last window (a heartbeat) to close everything.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedpulse.operators.archive import new_post_documents
from feedpulse.operators.documents import post_document
from feedpulse.operators.metrics import assign_windows, metrics_long, window_metrics
from feedpulse.operators.parse import classify, drop_forbidden_literal, extract_posts
from feedpulse.operators.reports import quarantine_stream_rows
from feedpulse.plans.flows import slim_posts
from feedpulse.schema import DEFAULT_WINDOW_SECONDS, POSTS_SCHEMA, STATUS_OK
from feedpulse.sources.commits import append_once, create_archive, read_newest, run_of_stream
from feedpulse.sources.kafka import decode_records
from feedpulse.sources.sinks import append_documents, read_documents
from feedpulse.streaming.first_copy import first_copies_stream, with_lateness
from feedpulse.streaming.metrics import (
    flag_metrics_stream,
    title_word_counts_stream,
    window_metric_rows_stream,
    window_metric_updates_stream,
    window_post_counts_stream,
)

# Default lateness allowance: landed rows may arrive days after ingest_ts.
DEFAULT_LATENESS = "7 days"


def start(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
          mode: str = "append", trigger: dict | None = None, options: dict | None = None,
          query_name: str | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Write a stream to ``path`` with progress and state in ``checkpoint``.

    ``trigger`` takes the keyword of ``DataStreamWriter.trigger``, e.g.
    ``{"availableNow": True}`` for a catch-up run or
    ``{"processingTime": "1 minute"}`` for a live job.

    ``state_partitions`` is the number of parts in which a new checkpoint keeps
    its state (by default the session's shuffle partitions).  Every micro-batch
    starts a task and commits a file for each part of each stateful operator,
    however few rows it has, so a small multiple of the cores is enough.
    """
    w = (df.writeStream.format(fmt).outputMode(mode)
         .option("checkpointLocation", checkpoint).options(**(options or {})))
    if query_name:
        w = w.queryName(query_name)
    if trigger:
        w = w.trigger(**trigger)
    if not state_partitions:
        return w.start(path)
    # A stream takes its own copy of the session's settings when it starts.
    conf = df.sparkSession.conf
    before = conf.get("spark.sql.shuffle.partitions")
    conf.set("spark.sql.shuffle.partitions", str(int(state_partitions)))
    try:
        return w.start(path)
    finally:
        conf.set("spark.sql.shuffle.partitions", before)


def start_console(df: DataFrame, mode: str = "append", trigger: dict | None = None,
                  num_rows: int = 20) -> StreamingQuery:
    """Print each micro-batch of a stream (for watching a job by hand)."""
    w = df.writeStream.format("console").outputMode(mode).option("numRows", num_rows) \
        .option("truncate", False)
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


def read_posts_stream(spark: SparkSession, path: str) -> DataFrame:
    """The persisted first-copy posts table as a stream.

    Files of one upstream batch are not in time order, so no
    ``maxFilesPerTrigger`` is set: a batch reads all new files.
    """
    return spark.readStream.schema(POSTS_SCHEMA).parquet(path)


# -- stateless streams ---------------------------------------------------------

def parse_stream(messages: DataFrame) -> DataFrame:
    """Status of every incoming message: seq, ingest_ts, feed, status."""
    return classify(messages).select("seq", "ingest_ts", "feed", "status")


def quarantine_stream(messages: DataFrame) -> DataFrame:
    """Every incoming non-ok message with its status (once per row)."""
    return quarantine_stream_rows(classify(messages))


def kafka_ingest_stream(messages: DataFrame, topic: str) -> DataFrame:
    """Records to publish: every body but the compact 403 text, no key."""
    return drop_forbidden_literal(messages).select(
        "seq", "ingest_ts", F.lit(topic).alias("topic"),
        F.lit(None).cast("binary").alias("key"), "value")


# -- first copies ----------------------------------------------------------------

def first_posts_stream(messages: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """First copy of every post id, emitted once it is final (posts table rows).

    The read fields pass the state as they are and get their types
    afterwards, once per post.
    """
    posts = slim_posts(classify(with_lateness(messages, "ingest_ts", lateness)))
    firsts = first_copies_stream(posts.withColumn("_payload", F.expr("to_json(struct(feed, post))")), "_id", "ingest_ts",
                                 ["seq"], "_payload", lateness)
    unpacked = firsts.selectExpr("_o1 AS seq", "timestamp_micros(_o0) AS ingest_ts", "parse_json(_payload) AS _p").selectExpr(
        "seq", "ingest_ts", "variant_get(_p, '$.feed', 'string') AS feed", f"'{STATUS_OK}' AS status",
        "variant_get(_p, '$.post', 'variant') AS post")
    return extract_posts(unpacked).select(*POSTS_SCHEMA.fieldNames())


def first_documents_stream(classified: DataFrame, time_col: str, tie_breakers: Sequence[str],
                           lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Archive document of the first copy of every post id.

    ``classified`` is a watermarked, classified message stream.
    """
    ok = classified.where(F.col("status") == STATUS_OK).select(
        F.variant_get(F.col("post"), "$.id", "string").alias("id"), time_col, *tie_breakers,
        post_document("post").alias("document"))
    firsts = first_copies_stream(ok, "id", time_col, tie_breakers, "document", lateness)
    return firsts.select(F.col("_key").alias("id"), F.col("_payload").alias("document"))


def archive_posts_stream(messages: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """id and document of every post's first copy, from landed messages."""
    watermarked = with_lateness(messages, "ingest_ts", lateness)
    return first_documents_stream(classify(watermarked), "ingest_ts", ["seq"], lateness)


def topic_archive_stream(records: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """id and document of every post's first copy, from bus records.

    The first copy is the smallest (record time, partition, offset).
    """
    decoded = with_lateness(decode_records(records), "ingest_ts", lateness)
    return first_documents_stream(classify(decoded), "ingest_ts", ["kafka_partition", "seq"],
                                  lateness)


def dedup_within_horizon_stream(messages: DataFrame, horizon: str) -> DataFrame:
    """First-arriving copy per post id, forgetting ids after ``horizon``.

    State stays bounded on endless feeds; a copy arriving more than
    ``horizon`` after the first one is written again.
    """
    posts = extract_posts(classify(with_lateness(messages, "ingest_ts", horizon)))
    return posts.dropDuplicatesWithinWatermark(["id"]).select(*POSTS_SCHEMA.fieldNames())


# -- posts that landed too late -----------------------------------------------------

def append_missed_posts(firsts: DataFrame, written: str, recovered: str, fmt: str = "parquet") -> None:
    """Append to ``recovered`` the posts that a first-copy stream has dropped as late.

    The stream never writes a post whose copies all land behind the watermark.
    ``firsts`` is the batch table of first copies over everything landed, with
    the columns that the stream has written to ``written``.  The recovered
    posts need a folder of their own, since the log of a streaming file sink
    hides files that others add.  A further run appends only what is still missing.
    """
    append_documents(firsts.limit(0), recovered, fmt)  # a first run finds a folder to read
    known = read_recovered_posts(firsts.sparkSession, written, recovered, firsts.schema, fmt)
    append_documents(new_post_documents(firsts, known), recovered, fmt)


def read_recovered_posts(spark: SparkSession, written: str, recovered: str, schema: T.StructType,
                         fmt: str = "parquet") -> DataFrame:
    """The posts of a first-copy stream and the recovered ones, each id once.

    A post that the stream has written after its recovery is taken from the stream.
    """
    posts = read_documents(spark, written, schema, fmt)
    return posts.unionByName(new_post_documents(read_documents(spark, recovered, schema, fmt), posts))


# -- window metrics over the posts table -------------------------------------------

def window_metrics_rows(posts: DataFrame, lateness: str = DEFAULT_LATENESS,
                        seconds: int = DEFAULT_WINDOW_SECONDS,
                        metrics: Sequence[str] | None = None) -> DataFrame:
    """Long metric rows per closed window of the posts stream, with write time."""
    rows = window_metric_rows_stream(with_lateness(posts, "ingest_ts", lateness), seconds, metrics)
    return rows.withColumn("written_at", F.current_timestamp())


def flag_metrics_rows(posts: DataFrame, lateness: str = DEFAULT_LATENESS,
                      seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """n_posts, shares, time gap and subscriber range per closed window."""
    return flag_metrics_stream(with_lateness(posts, "ingest_ts", lateness), seconds)


def post_counts_rows(posts: DataFrame, lateness: str = DEFAULT_LATENESS,
                     seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Posts per closed window of the posts stream."""
    return window_post_counts_stream(with_lateness(posts, "ingest_ts", lateness), seconds)


def word_counts_rows(posts: DataFrame, lateness: str = DEFAULT_LATENESS,
                     seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Title word occurrences per closed window of the posts stream."""
    return title_word_counts_stream(with_lateness(posts, "ingest_ts", lateness), seconds)


def processing_time_posts_stream(messages: DataFrame) -> DataFrame:
    """First arriving copy of every post, stamped with the time its micro-batch runs.

    Seen ids never expire.  State holds ids only; the metrics are computed
    from the written posts by :func:`processing_time_metrics`.
    """
    return extract_posts(classify(messages)).dropDuplicates(["id"]) \
        .select(*POSTS_SCHEMA.fieldNames(), F.current_timestamp().alias("processed_at"))


def processing_time_metrics(posts: DataFrame, seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """The seven metrics per window of the wall clock, from the stamped posts written so far.

    One micro-batch puts all its posts into one window, however many they are,
    so values are counted across tasks before a window is put together.
    """
    wide = window_metrics(assign_windows(posts, seconds, "processed_at"), seconds)
    return metrics_long(wide).withColumn("written_at", F.current_timestamp())


# -- upserts -------------------------------------------------------------------------

def upsert_batches(target: str):
    """A ``foreachBatch`` function that upserts each batch into the archive ``target``, once.

    The target is merge-on-read: appends never rewrite old rows, and
    :func:`read_upserted` keeps the newest row per key.  Batches of a new
    checkpoint come after all that the target has.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        if not append_once(batch, target, f"{run_of_stream(batch.sparkSession)}/{batch_id:012d}"):
            # A repeated batch has to be read as well, since reading it updates the state.
            batch.write.format("noop").mode("overwrite").save()
    return write


def read_upserted(spark: SparkSession, target: str, keys: Sequence[str]) -> DataFrame:
    """Current contents of an upsert target: the newest row per key."""
    schema = spark.read.parquet(f"{target}/rows").drop("folder").schema
    return read_newest(spark, target, schema, keys)


def start_metric_upsert(posts: DataFrame, target: str, checkpoint: str,
                        lateness: str = DEFAULT_LATENESS, seconds: int = DEFAULT_WINDOW_SECONDS,
                        trigger: dict | None = None) -> StreamingQuery:
    """Upsert each window's metric rows into ``target`` as they change."""
    rows = window_metric_updates_stream(with_lateness(posts, "ingest_ts", lateness), seconds)
    create_archive(rows.sparkSession, target, rows.schema)
    w = (rows.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(upsert_batches(target)))
    if trigger:
        w = w.trigger(**trigger)
    return w.start()
