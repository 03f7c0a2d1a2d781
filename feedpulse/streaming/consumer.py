"""One running job from the message bus to stored posts and stored metrics.

A micro-batch brings the posts whose first copy has become final.  They are
appended to the post archive; then the metrics of all windows that the
watermark has passed are computed from the archive, by the batch operators,
and appended to the metric archive.  No state row holds a window: the only
state is one first copy, or a seen-flag, per post.

Both archives take a batch once (:mod:`feedpulse.sources.commits`).  A job that
stops between its two targets repeats the micro-batch from its checkpoint: the
posts are there already, and the metrics follow.
"""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedpulse.operators.documents import metric_documents, post_document
from feedpulse.operators.metrics import assign_windows, window_metrics
from feedpulse.operators.parse import classify, post_fields
from feedpulse.schema import DEFAULT_WINDOW_SECONDS, POSTS_SCHEMA, STATUS_OK
from feedpulse.sources.commits import append_once, create_archive, read_commits, read_committed, run_of_stream
from feedpulse.sources.kafka import decode_records
from feedpulse.streaming.first_copy import first_copies_stream, with_lateness

POST_ARCHIVE_SCHEMA = T.StructType([
    *[f for f in POSTS_SCHEMA.fields if f.name != "feed"], T.StructField("document", T.StringType())])

METRIC_ARCHIVE_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("metric", T.StringType()), T.StructField("value", T.StringType()),
    T.StructField("written_at", T.TimestampType())])


def final_records(records: DataFrame, lateness: int) -> DataFrame:
    """The first record of every post once it is final, and the time of every record as ``clock``."""
    decoded = with_lateness(decode_records(records), "ingest_ts", f"{lateness} seconds")
    ok = classify(decoded).where(F.col("status") == STATUS_OK).selectExpr(
        "variant_get(post, '$.id', 'string') AS id", "ingest_ts", "kafka_partition", "seq", "value")
    firsts = first_copies_stream(ok, "id", "ingest_ts", ["kafka_partition", "seq"], "value", f"{lateness} seconds")
    return firsts.selectExpr("CAST(NULL AS TIMESTAMP) AS clock", "timestamp_micros(_o0) AS ingest_ts", "_o2 AS seq", "_payload AS value") \
        .unionByName(decoded.selectExpr("ingest_ts AS clock"), allowMissingColumns=True)


def archive_rows(records: DataFrame) -> DataFrame:
    """The typed fields and the document of each post record (ingest_ts, seq, value)."""
    posts = classify(records).where(F.col("status") == STATUS_OK)
    typed = post_fields(posts.withColumn("document", post_document("post")), ("seq", "ingest_ts", "document"))
    return typed.select(*POST_ARCHIVE_SCHEMA.names)


def _batches(posts: str, metrics: str, lateness: int, seconds: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        run = run_of_stream(spark)
        name = f"{run}/{batch_id:012d}"
        own = F.col("name").startswith(f"{run}/")
        batch = batch.persist()
        # A repeated batch has to be read as well, since reading it updates the state.
        clock = batch.agg(F.max("clock")).first()[0]
        append_once(archive_rows(batch.where("clock IS NULL").drop("clock")), posts, name, clock)
        batch.unpersist()

        # Spark's watermark in this batch follows from the batches before it.
        clock = read_commits(spark, posts).where(own & (F.col("name") < name)).agg(F.max("covered_until")).first()[0]
        done = read_commits(spark, metrics).where(own).agg(F.max("covered_until")).first()[0]
        if clock is None:
            return
        passed = (clock - dt.timedelta(seconds=lateness)).timestamp()
        until = dt.datetime.fromtimestamp(passed // seconds * seconds)
        if done is None or until > done:
            closed = read_committed(spark, posts, POST_ARCHIVE_SCHEMA).where(own & (F.col("ingest_ts") < F.lit(until)))
            if done is not None:
                closed = closed.where(F.col("ingest_ts") >= F.lit(done))
            wide = window_metrics(assign_windows(closed, seconds), seconds)
            append_once(metric_documents(wide).select(*METRIC_ARCHIVE_SCHEMA.names), metrics, name, until)

    return write


def start_consumer(records: DataFrame, posts: str, metrics: str, checkpoint: str, lateness: int = 86400,
                   seconds: int = DEFAULT_WINDOW_SECONDS, trigger: dict | None = None) -> StreamingQuery:
    """Start the job: bus records in, post documents to ``posts`` and seven metric documents per window to ``metrics``.

    ``lateness`` is in seconds; a record further behind the newest one is
    dropped.  Read the targets with ``read_committed`` and the schemas above.
    """
    create_archive(records.sparkSession, posts, POST_ARCHIVE_SCHEMA)
    create_archive(records.sparkSession, metrics, METRIC_ARCHIVE_SCHEMA)
    writer = (final_records(records, lateness).writeStream.outputMode("append").option("checkpointLocation", checkpoint)
              .foreachBatch(_batches(posts, metrics, lateness, seconds)))
    return (writer.trigger(**trigger) if trigger else writer).start()
