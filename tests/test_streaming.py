"""Streams equal batch: ordered first copies and closed windows across restarts."""

import os

from pyspark.sql import functions as F

from feedpulse.operators.documents import metric_documents
from feedpulse.plans.flows import first_post_documents, first_posts, window_metrics_of_messages
from feedpulse.operators.parse import classify
from feedpulse.schema import MESSAGE_SCHEMA, POSTS_SCHEMA
from feedpulse.streaming import jobs
from feedpulse.streaming.metrics import flag_metrics_stream, window_metrics_stream
from tests.helpers import T0, hand_window_rows, listing, messages, ts

NOW = {"availableNow": True}


def _write_file(spark, rows, folder):
    messages(spark, rows).coalesce(1).write.parquet(folder)


def _run(df, path, ck):
    jobs.start(df, path, ck, trigger=NOW).awaitTermination()


def _heartbeat(after):
    # A non-post body stamped after every window: it only moves event time on.
    return [(10_000, after, None)]


def test_first_copies_across_restarts(spark, workdir):
    rows = hand_window_rows()
    files = [[rows[1], rows[0], rows[2]], rows[3:7], rows[7:9], _heartbeat(T0 + 100_000)]
    landed = os.path.join(workdir, "landed")
    posts_path, ck = os.path.join(workdir, "posts"), os.path.join(workdir, "ck")
    for i, chunk in enumerate(files):
        _write_file(spark, chunk, f"{landed}/chunk-{i}")
        # A new run after every file: each run resumes from the checkpoint.
        stream = spark.readStream.schema(MESSAGE_SCHEMA).parquet(f"{landed}/chunk-*")
        _run(jobs.first_posts_stream(stream, lateness="1 day"), posts_path, ck)
    got = spark.read.schema(POSTS_SCHEMA).parquet(posts_path)
    want = first_posts(messages(spark, rows))
    assert got.count() == got.select("id").distinct().count() == 7
    assert sorted(got.select(want.columns).collect()) == sorted(want.collect())
    assert got.where("id = 'a'").first().subreddit_subscribers == 100


def test_late_earlier_copy_wins(spark, workdir):
    early = (1, T0 + 10, listing({"id": "x", "title": "first", "subreddit_subscribers": 1}))
    later = (2, T0 + 300, listing({"id": "x", "title": "second", "subreddit_subscribers": 2}))
    other = (3, T0 + 400, listing({"id": "y", "title": "y"}))
    landed = os.path.join(workdir, "landed")
    out, ck = os.path.join(workdir, "archive"), os.path.join(workdir, "ck")
    # The later copy lands first; the earlier one lands in a later batch.
    for i, chunk in enumerate([[later, other], [early], _heartbeat(T0 + 100_000)]):
        _write_file(spark, chunk, f"{landed}/chunk-{i}")
        stream = spark.readStream.schema(MESSAGE_SCHEMA).parquet(f"{landed}/chunk-*")
        _run(jobs.archive_posts_stream(stream, lateness="1 day"), out, ck)
    got = {r.id: r.document for r in spark.read.parquet(out).collect()}
    want = {r.id: r.document for r in first_post_documents(
        classify(messages(spark, [early, later, other]))).collect()}
    assert got == want
    assert '"first"' in got["x"]


def test_state_has_the_partitions_asked_for(spark, workdir):
    landed, out = os.path.join(workdir, "landed"), os.path.join(workdir, "counts")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    first_posts(messages(spark, hand_window_rows())).select(*POSTS_SCHEMA.fieldNames()).write.parquet(landed)
    query = jobs.start(jobs.post_counts_rows(jobs.read_posts_stream(spark, landed)), out, os.path.join(workdir, "ck"),
                       trigger=NOW, state_partitions=3)
    query.awaitTermination()
    assert query.lastProgress["stateOperators"][0]["numShufflePartitions"] == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == before != "3"


def test_window_metric_stream_equals_batch(spark, workdir):
    rows = hand_window_rows()
    posts = first_posts(messages(spark, rows)).select(*POSTS_SCHEMA.fieldNames())
    posts_path = os.path.join(workdir, "posts")
    posts.write.parquet(posts_path)
    # A post row stamped after every window closes them all; its own window
    # never closes, so it is never reported.
    closing = spark.createDataFrame([(None,) * 2], "id string, seq bigint").select(
        *[F.lit(None).cast(f.dataType).alias(f.name) if f.name != "ingest_ts"
          else F.lit(T0 + 100_000).cast("timestamp").alias("ingest_ts") for f in POSTS_SCHEMA.fields])
    closing.write.parquet(os.path.join(workdir, "closing"))
    stream = jobs.read_posts_stream(spark, posts_path).unionByName(
        jobs.read_posts_stream(spark, os.path.join(workdir, "closing")))
    out = os.path.join(workdir, "metrics")
    _run(jobs.window_metrics_rows(stream, lateness="1 day"), out, os.path.join(workdir, "ck"))
    got = spark.read.parquet(out).drop("written_at")
    want = metric_documents(window_metrics_of_messages(messages(spark, rows))).drop("written_at")
    assert got.count() == 21
    assert sorted(got.collect()) == sorted(want.collect())


def test_upsert_target_holds_latest_rows(spark, workdir):
    rows = hand_window_rows()
    posts = first_posts(messages(spark, rows)).select(*POSTS_SCHEMA.fieldNames())
    posts_path = os.path.join(workdir, "posts")
    posts.where("seq < 5").write.parquet(f"{posts_path}/part-0")
    target, ck = os.path.join(workdir, "target"), os.path.join(workdir, "ck")
    stream = jobs.read_posts_stream(spark, f"{posts_path}/part-*")
    jobs.start_metric_upsert(stream, target, ck, lateness="1 day", trigger=NOW).awaitTermination()
    posts.where("seq >= 5").write.parquet(f"{posts_path}/part-1")
    stream = jobs.read_posts_stream(spark, f"{posts_path}/part-*")
    jobs.start_metric_upsert(stream, target, ck, lateness="1 day", trigger=NOW).awaitTermination()
    stream = jobs.read_posts_stream(spark, f"{posts_path}/part-*")  # a new checkpoint starts over, into the same target
    jobs.start_metric_upsert(stream, target, ck + "-2", lateness="1 day", trigger=NOW).awaitTermination()
    got = jobs.read_upserted(spark, target, ("window_start", "metric"))
    want = metric_documents(window_metrics_of_messages(messages(spark, rows)))
    cols = ["window_start", "window_end", "metric", "value"]
    assert sorted(got.select(cols).collect()) == sorted(want.select(cols).collect())


def _closing_post(spark, at):
    """A post row without id stamped at ``at``: it only moves event time on."""
    return spark.range(1).selectExpr(
        *[f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" if f.name != "ingest_ts"
          else f"CAST({at} AS TIMESTAMP) AS ingest_ts" for f in POSTS_SCHEMA.fields])


def test_bounded_lateness_drops_rows_behind_the_watermark(spark, workdir):
    on_time = [(1, T0 + 10, listing({"id": "a", "title": "on time"})),
               (2, T0 + 900, listing({"id": "b", "title": "later"})),
               (5, T0 + 90_000, listing({"id": "d", "title": "far"}))]
    # Lands in a later batch with an arrival time a day behind the newest row.
    late = [(3, T0 + 20, listing({"id": "c", "title": "late"}))]
    posts_path = os.path.join(workdir, "posts")
    out, ck = os.path.join(workdir, "metrics"), os.path.join(workdir, "ck")
    chunks = [first_posts(messages(spark, on_time)), first_posts(messages(spark, late)),
              _closing_post(spark, T0 + 100_000)]
    for i, chunk in enumerate(chunks):
        chunk.select(*POSTS_SCHEMA.fieldNames()).write.parquet(f"{posts_path}/chunk-{i}")
        stream = jobs.read_posts_stream(spark, f"{posts_path}/chunk-*")
        _run(jobs.post_counts_rows(stream, lateness="10 minutes"), out, ck)
    counts = {r.window_start: r.n_posts for r in spark.read.parquet(out).collect()}
    assert counts[ts(T0)] == 1  # the late post c was dropped
    assert counts[ts(T0 + 500)] == 1


def test_processing_time_window_is_counted_across_tasks(spark, workdir):
    rows = hand_window_rows()
    landed, out, ck = (os.path.join(workdir, name) for name in ("landed", "posts", "ck"))
    for i, chunk in enumerate([rows[:5], rows[5:]]):
        _write_file(spark, chunk, f"{landed}/chunk-{i}")
        stream = spark.readStream.schema(MESSAGE_SCHEMA).parquet(f"{landed}/chunk-*")
        _run(jobs.processing_time_posts_stream(stream), out, ck)
    # One window holds every post.
    seconds = 10 ** 9
    found = jobs.processing_time_metrics(spark.read.parquet(out), seconds)
    want = metric_documents(window_metrics_of_messages(messages(spark, rows), seconds))
    assert {(r.metric, r.value) for r in found.collect()} == {(r.metric, r.value) for r in want.collect()}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "collect_list" not in plan and "mode(" not in plan


def test_posts_behind_the_watermark_are_recovered(spark, workdir):
    on_time, late = (1, T0, listing({"id": "x", "title": "x"})), (2, T0 + 10, listing({"id": "y", "title": "y"}))
    landed, out, recovered, ck = (os.path.join(workdir, name) for name in ("landed", "archive", "recovered", "ck"))
    for i, chunk in enumerate([[on_time], _heartbeat(T0 + 100_000), [late]]):
        _write_file(spark, chunk, f"{landed}/chunk-{i}")
        stream = spark.readStream.schema(MESSAGE_SCHEMA).parquet(f"{landed}/chunk-*")
        _run(jobs.archive_posts_stream(stream, lateness="1 day"), out, ck)
    assert [r.id for r in spark.read.parquet(out).collect()] == ["x"]
    firsts = first_post_documents(classify(spark.read.schema(MESSAGE_SCHEMA).parquet(f"{landed}/chunk-*")))
    for _ in range(2):
        jobs.append_missed_posts(firsts, out, recovered)
        assert [r.id for r in spark.read.parquet(recovered).collect()] == ["y"]
    assert sorted(jobs.read_recovered_posts(spark, out, recovered, firsts.schema).collect()) == sorted(firsts.collect())


def test_metric_streams_hash_a_post_once(spark):
    posts = spark.createDataFrame([], POSTS_SCHEMA)
    for metrics in (flag_metrics_stream(posts), window_metrics_stream(posts)):
        assert metrics._jdf.queryExecution().analyzed().toString().count("xxhash64(") == 1
