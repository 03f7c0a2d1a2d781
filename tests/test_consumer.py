"""The job that feeds both archives, run in several micro-batches and stopped between its targets."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryException

from feedpulse.plans import batch
from feedpulse.schema import TOPIC_RECORD_SCHEMA
from feedpulse.sources import commits
from feedpulse.streaming import consumer


def land(records, folder, no):
    records.coalesce(1).write.parquet(f"{folder}/chunk-{no}")


def test_consumer_equals_batch_jobs_after_a_stop(spark, small, workdir, monkeypatch):
    records = spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(f"{small}/topic_records.parquet")
    bounds = [-1, *records.approxQuantile("kafka_offset", [0.3, 0.6], 0.01), 1 << 60]
    for no, (low, high) in enumerate(zip(bounds, bounds[1:], strict=False)):
        land(records.where((F.col("kafka_offset") > low) & (F.col("kafka_offset") <= high)), f"{workdir}/landed", no)
    # A record without a body, sent long after the others to close their windows.
    land(records.agg((F.max("kafka_ts") + F.expr("INTERVAL 90 DAYS")).alias("kafka_ts")).selectExpr(
        "'posts.raw' AS topic", "0 AS kafka_partition", "-1L AS kafka_offset", "kafka_ts",
        "CAST(NULL AS BINARY) AS key", "CAST(NULL AS BINARY) AS value"), f"{workdir}/landed", 9)

    def run():
        stream = spark.readStream.schema(TOPIC_RECORD_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{workdir}/landed/chunk-*")
        consumer.start_consumer(stream, f"{workdir}/posts", f"{workdir}/metrics", f"{workdir}/checkpoint", lateness=10 * 86400,
                                trigger={"availableNow": True}).awaitTermination()

    def stop(*_):
        raise RuntimeError("stopped between the targets")

    with monkeypatch.context() as broken:
        broken.setattr(consumer, "window_metrics", stop)
        with pytest.raises(StreamingQueryException, match="stopped between"):
            run()
    assert not commits.read_commits(spark, f"{workdir}/posts").isEmpty()
    run()
    run()  # nothing new has landed

    posts = commits.read_committed(spark, f"{workdir}/posts", consumer.POST_ARCHIVE_SCHEMA)
    metrics = commits.read_committed(spark, f"{workdir}/metrics", consumer.METRIC_ARCHIVE_SCHEMA)
    assert posts.select("name").distinct().count() >= 1
    assert commits.read_commits(spark, f"{workdir}/posts").count() >= 4
    same = ["window_start", "window_end", "metric", "value"]
    wanted = batch.topic_consumer_job(spark, small)
    assert sorted(map(tuple, posts.select("id", "document").collect())) == sorted(map(tuple, wanted.select("id", "document").collect()))
    assert sorted(map(tuple, metrics.select(*same).collect()), key=repr) == sorted(
        map(tuple, batch.topic_window_metrics_job(spark, small).select(*same).collect()), key=repr)


def test_retried_commit_appends_nothing(spark, workdir):
    schema = spark.range(1).schema
    commits.create_archive(spark, f"{workdir}/a", schema)
    assert commits.read_committed(spark, f"{workdir}/a", schema).count() == 0
    assert commits.append_once(spark.range(3), f"{workdir}/a", "first")
    assert not commits.append_once(spark.range(3), f"{workdir}/a", "first")
    spark.range(5).write.parquet(f"{workdir}/a/rows/folder=failed")  # an attempt that stopped before its commit
    commits.create_archive(spark, f"{workdir}/a", schema)
    assert commits.append_once(spark.range(10, 12), f"{workdir}/a", "second")
    assert sorted(r.id for r in commits.read_committed(spark, f"{workdir}/a", schema).collect()) == [0, 1, 2, 10, 11]


def test_newest_rows_of_an_upserted_archive(spark, workdir):
    rows = "k string, v int, removed boolean"
    frame = spark.createDataFrame([("a", 1, False), ("b", 1, None), ("c", 1, None)], rows)
    commits.create_archive(spark, f"{workdir}/u", frame.schema)
    commits.append_once(frame, f"{workdir}/u", "run 1, batch 0")
    commits.append_once(spark.createDataFrame([("a", 2, None), ("b", None, True)], rows), f"{workdir}/u", "run 2, batch 0")
    assert sorted(map(tuple, commits.read_newest(spark, f"{workdir}/u", frame.schema, ["k"]).collect())) == [("a", 2), ("c", 1)]
