"""Readers: scan spreading and the bounded-state dedup stream."""

import glob
import os
import tempfile

from feedpulse.operators.reports import late_landings
from feedpulse.schema import MESSAGE_SCHEMA
from feedpulse.sources.messages import read_messages, spread, table_path
from feedpulse.sources.sinks import stored
from feedpulse.streaming import jobs
from tests.helpers import T0, listing, messages


def test_scans_are_spread_on_request(spark, small):
    path = table_path(small, "feed_messages")
    scan = read_messages(spark, path)
    assert spread(scan, "seq") is scan
    asked = read_messages(spark, path, min_partitions=5)
    assert "REPARTITION_BY_NUM" in asked._jdf.queryExecution().executedPlan().toString()
    assert asked.count() == scan.count()


def test_dedup_within_horizon_forgets_old_ids(spark, workdir):
    first = (1, T0, listing({"id": "x", "title": "one"}))
    soon = (2, T0 + 600, listing({"id": "x", "title": "two"}))
    # Posts made up for the test; the last one moves event time past the horizon.
    other = (3, T0 + 4 * 86400, listing({"id": "y", "title": "y"}))
    late = (4, T0 + 4 * 86400 + 60, listing({"id": "x", "title": "three"}))
    landed, out, ck = (os.path.join(workdir, n) for n in ("landed", "out", "ck"))
    for i, chunk in enumerate([[first], [soon], [other], [late]]):
        messages(spark, chunk).coalesce(1).write.parquet(f"{landed}/chunk-{i}")
        stream = spark.readStream.schema(MESSAGE_SCHEMA).parquet(f"{landed}/chunk-*")
        jobs.start(jobs.dedup_within_horizon_stream(stream, "1 day"), out, ck,
                   trigger={"availableNow": True}).awaitTermination()
    titles = sorted((r.id, r.title) for r in spark.read.parquet(out).collect())
    # The repeat within the horizon is dropped; once the horizon has passed,
    # the id is forgotten and a new copy is written again.
    assert titles == [("x", "one"), ("x", "three"), ("y", "y")]


def test_recommended_settings_are_accepted(spark):
    from feedpulse.settings import recommended_settings
    settings = recommended_settings(shuffle_partitions=64)
    assert settings["spark.sql.shuffle.partitions"] == "64"
    runtime = {k: v for k, v in settings.items() if k != "spark.ui.enabled"}
    before = {k: spark.conf.get(k, None) for k in runtime}
    try:
        for key, value in runtime.items():
            spark.conf.set(key, value)
            assert spark.conf.get(key) == value
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def test_late_landings_do_not_depend_on_blocks(spark, small):
    landed = read_messages(spark, table_path(small, "feed_messages"))
    whole, split = (sorted(map(tuple, late_landings(landed, block=b).collect())) for b in (1 << 18, 7))
    assert whole == split and any(n_late for _, _, _, n_late, _ in whole)


def test_storing_rows_leaves_no_shuffle_files(spark):
    def shuffle_files():
        return set(glob.glob(f"{spark.conf.get('spark.local.dir', tempfile.gettempdir())}/blockmgr-*/*/shuffle_*"))

    before, rows = shuffle_files(), spark.range(1000).repartition(5, "id")
    assert stored(rows, "shuffled").count() == 1000
    # Counting the rows leaves a shuffle of its own, with a row for each task.
    assert sum(os.path.getsize(f) for f in shuffle_files() - before) < 1000
