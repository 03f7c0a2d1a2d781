"""Repairs after late messages, and word summaries, against a computation from all messages."""

import datetime as dt

from pyspark.sql import functions as F

from feedpulse.operators import repairs, word_rollup
from feedpulse.operators.metrics import assign_windows, metrics_long, window_metrics
from feedpulse.operators.parse import classify
from feedpulse.operators.reports import late_seqs
from feedpulse.plans import batch
from feedpulse.plans.flows import first_posts, slim_posts
from feedpulse.sources.commits import append_once, create_archive, read_newest


def long_metrics(messages):
    return metrics_long(window_metrics(assign_windows(first_posts(messages))))


def test_repaired_archive_equals_a_full_run(spark, data_root, workdir):
    messages = batch.messages(spark, f"{data_root}/sf0.01")
    late = late_seqs(messages, 3600)
    before = long_metrics(messages.join(late, "seq", "left_anti")).withColumn("removed", F.lit(False))
    create_archive(spark, workdir + "/m", repairs.METRIC_UPSERT_SCHEMA)
    append_once(before, workdir + "/m", "on time")
    changes = repairs.late_metric_changes(slim_posts(classify(messages)), late)
    kinds = {r.change for r in changes.select("change").distinct().collect()}
    assert "added" in kinds
    assert repairs.repair_metric_archive(changes, workdir + "/m", "repair")
    assert not repairs.repair_metric_archive(changes, workdir + "/m", "repair")
    repaired = read_newest(spark, workdir + "/m", repairs.METRIC_UPSERT_SCHEMA, ["window_start", "metric"])
    columns = ["window_start", "window_end", "metric", "value"]
    wanted = long_metrics(messages).select(*columns)
    assert sorted(map(tuple, repaired.select(*columns).collect()), key=repr) == sorted(map(tuple, wanted.collect()), key=repr)


def test_word_summaries_bound_the_daily_counts(spark):
    start = dt.datetime(2025, 6, 1)
    counts = [(start + dt.timedelta(hours=h), f"w{i}", 1 + (i * (h + 3)) % 17) for h in range(30) for i in range(25)]
    true = {}
    for at, word, n in counts:
        true[at.date(), word] = true.get((at.date(), word), 0) + n
    found = word_rollup.daily_top_words(word_rollup.word_summaries(
        spark.createDataFrame(counts, "window_start timestamp, word string, n long"), size=10), share=0.03).collect()
    totals = {day: sum(n for (d, _), n in true.items() if d == day) for day, _ in true}
    for r in found:
        assert r.n_low <= true[r.day, r.word] <= r.n_high <= r.n_low + totals[r.day] / 10
        assert r.n_tokens == totals[r.day]
    assert {(r.day, r.word) for r in found} >= {k for k, n in true.items() if n >= 0.03 * totals[k[0]]}
