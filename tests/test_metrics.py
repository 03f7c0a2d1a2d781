"""The seven window metrics on hand-written windows, both modes."""

import pytest

from feedpulse.operators.metrics import window_metrics
from feedpulse.plans import batch
from feedpulse.plans.flows import first_posts, posts_by_creation, window_metrics_of_messages
from tests.helpers import T0, hand_window_rows, messages, ts

EXPECTED = {
    # window: (posts, word, adult, original, author, domain, gap, gap compat, range, range compat)
    T0: (3, "game", 100 / 3, 100 / 3, "ann", "i.example", 3, 4, 6, 6),
    T0 + 500: (3, "", 100 / 3, 0.0, "amy", "x.example", 0, 0, 30, 0),
    T0 + 1500: (1, "solo", 0.0, 100.0, None, None, 0, 0, 0, 0),
}


@pytest.mark.parametrize("compat", [False, True])
def test_hand_windows(spark, compat):
    df = messages(spark, hand_window_rows())
    got = {r.window_start: r for r in window_metrics_of_messages(df, compat=compat).collect()}
    assert set(got) == {ts(w) for w in EXPECTED}
    for w, exp in EXPECTED.items():
        r = got[ts(w)]
        posts, word, adult, original, author, domain, gap, gap_c, rng, rng_c = exp
        assert r.window_end == ts(w + 500)
        assert r.n_posts == posts
        assert r.most_popular_word_in_title == word
        assert r.percentage_18plus == pytest.approx(adult, rel=1e-15)
        assert r.percentage_original_content == pytest.approx(original, rel=1e-15)
        assert r.most_frequent_author == author
        assert r.most_frequent_domain == domain
        assert r.minutes_since_last_post == (gap_c if compat else gap)
        assert r.subscribers_since_last_stream == (rng_c if compat else rng)


def test_later_repeats_and_noise_change_nothing(spark):
    base = hand_window_rows()
    noisy = base + [
        (100, T0 + 30, '{"message":"Forbidden","error":403}'),
        (101, T0 + 40, "access token is not valid"),
        (102, T0 + 5000, base[0][2]),  # a much later copy of post a
    ]
    a = window_metrics_of_messages(messages(spark, base)).collect()
    b = window_metrics_of_messages(messages(spark, noisy)).collect()
    assert sorted(a) == sorted(b)


def test_repartitioning_changes_nothing(spark):
    df = messages(spark, hand_window_rows())
    a = window_metrics_of_messages(df).collect()
    b = window_metrics_of_messages(df.repartition(7)).collect()
    assert sorted(a) == sorted(b)


def test_ties_go_to_smallest_value(spark):
    from tests.helpers import listing
    rows = [(i, T0 + i, listing({"id": f"p{i}", "title": t, "author": a, "domain": d}))
            for i, (t, a, d) in enumerate([("b a", "Zed", "b.example"), ("a b", "amy", "a.example"),
                                           ("c", "zed", "B.example")])]
    r = window_metrics_of_messages(messages(spark, rows)).first()
    assert r.most_popular_word_in_title == "a"
    assert r.most_frequent_author == "Zed"  # upper case sorts first in code-point order
    assert r.most_frequent_domain == "B.example"


def test_percentages_in_range_and_gap_non_negative(spark, small):
    from feedpulse.plans import batch
    wide = batch.window_metrics(spark, small)
    bad = wide.where("percentage_18plus < 0 or percentage_18plus > 100 or "
                     "percentage_original_content < 0 or percentage_original_content > 100 or "
                     "minutes_since_last_post < 0 or subscribers_since_last_stream < 0").count()
    assert bad == 0


def test_six_hour_windows_sum_to_posts(spark, small):
    from feedpulse.plans import batch
    six = batch.six_hour_window_metrics(spark, small)
    assert six.agg({"n_posts": "sum"}).first()[0] == batch.dedup_posts(spark, small).count()
    assert all(r.window_start.hour % 6 == 0 and r.window_start.minute == 0 for r in six.collect())


def test_feed_windows_sum_to_all(spark, small):
    from pyspark.sql import functions as F
    from feedpulse.plans import batch
    per_feed = batch.feed_window_metrics(spark, small).groupBy("window_start").agg(F.sum("n_posts").alias("n"))
    total = batch.window_metrics(spark, small).select("window_start", "n_posts")
    assert per_feed.join(total, "window_start").where("n != n_posts").count() == 0
    assert per_feed.count() == total.count()


def test_backfill_equals_full_run_slice(spark, small):
    import datetime as dt
    from feedpulse.plans import batch
    start = dt.datetime.fromtimestamp(1748908500, dt.timezone.utc)  # 3 June, on a boundary
    end = start + dt.timedelta(seconds=346 * 500)
    assert batch.dedup_posts(spark, small).where(
        f"ingest_ts >= '{start.isoformat()}' and ingest_ts < '{end.isoformat()}'").count() > 0
    part = batch.backfill_window_metrics(spark, small, start, end)
    full = batch.window_metrics(spark, small).where(
        f"window_start >= '{start.isoformat()}' and window_start < '{end.isoformat()}'")
    assert sorted(part.collect()) == sorted(full.collect())
    with pytest.raises(ValueError):
        batch.backfill_window_metrics(spark, small, dt.datetime(2025, 6, 3, 0, 1, tzinfo=dt.timezone.utc), end)


def test_created_time_windows(spark):
    df = messages(spark, hand_window_rows())
    from feedpulse.plans.flows import posts_by_creation
    posts = first_posts(df)
    got = window_metrics(posts_by_creation(posts)).collect()
    # Post f has no creation time; every other first copy lands by created_utc.
    assert sum(r.n_posts for r in got) == 6
    assert {r.window_start for r in got} == {ts(T0 - 500), ts(T0), ts(T0 + 1000)}


@pytest.mark.parametrize("job", ["window_metrics", "topic_window_metrics_job"])
def test_one_scan_of_many_files(spark, small, workdir, job):
    for name in ("feed_messages", "topic_records"):
        spark.read.parquet(f"{small}/{name}.parquet").repartition(12).write.parquet(f"{workdir}/{name}.parquet")
    df = getattr(batch, job)(spark, workdir)
    assert df.count() == getattr(batch, job)(spark, small).count()
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan") == 1


def test_creation_times_in_milliseconds_stay(spark):
    posts = spark.createDataFrame([("a", 1748736000000.0), ("b", 1e300)], "id string, created_utc double")
    assert posts_by_creation(posts).count() == 1
