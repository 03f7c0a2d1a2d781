"""Reports, heavy hitters, archive maintenance and bus records."""

import json

from pyspark.sql import functions as F

from feedpulse.plans import batch


def test_heavy_hitter_words_meet_bounds(spark, small):
    got = batch.approx_title_word_counts_daily(spark, small).toPandas()
    from feedpulse.plans.flows import first_posts
    from feedpulse.functions import tokenize
    words = first_posts(batch.messages(spark, small)).select(
        F.to_date("ingest_ts").alias("day"), F.explode(tokenize("title")).alias("word")).toPandas()
    counts = words.groupby(["day", "word"]).size().rename("n").reset_index()
    totals = counts.groupby("day")["n"].sum()
    phi, eps = 0.001, 0.0001
    got_keys = set(zip(got.day, got.word))
    for r in counts.itertuples():
        big = r.n >= phi * totals[r.day]
        small_ = r.n < (phi - eps) * totals[r.day]
        assert not (big and (r.day, r.word) not in got_keys)
        assert not (small_ and (r.day, r.word) in got_keys)
    merged = got.merge(counts, on=["day", "word"])
    assert len(merged) == len(got)
    assert ((merged.n <= merged.n_est) & (merged.n_est <= merged.n + eps * merged.day.map(totals))).all()
    assert (got.n_tokens == got.day.map(totals)).all()


def test_daily_top_author(spark, small):
    got = batch.approx_most_frequent_author_daily(spark, small).toPandas()
    posts = batch.dedup_posts(spark, small).select(F.to_date("ingest_ts").alias("day"), "author").toPandas()
    for day, g in posts.groupby("day"):
        row = got[got.day == day].iloc[0]
        counts = g.author.dropna().value_counts()
        assert row.n_posts == len(g) and row.n_authored == counts.sum()
        if counts.empty:
            assert row.author is None
        else:
            assert counts[row.author] >= counts.max() - 0.001 * counts.sum()
    assert len(got) == posts.day.nunique()


def test_archive_duplicates(spark, small):
    got = batch.archive_duplicate_ids(spark, small).toPandas().set_index("id")
    arch = batch.archived_posts(spark, small).toPandas()
    arch["norm"] = arch.document.map(lambda d: json.dumps(json.loads(d), sort_keys=True))
    for id_, g in arch.groupby("id"):
        if len(g) < 2:
            assert id_ not in got.index
            continue
        r = got.loc[id_]
        assert r.n_documents == len(g) and r.n_distinct == g.norm.nunique()
        assert r.first_archived_at == g.archived_at.min().tz_localize(None)


def test_stored_metric_conflicts(spark, small):
    got = batch.stored_metric_conflicts(spark, small).toPandas()
    st = batch.stored_metrics(spark, small).toPandas()
    st = st[st.window_start.notna()]
    exp = []
    for (ws, m), g in st.groupby(["window_start", "metric"]):
        if len(g) < 2:
            continue
        latest = g.sort_values(["written_at", "object_id"], ascending=[False, True]).iloc[0].value
        exp.append((ws.tz_localize(None), m, len(g), g.value.nunique(dropna=False), latest))
    got_rows = sorted((r.window_start, r.metric, r.n_documents, r.n_values, r.latest_value)
                      for r in got.itertuples())
    assert got_rows == sorted(exp)


def test_resume_and_merge_laws(spark, small):
    new = batch.resume_archive_after_stop(spark, small)
    archived = batch.archived_posts(spark, small)
    assert new.join(archived, "id", "left_semi").count() == 0
    union_ids = archived.select("id").union(batch.dedup_posts(spark, small).select("id")).distinct()
    assert new.count() + archived.select("id").distinct().count() == union_ids.count()
    merged = batch.merge_post_archive(spark, small)
    assert merged.where("not is_new").count() == archived.count()
    assert merged.where("is_new").count() == new.count()


def test_upsert_replaces_stored_pairs(spark, small):
    up = batch.upsert_window_metrics(spark, small)
    fresh = batch.window_metrics_job(spark, small)
    stored = batch.stored_metrics(spark, small)
    assert up.where("source = 'new'").count() == fresh.count()
    kept = stored.join(fresh.select("window_start", "metric"), ["window_start", "metric"], "left_anti")
    assert up.where("source = 'stored'").count() == kept.count()
    assert up.where("source = 'stored'").join(fresh, ["window_start", "metric"], "left_semi").count() == 0


def test_ingest_drops_only_the_literal(spark, small):
    out = batch.ingest_responses(spark, small)
    msgs = batch.messages(spark, small)
    literal = '{"message":"Forbidden","error":403}'
    expected = msgs.where(F.col("value").isNotNull() & (F.col("value") != literal)).count()
    assert out.count() == expected
    assert out.where(F.col("value") == literal).count() == 0


def test_status_laws(spark, small):
    counts = batch.message_status_counts(spark, small)
    msgs = batch.messages(spark, small)
    assert counts.agg(F.sum("n_messages")).first()[0] == msgs.select("seq").distinct().count()
    q = batch.quarantine_messages(spark, small)
    ok = batch.parse_responses(spark, small).where("status = 'ok'").select("seq").distinct()
    assert q.count() + ok.count() == msgs.select("seq").distinct().count()
    rep = batch.repeat_report(spark, small)
    first = batch.dedup_posts(spark, small)
    assert rep.count() == first.count()
    assert rep.join(first, "id").where("first_ingest_ts != ingest_ts").count() == 0


def test_post_key_profile(spark, small):
    prof = batch.post_key_profile(spark, small).toPandas()
    msgs = batch.parse_responses(spark, small).where("status = 'ok'").join(
        batch.messages(spark, small), ["seq", "ingest_ts", "feed"]).select("seq", "value").distinct().toPandas()

    def jtype(v):
        return ("null" if v is None else "boolean" if isinstance(v, bool) else
                "number" if isinstance(v, (int, float)) else "string" if isinstance(v, str) else
                "object" if isinstance(v, dict) else "array")
    exp = {}
    for value in msgs.value:
        post = json.loads(value)["data"]["children"][0]["data"]
        for k, v in post.items():
            exp[(k, jtype(v))] = exp.get((k, jtype(v)), 0) + 1
    assert {(r.key_name, r.json_type): r.n_messages for r in prof.itertuples()} == exp


def test_days_are_utc_whatever_the_session_zone(spark, small):
    utc = sorted(batch.feed_daily_activity(spark, small).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = sorted(batch.feed_daily_activity(spark, small).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other
