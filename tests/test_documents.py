"""Post documents, metric documents and archived fields."""

import json

import pytest
from pyspark.sql import functions as F

from feedpulse.operators.documents import archive_post_fields, post_documents
from feedpulse.operators.parse import classify
from feedpulse.plans import batch
from tests.helpers import listing, messages


def expected_document(post: dict) -> dict:
    """The archive form of a post, stated directly in Python."""
    out = {}
    for k, v in post.items():
        if v is None:
            continue
        if isinstance(v, bool):
            out[k] = "true" if v else "false"
        elif isinstance(v, int):
            out[k] = str(v)
        elif isinstance(v, float):
            out[k] = str(int(v)) if v.is_integer() else repr(v)
        elif isinstance(v, dict):
            out[k] = v  # compared after parsing the stored text
        else:
            out[k] = v
    return out


def parsed_document(text: str) -> dict:
    doc = json.loads(text)
    return {k: (json.loads(v) if isinstance(v, str) and v.startswith("{") else v) for k, v in doc.items()}


def test_fixture_document(spark):
    post = json.loads('{"id":"a","score":3,"ratio":0.50,"created_utc":1704067200.0,"flair":null,'
                      '"over_18":false,"media":{"z":1,"k":null},"tags":[1,"x"],"awards":[],"note":"[1]"}')
    df = messages(spark, [(1, 0, listing(post))])
    row = post_documents(classify(df)).first()
    doc = json.loads(row.document)
    assert doc == {"awards": [], "created_utc": "1704067200", "id": "a", "media": '{"k":null,"z":1}',
                   "note": "[1]", "over_18": "false", "ratio": "0.5", "score": "3", "tags": [1, "x"]}
    assert row.id == "a" and row.seq == 1


def test_documents_match_python_rule(spark, small):
    msgs = batch.messages(spark, small)
    docs = {r.seq: r for r in post_documents(classify(msgs)).collect()}
    raw = {r.seq: r.value for r in classify(msgs).where("status = 'ok'").select("seq", "value").collect()}
    assert set(docs) == set(raw)
    for seq, value in raw.items():
        post = json.loads(value)["data"]["children"][0]["data"]
        assert parsed_document(docs[seq].document) == expected_document(post), seq


def test_archive_job_keeps_first_copy_document(spark, small):
    job = batch.archive_posts_job(spark, small)
    firsts = batch.dedup_posts(spark, small).select("id", "seq")
    docs = batch.post_documents(spark, small).select("seq", F.col("document").alias("expected"))
    joined = job.join(firsts, "id").join(docs, "seq")
    assert job.count() == firsts.count() == joined.count()
    assert joined.where("document != expected").count() == 0


def test_metric_documents_have_seven_rows_per_window(spark, small):
    wide = batch.window_metrics(spark, small)
    long = batch.metric_documents(spark, small)
    assert long.count() == 7 * wide.count()
    assert long.select("written_at").distinct().count() == 1
    pct = long.where("metric = 'percentage_18plus'").join(
        wide.select("window_start", "percentage_18plus"), "window_start")
    for r in pct.collect():
        assert float(r.value) == pytest.approx(r.percentage_18plus, rel=1e-12)
    nulls = long.where("metric = 'most_frequent_author' and value is null").count()
    assert nulls == wide.where("most_frequent_author is null").count()


def test_archive_post_fields(spark):
    rows = [("o1", "a", '{"id":"a","title":" T ","over_18":"TRUE","is_original_content":"no",'
                        '"created_utc":"1704067200","subreddit_subscribers":"12.7","author":"x"}'),
            ("o2", "b", '{"id":"b","domain":"d.example","subreddit_subscribers":"n/a"}')]
    df = spark.createDataFrame([(o, i, d, None) for o, i, d in rows],
                               "object_id string, id string, document string, archived_at timestamp")
    got = {r.object_id: r for r in archive_post_fields(df).collect()}
    a, b = got["o1"], got["o2"]
    assert (a.title, a.over_18, a.is_original_content, a.created_utc, a.subreddit_subscribers, a.author) == \
        (" T ", True, False, 1704067200.0, 12, "x")
    assert (b.title, b.over_18, b.domain, b.subreddit_subscribers) == (None, None, "d.example", None)


def test_archives_round_trip(spark, small, workdir):
    import os
    posts = batch.post_archive(spark, small, target=os.path.join(workdir, "posts"))
    want = batch.archive_posts_job(spark, small)
    assert sorted(posts.collect()) == sorted(want.collect())
    again = batch.post_archive(spark, small, target=os.path.join(workdir, "posts"))
    assert again.count() == 2 * want.count()  # appends, never upserts
    metrics = batch.metric_archive(spark, small, target=os.path.join(workdir, "metrics"))
    want_m = batch.window_metrics_job(spark, small).drop("written_at")
    assert sorted(metrics.drop("written_at").collect()) == sorted(want_m.collect())
    assert metrics.where("written_at is null").count() == 0
