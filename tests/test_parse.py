"""Classification, coercion and tokenizing of raw bodies."""

import json

import pytest

from feedpulse.functions import tokenize
from feedpulse.operators.documents import post_document
from feedpulse.operators.parse import classify, drop_forbidden_literal, extract_posts
from tests.helpers import T0, listing, messages

CASES = [
    ('{"message":"Forbidden","error":403}', "api_error"),
    ('{"message": "Forbidden", "error": 403}', "api_error"),
    ('{"message":"Too Many Requests","error":429}', "api_error"),
    ("access token is not valid", "malformed"),
    ('{"message":"Unauthorized","error":401}', "no_post"),
    ('{"kind":"Listing","data":{"children":[]}}', "no_post"),
    ("", "malformed"),
    ("null", "malformed"),
    ("[1]", "malformed"),
    ('{"data":', "malformed"),
    (None, "malformed"),
    ('{"error":403}', "no_post"),
    ('{"message":null,"error":"429"}', "api_error"),
    ('{"data":5,"message":"m"}', "no_post"),
    (listing({"title": "t"}), "no_post"),
    (listing({"id": "z", "title": "t"}), "ok"),
    (listing({"id": None, "title": "t"}), "no_post"),
    (listing({"id": {"x": 1}}), "no_post"),
    (listing({"id": 17}), "ok"),
    ('<html><body>502</body></html>', "malformed"),
    ('{"message":"x","error":500}', "no_post"),
    ("{'id': 'single quotes'}", "malformed"),
    ('{"kind":"Listing","data":{"children":[{"data":{"id":"one"}},{"data":{"id":"two"}}]}}', "ok"),
]


def test_statuses(spark):
    df = messages(spark, [(i, 0, v) for i, (v, _) in enumerate(CASES)])
    got = {r.seq: r.status for r in classify(df).select("seq", "status").collect()}
    assert got == {i: s for i, (_, s) in enumerate(CASES)}


def test_forbidden_literal_is_exact(spark):
    df = messages(spark, [(i, 0, v) for i, (v, _) in enumerate(CASES)])
    kept = {r.seq for r in drop_forbidden_literal(df).collect()}
    assert 0 not in kept and 1 in kept and 2 in kept
    assert 10 not in kept  # null body


@pytest.mark.parametrize("title,tokens", [
    ("a b ", ["a", "b"]),
    (" a b", ["", "a", "b"]),
    ("", [""]),
    (" ", []),
    ("a\u000bb", ["a", "b"]),
    ("a b", ["a b"]),
    ("a​b  c\t\r\n", ["a​b", "c"]),
    ("é é", ["é", "é"]),
    (None, None),
])
def test_tokenize(spark, title, tokens):
    row = spark.createDataFrame([(title,)], "t string").select(tokenize("t").alias("x")).first()
    assert row.x == tokens


def test_field_coercions(spark):
    posts = [
        {"id": "a", "over_18": "TRUE", "is_original_content": 1, "created_utc": "1704067200.5",
         "subreddit_subscribers": "12.9", "author": 42, "domain": {"x": 1}, "title": ["t"]},
        {"id": "b", "over_18": "yes", "is_original_content": True, "created_utc": 1704067200,
         "subreddit_subscribers": -7.9, "author": "Ann", "domain": "I.Example", "title": "x"},
        {"id": "c", "over_18": None, "created_utc": "soon", "subreddit_subscribers": True},
        {"id": "d", "over_18": False, "is_original_content": "false", "created_utc": None,
         "subreddit_subscribers": "1e3"},
    ]
    df = messages(spark, [(i, 0, listing(p)) for i, p in enumerate(posts)])
    rows = {r.id: r for r in extract_posts(classify(df)).collect()}
    a, b, c, d = rows["a"], rows["b"], rows["c"], rows["d"]
    assert (a.over_18, a.is_original_content, a.created_utc, a.subreddit_subscribers) == (True, False, 1704067200.5, 12)
    assert (a.author, a.domain, a.title) == ("42", None, None)
    assert (b.over_18, b.is_original_content, b.created_utc, b.subreddit_subscribers) == (False, True, 1704067200.0, -7)
    assert (b.author, b.domain) == ("Ann", "I.Example")
    assert (c.over_18, c.is_original_content, c.created_utc, c.subreddit_subscribers) == (None, None, None, None)
    assert (d.over_18, d.is_original_content, d.created_utc, d.subreddit_subscribers) == (False, False, None, 1000)


def test_only_first_child_is_read(spark):
    body = json.dumps({"data": {"children": [{"data": {"id": "one", "title": "x"}},
                                             {"data": {"id": "two", "title": "y"}}]}})
    rows = extract_posts(classify(messages(spark, [(1, 0, body)]))).collect()
    assert [(r.id, r.title) for r in rows] == [("one", "x")]


def test_trailing_text_and_repeated_keys(spark):
    # Made-up bodies: a good listing, the same with text after it, and one with a repeated key.
    good = '{"data":{"children":[{"data":{"id":"a","score":1}}]}}'
    bodies = [good, good + " \n", good + " trailing", good + good, good + "]", good.replace('"id":"a"', '"id":"a","id":"b"')]
    rows = classify(spark.createDataFrame(list(enumerate(bodies)), "seq long, value string")).orderBy("seq")
    assert [r.status for r in rows.select("status").collect()] == ["ok", "ok", "malformed", "malformed", "malformed", "ok"]
    assert rows.selectExpr("variant_get(post, '$.id', 'string') AS id").collect()[5].id == "b"


def test_large_whole_numbers(spark):
    posts = spark.range(1).selectExpr("parse_json('{\"a\":1e16,\"b\":1e20,\"c\":-0.0,\"d\":2.5}') AS post")
    text = posts.select(post_document("post")).first()[0]
    assert json.loads(text) == {"a": "10000000000000000", "b": "100000000000000000000", "c": "0", "d": "2.5"}


def test_text_after_a_body_makes_it_malformed(spark):
    whole = listing({"id": "a"})
    bodies = {whole: "ok", whole + " \n": "ok", whole + "]{}": "malformed", '{"a":1}]{"b":2}': "malformed", whole + ",5": "malformed",
              whole + ",{}": "malformed", whole + "]": "malformed", whole + "}": "malformed", whole + ",": "malformed", '{"a":1}': "no_post"}
    found = classify(messages(spark, [(i, T0, b) for i, b in enumerate(bodies)])).select("seq", "status").collect()
    assert [r.status for r in sorted(found)] == list(bodies.values())


def test_a_filter_does_not_classify_again(spark):
    posts = extract_posts(classify(messages(spark, [(0, T0, listing({"id": "a"}))])))
    plan = posts._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert [line for line in plan if "Filter" in line and "variant" in line.lower()] == []
