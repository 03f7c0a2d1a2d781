"""Random small feeds: the Spark metrics equal a plain Python model."""

import math
import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from feedpulse.plans.flows import window_metrics_of_messages
from tests.helpers import T0, listing, messages, ts

_SEP = re.compile(r"[ \t\n\x0b\f\r]+")


def tokens(title):
    if title is None:
        return []
    stripped = re.sub(r"[ \t\n\x0b\f\r]+\Z", "", title)
    if stripped == "" and title != "":
        return []
    return _SEP.split(stripped)


def flag(v):
    if isinstance(v, bool):
        return v
    if isinstance(v, str):
        return v.lower() == "true"
    return False


def top(counter):
    if not counter:
        return None
    best = max(counter.values())
    # Code-point order: Python compares str by code point.
    return min(k for k, n in counter.items() if n == best)


def model(rows):
    """The seven metrics per window, straight from the definitions."""
    posts = {}
    for seq, at, post in rows:
        if post is None or post.get("id") is None:
            continue
        key = (at, seq)
        if post["id"] not in posts or key < posts[post["id"]][0]:
            posts[post["id"]] = (key, post)
    windows = {}
    for (at, _), post in posts.values():
        windows.setdefault(math.floor(at / 500) * 500, []).append(post)
    out = {}
    for w, ps in windows.items():
        words = Counter(t for p in ps for t in tokens(p.get("title")))
        authors = Counter(p["author"] for p in ps if p.get("author") is not None)
        domains = Counter(p["domain"] for p in ps if p.get("domain") is not None)
        times = sorted((p["created_utc"] for p in ps
                        if p.get("created_utc") is not None and p["created_utc"] > 0), reverse=True)
        subs = [p["subreddit_subscribers"] for p in ps if p.get("subreddit_subscribers") is not None]
        out[w] = (len(ps), top(words), sum(flag(p.get("over_18")) for p in ps) / len(ps) * 100,
                  sum(flag(p.get("is_original_content")) for p in ps) / len(ps) * 100,
                  top(authors), top(domains),
                  math.floor((times[0] - times[1]) / 60) if len(times) >= 2 else 0,
                  (max(subs) - min(subs)) if subs else 0)
    return out


titles = st.one_of(st.none(), st.text(alphabet="ab A\t \u000b", max_size=6))
names = st.one_of(st.none(), st.sampled_from(["ann", "Ann", "bob", "[deleted]", "zed"]))
flags = st.one_of(st.none(), st.booleans(), st.sampled_from(["true", "TRUE", "False", 1, 0]))
post = st.fixed_dictionaries({
    "id": st.sampled_from(["p1", "p2", "p3", "p4", "p5", "p6"]),
    "title": titles, "author": names, "domain": names,
    "over_18": flags, "is_original_content": flags,
    "created_utc": st.one_of(st.none(), st.integers(T0 - 5000, T0 + 5000).map(float)),
    "subreddit_subscribers": st.one_of(st.none(), st.integers(0, 50)),
})
row = st.tuples(st.integers(0, 2000), st.one_of(post, st.none()))


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=1, max_size=14))
def test_metrics_match_model(spark, rows):
    msgs = []
    for seq, (offset, p) in enumerate(rows):
        # Error bodies made up for the test stand between the posts.
        body = '{"message":"Too Many Requests","error":429}' if p is None else listing(p)
        msgs.append((seq, T0 + offset, body))
    expected = model([(seq, T0 + off, p) for seq, (off, p) in enumerate(rows)])
    got = {r.window_start: r for r in window_metrics_of_messages(messages(spark, msgs)).collect()}
    assert set(got) == {ts(w) for w in expected}
    for w, exp in expected.items():
        r = got[ts(w)]
        assert (r.n_posts, r.most_popular_word_in_title) == exp[:2]
        assert math.isclose(r.percentage_18plus, exp[2], rel_tol=1e-12, abs_tol=1e-12)
        assert math.isclose(r.percentage_original_content, exp[3], rel_tol=1e-12, abs_tol=1e-12)
        assert (r.most_frequent_author, r.most_frequent_domain) == exp[4:6]
        assert (r.minutes_since_last_post, r.subscribers_since_last_stream) == exp[6:]
