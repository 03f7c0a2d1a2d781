"""Outages, revisions and the delivery ledger give the same rows for any block size; jobs leave their rows in the target."""

import pytest

from feedpulse.operators import sequences
from feedpulse.operators.parse import classify, extract_posts
from feedpulse.operators.reports import one_per_seq
from feedpulse.plans import batch
from feedpulse.plans.flows import slim_posts
from tests.helpers import T0, listing, messages


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def landed(spark):
    """Made-up polls: two feeds, one with outages of all lengths, and posts that change and change back."""
    out = []
    for i in range(120):
        ok = i % 7 in (0, 3) or 40 < i < 60
        post = {"id": f"p{i % 3}", "title": f"t{i // 10 % 2}", "author": None if i % 11 == 0 else "ann", "over_18": i > 50}
        out.append((i, T0 + i * 37 - i % 4 * 50, "busy", listing(post) if ok else "<html>"))
    out += [(200, T0 + 10, "quiet", "junk"), (201, T0 + 20, "gone", listing({"id": "q"})), (202, T0 + 9000, "gone", None)]
    return messages(spark, out + out[:30]).cache()


def test_outages_and_revisions_for_any_block_size(landed):
    classified = classify(landed)
    posts = extract_posts(one_per_seq(slim_posts(classified)))
    outages, revisions = rows(sequences.feed_outages(classified)), rows(sequences.post_revisions(posts))
    assert sum(r[3] for r in outages) == classified.where("status != 'ok'").select("seq").distinct().count()
    assert {r[0]: r[4] for r in outages if r[0] != "busy"} == {"quiet": None, "gone": None}
    assert len(revisions) > 20
    for seconds in (1, 40, 300):
        assert rows(sequences.feed_outages(classified, seconds)) == outages
        assert rows(sequences.post_revisions(posts, seconds)) == revisions


def test_ledger_for_any_block_size(spark):
    numbers = [("a", n) for n in (3, 4, 4, 5, 5, 5, 6, 9, 9, 10, 10, 30)] + [("b", -2), ("b", 2)]
    wanted = [("a", 4, 5, "redelivered", 3), ("a", 7, 8, "missing", 0), ("a", 9, 10, "redelivered", 2),
              ("a", 11, 29, "missing", 0), ("b", -1, 1, "missing", 0)]
    for block in (1, 2, 5, 1 << 16):
        found = sequences.delivery_ledger(spark.createDataFrame(numbers, "log string, number long"), block)
        assert rows(found.select("log", "first_number", "last_number", "state", "n_extra")) == sorted(wanted, key=repr)


@pytest.mark.parametrize("job", ["archive_posts_job", "quarantine_messages", "ingest_responses", "resume_archive_after_stop"])
def test_jobs_append_to_their_target(spark, small, workdir, job):
    first = getattr(batch, job)(spark, small, target=f"{workdir}/{job}")
    n = first.count()
    assert n == spark.read.parquet(f"{workdir}/{job}").count() > 0
    getattr(batch, job)(spark, small, target=f"{workdir}/{job}")
    assert spark.read.parquet(f"{workdir}/{job}").count() == 2 * n
