"""Daily heavy hitters: frequent title words and the top author per UTC day.

Both are computed exactly with two-level aggregations: first count by
(day, value) - Spark combines map-side, so the shuffle carries at most one
partial count per distinct (day, value) and map task - then regroup by day.
Exact counts meet any error bound a sketch would promise (``n_est = n``),
and the shuffled data is bounded by the number of distinct values per day,
not by the number of posts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.functions import tokenize, utc_day

# Report threshold: a word is a heavy hitter when it takes at least this
# share of the day's word occurrences.
DEFAULT_PHI = 0.001


def daily_title_word_heavy_hitters(posts: DataFrame, phi: float = DEFAULT_PHI) -> DataFrame:
    """Words holding at least ``phi`` of a day's title words.

    Output: day, word, n_est (the occurrence count), n_tokens (all word
    occurrences of the day).
    """
    words = posts.select(utc_day("ingest_ts").alias("day"),
                         F.explode(tokenize("title")).alias("word"))
    counts = words.groupBy("day", "word").agg(F.count(F.lit(1)).alias("n_est"))
    totals = counts.groupBy("day").agg(F.sum("n_est").cast("bigint").alias("n_tokens"))
    # One row per day: bounded by the length of the span, not by the data,
    # so broadcasting it keeps a busy day's words spread over many tasks.
    return (counts.join(F.broadcast(totals), "day")
            .where(F.col("n_est") >= F.lit(phi) * F.col("n_tokens"))
            .select("day", "word", "n_est", "n_tokens"))


def daily_top_author(posts: DataFrame) -> DataFrame:
    """Most frequent author per day (ties to the smallest name).

    Output: day, author (null when no post of the day has one), n_posts,
    n_authored.
    """
    day = utc_day("ingest_ts").alias("day")
    per_author = posts.groupBy(day, "author").agg(F.count(F.lit(1)).alias("n"))
    rank = F.when(F.col("author").isNotNull(), F.struct((-F.col("n")).alias("neg_n"), F.col("author")))
    return per_author.groupBy("day").agg(
        F.min_by("author", rank).alias("author"),
        F.sum("n").cast("bigint").alias("n_posts"),
        F.sum(F.when(F.col("author").isNotNull(), F.col("n")).otherwise(0)).cast("bigint")
        .alias("n_authored"),
    )
