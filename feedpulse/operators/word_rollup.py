"""Top title words of long periods, from one small word summary per window.

A summary keeps the most frequent words of a window.  A word that it leaves out
occurs at most as often as the rarest word in it, and that bound is stored with
it.  Adding up summaries therefore gives a lower and an upper count for every
word, in any order and grouping, without a second look at the posts.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.functions import utc_day

SUMMARY_WORDS = 10_000

SUMMARY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("word", T.StringType()),
    T.StructField("n", T.LongType()), T.StructField("n_tokens", T.LongType()), T.StructField("left_out", T.LongType())])
"""A word of a window.  The row without a word has the number of all words, and the most that a word left out may have."""


def word_summaries(counts: DataFrame, size: int = SUMMARY_WORDS) -> DataFrame:
    """The summary of every window in ``counts`` (window_start, word, n)."""
    frequent_first = Window.partitionBy("window_start").orderBy(F.col("n").desc(), "word")
    ranked = counts.select("window_start", "word", "n").withColumn("place", F.row_number().over(frequent_first)).where(f"place <= {size + 1}")
    totals = counts.groupBy("window_start").agg(F.sum("n").alias("n_tokens"))
    left_out = ranked.where(f"place = {size + 1}").select("window_start", F.col("n").alias("left_out"))
    heads = totals.join(left_out, "window_start", "left").selectExpr("window_start", "n_tokens", "coalesce(left_out, 0L) AS left_out")
    return ranked.where(f"place <= {size}").drop("place").unionByName(heads, allowMissingColumns=True)


def daily_top_words(summaries: DataFrame, share: float = 0.001) -> DataFrame:
    """Words that may make up at least ``share`` of a UTC day's words: day, word, n_low, n_high, n_tokens.

    The true count lies between n_low and n_high, which are apart by at most
    one SUMMARY_WORDS-th of the day's words.
    """
    heads = summaries.where("word IS NULL").select("window_start", utc_day("window_start").alias("day"), "n_tokens", "left_out")
    days = heads.groupBy("day").agg(F.sum("n_tokens").alias("n_tokens"), F.sum("left_out").alias("left_out"))
    words = summaries.where("word IS NOT NULL").select("window_start", "word", "n").join(heads.select("window_start", "day", "left_out"), "window_start")
    sums = words.groupBy("day", "word").agg(F.sum("n").alias("n_low"), F.sum("left_out").alias("known"))
    return (sums.join(days, "day").selectExpr("day", "word", "n_low", "n_low + left_out - known AS n_high", "n_tokens")
            .where(F.col("n_high") >= share * F.col("n_tokens")))
