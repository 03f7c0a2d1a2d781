"""Window metrics of a post stream.

Two stateful pipelines, both closed by the watermark:

* flags, shares, the time gap and the subscriber range come from one
  windowed aggregation (:func:`flag_metrics_stream`) of numbers only, so a
  window takes the same state however many posts it has;
* the top word, author and domain are counted per (window, metric, value)
  and the closed counts regrouped per window by a chained aggregation
  (:func:`top_value_rows_stream`), so the state is spread over the
  distinct values instead of held in one row per window.

:func:`window_metrics_stream` computes all seven in one aggregation with
``mode`` frequency maps instead; it serves update-mode jobs, which cannot
chain aggregations.  All forms equal the batch metrics of
:mod:`feedpulse.operators.metrics`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.functions import number_text_sql, tokenize, tokenize_sql
from feedpulse.operators.metrics import WIDE_COLUMNS, metrics_long
from feedpulse.schema import DEFAULT_WINDOW_SECONDS

# The top-value metrics by their codes in the count table.
_TOP_METRICS = ("most_popular_word_in_title", "most_frequent_author", "most_frequent_domain")
_FLAG_METRICS = ("percentage_18plus", "percentage_original_content",
                 "minutes_since_last_post", "subscribers_since_last_stream")


def _window(time_col: str, seconds: int):
    return F.window(time_col, f"{int(seconds)} seconds")


_ID_BITS = 64


def _newest_times(created: str, id_hash: str) -> list[Column]:
    """Aggregates from which :func:`_gap_sql` takes the two newest positive times of a window.

    Spark has no aggregate for the second largest value.  But the ids of the
    two newest posts differ in some bit of their hash.  So the newest time is
    kept for either value of each bit: the smaller of the two is never above
    the second newest time, and equals it where that bit differs.  Both
    arguments are columns, so that a row is hashed once for all bits.
    """
    return [F.expr(f"max(CASE WHEN {created} > 0 AND getbit({id_hash}, {bit}) = {value} THEN {created} END) AS _t{bit}_{value}")
            for bit in range(_ID_BITS) for value in (0, 1)]


def _gap_sql() -> str:
    """Whole minutes between the two newest times, or 0."""
    pairs = [[f"coalesce(_t{bit}_{value}, 0D)" for value in (0, 1)] for bit in range(_ID_BITS)]
    newest = f"greatest({', '.join(pairs[0])})"
    second = f"greatest({', '.join(f'least({a}, {b})' for a, b in pairs)})"
    return f"CAST(CASE WHEN {second} > 0 THEN floor(({newest} - {second}) / 60.0) ELSE 0 END AS BIGINT)"


def top_value_rows_stream(posts: DataFrame, seconds: int = DEFAULT_WINDOW_SECONDS,
                          time_col: str = "ingest_ts") -> DataFrame:
    """Most frequent word, author and domain per closed window, as long rows.

    Every post adds a null item of each metric, so a window without tokens,
    authors or domains still reports its null row.
    """
    items = (f"concat(transform(coalesce({tokenize_sql('title')}, CAST(array() AS ARRAY<STRING>)), "
             f"t -> named_struct('m', 0, 'v', t)), "
             f"array(named_struct('m', 0, 'v', CAST(NULL AS STRING)), "
             f"named_struct('m', 1, 'v', author), named_struct('m', 2, 'v', domain)))")
    long = posts.selectExpr(time_col, f"inline({items})")
    counts = long.groupBy(_window(time_col, seconds).alias("window"), "m", "v") \
        .agg(F.count("v").alias("n"))
    best = counts.groupBy(F.window(F.window_time("window"), f"{int(seconds)} seconds").alias("w"), "m") \
        .agg(F.expr("min_by(v, CASE WHEN v IS NOT NULL THEN named_struct('neg_n', -n, 'v', v) END)")
             .alias("value"))
    names = " ".join(f"WHEN {i} THEN '{name}'" for i, name in enumerate(_TOP_METRICS))
    return best.selectExpr("w.start AS window_start", "w.end AS window_end",
                           f"CASE m {names} END AS metric", "value")


def flag_metrics_stream(posts: DataFrame, seconds: int = DEFAULT_WINDOW_SECONDS,
                        time_col: str = "ingest_ts") -> DataFrame:
    """n_posts, the two shares, the time gap and the subscriber range per window."""
    agg = posts.selectExpr("*", "xxhash64(id) AS _hash").groupBy(_window(time_col, seconds).alias("window")).agg(
        F.expr("count(1) AS n_posts"),
        F.expr("count_if(over_18) AS _n_adult"),
        F.expr("count_if(is_original_content) AS _n_original"),
        F.expr("max(subreddit_subscribers) AS _hi"),
        F.expr("min(subreddit_subscribers) AS _lo"),
        *_newest_times("created_utc", "_hash"),
    )
    return agg.selectExpr(
        "window.start AS window_start", "window.end AS window_end", "n_posts",
        "_n_adult / CAST(n_posts AS DOUBLE) * 100 AS percentage_18plus",
        "_n_original / CAST(n_posts AS DOUBLE) * 100 AS percentage_original_content",
        f"{_gap_sql()} AS minutes_since_last_post",
        "CAST(coalesce(_hi - _lo, 0) AS BIGINT) AS subscribers_since_last_stream",
    )


def flag_metric_rows_stream(posts: DataFrame, seconds: int = DEFAULT_WINDOW_SECONDS,
                            time_col: str = "ingest_ts") -> DataFrame:
    """The four flag metrics per closed window, as long rows with text values."""
    wide = flag_metrics_stream(posts, seconds, time_col)
    values = ", ".join(
        f"'{m}', {number_text_sql(m) if m.startswith('percentage') else f'CAST({m} AS STRING)'}"
        for m in _FLAG_METRICS)
    return wide.selectExpr("window_start", "window_end",
                           f"stack({len(_FLAG_METRICS)}, {values}) AS (metric, value)")


def window_metrics_stream(posts: DataFrame, seconds: int = DEFAULT_WINDOW_SECONDS,
                          keys: Sequence[str] = (), time_col: str = "ingest_ts") -> DataFrame:
    """Wide metrics per window of a (watermarked) post stream."""
    exploded = posts.select(
        "*", F.xxhash64("id").alias("_hash"), F.posexplode_outer(tokenize("title")).alias("_pos", "_word"))
    per_post = F.col("_pos").isNull() | (F.col("_pos") == 0)
    exploded = exploded.withColumn("_created", F.when(per_post, F.col("created_utc")))

    def post_value(c: str):
        return F.when(per_post, F.col(c))

    agg = exploded.groupBy(F.window(time_col, f"{int(seconds)} seconds").alias("window"), *keys).agg(
        F.count_if(per_post).alias("n_posts"),
        F.count_if(per_post & F.col("over_18")).alias("_n_adult"),
        F.count_if(per_post & F.col("is_original_content")).alias("_n_original"),
        F.max(post_value("subreddit_subscribers")).alias("_hi"),
        F.min(post_value("subreddit_subscribers")).alias("_lo"),
        F.mode(F.col("_word"), True).alias("most_popular_word_in_title"),
        F.mode(post_value("author"), True).alias("most_frequent_author"),
        F.mode(post_value("domain"), True).alias("most_frequent_domain"),
        *_newest_times("_created", "_hash"),
    )
    n = F.col("n_posts").cast("double")
    return agg.select(
        *keys,
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "n_posts",
        "most_popular_word_in_title",
        (F.col("_n_adult") / n * 100).alias("percentage_18plus"),
        (F.col("_n_original") / n * 100).alias("percentage_original_content"),
        "most_frequent_author",
        "most_frequent_domain",
        F.expr(_gap_sql()).alias("minutes_since_last_post"),
        F.coalesce(F.col("_hi") - F.col("_lo"), F.lit(0)).cast("bigint")
        .alias("subscribers_since_last_stream"),
    ).select(*keys, *WIDE_COLUMNS)


def window_metric_rows_stream(posts: DataFrame, seconds: int = DEFAULT_WINDOW_SECONDS,
                              metrics: Sequence[str] | None = None) -> DataFrame:
    """Long metric rows (window_start, window_end, metric, value) of closed windows."""
    wanted = set(metrics) if metrics is not None else set(_TOP_METRICS) | set(_FLAG_METRICS)
    parts = []
    if wanted & set(_FLAG_METRICS):
        parts.append(flag_metric_rows_stream(posts, seconds))
    if wanted & set(_TOP_METRICS):
        parts.append(top_value_rows_stream(posts, seconds))
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return rows.where(F.col("metric").isin(*wanted))


def window_metric_updates_stream(posts: DataFrame, seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Long metric rows of every window, in one aggregation (for update mode)."""
    return metrics_long(window_metrics_stream(posts, seconds))


def window_post_counts_stream(posts: DataFrame, seconds: int = DEFAULT_WINDOW_SECONDS,
                              time_col: str = "ingest_ts") -> DataFrame:
    """Posts per window of a (watermarked) post stream."""
    agg = posts.groupBy(F.window(time_col, f"{int(seconds)} seconds").alias("window")) \
        .agg(F.count(F.lit(1)).alias("n_posts"))
    return agg.select(F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"), "n_posts")


def title_word_counts_stream(posts: DataFrame, seconds: int = DEFAULT_WINDOW_SECONDS,
                             time_col: str = "ingest_ts") -> DataFrame:
    """Title word occurrences per window of a (watermarked) post stream."""
    words = posts.select(time_col, F.explode(tokenize("title")).alias("word"))
    agg = words.groupBy(F.window(time_col, f"{int(seconds)} seconds").alias("window"), "word") \
        .agg(F.count(F.lit(1)).alias("n"))
    return agg.select(F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"), "word", "n")
