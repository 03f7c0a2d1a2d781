"""The seven per-window post metrics.

Posts are placed in epoch-aligned tumbling windows of a time column
(arrival time by default).  For each non-empty window:

* ``most_popular_word_in_title`` - the title word with the most occurrences;
* ``most_frequent_author`` / ``most_frequent_domain`` - the non-null value
  held by the most posts;
* ``percentage_18plus`` / ``percentage_original_content`` - share of posts
  whose flag is true, over all posts of the window, from 0 to 100;
* ``minutes_since_last_post`` - whole minutes between the creation times of
  the two newest posts (positive times only, equal times count twice);
* ``subscribers_since_last_stream`` - range of the subscriber count.

Ties of the top-value metrics go to the smallest value in code-point order;
they are null when the window has no candidate.

The seven metrics need three aggregations, all keyed on the window (plus
optional extra keys such as the feed):

1. flags, counts and the subscriber range: one hash aggregate;
2. top word, author and domain: every (window, metric, value) triple is
   counted first and the counts regrouped by window, so a hot value or a
   hot window is combined map-side instead of landing in one task;
3. the creation-time gap: ``row_number() <= 2`` per window, which Spark
   runs as a partial top-2 before the shuffle.

All three outputs are hash-partitioned on the same keys, so joining them
back together adds no shuffle.

``compat=True`` gives the legacy form of two figures, kept for continuity of
stored series: creation times held as 32-bit floats in the time gap, and a
subscriber range that is 0 when either bound is 0 or when the window's first
post lacks the count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions import as_float32, number_text, tokenize, tokenize_sql, window_end, window_start
from feedpulse.schema import DEFAULT_WINDOW_SECONDS, METRIC_NAMES

# Codes of the three top-value metrics in the long count table.
_WORD, _AUTHOR, _DOMAIN = 0, 1, 2

WIDE_COLUMNS = ("window_start", "window_end", "n_posts") + METRIC_NAMES


def assign_windows(posts: DataFrame, seconds: int = DEFAULT_WINDOW_SECONDS,
                   time_col: str | Column = "ingest_ts") -> DataFrame:
    """Add ``window_start``; rows whose time is null are dropped."""
    ts = F.col(time_col) if isinstance(time_col, str) else time_col
    return posts.withColumn("window_start", window_start(ts, seconds)) \
        .where(F.col("window_start").isNotNull())


def _keys(keys: Sequence[str]) -> list:
    return [*keys, "window_start"]


def _with_end(df: DataFrame, seconds: int, keys: Sequence[str]) -> DataFrame:
    rest = [c for c in df.columns if c not in (*keys, "window_start")]
    return df.select(*keys, "window_start",
                     window_end(F.col("window_start"), seconds).alias("window_end"), *rest)


def window_post_counts(posts_w: DataFrame, seconds: int = DEFAULT_WINDOW_SECONDS,
                       keys: Sequence[str] = ()) -> DataFrame:
    """Posts per non-empty window: keys, window_start, window_end, n_posts."""
    counts = posts_w.groupBy(*_keys(keys)).agg(F.count(F.lit(1)).alias("n_posts"))
    return _with_end(counts, seconds, keys)


def title_word_counts(posts_w: DataFrame, seconds: int = DEFAULT_WINDOW_SECONDS,
                      keys: Sequence[str] = ()) -> DataFrame:
    """Occurrences of every title word per window: ..., word, n."""
    words = posts_w.select(*_keys(keys), F.explode(tokenize("title")).alias("word"))
    counts = words.groupBy(*_keys(keys), "word").agg(F.count(F.lit(1)).alias("n"))
    return _with_end(counts, seconds, keys)


def top_values(posts_w: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Most frequent title word, author and domain per window.

    Output: keys, window_start, most_popular_word_in_title,
    most_frequent_author, most_frequent_domain.  Windows without any
    candidate are absent (callers left-join).
    """
    k = _keys(keys)
    words = (f"transform(coalesce({tokenize_sql('title')}, CAST(array() AS ARRAY<STRING>)), "
             f"t -> named_struct('m', CAST({_WORD} AS TINYINT), 'v', t))")
    others = (f"array(named_struct('m', CAST({_AUTHOR} AS TINYINT), 'v', author), "
              f"named_struct('m', CAST({_DOMAIN} AS TINYINT), 'v', domain))")
    long = posts_w.selectExpr(*k, f"inline(concat({words}, {others}))").where("v IS NOT NULL")
    counts = long.groupBy(*k, "m", "v").agg(F.expr("count(1) AS n"))

    def best(code: int, name: str) -> Column:
        # Highest count first, then the smallest value in code-point order.
        return F.expr(f"min_by(v, CASE WHEN m = {code} THEN named_struct('neg_n', -n, 'v', v) END) AS {name}")

    return counts.groupBy(*k).agg(
        best(_WORD, "most_popular_word_in_title"),
        best(_AUTHOR, "most_frequent_author"),
        best(_DOMAIN, "most_frequent_domain"),
    )


def flag_metrics(posts_w: DataFrame, keys: Sequence[str] = (), compat: bool = False,
                 order: Sequence[str] = ("ingest_ts", "seq")) -> DataFrame:
    """n_posts, the two flag percentages and the subscriber range per window."""
    aggs = [
        "count(1) AS n_posts",
        "count_if(over_18) AS _n_adult",
        "count_if(is_original_content) AS _n_original",
        "max(subreddit_subscribers) AS _hi",
        "min(subreddit_subscribers) AS _lo",
    ]
    if compat:
        first = ", ".join(f"'{c}', `{c}`" for c in order)
        aggs.append(f"min_by(subreddit_subscribers IS NOT NULL, named_struct({first})) AS _first_has_subs")
    agg = posts_w.groupBy(*_keys(keys)).agg(*[F.expr(a) for a in aggs])
    if compat:
        hi = "greatest(_hi, 0)"
        lo = "CASE WHEN _first_has_subs THEN _lo ELSE least(_lo, 0) END"
        subs_range = f"CASE WHEN {hi} != 0 AND {lo} != 0 THEN {hi} - {lo} ELSE 0 END"
    else:
        subs_range = "coalesce(_hi - _lo, 0)"
    return agg.selectExpr(
        *_keys(keys), "n_posts",
        "_n_adult / CAST(n_posts AS DOUBLE) * 100 AS percentage_18plus",
        "_n_original / CAST(n_posts AS DOUBLE) * 100 AS percentage_original_content",
        f"CAST({subs_range} AS BIGINT) AS subscribers_since_last_stream",
    )


def latest_gap(posts_w: DataFrame, keys: Sequence[str] = (), compat: bool = False) -> DataFrame:
    """Whole minutes between the two newest creation times per window.

    Only windows with two positive creation times appear (callers default
    the others to 0).
    """
    k = _keys(keys)
    t = as_float32("created_utc") if compat else F.col("created_utc")
    candidates = posts_w.select(*k, t.alias("_t")).where(F.col("_t") > 0)
    newest_first = Window.partitionBy(*k).orderBy(F.col("_t").desc())
    top2 = (
        candidates.withColumn("_rn", F.row_number().over(newest_first))
        .where(F.col("_rn") <= 2)
        .groupBy(*k)
        .agg(F.max("_t").alias("_t1"), F.min("_t").alias("_t2"), F.count(F.lit(1)).alias("_k"))
        .where(F.col("_k") == 2)
    )
    if compat:
        # Float difference, truncated to whole seconds, integer minutes.
        seconds = (F.col("_t1") - F.col("_t2")).cast("bigint")
        minutes = F.floor(seconds / F.lit(60))
    else:
        minutes = F.floor((F.col("_t1") - F.col("_t2")) / F.lit(60.0))
    return top2.select(*k, minutes.cast("bigint").alias("minutes_since_last_post"))


def window_metrics(posts_w: DataFrame, seconds: int = DEFAULT_WINDOW_SECONDS,
                   keys: Sequence[str] = (), compat: bool = False,
                   order: Sequence[str] = ("ingest_ts", "seq")) -> DataFrame:
    """All seven metrics, one wide row per non-empty window (and keys).

    ``posts_w`` holds one row per post with ``window_start`` assigned
    (see :func:`assign_windows`).
    """
    k = _keys(keys)
    # The three aggregates are already hash-partitioned on the window keys,
    # so a shuffle-hash join combines them without another exchange; none
    # of them is broadcast, since their size grows with the time span.
    wide = (
        flag_metrics(posts_w, keys, compat, order)
        .join(top_values(posts_w, keys).hint("shuffle_hash"), on=k, how="left")
        .join(latest_gap(posts_w, keys, compat).hint("shuffle_hash"), on=k, how="left")
        .withColumn("minutes_since_last_post",
                    F.coalesce(F.col("minutes_since_last_post"), F.lit(0).cast("bigint")))
    )
    return _with_end(wide, seconds, keys).select(*keys, *WIDE_COLUMNS)


def metrics_long(wide: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Seven long rows per window: ..., metric, value as text (null kept)."""
    def as_text(name: str) -> Column:
        if name.startswith("percentage"):
            return number_text(name)
        return F.col(name).cast("string")

    texts = wide.select(*keys, "window_start", "window_end",
                        *[as_text(m).alias(m) for m in METRIC_NAMES])
    return texts.unpivot([*keys, "window_start", "window_end"], list(METRIC_NAMES),
                         "metric", "value")
