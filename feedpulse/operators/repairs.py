"""Repair stored results after messages that landed too late for the stream."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.operators.dedup import first_copies
from feedpulse.operators.metrics import assign_windows, metrics_long, window_metrics
from feedpulse.operators.parse import extract_posts
from feedpulse.schema import DEFAULT_WINDOW_SECONDS
from feedpulse.sources.commits import append_once
from feedpulse.sources.sinks import stored

METRIC_UPSERT_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("metric", T.StringType()), T.StructField("value", T.StringType()), T.StructField("removed", T.BooleanType())])
"""A metric archive that is written as upserts, with (window_start, metric) as its key."""


def late_metric_changes(posts: DataFrame, late: DataFrame, seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Metric values that late messages change: window_start, window_end, metric, change, old_value, new_value.

    ``posts`` are all ok messages, with ``_id`` and the post; ``late`` has the seq of
    each late message.  A late copy that is the first of its post adds the
    post to its own window, and takes it out of the window where the first
    copy on time had put it.  Only windows that gain or lose a post are
    computed, as they were and as they should be.  ``change`` is added,
    removed or changed.
    """
    marked = posts.join(late.select("seq", F.lit(True).alias("late")), "seq", "left").withColumn("late", F.expr("late IS NOT NULL"))
    # At most two copies of a post are left: the first on time and the first late one.
    earliest = Window.partitionBy("id").orderBy("ingest_ts", "seq")
    kept = extract_posts(first_copies(marked, ["_id", "late"]), ("seq", "ingest_ts", "late"))
    copies = stored(assign_windows(kept, seconds)
                    .withColumn("first", F.row_number().over(earliest) == 1), "first-copies")
    touched = copies.where("late = first").select("window_start").distinct()
    sides = copies.join(touched, "window_start", "left_semi").withColumn(
        "side", F.expr("explode(filter(array(if(late, NULL, 'old'), if(first, 'new', NULL)), s -> s IS NOT NULL))"))
    values = metrics_long(window_metrics(sides, seconds, keys=["side"]), ["side"])
    pairs = values.groupBy("window_start", "window_end", "metric").agg(
        *[F.expr(f"{f}({c}) FILTER (WHERE side = '{side}') AS {name}") for side in ("old", "new")
          for f, c, name in (("max", "value", f"{side}_value"), ("count", "1", f"n_{side}"))])
    return pairs.where("n_old != n_new OR NOT old_value <=> new_value").selectExpr(
        "window_start", "window_end", "metric",
        "CASE WHEN n_old = 0 THEN 'added' WHEN n_new = 0 THEN 'removed' ELSE 'changed' END AS change", "old_value", "new_value")


def repair_metric_archive(changes: DataFrame, target: str, name: str) -> bool:
    """Write the changes to an archive of METRIC_UPSERT_SCHEMA, as the batch ``name``; other documents stay untouched."""
    return append_once(changes.selectExpr("window_start", "window_end", "metric", "new_value AS value", "change = 'removed' AS removed"),
                       target, name)
