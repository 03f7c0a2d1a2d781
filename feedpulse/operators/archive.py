"""Maintain the append-only archives: resume, insert-only merge, upsert.

The joins here are on the archive keys.  No side is forced to broadcast:
both archives grow with the feed, and adaptive execution turns a join into
a broadcast join at run time only when the measured side is small enough.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def new_post_documents(documents: DataFrame, archived: DataFrame) -> DataFrame:
    """Documents whose post id is not in the archive yet.

    An archived id is skipped even when its stored document differs or was
    stored twice.
    """
    seen = archived.select("id").where(F.col("id").isNotNull())
    return documents.join(seen, "id", "left_anti")


def merge_post_archive(archived: DataFrame, documents: DataFrame) -> DataFrame:
    """The archive after inserting the new posts; stored rows stay as they are."""
    stored = archived.select("id", "document", F.lit(False).alias("is_new"))
    fresh = new_post_documents(documents, archived).select(
        "id", "document", F.lit(True).alias("is_new"))
    return stored.unionByName(fresh)


def upsert_metric_documents(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Replace stored metric documents by fresh ones of the same window and metric.

    Stored rows whose ``(window_start, metric)`` has a fresh row are dropped
    (however often they were stored); all others stay, duplicates included.
    Stored rows without a window match nothing and are kept.
    """
    cols = ["window_start", "window_end", "metric", "value"]
    new = fresh.select(*cols, F.lit("new").alias("source"))
    keys = fresh.select("window_start", "metric").where(F.col("window_start").isNotNull())
    kept = stored.join(keys, ["window_start", "metric"], "left_anti") \
        .select(*cols, F.lit("stored").alias("source"))
    return new.unionByName(kept)
