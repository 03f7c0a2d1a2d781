"""DataFrame-to-DataFrame flows shared by batch jobs and streams.

Each flow takes raw messages (``seq, ingest_ts, feed, value``) and chains
the operators.  The JSON of a body is parsed once, in :func:`classify`;
every later step reads typed columns or the post VARIANT.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.functions import epoch_seconds_to_timestamp
from feedpulse.operators.dedup import first_copies
from feedpulse.operators.documents import metric_documents, post_document
from feedpulse.operators.metrics import assign_windows, window_metrics
from feedpulse.operators.parse import FIELD_COERCIONS, classify, extract_posts
from feedpulse.schema import DEFAULT_WINDOW_SECONDS, STATUS_OK

# Arrival order of feed messages: the first copy is the smallest tuple.
ARRIVAL_ORDER = ("ingest_ts", "seq")

# Arrival order of bus records.
RECORD_ORDER = ("ingest_ts", "kafka_partition", "seq")


def first_posts(messages: DataFrame, keep: Sequence[str] = ("seq", "ingest_ts", "feed"),
                order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """The first copy of every post id, with its typed fields."""
    return first_typed_posts(classify(messages), keep, order)


def first_typed_posts(classified: DataFrame, keep: Sequence[str],
                      order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """The first copy of every post id of classified messages, with its typed fields.

    The read fields cross the shuffle as they are and get their types
    afterwards, once per post.  Column pruning cannot cut the VARIANT that
    holds them, so all metrics computed from the result share one scan, one
    parse and one shuffle, whichever fields each of them reads.
    """
    return extract_posts(first_copies(slim_posts(classified, keep), "_id", order), keep=keep)


def slim_posts(classified: DataFrame, keep: Sequence[str] = ("seq", "ingest_ts", "feed")) -> DataFrame:
    """The ok rows with their post id as ``_id`` and a VARIANT of the read fields only, to shuffle before they get types."""
    read = ", ".join(f"'{c}', variant_get(post, '$.{c}', 'variant')" for c, _ in FIELD_COERCIONS)
    return classified.where(F.col("status") == STATUS_OK).selectExpr(
        *keep, "status", "variant_get(post, '$.id', 'string') AS _id", f"to_variant_object(named_struct({read})) AS post")


def posts_by_arrival(posts: DataFrame, seconds: int = DEFAULT_WINDOW_SECONDS,
                     time_col: str = "ingest_ts") -> DataFrame:
    """Posts placed in tumbling windows of an arrival-time column."""
    return assign_windows(posts, seconds, time_col)


def posts_by_creation(posts: DataFrame, seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Posts placed in tumbling windows of their creation time.

    Posts without a usable creation time are left out.
    """
    return assign_windows(posts, seconds, epoch_seconds_to_timestamp("created_utc"))


def window_metrics_of_messages(messages: DataFrame, seconds: int = DEFAULT_WINDOW_SECONDS,
                               compat: bool = False, keys: Sequence[str] = ()) -> DataFrame:
    """The wide window metrics of raw messages, windows on arrival time."""
    posts = first_posts(messages)
    return window_metrics(posts_by_arrival(posts, seconds), seconds, keys, compat, ARRIVAL_ORDER)


def window_metric_documents(messages: DataFrame, seconds: int = DEFAULT_WINDOW_SECONDS,
                            written_at: Column | None = None) -> DataFrame:
    """Seven metric documents per non-empty arrival window of raw messages."""
    return metric_documents(window_metrics_of_messages(messages, seconds), written_at)


def first_post_documents(classified: DataFrame, order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """id and archive document of the first copy of every post.

    The dedup runs on the post VARIANT, so the document is built once per
    post after the shuffle, not once per copy.
    """
    ok = classified.where(F.col("status") == STATUS_OK)
    keyed = ok.select(
        F.variant_get(F.col("post"), "$.id", "string").alias("_raw_id"), *order, "post")
    # Ids are compared as their text; the scalar check already passed.
    first = first_copies(keyed, "_raw_id", order)
    return first.select(F.col("_raw_id").alias("id"), post_document("post").alias("document"))
