"""Declared schemas and the names shared across the library."""

from pyspark.sql import types as T

# A landed poll response: one HTTP body per row, in landing order.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ingest_ts", T.TimestampType()),
    T.StructField("feed", T.StringType()),
    T.StructField("value", T.StringType()),
])

# A record of the message bus, as a Kafka source or a landed dump shows it.
TOPIC_RECORD_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_ts", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

# A post document written by the archive.
ARCHIVED_POST_SCHEMA = T.StructType([
    T.StructField("object_id", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("document", T.StringType()),
    T.StructField("archived_at", T.TimestampType()),
])

# A metric document written by the metric archive.
STORED_METRIC_SCHEMA = T.StructType([
    T.StructField("object_id", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("metric", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
])

# Message statuses assigned by the parse step.
STATUS_OK = "ok"
STATUS_MALFORMED = "malformed"
STATUS_API_ERROR = "api_error"
STATUS_NO_POST = "no_post"
STATUSES = (STATUS_OK, STATUS_MALFORMED, STATUS_API_ERROR, STATUS_NO_POST)

# The typed post fields read by the metrics, in output order.
POST_FIELDS = (
    "title", "over_18", "is_original_content", "author", "domain",
    "created_utc", "subreddit_subscribers",
)

# The seven window metrics, in the order they are reported.
METRIC_NAMES = (
    "most_popular_word_in_title",
    "percentage_18plus",
    "percentage_original_content",
    "most_frequent_author",
    "most_frequent_domain",
    "minutes_since_last_post",
    "subscribers_since_last_stream",
)

# The compact 403 body that the ingest step drops before publishing.
FORBIDDEN_LITERAL = '{"message":"Forbidden","error":403}'

# Default length of a metric window, in seconds.
DEFAULT_WINDOW_SECONDS = 500

# The persisted first-copy posts table shared by the streaming jobs.
POSTS_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("ingest_ts", T.TimestampType()),
    T.StructField("feed", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("over_18", T.BooleanType()),
    T.StructField("is_original_content", T.BooleanType()),
    T.StructField("author", T.StringType()),
    T.StructField("domain", T.StringType()),
    T.StructField("created_utc", T.DoubleType()),
    T.StructField("subreddit_subscribers", T.LongType()),
])
