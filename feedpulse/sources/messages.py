"""Read landed poll responses and the stored archives with declared schemas.

Schemas are declared, never inferred: inference costs a pass over the data
and would type columns by whatever the first files happen to hold.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from feedpulse.schema import (
    ARCHIVED_POST_SCHEMA,
    MESSAGE_SCHEMA,
    STORED_METRIC_SCHEMA,
    TOPIC_RECORD_SCHEMA,
)


def table_path(data_dir: str, name: str) -> str:
    """Path of the parquet table ``name`` in a folder of tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _reader(spark: SparkSession, schema: T.StructType, fmt: str, options: dict | None):
    r = spark.read.schema(schema).format(fmt)
    return r.options(**(options or {}))


def spread(df: DataFrame, key: str, min_partitions: int | None = None) -> DataFrame:
    """Hash-spread rows over ``min_partitions`` tasks, if the caller asks for it.

    Parsing the bodies is the costly step and runs in the scan's tasks.  A few
    large files that cannot be split leave most cores idle; spreading them
    pays for a shuffle of the raw bodies.
    """
    return df.repartition(min_partitions, key) if min_partitions else df


def read_messages(spark: SparkSession, path: str, fmt: str = "parquet",
                  options: dict | None = None, min_partitions: int | None = None) -> DataFrame:
    """Landed responses: seq, ingest_ts, feed, value, values unchanged.

    See :func:`spread` for ``min_partitions``.
    """
    return spread(_reader(spark, MESSAGE_SCHEMA, fmt, options).load(path), "seq", min_partitions)


def read_message_stream(spark: SparkSession, path: str, fmt: str = "parquet",
                        options: dict | None = None) -> DataFrame:
    """Landed responses as a stream over the files of a folder.

    ``options`` go to the file source, e.g. ``maxFilesPerTrigger``.
    """
    r = spark.readStream.schema(MESSAGE_SCHEMA).format(fmt).options(**(options or {}))
    return r.load(path)


def read_topic_records(spark: SparkSession, path: str, fmt: str = "parquet",
                       options: dict | None = None) -> DataFrame:
    """Landed message-bus records with the Kafka record columns."""
    records = _reader(spark, TOPIC_RECORD_SCHEMA, fmt, options).load(path)
    return records


def read_topic_record_stream(spark: SparkSession, path: str, fmt: str = "parquet",
                             options: dict | None = None) -> DataFrame:
    """Landed message-bus records as a stream over the files of a folder."""
    r = spark.readStream.schema(TOPIC_RECORD_SCHEMA).format(fmt).options(**(options or {}))
    return r.load(path)


def read_archived_posts(spark: SparkSession, path: str, fmt: str = "parquet",
                        options: dict | None = None) -> DataFrame:
    """Stored post documents: object_id, id, document, archived_at."""
    return _reader(spark, ARCHIVED_POST_SCHEMA, fmt, options).load(path)


def read_stored_metrics(spark: SparkSession, path: str, fmt: str = "parquet",
                        options: dict | None = None) -> DataFrame:
    """Stored metric documents, window bounds possibly null."""
    return _reader(spark, STORED_METRIC_SCHEMA, fmt, options).load(path)
