"""Archives that take every batch of rows exactly once.

Rows go to a folder of their own first, and count only once a row in the
archive's commit table names that folder.  A job that is run again after its
commit finds its name there and appends nothing; one that failed before the
commit leaves a folder that nobody reads.  The commit table has one row per
batch.  One job at a time writes to an archive.
"""

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("folder", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("covered_until", T.TimestampType()),
])


def create_archive(spark: SparkSession, target: str, schema: T.StructType) -> None:
    """Make ``target`` an empty archive; one that is there already keeps its rows."""
    spark.createDataFrame([], schema).write.mode("append").parquet(f"{target}/rows/folder=none")
    spark.createDataFrame([], COMMIT_SCHEMA).write.mode("append").parquet(f"{target}/commits")


def read_commits(spark: SparkSession, target: str) -> DataFrame:
    """One row per commit.  Of two commits of the same name, the first counts."""
    first = Window.partitionBy("name").orderBy("version", "folder")
    return (spark.read.schema(COMMIT_SCHEMA).parquet(f"{target}/commits")
            .withColumn("_no", F.row_number().over(first)).where("_no = 1").drop("_no"))


def run_of_stream(spark: SparkSession) -> str:
    """An id of the stream whose micro-batch is being written: the same over all restarts from a checkpoint, new with a new one."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId")


def append_once(rows: DataFrame, target: str, name: str, covered_until: dt.datetime | None = None) -> bool:
    """Append ``rows`` as the batch ``name``, unless that is in the archive already; tell whether it was new.

    ``covered_until`` notes how far in time the batch goes, for the writer's next run.
    """
    spark = rows.sparkSession
    known = read_commits(spark, target).agg(F.max("version").alias("last"), F.count_if(F.col("name") == name).alias("n")).first()
    if known.n:
        return False
    folder = uuid.uuid4().hex
    rows.write.parquet(f"{target}/rows/folder={folder}")
    commit = spark.createDataFrame([(name, folder, (known.last or 0) + 1, covered_until)], COMMIT_SCHEMA)
    commit.coalesce(1).write.mode("append").parquet(f"{target}/commits")
    return True


def read_committed(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """All committed rows, with the ``name`` and ``version`` of their commit.

    The join prunes the folders of failed attempts before they are read.
    """
    stored = spark.read.schema(T.StructType([*schema.fields, T.StructField("folder", T.StringType())])).parquet(f"{target}/rows")
    return stored.join(read_commits(spark, target).drop("covered_until"), "folder").drop("folder")


def read_newest(spark: SparkSession, target: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """The rows of an archive that is written as upserts: of each key, those of its newest commit.

    Rows whose column ``removed`` is true, if there is one, take their key out.
    """
    newest = Window.partitionBy(*keys)
    rows = (read_committed(spark, target, schema).withColumn("_newest", F.max("version").over(newest))
            .where("version = _newest").drop("_newest", "name", "version"))
    return rows.where("removed IS NOT TRUE").drop("removed") if "removed" in schema.names else rows
