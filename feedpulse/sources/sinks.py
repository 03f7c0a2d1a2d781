"""Document writers: append-only archives in any Spark file format.

The archives are append-only, like the document stores they stand in for:
a second run over the same input appends the same documents again; the
insert-only merge and the upsert in :mod:`feedpulse.operators.archive`
decide what to write when that matters.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def work_dir(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints and scratch output."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder on shared storage, or pass a target")
    return root.rstrip("/")


def fresh_target(spark: SparkSession, name: str) -> str:
    """A new, empty folder path under :func:`work_dir`."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"


def append_documents(df: DataFrame, target: str, fmt: str = "json",
                     options: dict | None = None) -> None:
    """Append rows to ``target`` (JSON lines by default); never overwrites."""
    df.write.mode("append").format(fmt).options(**(options or {})).save(target)


def read_documents(spark: SparkSession, target: str, schema: T.StructType, fmt: str = "json",
                   options: dict | None = None) -> DataFrame:
    """Read an archive folder back with a declared schema."""
    return spark.read.schema(schema).format(fmt).options(**(options or {})).load(target)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new shared folder and read it back.

    Cuts the lineage: later steps start from files that outlive a lost
    executor, and the rows are computed once however often they are read.
    Spark drops the shuffle files of the run as soon as the rows are written,
    so they do not pile up from step to step.
    """
    target = fresh_target(df.sparkSession, name)
    conf = df.sparkSession.conf
    before = conf.get(_DROP_SHUFFLES, None)
    conf.set(_DROP_SHUFFLES, "true")
    try:
        df.write.parquet(target)
    finally:
        conf.unset(_DROP_SHUFFLES) if before is None else conf.set(_DROP_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(target)
