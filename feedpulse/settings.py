"""Spark settings the jobs are designed around, for large clusters.

Apply them when building the session (``SparkSession.builder.config(...)``)
or with ``spark.conf.set`` before starting the jobs.
"""


def recommended_settings(shuffle_partitions: int | None = None) -> dict[str, str]:
    """Settings for the batch and streaming jobs.

    * adaptive execution re-plans at run time: it coalesces small shuffle
      partitions, splits skewed ones in joins, and broadcasts a join side
      only when its measured size is small;
    * the RocksDB state store keeps first-copy and window state off the
      JVM heap, since seen post ids are kept for good;
    * a UTC session makes timestamps print as UTC (days and windows are
      computed from epoch time either way).

    ``shuffle_partitions`` sets the initial shuffle width; size it so that a
    partition holds a few hundred MB at the expected input size.
    """
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(int(shuffle_partitions))
    return settings
