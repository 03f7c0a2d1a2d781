"""Keep the first copy of each key (batch).

A post is fetched again and again until a newer one appears, and the bus
may redeliver a message.  Downstream metrics must see each post once, as it
was first seen.  The first copy is the row with the smallest ordering tuple,
e.g. ``(ingest_ts, seq)``.

The dedup is ``row_number() = 1`` per key, ordered by that tuple.  Spark
plans it with a partial window-group limit before the shuffle: every map
task sorts its rows and forwards only the first copy of each key, so a post
fetched thousands of times, or a hot key holding a large share of the rows,
sends at most one row per map task across the network.  (Measured faster
than a ``min_by`` aggregation, whose string-typed buffer rules out hash
aggregation.)
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_copies(df: DataFrame, key: str | Sequence[str] = "id",
                 order: Sequence[str] = ("ingest_ts", "seq")) -> DataFrame:
    """One row per key: the row with the smallest ``order`` tuple.

    Rows with a null key are dropped.  Columns and their order are kept.
    """
    keys = [key] if isinstance(key, str) else list(key)
    earliest_first = Window.partitionBy(*keys).orderBy(*[F.col(c).asc() for c in order])
    return (
        df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
        .withColumn("_copy", F.row_number().over(earliest_first))
        .where(F.col("_copy") == 1)
        .drop("_copy")
    )
