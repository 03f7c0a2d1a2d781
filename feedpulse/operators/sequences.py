"""Rows compared with the row before them, and runs of rows in the same state.

One feed, post or log may hold a large part of all rows.  So a sequence is cut
into blocks of its order; rows are compared within a block, and only a few rows
per block are left to compare across the blocks of a sequence.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.operators.reports import one_per_seq
from feedpulse.schema import STATUS_OK

#: Seconds of arrival time, and numbers of a log, in a block.
BLOCK_SECONDS, BLOCK_NUMBERS = 6 * 3600, 1 << 16

REVISED_FIELDS = ("title", "author", "domain", "over_18", "is_original_content")


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str], block: Column, values: Sequence[str]) -> DataFrame:
    """Add ``previous``, a struct of the ``values`` of the row before in ``order`` among the rows of equal ``keys``.

    It is null for the first row.  ``block`` must not fall along the order.
    """
    blocked = df.withColumn("_block", block)
    within = Window.partitionBy(*keys, "_block").orderBy(*order)
    over_blocks = Window.partitionBy(*keys).orderBy("_block")
    carried = blocked.groupBy(*keys, "_block").agg(F.max_by(F.struct(*values), F.struct(*order)).alias("_last")).select(
        *keys, "_block", F.lag("_last").over(over_blocks).alias("_carried"))
    return (blocked.withColumn("_own", F.lag(F.struct(*values)).over(within)).join(carried, [*keys, "_block"])
            .withColumn("previous", F.coalesce("_own", "_carried")).drop("_block", "_own", "_carried"))


def feed_outages(classified: DataFrame, block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """Each longest run of messages of a feed without a usable post, in order of arrival, and when the feed recovered.

    A segment is an ok message with the failed ones after it.  Most are whole
    within a block; the first two and the last of a block may go on in another.
    """
    polls = one_per_seq(classified.select("seq", "ingest_ts", "feed", "status")).selectExpr(
        "feed", "seq", "ingest_ts", f"status = '{STATUS_OK}' AS ok", f"floor(unix_seconds(ingest_ts) / {block_seconds}) AS block")
    in_block = Window.partitionBy("feed", "block")
    so_far = in_block.orderBy("ingest_ts", "seq").rowsBetween(Window.unboundedPreceding, 0)
    segments = polls.withColumn("segment", F.count_if("ok").over(so_far)).groupBy("feed", "block", "segment").agg(
        F.expr("min(ingest_ts) FILTER (WHERE ok) AS ok_at"), F.expr("count_if(NOT ok) AS n_messages"),
        F.expr("min(struct(ingest_ts, seq)) FILTER (WHERE NOT ok) AS first"),
    ).withColumn("recovered_at", F.lead("ok_at").over(in_block.orderBy("segment")))
    done = "segment > 0 AND recovered_at IS NOT NULL"
    columns = ["feed", "first", "n_messages", "recovered_at"]
    whole = segments.where(f"{done} AND n_messages > 0").select(*columns)

    by_feed = Window.partitionBy("feed")
    edges = segments.where(f"segment < 2 OR NOT ({done})").selectExpr(
        "feed", "block", "segment", "ok_at", f"if({done}, 0, n_messages) AS n_messages", f"if({done}, NULL, first) AS first")
    joined = edges.withColumn("run", F.count("ok_at").over(by_feed.orderBy("block", "segment"))).groupBy("feed", "run").agg(
        F.max("ok_at").alias("ok_at"), F.sum("n_messages").alias("n_messages"), F.min("first").alias("first"),
    ).withColumn("recovered_at", F.lead("ok_at").over(by_feed.orderBy("run"))).where("n_messages > 0").select(*columns)
    return whole.unionByName(joined).selectExpr(
        "feed", "first.seq AS first_seq", "first.ingest_ts AS started_at", "n_messages", "recovered_at")


def post_revisions(posts: DataFrame, block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """One row per message and field that differs from the message before of the same post.

    ``posts`` are the typed fields of all ok messages, one row per seq.
    """
    fetched = posts.select("id", "seq", "ingest_ts", *[F.col(c).cast("string").alias(c) for c in REVISED_FIELDS])
    compared = with_previous(fetched, ["id"], ["ingest_ts", "seq"],
                             F.expr(f"floor(unix_seconds(ingest_ts) / {block_seconds})"), REVISED_FIELDS)
    fields = ", ".join(f"struct('{c}' AS field, previous.{c} AS old_value, {c} AS new_value)" for c in REVISED_FIELDS)
    return compared.where("previous IS NOT NULL").selectExpr(
        "id", "seq", "ingest_ts AS changed_at", f"inline(filter(array({fields}), c -> NOT c.old_value <=> c.new_value))")


def delivery_ledger(numbers: DataFrame, block_numbers: int = BLOCK_NUMBERS) -> DataFrame:
    """Ranges of message numbers that never arrived, or arrived more than once, per log.

    ``numbers`` has a row (log, number) per arrival; numbers of a log should
    follow each other without gaps.
    """
    arrived = numbers.groupBy("log", "number").agg(F.count(F.lit(1)).alias("n"))
    block = F.expr(f"floor(number / {block_numbers})")
    missing = with_previous(arrived, ["log"], ["number"], block, ["number"]).where("number > previous.number + 1").selectExpr(
        "log", "previous.number + 1 AS first_number", "number - 1 AS last_number", "'missing' AS state", "0L AS n_extra")

    # Numbers in a row keep their distance to their place in the order.
    place = F.row_number().over(Window.partitionBy("log", "block").orderBy("number"))
    pieces = arrived.where("n > 1").withColumn("block", block).withColumn("run", F.col("number") - place).groupBy("log", "block", "run").agg(
        F.min("number").alias("first_number"), F.max("number").alias("last_number"), F.sum(F.col("n") - 1).alias("n_extra"))
    at_edge = f"pmod(first_number, {block_numbers}) = 0 OR pmod(last_number, {block_numbers}) = {block_numbers - 1}"
    in_order = Window.partitionBy("log").orderBy("first_number")
    starts = F.expr("CAST(NOT first_number <=> before + 1 AS INT)")
    joined = (pieces.where(at_edge).withColumn("before", F.lag("last_number").over(in_order)).withColumn("starts", starts)
              .withColumn("run", F.sum("starts").over(in_order)).groupBy("log", "run")
              .agg(F.min("first_number").alias("first_number"), F.max("last_number").alias("last_number"), F.sum("n_extra").alias("n_extra")))
    columns = ["log", "first_number", "last_number", "n_extra"]
    again = pieces.where(f"NOT ({at_edge})").select(*columns).unionByName(joined.select(*columns))
    return missing.unionByName(again.withColumn("state", F.lit("redelivered")))
