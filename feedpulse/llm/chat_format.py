"""Collapse logged chat snapshots and render the conversations that remain.

A chat service that logs the whole conversation after every turn stores each
one many times, every time a little longer.  A rolling hash over the turns
(role and text, in order) identifies every prefix of every conversation; one
that is a prefix of a longer one, or a later copy of an equal one, is dropped.
The rest is rendered, each as one text, or on request in parts of at most
``part_turns`` turns.

Turns are ordered by ``turn`` (null last), then role and text.  A repeated row
counts once.  A null role is rendered as ``unknown`` and a null text as an
empty one; for the comparison they differ from any other value.  An empty
table gives an empty result; extra columns are ignored.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.sources.messages import table_path
from feedpulse.sources.sinks import stored

# Turn numbers in a block; a long conversation is hashed block by block.
BLOCK_TURNS = 1024

TURN_TEMPLATE = "<|{role}|>\n{text}<|end|>\n"


def _rolled(salt: str) -> Column:
    """The part of a turn in the rolling hash: its place, role and text."""
    return F.expr(f"xxhash64('{salt}', place, role IS NULL, role, text IS NULL, text)")


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """Every distinct turn with its ``place`` (from 1) and the hashes h1 and h2 of the turns up to it.

    Places and hashes add up over blocks of turn numbers, so a conversation
    of any length is spread over tasks.
    """
    order = [F.col("turn").asc_nulls_last(), "role", "text"]
    blocks = Window.partitionBy("conv_id").orderBy(F.col("block").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    in_block = Window.partitionBy("conv_id", "block").orderBy(*order)
    distinct = turns.select("conv_id", "turn", F.col("role").cast("string"), F.col("text").cast("string")).distinct() \
        .withColumn("block", F.floor(F.col("turn") / BLOCK_TURNS))

    def carried(rows: DataFrame, values: dict[str, Column]) -> DataFrame:
        """Add what the blocks before hold."""
        sums = rows.groupBy("conv_id", "block").agg(*[v.alias(f"own_{k}") for k, v in values.items()])
        combine = {"place": F.sum, "h1": F.bit_xor, "h2": F.bit_xor}
        before = sums.select(F.col("conv_id").alias("c"), F.col("block").alias("b"), *[
            F.coalesce(combine[k](f"own_{k}").over(blocks), F.lit(0)).alias(f"before_{k}") for k in values])
        return rows.join(before, (F.col("conv_id") == F.col("c")) & F.col("block").eqNullSafe(F.col("b"))).drop("c", "b")

    placed = carried(distinct, {"place": F.count(F.lit(1))}).withColumn(
        "place", F.col("before_place") + F.row_number().over(in_block)).drop("before_place")
    hashed = placed.withColumn("t1", _rolled("a")).withColumn("t2", _rolled("b"))
    up_to = in_block.rowsBetween(Window.unboundedPreceding, 0)
    return carried(hashed, {"h1": F.bit_xor("t1"), "h2": F.bit_xor("t2")}).select(
        "conv_id", "place", "role", "text",
        F.col("before_h1").bitwiseXOR(F.bit_xor("t1").over(up_to)).alias("h1"),
        F.col("before_h2").bitwiseXOR(F.bit_xor("t2").over(up_to)).alias("h2"))


def maximal_conversations(hashed: DataFrame) -> DataFrame:
    """conv_id and n_turns of conversations that are no prefix of another; the smallest conv_id of equal ones."""
    last = hashed.groupBy("conv_id").agg(F.max(F.struct("place", "h1", "h2")).alias("last")).select("conv_id", "last.*")
    whole = last.groupBy("place", "h1", "h2").agg(F.min("conv_id").alias("conv_id"))
    # A prefix ends before the last turn of its conversation.
    inner = (hashed.select("conv_id", "place", "h1", "h2").join(last.select("conv_id", F.col("place").alias("end")), "conv_id")
             .where("place < end").select("place", "h1", "h2").distinct())
    return whole.join(inner, ["place", "h1", "h2"], "left_anti").select("conv_id", F.col("place").alias("n_turns"))


def render_conversations(turns: DataFrame, template: str = TURN_TEMPLATE, part_turns: int | None = None) -> DataFrame:
    """conv_id, n_turns, part and text of every maximal conversation."""
    hashed = stored(prefix_hashes(turns), "turn-prefixes")
    before, between, after = template.replace("{text}", "{role}").split("{role}")
    line = F.concat(F.lit(before), F.coalesce("role", F.lit("unknown")), F.lit(between), F.coalesce("text", F.lit("")),
                    F.lit(after))
    return (hashed.join(maximal_conversations(hashed), "conv_id")
            .withColumn("part", F.floor((F.col("place") - 1) / part_turns) if part_turns else F.lit(0).cast("long"))
            .groupBy("conv_id", "n_turns", "part").agg(F.array_sort(F.collect_list(F.struct("place", line.alias("line")))).alias("lines"))
            .select("conv_id", "n_turns", "part", F.array_join("lines.line", "").alias("text")))


def chat_training_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rendered maximal conversations of the whole table."""
    return render_conversations(spark.read.parquet(table_path(data_dir, "conversations")))
