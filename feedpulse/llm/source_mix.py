"""Mix documents of several sources to target shares of a word budget.

Each source gets a target number of words.  Whole passes over the source
come first; the rest of its target is filled by a subset of its documents,
chosen by length: documents are counted by exact length, every length gives
its proportional share, and a bounded knapsack over the lengths decides
which further documents fill what remains, to the word where possible.
Which documents of a length are taken follows a seeded hash, so reruns agree.

The knapsack sees one row per source and length, never single documents.  A
source with n distinct lengths holds at least n * n / 2 words, so that table
stays small however large the source.

A null text has length 0 and is never taken.  Documents with a null source
form a source of their own.  A repeated row counts as a document of its own.
An empty table gives an empty mix.
"""

import random
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.sources.messages import table_path
from feedpulse.sources.sinks import stored

WEIGHTS = (3, 1, 2)
BUDGET_SHARE = 1.5
MAX_PASSES = 2
SEED = 17

# The words that the knapsack fills exactly; longer remainders are first cut
# down by taking one more document of seeded lengths.
KNAPSACK_WORDS = 1 << 14

# Seeded hashes are split into this many ranges, so that the documents of one
# length, however many, need not be sorted together.
DRAW_RANGES = 4096


def source_targets(totals: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = BUDGET_SHARE,
                   passes: int = MAX_PASSES) -> DataFrame:
    """Add ``target`` to a table of sources with their ``source_size``.

    Sources in code-point order (null last) get the weights in turn.  The
    budget is shared by weight; a source takes at most ``passes`` times its
    size, and the excess goes to the others by weight.  So every target is
    the smaller of its cap and weight times a common level.  The table has
    one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("source_no") - 1) % len(weights) + 1))
    capped = (totals.withColumn("source_no", F.row_number().over(by_name)).withColumn("weight", weight)
              .withColumn("cap", F.col("source_size") * float(passes)))
    # In the order in which sources reach their caps, the level at a source is
    # what those before it leave over, per weight of the rest.  It peaks at the
    # first source that stays below its cap, where it is the common level.
    before = Window.orderBy(F.col("cap") / F.col("weight"), "source_no").rowsBetween(Window.unboundedPreceding, -1)
    budget = F.sum("source_size").over(everything) * share
    level = ((budget - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    return (capped.withColumn("level", level)
            .withColumn("target", F.least("cap", F.col("weight") * F.max("level").over(everything)))
            .select("source", "source_no", "source_size", "target"))


def knapsack(lengths: list[int], spare: list[int], room: int) -> list[int]:
    """How many documents of each length fill ``room`` best, at most ``spare`` of each.

    A bit set holds the sums that can be reached; bundles of 1, 2, 4, ...
    documents keep the number of steps logarithmic in the counts.
    """
    bundles = []
    for i, (length, count) in enumerate(zip(lengths, spare, strict=True)):
        count, size = min(count, room // length), 1
        while count > 0:
            size = min(size, count)
            bundles.append((i, size, size * length))
            count -= size
            size *= 2
    mask, reached = (1 << (room + 1)) - 1, [1]
    for _, _, words in bundles:
        if reached[-1] >> room & 1:
            break
        reached.append(reached[-1] | (reached[-1] << words) & mask)
    left, taken = reached[-1].bit_length() - 1, [0] * len(lengths)
    for k in range(len(reached) - 1, 0, -1):
        if not reached[k - 1] >> left & 1:
            i, size, words = bundles[k - 1]
            taken[i] += size
            left -= words
    return taken


def fit_lengths(lengths: list[int], counts: list[int], budget: int, knapsack_words: int = KNAPSACK_WORDS) -> list[int]:
    """Documents to take of each length (ascending, positive) so that their words come to ``budget``."""
    total = sum(n * c for n, c in zip(lengths, counts, strict=True))
    if budget >= total:
        return list(counts)
    taken = [c * budget // total for c in counts]
    room = budget - sum(n * t for n, t in zip(lengths, taken, strict=True))
    # What rounding down has left over goes to lengths drawn by the share that each has lost.
    draws = random.Random(SEED)
    lost = [(draws.random() * total / (c * budget % total), i) for i, c in enumerate(counts) if c * budget % total]
    for _, i in sorted(lost):
        if knapsack_words < room and lengths[i] <= room:
            taken[i] += 1
            room -= lengths[i]
    # The knapsack prefers the lengths that come first, so they come in seeded order too.
    order = draws.sample(range(len(lengths)), len(lengths))
    extra = knapsack([lengths[i] for i in order], [counts[i] - taken[i] for i in order], room)
    for i, more in zip(order, extra, strict=True):
        taken[i] += more
    return taken


def _fit_source(lengths: pd.DataFrame) -> pd.DataFrame:
    """Documents to take once more than the whole passes, by length, for one source."""
    lengths = lengths.sort_values("size")
    first = lengths.iloc[0]
    budget = round(float(first.target)) - int(first.target // first.source_size) * int(first.source_size)
    quota = fit_lengths(lengths["size"].tolist(), lengths["n"].tolist(), budget)
    return lengths[["source_no", "size"]].assign(quota=quota)


def mix_sources(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = BUDGET_SHARE,
                passes: int = MAX_PASSES, seed: int = SEED, keep: Sequence[str] = ()) -> DataFrame:
    """doc_id, size, source_size, target and taken words of every document, after the columns in ``keep``.

    ``sized`` has doc_id, source, size and those columns; it is read several times.
    """
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, passes)
    docs = (sized.join(targets.select(F.col("source").alias("name"), "source_no", "source_size", "target"),
                       F.col("source").eqNullSafe(F.col("name")))
            .selectExpr(*keep, "doc_id", "size", "source_no", "source_size", "target",
                        f"xxhash64({seed}, doc_id) AS draw")
            .withColumn("range", F.expr(f"pmod(draw, {DRAW_RANGES})")))
    ranges = docs.where("size > 0").groupBy("source_no", "size", "range").agg(
        F.count(F.lit(1)).alias("n"), F.first("source_size").alias("source_size"), F.first("target").alias("target"))
    quotas = (ranges.groupBy("source_no", "size").agg(
        F.sum("n").alias("n"), F.first("source_size").alias("source_size"), F.first("target").alias("target"))
        .groupBy("source_no").applyInPandas(_fit_source, "source_no int, size long, quota long"))
    earlier = Window.partitionBy("source_no", "size").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    cut = (ranges.select("source_no", "size", "range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))
           .join(quotas, ["source_no", "size"]))
    place = F.row_number().over(Window.partitionBy("source_no", "size", "range").orderBy("draw", "doc_id"))
    once_more = F.coalesce((F.col("earlier") + place <= F.col("quota")).cast("long"), F.lit(0))
    whole = F.when(F.col("size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    return (docs.join(cut, ["source_no", "size", "range"], "left")
            .select(*keep, "doc_id", "size", "source_size", "target", (F.col("size") * (whole + once_more)).alias("taken")))


def document_sizes(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """doc_id, source and size (words between ASCII white space) of every document, after the columns in ``keep``."""
    return docs.selectExpr(*keep, "doc_id", "CAST(source AS STRING) AS source",
                           r"CAST(coalesce(regexp_count(text, '[^ \t-\r]+'), 0) AS BIGINT) AS size")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from every document."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return mix_sources(stored(document_sizes(docs), "document-sizes"))
