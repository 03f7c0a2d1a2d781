"""Group documents whose sets of word shingles are similar.

Two documents are linked when the Jaccard similarity of their sets of
5-word shingles is at least 0.75.  The join is exact; it finds candidates by
the pigeonhole principle over a partition of the universe of shingles:

* Similar sets of sizes a and b differ in at most (a + b) / 7 shingles.  A
  hash deals all shingles to the segments of a partition, and each differing
  shingle spoils one segment at most.  A set that fills more segments than
  that must share a whole segment with every set similar to it.
* The partition depends on the size band of the smaller set, so that a
  segment holds a few shingles.  ``band_plan`` weighs the signatures that a
  partition costs against the chance matches of one-shingle segments.  It
  also weighs coarser partitions with one-deletion neighbourhoods (each
  segment less one shingle), where a segment survives one difference.
* The few sets that fill too few segments are found among each other by
  their single shingles, so no link depends on luck.
* How many segments a set must share is known as well.  Sets that share
  fewer, for instance because of one common line, are dropped before any
  text is compared.

Documents with equal sets are one class and take part once.  The sets that
share a segment are not compared pair by pair but with the most central one,
the pivot.  Two sets that are both similar to the pivot are joined already.  If
one of them is not, the two must have added some of the same shingles to the
pivot, or lack some of the same, so further pairs are looked up by such
shingles.  A group of many copies thus costs a multiple of its size, not its
square.

Shingles and sets are told apart by 64-bit hashes.

A word is a run of characters other than ASCII white space; A-Z are compared
in lower case.  A text of fewer than five words is one shingle.  A null or
empty text has an empty set and is linked with nothing.  Equal rows form one
class.  An empty table gives an empty result.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.llm.components import connected_components
from feedpulse.sources.messages import table_path
from feedpulse.sources.sinks import stored

SHINGLE_WORDS = 5

# The smallest similarity, as a fraction of whole numbers, and the largest
# share of differing shingles that follows from it: (1 - t) / (1 + t).
SIMILAR, OF = 3, 4

# What one signature of a single shingle costs, in signatures: common lines
# make it match by chance.
SINGLE_COST = 4
# Similar sets share this part of their signatures at least, so that long
# texts with a few common passages are not compared.
LEAST_SHARED = 1 / 20
# Bits of a sketch, and rows that a task takes apart at a time.
SKETCH_BITS = 512
ROWS_AT_ONCE = 500
# In this partition practically every shingle has a segment to itself.
FINEST = 1 << 40

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> _SHIFT)) * _MIX
    return h ^ (h >> np.uint64(32))


def shingles(text: str | None) -> np.ndarray:
    """The sorted hashes of a text's distinct shingles."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    w = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(SHINGLE_WORDS, len(w))
    h = np.full(len(w) - size + 1, size, np.uint64)
    for k in range(size):
        h = _mix(h) + w[k:len(w) - size + k + 1]
    return np.unique(_mix(h))


def most_differences(size: int, largest: int) -> int:
    """The most shingles in which a set can differ from a similar set of at most ``largest``."""
    return (size + min(size * OF // SIMILAR, largest)) * (OF - SIMILAR) // (OF + SIMILAR)


def band_plan(low: int) -> tuple[int, bool]:
    """Segments for sets of ``low`` to 2 * ``low`` - 1 shingles, and whether to index one-deletion neighbourhoods."""
    high, middle = 2 * low - 1, 1.5 * low
    needed = most_differences(high, high * OF // SIMILAR) + 4 + high * LEAST_SHARED

    def filled(size: float, segments: int, shingles_in: int) -> float:
        """Expected segments with at least one or two shingles."""
        x = size / segments
        return segments * (1 - math.exp(-x) * (1 if shingles_in == 1 else 1 + x))

    best = (math.inf, FINEST, False)
    segments = 2
    while segments < 64 * high:
        x = middle / segments
        single, double = middle * math.exp(-x), middle * x * math.exp(-x)
        one, two = filled(high, segments, 1), filled(high, segments, 2)
        if one >= needed:
            best = min(best, (filled(middle, segments, 1) + SINGLE_COST * single, segments, False))
        if one + two >= needed:
            signatures = filled(middle, segments, 1) + middle - single
            best = min(best, (signatures + SINGLE_COST * (single + double), segments, True))
        segments = math.ceil(segments * 1.03) if segments > 33 else segments + 1
    return best[1:]


# The plans of all bands up to sets of 2 ** 40 shingles.
_PLANS = {1 << k: band_plan(1 << k) for k in range(41)}


def _band_signatures(s: np.ndarray, low: int) -> tuple[np.ndarray, int]:
    """Signatures of a set in one band, and how many of them it shares with any similar set at least."""
    segments, deletions = _PLANS[low]
    largest = (2 * low - 1) * OF // SIMILAR
    segment = (s >> np.uint64(8)) % np.uint64(segments)
    order = np.argsort(segment, kind="stable")
    segment, mixed = segment[order], _mix(s[order])
    starts = np.flatnonzero(np.concatenate(([True], segment[1:] != segment[:-1])))
    counts = np.diff(np.append(starts, len(s)))
    sums = np.add.reduceat(mixed, starts)
    differences = most_differences(len(s), largest)
    salt = np.uint64(low)
    found = _mix(sums + _mix(segment[starts] + salt))
    if not deletions:
        required = len(starts) - differences
    else:
        required = min(1, int(np.minimum(counts, 2).sum()) - differences)
        several = np.repeat(counts > 1, counts)
        found = np.concatenate((found, _mix(np.repeat(sums, counts) - mixed + _mix(segment + salt))[several]))
    if required < 1:
        return np.concatenate((found, _mix(s + _mix(salt + np.uint64(1) + np.zeros(1, np.uint64))))), 1
    return found, required


def signatures(s: np.ndarray) -> Iterator[tuple[int, np.ndarray, int]]:
    """(band, signatures, required) for each band in which a set can meet similar ones."""
    low = 1 << (len(s).bit_length() - 1)
    yield low, *_band_signatures(s, low)
    if low > 1 and len(s) * SIMILAR <= (low - 1) * OF:
        yield low // 2, *_band_signatures(s, low // 2)


def _set_id(s: np.ndarray) -> int:
    return int(_mix(s).sum(dtype=np.uint64).view(np.int64))


def sketch(s: np.ndarray) -> np.ndarray:
    """For each of some classes of shingles, a bit that tells whether the set has an odd number of them.

    Two sets differ in as many shingles as bits at least.
    """
    odd = np.bincount((_mix(s) % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in pieces, as the shingles of a batch take several times its memory."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def shingle_sets(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and set_id, a hash of the set, of every document."""
    def run(batches):
        for batch in _small(batches):
            rows = [(len(s), _set_id(s)) for s in map(shingles, batch.column(1).to_pylist())]
            columns = zip(*rows, strict=True) if rows else [()] * 2
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.int64()) for c in columns)],
                                             ["doc_id", "n_shingles", "set_id"])
    return docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "CAST(text AS STRING) AS text").mapInArrow(
        run, "doc_id long, n_shingles long, set_id long")


def set_signatures(docs: DataFrame) -> DataFrame:
    """signature, set_id, band and required, once for each set in a task."""
    def run(batches):
        seen = set()
        for batch in _small(batches):
            rows, found = [], []
            for text in batch.column(0):
                s = shingles(text.as_py())
                set_id = _set_id(s)
                if len(s) and set_id not in seen:
                    seen.add(set_id)
                    for band, of_band, required in signatures(s):
                        rows.append((set_id, band, required))
                        found.append(of_band.view(np.int64))
            if rows:
                ends = np.cumsum([0, *map(len, found)], dtype=np.int64)
                lists = pa.LargeListArray.from_arrays(ends, np.concatenate(found)).cast(pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in zip(*rows, strict=True)), lists],
                                                 ["set_id", "band", "required", "signatures"])
    return docs.selectExpr("CAST(text AS STRING) AS text").mapInArrow(
        run, "set_id long, band long, required long, signatures array<long>").selectExpr(
        "explode(signatures) AS signature", "set_id", "band", "required")


def _shingle_arrays(texts: DataFrame) -> DataFrame:
    """set_id, the array of shingle hashes and the sketch, once for each set in a task."""
    def run(batches):
        seen = set()
        for batch in _small(batches):
            found = {_set_id(s): s.view(np.int64) for s in map(shingles, batch.column(0).to_pylist())}
            found = {k: s for k, s in found.items() if k not in seen}
            seen.update(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(found), pa.int64()), *(pa.array(c, pa.list_(pa.int64())) for c in (
                    list(found.values()), [sketch(s.view(np.uint64)) for s in found.values()]))], ["set_id", "shingles", "sketch"])
    return texts.select("text").mapInArrow(run, "set_id long, shingles array<long>, sketch array<long>")


def _shared_signatures(found: DataFrame) -> DataFrame:
    """set_id, band, required and the signatures that other sets have too, for sets that share enough of them.

    ``weight`` adds up how often these signatures occur.
    """
    by_signature = Window.partitionBy("signature")
    return (found.withColumn("low", F.min("set_id").over(by_signature)).withColumn("high", F.max("set_id").over(by_signature))
            .withColumn("sets", F.count(F.lit(1)).over(by_signature)).where("low != high")
            .groupBy("set_id", "band").agg(F.max("required").alias("required"),
                                           F.collect_set(F.struct("signature", "sets")).alias("shared"))
            .where("size(shared) >= required")
            .selectExpr("set_id", "band", "required", "aggregate(shared, 0L, (total, s) -> total + s.sets) AS weight",
                        "shared.signature AS signatures"))


def _pairs_with_pivots(members: DataFrame) -> DataFrame:
    """Pairs (a, b) of a pivot and a set that it has to be compared with.

    The pivot of a signature is its most central set, the one whose signatures
    occur in most sets (``weight``).  It has few changes that the others lack,
    so most of its group is similar to it.  A set
    has to share ``required`` of its n signatures with any similar set.  In
    an order common to all, the first signature that both have is therefore
    among the first n - required + 1 of each.  The order puts the most central
    pivots first, which leaves a set with few pivots.
    """
    by_signature = Window.partitionBy("signature")
    pivots = (members.selectExpr("set_id", "band", "size(signatures) - required + 1 AS first", "-weight AS rank",
                                 "explode(signatures) AS signature")
              .withColumn("pivot", F.min(F.struct("rank", "set_id")).over(by_signature)))
    first = (pivots.groupBy("set_id", "band").agg(F.expr("slice(sort_array(collect_list(struct(pivot, signature))), 1, "
                                                         "CAST(first(first) AS INT))").alias("first"))
             .selectExpr("set_id AS b", "explode(first) AS s").selectExpr("s.signature", "s.pivot.set_id AS a", "b"))
    return (first.withColumn("sets", F.count(F.lit(1)).over(by_signature)).where("sets > 1 AND a != b")
            .select("a", "b").distinct())


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) with their sizes, ``common`` shingles, both sets as x and y, and whether they are similar."""
    left = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("y"), "sketch")
    return (pairs.join(left, "a").join(right, "b")
            .selectExpr("*", "size(x) AS size_a", "size(y) AS size_b", "size(array_intersect(x, y)) AS common")
            .selectExpr("*", f"{OF + SIMILAR} * common >= {SIMILAR} * (size_a + size_b) AS similar"))


def _around_pivots(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) with a pivot, whether they are similar, and the shingles by which b meets others around the pivot.

    Let y be a set that is far from the pivot P and z any set around P.  If
    they are similar, one of two things holds:

    * Both have added the same shingles to P.  At least 3/4 of z are in y, so
      they share t = 3/4 |z| - |z & P| added ones or more.  In an order common
      to all, the first is among the first |added| - t + 1 (``first``) of each.
    * All that they share is in P, so 3/4 of each are.  As y is far from P, z
      must be smaller than P, and y has fewer than 3/7 (|P| - |z|) of the
      shingles that z lacks (``gone``).  So y lacks one of any ``few`` of them.

    A pivot with a single partner needs none of this.
    """
    together = pairs.withColumn("others", F.count(F.lit(1)).over(Window.partitionBy("a")) - 1)
    t = f"greatest(1, ({SIMILAR} * size_b + {OF - 1}) DIV {OF} - common)"
    return _compared(together, sets).selectExpr(
        "a", "b", "size_b AS size", "sketch", "similar", "IF(others > 0, array_except(y, x), array()) AS added",
        f"size_b - common - {t} + 1 AS first",
        f"IF(others > 0 AND {OF} * common >= {SIMILAR} * size_b, array_except(x, y), array()) AS gone",
        f"IF(size_a > size_b, ({SIMILAR} * (size_a - size_b) - 1) DIV {OF + SIMILAR} + 1, 0) AS few")


def _rarest(shingles: DataFrame) -> DataFrame:
    """Of the shingles of each set around a pivot, the ``n`` that fewest sets have there."""
    return (shingles.withColumn("sets", F.count(F.lit(1)).over(Window.partitionBy("pivot", "shingle"))).where("n > 0")
            .groupBy("pivot", "doc", "component", "similar")
            .agg(F.expr("slice(sort_array(collect_list(struct(sets, shingle))), 1, CAST(first(n) AS INT))").alias("rarest"))
            .selectExpr("pivot", "doc", "component", "similar", "inline(rarest)").where("sets > 1").drop("sets"))


def _further_pairs(around: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs (a, b) around the same pivot that are still in different groups and may be similar.

    Their sketches are compared as they meet, so few other pairs are left.
    """
    split = around.where("NOT similar").select("a").distinct()
    known = (around.join(split, "a", "left_semi").join(groups.withColumnRenamed("node", "b"), "b", "left")
             .withColumn("component", F.coalesce("component", "b")))
    one = ["a AS pivot", "b AS doc", "component", "similar"]
    added = _rarest(known.selectExpr(*one, "first AS n", "explode(added) AS shingle"))
    gone = known.selectExpr(*one, "few AS n", "explode(gone) AS shingle")
    far = added.unionByName(gone.drop("n")).where("NOT similar").drop("similar")
    other = added.unionByName(_rarest(gone)).drop("similar")
    sizes = known.selectExpr("b AS doc", "size", "sketch").distinct()
    far, other = far.join(sizes, "doc"), other.join(sizes, "doc").selectExpr(
        "pivot", "shingle", "doc AS other", "size AS its_size", "component AS its", "sketch AS its_sketch")
    bits = " + ".join(f"bit_count(sketch[{i}] ^ its_sketch[{i}])" for i in range(SKETCH_BITS // 64))
    return far.join(other, ["pivot", "shingle"]).where(
        f"component != its AND {OF + SIMILAR} * ({bits}) <= {OF - SIMILAR} * (size + its_size) "
        f"AND {SIMILAR} * size <= {OF} * its_size AND {SIMILAR} * its_size <= {OF} * size").select(
        F.least("doc", "other").alias("a"), F.greatest("doc", "other").alias("b")).distinct()


def similar_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id reachable by links.

    ``docs`` has doc_id and text; it is read three times.
    """
    known = stored(shingle_sets(docs), "shingle-sets")
    members = stored(_shared_signatures(set_signatures(docs.select("text"))), "shared-signatures")
    to_pivots = stored(_pairs_with_pivots(members), "pairs-with-pivots")

    # One text of each set that takes part.
    met = to_pivots.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    firsts = known.join(met, "set_id", "left_semi").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    texts = docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "CAST(text AS STRING) AS text").join(
        firsts.select("doc_id"), "doc_id", "left_semi")
    sets = stored(_shingle_arrays(texts), "shingle-arrays")
    around = stored(_around_pivots(to_pivots, sets), "sets-around-pivots")
    links = around.where("similar").select("a", "b")
    pairs = stored(_further_pairs(around, connected_components(links)), "further-pairs")
    groups = connected_components(links.unionByName(_compared(pairs, sets).where("similar").select("a", "b")))

    sized = known.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "component", F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_id")))
    lowest = sized.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("lowest"))
    return sized.join(lowest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("lowest", "doc_id").alias("component_id"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return similar_groups(spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text"))
