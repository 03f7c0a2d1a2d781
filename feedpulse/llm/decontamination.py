"""Find passages of benchmark questions and answers in documents.

Every benchmark item is cut into windows of 13 consecutive words (an item
with fewer words is one window).  One Aho-Corasick automaton holds the
windows of all items, and each document is scanned once.  Texts are compared
in lower case (A-Z only) by their words: runs of ASCII letters and digits and
of characters beyond ASCII.  Hits carry word positions and the character
offsets of the passage in the original text.

A null or empty text has no words, hence no hits; a benchmark item without
words is ignored; an item_id that comes twice counts once.  Documents are
judged row by row, so repeated rows get equal results, and an empty table
gives an empty result.
"""

import math
from collections.abc import Sequence

import ahocorasick
import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.llm.text_batches import map_texts
from feedpulse.sources.messages import table_path
from feedpulse.sources.sinks import stored

WINDOW_WORDS = 13

# The benchmark text that one automaton, sent to every task, may hold.  A
# larger benchmark is scanned for in several passes.
AUTOMATON_TEXT_BYTES = 32 << 20

_SPACE, _FIRST_BEYOND_ASCII = 0x20, 0x80
_FOLD = bytes(b if b >= _FIRST_BEYOND_ASCII or chr(b).isalnum() else _SPACE for b in bytes(range(256)).lower())

_HITS = T.ArrayType(T.StructType([
    T.StructField("first_word", T.LongType()), T.StructField("last_word", T.LongType()),
    T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
    T.StructField("item_id", T.StringType())]))
_SCAN = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("hits", _HITS)])


def _words(text: str) -> list[bytes]:
    return text.encode().translate(_FOLD).split()


def _joined(words: list[bytes]) -> str:
    """The words between single spaces, one character per byte."""
    return f" {b' '.join(words).decode('latin-1')} "


def window_automaton(items: list[tuple[str, str]]) -> ahocorasick.Automaton | None:
    """An automaton over the windows of (item_id, text) pairs; None without any words."""
    owners: dict[str, tuple[int, set[str]]] = {}
    for item_id, text in items:
        words = _words(text or "")
        size = min(WINDOW_WORDS, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            owners.setdefault(_joined(words[i:i + size]), (size, set()))[1].add(item_id)
    if not owners:
        return None
    automaton = ahocorasick.Automaton()
    for window, (size, ids) in owners.items():
        automaton.add_word(window, (size, sorted(ids)))
    automaton.make_automaton()
    return automaton


def _original_spans(text: str, passages: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Character offsets, in the original text, of (first word, last word) passages."""
    raw = text.encode()
    in_word = np.frombuffer(b" " + raw.translate(_FOLD) + b" ", np.uint8) != _SPACE
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    chars = np.cumsum((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)  # characters begun up to each byte
    return [(int(chars[edges[2 * a]]) - 1, int(chars[edges[2 * b + 1] - 1])) for a, b in passages]


def scan_text(text: str | None, automaton: ahocorasick.Automaton | None) -> tuple[int, list[tuple]]:
    """Word count and hits of one text; a hit merges the adjoining windows of an item."""
    words = _words(text or "")
    if automaton is None:
        return len(words), []
    joined = _joined(words)
    passages: dict[str, list[list[int]]] = {}
    gaps = None
    for at, (size, ids) in automaton.iter(joined):
        if gaps is None:
            gaps = np.flatnonzero(np.frombuffer(joined.encode("latin-1"), np.uint8) == _SPACE)
        last = int(np.searchsorted(gaps, at)) - 1
        for item_id in ids:
            own, first = passages.setdefault(item_id, []), last - size + 1
            # Windows come by their ends, so a long one may cover several passages.
            while own and first - 1 <= own[-1][1]:
                first = min(first, own.pop()[0])
            own.append([first, last])
    found = [(a, b, item_id) for item_id, own in passages.items() for a, b in own]
    spans = _original_spans(text, [(a, b) for a, b, _ in found]) if found else []
    return len(words), [(a, b, *span, item_id) for (a, b, item_id), span in zip(found, spans, strict=True)]


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, keep: Sequence[str] | None = None,
                   automaton_text_bytes: int = AUTOMATON_TEXT_BYTES) -> DataFrame:
    """``row`` (the kept document columns), ``n_words`` and ``hits`` of every document."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string"))
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes = max(1, math.ceil(size / automaton_text_bytes))
    state = docs.select(F.struct(*[docs[c] for c in keep or docs.columns]).alias("kept"),
                        docs["text"].cast("string").alias("text"), F.array().cast(_HITS).alias("before"))
    for k in range(passes):
        block = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k).collect()
        automaton = docs.sparkSession.sparkContext.broadcast(window_automaton([tuple(r) for r in block]))
        again = ["text"] if k < passes - 1 else []
        scanned = map_texts(state, _scanner(automaton), _SCAN, ["kept", "before", *again])
        state = scanned.select("row.kept", *[f"row.{c}" for c in again], "n_words",
                               F.concat("row.before", "hits").alias("before"))
        if again:
            state = stored(state, "benchmark-hits")
    return state.select(F.col("kept").alias("row"), "n_words", F.col("before").alias("hits"))


def _scanner(automaton: Broadcast):
    return lambda texts: [scan_text(text, automaton.value) for text in texts]


def contamination(hits: DataFrame) -> DataFrame:
    """Add n_hit (words inside any hit), n_items, items_sha256 and the verdict to benchmark hits.

    A document is contaminated when at least one word in twenty is hit.
    """
    n_hit = ("aggregate(array_sort(hits), named_struct('n', 0L, 'until', -1L), (a, h) -> named_struct("
             "'n', a.n + greatest(0L, h.last_word - greatest(h.first_word - 1, a.until)), "
             "'until', greatest(a.until, h.last_word)), a -> a.n)")
    return (hits.selectExpr("*", f"{n_hit} AS n_hit", "array_sort(array_distinct(hits.item_id)) AS items")
            .selectExpr("* EXCEPT (items)", "CAST(size(items) AS BIGINT) AS n_items",
                        "sha2(array_join(items, ','), 256) AS items_sha256",
                        "n_hit > 0 AND 20 * n_hit >= n_words AS contaminated"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stems from the benchmark items."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    found = benchmark_hits(docs, spark.read.parquet(table_path(data_dir, "benchmark")), ["doc_id"])
    return contamination(found).select("row.doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
