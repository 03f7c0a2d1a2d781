"""Group the spellings of a word through an index of variable-length grams.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  That letter lies in some region of the word, and leaves the gram
before the region and the gram after it as they are.  So every word is listed
under the grams around its left and its right half.  Where such a list gets
long, the grams are too frequent to tell words apart: they are pruned from the
index, and its words are listed again under longer grams, which leave half the
region each.  A region of one letter ends this, as only the letters of the
alphabet fit there.  Lists thus stay short, however many words there are, and
near words always meet in one, where they are compared.
"""

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.sources.sinks import stored

WORD = re.compile("[A-Za-zÀ-ÿ]+")

#: Words from which on a list is split.
LIST_WORDS = 32

#: Forms at least double in frequency, so a chain has under 64 links, which six rounds of jumps cover.
JUMPS = 6


def word_counts(docs: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``word`` and ``n``, its occurrences in the texts of ``docs``.

    Words are runs of letters (A-Z, a-z and U+00C0 to U+00FF) with A-Z in lower case.
    """

    def run(batches):
        for batch in batches:
            counts = Counter()
            for text in batch["text"].to_pylist():
                counts.update(w for w in WORD.findall((text or "").encode().lower().decode()) if len(w) >= min_length)
            yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())],
                                             ["word", "n"])

    found = docs.selectExpr("CAST(text AS STRING) AS text").mapInArrow(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def near_words(words: DataFrame) -> DataFrame:
    """All pairs ``word``, ``near`` of ``words`` (word) that one inserted, deleted or replaced letter tells apart, both ways.

    ``size`` is the length of the longer word of a pair: every word is listed
    as it is, and as one that has lost a letter.  Its edited region goes from
    ``first`` up to ``last``.
    """
    rows = words.selectExpr("word", "explode(array(true, false)) AS whole").selectExpr(
        "*", "char_length(word) + if(whole, 0, 1) AS size", "0 AS first", "char_length(word) + if(whole, 0, 1) AS last")
    lists = None
    while True:
        halves = rows.selectExpr("word", "whole", "size", "inline(array(struct(first, (first + last) DIV 2 AS last), "
                                 "struct((first + last) DIV 2 AS first, last)))").where("first < last")
        listed = stored(halves.selectExpr("*", "xxhash64(size, first, last, left(word, first), right(word, size - last)) AS grams"),
                        "gram-lists")
        lengths = listed.groupBy("grams").agg(F.count(F.lit(1)).alias("n"), F.expr("any(last - first > 1)").alias("wide"))
        frequent = f"n > {LIST_WORDS} AND wide"
        kept = listed.join(lengths.where(f"n > 1 AND NOT ({frequent})"), "grams", "left_semi").select("grams", "word", "whole")
        lists = kept if lists is None else lists.unionByName(kept)
        rows = listed.join(lengths.where(frequent), "grams", "left_semi")
        if rows.isEmpty():
            break
    lists = stored(lists, "short-lists")
    pairs = lists.where("whole").alias("a").join(lists.alias("b"), F.expr(
        "a.grams = b.grams AND (NOT b.whole OR a.word < b.word) AND levenshtein(a.word, b.word, 1) = 1"))
    return pairs.selectExpr("a.word AS a", "b.word AS b").distinct().selectExpr(
        "inline(array(struct(a AS word, b AS near), struct(b AS word, a AS near)))")


def group_spellings(words: DataFrame) -> DataFrame:
    """The usual spelling of every word in ``words`` (word, n; each word once).

    ``form`` is the near word of largest n (of ties, the first in code-point
    order) if that is at least twice the word's own, else null; ``form_n`` is
    its n and ``n_near`` counts the near words.  ``root`` is where the forms
    lead in the end, or the word itself.  Rows without a word are left out.
    """
    words = stored(words.select("word", "n").where("word IS NOT NULL"), "words")
    near = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.expr("min(struct(-near_n AS less, near))").alias("best"))
    usual = "CASE WHEN -best.less >= 2 * n THEN {} END"
    forms = stored(words.join(best, "word", "left").selectExpr(
        "word", "n", "coalesce(n_near, 0L) AS n_near", f"{usual.format('best.near')} AS form", f"{usual.format('-best.less')} AS form_n"),
        "word-forms")
    roots = forms.where("form IS NOT NULL").selectExpr("word", "form AS root")
    for _ in range(JUMPS):
        onward = roots.selectExpr("word AS root", "root AS next")
        moved = roots.join(onward, "root", "left")
        roots = stored(moved.selectExpr("word", "coalesce(next, root) AS root", "next IS NOT NULL AS moved"), "roots")
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return forms.join(roots.select("word", "root"), "word", "left").selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n")
