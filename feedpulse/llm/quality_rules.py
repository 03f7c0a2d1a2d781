"""Document quality rules, kept as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger stores the measured
values and one bit per failed rule, so that a policy is no more than a bit
mask: changing the policy, comparing versions or asking what a single rule
removes reads the small ledger, never the texts.

A word is a run of characters other than ASCII white space.  A null or empty
text has no words and fails ``too_few_words``.  Rows are judged one by one:
a repeated row gets the same verdict again, and an empty table an empty
ledger.  Other columns of the input are ignored.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.sources.messages import table_path

REPEAT_WINDOW = 8

# Rule name and the SQL condition under which a document fails it, over the
# measurements below.  The position of a rule is its bit; append new rules.
RULES = {
    "too_few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "symbol_noise": "5 * n_symbols > n_words",
    "shouting": "2 * n_capitals > word_chars",
    "repeated_lines": "n_lines >= 4 AND 10 * n_dup_lines > 3 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
}

# Policies by version: the rules whose failure removes a document.
POLICIES = {
    "base": ("too_few_words", "repeated_passages"),
    "v1": tuple(RULES),
}

MEASUREMENTS = ("n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines", "n_repeat_words")

_SPACE = r"' \t\n\u000B\u000C\r'"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _count_of(chars: str) -> str:
    """SQL for how many characters of the text are among ``chars``."""
    return f"CAST(length(text) - length(translate(text, '{chars}', '')) AS BIGINT)"


def rule_mask(rules: Sequence[str]) -> int:
    """The bits of the named rules."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in set(rules))


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """``row`` (all input columns) and the measurements of each document's whole text."""
    words = docs.select(F.struct("*").alias("row"), F.coalesce(docs[text].cast("string"), F.lit("")).alias("text"))
    words = words.selectExpr("row", "text",
                             r"filter(split(text, '[ \\t-\\r]+'), w -> w != '') AS words",
                             r"filter(split(text, '\n'), l -> l RLIKE '[^ \\t-\\r]') AS lines")
    counted = words.selectExpr(
        "row", "CAST(size(words) AS BIGINT) AS n_words",
        f"CAST(length(translate(text, {_SPACE}, '')) AS BIGINT) AS word_chars",
        f"{_count_of('#*$%&|<>')} AS n_symbols", f"{_count_of(_CAPITALS)} AS n_capitals",
        "CAST(size(lines) AS BIGINT) AS n_lines",
        "CAST(size(lines) - size(array_distinct(lines)) AS BIGINT) AS n_dup_lines",
        f"CASE WHEN size(words) > {REPEAT_WINDOW} THEN transform(sequence(1, size(words) - {REPEAT_WINDOW - 1}), "
        f"i -> xxhash64(slice(words, i, {REPEAT_WINDOW}))) END AS windows")
    # Only texts in which some window comes twice need their windows sorted.
    ordered = counted.selectExpr(
        "* EXCEPT (windows)",
        "CASE WHEN size(array_distinct(windows)) < size(windows) THEN "
        "sort_array(transform(windows, (h, i) -> named_struct('h', h, 'i', i))) END AS by_hash")
    repeats = ordered.selectExpr(
        "* EXCEPT (by_hash)",
        "sort_array(transform(filter(by_hash, (w, k) -> (k > 0 AND by_hash[k - 1].h = w.h) "
        "OR (k < size(by_hash) - 1 AND by_hash[k + 1].h = w.h)), w -> w.i)) AS starts")
    covered = (f"aggregate(starts, named_struct('n', 0L, 'until', 0), (a, i) -> named_struct("
               f"'n', a.n + i + {REPEAT_WINDOW} - greatest(i, a.until), 'until', i + {REPEAT_WINDOW}), a -> a.n)")
    return repeats.selectExpr("* EXCEPT (starts)", f"coalesce({covered}, 0L) AS n_repeat_words")


def with_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``row`` with all input columns, the measurements and ``failed_rules`` (one bit per rule).

    The rows come out of a generator, below which no filter on the ledger is
    pushed; there it would measure every text again for each rule.
    """
    bits = " | ".join(f"CASE WHEN {fails} THEN {1 << bit}L ELSE 0L END"
                      for bit, fails in enumerate(RULES.values()))
    return measured(docs, text).selectExpr(f"inline(array(struct(*, {bits} AS failed_rules)))")


def rule_ledger(docs: DataFrame) -> DataFrame:
    """doc_id, the measurements and the failure bits of every document."""
    return with_ledger(docs).select("row.doc_id", *MEASUREMENTS, "failed_rules")


def passes(policy: Sequence[str]) -> F.Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failed_rules").bitwiseAND(F.lit(rule_mask(policy))) == 0


def rule_ablations(ledger: DataFrame, policies: Mapping[str, Sequence[str]] = POLICIES) -> DataFrame:
    """Per policy and rule: documents that fail it, and those that it alone removes.

    The ledger is first counted by its failure bits, of which there are at
    most two to the number of rules, so this reads one column once.
    """
    counts = ledger.groupBy("failed_rules").agg(F.count(F.lit(1)).alias("n"))
    cases = ", ".join(f"named_struct('policy', '{name}', 'mask', {rule_mask(rules)}L, 'rule', '{rule}', "
                      f"'bit', {rule_mask([rule])}L)" for name, rules in policies.items() for rule in rules)
    return (counts.selectExpr("failed_rules", "n", f"inline(array({cases}))")
            .groupBy("policy", "rule").agg(
                F.expr("coalesce(sum(n) FILTER (WHERE failed_rules & bit != 0), 0L) AS n_failed"),
                F.expr("coalesce(sum(n) FILTER (WHERE failed_rules & mask = bit), 0L) AS n_removed_by_it_alone")))


def quality_verdicts(spark: SparkSession, data_dir: str, policy: str = "v1") -> DataFrame:
    """The ledger of all documents with the base verdict and that of ``policy``."""
    ledger = rule_ledger(spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text"))
    return ledger.select("*", (~passes(POLICIES["base"])).alias("base_failed"),
                         (passes(POLICIES["base"]) & passes(POLICIES[policy])).alias("kept"))
