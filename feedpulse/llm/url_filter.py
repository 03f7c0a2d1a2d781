"""Judge URLs by host-and-path rules and by a list of blocked URLs.

Rules come first: a rule such as ``example.org/es/`` fits URLs whose host is
``example.org`` or a subdomain and whose path starts with ``/es/``; the
longest fitting rule decides.  Any other URL is blocked if its canonical form
is on the list, and allowed otherwise.

The list may hold far more URLs than fit in memory.  A blocked Bloom filter
of it (one row of eight 64-bit words for every block) sends on only the URLs
that may be listed; an exact join on the canonical URL removes the false
positives, so most URLs never enter a join with the list.

A null URL, or one without ``://``, has an empty host and path, fits no rule,
is never listed and is allowed.  Repeated rows are judged alike; repeated or
null entries of the list do no harm; an empty list blocks nothing.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.sources.messages import table_path

WORDS_PER_BLOCK = 8
BITS_PER_URL = 12

# A filter above this size is joined by a shuffle instead of being sent to every task.
BROADCAST_FILTER_BYTES = 64 << 20


class UrlRule(NamedTuple):
    host: str
    path: str
    verdict: str


RULES = (
    UrlRule("org", "/", "allow"),
    UrlRule("example.org", "/es/", "block"),
    UrlRule("example.org", "/en/1", "block"),
    UrlRule("com", "/fr/", "allow"),
    UrlRule("com", "/de/", "block"),
)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty without ``://``."""
    def part(group: int) -> Column:
        return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def canonical_url(url: Column) -> Column:
    """One form for the spellings of a URL; null without a host.

    Scheme, ``www.``, default ports, fragment, tracking parameters and a
    closing slash are dropped.
    """
    host, path = host_and_path(url)
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    query = F.regexp_replace(F.regexp_replace(query, r"(^|&)(utm_[^=&]*|ref|fbclid|gclid)(=[^&]*)?(?=&|$)", ""), "^&", "")
    bare = F.regexp_replace(F.regexp_replace(host, r"^www\.", ""), r":(80|443)$", "")
    return F.when(bare != "", F.concat(bare, F.regexp_replace(path, "/$", ""),
                                       F.when(query != "", F.concat(F.lit("?"), query)).otherwise("")))


def rule_of(host: Column, path: Column, rules: Sequence[UrlRule], result) -> Column:
    """``result(rule)`` of the longest fitting rule, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | F.endswith(host, F.lit("." + rule.host))) & F.startswith(path, F.lit(rule.path))
        found = F.when(fits, F.lit(result(rule))).otherwise(found)
    return found


def _bit(url: str, word: int) -> str:
    """SQL for the one bit that a URL sets in a word of its block."""
    return f"shiftleft(1L, CAST(shiftrightunsigned(xxhash64('bits', {url}), {6 * word}) & 63 AS INT))"


def _block(url: str, blocks: int) -> str:
    return f"pmod(xxhash64({url}), {blocks})"


def bloom_blocks(listed: DataFrame, blocks: int) -> DataFrame:
    """The filter of a column ``canonical``: block and its words w0 to w7."""
    return listed.groupBy(F.expr(_block("canonical", blocks)).alias("block")).agg(
        *[F.expr(f"bit_or({_bit('canonical', k)})").alias(f"w{k}") for k in range(WORDS_PER_BLOCK)])


def with_listed(urls: DataFrame, listed: DataFrame) -> DataFrame:
    """Add ``listed``: whether ``canonical`` is among the canonical URLs of ``listed``."""
    listed = listed.select("canonical").where("canonical IS NOT NULL").distinct()
    blocks = max(1, math.ceil(listed.count() * BITS_PER_URL / (64 * WORDS_PER_BLOCK)))
    bloom = bloom_blocks(listed, blocks)
    if blocks * (WORDS_PER_BLOCK + 1) * 8 <= BROADCAST_FILTER_BYTES:
        bloom = F.broadcast(bloom)
    hit = " AND ".join(f"w{k} & {_bit('canonical', k)} != 0" for k in range(WORDS_PER_BLOCK))
    probed = (urls.withColumn("block", F.expr(_block("canonical", blocks))).join(bloom, "block", "left")
              .selectExpr("* EXCEPT (block, w0, w1, w2, w3, w4, w5, w6, w7)",
                          f"coalesce(canonical IS NOT NULL AND {hit}, false) AS possible"))
    exact = (probed.where("possible").join(listed.withColumn("listed", F.lit(True)), "canonical", "left")
             .select(*urls.columns, F.coalesce("listed", F.lit(False)).alias("listed")))
    return probed.where("NOT possible").select(*urls.columns, F.lit(False).alias("listed")).unionByName(exact)


def judge_urls(pages: DataFrame, listed_urls: DataFrame, rules: Sequence[UrlRule] = RULES) -> DataFrame:
    """page_id, host, path, rule, listed and verdict of every page.

    ``listed_urls`` has a column ``url``; both sides are made canonical here.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"), canonical_url(F.col("url")).alias("canonical"))
    judged = with_listed(urls, listed_urls.select(canonical_url(F.col("url")).alias("canonical")))
    by_rule = rule_of(F.col("host"), F.col("path"), rules, lambda r: r.verdict)
    return judged.select(
        "page_id", "host", "path",
        rule_of(F.col("host"), F.col("path"), rules, lambda r: r.host + r.path).alias("rule"), "listed",
        F.coalesce(by_rule, F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"))
