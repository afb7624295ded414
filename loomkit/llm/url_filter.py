"""Verdicts on URLs by host and path rules, and by a list of URLs of any length.

The list is held twice: as distinct rows of canonical URLs, and as a blocked Bloom filter whose 512-bit
blocks grow in number with the list. A URL is looked up in one block only. Up to ``BROADCAST_BLOCKS`` the
filter is sent to all tasks and clears most URLs where they are read; a larger one is joined by block.
Only possible hits move to a hash join with the list, which removes the false ones. Everything is built-in functions.

Defined cases: a NULL URL, or one without '://', has an empty host and path, fits no rule and is
never listed; repeated rows are judged each; repeated list entries count once; an empty list blocks
nothing; an empty table gives an empty result; other columns are never read.
"""

from __future__ import annotations

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomkit.session import stage_table

# Verdict by host and path prefix; the longest rule that fits decides.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
# At 32 URLs a block, about one in 1,000 others passes the filter.
URLS_PER_BLOCK = 32
# 72 bytes each.
BROADCAST_BLOCKS = 1 << 20
WORDS = [f"w{n}" for n in range(8)]
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_TRACKING = r"(?<=[?&])(utm_[a-z]+|gclid|fbclid)=[^&#]*&?"


def url_host(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def canonical_url(url: Column) -> Column:
    """One form for URLs of the same page: no scheme, 'www.', default port, fragment, tracking or final slash."""
    host = F.regexp_replace(url_host(url), r"^www\.|:(80|443)$", "")
    query = F.regexp_replace(F.regexp_replace(F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1), _TRACKING, ""), r"[?&]$", "")
    return F.when(host != "", F.concat(host, F.regexp_replace(url_path(url), "/+$", ""), query))


def rule_for(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        name, slash, rest = rule.partition("/")
        own = (host == name) | host.endswith("." + name)
        fits.append(F.when(own & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _bits(url: Column) -> list[Column]:
    """One bit in each of a block's eight words."""
    spread = F.xxhash64(url, F.lit(1))
    return [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(spread, 6 * n).bitwiseAND(F.lit(63)).cast("int")) for n in range(8)]


def _block(url: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(url), F.lit(blocks))


def build_filter(listed: DataFrame, blocks: int) -> DataFrame:
    """At most ``blocks`` rows of ``block`` and eight 64-bit words for the column ``canonical``."""
    bits = listed.select(_block(F.col("canonical"), blocks).alias("block"), *[bit.alias(w) for bit, w in zip(_bits(F.col("canonical")), WORDS, strict=True)])
    return bits.groupBy("block").agg(*[F.bit_or(w).alias(w) for w in WORDS])


def judge(pages: DataFrame, listed: DataFrame, rules: Mapping[str, str] = RULES, blocks: int | None = None) -> DataFrame:
    """``host``, ``path``, ``rule`` and ``verdict`` for each row (``page_id``, ``url``) of ``pages``.

    The rule decides where one fits; other URLs are blocked exactly if ``listed`` (one column of
    URLs) has the same canonical URL. ``possible`` tells what the filter alone said. ``blocks`` follows from
    the length of the list unless given.
    """
    known = stage_table(listed.select(canonical_url(F.col(listed.columns[0])).alias("canonical")).where("canonical IS NOT NULL").distinct(), "listed-urls")
    blocks = blocks or known.count() // URLS_PER_BLOCK + 1
    filled = build_filter(known, blocks)
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), canonical_url(F.col("url")).alias("canonical"))
    parts = parts.withColumn("block", _block(F.col("canonical"), blocks))
    probed = parts.join(F.broadcast(filled) if blocks <= BROADCAST_BLOCKS else filled, "block", "left")
    all_set = [F.col(w).bitwiseAND(bit) == bit for bit, w in zip(_bits(F.col("canonical")), WORDS, strict=True)]
    possible = all_set[0]
    for one in all_set[1:]:
        possible = possible & one
    probed = stage_table(probed.select("page_id", "host", "path", "canonical", F.coalesce(possible, F.lit(False)).alias("possible")), "probed-urls")
    hits = probed.where("possible").join(known.withColumn("listed", F.lit(True)), "canonical", "left")
    judged = hits.unionByName(probed.where("NOT possible"), allowMissingColumns=True)
    rule = rule_for(F.col("host"), F.col("path"), rules)
    by_rule = F.element_at(F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]), F.col("rule"))
    by_list = F.when(F.col("listed"), "block").otherwise("allow")
    return judged.withColumn("rule", rule).select("page_id", "host", "path", "rule", F.coalesce(by_rule, by_list).alias("verdict"), "possible")
