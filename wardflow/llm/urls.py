"""Filter pages by url: rules for hosts and paths first, then a list of blocked urls.

The list may be long, and nearly no page is on it. A blocked Bloom filter built from the
list lets those few through: an url's hash picks one block of eight 32-bit words and one
bit in each, so a page needs only its own block. Pages that pass are then joined with
the list itself, which removes the filter's false positives.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_WORDS = 8
URLS_PER_BLOCK = 16
BROADCAST_BLOCKS = 500_000  # of about 60 bytes each
ROBOT_PARAMETERS = r"(?i)(^|&)(utm_[a-z]+|ref|fbclid|gclid)=[^&]*"


class Rule(NamedTuple):
    """Allow or block the pages of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def _after_scheme(url: Column) -> Column:
    return F.when(url.contains("://"), F.substring(url, F.instr(url, "://") + 3, F.length(url)))


def url_parts() -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of the column ``url``; empty without ``://``."""
    rest = F.coalesce(_after_scheme(F.col("url")), F.lit(""))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), capitals, capitals.lower()),
            F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1))


def canonical_url() -> Column:
    """One spelling for the urls of a page: NULL without ``://``.

    Scheme, fragment, ``www.`` or ``m.``, tracking parameters, a trailing slash and an
    ``.html`` ending do not tell pages apart.
    """
    host, path = url_parts()
    rest = _after_scheme(F.col("url"))
    query = F.regexp_replace(F.regexp_extract(rest, r"^[^?#]*\?([^#]*)", 1), ROBOT_PARAMETERS, "")
    query = F.regexp_replace(query, "^&+", "")
    return F.when(rest.isNotNull(), F.concat(
        F.regexp_replace(host, r"^(www|m)\.", ""), F.regexp_replace(path, r"(\.html?|/+)$", ""),
        F.when(query != "", F.concat(F.lit("?"), query)).otherwise("")))


def matching_rule(rules: list[Rule]) -> Column:
    """The longest rule (host and path together) that fits ``host`` and ``path``, else NULL."""
    fits = [F.when((F.concat(F.lit("."), "host").endswith(f".{rule.host}"))
                   & F.col("path").startswith(rule.path),
                   F.struct(F.lit(rule.host + rule.path).alias("rule"),
                            F.lit(rule.verdict).alias("verdict")))
            for rule in sorted(rules, key=lambda r: (-len(r.host + r.path), -len(r.host)))]
    none = F.lit(None).cast("struct<rule string, verdict string>")
    return F.coalesce(*fits, none)


def _hashes(blocks: int) -> tuple[Column, list[Column]]:
    """The block of ``_canonical``, and its bit in each of the block's words."""
    bits = F.xxhash64(F.lit("bits"), "_canonical")
    return (F.pmod(F.xxhash64("_canonical"), F.lit(blocks)),
            [F.call_function("shiftleft", F.lit(1),
                             F.shiftrightunsigned(bits, 5 * i).bitwiseAND(31).cast("int"))
             for i in range(BLOCK_WORDS)])


def filter_pages(pages: DataFrame, listed: DataFrame, rules: list[Rule]) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row with ``page_id, url``.

    ``listed`` has a column ``url`` of pages to block. The longest rule that fits decides;
    without one, a page is blocked if its canonical url is that of a listed one. NULL urls
    and urls without ``://`` have an empty host and path and are allowed. Repeated pages
    are each judged, and repeated or NULL entries of the list change nothing.
    """
    host, path = url_parts()
    listed = (listed.select(canonical_url().alias("_canonical"))
              .where(F.col("_canonical").isNotNull()).distinct())
    blocks = max(1, -(-listed.count() // URLS_PER_BLOCK))
    block, bits = _hashes(blocks)
    words = [f"_word{i}" for i in range(BLOCK_WORDS)]
    bloom = listed.groupBy(block.alias("_block")).agg(
        *[F.bit_or(bit).alias(word) for bit, word in zip(bits, words)])
    if blocks <= BROADCAST_BLOCKS:
        bloom = F.broadcast(bloom)

    judged = (pages.select("page_id", "url").withColumns({"host": host, "path": path})
              .withColumn("_rule", matching_rule(rules)))
    by_rule = judged.select("page_id", "host", "path", "_rule.rule", "_rule.verdict")
    open_pages = judged.where(F.col("_rule").isNull()).withColumn("_canonical", canonical_url())
    hit = F.lit(True)
    for bit, word in zip(bits, words):
        hit &= F.col(word).bitwiseAND(bit) != 0
    sifted = (open_pages.withColumn("_block", block).join(bloom, "_block", "left")
              .withColumn("_hit", F.coalesce(F.col("_canonical").isNotNull() & hit, F.lit(False))))
    plain = sifted.where(~F.col("_hit")).select("page_id", "host", "path", F.lit(False).alias("_on"))
    possible = (sifted.where("_hit").select("page_id", "host", "path", "_canonical")
                .join(listed.withColumn("_on", F.lit(True)), "_canonical", "left")
                .select("page_id", "host", "path", F.coalesce("_on", F.lit(False)).alias("_on")))
    by_list = plain.unionByName(possible).select(
        "page_id", "host", "path", F.lit(None).cast("string").alias("rule"),
        F.when(F.col("_on"), "block").otherwise("allow").alias("verdict"))
    return by_rule.where(F.col("verdict").isNotNull()).unionByName(by_list)
