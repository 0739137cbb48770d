"""Exact block-list membership from a cascade of Bloom filters, in DataFrame functions.

A Bloom filter never misses a listed key but lets some others through.  If all
keys that will ever be asked for are known, those others can be listed too: the
second filter holds the unlisted keys that pass the first, the third holds the
listed keys that pass the second, and so on until none is left.  A key is judged
by the first filter that it fails.  The filters are a few bits a key, so every
scan can carry them and no join with the list is needed.

Keys are spread over segments so that a filter stays under a fixed size.
NULL keys are never listed.  An empty list blocks nothing.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dtslens.session import cut_lineage

BITS_PER_KEY = 10
HASHES = 5
#: Keys in the first filter of a segment, on average; it then has about 1.3 MB.
SEGMENT_KEYS = 1_000_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``host/path``) whose host is the url's or a parent of it and whose path starts the url's."""
    fits = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, _, start = rule.partition("/")
        fits = F.when(((host == name) | host.endswith("." + name)) & path.startswith("/" + start), F.lit(rule)).otherwise(fits)
    return fits


def bit_places(key: Column, level: int, bits: int) -> list[Column]:
    """Places of a key in a filter; each level hashes anew."""
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(bits)) for i in range(HASHES)]


@dataclass
class BloomFilter:
    """One row with an array of 64-bit words."""

    words: DataFrame
    level: int
    bits: int

    @classmethod
    def of(cls, keys: DataFrame, n_keys: int, level: int) -> BloomFilter:
        """A filter of bounded size; with more keys than a segment has, it lets more others pass."""
        bits = 64 * (min(n_keys, 2 * SEGMENT_KEYS) * BITS_PER_KEY // 64 + 1)
        places = keys.select(F.explode(F.array(*bit_places(F.col("key"), level, bits))).alias("place"))
        filled = places.select(F.expr("place div 64").alias("word"), F.expr("shiftleft(1L, int(place % 64))").alias("bits"))
        empty = keys.sparkSession.range(bits // 64).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits"))
        words = filled.unionByName(empty).groupBy("word").agg(F.bit_or("bits").alias("bits"))
        return cls(cut_lineage(words.agg(F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"].alias("words"))),
                   level, bits)

    def passes(self, key: Column) -> Column:
        words = self.words.select("words").scalar()
        bit_is_set = [F.get(words, F.floor(p / 64).cast("int")).bitwiseAND(
            F.call_function("shiftleft", F.lit(1).cast("long"), (p % 64).cast("int"))) != 0
            for p in bit_places(key, self.level, self.bits)]
        return reduce(Column.__and__, bit_is_set)


def among(rows: DataFrame, key: Column) -> Column:
    """True for the ids of ``rows`` and for few others, so that most other documents need not be joined."""
    ids = rows.select(F.col("id").alias("key"))
    return F.coalesce(BloomFilter.of(ids, ids.count(), 0).passes(key), F.lit(False))


class FilterCascade:
    """Exact membership of a list within a known universe of keys."""

    def __init__(self, keys: DataFrame, key: str = "key", listed: str = "listed"):
        """``keys`` has each key of the universe with a flag; a key flagged on any row is listed."""
        universe = cut_lineage(keys.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("key")).agg(
            F.coalesce(F.max(listed), F.lit(False)).alias("listed")))
        self.n_segments = universe.filter("listed").count() // SEGMENT_KEYS + 1
        self.segments = [self.levels(universe.filter(self.segment_of(F.col("key")) == s)) for s in range(self.n_segments)]

    def segment_of(self, key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.n_segments))

    @staticmethod
    def levels(rest: DataFrame) -> list[BloomFilter]:
        """Filters that hold listed and unlisted keys in turn; ``rest`` has the keys not yet judged."""
        filters, holds_listed = [], True
        while n_keys := rest.filter(F.col("listed") == holds_listed).count():
            held = F.col("listed") == holds_listed
            filters.append(now := BloomFilter.of(rest.filter(held), n_keys, len(filters)))
            rest = cut_lineage(rest.filter(held | now.passes(F.col("key"))))
            holds_listed = not holds_listed
        return filters

    def mark(self, rows: DataFrame, key: str, to: str) -> DataFrame:
        """``rows`` with a column that tells whether the key is listed."""
        parts = []
        for segment, filters in enumerate(self.segments):
            listed = F.lit(len(filters) % 2 == 1)
            for now in reversed(filters):
                listed = F.when(now.passes(F.col(key)), listed).otherwise(F.lit(now.level % 2 == 1))
            here = F.coalesce(self.segment_of(F.col(key)), F.lit(0)) == segment
            parts.append(rows.filter(here).withColumn(to, F.coalesce(F.col(key).isNotNull() & listed, F.lit(False))))
        return reduce(DataFrame.unionByName, parts)


def judge_urls(pages: DataFrame, rules: dict[str, str], id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Host, path, fitting rule and verdict of every url.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``.  Urls that no rule
    fits are judged by their host: it is listed, and its other pages blocked, if
    the rules block more of its pages than they allow.  The listed hosts and all
    others of the table make the filter cascade.  A NULL url, or one without
    ``://``, has an empty host and path.
    """
    url = F.col(url_column)
    judged = pages.select(F.col(id_column), host_of(url).alias("host"), path_of(url).alias("path"))
    judged = judged.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    blocks = F.col("rule").isin([r for r, verdict in rules.items() if verdict == "block"])
    balance = F.sum(F.when(blocks, 1).when(F.col("rule").isNotNull(), -1).otherwise(0))
    hosts = judged.groupBy("host").agg((balance > 0).alias("listed"))
    marked = FilterCascade(hosts, "host").mark(judged, "host", "listed")
    verdict = F.when(F.coalesce(blocks, F.col("listed")), "block").otherwise("allow")
    return marked.select(id_column, "host", "path", "rule", verdict.alias("verdict"))
