"""URL rules looked up in a cascade of Bloom filters instead of a join.

A rule is a host and the beginning of a path; it holds for its host and all subdomains. Each URL has a
few keys, one for each shape (labels of the host, length of the path) that rules have, and a rule
applies if its key is among them. Whether a key is listed is read from the cascade: the first filter
holds the listed keys, the second holds the corpus's other keys that the first reports by mistake,
the third the listed keys that the second reports by mistake, and so on until nothing is left. As all keys
of the corpus went into it, the answer is exact for each of them. A second cascade tells the listed
keys that block from those that allow.

URLs: the host follows the first ``://`` and ends at ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; the
path follows and ends at ``?``, ``#`` or the end. A null URL, or one without ``://``, has an empty host and
path. Of the rules that fit, the longest wins. Where no rule fits, the verdict is ``default``. If a
rule is listed both ways, it blocks. Each row gives a row, in any number of copies.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwatch.session import stage

#: Rules that a cascade takes: its filters travel with the plan, about four bytes a rule.
MAX_RULES = 2_000_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass
class BloomLevel:
    """One filter: its bits in words of 64, how many bits are looked at, and the level that seeds them."""

    words: list[int]
    looks: int
    seed: int

    def places(self, key: Column) -> list[Column]:
        """The bit numbers of a key."""
        bits = 64 * len(self.words)
        return [F.pmod(F.xxhash64(F.lit(self.seed * 100 + look), key), F.lit(bits)) for look in range(self.looks)]

    def reports(self, key: Column) -> Column:
        words = F.lit(np.array(self.words, "i8"))
        hits = [F.getbit(F.get(words, F.shiftright(p, 6).cast("int")), F.pmod(p, F.lit(64)).cast("int")) == 1 for p in self.places(key)]
        found = hits[0]
        for hit in hits[1:]:
            found &= hit
        return found


def build_level(keys: DataFrame, count: int, mistakes: float, seed: int) -> BloomLevel:
    """A filter of the column ``key`` that reports about this share of other keys by mistake."""
    looks = max(1, round(-math.log2(mistakes)))
    size = max(1, math.ceil(count * looks / math.log(2) / 64))
    level = BloomLevel([0] * size, looks, seed)
    places = keys.select(F.explode(F.array(*level.places(F.col("key")))).alias("place"))
    words = places.groupBy(F.shiftright("place", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(pmod(place, 64) as int))")).alias("bits"))
    for row in words.toLocalIterator():  # as many as the filter has words
        level.words[row["word"]] = row["bits"]
    return level


class BloomCascade:
    """Exact membership in ``listed`` for every key of ``universe``; both have one column, ``key``, without repeats."""

    def __init__(self, listed: DataFrame, universe: DataFrame):
        inside = listed.join(universe, "key", "left_semi")
        outside = universe.join(listed, "key", "left_anti")
        self.levels: list[BloomLevel] = []
        sides = [inside, outside]
        counts = [side.count() for side in sides]
        while counts[0]:
            ratio = 0.7 * counts[0] / max(counts[1], 1) if not self.levels else 0.5
            level = build_level(sides[0], counts[0], min(0.5, max(ratio, 1e-9)), len(self.levels))
            self.levels.append(level)
            passed = stage(sides[1].where(level.reports(F.col("key"))), "bloom-level")
            sides, counts = [passed, sides[0]], [passed.count(), counts[0]]

    def contains(self, key: Column) -> Column:
        """A key is listed if the first level that doesn't report it is an even one, or if an odd number of levels report it."""
        found = F.lit(len(self.levels) % 2 == 1)
        for number, level in reversed([*enumerate(self.levels)]):
            found = F.when(level.reports(key), found).otherwise(F.lit(number % 2 == 1))
        return found


def host_and_path(url: Column) -> tuple[Column, Column]:
    after = F.coalesce(F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))), F.lit(""))
    host = F.translate(F.regexp_extract(after, "^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(after, "^[^/?#]*([^?#]*)", 1)


def judge(pages: DataFrame, rules: list[tuple[str, str, str]], key: str = "page_id", url: str = "url", default: str = "allow") -> DataFrame:
    """Per row: the key, ``host``, ``path``, the winning ``rule`` (null without one) and the ``verdict``.

    ``rules`` are (verdict, host, path) with the verdict ``allow`` or ``block``; at most MAX_RULES.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; a cascade takes {MAX_RULES}")
    host, path = host_and_path(F.col(url))
    urls = pages.select(F.col(key), host.alias("host"), path.alias("path"))
    shapes = sorted({(h.count(".") + 1, len(p)) for _, h, p in rules})
    keys = F.array_distinct(F.array(*(F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, length)) for labels, length in shapes)))
    if not rules:
        return urls.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))

    spark = pages.sparkSession
    universe = stage(urls.select(F.explode(keys).alias("key")).distinct(), "url-keys")
    listed = BloomCascade(_keys(spark, {h + p for _, h, p in rules}), universe)
    blocking = BloomCascade(_keys(spark, {h + p for verdict, h, p in rules if verdict == "block"}), _keys(spark, {h + p for _, h, p in rules}).join(universe, "key", "left_semi"))
    fits = F.filter(keys, listed.contains)
    longest = F.array_max(F.transform(fits, lambda k: F.struct(F.length(k).alias("length"), k.alias("key"))))["key"]
    return urls.withColumn("rule", longest).withColumn("verdict", F.when(F.col("rule").isNull(), default).when(blocking.contains(F.col("rule")), "block").otherwise("allow"))


def _keys(spark: SparkSession, keys: set[str]) -> DataFrame:
    """A table of rule keys, made without Python workers; no key holds a null character."""
    return spark.range(1).select(F.explode(F.split(F.lit("\0".join(sorted(keys))), "\0")).alias("key")) if keys else spark.range(0).select(F.lit("").alias("key"))
