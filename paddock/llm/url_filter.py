"""Exact URL filtering with a cascade of Bloom filters.

A list of rule keys becomes alternating Bloom filters: the first holds the listed
keys, the second the unlisted keys of the corpus that the first lets through by
mistake, the third the listed keys that the second catches by mistake, and so on
until nothing is left. Over the keys it was built for, all that occur in the
corpus, the cascade answers without error, and scanning URLs needs no join.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.storage import saved
from paddock.llm.words import ascii_lower

# Most bits of one array value: 16 MB, enough for some ten million rules. Longer lists are split over several.
MAX_BITS = 2**27


class Level:
    """One Bloom filter: a stored single row with its bits as an array of 64-bit words.

    A filter of over ``MAX_BITS`` has several such rows, and a hash of the key says which one is the key's.
    """

    def __init__(self, keys: DataFrame, n_keys: int, false_rate: float, seed: int):
        self.hashes = max(1, round(-math.log2(false_rate)))
        bits = max(1.0, n_keys * self.hashes / math.log(2))
        self.parts, self.seed = math.ceil(bits / MAX_BITS), seed
        self.size = 64 * math.ceil(bits / self.parts / 64)
        self.rows = [self._stored(keys.where(self._part(F.col("key")) == k)) for k in range(self.parts)]

    def _part(self, key: Column) -> Column:
        return F.pmod(F.xxhash64(key, F.lit(self.seed), F.lit(-1)), F.lit(self.parts))

    def _stored(self, keys: DataFrame) -> DataFrame:
        words = keys.select(F.explode(F.array(*self._places(F.col("key")))).alias("place")).groupBy(
            F.expr("place DIV 64").alias("word")).agg(
            F.bit_or(F.expr("shiftleft(1L, CAST(place % 64 AS INT))")).alias("bits"))
        every = keys.sparkSession.range(self.size // 64).withColumnRenamed("id", "word")
        row = every.join(words, "word", "left").agg(
            F.sort_array(F.collect_list(F.struct("word", F.coalesce("bits", F.lit(0)).alias("bits")))).alias("w"))
        return saved(row.select(F.col("w.bits").alias("bits")), "bloom-level")

    def _places(self, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(key, F.lit(self.seed), F.lit(i)), F.lit(self.size)) for i in range(self.hashes)]

    def passes(self, key: Column) -> Column:
        def inside(row: DataFrame) -> Column:
            bits = row.scalar()
            return reduce(Column.__and__, [
                F.call_function("getbit", F.get(bits, (p / 64).cast("int")), (p % 64).cast("int")) == 1
                for p in self._places(key)])

        found = inside(self.rows[0])
        for k, row in enumerate(self.rows[1:], 1):
            found = F.when(self._part(key) == k, inside(row)).otherwise(found)
        return found


class Cascade:
    """Exact membership of ``listed`` for every key in ``universe``; both tables have a column ``key``."""

    def __init__(self, listed: DataFrame, universe: DataFrame):
        inside = saved(listed.where("key IS NOT NULL").distinct(), "listed")
        outside = saved(universe.where("key IS NOT NULL").distinct().join(inside, "key", "left_anti"), "unlisted")
        n_in, n_out = inside.count(), outside.count()
        # The first level lets through about as many unlisted keys as there are listed ones, over root two,
        # which keeps all levels together near n_in x log2(n_out / n_in) bits.
        rate = min(0.5, max(1, n_in) / (math.sqrt(2) * max(1, n_out)))
        self.levels: list[Level] = []
        while n_in:
            level = Level(inside, n_in, rate, seed=len(self.levels))
            self.levels.append(level)
            # What the level lets through by mistake is what the next one has to hold.
            inside, outside = saved(outside.where(level.passes(F.col("key"))), "mistaken"), inside
            n_in, rate = inside.count(), 0.5

    def contains(self, key: Column) -> Column:
        """True if the key is listed: the first level that turns it away tells which side it is on."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for i, level in reversed(list(enumerate(self.levels))):
            answer = F.when(~level.passes(key), F.lit(i % 2 == 1)).otherwise(answer)
        return answer


def url_parts(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path of a URL; both empty if it is null or has no ``://``."""
    after = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3)).otherwise(F.lit(""))
    after = F.coalesce(after, F.lit(""))
    return (ascii_lower(F.regexp_extract(after, r"^([^/?#]*)", 1)),
            F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1))


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """All rows and columns of ``pages`` plus ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule fits its
    host and all subdomains where the path starts with the rule's. The longest
    fitting rule (host and path together) wins; of equally long ones that with the
    longer host, and block before allow. A URL that no list holds a key for gets
    ``default`` and a null rule. Null and malformed URLs have empty host and path;
    repeated rows stay; an empty table or rule list gives an empty or all-default result.
    """
    host, path = url_parts(F.col("url"))
    split = pages.withColumns({"host": host, "path": path})
    known = saved(rules.select("host", "path", "verdict").distinct(), "rules")
    # The few shapes that rules have: labels in the host, characters in the path (both bounded by URL length).
    labels = F.size(F.split("host", r"\."))
    shapes = [tuple(r) for r in known.select(
        labels.alias("labels"), F.char_length("path").alias("chars"), F.char_length("host").alias("h")).select(
        "labels", "chars").distinct().orderBy(F.desc("labels"), F.desc("chars")).collect()]
    keys = [F.when((labels >= n) & (F.char_length("path") >= c), F.concat(
        F.substring_index("host", ".", -n), F.substring("path", 1, c))) for n, c in shapes]
    if not keys:
        return split.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})

    universe = saved(split.select("host", "path").distinct().select(F.explode(F.array(*keys)).alias("key")).where(
        "key IS NOT NULL").distinct(), "url-keys")
    lists = {v: Cascade(known.where(F.col("verdict") == v).select(F.concat("host", "path").alias("key")), universe)
             for v in ("block", "allow")}
    hits = [F.when(c.contains(k), F.struct(F.char_length(k).alias("length"), F.lit(n).alias("labels"),
                                           F.lit(v == "block").alias("block"), k.alias("rule")))
            for k, (n, _) in zip(keys, shapes) for v, c in lists.items()]
    best = split.withColumn("_best", F.array_max(F.array(*hits)))
    return best.withColumns({
        "rule": F.col("_best.rule"),
        "verdict": F.when(F.col("_best").isNull(), F.lit(default)).when(F.col("_best.block"), "block").otherwise(
            "allow")}).drop("_best")
