"""Exact URL blocklists without joins: a cascade of Bloom filters.

A Bloom filter of the listed keys lets all of them through, and a few others by
mistake. Since the corpus's keys are all known, these mistakes are too: the
second filter holds them, the third holds the listed keys that the second lets
through by mistake, and so on until no mistake is left. The first filter that
misses a key then tells for certain whether the key is listed. Filters take
about 12 bits per listed key and are handed to the tasks whole; beyond
``SLICE_KEYS`` listed keys, keys are split by hash into slices, each with a
cascade of its own that only its part of the table is judged by.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.common import staged

HASHES = 8  # one key in 2**8 passes a filter by mistake
SLICE_KEYS = 4_000_000  # at most 6 MB for the first filter of a cascade

Rule = tuple[str, str]  # "allow" or "block", and host with path, such as "example.org/en/"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Struct (verdict, rule) of the longest rule that fits, or null.

    A rule fits its host and all subdomains if the path starts with the rule's.
    """
    fitting = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        own, slash, start = rule.partition("/")
        fits = ((host == own) | host.endswith(f".{own}")) & path.startswith(slash + start)
        fitting = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(fitting)
    return fitting


def _positions(key: Column, level: int, bits: int) -> list[Column]:
    """The filter's bits for a key."""
    first, step = (F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(bits)) for seed in (level, -1 - level))
    return [F.pmod(first + i * step, F.lit(bits)) for i in range(HASHES)]


def _filter(keys: DataFrame, level: int, bits: int) -> DataFrame:
    """The Bloom filter of ``keys``: one row with an array of 64-bit words."""
    spark = keys.sparkSession
    ones = keys.select(F.explode(F.array(*_positions(F.col("key"), level, bits))).alias("at")).select(
        F.shiftright("at", 6).alias("word"), F.expr("shiftleft(1L, cast(at & 63 AS int))").alias("bits")
    )
    words = ones.unionByName(spark.range(bits // 64).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits")))
    words = words.groupBy("word").agg(F.bit_or("bits").alias("bits"))
    in_order = F.sort_array(F.collect_list(F.struct("word", "bits")))
    return staged(words.agg(F.transform(in_order, lambda w: w["bits"]).alias("words")), "filter")


def _may_hold(words: DataFrame, key: Column, level: int, bits: int) -> Column:
    found = F.lit(True)
    for at in _positions(key, level, bits):
        word = F.get(words.scalar(), F.shiftright(at, 6).cast("int"))
        found = found & (F.getbit(word, at.bitwiseAND(F.lit(63)).cast("int")) == 1)
    return found


class FilterCascade:
    """Exact membership in ``keys.listed`` for every key of ``keys``."""

    def __init__(self, keys: DataFrame):
        inside, outside = keys.filter("listed").select("key"), keys.filter("NOT listed").select("key")
        self.levels: list[tuple[DataFrame, int]] = []
        while n := inside.count():
            bits = 64 * math.ceil(n * HASHES / math.log(2) / 64)
            self.levels.append((_filter(inside, len(self.levels), bits), bits))
            mistaken = staged(outside.filter(self._passes(F.col("key"), len(self.levels) - 1)), "mistaken")
            inside, outside = mistaken, inside

    def _passes(self, key: Column, level: int) -> Column:
        words, bits = self.levels[level]
        return _may_hold(words, key, level, bits)

    def holds(self, key: Column) -> Column:
        """Whether the key is listed: the first filter that misses it decides."""
        listed = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            listed = F.when(self._passes(key, level), listed).otherwise(F.lit(level % 2 == 1))
        return listed


def judge_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[Rule] = ()) -> DataFrame:
    """Allow or block every page by its URL.

    ``listed`` has the blocked keys in column ``key``: host and path, without
    query and fragment. ``rules`` come first, the longest that fits. Returns
    page_id, host, path, rule (null if none fits) and verdict. A null URL or
    one without ``://`` has empty host and path and is allowed. Nulls in
    ``listed`` block nothing; repeated rows keep their rows; an empty table
    gives an empty result. Other columns are ignored.
    """
    url = F.col("url")
    parts = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"))
    parts = parts.withColumn("key", F.concat("host", "path"))
    both = parts.select("key", F.lit(False).alias("listed")).unionByName(
        listed.filter("key <> ''").select("key", F.lit(True).alias("listed"))
    )
    keys = staged(both.groupBy("key").agg(F.max("listed").alias("listed")), "keys")
    slices = max(1, math.ceil(keys.filter("listed").count() / SLICE_KEYS))
    own = F.lit(True)
    if slices > 1:  # write both by slice, so that each slice reads only its own rows
        of_key = F.pmod(F.xxhash64(F.lit("slice"), "key"), F.lit(slices)).cast("int")
        keys, parts = (staged(rows.withColumn("_slice", of_key), "slices", by="_slice") for rows in (keys, parts))
    judged = None
    for i in range(slices):
        if slices > 1:
            own = F.col("_slice") == i
        part = parts.filter(own).withColumn("_listed", FilterCascade(keys.filter(own)).holds(F.col("key")))
        judged = part if judged is None else judged.unionByName(part)
    ruled = judged.withColumn("_ruled", longest_rule(F.col("host"), F.col("path"), rules))
    verdict = F.coalesce("_ruled.verdict", F.when(F.col("_listed"), F.lit("block")).otherwise(F.lit("allow")))
    return ruled.select("page_id", "host", "path", F.col("_ruled.rule").alias("rule"), verdict.alias("verdict"))
