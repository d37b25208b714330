"""Judge URLs by rules and by a list of keys held in a cascade of Bloom filters.

One Bloom filter says "listed" for every listed key, and for a few others by
mistake. The cascade adds a second filter of those mistakes, a third of the
listed keys that the second one wrongly holds, and so on until no mistake is
left among all keys of the corpus. Membership is then exact for every key
there is, and a page is judged where it is read, without a join.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostar.llm.lineage import cut

BITS_PER_KEY = 8
PROBES = 4
# A filter of so many keys takes 64 MB on every executor. Longer lists are joined by key.
MOST_LISTED = 64_000_000


def host(url: Column) -> Column:
    """From the first :// up to /, ?, # or the end, with A-Z in small letters; empty where there is none."""
    found = F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit(""))
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase)


def path(url: Column) -> Column:
    """From the end of the host up to ?, # or the end; empty where there is none."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest rule such as ``example.org/en/`` that fits, else NULL.

    A rule fits its host and all subdomains where the path starts with the rule's.
    """
    found = F.lit(None).cast("string")
    for text in sorted(rules, key=lambda r: (len(r), r)):
        site, slash, start = text.partition("/")
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(slash + start)
        found = F.when(fits, text).otherwise(found)
    return found


class Cascade:
    """Exact membership in ``listed`` for all keys in ``universe``.

    Both hold the columns ``h1`` and ``h2``, two hashes of a key. Listed keys
    that the universe lacks do no harm. The filters are built by Spark and
    kept in the checkpoint folder.
    """

    def __init__(self, universe: DataFrame, listed: DataFrame) -> None:
        self.filters: list[tuple[Column, int]] = []
        inside = cut(listed.select("h1", "h2").distinct())
        outside = cut(universe.select("h1", "h2").distinct().join(inside, ["h1", "h2"], "left_anti"))
        while (keys := inside.count()) > 0:
            if keys > MOST_LISTED:
                raise ValueError(f"{keys} keys are too many for a filter on every executor")
            self.filters.append(self._filter(inside, keys))
            inside, outside = cut(outside.where(self._holds(len(self.filters) - 1))), inside

    def _places(self, level: int, words: int) -> list[Column]:
        return [F.pmod(F.xxhash64(F.lit(level), F.lit(i), "h1", "h2"), F.lit(64 * words)) for i in range(PROBES)]

    def _filter(self, keys: DataFrame, count: int) -> tuple[Column, int]:
        """The filter's bits as one array of 64-bit words."""
        words = -(-count * BITS_PER_KEY // 64)
        places = keys.select(F.explode(F.array(*self._places(len(self.filters), words))).alias("place"))
        set_bits = places.select(F.floor(F.col("place") / 64).alias("word"), F.expr("shiftleft(1L, cast(place % 64 as int))").alias("bits"))
        all_words = keys.sparkSession.range(words).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits"))
        dense = set_bits.union(all_words).groupBy("word").agg(F.bit_or("bits").alias("bits"))
        row = dense.agg(F.transform(F.array_sort(F.collect_list(F.struct("word", "bits"))), lambda x: x["bits"]).alias("bits"))
        return cut(row).scalar(), words

    def _holds(self, level: int) -> Column:
        bits, words = self.filters[level]
        held = F.lit(True)
        for place in self._places(level, words):
            held = held & (F.getbit(F.get(bits, F.floor(place / 64).cast("int")), (place % 64).cast("int")) == 1)
        return held

    def contains(self) -> Column:
        """Whether the row's key (``h1``, ``h2``) is listed."""
        listed = F.lit(len(self.filters) % 2 == 1)
        for level in reversed(range(len(self.filters))):
            listed = F.when(self._holds(level), listed).otherwise(F.lit(level % 2 == 1))
        return listed


def judge(pages: DataFrame, listed: DataFrame, allow: list[str], block: list[str], id_column: str = "page_id") -> DataFrame:
    """A verdict for each page (id, ``url``): the longest fitting rule's, else ``block`` if its key is listed, else ``allow``.

    ``listed`` has the columns ``host`` and ``path`` of the blocked keys. NULL
    urls and urls without :// have an empty host and path and are judged so.
    """
    hashes = [F.xxhash64("host", "path").alias("h1"), F.xxhash64(F.lit(1), "path", "host").alias("h2")]
    parsed = pages.select(id_column, host(F.col("url")).alias("host"), path(F.col("url")).alias("path")).select("*", *hashes)
    keys = listed.select("host", "path").select(*hashes)
    if keys.distinct().count() <= MOST_LISTED:
        parsed = parsed.withColumn("listed", Cascade(parsed, keys).contains())
    else:
        parsed = parsed.join(keys.distinct().withColumn("listed", F.lit(True)), ["h1", "h2"], "left")
    found = rule(F.col("host"), F.col("path"), [*allow, *block])
    ruled = F.when(F.col("rule").isin(block), "block").when(F.col("rule").isNotNull(), "allow")
    return (parsed.withColumn("rule", found)
            .select(id_column, "host", "path", "rule",
                    F.coalesce(ruled, F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict")))
