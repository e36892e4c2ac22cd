"""URL verdicts by rules, then by a blocklist held in a cascade of Bloom filters.

The first filter holds the listed keys. The second holds the other keys of the
corpus that the first lets through by mistake, the third the listed keys that the
second lets through, and so on until none is left. As the cascade is built over every key
of the corpus, its answers for them are exact, from a few bits per listed key.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.storage import kept

#: Hash functions, and bits per key, of each filter.
_HASHES, _BITS = 5, 8
#: Listed keys up to which the filters are sent to every executor (about 20 MB).
MOST_LISTED = 20_000_000


def _places(key: Column | str, level: int, words: int) -> list[Column]:
    """The bits of a key in a filter of ``words`` 64-bit words."""
    one, two = F.xxhash64(F.lit(2 * level), key), F.xxhash64(F.lit(2 * level + 1), key)
    return [F.pmod(F.shiftright(one, 8) + F.shiftright(two, 8) * k, F.lit(64 * words)) for k in range(_HASHES)]


@dataclass
class Level:
    """One Bloom filter: a single row that holds its words as ``bits``."""

    bits: DataFrame
    words: int
    number: int

    @staticmethod
    def of(keys: DataFrame, n: int, number: int) -> Level:
        words = max(1, -(-n * _BITS // 64))
        places = keys.select(F.explode(F.array(*_places("key", number, words))).alias("place"))
        one = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("place", F.lit(64)).cast("int"))
        some = places.groupBy(F.floor(F.col("place") / 64).alias("id")).agg(F.bit_or(one).alias("word"))
        every = keys.sparkSession.range(words).join(some, "id", "left")
        row = every.agg(F.array_sort(F.collect_list(F.struct("id", F.coalesce("word", F.lit(0).cast("long")).alias("word")))).alias("w"))
        return Level(kept(row.select(F.col("w.word").alias("bits")), "filter"), words, number)

    def holds(self, key: Column | str) -> Column:
        """True for every key in the filter, and for a few others."""
        bits, out = self.bits.scalar(), F.lit(True)
        for place in _places(key, self.number, self.words):
            word = F.get(bits, F.shiftright(place, 6).cast("int"))
            out = out & (F.call_function("shiftrightunsigned", word, F.pmod(place, F.lit(64)).cast("int")).bitwiseAND(F.lit(1)) == 1)
        return out


def cascade(universe: DataFrame, listed: DataFrame) -> list[Level]:
    """Filters that tell the keys of ``listed`` from all others of ``universe`` (both: distinct ``key``)."""
    inside = listed.join(universe, "key", "left_semi")
    outside = universe.join(listed, "key", "left_anti")
    levels: list[Level] = []
    while n := inside.count():
        levels.append(Level.of(inside, n, len(levels)))
        inside, outside = kept(outside.where(levels[-1].holds("key")), "mistaken"), inside
    return levels


def is_listed(levels: list[Level], key: Column | str) -> Column:
    """Whether a key of the cascade's universe is listed: it is if the first filter that lacks it has an even number."""
    out = F.lit(len(levels) % 2 == 1)
    for level in reversed(levels):
        out = F.when(~level.holds(key), F.lit(level.number % 2 == 1)).otherwise(out)
    return out


def host_and_path(url: str = "url") -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty if it is NULL or has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def judge_urls(pages: DataFrame, rules: dict[str, str], listed: DataFrame, url: str = "url") -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to ``pages``.

    ``rules`` maps a host and path prefix, like ``example.com/en/``, to ``allow`` or ``block``. A rule also fits subdomains;
    the longest fitting one wins. Without one, a page is blocked if its host is in ``listed`` (column ``key``).
    Filters answer that for up to ``MOST_LISTED`` hosts, and a join for more.
    """
    host, path = host_and_path(url)
    pages = pages.withColumns({"host": host, "path": path})
    rule = F.lit(None).cast("string")
    for name in sorted(rules, key=len):
        of, slash, start = name.partition("/")
        fits = (F.col("host") == of) | F.endswith("host", F.lit(f".{of}"))
        rule = F.when(fits & F.startswith("path", F.lit(slash + start)), F.lit(name)).otherwise(rule)
    pages = pages.withColumn("rule", rule)
    verdict = F.lit(None).cast("string")
    for name, what in rules.items():
        verdict = F.when(F.col("rule") == name, F.lit(what)).otherwise(verdict)

    listed = listed.select("key").where("key is not null").distinct()
    if listed.count() > MOST_LISTED:
        pages = pages.join(listed.select(F.col("key").alias("_listed")), F.col("host") == F.col("_listed"), "left")
        blocked = F.col("_listed").isNotNull()
    else:
        hosts = kept(pages.select(F.col("host").alias("key")).distinct(), "hosts")
        blocked = is_listed(cascade(hosts, listed), "host")
    return pages.withColumn("verdict", F.coalesce(verdict, F.when(blocked, "block").otherwise("allow"))).drop("_listed")


def hosts_with_terms(pages: DataFrame, terms: list[str], url: str = "url") -> DataFrame:
    """The hosts (``key``) whose name has one of ``terms`` as a part between dots and hyphens."""
    hosts = pages.select(host_and_path(url)[0].alias("key")).distinct()
    return hosts.where(F.arrays_overlap(F.split("key", "[.-]"), F.array(*map(F.lit, terms))))
