"""URL rules and block lists, looked up in Bloom filter cascades.

A cascade knows every key that the corpus can ask for.  Its first filter holds
the listed keys, the next one those other keys that the first takes for
listed, the next the listed keys that the second takes for others, and so on
until no key is mistaken.  Membership is then exact, costs a few bit tests per
row and needs no join.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachflow.llm.scratch import stored

#: With 8 bits and 5 tests a key, a filter takes 2 of 100 other keys for its own.
BITS_PER_KEY, TESTS = 8, 5
#: Keys of one filter at most, which makes 4 MB.  More keys are split by hash over several filters.
MAX_KEYS = 2**22

ACTIONS = ("allow", "block")


@dataclass(frozen=True)
class BloomFilter:
    level: int
    size: int
    bits: Column

    def places(self, key: Column) -> list[Column]:
        """Bits that stand for a key; each level of a cascade hashes anew."""
        hashes = (F.xxhash64(key, F.lit(self.level * TESTS + test)) for test in range(TESTS))
        return [F.pmod(value, F.lit(self.size * 8)) for value in hashes]

    def may_hold(self, key: Column) -> Column:
        held = F.lit(True)
        for place in self.places(key):
            byte = F.substring(self.bits, (F.shiftright(place, 3) + 1).cast("int"), F.lit(1))
            value = F.ascii(F.decode(byte, "ISO-8859-1"))  # the byte as a number
            held &= F.getbit(value, F.pmod(place, F.lit(8)).cast("int")) == 1
        return held


def _bloom_filter(keys: DataFrame, count: int, level: int) -> BloomFilter:
    unfilled = BloomFilter(level, -(-count * BITS_PER_KEY // 8), F.lit(b""))
    marked = keys.select(F.explode(F.array(*unfilled.places(F.col("key")))).alias("place")).selectExpr(
        "shiftright(place, 3) at", "shiftleft(1, int(place % 8)) value"
    )
    empty = keys.sparkSession.range(unfilled.size).selectExpr("id at", "0 value")
    values = marked.unionByName(empty).groupBy("at").agg(F.bit_or("value").alias("value"))
    ordered = F.sort_array(F.collect_list(F.struct("at", "value")))
    digits = F.transform(ordered, lambda x: F.lpad(F.hex(x["value"]), 2, "0"))
    chunks = values.groupBy(F.shiftright("at", 12).alias("chunk")).agg(F.unhex(F.array_join(digits, "")).alias("bits"))
    return BloomFilter(level, unfilled.size, F.lit(b"".join(bytes(row["bits"]) for row in chunks.orderBy("chunk").collect())))


def _share(key: Column, shares: int) -> Column:
    """Which of several filters a key belongs to."""
    return F.pmod(F.xxhash64(key, F.lit(-1)), F.lit(shares))


def rows_that_may_match(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Rows whose ``column`` is one of ``keys`` (column ``key``), and few others.

    For use before a join, so that it moves few rows in vain.  The rows are
    read once for each ``MAX_KEYS`` keys.
    """
    shares = max(1, -(-keys.count() // MAX_KEYS))
    found = []
    for number in range(shares):
        part = keys.where(_share(F.col("key"), shares) == number)
        held = _bloom_filter(part, max(1, part.count()), 0).may_hold(F.col(column))
        found.append(rows.where((_share(F.col(column), shares) == number) & held))
    return functools.reduce(DataFrame.union, found)


@dataclass(frozen=True)
class FilterCascade:
    """Exact membership for every key that the cascade was built with.

    Holds the filters of each share of the keys.
    """

    shares: tuple[tuple[BloomFilter, ...], ...]

    def holds(self, key: Column) -> Column:
        held = F.lit(False)
        for number, filters in enumerate(self.shares):
            found = F.lit(len(filters) % 2 == 1)
            for level in reversed(range(len(filters))):
                found = F.when(filters[level].may_hold(key), found).otherwise(F.lit(level % 2 == 1))
            held = F.when(_share(key, len(self.shares)) == number, found).otherwise(held) if number else found
        return held & key.isNotNull()


def filter_cascade(keys: DataFrame, listed: DataFrame) -> FilterCascade:
    """Cascade over all ``keys`` that tells those in ``listed`` (one ``key`` column each).

    Repeated and NULL keys are ignored.  An empty list holds nothing.
    """
    both = keys.select("key", F.lit(False).alias("listed")).unionByName(listed.select("key", F.lit(True).alias("listed")))
    known = stored(both.where("key is not null").groupBy("key").agg(F.max("listed").alias("listed")))
    count, total = known.agg(F.count_if("listed"), F.count("*")).first()
    # The first filter holds the listed keys, the second about one in 50 others.
    shares = max(1, -(-max(count, total // 50) // MAX_KEYS))
    cascades = []
    for number in range(shares):
        part = known.where(_share(F.col("key"), shares) == number)
        inside, outside = part.where("listed").select("key"), part.where("not listed").select("key")
        filters: list[BloomFilter] = []
        while count := inside.count():
            filters.append(_bloom_filter(inside, count, len(filters)))
            # What the new filter mistakes is what the next one must hold.
            inside, outside = stored(outside.where(filters[-1].may_hold(F.col("key")))), inside
        cascades.append(tuple(filters))
    return FilterCascade(tuple(cascades))


def with_host_and_path(pages: DataFrame, url_column: str = "url") -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both are empty for NULL and for URLs without ``://``."""
    url = F.col(url_column)
    place = F.instr(url, "://")
    rest = F.when(place > 0, F.substring(url, place + 3, F.length(url))).otherwise("")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return pages.withColumns({"host": F.translate(host, upper, upper.lower()), "path": path})


def _rule_keys(lengths: list[int]) -> Column:
    """Every rule that could fit a page: its host or a parent domain, then a start of its path."""
    labels = F.split("host", r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    starts = F.filter(F.array(*map(F.lit, lengths)), lambda n: n <= F.length("path"))
    return F.flatten(
        F.transform(domains, lambda domain: F.transform(starts, lambda n: F.concat(domain, F.substring(F.col("path"), F.lit(1), n))))
    )


def url_verdicts(
    pages: DataFrame, rules: DataFrame, blocked_hosts: DataFrame, url_column: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to every page.

    ``rules`` has ``rule`` (a host, then the start of a path, which begins
    with ``/``) and ``action``.  A rule fits its host and all subdomains; the
    longest that fits decides, and block wins where one has both actions.  Pages
    that no rule fits are blocked if ``blocked_hosts`` (column ``host``) lists
    their host, else allowed.  NULL and malformed URLs have an empty host and
    path, fit no rule and are allowed unless the empty host is listed.
    Columns of ``pages`` with these names are replaced.
    """
    split = with_host_and_path(pages, url_column)
    # Lengths of URL paths: a bounded set, however many rules there are.
    place = F.instr("rule", "/")
    lengths = rules.where(place > 0).select((F.length("rule") - place + 1).alias("n")).distinct().orderBy("n").collect()
    keys = _rule_keys([row["n"] for row in lengths]) if lengths else F.array().cast("array<string>")
    hosts = stored(split.groupBy("host", "path").agg(F.count("*").alias("pages")))
    asked = hosts.select(F.explode(keys).alias("key")).distinct()
    lists = {a: filter_cascade(asked, rules.where(F.col("action") == a).select(F.col("rule").alias("key"))) for a in ACTIONS}
    listed = filter_cascade(hosts.select(F.col("host").alias("key")), blocked_hosts.select(F.col("host").alias("key")))
    fitting = F.filter(keys, lambda key: lists["allow"].holds(key) | lists["block"].holds(key))
    longest = F.element_at(F.array_sort(F.transform(fitting, lambda key: F.struct(F.length(key).alias("size"), key.alias("key")))), -1)
    blocked = F.when(F.col("rule").isNotNull(), lists["block"].holds(F.col("rule"))).otherwise(listed.holds(F.col("host")))
    return split.withColumn("rule", F.when(F.size(fitting) > 0, longest["key"])).withColumn(
        "verdict", F.when(blocked, "block").otherwise("allow")
    )
