"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

1. Every text becomes a sketch: the key of its shingle set, band keys over
   its minima, and the low bits of the minima packed into a few words.
2. Equal sets collapse to one representative, so copies cost nothing below.
3. Representatives that share a band are candidates.  Each is compared with
   the band's most popular member rather than with every other one; a copy's
   original is popular in all its bands, so one round joins most groups.
4. Bands that still hold several groups are compared in full, in blocks.
   Packed minima tell which members may be similar to one of another group;
   only those are compared on their full shingle sets, in one task per pair of
   blocks, which returns no more links than it takes to join their groups.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType

from reachflow.llm.components import connected_components
from reachflow.llm.scratch import stored, tidy
from reachflow.llm.url_filter import rows_that_may_match
from reachflow.llm.words import scramble, shingles
from reachflow.session import bound_batches, ship_package

SHINGLE_WORDS = 5
#: Percent of the union that two sets must share.
SIMILARITY = 85
#: Percent from which ``without_near_duplicates`` drops a copy.
COPY_SIMILARITY = 80
#: At 0.80, five rows agree in 0.33 of bands, so all 36 bands miss a pair in 1 of 1.6 million cases.
BANDS, ROWS = 36, 5
#: Low bits kept of each minimum; different minima agree in one of 16.
BITS = 4
#: Estimates from 180 minima vary by 0.031 near the threshold; a pair goes on from this far below it,
#: so that estimates lose fewer pairs than the bands do.
MARGIN = 0.2
#: Members of a band that one task compares with each other.
BLOCK = 1000

SKETCH = "struct<n_shingles:bigint,set_key:binary,bands:array<bigint>,minima:binary>"


def _permutations(count: int) -> tuple[np.ndarray, np.ndarray]:
    seeds = scramble(np.arange(1, 2 * count + 1, dtype=np.uint64))
    return seeds[:count] | np.uint64(1), seeds[count:]


def _sketcher(words: int, bands: int, rows: int):
    factors, shifts = _permutations(bands * rows)

    def sketch(text: bytes | None) -> dict:
        found = shingles(text, words)
        if not len(found):
            return {"n_shingles": 0, "set_key": None, "bands": None, "minima": None}
        minima = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
        for at in range(0, len(found), 4096):  # bounded memory for long texts
            part = found[None, at : at + 4096] * factors[:, None]
            part += shifts[:, None]
            np.minimum(minima, part.min(axis=1), out=minima)
        minima = scramble(minima)
        keys = np.arange(bands, dtype=np.uint64)
        for row in minima.reshape(bands, rows).T:
            keys = scramble(keys) + row
        low = (minima & np.uint64(2**BITS - 1)).astype(np.uint8)
        packed = np.zeros(-(-len(low) // 16) * 8, np.uint8)  # whole 64-bit words
        packed[: len(low) // 2] = low[::2] << BITS | low[1::2]
        return {
            "n_shingles": len(found),
            "set_key": xxhash.xxh3_128_digest(found.tobytes()),
            "bands": scramble(keys).view(np.int64).tolist(),
            "minima": packed.tobytes(),
        }

    @arrow_udf(SKETCH)
    def sketches(texts: pa.Array) -> pa.Array:
        kind = pa.struct(
            [("n_shingles", pa.int64()), ("set_key", pa.binary()), ("bands", pa.list_(pa.int64())), ("minima", pa.binary())]
        )
        return pa.array((sketch(text.as_py()) for text in texts), kind)

    return sketches


def _shingle_arrays(words: int):
    @arrow_udf("array<bigint>")
    def arrays(texts: pa.Array) -> pa.Array:
        return pa.array((shingles(text.as_py(), words).view(np.int64) for text in texts), pa.list_(pa.int64()))

    return arrays


def estimated_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity from packed minima (64-bit words in the last axis).

    Counts the minima that differ in any bit, then takes out the share that
    agrees by chance.
    """
    apart = a ^ b
    apart |= apart >> np.uint64(2)
    apart |= apart >> np.uint64(1)
    differ = np.bitwise_count(apart & np.uint64(0x1111111111111111)).sum(axis=-1, dtype=np.int64)
    return 1 - differ / (BANDS * ROWS) / (1 - 2.0**-BITS)


def _unpacked(minima: Iterable[bytes]) -> np.ndarray:
    joined = np.frombuffer(b"".join(minima), np.uint64)
    return joined.reshape(-1, -(-BANDS * ROWS // 16))


@arrow_udf(DoubleType())
def _estimate(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array(estimated_similarity(_unpacked(a.to_pylist()), _unpacked(b.to_pylist())))


def _sets_of(nodes: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """Full shingle sets (``id``, ``found``) of the documents listed in ``nodes``, and of few others.

    Bloom filters of the wanted ids pick the texts where they are read, so no
    text is shuffled.
    """
    wanted = stored(nodes.select(F.col("node").alias("key")).distinct())
    return stored(rows_that_may_match(docs, "id", wanted).select("id", _shingle_arrays(words)("text").alias("found")))


def _confirmed(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, words: int, similarity: int) -> DataFrame:
    """Of candidate ``pairs`` (a, b), those whose full shingle sets are similar enough."""
    minima = nodes.select("node", "minima")
    likely = stored(
        pairs.join(minima.toDF("a", "minima_a"), "a")
        .join(minima.toDF("b", "minima_b"), "b")
        .where(_estimate("minima_a", "minima_b") >= similarity / 100 - MARGIN)
        .select("a", "b")
    )
    sets = _sets_of(likely.select(F.col("a").alias("node")).union(likely.select("b")), docs, words)
    shared = F.size(F.array_intersect("found_a", "found_b"))
    return stored(
        likely.join(sets.toDF("a", "found_a"), "a")
        .join(sets.toDF("b", "found_b"), "b")
        .where(100 * shared >= similarity * (F.size("found_a") + F.size("found_b") - shared))
        .select("a", "b")
    )


def _members_in_question(keys: pd.DataFrame, similarity: int) -> pd.DataFrame:
    """Members of two blocks of a band that may be similar enough to one of another group."""
    packed = _unpacked(keys["minima"])
    component, sizes = keys["component"].to_numpy(), keys["n_shingles"].to_numpy()
    asked = np.zeros(len(keys), bool)
    for at in range(0, len(keys), 64):
        part = slice(at, at + 64)
        near = component[part, None] != component
        near &= 100 * np.minimum(sizes[part, None], sizes) >= similarity * np.maximum(sizes[part, None], sizes)
        i, j = np.nonzero(near)
        likely = estimated_similarity(packed[part][i], packed[j]) >= similarity / 100 - MARGIN
        asked[j[likely]] = True
    return keys.loc[asked, ["band", "first", "second", "node", "component"]]


def _joining_links(keys: pd.DataFrame, similarity: int) -> pd.DataFrame:
    """Links between members of different groups, confirmed on full sets, until no link joins two groups."""
    nodes, groups = keys["node"].to_numpy(), keys["component"].to_numpy().copy()
    sizes = keys["found"].map(len).to_numpy()
    marks = np.unique(np.concatenate(keys["found"].to_list()), return_inverse=True)[1]
    begins, own = np.cumsum(sizes) - sizes, np.zeros(marks.max() + 1, np.int32)
    links = []
    for i, (begin, size) in enumerate(zip(begins, sizes)):
        own[marks[begin : begin + size]] = 1
        shared = np.add.reduceat(own[marks[begin:]], begins[i:] - begin)
        own[marks[begin : begin + size]] = 0
        for j in np.flatnonzero(100 * shared >= similarity * (size + sizes[i:] - shared)) + i:
            if groups[i] != groups[j]:
                links.append((min(nodes[i], nodes[j]), max(nodes[i], nodes[j])))
                groups[groups == groups[j]] = groups[i]
    return pd.DataFrame(links, columns=["a", "b"], dtype=np.int64)


def _remaining_links(
    crowded: DataFrame, components: DataFrame, nodes: DataFrame, docs: DataFrame, words: int, similarity: int
) -> DataFrame:
    """Links that join groups which share a band but are not connected yet."""
    members = stored(
        crowded.where("members > 2")  # of two, one is the centre
        .join(components, "node", "left").select(
            "band", "node", "members", F.coalesce("component", "node").alias("component")
        )
    )
    split = members.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    other = F.explode(F.sequence(F.lit(0), blocks - 1))
    place = ["band", "first", "second"]
    dealt = (
        members.join(split.where("low < high").select("band"), "band")
        .join(nodes.select("node", "n_shingles", "minima"), "node")
        .select("band", "node", "component", "n_shingles", "minima", own.alias("block"), other.alias("other"))
        .withColumns({"first": F.least("block", "other"), "second": F.greatest("block", "other")})
    )
    asked = stored(
        dealt.groupBy(*place).applyInPandas(
            lambda keys: _members_in_question(keys, similarity),
            "band bigint, first int, second int, node bigint, component bigint",
        )
    )
    sets = _sets_of(asked.select("node"), docs, words)
    return stored(
        asked.join(sets, asked["node"] == sets["id"])
        .groupBy(*place)
        .applyInPandas(lambda keys: _joining_links(keys, similarity), "a bigint, b bigint")
        .distinct()
    )


@tidy
def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    similarity: int = SIMILARITY,
) -> DataFrame:
    """Group of near-duplicates of every document.

    Returns one row per input row: the id, ``n_shingles``, ``component_id``
    (the smallest id connected by links of at least ``similarity`` percent,
    its own included) and ``kept`` (whether it is that smallest id).

    Texts that are NULL, empty or without words have no shingles and stand
    alone.  Rows that share an id count as one document.  Rows without an id
    have no ``component_id``; they are kept.  Other columns are not read.
    """
    ship_package(docs.sparkSession)
    bound_batches(docs.sparkSession)
    plain = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).cast("binary").alias("text"))
    sketched = stored(
        plain.withColumn("sketch", _sketcher(shingle_words, BANDS, ROWS)("text")).select("id", "sketch.*")
    )
    nodes = stored(
        sketched.where("n_shingles > 0 and id is not null")
        .groupBy("set_key")
        .agg(F.min_by(F.struct("id", "n_shingles", "bands", "minima"), "id").alias("least"))
        .select("set_key", F.col("least.id").alias("node"), "least.n_shingles", "least.bands", "least.minima")
    )
    banded = nodes.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    crowded = stored(banded.join(shared, "band"))
    popular = crowded.groupBy("node").agg(F.sum("members").alias("popularity"))
    centres = (
        crowded.join(popular, "node")
        .groupBy("band")
        .agg(F.max(F.struct("popularity", "node")).alias("centre"))
        .select("band", "centre.node")
    )
    pairs = (
        crowded.select("band", "node")
        .join(centres.withColumnRenamed("node", "centre"), "band")
        .where("node <> centre")
        .select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b"))
        .distinct()
    )
    links = _confirmed(pairs, nodes, plain, shingle_words, similarity)
    components = stored(connected_components(links))
    rest = _remaining_links(crowded, components, nodes, plain, shingle_words, similarity)
    if not rest.isEmpty():
        components = stored(connected_components(links.union(rest)))
    groups = stored(
        nodes.select("set_key", "node").join(components, "node", "left").select(
            "set_key", F.coalesce("component", "node").alias("component_id")
        )
    )
    return sketched.join(groups, "set_key", "left").select(
        F.col("id").alias(id_column),
        "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component_id", "id"), F.lit(True)).alias("kept"),
    )


def _rows_at(numbered: DataFrame, row: str, kept: DataFrame) -> DataFrame:
    """Rows of ``numbered`` whose number in the column ``row`` is listed in ``kept``.

    One bit a row, 64 to a flag, goes to every task, so that the rows with
    their texts stay where they are read.
    """
    place, flags = f"{row}_place", f"{row}_flags"
    listed = kept.groupBy(F.shiftright(row, 6).alias(place)).agg(
        F.expr(f"bit_or(shiftleft(1L, int({row} % 64)))").alias(flags)
    )
    return (
        numbered.withColumn(place, F.shiftright(row, 6))
        .join(F.broadcast(stored(listed)), place)
        .where(F.expr(f"getbit({flags}, int({row} % 64)) = 1"))
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each group of at least 80 percent similarity (one with the smallest id), with all columns.

    Rows that share an id are judged apart.  Documents without words or
    without an id stay.
    """
    row = "near_duplicates_row"
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()))
    groups = near_duplicates(numbered.where("doc_id is not null"), row, similarity=COPY_SIMILARITY)
    firsts = (
        groups.join(numbered.select(row, "doc_id"), row)
        .groupBy("component_id")
        .agg(F.min(F.struct("doc_id", row)).alias("first"))
        .select(f"first.{row}")
    )
    kept = firsts.union(numbered.where("doc_id is null").select(row))
    return _rows_at(numbered, row, kept).select(*docs.columns)
