"""Removal of documents that repeat benchmark items word for word.

Each batch of documents is a shard with a suffix array: the places where a
match could begin, sorted by the words that follow.  Every suffix of every
benchmark item is found in it by binary search.  Overlapping finds join into
the longest verbatim matches, with their places.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from reachflow.llm.scratch import stored
from reachflow.session import ship_package

WINDOW_WORDS = 13
#: A document is contaminated when at least this percentage of its words is hit.
HIT_PERCENT = 5
#: Benchmark characters that are searched for at once; larger benchmarks take several passes.
BLOCK_CHARS = 20_000_000
#: Words of one shard.
SHARD_WORDS = 1_000_000

# Digits, a-z and everything beyond ASCII make words; A-Z count as a-z.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def plain_words(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of letters and digits; none for NULL."""
    return text.translate(_LETTERS).split() if text else []


class Vocabulary(dict):
    """Numbers from 1 for the benchmark's words; 0 for any other word."""

    def __missing__(self, word: bytes) -> int:
        return 0

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), ">u4", len(words))


def _suffix_keys(numbers: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """The next ``width`` word numbers at each start, as byte strings that sort like them."""
    padded = np.concatenate([numbers, np.zeros(width, ">u4")])
    rows = np.lib.stride_tricks.sliding_window_view(padded, width)[starts]
    return np.ascontiguousarray(rows).view(f"S{4 * width}").ravel()


class BenchmarkSuffixes:
    """Every suffix of at least a window of a block of benchmark items."""

    def __init__(self, items: list[tuple[int | None, bytes | None]], width: int):
        self.width, self.vocabulary = width, Vocabulary()
        keys, lengths, ids, places = [], [], [], []
        for number, (item, text) in enumerate(items):
            words = plain_words(text)
            if not words:
                continue
            for word in words:
                self.vocabulary.setdefault(word, len(self.vocabulary) + 1)
            span = min(width, len(words))
            starts = np.arange(len(words) - span + 1)
            keys.append(_suffix_keys(self.vocabulary.of(words), starts, width))
            lengths.append(np.full(len(starts), span))
            ids.append(np.full(len(starts), number))
            places.append(starts)
        self.item_ids = [item for item, _ in items]
        join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
        self.lengths, self.items, self.places = (join(x, np.int64) for x in (lengths, ids, places))
        low = join(keys, f"S{4 * width}")
        # A shorter window ends early: its upper bound lets any words follow.
        upper = np.frombuffer(low.tobytes(), ">u4").reshape(-1, width).copy()
        upper[np.arange(width) >= self.lengths[:, None]] = 2**32 - 1
        self.low, self.high = low, upper.view(f"S{4 * width}").ravel()

    def matches(self, numbers: np.ndarray) -> tuple[np.ndarray, ...]:
        """Longest matches in a shard: start, length and item number.

        ``numbers`` are the words of the shard's documents; a 0 ends each.
        """
        if not len(self.low) or not len(numbers):
            return (np.zeros(0, np.int64),) * 3
        at = np.arange(len(numbers))
        stop = np.where(numbers == 0, at, len(numbers))
        known = np.minimum.accumulate(stop[::-1])[::-1] - at
        # Suffixes that meet an unknown word too early can't hold any window.
        starts = np.flatnonzero(known >= self.lengths.min())
        suffixes = _suffix_keys(numbers, starts, self.width)
        order = np.argsort(suffixes, kind="stable")
        suffixes, starts = suffixes[order], starts[order]
        first = np.searchsorted(suffixes, self.low, "left")
        count = np.searchsorted(suffixes, self.high, "right") - first
        window = np.repeat(np.arange(len(count)), count)
        found = starts[np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())]
        item, length = self.items[window], self.lengths[window]
        shift = found - self.places[window]
        order = np.lexsort((found, shift, item))
        found, item, length, shift = (x[order] for x in (found, item, length, shift))
        new = np.ones(len(found), bool)
        new[1:] = (np.diff(item) != 0) | (np.diff(shift) != 0) | (np.diff(found) != 1)
        last = np.append(np.flatnonzero(new)[1:], len(found)) - 1 if len(found) else np.zeros(0, np.int64)
        return found[new], found[last] + length[last] - found[new], item[new]


def _searcher(benchmark: BenchmarkSuffixes, id_type: str):
    match = [("start", pa.int64()), ("length", pa.int64()), ("item_id", pa.int64() if id_type == "bigint" else pa.string())]
    kind = pa.struct([("n_words", pa.int64()), ("matches", pa.list_(pa.struct(match)))])

    def shard(texts: list[list[bytes]]) -> list[dict]:
        ends = np.cumsum([len(words) + 1 for words in texts])
        numbers = np.zeros(ends[-1] if texts else 0, ">u4")
        for words, end in zip(texts, ends, strict=True):
            numbers[end - 1 - len(words) : end - 1] = benchmark.vocabulary.of(words)
        rows = [{"n_words": len(words), "matches": []} for words in texts]
        starts, lengths, items = benchmark.matches(numbers)
        for start, length, item, doc in zip(
            starts.tolist(), lengths.tolist(), items.tolist(), np.searchsorted(ends, starts, "right").tolist(), strict=True
        ):
            begin = ends[doc] - 1 - len(texts[doc])
            rows[doc]["matches"].append({"start": start - begin, "length": length, "item_id": benchmark.item_ids[item]})
        return rows

    @arrow_udf(f"struct<n_words:bigint,matches:array<struct<start:bigint,length:bigint,item_id:{id_type}>>>")
    def search(texts: pa.Array) -> pa.Array:
        rows, waiting, size = [], [], 0
        for text in texts:
            waiting.append(plain_words(text.as_py()))
            size += len(waiting[-1])
            if size >= SHARD_WORDS:
                rows += shard(waiting)
                waiting, size = [], 0
        return pa.array(rows + shard(waiting), kind)

    return search


def _words_hit(matches: Column) -> Column:
    """Words inside any match, each counted once."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"], m["start"] + m["length"])))
    return F.aggregate(
        spans,
        F.struct(F.lit(0).cast("bigint").alias("end"), F.lit(0).cast("bigint").alias("hit")),
        lambda done, span: F.struct(
            F.greatest(done["end"], span["col2"]).alias("end"),
            (done["hit"] + F.greatest(span["col2"] - F.greatest(done["end"], span["start"]), F.lit(0))).alias("hit"),
        ),
        lambda done: done["hit"],
    )


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    text_column: str = "text",
) -> DataFrame:
    """Add a struct ``overlap`` to every document: what it shares with the benchmark.

    ``n_words``, ``n_hit`` (words inside a match), ``items`` (sorted ids, as
    text, of the items found), ``contaminated`` and ``matches`` (start, length
    and item of each longest match, in words).  A match repeats at least
    ``window_words`` words in a row, or a whole shorter item.

    All columns of ``docs`` are kept; one that is named ``overlap`` is
    replaced.  NULL or empty texts have no words and are clean.  Items without
    words match nothing; items without an id count towards the words hit but
    are not listed.  The benchmark is searched in blocks of about ``BLOCK_CHARS``
    characters, one pass over the documents for each, so that tasks and driver
    hold one block at a time.
    """
    ship_package(docs.sparkSession)
    items = benchmark.select(F.col("item_id"), F.col("text").cast("binary"))
    id_type = "bigint" if dict(items.dtypes)["item_id"] in ("int", "bigint") else "string"
    items = items.withColumn("item_id", F.col("item_id").cast(id_type))
    size = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-size // BLOCK_CHARS))
    text = F.col(text_column).cast("binary")
    found = docs
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        suffixes = BenchmarkSuffixes([(row[0], row[1] and bytes(row[1])) for row in rows], window_words)
        search = _searcher(suffixes, id_type)(text)
        earlier = [F.col("overlap.matches").alias("earlier")] if block else []
        found = found.withColumn("overlap", F.struct(search.alias("block"), *earlier))
        matches = F.concat("overlap.block.matches", *(["overlap.earlier"] if block else []))
        found = found.withColumn("overlap", F.struct(F.col("overlap.block.n_words"), matches.alias("matches")))
        if block + 1 < blocks:  # so that no task holds two blocks
            found = stored(found)
    ids = F.array_compact(F.array_distinct(F.transform("overlap.matches", lambda m: m["item_id"].cast("string"))))
    n_words, n_hit = F.col("overlap.n_words"), _words_hit(F.col("overlap.matches"))
    return found.withColumn(
        "overlap",
        F.struct(n_words, n_hit.alias("n_hit"), F.array_sort(ids).alias("items"), F.col("overlap.matches")),
    ).withColumn(
        "overlap",
        F.col("overlap").withField(
            "contaminated",
            (F.col("overlap.n_hit") > 0) & (100 * F.col("overlap.n_hit") >= HIT_PERCENT * F.col("overlap.n_words")),
        ),
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that are not contaminated by the benchmark, with their own columns."""
    named = docs.withColumnsRenamed({c: f"c{i}" for i, c in enumerate(docs.columns)})
    text = f"c{docs.columns.index('text')}"
    found = benchmark_matches(named, benchmark, text_column=text)
    return found.where("not overlap.contaminated").drop("overlap").toDF(*docs.columns)
