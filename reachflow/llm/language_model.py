"""Language-model scores of documents by prediction by partial matching.

The model is a trie of byte contexts with counts from the training texts.  A
byte is predicted from the longest known context; if it never followed there,
the model pays for an escape and tries the next shorter context, where bytes
that the longer one already offered are excluded.  A unigram word model scores
the same texts for comparison.

The trie keeps every count, so it is spread over the tasks by the last bytes
of the contexts.  Each task prices the distinct runs of bytes that end there;
documents then add up the prices of their runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from reachflow.llm.scratch import stored
from reachflow.llm.words import word_marks
from reachflow.session import ship_package

#: Bytes of context.
ORDER = 5
#: Last bytes of a context that decide which task holds it; every task holds the counts of shorter contexts.
TAIL = 3
#: Most frequent runs of bytes whose costs every task holds; those of other runs are joined.
COMMON_GRAMS = 1_000_000
#: Most frequent words whose counts every task holds; those of other words are joined.
COMMON_WORDS = 500_000
#: Closes a text and stands before its first byte; UTF-8 has no such byte.
END = 0xFF
#: Bytes that are scored at once, and rows of the trie that are priced at once.
CHUNK = 1 << 20
#: Bytes that are counted at once; the more, the fewer rows repeat a key.
COUNTED = 1 << 21

WORD, GRAM = 0, 1
#: Fingerprint of the end that closes each text.
END_WORD = 0x9E3779B97F4A7C15


def byte_grams(texts: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the texts and their ends, after its context, as one number; and where each text begins."""
    joined = bytes([END] * order) + bytes([END] * order).join(text + bytes([END]) for text in texts)
    data = np.frombuffer(joined, np.uint8)
    grams = np.zeros(len(data) - order, np.int64)
    for place in range(order + 1):
        grams = grams << 8 | data[place : place + len(grams)]
    lengths = np.array([len(text) + 1 for text in texts], np.int64)
    starts = np.concatenate([[0], np.cumsum(lengths + order)])[:-1]
    # Between two texts stand ``order`` more ends, which are context only.
    wanted = np.ones(len(grams), bool)
    if order and len(texts) > 1:
        wanted[(starts[1:, None] - 1 - np.arange(order)).ravel()] = False
    return grams[wanted], np.concatenate([[0], np.cumsum(lengths)])[:-1]


def _chunks(texts: list[bytes], limit: int = CHUNK) -> Iterator[list[bytes]]:
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size >= limit:
            yield part
            part, size = [], 0
    if part:
        yield part


def corpus_counts(texts: DataFrame, kinds: tuple[int, ...] = (WORD, GRAM)) -> DataFrame:
    """Counts of words (by fingerprint) and of bytes after their contexts in all ``texts``.

    Each document also has one end, which counts as a word.
    """

    def marks(part: list[bytes]) -> np.ndarray:
        ends = np.full(len(part), END_WORD, np.uint64)
        return np.concatenate([word_marks(b" ".join(part)), ends]).view(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [(text or b"").lower() for text in batch.column(0).to_pylist()]
            for part in _chunks(values, COUNTED):
                for kind in kinds:
                    found = byte_grams(part, ORDER)[0] if kind == GRAM else marks(part)
                    keys, numbers = np.unique(found, return_counts=True)
                    yield pa.record_batch(
                        [pa.array(np.full(len(keys), kind, np.int8)), pa.array(keys), pa.array(numbers.astype(np.int64))],
                        names=["kind", "key", "n"],
                    )

    return texts.mapInArrow(count, "kind tinyint, key bigint, n bigint").groupBy("kind", "key").agg(F.sum("n").alias("n"))


def most_frequent(counts: DataFrame, limit: int) -> pd.DataFrame:
    """All rows (with ``key`` and ``n``) with at least the lowest count that leaves at most ``limit`` of them.

    Counts are told apart on a scale of 16 steps per doubling, so that finding
    the lowest one takes a small table whatever the corpus.
    """
    step = F.floor(F.log2("n") * 16).cast("int")
    sizes = counts.groupBy(step.alias("step")).count().toPandas().sort_values("step", ascending=False)
    fitting = sizes["step"][sizes["count"].cumsum() <= limit]
    lowest = int(fitting.min()) if len(fitting) else np.iinfo(np.int32).max
    # As Arrow columns, a million counts take 16 MB on their way.
    return counts.where(step >= lowest).toArrow().to_pandas().sort_values("key", ignore_index=True)


class ContextTrie:
    """Contexts of 0 to ``order`` bytes, with the counts of what followed each."""

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray]]):
        """``levels``: for each length of context, sorted keys (context, then byte) and their counts.

        What follows a context must also follow its shorter one.
        """
        self.keys, self.counts = [list(side) for side in zip(*levels, strict=True)]

    @cached_property
    def grams(self) -> list[pd.Index]:
        return [pd.Index(keys) for keys in self.keys]

    @cached_property
    def costs(self) -> list[dict[str, np.ndarray | pd.Index]]:
        """Per length of context, log10 costs ready to add.

        Half a count of every kind of next byte goes to the escape.  After an
        escape, ``rest`` and ``rest_escape`` hold for the next shorter context
        without the bytes that this one offers.
        """
        levels: list[dict] = []
        for level, (keys, counts) in enumerate(zip(self.keys, self.counts, strict=True)):
            names, first = np.unique(keys >> 8, return_index=True)
            add = lambda values: np.add.reduceat(values, first) if len(first) else np.zeros(0, np.int64)
            total, kinds = add(counts), np.diff(np.append(first, len(keys)))
            rest, rest_kinds = np.zeros_like(total), np.zeros_like(kinds)
            if level:
                shorter = self.keys[level - 1].searchsorted(keys & (256**level - 1))
                above = levels[-1]["contexts"].get_indexer(names & (256 ** (level - 1) - 1))
                rest = levels[-1]["total"][above] - add(self.counts[level - 1][shorter])
                rest_kinds = levels[-1]["kinds"][above] - kinds
            escape = lambda t, k: np.log10(np.maximum(t, 1) / np.where(k, k / 2, np.maximum(t, 1)))
            count = np.log10(counts - 0.5)
            levels.append(
                {
                    "contexts": pd.Index(names), "total": total, "kinds": kinds, "count": count,
                    "direct": np.log10(np.repeat(total, kinds)) - count, "escape": escape(total, kinds),
                    "rest": np.log10(np.maximum(rest, 1)), "rest_escape": escape(rest, rest_kinds),
                }
            )
        return levels

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Log10 of each byte's probability after its context, negated."""
        cost, left = np.zeros(len(grams)), np.arange(len(grams))
        # Of bytes that escaped: costs in the next context, with its exclusions.
        escaped, rest, rest_escape = np.zeros(len(grams), bool), np.zeros(len(grams)), np.zeros(len(grams))
        for level in range(len(self.keys) - 1, -1, -1):
            now, known = grams[left] & (256 ** (level + 1) - 1), self.costs[level]
            found = self.grams[level].get_indexer(now)
            hit = found >= 0
            at = found[hit]
            cost[left[hit]] += np.where(escaped[hit], rest[hit] - known["count"][at], known["direct"][at])
            left, now, escaped, rest, rest_escape = (x[~hit] for x in (left, now, escaped, rest, rest_escape))
            context = known["contexts"].get_indexer(now >> 8)
            here = context >= 0
            at = context[here]
            cost[left[here]] += np.where(escaped[here], rest_escape[here], known["escape"][at])
            rest[here], rest_escape[here], escaped[here] = known["rest"][at], known["rest_escape"][at], True
        # Bytes that never occurred share what the last escape leaves.
        cost[left] += np.log10(max(1, 256 - len(self.keys[0])))
        return cost


def _after_last(keys: np.ndarray, counts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and counts when only the last ``length`` bytes of context are told apart."""
    short, at = np.unique(keys & (256 ** (length + 1) - 1), return_inverse=True)
    return short, np.bincount(at, counts, len(short)).astype(np.int64)


def _whole_tails(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by ``tail`` in large parts, each with all rows of its tails."""
    held, size, limit = [], 0, CHUNK
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= limit:
            rows = pa.Table.from_batches(held)
            tails = rows["tail"].to_numpy()
            cut = int(tails.searchsorted(tails[-1]))
            if cut:
                yield rows.slice(0, cut)
            held, size = rows.slice(cut).to_batches(), size - cut
            limit = size + CHUNK
    if size:
        yield pa.Table.from_batches(held)


def gram_costs(trained: DataFrame, wanted: DataFrame) -> DataFrame:
    """Cost of all ``wanted`` bytes after their contexts, from the counts of all ``trained`` ones.

    Both have ``key`` and ``n``.  A cost depends on contexts with the same last
    bytes and on shorter ones.  Of either, a task holds at most as many as
    three bytes and a next one allow, whatever the corpus.
    """
    last = F.col("key").bitwiseAND(256**TAIL - 1).alias("key")
    short = trained.groupBy(last).agg(F.sum("n").alias("n")).toArrow()
    shared = trained.sparkSession.sparkContext.broadcast((short["key"].to_numpy(), short["n"].to_numpy()))

    def price(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_tails(batches):
            keys, known, n = (rows[c].to_numpy() for c in ("key", "known", "n"))
            own = keys[known > 0], known[known > 0]
            levels = [_after_last(*(shared.value if length < TAIL else own), length) for length in range(ORDER + 1)]
            asked = n > 0
            costs = ContextTrie(levels).code_lengths(keys[asked])
            yield pa.record_batch([pa.array(keys[asked]), pa.array(n[asked]), pa.array(costs)], names=["key", "n", "cost"])

    none = F.lit(0).cast("bigint")
    return (
        trained.select("key", F.col("n").alias("known"), none.alias("n"))
        .union(wanted.select("key", none, "n"))
        .groupBy("key")
        .agg(F.sum("known").alias("known"), F.sum("n").alias("n"))
        .withColumn("tail", F.shiftright("key", 8).bitwiseAND(256**TAIL - 1))
        .repartition("tail")
        .sortWithinPartitions("tail")
        .mapInArrow(price, "key bigint, n bigint, cost double")
    )


def language_scores(
    docs: DataFrame,
    training: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Log10 probability of every document under models learnt from ``training``.

    A-Z are lower-cased first.  Returns one row per input row: the id,
    ``n_tokens`` (words and one end), ``n_known`` (those seen in training),
    ``train_tokens``, ``base_score`` (smoothed word frequencies) and
    ``score`` (partial matching over bytes, the end of the text included).

    NULL and empty texts consist of the end alone.  Rows that share an id, or
    have none, are scored apart.  Without training texts every byte is equally
    likely.  Every training text counts in full, and the models keep all
    counts.  ``docs`` is read twice and must give the same rows both times.
    """
    spark = docs.sparkSession
    ship_package(spark)
    counts = stored(corpus_counts(training.select(F.col(text_column).cast("binary"))))
    wanted = corpus_counts(docs.select(F.col(text_column).cast("binary")), (GRAM,))
    costs = stored(gram_costs(counts.where(F.col("kind") == GRAM).select("key", "n"), wanted.select("key", "n")))
    common_costs = most_frequent(costs, COMMON_GRAMS)
    # The last cost is that of runs which are joined later.
    priced = spark.sparkContext.broadcast((pd.Index(common_costs["key"]), np.append(common_costs["cost"], 0.0)))
    words = counts.where(F.col("kind") == WORD).select("key", "n")
    tokens, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common_counts = most_frequent(words, COMMON_WORDS)
    common = spark.sparkContext.broadcast((pd.Index(common_counts["key"]), common_counts["n"].to_numpy()))

    @arrow_udf(
        "struct<n_tokens:bigint,n_known:bigint,logs:double,score:double,rare:array<bigint>,rare_grams:array<bigint>>"
    )
    def score(texts: pa.Array) -> pa.Array:
        rows, (names, numbers), (common_grams, prices) = [], common.value, priced.value
        for part in _chunks([(text or b"").lower() for text in texts.to_pylist()]):
            grams, starts = byte_grams(part, ORDER)
            places = common_grams.get_indexer(grams)
            lengths = np.add.reduceat(prices[places], starts)
            unpriced = [run[place < 0] for run, place in zip(np.split(grams, starts[1:]), np.split(places, starts[1:]))]
            for text, length, others in zip(part, lengths.tolist(), unpriced, strict=True):
                marks = np.append(word_marks(text), np.uint64(END_WORD)).view(np.int64)
                at = names.get_indexer(marks)
                seen = at >= 0
                logs = np.log10(numbers[at[seen]] + 0.5).sum()
                rows.append((len(marks), int(seen.sum()), float(logs), -length, marks[~seen], others))
        names_ = ["n_tokens", "n_known", "logs", "score", "rare", "rare_grams"]
        types = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
        columns = zip(*rows, strict=True) if rows else [[]] * len(types)
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names_)

    scored = stored(
        docs.select(F.col(id_column), score(F.col(text_column).cast("binary")).alias("s"))
        .select(id_column, "s.*")
        .withColumn("row", F.monotonically_increasing_id())
    )
    rare = scored.select("row", F.explode("rare").alias("key")).groupBy("row", "key").agg(F.count("*").alias("times"))
    # Words that training lacks have a count of 0 and need no partner.
    found = (
        rare.join(words, "key")
        .groupBy("row")
        .agg(F.sum("times").alias("times"), F.sum(F.col("times") * F.log10(F.col("n") + 0.5)).alias("more"))
    )
    further = (
        scored.select("row", F.explode("rare_grams").alias("key"))
        .join(costs.select("key", "cost"), "key")
        .groupBy("row")
        .agg(F.sum("cost").alias("further"))
    )
    known = F.col("n_known") + F.coalesce("times", F.lit(0))
    logs = F.col("logs") + F.coalesce("more", F.lit(0.0)) + (F.col("n_tokens") - known) * F.log10(F.lit(0.5))
    return scored.join(found, "row", "left").join(further, "row", "left").select(
        id_column,
        "n_tokens",
        known.alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (logs - F.col("n_tokens") * F.log10(F.lit(tokens + 0.5 * (kinds + 1)))).alias("base_score"),
        (F.col("score") - F.coalesce("further", F.lit(0.0))).alias("score"),
    )
