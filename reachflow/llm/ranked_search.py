"""The highest-scoring documents for each query text, by the best position algorithm.

Every term has a list of the documents that hold it, by falling impact (what
the term adds to a document's score).  A search reads the lists of its terms
side by side.  Each document that turns up is scored at once by direct access
to its places in all lists, and those places count as seen.  A list's best
position is where its unbroken run of seen places ends: no document that is
still unseen can have a higher impact there.  The search stops once the sum of
these impacts is strictly below the lowest score kept.

Lists are cut by documents, not by terms, so a common word never lies in one
task.  Each task searches its own documents for all queries and keeps the best
of each; scores are whole numbers, so merging them gives the exact ranking.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reachflow.llm.scratch import stored, tidy
from reachflow.session import ship_package

#: Documents returned for each query.
BEST = 20
#: Characters of query texts that are searched at once; further queries take further passes.
BLOCK_CHARS = 1 << 23
#: Places that a search first reads of each list; every later reading is twice as long.
FIRST_READING = 32

_LETTERS = {*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)}
_PLAIN = bytes((b + 32 if 65 <= b <= 90 else b) if b in _LETTERS else 32 for b in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and other characters beyond ASCII, with A-Z lower-cased."""
    return (text or b"").translate(_PLAIN).split()


def _counter(vocabulary: list[bytes]):
    """Per document: its number of terms, and which terms of the vocabulary it holds how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = {term: i for i, term in enumerate(vocabulary)}
        for batch in batches:
            sizes, held, times = [], [], []
            for text in batch["text"]:
                words = terms(text.as_py())
                known = np.fromiter(map(numbers.get, words, itertools.repeat(-1)), np.int32, len(words))
                found, count = np.unique(known[known >= 0], return_counts=True)
                sizes.append(len(words))
                held.append(found)
                times.append(count.astype(np.int32))
            offsets = np.cumsum([0, *map(len, held)], dtype=np.int32)
            lists = (pa.ListArray.from_arrays(offsets, np.concatenate(x)) for x in (held, times))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "terms", "times"]
            )

    return count


class ImpactLists:
    """Impact lists of some documents, with every document's places in them.

    ``starts`` says where each document's entries begin in ``held`` (terms)
    and ``impacts``; every document has at least one entry.
    """

    def __init__(self, ids: np.ndarray, starts: np.ndarray, held: np.ndarray, impacts: np.ndarray, vocabulary: int):
        self.ids, self.starts, self.held, self.impacts = ids, starts, held, impacts
        order = np.lexsort((-impacts, held))
        self.places = np.empty(len(order), np.int64)
        self.places[order] = np.arange(len(order))
        self.listed = np.repeat(np.arange(len(ids)), np.diff(starts))[order]
        self.falling = impacts[order]
        self.lists = np.searchsorted(held[order], np.arange(vocabulary + 1))
        self.times = np.zeros(vocabulary, np.int64)

    def search(self, query: np.ndarray, times: np.ndarray, best: tuple[np.ndarray, np.ndarray], limit: int):
        """Merge the best of these documents for one query into ``best`` (scores and ids, highest first)."""
        scores, ids = best

        def lowest() -> int:  # a score must be above 0
            return scores[-1] if len(scores) == limit else 1

        begins, ends = self.lists[query], self.lists[query + 1]
        there = begins < ends
        begins, ends, times = begins[there], ends[there], times[there]
        self.times[query[there]] = times
        scored, seen = np.zeros(len(self.ids), bool), np.zeros(len(self.places), bool)
        first_unseen, read, length = begins.copy(), begins, FIRST_READING
        while len(begins):
            until = np.minimum(read + length, ends)
            scored_before = scored.copy()
            for a, b in zip(read.tolist(), until.tolist()):
                scored[self.listed[a:b]] = True
            new = np.flatnonzero(scored & ~scored_before)
            if len(new):
                sizes = self.starts[new + 1] - self.starts[new]
                rows = np.cumsum(sizes) - sizes
                entries = np.arange(sizes.sum()) + np.repeat(self.starts[new] - rows, sizes)
                seen[self.places[entries]] = True
                totals = np.add.reduceat(self.times[self.held[entries]] * self.impacts[entries], rows)
                high = totals >= lowest()
                scores, ids = np.append(scores, totals[high]), np.append(ids, self.ids[new[high]])
                order = np.lexsort((ids, -scores))[:limit]
                scores, ids = scores[order], ids[order]
            for i in np.flatnonzero(first_unseen < ends):
                rest = seen[first_unseen[i] : ends[i]]
                first_unseen[i] += len(rest) if rest.all() else np.argmin(rest)
            open_ = first_unseen < ends
            if (times[open_] * self.falling[first_unseen[open_]]).sum() < lowest():
                break
            read, length = until, 2 * length
        self.times[query] = 0
        return scores, ids


def _searcher(queries: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray, documents: int, total: int, limit: int):
    """A task's work: the best of its documents for every query."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        for batch in batches:
            starts = np.append(0, np.cumsum(batch["terms"].value_lengths().to_numpy()))
            held, times = (batch[c].flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
            length = np.repeat(100 - 25 + 25 * batch["n"].to_numpy() * documents // total, np.diff(starts))
            impacts = weights[held] * (1_000_000_000 * times // (1000 * times + 12 * length))
            lists = ImpactLists(batch["doc_id"].to_numpy(), starts, held, impacts, len(weights))
            best = [lists.search(*query, found, limit) for query, found in zip(queries, best)]
        sizes = [len(scores) for scores, _ in best]
        if sum(sizes):
            scores, ids = (np.concatenate(side) for side in zip(*best))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.arange(len(best)), sizes)), pa.array(ids), pa.array(scores)],
                ["query", "doc_id", "score"],
            )

    return search


@tidy
def _search_block(docs: DataFrame, items: DataFrame, limit: int) -> DataFrame:
    spark = docs.sparkSession
    rows = items.collect()
    texts = [terms(row["text"]) for row in rows]
    vocabulary = sorted({term for text in texts for term in text})
    numbers = {term: i for i, term in enumerate(vocabulary)}
    queries = [np.unique([numbers[term] for term in text], return_counts=True) for text in texts]
    queries = [(found.astype(np.int64), times) for found, times in queries]
    counted = stored(
        docs.mapInArrow(_counter(vocabulary), "doc_id bigint, n bigint, terms array<int>, times array<int>").where("n > 0")
    )
    documents, total = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = np.zeros(len(vocabulary), np.int64)
    for term, count in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toPandas().to_numpy():
        holders[term] = count
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * count + 1))) for count in holders.tolist()]
    ranked = (
        counted.where("doc_id is not null and size(terms) > 0")
        .mapInArrow(
            _searcher(queries, np.array(weights, np.int64), documents, total, limit),
            "query bigint, doc_id bigint, score bigint",
        )
        .withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")))
        .where(F.col("rank") <= limit)
    )
    schema = items.select(F.lit(0).cast("bigint").alias("query"), "item_id").schema
    numbered = spark.createDataFrame([(i, row["item_id"]) for i, row in enumerate(rows)], schema)
    return ranked.join(numbered, "query").select("item_id", "rank", "doc_id", "score")


def best_documents(
    docs: DataFrame,
    queries: DataFrame,
    limit: int = BEST,
    id_column: str = "doc_id",
    text_column: str = "text",
    query_id_column: str = "item_id",
    query_text_column: str = "text",
) -> DataFrame:
    """The ``limit`` highest-scoring documents for each query, fewer if fewer share a term with it.

    Returns item_id, rank (from 1), doc_id and score.  Scores weigh rare terms,
    repeated terms and short documents higher; terms repeated in the query
    count again.  Equal scores go by ascending document id.

    NULL, empty and wordless texts match nothing.  Documents without an id
    count in the statistics but are not returned; rows that share an id are
    ranked apart.  Repeated queries are searched once; queries that share an
    id but not the text are each searched.  Other columns are not read.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).cast("binary").alias("text"))
    items = queries.select(
        F.col(query_id_column).alias("item_id"), F.col(query_text_column).cast("binary").alias("text")
    ).distinct()
    size = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = max(1, math.ceil(size / BLOCK_CHARS))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = [_search_block(texts, items.where(block == i), limit) for i in range(blocks)]
    return functools.reduce(DataFrame.union, found)
