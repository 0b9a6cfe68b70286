"""Ranked search against scoring every document, on texts made up for the test."""

import math
import random
import re
from collections import Counter

import pytest

from reachflow.llm import ranked_search


def all_scores(docs, query):
    """(score, id) of every document that shares a term with the query, best first."""
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
    counts = [(i, Counter(split(text))) for i, text in docs]
    counts = [(i, c, c.total()) for i, c in counts if c]
    total = sum(n for _, _, n in counts)
    found = []
    for i, c, n in counts:
        score = 0
        for term in split(query):
            if term in c:
                df = sum(term in other for _, other, _ in counts)
                weight = math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * df + 1)))
                score += weight * (1000000000 * c[term] // (1000 * c[term] + 12 * (75 + 25 * n * len(counts) // total)))
        if score and i is not None:
            found.append((-score, i))
    return [(-score, i) for score, i in sorted(found)]


@pytest.mark.parametrize("block", [ranked_search.BLOCK_CHARS, 200])
@pytest.mark.parametrize("rows_at_once", [10000, 40])
def test_ranking_is_that_of_scoring_everything(spark, monkeypatch, block, rows_at_once):
    monkeypatch.setattr(ranked_search, "BLOCK_CHARS", block)
    monkeypatch.setattr(ranked_search, "FIRST_READING", 2)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows_at_once)
    draw = random.Random(4)
    words = [f"w{i}" for i in range(60)] + ["The", "été"] * 30
    docs = [(i, " ".join(draw.choices(words, k=draw.randint(1, 40)))) for i in range(300)]
    docs += [(i + 300, text) for i, text in docs[:30]]  # ties
    docs += [(900, None), (901, ""), (902, " -\n"), (None, docs[0][1]), (903, "w1 " * 5000), (5, docs[7][1])]
    queries = [(i, " ".join(draw.choices(words, k=12))) for i in range(8)]
    queries += [(20, "THE the"), (21, None), (22, "unknown"), (23, "w1, w1?"), (None, "w2")]
    frame = spark.createDataFrame([(i, text, "x") for i, text in docs], "doc_id bigint, text string, score string")
    items = spark.createDataFrame([*queries, queries[0]], "item_id int, text string")
    found = {}
    for row in ranked_search.best_documents(frame.repartition(3), items).orderBy("item_id", "rank").collect():
        found.setdefault(row.item_id, []).append((row["rank"], row.score, row.doc_id))
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for item, query in queries:
        expected = [(rank, *pair) for rank, pair in enumerate(all_scores(docs, query)[:20], 1)]
        assert found.get(item, []) == expected


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert ranked_search.best_documents(docs.limit(0), items).count() == 0
    assert ranked_search.best_documents(docs, items.limit(0)).count() == 0
