"""Document operators against plain restatements, on small rows made up for the tests."""

import math
import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from reachflow.llm import decontamination, language_model, near_duplicates, packing, piece_counts, quality_rules
from reachflow.llm.components import connected_components
from reachflow.llm.quality_classifier import fit_rules, good_documents, with_quality
from reachflow.session import BATCH_BYTES

SCHEMA = "doc_id bigint, text string, overlap string, verdict int"
ODD = ["", None, "   \n\t ", "one", "a b c d e f g h i j k l m n", "é ñ 中 " * 40, "x" * 5000, "a  b \n c\u00a0d <|endoftext|> 's"]


@pytest.fixture(scope="module")
def docs(spark):
    """Random sentences, copies of them with a changed word, repeated rows, a NULL id and odd texts."""
    draw = random.Random(3)
    words = [draw.choice("bcdfgst") + draw.choice("aeiou") + draw.choice(["n", "st", ""]) for _ in range(300)] + ["the", "of"] * 40
    texts = [" ".join(draw.choices(words, k=draw.randint(30, 120))) for _ in range(60)]
    near = [re.sub(r"^\S+", "other", text) for text in texts[:20]]
    rows = [(i, text, "x", 1) for i, text in enumerate(texts + near + texts[:5] + ODD)]
    return spark.createDataFrame([*rows, rows[0], (None, texts[0], None, None)], SCHEMA)


def plain_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))


@pytest.mark.parametrize("block", [near_duplicates.BLOCK, 5])
def test_near_duplicates_match_all_pairs(spark, docs, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    # A group in which each text differs from the next by a word, so that its ends are no copies of each other.
    words = [f"v{i}" for i in range(80)]
    chain = [(1000 + i, " ".join([f"u{k}" for k in range(i)] + words[i:]), None, None) for i in range(40)]
    docs = docs.union(spark.createDataFrame(chain, SCHEMA))
    sets = {}
    for row in docs.where("doc_id is not null").collect():
        words = plain_words(row.text)
        sets[row.doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:  # the smallest id spreads along links until nothing changes
        before = dict(group)
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
        if group == before:
            break
    found = near_duplicates.near_duplicates(docs).collect()
    assert len(found) == docs.count()
    for row in found:
        if row.doc_id is None:
            assert row.kept and row.component_id is None
        else:
            expected = (len(sets[row.doc_id]), group[row.doc_id], group[row.doc_id] == row.doc_id)
            assert (row.n_shingles, row.component_id, row.kept) == expected


def test_copies_are_dropped_from_four_fifths_on(spark):
    words = [f"w{i}" for i in range(94)]  # 90 runs of five words
    copies = [" ".join(words[: 94 - n] + [f"x{i}" for i in range(n)]) for n in (0, 10, 11)]
    near, apart = (spark.createDataFrame([(1, copies[0]), (2, copies[n])], "doc_id bigint, text string") for n in (1, 2))
    assert near_duplicates.without_near_duplicates(near).count() == 1  # 80 of 100 runs shared
    assert near_duplicates.without_near_duplicates(apart).count() == 2  # 79 of 101


def test_rows_that_share_an_id_are_dropped_apart(spark):
    rows = [(2, "a b c d e f"), (2, "a b c d e f"), (2, "g h i j k l"), (1, "g h i j k l"), (3, ""), (None, "a b c d e f")]
    kept = near_duplicates.without_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[0], *rows[3:]], key=str)


def test_dropping_copies_shuffles_no_texts(spark):
    words = F.expr("transform(sequence(1, 9), i -> concat('w', id % 200 * 10 + i))")  # the last 130 are copies
    docs = spark.range(330, numPartitions=2).select(F.col("id").alias("doc_id"), F.array_join(words, " ").alias("text"))
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, -1)  # as for tables of any size
    try:
        kept = near_duplicates.without_near_duplicates(docs)
        assert "hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()
        assert sorted(row.doc_id for row in kept.collect()) == list(range(200))
    finally:
        spark.conf.set(setting, before)


def test_long_texts_reach_python_workers_in_small_parts(spark):
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.unset(setting)
    size = arrow_udf(lambda texts: pa.array([texts.nbytes] * len(texts), pa.int64()), "bigint")
    long = spark.range(100, numPartitions=1).select(F.col("id").alias("doc_id"), F.expr("repeat(id || ' ', 50000)").alias("text"))
    assert near_duplicates.without_near_duplicates(long).count() == 100
    assert long.select(size("text").alias("size")).agg(F.max("size")).first()[0] < 2 * BATCH_BYTES
    whole = long.groupBy(F.col("doc_id") < 0).applyInPandas(lambda rows: rows[:1].assign(n=len(rows))[["n"]], "n bigint")
    assert whole.first()["n"] == 100  # groups stay whole
    spark.conf.set(setting, "8m")
    near_duplicates.near_duplicates(long.limit(1))
    assert spark.conf.get(setting) == "8m"
    spark.conf.unset(setting)


@pytest.mark.parametrize("similarity", [0.8, 0.85])
def test_estimates_lose_fewer_links_than_bands(similarity):
    count, chance = near_duplicates.BANDS * near_duplicates.ROWS, 2.0**-near_duplicates.BITS
    agree = similarity + (1 - similarity) * chance
    lost = sum(
        math.comb(count, n) * (1 - agree) ** n * agree ** (count - n)
        for n in range(count + 1)
        if 1 - n / count / (1 - chance) < similarity - near_duplicates.MARGIN
    )
    assert lost < (1 - similarity**near_duplicates.ROWS) ** near_duplicates.BANDS


def test_components_of_a_chain_and_of_no_links(spark):
    links = spark.range(1, 40).selectExpr("id a", "id + 1 b")
    assert {tuple(r) for r in connected_components(links).collect()} == {(i, 1) for i in range(1, 41)}
    assert connected_components(links.limit(0)).count() == 0


def test_packing_keeps_every_token_without_gaps(docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {r.doc_id: tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2] for r in docs.collect()}
    found = packing.packed_documents(docs).toPandas()
    lengths = found.groupby(found.doc_id.fillna(-1)).length.sum()
    assert lengths[5] == len(texts[5]) and lengths[0] == 2 * len(texts[0])
    for row in found.dropna().itertuples():
        ids = texts[row.doc_id][row.start : row.start + row.length]
        assert zlib.crc32(np.array(ids, "<u4").tobytes()) == row.ids_crc32
    for _, rows in found.sort_values("offset").groupby("sequence_id"):
        assert rows.offset.tolist() == [0, *rows.length.cumsum()[:-1]] and rows.length.sum() <= 1024


@pytest.mark.parametrize("space", ["\n", "\t", " ", " \n", "\u00a0", "\r\n  "])
def test_very_long_white_space_is_encoded_as_the_library_does(space):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokens, tokenizer = packing.TokenBytes(path), Tokenizer.from_file(path)
    for count in (900, 1_000_000 // len(space)):
        text = f"a  b{space * count}c d {space * 3}"
        started = time.monotonic()
        assert tokens.of(text) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        assert time.monotonic() - started < 30


def test_best_fit_takes_the_tightest_sequence():
    assert packing.best_fit([7, 6, 3, 3, 1], 10) == ([0, 1, 0, 1, 1], [0, 0, 7, 6, 9])


@pytest.mark.parametrize("block", [decontamination.BLOCK_CHARS, 400])
def test_contamination_matches_every_window(spark, docs, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", block)
    texts = [r.text for r in docs.limit(8).collect()]
    items = [(i, " ".join(text.split()[3:23])) for i, text in enumerate(texts)] + [(8, "one"), (9, None), (None, "b c d"), (3, "?")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    windows = {}
    for item, text in items:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        for i in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[i : i + 13]), set()).add(item)
    for row in decontamination.benchmark_matches(docs, benchmark).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (row.text or "").lower())
        hit, found = set(), set()
        for window, ids in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found |= ids
        overlap = row.overlap
        assert (overlap.n_words, overlap.n_hit) == (len(words), len(hit))
        assert overlap["items"] == sorted(str(i) for i in found if i is not None)
    assert decontamination.without_benchmark(docs, benchmark).columns == docs.columns
    assert decontamination.without_benchmark(docs, benchmark.limit(0)).count() == docs.count()


def test_rules_keep_sentences_and_drop_junk(spark, docs):
    junk = ["buy now " * 60, "a&&& b*** c%%% " * 20, "few words", None]
    rows = [(i, text, None, None) for i, text in enumerate(junk)]
    assert quality_rules.passing_documents(spark.createDataFrame(rows, SCHEMA)).count() == 0
    kept = quality_rules.passing_documents(docs)
    assert kept.columns == docs.columns and kept.where("doc_id < 60").count() >= 60


def test_repeated_words_match_all_windows(docs):
    texts = docs.withColumn("text", F.concat_ws(" ", "text", F.lit("w x y z a b c\nd w x y z a b c\nd\nd"), "text"))
    for row in quality_rules.quality_verdicts(texts).collect():
        words, places = re.findall(r"[^\x20\x09-\x0D]+", row.text), {}
        for i in range(len(words) - 4):
            places.setdefault(tuple(words[i : i + 5]), []).append(i)
        again = {i + k for found in places.values() if len(found) > 1 for i in found for k in range(5)}
        assert row.verdict.n_repeat_words == len(again)


def test_piece_counts_are_those_of_greedy_matching():
    pieces = [bytes([b]) for b in range(256)] + [b" a", b" ab", b"bc", b"bcd", b"cde", b" abcx", b"dex"]
    counter = piece_counts.PieceCounter(pieces)
    draw = random.Random(1)
    for _ in range(3000):
        word = bytes(draw.choices(b"abcdex", k=draw.randint(0, 9)))
        rest, count = b" " + word, 0
        while rest:
            rest, count = rest[max(len(p) for p in pieces if rest.startswith(p)) :], count + 1
        assert counter[word] == count


def test_next_byte_probabilities_sum_to_one_and_texts_are_scored_apart(docs):
    scores = language_model.language_scores(docs, docs.where("doc_id < 60"))
    found = scores.toPandas()
    assert len(found) == docs.count() and (found.score < 0).all() and (found.base_score < 0).all()
    twice = found[found.doc_id == 0]
    assert len(twice) == 2 and twice.score.nunique() == 1
    empty = language_model.language_scores(docs.limit(3), docs.limit(0)).toPandas()
    assert (empty.n_known == 0).all() and (empty.train_tokens == 0).all()


def test_scores_use_every_context_count(docs, monkeypatch):
    monkeypatch.setattr(language_model, "COMMON_GRAMS", 200)
    order, end = language_model.ORDER, b"\xff"
    follows = [defaultdict(Counter) for _ in range(order + 1)]

    def steps(text):
        data = end * order + (text or "").lower().encode() + end
        return [(data[at - order : at], data[at]) for at in range(order, len(data))]

    for row in docs.where("doc_id < 60").collect():
        for context, byte in steps(row.text):
            for length in range(order + 1):
                follows[length][context[order - length :]][byte] += 1

    def probability(context, byte):
        share, offered = 1.0, set()
        for length in range(order, -1, -1):
            counts = follows[length].get(context[order - length :], {})
            left = {b: n for b, n in counts.items() if b not in offered}
            if byte in left:
                return share * (left[byte] - 0.5) / sum(left.values())
            share *= len(left) / 2 / sum(left.values()) if left else 1
            offered |= set(counts)
        return share / (256 - len(offered))

    rows = docs.where("doc_id >= 50")
    texts = {row.doc_id: row.text for row in rows.collect()}
    for row in language_model.language_scores(rows, docs.where("doc_id < 60")).collect():
        expected = sum(math.log10(probability(*step)) for step in steps(texts[row.doc_id]))
        assert row.score == pytest.approx(expected)


def test_classifier_learns_rules_that_hold_on_other_texts(spark, docs):
    good = docs.where("doc_id < 60").select("text").distinct()
    both = good.withColumn("quality", F.lit(1)).union(good.select(F.regexp_replace("text", " ", "### "), F.lit(0)))
    rows = both.withColumn("doc_id", F.monotonically_increasing_id()).cache()
    model = fit_rules(rows, rows.where(F.crc32("text") % 3 != 1).select("doc_id", "quality"))
    judged = with_quality(rows.withColumnRenamed("quality", "label"), model)
    assert judged.where("quality.predicted = label").count() >= 0.95 * rows.count()
    none = rows.select("doc_id", "quality").limit(0)
    assert fit_rules(docs, none).rules == () and good_documents(docs, none).columns == docs.columns


def test_rule_weights_converge(spark, docs, caplog):
    rows = docs.where("doc_id < 60").select("doc_id", "text", (F.col("doc_id") % 2).alias("quality"))
    fit_rules(rows, rows.select("doc_id", "quality"))
    assert "not converged" not in caplog.text
