"""Encoding and decoding against the tokenizer library, on texts made up for the test."""

import os
import random
import time

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reachflow.llm import bpe


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@pytest.fixture(scope="module")
def encoder():
    return bpe.PairEncoder(bpe.default_tokenizer())


def texts():
    draw = random.Random(5)
    letters = "aaaeeiinnoorrssttthhllmdubcgpkvwyfjxqz"
    made = ["".join(draw.choices(letters, k=draw.randint(1, 30))) for _ in range(3000)]
    made += ["".join(draw.choices("ab", k=draw.randint(1, 40))) for _ in range(1000)]
    made += ["".join(draw.choices("aàÀ'sΣςIİß中é1٣!?#<|> \t\n\x1c ՘🙂", k=40)) for _ in range(1000)]
    made += ["it's <|endoftext|>", "a<|startoftext|>Bc<|endoftext", "don'T we'LL", "", " \n ", "\x00 \x1f"]
    return made


def test_ids_are_those_of_the_library(encoder, library):
    for text in texts():
        expected = library.encode(text, add_special_tokens=False).ids
        assert list(memoryview(encoder.of(text)).cast("I")) == expected, text


def test_long_words_take_linear_time(encoder, library):
    started = time.monotonic()
    for word in ("a" * 300_000, "ab" * 150_000, "thetion" * 40_000):
        assert list(memoryview(encoder.of(word)).cast("I")) == library.encode(word, add_special_tokens=False).ids
    assert time.monotonic() - started < 60


def test_texts_of_several_blocks(encoder, library):
    for gap in (" ", "\n\n \t", "\x1c", "\u3000"):
        text = gap.join(f"Word{i} it's" for i in range(20_000)) + gap
        assert len(text) > 3 * bpe.BLOCK
        assert list(memoryview(encoder.of(text)).cast("I")) == library.encode(text, add_special_tokens=False).ids


def test_columns_encode_and_decode(spark, library):
    rows = [(i, text) for i, text in enumerate([*texts()[-200:], None])]
    frame = spark.createDataFrame(rows, "ids bigint, text string").withColumn("found", bpe.token_ids(F.col("text")))
    frame = frame.withColumn("back", bpe.token_text(F.col("found"))).withColumn("both", bpe.round_trip(F.col("text")))
    for row in frame.collect():
        expected = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.found == expected
        assert row.both == (row.found, row.back)
        assert row.back == library.decode(expected, skip_special_tokens=False)
    odd = spark.createDataFrame([(None,), ([],), ([0, None, -1, 10**6, 256],)], "ids array<int>")
    assert [r[0] for r in odd.select(bpe.token_text(F.col("ids"))).collect()] == [None, "", "! !</w>"]
