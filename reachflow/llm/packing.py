"""Packing of documents into training sequences of a fixed number of tokens.

Documents longer than a sequence are cut into full sequences; what is left of
each, like every shorter document, is packed by best-fit decreasing: pieces go
from long to short, each into the open sequence that it fills tightest.  A
segment tree over the remaining capacities finds that sequence in as many
steps as the capacity has bits.
"""

from __future__ import annotations

import array
import functools
import itertools
import os
import re

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from reachflow.llm.scratch import stored
from reachflow.session import ship_package

SEQUENCE_TOKENS = 1024
#: Pieces that one task packs; each such group leaves at most a few sequences unfilled.
GROUP_PIECES = 200_000
#: Words that a worker remembers the tokens of; its table starts anew beyond that.
REMEMBERED = 200_000
#: A split pattern that looks ahead runs out of stack on very long white space.
LONG_SPACE = re.compile(r"\s{1000}")

SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class TokenBytes(dict):
    """Token ids, as little-endian 32-bit values, of text between spaces.

    The vocabulary's split pattern attaches a single space to the word after
    it, so a text may be cut before any space that a non-space follows
    without changing its tokens.  Words recur, so most cost one look-up.
    """

    def __init__(self, tokenizer_file: str):
        import json

        import tiktoken

        with open(tokenizer_file, encoding="utf-8") as file:
            spec = json.load(file)
        special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        # Byte-level vocabularies spell each byte as a printable character.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = (b for b in range(256) if b not in set(plain))
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {
            bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special
        }
        encoding = tiktoken.Encoding("text", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.encode = lambda text: encoding.encode(text, allowed_special="all")
        self.file = tokenizer_file

    @functools.cached_property
    def library(self):
        """The same tokenizer, slower, but for white space of any length."""
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(self.file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        if len(word) >= 1000 and LONG_SPACE.search(word):
            ids = self.library.encode(word, add_special_tokens=False).ids
        else:
            ids = self.encode(word)
        value = array.array("I", ids).tobytes()
        if len(word) < 100:
            self[word] = value
        return value

    def of(self, text: str) -> bytes:
        words = text.split(" ")
        if len(words) == 1:
            return self[text]
        starts, longer = [words[0]], []
        for word in words[1:]:
            # A space before white space, or at the end, belongs to what precedes it.
            if word and not word[0].isspace():
                starts.append(" " + word)
            elif longer and longer[-1][0] == len(starts):
                longer[-1].append(word)
            else:
                longer.append([len(starts), starts[-1], word])
        for place, *parts in longer:
            starts[place - 1] = " ".join(parts)
        return b"".join(map(self.__getitem__, starts))


_TOKENS: dict[str, TokenBytes] = {}


def _cutter(tokenizer_file: str, capacity: int, end_token: int):
    end = array.array("I", [end_token]).tobytes()

    @arrow_udf("array<struct<piece:int,start:bigint,length:bigint,ids:binary>>")
    def pieces(texts: pa.Array) -> pa.Array:
        tokens = _TOKENS.get(tokenizer_file) or _TOKENS.setdefault(tokenizer_file, TokenBytes(tokenizer_file))
        rows = []
        for text in texts:
            ids = tokens.of(text.as_py() or "") + end
            count = len(ids) // 4
            starts = [0, *range(count % capacity or capacity, count, capacity)]
            rows.append(
                [
                    {"piece": i, "start": a, "length": b - a, "ids": ids[4 * a : 4 * b]}
                    for i, (a, b) in enumerate(itertools.pairwise([*starts, count]))
                ]
            )
        kind = [("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())]
        return pa.array(rows, pa.list_(pa.struct(kind)))

    return pieces


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_token: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Documents as token pieces of at most ``capacity`` ids.

    ``tokenizer_file`` is a byte-level BPE vocabulary in JSON (by default
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names), which every
    executor can read.  Each document ends with ``end_token``; an empty or
    NULL text is that token alone.  Only the first piece of a long document
    may be shorter than ``capacity``.  ``ids`` holds little-endian unsigned
    32-bit ids.  Rows that share an id, or have none, stay separate.
    """
    ship_package(docs.sparkSession)
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    cut = _cutter(path, capacity, end_token)
    return docs.select(F.col(id_column), F.inline(cut(F.col(text_column))))


class OpenSequences:
    """Open sequences by remaining capacity, under a segment tree of their counts."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.size)
        self.waiting: list[list[int]] = [[] for _ in range(self.size)]

    def _change(self, room: int, by: int) -> None:
        node = room + self.size
        while node:
            self.counts[node] += by
            node >>= 1

    def add(self, sequence: int, room: int) -> None:
        if room:
            self.waiting[room].append(sequence)
            self._change(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove the sequence with the least room for ``length``, and its room."""
        node = length + self.size
        while not self.counts[node]:
            while node & 1:  # a right child: nothing larger below its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.size:
            node = 2 * node if self.counts[2 * node] else 2 * node + 1
        room = node - self.size
        self._change(room, -1)
        return self.waiting[room].pop(), room


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Sequence and place in it of each piece; ``lengths`` must not increase."""
    sequences, offsets, opened = [], [], 0
    free = OpenSequences(capacity)
    for length in lengths:
        found = free.take(length)
        if found is None:
            found = opened, capacity
            opened += 1
        sequence, room = found
        sequences.append(sequence)
        offsets.append(capacity - room)
        free.add(sequence, room - length)
    return sequences, offsets


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces with a ``length`` of 1 to ``capacity``.

    Sequences are filled without gaps from offset 0.  Full pieces are
    sequences of their own.  The others are dealt evenly into groups of about
    ``GROUP_PIECES``, packed apart; with that many pieces best-fit decreasing
    leaves almost no room in any group.  An empty table stays empty.
    """
    groups = max(1, round(pieces.where(F.col("length") < capacity).count() / GROUP_PIECES))
    columns = pieces.columns

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("length", ascending=False, kind="stable")
        sequences, offsets = best_fit(rows["length"].tolist(), capacity)
        rows["offset"] = offsets
        rows["sequence_id"] = [number * groups + int(rows["group"].iloc[0]) for number in sequences]
        return rows[[*columns, "sequence_id", "offset"]]

    schema = pieces.withColumns({"sequence_id": F.lit(0).cast("bigint"), "offset": F.lit(0).cast("bigint")}).schema
    short = (
        pieces.where(F.col("length") < capacity)
        .withColumn("group", F.pmod(F.xxhash64(*columns), F.lit(groups)))
        .groupBy("group")
        .applyInPandas(fill, schema)
    )
    full = pieces.where(F.col("length") == capacity).withColumns(
        # Negative numbers never meet those of the groups.
        {"sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("bigint")}
    )
    return full.unionByName(short)


def packed_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Place of every piece of every document in the packed sequences.

    ``ids_crc32`` is the checksum of the piece's ids, by which a loader can
    verify what it reads.
    """
    pieces = token_pieces(docs, tokenizer_file)
    return pack(stored(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")))
