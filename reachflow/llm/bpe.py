"""Byte pair encoding with word ends, exact and in linear time, and its decoding.

A word's merges are not replayed.  An Aho-Corasick automaton finds the longest
token at every place of the word; tokens are then laid side by side, and a
token stays only if its pair with the one before is compatible, which means
that no merge would have crossed the border between them.  Where nothing fits,
the search steps back to a shorter token, and no place is tried again after it
has failed.  Decoding copies slices of one table of all token texts.
"""

from __future__ import annotations

import array
import functools
import json
import math
import os
import unicodedata

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from reachflow.session import ship_package

#: Pieces of text, and words, that a worker remembers the ids of.
REMEMBERED = 1 << 18
#: Longer pieces are not remembered, so that memory stays bounded.
LONG_PIECE = 100
#: Characters of a text that are split into pieces at a time.
BLOCK = 1 << 16
#: Pairs of tokens whose compatibility a worker remembers.
PAIRS = 1 << 17
_SPACE, _SEPARATORS = regex.compile(r"\s+"), regex.compile(r"[\x1c-\x1f]")


def default_tokenizer() -> str:
    """``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _byte_characters() -> dict[str, str]:
    """Vocabularies spell each byte as a printable character; here it is the character of that number."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = sorted(set(range(256)) - set(plain))
    return {chr(b): chr(b) for b in plain} | {chr(256 + i): chr(b) for i, b in enumerate(others)}


class PairEncoder:
    """Token ids, as little-endian 32-bit values.

    Words are strings with one character for each byte; the last byte of a
    word is raised by 256, so that tokens with a word end match only there.
    """

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as file:
            spec = json.load(file)
        model, suffix = spec["model"], spec["model"]["end_of_word_suffix"]
        self.file, self.byte_of, self.known = tokenizer_file, _byte_characters(), set()
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.cut = regex.compile("|".join(map(regex.escape, self.special)) or "(?!)")
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        ids = {token: i for token, i in model["vocab"].items() if token not in self.special}
        spelled = {
            i: self._word_end(token.removesuffix(suffix)) if token.endswith(suffix) else self._plain(token)
            for token, i in ids.items()
        }
        self.sizes = {i: len(word) for i, word in spelled.items()}
        self.parts, self.ranks = {}, {}
        for rank, (left, right) in enumerate(model["merges"]):
            pair = ids[left], ids[right]
            self.ranks[pair] = rank
            self.parts.setdefault(ids[left + right], (rank, *pair))
        self.compatible = functools.lru_cache(PAIRS)(self._apart)
        self.ids_of_piece = functools.lru_cache(REMEMBERED)(self._ids_of_piece)
        self.ids_of_word = functools.lru_cache(REMEMBERED)(self._ids_of_word)
        # A token that its own bytes do not merge into never occurs.
        whole = {
            word: i for i, word in spelled.items() if i not in self.parts or self._apart(*self.parts[i][1:], self.parts[i][0])
        }
        self.automaton = ahocorasick.Automaton()
        for word, i in whole.items():
            self.automaton.add_word(word, i)
        self.automaton.make_automaton()
        #: The next shorter token that begins each token.
        self.shorter = {
            i: next((whole[word[:n]] for n in range(len(word) - 1, 0, -1) if word[:n] in whole), None)
            for word, i in whole.items()
        }

    def _plain(self, token: str) -> str:
        return "".join(map(self.byte_of.__getitem__, token))

    def _word_end(self, token: str) -> str:
        word = self._plain(token)
        return word[:-1] + chr(ord(word[-1]) + 256)

    def _apart(self, left: int, right: int, before: float = math.inf) -> bool:
        """Whether no merge of a rank under ``before`` joins the ends of two neighbours.

        Goes back through their own merges, the latest first.  At equal ranks
        the merge further left comes first.
        """
        left_ends = right_ends = before
        while True:
            rank = self.ranks.get((left, right), math.inf)
            if rank < left_ends and rank <= right_ends:
                return False
            made_left, made_right = self.parts.get(left), self.parts.get(right)
            if made_left and (not made_right or made_left[0] > made_right[0]):
                left_ends, left = made_left[0], made_left[2]
            elif made_right:
                right_ends, right = made_right[0], made_right[1]
            else:
                return True

    def _ids_of_word(self, word: str) -> bytes:
        sizes, shorter, compatible = self.sizes, self.shorter, self.compatible
        longest = [None] * len(word)
        for end, token in self.automaton.iter(word):  # later ends are longer
            longest[end + 1 - sizes[token]] = token
        found, place, failed = [], 0, set()
        token = longest[0]
        while place < len(word):
            while token is not None and (
                place + sizes[token] in failed or (found and not compatible(found[-1], token))
            ):
                token = shorter[token]
            if token is None:
                failed.add(place)
                place -= sizes[found[-1]]
                token = shorter[found.pop()]
            else:
                found.append(token)
                place += sizes[token]
                token = longest[place] if place < len(word) else None
        return array.array("I", found).tobytes()

    @functools.cached_property
    def library(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self.file)

    def _split(self, text: str) -> list[str]:
        """Normalised words of a text, each as bytes with a word end."""
        if text.isascii():
            return [word[:-1] + chr(ord(word[-1]) + 256) for word in self.words.findall(text.lower())]
        if not self.known.issuperset(text):
            self.known |= {c for c in text if unicodedata.category(c) != "Cn"}
            if not self.known.issuperset(text):
                # Characters newer than this Python's tables: the library's tables know them.
                words = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text))
                return [self._word_end(word) for word, _ in words]
        # The library lower-cases each character by itself, also a final sigma.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        words = [word.encode().decode("latin-1") for word in self.words.findall(text)]
        return [word[:-1] + chr(ord(word[-1]) + 256) for word in words]

    def _ids_of_piece(self, piece: str) -> bytes:
        encode = self.ids_of_word if len(piece) <= LONG_PIECE else self._ids_of_word
        ids, at = [], 0
        for mark in self.cut.finditer(piece):
            ids += map(encode, self._split(piece[at : mark.start()]))
            ids.append(array.array("I", [self.special[mark[0]]]).tobytes())
            at = mark.end()
        ids += map(encode, self._split(piece[at:]))
        return b"".join(ids)

    def of(self, text: str) -> bytes:
        """Ids of a text.  No word reaches across white space, so long texts are cut there and encoded in blocks."""
        if len(text) <= BLOCK:
            return self._ids_of_block(text)
        ids, begin = bytearray(), 0
        while space := _SPACE.search(text, begin + BLOCK):
            ids += self._ids_of_block(text[begin : space.start()])
            begin = space.end()
        return bytes(ids + self._ids_of_block(text[begin:]))

    def _ids_of_block(self, text: str) -> bytes:
        # str.split takes four separator characters for white space that no pattern does.
        pieces = _SPACE.split(text) if _SEPARATORS.search(text) else text.split()
        if max(map(len, pieces), default=0) <= LONG_PIECE:
            return b"".join(map(self.ids_of_piece, pieces))
        return b"".join((self.ids_of_piece if len(piece) <= LONG_PIECE else self._ids_of_piece)(piece) for piece in pieces)


class TokenTexts:
    """The text of every token, with a space behind it, in one table with offsets."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as file:
            spec = json.load(file)
        texts = {i: token for token, i in spec["model"]["vocab"].items()}
        texts |= {token["id"]: token["content"] for token in spec["added_tokens"]}
        spelled = [f"{texts[i]} ".encode() if i in texts else b"" for i in range(max(texts) + 1)]
        self.table = np.frombuffer(b"".join(spelled), np.uint8)
        self.offsets = np.cumsum([0, *map(len, spelled)])

    def of(self, ids: np.ndarray) -> bytes:
        """The token texts with a space between them; ids outside the vocabulary have none."""
        ids = ids[(ids >= 0) & (ids < len(self.offsets) - 1)]
        begins = self.offsets[ids]
        sizes = self.offsets[ids + 1] - begins
        ends = np.cumsum(sizes)
        places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(begins - ends + sizes, sizes)
        return self.table[places].tobytes()[:-1]


@functools.lru_cache(1)
def _encoder(tokenizer_file: str) -> PairEncoder:
    return PairEncoder(tokenizer_file)


@functools.lru_cache(1)
def _texts(tokenizer_file: str) -> TokenTexts:
    return TokenTexts(tokenizer_file)


def _encoded(texts: pa.Array, tokenizer_file: str) -> pa.Array:
    encoder, ids, offsets = _encoder(tokenizer_file), bytearray(), [0]
    for text in texts:
        ids += encoder.of(text.as_py() or "")
        offsets.append(len(ids) // 4)
    return pa.ListArray.from_arrays(np.array(offsets, np.int32), np.frombuffer(ids, np.int32))


def _decoded(ids: pa.Array, tokenizer_file: str) -> pa.Array:
    texts = _texts(tokenizer_file)
    rows = (row.values.drop_null().to_numpy(zero_copy_only=False) if row.is_valid else None for row in ids)
    return pa.array((None if row is None else texts.of(row).decode() for row in rows), pa.string())


def token_ids(texts: Column, tokenizer_file: str | None = None) -> Column:
    """Token ids of a text column, as ``array<int>``.

    ``tokenizer_file`` (by default :func:`default_tokenizer`) is a BPE
    vocabulary in JSON with word ends, lower-cased text and a split pattern,
    which every executor can read.  Special tokens in a text get their ids.
    NULL, empty and blank texts have no ids.
    """
    ship_package(SparkSession.active())
    path = tokenizer_file or default_tokenizer()

    @arrow_udf("array<int>")
    def encode(batch: pa.Array) -> pa.Array:
        return _encoded(batch, path)

    # Spark would inline a deterministic function where its result is used, and encode again for each use.
    return encode.asNondeterministic()(texts)


def token_text(ids: Column, tokenizer_file: str | None = None) -> Column:
    """Text of an ``array<int>`` column of token ids: the tokens with a space between them.

    Word ends and special tokens are spelled out.  NULL stays NULL, NULL ids
    and ids outside the vocabulary are left out.
    """
    ship_package(SparkSession.active())
    path = tokenizer_file or default_tokenizer()

    @arrow_udf("string")
    def decode(batch: pa.Array) -> pa.Array:
        return _decoded(batch, path)

    return decode(ids)


def round_trip(texts: Column, tokenizer_file: str | None = None) -> Column:
    """:func:`token_ids` of a text column and their :func:`token_text`, as a struct of ``ids`` and ``text``.

    One Python worker does both, so the ids don't travel to a second one.
    """
    ship_package(SparkSession.active())
    path = tokenizer_file or default_tokenizer()

    @arrow_udf("struct<ids:array<int>,text:string>")
    def both(batch: pa.Array) -> pa.Array:
        ids = _encoded(batch, path)
        return pa.StructArray.from_arrays([ids, _decoded(ids, path)], ["ids", "text"])

    return both.asNondeterministic()(texts)
