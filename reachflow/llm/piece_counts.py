"""Greedy word-piece counts by a linear-time longest-match automaton.

The vocabulary is a trie over bytes.  Where a walk can't go on, the pieces
that longest-match-first would cut off are known in advance: each node holds
how many pieces leave the front of its string, and a failure link to the node
for what remains.  So every byte of a word is read once, and only the number
of pieces is kept, never the pieces.
"""

from __future__ import annotations

import json
import os

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from reachflow.session import ship_package

REMEMBERED = 250_000


def vocabulary_pieces(tokenizer_file: str) -> list[bytes]:
    """Pieces of a byte-level vocabulary in JSON; a leading space starts a word."""
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = json.load(file)
    special = {token["content"] for token in spec["added_tokens"]}
    # Byte-level vocabularies spell each byte as a printable character.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (b for b in range(256) if b not in set(plain))
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    return [bytes(byte_of[c] for c in token) for token in spec["model"]["vocab"] if token not in special]


class PieceCounter(dict):
    """Number of pieces of each word, computed once while remembered.

    Every single byte must be a piece, so that no word is without pieces.
    """

    def __init__(self, pieces: list[bytes]):
        self.children: list[dict[int, int]] = [{}]
        whole = [False]
        order = [(0, 0, 0)]
        for piece in pieces:
            node = 0
            for byte in piece:
                if byte not in self.children[node]:
                    self.children[node][byte] = len(self.children)
                    order.append((len(self.children), node, byte))
                    self.children.append({})
                    whole.append(False)
                node = self.children[node][byte]
            whole[node] = True
        if missing := [b for b in range(256) if b not in self.children[0] or not whole[self.children[0][b]]]:
            raise ValueError(f"the vocabulary lacks {len(missing)} single bytes")
        self.failure, self.popped = [0] * len(whole), [0] * len(whole)
        depth = [0] * len(whole)
        for node, parent, _ in order[1:]:
            depth[node] = depth[parent] + 1
        for node, parent, byte in sorted(order[1:], key=lambda x: depth[x[0]]):
            if whole[node]:
                self.popped[node] = 1  # the string is one piece; nothing remains
                continue
            rest, count = self.failure[parent], self.popped[parent]
            while byte not in self.children[rest]:
                count += self.popped[rest]
                rest = self.failure[rest]
            self.failure[node], self.popped[node] = self.children[rest][byte], count

    def __missing__(self, word: bytes) -> int:
        children, failure, popped = self.children, self.failure, self.popped
        node = count = 0
        for byte in b" " + word:
            while byte not in children[node]:
                count += popped[node]
                node = failure[node]
            node = children[node][byte]
        while node:
            count += popped[node]
            node = failure[node]
        if len(self) >= REMEMBERED:
            self.clear()
        if len(word) < 100:
            self[word] = count
        return count


_COUNTERS: dict[str, PieceCounter] = {}


def piece_counts(
    docs: DataFrame, tokenizer_file: str | None = None, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Words, pieces and the most pieces of one word, for every document.

    ``tokenizer_file`` is a byte-level vocabulary in JSON (by default
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names), which every
    executor can read.  Words lie between ASCII white space and keep their
    case.  NULL and empty texts have 0 of each.  One row per input row.
    """
    ship_package(docs.sparkSession)
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    @arrow_udf("struct<n_words:bigint,n_pieces:bigint,most_pieces:bigint>")
    def counts(texts: pa.Array) -> pa.Array:
        if path not in _COUNTERS:
            _COUNTERS[path] = PieceCounter(vocabulary_pieces(path))
        counter, rows = _COUNTERS[path], []
        for text in texts:
            pieces = list(map(counter.__getitem__, (text.as_py() or b"").split()))
            rows.append({"n_words": len(pieces), "n_pieces": sum(pieces), "most_pieces": max(pieces, default=0)})
        return pa.array(rows, pa.struct([(c, pa.int64()) for c in ("n_words", "n_pieces", "most_pieces")]))

    return docs.select(F.col(id_column), counts(F.col(text_column).cast("binary")).alias("found")).select(
        id_column, "found.*"
    )
