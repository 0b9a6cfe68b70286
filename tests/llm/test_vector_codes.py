"""Vector codes against plain k-means in whole numbers, on vectors made up for the test."""

import hashlib
import math
import random

import pytest

from reachflow.llm import vector_codes


def plain_codes(rows, parts, entries, rounds):
    """(id, code, error) of every usable vector, and the digest of the codebooks."""
    usable = sorted(
        (i, [math.floor(256 * x) for x in vector])
        for i, vector in rows
        if vector and all(x is not None and math.isfinite(x) for x in vector)
    )
    width = len(usable[0][1]) // parts
    cut = [(i, [tuple(v[p * width : (p + 1) * width]) for p in range(parts)]) for i, v in usable]
    books = [[v[p] for _, v in cut[:entries]] for p in range(parts)]

    def nearest(piece, book):
        return min((sum((a - b) ** 2 for a, b in zip(piece, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for _, v in cut:
                members.setdefault(nearest(v[p], book)[1], []).append(v[p])
            books[p] = [
                tuple(sum(c) // len(members[k]) for c in zip(*members[k])) if k in members else entry
                for k, entry in enumerate(book)
            ]
    found = []
    for i, v in cut:
        best = [nearest(v[p], books[p]) for p in range(parts)]
        found.append((i, bytes(k for _, k in best), sum(d for d, _ in best)))
    digest = hashlib.sha256(",".join(str(c) for book in books for entry in book for c in entry).encode()).hexdigest()
    return found, digest


@pytest.mark.parametrize("count, rounds", [(400, 2), (400, 5), (5, 2), (1, 1)])
def test_codes_are_those_of_plain_rounds(spark, count, rounds):
    draw = random.Random(count + rounds)
    centres = [[draw.gauss(0, 0.3) for _ in range(8)] for _ in range(6)]
    rows = [(i, [draw.gauss(x, 0.1) for x in draw.choice(centres)]) for i in range(3, 3 + count)]
    rows += [(i + 1000, list(rows[i % count][1])) for i in range(20)]  # copies
    rows += [(2000 + i, [float(round(x)) for x in draw.choice(centres)]) for i in range(20)]  # ties
    rows += [(0, None), (1, [0.5] * 7 + [None]), (2, [float("nan")] * 8), (2001, [float("-inf")] * 8)]
    frame = spark.createDataFrame([(v, i, "x", None) for i, v in rows], "v array<double>, vec_id int, code string, near int")
    expected, digest = plain_codes(rows, 4, 16, rounds)
    found = vector_codes.vector_codes(frame.repartition(3), vector_column="v", parts=4, entries=16, rounds=rounds).collect()
    assert sorted((r.row.vec_id, bytes(r.code), r.error) for r in found) == sorted(expected)
    assert {r.codebooks_sha256 for r in found} == {digest}
    assert {(r.row.code, r.row.near) for r in found} == {("x", None)}


def test_unusable_vectors_give_no_rows(spark):
    rows = [(1, None), (2, []), (3, [None] * 16), (4, [0.0] * 15)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    assert vector_codes.vector_codes(frame).count() == 0


def test_vectors_of_another_length_are_left_out(spark):
    rows = [(1, [0.25] * 16), (2, [0.5] * 32), (3, [1e30] * 16)]
    found = vector_codes.vector_codes(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")).collect()
    assert sorted(r.row.vec_id for r in found) == [1, 3] and all(r.error == 0 for r in found)
