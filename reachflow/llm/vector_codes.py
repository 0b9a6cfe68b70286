"""Compression of vectors to short codes by product quantisation, exact in whole numbers.

Vectors are cut into parts; each part becomes the number of its nearest entry
in that part's codebook.  Codebooks are refined by rounds of assigning and
averaging.  Between rounds every part keeps its closest entries, each with a
lower bound of its distance, and one outer bound for all the others (adaptive
bounds after Drake and Hamerly).  When entries move, the bounds shrink by
their movement.  A part keeps its entry while no bound comes below its
distance to it; else the kept entries are measured again, and only if the outer
bound doesn't settle it, all of them.  Distances are whole numbers, so results
don't depend on rounding, and ties go to the lower entry.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reachflow.llm.scratch import stored, tidy
from reachflow.session import ship_package

PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: Components count in steps of 1/256.
STEPS = 256
#: Larger components are cut to this many steps, so that squared distances fit 64 bits.
LARGEST = 1 << 26
#: Closest entries that a part keeps at first, besides its own.
KEPT = 4
#: Share of the parts for which the entries kept next must suffice.
SETTLED = 0.99
#: Vectors that a task works on at once.
BATCH = 2048
_TOP = np.iinfo(np.uint16).max


def root_below(squares: np.ndarray) -> np.ndarray:
    """Whole numbers that are not above the roots of ``squares``, nor above what a bound can hold."""
    return np.clip(np.sqrt(squares.astype(np.float64)) * (1 - 1e-9), 0, _TOP).astype(np.int64)


def measured(points: np.ndarray, entries: np.ndarray, kept: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distances of ``points`` to all ``entries`` of one codebook.

    Returns per point the nearest entry and the ``kept`` next ones, a lower
    bound for each of the next ones and, last, one for all other entries, and
    the squared distance to the nearest.
    """
    distances = np.square(points[:, None] - entries).sum(axis=-1)
    order = np.argsort(distances, axis=1, kind="stable")[:, : kept + 2]
    ranked = np.take_along_axis(distances, order, axis=1)
    near = np.zeros((len(points), kept + 1), np.uint8)
    bounds = np.full((len(points), kept + 1), _TOP, np.int64)
    near[:, : order.shape[1]] = order[:, : kept + 1]
    bounds[:, : order.shape[1] - 1] = root_below(ranked[:, 1:])
    return near, bounds, ranked[:, 0]


def reassigned(
    points: np.ndarray, near: np.ndarray, bounds: np.ndarray, entries: np.ndarray, moved: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """As :func:`measured`, from earlier results and how far each entry has ``moved`` at most.

    Also returns how many kept entries each point needed; one more than it
    has where the bound for all others was reached.
    """
    near, width = near.copy(), near.shape[1]
    bounds = bounds - np.column_stack([moved[near[:, 1:]], np.full(len(near), moved.max())])
    nearest = np.square(points - entries[near[:, 0]]).sum(axis=1)
    # At equal distances the lower entry wins, so only a bound strictly above rules an entry out.
    reached = np.maximum(bounds, 0) ** 2 <= nearest[:, None]
    needed = np.where(reached.any(axis=1), width - np.argmax(reached[:, ::-1], axis=1), 0)
    unsure = np.flatnonzero(needed)
    distances = np.square(points[unsure, None] - entries[near[unsure]]).sum(axis=-1)
    order = np.lexsort((near[unsure], distances), axis=1)
    near[unsure] = np.take_along_axis(near[unsure], order, axis=1)
    distances = np.take_along_axis(distances, order, axis=1)
    bounds[unsure, :-1] = root_below(distances[:, 1:])
    nearest[unsure] = distances[:, 0]
    open_ = unsure[np.maximum(bounds[unsure, -1], 0) ** 2 <= nearest[unsure]]
    near[open_], bounds[open_], nearest[open_] = measured(points[open_], entries, width - 1)
    return near, np.maximum(bounds, 0), nearest, needed


def _cells(column: pa.Array, kind: type, *shape: int) -> np.ndarray:
    """Equal-sized binary values as one array."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), *shape)


def _binary(cells: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in cells], pa.binary())


def _assigner(codebooks: np.ndarray, before: np.ndarray | None, had: int, kept: int):
    """A task's work in one round: assign the parts of all its vectors to entries of ``codebooks``.

    ``before`` are the codebooks of the round before, when each part kept
    ``had`` entries.
    """
    parts = len(codebooks)
    if before is not None:
        moved = np.sqrt(np.square(codebooks - before).sum(axis=-1).astype(np.float64)).astype(np.int64) + 1

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), BATCH):
                batch = whole.slice(at, BATCH)
                points = batch["points"].flatten().to_numpy().astype(np.int64).reshape(len(batch), parts, -1)
                if before is not None:
                    near = _cells(batch["near"], np.uint8, parts, had + 1)
                    bounds = _cells(batch["bounds"], np.uint16, parts, had + 1)
                results = []
                for part, entries in enumerate(codebooks):
                    if before is None:
                        found = *measured(points[:, part], entries, kept), np.zeros(len(batch), np.int64)
                    else:
                        found = reassigned(
                            points[:, part], near[:, part], bounds[:, part].astype(np.int64), entries, moved[part]
                        )
                    results.append(found)
                near, bounds, nearest, needed = (np.stack(values, axis=1) for values in zip(*results))
                # Entries no longer kept fall under the bound for all others.
                outer = bounds[..., kept:].min(axis=-1, keepdims=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["row"],
                        batch["points"],
                        _binary(near[..., : kept + 1]),
                        _binary(np.concatenate([bounds[..., :kept], outer], axis=-1).astype(np.uint16)),
                        _binary(needed.astype(np.uint8)),
                        pa.array(nearest.sum(axis=1)),
                    ],
                    ["row", "points", "near", "bounds", "needed", "error"],
                )

    return assign


def _totals(assigned: DataFrame, shape: tuple[int, int, int], kept: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum and number of the parts at each entry, and how many parts needed how many kept entries."""
    parts, entries, width = shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One row per part and entry, then one per number of entries needed.
        sums = np.zeros((parts * entries + KEPT + 2, width + 1), np.int64)
        for batch in batches:
            points = batch["points"].flatten().to_numpy().astype(np.int64).reshape(len(batch) * parts, width)
            places = _cells(batch["near"], np.uint8, parts, kept + 1)[..., 0] + np.arange(parts) * entries
            for component in range(width):  # whole sums below 2^53 are exact
                sums[: parts * entries, component] += np.bincount(
                    places.ravel(), points[:, component], parts * entries
                ).astype(np.int64)
            sums[: parts * entries, width] += np.bincount(places.ravel(), minlength=parts * entries)
            needed = _cells(batch["needed"], np.uint8, parts)
            sums[parts * entries :, width] += np.bincount(needed.ravel(), minlength=KEPT + 2)
        used = np.flatnonzero(sums[:, width])
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), *(pa.array(column) for column in sums[used].T)], ["place", *map(str, range(width + 1))]
        )

    columns = [str(i) for i in range(width + 1)]
    partial = assigned.select("points", "near", "needed").mapInArrow(
        add, "place bigint, " + ", ".join(f"`{c}` bigint" for c in columns)
    )
    found = partial.groupBy("place").agg(*(F.sum(f"`{c}`").alias(c) for c in columns)).toPandas().to_numpy(np.int64)
    sums = np.zeros((parts * entries + KEPT + 2, width + 1), np.int64)
    sums[found[:, 0]] = found[:, 1:]
    cells = sums[: parts * entries].reshape(parts, entries, width + 1)
    return cells[..., :width], cells[..., width], sums[parts * entries :, width]


@tidy
def vector_codes(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
) -> DataFrame:
    """Codes of all vectors, with codebooks that are refined in ``rounds``.

    Returns one row per vector: ``row`` (a struct of the input's other
    columns), ``code`` (the number of its entry in each part's codebook, one
    byte each), ``error`` (the squared distances between its parts and their
    entries, summed, in steps of 1/256) and ``codebooks_sha256``, a digest of the
    codebooks' components as decimals joined by commas.

    The codebooks start with the vectors of the smallest ids.  Left out are
    vectors that are NULL or hold a component that is NULL or not finite, and
    those whose length isn't that of the vector with the smallest id, or isn't
    a multiple of ``parts``.  Components beyond 2^18 are cut to that.
    """
    ship_package(vectors.sparkSession)
    others = [F.col(f"`{c}`") for c in vectors.columns if c != vector_column]
    finite = F.forall(vector_column, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    limit = F.lit(float(LARGEST))
    steps = F.transform(
        vector_column, lambda x: F.floor(F.greatest(F.least(x.cast("double") * STEPS, limit), -limit)).cast("int")
    )
    usable = vectors.where(finite & (F.size(vector_column) > 0) & (F.size(vector_column) % parts == 0)).select(
        F.struct(*others).alias("row"), steps.alias("points")
    )
    first = usable.orderBy(f"row.{id_column}", "points").limit(entries).select("points").toPandas()["points"]
    size = len(first.iloc[0]) if len(first) else parts
    codebooks = np.array([row for row in first if len(row) == size], np.int64).reshape(-1, parts, size // parts)
    codebooks = codebooks.transpose(1, 0, 2)
    state = usable.where(F.size("points") == size)
    before, had, kept = None, KEPT, KEPT
    schema = T.StructType([*usable.schema, *(T.StructField(c, T.BinaryType()) for c in ("near", "bounds", "needed"))])
    schema = schema.add("error", T.LongType())
    for turn in range(rounds + 1 if len(first) else 0):
        assigned = state.mapInArrow(_assigner(codebooks, before, had, kept), schema)
        if turn == rounds:
            state = assigned
            break
        state, had, before = stored(assigned), kept, codebooks
        sums, counts, needed = _totals(state, codebooks.shape, kept)
        codebooks = np.where(counts[..., None] > 0, sums // np.maximum(counts, 1)[..., None], codebooks)
        if turn:  # keep no more entries than nearly all parts needed
            enough = np.searchsorted(np.cumsum(needed), SETTLED * needed.sum())
            kept = int(np.clip(enough, 1, kept))
    if not len(first):
        state = state.withColumns({"near": F.lit(b""), "error": F.lit(0).cast("bigint")})
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    code = F.concat(*(F.substring("near", part * (kept + 1) + 1, 1) for part in range(parts)))
    return state.select("row", code.alias("code"), "error", F.lit(digest).alias("codebooks_sha256"))
