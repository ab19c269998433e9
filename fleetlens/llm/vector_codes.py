"""Compressing integer vectors to short codes, one codebook for each part of the vector.

Every vector is cut into equal parts, and a part is replaced by the number of the
nearest entry in the codebook of its position. Codebooks start as the parts of the
first vectors; a round assigns all parts and moves every entry to the mean of its
parts, rounded down.

The nearest entry is found with fixed pivots. The distance from every part to
every pivot is worked out once and stored beside the vector. In a round, the
distances from the pivots to the entries give a lower bound for each part and
entry: by the triangle inequality, no entry is nearer than the difference of both
distances to a pivot. Entries are tried in the order of their bounds, with exact
integer distances, until the next bound is beyond the best distance found.

Vectors may differ in length: missing components count as zero. Rows that repeat a
key are coded one by one; rows without a key come last in the order. Components
must stay below 2^28, so that squared distances are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.text import written
from fleetlens.llm.top_k import matrix

PARTS = 16
ENTRIES = 64
ROUNDS = 2
PIVOTS = 4
ROWS = 4096
RESULT = ("code", "error")


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact squared distances between the rows of two integer matrices."""
    return ((points[:, None, :] - others[None, :, :]) ** 2).sum(axis=2)


def choose_pivots(entries: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Rows of ``entries`` far from one another: each next one has the greatest distance to those before it."""
    chosen = [0]
    while len(chosen) < min(count, len(entries)):
        chosen.append(int(squared_distances(entries, entries[chosen]).min(axis=1).argmax()))
    return entries[chosen]


def nearest_entries(points: np.ndarray, to_pivots: np.ndarray, pivots: np.ndarray,
                    entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the nearest entry for every point, the smallest on ties, and its squared distance."""
    from_pivots = np.sqrt(squared_distances(pivots, entries))
    bounds = np.abs(to_pivots[:, :, None] - from_pivots[None, :, :]).max(axis=1)
    # Room for rounding, so that an entry at exactly the best distance is never passed over.
    bounds = np.maximum(bounds - 1e-9 * (1 + to_pivots.max(initial=0)), 0) ** 2
    order = bounds.argsort(axis=1, kind="stable")
    best = np.full(len(points), np.iinfo(np.int64).max)
    found = np.full(len(points), len(entries))
    active = np.arange(len(points))
    for tried in range(len(entries)):
        entry = order[active, tried]
        open_still = bounds[active, entry] <= best[active]
        active, entry = active[open_still], entry[open_still]
        if not len(active):
            break
        distance = ((points[active] - entries[entry]) ** 2).sum(axis=1)
        nearer = (distance < best[active]) | ((distance == best[active]) & (entry < found[active]))
        best[active[nearer]], found[active[nearer]] = distance[nearer], entry[nearer]
    return found, best


def compress_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "vector", parts: int = PARTS,
                     entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """``rows`` with ``code`` and ``error`` in place of ``vector``, and the codebooks.

    ``code`` has two hexadecimal digits for each part, ``error`` is the squared
    distance between the vector and what its code stands for. Columns of ``rows``
    with these two names are replaced. The codebooks are an integer array by part,
    entry and component; without any rows it is empty. ``entries`` is 256 at most.
    """
    rows = rows.where(F.col(vector).isNotNull()).select(
        *[c for c in rows.columns if c not in (vector, *RESULT)], F.col(vector).cast("array<long>").alias("_vector"))
    others = [f for f in rows.schema.fields if f.name != "_vector"]
    longest = rows.agg(F.max(F.size("_vector"))).first()[0] or 0
    width = max(1, -(-longest // parts))
    first = rows.orderBy(F.col(key).asc_nulls_last(), "_vector").limit(entries).select("_vector").toArrow().combine_chunks()
    start = (matrix(first["_vector"].combine_chunks(), parts * width) if first.num_rows
             else np.zeros((0, parts * width), dtype=np.int64))
    books = start.reshape(-1, parts, width).transpose(1, 0, 2)
    if not first.num_rows:
        return rows.select(*[f.name for f in others], F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), books
    pivots = [choose_pivots(book) for book in books]

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                yield part, matrix(part.column("_vector"), parts * width).reshape(-1, parts, width)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, points in blocks(batches):
            distances = np.concatenate([np.sqrt(squared_distances(points[:, p], pivots[p])) for p in range(parts)], axis=1)
            column = pa.FixedSizeListArray.from_arrays(pa.array(distances.ravel()), distances.shape[1])
            yield pa.RecordBatch.from_arrays([*batch.columns, column.cast(pa.list_(pa.float64()))],
                                             [*batch.schema.names, "_to_pivots"])

    def assigned(batches: Iterator[pa.RecordBatch], books: np.ndarray):
        for batch, points in blocks(batches):
            known = batch.column("_to_pivots").flatten().to_numpy().reshape(len(points), parts, -1)
            pairs = [nearest_entries(points[:, p], known[:, p], pivots[p], books[p]) for p in range(parts)]
            yield batch, points, np.stack([f for f, _ in pairs], axis=1), sum(d for _, d in pairs)

    measured = written(rows.mapInArrow(
        measure, T.StructType([*rows.schema.fields, T.StructField("_to_pivots", T.ArrayType(T.DoubleType()))])), "measured-vectors")

    def moved(books: np.ndarray) -> np.ndarray:
        """The codebooks after a round. What returns to the driver is as large as the codebooks, whatever the input."""
        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts, totals = np.zeros(books.shape[:2], dtype=np.int64), np.zeros(books.shape, dtype=np.int64)
            for _, points, found, _ in assigned(batches, books):
                np.add.at(counts, (np.arange(parts), found), 1)
                np.add.at(totals, (np.arange(parts), found), points)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(totals.size)), pa.array(np.repeat(counts.ravel(), width)),
                                              pa.array(totals.ravel())], ["slot", "n", "total"])

        sums = (measured.mapInArrow(add_up, "slot long, n long, total long").groupBy("slot")
                .agg(F.sum("n").alias("n"), F.sum("total").alias("total")).where("n > 0").toArrow())
        slot, n, total = (sums[c].to_numpy() for c in ("slot", "n", "total"))
        after = books.flatten()
        after[slot] = total // n
        return after.reshape(books.shape)

    for _ in range(rounds):
        books = moved(books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, found, error in assigned(batches, books):
            codes = [row.tobytes().hex() for row in found.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([*[batch.column(f.name) for f in others], pa.array(codes), pa.array(error)],
                                             [*[f.name for f in others], *RESULT])

    added = [T.StructField("code", T.StringType()), T.StructField("error", T.LongType())]
    return measured.mapInArrow(encode, T.StructType([*others, *added])), books
