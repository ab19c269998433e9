"""Exact top-k search by inner product with MaxScore.

Every dimension is a query term with two posting lists, one of the vectors that
are positive there and one of those that are negative; a query reads the list
whose sign is its own. A term's bound is its weight times the largest value in
the list. Terms are essential as long as the bounds of the others together reach
the k-th best score so far: a vector outside all essential lists cannot enter the
result. The essential lists are summed, and the other terms are probed for the
vectors that can still get in, until the rest of the bounds rules them out. What
remains gets its exact score. Each task searches its shard of the vectors and
returns k candidates per query; the k best of all shards are the result.

Queries are sent to the tasks in blocks of about ``QUERIES``, one pass over the
vectors for each block. Vectors may differ in length: missing components count as
zero. Ties go to the smaller key. Scores must fit a long.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.text import written

QUERIES = 16_384
LOWEST = np.iinfo(np.int64).min
SCHEMA = "query_id long, vec_id long, score long"


def usable(vector: Column) -> Column:
    """Neither null nor holding a null, infinite or undefined component."""
    return vector.isNotNull() & F.forall(vector, lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.lit(False)))


def matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """Rows of equal width from lists of integers, filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), max(width, int(sizes.max(initial=0)))), dtype=np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy()
    return out


class Shard:
    """Posting lists over some of the vectors."""

    def __init__(self, keys: np.ndarray, vectors: np.ndarray):
        self.keys, self.vectors = keys, vectors
        self.lists = {}
        for sign in (1, -1):
            for term, column in enumerate((sign * vectors).T):
                at = np.flatnonzero(column > 0)
                self.lists[term, sign] = at, column[at], int(column[at].max(initial=0))

    def search(self, key: int, query: np.ndarray, k: int, best: list[tuple[int, int]]) -> list[tuple[int, int]]:
        """``best``, as (negated score, key) in ascending order, with this shard's vectors taken in."""
        floor = -best[-1][0] if len(best) == k else LOWEST
        terms = [(abs(w) * self.lists[t, 1 if w > 0 else -1][2], t, w) for t, w in enumerate(query.tolist()) if w]
        terms.sort()
        rest, split = 0, 0
        while split < len(terms) and rest + terms[split][0] < floor:
            rest += terms[split][0]
            split += 1
        total = np.zeros(len(self.keys), dtype=np.int64)
        for _, term, weight in terms[split:]:
            at, value, _ = self.lists[term, 1 if weight > 0 else -1]
            total[at] += abs(weight) * value
        left = np.flatnonzero(total + rest >= floor)
        total = total[left]
        for bound, term, weight in reversed(terms[:split]):
            total = total + np.maximum(weight * self.vectors[left, term], 0)
            rest -= bound
            able = total + rest >= floor
            left, total = left[able], total[able]
        score = self.vectors[left] @ query
        able = (score >= floor) & (self.keys[left] != key)
        left, score = left[able], score[able]
        if len(left) > k:
            top = np.partition(score, len(score) - k)[len(score) - k]
            left, score = left[score >= top], score[score >= top]
        return sorted([*best, *zip((-score).tolist(), self.keys[left].tolist())])[:k]


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` (long) and ``vector`` (array of long). A query
    does not find itself.
    """
    spark = queries.sparkSession
    vectors = vectors.where(F.col("vec_id").isNotNull()).repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    queries = queries.where(F.col("vec_id").isNotNull())
    blocks = max(1, -(-queries.count() // QUERIES))

    def one_pass(block: int) -> DataFrame:
        asked = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).select("vec_id", "vector").toArrow().combine_chunks()
        column = asked["vector"].combine_chunks() if asked.num_rows else pa.array([], pa.list_(pa.int64()))
        sent = spark.sparkContext.broadcast((asked["vec_id"].to_pylist(), matrix(column, 1)))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            keys, wanted = sent.value
            best: list[list[tuple[int, int]]] = [[] for _ in keys]
            for batch in batches:
                if batch.num_rows:
                    rows = matrix(batch.column(1), wanted.shape[1])
                    asks = np.pad(wanted, ((0, 0), (0, rows.shape[1] - wanted.shape[1])))
                    shard = Shard(batch.column(0).to_numpy(), rows)
                    best = [shard.search(key, asks[i], k, best[i]) for i, key in enumerate(keys)]
            found = [(key, other, -score) for key, own in zip(keys, best) for score, other in own]
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[i] for f in found], pa.int64()) for i in range(3)], ["query_id", "vec_id", "score"])

        return written(vectors.select("vec_id", "vector").mapInArrow(run, SCHEMA), "search-pass")

    found = reduce(DataFrame.unionAll, map(one_pass, range(blocks)))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
