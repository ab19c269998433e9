"""Packing texts into training sequences along a space-filling curve.

Texts with similar words should share sequences. Every text's tokens are counted
in a hashed vector, which fixed random directions project to ``DIMENSIONS``
coordinates. A Hilbert curve through all cells of that space gives each text one
number, such that texts with close numbers lie close to each other. All tokens are
then laid out in this order and cut into sequences, so that only the end of the
last text before a cut goes on in the next sequence.

Every sequence is full. The tokens left over at the very end fill sequences of
ever smaller powers of two, so nothing is padded.

The order comes from small rows without tokens (range partitions, a rank inside
each, and one offset for each partition), which are then joined to the token ids.
Equal texts, however many, spread over partitions by key. Null texts count as
empty and hold the end id alone. Rows that repeat a key are packed one by one, and
rows without a key like any other.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.bpe import byte_symbols
from fleetlens.llm.text import let, written

CAPACITY = 2048
BUCKETS = 256
DIMENSIONS = 4
BITS = 15
ROWS = 256
# How byte-level vocabularies of this family split a text before merging.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_encoding(model: str) -> tiktoken.Encoding:
    """A byte-level vocabulary in the tokenizers library's JSON form, whose ids follow the order of its merges."""
    described = json.loads(model)
    octet = {c: b for b, c in enumerate(byte_symbols())}
    special = {t["content"]: t["id"] for t in described["added_tokens"]}
    ranks = {bytes(map(octet.__getitem__, name)): at for name, at in described["model"]["vocab"].items() if name not in special}
    return tiktoken.Encoding("vocabulary", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """The place on the Hilbert curve of every row of ``cells`` (coordinates below 2^bits)."""
    axes = [*cells.astype(np.int64).T]
    for bit in reversed(range(1, bits)):
        low = (1 << bit) - 1
        for i, axis in enumerate(axes):
            upper = (axis >> bit & 1).astype(bool)
            swap = np.where(upper, 0, (axes[0] ^ axis) & low)
            axes[i] = axis ^ swap
            axes[0] = axes[0] ^ np.where(upper, low, swap)
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turned = np.zeros(len(cells), dtype=np.int64)
    for bit in range(1, bits):
        turned ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    key = np.zeros(len(cells), dtype=np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            key = key << 1 | (axis ^ turned) >> bit & 1
    return key


class Projection:
    """Coordinates of a text from its token ids."""

    def __init__(self, n_ids: int):
        random = np.random.default_rng(7)
        self.bucket = random.integers(0, BUCKETS, n_ids)
        self.sign = random.choice([-1.0, 1.0], n_ids)
        self.directions = random.normal(size=(BUCKETS, DIMENSIONS))

    def vector(self, ids: np.ndarray) -> np.ndarray:
        """The hashed vector of length one; roots keep frequent tokens from outweighing the rest."""
        counts = np.bincount(self.bucket[ids], weights=self.sign[ids], minlength=BUCKETS)
        counts = np.sign(counts) * np.sqrt(np.abs(counts))
        return counts / max(1.0, float(np.linalg.norm(counts)))

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Whole coordinates; the logistic curve spreads the projections evenly."""
        spread = 1 / (1 + np.exp(-1.7 * vectors @ self.directions))
        return np.minimum((spread * (1 << BITS)).astype(np.int64), (1 << BITS) - 1)


def encode_documents(docs: DataFrame, vocabulary: str, end_id: int, key: str, text: str) -> DataFrame:
    """``key``, ``curve`` (place on the curve), ``n_tokens`` and ``ids`` (unsigned 16-bit) with the end id."""
    with open(vocabulary, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(model.value)
        projection = Projection(encoding.n_vocab)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                ids = [np.array([*encoding.encode(t.as_py() or "", allowed_special="all"), end_id], dtype="<u2")
                       for t in part.column(1)]
                curve = hilbert_keys(projection.cells(np.stack([projection.vector(i) for i in ids])))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(curve), pa.array([len(i) for i in ids], pa.int64()),
                     pa.array([i.tobytes() for i in ids], pa.binary())], ["key", "curve", "n_tokens", "ids"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, f"key {rows.schema['key'].dataType.simpleString()}, curve long, n_tokens long, ids binary")


def token_offsets(rows: DataFrame) -> tuple[DataFrame, int]:
    """``row`` and ``begin`` (tokens before it along the curve), and the number of all tokens."""
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = written(rows.select("row", "curve", "key", "n_tokens").repartitionByRange(partitions, "curve", "key", "row")
                     .withColumn("range", F.spark_partition_id()), "curve-order")
    totals = ranged.groupBy("range").agg(F.sum("n_tokens").alias("all"))
    before = totals.select("range", (F.sum("all").over(Window.orderBy("range")) - F.col("all")).alias("earlier"))
    inside = Window.partitionBy("range").orderBy("curve", "key", "row").rowsBetween(Window.unboundedPreceding, -1)
    placed = ranged.withColumn("within", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
    return (placed.join(F.broadcast(before), "range").select("row", (F.col("earlier") + F.col("within")).alias("begin")),
            ranged.agg(F.sum("n_tokens")).first()[0] or 0)


def pack_along_curve(docs: DataFrame, vocabulary: str, end_id: int = 1, capacity: int = CAPACITY,
                     key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece of a document in a sequence.

    ``key``; ``start`` and ``length`` (which of the document's tokens), ``doc_tokens``
    (all of them, with the end id), ``sequence_id``, ``offset`` (the place in the
    sequence) and ``ids`` (binary, unsigned 16-bit integers). ``vocabulary`` is the
    path on the driver of a byte-level vocabulary of up to 65,536 ids.
    """
    rows = written(encode_documents(docs, vocabulary, end_id, key, text)
                   .withColumn("row", F.monotonically_increasing_id()), "encoded-documents")
    begins, total = token_offsets(rows)
    # Where the short sequences at the end begin: one for every bit of what is left over.
    ends, at, size = [], total - total % capacity, capacity
    while at < total:
        size //= 2
        if total - at >= size:
            ends.append(at := at + size)
    last = F.array(*[F.lit(e).cast("long") for e in ends[:-1]]).cast("array<long>")
    begin, stop = F.col("begin"), F.col("begin") + F.col("n_tokens")
    full = F.transform(F.sequence(F.floor(begin / capacity), F.floor((stop - 1) / capacity)), lambda s: s * capacity)
    cuts = F.filter(F.concat(full, last), lambda c: (c > begin) & (c < stop))

    def piece(low, high):
        passed = F.filter(last, lambda c: c <= low)
        whole = F.floor(low / capacity)
        return F.struct(
            (low - begin).alias("start"), (high - low).alias("length"), (whole + F.size(passed)).alias("sequence_id"),
            (low - F.greatest(whole * capacity, F.coalesce(F.array_max(passed), F.lit(0)))).alias("offset"),
            F.substring("ids", (2 * (low - begin) + 1).cast("int"), (2 * (high - low)).cast("int")).alias("ids"))

    pieces = let(F.concat(F.array(begin), cuts, F.array(stop)), lambda edges: F.transform(
        F.slice(edges, 1, F.size(edges) - 1), lambda low, i: piece(low, F.get(edges, i + 1))))
    return (rows.join(begins, "row").select(F.col("key").alias(key), F.col("n_tokens").alias("doc_tokens"), F.explode(pieces).alias("piece"))
            .select(key, "piece.start", "piece.length", "doc_tokens", "piece.sequence_id", "piece.offset", "piece.ids"))
