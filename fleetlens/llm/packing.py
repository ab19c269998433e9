"""Packing texts into training sequences by best fit under mixing constraints.

A sequence (bin) holds up to ``capacity`` words and never two pieces of the
same source or of the same duplicate cluster. Pieces are placed longest first,
each into the fullest bin that has room for it and is compatible: bins are
ordered by what is left of them, and the search goes on to the next larger rest
until a compatible bin is found, or opens a new one. Every bin carries a bitmap
of its sources and one of its clusters. Sources and clusters are hashed to bits,
so that two may share one, which can only keep pieces apart, never mix them.

Texts longer than a bin are cut into full bins and a rest. The work is dealt out
by a hash of the document id into groups of about ``GROUP`` documents that are
packed independently, whatever the source or cluster. Null and blank texts take
no room and get no row. Null sources form one source; null clusters never
conflict. Rows that repeat a document id, or have none, are packed one by one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.text import lower_ascii, positions, words

CAPACITY = 2048
GROUP = 4000
SOURCE_BITS = 64
CLUSTER_BITS = 4096


def pack(sizes: list[int], sources: list[int], clusters: list[int], capacity: int) -> list[int]:
    """The bin number of each piece; ``sources`` and ``clusters`` are bit numbers, -1 for no cluster."""
    # open_to[s, r] counts the bins with rest r that hold nothing of source s.
    open_to = np.zeros((SOURCE_BITS, capacity + 1), dtype=np.int32)
    by_rest: list[dict[int, None]] = [{} for _ in range(capacity + 1)]
    rest, source_map, cluster_map, out = [], [], [], [0] * len(sizes)
    free = np.ones((0, SOURCE_BITS), dtype=np.int32)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size, source, cluster = sizes[i], sources[i], 1 << clusters[i] if clusters[i] >= 0 else 0
        row, room, found = open_to[source], size, -1
        while found < 0 and room <= capacity:
            step = int((row[room:] > 0).argmax())
            if not row[room + step]:
                break
            room += step
            found = next((b for b in by_rest[room] if not source_map[b] >> source & 1 and not cluster_map[b] & cluster), -1)
            room += found < 0
        if found < 0:
            found = len(rest)
            rest.append(capacity)
            source_map.append(0)
            cluster_map.append(0)
            if found == len(free):
                free = np.concatenate([free, np.ones((found + 64, SOURCE_BITS), dtype=np.int32)])
        else:
            open_to[:, rest[found]] -= free[found]
            del by_rest[rest[found]][found]
        rest[found] -= size
        source_map[found] |= 1 << source
        cluster_map[found] |= cluster
        free[found, source] = 0
        open_to[:, rest[found]] += free[found]
        by_rest[rest[found]][found] = None
        out[i] = found
    return out


def copy_cluster(text: Column) -> Column:
    """A cluster for texts that are equal but for white space and the case of A to Z."""
    return F.xxhash64(F.array_join(words(lower_ascii(text)), " "))


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, key: str = "doc_id", text: str = "text",
                   source: str = "source", cluster: Column | None = None, size: Column | None = None) -> DataFrame:
    """``key``, ``bin_id``, ``first_word``, ``n_words``: one row per piece of every document with words.

    With ``cluster`` and ``size`` (the number of words) given, ``docs`` needs no text.
    """
    size = (F.size(words(F.col(text))) if size is None else size).cast("long")
    same = copy_cluster(F.col(text)) if cluster is None else cluster
    rows = docs.select(
        F.col(key).alias("key"), size.alias("size"),
        F.pmod(F.xxhash64(F.coalesce(F.col(source).cast("string"), F.lit(""))), F.lit(SOURCE_BITS)).cast("int").alias("source"),
        F.when(same.isNull(), -1).otherwise(F.pmod(F.xxhash64(same), F.lit(CLUSTER_BITS))).cast("int").alias("cluster"))
    groups = max(1, -(-docs.count() // GROUP))
    pieces = (rows.where("size > 0").withColumn("part", F.explode(positions(F.ceil(F.col("size") / capacity))))
              .withColumns({"first_word": F.col("part").cast("long") * capacity, "pack": F.pmod(F.xxhash64("key", "part"), F.lit(groups))})
              .withColumn("n_words", F.least(F.col("size") - F.col("first_word"), F.lit(capacity)))
              .select("pack", "key", "first_word", "n_words", "source", "cluster"))

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("key", "ascending"), ("first_word", "ascending")])
        bins = pack(*[table[name].to_pylist() for name in ("n_words", "source", "cluster")], capacity)
        names = pa.array([f"{table['pack'][0]}-{b}" for b in bins])
        return table.select(["key", "first_word", "n_words"]).append_column("bin_id", names)

    kind = rows.schema["key"].dataType.simpleString()
    return (pieces.groupBy("pack").applyInArrow(run, f"key {kind}, first_word long, n_words long, bin_id string")
            .select(F.col("key").alias(key), "bin_id", "first_word", "n_words"))
