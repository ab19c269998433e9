"""Near-duplicate groups by SimHash fingerprints, found through a Gray-order index.

A text's fingerprint has a bit set where over half of its shingle hashes have
it. Two fingerprints that differ in at most ``max_bits`` bits are linked, and
linked documents form groups.

Documents with the same fingerprint are first reduced to one. To differ in at
most ``max_bits`` bits, two fingerprints must agree in one of ``max_bits + 1``
bit blocks, so the distinct fingerprints are dealt out once per block by that
block's value. Each task rotates the block to the front and sorts by Gray rank,
which puts fingerprints with similar bits side by side. Runs of sixteen form the
nodes of a tree; a node holds the bits that all below it share and its parent
does not. A search adds up the differing bits on its way down and leaves a whole
group as soon as they exceed the limit. A task keeps one link per
fingerprint to the group it found, never all pairs, and the smallest document id
then spreads over those links until nothing changes.

Null and blank texts get fingerprint zero and link like any other. Rows with a
null id get a fingerprint but neither join nor head a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.text import written

SHINGLE_WORDS = 3
MAX_BITS = 2
FAN = 16
QUERIES = 8192
SEED = 42


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit SimHash of one text."""
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends.tolist()[shingle_words - 1:] or [len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends)], dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for part in range(0, len(hashes), 65536):
        octets = hashes[part:part + 65536].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``key`` and ``fingerprint`` (long) of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks, pa.int64())], ["key", "fingerprint"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, fingerprint long").withColumnRenamed("key", key)


def gray_rank(values: np.ndarray) -> np.ndarray:
    """The position of each value in the reflected Gray sequence."""
    out = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        out ^= out >> np.uint64(shift)
    return out


class GrayIndex:
    """Gray-ordered fingerprints under a tree of shared bit patterns."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.shared, self.pattern = [np.full(len(values), ~np.uint64(0))], [values]
        every, some = values, values
        while len(every) > 1:
            cuts = np.arange(0, len(every), FAN)
            every, some = np.bitwise_and.reduceat(every, cuts), np.bitwise_or.reduceat(some, cuts)
            self.shared.append(~(every ^ some))
            self.pattern.append(every)
        # Bits that the parent shares too are counted there.
        self.own = [s & ~np.repeat(up, FAN)[:len(s)] for s, up in zip(self.shared, self.shared[1:])] + self.shared[-1:]

    def links(self, query: np.ndarray, low: np.ndarray, high: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, other) with other > query inside [low, high), both positions in the index."""
        level = np.zeros(len(query), dtype=np.int64)
        while (more := (high - 1) // FAN**level != low // FAN**level).any():
            level += more
        top = int(level.max(initial=0))
        q, node, far = (np.empty(0, dtype=np.int64) for _ in range(3))
        for at in range(top, -1, -1):
            begin = np.flatnonzero(level == at)
            new = low[begin] // FAN**at
            far += np.bitwise_count((self.values[query[q]] ^ self.pattern[at][node]) & self.own[at][node])
            whole = np.bitwise_count((self.values[query[begin]] ^ self.pattern[at][new]) & self.shared[at][new])
            q, node, far = np.concatenate([q, begin]), np.concatenate([node, new]), np.concatenate([far, whole.astype(np.int64)])
            keep = (far <= max_bits) & ((node + 1) * FAN**at > query[q] + 1) & (node * FAN**at < high[q])
            q, node, far = q[keep], node[keep], far[keep]
            if at:
                node = (node[:, None] * FAN + np.arange(FAN)).ravel()
                q, far = np.repeat(q, FAN), np.repeat(far, FAN)
                there = node < len(self.values) if at == 1 else node < len(self.pattern[at - 1])
                q, node, far = q[there], node[there], far[there]
        return query[q], node


def merge_links(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of each pair; ``label`` holds the smallest position of every group."""
    while True:
        x, y = label[a], label[b]
        if not (apart := x != y).any():
            return
        np.minimum.at(label, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (up := label[label]).tolist() != label.tolist():
            label[:] = up


def _linked(values: np.ndarray, front: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints and the heads of their groups, for groups of two or more within equal ``front`` bits."""
    edges = np.flatnonzero(np.r_[True, front[1:] != front[:-1], True])
    size = np.diff(edges)
    low, high = np.repeat(edges[:-1], size), np.repeat(edges[1:], size)
    index, label = GrayIndex(values), np.arange(len(values))
    asked = np.flatnonzero(high - low > 1)
    for part in range(0, len(asked), QUERIES):
        q = asked[part:part + QUERIES]
        merge_links(label, *index.links(q, low[q], high[q], max_bits))
    grouped = np.bincount(label, minlength=len(label))[label] > 1
    return values[grouped], values[label[grouped]]


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``member`` and ``head``: every fingerprint of a group with a fingerprint of the same group.

    ``distinct`` has one row per ``fingerprint``. Groups found in different
    blocks overlap in their members, so that following the links from member to
    head and back reaches exactly the linked fingerprints.
    """
    cuts = [64 * i // (max_bits + 1) for i in range(max_bits + 2)]
    blocks = F.array(*(F.struct(F.lit(i).alias("block"), F.shiftrightunsigned("fingerprint", a).bitwiseAND(
        F.lit((1 << (b - a)) - 1)).alias("value")) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = list(batches)
        if not found:
            return
        table = pa.Table.from_batches(found)
        block, marks = table["block"].to_numpy(), table["fingerprint"].to_numpy().view(np.uint64)
        for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
            own, turn = marks[block == i], np.uint64(64 - b)
            if not len(own):
                continue
            turned = (own << turn) | (own >> np.uint64(64 - int(turn))) if turn else own.copy()
            turned = turned[np.argsort(gray_rank(turned))]
            member, head = _linked(turned, turned >> np.uint64(64 - (b - a)), max_bits)
            back = lambda v: ((v >> turn) | (v << np.uint64(64 - int(turn))) if turn else v).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(back(member)), pa.array(back(head))], ["member", "head"])

    dealt = distinct.select("fingerprint", F.inline(blocks)).repartition("block", "value").select("fingerprint", "block")
    return dealt.mapInArrow(run, "member long, head long")


def near_groups(marks: DataFrame, key: str = "doc_id", max_bits: int = MAX_BITS) -> DataFrame:
    """``fingerprint`` and ``component_id``, the smallest ``key`` that its links reach."""
    classes = written(marks.where(F.col(key).isNotNull()).groupBy("fingerprint").agg(F.min(key).alias("least")),
                      "fingerprints")
    links = written(near_links(classes.select("fingerprint"), max_bits), "near-links")
    state = written(links.join(classes, F.col("member") == F.col("fingerprint")).select("member", "head", "least"),
                    "near-state")
    while True:
        heads = written(state.groupBy("head").agg(F.min("least").alias("_least")), "near-heads")
        members = written(state.join(heads, "head").groupBy("member").agg(
            F.min("_least").alias("_new"), F.min("least").alias("_old")), "near-members")
        if members.where("_new < _old").isEmpty():
            break
        state = written(state.join(members, "member").select("member", "head", F.col("_new").alias("least")), "near-state")
    grouped = members.select(F.col("member").alias("fingerprint"), F.col("_new").alias("_group"))
    return classes.join(grouped, "fingerprint", "left").select(
        "fingerprint", F.coalesce("_group", "least").alias("component_id"))
