"""Scoring texts with a bigram model held in compact Elias-Fano tries.

The model gives a token the probability

    MIX * c(context, token) / c(context) + (1 - MIX) * (c(token) + 1) / (N + V + 1)

where c counts training tokens, N is their number and V that of distinct ones.
Tokens are the words of the text in lower case, then one end token; the context
is the token before it, the end token for the first. Tokens are told apart by
64-bit hashes; nothing is pruned or capped.

The counts are never gathered in one place. Every task reduces its texts to
rows of (token, context, document) and deals them out by token. Frequent tokens,
at most ``1 / HEAD`` by their share, are dealt by token and context, or by the
context alone if that is rare, and their counts are sent to all tasks. The count
of a rare context is at hand where the context is itself dealt as a token; the
shards of other rare tokens get it by a join. A shard then holds every occurrence of its pairs:
it builds its part of the trie from the training documents, scores the pairs of
all documents with it, and returns sums per document, packed into a row for each
group of documents. A last step adds them up. Sums that rest on frequent tokens
alone are taken before the texts are dealt out. All sums are whole numbers of
small steps, and columns of numbers travel compressed, to keep the shuffles small.

Null texts count as empty and consist of the end token. Rows with the same key,
null included, are scored as one document.
"""

from __future__ import annotations

import math
import mmap
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.text import written

MIX = 0.2
HEAD = 1 / (1 << 17)
SHARD_TOKENS = 4_000_000
ROWS = 2000  # texts that a task holds as numbers at a time
STEPS = 2048  # quantisation steps per decade of probability
FINE_STEPS = 1 << 30  # the same for the token's own frequency, which is to be as good as exact


def packed(values: np.ndarray) -> bytes:
    """Numbers compressed with their bytes of equal weight side by side, so that unused high bytes cost nothing."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return values.size.to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpacked(octets: bytes, kind: str) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = pa.decompress(octets[8:], int.from_bytes(octets[:8], "little") * width, codec="zstd")
    return np.ascontiguousarray(np.frombuffer(planes, dtype=np.uint8).reshape(width, -1).T).view(kind).ravel()


class EliasFano:
    """A non-decreasing sequence: low bits as whole bytes, high bits in unary."""

    def __init__(self, values: np.ndarray):
        values = values.astype("<u8")
        self.count = len(values)
        room = int(values[-1]) // max(1, self.count) if self.count else 0
        self.low_bytes = -(-room.bit_length() // 8)
        high = values >> np.uint64(8 * self.low_bytes) if self.low_bytes < 8 else np.zeros_like(values)
        bits = np.zeros(self.count + int(high[-1] if self.count else 0) + 1, dtype=bool)
        bits[high.astype(np.int64) + np.arange(self.count)] = True
        low = values.view(np.uint8).reshape(-1, 8)[:, :self.low_bytes].tobytes()
        # Anonymous memory map: pages that are not in use can leave memory.
        self.map = mmap.mmap(-1, max(1, len(low) + (len(bits) + 7) // 8))
        self.map.write(low + np.packbits(bits).tobytes())

    def values(self) -> np.ndarray:
        low = np.frombuffer(self.map, dtype=np.uint8, count=self.count * self.low_bytes)
        out = np.zeros((self.count, 8), dtype=np.uint8)
        out[:, :self.low_bytes] = low.reshape(self.count, self.low_bytes)
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.map, dtype=np.uint8, offset=len(low))))[:self.count]
        high = (ones - np.arange(self.count)).astype(np.uint64)
        return out.view("<u8").ravel() | (high << np.uint64(8 * self.low_bytes) if self.low_bytes < 8 else high)


def rises(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Differences between neighbours in runs of ascending values; the values themselves at the runs' ``starts``."""
    out = np.diff(values, prepend=values[:1])
    out[starts] = values[starts]
    return out


def fine_steps(count: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(count + 1) * FINE_STEPS)


def quantised(log_probability: np.ndarray) -> np.ndarray:
    return np.minimum(np.rint(-log_probability * STEPS), 65535).astype(np.uint16)


class Trie:
    """Tokens, and under each its contexts, with quantised smoothed probabilities.

    A context is stored relative to its token: added to the last value under the
    token before, which keeps the whole level non-decreasing.
    """

    def __init__(self, token: np.ndarray, context: np.ndarray, log_probability: np.ndarray):
        """Parallel arrays in ascending order of (token, context)."""
        starts = np.flatnonzero(np.r_[True, token[1:] != token[:-1]]) if len(token) else np.empty(0, dtype=np.int64)
        sizes = np.diff(np.r_[starts, len(token)])
        last = context[starts + sizes - 1].astype(np.uint64) + np.uint64(1) if len(token) else np.empty(0, dtype=np.uint64)
        before = np.cumsum(last) - last
        self.tokens = EliasFano(token[starts])
        self.pointers = EliasFano(np.r_[starts, len(token)])
        self.contexts = EliasFano(context + np.repeat(before, sizes))
        self.levels = quantised(log_probability)

    def log_probabilities(self, token: np.ndarray, context: np.ndarray, otherwise: np.ndarray) -> np.ndarray:
        """The stored values for the pairs, ``otherwise`` where the trie has none."""
        if not self.tokens.count:
            return otherwise
        tokens, pointers, contexts = self.tokens.values(), self.pointers.values().astype(np.int64), self.contexts.values()
        at = np.minimum(np.searchsorted(tokens, token), len(tokens) - 1)
        begin, stop = pointers[at], pointers[at + 1]
        # The first value under a token, less that context, is what was added to all of them.
        last = np.r_[np.uint64(0), contexts][begin]
        wanted = context + np.where(begin > 0, last + np.uint64(1), np.uint64(0))
        found = np.minimum(np.searchsorted(contexts, wanted), len(contexts) - 1)
        hit = (tokens[at] == token) & (found < stop) & (contexts[found] == wanted)
        return np.where(hit, -self.levels[found].astype(float) / STEPS, otherwise)


TOP = np.uint64(1 << 63)  # set in every token's hash, which leaves the small numbers to frequent tokens
END = np.uint64(xxhash.xxh64_intdigest(b"")) | TOP


def _tokens(text: bytes | None) -> np.ndarray:
    words = (text or b"").lower().split()
    return np.array([*map(xxhash.xxh64_intdigest, words), END], dtype=np.uint64) | TOP


DEALT = ["keys", "learn", "sums", "tokens", "runs", "contexts", "docs", "times"]
BROUGHT = ["rare", "counts"]  # rare contexts and how often they occur


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch.slice(at, ROWS) for at in range(0, batch.num_rows, ROWS))


def _prepared(docs: DataFrame, learn, key: str, text: str) -> DataFrame:
    return docs.select(F.xxhash64(F.col(key)).alias("key"), F.coalesce(learn, F.lit(True)).alias("learn"),
                       F.col(text).cast("string").cast("binary").alias("text"))


def count_tokens(rows: DataFrame) -> DataFrame:
    """``token`` (hash) and ``n`` over the training rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            found = [_tokens(t.as_py()) for t in batch.column(0)]
            token, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(token.view(np.int64)), pa.array(n, pa.int64())], ["token", "n"])

    return rows.where("learn").select("text").mapInArrow(run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def score_texts(docs: DataFrame, learn, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per ``key``: n_tokens, n_known, train_tokens, base_score and score (log10 probabilities).

    ``learn`` is a boolean column: the documents to count. ``base_score`` uses
    the token's own smoothed frequency only.
    """
    spark, rows = docs.sparkSession, _prepared(docs, learn, key, text)
    counts = written(count_tokens(rows), "token-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    size = total + distinct + 1
    frequent = counts.where(F.col("n") >= max(1, total * HEAD)).toArrow()
    names = frequent["token"].to_numpy().view(np.uint64)
    order = np.argsort(names)
    known = spark.sparkContext.broadcast((names[order], frequent["n"].to_numpy()[order]))
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // SHARD_TOKENS))

    def numbered(token: np.ndarray) -> np.ndarray:
        """``token`` with the number of each frequent token in place of its hash."""
        names = known.value[0]
        if not len(names):
            return token
        at = np.minimum(np.searchsorted(names, token), len(names) - 1)
        return np.where(names[at] == token, at.astype(np.uint64), token)

    def head(token: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which numbered tokens are frequent, and their counts, 0 for the others."""
        frequent, count = token < TOP, np.zeros(len(token), dtype=np.int64)
        count[frequent] = known.value[1][token[frequent].astype(np.int64)]
        return frequent, count

    def shard_of(token: np.ndarray, context: np.ndarray) -> np.ndarray:
        both = (token * np.uint64(1 << 20) + context) * np.uint64(0x9E3779B97F4A7C15)
        mixed = np.where(token >= TOP, token, np.where(context >= TOP, context, both))
        return (((mixed ^ (mixed >> np.uint64(29))) >> np.uint64(3)) % np.uint64(shards)).astype(np.int64)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The rare contexts of rare tokens, with the shards that need their counts."""
        for batch in _slices(batches):
            token = numbered(np.concatenate([_tokens(t.as_py()) for t in batch.column(0)]))
            context = np.r_[numbered(END[None]), token[:-1]]
            rare = (token >= TOP) & (context >= TOP)
            token, context = token[rare], context[rare]
            yield pa.RecordBatch.from_arrays([pa.array(context.view(np.int64)), pa.array(shard_of(token, context))], ["token", "shard"])

    def bring(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by([("shard", "ascending"), ("token", "ascending")])
            shard, token, n = (column.to_numpy() for column in batch.columns)
            cuts = np.flatnonzero(np.diff(shard)) + 1
            yield pa.RecordBatch.from_arrays([
                pa.array(shard[np.r_[0, cuts]] if len(shard) else shard),
                *(pa.array([packed(part) for part in np.split(column, cuts) if len(part)], pa.binary()) for column in (token, n))],
                ["shard", *BROUGHT])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            batch = batch.sort_by("key")  # ascending keys take less room
            found = [_tokens(t.as_py()) for t in batch.column(2)]
            doc = np.repeat(np.arange(len(found)), [len(f) for f in found])
            token = numbered(np.concatenate(found))
            context = np.r_[numbered(END[None]), token[:-1]]
            frequent, everywhere = head(token)
            # Tokens, frequent tokens and their frequencies; a document's sums leave with the first row that has it.
            sums = np.stack([np.bincount(doc, weights=w) for w in (
                np.ones(len(doc)), frequent, frequent * fine_steps(everywhere))]).astype("<i8")
            shard = shard_of(token, context)
            order = np.lexsort((doc, context, token, shard))
            token, context, doc, shard = token[order], context[order], doc[order], shard[order]
            first = np.flatnonzero(np.r_[True, (token[1:] != token[:-1]) | (context[1:] != context[:-1])
                                         | (doc[1:] != doc[:-1]) | (shard[1:] != shard[:-1])])
            times = np.diff(np.r_[first, len(token)])
            token, context, doc, shard = token[first], context[first], doc[first], shard[first]
            keys, learned = batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy(zero_copy_only=False)
            edges = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1], True])
            out = []
            for a, b in zip(edges[:-1], edges[1:]):
                docs, at = np.unique(doc[a:b], return_inverse=True)
                runs = np.flatnonzero(np.r_[True, token[a + 1:b] != token[a:b - 1]])
                out.append((int(shard[a]), *map(packed, (
                    rises(keys[docs], [0]), learned[docs], sums[:, docs], rises(token[a:b][runs], [0]),
                    np.diff(np.r_[runs, b - a]).astype("<u4"), rises(context[a:b], runs), at.astype("<u4"), times[a:b].astype("<u4")))))
                sums[:, docs] = 0
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], schema=pa.schema(
                [("shard", pa.int64())] + [(name, pa.binary()) for name in DEALT]))

    def score(frame: pd.DataFrame) -> pd.DataFrame:
        joined = lambda column, kind: np.concatenate([np.empty(0, dtype=kind), *(unpacked(c, kind) for c in frame[column].dropna())])
        rare, rare_counts = joined("rare", "<u8"), joined("counts", "<i8")
        frame = frame[frame["keys"].notna()]
        keys = [np.cumsum(unpacked(k, "<u8")) for k in frame["keys"]]
        starts, keys = np.cumsum([0, *map(len, keys)]), np.concatenate(keys)
        doc = np.concatenate([unpacked(d, "<u4") + s for d, s in zip(frame["docs"], starts)])
        sums = np.concatenate([unpacked(s, "<i8").reshape(3, -1) for s in frame["sums"]], axis=1)
        token = np.concatenate([np.cumsum(unpacked(t, "<u8")) for t in frame["tokens"]])
        runs = joined("runs", "<u4").astype(np.int64)
        token, context = np.repeat(token, runs), np.cumsum(joined("contexts", "<u8"))
        begins = np.cumsum(runs) - runs
        context -= np.repeat(np.r_[np.uint64(0), context][begins], runs)
        times, learned = joined("times", "<u4").astype(np.int64), joined("learn", "?")[doc]
        order = np.lexsort((context, token))
        token, context, doc, times, learned = token[order], context[order], doc[order], times[order], learned[order]
        new_token = np.r_[True, token[1:] != token[:-1]]
        pair = np.cumsum(new_token | np.r_[True, context[1:] != context[:-1]]) - 1
        first = np.flatnonzero(np.r_[True, pair[1:] != pair[:-1]])
        together = np.bincount(pair, weights=times * learned)
        here = np.bincount(np.cumsum(new_token) - 1, weights=times * learned)[(np.cumsum(new_token) - 1)[first]]
        token, context = token[first], context[first]
        frequent, everywhere = head(token)
        alone = np.where(frequent, everywhere, here)
        # Contexts by their number among those of the shard, which keeps the trie's sums small.
        contexts, context = np.unique(context, return_inverse=True)
        before = head(contexts)[1]
        rare, rare_counts = np.r_[rare, token[~frequent]], np.r_[rare_counts, here[~frequent].astype(np.int64)]
        asked, at = np.intersect1d(contexts, rare, return_indices=True)[::2]
        before[np.searchsorted(contexts, asked)] = rare_counts[at]
        before, context = before[context], context.astype(np.uint64)
        back = (1 - MIX * (before > 0)) * (alone + 1) / size
        seen = together > 0
        trie = Trie(token[seen], context[seen], np.log10(back[seen] + MIX * together[seen] / before[seen]))
        value = trie.log_probabilities(token, context, np.log10(back))
        total_by = lambda weights: np.bincount(doc, weights=times * weights[pair], minlength=len(keys)).astype("<i8")
        sums = np.stack([sums[0], sums[1] + total_by(~frequent & (alone > 0)),
                         sums[2] + total_by(~frequent * fine_steps(alone)), total_by(np.rint(-value * STEPS))])
        group = keys % np.uint64(max(1, shards // 4))
        order = np.lexsort((keys, group))
        cuts = np.flatnonzero(np.diff(group[order])) + 1
        return pd.DataFrame({"part": group[order][np.r_[0, cuts]].astype(np.int32),
                             "keys": [packed(rises(part, [0])) for part in np.split(keys[order], cuts)],
                             "sums": [*map(packed, np.split(sums[:, order], cuts, axis=1))]})

    def add_up(frame: pd.DataFrame) -> pd.DataFrame:
        at, keys = pd.factorize(np.concatenate([np.cumsum(unpacked(k, "<u8")) for k in frame["keys"]]).view(np.int64))
        sums = np.concatenate([unpacked(s, "<i8").reshape(4, -1) for s in frame["sums"]], axis=1)
        n_tokens, n_known, base, score = (np.bincount(at, weights=row) for row in sums)
        return pd.DataFrame({"key": keys, "n_tokens": n_tokens.astype(np.int64), "n_known": n_known.astype(np.int64),
                             "base": base / FINE_STEPS, "score": -score / STEPS})

    binary = lambda names: "shard long, " + ", ".join(f"{name} binary" for name in names)
    brought = (rows.select("text").mapInArrow(ask, "token long, shard long").join(counts, "token")
               .select("shard", "token", "n").mapInArrow(bring, binary(BROUGHT)))
    dealt = rows.mapInArrow(deal, binary(DEALT)).unionByName(brought, allowMissingColumns=True)
    sums = dealt.groupBy("shard").applyInPandas(score, "part int, keys binary, sums binary")
    added = sums.groupBy("part").applyInPandas(add_up, "key long, n_tokens long, n_known long, base double, score double")
    names = docs.select(F.col(key).alias("_name")).distinct().withColumn("key", F.xxhash64("_name"))
    return names.join(added, "key").select(
        F.col("_name").alias(key), "n_tokens", "n_known", F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * math.log10(size)).alias("base_score"), "score")
