"""Token-id files compressed with a Re-Pair grammar per block.

Documents are encoded in ascending id order, each followed by an end id, and
stored in blocks of about ``BLOCK`` tokens. Within a block, frequent pairs of
neighbouring ids are repeatedly replaced by a new symbol. A block stores the
rules, the expansion length of each rule's symbol and the remaining sequence, so
that any range of tokens can be decoded without the ones before it.

A folder of token files is a Parquet dataset with one row per block: ``shard``
and ``block`` give the order; ``doc_ids`` and ``lengths`` the documents and
their token counts; ``rules`` (pairs of unsigned 16-bit symbols), ``spans``
(unsigned 32-bit expansion lengths) and ``sequence`` (unsigned 16-bit symbols)
the grammar, all little-endian. Symbols below ``first_rule`` are token ids.

Null texts count as empty and hold the end id alone. Rows that repeat a
document id stay separate and lie next to each other; null ids come first.
"""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Iterator
from itertools import repeat
from operator import add, getitem
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.normalizers import Lowercase
from tokenizers.pre_tokenizers import WhitespaceSplit

from fleetlens.llm.bpe import byte_symbols

BLOCK = 2_000_000
SYMBOLS = 1 << 16
BYTE_CHARACTERS = np.array([ord(c) for c in byte_symbols()], dtype="<u4")
BYTE_CHARACTERS[ord(" ")] = ord(" ")  # stands between words
LEAST_COUNT = 8
ROUND = 16
REMEMBERED = 1_000_000
ROWS = 256
TOGETHER = 16 << 20  # bytes of text encoded at a time, about
RUN = 100
SCHEMA = ("shard int, block int, first_rule int, n_tokens long, doc_ids array<long>, lengths array<long>, "
          "rules binary, spans binary, sequence binary")


def compress(ids: np.ndarray, first_rule: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The remaining sequence, the rules as rows of two symbols, and their expansion lengths.

    A round replaces the pairs at least 1 / ``ROUND`` as frequent as the most
    frequent one. Where two of them overlap, the more frequent one is replaced.
    """
    seq, rules, spans = ids.astype(np.uint32), [], np.ones(SYMBOLS, dtype=np.uint32)
    free, slots = first_rule, 1 << 17
    while len(seq) > 1 and free < SYMBOLS:
        pairs = (seq[:-1] << np.uint32(16)) | seq[1:]
        ordered = np.sort(pairs)
        edges = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1], True])
        counts = np.diff(edges)
        often = np.flatnonzero(counts >= max(LEAST_COUNT, counts.max() // ROUND))
        often = often[np.argsort(-counts[often], kind="stable")][:SYMBOLS - free]
        if not len(often):
            break
        chosen = ordered[edges[often]]
        # A small hash table finds the chosen pairs; of two in one slot, the rarer waits for the next round.
        slot = lambda p: (p * np.uint32(0x9E3779B1)) >> np.uint32(15)
        held, rank = np.zeros(slots, dtype=np.uint32), np.zeros(slots, dtype=np.int32)
        held[0] = 1  # an empty slot must not match the pair of two zeros
        held[slot(chosen)[::-1]], rank[slot(chosen)[::-1]] = chosen[::-1], np.arange(len(chosen), dtype=np.int32)[::-1]
        at = slot(pairs).astype(np.intp)
        here = np.flatnonzero(held[at] == pairs)
        place = rank[at[here]]
        apart = np.diff(here) > 1
        first = np.r_[True, apart | (place[1:] <= place[:-1])] & np.r_[apart | (place[:-1] <= place[1:]), True]
        here, place = here[first], place[first]
        # Neighbours can both be left only in runs of one id: every other one is replaced.
        begins = np.r_[True, np.diff(here) > 1]
        other = (here - here[begins][np.cumsum(begins) - 1]) % 2 == 0
        here, place = here[other], place[other]
        present = np.bincount(place, minlength=len(chosen)) > 0
        used, symbol = np.flatnonzero(present), (np.cumsum(present) - 1)[place]
        rules.append(np.stack([chosen[used] >> np.uint32(16), chosen[used] & np.uint32(SYMBOLS - 1)], axis=1))
        spans[free:free + len(used)] = spans[rules[-1]].sum(axis=1)
        seq[here] = free + symbol
        left = np.ones(len(seq), dtype=bool)
        left[here + 1] = False
        seq = seq[left]
        free += len(used)
    table = np.concatenate(rules) if rules else np.empty((0, 2))
    return seq.astype("<u2"), table.astype("<u2"), spans[first_rule:free].astype("<u4")


class Block:
    """Random access to the tokens of one stored block."""

    def __init__(self, first_rule: int, rules: bytes, spans: bytes, sequence: bytes):
        self.sequence = np.frombuffer(sequence, dtype="<u2")
        self.spans = np.concatenate([np.ones(first_rule, dtype=np.int64), np.frombuffer(spans, dtype="<u4")])
        self.starts = np.concatenate([[0], np.cumsum(self.spans[self.sequence])])
        # Every symbol's tokens, one after another. A rule's two symbols come before it. Symbols made in one
        # round stand at different places of the block, so this takes no more than a few times its size.
        pieces = [i.to_bytes(2, "little") for i in range(first_rule)]
        for left, right in np.frombuffer(rules, dtype="<u2").reshape(-1, 2).tolist():
            pieces.append(pieces[left] + pieces[right])
        self.expanded = np.frombuffer(b"".join(pieces), dtype="<u2")
        self.places = np.cumsum(self.spans) - self.spans

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """The token ids from ``start`` up to ``stop``, counted within the block."""
        if stop <= start:
            return np.empty(0, dtype="<u4")
        low, high = np.searchsorted(self.starts, [start, stop - 1], side="right") - 1
        symbols, first = self.sequence[low:high + 1], int(self.starts[low])
        at = np.repeat(self.places[symbols] - (self.starts[low:high + 1] - first), self.spans[symbols])
        at += np.arange(len(at))
        return self.expanded[at[start - first:stop - first]].astype("<u4")


class WordIds(dict):
    """A word's ids as unsigned 16-bit integers, from the tokenizers library when first met.

    White space separates tokens in this kind of vocabulary, and case is folded,
    so words can be encoded by themselves and in lower case.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        # The same model for words that normalising and splitting would leave as they are.
        self.plain = Tokenizer(tokenizer.model)
        self.plain.pre_tokenizer = WhitespaceSplit()
        # Other words come in normal form. Composing them again could join a letter put in lower case with its accent.
        self.mixed = Tokenizer(tokenizer.model)
        self.mixed.normalizer, self.mixed.pre_tokenizer = Lowercase(), tokenizer.pre_tokenizer
        self.last = np.zeros(SYMBOLS, dtype=bool)
        self.last[[i for token, i in tokenizer.get_vocab().items() if token.endswith(tokenizer.model.end_of_word_suffix)]] = True

    def __missing__(self, word: bytes) -> bytes:
        self[word] = ids = array("H", self.mixed.encode(word.decode(), add_special_tokens=False).ids).tobytes()
        return ids

    def learn(self, words: list[bytes]) -> None:
        """Remember words that are a single piece each, so that only the last id of each ends a word."""
        runs = [words[i:i + RUN] for i in range(0, len(words), RUN)]
        shown = [BYTE_CHARACTERS[np.frombuffer(b" ".join(run), dtype="u1")].tobytes().decode("utf-32-le") for run in runs]
        for run, coded in zip(runs, self.plain.encode_batch_fast(shown, add_special_tokens=False)):
            ids = np.array(coded.ids, dtype="<u2")
            ends = (2 * np.flatnonzero(self.last[ids]) + 2).tolist()
            self.update(zip(run, map(ids.tobytes().__getitem__, map(slice, [0, *ends], ends)), strict=True))

    def words(self, words: pa.Array) -> np.ndarray:
        """The ids of each of some different words in lower case."""
        # Letters are one piece, and symbols after them another.
        bare = pc.ascii_rtrim(words, characters=string.punctuation)
        letters = pc.and_(pc.utf8_is_alpha(bare), pc.equal(bare, pc.utf8_lower(bare)))
        bare = pc.if_else(letters, bare, words)
        stems = bare.dictionary_encode()
        names = stems.dictionary.view(pa.binary()).to_numpy(zero_copy_only=False)
        if len(self) >= REMEMBERED:
            self.clear()
        ids = np.array([*map(self.get, names), None], dtype=object)[:-1]
        new = np.equal(ids, None)
        single = np.zeros(len(names), dtype=bool)
        single[stems.indices.to_numpy()[letters.to_numpy(zero_copy_only=False)]] = True
        self.learn(names[new & single].tolist())
        ids[new] = [*map(self.__getitem__, names[new])]
        ids = ids[stems.indices]
        sizes = pc.binary_length(bare).to_numpy()
        longer = np.flatnonzero(pc.binary_length(words).to_numpy() > sizes)
        ended = words.take(pa.array(longer)).view(pa.binary()).to_numpy(zero_copy_only=False)
        symbols = map(getitem, ended, map(slice, sizes[longer].tolist(), repeat(None)))
        ids[longer] = [*map(add, ids[longer], map(self.__getitem__, symbols))]
        return ids

    def texts(self, column: pa.Array) -> list[bytes]:
        """The ids of every text of a binary column, none for null."""
        texts = [(octets or b"").decode("utf-8", "replace") for octets in column.to_pylist()]
        special = {i: text for i, text in enumerate(texts) if "<|" in text}  # may hold a special token, whose case counts
        usual = pa.array(["" if i in special else normalize("NFC", text) for i, text in enumerate(texts)], pa.string())
        words = pc.ascii_split_whitespace(pc.ascii_lower(usual))
        places = words.flatten().dictionary_encode()
        ids = pa.array(self.words(places.dictionary), pa.large_binary()).take(places.indices)
        _, starts, octets = ids.buffers()
        ends = np.frombuffer(starts, dtype="<i8")[words.offsets].tolist()
        out = [*map(bytes, map(memoryview(octets or b"").__getitem__, map(slice, ends, ends[1:])))]
        for i, text in special.items():
            out[i] = array("H", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return out

    def text(self, octets: bytes) -> bytes:
        return self.texts(pa.array([octets], pa.binary()))[0]


def known_words(shared: dict) -> WordIds:
    """The words met so far with the text of a vocabulary, ``shared["vocabulary"]``.

    A Python worker keeps a broadcast value from task to task. What is stored in it spares
    later tasks the loading of the vocabulary and the words that earlier ones have encoded.
    """
    if "known" not in shared:
        shared["known"] = WordIds(Tokenizer.from_str(shared["vocabulary"]))
    return shared["known"]


def write_tokens(docs: DataFrame, path: str, vocabulary: str, end_id: int = 1,
                 key: str = "doc_id", text: str = "text") -> None:
    """Encode ``docs`` with the tokenizers library and write token files to the new folder ``path``.

    ``vocabulary`` is the path on the driver of a word-level vocabulary such as
    ``word_bpe_49k.json``, with fewer than 65,000 ids.
    """
    with open(vocabulary, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast({"vocabulary": file.read()})
    end = np.array([end_id], dtype="<u2").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        known = known_words(model.value)
        first = known.tokenizer.get_vocab_size(with_added_tokens=True)
        shard, block, ids, held, size = TaskContext.get().partitionId(), 0, [], [], 0

        def packed() -> pa.RecordBatch:
            seq, rules, spans = compress(np.frombuffer(b"".join(held), dtype="<u2"), first)
            row = {"shard": shard, "block": block, "first_rule": first, "n_tokens": size // 2, "doc_ids": ids,
                   "lengths": [len(h) // 2 for h in held], "rules": rules.tobytes(), "spans": spans.tobytes(),
                   "sequence": seq.tobytes()}
            return pa.RecordBatch.from_pylist([row], schema=pa.schema([
                ("shard", pa.int32()), ("block", pa.int32()), ("first_rule", pa.int32()), ("n_tokens", pa.int64()),
                ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("rules", pa.binary()),
                ("spans", pa.binary()), ("sequence", pa.binary())]))

        for part in (batch.slice(at, rows) for batch in batches for rows in [1 + batch.num_rows * TOGETHER // (1 + batch.nbytes)]
                     for at in range(0, batch.num_rows, rows)):
            for doc, coded in zip(part.column(0).to_pylist(), known.texts(part.column(1))):
                ids.append(doc)
                held.append(coded + end)
                size += len(held[-1])
                if size >= 2 * BLOCK:
                    yield packed()
                    block, ids, held, size = block + 1, [], [], 0
        if held:
            yield packed()

    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").cast("binary").alias("text"))
    rows.repartitionByRange(shards, "key").sortWithinPartitions("key", "text").mapInArrow(run, SCHEMA).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Per document: ``doc_id``, ``start`` (tokens before it), ``n_tokens`` and ``ids`` (binary, unsigned 32-bit)."""
    blocks = spark.read.schema(SCHEMA).parquet(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                block = Block(row["first_rule"], row["rules"], row["spans"], row["sequence"])
                ends = np.cumsum(row["lengths"])
                for at in range(0, len(ends), ROWS):
                    lengths, stops = row["lengths"][at:at + ROWS], ends[at:at + ROWS]
                    starts = stops - lengths
                    ids = block.tokens(int(starts[0]), int(stops[-1]))
                    cut = [ids[a:b].tobytes() for a, b in zip(starts - starts[0], stops - starts[0])]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row[c]] * len(cut), pa.int32()) for c in ("shard", "block")]
                        + [pa.array(row["doc_ids"][at:at + ROWS], pa.int64()), pa.array(starts, pa.int64()),
                           pa.array(lengths, pa.int64()), pa.array(cut, pa.binary())],
                        ["shard", "block", "doc_id", "inside", "n_tokens", "ids"])

    sizes = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("all"))
    before = sizes.select("shard", (F.sum("all").over(Window.orderBy("shard")) - F.col("all")).alias("earlier"))
    inner = Window.partitionBy("shard").orderBy("block")
    offsets = blocks.select("shard", "block", (F.sum("n_tokens").over(inner) - F.col("n_tokens")).alias("within")).join(
        before, "shard").select("shard", "block", (F.col("earlier") + F.col("within")).alias("offset"))
    docs = blocks.mapInArrow(run, "shard int, block int, doc_id long, inside long, n_tokens long, ids binary")
    return docs.join(F.broadcast(offsets), ["shard", "block"]).select(
        "doc_id", (F.col("offset") + F.col("inside")).alias("start"), "n_tokens", "ids")
