"""Byte-pair encoding and decoding with a published vocabulary.

A word starts as a doubly linked list of byte symbols. Its mergeable neighbours
wait in a priority queue by merge rank; an entry whose symbols have changed in
the meantime is skipped when it comes up. Decoding looks the ids up in the
vocabulary and concatenates their strings, separated by blanks.

The vocabulary file must describe a word-end BPE model that normalises with
NFC, folds white space and lower-cases, as ``word_bpe_49k.json`` does. Its
special tokens are recognised in texts. Null texts count as empty and give no
ids. Each task remembers the ids of up to ``REMEMBERED`` words.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from array import array
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REMEMBERED = 600_000
ROWS = 256


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


def merge_symbols(symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Apply ``merges`` (pair to rank and merged id), lowest rank first, leftmost on ties."""
    end = len(symbols)
    before, after = list(range(-1, end - 1)), list(range(1, end + 1))
    queue = [(*found, i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if (found := merges.get(pair))]
    # The rank decides, then the position; the merged id is the same for equal ranks.
    heapq.heapify(queue)
    while queue:
        _, merged, i, pair = heapq.heappop(queue)
        j = after[i]
        if j == end or (symbols[i], symbols[j]) != pair:
            continue
        symbols[i], symbols[j], after[i] = merged, -1, after[j]
        if (k := after[i]) < end:
            before[k] = i
            if found := merges.get((merged, symbols[k])):
                heapq.heappush(queue, (*found, i, (merged, symbols[k])))
        if (h := before[i]) >= 0 and (found := merges.get((symbols[h], merged))):
            heapq.heappush(queue, (*found, h, (symbols[h], merged)))
    return [s for s in symbols if s >= 0]


class WordIds(dict):
    """The ids of a word, as little-endian unsigned 32-bit integers, worked out when first asked for."""

    def __init__(self, model: dict):
        super().__init__()
        vocabulary = model["model"]["vocab"]
        suffix = model["model"]["end_of_word_suffix"]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["model"]["merges"])
        self.merges = {(vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.inner = [vocabulary[c] for c in byte_symbols()]
        self.last = [vocabulary[c + suffix] for c in byte_symbols()]
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.pieces = regex.compile(model["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.names = [b""] * (1 + max(*vocabulary.values(), *self.special.values()))
        for name, at in (*vocabulary.items(), *self.special.items()):
            self.names[at] = name.encode()

    def __missing__(self, word: bytes) -> bytes:
        # A full stop or comma after a letter is a piece of its own.
        if len(word) > 1 and word[-1] in b",." and word[-2:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1:]]
        else:
            ids = array("I", self.encode(word.decode("utf-8", "replace"))).tobytes()
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        out = []
        for part in self.cut.split(text) if self.special else [text]:
            if part in self.special:
                out.append(self.special[part])
                continue
            # Lower-casing goes letter by letter: no special form for a final sigma.
            plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            for piece in self.pieces.findall(plain):
                octets = piece.encode()
                out += merge_symbols([*(self.inner[b] for b in octets[:-1]), self.last[octets[-1]]], self.merges)
        return out

    def decode(self, ids: bytes) -> bytes:
        return b" ".join(map(self.names.__getitem__, memoryview(ids).cast("I")))


def encode_and_decode(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``ids`` (binary, little-endian unsigned 32-bit) and ``decoded`` of every row.

    ``vocabulary`` is the path of the vocabulary file on the driver.
    """
    with open(vocabulary, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordIds(json.loads(model.value))
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                ids = [b"".join(map(known.__getitem__, (t.as_py() or b"").split())) for t in part.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.binary()), pa.array(map(known.decode, ids), pa.binary()).cast(pa.string())],
                    ["key", "ids", "decoded"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").cast("binary").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, ids binary, decoded string").withColumnRenamed("key", key)
