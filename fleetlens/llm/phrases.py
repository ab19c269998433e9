"""Finding collocations: word sequences that occur together more often than their parts suggest.

Texts are cut into pieces at punctuation and line ends, and pieces into words. The
counts of all phrases of up to ``LONGEST`` words live in weighted acyclic automata:

* A task counts the phrases of a shard of its texts and turns the sorted phrases into
  a count transducer. It reads a phrase word by word and gives out the count of what it
  has read so far. States whose arcs are equal are stored once.
* The shards' transducers are cut at common bounds in phrase order. Each range of the
  order gathers its pieces, and their union adds up the weights. Bounds come from a
  sample of phrases and only decide where the work is done. They may lie between two
  phrases with the same beginning, so frequent words and pairs are spread as well.
* Frequent phrases ask for the counts of their parts: the parts form an automaton too,
  which is cut at the same bounds and composed with the transducer of each range.

Labels are words with their language, so every language has its own counts. Pieces of
transducers are stored with their labels as one text, which compresses well: the more
ranges there are, the more pieces name the same words. Null texts count as empty, null
languages as ``und``. Rows that repeat a key are all counted.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import combinations
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.text import written

LONGEST = 3
SHARD_WORDS = 4_000_000
RANGE_BYTES = 10_000_000
CHUNK = 4_000_000
ROWS = 1_024
SAMPLES = 32
RANKED_PARTS = 64
BREAK = b"\n"
# A to Z in lower case; punctuation and line ends become breaks, tabs blanks.
FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz" + BREAK * 9 + b" ")
ARCS = ("begins", "label", "count", "target")
# In place of an asking range: the counts of a range itself, and answers to its questions.
OWN, ANSWER = -1, -2
COLUMNS = ["range", "asker", "labels", *ARCS]
SCHEMA = "range int, asker int, labels binary, begins binary, label binary, count binary, target binary"
FOUND = "lang string, phrase string, a long, l long, r long, score long, covered array<string>"

# One level of sorted phrases: the number of the phrase without its last word on the level
# before, the label of the last word, and the count.
Level = tuple[np.ndarray, np.ndarray, np.ndarray]


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The keys once each, the number there of every key given, and their sorted order with where each key begins in it.

    Does what ``numpy.unique`` does in less than half the memory.
    """
    order = np.argsort(keys)
    keys = keys[order]
    begins = np.flatnonzero(np.r_[len(keys) > 0, keys[1:] != keys[:-1]])
    place = np.empty(len(keys), dtype=np.int32)
    place[order] = np.repeat(np.arange(len(begins), dtype=np.int32), np.diff(np.r_[begins, len(keys)]))
    return keys[begins], place, order, begins


def combined(parent: np.ndarray, label: np.ndarray, count: np.ndarray, width: int) -> tuple[Level, np.ndarray]:
    """Equal phrases taken together and sorted, and the new number of every phrase given."""
    keys, place, order, begins = distinct(parent.astype(np.int64) * width + label)
    total = np.add.reduceat(count[order], begins) if len(begins) else count
    return (keys // width, keys % width, total), place


def count_phrases(words: np.ndarray, width: int, longest: int) -> list[Level]:
    """All phrases in a row of labels, where -1 is a break."""
    levels, begin = [], np.flatnonzero(words >= 0).astype(np.int32)
    node = np.zeros(len(begin), dtype=np.int32)
    for length in range(longest):
        if length:
            going_on = begin < len(words) - length
            going_on[going_on] = words[begin[going_on] + length] >= 0
            begin, node = begin[going_on], node[going_on]
        if length < longest - 1:
            keys, node, _, begins = distinct(node.astype(np.int64) * width + words[begin + length])
            count = np.diff(np.r_[begins, len(node)])
        else:
            keys = node.astype(np.int64) * width + words[begin + length]
            del begin, node
            keys.sort()
            begins = np.flatnonzero(np.r_[len(keys) > 0, keys[1:] != keys[:-1]])
            count = np.diff(np.r_[begins, len(keys)])
            keys = keys[begins]
        levels.append(((keys // width).astype(np.int32), (keys % width).astype(np.int32), count.astype(np.int32)))
    return levels


class Transducer:
    """A minimal acyclic automaton over sorted ``labels`` whose arcs carry counts.

    The arcs of state s are ``begins[s]`` up to ``begins[s + 1]``, in label order. State
    0 has no arcs, the last state is the start. A count of 0 marks a path without a phrase.
    """

    def __init__(self, labels: pa.Array, begins: np.ndarray, label: np.ndarray, count: np.ndarray, target: np.ndarray):
        self.labels, self.begins, self.label, self.count, self.target = labels, begins, label, count, target
        self.width = len(labels) + 1

    @cached_property
    def keys(self) -> np.ndarray:
        """State and label of every arc, in ascending order."""
        return np.repeat(np.arange(len(self.begins) - 1), np.diff(self.begins)) * self.width + self.label

    @staticmethod
    def build(labels: pa.Array, levels: list[Level]) -> Transducer:
        """From the longest phrases up, states are complete and can be compared with one another."""
        none = np.zeros(0, dtype=np.int64)
        sizes, arcs, states = [np.zeros(1, dtype=np.int64)], [(none, none, none)], 1
        target = np.zeros(len(levels[-1][0]) if levels else 0, dtype=np.int64)
        for depth in reversed(range(len(levels))):
            parent, label, count = levels[depth]
            first = np.flatnonzero(np.r_[len(parent) > 0, parent[1:] != parent[:-1]])
            size = np.diff(np.r_[first, len(parent)])
            same, kept = equal_states(first, size, label, count, target)
            taken = np.repeat(first[kept] - np.r_[0, np.cumsum(size[kept])[:-1]], size[kept]) + np.arange(size[kept].sum())
            arcs.append((label[taken], count[taken], target[taken]))
            sizes.append(size[kept])
            above = np.zeros(len(levels[depth - 1][0]) if depth else 1, dtype=np.int64)
            above[parent[first]] = states + same
            states, target = states + len(kept), above
        return Transducer(labels, np.r_[0, np.cumsum(np.concatenate(sizes))], *map(np.concatenate, zip(*arcs)))

    def levels(self) -> list[Level]:
        """The phrases as sorted levels."""
        found, states = [], np.array([len(self.begins) - 2])
        while len(states):
            size = self.begins[states + 1] - self.begins[states]
            parent = np.repeat(np.arange(len(states)), size)
            arc = np.repeat(self.begins[states] - np.r_[0, np.cumsum(size)[:-1]], size) + np.arange(len(parent))
            if not len(arc):
                break
            found.append((parent, self.label[arc], self.count[arc]))
            states = self.target[arc]
        return found

    def read(self, states: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Counts and next states after one more label; 0 and the state without arcs where there is no such arc."""
        if not len(self.keys):
            return np.zeros_like(states), np.zeros_like(states)
        key = states * self.width + label
        arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        there = (self.keys[arc] == key) & (label >= 0)
        return np.where(there, self.count[arc], 0), np.where(there, self.target[arc], 0)

    def compose(self, asked: Transducer) -> Transducer:
        """The paths of ``asked`` with the counts they have here."""
        known = pc.index_in(asked.labels, self.labels).fill_null(-1).to_numpy().astype(np.int64)
        levels, states = [], np.array([len(self.begins) - 2])
        for parent, label, _ in asked.levels():
            count, states = self.read(states[parent], known[label])
            levels.append((parent, label, count))
        return Transducer.build(asked.labels, levels)

    def row(self, place: int, asker: int) -> list:
        """Labels are parted by blanks, and states given by how many arcs they have.

        The arcs' numbers take as many bytes as the largest of their kind needs.
        """
        arcs = [x.astype(np.min_scalar_type(int(x.max(initial=0)))).tobytes() for x in (self.label, self.count, self.target)]
        labels = pc.binary_join(pa.ListArray.from_arrays([0, len(self.labels)], self.labels), b" ")[0].as_py()
        return [place, asker, labels, np.diff(self.begins).astype("<u4").tobytes(), *arcs]

    @staticmethod
    def of_row(table: pa.Table | pa.RecordBatch, i: int) -> Transducer:
        sizes, *arcs = [table[name][i].as_py() for name in ARCS]
        begins = np.r_[0, np.cumsum(np.frombuffer(sizes, dtype="<u4"), dtype=np.int64)]
        arcs = [np.frombuffer(x, dtype=f"<u{len(x) // max(1, begins[-1]) or 1}").astype(np.int64) for x in arcs]
        labels = table["labels"][i]
        return Transducer(pc.split_pattern(labels, b" ").values if labels.as_py() else pa.array([], pa.binary()), begins, *arcs)


def equal_states(first: np.ndarray, size: np.ndarray, *arcs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every state, which of the kept ones it equals; and the kept ones.

    States are matched by a hash of their arcs and then compared arc by arc.
    """
    if not len(first):
        return first, first
    mixed = np.zeros(len(arcs[0]), dtype=np.uint64)
    for values in arcs:
        mixed = (mixed ^ values.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    _, kept, same = np.unique(np.add.reduceat(mixed, first), return_index=True, return_inverse=True)
    model = kept[same]
    if (size == size[model]).all():
        other = np.arange(len(mixed)) + np.repeat(first[model] - first, size)
        if all((values == values[other]).all() for values in arcs):
            return same, kept
    return np.arange(len(first)), np.arange(len(first))


def merged_labels(parts: list[pa.Array]) -> tuple[pa.Array, list[np.ndarray]]:
    """All labels once, in byte order, and the new number of every label of each part."""
    every = pa.concat_arrays(parts).dictionary_encode()
    order = pc.sort_indices(every.dictionary).to_numpy()
    rank = np.empty(len(order), dtype=np.int64)
    rank[order] = np.arange(len(order))
    places = rank.astype(np.int32)[every.indices.to_numpy()]
    return every.dictionary.take(pa.array(order)), np.split(places, np.cumsum([len(p) for p in parts])[:-1])


def union(parts: Iterable[Transducer]) -> tuple[pa.Array, list[Level]]:
    """The phrases of all ``parts`` with their counts added up."""
    names, unfolded, levels = [], [], []
    for part in parts:
        names.append(part.labels)
        # Numbers below the size of one part fit into 32 bits.
        unfolded.append([(parent.astype(np.int32), label.astype(np.int32), count) for parent, label, count in part.levels()])
    labels, known = merged_labels(names)
    nodes = [np.zeros(1, dtype=np.int32) for _ in names]
    while any(unfolded):
        here = [i for i, own in enumerate(unfolded) if own]
        # Each level is given up as soon as it is taken in, which halves the memory.
        columns = [(nodes[i][parent], known[i][label], count) for i in here for parent, label, count in [unfolded[i].pop(0)]]
        ends = np.cumsum([len(c[0]) for c in columns])[:-1]
        parent, label, count = map(np.concatenate, zip(*columns))
        del columns
        level, places = combined(parent, label, count, len(labels))
        for i, place in zip(here, np.split(places, ends)):
            nodes[i] = place
        levels.append(level)
    return labels, levels


def selected(labels: pa.Array, levels: list[Level]) -> Transducer:
    """A transducer of ``levels`` that holds only the labels in use."""
    used = np.unique(np.concatenate([np.zeros(0, dtype=np.int64), *[level[1] for level in levels]]))
    return Transducer.build(labels.take(pa.array(used)), [(p, np.searchsorted(used, w), c) for p, w, c in levels])


def cut(labels: pa.Array, levels: list[Level], bounds: list[tuple[bytes, ...]]) -> Iterator[tuple[int, Transducer]]:
    """The phrases of every range that has any; range i lies from bound i - 1 up to bound i.

    Where a range begins after a phrase and before its longer forms, it also gets the
    shorter phrase, as a path with the count 0.
    """
    words = labels.to_pylist()
    starts = [np.zeros(len(bounds) + 2, dtype=np.int64) for _ in levels]
    for b, bound in enumerate(bounds):
        at, exact = 0, True
        for depth, (parent, label, _) in enumerate(levels):
            # Numbers of another type would make every search convert the whole level.
            low, high = np.searchsorted(parent, np.array([at, at + exact], dtype=parent.dtype))
            if exact:
                number = bisect_left(words, bound[depth])
                low += np.searchsorted(label[low:high], label.dtype.type(number))
                exact = bool(low < high and number < len(words) and words[number] == bound[depth] and label[low] == number)
            at = int(low)
            starts[depth][b + 1] = at + (exact and depth < len(bound) - 1)
    for start, level in zip(starts, levels):
        start[-1] = len(level[0])
    for place in range(len(bounds) + 1):
        low = [int(start[place]) for start in starts]
        high = [int(start[place + 1]) for start in starts]
        for depth in reversed(range(1, len(levels))):
            if low[depth] < high[depth]:
                low[depth - 1] = min(low[depth - 1], int(levels[depth][0][low[depth]]))
        if low[0] == high[0]:
            continue
        part = []
        for depth, (parent, label, count) in enumerate(levels):
            own = slice(low[depth], high[depth])
            counts = count[own].copy()
            counts[:int(starts[depth][place]) - low[depth]] = 0
            part.append((parent[own] - (low[depth - 1] if depth else 0), label[own], counts))
        yield place, selected(labels, part)


def frequent(levels: list[Level], least: int) -> list[Level]:
    """Only the phrases with ``least`` occurrences, and the paths to them."""
    out, needed = [], np.zeros(0, dtype=np.int64)
    kept = []
    for parent, _, count in reversed(levels):
        keep = count >= least
        keep[needed] = True
        kept.append(keep)
        needed = np.unique(parent[keep])
    renumbered = np.zeros(1, dtype=np.int64)
    for (parent, label, count), keep in zip(levels, reversed(kept)):
        if keep.any():
            out.append((renumbered[parent[keep]], label[keep], np.where(count[keep] >= least, count[keep], 0)))
        renumbered = np.cumsum(keep) - 1
    return out


def spelled(levels: list[Level]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For one word, two words and so on: the labels of every phrase, and the counts."""
    before = np.zeros((1, 0), dtype=np.int64)
    for parent, label, count in levels:
        before = np.concatenate([before[parent], label[:, None]], axis=1)
        yield before, count


def inner_parts(length: int) -> list[tuple[int, int]]:
    """Begin and end of every shorter phrase inside one of ``length`` words."""
    return [(i, j) for i, j in combinations(range(length + 1), 2) if j - i < length]


def wanted_parts(levels: list[Level], width: int) -> list[Level]:
    """The parts of all phrases of two and more words, each once."""
    asked: list[list[np.ndarray]] = [[] for _ in levels]
    for phrases, count in spelled(levels):
        for i, j in inner_parts(phrases.shape[1]) if phrases.shape[1] > 1 else []:
            for stop in range(i + 1, j + 1):
                asked[stop - i - 1].append(phrases[count > 0, i:stop])
    out: list[Level] = []
    for rows in filter(None, asked):
        rows = np.unique(np.concatenate(rows), axis=0)
        node = np.zeros(len(rows), dtype=np.int64)
        for depth, (parent, label, _) in enumerate(out):
            node = np.searchsorted(parent * width + label, node * width + rows[:, depth])
        out.append((node, rows[:, -1], np.ones(len(rows), dtype=np.int64)))
    return [level for level in out if len(level[0])]


def prefix(lang: str) -> bytes:
    """What the labels of a language begin with; quoted, because labels hold no blanks."""
    return quote(lang).encode() + BREAK


def lang_and_word(label: bytes) -> tuple[str, bytes]:
    lang, word = label.split(BREAK, 1)
    return unquote(lang.decode()), word


def labelled(lang: str, words: pa.Array) -> pa.Array:
    """Labels of the words of one language."""
    return pc.binary_join_element_wise(pa.scalar(prefix(lang), pa.binary()), words, pa.scalar(b"", pa.binary()))


def split_words(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """The labels in a piece of the texts, and the row of their numbers, where -1 is a break."""
    langs = batch.column(0)
    for lang in pc.unique(langs).to_pylist():
        octets = BREAK.join(batch.column(1).filter(pc.equal(langs, pa.scalar(lang, langs.type))).to_pylist()).translate(FOLD)
        at = 0
        while at < len(octets):
            # Phrases never cross a break, so even a single long text can be cut there.
            end = octets.find(BREAK, at + CHUNK)
            end = len(octets) if end < 0 else end
            piece = pa.array([octets[at:end].replace(BREAK, b" \n ")], pa.large_binary())
            words = pc.split_pattern(piece, b" ").values.cast(pa.binary()).dictionary_encode()
            blank, stop = (pc.index(words.dictionary, pa.scalar(w, pa.binary())).as_py() for w in (b"", BREAK))
            places = words.indices.to_numpy()
            places = places[places != blank]
            yield labelled(lang, words.dictionary), np.where(places == stop, np.int32(-1), places)
            at = end + 1


def shard_counter(bounds: list[tuple[bytes, ...]], longest: int):
    """Count the phrases of a task's texts, one shard after the other, in pieces by range."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[pa.Array, np.ndarray]] = []

        def shard() -> Iterator[pa.RecordBatch]:
            labels, known = merged_labels([names for names, _ in held])
            # A break is -1, so it reads what stands last.
            words = np.concatenate([np.r_[k, -1].astype(np.int32)[np.r_[w, np.int32(-1)]] for k, (_, w) in zip(known, held)])
            held.clear()
            for place, part in cut(labels, count_phrases(words, len(labels), longest), bounds):
                yield rows_of([part.row(place, OWN)])

        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                for names in split_words(batch.slice(at, ROWS)):
                    held.append(names)
                    if sum(len(w) for _, w in held) >= SHARD_WORDS:
                        yield from shard()
        if held:
            yield from shard()

    return run


def rows_of(rows: list[list]) -> pa.RecordBatch:
    kinds = [pa.int32(), pa.int32(), *[pa.binary()] * 5]
    columns = list(zip(*rows)) if rows else [[] for _ in kinds]
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds)], COLUMNS)


def phrase_bounds(texts: DataFrame, longest: int) -> list[tuple[bytes, ...]]:
    """Bounds between ranges of about ``RANGE_BYTES`` of text, from ``SAMPLES`` random phrases for each range."""
    size = F.octet_length("text")
    total = texts.agg(F.sum(size)).first()[0] or 0
    ranges = total // RANGE_BYTES + 1
    if ranges == 1:
        return []

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for lang, text, spot in zip(*[c.to_pylist() for c in batch.columns]):
                text = text.translate(FOLD)
                begin = text.rfind(b" ", 0, int(spot * len(text))) + 1
                words = text[begin:begin + 1000].replace(BREAK, b" ").split()[:longest]
                found.append([prefix(lang) + w for w in words] + [b""] * (longest - len(words)))
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.binary()))], ["phrase"])

    chance = F.rand(5) * F.lit(float(total)) < size * F.lit(float(SAMPLES * ranges))
    rows = texts.where(chance).withColumn("spot", F.rand(6)).mapInArrow(pick, "phrase array<binary>").toArrow()
    phrases = sorted(map(tuple, rows["phrase"].to_pylist()))
    return sorted({phrases[len(phrases) * i // ranges] for i in range(1, ranges)}) if phrases else []


def mine_phrases(docs: DataFrame, least: int = 10, longest: int = LONGEST, cover_percent: int = 50, top: int = 2000,
                 text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``top`` collocations of every language.

    ``lang``, ``rank`` (from 1), ``phrase`` (words joined by blanks), ``a`` (its count),
    ``l`` and ``r`` (the counts of its two parts), ``n`` (all words of the language) and
    ``score``: 1,000,000 a² / (l r), rounded down, for the cut between two parts where it
    is lowest. Only phrases with at least ``least`` occurrences count. A phrase is left
    out when a longer one around it has ``cover_percent`` of its occurrences.
    """
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary").alias("text"))
    bounds = phrase_bounds(texts, longest)

    def add_up(table: pa.Table) -> pa.Table:
        labels, levels = union(Transducer.of_row(table, i) for i in range(table.num_rows))
        sizes: dict[str, int] = {}
        for _, word, count in levels[:1]:
            for name, n in zip(labels.take(pa.array(word)).to_pylist(), count.tolist()):
                lang, _ = lang_and_word(name)
                sizes[lang] = sizes.get(lang, 0) + n
        rows = rows_of([selected(labels, frequent(levels, least)).row(table["range"][0].as_py(), OWN)])
        return (pa.Table.from_batches([rows]).append_column("langs", pa.array([list(sizes)], pa.list_(pa.string())))
                .append_column("sizes", pa.array([list(sizes.values())], pa.list_(pa.int64()))))

    counted = written(texts.mapInArrow(shard_counter(bounds, longest), SCHEMA).groupBy("range").applyInArrow(
        add_up, SCHEMA + ", langs array<string>, sizes array<long>"), "phrase-counts")
    known = counted.where(F.octet_length("labels") > 0).select(*COLUMNS)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                own = Transducer.of_row(batch, i)
                if parts := wanted_parts(own.levels(), own.width):
                    for place, part in cut(own.labels, parts, bounds):
                        yield rows_of([part.row(place, batch["range"][i].as_py())])

    def answer(table: pa.Table) -> pa.Table:
        askers = table["asker"].to_pylist()
        own = Transducer.of_row(table, askers.index(OWN))
        return pa.Table.from_batches([rows_of([own.compose(Transducer.of_row(table, i)).row(asker, ANSWER)
                                               for i, asker in enumerate(askers) if asker != OWN])])

    def judge(table: pa.Table) -> pa.Table:
        kinds = table["asker"].to_pylist()
        own = Transducer.of_row(table, kinds.index(OWN))
        labels, levels = union(Transducer.of_row(table, i) for i, kind in enumerate(kinds) if kind == ANSWER)
        parts = Transducer.build(labels, levels)
        known = pc.index_in(own.labels, labels).fill_null(-1).to_numpy().astype(np.int64)
        names = [lang_and_word(w) for w in own.labels.to_pylist()]
        found = []
        for phrases, count in spelled(own.levels()):
            phrases, count, length = phrases[count > 0], count[count > 0].tolist(), phrases.shape[1]
            if length == 1:
                continue
            inner = {}
            for i in range(length):
                states = np.full(len(phrases), len(parts.begins) - 2)
                for j in range(i + 1, length + (i > 0)):
                    number, states = parts.read(states, known[phrases[:, j - 1]])
                    inner[i, j] = number.tolist()
            for row, (words, a) in enumerate(zip(phrases.tolist(), count)):
                cuts = [(inner[0, k][row], inner[k, length][row]) for k in range(1, length)]
                score, _, left, right = min((1_000_000 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
                spell = lambda i, j: b" ".join(names[w][1] for w in words[i:j]).decode()
                covered = [spell(i, j) for i, j in inner if j - i > 1 and 100 * a >= cover_percent * inner[i, j][row]]
                found.append((names[words[0]][0], spell(0, length), a, left, right, score, covered))
        kinds = [pa.string()] * 2 + [pa.int64()] * 4 + [pa.list_(pa.string())]
        columns = list(zip(*found)) if found else [[] for _ in kinds]
        return pa.table([pa.array(c, kind) for c, kind in zip(columns, kinds)], [c.split()[0] for c in FOUND.split(", ")])

    asked = written(known.mapInArrow(ask, SCHEMA), "asked-phrases")
    answers = written(known.unionByName(asked).groupBy("range").applyInArrow(answer, SCHEMA), "answered-phrases")
    askers = known.join(answers.select("range").distinct(), "range", "left_semi")
    scored = written(askers.unionByName(answers).groupBy("range").applyInArrow(judge, FOUND), "scored-phrases")
    covered = scored.select("lang", F.explode("covered").alias("phrase")).distinct()
    sizes = (counted.select(F.explode(F.arrays_zip("langs", "sizes")).alias("s")).groupBy(F.col("s.langs").alias("lang"))
             .agg(F.sum("s.sizes").alias("n")))
    ranked = lambda rows, *group: rows.withColumn("rank", F.row_number().over(
        Window.partitionBy("lang", *group).orderBy(F.desc("score"), F.desc("a"), "phrase"))).where(F.col("rank") <= top)
    # The first of a language are among the first of its parts, so no task ranks a whole language.
    parts = scored.join(covered, ["lang", "phrase"], "left_anti").withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS)))
    return (ranked(ranked(parts, "part")).join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
