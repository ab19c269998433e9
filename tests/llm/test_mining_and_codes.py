"""Collocations, packing along a curve and vector codes against plain versions, on rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from fleetlens.llm import curve_packing, phrases, vector_codes

BYTE_VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
DOCS = "doc_id long, text string, lang string, phrase string, ids string, range string"


@pytest.fixture(scope="module")
def docs(spark):
    """Texts of few words, so that phrases repeat; every third word is the same. With null, empty, repeated and long rows."""
    rng = random.Random(5)
    words = ["a", "b", "É", "Cc", "d\x00", "日本", "it's", "x-y", "e"]
    text = lambda n: "".join(rng.choice(words if i % 3 else ["the"]) + rng.choice([" ", " ", " ", "\t", "  ", ". ", ",", "\n"]) for i in range(n))
    rows = [(i, text(rng.randint(0, 90)), rng.choice(["en", "en", "de", None]), "p", "i", None) for i in range(150)]
    rows += [(7, rows[7][1], "en", "p", "i", "r"), (7, rows[7][1], "en", "p", "i", "r"), (None, "the the the", None, None, None, None)]
    rows += [(900, None, "en", None, None, None), (901, "", "fr", None, None, None), (902, " \t\n.", "fr", None, None, None),
             (903, text(20_000), "en", None, None, None), (904, "<|endoftext|> a \n\n  b\x1c", "und", None, None, None)]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


def plain_phrases(rows, least, cover, top):
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts, sizes, out = defaultdict(Counter), Counter(), []
    for row in rows:
        for piece in re.split("[.,;:!?\n-\r]", (row.text or "").translate(fold)):
            words = re.findall("[^ \t]+", piece)
            sizes[row.lang or "und"] += len(words)
            counts[row.lang or "und"].update(tuple(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    for lang, known in counts.items():
        often = {p: a for p, a in known.items() if len(p) > 1 and a >= least}
        covered = {q for p, a in often.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= cover * known[q]}
        found = []
        for p in often.keys() - covered:
            score, k = min((10**6 * often[p]**2 // (known[p[:k]] * known[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -often[p], " ".join(p).encode(), known[p[:k]], known[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, sizes[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top])]
    return sorted(out)


@pytest.mark.parametrize("sizes", [None, (3000, 700, 200)])
def test_phrases_equal_a_plain_count(docs, monkeypatch, sizes):
    """Also with many small shards and ranges, whose bounds then lie inside the phrases of the frequent word."""
    for name, value in zip(("RANGE_BYTES", "SHARD_WORDS", "CHUNK"), sizes or ()):
        monkeypatch.setattr(phrases, name, value)
    found = phrases.mine_phrases(docs, least=4, top=150).collect()
    assert sorted(map(tuple, found)) == plain_phrases(docs.collect(), 4, 50, 150)
    assert len(found) > 200


def test_phrases_of_an_empty_table(docs):
    assert phrases.mine_phrases(docs.limit(0)).count() == 0


def test_equal_states_are_stored_once():
    words = np.array([0, 2, 3, -1, 1, 2, 3, -1, 0, 2, -1])
    levels = phrases.count_phrases(words, 4, 3)
    found = phrases.Transducer.build(pa.array([b"a", b"b", b"c", b"d"]), levels)
    assert all((x == y).all() for own, back in zip(levels, found.levels()) for x, y in zip(own, back))
    # "a c" occurs twice and "b c" once, but what may follow is the same.
    assert len(found.label) < sum(len(level[0]) for level in levels)


def test_stored_counts_take_few_bytes():
    words = np.tile([0, 1, 2, -1], 300)
    built = phrases.Transducer.build(pa.array([b"a", b"b", b"c"]), phrases.count_phrases(words, 3, 3))
    row = phrases.rows_of([built.row(0, phrases.OWN)])
    back = phrases.Transducer.of_row(row, 0)
    assert all((getattr(built, name) == getattr(back, name)).all() for name in phrases.ARCS)
    assert [len(row[name][0].as_py()) // len(built.label) for name in ("label", "count", "target")] == [1, 2, 1]


def test_cutting_searches_levels_in_their_own_type(monkeypatch):
    """Otherwise every search converts a whole level, and cutting costs shards times ranges."""
    levels = phrases.count_phrases(np.tile([0, 1, 2, -1], 5), 3, 3)
    kinds, search = [], np.searchsorted
    monkeypatch.setattr(phrases, "selected", lambda labels, part: part)
    monkeypatch.setattr(np, "searchsorted", lambda a, v: kinds.append((a.dtype, np.asarray(v).dtype)) or search(a, v))
    assert len(list(phrases.cut(pa.array([b"a", b"b", b"c"]), levels, [(b"a", b"b", b"c"), (b"b", b"c", b"")]))) == 3
    assert set(kinds) == {(np.dtype(np.int32), np.dtype(np.int32))}


def test_stored_labels_are_one_text():
    built = phrases.Transducer.build(pa.array([b"en\na", b"en\nb\x1c"]), phrases.count_phrases(np.array([0, 1]), 2, 3))
    row = phrases.rows_of([built.row(0, phrases.OWN)])
    assert row["labels"][0].as_py() == b"en\na en\nb\x1c"
    assert phrases.Transducer.of_row(row, 0).labels.equals(built.labels)
    none = phrases.rows_of([phrases.Transducer.build(built.labels[:0], []).row(0, phrases.OWN)])
    assert len(phrases.Transducer.of_row(none, 0).labels) == 0


def test_names_of_languages_may_hold_blanks_and_breaks(spark):
    # Made-up names: each is a language of its own.
    langs = ["en us", "en", "us", "a\nb", "a%0Ab", "", "日本 語"]
    found = phrases.mine_phrases(spark.createDataFrame([(lang, "x y. " * 10) for lang in langs], "lang string, text string"))
    assert {(r.lang, r.phrase, r.a, r.n) for r in found.collect()} == {(lang, "x y", 10, 20) for lang in langs}


def test_hilbert_curve_takes_single_steps():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = curve_packing.hilbert_keys(cells, bits=3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[keys.argsort()], axis=0)).sum(axis=1) == 1).all()


def test_sequences_are_full_and_hold_every_token_once(docs):
    library = Tokenizer.from_file(BYTE_VOCABULARY)
    pieces = curve_packing.pack_along_curve(docs, BYTE_VOCABULARY, capacity=512).toPandas()
    held = defaultdict(list)
    for row in sorted(pieces.itertuples(), key=lambda p: (p.sequence_id, p.offset)):
        assert row.offset == sum(len(i) for i in held[row.sequence_id]) and row.length == len(row.ids) // 2
        held[row.sequence_id].append(np.frombuffer(row.ids, "<u2"))
    lengths = [sum(map(len, held[s])) for s in range(len(held))]
    short = [n for n in lengths if n != 512]
    assert lengths[-len(short):] == short == sorted(set(short), reverse=True) and all(n & (n - 1) == 0 for n in short)
    whole = defaultdict(bytes)
    unique = pieces[pieces.doc_id.notna() & (pieces.doc_id != 7)].sort_values(["doc_id", "start"])
    for row in unique.itertuples():
        assert row.start == len(whole[row.doc_id]) // 2
        whole[row.doc_id] += row.ids
    texts = {r.doc_id: r.text or "" for r in docs.collect() if r.doc_id not in (None, 7)}
    assert {i: np.frombuffer(o, "<u2").tolist() for i, o in whole.items()} == {
        i: library.encode(t, add_special_tokens=False).ids + [1] for i, t in texts.items()}
    assert pieces[pieces.doc_id == 7].length.sum() == 3 * pieces[pieces.doc_id == 7].doc_tokens.iloc[0]
    assert curve_packing.pack_along_curve(docs.limit(0), BYTE_VOCABULARY).count() == 0


def test_neighbours_on_the_curve_are_alike(spark):
    """Texts over two separate sets of words, shuffled: most neighbours on the curve use the same set."""
    rng = random.Random(2)
    themes = [[f"{start}{i}" for i in range(40)] for start in ("north", "quick")]
    rows = [(i, " ".join(rng.choices(themes[i % 2], k=80))) for i in range(200)]
    order = curve_packing.pack_along_curve(spark.createDataFrame(rows, "doc_id long, text string"), BYTE_VOCABULARY)
    ids = [r.doc_id for r in order.orderBy("sequence_id", "offset").collect() if r.start == 0]
    assert sum(a % 2 == b % 2 for a, b in zip(ids, ids[1:])) > 150


def plain_codes(vectors, parts, entries, rounds):
    points = vectors.reshape(len(vectors), parts, -1)
    books = points[:entries].copy()
    for turn in range(rounds + 1):
        distance = ((points[:, None] - books[None]) ** 2).sum(axis=3)
        found = distance.argmin(axis=1)
        for p in range(parts if turn < rounds else 0):
            for e in set(found[:, p].tolist()):
                mine = points[found[:, p] == e, p]
                books[e, p] = mine.sum(axis=0) // len(mine)
    return found, distance.min(axis=1).sum(axis=1), books.transpose(1, 0, 2)


def test_vector_codes_equal_plain_assignment(spark):
    """Small components give many ties; a third of the rows are equal; some vectors are shorter."""
    vectors = np.random.default_rng(4).integers(-3, 4, (300, 32))
    vectors[::3] = vectors[0]
    vectors[5, 20:] = 0
    rows = [(i, v.tolist()[:20] if i == 5 else v.tolist(), "old", None) for i, v in enumerate(vectors)]
    frame = spark.createDataFrame([*rows, (1000, None, "old", 1)], "vec_id long, vector array<long>, code string, label int").repartition(5)
    coded, books = vector_codes.compress_vectors(frame, entries=20)
    codes, errors, expected = plain_codes(vectors, 16, 20, 2)
    assert (books == expected).all()
    assert {r.vec_id: (r.code, r.error) for r in coded.collect()} == {
        i: (bytes(c.tolist()).hex(), e) for i, (c, e) in enumerate(zip(codes, errors.tolist()))}


def test_vector_codes_of_few_and_no_rows(spark):
    few = spark.createDataFrame([(1, [5, -5]), (1, [5, -5]), (None, [])], "vec_id long, vector array<long>")
    coded, books = vector_codes.compress_vectors(few)
    assert books.shape == (16, 3, 1) and [r.error for r in coded.collect()] == [0, 0, 0]
    coded, books = vector_codes.compress_vectors(few.limit(0))
    assert coded.count() == 0 and books.size == 0
