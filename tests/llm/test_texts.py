"""The text operators against brute-force versions, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from fleetlens.llm import (
    bpe, jobs, language_model, license_scan, line_dedup, packing, quality_rules, secret_scan, simhash_dedup, token_files, top_k,
)
from fleetlens.session import run_dir

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, kept string"


def made_up_texts() -> list[str | None]:
    """Random sentences, near and exact copies, odd characters, and empty, null and long texts."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abdeilnorst") for _ in range(rng.randint(2, 7)))
    line = lambda n=12: " ".join(word() for _ in range(n)) + "."
    texts = ["\n".join(line() for _ in range(8)) for _ in range(40)]
    shared = "\n".join(line() for _ in range(4))
    texts += [texts[0], texts[0] + " x", f"{line()}\n{shared}\n{line()}", f"{line()}\n{shared}", None, "", None, " \t\n ", "one", "two words"]
    texts += ["ΑΣ Ünï code İ ß don't it's 42nd <|endoftext|>x<|ENDOFTEXT|> é a\x1cb 　 🙂!!", "a a a a a a", " ".join(word() for _ in range(9000))]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, None, "f", "k") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def texts_of(docs) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_bpe_equals_the_library_and_decodes(docs, empty):
    library = Tokenizer.from_file(VOCABULARY)
    found = {r.doc_id: r for r in bpe.encode_and_decode(docs, VOCABULARY).collect()}
    for i, text in texts_of(docs).items():
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(found[i].ids, "<u4").tolist() == ids
        assert found[i].decoded == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode_and_decode(empty, VOCABULARY).count() == 0


def test_token_files_round_trip(spark, docs, empty):
    library, start = Tokenizer.from_file(VOCABULARY), 0
    path = run_dir(spark, "tokens")
    token_files.write_tokens(docs, path, VOCABULARY)
    found = {r.doc_id: r for r in token_files.read_tokens(spark, path).collect()}
    for i, text in sorted(texts_of(docs).items()):
        ids = [*library.encode(text, add_special_tokens=False).ids, 1]
        assert (found[i].start, found[i].n_tokens, np.frombuffer(found[i].ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    token_files.write_tokens(empty, path := run_dir(spark, "tokens"), VOCABULARY)
    assert token_files.read_tokens(spark, path).count() == 0


@pytest.mark.parametrize("ids", [[], [5], [7] * 1000, [1, 2, 3, 4] * 300, np.random.default_rng(1).integers(0, 30, 5000)])
def test_grammar_gives_any_range_back(ids):
    ids = np.array(ids, dtype="<u2")
    sequence, rules, spans = token_files.compress(ids, 100)
    block = token_files.Block(100, rules.tobytes(), spans.tobytes(), sequence.tobytes())
    for a, b in [(0, len(ids)), (0, 1), (3, 17), (len(ids) // 2, len(ids))]:
        assert block.tokens(a, min(b, len(ids))).tolist() == ids[a:min(b, len(ids))].tolist()
    assert len(ids) < 1000 or len(sequence) < len(ids)


def test_blocks_look_nested_rules_up_in_one_step():
    # Each rule adds one id to the one before it, 3,000 deep.
    rules = np.array([(5, 6), *((99 + i, i % 100) for i in range(1, 3000))], dtype="<u2")
    spans, sequence = np.arange(2, 3002, dtype="<u4"), np.array([7, 3099, 8], dtype="<u2")
    block = token_files.Block(100, rules.tobytes(), spans.tobytes(), sequence.tobytes())
    whole = [7, 5, 6, *(i % 100 for i in range(1, 3000)), 8]
    assert block.tokens(0, 3003).tolist() == whole and block.tokens(1500, 1510).tolist() == whole[1500:1510]
    assert len(block.expanded) == 100 + spans.sum()


def test_near_duplicate_groups_equal_all_pairs(docs, empty):
    marks = simhash_dedup.fingerprints(docs)
    found = marks.join(simhash_dedup.near_groups(marks), "fingerprint").collect()
    group = {r.doc_id: r.doc_id for r in found}
    for _ in group:
        for a in found:
            for b in found:
                if (a.fingerprint ^ b.fingerprint).bit_count() <= 2 or ((a.fingerprint ^ b.fingerprint) & (2**64 - 1)).bit_count() <= 2:
                    group[a.doc_id] = group[b.doc_id] = min(group[a.doc_id], group[b.doc_id])
        if all(group[g] == g for g in group.values()):
            break
    assert {r.doc_id: r.component_id for r in found} == group
    assert len(set(group.values())) < len(group)
    assert simhash_dedup.near_groups(simhash_dedup.fingerprints(empty)).count() == 0


def test_rows_without_an_id_keep_their_fingerprint(spark, tmp_path):
    rows = [(1, "one text"), (None, "one text"), (None, "quite another")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = jobs.near_duplicates(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 0), (1, 1)]
    assert all(r.fingerprint for r in found)


def test_gray_index_finds_every_close_pair():
    rng = np.random.default_rng(5)
    values = np.unique(np.concatenate([base ^ (np.uint64(1) << rng.integers(0, 64, 40, dtype=np.uint64)) for base in rng.integers(0, 2**63, 9, dtype=np.uint64)]))
    values = values[np.argsort(simhash_dedup.gray_rank(values))]
    index, everything = simhash_dedup.GrayIndex(values), np.arange(len(values))
    a, b = index.links(everything, np.zeros_like(everything), np.full_like(everything, len(values)), 2)
    near = np.bitwise_count(values[:, None] ^ values) <= 2
    assert {*zip(a.tolist(), b.tolist())} == {*zip(*(x.tolist() for x in np.nonzero(np.triu(near, 1))))}


def test_chains_of_links_form_one_group(spark):
    values = [0]
    for bit in range(0, 60, 2):
        values.append(values[-1] | 3 << bit)
    marks = spark.createDataFrame([(100 - i, v) for i, v in enumerate(values)], "doc_id long, fingerprint long")
    assert {r.component_id for r in simhash_dedup.near_groups(marks).collect()} == {100 - len(values) + 1}


def test_repeated_passages_go_where_they_come_later(docs, empty):
    removed = {r.doc_id: r.removed for r in line_dedup.repeated_lines(docs).collect()}
    seen, expected = set(), defaultdict(set)
    for i, text in sorted(texts_of(docs).items()):
        lines = [x.strip() for x in text.split("\n")]
        for k in range(len(lines) - 2):
            if (window := tuple(lines[k:k + 3])) in seen:
                expected[i] |= {k, k + 1, k + 2}
            seen.add(window)
    assert removed == {i: sorted(x) for i, x in expected.items()} and removed
    cleaned = line_dedup.remove_lines(docs, line_dedup.repeated_lines(docs))
    assert cleaned.columns == docs.columns
    for r in cleaned.collect():
        lines = (texts_of(docs)[r.doc_id]).split("\n")
        assert (r.text or "") == "\n".join(x for k, x in enumerate(lines) if k not in removed.get(r.doc_id, []))
    assert line_dedup.remove_lines(empty, line_dedup.repeated_lines(empty)).count() == 0


def test_repeated_passages_within_a_line_go_too(spark):
    # Made-up sentences of eight words.
    sentence = lambda name: " ".join(f"{name}{i}" for i in range(8)) + "."
    passage = " ".join(map(sentence, "abcdefg"))
    rows = [(1, f"{sentence('k')} {passage} {sentence('l')}"), (2, f"Title\n{sentence('m')} {passage} {sentence('n')}\nEnd"),
            (3, passage), (4, "No. No. No. Yes."), (5, "No. No. No. Yes."), (6, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    cleaned = {r.doc_id: r.text for r in line_dedup.remove_lines(docs, line_dedup.repeated_lines(docs)).collect()}
    assert cleaned == dict(rows) | {2: f"Title\n{sentence('m')} {sentence('n')}\nEnd", 3: ""}


def plain_windows(text: str) -> list[tuple[int, int, tuple]]:
    """First and last part and the content of every three lines and of every shortest run of ``PASSAGE`` characters."""
    parts = [(n, s) for n, line in enumerate(text.split("\n")) for s in (
        re.split(r"(?<=[.!?])(?=\s)|(?<=[。！？])(?=\S)", line) if len(line) > line_dedup.PASSAGE else [line])]
    lines, out = [x.strip() for x in text.split("\n")], []
    for i in range(len(lines) - 2):
        if any(lines[i:i + 3]):
            own = [k for k, (n, _) in enumerate(parts) if i <= n < i + 3]
            out.append((own[0], own[-1], ("lines", *lines[i:i + 3])))
    full = [(k, s.strip()) for k, (_, s) in enumerate(parts) if s.strip()]
    for i in range(len(full)):
        for j in range(i + 1, len(full) + 1):
            if sum(len(s) for _, s in full[i:j]) >= line_dedup.PASSAGE:
                out.append((full[i][0], full[j - 1][0], ("run", *[s for _, s in full[i:j]])))
                break
    return out


def test_repeated_runs_equal_a_plain_search(spark):
    """Made-up texts from a few short and long sentences, some wide, on lines of any length."""
    rng = random.Random(8)
    known = [" ".join(rng.choices(["ash", "birch", "elm", "3.14", "yew"], k=rng.randint(1, 40))) + rng.choice(".!?") for _ in range(25)]
    known += ["東京は晴れ。", "寒い！", ""]
    texts = ["".join(rng.choice(known) + rng.choice([" ", "  ", "\n", ""]) for _ in range(rng.randint(0, 30))) for _ in range(60)]
    first, expected = {}, defaultdict(set)
    found = [(i, window) for i, text in enumerate(texts) for window in plain_windows(text)]
    for i, (at, _, content) in found:
        first[content] = min(first.get(content, (i, at)), (i, at))
    for i, (at, last, content) in found:
        if first[content] != (i, at):
            expected[i] |= {*range(at, last + 1)}
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").repartition(3)
    assert {r.doc_id: r.removed for r in line_dedup.repeated_lines(docs).collect()} == {i: sorted(x) for i, x in expected.items()}
    assert len(expected) > 20


def test_runs_of_many_short_parts_are_found(spark):
    """Made-up sentences, so short that a run takes more than 16, between others; and one run that the text's end cuts off."""
    passage = " ".join(f"{chr(97 + i % 26)}{i}." for i in range(60))
    rows = [(1, f"Ash one. {passage} Elm."), (2, f"Birch two. {passage} Yew."), (3, passage[:140]), (4, passage[:140])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert len(plain_windows(passage)) > 10 and all(last - at > 16 for at, last, _ in plain_windows(passage))
    assert {r.doc_id: r.removed for r in line_dedup.repeated_lines(docs).collect()} == {2: [*range(1, 61)]}


def test_sequences_hold_whole_texts_and_no_conflict(docs, empty):
    pieces, source, words = packing.pack_documents(docs, capacity=256).collect(), {r.doc_id: r.source for r in docs.collect()}, Counter()
    bins = defaultdict(list)
    for p in pieces:
        bins[p.bin_id].append(p)
        words[p.doc_id] += p.n_words
    assert words == Counter({i: n for i, t in texts_of(docs).items() if (n := len(t.encode().split()))})
    texts = texts_of(docs)
    for held in bins.values():
        assert sum(p.n_words for p in held) <= 256
        assert len({source[p.doc_id] for p in held}) == len(held) == len({texts[p.doc_id] for p in held})
    assert packing.pack_documents(empty).count() == 0


def test_packing_keeps_large_ids_beside_a_missing_one(spark):
    # Made-up ids that a floating-point number cannot hold.
    ids = [9007199254740993, 9007199254740995, None, -1]
    docs = spark.createDataFrame([(i, f"text {n}", f"s{n}") for n, i in enumerate(ids)], "doc_id long, text string, source string")
    assert {r.doc_id for r in packing.pack_documents(docs).collect()} == {*ids}


def test_near_copies_from_different_sources_are_packed_apart(spark, tmp_path):
    # Made-up texts: one of 300 words with another last word in each copy, and unrelated ones.
    text = " ".join(f"word{i}" for i in range(300))
    rows = [(i if i else None, f"{text} end{i}", f"s{i}") for i in range(5)] + [(9, "something else", "s9")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    marks = [simhash_dedup.fingerprint(t) for _, t, _ in rows[:5]]
    assert all((marks[0] ^ m).bit_count() <= simhash_dedup.MAX_BITS for m in marks)
    bins = Counter(r.bin_id for r in jobs.packed_sequences(spark, str(tmp_path)).where("n_words > 2").collect())
    assert len(bins) == 5


def test_best_fit_takes_the_tightest_compatible_bin():
    assert packing.pack([7, 6, 3, 3], [0, 1, 0, 2], [-1, -1, -1, -1], 10) == [0, 1, 1, 0]
    assert packing.pack([7, 6, 3], [0, 1, 2], [5, -1, 5], 10) == [0, 1, 1]


def test_top_k_equals_all_products(spark):
    rng = random.Random(2)
    rows = [(i, [rng.randint(-9, 9) for _ in range(rng.choice([3, 6]))]) for i in range(300)] + [(300 + i, [1, 1, 1]) for i in range(9)] + [(400, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>").repartition(5)
    found = top_k.top_k(vectors.where("vec_id % 10 = 0"), vectors, k=5).collect()
    expected = set()
    for q, a in rows:
        if q % 10 == 0:
            best = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in rows if i != q)[:5]
            expected |= {(q, n, i, -s) for n, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in found} == expected
    assert top_k.top_k(vectors.limit(0), vectors).count() == 0 == top_k.top_k(vectors, vectors.limit(0)).count()


def test_vectors_with_odd_components_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = spark.createDataFrame([([1.0],), ([nan],), ([None],), ([inf],), ([-inf],), (None,)], "v array<float>")
    assert rows.where(top_k.usable(F.col("v"))).count() == 1


def test_language_model_equals_plain_counts(docs, empty):
    learn = F.col("doc_id") % 4 != 1
    found = {r.doc_id: r for r in language_model.score_texts(docs, learn).collect()}
    texts = {i: [*t.encode().lower().split(), b""] for i, t in texts_of(docs).items()}
    single, pairs, before = Counter(), Counter(), Counter()
    contexts = lambda t: [b"", *t[:-1]]
    for i, t in texts.items():
        if i % 4 != 1:
            single.update(t)
            pairs.update(zip(contexts(t), t))
            before.update(contexts(t))
    size, mix = sum(single.values()) + len(single) + 1, language_model.MIX
    for i, t in texts.items():
        base = np.log10([(single[w] + 1) / size for w in t])
        score = sum(np.log10(mix * pairs[c, w] / before[c] + (1 - mix) * (single[w] + 1) / size) if before[c]
                    else np.log10((single[w] + 1) / size) for c, w in zip(contexts(t), t))
        assert (found[i].n_tokens, found[i].n_known) == (len(t), sum(single[w] > 0 for w in t))
        assert found[i].base_score == pytest.approx(base.sum())
        assert found[i].score == pytest.approx(score, rel=1e-3)
    assert language_model.score_texts(empty, learn).count() == 0


def test_unrelated_contexts_are_counted_apart(spark):
    # Two made-up words whose hashes end in the same 20 bits.
    seen = {}
    for word in (f"w{i}" for i in range(10_000)):
        if (other := seen.setdefault(xxhash.xxh64_intdigest(word.encode()) % 2**20, word)) != word:
            break
    rows = [(0, f"{word} left"), (1, f"{other} right"), (2, f"{word} right"), (3, f"{other} left")]
    rows += [(i, f"{word} left") for i in range(4, 24)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.score for r in language_model.score_texts(docs, ~F.col("doc_id").isin(2, 3)).collect()}
    size, mix = 22 * 3 + 5 + 1, language_model.MIX
    own = lambda n: (1 - mix) * (n + 1) / size
    # Documents 2 and 3 are held out: only "left" was seen after ``word`` and only "right" after ``other``.
    assert found[2] == pytest.approx(np.log10([mix * 21 / 22 + own(21), own(1), mix + own(22)]).sum(), abs=3e-3)
    assert found[3] == pytest.approx(np.log10([mix / 22 + own(1), own(21), mix + own(22)]).sum(), abs=3e-3)


def test_elias_fano_gives_values_back():
    for values in ([], [0], [0, 0, 5, 5, 9], [2**63, 2**64 - 1], range(0, 10**6, 997)):
        assert language_model.EliasFano(np.array(values, dtype=np.uint64)).values().tolist() == [*values]


def test_binomial_tail_is_exact(spark):
    from math import comb

    rows = [(k, n) for n in (1, 10, 300) for k in (0, 1, 5, 14) if k < n * 0.05]
    df = spark.createDataFrame(rows, "k long, n long")
    for r in df.withColumn("p", quality_rules.binomial_tail(F.col("k"), F.col("n"), 0.05)).collect():
        assert r.p == pytest.approx(sum(comb(r.n, i) * 0.05**i * 0.95**(r.n - i) for i in range(r.k + 1)))


def test_learned_cutoffs_reject_few_good_documents(spark, empty):
    rng = random.Random(4)
    rows = []
    for i in range(8000):
        good = i % 10 > 0
        rows.append((i, "en", 100, 500, int(rng.expovariate(1 if good else 0.05)), 0, 0, 0, int(good)))
    names = "doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_shouts long, n_dup_lines long, n_repeat_words long, quality int"
    table = spark.createDataFrame(rows, names)
    cutoffs = quality_rules.learn_cutoffs(table.drop("quality"), table.where("doc_id % 3 = 0").select("doc_id", "quality"))
    held = quality_rules.judge(table.where("doc_id % 3 > 0"), cutoffs)
    rejected = {r.quality: r.share for r in held.groupBy("quality").agg(F.avg((~F.col("kept")).cast("int")).alias("share")).collect()}
    assert rejected[1] <= 0.05 and rejected[0] > 0.5
    few = table.where("doc_id < 100").select("doc_id", "quality")  # about 45 good ones to test with, where 59 are needed
    assert quality_rules.learn_cutoffs(table.drop("quality"), few).count() == 0
    measured = quality_rules.measure_text(empty)
    assert quality_rules.judge(measured, quality_rules.learn_cutoffs(measured, table.select("doc_id", "quality"))).count() == 0


def test_text_measures_equal_plain_counts(docs):
    for r in quality_rules.measure_text(docs).collect():
        words = [w.decode() for w in (r.text or "").encode().split()]
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + j for i in range(len(words) - 2) for j in range(3) if windows[tuple(words[i:i + 3])] > 1}
        lines = [x for x in (r.text or "").split("\n") if x.encode().split()]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (
            len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)))


def test_licenses_are_found_whole_and_nearly_whole(spark, docs, empty):
    gpl = license_scan.NOTICES["GPL-text"]
    rows = [(1, f"Some words. {license_scan.NOTICES['MIT']} More."), (2, "x " * 77 + gpl.replace("Free Software", "Free Good")),
            (3, gpl[:60]), (4, None), (5, license_scan.NOTICES["Apache-2.0"].upper()), (6, f"{gpl} {gpl}")]
    found = license_scan.find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), license_scan.notices(spark)).collect()
    assert {(r.doc_id, r.license, r.first_word) for r in found} == {
        (1, "MIT", 2), (5, "Apache-2.0", 0), (2, "GPL-text", 77), (6, "GPL-text", 0),
        (6, "GPL-text", 1 + len(gpl.split()))}  # "and/or" is two words
    assert license_scan.find_licenses(docs, license_scan.notices(spark)).count() == 0
    assert license_scan.find_licenses(empty, license_scan.notices(spark)).count() == 0


def test_licenses_and_versions_are_told_apart(spark):
    gnu = "you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation"
    cases = [("Licensed under the MIT License", {"MIT"}), ("This work is licensed under the GNU General Public License, version 2.", {"GPL-2.0"}),
             ("This code is under the GNU General Public License v3.0", {"GPL-3.0"}), ("Shared under CC BY-SA 4.0.", {"CC-BY-SA-4.0"}),
             ("Licensed under a Creative Commons Attribution 4.0 International License", {"CC-BY-4.0"}),
             ("Licensed under CC BY-NC 4.0.", {"CC-BY-NC-4.0"}), ("under the Mozilla Public License, version 2.0", {"MPL-2.0"}),
             (f"This program is free software: {gnu.format('Affero General Public License')}, either version 3 of the License, "
              "or (at your option) any later version.", {"AGPL-3.0-text"}),
             (f"This library is free software; {gnu.format('Lesser General Public License')}; either version 2.1 of the License, "
              "or (at your option) any later version.", {"LGPL-2.1-text"})]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    found = defaultdict(list)
    for r in license_scan.find_licenses(docs, license_scan.notices(spark)).collect():
        found[r.doc_id].append(r.license)
    assert found == {i: [*names] for i, (_, names) in enumerate(cases)}


def made_up_secret(i: int) -> str:
    return hashlib.sha1(str(i).encode()).hexdigest()


def test_forest_tells_secrets_from_long_words(spark, docs, empty):
    # The credentials are made up for the test.
    rows = [(i, f'some text token = "{made_up_secret(i)}" and more of it') for i in range(40)]
    rows += [(100 + i, f"look at incomprehensibilities{'abcdefgh'[i % 8]} and 40418949746{i:05d} here") for i in range(40)] + [(999, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = secret_scan.scan(table)
    assert {(r.doc_id, r.candidate) for r in found.collect()} == {(i, made_up_secret(i)) for i in range(40)}
    masked = {r.doc_id: r.text for r in secret_scan.mask_secrets(table, found).collect()}
    assert masked[3] == 'some text token = "[secret]" and more of it' and masked[100] == rows[40][1] and masked[999] is None
    assert secret_scan.scan(docs).count() == 0 == secret_scan.scan(empty).count()


def test_short_passwords_are_found_and_masked(spark):
    # The credentials are made up for the test.
    rows = [(i, f'some text token = "{made_up_secret(i)}" and more of it') for i in range(20)]
    rows += [(100 + i, f"look at incomprehensibilities{'abcdefgh'[i % 8]} and 40418949746{i:05d} here") for i in range(20)]
    short = {200: 'password = "Tr0ub4dor3"', 201: 'set password="x!9$Kd#2&pq" now, not x!9$Kd#2&pqr', 202: "{'pwd': 'a1'} and a12"}
    table = spark.createDataFrame(rows + [(200 + i, short[200 + i % 3] if i < 3 else f'password = "Qx{i}rt{i}"') for i in range(30)],
                                  "doc_id long, text string")
    found = secret_scan.scan(table)
    masked = {r.doc_id: r.text for r in secret_scan.mask_secrets(table, found).collect()}
    assert [masked[i] for i in short] == ['password = "[secret]"', 'set password="[secret]" now, not x!9$Kd#2&pqr', "{'pwd': '[secret]'} and a12"]
    assert masked[100] == rows[20][1]


def test_pipeline_keeps_document_columns_and_clean_documents(spark, docs, tmp_path):
    docs.drop("fingerprint", "kept").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    table = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        table = stage(spark, table, str(tmp_path))
        assert table.columns == docs.columns
    kept = {r.doc_id for r in table.select("doc_id").collect()}
    assert {*range(40)} <= kept and 49 not in kept
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").collect()} >= {*range(40)}


def test_words_encode_as_whole_texts_do():
    # Made-up texts: capitals that lower-case to several characters, marks, digits and runs of symbols.
    tokenizer = Tokenizer.from_file(VOCABULARY)
    known = token_files.WordIds(tokenizer)
    for text in ("İ, İ' x", "Ünder$$$ é,. é!", "it's 'twas a-b 42.", "中… 中…, ǅ² σς.", ""):
        ids = np.frombuffer(known.text(text.encode()), dtype="<u2").tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids


def test_texts_are_encoded_together_as_each_by_itself(monkeypatch):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    known = token_files.WordIds(tokenizer)
    monkeypatch.setattr(token_files, "REMEMBERED", 50)
    # Made-up texts; some letters have an accent that joins them only in lower case.
    texts = [*made_up_texts(), "H\u0331a T\u0308 o\u0308l \u00d6L", "oak, oak. oak <|endoftext|> OAK", "\u1e96 \u2026. x\u2026."]
    for _ in range(2):
        found = known.texts(pa.array([t if t is None else t.encode() for t in texts], pa.binary()))
        assert [np.frombuffer(ids, "<u2").tolist() for ids in found] == [
            tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    # Symbols after a word do not make it another word to remember.
    known = token_files.WordIds(tokenizer)
    known.text(b"oak oak, oak. (oak)")
    assert {b"oak", b",", b"."} <= known.keys() and b"oak," not in known


def test_words_are_remembered_beside_their_vocabulary():
    with open(VOCABULARY, encoding="utf-8") as file:
        shared = {"vocabulary": file.read()}
    ids = token_files.known_words(shared).text(b"ash birch")
    assert {b"ash", b"birch"} <= token_files.known_words(shared).keys()
    assert token_files.known_words(shared).text(b"birch ash") != ids
