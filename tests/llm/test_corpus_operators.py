"""Corpus operators against brute force, on small made-up texts with nulls, repeats and odd white space."""

from __future__ import annotations

import os
import re
from collections import defaultdict

import numpy as np
import pytest

from churnlens.llm import benchmark_overlap, digest_index, languages, license_scan, line_alignment
from churnlens.llm import repeated_passages, sampled_segmentations, similar_documents, token_counts, url_rules
from churnlens.llm.license_notices import license_wordings
from churnlens.llm.sketches import pack, unpack
from churnlens.llm.vocabulary import default_model, read_vocabulary
from churnlens.sources import new_work_dir

WORDS = [f"w{i}" for i in range(400)]


def made_up_texts() -> list[tuple[int | None, str | None]]:
    """Random texts, copies with small edits, shared passages and odd rows; all invented."""
    rng = np.random.default_rng(5)
    base = [" ".join(rng.choice(WORDS, 60)) for _ in range(12)]
    texts = [*base, base[0], base[0].replace(" ", "\n", 3), base[1] + " end", base[2].upper(), "new " + " ".join(base[3].split()[10:40]) + " tail"]
    texts += [None, "", " \t ", "one", "One", "two words", "x" * 5000, base[4] + "  " + base[5], "naïve Ünïcode " * 9]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en", 1) for i, t in made_up_texts()], "doc_id long, text string, lang string, chunk int")


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_gaps_round_trip():
    cells = np.array([0, 1, 65534, 65535, 65536, 300000, 300001, 10_000_000])
    assert unpack(pack(cells)).tolist() == cells.tolist()
    assert unpack(pack(cells[:0])).tolist() == []


def test_repeated_passages_match_brute_force(docs):
    size, first = 5, {}
    for i, text in made_up_texts():
        words = split(text)
        for k in range(len(words) - size + 1):
            first.setdefault(tuple(words[k : k + size]), i)
    found = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(docs, size, chunk_bytes=3000, windows_per_shard=200).collect()}
    for i, text in made_up_texts():
        words = split(text)
        gone = {j for k in range(len(words) - size + 1) if first[tuple(words[k : k + size])] < i for j in range(k, k + size)}
        assert (found[i].n_words, found[i].n_removed) == (len(words), len(gone))
        assert found[i].kept_text == " ".join(w for j, w in enumerate(words) if j not in gone)


@pytest.mark.parametrize("tile_docs", [1000, 2])
def test_similar_documents_match_brute_force(docs, tile_docs):
    sets = {}
    for i, text in made_up_texts():
        words = split(text and text.replace("W", "w").replace("O", "o"))
        sets[i] = {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if v == old else v for k, v in group.items()}
    found = similar_documents.similar_documents(docs, chunk_bytes=3000, shingles_per_shard=200, tile_docs=tile_docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}


def test_digest_index_keeps_first_copies_over_several_loads(spark, docs):
    path = new_work_dir(spark, "digests")
    index = digest_index.open_index(spark, path.rsplit("/", 1)[1].replace("-", "_"), path, buckets=4)
    early, late = docs.where("doc_id % 2 = 1"), docs.where("doc_id % 2 = 0")
    first = {r.doc_id: r.keep_id for r in digest_index.add_documents(early, index, 4).collect()}
    for _ in range(2):  # the same rows again change nothing
        second = {r.doc_id: r.keep_id for r in digest_index.add_documents(late, index, 4).collect()}
        texts = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in made_up_texts()}
        known = {}
        for i in [*sorted(first), *sorted(second)]:
            known.setdefault(texts[i], i)
        assert first | second == {i: known[texts[i]] for i in texts}
    assert spark.table(index).count() == len(set(texts.values()))


def test_benchmark_overlap_counts_covered_words_and_short_items(spark, docs):
    texts = dict(made_up_texts())
    items = [(1, " ".join(texts[6].split()[5:25])), (2, "ONE!"), (3, None), (4, "absent words only"), (None, "two words")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r for r in benchmark_overlap.benchmark_overlap(docs, benchmark).collect()}
    assert len(found) == len(texts)
    assert (found[6].n_words, found[6].n_hit, found[6].items, found[6].contaminated) == (60, 20, ["1"], True)
    ids = {i: (found[i].n_hit, found[i].items) for i, t in texts.items() if t in ("one", "One", "two words", None)}
    assert sorted(ids.values()) == [(0, []), (1, ["2"]), (1, ["2"]), (2, [])]
    empty = benchmark_overlap.benchmark_overlap(docs, benchmark.limit(0)).collect()
    assert {r.n_hit for r in empty} == {0}


@pytest.mark.parametrize("limit", [64 << 20, 0])
def test_benchmark_overlap_equals_brute_force(spark, limit):
    """With and without broadcasts, on made-up texts of few words, a text of 1 MB and repeated rows."""
    rng = np.random.default_rng(8)
    texts = [" ".join(rng.choice(WORDS[:6], n)) for n in (0, 1, 2, 5, 12, 13, 14, 40, 300)] + [" ".join(rng.choice(WORDS, 220_000))]
    items = [" ".join(texts[8].split()[50:70]), " ".join(texts[9].split()[-15:]), "w1 w2", "W3 w3 w3", " ".join(texts[7].split()[:13])]
    docs = spark.createDataFrame([*enumerate(texts), (8, texts[8]), (50, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(str(i), t) for i, t in enumerate(items)], "item_id string, text string")
    wanted = {}
    for i, t in enumerate(items):
        words = t.lower().split()
        for a in range(max(1, len(words) - 12)):
            wanted.setdefault(tuple(words[a : a + 13]), set()).add(str(i))
    found = benchmark_overlap.benchmark_overlap(docs, benchmark, broadcast_bytes=limit).collect()
    assert len(found) == len(texts) + 1
    for r in found:
        words, hit, held = (texts[r.doc_id] if r.doc_id < 50 else "").split(), set(), set()
        for n in {len(w) for w in wanted}:
            for a in range(len(words) - n + 1):
                if tuple(words[a : a + n]) in wanted:
                    hit |= set(range(a, a + n))
                    held |= wanted[tuple(words[a : a + n])]
        assert (r.n_words, r.n_hit, r.items) == (len(words), len(hit), sorted(held))


def test_longest_url_rule_wins_for_subdomains(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("a.com", "/x", "block"), ("a.com", "/x", "allow")], "host string, path string, verdict string")
    urls = ["http://B.A.com/xyz?q", "http://a.com/y", "http://aa.com", None, "a.com/x", "http://ba.com/x#f", "http://B.A.com/xyz?q"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect()}
    assert found[0] == found[6] == ("b.a.com", "/xyz", "a.com/x", "block")
    assert found[1] == ("a.com", "/y", "com/", "allow") and found[2] == ("aa.com", "", None, "allow")
    assert found[3] == found[4] == ("", "", None, "allow") and found[5][2] == "com/"


def test_aligned_blocks_leave_the_later_document(spark):
    block = [f"line number {i} of a longer shared passage" for i in range(5)]
    texts = ["\n".join(["start", *block, "end"]), "\n".join(["other", *block[:3], "between", *block[3:]]), block[0], None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.n_removed, r.kept_text) for r in line_alignment.remove_aligned_blocks(rows, min_chars=100).collect()}
    assert found == {0: (0, texts[0]), 1: (3, "\n".join(["other", "between", *block[3:]])), 2: (0, block[0]), 3: (0, None), 4: (0, "")}
    assert line_alignment.patience_matches([1, 2, 3, 4], [2, 9, 4, 1]) == [(1, 0), (3, 2)]


def test_every_shared_block_is_removed(spark):
    """Lines keep one order in all documents here, so an alignment can match all that two of them share."""
    rng = np.random.default_rng(6)
    pool = [f"line {i} " + "x" * int(rng.integers(1, 60)) for i in range(120)]
    texts = [[2], [3], [2, 3, 70], [1, 2, 3]]  # lines 2 and 3 first occur apart, then together
    texts += [[i for a in sorted(rng.choice(12, 5, replace=False)) for i in range(10 * a + rng.integers(0, 5), 10 * a + rng.integers(5, 10))] for _ in range(60)]
    rows = spark.createDataFrame([(n, "\n".join(pool[i] for i in t)) for n, t in enumerate(texts)], "doc_id long, text string")
    least = len(pool[2]) + len(pool[3])
    found = {r.doc_id: (r.n_removed, r.kept_text) for r in line_alignment.remove_aligned_blocks(rows, min_chars=least).collect()}
    for n, own in enumerate(texts):
        gone = set()
        for earlier in texts[:n]:
            after, block = dict(zip(earlier, [*earlier[1:], None])), []
            for i, following in zip(own, [*own[1:], None]):
                block += [i] if i in after else []
                if i not in after or following is None or after[i] != following:
                    gone |= set(block) if sum(len(pool[x]) for x in block) >= least else set()
                    block = []
        assert found[n] == (len(gone), "\n".join(pool[i] for i in own if i not in gone)), n
    assert found[3][0] == 2


def test_repeated_lines_are_aligned_by_occurrence():
    assert line_alignment.patience_matches([9, 1, 2, 8], [7, 1, 2, 6, 1, 2, 5]) == [(1, 1), (2, 2)]


def test_license_wordings_and_versions_are_told_apart(spark, docs):
    templates = spark.createDataFrame(license_wordings(), "license string, text string")
    gnu = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    texts = {
        "Code is licensed under the MIT License.": ["MIT"],
        "It is distributed under the 3-clause BSD license": ["BSD-3-Clause"],
        "This work is licensed under the GNU General Public License, version 2.": ["GPL-2.0"],
        "This work is licensed under the GNU General Public License, version 3.": ["GPL-3.0"],
        "Licensed under the GNU General Public License": ["GPL"],
        gnu.format("General Public License", 2): ["GPL-2.0"],
        gnu.format("General Public License", 3): ["GPL-3.0"],
        gnu.format("Lesser General Public License", 3): ["LGPL-3.0"],
        "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
        "under a Creative Commons Attribution-ShareAlike 3.0 Unported License": ["CC-BY-SA-3.0"],
        "Licensed under the Apache License, Version 2.0. Docs are licensed under the MIT license.": ["Apache-2.0", "MIT"],
        "The GNU General Public License version 2 came out in 1991, and the MIT License is older.": [],
        "licensed": [],
    }
    rows = [(i, "some words before\n" * 5 + text + " and more after it" * 9) for i, text in enumerate(texts)] + [(None, None), (99, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    for limit in (64 << 20, 0):  # templates sent to the texts, and joined on shingles
        found = license_scan.scan_licenses(documents, templates, broadcast_bytes=limit).collect()
        names = {i: sorted(r.license for r in found if r.doc_id == i) for i, _ in rows if i is not None}
        assert {text: names[i] for i, text in enumerate(texts)} == texts and names[99] == []
        assert {r.at_word for r in found if r.doc_id == 0} == {17}
    assert license_scan.scan_licenses(docs, templates).count() == license_scan.scan_licenses(docs.limit(0), templates).count() == 0


def test_each_known_wording_is_found(spark):
    wordings = license_wordings()
    rows = spark.createDataFrame([(i, f"some words before {text} and some more after it") for i, (_, text) in enumerate(wordings)], "doc_id long, text string")
    found = {(r.doc_id, r.license) for r in license_scan.scan_licenses(rows, spark.createDataFrame(wordings, "license string, text string")).collect()}
    assert {(i, name) for i, (name, _) in enumerate(wordings)} <= found


def test_languages_and_mixtures(spark):
    english, french = "the cat and the dog were in the house with them ", "le chat et le chien sont dans la maison avec eux "
    model = languages.train_languages(spark.createDataFrame([(english * 20, "en"), (french * 20, "fr"), ("x", None)], "text string, lang string"))
    texts = [english, french, english * 8 + french * 5, None, "123 --", ""]
    found = [r for r in languages.identify_languages(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), model).collect()]
    assert [r.lang for r in found] == ["en", "fr", "en", "und", "und", "und"]
    assert found[2].languages == ["en", "fr"] and 0.5 < found[2].share < 0.75 and found[3].share == 0


def test_language_shares_settle_for_each_text_by_itself():
    rng = np.random.default_rng(7)
    sizes = rng.integers(1, 400, 40)
    likelihood = rng.normal(0, 1.5, (sizes.sum(), 3))
    likelihood[:, 2] = likelihood[:, 1] + rng.normal(0, 0.2, len(likelihood))  # two languages that are hard to tell apart
    first = np.cumsum(sizes) - sizes
    together = languages.mixtures(likelihood, first, penalty=0.5)
    for i, (a, n) in enumerate(zip(first, sizes)):
        own = likelihood[a : a + n]
        assert np.allclose(languages.mixtures(own, np.zeros(1, int), penalty=0.5)[0], together[i])
        chosen = together[i] > 0
        share, words = chosen / chosen.sum(), np.exp(own)
        for _ in range(20_000):
            share = share * (words / (words @ share)[:, None]).mean(axis=0)
        assert np.log(words @ share).sum() - np.log(words @ together[i]).sum() < 0.1


def test_token_counts_equal_the_tokenizer(docs):
    from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto()
    with open(default_model(), "rb") as f:
        proto.ParseFromString(f.read())
    proto.trainer_spec.model_type = 1  # the same pieces, split by best score
    worst = min(p.score for p in proto.pieces if p.type == 1 and p.score > -1e8)
    for p in proto.pieces:
        p.score = max(p.score, worst - 1) if p.type == 1 else p.score
    tokenizer = SentencePieceProcessor(model_proto=proto.SerializeToString())
    found = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, read_vocabulary(default_model())).collect()}
    assert found == {i: len(tokenizer.encode(t or "")) for i, t in made_up_texts()}


def test_samples_are_distinct_restore_the_text_and_follow_their_chances(docs):
    vocabulary = read_vocabulary(default_model())
    rows = defaultdict(list)
    for r in sampled_segmentations.sample_segmentations(docs, vocabulary, k=3).collect():
        assert r.restored and r.log_inclusion <= 0
        rows[r.doc_id].append(tuple(r.ids))
    assert len(rows) == len(made_up_texts()) and all(len(x) == len(set(x)) for x in rows.values())
    lattice = sampled_segmentations.Lattice(["▁then"], vocabulary, 0.001)
    chance, count = {}, defaultdict(int)
    for (path, _), *_ in sampled_segmentations.sample_paths(lattice, [lattice.roots] * 4000, 2, list(range(4000))):
        count[tuple(path)] += 1
        chance[tuple(path)] = float(np.exp(lattice.log_p[path].sum()))
    assert all(abs(n / 4000 - chance[path]) < 0.04 for path, n in count.items())


def test_empty_tables(docs):
    none = docs.limit(0)
    assert "TOKENIZER_DIR" in os.environ
    assert repeated_passages.remove_repeated_passages(none).count() == 0
    assert similar_documents.similar_documents(none).count() == 0
    assert line_alignment.remove_aligned_blocks(none).count() == 0
    assert languages.identify_languages(none, languages.train_languages(none)).count() == 0
