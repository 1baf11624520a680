"""Ranked search, importance sampling and token files against brute force, on small made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from churnlens.llm import importance_sampling, ranked_search, token_files
from churnlens.sources import new_work_dir

WORDS = [f"w{i}" for i in range(300)]


def made_up_texts() -> list[tuple[int | None, str | None]]:
    """Random texts of skewed words, many equal ones, and odd rows; all invented."""
    rng = np.random.default_rng(8)
    texts = [" ".join(rng.choice(WORDS[: 5 + i % 290], 5 + i % 90)) for i in range(250)]
    texts += [texts[9]] * 70 + ["w1 " * 30_000, "W1-w2\x00w3", "naïve Ünïcode, 東京 w4", None, "", " \n\t ", "!?", "a  b\n  c　 d'll <|endoftext|>  "]
    return [*enumerate(texts), (7, "w1 w2 again"), (7, "w1 w2 again"), (None, "w5 without an id"), (None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(t, "en", i, 3, 1) for i, t in made_up_texts()]
    return spark.createDataFrame(rows, "text string, lang string, doc_id long, shard int, start int").repartition(3)


ITEMS = [("a", "w1 w2, w3 W290"), ("b", "w200 w201 w202 w203 w1"), ("c", None), ("d", "nowhere"), ("e", "東京 w4 w4"), ("a", "w250")]


def best_by_brute_force(texts, items, k):
    terms = [(i, Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate({c: c + 32 for c in range(65, 91)})))) for i, t in texts]
    n_docs, n_terms = sum(bool(c) for _, c in terms), sum(c.total() for _, c in terms)
    df = Counter(t for _, c in terms for t in c)
    out = {}
    for item in {i for i, _ in items}:
        query = {t for i, text in items if i == item for t in re.findall(r"[^\W_]+", (text or "").lower())}
        scores = []
        for i, c in terms:
            m = 50 + 50 * c.total() * n_docs // max(1, n_terms)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in query if c[t])
            scores += [(-score, -(2**63) if i is None else i)] if score else []
        out |= {(item, rank): (None if i == -(2**63) else i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return out


@pytest.mark.parametrize("k, terms_per_pass", [(1000, 1_000_000), (20, 5), (3, 1_000_000)])
def test_search_equals_brute_force(spark, docs, k, terms_per_pass):
    path = new_work_dir(spark, "search")
    ranked_search.write_index(docs, path, block_bytes=4000, blocks_per_shard=3)
    queries = spark.createDataFrame(ITEMS, "item_id string, text string")
    found = {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in ranked_search.search(spark, path, queries, k, terms_per_pass).collect()}
    assert found == best_by_brute_force(made_up_texts(), ITEMS, k)


def test_importance_sampling_equals_brute_force(spark, docs):
    target = [("w1 w2 w3",), ("w290 w291",), (None,)]
    buckets, percent, least = 100, 30, 6

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        return len(words), [zlib.crc32(x.encode()) % buckets for x in [*words, *map(" ".join, zip(words, words[1:]))]]

    own = [(i, *features(t)) for i, t in made_up_texts()]
    s, t = Counter(x for *_, f in own for x in f), Counter(x for (text,) in target for x in features(text)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)]
    rows = []
    for i, n, f in own:
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append((n >= least, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), i, len(f), weight))
    able = sorted((-score, math.inf if i is None else i) for ok, score, i, *_ in rows if ok)
    drawn = able[: len(able) * percent // 100]
    found = importance_sampling.sample_by_importance(docs, spark.createDataFrame(target, "text string"), percent, least, buckets=buckets).collect()
    key = lambda row: [(x is None, x or 0) for x in row]
    assert sorted([(r.doc_id, r.n_features, r.weight, r.score) for r in found], key=key) == sorted([(i, n, w, score) for _, score, i, n, w in rows], key=key)
    assert [(-r.score, math.inf if r.doc_id is None else r.doc_id) for r in sorted((r for r in found if r["rank"]), key=lambda r: r["rank"])] == drawn


def test_packed_ids_round_trip():
    for bits in (1, 7, 16, 17, 32):
        ids = np.random.default_rng(1).integers(0, 1 << bits, 140_000, dtype=np.uint32)
        packed = token_files.pack(ids, bits)
        assert len(packed) == -(-len(ids) * bits // 8)
        for first, count in [(0, len(ids)), (13, 70_001), (len(ids) - 1, 1), (5, 0)]:
            assert (token_files.unpack(packed, bits, first, count) == ids[first : first + count]).all()


def test_encoding_by_parts_equals_encoding_whole_texts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = token_files.Encoder(file.read())
    assert encoder.by_part
    rng = np.random.default_rng(3)
    pieces = [*" \n\t.,'-!9aZ", "  ", "'s", "'ll", "ï", "東", "…", "²", "٣", "\x1c", "\x85", "\u2003", "\x00", "the", " can", "́", "🙂", "_", "<|endoftext|>"]
    for _ in range(4000):
        text = "".join(rng.choice(pieces, rng.integers(1, 12)))
        assert encoder.ids(text) == encoder.encode(text), repr(text)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_files_hold_what_the_tokenizer_gives(spark, docs, name):
    file, path = os.path.join(os.environ["TOKENIZER_DIR"], name), new_work_dir(spark, "tokens")
    tokenizer = Tokenizer.from_file(file)
    tokenizer.encode_special_tokens = True
    expected = [(i, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]) for i, t in made_up_texts()]
    token_files.write_tokens(docs, file, path, block_ids=500)
    found = sorted(token_files.read_documents(spark, path).collect(), key=lambda r: r.start)
    key = lambda row: (row[0] is not None, row[0] or 0, row[1])
    assert sorted([(r.doc_id, r.ids) for r in found], key=key) == sorted(expected, key=key)
    assert [r.doc_id for r in found] == sorted((i for i, _ in expected), key=lambda i: (i is not None, i or 0))
    sequence = [x for r in found for x in r.ids]
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found)])[:-1].tolist()
    for start, count in [(0, 3), (490, 1200), (len(sequence) - 2, 10), (len(sequence), 5)]:
        assert token_files.read_ids(spark, path, start, count) == sequence[start : start + count]
    sums = {r.start: r.ids_crc32 for r in token_files.read_checksums(spark, path).collect()}
    assert sums == {r.start: zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in found}


def test_empty_tables(spark, docs):
    none, queries = docs.limit(0), spark.createDataFrame(ITEMS, "item_id string, text string")
    for i, (rows, items) in enumerate([(none, queries), (docs, queries.limit(0))]):
        path = new_work_dir(spark, "search")
        ranked_search.write_index(rows, path)
        assert ranked_search.search(spark, path, items).count() == 0
    assert importance_sampling.sample_by_importance(none, docs).count() == 0
    assert importance_sampling.sample_by_importance(docs, none).count() == len(made_up_texts())
    path = new_work_dir(spark, "tokens")
    token_files.write_tokens(none, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path)
    assert token_files.read_checksums(spark, path).count() == 0 and token_files.read_ids(spark, path, 0, 5) == []
