"""Phrase collocations, spelling variants and fingerprints, compared with plain Python. All texts here are made up."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from brute_force import components, lower
from tallyline.llm import collocations, fingerprints, jobs, spelling
from tallyline.llm.scratch import Scratch

SCHEMA = "doc_id long, text string, lang string, key long, n int, bucket long"
TEXTS = [None, "", " \t\n.;", "one", "a b c d e f. a b c\td e", "x" * 300_000, "wide words " * 40_000, "É é ß 漢字   a b c d", "A B C D!a b c d"]


def plain_collocations(rows, least: int, top: int = 2000, covered: int = 80) -> list:
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower(text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, 5):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {
            p[i : i + k]
            for p, a in candidates.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
            if 100 * a >= covered * f[p[i : i + k]]
        }
        scored = []
        for p in candidates.keys() - inner:
            cuts = [(2000000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return out


def plain_variants(texts) -> list:
    found = Counter(lower(w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in found.items() if len(w) >= 6 and k >= 5}
    near, holes = defaultdict(set), defaultdict(set)
    for w in n:
        for k in range(len(w)):
            shorter = w[:k] + w[k + 1 :]
            if shorter in n:
                near[w].add(shorter)
                near[shorter].add(w)
            holes[w[:k], w[k + 1 :]].add(w)
    for same in holes.values():
        for w in same:
            near[w] |= same - {w}
    best = {w: min(near[w], key=lambda x: (-n[x], x)) for w in n if near[w]}
    form = {w: b for w, b in best.items() if n[b] >= 5 * n[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return [(w, form.get(w), root(w), n[w], len(near[w]), n[form[w]] if w in form else None) for w in n]


@pytest.fixture(params=["odd", "empty"])
def documents(request, spark):
    rows = [(k, t, [None, "en", "und"][k % 3], k, k, 0) for k, t in enumerate(TEXTS)] * 3 + [(None, "a b c d", "en", None, None, None)]
    return spark.createDataFrame(rows if request.param == "odd" else [], SCHEMA)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_common_phrases(spark, data_root, folder):
    rows = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("lang", "text").collect()
    assert sorted(map(tuple, jobs.common_phrases(spark, f"{data_root}/{folder}").collect())) == sorted(plain_collocations(rows, 30))


def test_phrases_of_odd_texts(spark, documents):
    found = collocations.collocations(documents, Scratch(spark), least=3, top=4).collect()
    assert sorted(map(tuple, found)) == sorted(plain_collocations(documents.select("lang", "text").collect(), 3, 4))


def test_frequent_prefixes_are_cut_deeper(spark, monkeypatch):
    rng = random.Random(5)
    texts = [" ".join(["the", "same", *(rng.choice("abc") for _ in range(3))] * 30) for _ in range(40)]
    rows = spark.createDataFrame([(t, "en") for t in texts], "text string, lang string")
    monkeypatch.setattr(collocations, "GROUP", 800)
    words, phrases = collocations.count_phrases(rows, Scratch(spark), least=30)
    counts = Counter()
    for t in texts:
        w = t.split()
        counts.update(tuple(w[i : i + k]) for k in (2, 3, 4) for i in range(len(w) - k + 1))
    assert sorted(r.n for r in phrases.collect()) == sorted(n for n in counts.values() if n >= 30)


def test_other_hashes_are_taken_when_words_share_one(spark, monkeypatch):
    monkeypatch.setattr(collocations, "BASES", (0, *collocations.BASES))  # with 0 all words are hashed by their length
    rows = spark.createDataFrame([("ab cd ef gh " * 5, "en")], "text string, lang string")
    found = collocations.collocations(rows, Scratch(spark), least=4).collect()
    assert sorted(map(tuple, found)) == sorted(plain_collocations([("en", "ab cd ef gh " * 5)], 4))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_spelling_variants(spark, data_root, folder):
    rows = spark.read.parquet(f"{data_root}/{folder}/documents.parquet")
    found = spelling.spelling_variants(rows, Scratch(spark)).collect()
    assert Counter(map(tuple, found)) == Counter(plain_variants(r.text for r in rows.select("text").collect()))


def test_spelling_variants_of_odd_texts_and_chains(spark, documents, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK", 3)  # buckets are cut into tiles
    chain = {"letters": 5, "lettters": 25, "letttters": 130, "leters": 26, "getters": 25, "lettres": 9, "élettres": 50, "É" * 5000: 5, "É" * 4999: 30}
    more = spark.createDataFrame([(" ".join([w] * n),) for w, n in chain.items()], "text string")
    rows = documents.unionByName(more, allowMissingColumns=True)
    found = spelling.spelling_variants(rows, Scratch(spark)).collect()
    assert Counter(map(tuple, found)) == Counter(plain_variants(r.text for r in rows.select("text").collect()))


def edited(text: str, edits: int, rng: random.Random) -> str:
    chars = list(text)
    for _ in range(edits):
        k = rng.randrange(len(chars))
        chars[k : k + 1] = rng.choice([[], ["q"], [chars[k], "z"]])
    return "".join(chars)


def test_fingerprints_follow_edits():
    rng = random.Random(3)
    texts = ["".join(rng.choice("etaoin shrdlu") for _ in range(4000)) for _ in range(60)]
    own = fingerprints.embedded_samples(texts)
    like = [(own == fingerprints.embedded_samples([edited(t, n, rng) for t in texts])).mean() for n in (1, 10, 1000)]
    assert like[0] > 0.9 > like[1] > 0.4 > 0.2 > like[2]
    assert (own == np.roll(own, 1, axis=0)).mean() < 0.05
    changed = fingerprints.embedded_samples([t[:3000] + u[3000:] for t, u in zip(texts, texts[1:] + texts[:1], strict=True)])
    assert abs((own == changed).mean() - 0.75) < 0.1  # texts of one length share their 128 steps


def test_a_fingerprint_depends_on_its_text_alone(monkeypatch):
    texts = [t or "" for t in TEXTS]
    together = fingerprints.embedded_samples(texts)
    assert all((fingerprints.embedded_samples([t])[0] == row).all() for t, row in zip(texts, together, strict=True))
    monkeypatch.setattr(fingerprints, "FEW", 0)
    assert (fingerprints.embedded_samples(texts[:5]) == together[:5]).all()


def test_like_texts_are_grouped(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "BLOCK", 8)
    rng = random.Random(4)
    base = ["".join(rng.choice("etaoin shrdlu") for _ in range(2000)) for _ in range(5)]
    texts = [edited(base[k % 5], k // 5 % 2, rng) if k < 100 else "" for k in range(103)]
    rows = spark.createDataFrame([*enumerate(texts), (None, "no id")], "id long, text string")
    prints = rows.withColumn("fingerprint", fingerprints.fingerprint(rows.text))
    codes = fingerprints.embedded_samples(texts)
    links = [(a, b) for a in range(103) for b in range(a) if (codes[a] == codes[b]).mean() >= 0.8]
    found = prints.join(fingerprints.like_groups(prints, Scratch(spark)), "fingerprint", "left").select("id", "group").collect()
    assert dict(map(tuple, found)) == components(range(103), links) | {None: None}
    pairs = prints.where("id = 0").withColumn("like", fingerprints.likeness(prints.fingerprint, prints.fingerprint))
    assert pairs.first().like == 1.0


def test_a_group_of_suffixes_takes_little_memory():
    # Made-up words: 400,000 suffixes of four, in blocks as tasks pack them.
    draw = np.random.default_rng(0)
    known = np.append(np.uint64(0), np.unique(draw.integers(1, 1 << 63, 50_000, dtype=np.uint64)))
    once = np.ones(100_000, dtype=np.int64)
    blocks = [collocations._block(known, draw.integers(1, len(known), (4, len(once))).astype(np.uint32), once) for _ in range(4)]
    table = pa.table({"block": pa.array(blocks, pa.binary())})
    count = collocations._subtrees(30, np.empty(0, np.uint64))
    tracemalloc.start()
    try:
        count(table, np.array([0, len(blocks)]))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 120 * 400_000
