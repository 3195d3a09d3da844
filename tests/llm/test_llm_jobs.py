"""Every job on whole small tables, compared with plain Python."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

import brute_force as plain
from tallyline.llm import jobs

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def documents(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet").collect()


def same_rows(found, wanted) -> None:
    assert Counter(map(tuple, found)) == Counter(map(tuple, wanted))


def test_near_duplicate_vectors(spark, folder):
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()
    usable = [r for r in rows if r[1] and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])]
    width = max(len(r[1]) for r in usable)
    assert all(len(r[1]) == width for r in usable)
    units = np.array([r[1] for r in usable])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    links = [(int(a), int(b)) for a, b in zip(*np.nonzero(np.triu(units @ units.T >= 0.95, 1)), strict=True)]
    count = Counter(k for pair in links for k in pair)
    found = jobs.near_duplicate_vectors(spark, folder).collect()
    assert len(found) == len(rows)
    reached = sum(r.n_links for r in found)
    assert 0.9 * 2 * len(links) <= reached <= 2 * len(links)
    most = defaultdict(int)
    for n, r in enumerate(usable):
        most[r[0]] = max(most[r[0]], count[n])
    assert all(r.n_links <= most[r.vec_id] for r in found)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_judged_urls(spark, folder):
    def wanted(page_id, url):
        m = re.match(r"(?s)^.*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (plain.lower(m[1]), m[2]) if m else ("", "")
        fits = [
            (len(rule), rule, verdict)
            for rule, verdict in jobs.URL_RULES
            if ("." + host).endswith("." + rule.split("/", 1)[0]) and path.startswith("/" + rule.split("/", 1)[1])
        ]
        return page_id, host, path, max(fits)[1] if fits else None, max(fits)[2] if fits else "allow"

    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url").collect()
    same_rows(jobs.judged_urls(spark, folder).collect(), [wanted(*p) for p in pages])


def test_toxic_documents(spark, folder, documents):
    found = jobs.toxic_documents(spark, folder).collect()
    assert Counter(r.doc_id for r in found) == Counter(r.doc_id for r in documents)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in found)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in found)
    labels = dict(spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic").collect())
    unseen = [(r.score, labels[r.doc_id]) for r in found if r.held_out and labels.get(r.doc_id) is not None]
    toxic, other = [s for s, y in unseen if y], [s for s, y in unseen if not y]
    assert np.mean([a > b for a in toxic for b in other]) > 0.85


def test_archived_pages(spark, folder):
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "html").collect()
    first: dict = {}
    payloads = [(k, (html or "").encode()) for k, html in pages]
    for k, payload in payloads:
        first[payload] = min(first.get(payload, k), k)
    wanted = []
    for k, payload in payloads:
        revisit = len(payload) >= 100 and first[payload] != k
        kind = ("revisit", first[payload]) if revisit else ("response", None)
        wanted.append((k, len(payload), hashlib.sha256(payload).hexdigest(), *kind))
    found = jobs.archived_pages(spark, folder)
    same_rows(found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect(), wanted)


def test_near_duplicate_documents(spark, folder, documents):
    rows = [(r.doc_id, r.text) for r in documents]
    group = plain.components([k for k, _ in rows], plain.similar_texts(rows, 4, 80))
    wanted = [(k, len(plain.shingle_set(text, 4)), group[k], group[k] == k) for k, text in rows]
    same_rows(jobs.near_duplicate_documents(spark, folder).collect(), wanted)


def test_secrets_in_documents(spark, folder, documents):
    wanted = {}
    for r in documents:
        spans = plain.secrets(r.text)
        kinds = Counter(s[3] for s in spans)
        joined = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)
        digest = hashlib.sha256(joined.encode()).hexdigest()
        wanted[r.doc_id, kinds["assign"], kinds["access"], kinds["hex"], digest] = joined
    found = jobs.secrets_in_documents(spark, folder).collect()
    assert len(found) == len(documents)
    for r in found:
        assert set(filter(None, wanted[tuple(r)[:5]].split(","))) <= set(r.spans.split(","))


def test_document_quality(spark, folder, documents):
    found = jobs.document_quality(spark, folder).collect()
    same_rows([r[:6] for r in found], [(r.doc_id, *plain.measures(r.text).values()) for r in documents])
    assert all(r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words) for r in found)
    assert not any(r.kept and r.base_failed for r in found)
    labels = dict(spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality").collect())
    good, bad = ([r.kept for r in found if labels.get(r.doc_id) == k] for k in (1, 0))
    assert np.mean(good) > 0.95 and np.mean(bad) < 0.2


def test_packed_documents(spark, folder, documents):
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    wanted = Counter()
    for r in documents:
        ids = np.array([*model.encode(r.text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        for k in range(0, len(ids), 1024):
            piece = ids[k : k + 1024]
            wanted[r.doc_id, k, len(piece), len(ids), zlib.crc32(piece.tobytes())] += 1
    found = jobs.packed_documents(spark, folder).collect()
    assert Counter((r.doc_id, r.start, r.length, r.doc_tokens, r.ids_crc32) for r in found) == wanted
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for own in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(own)])]
        assert [at for at, _ in sorted(own)] == ends[:-1] and ends[-1] <= 1024
    assert sum(r.length for r in found) > 0.97 * 1024 * len(sequences)


def test_mixed_sources(spark, folder, documents):
    found = jobs.mixed_sources(spark, folder).collect()
    source = {r.doc_id: r.source for r in documents}
    sizes = [(r.doc_id, len(plain.WORD.findall(r.text or ""))) for r in documents]
    same_rows([(r.doc_id, r.size) for r in found], sizes)
    assert all(r.taken <= 2 * r.size for r in found)
    taken, target = Counter(), {}
    for r in found:
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert abs(sum(target.values()) - 1.5 * sum(n for _, n in sizes)) < 1
    for name, wanted in target.items():
        assert abs(taken[name] - wanted) <= max(20, 0.01 * wanted)
    same_rows(jobs.mixed_sources(spark, folder).collect(), found)


def test_sharded_documents(spark, folder, documents):
    found = jobs.sharded_documents(spark, folder).collect()
    texts = [(r.doc_id, (r.text or "").encode()) for r in documents]
    same_rows([r[:3] for r in found], [(k, len(t) + 16, zlib.crc32(t)) for k, t in texts])
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    counts = [len(slots[k]) for k in range(40)]
    assert max(counts) - min(counts) <= 1
