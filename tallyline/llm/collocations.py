"""Phrases whose words stand together more often than they stand apart, for each language.

Phrases are counted from subtrees of a suffix tree (Mansour et al., "ERA", 2011). Every word
starts a suffix, cut after the longest phrase. The suffixes are dealt into groups by their first
two words, so that the subtree below a prefix lies in one group and each group fits in a task's
memory; a prefix with too many suffixes is cut deeper, by its third or fourth word. A group's
subtrees are its suffixes in order, and a phrase's count is the total of the leaves below it.
Only the counts of prefixes that were cut deeper are added up over groups.

Suffixes are merged in every task before they move, and leave it in order, packed by group.
Words are 64-bit hashes of language and word. Should a frequent word share its hash with any
other word, all is counted again with other hashes, so counts are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyline.llm.buckets import map_runs
from tallyline.llm.scratch import Scratch
from tallyline.llm.words import gathered, hashed, mixed, slices, text_bytes, word_bounds

LONGEST = 4  # words of a phrase
GROUP = 1 << 20  # suffixes held by a task at once
GROUPS = 1 << 16  # beyond so many, groups grow; it bounds the list of prefixes that are cut deeper
BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95, 0x2545F4914F6CDD1D, 0xDA942042E4DD58B5)  # of the words' hashes
SLICE = 1 << 23  # bytes of text taken at once
PART = 1 << 17  # suffixes whose words' hashes are held at once
_STEP = np.uint64(BASES[0])
_OTHER = np.uint64(0xA0761D6478BD642F)  # a base for telling apart words that share a hash
_PIECE = np.zeros(256, dtype=bool)
_PIECE[[*b".,;:!?", *range(10, 14)]] = True
_BREAK = _PIECE.copy()
_BREAK[[9, 32]] = True


class Words(NamedTuple):
    """The words of some texts: their bytes, hashes, text and how many words the piece still has from each on."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    keys: np.ndarray
    text: np.ndarray
    left: np.ndarray


def _words(batch: pa.RecordBatch, base: int) -> Words:
    data, at = text_bytes(batch.column("text"))
    starts, ends = word_bounds(data, at, _BREAK)
    text = np.searchsorted(at, starts, side="right") - 1
    tongue = batch.column("lang_key").to_numpy().view(np.uint64)
    # 0 stands for a missing word.
    keys = np.maximum(mixed(hashed(data, starts, ends, np.uint64(base)) ^ tongue[text]), np.uint64(1))
    piece = np.searchsorted(np.flatnonzero(_PIECE[data]), starts) + text
    new = np.flatnonzero(np.append(True, piece[1:] != piece[:-1])[: len(starts)])
    last = np.append(new, len(starts))[1:]
    left = np.repeat(last, last - new) - np.arange(len(starts))
    return Words(data, starts, ends, keys, text, left)


def _prefixes(keys: np.ndarray) -> list[np.ndarray]:
    """Hashes of the first 1 to 4 words of each suffix; ``keys`` has a row for each word, 0 where there is none."""
    found = [keys[0]]
    for more in keys[1:]:
        found.append(np.where(more, mixed(found[-1] * _STEP + more), found[-1]))
    return found


def _counted(base: int):
    """A task's step from texts to the numbers of its words, and of prefixes with a notable share of all suffixes."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=SLICE):
            w = _words(batch, base)
            if not len(w.keys):
                continue
            keys, first, place, n = np.unique(w.keys, return_index=True, return_inverse=True, return_counts=True)
            # Different words with one hash are all listed.
            other = hashed(w.data, w.starts, w.ends, _OTHER)
            more = np.flatnonzero(other != other[first[place]])
            first, keys, n = np.append(first, more), np.append(keys, w.keys[more]), np.append(n, np.zeros_like(more))
            lang = batch.column("lang").take(pa.array(w.text[first]))
            yield _rows(keys, 1, n, lang, gathered(w.data, w.starts[first], w.ends[first]))
            rows = np.flatnonzero(w.left > 1)
            two = mixed(w.keys[rows] * _STEP + w.keys[np.minimum(rows + 1, len(w.keys) - 1)])
            more = w.left[rows] > 2
            three = mixed(two[more] * _STEP + w.keys[rows[more] + 2])
            for words, found in ((2, two), (3, three)):
                found, n = np.unique(found, return_counts=True)
                large = (n >= 64) & (n * (2 * GROUPS) >= len(w.keys))
                yield _rows(found[large], words, n[large])

    return task


def _rows(keys: np.ndarray, words: int, n: np.ndarray, lang: pa.Array = None, word: pa.Array = None) -> pa.RecordBatch:
    none = pa.nulls(len(keys), pa.string())
    columns = [pa.array(keys.view(np.int64)), pa.array(np.full(len(keys), words, np.int32)), lang or none, word or none, pa.array(n, pa.int64())]
    return pa.RecordBatch.from_arrays(columns, ["key", "words", "lang", "word", "n"])


def _packed(base: int, parts: int, deeper: np.ndarray):
    """A task's step from texts to their different suffixes of two words or more, packed by group."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=SLICE):
            w = _words(batch, base)
            if not (w.left > 1).any():
                continue
            known, place = np.unique(w.keys, return_inverse=True)
            known = np.append(np.uint64(0), known)
            place = np.append(place + 1, np.zeros(LONGEST, dtype=np.int64)).astype(np.uint32)
            rows = np.flatnonzero(w.left > 1)
            suffixes = np.stack([np.where(w.left[rows] > k, place[rows + k], 0) for k in range(LONGEST)])
            suffixes, n = _merged(suffixes, np.ones(len(rows), dtype=np.int64))
            group = np.empty(len(n), np.int32)
            for at in range(0, len(n), PART):
                _, two, three, four = _prefixes(known[suffixes[:, at : at + PART]])
                cut = np.where(_among(two, deeper), np.where(_among(three, deeper), four, three), two)
                group[at : at + PART] = cut % np.uint64(parts)
            order = np.argsort(group, kind="stable")
            group, suffixes, n = group[order], suffixes[:, order], n[order]
            starts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
            blocks = [_block(known, suffixes[:, a:b], n[a:b]) for a, b in zip(starts, [*starts[1:], len(n)], strict=True)]
            columns = [pa.array(group[starts]), pa.array(blocks, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["part", "block"])

    return task


def _merged(suffixes: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different suffixes in order, with their total numbers."""
    first, second = (suffixes[k].astype(np.uint64) << np.uint64(32) | suffixes[k + 1] for k in (0, 2))
    order = np.lexsort((second, first))
    first, second = first[order], second[order]
    starts = np.flatnonzero(np.append(True, (first[1:] != first[:-1]) | (second[1:] != second[:-1])))
    return suffixes[:, order[starts]], np.add.reduceat(n[order], starts)


def _among(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each key is in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(keys), dtype=bool)
    return known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys


def _block(known: np.ndarray, suffixes: np.ndarray, n: np.ndarray) -> bytes:
    """Suffixes as numbers of the words that occur in them, column by column and byte by byte, so that they compress well."""
    own, place = np.unique(suffixes, return_inverse=True)
    body = np.concatenate([place.reshape(-1).astype(np.uint32), n.astype(np.uint32)])
    head = np.array([len(own), len(n)], dtype=np.uint64)
    packed = pa.compress(body.view(np.uint8).reshape(-1, 4).T.tobytes(), codec="zstd", asbytes=True)
    return head.tobytes() + known[own].tobytes() + packed


def _unpacked(blocks: list[pa.Buffer]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The suffixes of all ``blocks`` as numbers of their words (a row for each word), how often each occurs, and the words' hashes.

    The number 0 is a missing word's. Hashes are listed once, so suffixes never take eight bytes for each word.
    """
    heads = [np.frombuffer(block, np.uint64, 2).astype(int) for block in blocks]
    own = [np.frombuffer(block, np.uint64, words, 16) for block, (words, _) in zip(blocks, heads, strict=True)]
    known = np.unique(np.concatenate([np.zeros(1, np.uint64), *own]))
    ends = np.cumsum([n for _, n in heads])
    suffixes, counts = np.empty((LONGEST, ends[-1]), np.uint32), np.empty(ends[-1], np.int64)
    for block, words, end, (_, n) in zip(blocks, own, ends, heads, strict=True):
        body = pa.decompress(block.slice(16 + 8 * len(words)), (LONGEST + 1) * n * 4, codec="zstd")
        body = np.ascontiguousarray(np.frombuffer(body, np.uint8).reshape(4, -1).T).view(np.uint32).reshape(LONGEST + 1, n)
        suffixes[:, end - n : end] = np.searchsorted(known, words).astype(np.uint32)[body[:LONGEST]]
        counts[end - n : end] = body[LONGEST]
    return suffixes, counts, known


def _subtrees(least: int, deeper: np.ndarray):
    """The phrases of whole groups of suffixes, each with the total of the leaves below it.

    Phrases rarer than ``least`` are left out, except for prefixes that also lie in other groups.
    """

    def function(table: pa.Table, starts: np.ndarray) -> pa.Table:
        blocks, phrases, totals = table.column("block"), [], []
        for a, b in zip(starts[:-1], starts[1:], strict=True):
            suffixes, n, known = _unpacked([blocks[k].as_buffer() for k in range(a, b)])
            leaves, n = _merged(suffixes, n)
            del suffixes
            new = np.append(True, leaves[0, 1:] != leaves[0, :-1])
            for words in range(2, LONGEST + 1):
                new[1:] |= leaves[words - 1, 1:] != leaves[words - 1, :-1]
                nodes = np.flatnonzero(new)
                total = np.add.reduceat(n, nodes)
                # Nodes are looked at in parts, as most of them are rare.
                for at in range(0, len(nodes), PART):
                    some, path = total[at : at + PART], known[leaves[:words, nodes[at : at + PART]]]
                    keep = (path[-1] != 0) & ((some >= least) | _among(_prefixes(path)[-1], deeper))
                    phrases += [p.tobytes() for p in path[:, keep].T.astype(">u8")]
                    totals.append(some[keep])
        return pa.table({"phrase": pa.array(phrases, pa.binary()), "n": np.concatenate([np.empty(0, np.int64), *totals])})

    return function


def count_phrases(documents: DataFrame, scratch: Scratch, least: int, text: str = "text", lang: str = "lang") -> tuple[DataFrame, DataFrame]:
    """Words and phrases of up to four words that occur ``least`` times or more in their language.

    Words are cut at spaces and tabs, with A-Z in lower case; phrases end at ``.,;:!?`` and line ends.
    Returns ``words`` (``key``, ``lang``, ``word``, ``n``), all words, and ``phrases`` (``phrase``,
    the keys of its words in a row, and ``n``).
    """
    tongue = F.coalesce(F.col(lang).cast("string"), F.lit("und"))
    source = documents.select(F.col(text).cast("string").alias("text"), tongue.alias("lang"), F.xxhash64(tongue).alias("lang_key"))
    for base in BASES:
        schema = "key long, words int, lang string, word string, n long"
        found = source.mapInArrow(_counted(base), schema).groupBy("key", "words", "lang", "word").agg(F.sum("n").alias("n"))
        counts = scratch.save(found, "words")
        words = counts.where("words = 1").drop("words")
        same = words.groupBy("key").agg(F.count("*").alias("words"), F.sum("n").alias("n"))
        if same.where(f"words > 1 and n >= {least}").isEmpty():
            break
    else:
        raise ValueError("frequent words share their hashes with others, whatever the hashes")
    total = words.agg(F.sum("n")).first()[0] or 0
    group = max(GROUP, total // GROUPS)
    # At most 16 prefixes for each group.
    large = counts.where(f"words > 1 and n >= {group // 8}").select("key").toArrow().column(0).to_numpy()
    deeper = np.sort(large.view(np.uint64))
    packed = source.mapInArrow(_packed(base, total // group + 1, deeper), "part int, block binary")
    phrases = map_runs(packed, ["part"], _subtrees(least, deeper), "phrase binary, n long")
    return words, phrases.groupBy("phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def collocations(
    documents: DataFrame, scratch: Scratch, least: int = 30, top: int = 2000, covered: int = 80, text: str = "text", lang: str = "lang"
) -> DataFrame:
    """Each language's ``top`` phrases of 2 to 4 words by ``score``.

    Returns ``lang``, ``rank``, ``phrase``, ``a`` (its count), ``l`` and ``r`` (the counts of both its parts, cut
    where they are most frequent), ``n`` (all words of the language) and ``score``, ``2000000 * a / (l + r)``
    rounded down. A phrase is left out if a longer one that occurs ``least`` times contains it and has ``covered``
    percent of its occurrences. Ties go to the more frequent, then to the first in byte order. Null texts and
    those without words add nothing; a null language counts as ``und``; other columns are not read.
    """
    words, phrases = count_phrases(documents, scratch, least, text, lang)
    phrases, size = scratch.save(phrases, "phrases"), F.length("phrase") / 8
    frequent = words.where(F.col("n") >= least).withColumn("key", F.unhex(F.lpad(F.hex("key"), 16, "0")))
    known = phrases.union(frequent.select("key", "n"))

    def counts(part: str, name: str) -> DataFrame:
        return known.select(F.col("phrase").alias(part), F.col("n").alias(name))

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), (size - 1).cast("int"))))
    cuts = cuts.withColumns({"left": F.expr("substring(phrase, 1, 8 * k)"), "right": F.expr("substring(phrase, 8 * k + 1)")})
    cuts = cuts.join(counts("left", "l"), "left").join(counts("right", "r"), "right")
    # Decimals, as the product may pass 64 bits.
    score = F.expr("cast(2000000 as decimal(7, 0)) * cast(n as decimal(19, 0)) div (l + r)").alias("score")
    scored = cuts.groupBy("phrase", "n").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))

    inner = phrases.where(size > 2).withColumn("k", F.explode(F.sequence(F.lit(2), (size - 1).cast("int"))))
    inner = inner.withColumn("at", F.explode(F.sequence(F.lit(0), (size - F.col("k")).cast("int"))))
    inner = inner.groupBy(F.expr("substring(phrase, 8 * at + 1, 8 * k)").alias("phrase")).agg(F.max("n").alias("longer"))
    left = scored.join(inner, "phrase", "left").where(f"longer is null or 100 * longer < {covered} * n")

    spelled = left.withColumn("at", F.explode(F.sequence(F.lit(0), (size - 1).cast("int"))))
    spelled = spelled.withColumn("key", F.expr("substring(phrase, 8 * at + 1, 8)")).join(frequent.drop("n"), "key")
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"])
    spelled = spelled.groupBy("phrase", "n", "cut").agg(F.first("lang").alias("lang"), F.array_join(in_order, " ").alias("text"))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("n"), "text")
    ranked = spelled.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    totals = words.groupBy("lang").agg(F.sum("n").alias("of_lang"))
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long"), F.col("text").alias("phrase"), F.col("n").alias("a"), "cut.l", "cut.r",
        F.col("of_lang").alias("n"), "cut.score",
    )
