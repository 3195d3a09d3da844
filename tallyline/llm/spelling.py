"""Groups spelling variants: rare words that differ by one character from a much more frequent one.

Two words one character apart have letter counts at a squared distance of 1 or 2. Words are cut
into blocks of one length, and the product of two blocks' matrices of letter counts gives all
distances between them at once; only equal and adjacent lengths can meet. The few pairs that
pass are then checked character by character.

So that not every word meets every other, the letters are dealt into four classes. One changed
character touches two classes at most, so near words agree on the counts of two classes. Words
meet once for each two classes, in buckets of equal counts, and a pair counts only in the first
bucket that it shares. Large buckets are cut into tiles, and tasks return sums, not pairs.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.buckets import TILE, map_runs, tiled
from tallyline.llm.scratch import Scratch
from tallyline.llm.words import mixed, slices

RUN = re.compile("[A-Za-zÀ-ÿ]+")
LETTERS = np.array([*range(97, 123), *range(0xC0, 0x100)])  # Latin-1 codes in lower-cased runs
CLASSES = 4
BLOCK = 2048  # words compared at once
PAIRS = 1 << 24  # bytes of words verified at once
_STEP = np.uint64(0x9E3779B97F4A7C15)
_WEIGHTS = mixed(np.arange(1, 257, dtype=np.uint64) * _STEP)


def _lower(run: str) -> str:
    return run.lower() if run.isascii() else re.sub("[A-Z]+", lambda m: m[0].lower(), run)


def _counted(least: int):
    """A task's step from texts to the numbers of their words with at least ``least`` letters."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            total: Counter = Counter()
            for text in batch.column("text").to_pylist():
                total.update(RUN.findall(text or ""))
            kept: Counter = Counter()
            for run, n in total.items():
                if len(run) >= least:
                    kept[_lower(run)] += n
            yield pa.RecordBatch.from_arrays([pa.array(kept, pa.string()), pa.array(kept.values(), pa.int64())], ["word", "n"])

    return task


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All letters of the words in a row, as Latin-1, and each word's length."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8), np.fromiter(map(len, words), np.int64, len(words))


def _classes(words: list[str]) -> np.ndarray:
    """A code of each word's letter counts in each class of letters."""
    letters, lengths = _letters(words)
    first = np.cumsum(lengths) - lengths
    # Neighbours in the alphabet share a class, which spreads the frequent letters.
    codes = [np.where(letters // 2 % CLASSES == k, _WEIGHTS[letters], np.uint64(0)) for k in range(CLASSES)]
    return np.stack([np.add.reduceat(c, first) for c in codes], axis=1) if words else np.empty((0, CLASSES), np.uint64)


def _bucketed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word once for every two classes, in the bucket of its letter counts there."""
    for batch in batches:
        classes, both = _classes(batch.column("word").to_pylist()), list(combinations(range(CLASSES), 2))
        for k, (i, j) in enumerate(both):
            bucket = mixed(classes[:, i] * _STEP + classes[:, j] + np.uint64(k)).view(np.int64)
            order = pa.array(np.full(batch.num_rows, k, np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("n"), order, pa.array(bucket)], ["word", "n", "both", "bucket"])


def _near(table: pa.Table, starts: np.ndarray) -> pa.Table:
    """Per tile and word: how many near words it has there, and the most frequent of them."""
    names, n = table.column("word").to_pylist(), table.column("n").to_numpy()
    mine, low, high, both = (table.column(c).to_numpy() for c in ("mine", "low", "high", "both"))
    classes, pairs = _classes(names), list(combinations(range(CLASSES), 2))
    found = []
    for a, b in zip(starts[:-1], starts[1:], strict=True):
        x, y = _one_apart(names[a:b])
        x, y = x + a, y + a
        if low[a] != high[a]:
            x, y = x[mine[x] != mine[y]], y[mine[x] != mine[y]]
        same = classes[x] == classes[y]
        first = np.argmax(np.stack([same[:, i] & same[:, j] for i, j in pairs], axis=1), axis=1) == both[a]
        found += [(x[first], y[first]), (y[first], x[first])]
    own, other = (np.concatenate([np.empty(0, np.int64), *side]) for side in zip(*found, strict=True))
    # By tile and word, the partners come from the most frequent on, equal ones in the order of their text.
    by_text = np.empty(len(names), dtype=np.int64)
    by_text[sorted(range(len(names)), key=names.__getitem__)] = np.arange(len(names))
    order = np.lexsort((by_text[other], -n[other], own))
    own, other = own[order], other[order]
    own, first, count = np.unique(own, return_index=True, return_counts=True)
    best = other[first]
    words = table.column("word")
    return pa.table({"word": words.take(own), "n_near": count, "near_n": n[best], "near": words.take(best)})


def _one_apart(names: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places of words that differ by exactly one inserted, deleted or replaced letter."""
    lengths = np.fromiter(map(len, names), np.int64, len(names))
    blocks, found = {}, [(np.empty(0, np.int64),) * 2]
    for length in np.unique(lengths).tolist():
        place = np.flatnonzero(lengths == length)
        letters = _letters([names[k] for k in place])[0].reshape(len(place), length)
        cells = np.arange(len(place))[:, None] * 256 + letters
        counts = np.bincount(cells.reshape(-1), minlength=256 * len(place)).reshape(-1, 256)[:, LETTERS].astype(np.float64)
        blocks = {k: v for k, v in blocks.items() if k == length - 1} | {length: (place, letters, counts, (counts**2).sum(axis=1))}
        for other, (place_b, letters_b, counts_b, norm_b) in blocks.items():
            apart = norm_b[:, None] + blocks[length][3] - 2 * (counts_b @ counts.T)
            short, long = np.nonzero((apart > 0) & (apart <= 2) & ((other < length) | (place_b[:, None] < place)))
            step = max(1, PAIRS // length)
            for k in range(0, len(short), step):
                s, t = short[k : k + step], long[k : k + step]
                good = _verified(letters_b[s], letters[t])
                found.append((place_b[s[good]], place[t[good]]))
    return tuple(np.concatenate(side) for side in zip(*found, strict=True))


def _verified(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether each two words, rows of letters, differ by one letter; those of ``long`` may have one more."""
    width = short.shape[1]
    if width == long.shape[1]:
        return (short != long).sum(axis=1) == 1
    # All before the extra letter is equal, and all after it is one place on.
    ahead = np.logical_and.accumulate(short == long[:, :width], axis=1).sum(axis=1)
    behind = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return ahead + behind >= width


def spelling_variants(
    documents: DataFrame,
    scratch: Scratch,
    letters: int = 6,
    least: int = 5,
    times: int = 5,
    text: str = "text",
) -> DataFrame:
    """Each frequent word, how many others are one letter apart, and the word it is a variant of.

    Words are runs of Latin letters (up to U+00FF) with A-Z in lower case, ``letters`` long or more, that occur
    ``least`` times. ``form`` is the near word of largest ``n``, the first in order among equals, if it occurs
    ``times`` times as often; ``root`` is where following forms ends. A null or wordless text adds nothing,
    repeated rows count each time, and other columns are not read.
    """
    source = documents.select(F.col(text).cast("string").alias("text"))
    counted = source.mapInArrow(_counted(letters), "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    words = scratch.save(counted.where(F.col("n") >= least), "words")
    rows = scratch.save(words.mapInArrow(_bucketed, "word string, n long, both int, bucket long"), "buckets")
    near = map_runs(tiled(rows, "word", BLOCK, scratch), TILE, _near, "word string, n_near long, near_n long, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best")
    near = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    rated = words.join(near, "word", "left").withColumn("is_form", -F.col("best.n") >= times * F.col("n"))
    rated = rated.select(
        "word", F.when(F.col("is_form"), F.col("best.word")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(F.col("is_form"), -F.col("best.n")).alias("form_n"),
    )
    rated = scratch.save(rated, "rated")
    roots = _roots(rated.where("form is not null").select("word", F.col("form").alias("root")), scratch)
    return rated.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(forms: DataFrame, scratch: Scratch) -> DataFrame:
    """Where following forms ends. Each pass doubles the steps, and counts grow with each, so there are few."""
    while True:
        onward = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = scratch.save(forms.join(onward, "root", "left"), "roots")
        forms = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.where("next is not null").isEmpty():
            return forms
