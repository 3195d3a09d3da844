"""Words of whole Arrow columns of text at once, as 64-bit hashes in numpy.

A word is a run of characters other than space and ``\\t\\n\\v\\f\\r``. Those are single
bytes that occur inside no other UTF-8 character, so words are cut on bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEGMENT = 1 << 20  # bytes hashed at a time
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """The hashes with their bits spread evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mixed(np.arange(1, 257, dtype=np.uint64) * _STEP)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32  # A-Z only
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each text starts, with the end last; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or at[-1] == at[0]:
        return np.empty(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]], at - at[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = 1 << 24) -> Iterator[pa.RecordBatch]:
    """The batches in parts with about ``size`` bytes of text each, or one longer text."""
    for batch in batches:
        lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), batch.num_rows]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts[:-1], cuts[1:], strict=True) if b > a)


def word_bounds(data: np.ndarray, texts: np.ndarray, breaks: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word; a word never runs into the next text. ``breaks`` marks bytes outside words."""
    inside = ~breaks[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[texts] = True
    before, after = np.empty_like(inside), np.empty_like(inside)
    if len(data):
        before[0] = after[-1] = False
        before[1:], after[:-1] = inside[:-1], inside[1:]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word with A-Z in lower case, and where each text's words start, with the end last."""
    data, at = text_bytes(texts)
    starts, ends = word_bounds(data, at)
    return hashed(data, starts, ends), np.searchsorted(starts, at)


def hashed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: np.uint64 = _STEP) -> np.ndarray:
    """A hash of each span with A-Z in lower case; another odd ``base`` gives other hashes."""
    hashes = np.empty(len(starts), dtype=np.uint64)
    done = 0
    while done < len(starts):
        # As many words as begin within a segment; a single longer word is taken whole.
        upto = max(done + 1, int(np.searchsorted(starts, starts[done] + SEGMENT)))
        hashes[done:upto] = _hashed(data, starts[done:upto], ends[done:upto], base)
        done = upto
    return hashes


def gathered(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The spans as strings, with A-Z in lower case."""
    lengths = ends - starts
    at = np.append(0, np.cumsum(lengths))
    chars = LOWER[data[np.arange(at[-1]) + np.repeat(starts - at[:-1], lengths)]]
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(at), pa.py_buffer(chars)).cast(pa.string())


def _hashed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: np.uint64) -> np.ndarray:
    """A polynomial in the random values of a word's bytes, then mixed with its length."""
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), base))
    terms = _BYTE[LOWER[data[place + np.repeat(starts, lengths)]]] * powers[place]
    return mixed(np.add.reduceat(terms, first) + lengths.astype(np.uint64))
