"""Fingerprints of texts that stay alike when characters are inserted, deleted or replaced.

A randomised embedding (Chakraborty, Goldenberg and Koucky, 2016) walks over a text's characters.
At each step a shared random bit for the step and the character under the walk says whether to
move on. Two texts share all bits, so their walks fall back into step soon after an edit, and
texts with a small edit distance are equal at most steps.

A fingerprint samples the walk at 128 steps. Each sample takes the step that comes first in a
random order of its own among all steps of the walk, so texts of slightly different lengths mostly
sample the same steps. It keeps a byte of the step and the characters there. The likeness of two
fingerprints is their share of equal bytes.

Like texts are found by banding: texts that agree in all samples of a band meet in its bucket, and
are verified on their whole fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from tallyline.llm.buckets import TILE, map_runs, tiled
from tallyline.llm.components import connected_components, spanning_edges
from tallyline.llm.scratch import Scratch
from tallyline.llm.words import mixed

SAMPLES = 128
BAND = 6  # samples of a band
BANDS = 20
BLOCK = 512  # fingerprints compared at once
CHARS = 1 << 22  # characters walked over at once
FEW = 32  # texts; so few are walked over one by one
PERIOD = 4096  # steps after which the random bits repeat
NEVER = np.iinfo(np.int64).max
_STEP = np.uint64(0x9E3779B97F4A7C15)
_NEIGHBOURS = mixed(np.arange(1, 4, dtype=np.uint64) * _STEP)


def _waits() -> np.ndarray:
    """For each of 64 kinds of characters and each step, how many steps the walk stays."""
    bits = mixed(np.arange(1, PERIOD + 1, dtype=np.uint64) * _STEP)
    moves = (bits >> np.arange(64, dtype=np.uint64)[:, None]) & np.uint64(1) == 1
    waits, wait = np.empty((64, PERIOD), dtype=np.int64), np.full(64, PERIOD)
    for step in [*range(PERIOD)][::-1] * 2:  # twice, as the bits repeat
        wait = np.where(moves[:, step], 1, wait + 1)
        waits[:, step] = wait
    return waits


def _firsts() -> np.ndarray:
    """For each sample the steps that come before all earlier ones in its random order, up to 2**48.

    Among ``n`` steps the last of them up to ``n`` is the first of all.
    """
    steps = np.full((SAMPLES, 128), NEVER)
    steps[:, 0] = 1
    draws = (mixed(np.arange(1, steps.size + 1, dtype=np.uint64) * _STEP + np.uint64(1)) >> np.uint64(11)).astype(np.float64)
    draws = (draws.reshape(steps.shape) + 1) / 2.0**53
    for k in range(1, steps.shape[1]):
        # The next one comes after step t with a probability of last / t.
        later = np.floor(np.minimum(steps[:, k - 1], 2.0**48) / draws[:, k]) + 1
        steps[later < 2.0**48, k] = later[later < 2.0**48]
    return steps


_WAITS, _FIRSTS = _waits(), _firsts()
_WAIT_LISTS = _WAITS.tolist()


def _moved(now: int, kind: int) -> int:
    return now + _WAIT_LISTS[kind][now % PERIOD]


def embedded_samples(texts: list[str]) -> np.ndarray:
    """Each text's fingerprint as a row of bytes; an empty text's are all 0."""
    codes = np.zeros((len(texts), SAMPLES), dtype=np.uint8)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    part = np.cumsum(lengths) // CHARS
    for k in np.unique(part).tolist():
        rows = np.flatnonzero((part == k) & (lengths > 0))
        if len(rows):
            codes[rows] = _walked([texts[r] for r in rows], lengths[rows])
    return codes


def _walked(texts: list[str], lengths: np.ndarray) -> np.ndarray:
    """Walks over all texts at once, character by character; the longest come first, so that others drop out."""
    chars = np.frombuffer(("".join(texts) + "\0\0").encode("utf-32-le"), np.uint32)
    kinds = (mixed(chars * _STEP) & np.uint64(63)).astype(np.uint8)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = (np.cumsum(lengths) - lengths)[order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(1, lengths[0] + 1), side="right")
    # Where each character's row of arrival times starts; a row holds one time for each text that long.
    at = np.append(0, np.cumsum(active))
    arrived, now = np.empty(at[-1], dtype=np.int64), np.zeros(len(texts), dtype=np.int64)
    together = int((active >= FEW).sum())
    for k, (texts_left, row) in enumerate(zip(active[:together].tolist(), at.tolist(), strict=False)):
        own = now[:texts_left]
        arrived[row : row + texts_left] = own
        own += _WAITS[kinds[starts[:texts_left] + k], own % PERIOD]
    for text in np.flatnonzero(lengths > together).tolist():
        rest = kinds[starts[text] + together : starts[text] + lengths[text]].tobytes()
        times = np.fromiter(accumulate(rest, _moved, initial=int(now[text])), np.int64, len(rest) + 1)
        arrived[at[together : lengths[text]] + text], now[text] = times[:-1], times[-1]
    steps = np.stack([f[np.searchsorted(f, now, side="right") - 1] for f in _FIRSTS], axis=1) - 1
    # The last character that the walk reached by each sampled step.
    place, text = np.zeros(steps.shape, dtype=np.int64), np.arange(len(texts))[:, None]
    for jump in 1 << np.arange(int(lengths[0]).bit_length())[::-1]:
        further = np.minimum(place + jump, lengths[:, None] - 1)
        place = np.where(arrived[at[further] + text] <= steps, further, place)
    here = starts[:, None] + place
    seen = steps.astype(np.uint64)
    for k, weight in enumerate(_NEIGHBOURS):
        seen = seen * _STEP + np.where(place + k < lengths[:, None], chars[here + k], 0).astype(np.uint64) * weight
    codes = np.empty(steps.shape, dtype=np.uint8)
    codes[order] = mixed(seen) >> np.uint64(56)
    return codes


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text of any length, in hexadecimal digits; null is an empty text."""
    return F.pandas_udf(_fingerprints, StringType())(text)


def _fingerprints(texts: pd.Series) -> pd.Series:
    return pd.Series(as_text(embedded_samples(texts.fillna("").tolist())), dtype=object)


def as_text(codes: np.ndarray) -> list[str]:
    """Rows of samples as fingerprints in hexadecimal digits."""
    return [row.tobytes().hex() for row in codes]


def likeness(one: Column, two: Column) -> Column:
    """The share of samples in which two fingerprints agree, from 0 to 1."""
    return F.pandas_udf(_agreement, DoubleType())(one, two)


def _agreement(one: pd.Series, two: pd.Series) -> pd.Series:
    return pd.Series((_codes(one.tolist()) == _codes(two.tolist())).mean(axis=1))


def _codes(fingerprints: list[str]) -> np.ndarray:
    return np.frombuffer(bytes.fromhex("".join(fingerprints)), np.uint8).reshape(-1, SAMPLES)


def _banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = _codes(batch.column("fingerprint").to_pylist())
        # Bands sample the fingerprint at random, some places more than once.
        places = (mixed(np.arange(1, BANDS * BAND + 1, dtype=np.uint64) * _STEP) % np.uint64(SAMPLES)).astype(int)
        for band, own in enumerate(places.reshape(BANDS, BAND)):
            keys = np.full(len(codes), band, dtype=np.uint64)
            for k in own:
                keys = keys * _STEP + codes[:, k]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(mixed(keys).view(np.int64))], ["id", "bucket"])


def _verified(least: float):
    """Edges that connect the like fingerprints of a tile."""

    def function(table: pa.Table, starts: np.ndarray) -> pa.Table:
        ids, mine, low, high = (table.column(c).to_numpy() for c in ("id", "mine", "low", "high"))
        codes, edges = _codes(table.column("fingerprint").to_pylist()), [np.empty((0, 2), dtype=np.int64)]
        for a, b in zip(starts[:-1], starts[1:], strict=True):
            rows = a + np.flatnonzero(mine[a:b] == low[a])
            others = rows if low[a] == high[a] else a + np.flatnonzero(mine[a:b] == high[a])
            like = np.concatenate([(codes[r, None] == codes[others]).mean(axis=1)[None] >= least for r in rows] or [np.empty((0, 0), bool)])
            x, y = np.nonzero(like)
            x, y = ids[rows[x]], ids[others[y]]
            x, y = spanning_edges(x[x != y], y[x != y])
            edges.append(np.stack([x, y], axis=1))
        edges = np.concatenate(edges)
        return pa.table({"a": edges[:, 0], "b": edges[:, 1]})

    return function


def like_groups(fingerprints: DataFrame, scratch: Scratch, least: float = 0.8) -> DataFrame:
    """``fingerprint`` and ``group``, the smallest ``id`` that is linked to it, for each different fingerprint.

    ``fingerprints`` has an integer ``id`` and a ``fingerprint``; those with a likeness of ``least`` are linked.
    Equal ones always are. Rows without an id are ignored.
    """
    distinct = fingerprints.where("id is not null").groupBy("fingerprint").agg(F.min("id").alias("id"))
    distinct = scratch.save(distinct.select("id", "fingerprint"), "fingerprints")
    keys = distinct.mapInArrow(_banded, "id long, bucket long")
    shared = keys.groupBy("bucket").count().where("count > 1").select("bucket")
    near = tiled(scratch.save(keys.join(shared, "bucket"), "bands"), "id", BLOCK, scratch).join(distinct, "id")
    edges = map_runs(near, TILE, _verified(least), "a long, b long")
    groups = connected_components(edges, scratch)
    return distinct.join(groups, "id", "left").select("fingerprint", F.coalesce("component", "id").alias("group"))
