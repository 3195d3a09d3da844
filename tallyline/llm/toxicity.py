"""Toxicity scores from two Kneser-Ney language models, one of toxic and one of ordinary text.

The models are over characters, so a rare or new form of an expression is judged by the
parts it shares with known ones. Each class has its own counts of runs of four characters;
where it has none, both fall back on the same continuation counts, gathered over both
classes. So a run that neither class knows speaks for neither.

Each word's log-likelihood under both models is divided by its length, and the difference
compared: a text is as toxic as its two most toxic words, however long it is. A logistic
curve turns this into a probability. It is fitted on texts that the models behind their
values did not see.

Characters are mapped to 48 symbols, so a model is an array of 48**4 numbers (21 MB) whatever
the size of the corpus, and scoring looks up one number for each byte of text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.words import text_bytes, word_bounds

SYMBOLS = 48
ORDER = 4
DISCOUNT = 0.75
LEAST_LENGTH = 6  # shorter words count as this long
STEPS = 50  # of the curve's horizontal scale for one unit

# 0: white space. Then letters in lower case, digits, other ASCII, and the bytes of other letters by remainder.
_SYMBOL = np.zeros(256, dtype=np.int32)
_SYMBOL[33:128] = 28
_SYMBOL[48:58] = 27
_SYMBOL[65:91] = _SYMBOL[97:123] = np.arange(1, 27)
_SYMBOL[128:] = 29 + np.arange(128) % 19


class Model(NamedTuple):
    """Differences of log-likelihoods for each run of symbols, and the curve from a text's value to its score."""

    differences: np.ndarray
    slope: float
    offset: float


def _runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes, where each starts, and for each byte the number of the run of symbols that it ends.

    White space after each text keeps runs from crossing into the next one.
    """
    apart = pa.scalar(" " * (ORDER - 1), pa.large_string())
    data, at = text_bytes(pc.binary_join_element_wise(texts.cast(pa.large_string()).fill_null(""), apart, pa.scalar("", pa.large_string())))
    symbols = np.concatenate([np.zeros(ORDER - 1, dtype=np.int32), _SYMBOL[data]])
    runs = np.zeros(len(data), dtype=np.int32)
    for k in range(ORDER):
        runs = runs * SYMBOLS + symbols[k : k + len(data)]
    return data, at, runs


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros((4, SYMBOLS**ORDER), dtype=np.int32)
    for batch in batches:
        part = 2 * batch.column("half").to_numpy() + batch.column("toxic").to_numpy()
        for k in np.unique(part):
            _, _, runs = _runs(batch.column("text").filter(pa.array(part == k)))
            # Adds up few runs at a time, so that a batch of long texts needs no array as long.
            for start in range(0, len(runs), 1 << 20):
                found, counts = np.unique(runs[start : start + (1 << 20)], return_counts=True)
                totals[k, found] += counts
    part, run = np.nonzero(totals)
    yield pa.RecordBatch.from_pydict({"part": pa.array(part), "run": pa.array(run), "count": pa.array(totals[part, run], pa.int64())})


def log_differences(counts: np.ndarray) -> np.ndarray:
    """Toxic minus ordinary log-likelihood of each run, from the two classes' counts of runs."""
    counts = counts.reshape(2, *[SYMBOLS] * ORDER)
    kinds = [counts.sum(axis=0)]
    for _ in range(ORDER - 1):
        kinds.append((kinds[-1] > 0).sum(axis=0))  # how many symbols come before each shorter run
    shared = (kinds[-1] + 0.5) / (kinds[-1] + 0.5).sum()
    for seen in kinds[-2:0:-1]:
        shared = _smoothed(seen, shared)
    ordinary, toxic = (np.log(_smoothed(one, shared)) for one in counts)
    return (toxic - ordinary).astype(np.float32).reshape(-1)


def _smoothed(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Discounted shares of the last symbol, with what was discounted given out by the shorter runs' shares."""
    total, kinds = counts.sum(axis=-1, keepdims=True), (counts > 0).sum(axis=-1, keepdims=True)
    mixed = (np.maximum(counts - np.float32(DISCOUNT), 0) + np.float32(DISCOUNT) * kinds * shorter) / np.maximum(total, 1)
    return np.where(total > 0, mixed, shorter).astype(np.float32)


def values(texts: pa.Array, differences: np.ndarray) -> np.ndarray:
    """The mean of each text's two highest differences by word; 0 stands in for missing words."""
    data, at, runs = _runs(texts)
    starts, ends = word_bounds(data, at)
    if not len(starts):
        return np.zeros(len(texts))
    sums = np.append(0, np.cumsum(differences[runs], dtype=np.float64))
    each = (sums[np.minimum(ends + 1, len(data))] - sums[starts]) / np.maximum(ends - starts + 1, LEAST_LENGTH)
    first = np.searchsorted(starts, at)
    out = np.zeros(len(texts))
    for k in range(len(texts)):
        own = each[first[k] : first[k + 1]]
        out[k] = (np.partition(own, -2)[-2:] if len(own) > 2 else own).sum() / 2
    return out


def train(labelled: DataFrame, text: str = "text", toxic: str = "toxic") -> Model:
    """Fit the models and the curve to all rows whose label is 0 or 1; a null text is empty.

    ``labelled`` should be a stored table, as it is read twice. Equal texts always fall in the
    same half when the curve is fitted. Without rows of both labels every score is the share
    of toxic ones (0.5 without rows).
    """
    context = labelled.sparkSession.sparkContext
    rows = labelled.where(F.col(toxic).isin(0, 1)).select(
        F.col(text).cast("string").alias("text"),
        F.col(toxic).cast("int").alias("toxic"),
        F.pmod(F.xxhash64(text), F.lit(2)).cast("int").alias("half"),
    )
    found = rows.mapInArrow(_counted, "part long, run long, count long").groupBy("part", "run").agg(F.sum("count").alias("count"))
    found = found.toArrow()
    counts = np.zeros((2, 2, SYMBOLS**ORDER), dtype=np.float32)
    counts.reshape(4, -1)[found["part"].to_numpy(), found["run"].to_numpy()] = found["count"].to_numpy()
    halves = context.broadcast([log_differences(counts[1]), log_differences(counts[0])])

    def unseen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            half = batch.column("half").to_numpy()
            value = np.zeros(len(half))
            for k in (0, 1):
                value[half == k] = values(batch.column("text").filter(pa.array(half == k)), halves.value[k])
            yield pa.RecordBatch.from_pydict({"step": pa.array(np.round(value * STEPS).astype(np.int64)), "toxic": batch.column("toxic")})

    steps = rows.mapInArrow(unseen, "step long, toxic int").groupBy("step").agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic"))
    curve = [(r.step / STEPS, r.n, r.toxic) for r in steps.collect()]
    return Model(log_differences(counts.sum(axis=0)), *fit_curve(curve))


def fit_curve(points: list[tuple[float, int, int]]) -> tuple[float, float]:
    """Slope and offset of a logistic curve through (value, rows, toxic rows), by Newton's method.

    A slight pull of the slope to 0 keeps it finite where the classes do not overlap.
    """
    n, toxic = sum(p[1] for p in points), sum(p[2] for p in points)
    if not 0 < toxic < n:
        share = min(max(toxic / n if n else 0.5, 1e-6), 1 - 1e-6)
        return 0.0, math.log(share / (1 - share))
    x, rows, hits = (np.array(column, dtype=np.float64) for column in zip(*points, strict=True))
    features = np.stack([x, np.ones_like(x)], axis=1)
    weights, pull = np.zeros(2), np.diag([0.05, 1e-6])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (hits - rows * p) - pull @ weights
        curvature = (features * (rows * p * (1 - p))[:, None]).T @ features + pull
        step = np.linalg.solve(curvature, slope)
        weights += step / max(1.0, np.abs(step).max() / 2)
        if np.abs(step).max() < 1e-8:
            break
    return float(max(0.0, weights[0])), float(weights[1])


def score(documents: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``documents`` with ``toxicity``, from 0 to 1, over each whole text; a null text is empty.

    Repeated texts get equal scores. A column named ``toxicity`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    rows = documents.drop("toxicity")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    at = rows.columns.index(text)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        differences, slope, offset = shared.value
        for batch in batches:
            for k in range(0, batch.num_rows, 1024):
                part = batch.slice(k, 1024)
                odds = slope * values(part.column(at), differences) + offset
                toxicity = pa.array(1 / (1 + np.exp(-np.clip(odds, -500, 500))))
                yield pa.RecordBatch.from_arrays([*part.columns, toxicity], [*part.schema.names, "toxicity"])

    return rows.mapInArrow(task, f"{schema}, toxicity double")
