"""Near-duplicate vectors by iterative quantisation, multi-index Hamming tables and reranking.

Iterative quantisation (Gong and Lazebnik, 2011) learns rotations after which the signs of a
vector's coordinates are a balanced binary code that keeps close vectors close. The codes
are cut into parts, one table for each part. Vectors with an equal part meet in a bucket of
its table, where their original values are compared in double precision.

There are as many tables as it takes for a pair at the threshold to share one with the
wanted probability, measured on sampled vectors and neighbours made at that distance, since
the codes are taken around the vectors' mean, where angles are wider. Parts are as long as it
takes to keep buckets small, but shorter where that would need too many tables. A pair is counted only in the first table it shares, so links are summed up
without listing pairs. Equal vectors are merged first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.buckets import TILE, map_runs, tiled
from tallyline.llm.components import connected_components, spanning_edges
from tallyline.llm.scratch import Scratch

SAMPLE = 20_000  # vectors the rotations are learned from, at most; every vector is indexed
BUCKET = 16  # vectors expected in a bucket
RECALL = 0.95  # of pairs at the threshold
PAIRS = 2000  # vectors that recall is measured with
TABLES = 128  # measured at most; beyond them parts get shorter
BLOCK = 1024  # vectors compared at once
ROUNDS = 30


def rotation(vectors: np.ndarray, seed: int) -> np.ndarray:
    """An orthogonal matrix that brings centred vectors close to the corners of a cube.

    Alternates between the nearest corners and the best rotation onto them. Without vectors
    it is a random rotation.
    """
    width = vectors.shape[1]
    turned, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((width, width)))
    for _ in range(ROUNDS if len(vectors) else 0):
        left, _, right = np.linalg.svd(vectors.T @ np.where(vectors @ turned > 0, 1.0, -1.0))
        turned = left @ right
    return turned


def table_shape(rows: int, cosine: float) -> tuple[int, int]:
    """Bits of a part, and the least number of tables, for so many vectors and links from ``cosine`` on."""
    bits = max(6, math.ceil(math.log2(max(rows, 1) / BUCKET)))
    equal = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - RECALL) / math.log(1 - equal))


def measured_shape(known: np.ndarray, turned: np.ndarray, bits: int, cosine: float, seed: int) -> tuple[int, int, np.ndarray]:
    """Bits of a part, the number of tables that finds enough pairs at ``cosine``, and the rotations they need."""
    centre, one = known.mean(axis=0), known[:PAIRS]
    aside = np.random.default_rng(seed).standard_normal(one.shape)
    aside -= (aside * one).sum(axis=1, keepdims=True) * one
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-300)
    two = cosine * one + math.sqrt(1 - cosine**2) * aside
    while bits:
        tables = min(TABLES, turned.shape[1] // bits)
        equal = ((one - centre) @ turned > 0) == ((two - centre) @ turned > 0)
        shared = equal[:, : tables * bits].reshape(len(one), tables, bits).all(axis=2)
        enough = np.flatnonzero(np.logical_or.accumulate(shared, axis=1).mean(axis=0) >= RECALL)
        if len(enough):
            return bits, int(enough[0]) + 1, turned
        if tables == TABLES:
            bits -= 1
        else:
            turned = np.hstack([turned, rotation(known - centre, seed + turned.shape[1] // known.shape[1])])
    return 0, 1, turned  # all vectors meet in one bucket


def _units(column: pa.Array, kind: str) -> np.ndarray:
    """Unit vectors, in double precision, of a column of equally long vectors stored as bytes."""
    values = np.frombuffer(b"".join(column.to_pylist()), dtype=kind).reshape(len(column), -1).astype(np.float64)
    values /= np.abs(values).max(axis=1, keepdims=True)  # so that squares of very large or small values stay finite
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _comparable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as bytes; null where a vector can't be compared."""
    for batch in batches:
        out = []
        for vector in batch.column("vector"):
            usable = vector.is_valid and len(vector.values) and not vector.values.null_count
            values = vector.values.to_numpy() + 0 if usable else np.zeros(1)  # + 0 turns -0.0 into 0.0
            out.append(values.tobytes() if np.isfinite(values).all() and values.any() else None)
        yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "vector": pa.array(out, pa.binary())})


def linked_vectors(
    vectors: DataFrame, scratch: Scratch, cosine: float = 0.95, id: str = "vec_id", vector: str = "embedding", seed: int = 0
) -> DataFrame:
    """Per row: ``id``, ``n_links`` (rows whose cosine with it is high enough) and ``component`` (smallest id reached).

    Vectors that are null, empty, zero or hold null or non-finite values link with nothing, nor
    do vectors of different lengths. Ids are integers; rows that repeat one are vectors of their
    own. Rows without an id are counted as links; a component of such rows alone is null.
    """
    single = vectors.schema[vector].dataType.simpleString() == "array<float>"
    kind = "float32" if single else "float64"
    values = F.col(vector) if single else F.col(vector).cast("array<double>")
    rows = vectors.select(F.col(id).cast("long").alias("id"), values.alias("vector"))
    stored = scratch.save(rows.mapInArrow(_comparable, "id long, vector binary"), "vectors")
    grouped = stored.where("vector is not null").groupBy("vector").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
    distinct = scratch.save(grouped.withColumn("key", F.xxhash64("vector")), "distinct")
    bits, tables = table_shape(distinct.count(), cosine)
    coded = scratch.save(_coded(distinct, kind, bits, tables, cosine, seed), "codes")
    spread = coded.select("*", F.posexplode("parts").alias("number", "part"))
    spread = spread.withColumn("bucket", F.xxhash64("number", "part", F.length("vector"))).drop("part")
    tiles = tiled(spread, "key", BLOCK, scratch)
    links = scratch.save(map_runs(tiles, TILE, _compared(cosine, kind), "kind int, a long, b long"), "links")
    counted = links.where("kind = 0").groupBy(F.col("a").alias("key")).agg(F.sum("b").alias("others"))
    components = connected_components(links.where("kind = 1").select("a", "b"), scratch)
    first = distinct.select("key", "first_id", "copies")
    named = first.join(components.withColumnRenamed("id", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("smallest"))
    found = named.join(smallest, "component").join(counted, "key", "left")
    found = found.select("key", "smallest", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"))
    keyed = stored.select("id", F.xxhash64("vector").alias("key"), F.col("vector").isNotNull().alias("valid"))
    return keyed.join(found, "key", "left").select(
        "id",
        F.when(F.col("valid"), F.col("n_links")).otherwise(F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("valid"), F.col("smallest")).otherwise(F.col("id")).alias("component"),
    )


def _coded(distinct: DataFrame, kind: str, bits: int, tables: int, cosine: float, seed: int) -> DataFrame:
    """Each vector with the parts of its code, one for each table."""
    sample = distinct.orderBy(F.xxhash64(F.lit(seed), "key")).limit(SAMPLE).select("vector").toArrow()["vector"]
    sample = sample.combine_chunks()
    needed, shapes = {}, {}
    for width in pc.unique(pc.binary_length(sample)).to_pylist():
        known = _units(sample.filter(pc.equal(pc.binary_length(sample), width)), kind)
        turns = -(-bits * tables // known.shape[1])
        centre = known.mean(axis=0)
        turned = np.hstack([rotation(known - centre, seed + k) for k in range(turns)])
        shapes[width] = known, centre, *measured_shape(known, turned, bits, cosine, seed)
    tables = max([tables, *(shape[3] for shape in shapes.values())])
    for width, (known, centre, own_bits, _, turned) in shapes.items():
        more = range(turned.shape[1] // known.shape[1], -(-own_bits * tables // known.shape[1]))
        needed[width] = own_bits, centre, np.hstack([turned, *(rotation(known - centre, seed + k) for k in more)])
    learned = distinct.sparkSession.sparkContext.broadcast(needed)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = pc.binary_length(batch.column("vector"))
            for width in pc.unique(widths).to_pylist():
                own = batch.filter(pc.equal(widths, width))
                units = _units(own.column("vector"), kind)
                if width in learned.value:
                    size, centre, turned = learned.value[width]
                else:  # a length so rare that the sample has none of it
                    turns = -(-bits * tables // units.shape[1])
                    size, centre, turned = bits, 0.0, np.hstack([rotation(units[:0], seed + k) for k in range(turns)])
                code = ((units - centre) @ turned > 0)[:, : size * tables].reshape(len(own), tables, size)
                numbers = (code @ (1 << np.arange(size))).astype(np.int32).reshape(-1)
                parts = pa.ListArray.from_arrays(pa.array(np.arange(0, len(numbers) + 1, tables), pa.int32()), pa.array(numbers))
                yield pa.RecordBatch.from_arrays([*own.columns, parts], [*own.schema.names, "parts"])

    rows = distinct.select("key", "copies", "vector")
    return rows.mapInArrow(task, "key long, copies long, vector binary, parts array<int>")


def _compared(cosine: float, kind: str):
    """Links within each tile: for each vector the copies it is linked to, and edges that connect what is linked."""

    def function(table: pa.Table, starts: np.ndarray) -> pa.Table:
        key, copies, number, mine, low, high = (
            table.column(c).to_numpy() for c in ("key", "copies", "number", "mine", "low", "high")
        )
        vectors = table.column("vector").combine_chunks()
        parts = table.column("parts").combine_chunks().flatten().to_numpy().reshape(len(key), -1)
        kinds, left, right = [], [], []
        for a, b in zip(starts[:-1], starts[1:], strict=True):
            rows = a + np.flatnonzero(mine[a:b] == low[a])
            others = a + np.flatnonzero(mine[a:b] == high[a])
            if len(rows) * len(others) < 1 or (low[a] == high[a] and len(rows) < 2):
                continue
            one = _units(vectors.take(pa.array(rows)), kind)
            two = one if low[a] == high[a] else _units(vectors.take(pa.array(others)), kind)
            x, y = np.nonzero(one @ two.T >= cosine)
            keep = x < y if low[a] == high[a] else np.ones(len(x), dtype=bool)
            x, y = rows[x[keep]], others[y[keep]]
            # A pair that shares an earlier table was counted there.
            new = ~(parts[x, : number[a]] == parts[y, : number[a]]).any(axis=1)
            x, y = x[new], y[new]
            if not len(x):
                continue
            sums = np.bincount(np.append(x, y) - a, weights=np.append(copies[y], copies[x]), minlength=b - a)
            some = np.flatnonzero(sums)
            kinds += [np.zeros(len(some), dtype=np.int32)]
            left += [key[a + some]]
            right += [sums[some].astype(np.int64)]
            x, y = spanning_edges(x, y)
            kinds += [np.ones(len(x), dtype=np.int32)]
            left += [key[x]]
            right += [key[y]]
        none = [np.empty(0, dtype=np.int64)]
        return pa.table({
            "kind": np.concatenate([np.empty(0, dtype=np.int32), *kinds]),
            "a": np.concatenate(none + left),
            "b": np.concatenate(none + right),
        })

    return function
