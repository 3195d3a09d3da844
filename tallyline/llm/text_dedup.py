"""Near-duplicate texts by SuperMinHash signatures, banding, full verification and components.

The signature (Ertl, "SuperMinHash", 2017) gives each shingle a random permutation of the
signature's places with ranks that grow along it, so places are filled evenly and their
agreement varies less than with independent hashes. A text's shingles go through the
permutation step by step together and stop once no later step can lower any place.

Texts are linked when ``100 * shared >= percent * united`` over their sets of shingles.
Sets are kept as 64-bit hashes. Texts with equal sets are merged first. Candidates share
all places of a band; every link is then confirmed on the full sets. First each text is
checked against its best partner in a bucket and against the one that resembles all others
most, which connects most groups of copies. Then texts that share a bucket but are not yet
connected are compared in blocks, where the sets of many texts are multiplied at once, so
that no pairs are listed. A pair goes unseen only if its signatures share no band, or agree
in far fewer places than its similarity (below 3 in 10,000 pairs at 80%).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.buckets import TILE, map_runs, tiled
from tallyline.llm.components import connected_components, spanning_edges
from tallyline.llm.scratch import Scratch
from tallyline.llm.words import mixed, word_hashes

PLACES = 64  # of a signature
BAND = 4  # places of a band
BLOCK = 1024  # texts compared at once
COLUMNS = 4096  # shingles multiplied at once
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles as sorted hashes, and where each text's set starts, with the end last.

    A text with fewer words than a shingle has its whole sequence as one; without words, none.
    """
    hashes, at = word_hashes(texts)
    counts = np.diff(at)
    joined = np.zeros(max(0, len(hashes) - words + 1), dtype=np.uint64)
    for k in range(words):
        joined = joined * _STEP + hashes[k : k + len(joined)]
    joined = mixed(joined)
    sets = []
    for start, count in zip(at, counts, strict=False):
        if count >= words:
            one = np.sort(joined[start : start + count - words + 1])
            sets.append(one[np.append(True, one[1:] != one[:-1])])
        elif count:
            short = np.full(1, count, dtype=np.uint64)
            for k in range(start, start + count):
                short = short * _STEP + hashes[k]
            sets.append(mixed(short))
        else:
            sets.append(np.empty(0, dtype=np.uint64))
    return np.concatenate([np.empty(0, dtype=np.uint64), *sets]), np.cumsum([0, *map(len, sets)])


def super_minhash(elements: np.ndarray, at: np.ndarray, places: int = PLACES) -> np.ndarray:
    """Signatures of many sets, one row each; an empty set's places are all infinite."""
    sets = len(at) - 1
    signature = np.full((sets, places), np.inf)
    flat = signature.reshape(-1)
    owner = np.repeat(np.arange(sets), np.diff(at))
    order = None
    for step in range(places):
        draw = mixed(elements + np.uint64((step + 1) * int(_STEP) % 2**64))
        rank = step + (draw >> np.uint64(20)).astype(np.float64) / 2.0**44
        pick = step + ((draw & np.uint64(0xFFFFF)).astype(np.int64) * (places - step) >> 20)
        if step:
            rows = np.arange(len(elements))
            place = order[rows, pick].astype(np.int64)
            order[rows, pick] = order[rows, step]
        else:
            place = pick
        np.minimum.at(flat, owner * places + place, rank)
        # A later step only brings ranks of step + 1 or more.
        open_sets = signature.max(axis=1) >= step + 1
        keep = open_sets[owner]
        if not keep.any():
            break
        if not step:
            order = np.broadcast_to(np.arange(places, dtype=np.uint8), (int(keep.sum()), places)).copy()
            order[np.arange(len(order)), pick[keep]] = 0
        else:
            order = order[keep]
        elements, owner = elements[keep], owner[keep]
    return signature


def _prints(words: int):
    """A task's step from texts to set sizes, set keys, signatures and the keys of their bands."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                elements, at = shingle_sets(part.column("text"), words)
                codes = mixed(super_minhash(elements, at).view(np.uint64))
                sums = [np.append(np.uint64(0), np.cumsum(x))[at] for x in (elements, mixed(elements ^ _STEP))]
                keys = np.zeros((part.num_rows, PLACES // BAND), dtype=np.uint64)
                for k in range(BAND):
                    keys = keys * _STEP + codes[:, k::BAND]
                keys = mixed(keys + np.arange(keys.shape[1], dtype=np.uint64)).view(np.int64)
                columns = {
                    "id": part.column("id"),
                    "n_shingles": pa.array(np.diff(at), pa.int64()),
                    "set_key": _binary(np.stack([np.diff(x) for x in sums], axis=1)),
                    "signature": _binary(codes.astype(np.uint16)),
                    "bands": _lists(keys.reshape(-1), np.arange(0, keys.size + 1, keys.shape[1])),
                }
                yield pa.RecordBatch.from_pydict(columns)

    return task


def _sets(words: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                elements, at = shingle_sets(part.column("text"), words)
                yield pa.RecordBatch.from_pydict({"id": part.column("id"), "shingles": _lists(elements.view(np.int64), at)})

    return task


def _binary(rows: np.ndarray) -> pa.Array:
    """One binary value for each row of a matrix."""
    rows = np.ascontiguousarray(rows)
    width = rows.shape[1] * rows.itemsize
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(rows), [None, pa.py_buffer(rows)]).cast(pa.binary())


def _lists(values: np.ndarray, at: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(values, pa.int64()))


def _fitting(table: pa.Table, starts: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each tile its rows, the rows they meet, and in how many places each pair's signatures agree.

    That is 0 for pairs already connected and those whose signatures or sizes rule out the similarity.
    """
    least = PLACES * percent / 100 - 4 * np.sqrt(PLACES * percent / 100 * (1 - percent / 100))
    sizes, components, mine, low, high = (
        table.column(c).to_numpy() for c in ("n_shingles", "component", "mine", "low", "high")
    )
    signatures = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint16).reshape(-1, PLACES)
    for a, b in zip(starts[:-1], starts[1:], strict=True):
        if (components[a:b] == components[a]).all():
            continue
        rows = a + np.flatnonzero(mine[a:b] == low[a])
        others = rows if low[a] == high[a] else a + np.flatnonzero(mine[a:b] == high[a])
        agreed = np.empty((len(rows), len(others)), dtype=np.int16)
        for k in range(0, len(rows), 64):
            agreed[k : k + 64] = (signatures[rows[k : k + 64], None] == signatures[None, others]).sum(axis=2)
        small = np.minimum(sizes[rows][:, None], sizes[others])
        large = np.maximum(sizes[rows][:, None], sizes[others])
        fits = (agreed >= least) & (100 * small >= percent * large)
        yield rows, others, np.where(fits & (components[rows][:, None] != components[others]), agreed, 0)


def _best_pairs(percent: int):
    """Each text of a tile with its best partner, and with the text that agrees most with all others."""

    def function(table: pa.Table, starts: np.ndarray) -> pa.Table:
        ids, pairs = table.column("id").to_numpy(), [np.empty((0, 2), dtype=np.int64)]
        for rows, others, agreed in _fitting(table, starts, percent):
            hub = np.full(len(rows), agreed.sum(axis=0, dtype=np.int64).argmax())
            x, y = np.tile(np.arange(len(rows)), 2), np.append(agreed.argmax(axis=1), hub)
            pairs.append(np.stack([ids[rows[x]], ids[others[y]]], axis=1)[agreed[x, y] > 0])
        pairs = np.sort(np.concatenate(pairs), axis=1)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return function


def _hopeful(percent: int):
    """The rows of a tile that may be similar to any other there."""

    def function(table: pa.Table, starts: np.ndarray) -> pa.Table:
        keep = np.zeros(table.num_rows, dtype=bool)
        for rows, others, agreed in _fitting(table, starts, percent):
            keep[rows[agreed.any(axis=1)]] = keep[others[agreed.any(axis=0)]] = True
        return table.filter(pa.array(keep)).select([*TILE, "mine", "id"])

    return function


def _linked(percent: int):
    """Edges that connect the similar texts of a tile, from their full sets."""

    def function(table: pa.Table, starts: np.ndarray) -> pa.Table:
        ids, mine, low, high = (table.column(c).to_numpy() for c in ("id", "mine", "low", "high"))
        shingles, edges = table.column("shingles").combine_chunks(), [np.empty((0, 2), dtype=np.int64)]
        for a, b in zip(starts[:-1], starts[1:], strict=True):
            own = shingles.slice(a, b - a)
            sizes = own.value_lengths().to_numpy()
            shared = _shared(own.flatten().to_numpy(), sizes)
            similar = 100 * shared >= percent * (sizes[:, None] + sizes - shared)
            if low[a] != high[a]:
                similar &= mine[a:b, None] != mine[a:b]
            x, y = spanning_edges(*np.nonzero(np.triu(similar, 1)))
            edges.append(np.stack([ids[a + x], ids[a + y]], axis=1))
        edges = np.sort(np.concatenate(edges), axis=1)
        return pa.table({"a": edges[:, 0], "b": edges[:, 1]})

    return function


def _shared(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many elements each two of the sets share."""
    _, column, held = np.unique(elements, return_inverse=True, return_counts=True)
    common = held > 1
    place = np.cumsum(common) - 1
    owner, column = np.repeat(np.arange(len(sizes)), sizes)[common[column]], place[column[common[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sizes), len(sizes)), dtype=np.float64)
    for start in range(0, int(common.sum()), COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        held_by = np.zeros((len(sizes), COLUMNS), dtype=np.float32)
        held_by[owner[a:b], column[a:b] - start] = 1
        shared += held_by @ held_by.T
    return shared


def near_duplicates(
    documents: DataFrame, scratch: Scratch, id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """Per row of ``documents``: ``id``, ``n_shingles`` and ``component``, the smallest id it is linked to.

    Ids are integers. A null or wordless text has an empty set and links with nothing, and so
    does a row without an id, whose component is null. Rows that repeat an id count as one
    document, linked by any of their texts. Other columns are not read.
    """
    source = documents.select(F.col(id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    schema = "id long, n_shingles long, set_key binary, signature binary, bands array<long>"
    prints = scratch.save(source.mapInArrow(_prints(words), schema), "prints")
    columns = [F.first(c).alias(c) for c in ("n_shingles", "signature", "bands")]
    filled = prints.where("n_shingles > 0 and id is not null")
    distinct = scratch.save(filled.groupBy("set_key").agg(F.min("id").alias("id"), *columns), "distinct")

    banded = distinct.select("id", "n_shingles", "signature", F.explode("bands").alias("bucket"))
    shared = banded.groupBy("bucket").count().where("count > 1").select("bucket")
    near = scratch.save(banded.join(shared, "bucket"), "banded")
    candidates = near.select("id").distinct()
    sets = scratch.save(source.join(candidates, "id").mapInArrow(_sets(words), "id long, shingles array<long>"), "sets")

    rows = near.withColumn("component", F.col("id"))
    pairs = map_runs(tiled(rows, "id", BLOCK, scratch, diagonal=True), TILE, _best_pairs(percent), "a long, b long")
    links = scratch.save(_confirmed(pairs.distinct(), sets, percent), "links")
    rows = scratch.save(_still_apart(near, connected_components(links, scratch)), "apart")
    tile = "bucket long, low int, high int, mine int, id long"
    left = map_runs(tiled(rows, "id", BLOCK, scratch), TILE, _hopeful(percent), tile).join(sets, "id")
    links = links.union(scratch.save(map_runs(left, TILE, _linked(percent), "a long, b long"), "links"))
    components = connected_components(links, scratch)

    own = distinct.select("set_key", F.col("id").alias("first_id"))
    own = own.join(components.withColumnRenamed("id", "first_id"), "first_id", "left")
    own = own.select("set_key", F.coalesce("component", "first_id").alias("linked"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("linked", "id")).alias("component")
    return prints.join(own, "set_key", "left").select("id", "n_shingles", component)


def _still_apart(near: DataFrame, components: DataFrame) -> DataFrame:
    """Rows of buckets that hold more than one component, with their component."""
    rows = near.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
    apart = rows.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most"))
    return rows.join(apart.where("least < most").select("bucket"), "bucket")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    one = sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a"))
    two = sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b"))
    both = pairs.join(one, "a").join(two, "b")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    both = both.select("a", "b", shared.alias("shared"), (F.size("set_a") + F.size("set_b")).alias("total"))
    return both.where(100 * F.col("shared") >= percent * (F.col("total") - F.col("shared"))).select("a", "b")
