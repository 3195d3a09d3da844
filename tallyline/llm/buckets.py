"""Comparing rows that share a bucket, without pairs on the wire and without hot buckets.

Rows of a bucket are compared in tasks as arrays. A bucket with more rows than a block
is cut into blocks by a hash of the row's id, and each pair of blocks is a tile of its
own, so one bucket spreads over many tasks and none holds it whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.scratch import Scratch

TILE = ["bucket", "low", "high"]


def tiled(rows: DataFrame, row_id: str, block: int, scratch: Scratch, diagonal: bool = False) -> DataFrame:
    """``rows`` once for each tile they take part in; ``rows`` should be stored, as it is read twice.

    Adds ``low`` and ``high`` (the tile's blocks, equal where a block meets itself) and
    ``mine`` (the row's own block). With ``diagonal`` only blocks that meet themselves are
    made, which costs one copy of each row whatever the bucket's size.
    """
    # Only large buckets are listed. Spark knows the stored list's size, and broadcasts it if that is small.
    large = rows.groupBy("bucket").count().where(F.col("count") > block)
    large = scratch.save(large.select("bucket", F.ceil(F.col("count") / block).cast("int").alias("_blocks")), "large")
    own = rows.join(large, "bucket", "left").withColumn("_blocks", F.coalesce("_blocks", F.lit(1)))
    own = own.withColumn("mine", F.pmod(F.xxhash64(F.lit("block"), F.col(row_id)), "_blocks").cast("int"))
    if diagonal:
        return own.withColumns({"low": F.col("mine"), "high": F.col("mine")}).drop("_blocks")
    others = own.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    ends = {"low": F.least("mine", "_other"), "high": F.greatest("mine", "_other")}
    return others.withColumns(ends).drop("_blocks", "_other")


def map_runs(
    df: DataFrame,
    keys: list[str],
    function: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: str,
    order: Sequence[Column] = (),
) -> DataFrame:
    """Apply ``function`` to whole runs of rows with equal ``keys``.

    It gets a table of many complete runs and the positions where they start, with the
    table's length at the end; rows of a run come by ``order``. Only one run and one Arrow
    batch are in memory at a time.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            starts = _starts(batch, keys)
            first = tuple(batch.column(k)[0].as_py() for k in keys)
            cut = int(starts[-1])
            if held and (cut or first != last):
                # The run that was open ends within this batch, or just before it.
                done = [*held, batch.slice(0, cut)] if cut else held
                held = []
                yield from apply(done)
            elif not held and cut:
                yield from apply([batch.slice(0, cut)])
            held.append(batch.slice(cut))
            last = tuple(batch.column(k)[batch.num_rows - 1].as_py() for k in keys)
        if held:
            yield from apply(held)

    def apply(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(parts).combine_chunks()
        whole = table.to_batches()[0]
        out = function(table, np.append(_starts(whole, keys), table.num_rows))
        yield from out.to_batches()

    return df.repartition(*keys).sortWithinPartitions(*keys, *order).mapInArrow(task, schema)


def _starts(batch: pa.RecordBatch, keys: list[str]) -> np.ndarray:
    new = np.zeros(batch.num_rows, dtype=bool)
    new[0] = True
    for key in keys:
        values = batch.column(key).to_numpy(zero_copy_only=False)
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)
