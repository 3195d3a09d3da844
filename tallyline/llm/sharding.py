"""Putting records into shards in random order, by an external shuffle in two passes.

The first pass scatters records by a seeded hash over buckets that each fit in memory. The
second loads one bucket at a time, shuffles it (Fisher-Yates) and writes it. Buckets follow
one another in the final order, which is cut into shards whose counts differ by one at most.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.buckets import map_runs

BUCKET_BYTES = 16 << 20


def write_shards(
    records: DataFrame, folder: str, shards: int, id: str = "doc_id", size: str = "size", seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write ``records`` to ``folder`` as Parquet, in folders ``shard=0`` to ``shard=<shards - 1>``; return them as read back.

    Adds ``slot``, the record's place in its shard, from 0 without gaps. ``size`` holds a
    record's bytes. Reruns agree, as a bucket is put in the order of a second hash and then of
    ``id`` before it is shuffled. The hashes are over all columns (maps aside), so different
    records that share an id, or have none, spread over the buckets like others.
    Columns of ``records`` named ``slot`` or ``shard`` are replaced.
    """
    records = records.drop("slot", "shard")
    content = [F.col(id), *[F.col(f"`{f.name}`") for f in records.schema if f.name != id and "map<" not in f.dataType.simpleString()]]
    key = F.xxhash64(F.lit(seed), *content)
    drawn = F.xxhash64(F.lit(seed + 1), key)
    total = records.agg(F.sum(size)).first()[0] or 0
    buckets = max(1, -(-int(total) // bucket_bytes))
    scattered = records.withColumns({"_bucket": F.pmod(key, F.lit(buckets)), "_drawn": drawn})
    # One count for each bucket, that is for each 16 MB of records.
    counts = np.zeros(buckets, dtype=np.int64)
    for row in scattered.groupBy("_bucket").count().toLocalIterator():
        counts[row[0]] = row[1]
    before, rows = np.cumsum(counts) - counts, int(counts.sum())

    def shuffle(table: pa.Table, starts: np.ndarray) -> pa.Table:
        order, places = [], []
        for a, b in zip(starts[:-1], starts[1:], strict=True):
            bucket = table.column("_bucket")[a].as_py()
            order.append(a + np.random.default_rng([seed, bucket]).permutation(b - a))
            places.append(before[bucket] + np.arange(b - a))
        place = np.concatenate(places)
        shard = place * shards // rows
        first = -(-shard * rows // shards)
        table = table.drop_columns(["_bucket", "_drawn"]).take(pa.array(np.concatenate(order)))
        return table.append_column("slot", pa.array(place - first)).append_column("shard", pa.array(shard.astype(np.int32)))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in records.schema)
    shuffled = map_runs(scattered, ["_bucket"], shuffle, f"{schema}, slot long, shard int", [F.col("_drawn"), F.col(id)])
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)
    return records.sparkSession.read.schema(shuffled.schema).parquet(folder)
