"""What changed between two deliveries of the same statements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def delivery_changes(first: DataFrame, second: DataFrame) -> DataFrame:
    """Lines ``removed``, ``added`` or ``altered`` from the ``first`` delivery to the ``second``.

    Equal lines cancel out one for one, null being equal to null. A line of each delivery makes one
    ``altered`` row if they share file, account and a bank reference that no other remaining line has.
    ``old_`` columns are the first delivery's, ``new_`` columns the second's.
    """
    columns, key = first.columns, ["StatementFile", "AccountName", "TranRef"]
    both = first.withColumn("_n", F.lit(1)).unionByName(second.withColumn("_n", F.lit(-1)))
    left = both.groupBy(*columns).agg(F.sum("_n").alias("_n")).where("_n <> 0")
    values = F.struct(*[c for c in columns if c not in key])
    left = left.select(*key, F.abs("_n").alias("times"), (F.col("_n") > 0).alias("is_old"), values.alias("line"))

    def of(old: bool):
        return F.col("is_old") if old else ~F.col("is_old")

    lines = [F.sum(F.when(of(old), F.col("times"))).alias(name) for old, name in ((True, "olds"), (False, "news"))]
    sides = [F.max(F.when(of(old), F.col("line"))).alias(name) for old, name in ((True, "old"), (False, "new"))]
    altered = left.where("TranRef is not null").groupBy(*key).agg(*lines, *sides).where("olds = 1 and news = 1")
    taken = altered.select(*[F.col(c).alias(f"_{c}") for c in key])
    same = (F.col("TranRef") == F.col("_TranRef")) & F.col("StatementFile").eqNullSafe(F.col("_StatementFile"))
    alone = left.join(taken, same & F.col("AccountName").eqNullSafe(F.col("_AccountName")), "left_anti")
    alone = alone.withColumn("_nth", F.explode(F.sequence(F.lit(1).cast("bigint"), "times")))
    alone = alone.select(
        F.when(F.col("is_old"), "removed").otherwise("added").alias("change"), *key,
        F.when(F.col("is_old"), F.col("line")).alias("old"), F.when(~F.col("is_old"), F.col("line")).alias("new"),
    )
    changes = altered.select(F.lit("altered").alias("change"), *key, "old", "new").union(alone)
    pairs = [F.col(f"{side}.{c}").alias(f"{side}_{c}") for c in columns if c not in key for side in ("old", "new")]
    return changes.select("change", *key, *pairs)
