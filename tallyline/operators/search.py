"""Ranked full-text search from a stored index of words.

The index is two tables in a folder: ``rows``, the indexed rows with a number and their length in
words, and ``words``, how often each word occurs in each row, in the order of the words. A search
reads only the blocks of ``words`` that may hold its words, then the rows found. Rows are scored by
BM25: rare words count for more, repeats for less each time, and long texts need more of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.text import WORD

REPEATS = 1.2  # how slowly repeats of a word lose weight
LENGTH = 0.75  # how much a text's length counts


def store_index(df: DataFrame, text: str, folder: str) -> None:
    """Index all rows of ``df`` with a non-null ``text`` below ``folder``, which must be new and shared."""
    spark, words = df.sparkSession, F.regexp_extract_all(F.lower(text), F.lit(WORD), 0)
    rows = df.where(F.col(text).isNotNull()).select(F.struct(*df.columns).alias("row"), words.alias("words"))
    rows = rows.select(F.monotonically_increasing_id().alias("id"), "row", F.size("words").alias("length"), "words")
    rows.write.parquet(f"{folder}/rows")
    found = spark.read.parquet(f"{folder}/rows").select("id", "length", F.explode("words").alias("word"))
    found = found.groupBy("word", "id", "length").agg(F.count(F.lit(1)).alias("times"))
    # A frequent word spreads over many tasks, as rows' numbers take part in the order.
    found.repartitionByRange("word", "id").sortWithinPartitions("word", "id").write.parquet(f"{folder}/words")


def search(spark: SparkSession, folder: str, query: str) -> DataFrame:
    """The indexed rows that hold at least one word of ``query``, with their ``score``.

    Letter case, punctuation, order and repeats in the query don't matter; only whole words are found.
    """
    rows, words = (spark.read.parquet(f"{folder}/{part}") for part in ("rows", "words"))
    asked = spark.range(1).select(F.regexp_extract_all(F.lower(F.lit(query)), F.lit(WORD), 0)).first()[0]
    hits = words.where(F.col("word").isin(sorted(set(asked))))
    holding = hits.groupBy("word").agg(F.count(F.lit(1)).alias("holding"))
    total = rows.agg(F.count(F.lit(1)).alias("total"), F.avg("length").alias("mean"))
    rarity = F.log(1 + (F.col("total") - F.col("holding") + 0.5) / (F.col("holding") + 0.5))
    damping = REPEATS * (1 - LENGTH + LENGTH * F.col("length") / F.col("mean"))
    weight = rarity * (REPEATS + 1) * F.col("times") / (F.col("times") + damping)
    # One row for each word of the query, and one row of totals.
    weighed = hits.join(F.broadcast(holding), "word").join(F.broadcast(total))
    scores = weighed.groupBy("id").agg(F.sum(weight).alias("score"))
    return rows.join(scores, "id").select("row.*", "score")
