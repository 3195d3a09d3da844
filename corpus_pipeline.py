"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the one before it kept;
``run`` writes each result to the shared folder and reads it back for the next. All but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm import jobs, packing, secret_scan, text_dedup, toxicity
from tallyline.llm.scratch import Scratch
from tallyline.plans.tables import load


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out documents with a toxicity of 0.7 or more."""
    labelled = Scratch(spark).save(jobs.labelled_documents(docs, load(spark, data_dir, jobs.LABELS)), "labelled")
    scored = toxicity.score(docs, toxicity.train(labelled))
    return scored.where(F.col("toxicity") < jobs.TOXIC_FROM).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies (80% of united 5-word shingles).

    Documents are told apart by a number of their own, so different texts that share an id, or lack one, all stay.
    """
    scratch, row = Scratch(spark), "_row"
    while row in docs.columns:
        row += "_"
    numbered = scratch.save(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    found = text_dedup.near_duplicates(numbered, scratch, id=row, words=5, percent=80)
    dropped = found.where("id <> component").select(F.col("id").alias(row))
    return numbered.join(dropped, row, "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Puts ``[secret]`` in the place of every secret; ``n_chars`` follows the text."""
    found = secret_scan.find_secrets(docs)
    masked = secret_scan.redacted(F.col("text"), F.col("secrets"))
    length = F.when(F.size("secrets") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return found.withColumn("text", masked).withColumn("n_chars", length).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes each source's documents up to its share of the mix; a document taken twice is there twice."""
    mix = jobs.weighted_mix(docs, Scratch(spark)).groupBy("doc_id").agg(F.max("copies").cast("int").alias("_copies"))
    taken = docs.join(mix.withColumnRenamed("doc_id", "_id"), F.col("doc_id").eqNullSafe(F.col("_id"))).where("_copies > 0")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document's token ids lies in training sequences of 1,024."""
    return packing.pack(Scratch(spark).save(jobs.token_pieces(docs), "pieces"), jobs.SEQUENCE)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, from the folder's ``documents`` on."""
    docs, scratch = load(spark, data_dir, jobs.DOCUMENTS), Scratch(spark)
    for name, stage in STAGES:
        docs = scratch.save(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
