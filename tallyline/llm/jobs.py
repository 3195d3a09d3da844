"""The operators applied to a folder of tables, each returning one row for each input row.

Every job takes ``(spark, data_dir)`` and reads ``<data_dir>/<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline import workspace
from tallyline.llm import (
    collocations,
    mixing,
    packing,
    quality_votes,
    secret_scan,
    sharding,
    text_dedup,
    toxicity,
    url_filter,
    vector_dedup,
    web_archive,
)
from tallyline.llm.scratch import Scratch
from tallyline.plans.tables import load

DOCUMENTS = "documents"
EMBEDDINGS = "embeddings"
PAGES = "pages"
LABELS = "labels"

TOXIC_FROM = 0.7
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
TOKENIZER = "byte_bpe_50k.tiktoken"
SEQUENCE = 1024
SOURCE_WEIGHTS = (5, 2, 1)
WORD = r"[^\x20\x09-\x0D]+"
SHARDS = 40


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's group of near copies (cosine 0.95 or more), and whether it is the one to keep."""
    found = vector_dedup.linked_vectors(load(spark, data_dir, EMBEDDINGS), Scratch(spark), cosine=0.95)
    kept = F.coalesce(F.col("id") == F.col("component"), F.lit(False)).alias("kept")
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), kept)


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, and by which rule."""
    index = url_filter.build_index(spark.createDataFrame(URL_RULES, "rule string, verdict string"))
    return url_filter.judge(load(spark, data_dir, PAGES), index)


def labelled_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Text and toxicity label of the documents to learn from; a third is held out by a checksum of the id."""
    rows, known = (df.where(~_held_out()) for df in (documents.select("doc_id", "text"), labels.select("doc_id", "toxic")))
    # Labels grow with the documents, so a small table of them is not broadcast either: one plan for every size.
    return rows.join(known.where("toxic is not null").hint("merge"), "doc_id").select("text", "toxic")


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity from 0 to 1, learned from labels of two thirds of the documents."""
    documents, scratch = load(spark, data_dir, DOCUMENTS), Scratch(spark)
    model = toxicity.train(scratch.save(labelled_documents(documents, load(spark, data_dir, LABELS)), "labelled"))
    scored = toxicity.score(documents.select("doc_id", "text"), model)
    predicted = (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted")
    return scored.select("doc_id", _held_out().alias("held_out"), F.col("toxicity").alias("score"), predicted)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page as it is read back from web archives written for all pages."""
    folder = workspace.new_folder(spark, "archives")
    web_archive.write_archives(load(spark, data_dir, PAGES), folder)
    return web_archive.read_archives(spark, folder).drop("url", "payload")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near copies (80% of united 4-word shingles), and whether it is the one to keep."""
    found = text_dedup.near_duplicates(load(spark, data_dir, DOCUMENTS), Scratch(spark), words=4, percent=80)
    kept = F.coalesce(F.col("id") == F.col("component"), F.lit(False)).alias("kept")
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), kept)


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many secrets of each base kind every document holds, and where all secrets are."""
    found = secret_scan.find_secrets(load(spark, data_dir, DOCUMENTS).select("doc_id", "text"))
    kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    base = F.filter("secrets", lambda s: s["kind"].isin(kinds))
    every = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size(every) - F.size(F.array_remove(every, k))).cast("long").alias(f"n_{k}") for k in kinds]
    digest = F.sha2(secret_scan.as_text(base).cast("binary"), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, secret_scan.as_text(F.col("secrets")).alias("spans"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of each document's text, and whether it is kept: not broken, and probably good by the rules' votes."""
    measures = quality_votes.measured(load(spark, data_dir, DOCUMENTS).select("doc_id", "text")).drop("text")
    judged = quality_votes.judged(Scratch(spark).save(measures, "measures"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.withColumn("base_failed", failed).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & (F.col("p_good") >= 0.5)).alias("kept"),
        "p_good",
    )


def token_pieces(documents: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """The documents' ids in pieces of up to 1,024, with a checksum in their place.

    ``tokenizers`` is the folder of tokenizer files, by default that of ``TOKENIZER_DIR``.
    """
    file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER)
    return packing.pieces(documents, file, SEQUENCE).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document's ids lies in training sequences of 1,024."""
    cut = Scratch(spark).save(token_pieces(load(spark, data_dir, DOCUMENTS)), "pieces")
    return packing.pack(cut, SEQUENCE)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources by weights 5, 2, 1 takes."""
    return weighted_mix(load(spark, data_dir, DOCUMENTS), Scratch(spark)).drop("copies")


def weighted_mix(documents: DataFrame, scratch: Scratch) -> DataFrame:
    """``doc_id``, ``size`` in words, its source's size and target, the words taken, and how often it is taken."""
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = scratch.save(documents.select("doc_id", words.alias("size"), F.array("source").alias("sources")), "sized")
    mix, sources = mixing.mix(sized, SOURCE_WEIGHTS, share=1.5, passes=2)
    known = documents.sparkSession.createDataFrame(sources, "source string, source_size long, target double")
    source = F.col("sources")[0]
    return mix.join(F.broadcast(known), source.eqNullSafe(F.col("source")), "left").select(
        "doc_id",
        "size",
        F.coalesce("source_size", F.lit(0)).cast("long").alias("source_size"),
        F.coalesce("target", F.lit(0.0)).alias("target"),
        (F.col("copies") * F.col("size")).cast("long").alias("taken"),
        "copies",
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's shard and place, read back from 40 shards of shuffled documents."""
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long")
    records = load(spark, data_dir, DOCUMENTS).withColumn("size", size)
    shards = sharding.write_shards(records, workspace.new_folder(spark, "shards"), SHARDS)
    text = F.coalesce("text", F.lit("")).cast("binary")
    return shards.select(
        "doc_id",
        "size",
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        F.col("shard").cast("int"),
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's 2,000 phrases of up to four words that stand together most."""
    return collocations.collocations(load(spark, data_dir, DOCUMENTS), Scratch(spark))
