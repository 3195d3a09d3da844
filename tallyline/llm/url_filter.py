"""Allowing and blocking urls by rules for hosts and paths, kept as a sorted array of digests.

A rule names a host and the start of a path. The rules' 64-bit xxhash digests are written
as one sorted array that every executor maps into memory, and a url's candidates (its host
and parent domains, each with the start of its path) are looked up by binary search, many
urls at once. A hit counts only if the stored rule equals the candidate's text, so digests
that collide do no harm. The longest rule found decides.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline import workspace

MOST_RULES = 50_000_000  # the array passes through the driver; this keeps it within a few gigabytes
DEFAULT = "allow"


class Index(NamedTuple):
    """A stored array of rules, and what a url needs to be looked up in it."""

    file: str
    path_lengths: list[int]
    most_labels: int


def host(url: Column) -> Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    return F.translate(_part(url, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    """From the host's end up to ``?``, ``#`` or the end; else empty."""
    return _part(url, 2)


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def build_index(rules: DataFrame) -> Index:
    """Store ``rules`` (``rule``: host and path such as ``example.com/news/``; ``verdict``) in the shared folder.

    Repeated rules count once, a null rule not at all; of differing verdicts the larger by code
    point holds (``block`` before ``allow`` in force). Raises an error above ``MOST_RULES``.
    """
    spark = rules.sparkSession
    found = rules.where("rule is not null").groupBy("rule").agg(F.max("verdict").alias("verdict"))
    slash = F.when(F.instr("rule", "/") > 0, F.instr("rule", "/")).otherwise(F.length("rule") + 1)
    found = found.withColumns({"digest": F.xxhash64("rule"), "path_length": F.length("rule") - slash + 1})
    found = found.withColumn("labels", F.size(F.split(F.substring_index("rule", "/", 1), r"\.")))
    if found.count() > MOST_RULES:
        raise ValueError(f"more than {MOST_RULES} rules")
    rows = found.select("digest", "rule", "verdict", "path_length", "labels").toArrow().sort_by([("digest", "ascending"), ("rule", "ascending")])
    texts = [f"{v or DEFAULT} {r}".encode() for v, r in zip(rows["verdict"].to_pylist(), rows["rule"].to_pylist(), strict=True)]
    at = np.cumsum([0, *map(len, texts)])
    parts = np.array([len(texts)]), rows["digest"].to_numpy().astype(np.int64), at
    file = f"{workspace.new_folder(spark, 'url-rules')}-{uuid.uuid4().hex[:8]}.bin"
    _write(spark, file, b"".join([*(p.astype("<i8").tobytes() for p in parts), *texts]))
    spark.sparkContext.addFile(file)
    lengths = sorted(set(rows["path_length"].to_pylist()))
    return Index(os.path.basename(file), lengths, max(rows["labels"].to_pylist(), default=0))


def _write(spark: SparkSession, file: str, content: bytes) -> None:
    """Create a file in any folder that Spark can write to."""
    target = spark._jvm.org.apache.hadoop.fs.Path(file)
    out = target.getFileSystem(spark._jsc.hadoopConfiguration()).create(target)
    out.write(content)
    out.close()


class DigestArray:
    """A stored array of rules, mapped into memory."""

    def __init__(self, file: str):
        data = np.memmap(file, dtype=np.uint8, mode="r")
        rules = int(data[:8].view("<i8")[0])
        self.digests = data[8 : 8 + 8 * rules].view("<i8")
        self._at = data[8 + 8 * rules : 16 + 16 * rules].view("<i8")
        self._texts = data[16 + 16 * rules :]

    def find(self, digest: np.ndarray, text: pa.Array) -> tuple[np.ndarray, list[str], list[str]]:
        """Which candidates are rules, those rules, and their verdicts."""
        first = np.searchsorted(self.digests, digest)
        hits = np.flatnonzero(self.digests[np.minimum(first, len(self.digests) - 1)] == digest) if len(self.digests) else []
        found, rules, verdicts = [], [], []
        for k in hits:
            wanted, rule = text[k].as_py(), int(first[k])
            while rule < len(self.digests) and self.digests[rule] == digest[k]:
                verdict, _, stored = self._texts[self._at[rule] : self._at[rule + 1]].tobytes().decode().partition(" ")
                if stored == wanted:
                    found.append(k)
                    rules.append(stored)
                    verdicts.append(verdict)
                rule += 1
        return np.array(found, dtype=np.int64), rules, verdicts


def judge(pages: DataFrame, index: Index, id: str = "page_id", url: str = "url") -> DataFrame:
    """``id``, ``host``, ``path``, ``rule`` (null where none fits) and ``verdict`` of each row.

    A rule fits its host and all subdomains where the url's path starts with the rule's. Of
    several the longest holds, of equally long ones that with the longer host. Urls that no
    rule fits, null and malformed ones among them, are allowed. Repeated rows are judged alike.
    """
    parts = pages.select(F.col(id).alias("id"), host(F.col(url)).alias("host"), path(F.col(url)).alias("path"))
    labels = F.split("host", r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max(1, index.most_labels)))),
        lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n),
    )
    starts = [F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in index.path_lengths or [0]]
    every = F.flatten(F.transform(domains, lambda d: F.transform(F.array_compact(F.array(*starts)), lambda p: F.concat(d, p))))
    looked_up = parts.withColumn("candidates", every)
    looked_up = looked_up.withColumn("digests", F.transform("candidates", lambda c: F.xxhash64(c)))
    kind = pages.schema[id].dataType.simpleString()

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        array = DigestArray(SparkFiles.get(index.file))
        for batch in batches:
            digests, texts = batch.column("digests"), batch.column("candidates").flatten()
            row = np.repeat(np.arange(batch.num_rows), digests.value_lengths().to_numpy())
            found, rules, verdicts = array.find(digests.flatten().to_numpy(), texts)
            best: list[tuple[str, str] | None] = [None] * batch.num_rows
            for k, rule, verdict in zip(row[found], rules, verdicts, strict=True):
                if best[k] is None or _rank(rule) > _rank(best[k][0]):
                    best[k] = rule, verdict
            columns = {name: batch.column(name) for name in ("id", "host", "path")}
            columns["rule"] = pa.array([b and b[0] for b in best], pa.string())
            columns["verdict"] = pa.array([b[1] if b else DEFAULT for b in best], pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    schema = f"id {kind}, host string, path string, rule string, verdict string"
    return looked_up.mapInArrow(task, schema).withColumnRenamed("id", id)


def _rank(rule: str) -> tuple[int, int, str]:
    return len(rule), rule.find("/"), rule
