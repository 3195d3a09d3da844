"""Folders of very many small files, listed and read by tasks.

Spark's own file readers list every file on the driver and open each through Hadoop, at several
milliseconds a file. With millions of delivered files the list alone fills the driver's memory.
Here one task lists a folder, several list its subfolders, and all of them read the files.

This takes a folder on a disk mounted on every machine. ``mounted_folder`` tells whether a path
is one; other paths (object stores, patterns, lists of paths) are left to Spark's readers.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyline.workspace import new_folder

_FILES = "file_path string, file_size bigint"


def mounted_folder(spark: SparkSession, path: str | list[str]) -> str | None:
    """The local path of ``path`` if that is one folder on a mounted disk, else None."""
    if not isinstance(path, str) or re.search(r"[*?\[\]{}\\]", path):
        return None
    local = re.sub(r"^file:/+", "/", path)
    if local == path and not spark._jsc.hadoopConfiguration().get("fs.defaultFS", "file:///").startswith("file:"):
        return None
    return local.rstrip("/") if local.startswith("/") and os.path.isdir(local) else None


def listed_files(spark: SparkSession, folder: str, file_pattern: str | None = None, recursive: bool = False) -> DataFrame:
    """``file_path`` and ``file_size`` of the files in a mounted folder whose names match the glob ``file_pattern``.

    As with Spark's readers, names that start with ``_`` or ``.`` are passed over.
    """

    # Functions for tasks are defined inside, so that they travel whole: executors need no copy of this package.
    def listed(folders: list[str], below: bool) -> Iterator[pa.RecordBatch]:
        paths, sizes = [], []
        while folders:
            with os.scandir(folders.pop()) as entries:
                for entry in entries:
                    if entry.name.startswith(("_", ".")):
                        continue
                    if not entry.is_dir():
                        paths.append(entry.path)
                        sizes.append(entry.stat().st_size)
                    elif below:
                        folders.append(entry.path)
                    elif recursive:
                        paths.append(entry.path)
                        sizes.append(None)
                    if len(paths) == 10_000:
                        yield pa.RecordBatch.from_pydict({"file_path": paths, "file_size": pa.array(sizes, "int64")})
                        paths, sizes = [], []
        yield pa.RecordBatch.from_pydict({"file_path": pa.array(paths, "string"), "file_size": pa.array(sizes, "int64")})

    def top(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            yield from listed([folder], False)

    def subfolders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(batch.column("file_size").is_valid())
            yield from listed(batch.filter(batch.column("file_size").is_null()).column("file_path").to_pylist(), True)

    found = spark.range(0, 1, 1, 1).mapInArrow(top, _FILES)
    if recursive:
        found = _dealt(found).mapInArrow(subfolders, _FILES)
    if file_pattern:
        # The glob as a regular expression: * and ? stand for any characters, {a,b} for either text.
        parts = {"*": ".*", "?": ".", "{": "(?:", "}": ")", ",": "|"}
        name = re.sub(r"[^\w\[\]\-]", lambda m: parts.get(m[0], "\\" + m[0]), file_pattern)
        found = found.where(F.element_at(F.split("file_path", "/"), -1).rlike(f"(?s)^{name}$"))
    return found


def _dealt(files: DataFrame) -> DataFrame:
    return files.repartition(4 * files.sparkSession.sparkContext.defaultParallelism, "file_path")


def _speller() -> Callable[[str], str]:
    """A function that spells a local path as Spark's readers do."""
    return lambda path: "file://" + re.sub(r'[\x00- "<>\\^`{|}%#?\[\]\x7f]', lambda m: f"%{ord(m[0]):02X}", path)


def file_texts(files: DataFrame) -> DataFrame:
    """``value``, the whole text of each of the ``listed_files``, and its ``file_path`` as Spark's readers spell it."""
    spelled = _speller()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"value": pa.array(texts, "binary"), "file_path": pa.array(paths, "string")})

        texts, paths, held = [], [], 0
        for listed in batches:
            for path in listed.column("file_path").to_pylist():
                with pa.input_stream(path) as file:
                    texts.append(file.read())
                paths.append(spelled(path))
                held += len(texts[-1])
                if held > 4_000_000 or len(texts) == 1_000:
                    yield batch()
                    texts, paths, held = [], [], 0
        yield batch()

    read_files = _dealt(files).mapInArrow(read, "value binary, file_path string")
    return read_files.select(F.col("value").cast("string").alias("value"), "file_path")


def line_counts(files: DataFrame) -> DataFrame:
    """``lines`` of each of the ``listed_files``, beside its path and size; lines end as they do for Spark's text reader."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for listed in batches:
            lines = []
            for path in listed.column("file_path").to_pylist():
                ends, last = 0, b""
                with pa.input_stream(path) as file:
                    while text := file.read(1 << 22):
                        ends += text.count(b"\n")
                        if b"\r" in text or last == b"\r":
                            ends += text.count(b"\r") - text.count(b"\r\n") - (last == b"\r" and text[:1] == b"\n")
                        last = text[-1:]
                lines.append(ends + (last not in (b"", b"\n", b"\r")))
            yield pa.RecordBatch.from_arrays([*listed.columns, pa.array(lines, "int64")], ["file_path", "file_size", "lines"])

    return _dealt(files).mapInArrow(count, f"{_FILES}, lines bigint")


def gathered_files(files: DataFrame) -> str:
    """A new folder that holds the lines of all ``listed_files`` in a few large files, each with the header line once.

    A file whose header is not spelled like the first one that its task read fails the job.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        header, texts, held = None, [], 0
        for listed in batches:
            for path in listed.column("file_path").to_pylist():
                with pa.input_stream(path) as file:
                    first, rest = True, b""
                    while text := file.read(1 << 22):
                        text = rest + text
                        if first:
                            # Blank lines may come before the header.
                            found = re.match(rb"(?:\xef\xbb\xbf)?(?:[ \t]*[\r\n]+)*([^\r\n]+)(?:\r\n|[\r\n]|$)", text)
                            if not found:
                                rest = text
                                continue
                            if header is None:
                                header = found[1]
                                texts.append(header)
                            elif found[1].lower() != header.lower():
                                raise ValueError(f"{path} has the header {found[1]!r}, other files have {header!r}")
                            first, text = False, text[found.end() :]
                        # The text writer ends each row's text with a line break, so a cut is made at one.
                        cut = text.rfind(b"\n") + 1
                        if cut:
                            texts.append(text[: cut - 1])
                        rest, held = text[cut:], held + cut
                    if not first and rest:
                        texts.append(rest)
                        held += len(rest)
                if held > 4_000_000 or len(texts) > 1_000:
                    yield pa.RecordBatch.from_pydict({"value": pa.array(texts, "binary")})
                    texts, held = [], 0
        if texts:
            yield pa.RecordBatch.from_pydict({"value": pa.array(texts, "binary")})

    folder = new_folder(files.sparkSession, "gathered")
    _dealt(files).mapInArrow(gather, "value binary").select(F.col("value").cast("string")).write.text(folder)
    return folder


def write_partitions(rows: DataFrame, folder: str, keys: list[str]) -> None:
    """Write ``rows`` as Parquet files below a mounted folder, in nested folders ``key=value`` as Spark's writer names them.

    Each task writes one file into each folder that it has rows for, so rows with equal keys belong in one partition.
    """
    names = [F.coalesce(F.nullif(F.col(k).cast("string"), F.lit("")), F.lit("__HIVE_DEFAULT_PARTITION__")) for k in keys]
    # No name of a folder can hold the character 0.
    placed = rows.select(F.concat_ws("\0", *names).alias("_folder"), *[c for c in rows.columns if c not in keys])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def place(values: str) -> str:
            escaped = (re.sub(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""", lambda m: f"%{ord(m[0]):02X}", v) for v in values.split("\0"))
            return os.path.join(folder, *[f"{k}={v}" for k, v in zip(keys, escaped, strict=True)])

        def finish() -> None:
            # Files get their names when they are whole, so that a task that is run again replaces them.
            writer.close()
            file.close()
            os.replace(f"{path}/.{attempt}", f"{path}/{name}")

        name, attempt = f"part-{TaskContext.get().partitionId():05d}.parquet", uuid.uuid4().hex
        last, path, file, writer, files = None, "", None, None, 0
        for batch in batches:
            own, start = batch.select(batch.schema.names[1:]), 0
            runs = pc.run_end_encode(batch.column(0))
            for values, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist(), strict=True):
                if values != last:
                    if writer:
                        finish()
                    last, path, files = values, place(values), files + 1
                    os.makedirs(path, exist_ok=True)
                    file = pa.OSFile(f"{path}/.{attempt}", "wb")
                    writer = pq.ParquetWriter(file, own.schema, use_dictionary=False, store_schema=False)
                writer.write_batch(own.slice(start, end - start))
                start = end
        if writer:
            finish()
        yield pa.RecordBatch.from_pydict({"files": [files]})

    placed.sortWithinPartitions("_folder").mapInArrow(write, "files long").agg(F.sum("files")).collect()


def parquet_rows(files: DataFrame, schema: StructType) -> DataFrame:
    """The rows of the ``listed_files``, which are Parquet files with the columns of ``schema``, beside their ``file_path``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def together() -> Iterator[pa.RecordBatch]:
            paths = [path for path, part in zip(origins, parts, strict=True) for _ in range(part.num_rows)]
            yield from pa.Table.from_batches(parts).append_column("file_path", pa.array(paths, "string")).combine_chunks().to_batches()

        parts, origins, held = [], [], 0
        for listed in batches:
            for path in listed.column("file_path").to_pylist():
                with pa.OSFile(path) as file:
                    for part in pq.ParquetFile(file).iter_batches():
                        parts.append(part)
                        origins.append(path)
                        held += part.num_rows
                        if held >= 10_000:
                            yield from together()
                            parts, origins, held = [], [], 0
        if parts:
            yield from together()

    return _dealt(files).mapInArrow(read, StructType([*schema, StructField("file_path", StringType())]))


def parquet_row_counts(files: DataFrame) -> DataFrame:
    """``rows`` of each of the ``listed_files``, which are Parquet files, beside its path and size; ``uri`` is the path as Spark spells it."""
    spelled = _speller()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for listed in batches:
            paths = listed.column("file_path").to_pylist()
            rows = [pq.read_metadata(path).num_rows for path in paths]
            more = [pa.array([spelled(path) for path in paths], "string"), pa.array(rows, "int64")]
            yield pa.RecordBatch.from_arrays([*listed.columns, *more], ["file_path", "file_size", "uri", "rows"])

    return _dealt(files).mapInArrow(count, f"{_FILES}, uri string, rows bigint")
