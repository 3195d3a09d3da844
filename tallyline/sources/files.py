"""Files behind tables: single data files, partition folders and file inventories.

File names and sizes come from Spark's hidden ``_metadata`` column, so the listing
and the row counts are computed by the executors that read the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyline.sources.paths import file_name_of
from tallyline.sources.small_files import line_counts, listed_files, mounted_folder


def read_partition(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """One Parquet data file (or folder) read by path; partition values in folder names are not columns."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_partition_dir(
    spark: SparkSession,
    path: str,
    base_path: str,
    schema: StructType | str | None = None,
) -> DataFrame:
    """A partition folder read by path, with partition columns recovered from the folder names.

    ``base_path`` is the table's root. Without ``schema`` Spark infers partition
    column types from the folder names; a schema that names them fixes their types.
    """
    reader = spark.read.option("basePath", base_path)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def content_version(spark: SparkSession, path: str) -> str:
    """Changes whenever a file at ``path`` (a file, or a folder of files) is added, removed or rewritten."""
    files = spark.read.format("binaryFile").load(path)
    each = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return "-".join(map(str, files.agg(F.count(F.lit(1)), F.sum(each)).first()))


def file_inventory(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per data file behind a file-based frame: ``keys``, file_path, file_size, rows."""
    keys = keys or []
    return (
        df.select(
            *keys,
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_size").alias("file_size"),
        )
        .groupBy(*keys, "file_path", "file_size")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def landing_inventory(
    spark: SparkSession,
    path: str | list[str],
    header_lines: int = 1,
    file_pattern: str | None = None,
) -> DataFrame:
    """Text files under ``path``: file_name (decoded, without folder), file_size, rows.

    ``rows`` counts lines after the first ``header_lines`` of each file; a file with
    only a header counts zero, and a file of zero bytes has no lines to list it by.
    ``file_pattern`` keeps only matching file names. Every byte is read once, in
    parallel. The files of a mounted folder are also listed by tasks, however many there are.
    """
    rows = F.greatest(F.col("_lines") - F.lit(header_lines), F.lit(0)).cast("bigint").alias("rows")
    folder = mounted_folder(spark, path)
    if folder:
        counted = line_counts(listed_files(spark, folder, file_pattern)).withColumnRenamed("lines", "_lines")
        return counted.where("_lines > 0").select(F.element_at(F.split("file_path", "/"), -1).alias("file_name"), "file_size", rows)
    reader = spark.read.option("pathGlobFilter", file_pattern) if file_pattern else spark.read
    lines = reader.text(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_size").alias("file_size"),
    )
    per_file = lines.groupBy("file_path", "file_size").agg(F.count(F.lit(1)).alias("_lines"))
    return per_file.select(file_name_of(F.col("file_path")).alias("file_name"), "file_size", rows)
