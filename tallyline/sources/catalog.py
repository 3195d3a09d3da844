"""Catalog tables and views: managed, partitioned and external tables; session and persistent views.

Tables live in one database of the library. When the session's catalog does not
know that database yet, it is created at a fresh folder under the shared
checkpoint root, so a managed table never collides with files an earlier session
left behind; a persistent catalog keeps the database and its location.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyline.workspace import new_folder

DATABASE = "tallyline"
_PARTITIONS_IN_CATALOG = "spark.sql.hive.manageFilesourcePartitions"


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def table_name(spark: SparkSession, name: str) -> str:
    """Qualified name of ``name`` in the library's database, creating the database if needed."""
    if "." in name:
        return name
    if not spark.catalog.databaseExists(DATABASE):
        location = new_folder(spark, "warehouse")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(DATABASE)} LOCATION {_literal(location)}")
    return f"{DATABASE}.{name}"


def save_table(
    df: DataFrame,
    name: str,
    format: str = "parquet",
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Create or wholly replace managed table ``name`` (schema and layout too); return it read back."""
    spark = df.sparkSession
    full = table_name(spark, name)
    writer = df.write.mode("overwrite").format(format)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(full)
    return spark.table(full)


def create_partitioned(spark: SparkSession, name: str, schema: StructType, partition_by: list[str]) -> str:
    """Create or wholly replace managed Parquet table ``name``, without rows; return its folder.

    Spark finds the partitions of this table in its folders, so files may be added without the catalog.
    """
    full, before = table_name(spark, name), spark.conf.get(_PARTITIONS_IN_CATALOG)
    columns = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema)
    spark.sql(f"DROP TABLE IF EXISTS {_quote(full)}")
    spark.conf.set(_PARTITIONS_IN_CATALOG, False)
    try:
        spark.sql(f"CREATE TABLE {_quote(full)} ({columns}) USING parquet PARTITIONED BY ({', '.join(map(_quote, partition_by))})")
    finally:
        spark.conf.set(_PARTITIONS_IN_CATALOG, before)
    return table_folder(spark, name)


def table_folder(spark: SparkSession, name: str) -> str:
    """The folder that a catalog table's files lie in."""
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(table_name(spark, name))}")
    return described.where("col_name = 'Location'").collect()[-1].data_type


def set_table_properties(spark: SparkSession, name: str, properties: Mapping[str, str]) -> None:
    """Record key-value properties on a catalog table."""
    pairs = ", ".join(f"{_literal(k)} = {_literal(str(v))}" for k, v in properties.items())
    spark.sql(f"ALTER TABLE {_quote(table_name(spark, name))} SET TBLPROPERTIES ({pairs})")


def table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    """The properties of a catalog table; empty if the table does not exist."""
    full = table_name(spark, name)
    if not spark.catalog.tableExists(full):
        return {}
    return {r[0]: r[1] for r in spark.sql(f"SHOW TBLPROPERTIES {_quote(full)}").collect()}


def read_table(spark: SparkSession, name: str, where: str | None = None) -> DataFrame:
    """A catalog table by name, optionally filtered; a filter on partition columns prunes folders."""
    df = spark.table(table_name(spark, name))
    return df.where(where) if where else df


def register_external(
    spark: SparkSession,
    name: str,
    path: str,
    schema: str,
    format: str = "csv",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Drop table ``name`` if present and declare it over ``path`` with a typed schema.

    The data stays where it is, in its own format: no copy is made, and later reads
    see later edits of the files.
    """
    full = table_name(spark, name)
    spark.sql(f"DROP TABLE IF EXISTS {_quote(full)}")
    opts = ", ".join(f"{_literal(k)} {_literal(str(v))}" for k, v in (options or {}).items())
    spark.sql(
        f"CREATE TABLE {_quote(full)} ({schema}) USING {format}"
        + (f" OPTIONS ({opts})" if opts else "")
        + f" LOCATION {_literal(path)}"
    )
    return spark.table(full)


def publish_temp_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` to SQL for this session as ``name``; return ``SELECT *`` from it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(f"SELECT * FROM {_quote(name)}")


def publish_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Create or replace persistent view ``name`` over catalog tables; return its rows.

    A persistent view may not depend on a temporary one, so ``query`` reads tables.
    """
    full = table_name(spark, name)
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(full)} AS {query}")
    return spark.table(full)
