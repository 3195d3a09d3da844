"""Intermediate tables written below the session's shared folder.

A table written there cuts the lineage: its rows survive a lost executor and are not
computed again by the steps that read them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline import workspace


class Scratch:
    """Intermediate tables of one job. ``drop`` removes only folders this object wrote."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folders: dict[int, str] = {}

    def save(self, df: DataFrame, label: str) -> DataFrame:
        """Write ``df`` as Parquet and return it as read back."""
        folder = workspace.new_folder(self.spark, label)
        df.write.parquet(folder)
        saved = self.spark.read.schema(df.schema).parquet(folder)
        self._folders[id(saved)] = folder
        return saved

    def drop(self, *tables: DataFrame) -> None:
        """Remove the files of saved tables that no later step reads."""
        for table in tables:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self._folders.pop(id(table)))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
