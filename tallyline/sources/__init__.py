"""Readers and writers: delimited text, JSON statements, Parquet partitions and catalog tables."""

from tallyline.sources.catalog import (
    publish_temp_view,
    publish_view,
    read_table,
    register_external,
    save_table,
    table_name,
)
from tallyline.sources.files import file_inventory, landing_inventory, read_partition, read_partition_dir

__all__ = [
    "file_inventory",
    "landing_inventory",
    "publish_temp_view",
    "publish_view",
    "read_partition",
    "read_table",
    "register_external",
    "save_table",
    "table_name",
]
