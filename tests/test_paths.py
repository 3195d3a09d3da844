"""File paths as Spark reports them, and where jobs put the files they write."""

from __future__ import annotations
from tallyline.workspace import new_folder, shared_root


def test_new_folders_live_under_the_checkpoint_root(spark):
    root = shared_root(spark)
    a, b = new_folder(spark, "out"), new_folder(spark, "out")
    assert a != b and a.startswith(root + "/tallyline/out-") and b.startswith(root + "/tallyline/out-")


def test_library_database_lives_under_the_checkpoint_root(spark):
    from tallyline.sources.catalog import DATABASE, table_name

    assert table_name(spark, "anything") == f"{DATABASE}.anything"
    location = spark.sql(f"DESCRIBE DATABASE {DATABASE}").where("info_name = 'Location'").collect()[0].info_value
    root = shared_root(spark)
    assert location.replace("file:", "").startswith(root.replace("file:", "") + "/tallyline/warehouse-")
