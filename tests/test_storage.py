"""The stored ledger follows its source, and jobs refuse to write where executors can't read."""

from __future__ import annotations

import pytest
from tallyline import workspace

LEDGER = "AccountId bigint, TranDate string, TranRef bigint, TranAmount double, Description string"


def _ledger(spark, folder) -> str:
    """Made-up entries of two accounts, with dates that folder names must escape."""
    rows = [(7, "01/02 21%", 1, 1.0, "x"), (7, "01/02 21%", 2, None, None), (7, None, 3, 3.0, "y"), (7, "", 4, 4.0, "é"), (210000042, "é=1", 5, 5.0, "")]
    spark.createDataFrame(rows, LEDGER).write.parquet(f"{folder}/ledger_entries.parquet")
    return str(folder)


def _no_table(*_):
    raise AssertionError("the whole table was listed")


def test_a_cluster_needs_a_shared_folder():
    class Session:
        class conf:
            get = staticmethod(lambda key, default: default)

        class sparkContext:
            master = "spark://host:7077"
            getCheckpointDir = staticmethod(lambda: None)

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.shared_root(Session)
