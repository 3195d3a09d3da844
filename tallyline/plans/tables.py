"""The bank tables a job reads, and their declared shapes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Table names in a data folder, one Parquet file each.
CHECKING_LEDGER = "checking_ledger"
CHECKING_STATEMENT = "checking_statement"
LEDGER_ENTRIES = "ledger_entries"
STATEMENT_LINES = "statement_lines"
ACCOUNT_LOOKUP = "account_lookup"
STATEMENT_JSON_FILES = "statement_json_files"
FEED_LINES = "feed_lines"

# Declared schemas (Spark SQL DDL).
CHECKING_LEDGER_DDL = "TranDate STRING, TranRef INT, TranAmount DOUBLE, Descritpion STRING"
STATEMENT_RECORD_DDL = "TranDate STRING, AccountName STRING, TranRef INT, TranAmount DOUBLE, Description STRING"
INCOMING_RECORD_DDL = "TranDate DATE, AccountName STRING, TranRef INT, TranAmount DOUBLE, Description STRING"
LEDGER_ENTRY_DDL = "AccountId BIGINT, TranDate STRING, TranRef BIGINT, TranAmount DOUBLE, Description STRING"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of the data folder."""
    return spark.read.parquet(table_path(data_dir, name))
