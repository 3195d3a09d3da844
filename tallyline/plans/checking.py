"""One checking account: its hand-kept ledger against the bank's statement.

Entries pair with statement lines of the same date text whose amount equals the
ledger amount or lies within 1% of it (the ledger is the base). The ledger's text
file spells its memo column ``Descritpion``; results call it ``Description``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators.reconcile import control_totals, count_amounts, discrepancies, reconcile_pairs
from tallyline.operators.text import fuzzy_filter, with_search_features
from tallyline.plans.tables import CHECKING_LEDGER, CHECKING_LEDGER_DDL, CHECKING_STATEMENT, load
from tallyline.sources.catalog import publish_temp_view, publish_view, register_external, save_table, table_name
from tallyline.sources.delimited import read_delimited

_L = "CAST(CAST(l.TranAmount AS VARCHAR) AS DECIMAL(23,2))"
_S = "CAST(CAST(s.TranAmount AS VARCHAR) AS DECIMAL(23,2))"
_MATCHED_PAIRS = """
FROM checking_ledger l
JOIN checking_statement s
  ON l.TranDate = s.TranDate
 AND (s.TranAmount = l.TranAmount OR ABS(s.TranAmount - l.TranAmount) < l.TranAmount / 100)
"""

# The result of each job below stated in SQL (DuckDB, over the tables as views); the tests compare them.
CHECKING_DISCREPANCIES_SQL = f"""
SELECT * FROM (
  SELECT {_S} - {_L} AS Diff, l.TranDate,
         l.TranRef AS ledger_TranRef, l.TranAmount AS ledger_TranAmount, l.Descritpion AS ledger_Description,
         s.TranRef AS stmt_TranRef, s.TranAmount AS stmt_TranAmount, s.Description AS stmt_Description
  {_MATCHED_PAIRS}
) WHERE Diff <> 0
"""

CHECKING_TOTALS_SQL = f"""
SELECT CAST(SUM({_S}) AS DECIMAL(33,2)) AS SumBankSide,
       CAST(SUM({_L}) AS DECIMAL(33,2)) AS SumMySide,
       CAST(SUM({_S}) - SUM({_L}) AS DECIMAL(34,2)) AS Diff
{_MATCHED_PAIRS}
"""

SEARCH_TERM = "Bill"


def checking_pairs(ledger: DataFrame, statement: DataFrame, banded: bool = True) -> DataFrame:
    """Matched (entry, statement line) pairs of one account, keyed by the date text.

    Columns: Diff (statement cents - ledger cents), TranDate, ledger_TranRef,
    ledger_TranAmount, ledger_Description, stmt_TranRef, stmt_TranAmount,
    stmt_Description.
    """
    if "Descritpion" in ledger.columns:
        ledger = ledger.withColumnRenamed("Descritpion", "Description")
    return reconcile_pairs(ledger, statement, ["TranDate"], base="ledger", banded=banded)


def _stored_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return checking_pairs(load(spark, data_dir, CHECKING_LEDGER), load(spark, data_dir, CHECKING_STATEMENT))


def checking_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched checking pairs whose amounts differ after rounding to cents."""
    return discrepancies(_stored_pairs(spark, data_dir))


def checking_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of control totals over the matched checking pairs."""
    ledger, statement = (
        count_amounts(load(spark, data_dir, table), ["TranDate"]) for table in (CHECKING_LEDGER, CHECKING_STATEMENT)
    )
    return control_totals(reconcile_pairs(ledger, statement, ["TranDate"], base="ledger"), counted=True)


def ingest_checking_ledger(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Load the ledger's tab-separated file into a managed table and answer SQL from a session view.

    Types are inferred unless ``schema`` (DDL) is given.
    """
    table = save_table(read_delimited(spark, path, schema=schema), "checking_ledger")
    return publish_temp_view(table, "checking_ledger_rows")


def ingest_checking_statement(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Load the statement's tab-separated file into a managed table (types inferred unless given)."""
    return save_table(read_delimited(spark, path, schema=schema), "checking_statement")


def reconcile_checking_files(
    spark: SparkSession, ledger_path: str, statement_path: str, tables: str = "recon_"
) -> DataFrame:
    """Load both delivered files into managed tables and pair them.

    The tables are named with the prefix ``tables`` (``recon_checking_ledger``,
    ``recon_checking_statement``), apart from the tables the ingest jobs replace.
    """
    ledger = save_table(read_delimited(spark, ledger_path), tables + "checking_ledger")
    statement = save_table(read_delimited(spark, statement_path), tables + "checking_statement")
    return checking_pairs(ledger, statement)


def checking_external_table(spark: SparkSession, path: str) -> DataFrame:
    """Declare a typed table over the ledger's text file, in place, and select all its rows."""
    return register_external(
        spark,
        "checking_ledger_text",
        path,
        CHECKING_LEDGER_DDL,
        format="csv",
        options={"sep": "\t", "header": "true", "escape": '"'},
    )


def checking_clean_view(spark: SparkSession, path: str) -> DataFrame:
    """A persistent view over the declared ledger table: the memo column under its right
    name, plus ``Description_2_3``, three characters from the second."""
    checking_external_table(spark, path)
    source = table_name(spark, "checking_ledger_text")
    return publish_view(
        spark,
        "checking_ledger_clean",
        "SELECT TranDate, TranRef, TranAmount, Descritpion AS Description, "
        f"substring(Descritpion, 2, 3) AS Description_2_3 FROM {source}",
    )


def checking_description_search(spark: SparkSession, path: str, term: str = SEARCH_TERM) -> DataFrame:
    """Cleaned ledger rows whose memo holds the term's letters in order and is at least
    twice its length, with the term's position, edit distance and the memo's sentences."""
    clean = checking_clean_view(spark, path)
    return with_search_features(fuzzy_filter(clean, "Description", term), "Description", term, sentences=True)
