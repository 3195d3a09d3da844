"""Jobs over the multi-account ledger alone: typing, date quarantine, bounds, profiles and text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators.conform import conform_ledger_types, quarantine_bad_dates
from tallyline.operators.layout import key_bounds, table_profile
from tallyline.operators.search import search, store_index
from tallyline.operators.text import (
    count_tokens,
    fuzzy_filter,
    regex_filter,
    tokenize,
    with_search_features,
    with_text_features,
)
from tallyline.plans.tables import ACCOUNT_LOOKUP, LEDGER_ENTRIES, STATEMENT_LINES, load
from tallyline.sources.catalog import save_table
from tallyline.workspace import new_folder

SEARCH_TERM = "Bill"
# Pattern of the regex filter: unanchored, so it means "contains an upper-case A".
CAPITAL_A_PATTERN = "[A-M]*A"

# A valid ledger date in DuckDB: exactly MM-dd-yy naming a real day, years 2000-2099.
_LEDGER_DAY = (
    "CASE WHEN regexp_matches(TranDate, '^[0-9]{2}-[0-9]{2}-[0-9]{2}$') THEN "
    "CAST(try_strptime('20' || substr(TranDate, 7, 2) || '-' || substr(TranDate, 1, 2) || '-' "
    "|| substr(TranDate, 4, 2), '%Y-%m-%d') AS DATE) END"
)

# The result of each job below stated in SQL (DuckDB, over the tables as views); the tests compare them.
CONFORMED_LEDGER_SQL = f"""
SELECT AccountId, {_LEDGER_DAY} AS TranDate, TranRef, TranAmount, Description FROM ledger_entries
"""

BAD_DATE_ROWS_SQL = f"""
SELECT AccountId, TranDate, TranRef, TranAmount, Description,
       CASE WHEN TranDate IS NULL THEN 'missing' ELSE 'unparsable' END AS reason
FROM ledger_entries WHERE TranDate IS NULL OR ({_LEDGER_DAY}) IS NULL
"""

ACCOUNT_ID_BOUNDS_SQL = """
SELECT MIN(AccountId) AS minAccountId, MAX(AccountId) AS maxAccountId FROM ledger_entries
"""

BILL_SEARCH_SQL = """
SELECT AccountId, TranDate, TranRef, TranAmount, Description,
       CAST(instr(Description, 'Bill') AS INTEGER) AS bill_position,
       CAST(length(Description) - 4 AS INTEGER) AS bill_distance
FROM ledger_entries
WHERE length(Description) >= 8 AND regexp_matches(Description, '(?s)B.*i.*l.*l')
"""

CAPITAL_A_ROWS_SQL = """
SELECT AccountId, TranDate, TranRef, TranAmount, Description FROM ledger_entries
WHERE regexp_matches(Description, '[A-M]*A')
"""

DESCRIPTION_TOKENS_SQL = """
SELECT AccountId, unnest(string_split(Description, ' ')) AS word
FROM ledger_entries WHERE Description IS NOT NULL
"""

DESCRIPTION_WORD_COUNTS_SQL = """
SELECT word, COUNT(*) AS count FROM (
  SELECT unnest(string_split(Description, ' ')) AS word
  FROM ledger_entries WHERE Description IS NOT NULL
) GROUP BY word
"""

RECONCILIATION_TABLE_PROFILE_SQL = """
SELECT 'ledger_entries' AS table_name, 'AccountId' AS column_name, 'bigint' AS data_type,
       COUNT(*) AS row_count, COUNT(AccountId) AS non_null_count FROM ledger_entries
UNION ALL SELECT 'ledger_entries', 'TranDate', 'string', COUNT(*), COUNT(TranDate) FROM ledger_entries
UNION ALL SELECT 'ledger_entries', 'TranRef', 'bigint', COUNT(*), COUNT(TranRef) FROM ledger_entries
UNION ALL SELECT 'ledger_entries', 'TranAmount', 'double', COUNT(*), COUNT(TranAmount) FROM ledger_entries
UNION ALL SELECT 'ledger_entries', 'Description', 'string', COUNT(*), COUNT(Description) FROM ledger_entries
UNION ALL SELECT 'statement_lines', 'AccountName', 'string', COUNT(*), COUNT(AccountName) FROM statement_lines
UNION ALL SELECT 'statement_lines', 'TranDate', 'string', COUNT(*), COUNT(TranDate) FROM statement_lines
UNION ALL SELECT 'statement_lines', 'TranRef', 'bigint', COUNT(*), COUNT(TranRef) FROM statement_lines
UNION ALL SELECT 'statement_lines', 'TranAmount', 'double', COUNT(*), COUNT(TranAmount) FROM statement_lines
UNION ALL SELECT 'statement_lines', 'Description', 'string', COUNT(*), COUNT(Description) FROM statement_lines
UNION ALL SELECT 'statement_lines', 'StatementFile', 'string', COUNT(*), COUNT(StatementFile) FROM statement_lines
UNION ALL SELECT 'account_lookup', 'AccountId', 'bigint', COUNT(*), COUNT(AccountId) FROM account_lookup
UNION ALL SELECT 'account_lookup', 'AccountName', 'string', COUNT(*), COUNT(AccountName) FROM account_lookup
"""


def ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, LEDGER_ENTRIES)


def conformed_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger with its MM-dd-yy date text parsed to dates; other spellings become null."""
    return conform_ledger_types(ledger(spark, data_dir))


def bad_date_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows whose date is missing or not a real MM-dd-yy day, saved to their own table."""
    return save_table(quarantine_bad_dates(ledger(spark, data_dir)), "ledger_bad_dates")


def account_id_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest and largest account number in the ledger."""
    return key_bounds(ledger(spark, data_dir), "AccountId")


def reconciliation_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column types with row and non-null counts of the three reconciliation tables."""
    return table_profile(
        {name: load(spark, data_dir, name) for name in (LEDGER_ENTRIES, STATEMENT_LINES, ACCOUNT_LOOKUP)}
    )


def bill_search(spark: SparkSession, data_dir: str, term: str = SEARCH_TERM) -> DataFrame:
    """Entries whose memo holds the term's letters in order and is at least twice its length."""
    return with_search_features(fuzzy_filter(ledger(spark, data_dir), "Description", term), "Description", term)


def description_features(spark: SparkSession, data_dir: str, term: str = SEARCH_TERM) -> DataFrame:
    """Every entry with text features of its memo: slice, term position and distance,
    length and sentences of words."""
    return with_text_features(ledger(spark, data_dir), "Description", term)


def capital_a_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries whose memo contains a match of ``[A-M]*A``: any upper-case A."""
    return regex_filter(ledger(spark, data_dir), "Description", CAPITAL_A_PATTERN)


def description_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per space-separated piece of every memo, with its account."""
    return tokenize(ledger(spark, data_dir), "Description", keep=["AccountId"])


def description_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every space-separated token over all memos."""
    return count_tokens(tokenize(ledger(spark, data_dir), "Description"))


def ranked_descriptions(spark: SparkSession, data_dir: str, query: str = "Bill payment") -> DataFrame:
    """Ledger entries whose description holds a word of ``query``, with a score of relevance, from an index stored first."""
    folder = new_folder(spark, "descriptions")
    store_index(load(spark, data_dir, LEDGER_ENTRIES), "Description", folder)
    return search(spark, folder, query)
