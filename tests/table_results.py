"""DuckDB over the test tables, and order-free comparison of rows."""

from __future__ import annotations

import math
from decimal import Decimal

TABLES = [
    "checking_ledger",
    "checking_statement",
    "ledger_entries",
    "statement_lines",
    "account_lookup",
    "statement_json_files",
    "feed_lines",
]


def duck(sf_dir: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else repr(v)
    if isinstance(v, Decimal):
        return str(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v if v is None else str(v)


def bag(rows) -> list:
    """Rows as a sorted list of normalised tuples, for order-free comparison."""
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)
