"""Whole jobs. Each reads its inputs by path, runs on Spark and returns the result frame.

Jobs named ``<job>(spark, data_dir)`` read a folder holding one Parquet file per
table (``<data_dir>/ledger_entries.parquet`` and so on). Jobs over delivered files
(tab-separated text, JSON statements, text feeds) take the file paths themselves.
"""
