"""Preparing text for language-model training: filters, near-duplicates, mixing, packing, sharding.

Each module holds one operator over DataFrames; ``jobs`` applies them to a folder of
tables. Nothing else in the library imports this subpackage.
"""
