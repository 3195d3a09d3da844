"""Text search, features and token counts over descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.text import (
    edit_distance,
    sentences_of_words,
    split_on_spaces,
    text_position,
    text_slice,
)


def fuzzy_filter(df: DataFrame, column: str, term: str) -> DataFrame:
    """Keep rows whose edit distance to ``term`` lies in [len(term), length(text) - len(term)].

    The distance is at least ``length(text) - len(term)`` and equals it exactly when
    the term's letters occur in the text in order, so this keeps texts at least twice
    as long as the term that hold its letters in order (case-sensitive). Null never
    passes.
    """
    n = len(term)
    return df.where(edit_distance(column, term).between(F.lit(n), F.length(column) - F.lit(n)))


def regex_filter(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Keep rows whose text contains a match of ``pattern`` (Java regex, unanchored)."""
    return df.where(F.col(column).rlike(pattern))


def with_search_features(df: DataFrame, column: str, term: str, sentences: bool = False) -> DataFrame:
    """Add ``<term>_position`` and ``<term>_distance`` (lower-cased term), and optionally ``sentences``."""
    key = term.lower()
    cols = {
        f"{key}_position": text_position(column, term),
        f"{key}_distance": edit_distance(column, term),
    }
    if sentences:
        cols["sentences"] = sentences_of_words(column)
    return df.withColumns(cols)


def with_text_features(df: DataFrame, column: str, term: str, pos: int = 2, length: int = 3) -> DataFrame:
    """Add a slice, the term's position and distance, the length and the sentences of ``column``."""
    key = term.lower()
    return df.withColumns(
        {
            f"{column}_{pos}_{length}": text_slice(column, pos, length),
            f"{key}_position": text_position(column, term),
            f"{key}_distance": edit_distance(column, term),
            f"{column.lower()}_length": F.length(column),
            "sentences": sentences_of_words(column),
        }
    )


def tokenize(df: DataFrame, column: str, keep: list[str] | None = None, out: str = "word") -> DataFrame:
    """One row per piece of ``column`` split at single spaces; a null text gives no rows."""
    return df.select(*(keep or []), F.explode(split_on_spaces(column)).alias(out))


def count_tokens(tokens: DataFrame, column: str = "word") -> DataFrame:
    """Occurrences per distinct token. Works on a batch frame or a stream alike.

    Spark counts partially in each task before the shuffle by token, so a very
    common token costs one row per task, not a hot partition.
    """
    return tokens.groupBy(column).count()
