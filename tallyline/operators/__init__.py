"""DataFrame-to-DataFrame steps: reconciliation, text search and tokens, conforming, layout reports."""
from tallyline.operators.text import (
    count_tokens,
    fuzzy_filter,
    regex_filter,
    tokenize,
    with_search_features,
    with_text_features,
)
from tallyline.operators.unmatched import unmatched_rows

__all__ = [
    "count_tokens",
    "fuzzy_filter",
    "regex_filter",
    "tokenize",
    "unmatched_rows",
    "with_search_features",
    "with_text_features",
]
