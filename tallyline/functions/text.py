"""Text features of transaction descriptions.

All lengths, positions and distances count Unicode characters (code points), not
bytes, and every expression is one of Spark's built-ins, so a whole pipeline of
them stays inside one generated-code stage.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A sentence ends after '!' or '?', and after '.' unless the next word starts with
# a lower-case letter ("Bill paid. thank you" is one sentence).
SENTENCE_BREAK = r"(?<=[!?])|(?<=\.)(?![^\p{L}\p{Nd}]*\p{Ll})"
# A word is a maximal run of letters or decimal digits; everything else separates.
WORD = r"[\p{L}\p{Nd}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_slice(text: Column | str, pos: int = 2, length: int = 3) -> Column:
    """``length`` characters from 1-based ``pos``; fewer if the text is shorter."""
    return F.substring(_col(text), pos, length)


def text_position(text: Column | str, term: str) -> Column:
    """First 1-based position of ``term`` (case-sensitive), 0 if absent, null for null."""
    return F.instr(_col(text), term)


def edit_distance(text: Column | str, term: str) -> Column:
    """Levenshtein distance to ``term``: single-character inserts, deletes and substitutions."""
    return F.levenshtein(_col(text), F.lit(term))


def sentences_of_words(text: Column | str) -> Column:
    """The text as a list of sentences, each a list of words; wordless sentences dropped.

    An empty text gives an empty list and a null text gives null.
    """
    pieces = F.split(_col(text), SENTENCE_BREAK, -1)
    words = F.transform(pieces, lambda s: F.regexp_extract_all(s, F.lit(WORD), 0))
    return F.filter(words, lambda w: F.size(w) > 0)


def split_on_spaces(text: Column | str) -> Column:
    """Pieces between single U+0020 spaces, empty pieces kept; tabs are not separators."""
    return F.split(_col(text), " ", -1)
