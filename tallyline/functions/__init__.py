"""Column expressions built only from Spark's built-in functions (JVM side, code-generated)."""

from tallyline.functions.amounts import amount_difference, cents, within_tolerance
from tallyline.functions.text import (
    edit_distance,
    sentences_of_words,
    split_on_spaces,
    text_position,
    text_slice,
)

__all__ = [
    "amount_difference",
    "cents",
    "edit_distance",
    "sentences_of_words",
    "split_on_spaces",
    "text_position",
    "text_slice",
    "within_tolerance",
]
