"""Lenient number parsing for values exported as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional point (or a leading
# point), optional exponent. Java's own parser also takes hex floats and 'd'/'f'
# suffixes, which a text export never means, so they are rejected up front.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
NAN_PATTERN = r"^[+-]?nan$"
POS_INF_PATTERN = r"^\+?inf(inity)?$"
NEG_INF_PATTERN = r"^-inf(inity)?$"
# White space ignored around a number: space, tab, newline, carriage return, form
# feed and vertical tab.
_EDGE_SPACE = " \t\n\r\f\u000b"


def lenient_double(text: Column) -> Column:
    """Text to double; anything that is not a plain number gives null.

    Surrounding white space is ignored. ``NaN`` and ``Infinity`` spellings (any case,
    ``inf`` included) give the IEEE values. Commas, currency signs, words and empty
    text give null, never an error, so ANSI mode can stay on.
    """
    trimmed = F.btrim(text, F.lit(_EDGE_SPACE))
    folded = F.lower(trimmed)
    return (
        F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))
        .when(folded.rlike(NAN_PATTERN), F.lit(float("nan")))
        .when(folded.rlike(POS_INF_PATTERN), F.lit(float("inf")))
        .when(folded.rlike(NEG_INF_PATTERN), F.lit(float("-inf")))
    )
