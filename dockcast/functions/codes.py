"""Value encodings: integer text, condition codes, forecast rounding."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default weather condition codes, as the stored history export carries them.
DEFAULT_CONDITION_CODES = {"Clear": 1, "Clouds": 2}

# An optionally signed run of decimal digits, nothing around it.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def parse_int_text(text: Column) -> Column:
    """Text holding an optionally signed decimal integer -> INT, else NULL.

    Spaces, empty strings, fractions and values outside INT give NULL.
    """
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


# A decimal number with an optional sign, fraction and exponent, nothing around it.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_double_text(text: Column) -> Column:
    """Text holding a decimal number -> DOUBLE, else NULL."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def encode_condition(main: Column, mapping: Mapping[str, int] | None = None) -> Column:
    """Map condition text to an integer code; unknown or NULL text gives NULL.

    Matching is exact, so case and spaces matter.
    """
    mapping = DEFAULT_CONDITION_CODES if mapping is None else mapping
    if not mapping:
        return F.lit(None).cast("int")
    pairs = []
    for text, code in mapping.items():
        pairs += [F.lit(text), F.lit(int(code))]
    return F.try_element_at(F.create_map(*pairs), main).cast("int")


def round_forecast(x: Column) -> Column:
    """Round a model output to whole bikes, halves to even, no clipping."""
    return F.bround(x, 0).cast("int")
