"""Column helpers the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; every other letter keeps its case."""
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def without(frame: DataFrame, *names: str) -> list[str]:
    """The frame's column names but for those given, whatever their case."""
    drop = {name.lower() for name in names}
    return [f"`{name}`" for name in frame.columns if name.lower() not in drop]
