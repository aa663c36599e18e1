"""Small numeric and text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as raw text: optional sign, digits, optional point and digits.
number_text_pattern = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def strip_blanks(c: Column) -> Column:
    """Remove surrounding white space (blanks, tabs, line breaks)."""
    return F.btrim(c, F.lit(" \t\n\v\f\r"))


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL, so that it is missing everywhere (NaN > 0.5 is true in Spark)."""
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def level_suffix(value: float) -> str:
    """How a level is written in an indicator name: 4.0 -> '4', 2.5 -> '2p5', -1.0 -> 'm1'."""
    v = float(value)
    text = str(int(v)) if v.is_integer() else repr(v)
    return text.replace("-", "m").replace(".", "p")
