"""Parsing of blood pressure text such as ``"120/80"``.

A valid text is, in full: an optional sign, ASCII digits, ``/``, an optional sign, ASCII
digits, then any number of trailing ``/``. Both numbers must fit a 32-bit signed integer
and be positive. Spaces, other characters and line breaks make the text invalid.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# \A and \z anchor the whole text; "$" would also match before a final line break.
PRESSURE_PATTERN = r"\A([+-]?[0-9]+)/([+-]?[0-9]+)/*\z"


def _part(text: Column, group: int) -> Column:
    # regexp_extract gives "" when the text does not match; try_cast turns that, and any
    # number outside the 32-bit range, into NULL.
    return F.regexp_extract(text, PRESSURE_PATTERN, group).try_cast("int")


def systolic(text: Column) -> Column:
    return _part(text, 1)


def diastolic(text: Column) -> Column:
    return _part(text, 2)


def pressure_is_valid(systolic_col: Column, diastolic_col: Column) -> Column:
    """True when both parsed values are present and positive; never NULL."""
    return F.coalesce((systolic_col > 0) & (diastolic_col > 0), F.lit(False))
