"""Helpers for parsing the numeric strings sent by the exchange."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickweir.functions.columns import ColumnOrName, as_column

# Spark's cast also accepts 'NaN', '1.5d' and hexadecimal floats, so validate the characters first.
# Strings in the common format are too short to overflow, so they skip the finiteness check.
_SIMPLE_DECIMAL_PATTERN = r"\A[.-9]{1,300}+\z"
_DECIMAL_PATTERN = r"\A[0-9.eE +-]++\z"
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"


def parse_finite_double(text: ColumnOrName) -> Column:
    """Parse a decimal string as a finite double; null if invalid.

    A sign, an exponent and surrounding spaces are allowed.
    """
    text = as_column(text)
    number = text.try_cast("double")
    is_finite = F.abs(number) <= sys.float_info.max
    return F.when(
        text.rlike(_SIMPLE_DECIMAL_PATTERN)
        | (text.rlike(_DECIMAL_PATTERN) & is_finite),
        number,
    )


def round_half_up(number: ColumnOrName, decimals: int) -> Column:
    """Round a non-negative number half up. ``round`` would allocate a BigDecimal for every row."""
    scale = 10**decimals
    return F.floor(as_column(number) * scale + 0.5) / scale


def is_integer_text(text: Column) -> Column:
    """Return whether a string is an integer of any size (sign and surrounding spaces allowed)."""
    return text.rlike(_INTEGER_PATTERN)
