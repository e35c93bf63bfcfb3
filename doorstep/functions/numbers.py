"""Rounding and binning."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    try_divide,
    when,
)

# Floating-point error can push a mean slightly above or below an exact tie, depending on the order
# in which partitions are summed. Rounding first to this many extra places restores the tie.
_GUARD_DIGITS = 8


def round_half_away(value: Column | str, places: int) -> Column:
    """Round half away from zero and cast to double."""
    return F.round(F.round(value, places + _GUARD_DIGITS), places).cast("double")


def round_half_even(value: Column | str, places: int) -> Column:
    """Round half to even and cast to double."""
    return bround(F.round(value, places + _GUARD_DIGITS), places).cast("double")


def equal_width_bin(value: Column, lo: Column, hi: Column, n_bins: int) -> Column:
    """Return a value's 1-based bin between ``lo`` and ``hi``; 1 if they are equal, null if null."""
    bin_index = floor(try_divide((value - lo) * n_bins, hi - lo))
    clamped = least(greatest(bin_index, lit(0)), lit(n_bins - 1))
    return when(isnotnull(value), clamped + 1).cast("int")
