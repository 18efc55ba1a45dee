"""Numeric parsing, rounding and statistics. Undefined results are null rather than an error or NaN."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's built-in cast also accepts '12d', '5f', '0x1p3', 'NaN' and 'Infinity'.
_DECIMAL_PATTERN = (
    r"\A\s*+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\s*+\z"
)


def parse_number(cell: Column) -> Column:
    """Parse a text cell as a double, returning null unless it is a finite decimal number."""
    # No invalid value that the cast accepts starts with 1-9 and ends in a digit, so most cells can skip the regex.
    can_skip_regex = (
        (cell >= "1") & (cell < ":") & F.right(cell, F.lit(1)).between("0", "9")
    )
    value = F.when(
        can_skip_regex | cell.rlike(_DECIMAL_PATTERN), cell.try_cast("double")
    )
    # Modulo infinity preserves finite values and turns overflow into NaN without parsing twice.
    return F.nanvl(value % math.inf, F.lit(None))


def first_integer(cell: Column) -> Column:
    """Extract the first sequence of ASCII digits as a bigint, or null if it is missing or overflows."""
    return F.regexp_extract(cell, "[0-9]+", 0).try_cast("long")


def round2(value: Column) -> Column:
    """Round to two decimals as NumPy does: scale by 100, then round half to even. Never returns -0.0."""
    return F.rint(value * 100) / 100 + 0.0


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as an unrounded percentage of ``denominator``."""
    return F.try_divide(numerator, denominator) * 100


def rounded_percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, rounded to two decimals."""
    return round2(percent(numerator, denominator))


def percent_of_rows(condition: Column) -> Column:
    """Aggregate function: return the rounded percentage of rows matching ``condition``. Null counts as false."""
    return rounded_percent(F.count_if(condition), F.count("*"))


def has_multiple_values(value: Column | str) -> Column:
    """Aggregate function: return whether there are at least two distinct values."""
    return F.min(value) < F.max(value)


def correlation(x: Column | str, y: Column | str) -> Column:
    """Aggregate function: return the Pearson correlation of two non-null columns, or null if either is constant."""
    return F.when(
        has_multiple_values(x) & has_multiple_values(y),
        F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)),
    )


def exact(count: Column) -> Column:
    """Cast a count to ``decimal(38,0)`` to avoid overflow and precision loss when multiplying counts."""
    return count.cast("decimal(38,0)")
