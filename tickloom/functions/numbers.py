"""Helpers for floating-point columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_COARSE_UNIT = 2.0**26


def split_for_stable_sum(prefix: str, value: Column) -> dict[str, Column]:
    """Split `value` into three columns that sum to it, so subtracting from running sums is numerically stable.

    In a naive sum, small values added after a very large one are lost to rounding. The first two parts are
    integer multiples of a unit and sum exactly to beyond 1e23; the third is at most 0.5 in magnitude.
    """
    coarse = F.rint(value / _COARSE_UNIT) * _COARSE_UNIT
    rounded = F.rint(value)
    return {
        f"{prefix}_coarse": coarse,
        f"{prefix}_whole": rounded - coarse,
        f"{prefix}_fraction": value - rounded,
    }


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp `value` to the range [`low`, `high`], preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def exceeds_tolerance(ratio: Column, tolerance: float) -> Column:
    """Return true where a price ratio differs from 1 by more than `tolerance`, ignoring noise past nine decimals."""
    return ~F.round(ratio, 9).between(round(1 - tolerance, 9), round(1 + tolerance, 9))
