"""Exact means and the two rounding modes used in reports."""

from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, try_divide


class RoundingMode(Enum):
    """Tie-breaking rule for rounding values exactly halfway between two cents."""

    HALF_AWAY_FROM_ZERO = "half_away_from_zero"
    HALF_TO_EVEN = "half_to_even"

    def apply(self, value: Column, scale: int = 2) -> Column:
        return (bround if self is RoundingMode.HALF_TO_EVEN else F.round)(value, scale)


def exact_mean(total: Column, count: Column) -> Column:
    """Compute the mean from a decimal total with enough precision to round correctly to cents.

    ``avg`` keeps only six decimal places, so in a large group 0.0049996 would round to 0.005 and
    then to 0.01.
    """
    return try_divide(total, count)
