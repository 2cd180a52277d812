"""Exact arithmetic on accuracy and points.

Floating-point sums depend on row order, and therefore on partitioning. Every mean here is computed
from an integer sum instead, so results are deterministic and equal means compare equal.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_hundredths(ex: Column) -> Column:
    """Convert an accuracy percentage to integer hundredths, the precision it was recorded at."""
    return F.rint(ex * 100).cast("bigint")


def mean_ex(ex: Column) -> Column:
    """Aggregate accuracy percentages to their unrounded mean; null if there are no non-null values."""
    return F.try_divide(F.sum(to_hundredths(ex)), F.count(ex) * 100)


def rounded_ratio(total: Column, count: Column, scale: int = 1) -> Column:
    """Round ``scale * total / count`` to the nearest integer, with ties away from zero.

    Only the remainder is scaled before dividing, so a large total cannot overflow. Returns null if ``count`` is 0.
    """
    quotient = F.call_function("div", total, count)
    rounding_offset = F.when(total < 0, -count).otherwise(count)
    scaled_fraction = F.call_function(
        "div", total % count * (2 * scale) + rounding_offset, count * 2
    )
    return F.when(count > 0, quotient * scale + scaled_fraction)
