"""Column expressions for arrays of bounded size, such as a top-N list or the attempts in one export."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator so downstream filters do not re-evaluate it.

    Catalyst inlines a regular projection into every predicate it pushes down, which would parse the
    same text two or three times. Filters on other columns are still pushed down to the scan.
    """
    return F.explode(F.array(value))


def total(values: Column) -> Column:
    """Sum an integer array, ignoring nulls like ``SUM``. Returns null if there are no non-null values."""
    return F.aggregate(
        values,
        F.lit(None).cast("bigint"),
        lambda acc, value: F.coalesce(acc + value, acc, value),
    )


def top_n_elements(values: Column, limit: int) -> Column:
    """Return the ``limit`` largest elements in descending order, nulls last."""
    return F.slice(F.sort_array(values, asc=False), 1, limit)


def remove_one(values: Column, value: Column) -> Column:
    """Remove the first occurrence of ``value`` from the array, if present."""
    position = F.array_position(values, value).cast("int")
    before = F.slice(values, 1, position - 1)
    after = F.slice(values, position + 1, F.size(values))
    return F.when(F.array_contains(values, value), F.concat(before, after)).otherwise(
        values
    )
