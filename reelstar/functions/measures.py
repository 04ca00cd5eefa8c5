"""Ratios and statistics that are exact where possible and null when undefined."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    covar_samp,
    lit,
    stddev_samp,
    theta_sketch_agg,
    theta_union_agg,
    try_divide,
    when,
    zeroifnull,
)

# A theta sketch keeps the 2**14 smallest hashes: exact up to that cardinality, ~0.8% error above.
SKETCH_SIZE_BITS = 14


def total(amount: Column, where: Column | None = None) -> Column:
    """Aggregate: sum `amount`, optionally filtered by `where`. Return 0 instead of null."""
    return coalesce(F.sum(amount if where is None else when(where, amount)), lit(0))


def ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide two counts as decimals, rounding half up. Return null if `denominator` is 0."""
    quotient = try_divide(
        numerator.cast("decimal(20,0)"), denominator.cast("decimal(20,0)")
    )
    return F.round(quotient, scale).cast("double")


def percentage(numerator: Column, denominator: Column, scale: int) -> Column:
    """Return `numerator` as a percentage of `denominator`, rounded like `ratio`."""
    return ratio(numerator * 100, denominator, scale)


def float_to_double(value: Column) -> Column:
    """Cast a 32-bit float to double, preserving its decimal digits: 5.7, not 5.699999809."""
    return value.cast("string").cast("double")


def split_for_exact_sum(value: Column) -> tuple[Column, Column]:
    """Split a 32-bit float into decimal and double parts that sum to it. At least one is 0.

    The decimal part preserves the float's decimal digits, so its sum is independent of row order.
    The double part is a fallback for values that overflow the decimal type.
    """
    decimal = value.cast("string").try_cast("decimal(18,7)")
    return zeroifnull(decimal), when(
        decimal.isNull(), float_to_double(value)
    ).otherwise(0.0)


def mean_of_parts(decimal_sum: Column, double_sum: Column, count: Column) -> Column:
    """Compute the mean of `count` values from the sums of their `split_for_exact_sum` parts."""
    return try_divide(decimal_sum, count).cast("double") + try_divide(double_sum, count)


def exact_mean(value: Column) -> Column:
    """Aggregate: average 32-bit floats, summing as decimals so equal means compare equal."""
    return mean_of_parts(*map(F.sum, split_for_exact_sum(value)), F.count(value))


def correlation(a: Column, b: Column) -> Column:
    """Aggregate: compute Pearson correlation on non-null pairs; null if either side is constant."""
    a, b = when(b.isNotNull(), a), when(a.isNotNull(), b)
    # Merging partial aggregates can give a constant column a tiny variance, so compare min and max.
    both_vary = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    return when(
        both_vary, try_divide(covar_samp(a, b), stddev_samp(a) * stddev_samp(b))
    )


def distinct_sketch(value: Column) -> Column:
    """Aggregate: build a theta sketch of non-null values, unaffected by order or duplicates."""
    return theta_sketch_agg(value, SKETCH_SIZE_BITS)


def merged_sketch(sketch: Column) -> Column:
    """Aggregate: union theta sketches without double-counting shared values."""
    return theta_union_agg(sketch, SKETCH_SIZE_BITS)


def verdict(
    passed: Column, pass_label: str = "PASS", fail_label: str = "FAIL"
) -> Column:
    """Map a boolean check result to a status label."""
    return when(passed, pass_label).otherwise(fail_label)
