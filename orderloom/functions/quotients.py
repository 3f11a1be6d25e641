"""Ratios and percentages of exact amounts. Each returns null when the divisor is zero or null."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _to_micros(amount: Column | str) -> Column:
    return F.rint(_to_column(amount).cast("double") * 1e6)


def ratio(dividend: Column | str, divisor: Column | str) -> Column:
    """Return the unrounded ratio of two amounts with up to six decimal places, as a double.

    Spark's decimal division would keep only six decimal places. Scaling both operands to whole millionths also
    ensures that equivalent fractions give identical results, so they tie when ranked.
    """
    return F.try_divide(_to_micros(dividend), _to_micros(divisor))


def percent(part: Column | str, whole: Column | str) -> Column:
    """Return one count as an unrounded percentage of another."""
    return F.try_divide(_to_column(part) * 100.0, whole)


def rounded_ratio(amount: Column | str, count: Column | str) -> Column:
    """Divide an amount by a count, rounding half away from zero to two decimal places.

    The remainder is subtracted before dividing to avoid double rounding, which can be off by a cent.
    """
    amount = _to_column(amount).cast("decimal(30,2)")
    count = F.nullif(_to_column(count), F.lit(0))
    half_cents = amount * 200 + F.when(amount < 0, -count).otherwise(count)
    return ((half_cents - half_cents % (count * 2)) / (count * 200)).cast(
        "decimal(30,2)"
    )


def rounded_percent(part: Column | str, whole: Column | str) -> Column:
    """Return one count as a percentage of another, rounded half up to two decimal places."""
    return rounded_ratio(_to_column(part) * 100, whole).cast("decimal(5,2)")
