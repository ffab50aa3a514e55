"""Sums and ratios.

Dollar amounts are summed as whole micros (millionths of a dollar). Integer addition is exact in a double
(up to nine billion dollars, beyond which a double cannot represent six decimals anyway), so totals do not
depend on partitioning, and a credit offsets its charge to exactly 0.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, try_divide

from millrace.functions import ColumnOrName, as_column

MICROS_PER_USD = 1_000_000.0


def micros(usd: ColumnOrName) -> Column:
    """Convert a dollar amount to the nearest whole number of micros."""
    return rint(as_column(usd) * MICROS_PER_USD)


def sum_usd(usd: ColumnOrName, over: WindowSpec | None = None) -> Column:
    """Return the exact sum of dollar amounts per group or over a window, or 0.0 if there are none."""
    total = F.sum(micros(usd))
    return zero_if_null(total if over is None else total.over(over)) / MICROS_PER_USD


def subtract_usd(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the exact difference between two dollar amounts."""
    return (micros(left) - micros(right)) / MICROS_PER_USD


def zero_if_null(value: ColumnOrName) -> Column:
    return coalesce(value, lit(0))


def safe_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide two columns, returning 0.0 if the divisor is 0 or either operand is null."""
    return coalesce(try_divide(dividend, divisor), lit(0.0))


def cost_per_acquisition() -> Column:
    """Compute spend per purchase (CPA) from the `spend_usd` and `purchases` columns."""
    return safe_divide("spend_usd", "purchases").alias("cost_per_acquisition")


def return_on_ad_spend() -> Column:
    """Compute revenue per dollar spent (ROAS) from the `revenue_usd` and `spend_usd` columns."""
    return safe_divide("revenue_usd", "spend_usd").alias("return_on_ad_spend")
