"""Column expressions shared by the operators. All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money is summed as an exact decimal and returned as a double, so a total does
# not depend on the order Spark adds partial sums in (it changes with the
# partitioning). Nine decimals keep sub-penny prices exact enough.
MONEY_TYPE = "decimal(28,9)"

MICROS_PER_DAY = 86_400_000_000


def rnd(col: Column | str, digits: int) -> Column:
    """Round half to even at ``digits`` decimals: rint(x * 10^d) / 10^d."""
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


# Characters removed from both ends of identifiers: space, tab, line feed,
# vertical tab, form feed and carriage return (plain ``trim`` removes spaces only).
WHITESPACE = " \t\n\u000b\f\r"


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space, tabs included."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITESPACE))


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, null when den is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def money_sum(col: Column | str) -> Column:
    """Order-independent sum of a money column, as a double.

    Amounts beyond the exact decimal, infinite ones included, are added as doubles.
    """
    c = F.col(col) if isinstance(col, str) else col
    exact = c.try_cast(MONEY_TYPE)
    beyond = F.sum(F.when(exact.isNull(), c.cast("double")))
    total = F.sum(exact).cast("double")
    return F.when(beyond.isNull(), total).otherwise(F.coalesce(total, F.lit(0.0)) + beyond)


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, rounded towards minus infinity."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("long")

