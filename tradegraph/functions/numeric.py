"""Exact rounding of money and ratios.

Doubles round ties differently across engines, so ratios of non-negative integers are
rounded half up in integer arithmetic: ``(2 * a * 10^d + b) div (2 * b)`` then scaled.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from tradegraph.functions.columns import as_column


def cents(price) -> Column:
    """A price rounded half up to cents, as decimal(38,2); null stays null."""
    return F.round(as_column(price), 2).cast("decimal(38,2)")


def floor_div(a: Column, b: Column) -> Column:
    """Exact floor of ``a / b`` for non-negative whole decimals, ``b > 0``.

    Decimal division rounds its quotient to a fixed scale, so the floor of the rounded
    quotient is corrected by one step when it overshoots or undershoots.
    """
    q0 = F.floor(F.try_divide(a, b)).cast("decimal(38,0)")
    over = q0 * b > a
    under = (q0 + F.lit(1)) * b <= a
    return F.when(over, q0 - F.lit(1)).when(under, q0 + F.lit(1)).otherwise(q0).cast("decimal(38,0)")


def ratio_half_up(numerator, denominator, digits: int) -> Column:
    """``numerator / denominator`` rounded half up to ``digits`` places, as a double.

    Both arguments must be non-negative whole numbers (counts, or amounts in cents).  The
    result is null when the denominator is zero or null.
    """
    a = as_column(numerator).cast("decimal(38,0)")
    b = as_column(denominator).cast("decimal(38,0)")
    scale = 10**digits
    scaled = floor_div(a * F.lit(2 * scale) + b, b * F.lit(2))
    quotient = F.when(b > 0, scaled)
    return (quotient.cast(f"decimal(38,{digits})") / F.lit(scale)).cast("double")


def decimal_ratio_half_up(numerator, denominator, digits: int) -> Column:
    """As :func:`ratio_half_up` but returned as decimal(38,digits)."""
    a = as_column(numerator).cast("decimal(38,0)")
    b = as_column(denominator).cast("decimal(38,0)")
    scale = 10**digits
    scaled = floor_div(a * F.lit(2 * scale) + b, b * F.lit(2))
    return F.when(b > 0, (scaled / F.lit(scale)).cast(f"decimal(38,{digits})"))


def cents_units(price) -> Column:
    """A decimal(38,2) amount expressed as a whole number of cents."""
    return (as_column(price) * F.lit(100)).cast("decimal(38,0)")


BILLION = 1_000_000_000


def decimal_parts(amount) -> list[Column]:
    """Split a decimal(38,18) amount into three longs for fast exact sums.

    ``whole`` is the floor, ``nano`` the next nine decimal places and ``atto`` the last
    nine.  Sums of longs stay in Spark's fast integer path, where sums of wide decimals
    run on big-number arithmetic; :func:`combine_parts` rebuilds the exact decimal.
    Amounts must lie within the range of a long.
    """
    value = as_column(amount).cast("decimal(38,18)")
    # Narrow types before each product: Spark drops decimal places of wide results.
    fraction = F.pmod(value, F.lit(1)).cast("decimal(19,18)")
    billionths = fraction * F.lit(BILLION)
    rest = (billionths % F.lit(1)).cast("decimal(10,9)")
    return [F.floor(value).cast("long"), F.floor(billionths).cast("long"), (rest * F.lit(BILLION)).cast("long")]


def combine_parts(whole, nano, atto) -> Column:
    """The exact decimal(38,18) sum from summed ``decimal_parts``."""
    w, n, a = as_column(whole), as_column(nano), as_column(atto)
    carry = lambda part: F.call_function("div", part - F.pmod(part, F.lit(BILLION)), F.lit(BILLION))
    n2 = n + carry(a)
    a_rem = F.pmod(a, F.lit(BILLION))
    w2 = w + carry(n2)
    n_rem = F.pmod(n2, F.lit(BILLION))
    fraction = F.concat(F.lit("0."), F.lpad(n_rem.cast("string"), 9, "0"), F.lpad(a_rem.cast("string"), 9, "0")).cast("decimal(19,18)")
    return (w2.cast("decimal(19,0)") + fraction).cast("decimal(38,18)")
