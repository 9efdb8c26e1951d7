"""Money arithmetic in decimals, so that rounding is exact and engine independent."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Value-added tax factor applied to paid amounts (23%).
TAX_FACTOR = Decimal("1.23")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_money(c, precision: int = 18, scale: int = 2) -> Column:
    """A double amount as an exact decimal, rounded half up; NaN gives null."""
    c = _col(c)
    return F.when(~F.isnan(c), c.cast(f"decimal({precision},{scale})"))


def with_tax(c, factor: Decimal = TAX_FACTOR) -> Column:
    """Amount times the tax factor, rounded half up to cents on the exact 2-decimal amount."""
    return F.round(to_money(c) * F.lit(factor), 2).cast("double")


def rounded_mean(total: Column, n: Column, places: int = 2) -> Column:
    """Exact mean ``total / n`` of integral (or cent) sums, rounded half up (away from zero).

    Works in integer arithmetic: ``(2 * |s| * 10^p + n) div (2 * n)``, so no binary
    rounding can flip a half. ``total`` must be integral (sum of ints) and ``n`` > 0;
    gives null when ``n`` is 0 or ``total`` null.
    """
    scale = 10 ** places
    s = total.cast("decimal(38,0)")
    q = (F.abs(s) * F.lit(2 * scale) + n).cast("decimal(38,0)")
    d = (n * F.lit(2)).cast("decimal(38,0)")
    units = F.call_function("div", q, d)
    signed = F.when(s < 0, -units).otherwise(units)
    return F.when(n > 0, signed.cast("double") / F.lit(float(scale)))


def rounded_mean_decimal(total: Column, n: Column, scale: int = 2, out: str = "decimal(16,2)") -> Column:
    """Exact mean of a decimal sum with ``scale`` places, rounded half up to the same places."""
    cents = (total * F.lit(10 ** scale)).cast("decimal(38,0)")
    q = F.abs(cents) * F.lit(2) + n
    d = n * F.lit(2)
    units = F.call_function("div", q.cast("decimal(38,0)"), d.cast("decimal(38,0)"))
    signed = F.when(cents < 0, -units).otherwise(units)
    return F.when(n > 0, (signed.cast("decimal(38,0)") / F.lit(10 ** scale)).cast(out))


def display_amount(c, places: int = 2) -> Column:
    """Text for reports: thousands grouped and ``places`` decimals (12,345.60)."""
    return F.format_number(_col(c), places)
