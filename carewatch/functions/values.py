"""Column expressions over stored values: numbers kept as text, codes, percentages and display text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact type used to add stored values: text such as "7.5" sums without binary rounding.
NUMBER = "decimal(38,10)"


def stored_number(text: Column | str) -> Column:
    """Trimmed text read as a decimal number; anything else (``n/a``, empty text) gives null."""
    return F.trim(_col(text)).try_cast(NUMBER)


def decode(code: Column | str, mapping: dict[str, str]) -> Column:
    """Known codes mapped to their names, compared exactly; other values give null."""
    c = _col(code)
    out = None
    for key, name in mapping.items():
        out = (F.when(c == key, F.lit(name)) if out is None
               else out.when(c == key, F.lit(name)))
    return out


def percent(numerator: Column, denominator: Column, scale: int, zero_as=None) -> Column:
    """``100 * n / d`` rounded half up to ``scale`` decimals, computed exactly in decimal.

    A zero or null denominator gives ``zero_as`` (null by default).
    """
    n, d = (F.round(c.cast("decimal(28,10)") * F.lit(10 ** 10).cast("decimal(11,0)")).cast("decimal(38,0)")
            for c in (numerator, denominator))
    # One integer division: dividing first and rounding the quotient would round twice.
    steps = F.call_function("div", F.abs(n) * F.lit(200 * 10 ** scale) + F.abs(d), F.nullif(F.abs(d) * 2, F.lit(0)))
    value = F.signum(n) * F.signum(d) * steps / F.lit(float(10 ** scale))
    if zero_as is None:
        return F.when(d != 0, value)
    return F.when(d != 0, value).otherwise(F.lit(float(zero_as)))


def display_number(value: Column, scale: int = 1, blank_zero: bool = True, thousands: str = ",") -> Column:
    """Display text: rounded half up, thousands grouped by ``thousands``, a trailing ``.0`` dropped.

    Zero shows as empty text when ``blank_zero``; null stays null.
    """
    rounded = F.round(value.cast(NUMBER), scale)
    text = F.format_number(rounded, scale)
    if scale > 0:
        text = F.regexp_replace(text, r"\.0+$", "")
    if thousands != ",":
        text = F.replace(text, F.lit(","), F.lit(thousands))
    if blank_zero:
        return F.when(rounded.isNull(), None).when(rounded == 0, F.lit("")).otherwise(text)
    return text


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
