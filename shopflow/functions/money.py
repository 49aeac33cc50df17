"""Money as exact two-place decimals.

Amounts are rounded half up to cents from each value's shortest decimal form
(so the double 1.005 becomes 1.01, not 1.00) and summed as decimals, which
gives the same result as rounding after every addition for the non-negative
amounts an order stream carries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
# Precision of summed money: sum() widens decimal(18,2) by ten digits.
MONEY_SUM = "decimal(28,2)"
# Stored numbers read back from text may be large; keep 38 digits.
STORED_NUMBER = "decimal(38,2)"
# The same before any rounding.
EXACT_NUMBER = "decimal(38,10)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(x: Column | str) -> Column:
    """Two-place decimal, half up; null when null or out of range.

    A double converts through its shortest decimal text, a string through
    its digits, so 2.675 becomes 2.68.
    """
    return _col(x).try_cast(MONEY)


def money_text(x: Column | str) -> Column:
    """Plain text with exactly two decimals, no exponent or grouping."""
    return _col(x).cast("decimal(38,2)").cast("string")


def in_ten_thousands(amount: Column | str, dtype: str = MONEY_SUM) -> Column:
    """``amount / 10000`` rounded half up to two places, on the exact decimal.

    10050.00 gives 1.01 and 4999.99 gives 0.50.
    """
    return (F.round(_col(amount), -2) / F.lit(10000)).cast(dtype)


def line_total(price: Column | str, num: Column | str) -> Column:
    """Line total: round the unit price to cents, multiply, round again."""
    return money(money(price) * _col(num))


def stored_number(text: Column | str) -> Column:
    """Read stored text as a decimal number rounded half up to two places.

    Plain numbers, decimals and exponents (``1.478E+05``) are accepted;
    anything else gives null, which callers treat as an absent value.
    """
    return _col(text).try_cast(STORED_NUMBER)


def exact_number(text: Column | str) -> Column:
    """Read stored text as a decimal number with ten places, to be rounded or cut later."""
    return _col(text).try_cast(EXACT_NUMBER)


def truncated(x: Column | str) -> Column:
    """Integer part of a decimal, toward zero, as a long (null if too big)."""
    return _col(x).try_cast("bigint")


def integral(text: Column | str, dtype: str = "bigint") -> Column:
    """Integer value of numeric text such as ``8``, ``"8"`` or ``2.0``.

    Null when the text is not a number, has a fractional part, or does not
    fit ``dtype``.
    """
    d = _col(text).try_cast("decimal(38,18)")
    return F.when(d == F.floor(d), d.try_cast(dtype))
