"""Money parsing. Amounts are ``decimal(18,2)`` end to end, never floats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_money(c) -> Column:
    """Dotted decimal text as ``decimal(18,2)``; NULL if it is not a number."""
    return _col(c).try_cast(MONEY)


def parse_french_amount(c, empty_as_zero: bool = True) -> Column:
    """French-format money such as ``4 473,95``.

    Plain, no-break and narrow no-break spaces are deleted and the decimal
    comma becomes a point. NULL or empty text gives 0 (a blank payroll cell
    means nothing was paid); malformed text such as ``n/a`` gives NULL.
    """
    text = F.translate(F.regexp_replace(_col(c), "[\\x{0020}\\x{00A0}\\x{202F}]", ""), ",", ".")
    parsed = text.try_cast(MONEY)
    if not empty_as_zero:
        return parsed
    return F.when(text.isNull() | (text == ""), F.lit(0).cast(MONEY)).otherwise(parsed)


def net_amount(credit, debit) -> Column:
    """Credit minus debit; NULL if either is NULL or not a number."""
    return (to_money(credit) - to_money(debit)).try_cast(MONEY)


def money_sum(c) -> Column:
    """Sum of money as ``decimal(28,2)``; NULL over no non-NULL value."""
    return F.sum(_col(c)).cast(MONEY_TOTAL)
