"""Strict parsers for landed text: transaction ids, dates and premiums.

Each parser accepts only the listed layouts and returns NULL for anything
else, instead of guessing. Spark's lenient casts would accept ``2031-05`` as a
date or ``1,000`` nowhere at all, so every parser checks the layout first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paymart.functions.text import strip_unicode
from paymart.schema import MONEY

# A signed integer, after trimming.
_INTEGER_TEXT = r"^[+-]?[0-9]+$"
# yyyy-MM-dd, optionally followed by THH:mm:ss and nine fraction digits.
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{9})?\z"
# A decimal number: optional sign, digits with an optional point before, among or after them, optional exponent.
_NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# The start of a number below zero: a minus sign and a digit other than zero.
_NEGATIVE_TEXT = r"^-[0.]*[1-9]"


def parse_transaction_id(c: Column | str) -> Column:
    """Trimmed text read as a signed 64-bit integer; NULL otherwise or on overflow."""
    t = strip_unicode(c)
    return F.when(t.rlike(_INTEGER_TEXT), t.try_cast("bigint"))


def parse_date(c: Column | str) -> Column:
    """A date from exactly ``yyyy-MM-dd`` or ``yyyy-MM-ddTHH:mm:ss.SSSSSSSSS``.

    The calendar day must exist (``2025-02-30`` is NULL); the time is dropped.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(_DATE_TEXT), F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))


def parse_amount(c: Column | str) -> Column:
    """Trimmed decimal text rounded half up to cents, sign kept.

    ``1e3`` is 1000.00, ``1.005`` is 1.01; thousands separators, currency
    signs, infinities, NaN and words are NULL. Values too large for
    ``decimal(18,2)`` are NULL.
    """
    t = strip_unicode(c)
    return F.when(t.rlike(_NUMBER_TEXT), t.try_cast(MONEY))


def below_zero(c: Column | str) -> Column:
    """Whether a number, or text that gives one, is below zero before any rounding; false for NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(strip_unicode(c.cast("string")).rlike(_NEGATIVE_TEXT), F.lit(False))


def parse_premium(c: Column | str) -> Column:
    """A premium amount: ``parse_amount``, with values below zero as NULL, however small; zero is kept."""
    return F.when(~below_zero(c), parse_amount(c))
