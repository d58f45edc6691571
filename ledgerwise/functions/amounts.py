"""Exact decimal amounts from cell text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerwise.functions.text import is_blank, strip_ws

# Parsed amounts keep four decimal places; sums widen to the largest decimal.
AMOUNT_TYPE = "decimal(18,4)"
TOTAL_TYPE = "decimal(38,4)"

# A plain decimal numeral: optional sign, digits, optional fraction, no exponent.
_PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def amount_from_text(text: Column) -> Column:
    """Stripped cell text as ``decimal(18,4)`` (rounded half-up), or null when unreadable."""
    return F.when(text.rlike(_PLAIN_DECIMAL), text.try_cast(AMOUNT_TYPE))


def parse_amount(raw: Column) -> Column:
    """The cell as ``decimal(18,4)`` (rounded half-up), or null when unreadable.

    Thousands separators, parentheses, currency signs, ``NA``, ``-`` and blanks
    are rejected rather than guessed at.
    """
    return amount_from_text(strip_ws(raw))


def is_bad_amount(raw: Column) -> Column:
    """True for a non-blank cell that :func:`parse_amount` rejects."""
    return ~is_blank(raw) & parse_amount(raw).isNull()


def total(c: Column) -> Column:
    """Sum of a decimal column as ``decimal(38,4)``; null when every value is null."""
    return F.sum(c).cast(TOTAL_TYPE)
