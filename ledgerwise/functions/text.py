"""Text helpers shared by header matching, amount parsing and key checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space: spaces, tabs and line breaks.
_OUTER_WS = r"^\s+|\s+$"


def strip_ws(c: Column) -> Column:
    """Remove surrounding white space (``trim`` only removes spaces)."""
    return F.regexp_replace(c, _OUTER_WS, "")


def normalize_header(c: Column) -> Column:
    """Header form used for spec matching: stripped and lower-cased.

    Inner white space is kept, so ``Ledger  Date`` does not match ``Ledger Date``.
    """
    return F.lower(strip_ws(c))


def is_blank(c: Column) -> Column:
    """True for null, empty or white-space-only text."""
    return c.isNull() | (strip_ws(c) == "")


def squash_key(c: Column) -> Column:
    """Lower-cased text with every white space character removed."""
    return F.lower(F.regexp_replace(c, r"\s+", ""))
