"""Period parsing and month labels.

A period cell may be written in many shapes. Each accepted shape is matched
against the whole (stripped) text; its parts are then checked by Spark's strict
date parser, so impossible dates such as ``2/30/2024`` give null. The label is
the date formatted with the system's strftime-style ``period_format``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerwise.functions.text import strip_ws

# English month names and their three-letter abbreviations, January first.
MONTH_NAMES = ("january", "february", "march", "april", "may", "june", "july",
               "august", "september", "october", "november", "december")
MONTH_ABBREVIATIONS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug",
                       "sep", "oct", "nov", "dec")

# strftime directives a period format may use, and their Spark pattern letters.
STRFTIME_TO_SPARK = {"%Y": "yyyy", "%y": "yy", "%m": "MM", "%d": "dd",
                     "%B": "MMMM", "%b": "MMM"}

# Accepted shapes, in the order they are tried: name, regex over the whole
# text, and where year / month / day / hour / minute / second sit among the
# parts of the text split at '-', '/', ' ' and ':' (``name`` marks a month
# written as a full name or a three-letter abbreviation).
_FORMS = (
    ("Y-M-D", r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", dict(y=1, m=2, d=3)),
    ("Y-M-D H:mm:ss", r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}$",
     dict(y=1, m=2, d=3, hh=4, mi=5, ss=6)),
    ("Y-M", r"^[0-9]{4}-[0-9]{1,2}$", dict(y=1, m=2)),
    ("M/D/Y", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", dict(m=1, d=2, y=3)),
    ("M/D/Y H:mm", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}$",
     dict(m=1, d=2, y=3, hh=4, mi=5)),
    ("MonthName-Y", r"^[A-Za-z]+-[0-9]{4}$", dict(name="full", y=2)),
    ("Mon-Y", r"^[A-Za-z]+-[0-9]{4}$", dict(name="abbr", y=2)),
    ("MonthName Y", r"^[A-Za-z]+ [0-9]{4}$", dict(name="full", y=2)),
    ("Mon Y", r"^[A-Za-z]+ [0-9]{4}$", dict(name="abbr", y=2)),
    ("M-Y", r"^[0-9]{1,2}-[0-9]{4}$", dict(m=1, y=2)),
)

FORM_NAMES = tuple(name for name, _, _ in _FORMS)

_SPLIT = r"[-/ :]"


# The same shapes in three groups, for :func:`date_of_period`.
_TIME = "([01]?[0-9]|2[0-3]):[0-5][0-9]"
_YEAR_FIRST = f"^[0-9]{{4}}-[0-9]{{1,2}}(-[0-9]{{1,2}}( {_TIME}:[0-5][0-9])?)?$"
_MONTH_FIRST = f"^([0-9]{{1,2}})/([0-9]{{1,2}})/([0-9]{{4}})( {_TIME})?$"
_MONTH_AND_YEAR = "^([0-9]{1,2}-|[A-Za-z]+[- ])[0-9]{4}$"


def _month_lookup(names: tuple[str, ...], kind: str = "int") -> Column:
    numbers = {name: number % 12 + 1 for number, name in reversed([*enumerate(names)])}
    return F.create_map(*[F.lit(x) for pair in numbers.items() for x in pair]).cast(f"map<string, {kind}>")


def _days_in_month(y: Column, m: Column) -> Column:
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    return (F.when(m == 2, F.when(leap, 29).otherwise(28))
            .when(m.isin(4, 6, 9, 11), 30)
            .otherwise(31))


def valid_date(y: Column, m: Column, d: Column) -> Column:
    """The date, or null when month or day is out of range (no exception)."""
    ok_month = m.between(1, 12)
    return F.when(ok_month, F.when(d.between(1, _days_in_month(y, m)), F.make_date(y, m, d)))


def _form_date(text: Column, pieces: Column, pattern: str, parts: dict) -> Column:
    """The date the text denotes under one shape, or null."""
    def part(i: int) -> Column:
        return F.try_element_at(pieces, F.lit(i)).try_cast("int")

    year = part(parts["y"])
    if "name" in parts:
        names = MONTH_NAMES if parts["name"] == "full" else MONTH_ABBREVIATIONS
        month = F.try_element_at(_month_lookup(names), F.lower(F.try_element_at(pieces, F.lit(1))))
    else:
        month = part(parts["m"])
    day = part(parts["d"]) if "d" in parts else F.lit(1)
    date = valid_date(year, month, day)
    if "hh" in parts:
        ok = (part(parts["hh"]) <= 23) & (part(parts["mi"]) <= 59)
        if "ss" in parts:
            ok = ok & (part(parts["ss"]) <= 59)
        date = F.when(ok, date)
    if "name" in parts:
        date = F.when(month.isNotNull(), date)
    return F.when(text.rlike(pattern), date)


def clean_period_text(raw: Column, month_column: Column | bool = False) -> Column:
    """Stripped text; in ``Month`` columns ``_`` is read as ``-``."""
    text = strip_ws(raw)
    if isinstance(month_column, bool):
        return F.translate(text, "_", "-") if month_column else text
    return F.when(month_column, F.translate(text, "_", "-")).otherwise(text)


def period_pieces(text: Column) -> Column:
    """The parts of cleaned period text, split at '-', '/', ' ' and ':'."""
    return F.split(text, _SPLIT)


def date_of_period(text: Column) -> Column:
    """The date of cleaned period text (see :func:`clean_period_text`) in any accepted shape, else null.

    The text is rewritten as year, month and day, and Spark's strict cast checks that the day
    exists. This is evaluated for every row, so it stays small enough for the JVM to compile.
    """
    month = F.regexp_replace(text, "[- ][0-9]{4}$", "")
    return (F.when(text.rlike(_YEAR_FIRST), F.substring_index(text, " ", 1))
            .when(text.rlike(_MONTH_FIRST), F.regexp_replace(text, _MONTH_FIRST, "$3-$1-$2"))
            .when(text.rlike(_MONTH_AND_YEAR), F.concat(
                F.right(text, F.lit(4)), F.lit("-"), F.coalesce(F.try_element_at(_month_lookup(MONTH_NAMES + MONTH_ABBREVIATIONS, "string"), F.lower(month)), month)))
            .try_cast("date"))


def form_of_period(raw: Column, text: Column, pieces: Column) -> Column:
    """Name of the first shape under which the cell is a valid date.

    ``blank`` for null or empty text, ``unreadable`` when no shape fits.
    """
    out = F.when(raw.isNull() | (text == ""), F.lit("blank"))
    for name, pattern, parts in _FORMS:
        out = out.when(_form_date(text, pieces, pattern, parts).isNotNull(), F.lit(name))
    return out.otherwise(F.lit("unreadable"))


def parse_period(raw: Column, month_column: Column | bool = False) -> Column:
    """The date of a raw period cell (convenience form for small inputs)."""
    return date_of_period(clean_period_text(raw, month_column))


def period_form(raw: Column, month_column: Column | bool = False) -> Column:
    """Shape name of a raw period cell (convenience form for small inputs)."""
    text = clean_period_text(raw, month_column)
    return form_of_period(raw, text, period_pieces(text))


def strftime_pattern(fmt: Column) -> Column:
    """Translate a strftime period format into a Spark datetime pattern.

    Letters outside directives are quoted so they print literally.
    """
    quoted = F.regexp_replace(F.regexp_replace(fmt, "'", "''"),
                              r"(?<!%)([A-Za-z]+)", "'$1'")
    for directive, letters in STRFTIME_TO_SPARK.items():
        quoted = F.replace(quoted, F.lit(directive), F.lit(letters))
    return quoted


def has_only_known_directives(fmt: Column) -> Column:
    """True when every ``%`` directive of the format is one we can translate."""
    known = "".join(d[1] for d in STRFTIME_TO_SPARK)
    return ~fmt.rlike(rf"%([^{known}]|$)")


def period_label(date: Column, spark_pattern: Column) -> Column:
    """Month label of a date in the given Spark pattern (per-row patterns allowed)."""
    return F.call_function("date_format", date, spark_pattern)


def label_month(label: Column, spark_pattern: Column) -> Column:
    """Inverse of :func:`period_label` for month labels: the first day of the month."""
    return F.call_function("try_to_date", label, spark_pattern)
