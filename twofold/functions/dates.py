"""Birth-date parsing, ages and date rendering as built-in Column expressions.

Dates are recognised from a finite list of shapes rather than guessed freely.
A value parses only when it fully matches a shape and names a real calendar
date with a year from 1677 to 2262 (the range the partner systems can hold).
``try_to_date`` keeps bad text from failing a job under ANSI mode.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from twofold.functions.text import MISSING_TOKENS, null_tokens, strip_edges

# Candidate birth-date formats, in order of preference: name -> (separator,
# Spark pattern).  Year has four digits; month and day one or two.
DATE_FORMATS: dict[str, tuple[str, str]] = {
    "dash": ("-", "yyyy-M-d"),
    "slash": ("/", "yyyy/M/d"),
}
DEFAULT_FORMATS = ("dash", "slash")

# Year, separator, month, separator (the same), day; the whole text.
_YMD_SHAPE = r"^[0-9]{4}([-/])[0-9]{1,2}\1[0-9]{1,2}$"

MIN_YEAR, MAX_YEAR = 1677, 2262


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_year_range(d: Column) -> Column:
    """The date, or null when its year lies outside 1677..2262."""
    return F.when(F.year(d).between(MIN_YEAR, MAX_YEAR), d)


def clean_date_text(c: Column | str) -> Column:
    """Date text with missing-value tokens nulled and edge white space removed."""
    return strip_edges(null_tokens(_col(c)))


def ymd_separator(text: Column) -> Column:
    """``-`` or ``/`` when cleaned text has the year-month-day shape, else ``''``."""
    return F.regexp_extract(text, _YMD_SHAPE, 1)


def _year_ok(text: Column) -> Column:
    # Four leading digits compare as text in numeric order.
    return F.substring(text, 1, 4).between(f"{MIN_YEAR:04d}", f"{MAX_YEAR:04d}")


def _parse_branches(text: Column, formats: tuple[str, ...], allowed) -> Column:
    sep = ymd_separator(text)
    out = None
    for fmt in formats:
        s, pattern = DATE_FORMATS[fmt]
        cond = (sep == s) & allowed(fmt) & _year_ok(text)
        branch = F.try_to_date(text, pattern)
        out = F.when(cond, branch) if out is None else out.when(cond, branch)
    return out


def parse_clean_lenient(text: Column, formats: tuple[str, ...] = DEFAULT_FORMATS) -> Column:
    """As :func:`parse_date_lenient` for text already cleaned by :func:`clean_date_text`."""
    return _parse_branches(text, formats, lambda fmt: F.lit(True))


def parse_date_lenient(c: Column | str, formats: tuple[str, ...] = DEFAULT_FORMATS) -> Column:
    """Parse each value on its own against ``formats``; the shape it matches decides.

    Values that fit no format, or name no real date, become null; rows stay.
    """
    return parse_clean_lenient(clean_date_text(c), formats)


def infer_date_format(first_value: Column, formats: tuple[str, ...] = DEFAULT_FORMATS) -> Column:
    """Name of the first format whose shape ``first_value`` fully matches, else null."""
    sep = ymd_separator(clean_date_text(first_value))
    code = None
    for fmt in formats:
        s, _ = DATE_FORMATS[fmt]
        code = F.when(sep == s, F.lit(fmt)) if code is None else code.when(sep == s, F.lit(fmt))
    return code


def parse_clean_with_format(text: Column, fmt: Column, formats: tuple[str, ...] = DEFAULT_FORMATS) -> Column:
    """Parse cleaned text under the one format named by ``fmt`` (a column-wide choice).

    When ``fmt`` is null, because no format fitted the deciding value, each
    value is parsed on its own as in :func:`parse_date_lenient`.
    """
    return _parse_branches(text, formats, lambda f: fmt.isNull() | (fmt == f))


def parse_date_with_format(c: Column | str, fmt: Column, formats: tuple[str, ...] = DEFAULT_FORMATS) -> Column:
    """Parse raw date text under the format named by ``fmt``; see :func:`parse_clean_with_format`."""
    return parse_clean_with_format(clean_date_text(c), fmt, formats)


def age_in_years(dob: Column | str, as_of: dt.date) -> Column:
    """Completed years at ``as_of``; the birthday itself counts.

    A 29 February birthday is reached on 1 March in other years; future dates
    give negative ages and null gives null.
    """
    # yyyymmdd numbers: their difference divided by 10000, rounded down, is
    # the year difference less one when (month, day) is still to come.  The
    # date is referenced once, which keeps pushed-down filters small.
    born = F.date_format(_col(dob), "yyyyMMdd").cast("int")
    today = as_of.year * 10000 + as_of.month * 100 + as_of.day
    return F.floor((F.lit(today) - born) / F.lit(10000)).cast("bigint")


def age_at(dob: Column | str, when: Column | str) -> Column:
    """Completed years from ``dob`` to the date ``when`` (a column), by the same rule
    as :func:`age_in_years`."""
    born = F.date_format(_col(dob), "yyyyMMdd").cast("int")
    today = F.date_format(_col(when), "yyyyMMdd").cast("int")
    return F.floor((today - born) / F.lit(10000)).cast("bigint")


def parse_dmy(text: Column | str) -> Column:
    """Date from ``dd-MM-yyyy`` text, as the final target stores birth dates; null otherwise."""
    t = _col(text)
    return F.when(t.rlike(r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$"), F.try_to_date(t, "dd-MM-yyyy"))


def format_dmy(d: Column | str) -> Column:
    """Render a date day first, ``dd-MM-yyyy``; null stays null."""
    return F.date_format(_col(d), "dd-MM-yyyy")


def format_stamp(ts: Column | str) -> Column:
    """Render a timestamp in whole seconds, ``yyyy-MM-dd HH:mm:ss``."""
    return F.date_format(_col(ts), "yyyy-MM-dd HH:mm:ss")


# Birth-date text shapes for the census of partner inputs: name, pattern, and
# the regex groups holding year, month and day.
DATE_SHAPES = (
    ("ymd_dash", r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$", (1, 2, 3)),
    ("ymd_slash", r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})$", (1, 2, 3)),
    ("dmy_dash", r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})$", (3, 2, 1)),
    ("dmy_dot", r"^([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})$", (3, 2, 1)),
    ("ymd_time", r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) [0-9]{2}:[0-9]{2}:[0-9]{2}$", (1, 2, 3)),
)


def date_shape(c: Column | str) -> tuple[Column, Column]:
    """(shape, valid) of date text: the shape name, and whether its digits,
    read as year, month and day, form a real date in the supported years.
    Null and token values are ``missing``; unknown shapes are ``other``."""
    text = strip_edges(_col(c))
    missing = text.isNull() | text.isin(*MISSING_TOKENS)
    shape = F.when(missing, F.lit("missing"))
    valid = F.when(missing, F.lit(False))
    for name, rx, (yi, mi, di) in DATE_SHAPES:
        hit = text.rlike(rx)
        ymd = F.concat_ws(
            "-",
            F.regexp_extract(text, rx, yi),
            F.regexp_extract(text, rx, mi),
            F.regexp_extract(text, rx, di),
        )
        shape = shape.when(hit, F.lit(name))
        valid = valid.when(hit, in_year_range(F.try_to_date(ymd, "yyyy-M-d")).isNotNull())
    return shape.otherwise(F.lit("other")), valid.otherwise(F.lit(False))
