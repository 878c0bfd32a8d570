"""Parsing of exported value, time and coordinate texts.

Every parse is a ``try_`` form: text that is not a number or a time becomes NULL instead of
failing the job, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Decimal numbers and the names of NaN and infinity. A cast alone also takes suffixes
# (``5F``) and hexadecimal text.
_NUMBER = r"(?i)^[\x00-\x20]*([+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|[+-]?inf(inity)?)[\x00-\x20]*\z"


def _decimal(text: Column) -> Column:
    return F.when(text.rlike(_NUMBER), text).try_cast("double")


def parse_number(text: Column) -> Column:
    """Exported value text as a double.

    Every comma is removed first (thousands separators), so ``1,006.80`` is 1006.8 and a
    decimal comma is misread: ``12,5`` is 125.0. Outer blanks are ignored; ``NaN`` and
    ``Infinity`` give those values; other text gives NULL.
    """
    return _decimal(F.regexp_replace(text.cast("string"), ",", ""))


def is_usable_number(value: Column) -> Column:
    """True for a parsed value that is neither NULL nor NaN (infinity is usable)."""
    return value.isNotNull() & ~F.isnan(value)


def parse_timestamp(text: Column, pattern: str = "yyyy MMM dd hh:mm:ss a") -> Column:
    """Observation time text as a timestamp in the session time zone; NULL when it fails.

    The default pattern is a 12-hour clock with an English month abbreviation; month and
    AM/PM letter case are ignored. Spanish months, ISO text, impossible dates, hour 13 with
    AM/PM and one-digit days give NULL.
    """
    return F.try_to_timestamp(text, F.lit(pattern))


#: Spanish month names and the English abbreviations that the export's time pattern knows.
SPANISH_MONTHS = {
    "enero": "Jan",
    "febrero": "Feb",
    "marzo": "Mar",
    "abril": "Apr",
    "mayo": "May",
    "junio": "Jun",
    "julio": "Jul",
    "agosto": "Aug",
    "septiembre": "Sep",
    "octubre": "Oct",
    "noviembre": "Nov",
    "diciembre": "Dec",
}


def parse_foreign_timestamp(text: Column, pattern: str = "yyyy MMM dd hh:mm:ss a") -> Column:
    """Time text with a Spanish month, or in ISO form without a zone, as a timestamp; else NULL.

    The month is its Spanish name or at least the first three letters of it, in any letter case;
    the rest follows ``pattern``, whose second part is the month.
    """
    part = lambda n: F.regexp_extract(text, r"^([^ ]+) ([A-Za-z]{3,}) (.+)\z", n)
    month = F.coalesce(*(F.when((part(2) != "") & F.startswith(F.lit(name), F.lower(part(2))), short) for name, short in SPANISH_MONTHS.items()))
    spanish = parse_timestamp(F.concat(part(1), F.lit(" "), month, F.lit(" "), part(3)), pattern)
    return F.coalesce(spanish, parse_timestamp(text, "yyyy-MM-dd'T'HH:mm:ss"))


def parse_coordinate(text: Column) -> Column:
    """Coordinate text as a double, outer blanks ignored, commas kept (``4,6`` is NULL)."""
    return _decimal(F.trim(text))


def percentage(part: Column, whole: Column) -> Column:
    """``part / whole * 100`` in floating point; NULL when ``whole`` is 0 or NULL."""
    return F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0)


def lenient_text(text: Column, parsed: Column) -> Column:
    """Leftover text of a value that did not parse, with its commas removed.

    NULL when the value parsed, or the text is NULL or blank.
    """
    return F.when(
        parsed.isNull() & text.isNotNull() & (F.trim(text) != ""),
        F.regexp_replace(text, ",", ""),
    )


def finite_or_null(value: Column) -> Column:
    """The value when it is a finite number, else NULL (JSON has no NaN or infinity)."""
    return F.when(
        ~F.isnan(value) & (value != F.lit(float("inf"))) & (value != F.lit(float("-inf"))),
        value,
    )
