"""Parsers for the text an ERP export carries: dates, amounts and tax IDs.

Each parser is a Column expression built from Spark's own functions, so it runs
inside whole-stage code generation and returns NULL instead of failing on bad
text (ANSI mode stays on).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Day, month and year of 'd.M.yyyy', or year, month and day of 'yyyy-M-d', day and month with one or
# two digits, and an optional ' H:mm'. Any other text matches as a whole, without groups.
_DATE = (r"^(?:(\d{1,2})\.(\d{1,2})\.(\d{4})|(\d{4})-(\d{1,2})-(\d{1,2}))( \d{1,2}:\d{2})?\z"
         r"|^[\s\S]*\z")
# A dotted date whose first number can be a month.
_MONTH_FIRST = r"^(0?\d|1[0-2])\.(\d+)\.(\d+)"
# A signed decimal number with an optional exponent; ',' is its decimal mark and '.' may stand anywhere.
_NUMBER = (r"^\.*+(?:[+-]\.*+)?(?:\d[\d.]*+(?:,[\d.]*+)?|,\.*+\d[\d.]*+)"
           r"(?:[eE]\.*+(?:[+-]\.*+)?\d[\d.]*+)?\z")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: str | Column, day_first: bool = True) -> Column:
    """Parse export date text into a zone-less timestamp.

    Accepts 'd.M.yyyy' and 'yyyy-M-d', each optionally followed by ' H:mm'.
    With ``day_first`` (the default) dotted text is day.month.year. With
    ``day_first=False`` the legacy reading applies: a first number of 12 or
    less is the month, a larger one the day. Impossible dates, blanks and any
    other text give NULL.

    One replacement puts either form in ISO order and leaves '--' of all other text,
    which no cast accepts. Parsing runs once per line in every job, so it is kept this short.
    """
    text = _col(c)
    if not day_first:
        text = F.regexp_replace(text, _MONTH_FIRST, "$3-$1-$2")
    return F.regexp_replace(text, _DATE, "$3$4-$2$5-$1$6$7").try_cast(T.TimestampNTZType())


def parse_decimal(c: str | Column, precision: int = 20, scale: int = 4) -> Column:
    """Parse an export amount: '.' is a thousands separator, ',' the decimal mark.

    Every '.' is deleted and ',' becomes '.', then the text must be a signed
    decimal (an exponent is allowed). The value is rounded half up to ``scale``
    places; anything else, or a value too large for the type, is NULL.
    """
    text = _col(c)
    plain = F.replace(F.replace(text, F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    return F.when(text.rlike(_NUMBER), plain.try_cast(T.DecimalType(precision, scale)))


def clean_tax_id(c: str | Column) -> Column:
    """Delete every character that is not a Unicode letter, digit, '_' or white space."""
    return F.regexp_replace(_col(c), r"(?U)[^\p{L}\p{Nd}_\s]", "")
