"""Strict parsing of text fields into typed columns.

Trip files arrive as text. Spark's lenient casts accept forms a trip feed must
reject (``"1d"`` as a number, ``"2015-1-5"`` as a date, ``NaN``), so every parse
first checks the shape of the trimmed text with a regular expression and only
then casts with ``try_cast``. Anything that does not parse becomes NULL; no
expression here can fail a task, whatever the input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent. NaN, infinity, hex and type suffixes are excluded.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# An integer: optional sign and digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

# A date yyyy-MM-dd, optionally followed by a space or T and HH:mm:ss with an
# optional fraction of a second.
LENIENT_TIMESTAMP_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?$"
)

# Exactly yyyy-MM-dd HH:mm:ss, nothing before or after.
STRICT_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: Column | str) -> Column:
    """Trimmed decimal text as a double; NULL for anything else (NaN included)."""
    t = F.trim(_col(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def parse_exact_decimal(c: Column | str, precision: int = 30, scale: int = 15) -> Column:
    """Trimmed decimal text as an exact decimal(precision, scale), for floor-to-grid work.

    Doubles cannot floor ``-73.99 * 100`` exactly; the decimal value written in
    the field can. The default leaves room to multiply by a grid factor without
    Spark reducing the scale; values too large for the type are NULL.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast(f"decimal({precision},{scale})"))


def parse_int(c: Column | str, data_type: str = "int") -> Column:
    """Trimmed integer text as ``data_type``; NULL for decimals, words or overflow."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast(data_type))


def parse_timestamp(c: Column | str) -> Column:
    """Trimmed ``yyyy-MM-dd[( |T)HH:mm:ss[.f]]`` text as a wall-clock timestamp_ntz.

    A date alone is midnight. Impossible dates and times (month 13, hour 25,
    February 30) are NULL.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(LENIENT_TIMESTAMP_PATTERN), t.try_cast("timestamp_ntz"))


def parse_timestamp_strict(c: Column | str) -> Column:
    """Untrimmed text that is exactly ``yyyy-MM-dd HH:mm:ss`` and a valid instant."""
    s = _col(c)
    return F.when(s.rlike(STRICT_TIMESTAMP_PATTERN), s.try_cast("timestamp_ntz"))


def split_fields(line: Column | str) -> Column:
    """Split a raw line on every comma, quotes ignored; an empty line has one field."""
    return F.split(_col(line), ",", -1)


def field(fields: Column | str, position: int) -> Column:
    """Field ``position`` (0-based) of a split line; NULL when the line is too short."""
    return F.get(_col(fields), position)
