"""Column expressions used by the cleaners and queries.

Every function returns a ``Column`` built from Spark's own SQL functions, so the
work stays inside whole-stage code generation and never calls back into Python.
The parsers are lenient in the same way for every table: bad text becomes NULL
instead of raising, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Integer text: optional surrounding spaces, an optional sign, digits and an
# optional '.' fraction that is dropped ('4.0' -> 4, '1.7' -> 1).
INTEGER_TEXT = r"^ *([+-]?[0-9]+)(\.[0-9]*)? *\z"

# Decimal text for coordinates: a number with '.' and an optional exponent, or
# the literal NaN, with optional surrounding spaces. A decimal comma is not one.
DECIMAL_TEXT = r"^ *([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN) *\z"

# Service-day clock text: one or two hour digits, then minutes and seconds in
# 00-59. Hours may pass 23 because a service day can run past midnight.
CLOCK_TEXT = r"^[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]\z"

# A service date is exactly eight digits, yyyyMMdd.
DATE_TEXT = r"^[0-9]{8}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces only; tabs and no-break spaces stay."""
    return F.trim(_col(c), F.lit(" "))


def lower_text(c: Column | str) -> Column:
    """Lower-case text without trimming it."""
    return F.lower(_col(c))


def upper_text(c: Column | str) -> Column:
    """Upper-case text with full Unicode case mapping ('ß' becomes 'SS')."""
    return F.upper(_col(c))


def parse_integer_text(c: Column | str, to: str = "int") -> Column:
    """Parse integer text leniently into ``to`` ('int' or 'bigint').

    Out-of-range values and any text that is not an integer become NULL.
    """
    digits = F.regexp_extract(_col(c), INTEGER_TEXT, 1)
    return F.when(digits != "", digits.try_cast(to))


def parse_decimal_text(c: Column | str) -> Column:
    """Parse decimal text with '.' into a double; 'NaN' is NaN, other text NULL."""
    col = _col(c)
    return F.when(col.rlike(DECIMAL_TEXT), F.trim(col, F.lit(" ")).try_cast("double"))


def parse_service_date(c: Column | str) -> Column:
    """Parse a yyyyMMdd service date; eight digits forming a real date, else NULL."""
    text = _col(c).cast("string")
    return F.when(text.rlike(DATE_TEXT), F.try_to_date(text, "yyyyMMdd"))


def is_valid_clock(c: Column | str) -> Column:
    """True when the clock text is NULL or a whole H:MM:SS / HH:MM:SS text."""
    col = _col(c)
    return col.isNull() | col.rlike(CLOCK_TEXT)


def clock_seconds(c: Column | str) -> Column:
    """Seconds since the service day's start for a valid clock text, else NULL.

    ``h:mm:ss`` counts ``h*3600 + m*60 + s``; hours may exceed 23.
    """
    col = _col(c)
    parts = F.split(col, ":")
    h = F.get(parts, 0).try_cast("bigint")
    m = F.get(parts, 1).try_cast("bigint")
    s = F.get(parts, 2).try_cast("bigint")
    return F.when(col.rlike(CLOCK_TEXT), h * 3600 + m * 60 + s)


def coerce(c: Column | str, source: T.DataType, target: T.DataType) -> Column:
    """Convert a column of type ``source`` to ``target`` with the lenient rules.

    Text is parsed (integers, decimals, yyyyMMdd dates); numbers are cast
    without raising. A column that already has the target type is unchanged.
    """
    col = _col(c)
    if source == target:
        return col
    if isinstance(target, (T.IntegerType, T.LongType)):
        name = "int" if isinstance(target, T.IntegerType) else "bigint"
        if isinstance(source, T.StringType):
            return parse_integer_text(col, name)
        return col.try_cast(name)
    if isinstance(target, T.DoubleType):
        if isinstance(source, T.StringType):
            return parse_decimal_text(col)
        return col.try_cast("double")
    if isinstance(target, T.DateType):
        return parse_service_date(col)
    if isinstance(target, T.StringType):
        return col.cast("string")
    return col.try_cast(target.simpleString())


def key_hash(*cols: Column | str) -> Column:
    """Document id: lower-case hex SHA-256 of the values as text joined by ':'.

    Integers are written as decimal digits and dates as yyyy-MM-dd. NULL values
    are left out entirely, so (a, NULL, b) and (a, b, NULL) share an id.
    """
    return F.sha2(F.concat_ws(":", *[_col(c).cast("string") for c in cols]), 256)
