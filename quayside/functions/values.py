"""Value parsing expressions.

Every helper returns a Column built from Spark's own functions, so parsing
stays inside whole-stage code generation and never fails a job under ANSI
mode: unreadable input becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional minus sign, digits, optional point and digits.
PLAIN_DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"

# Exactly dd-MM-yy, two digits per field.
DDMMYY_PATTERN = r"\A[0-9]{2}-[0-9]{2}-[0-9]{2}\z"

SECONDS_PER_DAY = 86400
HALF_DAY = 43200


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_outer_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def plain_decimal_text(c: Column | str) -> Column:
    """The stripped text when it is a plain decimal number, else null."""
    stripped = strip_outer_space(c)
    return F.when(stripped.rlike(PLAIN_DECIMAL_PATTERN), stripped)


def plain_decimal(c: Column | str, precision: int = 38, scale: int = 6) -> Column:
    """Read text as a plain decimal number; anything else is null."""
    return plain_decimal_text(c).try_cast(f"decimal({precision},{scale})")


def truncate_decimal(c: Column | str, scale: int = 0) -> Column:
    """Truncate a decimal toward zero to ``scale`` decimals (``-2.7`` -> ``-2``)."""
    x = _col(c)
    return F.when(x >= 0, F.floor(x, F.lit(scale))).otherwise(F.ceil(x, F.lit(scale)))


def ddmmyy_to_date(c: Column | str, pivot_year: int = 2000) -> Column:
    """Parse exactly ``dd-MM-yy`` into a date; ``yy`` names the year in
    ``[pivot_year, pivot_year + 99]`` ending in ``yy``.  Anything else, or a
    day that does not exist, is null."""
    x = _col(c)
    yy = F.substring(x, 7, 2).cast("int")
    year = F.lit(pivot_year) + F.pmod(yy - F.lit(pivot_year % 100), F.lit(100))
    iso = F.concat_ws(
        "-", F.lpad(year.cast("string"), 4, "0"), F.substring(x, 4, 2), F.substring(x, 1, 2)
    )
    return F.when(x.rlike(DDMMYY_PATTERN), F.try_to_date(iso, "yyyy-MM-dd"))


def seconds_of_day(c: Column | str) -> Column:
    """Time of day of a timestamp in whole seconds since midnight."""
    ts = _col(c)
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.floor(F.second(ts)).cast("int")


def hhmmss(seconds: Column) -> Column:
    """Format seconds since midnight (wrapped into one day) as ``HH:mm:ss``."""
    s = F.pmod(seconds, F.lit(SECONDS_PER_DAY))
    # concat (not concat_ws) so that a missing time stays null.
    return F.concat(
        F.lpad(F.floor(s / 3600).cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad(F.floor(F.pmod(s, F.lit(3600)) / 60).cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad(F.pmod(s, F.lit(60)).cast("string"), 2, "0"),
    )


def signed_day_offset(arrival_seconds: Column, expected_seconds: Column) -> Column:
    """Arrival minus expected time of day, moved into ``[-43200, 43199]``
    so that windows crossing midnight compare correctly."""
    return (
        F.pmod(arrival_seconds - expected_seconds + F.lit(HALF_DAY), F.lit(SECONDS_PER_DAY))
        - F.lit(HALF_DAY)
    )
