"""Calendar arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lichtenberg's form of Gauss's Easter algorithm: the offset of the paschal full moon, in days after March 21.
_LUNAR_CORRECTION = (
    "15 + (3 * ({year} div 100) + 3) div 4 - (8 * ({year} div 100) + 13) div 25"
)
_MOON_AGE = f"pmod(19 * pmod({{year}}, 19) + {_LUNAR_CORRECTION}, 30)"
_PASCHAL_FULL_MOON_OFFSET = (
    f"int({_MOON_AGE} - ({_MOON_AGE} + pmod({{year}}, 19) div 11) div 29)"
)


def easter_sunday(year_col: str) -> Column:
    """Return Gregorian Easter Sunday (the Sunday after the paschal full moon) for the year in ``year_col``."""
    return F.expr(
        f"next_day(make_date({year_col}, 3, 21) + {_PASCHAL_FULL_MOON_OFFSET.format(year=year_col)}, 'SUN')"
    )


def try_make_date(year_col: str, month_col: str, day_col: str) -> Column:
    """Build a date from year, month and day columns, or return null if any is null or the date is invalid."""
    return F.expr(
        f"date(try_make_timestamp_ntz({year_col}, {month_col}, {day_col}, 0, 0, 0))"
    )


def is_weekend(day: Column | str) -> Column:
    """Return whether a date is a Saturday or a Sunday."""
    return F.weekday(day) >= 5


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.date_sub(day, F.weekday(day))
