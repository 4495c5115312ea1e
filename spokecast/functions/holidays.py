"""Weekend and French public holiday expressions. Date arithmetic covers any year without a calendar join."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, expr

# Fixed-date French public holidays, as (month, day).
FIXED_HOLIDAYS = {
    "new_year": (1, 1),
    "labour": (5, 1),
    "victory": (5, 8),
    "national": (7, 14),
    "assumption": (8, 15),
    "all_saints": (11, 1),
    "armistice": (11, 11),
    "christmas": (12, 25),
}
# Movable French public holidays, as days after Easter Sunday.
EASTER_HOLIDAY_OFFSETS = {"easter_monday": 1, "ascension": 39, "whit_monday": 50}


def easter_sunday(year: str) -> Column:
    """Return the date of Gregorian Easter, the first Sunday after the paschal full moon.

    The full moon is computed with Lichtenberg's 1997 formulation of Gauss's Easter algorithm.
    """
    century = f"({year} div 100)"
    lunar_cycle = f"({year} % 19)"
    century_shift = f"(15 + (3 * {century} + 3) div 4 - (8 * {century} + 13) div 25)"
    full_moon_offset = f"((19 * {lunar_cycle} + {century_shift}) % 30)"
    days_after_equinox = (
        f"{full_moon_offset} - ({full_moon_offset} + {lunar_cycle} div 11) div 29"
    )
    return expr(
        f"next_day(date_add(make_date({year}, 3, 21), int({days_after_equinox})), 'Sunday')"
    )


def holiday_flag(date: str) -> Column:
    """Return 1 if the date is a public holiday, otherwise 0."""
    month_days = ", ".join(
        str(100 * month + day) for month, day in FIXED_HOLIDAYS.values()
    )
    is_fixed_holiday = expr(f"100 * month({date}) + day({date}) IN ({month_days})")
    days_after_easter = datediff(date, easter_sunday(f"year({date})"))
    # Movable holidays fall between March and June, so short-circuit the Easter calculation for other months.
    is_movable_holiday = F.month(date).between(3, 6) & days_after_easter.isin(
        *EASTER_HOLIDAY_OFFSETS.values()
    )
    return (is_fixed_holiday | is_movable_holiday).cast("int")


def weekend_flag(date: str) -> Column:
    """Return 1 if the date is a Saturday or Sunday, otherwise 0."""
    return expr(f"int(weekday({date}) >= 5)")


def holiday_dates(year: str, easter_date: str) -> Column:
    """Return a map from holiday name to date for the given year."""
    entries = [
        f"'{name}', make_date({year}, {m}, {d})"
        for name, (m, d) in FIXED_HOLIDAYS.items()
    ]
    entries += [
        f"'{name}', date_add({easter_date}, {days})"
        for name, days in EASTER_HOLIDAY_OFFSETS.items()
    ]
    return expr(f"map({', '.join(entries)})")
