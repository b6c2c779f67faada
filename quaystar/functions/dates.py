"""Date arithmetic that is independent of the session's time zone and locale."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    datediff,
    element_at,
    expr,
    lit,
    month,
    sequence,
    split,
    transform,
    trunc,
    unix_date,
    year,
)

# Month labels used in the orders fact table.
MONTH_NAMES = "JANUARY FEBRUARY MARCH APRIL MAY JUNE JULY AUGUST SEPTEMBER OCTOBER NOVEMBER DECEMBER"


def month_name(date_col: str) -> Column:
    """Return the full English month name in uppercase."""
    return element_at(split(lit(MONTH_NAMES), " "), month(date_col))


def month_start(date_col: str) -> Column:
    """Truncate `date_col` to the first day of the month."""
    return trunc(date_col, "month")


def week_start(date_col: str) -> Column:
    """Return the Monday on or before `date_col`."""
    return trunc(date_col, "week")


def month_number(date_col: Column | str) -> Column:
    """Return a month index counted from year 0, so that consecutive months differ by 1."""
    return year(date_col) * 12 + month(date_col)


def date_range(start: Column | str, end: Column | str) -> Column:
    """Return an array of all dates from `start` to `end`, inclusive."""
    return transform(sequence(unix_date(start), unix_date(end)), date_from_unix_date)


def is_in_dates(date_col: str, dates: Collection[date]) -> Column:
    """Build an IN predicate as one SQL string, so hundreds of dates need only one JVM call."""
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(dates))
    return expr(f"{date_col} IN ({literals})") if dates else lit(False)


def preparation_days() -> Column:
    """Return the number of days from order to shipment."""
    return datediff("date_expedition", "date_commande")


def transit_days() -> Column:
    """Return the number of days from shipment to delivery."""
    return datediff("date_livraison", "date_expedition")


def delay_days() -> Column:
    """Return the number of days from order to delivery; negative if the dates are out of order."""
    return datediff("date_livraison", "date_commande")
