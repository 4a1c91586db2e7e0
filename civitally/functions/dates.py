"""Calendar expressions: week buckets, months, date labels, fractional years."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civitally.functions.text import col_of


def week_ending(c, end_day: str = "FRI") -> Column:
    """Label of the week (the day after ``end_day`` to ``end_day``) containing the timestamp or date.

    ``next_day`` is strictly after its argument, so starting one day early maps
    the end day itself onto itself.
    """
    return F.next_day(F.date_sub(F.to_date(col_of(c)), 1), end_day)


def month_start(c) -> Column:
    """First day of the calendar month."""
    return F.trunc(F.to_date(col_of(c)), "month")


def month_label(c) -> Column:
    """Month printed as 'yyyy-MM'."""
    return F.date_format(col_of(c), "yyyy-MM")


def iso_label(c) -> Column:
    return F.date_format(col_of(c), "yyyy-MM-dd")


def long_label(c) -> Column:
    """'6 January 2023'."""
    return F.date_format(col_of(c), "d MMMM yyyy")


def ordinal_suffix(day: Column) -> Column:
    """English ordinal suffix of a day of month: st, nd, rd, th (11th, 12th, 13th)."""
    return (
        F.when((day % 100).between(11, 13), "th")
        .when(day % 10 == 1, "st")
        .when(day % 10 == 2, "nd")
        .when(day % 10 == 3, "rd")
        .otherwise("th")
    )


def ordinal_label(c) -> Column:
    """'6th Jan 2023'."""
    d = col_of(c)
    day = F.dayofmonth(d)
    return F.concat(day.cast("string"), ordinal_suffix(day), F.lit(" "), F.date_format(d, "MMM yyyy"))


def month_year_label(c) -> Column:
    """'Jan 2023'."""
    return F.date_format(col_of(c), "MMM yyyy")


def year_label(c) -> Column:
    return F.date_format(col_of(c), "yyyy")


def decimal_year(c) -> Column:
    """Fractional year: year + (day of year - 1) / days in that year."""
    d = F.to_date(col_of(c))
    y = F.year(d)
    days_in_year = F.datediff(F.make_date(y + 1, F.lit(1), F.lit(1)), F.make_date(y, F.lit(1), F.lit(1)))
    return y + (F.dayofyear(d) - 1) / days_in_year
