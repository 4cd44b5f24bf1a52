"""Date parsing and period arithmetic.

Wide extracts name their periods in column names (``md_sept19``, ``pct_bb_2017``); those names
are schema, decoded once on the driver.  Dates stored as text are parsed per row by Spark.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# English month names in calendar order; a month token is read by its first three letters.
MONTH_NAMES = [
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
]

_MONTH_SUFFIX = re.compile(r"^(?P<family>.+)_(?P<mon>[A-Za-z]{3,})(?P<yy>\d{2})$")
_YEAR_SUFFIX = re.compile(r"^(?P<family>.+)_(?P<yyyy>\d{4})$")


def period_from_label(column_name: str) -> tuple[str, dt.date] | None:
    """Splits a wide column name into its measure family and the period it holds.

    ``md_aug19`` and ``md_sept19`` give ``("md", 2019-08-01)`` and ``("md", 2019-09-01)``: the
    first three letters of the token name the month, case ignored, and the century is 20.
    ``pct_bb_2017`` gives ``("pct_bb", 2017-01-01)``.  Other names give ``None``.
    """
    m = _MONTH_SUFFIX.match(column_name)
    if m:
        prefix = m.group("mon")[:3].lower()
        months = [name[:3] for name in MONTH_NAMES]
        if prefix in months:
            return m.group("family"), dt.date(2000 + int(m.group("yy")), months.index(prefix) + 1, 1)
        return None
    m = _YEAR_SUFFIX.match(column_name)
    if m:
        return m.group("family"), dt.date(int(m.group("yyyy")), 1, 1)
    return None


def parse_month_first(col: Column | str, formats: tuple[str, ...] = ("MM/dd/yyyy", "M/d/yyyy")) -> Column:
    """Parses month-first text dates, trying each format in turn; text matching none gives null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(*[F.try_to_date(c, fmt) for fmt in formats])


def month_number(text: Column | str) -> Column:
    """The month 1-12 named by text: a full English name, its first three letters, or 1-12.

    Surrounding white space and case are ignored; anything else gives null.
    """
    c = F.lower(F.btrim(F.col(text) if isinstance(text, str) else text, F.lit(" \t\n\r\f\v")))
    expr = F.when(
        c.rlike("^[0-9]{1,2}$") & (c.try_cast("int") >= 1) & (c.try_cast("int") <= 12), c.try_cast("int")
    )
    for i, name in enumerate(MONTH_NAMES):
        expr = expr.when(c.isin(name, name[:3]), F.lit(i + 1))
    return expr


def month_start_from_parts(year: Column | str, month: Column | str) -> Column:
    """First day of ``year`` and textual ``month``; null when the month cannot be read."""
    y = F.col(year) if isinstance(year, str) else year
    m = month_number(month)
    return F.when(m.isNotNull() & y.isNotNull(), F.make_date(y, m, F.lit(1)))


def months_between_starts(later: Column | str, earlier: Column | str) -> Column:
    """Whole months from ``earlier`` to ``later``, exact integer arithmetic on year and month."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.year(a) * 12 + F.month(a)) - (F.year(b) * 12 + F.month(b))


def calendar_features(df: DataFrame, time: str = "first_day_of_month") -> DataFrame:
    """Adds ``month`` (1-12) and ``year`` of the period column."""
    return df.withColumns({"month": F.month(time), "year": F.year(time)})
