"""Date and time expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F


def _date_lit(value) -> Column:
    if value is None:
        return F.current_date()
    if isinstance(value, Column):
        return value.cast("date")
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def at_midnight(value) -> Column:
    """Midnight at the start of a date (None: today), as a timestamp without time zone."""
    return _date_lit(value).cast("timestamp_ntz")


def completed_years(birthdate, as_of) -> Column:
    """Whole years from ``birthdate`` to ``as_of`` (None: today).

    A birthday counts once its month and day are reached, so a 29 February
    birthday is reached on 1 March in common years.  Null in, null out.
    """
    b = F.col(birthdate) if isinstance(birthdate, str) else birthdate
    a = _date_lit(as_of)
    not_yet = (F.month(a) < F.month(b)) | ((F.month(a) == F.month(b)) & (F.dayofmonth(a) < F.dayofmonth(b)))
    return (F.year(a) - F.year(b) - F.when(not_yet, 1).otherwise(0)).cast("int")


def ddmmyyyy(ts) -> Column:
    """A date or timestamp written as DD/MM/YYYY."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(c, "dd/MM/yyyy")


def hours_between(start, end) -> Column:
    """Exact hours from ``start`` to ``end``, seconds included; negative if
    ``end`` comes first; null when either is null."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return (e - s).cast("interval second").cast("decimal(18,6)").cast("double") / 3600
