"""Calendar helpers: month starts, month arithmetic, request windows and plan checkpoints."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def next_month(day: date) -> date:
    """First day of the month after a day's."""
    return date(day.year + day.month // 12, day.month % 12 + 1, 1)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(c) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(_col(c), "month")


def month_index(c) -> Column:
    """Months since year 0, so differences are calendar-month distances."""
    c = _col(c)
    return F.year(c) * 12 + F.month(c)


def months_between_months(start, end) -> Column:
    """Calendar months from ``start``'s month to ``end``'s month (negative if earlier)."""
    return (month_index(end) - month_index(start)).cast("int")


def month_slices(run_date, n: int = 6) -> Column:
    """Array of (offset, month_start, month_end, stdate, enddate) for the run month and n-1 before.

    Used with ``inline`` so one job covers any number of run dates.
    """
    first = month_start(run_date)

    def slice_(k):
        start = F.add_months(first, -k)
        end = F.last_day(start)
        return F.struct(
            k.cast("int").alias("offset"),
            start.alias("month_start"),
            end.alias("month_end"),
            F.date_format(start, "yyyyMMdd").alias("stdate"),
            F.date_format(end, "yyyyMMdd").alias("enddate"),
        )

    return F.transform(F.sequence(F.lit(0), F.lit(n - 1)), slice_)


def plan_checkpoint(c, close_month: bool = False) -> Column:
    """Plan date the contracting report freezes against for a run date.

    Days 1-9 give the 1st of the month, 10-19 the 10th, later days the 20th.
    In month-close mode it is the 20th of the previous month.
    """
    c = _col(c)
    first = month_start(c)
    if close_month:
        return F.date_add(F.add_months(first, -1), 19)
    day = F.dayofmonth(c)
    return (
        F.when(day < 10, first)
        .when(day < 20, F.date_add(first, 9))
        .otherwise(F.date_add(first, 19))
    )


def report_month(c, close_month: bool = False) -> Column:
    """Month the contracting report describes for a run date."""
    first = month_start(c)
    return F.add_months(first, -1) if close_month else first


def completion_pct(done, total) -> Column:
    """round(100 * done / total) half up; NULL when the total is NULL or 0."""
    done, total = _col(done), _col(total)
    ratio = F.try_divide(done.cast("decimal(20,0)") * F.lit(100), total)
    return F.when(total.isNotNull() & (total != 0), F.round(ratio, 0))


def ntz(value) -> Column:
    """A timestamp without time zone from a Column, datetime, date or ISO text.

    Python datetimes are passed as ISO text, so the value does not depend on the
    session or machine time zone.
    """
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if hasattr(value, "isoformat"):
        value = value.isoformat(sep=" ") if hasattr(value, "hour") else value.isoformat()
    return F.lit(str(value)).cast("timestamp_ntz")
