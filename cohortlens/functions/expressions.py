"""Column expressions: matching rules, calendar keys and labels.

All are built-in Spark expressions, so they run inside whole-stage code
generation with no Python in the data path.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def folded(c: ColumnOrName) -> Column:
    """Text compared ignoring case and trailing spaces; leading spaces count."""
    return F.lower(F.rtrim(_col(c)))


def fold_text(value: str) -> str:
    return value.rstrip(" ").lower()


def folded_equals(c: ColumnOrName, value: str) -> Column:
    return folded(c) == F.lit(fold_text(value))


def folded_in(c: ColumnOrName, values: tuple[str, ...] | list[str]) -> Column:
    return folded(c).isin([fold_text(v) for v in values])


def contains_any(c: ColumnOrName, alternatives: str) -> Column:
    """True when the text contains any ``|``-separated alternative, ignoring case.

    The match is unanchored, so 'unsuccessful' contains 'succ'. NULL text gives
    NULL, which a filter drops.
    """
    return _col(c).rlike(f"(?i)({alternatives})")


def wall_clock(at: date | datetime) -> Column:
    """A zone-less time as a literal. (``lit`` of a datetime is an instant, which
    moves against zone-less columns with the session's time zone.)"""
    return F.lit(at.isoformat()).cast("timestamp_ntz")


def after(c: ColumnOrName, start: datetime, end_date: date | None = None) -> Column:
    """Strictly after ``start``; on or before ``end_date`` when one is given.

    Both bounds are literals, so they are pushed down to the Parquet scan.
    """
    cond = _col(c) > wall_clock(start)
    if end_date is not None:
        cond = cond & (F.to_date(_col(c)) <= F.lit(end_date))
    return cond


def month_start(c: ColumnOrName) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")


def month_label(c: ColumnOrName) -> Column:
    """English month name, hyphen, four-digit year: 'April-2017'."""
    return F.date_format(_col(c), "MMMM-yyyy")


def month_offset(later: ColumnOrName, anchor: ColumnOrName) -> Column:
    """Calendar-month boundaries between two times; 30 April to 1 May is 1."""
    later, anchor = _col(later), _col(anchor)
    return ((F.year(later) - F.year(anchor)) * 12 + F.month(later) - F.month(anchor)).cast("int")


def hour_start(c: ColumnOrName) -> Column:
    """The clock hour a zone-less time falls in, still zone-less."""
    c = _col(c)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def micros(c: ColumnOrName) -> Column:
    """Microseconds of a zone-less time since 1970, the same in every session time zone."""
    c = _col(c)
    days = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = F.hour(c) * 3600 + F.minute(c) * 60
    return (days * 86400 + seconds) * 1_000_000 + (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("long")


def from_micros(c: ColumnOrName) -> Column:
    """The zone-less time that ``micros`` counts from."""
    seconds = _col(c).cast("decimal(20,0)") / 1_000_000
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def half_of_month(c: ColumnOrName) -> Column:
    """'FirstHalf' for days 1 to 15, else 'SecondHalf'."""
    return F.when(F.dayofmonth(_col(c)) <= 15, F.lit("FirstHalf")).otherwise(F.lit("SecondHalf"))


def as_double(c: ColumnOrName) -> Column:
    """Money is summed as decimal and turned into double only on output."""
    return _col(c).cast("double")
