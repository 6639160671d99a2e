"""Date and timestamp expressions, including those with engine-specific semantics.

Timestamps are timezone-naive and are not converted here, so the session time zone has no effect.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_add,
    date_format,
    datediff,
    dayofmonth,
    dayofweek,
    dayofyear,
    expr,
    extract,
    floor,
    lit,
    make_dt_interval,
    quarter,
    sequence,
    transform,
    trunc,
    unix_micros,
    weekofyear,
    when,
    year,
)

from ledgerferry.dialects import Dialect

# Date range of the reporting calendar.
CALENDAR_START_DATE = date(2020, 1, 1)
CALENDAR_END_DATE = date(2030, 12, 31)
# The ERP stores unset dates as timestamps at or before this cutoff.
UNSET_DATE_CUTOFF = date(1900, 1, 1)


def date_literal(day: date) -> Column:
    return expr(f"DATE '{day.isoformat()}'")


def midnight_literal(day: date) -> Column:
    return expr(f"TIMESTAMP_NTZ '{day.isoformat()}'")


def in_date_range(
    moment: Column,
    start_date: date = CALENDAR_START_DATE,
    end_date: date = CALENDAR_END_DATE,
) -> Column:
    """Check whether a timestamp is in an inclusive date range. Supports predicate pushdown."""
    return (moment >= midnight_literal(start_date)) & (
        moment < midnight_literal(date.fromordinal(end_date.toordinal() + 1))
    )


def reported_day(moment: Column, dialect: Dialect = Dialect.PGSQL) -> Column:
    """Return the date reported in a mart. Only PostgreSQL marts replace unset dates with null."""
    day = moment.cast("date")
    if Dialect(dialect) is Dialect.MYSQL:
        return day
    return when(moment > midnight_literal(UNSET_DATE_CUTOFF), day)


def days_between(start: Column, end: Column, dialect: Dialect) -> Column:
    """Count calendar days for MySQL, or 24-hour periods truncated toward zero for PostgreSQL."""
    if Dialect(dialect) is Dialect.MYSQL:
        return datediff(end.cast("date"), start.cast("date"))
    return extract(lit("DAY"), end - start)


def seconds_between(start: Column, end: Column) -> Column:
    return (end - start).cast("decimal(20,6)").cast("double")


def week_of_year(day: Column, dialect: Dialect) -> Column:
    """Return the week number: zero-based and starting on Sunday for MySQL, ISO for PostgreSQL."""
    if Dialect(dialect) is Dialect.MYSQL:
        return floor((dayofyear(day) + 7 - dayofweek(day)) / 7).cast("int")
    return weekofyear(day)


def year_of_week(day: Column, dialect: Dialect) -> Column:
    """Return the year for `week_of_year`. ISO and calendar years can differ around New Year."""
    if Dialect(dialect) is Dialect.MYSQL:
        return year(day)
    return extract(lit("YEAROFWEEK"), day)


def year_month(moment: Column) -> Column:
    """Format a timestamp as year and month, e.g. `2024-07`."""
    return date_format(trunc(moment.cast("date"), "month"), "yyyy-MM")


def year_quarter(moment: Column) -> Column:
    """Format a timestamp as year and quarter, e.g. `2024-T3`."""
    return concat(year(moment), lit("-T"), quarter(moment))


def to_utc(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to a naive timestamp in UTC."""
    since_epoch = expr("INTERVAL 1 MICROSECOND") * unix_micros(timestamp)
    return midnight_literal(date(1970, 1, 1)) + since_epoch


def truncate_to_seconds(moment: Column) -> Column:
    """Drop the fractional seconds from a timestamp."""
    return moment - make_dt_interval(secs=extract(lit("SECOND"), moment) % 1)


def calendar_days() -> Column:
    """Return an array of all dates in the reporting calendar."""
    offsets = sequence(lit(0), lit((CALENDAR_END_DATE - CALENDAR_START_DATE).days))
    return transform(
        offsets, lambda offset: date_add(date_literal(CALENDAR_START_DATE), offset)
    )


def calendar_months() -> Column:
    """Return an array of all month start dates in the reporting calendar."""
    return F.filter(calendar_days(), lambda day: dayofmonth(day) == 1)
