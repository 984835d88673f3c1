"""Sales date helpers. Feeds mix spreadsheet serials and day-first strings, even within one file."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starflow import rules
from starflow.functions.cells import NUMERIC_PATTERN

_DAY_FIRST_PATTERN = r"\A(\d{1,2})/(\d{1,2})/(\d{4})\z"
_MIN_SERIAL = (rules.EARLIEST_DATE - rules.SERIAL_EPOCH).days
_MAX_SERIAL = (rules.LATEST_DATE - rules.SERIAL_EPOCH).days


def parse_serial_date(serial: Column) -> Column:
    """Convert a spreadsheet serial number to a date; return null outside the accepted range."""
    in_range = (serial >= _MIN_SERIAL) & (serial < _MAX_SERIAL + 1)
    return F.date_add(
        F.lit(rules.SERIAL_EPOCH), F.when(in_range, F.floor(serial).cast("int"))
    )


def parse_day_first_date(cell: Column) -> Column:
    """Parse a day/month/year string; return null if invalid or outside the accepted range."""
    parsed_date = F.regexp_replace(cell, _DAY_FIRST_PATTERN, "$3-$2-$1").try_cast(
        "date"
    )
    return F.when(
        cell.rlike(_DAY_FIRST_PATTERN)
        & parsed_date.between(rules.EARLIEST_DATE, rules.LATEST_DATE),
        parsed_date,
    )


def sales_date(cell: Column) -> Column:
    """Parse a sales date in serial or day-first format; return null if invalid."""
    serial_date = parse_serial_date(cell.try_cast("double"))
    return F.when(cell.rlike(NUMERIC_PATTERN), serial_date).otherwise(
        parse_day_first_date(cell)
    )


def date_form(cell: Column) -> Column:
    """Classify the date format as 'serial', 'day_first' or 'invalid'."""
    return (
        F.when(sales_date(cell).isNull(), "invalid")
        .when(cell.rlike(NUMERIC_PATTERN), "serial")
        .otherwise("day_first")
    )


def format_compact_date(date_col: Column) -> Column:
    """Format a date with a four-digit year as yyyyMMdd.

    Uses arithmetic to avoid a formatter's overhead and time zone dependence.
    """
    return (F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.day(date_col)).cast(
        "string"
    )


def month_start(date_col: Column | str) -> Column:
    return F.trunc(date_col, "month")


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before ``date_col``."""
    return F.trunc(date_col, "week")


def week_year(date_col: Column | str) -> Column:
    """Return the ISO week-numbering year, which is the year of the week's Thursday."""
    return F.year(F.date_add(week_start(date_col), 3))
