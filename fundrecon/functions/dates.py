"""Date parsing and formatting expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Text formats of the quote dates in the two reference feeds.
EQUITY_DATE_FORMAT = "M/d/yyyy"
BOND_DATE_FORMAT = "yyyy-M-d"

#: Display format of dates in reconciliation rows, e.g. 2023-Apr-28.
REPORT_DATE_FORMAT = "yyyy-MMM-dd"
#: Format of the run time in stored rows and in folder names.
RUN_TS_FORMAT = "yyyy-MM-dd HH:mm:ss"
RUN_STAMP_FORMAT = "yyyy_MM_dd_HHmmss"


def parse_date(text: Column, fmt: str) -> Column:
    """Lenient parse: null for null, empty or invalid text."""
    return F.try_to_date(text, fmt)


def format_report_date(d: Column) -> Column:
    """A date as ``2023-Apr-28``."""
    return F.date_format(d, REPORT_DATE_FORMAT)


def month_label(d: Column) -> Column:
    """A date's month as ``04-2023``."""
    return F.date_format(d, "MM-yyyy")


def month_last_day(d: Column) -> Column:
    """Last calendar day of the month of ``d``."""
    return F.last_day(d)


def month_start(d: Column) -> Column:
    """First calendar day of the month of ``d``."""
    return F.trunc(d, "month")


def digit_runs(text: Column) -> Column:
    """Maximal runs of the digits 0-9 in ``text``, as an array of strings."""
    return F.regexp_extract_all(text, F.lit("([0-9]+)"), 1)


def date_from_digit_runs(runs: Column) -> Column:
    """Report date from the digit runs of a file name.

    One run is read as ``yyyyMMdd``. Three runs are read by value: sorted
    ascending they are month, day and year. Anything else, or an impossible
    calendar date, gives null.
    """
    nums = F.array_sort(F.transform(runs, lambda r: r.try_cast("bigint")))
    month, day, year = nums.getItem(0), nums.getItem(1), nums.getItem(2)
    three = F.when(
        month.isNotNull() & day.isNotNull() & year.isNotNull() & (year <= 9999),
        F.try_to_date(
            F.concat_ws("-", F.lpad(year.cast("string"), 4, "0"), month.cast("string"), day.cast("string")),
            "yyyy-M-d"),
    )
    one = F.when(F.length(runs.getItem(0)) == 8, F.try_to_date(runs.getItem(0), "yyyyMMdd"))
    return (F.when(F.size(runs) == 1, one)
            .when(F.size(runs) == 3, three))
