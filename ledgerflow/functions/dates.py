"""Date rules shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions.text import col_of


def month_start(c: str | Column) -> Column:
    return F.trunc(col_of(c), "month")


def quarter_start(c: str | Column) -> Column:
    return F.trunc(col_of(c), "quarter")


def cycle_end(start: str | Column, months: int = 1) -> Column:
    """Start plus whole calendar months (clamped to month end), less one day."""
    return F.date_sub(F.add_months(col_of(start), months), 1)


def month_index(c: str | Column) -> Column:
    """12 * year + month: calendar months between two dates are differences of this."""
    c = col_of(c)
    return F.year(c) * 12 + F.month(c)


def calendar_months_between(later: str | Column, earlier: str | Column) -> Column:
    """Whole calendar months from ``earlier`` to ``later``, ignoring the day of month."""
    return month_index(later) - month_index(earlier)


def is_month_end(c: str | Column) -> Column:
    c = col_of(c)
    return c == F.last_day(c)


def service_start_month(appointed: str | Column, cut_day: int = 10) -> Column:
    """First month of service: the appointment month, or the next one if appointed after
    ``cut_day`` of the month."""
    appointed = col_of(appointed)
    m = month_start(appointed)
    return F.when(F.dayofmonth(appointed) > cut_day, F.add_months(m, 1)).otherwise(m)


def service_months(appointed: str | Column, as_of: str | Column, cut_day: int = 10) -> Column:
    """Months of service counted inclusively from the service start month to ``as_of``."""
    return calendar_months_between(as_of, service_start_month(appointed, cut_day)) + 1


def parse_ctime(c: str | Column) -> Column:
    """Parse C ``ctime`` text 'Www Mmm d hh:mm:ss yyyy' (day padded with a space or not) into
    a zone-less timestamp. The weekday is dropped because Spark cannot parse it; anything
    else that does not fit gives NULL."""
    c = col_of(c)
    squeezed = F.regexp_replace(F.trim(c), r"\s+", " ")
    shaped = F.regexp_like(squeezed, F.lit(r"^[A-Za-z]{3} [A-Za-z]{3} \d{1,2} \d{2}:\d{2}:\d{2} \d{4}$"))
    words = F.split(squeezed, " ")
    clock = F.split(F.get(words, 3), ":")
    month = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), F.upper(F.get(words, 1)))

    def num(c: Column) -> Column:
        return c.try_cast("int")

    return F.when(
        shaped & (month > 0),
        F.try_make_timestamp_ntz(num(F.get(words, 4)), month.cast("int"), num(F.get(words, 2)),
                                 num(F.get(clock, 0)), num(F.get(clock, 1)), num(F.get(clock, 2))))


# English month abbreviations, upper case, January first.
MONTH_ABBREVIATIONS = ("JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT",
                       "NOV", "DEC")
