"""Calendar parts of the invoice time (shop wall-clock time, no zone)."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_parts(ts: str = "invoice_ts") -> dict[str, Column]:
    """year, month, day_of_week (1 = Sunday), hour, invoice_date and the full
    English day_name; all NULL for a NULL time.  Meant for one ``withColumns``
    so the projection collapses into the scan's codegen stage."""
    c = F.col(ts)
    return {
        "year": F.year(c),
        "month": F.month(c),
        "day_of_week": F.dayofweek(c),
        "hour": F.hour(c),
        "invoice_date": F.to_date(c),
        "day_name": F.date_format(c, "EEEE"),
    }


def weekday_name(day_of_week: str) -> Column:
    """Full English name of a weekday number, 1 = Sunday."""
    sunday = F.make_date(F.lit(2023), F.lit(1), F.lit(1))
    return F.date_format(F.date_add(sunday, F.col(day_of_week) - 1), "EEEE")


def year_month(ts: str = "invoice_ts") -> Column:
    """'yyyy-MM' month label with a zero-padded month."""
    return F.date_format(F.col(ts), "yyyy-MM")


def lifespan_days(first: Column, last: Column) -> Column:
    """Calendar dates between two times (23:59 to 00:01 next day is 1)."""
    return F.datediff(F.to_date(last), F.to_date(first))
