"""Date and time expressions over naive (``timestamp_ntz``) times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd HH:mm:ss
INVOICE_TS_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def parse_invoice_ts(col: Column) -> Column:
    """Parse invoice text to ``timestamp_ntz``, whatever the session's time zone.

    NULL stays NULL; text of another form raises, whatever the
    session's ANSI setting, because a silently dropped date would move lines
    out of their month and customers out of their cohort.
    """
    text = col.cast("string")
    parsed = F.when(text.rlike(INVOICE_TS_PATTERN), text.try_cast("timestamp_ntz"))
    return F.when(text.isNull(), F.lit(None).cast("timestamp_ntz")).otherwise(
        F.coalesce(
            parsed,
            F.raise_error(F.concat(F.lit("unparseable InvoiceDate: "), text)).cast(
                "timestamp_ntz"
            ),
        )
    )


def completed_days(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``.

    ``datediff`` counts midnights (23:00 to 01:00 the next day is 1); this
    counts elapsed days (that interval is 0).
    """
    return F.timestamp_diff("DAY", start, end)


def month_start(ts: Column) -> Column:
    """First day of the calendar month of a timestamp, as a ``date``."""
    return F.trunc(F.to_date(ts), "month")


def calendar_month_diff(later: Column, earlier: Column) -> Column:
    """Calendar months between two month starts: 12 * years + months."""
    return (
        (F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))
    ).cast("int")
