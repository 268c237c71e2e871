"""Lenient timestamp parsing and zone-free calendar arithmetic.

Raw clinical times are ISO text as the exchanges sent it. Parsing keeps the
wall-clock time and drops any zone offset, reads a date alone as midnight,
and reads ``YYYY`` and ``YYYY-MM`` as the first day of the period. Anything
else, including impossible dates such as ``2019-02-30``, is NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR = r"^\d{4}$"
_MONTH = r"^\d{4}-\d{2}$"
_DATE = r"^\d{4}-\d{2}-\d{2}$"
_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?$"
_ZONE = r"(Z|[+-]\d{2}:?\d{2})$"


def _canonical(text: Column) -> Column:
    s = F.trim(text)
    return (
        F.when(s.rlike(_YEAR), F.concat(s, F.lit("-01-01 00:00:00")))
        .when(s.rlike(_MONTH), F.concat(s, F.lit("-01 00:00:00")))
        .when(s.rlike(_DATE), F.concat(s, F.lit(" 00:00:00")))
        .when(s.rlike(_DATETIME), F.regexp_replace(F.regexp_replace(s, _ZONE, ""), "T", " "))
    )


def parse_timestamp(text: Column | str) -> Column:
    """ISO text to ``timestamp_ntz`` by the rules above; NULL when it does not parse."""
    text = F.col(text) if isinstance(text, str) else text
    return _canonical(text).try_cast("timestamp_ntz")


def parse_date(text: Column | str) -> Column:
    """The date part of :func:`parse_timestamp`."""
    return F.to_date(parse_timestamp(text))


def days_between(earlier: Column, as_of: dt.date) -> Column:
    """Calendar days from the date of ``earlier`` to ``as_of``; negative for later dates."""
    return F.datediff(F.lit(as_of), F.to_date(earlier)).cast("bigint")


def months_before(as_of: dt.date, months: int) -> Column:
    """The date ``months`` calendar months before ``as_of``."""
    return F.add_months(F.lit(as_of), -months)


def hour_boundaries(start: Column, end: Column) -> Column:
    """Hour boundaries crossed from ``start`` to ``end``: 10:59 to 11:01 is 1.

    Computed from calendar days and hours, so no time zone is involved.
    """
    days = F.datediff(F.to_date(end), F.to_date(start))
    return (days * 24 + F.hour(end) - F.hour(start)).cast("bigint")


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a zoneless timestamp, without a zone conversion."""
    seconds = F.date_part(F.lit("SECOND"), ts)  # seconds with fraction, decimal(8,6)
    return (
        F.unix_date(F.to_date(ts)).cast("bigint") * F.lit(86_400_000_000)
        + (F.hour(ts) * 3600 + F.minute(ts) * 60).cast("bigint") * F.lit(1_000_000)
        + (seconds * 1_000_000).cast("bigint")
    )


def timestamp_literal(value: dt.datetime) -> Column:
    """A zoneless timestamp literal with the given wall-clock time.

    Built from text, so neither the Python process's nor the session's time
    zone shifts it.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def iso_text(value: dt.datetime) -> str:
    """ISO text with microseconds, the form in which ingestion times are stored."""
    return value.strftime("%Y-%m-%dT%H:%M:%S.%f")
