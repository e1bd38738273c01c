"""Parsing of posting ids, posting dates and times, as column expressions.

The id and date rules follow the loader: an id is an optional sign and ASCII
digits that fit a signed 64-bit integer; a posting date is an ISO-8601
timestamp with an explicit offset, reduced to the calendar date *as written*
(so ``2026-03-01T00:30:00+02:00`` is 1 March, not 28 February in UTC).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from postlake.functions.text import _col

# Optional sign, then ASCII digits only.
INT64 = r"\A[+-]?[0-9]+\z"

# ISO-8601 date and time with a mandatory offset: yyyy-MM-dd, T or t, HH:mm,
# optional :ss and a fraction of up to nine digits, then Z/z or +hh / -hh with
# optional :mm and :ss, at most 18:00.
ISO_OFFSET = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt]([01][0-9]|2[0-3]):[0-5][0-9]"
    r"(:[0-5][0-9](\.[0-9]{0,9})?)?"
    r"([Zz]|[+-]((0[0-9]|1[0-7])(:[0-5][0-9](:[0-5][0-9])?)?|18(:00(:00)?)?))\z"
)


def parse_int64(c: Column | str) -> Column:
    """Signed 64-bit integer from already trimmed text; NULL when it is not one.

    Leading zeros and a plus sign are accepted; decimals, exponents, hex,
    non-ASCII digits and values out of range are not.
    """
    c = _col(c)
    return F.when(c.rlike(INT64), c.try_cast("long"))


def parse_offset_date(c: Column | str) -> Column:
    """Calendar date of an ISO-8601 timestamp with offset, in that offset.

    Returns NULL for anything else, including impossible days such as
    2024-02-30.
    """
    c = _col(c)
    return F.when(c.rlike(ISO_OFFSET), F.substring(c, 1, 10).try_cast("date"))


def invalid_date(created_trimmed: Column | str) -> Column:
    """True for non-empty creation text that does not give a posting date."""
    c = _col(created_trimmed)
    return (c != F.lit("")) & parse_offset_date(c).isNull()


def ntz_literal(ts: dt.datetime | str) -> Column:
    """A naive timestamp literal that does not depend on the session time zone."""
    if isinstance(ts, dt.datetime):
        ts = ts.isoformat(sep=" ")
    return F.lit(str(ts)).cast("timestamp_ntz")


def as_naive(ts: dt.datetime | str) -> dt.datetime:
    """Accept a naive datetime or ISO text and return a naive datetime."""
    if isinstance(ts, str):
        ts = dt.datetime.fromisoformat(ts)
    if ts.tzinfo is not None:
        raise ValueError("as_of must be a naive (local) timestamp")
    return ts


def ceil_day(ts: dt.datetime) -> dt.date:
    """The first calendar day whose midnight is at or after ``ts``."""
    d = ts.date()
    return d if ts == dt.datetime.combine(d, dt.time()) else d + dt.timedelta(days=1)


def utc_ntz(ts_col: Column | str) -> Column:
    """An instant (``timestamp``) as the naive UTC wall-clock time.

    Computed from epoch microseconds, so the session time zone plays no part.
    """
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(_col(ts_col)), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    )


def utc_date(ts_col: Column | str) -> Column:
    """The UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts_col)) / F.lit(86_400_000_000)).cast("int"))


def utc_hour_start(ts_col: Column | str) -> Column:
    """Start of the UTC hour holding an instant, as an instant."""
    micros = F.unix_micros(_col(ts_col))
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(micros / hour) * hour)
