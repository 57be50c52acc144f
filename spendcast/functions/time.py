"""Time helpers that do not depend on the session time zone.

Raw sale times arrive as text. A time is valid only in the layout
``YYYY-MM-DD HH:MM:SS`` (a ``T`` may replace the space) and only when it
names a real calendar instant; it is read as UTC. Day arithmetic is done
on UTC day numbers so results are the same whatever
``spark.sql.session.timeZone`` the caller runs with.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layout of a raw sale time: date, a space or 'T', time; nothing else.
SALE_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}\z"

MICROS_PER_DAY = 86_400_000_000


def parse_utc_time(text: Column | str) -> Column:
    """Text in the accepted layout -> UTC timestamp; anything else -> null.

    Impossible dates such as ``2023-02-30`` or ``24:00:00`` give null, as do
    surrounding blanks and other layouts.
    """
    text = F.col(text) if isinstance(text, str) else text
    # The layout check makes the lenient cast strict; the explicit 'Z' makes
    # the cast read UTC whatever the session zone is.
    parsed = F.concat(text, F.lit("Z")).try_cast("timestamp")
    return F.when(text.rlike(SALE_TIME_PATTERN), parsed)


def sale_time_text_bounds(since=None, until=None) -> Column | None:
    """A cheap superset filter on raw sale-time text for [since, until].

    Text in the accepted layout starts with its date, so comparing the raw
    string with date strings keeps every line whose time can fall in the
    range (the exact test follows after parsing). Plain string comparisons
    are pushed into the Parquet scan, where row-group statistics can skip
    whole groups of old or future lines.
    """
    cond = None
    col = F.col("InvoiceDate")
    if until is not None:
        cond = col < F.lit((as_utc(until).date() + dt.timedelta(days=1)).isoformat())
    if since is not None:
        lower = col >= F.lit(as_utc(since).date().isoformat())
        cond = lower if cond is None else cond & lower
    return cond


def utc_day(ts: Column | str) -> Column:
    """Days since 1970-01-01 of the UTC calendar date of a timestamp."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("bigint")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(utc_day(ts).cast("int"))


def as_utc(value: dt.datetime | dt.date | str) -> dt.datetime:
    """Normalise a cutoff given as datetime, date or ISO text to aware UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    elif isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        return value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def ts_literal(value: dt.datetime | dt.date | str) -> Column:
    """A timestamp literal for an instant given in UTC."""
    return F.lit(as_utc(value))


def add_months(value: dt.datetime, months: int) -> dt.datetime:
    """Calendar month shift that clamps the day, as SQL interval arithmetic does."""
    month_index = value.month - 1 + months
    year = value.year + month_index // 12
    month = month_index % 12 + 1
    for day in range(value.day, 27, -1):
        try:
            return value.replace(year=year, month=month, day=day)
        except ValueError:
            continue
    return value.replace(year=year, month=month, day=min(value.day, 28))


def weekly_cutoffs(first: dt.datetime | str, last: dt.datetime | str, step_days: int = 7) -> list[dt.datetime]:
    """Cutoffs from ``first`` to ``last`` inclusive, ``step_days`` apart, in UTC."""
    start, end = as_utc(first), as_utc(last)
    out = []
    current = start
    while current <= end:
        out.append(current)
        current += dt.timedelta(days=step_days)
    return out
