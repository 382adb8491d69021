"""Calendar helpers that do not depend on the session time zone.

Spark's ``to_date`` and ``date_trunc`` on an instant use ``spark.sql.session.timeZone``.
Event times are UTC by definition, so these helpers work on epoch microseconds
instead and give the same answer in every session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant (``TimestampType``); null stays null."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def hour_start_utc(ts: Column) -> Column:
    """The instant truncated to its whole UTC hour."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def month_start(day: Column) -> Column:
    """First day of the month of a ``DateType`` value (no zone involved)."""
    return F.trunc(day, "month")


def local_micros(ts_ntz: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less timestamp, with no zone applied.

    Built from the calendar day and the clock fields, so daylight-saving gaps of the
    session zone never shift it.
    """
    day = F.unix_date(ts_ntz.cast("date")).cast("bigint")
    seconds = F.date_part(F.lit("SECOND"), ts_ntz)
    return (day * F.lit(_MICROS_PER_DAY)
            + F.hour(ts_ntz).cast("bigint") * F.lit(_MICROS_PER_HOUR)
            + F.minute(ts_ntz).cast("bigint") * F.lit(60_000_000)
            + (seconds * F.lit(1_000_000)).cast("bigint"))


def _micros_from_nanos(nanos: Column) -> Column:
    # Exact floor division in decimal arithmetic; a double cannot hold 19 digits.
    return F.floor(nanos.cast("decimal(20,0)") / F.lit(1000)).cast("bigint")


def instant_from_nanos(nanos: Column) -> Column:
    """An instant from nanoseconds since the epoch, truncated to microseconds."""
    return F.timestamp_micros(_micros_from_nanos(nanos))


def local_from_nanos(nanos: Column) -> Column:
    """A zone-less timestamp from nanoseconds since 1970-01-01 00:00, truncated to
    microseconds, built from calendar fields so no session zone is applied."""
    micros = _micros_from_nanos(nanos)
    day_number = F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("bigint")
    rest = micros - day_number * F.lit(_MICROS_PER_DAY)
    day = F.date_from_unix_date(day_number.cast("int"))
    seconds = (F.pmod(rest, F.lit(60_000_000)) / F.lit(1_000_000)).cast("decimal(8,6)")
    return F.make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day),
        (rest / F.lit(_MICROS_PER_HOUR)).cast("int"),
        (F.pmod(rest, F.lit(_MICROS_PER_HOUR)) / F.lit(60_000_000)).cast("int"),
        seconds)
