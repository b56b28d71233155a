"""Time expressions that give the same answer in every session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest epoch second in year 9999 and smallest in year 1.
MAX_EPOCH_SECONDS = 253402300799
MIN_EPOCH_SECONDS = -62135596800

_ISO_WITH_ZONE = ["yyyy-MM-dd'T'HH:mm[:ss][.SSSSSS]XXX", "yyyy-MM-dd'T'HH:mm[:ss][.SSSSSS]X"]
_STRICT_DT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z\z"
_SQL_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def event_time(raw: Column) -> Column:
    """The change time: whole epoch seconds (a number or digits, up to year
    9999), else ISO-8601 text with a zone, else null. Never raises."""
    digits = raw.rlike(r"^-?[0-9]{1,19}\z")
    seconds = raw.try_cast("long")
    in_range = seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)
    from_epoch = F.when(digits & in_range, F.timestamp_seconds(seconds))
    micros = F.regexp_replace(raw, r"(\.[0-9]{6})[0-9]+", "$1")  # a timestamp holds no finer fraction
    from_iso = F.coalesce(*[F.try_to_timestamp(micros, F.lit(p)) for p in _ISO_WITH_ZONE])
    return F.when(digits, from_epoch).otherwise(F.when(raw.contains("T"), from_iso))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_trunc(ts: Column, seconds: int) -> Column:
    """The instant truncated to a multiple of `seconds` since the epoch (UTC)."""
    step = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / step) * step)


def strict_dt_text(dt: Column) -> Column:
    """`yyyy-MM-ddTHH:mm:ss[.fraction]Z` as `yyyy-MM-dd HH:mm:ss`, or null.

    The text is UTC already, so it is reformatted rather than converted,
    which keeps the result independent of the session time zone.
    """
    wall = F.concat(F.substring(dt, 1, 10), F.lit(" "), F.substring(dt, 12, 8))
    valid = dt.rlike(_STRICT_DT) & wall.try_cast("timestamp_ntz").isNotNull()
    return F.when(valid, wall)


def sql_datetime(text: Column) -> Column:
    """`yyyy-MM-dd HH:mm:ss` text as a zone-less date-time, or null."""
    return F.when(text.rlike(_SQL_DATETIME), text.try_cast("timestamp_ntz"))


def utc_wall_clock(ts: Column) -> Column:
    """An instant as the zone-less date-time that clocks in UTC show."""
    seconds = (F.unix_micros(ts).cast("decimal(18,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Seconds from `earlier` to `later` as a decimal fraction."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
