"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid clock time of day, HH:mm:ss with 00-23 hours.
CLOCK_TIME_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"
# A lap time as the timing feeds write it: minutes, two-digit seconds, three-digit fraction.
LAP_TIME_PATTERN = r"^([0-9]+):([0-5][0-9])\.([0-9]{3})$"
# A pit-lane duration of under a minute: seconds and a three-digit fraction.
SECONDS_PATTERN = r"^([0-9]+)\.([0-9]{3})$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(forename, surname) -> Column:
    """Forename, one space, surname; NULL when either part is NULL (``concat``, not ``concat_ws``)."""
    return F.concat(_col(forename), F.lit(" "), _col(surname))


def race_timestamp(date, time) -> Column:
    """Race date plus start time, read as UTC whatever the session time zone; NULL for ``\\N`` or an invalid time."""
    t, d = _col(time), _col(date)
    part = [F.split(t, ":").getItem(i).cast("int") for i in range(3)]
    stamp = F.make_timestamp(F.year(d), F.month(d), F.dayofmonth(d), part[0], part[1], part[2], F.lit("UTC"))
    return F.when(t.rlike(CLOCK_TIME_PATTERN) & d.isNotNull(), stamp)


def utc_midnight(date_text) -> Column:
    """A ``yyyy-MM-dd`` text as that day's 00:00 UTC."""
    d = F.to_date(_col(date_text), "yyyy-MM-dd")
    return F.make_timestamp(F.year(d), F.month(d), F.dayofmonth(d), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))


def utc_instant(value) -> Column:
    """A moment given as ``yyyy-MM-dd[ HH:mm:ss]`` text or a naive datetime, taken as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.make_timestamp(F.lit(value.year), F.lit(value.month), F.lit(value.day), F.lit(value.hour),
                            F.lit(value.minute),
                            F.lit(f"{value.second}.{value.microsecond:06d}").cast("decimal(8,6)"), F.lit("UTC"))


def position_score(position, base: int = 11) -> Column:
    """Linear rescoring of a finishing place: ``base - position`` (11 for 1..10, 21 for 1..20)."""
    return (F.lit(base) - _col(position)).cast("int")


def lap_time_ms(text) -> Column:
    """``m:ss.fff`` text as whole milliseconds; NULL for ``\\N``, empty text or any other form."""
    t = _col(text)
    m = F.regexp_extract(t, LAP_TIME_PATTERN, 1)
    s = F.regexp_extract(t, LAP_TIME_PATTERN, 2)
    f = F.regexp_extract(t, LAP_TIME_PATTERN, 3)
    ms = m.cast("bigint") * 60000 + s.cast("bigint") * 1000 + f.cast("bigint")
    return F.when(t.rlike(LAP_TIME_PATTERN), ms.cast("int"))


def duration_ms(text) -> Column:
    """Pit-lane duration ``s.fff`` or ``m:ss.fff`` (spaces around ignored) as whole milliseconds, else NULL."""
    t = F.trim(_col(text))
    secs = (F.regexp_extract(t, SECONDS_PATTERN, 1).cast("bigint") * 1000
            + F.regexp_extract(t, SECONDS_PATTERN, 2).cast("bigint"))
    mins = (F.regexp_extract(t, LAP_TIME_PATTERN, 1).cast("bigint") * 60000
            + F.regexp_extract(t, LAP_TIME_PATTERN, 2).cast("bigint") * 1000
            + F.regexp_extract(t, LAP_TIME_PATTERN, 3).cast("bigint"))
    return F.when(t.rlike(SECONDS_PATTERN), secs).when(t.rlike(LAP_TIME_PATTERN), mins)
