"""Wall-clock time arithmetic on TIMESTAMP_NTZ columns.

Stored times are local wall clock at UTC+9 without a zone.  Every expression
here works on the wall-clock fields directly, so results never depend on the
session time zone or on daylight-saving rules; ``date_trunc`` and
``date_format`` are avoided because they pass values through the session zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_OFFSET_HOURS = 9


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seconds_with_fraction(ts: Column | str) -> Column:
    """Seconds of the minute, fraction included (DECIMAL(8,6))."""
    return F.extract(F.lit("SECOND"), _col(ts))


def cut_to_minute(ts: Column | str) -> Column:
    """Drop seconds and fractions: 02:30:45.9 -> 02:30:00 (no rounding)."""
    ts = _col(ts)
    return ts - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds_with_fraction(ts))


def cut_to_hour(ts: Column | str) -> Column:
    """Drop minutes, seconds and fractions: 02:30:45.9 -> 02:00:00."""
    ts = _col(ts)
    return cut_to_minute(ts) - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(ts))


def cut_to_second(ts: Column | str) -> Column:
    """Drop the fraction of a second: 00:00:00.9 -> 00:00:00."""
    ts = _col(ts)
    return ts - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds_with_fraction(ts) % 1)


def shift_minutes(ts: Column | str, minutes: int | Column) -> Column:
    """``ts`` plus a number of minutes (negative to go back)."""
    m = minutes if isinstance(minutes, Column) else F.lit(minutes)
    return _col(ts) + F.make_dt_interval(F.lit(0), F.lit(0), m, F.lit(0))


def to_local(fetched_at_utc: Column | str) -> Column:
    """A UTC instant as the local wall clock at UTC+9, cut to whole seconds.

    A fixed offset, not a named zone: the local clock has no daylight saving.
    """
    shifted = _col(fetched_at_utc) + F.make_dt_interval(F.lit(0), F.lit(LOCAL_OFFSET_HOURS), F.lit(0), F.lit(0))
    return cut_to_second(shifted)


def slot_label(ts: Column | str) -> Column:
    """Minute slot as text, ``yyyy_MM_dd_HH'h'mm'm'``; sorts in time order."""
    ts = _col(ts)
    return F.format_string(
        "%04d_%02d_%02d_%02dh%02dm", F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts)
    )


def round_minute(ts: Column | str) -> Column:
    """Minute of the hour rounded to the nearest ten, halves up; can be 60."""
    return F.round(F.minute(_col(ts)), -1).cast("int")


def hour_parity(ts: Column | str) -> Column:
    return F.pmod(F.hour(_col(ts)), F.lit(2))


def run_stamp(ts: Column | str, plus_minutes: int = 0) -> Column:
    """Run time cut to the minute, optionally after adding minutes first."""
    ts = _col(ts)
    return cut_to_minute(shift_minutes(ts, plus_minutes) if plus_minutes else ts)


def date_only(ts: Column | str) -> Column:
    """Calendar date of a wall-clock time."""
    return _col(ts).cast("date")


def time_only(ts: Column | str) -> Column:
    """Time of day as ``HH:mm:ss.SSSSSS``, six fraction digits always."""
    ts = _col(ts)
    return F.format_string(
        "%02d:%02d:%09.6f", F.hour(ts), F.minute(ts), seconds_with_fraction(ts).cast("double")
    )


def ts_literal(value: datetime) -> Column:
    """A Python datetime as a TIMESTAMP_NTZ literal (no zone attached)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def micros_since(start: datetime, ts: Column) -> Column:
    """Wall-clock time since ``start``, whatever the session zone's clock changes."""
    apart = ts - ts_literal(start)
    whole = F.extract(F.lit("DAY"), apart) * 86_400 + F.extract(F.lit("HOUR"), apart) * 3_600 + F.extract(F.lit("MINUTE"), apart) * 60
    return whole.cast("bigint") * 1_000_000 + (F.extract(F.lit("SECOND"), apart) * 1_000_000).cast("bigint")
