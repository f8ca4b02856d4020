"""Time-window selections over snapshots and the forecast log.

Range predicates on the stored ``date``/``time`` column reach the Parquet scan
as pushed filters; the minute and hour tests run right after it.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast.functions.time import hour_parity, ts_literal
from dockcast.horizons import BY_MINUTES, Horizon
from dockcast.sources.tables import DAY


def between(df: DataFrame, column: str, lo: datetime, hi: datetime) -> DataFrame:
    """Rows with ``lo <= column <= hi``.

    On a table partitioned by ``day`` (the day of ``date``), the same window
    is also stated on the partition column, so whole days are pruned.
    """
    window = df.where(F.col(column).between(ts_literal(lo), ts_literal(hi)))
    if column == "date" and DAY in df.columns:
        window = window.where(F.col(DAY).between(F.lit(lo.date()), F.lit(hi.date())))
    return window


def lookback(snapshots: DataFrame, as_of: datetime, days: int) -> DataFrame:
    """Readings dated in ``[as_of - days, as_of]``, both ends inclusive."""
    return between(snapshots, "date", as_of - timedelta(days=days), as_of)


def phase_condition(as_of: datetime, horizon: Horizon, date_col: str = "date"):
    """Minute (and for two hours, hour parity) test of one horizon at ``as_of``.

    The reading's own minute is not rounded: a reading at minute 11 never
    matches.  Seconds do not matter.
    """
    cond = F.minute(date_col).isin(list(horizon.phase_minutes(as_of)))
    parity = horizon.hour_parity(as_of)
    if parity is not None:
        cond = cond & (hour_parity(date_col) == parity)
    return cond


def phase_filter(snapshots: DataFrame, as_of: datetime, step_min: int) -> DataFrame:
    """The readings one horizon learns from: its lookback window at its phase."""
    horizon = BY_MINUTES[step_min]
    return lookback(snapshots, as_of, horizon.lookback_days).where(phase_condition(as_of, horizon))


def matured(forecasts: DataFrame, as_of: datetime, step_min: int) -> DataFrame:
    """Forecasts of one horizon issued about that horizon before ``as_of``."""
    lo_age, hi_age = BY_MINUTES[step_min].matured_min
    window = between(forecasts, "time", as_of - timedelta(minutes=hi_age), as_of - timedelta(minutes=lo_age))
    return window.where(F.col("horizon_min") == step_min)


def current(snapshots: DataFrame, as_of: datetime, minutes: int = 6) -> DataFrame:
    """Readings taken in the ``minutes`` up to ``as_of``, both ends inclusive."""
    return between(snapshots, "date", as_of - timedelta(minutes=minutes), as_of)
