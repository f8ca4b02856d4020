"""A training table from the whole history of readings and weather."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockcast.functions.time import micros_since
from dockcast.operators.joins import keep_known
from dockcast.operators.slots import COUNT, dedup_slots
from dockcast.plans.turnover import with_latest

MINUTE = 60_000_000
NEAR = 5 * MINUTE
# Columns of the panel and the minutes from a reading to the moment they tell of.
MOMENTS = {
    "before_30": -30,
    "before_60": -60,
    "before_120": -120,
    "before_1d": -1440,
    "before_7d": -10_080,
    "ahead_30": 30,
    "ahead_60": 60,
    "ahead_120": 120,
}
BLOCK = 28 * 1440 * MINUTE  # longer than the moments lie apart, so that a reading serves three blocks at most


def _block(at: Column) -> Column:
    return F.floor(at / F.lit(BLOCK))


def training_panel(snapshots: DataFrame, accepted: DataFrame, weather: DataFrame) -> DataFrame:
    """One row per counted reading of an accepted station, with its earlier and later counts and the weather.

    Each slot counts once. The count at a moment is that of the station's latest reading
    within five minutes of it, before or after; null if there is none. ``main`` and
    ``temp`` come from the latest observation up to the reading. Only the ``ahead``
    columns know anything later than the reading.

    A station's history is cut into blocks of four weeks, each with the readings around it
    that its own rows look at, so that no task holds the whole history of a busy station.
    """
    counted = dedup_slots(snapshots.select("station_id", "date", "id", COUNT)).where(F.col(COUNT).isNotNull())
    readings = keep_known(counted, accepted).select(
        "station_id", "date", F.col(COUNT).alias("bikes"), micros_since(datetime(2000, 1, 1), F.col("date")).alias("at")
    )
    seen_by = F.sequence(
        _block(F.col("at") - (max(MOMENTS.values()) * MINUTE + NEAR)), _block(F.col("at") - (min(MOMENTS.values()) * MINUTE - NEAR))
    )
    placed = readings.select("*", F.explode(seen_by).alias("block"))
    history = Window.partitionBy("station_id", "block").orderBy("at")
    near = {
        name: F.last("bikes").over(history.rangeBetween(minutes * MINUTE - NEAR, minutes * MINUTE + NEAR)) for name, minutes in MOMENTS.items()
    }
    own = placed.select("*", *[count.alias(name) for name, count in near.items()]).where(F.col("block") == _block(F.col("at")))
    seen = weather.select("date", "id", F.struct("main", "temp").alias("weather"))
    before, ahead = (([name for name in MOMENTS if name.startswith(side)]) for side in ("before", "ahead"))
    return with_latest(own.drop("block", "at"), seen, "weather").select("station_id", "date", "bikes", *before, "weather.main", "weather.temp", *ahead)
