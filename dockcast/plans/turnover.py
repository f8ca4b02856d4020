"""How stations are used: bikes taken and returned, and spells without bikes or docks.

All three reports compare each reading with the one before it. A station's readings are
handled a day at a time, and each day is handed the last reading before it, so that a depot
that reports every few seconds for years is many small groups instead of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockcast.functions.time import cut_to_hour
from dockcast.operators.slots import COUNT, dedup_slots

STATION_DAY = ["station_id", "day"]


def in_turn(readings: DataFrame, *values: str) -> DataFrame:
    """Add ``before`` and ``after``: the ``values`` of the station's previous and next reading.

    ``readings`` holds at most one row per station and slot. Either is null at the
    ends of a station's history.
    """
    row = F.struct(*values)
    in_day, days = Window.partitionBy(*STATION_DAY).orderBy("slot"), Window.partitionBy("station_id").orderBy("day")
    dated = readings.withColumn("day", F.col("slot").cast("date"))
    ends = dated.groupBy(*STATION_DAY).agg(F.min_by(row, "slot").alias("first"), F.max_by(row, "slot").alias("last"))
    handed_on = ends.select(*STATION_DAY, F.lag("last").over(days).alias("last_before"), F.lead("first").over(days).alias("first_after"))
    within = dated.select("*", F.lag(row).over(in_day).alias("before"), F.lead(row).over(in_day).alias("after"))
    return within.join(handed_on, STATION_DAY).select(
        *readings.columns, "day", F.coalesce("before", "last_before").alias("before"), F.coalesce("after", "first_after").alias("after")
    )


def count_changes(snapshots: DataFrame) -> DataFrame:
    """One row per reading after a station's first: (station_id, slot, date, change).

    Each slot counts once, readings without a count not at all, and a change spans
    however long a gap.
    """
    counted = dedup_slots(snapshots.select("station_id", "date", "id", COUNT)).where(F.col(COUNT).isNotNull())
    change = F.col(COUNT) - F.col(f"before.{COUNT}")
    return in_turn(counted, COUNT).where("before IS NOT NULL").select("station_id", "slot", "date", change.alias("change"))


def _turnover() -> list[Column]:
    change = F.col("change")
    return [
        F.sum(F.greatest(-change, F.lit(0))).cast("bigint").alias("taken"),
        F.sum(F.greatest(change, F.lit(0))).cast("bigint").alias("returned"),
        F.count("*").alias("changes"),
    ]


def hourly_turnover(snapshots: DataFrame) -> DataFrame:
    """Bikes taken from and returned to each station in each hour."""
    return count_changes(snapshots).groupBy("station_id", cut_to_hour("slot").alias("local_hour")).agg(*_turnover())


def with_latest(rows: DataFrame, observations: DataFrame, value: str) -> DataFrame:
    """Add ``value`` of the latest observation dated at or before each row's ``date``.

    Of observations with equal dates the lowest id counts; rows before the first one get
    null. Both sides are cut into hours, and each hour holds its own observations and the
    last one before it, so that rows meet only the few that can matter.
    """
    latest_last = F.struct("date", (-F.col("id")).alias("id"), F.col(value).alias("value"))
    hourly = observations.groupBy(cut_to_hour("date").alias("hour")).agg(F.sort_array(F.collect_list(latest_last)).alias("seen"))
    dated = rows.withColumn("hour", cut_to_hour("date"))
    # One row per hour of the history: the only window without a key.
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = dated.select("hour").distinct().join(hourly, "hour", "full").select(
        "hour", "seen", F.last(F.element_at("seen", -1), ignorenulls=True).over(earlier).alias("carried")
    )
    so_far = F.filter("seen", lambda seen: seen["date"] <= F.col("date"))
    latest = F.coalesce(F.try_element_at(so_far, F.lit(-1)), F.col("carried"))
    return dated.join(hours, "hour").select(*rows.columns, latest["value"].alias(value))


def weather_turnover(snapshots: DataFrame, weather: DataFrame) -> DataFrame:
    """Bikes taken and returned per weather condition and hour of day."""
    changes = with_latest(count_changes(snapshots), weather, "main")
    totals = changes.groupBy("main", F.hour("slot").alias("hour_of_day")).agg(*_turnover())
    return totals.select("main", "hour_of_day", "changes", "taken", "returned", (F.col("taken") / F.col("changes")).alias("taken_per_change"))


def stockout_spells(snapshots: DataFrame) -> DataFrame:
    """Every spell in which a station stood empty (no bikes) or full (no free docks).

    A spell is a longest run of successive readings in one state. ``ended`` is the date of
    the next reading after it, null where the station's history ends in it. Each day's part
    of a spell is summed up first; parts that go on over midnight are then joined.
    """
    usable = dedup_slots(snapshots.select("station_id", "date", "id", COUNT, "rack_tot_cnt")).where(
        F.col(COUNT).isNotNull() & F.col("rack_tot_cnt").isNotNull()
    )
    states = usable.select(
        "station_id", "slot", "date", (F.col(COUNT) == 0).alias("empty"), (F.col(COUNT) >= F.col("rack_tot_cnt")).alias("full")
    )
    each = in_turn(states, "date", "empty", "full").select(
        "station_id", "day", "slot", "date", F.col("after.date").alias("next"),
        F.inline(F.array(*[
            F.struct(F.lit(s).alias("state"), F.col(s).alias("holds"), F.coalesce(f"before.{s}", F.lit(False)).alias("held")) for s in ("empty", "full")
        ])),
    ).where("holds")
    starts = F.sum((~F.col("held")).cast("int"))
    parts = each.withColumn("part", starts.over(Window.partitionBy(*STATION_DAY, "state").orderBy("slot"))).groupBy(*STATION_DAY, "state", "part").agg(
        F.min("slot").alias("slot"), F.min_by("date", "slot").alias("date"), F.min_by("held", "slot").alias("held"),
        F.max_by("next", "slot").alias("next"), F.count("*").alias("readings"),
    )
    spell = starts.over(Window.partitionBy("station_id", "state").orderBy("slot"))
    return parts.withColumn("spell", spell).groupBy("station_id", "state", "spell").agg(
        F.min_by("date", "slot").alias("started"), F.max_by("next", "slot").alias("ended"), F.sum("readings").alias("readings")
    ).drop("spell")
