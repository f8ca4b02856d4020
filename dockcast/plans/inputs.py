"""Model inputs of every horizon, and of many run times, from one timeline per station.

The readings of the longest lookback are deduplicated once per station and slot and
gathered into one timeline per station. Each (run time, horizon) then takes its slots from
these timelines, so that a replay of many runs moves every reading once, not once per run.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockcast.functions.time import cut_to_minute, ts_literal
from dockcast.horizons import HORIZONS, Horizon, floor_ten
from dockcast.horizons import cut_to_minute as cut_minute_py
from dockcast.operators.filters import between, phase_condition
from dockcast.operators.joins import keep_known
from dockcast.operators.slots import COUNT, dedup_slots

GROUP = ["as_of", "horizon_min"]


@dataclass
class HorizonInputs:
    """Slot histories keyed by (as_of, horizon_min, station_id), and the number
    of slots of every selection."""

    histories: DataFrame
    axis_lengths: dict[tuple[datetime, int], int]


def _slot_part(as_ofs: list[datetime], horizons: tuple[Horizon, ...]) -> Column:
    """Start of the part of a minute slot that a reading falls in.

    A slot is one part, unless a window of some run opens or closes inside it: then
    the readings on either side are kept apart, as not every run sees both.
    """
    opens = {as_of - timedelta(days=h.lookback_days) for as_of in as_ofs for h in horizons}
    closes = {as_of + timedelta(microseconds=1) for as_of in as_ofs}
    phases = {minute for as_of in as_ofs for h in horizons for minute in h.phase_minutes(floor_ten(as_of))}
    inside = sorted(t for t in opens | closes if t != cut_minute_py(t) and t.minute in phases)
    return F.greatest(cut_to_minute("date"), *[F.when(F.col("date") >= ts_literal(t), ts_literal(t)) for t in inside]) if inside else cut_to_minute("date")


def _matches(part: datetime, as_of: datetime, horizon: Horizon) -> bool:
    """Whether a run's selection holds the readings of a part."""
    phase_time = floor_ten(as_of)
    parity = horizon.hour_parity(phase_time)
    return (
        as_of - timedelta(days=horizon.lookback_days) <= part <= as_of
        and part.minute in horizon.phase_minutes(phase_time)
        and (parity is None or part.hour % 2 == parity)
    )


def _timelines(readings: DataFrame, parts: list[datetime]) -> DataFrame:
    """Per station, its earliest stored reading (id, cnt) of every part in time order, null where it has none."""
    axis = readings.sparkSession.createDataFrame(list(enumerate(parts, start=1)), "pos int, slot timestamp_ntz")
    placed = dedup_slots(readings).join(F.broadcast(axis), "slot")  # at most a few rows per minute of the lookback
    reading = F.struct("id", F.col(COUNT).alias("cnt")).alias("reading")
    found = placed.groupBy("station_id").agg(F.sort_array(F.collect_list(F.struct("pos", reading))).alias("found"))
    # Before each reading, and after the last, as many nulls as there are parts without one.
    before = F.transform("found", lambda at, i: F.array_repeat(F.lit(None), at["pos"] - 1 - F.coalesce(F.get("found", i - 1)["pos"], F.lit(0))))
    filled = F.flatten(F.zip_with("found", before, lambda at, gap: F.array_append(gap, at["reading"])))
    after = F.array_repeat(F.lit(None), F.lit(len(parts)) - F.element_at("found", -1)["pos"])
    return found.select("station_id", F.concat(filled, after).alias("timeline"))


def horizon_inputs(
    snapshots: DataFrame,
    accepted: DataFrame,
    as_ofs: list[datetime],
    horizons: tuple[Horizon, ...] = HORIZONS,
    min_slots: int = 2,
) -> HorizonInputs:
    """Slot histories of accepted stations for every (as_of, horizon).

    A selection holds the readings dated in ``[as_of - lookback, as_of]`` at the
    horizon's phase. Its slots are those of every selected reading, whatever its
    station; histories are kept for accepted stations with at least one selected
    reading. Raises when a selection has fewer than ``min_slots`` slots, since a model
    needs at least one lag and one label.
    """
    spark = snapshots.sparkSession
    first = min(as_ofs) - timedelta(days=max(h.lookback_days for h in horizons))
    phases = {(h.phase_minutes(floor_ten(a)), h.hour_parity(floor_ten(a))): phase_condition(floor_ten(a), h) for a in as_ofs for h in horizons}
    readings = between(snapshots, "date", first, max(as_ofs)).where(reduce(Column.__or__, phases.values()))
    readings = readings.select("station_id", _slot_part(as_ofs, horizons).alias("slot"), "id", COUNT)

    # At most a few parts per minute of the lookback.
    parts = [row["slot"] for row in readings.select("slot").distinct().orderBy("slot").collect()]
    selections, lengths = [], {}
    for as_of in as_ofs:
        for horizon in horizons:
            slots: dict[datetime, list[int]] = {}
            for place, part in enumerate(parts):
                if _matches(part, as_of, horizon):
                    slots.setdefault(cut_minute_py(part), []).append(place)
            if len(slots) < min_slots:
                raise ValueError(f"{horizon.step_min}-minute input at {as_of} has {len(slots)} slot(s); at least {min_slots} are needed")
            lengths[as_of, horizon.step_min] = len(slots)
            selections.append((len(selections), as_of, horizon.step_min, list(slots.values())))
    runs = spark.createDataFrame(selections, "selection int, as_of timestamp_ntz, horizon_min int, slots array<array<int>>")

    timelines = _timelines(keep_known(readings, accepted), parts)
    every = timelines.select("*", F.explode(F.sequence(F.lit(0), F.lit(len(selections) - 1))).alias("selection"))
    # One row per run and horizon. Of a slot's parts, the earliest stored reading counts.
    taken = every.join(F.broadcast(runs), "selection").select(
        *GROUP, "station_id", F.transform("slots", lambda slot: F.array_min(F.transform(slot, lambda place: F.get("timeline", place)))).alias("taken")
    )
    histories = taken.where(F.exists("taken", lambda reading: reading.isNotNull())).select(
        *GROUP, "station_id", F.transform("taken", lambda reading: F.coalesce(reading["cnt"], F.lit(0)).cast("int")).alias("history")
    )
    return HorizonInputs(histories, lengths)
