"""Minute slots: deduplicate readings, build the slot axis, reshape to histories.

A station's history is one array of counts along the axis of slots that any
station reported, instead of one column per slot: the width of a pivot grows
with the lookback and defeats whole-stage code generation, while an array
stays one column.  Arrays are bounded by the number of minutes in the lookback
window, however many stations there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockcast.functions.time import cut_to_minute

COUNT = "parking_bike_tot_cnt"


def with_slot(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Add ``slot``: the reading time cut to the minute."""
    return df.withColumn("slot", cut_to_minute(date_col))


def dedup_slots(snapshots: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Keep the reading with the lowest id per station and minute slot.

    Ids are the table's unique insert-order ids.

    Re-polls within a minute, pages stored twice and late inserts are resolved
    by insert order (id), not by date.  Nearly every reading is the only one of
    its slot, so nothing is aggregated before the shuffle: each reading is moved
    once, as it is, and its task sorts the readings it got.  The key includes the
    slot, so a station that reports every few seconds spreads over many tasks.
    """
    keys = [*(group_cols or []), "station_id", "slot"]
    df = snapshots if "slot" in snapshots.columns else with_slot(snapshots)
    order = Window.partitionBy(*keys).orderBy(F.col("id").asc_nulls_last())
    payload = [c for c in df.columns if c not in keys]
    first = df.repartition(*keys).withColumn("place", F.row_number().over(order)).where("place = 1")
    return first.select(*keys, *payload)


def slot_axis(selected: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Distinct slots in time order with their 1-based position ``pos``.

    A slot that no station reported has no row, so later slots close the gap.
    The axis holds at most one row per minute of the lookback window, which is
    what bounds the window's sort and lets the axis be broadcast.
    """
    group_cols = group_cols or []
    df = selected if "slot" in selected.columns else with_slot(selected)
    slots = df.select(*group_cols, "slot").distinct()
    order = Window.partitionBy(*group_cols).orderBy("slot") if group_cols else Window.orderBy("slot")
    return slots.withColumn("pos", F.row_number().over(order).cast("int"))


def axis_sizes(axis: DataFrame, group_cols: list[str]) -> DataFrame:
    return axis.groupBy(*group_cols).agg(F.max("pos").alias("n"))


def slot_histories(
    deduped: DataFrame,
    axis: DataFrame,
    group_cols: list[str],
    count_col: str = COUNT,
) -> DataFrame:
    """One history per (group, station): counts along the axis, 0 for a slot
    the station missed and for a null count.

    ``deduped`` holds at most one row per group, station and slot, so each
    station collects at most one entry per axis slot.
    """
    bounded_axis = F.broadcast(axis)  # at most one row per minute of the lookback
    positioned = deduped.join(bounded_axis, [*group_cols, "slot"], "inner").select(
        *group_cols, "station_id", "pos", F.coalesce(F.col(count_col), F.lit(0)).cast("int").alias("cnt")
    )
    collected = positioned.groupBy(*group_cols, "station_id").agg(
        F.map_from_entries(F.collect_list(F.struct("pos", "cnt"))).alias("by_pos")
    )
    sizes = F.broadcast(axis_sizes(axis, group_cols))  # one row per group
    return collected.join(sizes, group_cols, "inner").select(
        *group_cols,
        "station_id",
        F.transform(
            F.sequence(F.lit(1), F.col("n")),
            lambda i: F.coalesce(F.try_element_at(F.col("by_pos"), i), F.lit(0)),
        ).alias("history"),
    )


def unpivot_history(histories: DataFrame, axis: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Inverse view of a history: (station_id, slot, count) for every element."""
    group_cols = group_cols or []
    exploded = histories.select(*group_cols, "station_id", F.posexplode("history").alias("p", "cnt"))
    return exploded.withColumn("pos", (F.col("p") + 1).cast("int")).join(
        F.broadcast(axis), [*group_cols, "pos"], "inner"
    ).select(*group_cols, "station_id", "slot", "cnt")
