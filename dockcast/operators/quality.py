"""Data checks: the station dimension's keys, null profiles, daily quality."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockcast.operators.joins import station_ids


def _row_variants(stations: DataFrame) -> DataFrame:
    """Per key: number of sheet rows and of distinct rows (identical rows count once)."""
    distinct_rows = stations.distinct().groupBy("station_id").agg(F.count(F.lit(1)).alias("variants"))
    all_rows = stations.groupBy("station_id").agg(F.count(F.lit(1)).alias("rows"))
    return all_rows.join(distinct_rows, "station_id", "inner")


def accepted_stations(stations: DataFrame) -> DataFrame:
    """One row per valid key: a non-null station_id whose sheet rows are all
    identical.  Values are kept as stored, names and null features included."""
    distinct_rows = stations.where(F.col("station_id").isNotNull()).distinct()
    cols = [c for c in stations.columns if c != "station_id"]
    return (
        distinct_rows.groupBy("station_id")
        .agg(F.count(F.lit(1)).alias("variants"), *[F.first(c).alias(c) for c in cols])
        .where(F.col("variants") == 1)
        .select("station_id", *cols)
    )


def quarantined_stations(stations: DataFrame) -> DataFrame:
    """Sheet rows that cannot enter the dimension: null keys, and every row of
    a key whose rows differ."""
    conflicting = (
        stations.where(F.col("station_id").isNotNull())
        .distinct()
        .groupBy("station_id")
        .agg(F.count(F.lit(1)).alias("variants"))
        .where(F.col("variants") > 1)
        .select("station_id")
    )
    return stations.where(F.col("station_id").isNull()).unionByName(
        stations.join(conflicting, "station_id", "left_semi")
    )


def key_violations(stations: DataFrame, snapshots: DataFrame) -> DataFrame:
    """One row per key problem: kind, station_id, row_count.

    null_key (sheet rows without a key), duplicate_key (a key on several sheet
    rows), conflicting_key (a key whose rows differ; distinct rows counted),
    orphan (snapshot rows of a key not on the sheet) and null_orphan (snapshot
    rows without a key).  Kinds with nothing to report have no row.
    """
    variants = _row_variants(stations.where(F.col("station_id").isNotNull()))
    null_key = stations.where(F.col("station_id").isNull()).agg(F.count(F.lit(1)).alias("row_count")).where(
        F.col("row_count") > 0
    ).select(F.lit("null_key").alias("kind"), F.lit(None).cast("string").alias("station_id"), "row_count")
    duplicate = variants.where(F.col("rows") > 1).select(
        F.lit("duplicate_key").alias("kind"), "station_id", F.col("rows").alias("row_count")
    )
    conflicting = variants.where(F.col("variants") > 1).select(
        F.lit("conflicting_key").alias("kind"), "station_id", F.col("variants").alias("row_count")
    )
    per_key = snapshots.groupBy("station_id").agg(F.count(F.lit(1)).alias("row_count"))
    orphan = (
        per_key.where(F.col("station_id").isNotNull())
        .join(station_ids(stations), "station_id", "left_anti")
        .select(F.lit("orphan").alias("kind"), "station_id", "row_count")
    )
    null_orphan = per_key.where(F.col("station_id").isNull()).select(
        F.lit("null_orphan").alias("kind"), "station_id", "row_count"
    )
    return (
        null_key.unionByName(duplicate)
        .unionByName(conflicting)
        .unionByName(orphan)
        .unionByName(null_orphan)
        .select("kind", "station_id", F.col("row_count").cast("bigint"))
    )


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Row count and null count of every column, in one pass over ``df``."""
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(df.columns)
    ]
    wide = df.agg(*aggs)
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("nulls")) for i, c in enumerate(df.columns)]
    )
    return wide.select(F.col("__rows").alias("row_count"), F.inline(pairs)).select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("row_count").cast("bigint"),
        F.col("nulls").cast("bigint"),
    )


def snapshot_quality(snapshots: DataFrame, stations: DataFrame) -> DataFrame:
    """Daily report: volume, stations, rows with a null measure, re-polls
    (rows beyond one per station and minute), readings of stations not on the
    sheet, and readings off the ten-minute grid.

    Readings are added up per day and station before anything is shuffled. Which minutes
    of the day a station reported in is a set of 60 bits for each hour.
    """
    null_measure = (
        F.col("rack_tot_cnt").isNull() | F.col("parking_bike_tot_cnt").isNull() | F.col("shared").isNull()
    )
    bit = F.expr("shiftleft(1L, minute(date))")
    hours = [F.bit_or(F.when(F.hour("date") == hour, bit)).alias(f"hour_{hour}") for hour in range(24)]
    per_station = snapshots.groupBy(F.col("date").cast("date").alias("local_day"), "station_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(null_measure).alias("null_n"),
        F.count_if(F.minute("date") % 10 != 0).alias("offgrid_n"),
        *hours,
    )
    minutes = reduce(Column.__add__, [F.coalesce(F.bit_count(f"hour_{hour}"), F.lit(0)) for hour in range(24)])
    # Readings without a date share one slot.
    counted = per_station.withColumn("slots", F.when(F.col("local_day").isNull(), 1).otherwise(minutes))
    known = station_ids(stations).withColumn("__known", F.lit(True))
    flagged = counted.join(known, "station_id", "left")
    return flagged.groupBy("local_day").agg(
        F.sum("n").cast("bigint").alias("row_count"),
        F.count("station_id").cast("bigint").alias("stations"),
        F.sum("null_n").cast("bigint").alias("null_rows"),
        (F.sum("n") - F.sum("slots")).cast("bigint").alias("repoll_rows"),
        F.coalesce(F.sum(F.when(F.col("__known").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.sum("offgrid_n").cast("bigint").alias("offgrid_rows"),
    )
