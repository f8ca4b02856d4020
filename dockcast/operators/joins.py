"""Key joins between facts and the station dimension, and between horizons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HORIZON_COLUMNS = {30: "thirty", 60: "one", 120: "two"}


def station_ids(stations: DataFrame) -> DataFrame:
    """Distinct non-null station keys of a sheet."""
    return stations.select("station_id").where(F.col("station_id").isNotNull()).distinct()


def keep_known(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Rows whose station is on the sheet (exact match).  A semi-join: repeated
    rows are kept, a key listed twice on the sheet does not multiply them and
    a null key never matches."""
    return df.join(station_ids(stations), "station_id", "left_semi").select(*df.columns)


def flag_known(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Every row once, plus ``known``: whether its station is on the sheet."""
    ids = station_ids(stations).withColumn("known", F.lit(True))
    return df.join(ids, "station_id", "left").select(
        *[df[c] for c in df.columns], F.coalesce(F.col("known"), F.lit(False)).alias("known")
    )


def attach_coordinates(df: DataFrame, accepted: DataFrame) -> DataFrame:
    """Add latitude and longitude of accepted stations; others drop out."""
    coords = accepted.select("station_id", "station_lat", "station_lon")
    return df.join(coords, "station_id", "inner")


def horizon_side(forecasts: DataFrame, step_min: int, keys: list[str]) -> DataFrame:
    """One horizon's forecasts with ``result`` renamed to the horizon column."""
    return forecasts.where(F.col("horizon_min") == step_min).select(
        *keys, F.col("result").alias(HORIZON_COLUMNS[step_min])
    )


def combine_horizons(forecast_log: DataFrame, accepted: DataFrame) -> DataFrame:
    """Each run's three horizons side by side for one station, with
    coordinates.  Inner joins on (station_id, time): repeated rows multiply and
    a station lacking a horizon at that time has no row."""
    keys = ["station_id", "time"]
    joined = (
        horizon_side(forecast_log, 30, keys)
        .join(horizon_side(forecast_log, 60, keys), keys, "inner")
        .join(horizon_side(forecast_log, 120, keys), keys, "inner")
    )
    return attach_coordinates(joined, accepted).select(
        "station_id", "station_lat", "station_lon", "thirty", "one", "two", "time"
    )
