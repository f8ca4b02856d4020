"""Declared schemas of the stored tables and the published results."""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


STATIONS = _schema(
    ("station_id", StringType()),
    ("station_lat", DoubleType()),
    ("station_lon", DoubleType()),
    ("station_name", StringType()),
    ("mt1", IntegerType()),
    ("cs2", IntegerType()),
    ("sc4", IntegerType()),
    ("ac5", IntegerType()),
    ("sw8", IntegerType()),
    ("ct1", IntegerType()),
)

# The six opaque static features, in model order.
STATIC_FEATURES = ("mt1", "cs2", "sc4", "ac5", "sw8", "ct1")

SNAPSHOTS = _schema(
    ("id", LongType()),
    ("rack_tot_cnt", IntegerType()),
    ("parking_bike_tot_cnt", IntegerType()),
    ("shared", IntegerType()),
    ("station_id", StringType()),
    ("date", TimestampNTZType()),
)

FEED_PAGES = _schema(
    ("fetched_at", TimestampNTZType()),
    ("first_row", IntegerType()),
    ("body", StringType()),
)

FORECAST_LOG = _schema(
    ("station_id", StringType()),
    ("horizon_min", IntegerType()),
    ("result", IntegerType()),
    ("time", TimestampNTZType()),
)

WEATHER_OBS = _schema(
    ("id", LongType()),
    ("date", TimestampNTZType()),
    ("main", StringType()),
    ("temp", DoubleType()),
    ("feels_like", DoubleType()),
    ("wind_speed", DoubleType()),
)

WEATHER_PAGES = _schema(
    ("fetched_at", TimestampNTZType()),
    ("body", StringType()),
)

TABLES = {
    "stations": STATIONS,
    "snapshots": SNAPSHOTS,
    "feed_pages": FEED_PAGES,
    "forecast_log": FORECAST_LOG,
    "weather_obs": WEATHER_OBS,
    "weather_pages": WEATHER_PAGES,
}

# Forecasts of one horizon, as published per run.
FORECASTS = _schema(
    ("station_id", StringType()),
    ("result", IntegerType()),
    ("time", TimestampNTZType()),
)

# The count each station had when a run forecast it.
NEWEST = _schema(
    ("station_id", StringType()),
    ("now", IntegerType()),
    ("time", TimestampNTZType()),
)

# Current count beside the three horizons; shared by predict_all and now_all.
COMBINED = _schema(
    ("station_id", StringType()),
    ("station_lat", DoubleType()),
    ("station_lon", DoubleType()),
    ("now", IntegerType()),
    ("thirty", IntegerType()),
    ("one", IntegerType()),
    ("two", IntegerType()),
    ("time", TimestampNTZType()),
)

SCORES = _schema(
    ("horizon", StringType()),
    ("time", TimestampNTZType()),
    ("train_score", DoubleType()),
    ("test_score", DoubleType()),
    ("rmse", DoubleType()),
    ("mae", DoubleType()),
)

SPLIT = _schema(("station_id", StringType()), ("is_test", BooleanType()))
