"""CSV exports: the station sheet and the weather history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from dockcast.functions.codes import parse_double_text, parse_int_text
from dockcast.schemas import STATIONS
from dockcast.sources.tables import conform

CSV_TEXT_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "multiLine": "true",  # quoted names may hold line breaks
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_stations(spark: SparkSession, path: str) -> DataFrame:
    """Read a station CSV whose header names the columns in any order.

    Columns are bound by header name (every value read as text, no inference),
    extra columns are ignored and values are cast to the declared types.  Text
    keeps its spaces and Unicode form; an empty field gives NULL.
    """
    return conform(read_station_text(spark, path), STATIONS)


def read_station_text(spark: SparkSession, path: str) -> DataFrame:
    """The station columns of a CSV as text, bound by header name."""
    raw = spark.read.options(**CSV_TEXT_OPTIONS).option("inferSchema", "false").csv(path)
    missing = [f.name for f in STATIONS.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"station CSV lacks columns {missing}")
    return raw.select(*STATIONS.fieldNames())


_PARSERS = {"int": parse_int_text, "double": parse_double_text}


def convert_stations(text: DataFrame) -> DataFrame:
    """Station rows in their declared types; text that isn't a valid value becomes NULL."""
    return text.select(*[_PARSERS.get(f.dataType.simpleString(), lambda c: c)(F.col(f.name)).alias(f.name) for f in STATIONS.fields])


def malformed_values(text: DataFrame) -> DataFrame:
    """One row per value that its declared type can't hold: station_id, column_name, value."""
    numbers = [(f.name, _PARSERS[f.dataType.simpleString()]) for f in STATIONS.fields if f.dataType.simpleString() in _PARSERS]
    each = F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col(name).alias("value"), parse(F.col(name)).isNull().alias("malformed")) for name, parse in numbers
    ])
    return text.select("station_id", F.inline(each)).where("malformed AND value <> ''").drop("malformed")


# The weather export's header: two unnamed row-number columns, the stored
# observation, then its date and time of day split out.
WEATHER_HISTORY_COLUMNS = ["", "Unnamed: 0", "date", "main", "temp", "feels_like", "wind_speed", "date_only", "time_only"]
WEATHER_HISTORY_TEXT = StructType(
    [StructField(f"c{i}", StringType(), True) for i in range(len(WEATHER_HISTORY_COLUMNS))]
)


def read_weather_history(spark: SparkSession, path: str) -> DataFrame:
    """Read the weather history export with declared types, dropping its two
    index columns.  Dates are parsed with an explicit pattern, never inferred
    (inference would misread the time-of-day column as a timestamp)."""
    raw = spark.read.options(**CSV_TEXT_OPTIONS).schema(WEATHER_HISTORY_TEXT).csv(path)
    c = {name: F.col(f"c{i}") for i, name in enumerate(WEATHER_HISTORY_COLUMNS)}
    typed = raw.select(
        F.to_timestamp_ntz(c["date"], F.lit("yyyy-MM-dd HH:mm:ss.SSSSSS")).alias("date"),
        c["main"].alias("main"),
        c["temp"].cast("double").alias("temp"),
        c["feels_like"].cast("double").alias("feels_like"),
        c["wind_speed"].cast("double").alias("wind_speed"),
        F.to_date(c["date_only"], "yyyy-MM-dd").alias("date_only"),
        c["time_only"].alias("time_only"),
    )
    return typed
