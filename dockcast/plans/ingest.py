"""Ingest jobs: the station sheet, landed bike pages and weather responses."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast.functions.time import to_local
from dockcast.operators.ids import assign_ids
from dockcast.operators.joins import keep_known
from dockcast.operators.quality import accepted_stations, key_violations, quarantined_stations
from dockcast.schemas import SNAPSHOTS, STATIONS, WEATHER_OBS
from dockcast.sources.feed import has_position, parse_bike_pages, station_positions, unparsed_pages, with_observation_flag
from dockcast.sources.tables import append_table, conform


@dataclass
class StationLoad:
    accepted: DataFrame
    quarantine: DataFrame
    violations: DataFrame


def load_stations(sheet: DataFrame, snapshots: DataFrame | None = None) -> StationLoad:
    """Conform a station sheet, split it into accepted rows and quarantine,
    and report key problems (orphan snapshots too, when given)."""
    typed = conform(sheet, STATIONS)
    empty_snapshots = typed.sparkSession.createDataFrame([], SNAPSHOTS)
    return StationLoad(
        accepted=accepted_stations(typed),
        quarantine=quarantined_stations(typed),
        violations=key_violations(typed, snapshots if snapshots is not None else empty_snapshots),
    )


def write_station_load(load: StationLoad, out_dir: str) -> None:
    """Write the station dimension, its quarantine and the key report into a
    new folder (an existing one is an error, never overwritten)."""
    load.accepted.write.mode("errorifexists").parquet(f"{out_dir}/stations")
    load.quarantine.write.mode("errorifexists").parquet(f"{out_dir}/stations_quarantine")
    load.violations.write.mode("errorifexists").parquet(f"{out_dir}/station_key_violations")


def refresh_stations(sheet: DataFrame, pages: DataFrame) -> DataFrame:
    """The accepted stations brought up to date from landed feed pages, with ``is_added``.

    Of each station's elements that carry a position, the last one landed counts. It gives
    accepted stations without a position both coordinates, and adds stations that no row
    of the sheet holds. Stations in quarantine stay out until their rows agree.
    """
    typed = conform(sheet, STATIONS)
    last = station_positions(pages)
    known = typed.select("station_id").distinct()
    placed = has_position(F.col("station_lat"), F.col("station_lon"))
    kept = accepted_stations(typed).join(last.drop("name"), "station_id", "left").select(
        "station_id",
        *[F.when(placed | F.col(new).isNull(), F.col(old)).otherwise(F.col(new)).alias(old) for old, new in (("station_lat", "lat"), ("station_lon", "lon"))],
        *STATIONS.fieldNames()[3:],
        F.lit(False).alias("is_added"),
    )
    added = last.join(known, "station_id", "left_anti").select(
        "station_id", F.col("lat").alias("station_lat"), F.col("lon").alias("station_lon"), F.col("name").alias("station_name"), F.lit(True).alias("is_added")
    )
    return kept.unionByName(added, allowMissingColumns=True)


@dataclass
class Ingested:
    rows: DataFrame
    rejected: DataFrame


def snapshot_candidates(pages: DataFrame, accepted: DataFrame) -> DataFrame:
    """Parsed elements of accepted stations, stamped with the local poll time,
    still carrying their landing order (fetched_at, first_row, pos)."""
    parsed = parse_bike_pages(pages).where(F.col("station_id").isNotNull())
    return keep_known(parsed, accepted).withColumn("date", to_local("fetched_at"))


def ingest_snapshots(pages: DataFrame, accepted: DataFrame, start_id: int) -> Ingested:
    """Landed feed pages -> snapshot rows with ids continuing after
    ``start_id`` in landing order; pages that do not parse are reported."""
    numbered = assign_ids(snapshot_candidates(pages, accepted), start_id)
    return Ingested(conform(numbered, SNAPSHOTS), unparsed_pages(pages))


def ingest_weather(responses: DataFrame, start_id: int) -> Ingested:
    """Landed weather responses -> weather observations; responses that are
    not valid JSON or hold no ``main`` object are reported."""
    flagged = with_observation_flag(responses)
    good = flagged.where("has_main").withColumn("date", to_local("fetched_at"))
    numbered = assign_ids(
        good.withColumn("__page", F.lit(1)).withColumn("__pos", F.lit(1)), start_id, page="__page", pos="__pos"
    )
    rejected = flagged.where(~F.col("has_main")).select(
        "fetched_at", "cod", "body"
    )
    return Ingested(conform(numbered, WEATHER_OBS), rejected)


def append_ingested(ingested: Ingested, table_path: str, rejected_path: str, schema) -> None:
    append_table(ingested.rows, table_path, schema)
    ingested.rejected.write.mode("append").parquet(rejected_path)
