"""The forecasting service over its own lasting tables.

A service keeps a folder with the tables that all jobs read: readings are stored in it as
they land, every run adds its forecasts to the log, and later comparisons read that log.

    service = Service.start(spark, "/data/bikes")
    service.store_feed(landed_pages)
    service.forecast(run_time)
    service.compare(two_hours_later)
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast import jobs
from dockcast.functions.time import ts_literal
from dockcast.horizons import cut_to_minute
from dockcast.operators.ids import largest_id
from dockcast.operators.quality import accepted_stations
from dockcast.plans.forecast import published_forecasts
from dockcast.plans.ingest import ingest_snapshots
from dockcast.schemas import FORECAST_LOG, SNAPSHOTS
from dockcast.session import fresh_dir
from dockcast.sources.tables import DAY, append_table, read_table, replace_run, table_path, with_day


@dataclass(frozen=True)
class Service:
    """``folder`` holds stations, snapshots (by day) and forecast_log (by run)."""

    spark: SparkSession
    folder: str

    @classmethod
    def start(cls, spark: SparkSession, data_dir: str, folder: str | None = None) -> Service:
        """Set up a new service from stored stations and snapshots, with an empty log."""
        service = cls(spark, folder or fresh_dir(spark, "service"))
        read_table(spark, data_dir, "stations").write.parquet(table_path(service.folder, "stations"))
        append_table(with_day(read_table(spark, data_dir, "snapshots")), table_path(service.folder, "snapshots"), SNAPSHOTS, [DAY])
        spark.createDataFrame([], FORECAST_LOG).write.partitionBy("time").parquet(table_path(service.folder, "forecast_log"))
        return service

    def _table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def store_feed(self, pages: DataFrame) -> None:
        """Append the readings of landed feed pages to the stored snapshots; keep rejected pages aside."""
        ingested = ingest_snapshots(pages, accepted_stations(self._table("stations")), largest_id(self._table("snapshots")))
        append_table(with_day(ingested.rows), table_path(self.folder, "snapshots"), SNAPSHOTS, [DAY])
        ingested.rejected.write.mode("append").parquet(f"{self.folder}/rejected_pages")

    def forecast(self, as_of: datetime, seed: int | None = None) -> DataFrame:
        """Forecast all horizons from what is stored, and log the forecasts.

        Returns the run's predict_all rows. A repeated run replaces its own in the log.
        """
        combined = jobs.predict_all(self.spark, self.folder, as_of, seed)
        stamp = cut_to_minute(as_of)
        issued = published_forecasts(self.spark, jobs.dataset_dir(self.spark, self.folder)).where(F.col("time") == ts_literal(stamp))
        replace_run(issued, table_path(self.folder, "forecast_log"), FORECAST_LOG, stamp)
        return combined

    def compare(self, as_of: datetime) -> DataFrame:
        """Line up the logged forecasts that were due by now with the counts stored since."""
        return jobs.now_all(self.spark, self.folder, as_of)


# Half an hour, an hour and two hours before the comparison, each with the six minutes it allows for.
CYCLE_RUNS = [datetime(2026, 3, 22, 9, 54), datetime(2026, 3, 22, 10, 54), datetime(2026, 3, 22, 11, 24)]
CYCLE_COMPARED = datetime(2026, 3, 22, 11, 54)


def service_cycle(
    spark: SparkSession, data_dir: str, runs: list[datetime] | None = None, compared: datetime = CYCLE_COMPARED, seed: int = 42
) -> DataFrame:
    """Store the landed feed, forecast from it at each run time, then compare with what followed."""
    service = Service.start(spark, data_dir)
    service.store_feed(read_table(spark, data_dir, "feed_pages"))
    for as_of in runs or CYCLE_RUNS:
        service.forecast(as_of, seed)
    return service.compare(compared)
