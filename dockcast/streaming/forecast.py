"""Ten-minute forecasting driven by arriving snapshots.

A stream over the stored snapshot files triggers every ten minutes.  Each
micro-batch takes ``as_of`` from its newest reading, fits the three horizons
on the stored history up to that time, publishes the combined forecasts, and
lines up matured forecasts with the current readings.  Publications are keyed
by run time, so a re-run batch replaces its own rows.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dockcast.horizons import cut_to_minute
from dockcast.plans.compare import compare_at
from dockcast.plans.forecast import ForecastParams, combine_published, fit_forecasts, publish_runs, published_forecasts
from dockcast.schemas import COMBINED, SNAPSHOTS
from dockcast.sources.tables import replace_partitions, replace_run


def forecast_batch(
    load_history: Callable[[], tuple[DataFrame, DataFrame, DataFrame]],
    out_dir: str,
    params: ForecastParams,
) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        newest = batch.agg(F.max("date")).first()[0]
        if newest is None:
            return
        snapshots, accepted, forecast_log = load_history()
        fitted = fit_forecasts(snapshots, accepted, [newest], params=params)
        try:
            publish_runs(fitted, out_dir)
        finally:
            fitted.release()
        combined = combine_published(spark, out_dir, accepted, [newest])
        replace_partitions(combined, f"{out_dir}/predict_all", COMBINED, ["time"])
        earlier = forecast_log.unionByName(published_forecasts(spark, out_dir))
        stamp = cut_to_minute(newest + timedelta(minutes=1))
        replace_run(compare_at(snapshots, earlier, accepted, newest), f"{out_dir}/now_all", COMBINED, stamp)

    return handle


def stream_forecasts(
    spark: SparkSession,
    snapshot_dir: str,
    load_history: Callable[[], tuple[DataFrame, DataFrame, DataFrame]],
    out_dir: str,
    trigger: dict | None = None,
    file_glob: str | None = None,
    params: ForecastParams = ForecastParams(),
    max_files: int | None = None,
) -> StreamingQuery:
    """Start the forecasting stream.

    ``snapshot_dir`` is the folder whose new files trigger runs;
    ``load_history`` returns (snapshots, accepted stations, forecast log) read
    afresh in batch mode, so each run sees every file stored so far.  Forecasts this
    stream has published count as logged, so that later runs compare them too.
    """
    reader = spark.readStream.schema(SNAPSHOTS)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return (
        reader.parquet(snapshot_dir)
        .writeStream.queryName("forecasts")
        .foreachBatch(forecast_batch(load_history, out_dir, params))
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(**(trigger or {"processingTime": "10 minutes"}))
        .start()
    )
