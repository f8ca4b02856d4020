"""Forecast versus actual: earlier forecasts lined up with the current count.

For a run time ``as_of`` the current readings are those of the six minutes up
to it, and a forecast has matured when it was issued about one horizon
earlier.  Rows are matched on the station alone, so repeated readings or runs
multiply rows, as the comparison table has always recorded them.

Many run times on a regular grid are handled in one plan: every reading and
forecast is mapped to the grid points whose window contains it (a range
condition turned into an exploded list of grid indexes), and the sides are
joined on (as_of, station_id).  A row belongs to at most two grid points, so
the expansion is bounded and no side is ever paired with every run.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockcast.functions import metrics
from dockcast.functions.time import micros_since, run_stamp, ts_literal
from dockcast.horizons import HORIZONS
from dockcast.operators.filters import between
from dockcast.operators.joins import HORIZON_COLUMNS, attach_coordinates

CURRENT_WINDOW_MIN = 6


@dataclass(frozen=True)
class RunGrid:
    """Run times ``start + k * step_min`` for k = 0 .. count - 1."""

    start: datetime
    step_min: int = 10
    count: int = 1

    @property
    def last(self) -> datetime:
        return self.start + timedelta(minutes=self.step_min * (self.count - 1))

    def times(self) -> list[datetime]:
        return [self.start + timedelta(minutes=self.step_min * k) for k in range(self.count)]


def grid_points(grid: RunGrid, ts: Column, after_min_lo: int, after_min_hi: int) -> Column:
    """Grid run times ``a`` with ``ts + lo <= a <= ts + hi`` (minutes), as an array."""
    step = grid.step_min * 60_000_000
    lo = micros_since(grid.start, ts) + after_min_lo * 60_000_000
    hi = micros_since(grid.start, ts) + after_min_hi * 60_000_000
    k_lo = F.greatest(F.lit(0), F.ceil(lo / F.lit(step)).cast("int"))
    k_hi = F.least(F.lit(grid.count - 1), F.floor(hi / F.lit(step)).cast("int"))
    start = ts_literal(grid.start)
    return F.when(
        k_lo <= k_hi,
        F.transform(
            F.sequence(k_lo, k_hi),
            lambda k: start + F.make_dt_interval(F.lit(0), F.lit(0), k * grid.step_min, F.lit(0)),
        ),
    ).otherwise(F.array().cast("array<timestamp_ntz>"))


def current_by_run(snapshots: DataFrame, grid: RunGrid) -> DataFrame:
    """(as_of, station_id, now) for every reading in a run's current window."""
    window = between(snapshots, "date", grid.start - timedelta(minutes=CURRENT_WINDOW_MIN), grid.last)
    return window.select(
        F.explode(grid_points(grid, F.col("date"), 0, CURRENT_WINDOW_MIN)).alias("as_of"),
        "station_id",
        F.col("parking_bike_tot_cnt").alias("now"),
    )


def matured_by_run(forecast_log: DataFrame, grid: RunGrid, step_min: int) -> DataFrame:
    """(as_of, station_id, <horizon column>) for forecasts matured at a run."""
    horizon = next(h for h in HORIZONS if h.step_min == step_min)
    lo_age, hi_age = horizon.matured_min
    window = between(
        forecast_log, "time", grid.start - timedelta(minutes=hi_age), grid.last - timedelta(minutes=lo_age)
    ).where(F.col("horizon_min") == step_min)
    return window.select(
        F.explode(grid_points(grid, F.col("time"), lo_age, hi_age)).alias("as_of"),
        "station_id",
        F.col("result").alias(HORIZON_COLUMNS[step_min]),
    )


def compare_runs(snapshots: DataFrame, forecast_log: DataFrame, accepted: DataFrame, grid: RunGrid) -> DataFrame:
    """now_all rows of every run time on the grid, each with its ``as_of``."""
    keys = ["as_of", "station_id"]
    joined = current_by_run(snapshots, grid)
    for step in (30, 60, 120):
        joined = joined.join(matured_by_run(forecast_log, grid, step), keys, "inner")
    return attach_coordinates(joined, accepted).select(
        "station_id",
        "station_lat",
        "station_lon",
        F.col("now").cast("int"),
        "thirty",
        "one",
        "two",
        run_stamp(F.col("as_of"), 1).alias("time"),
        "as_of",
    )


def compare_at(snapshots: DataFrame, forecast_log: DataFrame, accepted: DataFrame, as_of: datetime) -> DataFrame:
    """now_all rows for a single run time."""
    return compare_runs(snapshots, forecast_log, accepted, RunGrid(as_of)).drop("as_of")


def _pairs(comparisons: DataFrame) -> DataFrame:
    """One row per (comparison, horizon) with a non-null current count."""
    stacked = F.explode(
        F.array(*[F.struct(F.lit(name).alias("horizon"), F.col(name).alias("forecast")) for name in HORIZON_COLUMNS.values()])
    )
    return (
        comparisons.where(F.col("now").isNotNull())
        .select("station_id", F.col("now").cast("double").alias("now"), stacked.alias("p"))
        .select("station_id", "now", "p.horizon", F.col("p.forecast").cast("double").alias("forecast"))
    )


def forecast_metrics(comparisons: DataFrame) -> DataFrame:
    """Per horizon: pairs, MSE, RMSE, MAE and R squared of forecast vs now; a horizon without pairs has nulls."""
    now, forecast = F.col("now"), F.col("forecast")
    horizons = comparisons.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, HORIZON_COLUMNS.values()))).alias("horizon"))
    found = _pairs(comparisons).groupBy("horizon").agg(
        F.count(F.lit(1)).cast("bigint").alias("pairs"),
        metrics.mse(now, forecast).alias("mse"),
        metrics.rmse(now, forecast).alias("rmse"),
        metrics.mae(now, forecast).alias("mae"),
        metrics.r2(now, forecast).alias("r2"),
    )
    return horizons.join(found, "horizon", "left").withColumn("pairs", F.coalesce("pairs", F.lit(0).cast("bigint")))


def station_errors(comparisons: DataFrame) -> DataFrame:
    """Per station and horizon: pairs, mean absolute and mean signed error."""
    now, forecast = F.col("now"), F.col("forecast")
    return _pairs(comparisons).groupBy("station_id", "horizon").agg(
        F.count(F.lit(1)).cast("bigint").alias("pairs"),
        metrics.mae(now, forecast).alias("mae"),
        metrics.bias(now, forecast).alias("bias"),
    )


STALE_AFTER_MIN = 10


def counts_at(snapshots: DataFrame, moments: DataFrame) -> DataFrame:
    """Add ``count``: the station's latest reading of the ten minutes up to each ``at``, both ends included.

    ``moments`` holds distinct (station_id, at). A moment without such a reading has no row;
    of readings with equal dates the lowest id counts. Time is cut into blocks of ten minutes,
    and a reading can matter to its own block and the next, which makes an equi-join.
    """
    epoch = datetime(2000, 1, 1)

    def block(ts: str) -> Column:
        return F.floor(micros_since(epoch, F.col(ts)) / (STALE_AFTER_MIN * 60_000_000))

    readings = snapshots.select("station_id", "date", "id", F.col("parking_bike_tot_cnt").alias("count"))
    placed = readings.select("*", F.explode(F.array(block("date"), block("date") + 1)).alias("block"))
    oldest = F.col("at") - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(STALE_AFTER_MIN))
    near = moments.withColumn("block", block("at")).join(placed, ["station_id", "block"]).where(F.col("date").between(oldest, F.col("at")))
    latest = F.max(F.struct("date", (-F.col("id")).alias("id"), "count"))
    return near.groupBy("station_id", "at").agg(latest.alias("latest")).select("station_id", "at", "latest.count")


def forecast_skill(snapshots: DataFrame, forecast_log: DataFrame) -> DataFrame:
    """Whether forecasts beat assuming that nothing changes, per horizon and hour of day.

    ``skill`` is 1 for perfect forecasts, 0 for ones as good as the count at the time of
    issue, and null where that count was never wrong. Forecasts without a reading within
    ten minutes of either moment are left out.
    """
    first, last = forecast_log.agg(F.min("time"), F.max("time") + F.expr("INTERVAL 1 DAY")).first()
    if first is not None:
        snapshots = between(snapshots, "date", first - timedelta(minutes=STALE_AFTER_MIN), last)
    due = F.col("time") + F.make_dt_interval(F.lit(0), F.lit(0), F.col("horizon_min"))
    log = forecast_log.withColumn("due", due)
    moments = log.select("station_id", F.explode(F.array("time", "due")).alias("at")).distinct()
    counts = counts_at(snapshots, moments).where("count IS NOT NULL")
    pairs = log.join(counts.select("station_id", F.col("at").alias("time"), F.col("count").alias("naive")), ["station_id", "time"]).join(
        counts.select("station_id", F.col("at").alias("due"), F.col("count").alias("actual")), ["station_id", "due"]
    )
    errors = pairs.groupBy("horizon_min", F.hour("time").alias("hour_of_day")).agg(
        F.count("*").alias("pairs"),
        metrics.mae(F.col("actual").cast("double"), F.col("result").cast("double")).alias("forecast_mae"),
        metrics.mae(F.col("actual").cast("double"), F.col("naive").cast("double")).alias("naive_mae"),
    )
    return errors.withColumn("skill", F.lit(1.0) - F.try_divide("forecast_mae", "naive_mae"))
