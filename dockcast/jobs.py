"""Jobs over a folder of stored tables, one function per report or job.

Each function takes a session and the folder holding the tables
(``stations``, ``snapshots``, ``feed_pages``, ``forecast_log``,
``weather_obs``, ``weather_pages``) and returns a DataFrame.  Jobs that
publish results write them below the session's warehouse folder (see
``dockcast.session.warehouse_dir``) and return what they wrote, read back.
Run times default to ``DEFAULT_AS_OF``.
"""

from __future__ import annotations

import hashlib
import os
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockcast.functions.codes import encode_condition
from dockcast.functions.time import (
    cut_to_minute,
    date_only,
    hour_parity,
    round_minute as round_minute_col,
    run_stamp as run_stamp_col,
    slot_label as slot_label_col,
    time_only,
    to_local,
    ts_literal,
)
from dockcast.horizons import DEFAULT_AS_OF, H30, HORIZONS, floor_ten
from dockcast.horizons import cut_to_minute as cut_minute_py
from dockcast.model.boosting import TreeParams
from dockcast.model.scaling import fit_minmax, scale
from dockcast.model.split import train_test_split as split_stations
from dockcast.operators import filters, quality
from dockcast.operators.features import attach_features as attach, scoring_frame as scoring, static_features as statics
from dockcast.operators.features import training_frame as training
from dockcast.operators.ids import assign_ids as number_rows
from dockcast.operators.ids import largest_id
from dockcast.operators.joins import combine_horizons as combine, flag_known, keep_known
from dockcast.operators.slots import dedup_slots as dedup, slot_axis as axis_of, with_slot
from dockcast.plans import compare, turnover
from dockcast.plans.forecast import (
    ForecastParams,
    RunSummary,
    combine_published,
    fit_forecasts,
    publish_runs,
    summarize,
)
from dockcast.plans.ingest import ingest_snapshots as ingest_pages
from dockcast.plans.ingest import ingest_weather as ingest_responses
from dockcast.plans.ingest import load_stations as load_sheet
from dockcast.plans.ingest import refresh_stations as refresh
from dockcast.plans.ingest import snapshot_candidates, write_station_load
from dockcast.plans.inputs import horizon_inputs as build_inputs
from dockcast.plans.panel import training_panel as build_panel
from dockcast.schemas import COMBINED, FORECASTS, SCORES, SNAPSHOTS, WEATHER_OBS
from dockcast.session import fresh_dir, warehouse_dir
from dockcast.sources import feed
from dockcast.sources.csv import convert_stations, malformed_values, read_station_text
from dockcast.sources.tables import DAY, append_table, read_back, read_table, replace_partitions, replace_run, table_path, with_day

FORECAST_PARAMS = ForecastParams(trees=TreeParams())
# Comparison backfill: every ten minutes over the two days of logged forecasts.
BACKFILL_START = datetime(2026, 3, 20, 2, 14, 0)
BACKFILL_RUNS = 275
# Forecast replay: every hour of the last history day, at minute 4.
REPLAY_TIMES = [datetime(2026, 3, 21, hour, 4, 0) for hour in range(24)]


def dataset_dir(spark: SparkSession, data_dir: str) -> str:
    """Warehouse folder for results derived from one table folder."""
    path = os.path.abspath(data_dir)
    tag = hashlib.sha1(path.encode("utf-8")).hexdigest()[:12]
    return f"{warehouse_dir(spark)}/{os.path.basename(path.rstrip('/')) or 'data'}-{tag}"


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.accepted_stations(_t(spark, data_dir, "stations"))


# ---------------------------------------------------------------- selections


def lookback_filter(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, days: int = 4) -> DataFrame:
    return filters.lookback(_t(spark, data_dir, "snapshots"), as_of, days)


def phase_filter_30m(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return filters.phase_filter(_t(spark, data_dir, "snapshots"), as_of, 30)


def phase_filter_1h(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return filters.phase_filter(_t(spark, data_dir, "snapshots"), as_of, 60)


def phase_filter_2h(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return filters.phase_filter(_t(spark, data_dir, "snapshots"), as_of, 120)


def matured_forecasts(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, horizons: tuple[int, ...] = (30, 60, 120)) -> DataFrame:
    """Matured forecasts of the given horizons, each within its own window."""
    log = _t(spark, data_dir, "forecast_log")
    result = None
    for step in horizons:
        part = filters.matured(log, as_of, step)
        result = part if result is None else result.unionByName(part)
    return result


def current_snapshot(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return filters.current(_t(spark, data_dir, "snapshots"), as_of)


def known_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return keep_known(_t(spark, data_dir, "snapshots"), _t(spark, data_dir, "stations"))


# ------------------------------------------------------------ time functions


def local_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    fetched = _t(spark, data_dir, "feed_pages").select("fetched_at").distinct()
    return fetched.select("fetched_at", to_local("fetched_at").alias("local_time"))


def slot_label(spark: SparkSession, data_dir: str) -> DataFrame:
    dates = _t(spark, data_dir, "snapshots").select("date").distinct()
    return dates.select("date", slot_label_col("date").alias("slot"), cut_to_minute("date").alias("slot_time"))


def round_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    dates = _t(spark, data_dir, "snapshots").select("date").distinct()
    return dates.select(
        "date",
        F.minute("date").cast("int").alias("minute"),
        round_minute_col("date").alias("rounded"),
        hour_parity("date").cast("int").alias("parity"),
    )


def run_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    times = _t(spark, data_dir, "forecast_log").select("time").distinct()
    return times.select("time", run_stamp_col("time").alias("stamp"), run_stamp_col("time", 1).alias("compare_stamp"))


def date_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    obs = _t(spark, data_dir, "weather_obs")
    return obs.select("id", date_only("date").alias("date_only"), time_only("date").alias("time_only"))


def condition_code(spark: SparkSession, data_dir: str, mapping: dict[str, int] | None = None) -> DataFrame:
    obs = _t(spark, data_dir, "weather_obs")
    return obs.select("id", "main", encode_condition(F.col("main"), mapping).alias("code"))


# ------------------------------------------------------- slots and features


def dedup_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    deduped = dedup(with_slot(_t(spark, data_dir, "snapshots")))
    return deduped.select(*SNAPSHOTS.fieldNames(), "slot")


def slot_axis(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    selected = filters.lookback(_t(spark, data_dir, "snapshots"), as_of, H30.lookback_days).where(
        filters.phase_condition(floor_ten(as_of), H30)
    )
    axis = axis_of(with_slot(selected))
    n = axis.count()
    if n < 2:
        raise ValueError(f"30-minute input at {as_of} has {n} slot(s); at least 2 are needed")
    return axis


def _single_horizon_histories(spark: SparkSession, data_dir: str, as_of: datetime, horizons=(H30,)) -> DataFrame:
    inputs = build_inputs(_t(spark, data_dir, "snapshots"), _accepted(spark, data_dir), [as_of], horizons)
    return inputs.histories


def horizon_inputs(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return _single_horizon_histories(spark, data_dir, as_of, HORIZONS).select("horizon_min", "station_id", "history")


def slot_history(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return _single_horizon_histories(spark, data_dir, as_of).select("station_id", "history")


def attach_features(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return attach(slot_history(spark, data_dir, as_of), _accepted(spark, data_dir))


def training_frame(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return training(attach_features(spark, data_dir, as_of))


def scoring_frame(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return scoring(attach_features(spark, data_dir, as_of))


def static_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return statics(_t(spark, data_dir, "stations"))


def train_test_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return split_stations(_t(spark, data_dir, "stations"), seed)


def _split_training(spark: SparkSession, data_dir: str, as_of: datetime, seed: int = 42) -> DataFrame:
    split = split_stations(_t(spark, data_dir, "stations"), seed)
    return training_frame(spark, data_dir, as_of).join(split, "station_id", "inner")


def minmax_scale(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    rows = _split_training(spark, data_dir, as_of)
    stats = fit_minmax(rows.where(~F.col("is_test")))
    return rows.select("station_id", "is_test", scale(F.col("features"), stats).alias("scaled"), "label")


def label_distribution(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return training_frame(spark, data_dir, as_of).groupBy("label").agg(F.count(F.lit(1)).alias("stations"))


def split_ratio(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    rows = _split_training(spark, data_dir, as_of)
    per_set = rows.groupBy("is_test").agg(F.count(F.lit(1)).alias("stations"))
    everyone = Window.partitionBy()  # over the two per-set rows only
    return per_set.select(
        "is_test", F.col("stations").cast("bigint"), (F.col("stations") / F.sum("stations").over(everyone)).alias("share")
    )


def preview_rows(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, n: int = 5) -> DataFrame:
    rows = _split_training(spark, data_dir, as_of)
    stats = fit_minmax(rows.where(~F.col("is_test")))
    first = rows.orderBy(F.col("station_id").cast("binary")).limit(n)
    return first.select("station_id", "features", scale(F.col("features"), stats).alias("scaled"), "label")


# ------------------------------------------------------------ data checks


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_counts(_t(spark, data_dir, "stations"), "stations").unionByName(
        quality.null_counts(_t(spark, data_dir, "snapshots"), "snapshots")
    )


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.key_violations(_t(spark, data_dir, "stations"), _t(spark, data_dir, "snapshots"))


def snapshot_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.snapshot_quality(_t(spark, data_dir, "snapshots"), _t(spark, data_dir, "stations"))


def forecast_station_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return flag_known(_t(spark, data_dir, "forecast_log"), _t(spark, data_dir, "stations"))


def combine_horizons(spark: SparkSession, data_dir: str) -> DataFrame:
    return combine(_t(spark, data_dir, "forecast_log"), _accepted(spark, data_dir))


# ------------------------------------------------------------ feed sources


def bike_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.parse_bike_pages(_t(spark, data_dir, "feed_pages"))


def weather_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.parse_weather(_t(spark, data_dir, "weather_pages"))


def union_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.poll_sizes(_t(spark, data_dir, "feed_pages"))


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.field_conformance(_t(spark, data_dir, "feed_pages"))


# ------------------------------------------------------------------ ingest


def load_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sheet, write dimension, quarantine and key report, and return
    the dimension as written."""
    load = load_sheet(_t(spark, data_dir, "stations"))
    out = fresh_dir(spark, "load_stations")
    write_station_load(load, out)
    return spark.read.parquet(f"{out}/stations")


def refresh_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the station table up to date from the landed feed.

    Writes the refreshed table and ``stations_added``, the stations new to it, and returns
    the table as written.
    """
    out = fresh_dir(spark, "refresh_stations")
    refresh(_t(spark, data_dir, "stations"), _t(spark, data_dir, "feed_pages")).write.parquet(f"{out}/stations")
    refreshed = spark.read.parquet(f"{out}/stations")
    refreshed.where("is_added").select("station_id", "station_name").write.parquet(f"{out}/stations_added")
    return refreshed.drop("is_added")


def load_station_file(spark: SparkSession, csv_path: str) -> DataFrame:
    """Load a station CSV in which numbers may be malformed.

    Such values become NULL and are listed in ``malformed_values``, so that none costs a
    station its row. Writes the same tables as ``load_stations`` besides, and returns the
    station table as written.
    """
    text = read_station_text(spark, csv_path)
    out = fresh_dir(spark, "load_station_file")
    write_station_load(load_sheet(convert_stations(text)), out)
    malformed_values(text).write.parquet(f"{out}/malformed_values")
    return spark.read.parquet(f"{out}/stations")


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    start = largest_id(_t(spark, data_dir, "snapshots"))
    candidates = snapshot_candidates(_t(spark, data_dir, "feed_pages"), _accepted(spark, data_dir))
    return number_rows(candidates, start).select("id", "station_id", "date", "parking_bike_tot_cnt")


def ingest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landed pages and append them to a new snapshot-table increment."""
    start = largest_id(_t(spark, data_dir, "snapshots"))
    ingested = ingest_pages(_t(spark, data_dir, "feed_pages"), _accepted(spark, data_dir), start)
    out = fresh_dir(spark, "ingest_snapshots")
    append_table(with_day(ingested.rows), f"{out}/snapshots", SNAPSHOTS, partition_by=[DAY])
    ingested.rejected.write.mode("append").parquet(f"{out}/rejected_pages")
    return read_back(spark, f"{out}/snapshots", SNAPSHOTS)


def ingest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    start = largest_id(_t(spark, data_dir, "weather_obs"))
    ingested = ingest_responses(_t(spark, data_dir, "weather_pages"), start)
    out = fresh_dir(spark, "ingest_weather")
    append_table(ingested.rows, f"{out}/weather_obs", WEATHER_OBS)
    ingested.rejected.write.mode("append").parquet(f"{out}/rejected_responses")
    return read_back(spark, f"{out}/weather_obs", WEATHER_OBS)


# ---------------------------------------------------------------- forecasts

# Fitted runs of this process, by session, output folder, parameters and state of
# the input files.  A fit is the expensive part of every forecast report, so the
# forecasts, scores and model reports of one run time share one fit as long as the
# tables stay as they are.  The oldest entry goes when there are more than FITTED_KEPT.
_FITTED: dict[tuple, dict[tuple[datetime, int], RunSummary]] = {}
FITTED_KEPT = 8


def _table_state(spark: SparkSession, data_dir: str, name: str) -> tuple:
    """Changes whenever a file of the table is added, removed or rewritten."""
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(data_dir, name))
    return tuple(listed.select("path", "modificationTime", "length").agg(F.count("*"), F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first())


def _fitted_runs(
    spark: SparkSession,
    data_dir: str,
    as_ofs: list[datetime],
    steps: tuple[int, ...] = (30, 60, 120),
    seed: int | None = None,
) -> dict[tuple[datetime, int], RunSummary]:
    """Fit (once per state of the tables) and publish every requested (run time, horizon)."""
    params = FORECAST_PARAMS if seed is None else replace(FORECAST_PARAMS, seed=seed)
    state = tuple(_table_state(spark, data_dir, name) for name in ("snapshots", "stations"))
    key = (spark.sparkContext.applicationId, dataset_dir(spark, data_dir), params, state)
    known = _FITTED.setdefault(key, {})
    while len(_FITTED) > FITTED_KEPT:
        del _FITTED[next(iter(_FITTED))]
    missing = sorted({a for a in as_ofs for step in steps if (a, step) not in known})
    if missing:
        horizons = tuple(h for h in HORIZONS if h.step_min in steps)
        batch = fit_forecasts(
            _t(spark, data_dir, "snapshots"), _accepted(spark, data_dir), missing, horizons, params
        )
        try:
            publish_runs(batch, dataset_dir(spark, data_dir))
            for other in _FITTED:
                if other[:2] == key[:2] and other != key:  # these runs' tables now hold other forecasts
                    for run in batch.runs:
                        _FITTED[other].pop(run, None)
            known.update(summarize(batch))
        finally:
            batch.release()
    return {(a, step): known[(a, step)] for a in as_ofs for step in steps}


def _forecast_one(
    spark: SparkSession, data_dir: str, step_min: int, as_of: datetime, seed: int | None = None
) -> DataFrame:
    run = _fitted_runs(spark, data_dir, [as_of], (step_min,), seed)[(as_of, step_min)]
    stamp = ts_literal(cut_minute_py(as_of))
    table = f"{dataset_dir(spark, data_dir)}/predict_{run.horizon}"
    return read_back(spark, table, FORECASTS).where(F.col("time") == stamp)


def forecast_30m(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, seed: int | None = None
) -> DataFrame:
    return _forecast_one(spark, data_dir, 30, as_of, seed)


def forecast_1h(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, seed: int | None = None
) -> DataFrame:
    return _forecast_one(spark, data_dir, 60, as_of, seed)


def forecast_2h(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, seed: int | None = None
) -> DataFrame:
    return _forecast_one(spark, data_dir, 120, as_of, seed)


def _publish_combined(spark: SparkSession, data_dir: str, as_ofs: list[datetime], seed: int | None = None) -> DataFrame:
    _fitted_runs(spark, data_dir, as_ofs, seed=seed)
    out = dataset_dir(spark, data_dir)
    combined = combine_published(spark, out, _accepted(spark, data_dir), as_ofs)
    replace_partitions(combined, f"{out}/predict_all", COMBINED, ["time"])
    return read_back(spark, f"{out}/predict_all", COMBINED)


def predict_all(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, seed: int | None = None
) -> DataFrame:
    published = _publish_combined(spark, data_dir, [as_of], seed)
    return published.where(F.col("time") == ts_literal(cut_minute_py(as_of)))


def forecast_replay(spark: SparkSession, data_dir: str, as_ofs: list[datetime] | None = None) -> DataFrame:
    """Replay the three-horizon job at each run time, each fitted only on data
    up to its run time, and return the published rows with their run time."""
    as_ofs = as_ofs or REPLAY_TIMES
    published = _publish_combined(spark, data_dir, as_ofs)
    stamps = [(cut_minute_py(a), a) for a in as_ofs]
    by_stamp = spark.createDataFrame(stamps, "time timestamp_ntz, as_of timestamp_ntz")
    return published.join(F.broadcast(by_stamp), "time", "inner").select(*COMBINED.fieldNames(), "as_of")


def forecast_scores(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, seed: int | None = None
) -> DataFrame:
    _fitted_runs(spark, data_dir, [as_of], seed=seed)
    stamp = ts_literal(cut_minute_py(as_of))
    return read_back(spark, f"{dataset_dir(spark, data_dir)}/grade", SCORES).where(F.col("time") == stamp)


def gbt_fit(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per horizon: training and held-out stations, features, rounds fitted,
    the round kept, and the size of the kept ensemble."""
    runs = _fitted_runs(spark, data_dir, [as_of])
    rows = [
        (r.horizon, cut_minute_py(as_of), r.train_stations, r.held_out_stations, r.features,
         r.rounds_fitted, r.best_round, r.total_nodes)
        for _, r in sorted(runs.items(), key=lambda kv: kv[0][1])
    ]
    return spark.createDataFrame(
        rows,
        "horizon string, time timestamp_ntz, train_stations bigint, held_out_stations bigint, features int, "
        "rounds_fitted int, best_round int, total_nodes int",
    )


def early_stopping(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Held-out loss of every fitted round per horizon, with the round kept."""
    rows = []
    for _, r in sorted(_fitted_runs(spark, data_dir, [as_of]).items(), key=lambda kv: kv[0][1]):
        rows += [
            (r.horizon, k, float(loss), k == r.best_round, r.best_round)
            for k, loss in enumerate(r.held_out_losses, start=1)
        ]
    return spark.createDataFrame(rows, "horizon string, round int, held_out_loss double, is_best boolean, best_round int")


def feature_importance(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, k: int = 15, seed: int | None = None
) -> DataFrame:
    rows = []
    for _, r in sorted(_fitted_runs(spark, data_dir, [as_of], seed=seed).items(), key=lambda kv: kv[0][1]):
        ranked = sorted(r.importances, key=lambda p: (-p[1], p[0]))[:k]
        rows += [(r.horizon, i + 1, name, value) for i, (name, value) in enumerate(ranked)]
    return spark.createDataFrame(rows, "horizon string, rank int, feature string, importance double")


# ------------------------------------------------------ forecast vs actual


def now_all(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    rows = compare.compare_at(
        _t(spark, data_dir, "snapshots"), _t(spark, data_dir, "forecast_log"), _accepted(spark, data_dir), as_of
    )
    out = dataset_dir(spark, data_dir)
    stamp = cut_minute_py(as_of + timedelta(minutes=1))
    replace_run(rows, f"{out}/now_all", COMBINED, stamp)
    return read_back(spark, f"{out}/now_all", COMBINED).where(F.col("time") == ts_literal(stamp))


def _publish_comparisons(rows: DataFrame, stamps: DataFrame, path: str) -> None:
    """Replace what the table holds for every stamp, also where a run now has no rows.

    Each run writes a row without a station, so that its partition is always replaced;
    readers leave that row out.
    """
    replace_partitions(rows.unionByName(stamps, allowMissingColumns=True), path, COMBINED, ["time"])


def _backfill_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    grid = compare.RunGrid(BACKFILL_START, 10, BACKFILL_RUNS)
    return compare.compare_runs(
        _t(spark, data_dir, "snapshots"), _t(spark, data_dir, "forecast_log"), _accepted(spark, data_dir), grid
    )


def now_all_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the comparison of every run on the backfill grid to now_all and
    return it read back, each row with its run time."""
    grid = compare.RunGrid(BACKFILL_START, 10, BACKFILL_RUNS)
    out = dataset_dir(spark, data_dir)
    # Runs are at least a minute apart, so each comparison stamp names one run.
    runs = spark.createDataFrame(
        [(cut_minute_py(a + timedelta(minutes=1)), a) for a in grid.times()], "time timestamp_ntz, as_of timestamp_ntz"
    )
    _publish_comparisons(_backfill_rows(spark, data_dir).drop("as_of"), runs.select("time"), f"{out}/now_all")
    published = read_back(spark, f"{out}/now_all", COMBINED).where("station_id IS NOT NULL")
    return published.join(F.broadcast(runs), "time", "inner").select(*COMBINED.fieldNames(), "as_of")


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare.forecast_metrics(_backfill_rows(spark, data_dir))


def station_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare.station_errors(_backfill_rows(spark, data_dir))


def forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare.forecast_skill(_t(spark, data_dir, "snapshots"), _t(spark, data_dir, "forecast_log"))


# ------------------------------------------------------------- station use


def training_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with earlier counts, the weather, and the counts that followed."""
    return build_panel(_t(spark, data_dir, "snapshots"), _accepted(spark, data_dir), _t(spark, data_dir, "weather_obs"))


def hourly_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    return turnover.hourly_turnover(_t(spark, data_dir, "snapshots"))


def weather_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    return turnover.weather_turnover(_t(spark, data_dir, "snapshots"), _t(spark, data_dir, "weather_obs"))


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    return turnover.stockout_spells(_t(spark, data_dir, "snapshots"))


# ---------------------------------------------------------------- streaming


def _landing(spark: SparkSession, data_dir: str, table: str) -> tuple[str, str | None]:
    """Folder and file name to stream a table from: its own folder of part files, or the single file beside others."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{data_dir}/{table}.parquet")
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return f"{data_dir}/{table}.parquet", None
    return data_dir, f"{table}.parquet"


def stream_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the snapshot ingest stream over the landed pages until it has
    caught up, and return what it ingested."""
    from dockcast.streaming.ingest import read_ingested, stream_snapshots as start

    out = fresh_dir(spark, "stream_snapshots")
    landing, file_glob = _landing(spark, data_dir, "feed_pages")
    query = start(
        spark, landing, _accepted(spark, data_dir), out, largest_id(_t(spark, data_dir, "snapshots")),
        trigger={"availableNow": True}, file_glob=file_glob,
    )
    query.awaitTermination()
    return read_ingested(spark, out, SNAPSHOTS)


def stream_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    from dockcast.streaming.ingest import read_ingested, stream_weather as start

    out = fresh_dir(spark, "stream_weather")
    landing, file_glob = _landing(spark, data_dir, "weather_pages")
    query = start(
        spark, landing, out, largest_id(_t(spark, data_dir, "weather_obs")),
        trigger={"availableNow": True}, file_glob=file_glob,
    )
    query.awaitTermination()
    return read_ingested(spark, out, WEATHER_OBS)


def stream_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forecasting stream over the stored snapshots until it has
    caught up: one run at the newest reading.  Returns the published
    predict_all rows; the comparison lands beside them in ``now_all``."""
    from dockcast.streaming.forecast import stream_forecasts as start

    def history():
        return _t(spark, data_dir, "snapshots"), _accepted(spark, data_dir), _t(spark, data_dir, "forecast_log")

    out = fresh_dir(spark, "stream_forecasts")
    landing, file_glob = _landing(spark, data_dir, "snapshots")
    query = start(
        spark, landing, history, out, trigger={"availableNow": True}, file_glob=file_glob,
        params=FORECAST_PARAMS,
    )
    query.awaitTermination()
    return read_back(spark, f"{out}/predict_all", COMBINED)
