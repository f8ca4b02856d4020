"""Forecast jobs: publication consistency, score laws, stopping, causality."""

from datetime import timedelta

from pyspark.sql import functions as F

from dockcast.functions.time import ts_literal

from dockcast import jobs
from dockcast.horizons import DEFAULT_AS_OF
from dockcast.model.boosting import TreeParams, best_round
from dockcast.operators.quality import accepted_stations
from dockcast.plans.forecast import ForecastParams, fit_forecasts
from dockcast.sources.tables import read_table


def test_predict_all_combines_the_three_forecasts(spark, sf0001):
    published = {r.station_id: r for r in jobs.predict_all(spark, sf0001).collect()}
    assert published
    per_horizon = {}
    for name, fn in (("thirty", jobs.forecast_30m), ("one", jobs.forecast_1h), ("two", jobs.forecast_2h)):
        per_horizon[name] = {r.station_id: r.result for r in fn(spark, sf0001).collect()}
    common = set.intersection(*(set(v) for v in per_horizon.values()))
    assert set(published) == common
    two_hour = {
        r.station_id: r.history[-1]
        for r in jobs.horizon_inputs(spark, sf0001).where("horizon_min = 120").collect()
    }
    coords = {r.station_id: (r.station_lat, r.station_lon) for r in jobs.load_stations(spark, sf0001).collect()}
    for sid, row in published.items():
        assert (row.thirty, row.one, row.two) == tuple(per_horizon[h][sid] for h in ("thirty", "one", "two"))
        assert row.now == two_hour[sid]
        assert (row.station_lat, row.station_lon) == coords[sid]
        assert row.time == DEFAULT_AS_OF.replace(second=0)


def test_score_and_model_report_laws(spark, sf0001):
    for row in jobs.forecast_scores(spark, sf0001).collect():
        if row.rmse is not None:
            assert row.rmse >= row.mae >= 0
        for score in (row.train_score, row.test_score):
            assert score is None or score <= 1 + 1e-12
    fits = {r.horizon: r for r in jobs.gbt_fit(spark, sf0001).collect()}
    assert set(fits) == {"thirty", "one", "two"}
    curves = {}
    for r in jobs.early_stopping(spark, sf0001).collect():
        curves.setdefault(r.horizon, []).append((r.round, r.held_out_loss))
    for horizon, fit in fits.items():
        assert 1 <= fit.best_round <= fit.rounds_fitted
        losses = [loss for _, loss in sorted(curves[horizon])]
        assert len(losses) == fit.rounds_fitted
        best, stopped = best_round(losses, 100)
        assert best == fit.best_round
    importance = jobs.feature_importance(spark, sf0001).collect()
    for horizon in fits:
        rows = sorted((r for r in importance if r.horizon == horizon), key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
        assert all(r.importance >= 0 for r in rows) and sum(r.importance for r in rows) <= 1 + 1e-9
        assert all(a.importance >= b.importance for a, b in zip(rows, rows[1:]))


def test_later_readings_never_change_forecasts(spark, sf0001):
    snapshots = read_table(spark, sf0001, "snapshots")
    stations = accepted_stations(read_table(spark, sf0001, "stations"))
    as_of = DEFAULT_AS_OF - timedelta(hours=3)
    later = F.col("date") > ts_literal(as_of)
    altered = snapshots.where(~later).unionByName(
        snapshots.where(later).withColumn("parking_bike_tot_cnt", F.col("parking_bike_tot_cnt") * 3 + 1)
    )
    params = ForecastParams(trees=TreeParams(max_rounds=20, patience=5, first_stage=20))
    results = []
    for table in (snapshots, altered):
        batch = fit_forecasts(table, stations, [as_of], params=params)
        try:
            results.append(
                sorted(
                    (step, r.station_id, r.result)
                    for (_, step), run in batch.runs.items()
                    for r in run.forecasts.collect()
                )
            )
        finally:
            batch.release()
    assert results[0] and results[0] == results[1]
