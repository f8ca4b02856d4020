"""The service's tables outlive its runs: what one run logs, a later one compares."""

import pytest

from dockcast import jobs
from dockcast.model.boosting import TreeParams
from dockcast.plans.forecast import ForecastParams
from dockcast.schemas import FORECAST_LOG
from dockcast.service import CYCLE_COMPARED, CYCLE_RUNS, Service
from dockcast.sources.tables import read_table


@pytest.fixture(autouse=True)
def short_fits(monkeypatch):
    monkeypatch.setattr(jobs, "FORECAST_PARAMS", ForecastParams(trees=TreeParams(max_rounds=6, patience=2, first_stage=6)))


def test_logged_forecasts_are_compared_with_later_counts(spark, sf0001, tmp_path):
    service = Service.start(spark, sf0001, str(tmp_path / "service"))
    assert service.compare(CYCLE_COMPARED).count() == 0
    stored = read_table(spark, sf0001, "snapshots").count()
    service.store_feed(read_table(spark, sf0001, "feed_pages"))
    table = read_table(spark, service.folder, "snapshots")
    assert table.count() == stored + jobs.ingest_snapshots(spark, sf0001).count()
    assert table.select("id").distinct().count() == table.count()

    issued = {as_of: {r.station_id: r for r in service.forecast(as_of).collect()} for as_of in CYCLE_RUNS}
    log = read_table(spark, service.folder, "forecast_log")
    assert log.select(*FORECAST_LOG.fieldNames()).schema.simpleString() == FORECAST_LOG.simpleString()
    logged = log.count()
    service.forecast(CYCLE_RUNS[-1])
    assert read_table(spark, service.folder, "forecast_log").count() == logged

    compared = service.compare(CYCLE_COMPARED).collect()
    current = {r.station_id for r in jobs.current_snapshot(spark, service.folder, CYCLE_COMPARED).collect()}
    two_hours, one_hour, half_hour = (issued[as_of] for as_of in CYCLE_RUNS)
    assert {r.station_id for r in compared} == current & set(two_hours) & set(one_hour) & set(half_hour) != set()
    for row in compared:
        assert (row.two, row.one, row.thirty) == (
            two_hours[row.station_id].two, one_hour[row.station_id].one, half_hour[row.station_id].thirty
        )


def test_each_seed_keeps_its_own_forecasts(spark, sf001):
    def scores(seed):
        forecasts = sorted(tuple(r) for r in jobs.forecast_30m(spark, sf001, seed=seed).collect())
        return forecasts, sorted(tuple(r) for r in jobs.forecast_scores(spark, sf001, seed=seed).collect())

    first, other = scores(42), scores(7)
    assert first != other and scores(42) == first
