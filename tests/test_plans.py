"""Physical plans: filters reach the scan, no Python in the hot path."""

import re

from dockcast import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_range_is_pushed_to_the_scan(spark, sf001):
    plan = _plan(jobs.phase_filter_30m(spark, sf001))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date" in plan


def test_history_plan_prunes_columns(spark, sf001):
    plan = _plan(jobs.slot_history(spark, sf001))
    assert "ReadSchema: struct<id:bigint,parking_bike_tot_cnt:int,station_id:string,date:timestamp_ntz>" in plan


def test_no_python_udfs(spark, sf001):
    for name in ("slot_history", "training_frame", "now_all_backfill", "bike_json_scan", "snapshot_quality"):
        plan = _plan(getattr(jobs, name)(spark, sf001))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name


def test_day_partitioned_snapshots_prune_whole_days(spark, sf001, tmp_path):
    from dockcast.operators import filters
    from dockcast.schemas import SNAPSHOTS
    from dockcast.horizons import DEFAULT_AS_OF
    from dockcast.sources.tables import DAY, append_table, read_table, with_day

    stored = read_table(spark, sf001, "snapshots")
    append_table(with_day(stored), str(tmp_path / "snapshots.parquet"), SNAPSHOTS, partition_by=[DAY])
    partitioned = read_table(spark, str(tmp_path), "snapshots")
    assert DAY in partitioned.columns
    window = filters.phase_filter(partitioned, DEFAULT_AS_OF, 60)
    assert "PartitionFilters: [isnotnull(day" in _plan(window)
    plain = filters.phase_filter(stored, DEFAULT_AS_OF, 60)
    assert window.drop(DAY).exceptAll(plain).count() == 0 and plain.exceptAll(window.drop(DAY)).count() == 0


def _shuffle_keys(plan: str) -> list[list[str]]:
    """The columns of every hash exchange, without the number of partitions."""
    return [found.split(", ")[:-1] for found in re.findall(r"Exchange hashpartitioning\((.*?)\)", plan)]


def test_slot_deduplication_moves_each_reading_once_as_it_is(spark, sf0001):
    plan = _plan(jobs.dedup_slots(spark, sf0001))
    assert len(_shuffle_keys(plan)) == 1 and "Aggregate" not in plan


def test_quality_report_adds_up_days_before_the_shuffle(spark, sf0001):
    keys = _shuffle_keys(_plan(jobs.snapshot_quality(spark, sf0001)))
    assert keys and max(len(columns) for columns in keys) == 2
