"""Jobs see changed tables, whole rejected bodies and the wall clock."""

from datetime import datetime

from dockcast import jobs
from dockcast.plans import compare
from dockcast.plans.ingest import ingest_snapshots
from dockcast.schemas import COMBINED
from dockcast.functions.codes import parse_int_text


def test_rejected_page_is_kept_whole(spark):
    body = '{"error": "' + "x" * 5000 + '"}'
    pages = spark.createDataFrame([(datetime(2026, 3, 22), 1, body)], "fetched_at timestamp_ntz, first_row int, body string")
    accepted = spark.createDataFrame([], "station_id string")
    assert ingest_snapshots(pages, accepted, 0).rejected.first()["body"] == body


def test_integer_text_ends_at_its_last_digit(spark):
    rows = spark.createDataFrame([("12",), ("12\n",)], "text string")
    assert [r[0] for r in rows.select(parse_int_text(rows["text"])).collect()] == [12, None]


def test_metrics_without_pairs_have_a_row_per_horizon(spark):
    empty = spark.createDataFrame([], COMBINED)
    rows = {r["horizon"]: (r["pairs"], r["r2"]) for r in compare.forecast_metrics(empty).collect()}
    assert rows == {"thirty": (0, None), "one": (0, None), "two": (0, None)}


def test_comparison_in_a_skipped_hour(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        grid = compare.RunGrid(datetime(2026, 3, 8, 2, 34))
        readings = spark.sql("SELECT 'ST-1' AS station_id, 5 AS parking_bike_tot_cnt, TIMESTAMP_NTZ '2026-03-08 02:30:05' AS date")
        assert compare.current_by_run(readings, grid).count() == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_rerun_with_an_empty_log_clears_the_run(spark, sf0001, tmp_path):
    for name in ("stations", "snapshots", "forecast_log"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    assert jobs.now_all(spark, str(tmp_path)).count() > 0
    log = spark.read.parquet(f"{sf0001}/forecast_log.parquet")
    log.limit(0).write.mode("overwrite").parquet(f"{tmp_path}/forecast_log.parquet")
    assert jobs.now_all(spark, str(tmp_path)).count() == 0


def test_table_state_follows_the_files(spark, sf0001, tmp_path):
    rows = spark.read.parquet(f"{sf0001}/stations.parquet")
    rows.write.parquet(f"{tmp_path}/stations.parquet")
    before = jobs._table_state(spark, str(tmp_path), "stations")
    assert before == jobs._table_state(spark, str(tmp_path), "stations")
    rows.limit(3).write.mode("append").parquet(f"{tmp_path}/stations.parquet")
    assert before != jobs._table_state(spark, str(tmp_path), "stations")
