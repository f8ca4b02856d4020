"""Streams equal their batch forms, across batches, duplicates and restarts."""

from collections import Counter

from pyspark.sql import functions as F

from dockcast.operators.ids import largest_id
from dockcast.operators.quality import accepted_stations
from dockcast.plans.ingest import ingest_snapshots, ingest_weather
from dockcast.schemas import SNAPSHOTS, WEATHER_OBS
from dockcast.sources.tables import read_table
from dockcast.streaming.ingest import read_ingested, stream_snapshots, stream_weather


def _without_ids(df):
    return Counter(tuple(r) for r in df.drop("id").collect())


def _land(df, folder):
    df.coalesce(1).write.mode("overwrite").parquet(str(folder))


def test_snapshot_stream_equals_batch_across_restarts(spark, sf001, tmp_path):
    pages = read_table(spark, sf001, "feed_pages")
    times = sorted(r.fetched_at for r in pages.select("fetched_at").distinct().collect())
    cut1, cut2 = times[len(times) // 3], times[2 * len(times) // 3]
    landing = tmp_path / "landing"
    _land(pages.where(F.col("fetched_at") < cut1), landing / "part=1")
    # The first poll lands again, in a later batch.
    _land(pages.where(F.col("fetched_at") == times[0]), landing / "part=2")
    accepted = accepted_stations(read_table(spark, sf001, "stations"))
    start = largest_id(read_table(spark, sf001, "snapshots"))
    out = str(tmp_path / "out")

    def run():
        q = stream_snapshots(
            spark, str(landing), accepted, out, start, trigger={"availableNow": True}, max_files=1
        )
        q.awaitTermination()

    run()
    first = read_ingested(spark, out, SNAPSHOTS).count()
    run()  # restart with nothing new: no rows added
    assert read_ingested(spark, out, SNAPSHOTS).count() == first
    _land(pages.where((F.col("fetched_at") >= cut1) & (F.col("fetched_at") < cut2)), landing / "part=3")
    _land(pages.where(F.col("fetched_at") >= cut2), landing / "part=4")
    run()

    streamed = read_ingested(spark, out, SNAPSHOTS)
    batch = ingest_snapshots(pages, accepted, start).rows
    assert _without_ids(streamed) == _without_ids(batch)
    ids = [r.id for r in streamed.select("id").collect()]
    assert len(ids) == len(set(ids)) and min(ids) > start


def test_weather_stream_equals_batch(spark, sf001, tmp_path):
    responses = read_table(spark, sf001, "weather_pages")
    landing = tmp_path / "landing"
    _land(responses, landing / "part=1")
    _land(responses.limit(5), landing / "part=2")  # landed twice
    start = largest_id(read_table(spark, sf001, "weather_obs"))
    out = str(tmp_path / "out")
    stream_weather(spark, str(landing), out, start, trigger={"availableNow": True}, max_files=1).awaitTermination()
    streamed = read_ingested(spark, out, WEATHER_OBS)
    assert _without_ids(streamed) == _without_ids(ingest_weather(responses, start).rows)
    ids = [r.id for r in streamed.select("id").collect()]
    assert len(ids) == len(set(ids)) and min(ids) > start


def test_forecast_stream_runs_once_per_batch_at_its_newest_reading(spark, sf0001, tmp_path):
    from datetime import datetime

    from dockcast.model.boosting import TreeParams
    from dockcast.plans.forecast import ForecastParams
    from dockcast.schemas import COMBINED
    from dockcast.sources.tables import read_back
    from dockcast.streaming.forecast import stream_forecasts

    snapshots = read_table(spark, sf0001, "snapshots")
    split_at = datetime(2026, 3, 21, 12, 0, 0)
    landing = tmp_path / "snapshots"
    _land(snapshots.where(F.col("date") <= split_at), landing / "part=1")
    _land(snapshots.where(F.col("date") > split_at), landing / "part=2")
    newest = [
        snapshots.where(F.col("date") <= split_at).agg(F.max("date")).first()[0],
        snapshots.agg(F.max("date")).first()[0],
    ]

    def history():
        stored = spark.read.schema(SNAPSHOTS).parquet(str(landing))
        stations = accepted_stations(read_table(spark, sf0001, "stations"))
        return stored, stations, read_table(spark, sf0001, "forecast_log")

    out = str(tmp_path / "out")
    params = ForecastParams(trees=TreeParams(max_rounds=20, patience=5))
    query = stream_forecasts(
        spark, str(landing), history, out, trigger={"availableNow": True}, params=params, max_files=1
    )
    query.awaitTermination()
    published = read_back(spark, f"{out}/predict_all", COMBINED)
    stamps = sorted(r.time for r in published.select("time").distinct().collect())
    assert stamps == [t.replace(second=0) for t in newest]
    from datetime import timedelta

    compared = {r.time for r in read_back(spark, f"{out}/now_all", COMBINED).select("time").distinct().collect()}
    assert compared <= {(t + timedelta(minutes=1)).replace(second=0) for t in newest}


def test_streams_read_tables_stored_as_folders(spark, sf0001, tmp_path):
    from dockcast import jobs

    for table in ("feed_pages", "weather_pages", "stations", "snapshots", "weather_obs"):
        read_table(spark, sf0001, table).repartition(2).write.parquet(str(tmp_path / f"{table}.parquet"))
    for stream in (jobs.stream_snapshots, jobs.stream_weather):
        expected = _without_ids(stream(spark, sf0001))
        assert expected and _without_ids(stream(spark, str(tmp_path))) == expected
    assert jobs._landing(spark, str(tmp_path), "snapshots") == (str(tmp_path / "snapshots.parquet"), None)
