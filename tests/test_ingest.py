"""Station load and feed ingest: quarantine, key report and rejected pages."""

import os
from collections import Counter

from pyspark.sql import functions as F

from dockcast.plans.ingest import ingest_snapshots, ingest_weather, load_stations
from dockcast.schemas import STATIONS
from dockcast.sources.feed import unparsed_pages, with_page_rows
from dockcast.sources.tables import read_table


def _odd(data_root):
    return os.path.join(data_root, "odd")


def test_quarantine_holds_null_and_conflicting_keys(spark):
    # Made-up sheet rows: an exact repeat, an edited second listing and a null key.
    rows = [
        ("A", 37.5, 127.0, "1. a", 1, 2, 3, 4, 5, 6),
        ("A", 37.5, 127.0, "1. a", 1, 2, 3, 4, 5, 6),
        ("B", 37.5, 127.0, "2. b", 1, 2, 3, 4, 5, 6),
        ("B", 37.6, 127.0, "2. b new", 1, 2, 3, 4, 5, 6),
        (None, 37.7, 127.1, "3. c", None, None, None, None, None, None),
        ("C ", 0.0, 0.0, " 4.  c ", None, 2, 3, 4, 5, 6),
    ]
    load = load_stations(spark.createDataFrame(rows, STATIONS))
    assert sorted(r.station_id for r in load.accepted.collect()) == ["A", "C "]
    assert Counter(r.station_id for r in load.quarantine.collect()) == Counter({"B": 2, None: 1})
    report = {(r.kind, r.station_id): r.row_count for r in load.violations.collect()}
    assert report == {("null_key", None): 1, ("duplicate_key", "A"): 2, ("duplicate_key", "B"): 2,
                      ("conflicting_key", "B"): 2}


def test_odd_sheet_splits_cleanly(spark, data_root):
    sheet = read_table(spark, _odd(data_root), "stations")
    load = load_stations(sheet)
    accepted = {r.station_id for r in load.accepted.collect()}
    quarantined = [r.station_id for r in load.quarantine.collect()]
    assert not accepted & set(quarantined)
    keyed = sheet.where(F.col("station_id").isNotNull())
    assert accepted | set(q for q in quarantined if q is not None) == {r.station_id for r in keyed.collect()}


def test_rejected_pages_are_exactly_the_unparseable_ones(spark, data_root):
    pages = read_table(spark, _odd(data_root), "feed_pages")
    flagged = with_page_rows(pages.dropDuplicates(["fetched_at", "first_row"]))
    rejected = unparsed_pages(pages)
    assert rejected.count() == flagged.where(F.col("rows").isNull()).count()
    stations = load_stations(read_table(spark, _odd(data_root), "stations")).accepted
    rows = ingest_snapshots(pages, stations, 0).rows
    assert rows.where(F.col("station_id").isNull()).count() == 0
    ids = [r.id for r in rows.select("id").collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))


def test_weather_ingest_keeps_one_row_per_observation(spark, data_root):
    responses = read_table(spark, _odd(data_root), "weather_pages")
    ingested = ingest_weather(responses, 100)
    distinct = responses.select("fetched_at").distinct().count()
    assert ingested.rows.count() + ingested.rejected.count() == distinct
    assert ingested.rows.agg(F.min("id")).first()[0] == 101
