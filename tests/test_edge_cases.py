"""Hand-built cases for the selection, reshaping, parsing and rounding rules."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from dockcast.functions.codes import encode_condition, parse_int_text, round_forecast
from dockcast.functions.time import cut_to_minute, run_stamp, slot_label, time_only, to_local
from dockcast.horizons import H30, H60, round_half_up_ten
from dockcast.model.boosting import best_round
from dockcast.operators import filters
from dockcast.operators.joins import flag_known, keep_known
from dockcast.operators.slots import dedup_slots, slot_axis, slot_histories, with_slot
from dockcast.schemas import SNAPSHOTS, STATIONS
from dockcast.sources import feed
from dockcast.plans.compare import RunGrid, compare_runs

AS_OF = datetime(2026, 3, 21, 12, 0, 0)


def snaps(spark, rows):
    """rows: (id, station_id, date, count)"""
    full = [(i, 10, c, 50, s, d) for i, s, d, c in rows]
    return spark.createDataFrame(full, SNAPSHOTS)


def sheet(spark, ids):
    return spark.createDataFrame([(s, 37.5, 127.0, f"{s} name", 1, 2, 3, 4, 5, 6) for s in ids], STATIONS)


@pytest.mark.parametrize(
    "minute, expected",
    [(0, (0, 30)), (4, (0, 30)), (5, (10, 40)), (14, (10, 40)), (40, (10, 40)), (27, (30,)), (57, (30,))],
)
def test_half_hour_phase(minute, expected):
    # 60 is a legal phase that no reading's minute can equal.
    matchable = tuple(m for m in H30.phase_minutes(AS_OF.replace(minute=minute)) if m < 60)
    assert matchable == expected


def test_hour_phase_can_round_to_sixty():
    assert H60.phase_minutes(AS_OF.replace(minute=57)) == (60,)
    assert round_half_up_ten(25) == 30 and round_half_up_ten(54) == 50 and round_half_up_ten(55) == 60


def test_phase_filter_keeps_exact_minutes_only(spark):
    as_of = datetime(2026, 3, 21, 12, 10)
    df = snaps(spark, [(1, "A", datetime(2026, 3, 21, 11, 11), 1), (2, "A", datetime(2026, 3, 21, 11, 10, 59), 2)])
    kept = [r.id for r in filters.phase_filter(df, as_of, 60).collect()]
    assert kept == [2]


def test_two_hour_parity(spark):
    as_of = datetime(2026, 3, 21, 13, 0)
    rows = [(i, "A", datetime(2026, 3, 21, 8 + i, 0), i) for i in range(5)]
    kept = sorted(r.date.hour for r in filters.phase_filter(snaps(spark, rows), as_of, 120).collect())
    assert kept == [9, 11]


def test_lookback_ends_are_inclusive(spark):
    start = AS_OF - timedelta(days=4)
    df = snaps(spark, [(1, "A", start, 1), (2, "A", start - timedelta(seconds=1), 1), (3, "A", AS_OF, 1)])
    assert sorted(r.id for r in filters.lookback(df, AS_OF, 4).collect()) == [1, 3]


def test_matured_window(spark):
    log = spark.createDataFrame(
        [("A", 30, 1, AS_OF - timedelta(minutes=m)) for m in (28, 29, 35, 36)],
        "station_id string, horizon_min int, result int, time timestamp_ntz",
    )
    ages = sorted(int((AS_OF - r.time).total_seconds() // 60) for r in filters.matured(log, AS_OF, 30).collect())
    assert ages == [29, 35]


def test_lowest_id_wins_within_a_minute(spark):
    df = snaps(spark, [(2, "A", datetime(2026, 3, 21, 12, 0, 40), 9), (1, "A", datetime(2026, 3, 21, 12, 0, 5), 3)])
    rows = dedup_slots(with_slot(df)).collect()
    assert [(r.id, r.parking_bike_tot_cnt) for r in rows] == [(1, 3)]


def test_gaps_and_null_counts_become_zero(spark):
    t = [datetime(2026, 3, 21, 12, 0) + timedelta(minutes=30 * k) for k in range(3)]
    df = snaps(
        spark,
        [(1, "A", t[0], 1), (2, "A", t[1], 2), (3, "A", t[2], 3), (4, "B", t[0], 4), (5, "B", t[2], None)],
    ).withColumn("g", F.lit(1))
    selected = with_slot(df)
    axis = slot_axis(selected, ["g"])
    hist = {r.station_id: r.history for r in slot_histories(dedup_slots(selected, ["g"]), axis, ["g"]).collect()}
    assert hist == {"A": [1, 2, 3], "B": [4, 0, 0]}


def test_slot_missing_everywhere_has_no_axis_position(spark):
    t0 = datetime(2026, 3, 21, 11, 0)
    df = snaps(spark, [(1, "A", t0, 1), (2, "A", t0 + timedelta(hours=1), 2)])
    assert [r.pos for r in slot_axis(with_slot(df)).orderBy("slot").collect()] == [1, 2]


def test_semi_join_keeps_repeats_and_drops_null_and_unknown(spark):
    df = snaps(
        spark,
        [(1, "A", AS_OF, 1), (2, "A", AS_OF, 1), (3, "Z", AS_OF, 1), (4, None, AS_OF, 1)],
    )
    stations = sheet(spark, ["A", "A", "B"])
    assert sorted(r.id for r in keep_known(df, stations).collect()) == [1, 2]
    flagged = {r.id: r.known for r in flag_known(df, stations).collect()}
    assert flagged == {1: True, 2: True, 3: False, 4: False}


def test_time_functions_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(datetime(2024, 3, 10, 2, 30, 45, 900000),)], "t timestamp_ntz")
        row = df.select(
            run_stamp("t").alias("a"),
            run_stamp("t", 1).alias("b"),
            slot_label("t").alias("c"),
            time_only("t").alias("d"),
        ).first()
        assert row.a == datetime(2024, 3, 10, 2, 30) and row.b == datetime(2024, 3, 10, 2, 31)
        assert row.c == "2024_03_10_02h30m" and row.d == "02:30:45.900000"
        assert str(df.select(cut_to_minute("t").alias("x")).schema["x"].dataType) == "TimestampNTZType()"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_local_time_is_utc_plus_nine_cut_to_second(spark):
    df = spark.createDataFrame([(datetime(2022, 3, 29, 15, 0, 0, 900000),)], "t timestamp_ntz")
    assert df.select(to_local("t").alias("x")).first().x == datetime(2022, 3, 30, 0, 0, 0)


def test_round_half_even_without_clipping(spark):
    df = spark.createDataFrame([(2.5,), (3.5,), (-0.6,), (-0.5,)], "x double")
    assert [r.y for r in df.select(round_forecast(F.col("x")).alias("y")).collect()] == [2, 4, -1, 0]


def test_integer_text(spark):
    df = spark.createDataFrame([("12",), ("-3",), ("+4",), ("",), (" 5",), ("1.5",), ("9999999999",), (None,)], "t string")
    assert [r.v for r in df.select(parse_int_text(F.col("t")).alias("v")).collect()] == [12, -3, 4, None, None, None, None, None]


def test_condition_code_is_exact(spark):
    df = spark.createDataFrame([("Clear",), ("clear",), ("Clouds ",), (None,), ("Rain",)], "m string")
    codes = [r.c for r in df.select(encode_condition(F.col("m"), {"Clear": 1, "Rain": 7}).alias("c")).collect()]
    assert codes == [1, None, None, None, 7]


def test_patience_rule():
    assert best_round([5, 4, 4.5, 4.2, 3], 2) == (2, True)
    assert best_round([5, 4, 3], 2) == (3, False)


# Made-up feed bodies for the test: quoted and bare numbers, an empty count,
# a truncated body and an error body.
PAGES = [
    (datetime(2026, 3, 22, 0, 0), 1,
     '{"rentBikeStatus": {"row": [{"stationId": "A", "rackTotCnt": "10", "parkingBikeTotCnt": 3, "shared": ""},'
     ' {"stationId": "B", "rackTotCnt": " 7", "parkingBikeTotCnt": "x", "shared": "30"}]}}'),
    (datetime(2026, 3, 22, 0, 0), 1,
     '{"rentBikeStatus": {"row": [{"stationId": "A", "rackTotCnt": "10", "parkingBikeTotCnt": 3, "shared": ""},'
     ' {"stationId": "B", "rackTotCnt": " 7", "parkingBikeTotCnt": "x", "shared": "30"}]}}'),
    (datetime(2026, 3, 22, 0, 0), 1001, '{"rentBikeStatus": {"row": [{"stationId": "C", "rackTo'),
    (datetime(2026, 3, 22, 0, 10), 1, '{"RESULT": {"CODE": "ERROR-500"}}'),
]


def test_bike_pages(spark):
    pages = spark.createDataFrame(PAGES, "fetched_at timestamp_ntz, first_row int, body string")
    rows = sorted(feed.parse_bike_pages(pages).collect(), key=lambda r: r.pos)
    assert [(r.station_id, r.pos, r.rack_tot_cnt, r.parking_bike_tot_cnt, r.shared) for r in rows] == [
        ("A", 1, 10, 3, None),
        ("B", 2, None, None, 30),
    ]
    assert feed.unparsed_pages(pages).count() == 2
    conf = {r.field: r for r in feed.field_conformance(pages).collect()}
    assert (conf["parkingBikeTotCnt"].bare, conf["parkingBikeTotCnt"].failed) == (1, 1)
    assert (conf["shared"].empty, conf["rackTotCnt"].failed) == (1, 1)


def test_weather_responses(spark):
    # Made-up responses: an empty condition list, two conditions, an error body, invalid JSON.
    bodies = [
        (datetime(2026, 3, 22, 0, 0), '{"name": "X", "weather": [], "main": {"temp": 4, "feels_like": 2.5}, "wind": {"speed": 1.5}, "cod": 200}'),
        (datetime(2026, 3, 22, 0, 10), '{"weather": [{"main": "Rain"}, {"main": "Mist"}], "main": {"temp": 3.5}, "cod": 200}'),
        (datetime(2026, 3, 22, 0, 20), '{"cod": "503", "message": "unavailable"}'),
        (datetime(2026, 3, 22, 0, 30), '{"main": {"temp": '),
    ]
    df = spark.createDataFrame(bodies, "fetched_at timestamp_ntz, body string")
    rows = {r.fetched_at.minute: r for r in feed.parse_weather(df).collect()}
    assert set(rows) == {0, 10, 20}
    assert rows[0].main is None and rows[0].temp == 4.0 and rows[0].wind_speed == 1.5
    assert rows[10].main == "Rain" and rows[10].wind_speed is None
    assert rows[20].cod == 503 and rows[20].temp is None
    flagged = {r.fetched_at.minute: r.has_main for r in feed.with_observation_flag(df).collect()}
    assert flagged == {0: True, 10: True, 20: False, 30: False}


def test_comparison_fans_out_over_repeated_forecasts(spark):
    as_of = datetime(2026, 3, 21, 12, 0)
    readings = snaps(spark, [(1, "A", as_of - timedelta(minutes=2), 5)])
    log = spark.createDataFrame(
        [("A", 30, 6, as_of - timedelta(minutes=30)), ("A", 60, 7, as_of - timedelta(minutes=60)),
         ("A", 120, 8, as_of - timedelta(minutes=118)), ("A", 120, 9, as_of - timedelta(minutes=128))],
        "station_id string, horizon_min int, result int, time timestamp_ntz",
    )
    rows = compare_runs(readings, log, sheet(spark, ["A"]), RunGrid(as_of)).collect()
    assert sorted(r.two for r in rows) == [8, 9]
    assert {r.time for r in rows} == {datetime(2026, 3, 21, 12, 1)}


def test_grid_matches_every_run_whose_window_holds_a_row(spark):
    start = datetime(2026, 3, 21, 12, 0)
    grid = RunGrid(start, 10, 3)
    readings = snaps(spark, [(1, "A", start + timedelta(minutes=6), 5), (2, "A", start + timedelta(minutes=3), 4)])
    log = spark.createDataFrame(
        [("A", 30, 1, start - timedelta(minutes=30)), ("A", 60, 2, start - timedelta(minutes=60)),
         ("A", 120, 3, start - timedelta(minutes=118)), ("A", 30, 11, start - timedelta(minutes=20)),
         ("A", 60, 12, start - timedelta(minutes=50)), ("A", 120, 13, start - timedelta(minutes=110))],
        "station_id string, horizon_min int, result int, time timestamp_ntz",
    )
    rows = compare_runs(readings, log, sheet(spark, ["A"]), grid).collect()
    # 12:06 lies in the 12:10 window only and 12:03 in none; the two-hour
    # forecast issued at 10:02 has matured for both 12:00 and 12:10.
    assert sorted((r.as_of.minute, r.now, r.thirty, r.one, r.two) for r in rows) == [
        (10, 5, 11, 12, 3), (10, 5, 11, 12, 13)
    ]
