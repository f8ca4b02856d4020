"""Every job returns its declared columns, names and types, in order."""

import pytest

from dockcast import jobs

DECLARED = {
    "dedup_slots": "id BIGINT, rack_tot_cnt INT, parking_bike_tot_cnt INT, shared INT, station_id STRING, date TIMESTAMP_NTZ, slot TIMESTAMP_NTZ",
    "slot_axis": "slot TIMESTAMP_NTZ, pos INT",
    "slot_history": "station_id STRING, history ARRAY<INT>",
    "attach_features": "station_id STRING, mt1 INT, cs2 INT, sc4 INT, ac5 INT, sw8 INT, ct1 INT, history ARRAY<INT>",
    "null_profile": "table_name STRING, column_name STRING, row_count BIGINT, nulls BIGINT",
    "training_frame": "station_id STRING, features ARRAY<DOUBLE>, label DOUBLE",
    "scoring_frame": "station_id STRING, features ARRAY<DOUBLE>",
    "static_features": "station_id STRING, mt1 INT, cs2 INT, sc4 INT, ac5 INT, sw8 INT, ct1 INT",
    "date_time_split": "id BIGINT, date_only DATE, time_only STRING",
    "condition_code": "id BIGINT, main STRING, code INT",
    "lookback_filter": "id BIGINT, rack_tot_cnt INT, parking_bike_tot_cnt INT, shared INT, station_id STRING, date TIMESTAMP_NTZ",
    "phase_filter_30m": "id BIGINT, rack_tot_cnt INT, parking_bike_tot_cnt INT, shared INT, station_id STRING, date TIMESTAMP_NTZ",
    "phase_filter_1h": "id BIGINT, rack_tot_cnt INT, parking_bike_tot_cnt INT, shared INT, station_id STRING, date TIMESTAMP_NTZ",
    "phase_filter_2h": "id BIGINT, rack_tot_cnt INT, parking_bike_tot_cnt INT, shared INT, station_id STRING, date TIMESTAMP_NTZ",
    "matured_forecasts": "station_id STRING, horizon_min INT, result INT, time TIMESTAMP_NTZ",
    "current_snapshot": "id BIGINT, rack_tot_cnt INT, parking_bike_tot_cnt INT, shared INT, station_id STRING, date TIMESTAMP_NTZ",
    "known_stations": "id BIGINT, rack_tot_cnt INT, parking_bike_tot_cnt INT, shared INT, station_id STRING, date TIMESTAMP_NTZ",
    "local_timestamp": "fetched_at TIMESTAMP_NTZ, local_time TIMESTAMP_NTZ",
    "slot_label": "date TIMESTAMP_NTZ, slot STRING, slot_time TIMESTAMP_NTZ",
    "round_minute": "date TIMESTAMP_NTZ, minute INT, rounded INT, parity INT",
    "run_stamp": "time TIMESTAMP_NTZ, stamp TIMESTAMP_NTZ, compare_stamp TIMESTAMP_NTZ",
    "load_stations": "station_id STRING, station_lat DOUBLE, station_lon DOUBLE, station_name STRING, mt1 INT, cs2 INT, sc4 INT, ac5 INT, sw8 INT, ct1 INT",
    "refresh_stations": "station_id STRING, station_lat DOUBLE, station_lon DOUBLE, station_name STRING, mt1 INT, cs2 INT, sc4 INT, ac5 INT, sw8 INT, ct1 INT",
    "training_panel": "station_id STRING, date TIMESTAMP_NTZ, bikes INT, before_30 INT, before_60 INT, before_120 INT, before_1d INT, before_7d INT, "
    "main STRING, temp DOUBLE, ahead_30 INT, ahead_60 INT, ahead_120 INT",
    "ingest_snapshots": "id BIGINT, rack_tot_cnt INT, parking_bike_tot_cnt INT, shared INT, station_id STRING, date TIMESTAMP_NTZ",
    "ingest_weather": "id BIGINT, date TIMESTAMP_NTZ, main STRING, temp DOUBLE, feels_like DOUBLE, wind_speed DOUBLE",
    "forecast_30m": "station_id STRING, result INT, time TIMESTAMP_NTZ",
    "forecast_1h": "station_id STRING, result INT, time TIMESTAMP_NTZ",
    "forecast_2h": "station_id STRING, result INT, time TIMESTAMP_NTZ",
    "predict_all": "station_id STRING, station_lat DOUBLE, station_lon DOUBLE, now INT, thirty INT, one INT, two INT, time TIMESTAMP_NTZ",
    "now_all": "station_id STRING, station_lat DOUBLE, station_lon DOUBLE, now INT, thirty INT, one INT, two INT, time TIMESTAMP_NTZ",
    "stream_snapshots": "id BIGINT, rack_tot_cnt INT, parking_bike_tot_cnt INT, shared INT, station_id STRING, date TIMESTAMP_NTZ",
    "stream_weather": "id BIGINT, date TIMESTAMP_NTZ, main STRING, temp DOUBLE, feels_like DOUBLE, wind_speed DOUBLE",
    "train_test_split": "station_id STRING, is_test BOOLEAN",
    "minmax_scale": "station_id STRING, is_test BOOLEAN, scaled ARRAY<DOUBLE>, label DOUBLE",
    "label_distribution": "label DOUBLE, stations BIGINT",
    "split_ratio": "is_test BOOLEAN, stations BIGINT, share DOUBLE",
    "preview_rows": "station_id STRING, features ARRAY<DOUBLE>, scaled ARRAY<DOUBLE>, label DOUBLE",
    "gbt_fit": "horizon STRING, time TIMESTAMP_NTZ, train_stations BIGINT, held_out_stations BIGINT, features INT, rounds_fitted INT, best_round INT, total_nodes INT",
    "early_stopping": "horizon STRING, round INT, held_out_loss DOUBLE, is_best BOOLEAN, best_round INT",
    "feature_importance": "horizon STRING, rank INT, feature STRING, importance DOUBLE",
    "horizon_inputs": "horizon_min INT, station_id STRING, history ARRAY<INT>",
    "combine_horizons": "station_id STRING, station_lat DOUBLE, station_lon DOUBLE, thirty INT, one INT, two INT, time TIMESTAMP_NTZ",
    "bike_json_scan": "fetched_at TIMESTAMP_NTZ, first_row INT, pos INT, station_id STRING, rack_tot_cnt INT, parking_bike_tot_cnt INT, shared INT",
    "weather_json_scan": "fetched_at TIMESTAMP_NTZ, name STRING, main STRING, temp DOUBLE, feels_like DOUBLE, wind_speed DOUBLE, cod INT",
    "union_pages": "fetched_at TIMESTAMP_NTZ, pages INT, parsed_pages INT, elements BIGINT, stations BIGINT",
    "assign_ids": "id BIGINT, station_id STRING, date TIMESTAMP_NTZ, parking_bike_tot_cnt INT",
    "key_violations": "kind STRING, station_id STRING, row_count BIGINT",
    "forecast_scores": "horizon STRING, time TIMESTAMP_NTZ, train_score DOUBLE, test_score DOUBLE, rmse DOUBLE, mae DOUBLE",
    "conform_types": "fetched_at TIMESTAMP_NTZ, field STRING, elements BIGINT, absent BIGINT, empty BIGINT, failed BIGINT, bare BIGINT",
    "now_all_backfill": "station_id STRING, station_lat DOUBLE, station_lon DOUBLE, now INT, thirty INT, one INT, two INT, time TIMESTAMP_NTZ, as_of TIMESTAMP_NTZ",
    "forecast_metrics": "horizon STRING, pairs BIGINT, mse DOUBLE, rmse DOUBLE, mae DOUBLE, r2 DOUBLE",
    "station_forecast_error": "station_id STRING, horizon STRING, pairs BIGINT, mae DOUBLE, bias DOUBLE",
    "snapshot_quality": "local_day DATE, row_count BIGINT, stations BIGINT, null_rows BIGINT, repoll_rows BIGINT, orphan_rows BIGINT, offgrid_rows BIGINT",
    "forecast_station_check": "station_id STRING, horizon_min INT, result INT, time TIMESTAMP_NTZ, known BOOLEAN",
}


@pytest.mark.parametrize("name", sorted(DECLARED))
def test_declared_columns(spark, sf0001, name):
    df = getattr(jobs, name)(spark, sf0001)
    got = ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in df.schema.fields)
    assert got == DECLARED[name]
