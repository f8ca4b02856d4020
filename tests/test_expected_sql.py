"""Every report with an exact answer equals its expected-result SQL (DuckDB)."""

import os

import pytest

from dockcast import jobs
from dockcast.sql import expected_sql
from dockcast.testing import compare

SQL = expected_sql()


def _folders():
    root = os.environ["TEST_DATA_DIR"]
    names = ["sf0.01", "odd"]
    return [os.path.join(root, n) for n in names if os.path.isdir(os.path.join(root, n))]


@pytest.mark.parametrize("folder", _folders(), ids=os.path.basename)
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_expected_sql(spark, folder, name):
    ok, message = compare(getattr(jobs, name)(spark, folder), folder, SQL[name])
    assert ok, message


ZONE_SENSITIVE = ["now_all_backfill", "slot_label", "date_time_split", "run_stamp", "local_timestamp",
                  "snapshot_quality", "horizon_inputs", "phase_filter_2h", "ingest_snapshots"]
