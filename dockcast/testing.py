"""Compare a Spark result with a DuckDB statement over the same tables.

Both sides become lists of normalized row tuples (doubles rounded, arrays as
tuples, NaN as None) and are compared as multisets, so row order and
partitioning never matter.
"""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

TABLE_NAMES = ("stations", "snapshots", "feed_pages", "forecast_log", "weather_obs", "weather_pages")


def _norm(value, digits: int = 6):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (float, Decimal)):
        f = float(value)
        if math.isnan(f):
            return None
        r = round(f, digits)
        return 0.0 if r == 0 else r
    if isinstance(value, int):
        return float(value)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if hasattr(value, "tolist"):
        return _norm(value.tolist(), digits)
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, date):
        return value
    return value


def normalized(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def duckdb_rows(data_dir: str, sql: str, tables=TABLE_NAMES):
    import duckdb

    con = duckdb.connect()
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def compare(spark_df, data_dir: str, sql: str, digits: int = 6) -> tuple[bool, str]:
    """Whether the Spark result equals the SQL result; a short diff if not."""
    columns, expected_rows = duckdb_rows(data_dir, sql)
    got = spark_df.collect()
    if list(spark_df.columns) != columns:
        return False, f"columns differ: spark {spark_df.columns} sql {columns}"
    a, b = normalized(got, digits), normalized(expected_rows, digits)
    if a == b:
        return True, f"{sum(a.values())} rows match"
    only_spark = list((a - b).elements())[:3]
    only_sql = list((b - a).elements())[:3]
    return False, (
        f"spark {sum(a.values())} rows, sql {sum(b.values())} rows; "
        f"only in spark {only_spark}; only in sql {only_sql}"
    )
