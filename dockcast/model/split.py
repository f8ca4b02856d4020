"""Seeded hash split of stations into training and held-out sets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_SEED = 42
DEFAULT_TEST_PERCENT = 30


def is_test(station_id: Column, seed: int = DEFAULT_SEED, test_percent: int = DEFAULT_TEST_PERCENT) -> Column:
    """True for about ``test_percent``% of keys.

    The first eight hex digits of md5('<seed>:<station_id>') as an unsigned
    integer, modulo 100, below ``test_percent``.  Depends only on the key text,
    never on row order, partitioning or which other stations exist.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), station_id))
    value = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return F.pmod(value, F.lit(100)) < test_percent


def train_test_split(stations: DataFrame, seed: int = DEFAULT_SEED, test_percent: int = DEFAULT_TEST_PERCENT) -> DataFrame:
    """Distinct non-null station keys with ``is_test``."""
    return (
        stations.select("station_id")
        .where(F.col("station_id").isNotNull())
        .distinct()
        .withColumn("is_test", is_test(F.col("station_id"), seed, test_percent))
    )


def with_split(df: DataFrame, seed: int = DEFAULT_SEED, test_percent: int = DEFAULT_TEST_PERCENT) -> DataFrame:
    """Tag rows keyed by station with ``is_test`` (no join needed)."""
    return df.withColumn("is_test", is_test(F.col("station_id"), seed, test_percent))
