"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dockcast.session import fresh_dir


def materialize(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a frame once to a new folder every executor can reach and read it back.

    Cuts the lineage: an executor lost later costs a reread, not a recomputation.
    The folder lies below the shared checkpoint folder and may be deleted once the
    results that read it are stored.
    """
    spark = frame.sparkSession
    path = fresh_dir(spark, purpose)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
