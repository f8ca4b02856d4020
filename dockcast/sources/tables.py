"""Stored tables: read with their declared schema, append, replace by run."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dockcast.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored table under its declared schema (no inference)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name and cast them to its types."""
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


DAY = "day"


def with_day(df: DataFrame, column: str = "date") -> DataFrame:
    """Add the ``day`` partition column: the calendar day of ``column``.

    Append-only snapshot tables are partitioned by it, so that a time window
    on ``column`` also prunes whole days before any file is opened.
    """
    return df.withColumn(DAY, F.col(column).cast("date"))


def append_table(df: DataFrame, path: str, schema: StructType, partition_by: list[str] | None = None) -> None:
    """Append rows under a declared schema; the table is created if absent.

    ``partition_by`` columns are taken from ``df`` besides the schema's (for
    example ``day`` from ``with_day``).  Each task writes its own files and
    the job commits them at once, so a lost executor only repeats its tasks
    and never leaves half a batch behind.
    """
    extra = [c for c in (partition_by or []) if c not in schema.fieldNames()]
    rows = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields], *extra)
    if partition_by:
        rows = rows.hint("rebalance", *partition_by)
    writer = rows.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, schema: StructType, partition_by: list[str]) -> None:
    """Write rows so that each partition value they carry replaces what the
    table held for it, leaving other partitions untouched.

    Keyed by a run's issue time, this makes a retried run idempotent: writing
    the same run twice leaves the table as writing it once.
    """
    (
        conform(df, schema)
        # Output partitions sized by AQE around the partition values: few
        # files per run, and a large run still spread over several tasks.
        .hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def replace_run(df: DataFrame, path: str, schema: StructType, stamp: datetime, column: str = "time") -> None:
    """Write one run's rows in place of what the table held for it, also where it now has none."""
    folder = f"{path}/{column}={stamp:%Y-%m-%d %H%%3A%M%%3A%S}"
    conform(df, schema).drop(column).write.mode("overwrite").parquet(folder)


def read_back(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a written table back with its columns in declared order."""
    return conform(spark.read.schema(schema).parquet(path), schema)
