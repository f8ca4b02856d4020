"""Continuous ingest of landed feed pages and weather responses.

Each micro-batch runs the batch ingest on the newly landed rows inside
``foreachBatch``.  Exactly-once output comes from three tables below the
job's output folder, all partitioned by micro-batch id and written with
partition overwrite, so a batch that is re-run after a failure replaces what
its earlier attempt wrote:

* the ingested rows (``rows``),
* a ledger of the landing keys already ingested (``ledger``): a page or
  response that lands twice, in one batch or two, is taken once,
* per-batch id high-water marks (``batches``): new ids continue after every
  earlier id without scanning the ingested rows.

No watermark is used, so a page that lands late is still ingested.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dockcast.functions.time import ts_literal
from dockcast.plans.ingest import ingest_snapshots, ingest_weather
from dockcast.schemas import FEED_PAGES, SNAPSHOTS, WEATHER_OBS, WEATHER_PAGES
from dockcast.sources.feed import distinct_pages, distinct_responses
from dockcast.sources.tables import conform


def _earlier(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """Rows written by batches other than ``batch_id`` (None before the first)."""
    try:
        written = spark.read.parquet(path)
    except AnalysisException:
        return None
    return written.where(F.col("batch") != batch_id)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(path)
    )


def _handler(
    out_dir: str,
    keys: list[str],
    dedup: Callable[[DataFrame], DataFrame],
    ingest: Callable[[DataFrame, int], object],
    schema,
    start_after: int,
):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        landed = dedup(batch)
        seen = _earlier(spark, f"{out_dir}/ledger", batch_id)
        if seen is not None:
            # A page that lands again carries the same fetch time, so only
            # ledger rows inside this batch's fetch-time range can match.
            lo, hi = landed.agg(F.min("fetched_at"), F.max("fetched_at")).first()
            if lo is not None:
                seen = seen.where(F.col("fetched_at").between(ts_literal(lo), ts_literal(hi)))
        fresh = landed if seen is None else landed.join(seen.select(*keys), keys, "left_anti")
        fresh = fresh.persist()
        marks = _earlier(spark, f"{out_dir}/batches", batch_id)
        high = marks.agg(F.max("max_id")).first()[0] if marks is not None else None
        start = max(start_after, int(high) if high is not None else start_after)
        ingested = ingest(fresh, start)
        rows = conform(ingested.rows, schema).persist()
        _write_batch(rows, f"{out_dir}/rows", batch_id)
        _write_batch(ingested.rejected, f"{out_dir}/rejected", batch_id)
        summary = rows.agg(F.max("id").alias("max_id"), F.count(F.lit(1)).alias("row_count")).select(
            F.coalesce("max_id", F.lit(start)).cast("bigint").alias("max_id"), "row_count"
        )
        _write_batch(summary, f"{out_dir}/batches", batch_id)
        _write_batch(fresh.select(*keys), f"{out_dir}/ledger", batch_id)
        rows.unpersist()
        fresh.unpersist()

    return handle


def _start(source: DataFrame, handler, checkpoint: str, trigger: dict, name: str) -> StreamingQuery:
    return (
        source.writeStream.queryName(name)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def landed_stream(spark: SparkSession, landing_dir: str, schema, file_glob: str | None, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(landing_dir)


def stream_snapshots(
    spark: SparkSession,
    landing_dir: str,
    accepted: DataFrame,
    out_dir: str,
    start_after: int,
    trigger: dict | None = None,
    file_glob: str | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Ingest feed pages as they land into ``out_dir/rows``.

    ``accepted`` is the station dimension (a static DataFrame); ``start_after``
    is the largest id already stored, so new ids continue after it.  The
    checkpoint lives in ``out_dir/_checkpoint``: restarting from it neither
    loses nor repeats rows.
    """
    source = landed_stream(spark, landing_dir, FEED_PAGES, file_glob, max_files)
    handler = _handler(
        out_dir,
        ["fetched_at", "first_row"],
        distinct_pages,
        lambda pages, start: ingest_snapshots(pages, accepted, start),
        SNAPSHOTS,
        start_after,
    )
    return _start(source, handler, f"{out_dir}/_checkpoint", trigger or {"processingTime": "1 minute"}, "snapshots")


def stream_weather(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    start_after: int,
    trigger: dict | None = None,
    file_glob: str | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Ingest weather responses as they land into ``out_dir/rows``."""
    source = landed_stream(spark, landing_dir, WEATHER_PAGES, file_glob, max_files)
    handler = _handler(out_dir, ["fetched_at"], distinct_responses, ingest_weather, WEATHER_OBS, start_after)
    return _start(source, handler, f"{out_dir}/_checkpoint", trigger or {"processingTime": "1 minute"}, "weather")


def read_ingested(spark: SparkSession, out_dir: str, schema) -> DataFrame:
    """The rows a stream has ingested so far, under their declared schema."""
    return conform(spark.read.parquet(f"{out_dir}/rows"), schema)
