"""Dense, increasing ids for appended rows, computed without a global sort.

Rows arrive grouped by poll (``fetched_at``) and page (``first_row``), each
page holding at most a thousand elements.  Offsets are prefix sums of page
sizes: an ordered window over the polls of one batch (one row per poll), a
window per poll over its pages, and a row number per page.  No window ever
sees the rows themselves as one partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def assign_ids(rows: DataFrame, start: Column | int, poll: str = "fetched_at", page: str = "first_row", pos: str = "pos") -> DataFrame:
    """Add ``id`` = start + k for the k-th row in (poll, page, pos) order.

    ``start`` is usually the largest stored id, so new ids continue after it.
    """
    page_sizes = rows.groupBy(poll, page).agg(F.count(F.lit(1)).alias("page_rows"))
    in_poll = Window.partitionBy(poll).orderBy(page).rowsBetween(Window.unboundedPreceding, -1)
    page_offsets = page_sizes.withColumn("page_offset", F.coalesce(F.sum("page_rows").over(in_poll), F.lit(0)))
    poll_sizes = page_sizes.groupBy(poll).agg(F.sum("page_rows").alias("poll_rows"))
    # One row per poll of the batch: the only unpartitioned window.
    across = Window.orderBy(poll).rowsBetween(Window.unboundedPreceding, -1)
    poll_offsets = poll_sizes.withColumn("poll_offset", F.coalesce(F.sum("poll_rows").over(across), F.lit(0)))
    offsets = page_offsets.join(poll_offsets.select(poll, "poll_offset"), poll, "inner").select(
        poll, page, (F.col("poll_offset") + F.col("page_offset")).alias("offset")
    )
    in_page = Window.partitionBy(poll, page).orderBy(pos)
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        rows.withColumn("__k", F.row_number().over(in_page))
        .join(offsets, [poll, page], "inner")
        .withColumn("id", (start_col + F.col("offset") + F.col("__k")).cast("bigint"))
        .drop("__k", "offset")
    )



def largest_id(table: DataFrame, column: str = "id") -> int:
    """Largest stored id, 0 for an empty table (one aggregate, one value)."""
    value = table.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0
