"""Per-position min-max scaling of feature arrays.

Statistics are fitted on training rows only, one (lo, hi) pair per feature
position, and applied unclipped to every row: held-out and scoring values may
leave [0, 1].  A constant training feature is shifted by its minimum rather
than mapped to a fixed value.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class MinMaxStats:
    lo: tuple[float, ...]
    hi: tuple[float, ...]

    def __len__(self) -> int:
        return len(self.lo)


def fit_minmax(train: DataFrame, features: str = "features") -> MinMaxStats:
    """Minimum and maximum of every feature position over ``train``.

    One pass: positions are exploded and aggregated with a partial (map-side)
    aggregation, so only one small row per position and task is shuffled.  The
    result has one pair per feature position, a few hundred at most.
    """
    per_pos = (
        train.select(F.posexplode(features).alias("pos", "x"))
        .groupBy("pos")
        .agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
        .orderBy("pos")
        .collect()
    )
    if not per_pos:
        raise ValueError("cannot fit scaling: no training rows")
    if [r["pos"] for r in per_pos] != list(range(len(per_pos))):
        raise ValueError("training rows have feature arrays of different lengths")
    return MinMaxStats(tuple(float(r["lo"]) for r in per_pos), tuple(float(r["hi"]) for r in per_pos))


def scale(features: Column, stats: MinMaxStats) -> Column:
    """``(x - lo) / (hi - lo)`` per position, or ``x - lo`` when hi = lo."""
    lo = F.array(*[F.lit(v) for v in stats.lo])
    span = F.array(*[F.lit(h - l if h != l else 1.0) for l, h in zip(stats.lo, stats.hi)])
    return F.transform(features, lambda x, i: (x - F.get(lo, i)) / F.get(span, i))


def fit_minmax_by(train: DataFrame, group_cols: list[str], features: str = "features") -> DataFrame:
    """The ranges of many groups of training rows at once: per group, arrays ``lo`` and ``span``.

    ``span`` is 1 for a constant feature.
    """
    per_pos = train.select(*group_cols, F.posexplode(features).alias("pos", "x")).groupBy(*group_cols, "pos").agg(
        F.min("x").alias("lo"), F.max("x").alias("hi")
    )
    ranges = F.sort_array(F.collect_list(F.struct("pos", "lo", (F.col("hi") - F.col("lo")).alias("span"))))
    return per_pos.groupBy(*group_cols).agg(ranges.alias("ranges")).select(
        *group_cols,
        F.col("ranges")["lo"].alias("lo"),
        F.transform(F.col("ranges")["span"], lambda span: F.when(span != 0, span).otherwise(1.0)).alias("span"),
    )


def scale_by(features: str, lo: str, span: str) -> Column:
    """``scale`` with the ranges in columns beside the features."""
    return F.transform(features, lambda x, i: (x - F.get(lo, i)) / F.get(span, i))
