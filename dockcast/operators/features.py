"""Model rows: static features plus lags taken from a station's slot history.

The model is cross-sectional: one example per station, all with the same
label time.  It learns "history up to one step ago predicts now" and is then
applied to "history up to now" to forecast one step ahead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockcast.schemas import STATIC_FEATURES


def static_features(stations: DataFrame) -> DataFrame:
    """Station key and its six static features, as stored."""
    return stations.select("station_id", *STATIC_FEATURES)


def attach_features(histories: DataFrame, stations: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Inner join of static features to histories; stations without readings
    in the window, or not in ``stations``, drop out.

    ``stations`` must hold one row per key (the accepted stations).  The join
    is left to the planner: the station dimension grows with the network, so
    it is broadcast only when its measured size allows.
    """
    group_cols = group_cols or []
    return histories.join(static_features(stations), "station_id", "inner").select(
        *group_cols, "station_id", *STATIC_FEATURES, "history"
    )


def _statics_as_doubles() -> Column:
    return F.array(*[F.coalesce(F.col(c), F.lit(0)).cast("double") for c in STATIC_FEATURES])


def _as_doubles(arr: Column) -> Column:
    return F.transform(arr, lambda x: x.cast("double"))


def training_frame(attached: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Label = newest slot; features = statics (null as 0), then all older
    slots in time order: 6 + n - 1 features for an axis of n slots."""
    group_cols = group_cols or []
    h = F.col("history")
    return attached.select(
        *group_cols,
        "station_id",
        F.concat(_statics_as_doubles(), _as_doubles(F.slice(h, 1, F.size(h) - 1))).alias("features"),
        F.element_at(h, -1).cast("double").alias("label"),
    )


def scoring_frame(attached: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """The training features moved one slot forward: the oldest slot drops
    out and the newest reading becomes the last lag."""
    group_cols = group_cols or []
    h = F.col("history")
    return attached.select(
        *group_cols,
        "station_id",
        F.concat(_statics_as_doubles(), _as_doubles(F.slice(h, 2, F.size(h) - 1))).alias("features"),
    )


def feature_names(n_slots: int) -> list[str]:
    """Names of the feature positions: the statics, then ``lag_k`` with k = 1
    for the newest lag before the label, counting back."""
    lags = n_slots - 1
    return [*STATIC_FEATURES, *[f"lag_{lags - j}" for j in range(lags)]]
