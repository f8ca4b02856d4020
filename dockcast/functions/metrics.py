"""Regression error measures as aggregate expressions (one pass, partial aggs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mse(label: Column, prediction: Column) -> Column:
    err = prediction - label
    return F.avg(err * err)


def rmse(label: Column, prediction: Column) -> Column:
    return F.sqrt(mse(label, prediction))


def mae(label: Column, prediction: Column) -> Column:
    return F.avg(F.abs(prediction - label))


def bias(label: Column, prediction: Column) -> Column:
    return F.avg(prediction - label)


def r2(label: Column, prediction: Column) -> Column:
    """1 - MSE / population variance of the label; NULL when that variance is
    0 or there are no rows."""
    variance = F.var_pop(label)
    return F.when(variance > 0, F.lit(1.0) - mse(label, prediction) / variance)
