"""Hold-out error of a log-scale prediction, reported in PM2.5 units."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def metric_aggregates(label: str = "target", prediction: str = "prediction", where: Column | None = None):
    """Aggregate columns (n, mae, _mse, _var) over the rows where ``where`` holds."""
    keep = where if where is not None else F.lit(True)
    actual = F.expm1(F.col(label))
    err = F.expm1(F.col(prediction)) - actual
    return [
        F.count(F.when(keep, True)).alias("n"),
        F.avg(F.when(keep, F.abs(err))).alias("mae"),
        F.avg(F.when(keep, err * err)).alias("_mse"),
        F.var_pop(F.when(keep, actual)).alias("_var"),
    ]


def finish_metrics() -> list[Column]:
    """n, mae, rmse and r2 from the columns of ``metric_aggregates``."""
    return [
        F.col("n").cast("long").alias("n"),
        "mae",
        F.sqrt("_mse").alias("rmse"),
        F.when(F.col("_var") != 0, 1.0 - F.col("_mse") / F.col("_var")).alias("r2"),
    ]


def regression_metrics(scored: DataFrame, label: str = "target", prediction: str = "prediction",
                       by: str = "site") -> DataFrame:
    """Per ``by``: n, MAE, RMSE and R^2 after converting both columns with exp(x) - 1.

    R^2 is NULL when the actual values do not vary.  All four come from one
    partial/final aggregation.
    """
    actual = F.expm1(F.col(label))
    err = F.expm1(F.col(prediction)) - actual
    agg = scored.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("_mse"),
        F.var_pop(actual).alias("_var"),
    )
    return agg.select(
        by,
        F.col("n").cast("long").alias("n"),
        "mae",
        F.sqrt("_mse").alias("rmse"),
        F.when(F.col("_var") != 0, 1.0 - F.col("_mse") / F.col("_var")).alias("r2"),
    )
