"""Rule-based detectors on a reading and its window baseline: SPC flag and z-score.

Both use the baseline of the window, which includes the reading itself. In a window of n
values a z-score cannot exceed (n - 1) / sqrt(n), so the SPC flag needs n >= 11 and the z flag
at 3.5 needs n >= 15; at the defaults a z flag implies an SPC flag.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spcflow import config


def spc_flag(value: Column, deviation: Column, ucl: Column, lcl: Column) -> Column:
    """1 when the deviation is positive and the value lies strictly outside [lcl, ucl], else 0.

    A zero-deviation window never flags, even when rounding puts a value just outside equal
    limits (three readings of 0.1 have a mean a hair above 0.1). A null or NaN value gives 0
    (Spark orders NaN above every number, so it is excluded explicitly).
    """
    outside = (value > ucl) | (value < lcl)
    return F.when((deviation > 0) & ~F.isnan(value) & outside, F.lit(1)).otherwise(
        F.lit(0)).cast("long")


def z_score(value: Column, mean: Column, deviation: Column) -> Column:
    """abs(value - mean) / deviation; 0.0 when the deviation is 0; null for a null value."""
    return (
        F.when(value.isNull(), F.lit(None).cast("double"))
        .when(deviation == 0, F.lit(0.0))
        .otherwise(F.abs(value - mean) / deviation)
    )


def z_flag(score: Column, threshold: float = config.Z_THRESHOLD) -> Column:
    """1 when the score is strictly above the threshold, else 0 (null and NaN included)."""
    return F.when(~F.isnan(score) & (score > F.lit(threshold)), F.lit(1)).otherwise(
        F.lit(0)).cast("long")


def with_spc_flag(df: DataFrame, value_col: str) -> DataFrame:
    """Adds ``is_spc_anomaly`` from the row's value and its baseline columns."""
    return df.withColumn(
        "is_spc_anomaly",
        spc_flag(F.col(value_col), F.col("moving_stddev"), F.col("ucl"), F.col("lcl")),
    )


def with_z_score(df: DataFrame, value_col: str, threshold: float = config.Z_THRESHOLD) -> DataFrame:
    """Adds ``z_score`` and ``is_z_score_outlier`` from the row's value and baseline."""
    scored = df.withColumn(
        "z_score", z_score(F.col(value_col), F.col("moving_avg"), F.col("moving_stddev")))
    return scored.withColumn("is_z_score_outlier", z_flag(F.col("z_score"), threshold))
