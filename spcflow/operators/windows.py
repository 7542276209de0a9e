"""Sliding event-time windows.

Windows are epoch-aligned and half-open, [win_start, win_end) with win_end = win_start + length,
and win_start a whole multiple of the slide. A row lies in length / slide windows; a null time is
in none. Equal length and slide give tumbling windows. Spark's ``window`` expression does the
assignment with an in-stage ``Expand``, so no shuffle is involved, and it is the same expression
the streaming aggregation needs for watermark-based state eviction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spcflow import config


def window_of(time_col: str, length: str = config.WINDOW_LENGTH,
              slide: str = config.WINDOW_SLIDE) -> Column:
    """The window struct (start, end) of each window containing ``time_col``."""
    return F.window(F.col(time_col), length, slide)


def assign_windows(df: DataFrame, time_col: str = "timestamp", length: str = config.WINDOW_LENGTH,
                   slide: str = config.WINDOW_SLIDE) -> DataFrame:
    """One row per input row and window containing its time, with ``win_start`` and ``win_end``."""
    return (
        df.withColumn("_win", window_of(time_col, length, slide))
        .withColumn("win_start", F.col("_win.start"))
        .withColumn("win_end", F.col("_win.end"))
        .drop("_win")
    )
