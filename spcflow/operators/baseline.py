"""Sliding-window baselines (mean, sample deviation, count, control limits) and their join.

The baseline of a window pools every reading of its key (a metric, or a sensor and metric)
whose event time lies in the window, including the reading being scored and later readings of
the same window. Stored readings are summed up once per pane, the longest time that fits both the
length and the slide of the windows, and panes are merged into the windows that contain them. Both steps are grouped aggregates with map-side partial
aggregation, so a hot key costs one partial row per task and pane rather than one shuffled row per
reading. A stream is aggregated by window directly, as its watermark needs.

Readings are then expanded to their windows and equi-joined to the baseline on (window, key).
An equi-join on the window, rather than a range join on its bounds, keeps the join's streaming
state bounded by the watermark and lets the batch planner hash on the window.
Where the join shuffles and the baseline is the smaller side, its windows are repeated per slide instead,
so that each reading is shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import gcd

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spcflow import config
from spcflow.operators.joins import salted_join
from spcflow.operators.windows import window_of


def control_limits(mean: Column, deviation: Column, sigma: float = config.SIGMA
                   ) -> tuple[Column, Column]:
    """(lcl, ucl): the mean minus and plus ``sigma`` deviations, with no clamp at zero."""
    return mean - F.lit(sigma) * deviation, mean + F.lit(sigma) * deviation


def window_baseline(df: DataFrame, keys: Sequence[str], value_col: str,
                    time_col: str = "timestamp", length: str = config.WINDOW_LENGTH,
                    slide: str = config.WINDOW_SLIDE, sigma: float = config.SIGMA,
                    keep_window_struct: bool = False) -> DataFrame:
    """One row per window and key holding at least one row with a time and non-null keys.

    Columns: win_start, win_end, *keys, moving_avg, moving_stddev, sample_count, lcl, ucl.
    ``sample_count`` counts non-null values; ``moving_avg`` is null when there are none;
    ``moving_stddev`` is the sample deviation (divisor n-1), 0.0 below two values.
    With ``keep_window_struct`` the grouping column ``window`` is kept, as a streaming
    aggregation needs it for watermark eviction.
    """
    present = F.col(time_col).isNotNull()
    for key in keys:
        present = present & F.col(key).isNotNull()
    value = F.col(value_col)
    pane = common_pane(length, slide)
    if df.isStreaming or pane == common_pane(length, length):
        agg = df.where(present).groupBy(window_of(time_col, length, slide).alias("window"), *keys).agg(
            F.avg(value).alias("moving_avg"),
            F.coalesce(F.stddev_samp(value), F.lit(0.0)).alias("moving_stddev"),
            F.count(value).alias("sample_count"),
        )
    else:
        agg = merge_panes(pane_statistics(df.where(present), keys, value, time_col, pane), keys, length,
                          slide)
    lcl, ucl = control_limits(F.col("moving_avg"), F.col("moving_stddev"), sigma)
    out = agg.select(
        *(["window"] if keep_window_struct else []),
        F.col("window.start").alias("win_start"),
        F.col("window.end").alias("win_end"),
        *keys,
        "moving_avg", "moving_stddev", "sample_count",
        lcl.alias("lcl"), ucl.alias("ucl"),
    )
    return out


def common_pane(length: str, slide: str) -> str:
    """The longest interval that both the length and the slide of windows are multiples of."""
    micros = gcd(*(pd.Timedelta(interval).value // 1000 for interval in (length, slide)))
    return f"{micros} microseconds"


def pane_statistics(df: DataFrame, keys: Sequence[str], value: Column, time_col: str,
                    pane: str) -> DataFrame:
    """Count, mean, sum of squared deviations, minimum and maximum of ``value`` per key and pane."""
    return df.groupBy(F.window(time_col, pane).alias("_pane"), *keys).agg(
        F.count(value).alias("_n"), F.avg(value).alias("_mean"),
        (F.var_pop(value) * F.count(value)).alias("_squares"),
        F.min(value).alias("_low"), F.max(value).alias("_high"))


def merge_panes(panes: DataFrame, keys: Sequence[str], length: str, slide: str) -> DataFrame:
    """Mean, sample deviation and count per key and sliding ``window`` from the panes inside it.

    The deviation combines each pane's own with its mean's distance from the window's mean. That
    is exactly 0.0 where all values are equal, whatever the rounding of the means.
    """
    start = F.col("_pane.start")
    parts = F.collect_list(F.when(F.col("_n") > 0, F.struct("_n", "_mean", "_squares")))
    merged = panes.withColumn("_start", start).groupBy(
        window_of("_start", length, slide).alias("window"), *keys).agg(
        parts.alias("_parts"), F.sum("_n").alias("sample_count"),
        F.try_divide(F.sum(F.col("_n") * F.col("_mean")), F.sum("_n")).alias("moving_avg"),
        (F.min("_low") < F.max("_high")).alias("_varied"))
    squares = F.aggregate("_parts", F.lit(0.0), lambda total, part: total + part["_squares"]
                          + part["_n"] * F.pow(part["_mean"] - F.col("moving_avg"), F.lit(2.0)))
    return merged.withColumn("moving_stddev", F.when(
        F.col("_varied"), F.sqrt(squares / (F.col("sample_count") - 1))).otherwise(F.lit(0.0)))


def attach_baseline(events: DataFrame, baseline: DataFrame, keys: Sequence[str],
                    time_col: str = "timestamp", length: str = config.WINDOW_LENGTH,
                    slide: str = config.WINDOW_SLIDE,
                    broadcast_max_rows: int = config.BROADCAST_MAX_ROWS,
                    salt_source: Sequence[str] = ("partition", "offset"),
                    salt_buckets: int = config.JOIN_SALT_BUCKETS) -> DataFrame:
    """Each event with a time and non-null keys, once per window containing it, with that
    window's baseline (inner join on win_start and the keys).

    ``baseline`` should be materialised (see ``spcflow.session.stage``): its row count decides
    whether it is broadcast. Beyond the bound the join shuffles, and the smaller side is the one repeated
    per window before that; ``events`` are counted for it, so they should be stored too. It is salted by
    the events' identity (``salt_source``) so that one hot key's window does not land in a single task.
    """
    present = F.col(time_col).isNotNull()
    for key in keys:
        present = present & F.col(key).isNotNull()
    known = None if baseline.isStreaming or events.isStreaming else baseline.count()
    if known is not None and known > broadcast_max_rows:
        readings = events.count()
        if known < readings:
            return _by_slide(events.where(present), baseline, keys, time_col, length, slide, salt_source,
                             readings, known, salt_buckets)
        salt_buckets = 1  # so many keys hold few events each, and copies of them would fill the shuffle
    expanded = (
        events.where(present)
        .withColumn("_win", window_of(time_col, length, slide))
        .withColumn("win_start", F.col("_win.start"))
        .drop("_win")
    )
    if baseline.isStreaming or (baseline.count() if known is None else known) > broadcast_max_rows:
        return salted_join(expanded, baseline, ["win_start", *keys], list(salt_source),
                           salt_buckets)
    return expanded.join(F.broadcast(baseline), ["win_start", *keys], "inner")


def _by_slide(events: DataFrame, baseline: DataFrame, keys: Sequence[str], time_col: str, length: str,
              slide: str, salt_source: Sequence[str], event_rows: int, baseline_rows: int,
              most_salts: int) -> DataFrame:
    """The join of events to a smaller baseline: each window is repeated for every slide in it, and events,
    which are shuffled once, meet all their windows at the slide of their time. Salts are used as far as
    they do not make the baseline outgrow the events."""
    step = pd.Timedelta(slide).value // 1000
    copies = -(-pd.Timedelta(length).value // 1000 // step)
    time = F.unix_micros(time_col)
    by_slide = baseline.withColumn("_slide", F.explode(F.sequence(
        F.unix_micros("win_start"), F.unix_micros("win_end") - 1, F.lit(step))))
    joined = salted_join(events.withColumn("_slide", time - F.pmod(time, F.lit(step))), by_slide,
                         ["_slide", *keys], list(salt_source),
                         max(1, min(most_salts, event_rows // (copies * baseline_rows))))
    others = [c for c in joined.columns if c not in ("win_start", "_slide")]
    # the last slide of a window may reach beyond its end
    return joined.where(F.col(time_col) < F.col("win_end")).select("win_start", *others)
