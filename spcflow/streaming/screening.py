"""The stateful first step of streaming jobs: each message once, and only in windows still open.

Copies of a message are found by its offset. A topic partition's offsets are nearly gapless, so those
seen are kept as a few intervals: state grows with the gaps in a partition, not with its messages, and a
message is recognised however much later it comes again. Each partition is dealt into lanes by offset, so
that more tasks than partitions can work; within a lane every ``LANES``-th offset counts as the next.

Spark itself filters late rows by the watermark of the batch before, one batch too late for the windows
that the current watermark has closed. This step compares with the current one. What it leaves out can be
had as rows of its own (``message_audit``), which tell what became of every message.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from spcflow import config
from spcflow.session import ship_package

#: Lanes per topic partition. Part of the state layout: keep it for the life of a checkpoint.
LANES = 8
#: Where TIME_COL values of readings are carried as epoch microseconds.
TIME_US = "ts_us"


def micros(interval: str) -> int:
    """An interval such as "5 minutes" in microseconds."""
    return int(pd.Timedelta(interval) // pd.Timedelta(microseconds=1))


def unseen(numbers: np.ndarray, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which ``numbers`` lie in none of the sorted, disjoint half-open ``spans`` and come first among
    equals, and the spans with those numbers added."""
    first = np.zeros(len(numbers), bool)
    first[np.unique(numbers, return_index=True)[1]] = True
    at = np.searchsorted(spans[:, 0], numbers, side="right") - 1
    known = (at >= 0) & (numbers < spans[at, 1]) if len(spans) else np.zeros(len(numbers), bool)
    new = first & ~known
    edges = np.concatenate([spans, np.stack([numbers[new], numbers[new] + 1], axis=1)])
    edges = edges[np.argsort(edges[:, 0], kind="stable")]
    opens = np.ones(len(edges), bool)
    opens[1:] = edges[1:, 0] > edges[:-1, 1]
    closes = np.append(opens[1:], True) if len(edges) else opens
    return new, np.stack([edges[opens, 0], edges[closes, 1]], axis=1)


def window_ends(time: np.ndarray, length: int, slide: int) -> tuple[np.ndarray, np.ndarray]:
    """The ends of the windows around each time, the latest first, and which of them hold it."""
    back = np.arange(-(-length // slide)) * slide
    ends = (time // slide * slide)[:, None] - back + length
    return ends, ends > time[:, None]


class Once(StatefulProcessor):
    """Passes on each message of a lane the first time it comes."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._seen = handle.getValueState("seen", "spans binary")

    def handleInputRows(self, key: Any, rows: Iterator[pd.DataFrame], timerValues: Any
                        ) -> Iterator[pd.DataFrame]:
        stored = self._seen.get() if self._seen.exists() else None
        spans = np.frombuffer(stored[0] if stored else b"", np.int64).reshape(-1, 2)
        for frame in rows:
            new, spans = unseen(frame["offset"].to_numpy(np.int64) // LANES, spans)
            if new.any():
                yield self.passed(frame[new], timerValues)
        self._seen.update((np.ascontiguousarray(spans).tobytes(),))

    def passed(self, frame: pd.DataFrame, timer_values: Any) -> pd.DataFrame:
        return frame.drop(columns="_lane", errors="ignore")

    def close(self) -> None:
        pass


class InOpenWindows(Once):
    """Passes on each usable reading once per window that the watermark has not closed, with the last
    microsecond of the window as its event time."""

    def __init__(self, length: int, slide: int, required: Sequence[str], end_mark: tuple[str, str]
                 ) -> None:
        self.length, self.slide = length, slide
        self.required, self.end_mark = [TIME_US, *required], end_mark

    def windows(self, frame: pd.DataFrame, timer_values: Any
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
        """(usable, ends, open, watermark): each reading's window ends by column, and which are real
        windows that are still open."""
        usable = frame[self.required].notna().all(axis=1).to_numpy()
        time = frame[TIME_US].fillna(0).to_numpy(np.int64)
        ends, inside = window_ends(time, self.length, self.slide)
        return usable, ends, inside, timer_values.getCurrentWatermarkInMs() * 1000

    def passed(self, frame: pd.DataFrame, timer_values: Any) -> pd.DataFrame:
        usable, ends, inside, watermark = self.windows(frame, timer_values)
        column, mark = self.end_mark
        usable &= (frame[column] != mark).to_numpy()
        row, window = np.nonzero(inside & usable[:, None] & ((ends > watermark) | (watermark <= 0)))
        out = frame.drop(columns="_lane", errors="ignore").iloc[row]
        return out.assign(_last=pd.to_datetime(ends[row, window] - 1, unit="us", utc=True))


class Audit(InOpenWindows):
    """Tells of each message which watermark it met and how many of its windows were closed."""

    def passed(self, frame: pd.DataFrame, timer_values: Any) -> pd.DataFrame:
        usable, ends, inside, watermark = self.windows(frame, timer_values)
        late = (inside & (ends <= watermark) & (watermark > 0)).sum(axis=1)
        return frame.drop(columns="_lane", errors="ignore").assign(
            usable=usable, windows=np.where(usable, inside.sum(axis=1), 0),
            late_windows=np.where(usable, late, 0), watermark_ms=max(0, watermark // 1000))


def schema_of(df: DataFrame, *more: str) -> str:
    return ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema), *more])


def lanes(df: DataFrame, keys: Sequence[str]):
    ship_package(df.sparkSession)
    return df.withColumn("_lane", F.pmod("offset", F.lit(LANES))).groupBy(*keys, "_lane")


def distinct_stream_messages(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset) of a message stream, however late its copies come."""
    return lanes(messages, ["topic", "partition"]).transformWithStateInPandas(
        Once(), schema_of(messages), "append", "None")


def timed(readings: DataFrame, time: str, delay: str) -> DataFrame:
    """Readings under a watermark, with their time as a number: a column of event time would let Spark
    drop rows whose time has passed though some of their windows are open."""
    others = [c for c in readings.columns if c != time]
    return readings.withWatermark(time, delay).select(*others, F.unix_micros(time).alias(TIME_US))


def in_open_windows(readings: DataFrame, required: Sequence[str], end_mark: tuple[str, str],
                    length: str = config.WINDOW_LENGTH, slide: str = config.WINDOW_SLIDE,
                    delay: str = config.WATERMARK_DELAY, time: str = "timestamp") -> DataFrame:
    """Readings once per ``window`` that holds them and is open, with ``ts_us`` for their time.

    Readings lacking their time or a ``required`` column are left out, but their times advance the
    watermark, as do end-of-input marks: readings whose column ``end_mark[0]`` is ``end_mark[1]``.
    ``window`` has the bounds (start, end) of the window's last slide, whose end is the window's own; it is
    the event time by which later steps free their state.
    """
    rows = timed(readings, time, delay)
    windowed = lanes(rows, ["partition"]).transformWithStateInPandas(
        InOpenWindows(micros(length), micros(slide), required, end_mark),
        schema_of(rows, "_last timestamp"), "append", "EventTime", eventTimeColumnName="_last")
    return windowed.select(*rows.columns, F.window("_last", slide).alias("window"))


def message_audit(readings: DataFrame, required: Sequence[str], end_mark: tuple[str, str],
                  length: str = config.WINDOW_LENGTH, slide: str = config.WINDOW_SLIDE,
                  delay: str = config.WATERMARK_DELAY, time: str = "timestamp") -> DataFrame:
    """What the watermark did to each message of a stream: its columns with ``ts_us`` for the time,
    ``usable``, ``windows`` and ``late_windows`` (those already closed), and ``watermark_ms``."""
    rows = timed(readings, time, delay)
    return lanes(rows, ["partition"]).transformWithStateInPandas(
        Audit(micros(length), micros(slide), required, end_mark),
        schema_of(rows, "usable boolean", "windows long", "late_windows long", "watermark_ms long"),
        "append", "EventTime")
