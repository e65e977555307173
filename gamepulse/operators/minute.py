"""Generic per-window event-time aggregation, batch or streaming.

Rows are grouped by a tumbling event-time window and caller-chosen keys; the
caller supplies the measures and the output projection. On a streaming
DataFrame, ``watermark`` adds ``withWatermark`` so that, in append mode, each
window is emitted once after event time has passed its end by the delay.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamepulse.functions.time import event_timestamp


def minute_aggregate(
    df: DataFrame,
    *,
    time_col: str = "time",
    keys: Sequence[Column | str] = (),
    measures: Sequence[Column],
    select: Callable[[DataFrame], DataFrame] | None = None,
    width: str = "1 minute",
    watermark: str | None = None,
) -> DataFrame:
    """Aggregate ``measures`` per ``window(timestamp, width)`` and ``keys``.

    The result holds ``timestamp`` (window start) and ``window_end`` plus the
    keys and measures, unless ``select`` reshapes it.
    """
    rows = df.withColumn("_ts", event_timestamp(time_col))
    if watermark:
        rows = rows.withWatermark("_ts", watermark)
    grouped = rows.groupBy(F.window("_ts", width).alias("_w"), *keys).agg(*measures)
    out = grouped.select(
        F.col("_w.start").alias("timestamp"),
        F.col("_w.end").alias("window_end"),
        *[c for c in grouped.columns if c != "_w"],
    )
    return select(out) if select else out
