"""Backward as-of join on arrival order, safe against hot keys.

For every event row, find the table row with the same key and the greatest
order value (``seq``) strictly below the event's. This is how an event sees a
keyed table "as it stood when the event arrived".

A join on key with ``table.seq < event.seq`` would emit every (table row,
event) pair of a key. Instead both sides are unioned and the last table value
is carried forward with a running window over ``partitionBy(key)
.orderBy(seq)``: one shuffle and one sort, linear in the rows.

A running window still puts all rows of one key into one task. Keys heavier
than ``hot_key_rows`` rows are therefore cut at quantiles of their ``seq`` into
slices of about equally many rows, at most about ``hot_key_rows`` each, and every
slice is its own window group. A small carry table (one row per hot key and slice, bounded by
the number of slices) brings the last value of earlier slices into each
slice. Which keys are hot is measured with one aggregate over the key and
order columns, stored once; Spark broadcasts the list when it is small and
joins it by a shuffle otherwise.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.session import job_folder
from gamepulse.sinks.store import stage

DEFAULT_HOT_KEY_ROWS = 1_000_000

_EVENT = 0
_TABLE = 1


def _hot_key_slices(both: DataFrame, hot_key_rows: int) -> DataFrame | None:
    """Per hot key the order values to cut at, ascending; None if no key is hot."""
    folder = job_folder(both.sparkSession, "hot-keys")
    counts = both.groupBy("_k").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > F.lit(hot_key_rows))
    hot = stage(counts, f"{folder}/counts")
    largest = hot.agg(F.max("_n")).first()[0]
    if largest is None:
        return None
    # Enough cuts for the heaviest key; lighter ones get finer slices than they need.
    slices = math.ceil(largest / hot_key_rows)
    shares = [i / slices for i in range(1, slices)]
    cuts = F.percentile_approx("_o", shares, max(10_000, 20 * slices)).alias("_cuts")
    return stage(both.join(hot, "_k", "left_semi").groupBy("_k").agg(cuts), f"{folder}/cuts")


def as_of_join(
    events: DataFrame,
    table: DataFrame,
    *,
    event_key: str,
    values: list[str],
    into: str,
    table_key: str = "key",
    order: str = "seq",
    hot_key_rows: int = DEFAULT_HOT_KEY_ROWS,
    distinct_events: bool = False,
) -> DataFrame:
    """Add struct column ``into`` holding ``values`` of the as-of table row.

    ``into`` is null when the event's key is null or no table row of that key
    has a smaller order value. Table rows with an equal order value are not
    "before" the event. The output has exactly the event rows, repeats kept,
    unless ``distinct_events`` asks for one output row per distinct event
    row. Repeats are then dropped where the rows of their key already are, so
    that costs no shuffle; only those of hot keys are dropped before, as very
    many of them would meet in one slice.
    """
    event_cols = events.columns
    probe = events.select(
        F.col(event_key).alias("_k"),
        F.col(order).alias("_o"),
        F.lit(_EVENT).alias("_t"),
        F.struct(*[F.col(f"`{c}`") for c in event_cols]).alias("_e"),
    )
    tab = table.where(F.col(table_key).isNotNull() & F.col(order).isNotNull()).select(
        F.col(table_key).alias("_k"),
        F.col(order).alias("_o"),
        F.lit(_TABLE).alias("_t"),
        F.struct(*[F.col(v) for v in values]).alias("_v"),
    )
    v_type = tab.schema["_v"].dataType
    e_type = probe.schema["_e"].dataType

    # Rows without a key or order value can never match: keep them out of the
    # shuffle so they do not pile into one partition.
    keyless = probe.where(F.col("_k").isNull() | F.col("_o").isNull())
    probe = probe.where(F.col("_k").isNotNull() & F.col("_o").isNotNull())

    def with_table(p: DataFrame) -> DataFrame:
        return p.withColumn("_v", F.lit(None).cast(v_type)).unionByName(
            tab.withColumn("_e", F.lit(None).cast(e_type))
        )

    hot = _hot_key_slices(with_table(probe).select("_k", "_o"), hot_key_rows)
    if distinct_events:
        keyless = keyless.distinct()
    both = with_table(probe)
    if hot is None:
        both = both.withColumn("_s", F.lit(0).cast("long"))
    else:
        both = (
            both.join(hot, "_k", "left")
            .withColumn(
                "_s",
                F.when(
                    F.col("_cuts").isNotNull(),
                    F.size(F.filter("_cuts", lambda cut: cut < F.col("_o"))) + F.lit(1),
                )
                .otherwise(F.lit(0))
                .cast("long"),
            )
            .drop("_cuts")
        )
        if distinct_events:
            both = both.where(F.col("_s") == 0).unionByName(both.where(F.col("_s") > 0).distinct())

    running = (
        Window.partitionBy("_k", "_s")
        .orderBy("_o", "_t")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    scanned = both.withColumn("_p", F.last("_v", ignorenulls=True).over(running))
    matched = scanned.where(F.col("_t") == F.lit(_EVENT)).select("_k", "_s", "_e", "_p")
    if distinct_events:
        matched = matched.distinct()

    if hot is not None:
        # Last table value of each hot slice, carried over the later slices of
        # its key. One row per hot key and slice on each side, so the window
        # over a key is bounded by its number of slices.
        sliced = both.where(F.col("_s") > 0)
        summary = (
            sliced.where(F.col("_t") == F.lit(_TABLE))
            .groupBy("_k", "_s")
            .agg(F.max_by("_v", "_o").alias("_v"))
            .withColumn("_t", F.lit(_TABLE))
        )
        marks = (
            sliced.where(F.col("_t") == F.lit(_EVENT))
            .select("_k", "_s")
            .distinct()
            .withColumn("_t", F.lit(_EVENT))
            .withColumn("_v", F.lit(None).cast(v_type))
        )
        across = (
            Window.partitionBy("_k")
            .orderBy("_s", "_t")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        carry = (
            marks.unionByName(summary)
            .withColumn("_c", F.last("_v", ignorenulls=True).over(across))
            .where(F.col("_t") == F.lit(_EVENT))
            .select("_k", "_s", "_c")
        )
        matched = (
            matched.join(carry, ["_k", "_s"], "left")
            .withColumn("_p", F.coalesce("_p", "_c"))
            .drop("_c")
        )

    out = matched.select("_e.*", F.col("_p").alias(into))
    rest = keyless.select("_e.*", F.lit(None).cast(v_type).alias(into))
    return out.unionByName(rest)


#: A key with more table rows than this is cut into slices, so that an event is compared with few of them.
SLICE_ROWS = 1_000


class Spans:
    """A keyed table whose rows each hold from their own order value to that of the key's next row.

    For tables much smaller than the events that look them up. An event is joined to the row that held when
    it arrived: one hash join, without a sort of the events, and the adaptive skew join splits a key with
    very many events. ``as_of_join`` gives the same answers where the table itself is large.

    The rows are cached, as several lookups read them; ``release`` frees them when the lookups are written.
    """

    def __init__(self, table: DataFrame, values: list[str], *, order: str = "seq", slice_rows: int = SLICE_ROWS) -> None:
        by_key = Window.partitionBy("key").orderBy(order)
        rows = table.where(F.col("key").isNotNull() & F.col(order).isNotNull()).select(
            F.col("key").alias("_k"),
            F.floor((F.row_number().over(by_key) - 1) / slice_rows).alias("_s"),
            F.col(order).alias("_from"),
            F.lead(order).over(by_key).alias("_until"),
            F.struct(*values).alias("_v"),
        )
        rows = rows.persist()
        self.rows, self.order, self.cuts = rows, order, None
        if not rows.where(F.col("_s") > 0).isEmpty():
            # An event belongs to the last slice that starts before it.
            starts = rows.where(F.col("_s") > 0).groupBy("_k", "_s").agg(F.min("_from").alias("_start"))
            self.cuts = starts.groupBy("_k").agg(F.collect_list("_start").alias("_cuts"))

    def release(self) -> None:
        self.rows.unpersist()

    def look_up(self, events: DataFrame, event_key: str, into: str) -> DataFrame:
        """Add struct column ``into``: the values of the row of greatest order below the event's, or null."""
        at, found = F.col(self.order), F.col(event_key) == F.col("_k")
        if self.cuts is not None:
            cuts = self.cuts.withColumnRenamed("_k", "_c")
            place = F.coalesce(F.size(F.filter("_cuts", lambda cut: cut < at)), F.lit(0)).cast("long")
            cut = events.join(cuts, F.col(event_key) == F.col("_c"), "left")
            events = cut.withColumn("_place", F.when(F.col("_c").isNull(), 0).otherwise(place)).drop("_c", "_cuts")
            found = found & (F.col("_place") == F.col("_s"))
        held = (at > F.col("_from")) & (F.col("_until").isNull() | (at <= F.col("_until")))
        joined = events.join(self.rows.hint("shuffle_hash"), found & held, "left")
        return joined.withColumnRenamed("_v", into).drop("_k", "_s", "_from", "_until", "_place")
