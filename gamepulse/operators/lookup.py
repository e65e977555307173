"""Left lookups against small keyed tables.

A lookup never changes the row count: the table is reduced to one row per
key first. It is broadcast only after its row count is checked against a
bound; a larger table goes through an ordinary shuffle join, so nothing of
unknown size is ever shipped to every executor.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 1_000_000


def fit_in_rows(tables: list[DataFrame], max_rows: int = DEFAULT_BROADCAST_ROWS) -> list[bool]:
    """Whether each table has at most ``max_rows`` rows, all checked in one job.

    Each table is read only up to ``max_rows + 1`` rows, so the check stays
    cheap however large a table is; one row per table reaches the driver.
    """
    parts = [t.limit(max_rows + 1).select(F.lit(i).alias("_table")) for i, t in enumerate(tables)]
    union = reduce(DataFrame.unionByName, parts)
    counts = {
        r["_table"]: r["_rows"]
        for r in union.groupBy("_table").agg(F.count(F.lit(1)).alias("_rows")).collect()
    }
    return [counts.get(i, 0) <= max_rows for i in range(len(tables))]


def broadcast_if_small(
    df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, *, small: bool | None = None
) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``.

    ``small`` passes the verdict of an earlier check (see ``fit_in_rows``).
    """
    if small is None:
        small = fit_in_rows([df], max_rows)[0]
    return F.broadcast(df) if small else df


def lookup_join(
    events: DataFrame,
    table: DataFrame,
    key: Column,
    *,
    table_key: str = "key",
    combiner: Callable[[DataFrame], DataFrame] | None = None,
    prefix: str = "lookup_",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    small: bool | None = None,
    unique_keys: bool = False,
) -> DataFrame:
    """Left-join each event to the table row whose key equals ``key``.

    The table's other columns arrive prefixed with ``prefix`` (null on a
    miss); ``combiner`` then turns the joined row into the output row, for
    example by replacing an id with its name. Exact, case- and space-sensitive
    key comparison. A key held by several table rows resolves to its greatest
    row, unless ``unique_keys`` promises one row per non-null key (a lookup
    snapshot), which saves the reduction. ``small`` is the verdict of an
    earlier size check of the table (at most ``max_broadcast_rows`` rows);
    without it the table is checked here.
    """
    value_cols = [c for c in table.columns if c != table_key]
    keyed = table.where(F.col(table_key).isNotNull())
    if unique_keys:
        dim = keyed.select(
            F.col(table_key).alias(f"{prefix}key"), *[F.col(c).alias(f"{prefix}{c}") for c in value_cols]
        )
    else:
        unique = keyed.groupBy(table_key).agg(F.max(F.struct(*value_cols)).alias("_row"))
        dim = unique.select(
            F.col(table_key).alias(f"{prefix}key"),
            *[F.col(f"_row.{c}").alias(f"{prefix}{c}") for c in value_cols],
        )
    joined = events.join(
        broadcast_if_small(dim, max_broadcast_rows, small=small), key == F.col(f"{prefix}key"), "left"
    ).drop(f"{prefix}key")
    return combiner(joined) if combiner else joined


def resolve_name(
    events: DataFrame,
    snapshot: DataFrame,
    id_col: str,
    *,
    into: str | None = None,
    missing: str = "Unknown",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    small: bool | None = None,
) -> DataFrame:
    """Replace ``id_col`` by its name from a ``(key, value)`` snapshot (one row per key).

    The result goes to ``into`` (default: over ``id_col``); ``missing`` stands
    in for an id the snapshot does not hold.
    """
    target = into or id_col
    prefix = f"_{id_col}_"

    def combine(df: DataFrame) -> DataFrame:
        return df.withColumn(
            target, F.coalesce(F.col(f"{prefix}value"), F.lit(missing))
        ).drop(f"{prefix}value")

    return lookup_join(
        events,
        snapshot,
        F.col(id_col),
        combiner=combine,
        prefix=prefix,
        max_broadcast_rows=max_broadcast_rows,
        small=small,
        unique_keys=True,
    )
