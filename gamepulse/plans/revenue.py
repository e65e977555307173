"""What a day's revenue is made of: regular purchases, resent copies and outlier prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamepulse.functions.time import event_date

#: What makes two purchase events the same purchase; arrival does not.
PURCHASE = ["key", "time", "purchaseValue", "userId", "productId"]
RESENT, OUTLIER = "resent", "outlier"


def sort_out_purchases(purchases: DataFrame, highest_price: float) -> DataFrame:
    """Enriched purchases with ``copies`` and ``set_aside``: null for regular ones, else the reason.

    Of equal purchases the first to arrive counts and all others are resent. Exact repeats are
    one row with their number as ``copies``, so a purchase that was stored very often is reduced
    before it is shuffled.
    """
    rows = purchases.groupBy("seq", *PURCHASE, "country").agg(F.count(F.lit(1)).alias("stored"))
    firsts = rows.groupBy(*PURCHASE).agg(F.min("seq").alias("first"))
    firsts = firsts.select("first", *[F.col(c).alias(f"first_{c}") for c in PURCHASE])
    same = [F.col(c).eqNullSafe(F.col(f"first_{c}")) for c in PURCHASE]
    marked = rows.join(firsts, same).drop(*[f"first_{c}" for c in PURCHASE])

    part = lambda copies, reason: F.struct(copies.alias("copies"), reason.alias("set_aside"))
    regular = F.when(F.col("purchaseValue") > highest_price, F.lit(OUTLIER))
    resent = F.lit(RESENT)
    is_first = F.col("seq") == F.col("first")
    parts = F.when(is_first, F.array(part(F.lit(1).cast("long"), regular), part(F.col("stored") - 1, resent))).otherwise(
        F.array(part(F.col("stored"), resent))
    )
    return marked.select("seq", *PURCHASE, "country", F.inline(parts)).where(F.col("copies") > 0)


def _total(condition: Column | None = None) -> Column:
    value = F.col("purchaseValue") * F.col("copies")
    return F.coalesce(F.sum(value if condition is None else F.when(condition, value)), F.lit(0.0))


def revenue_statement(sorted_out: DataFrame) -> DataFrame:
    """Per UTC day and country, what ``sort_out_purchases`` found: reported = resent + outliers + net."""
    reason, regular = F.col("set_aside"), F.col("set_aside").isNull()
    return sorted_out.groupBy(event_date("time").alias("day"), "country").agg(
        _total().alias("reported"),
        _total(reason == RESENT).alias("resent"),
        _total(reason == OUTLIER).alias("outliers"),
        _total(regular).alias("net"),
        F.count_if(regular).alias("purchases"),
    )
