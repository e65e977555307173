"""Reports on players and money over the whole event history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.batch_jobs import enrich_purchase, enriched_matches
from gamepulse.plans import quality as Q
from gamepulse.plans.cohorts import player_cohorts
from gamepulse.plans.revenue import revenue_statement, sort_out_purchases
from gamepulse.plans.skill import player_strengths
from gamepulse.session import job_folder
from gamepulse.sinks.store import stage
from gamepulse.sources.tables import read_table

#: The highest regular price; purchases above it are set aside as outliers.
HIGHEST_PRICE = 100.0


def revenue_statement_job(
    spark: SparkSession, root: str, out: str | None = None, highest_price: float = HIGHEST_PRICE
) -> DataFrame:
    """Daily revenue per country, once resent copies and outlier prices are set aside.

    Writes regular purchases (``set_aside`` is null) and those set aside, with the reason, to
    their own folders.
    """
    folder = out or job_folder(spark, "revenue_statement")
    purchases = enrich_purchase(spark, root).where("matched")
    sorted_out = sort_out_purchases(purchases, highest_price)
    return revenue_statement(stage(sorted_out, f"{folder}/purchases", partition_by=["set_aside"]))


def player_cohorts_job(spark: SparkSession, root: str) -> DataFrame:
    """How many players of each starting day, country and platform return and buy on later days."""
    table = lambda name: read_table(spark, root, name)
    cleaned = Q.clean_inits(table("init_events"), table("platform_feed"), table("country_feed"))
    valid = stage(Q.valid_inits(cleaned).select("key", *Q.PROFILE_FIELDS), job_folder(spark, "valid-inits"))
    events = Q.typed_events(
        table("purchase_events").select("seq", "key", "time", "purchaseValue"), table("match_events").select("seq", "key", "time")
    )
    accepted = Q.validate_events(events, valid).where(F.col("reject_reason").isNull())
    return player_cohorts(valid, accepted)


def player_skill_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every player's strength from the results of all enriched matches, so that equals can be paired."""
    return player_strengths(enriched_matches(spark, root), out or job_folder(spark, "player-skill"))
