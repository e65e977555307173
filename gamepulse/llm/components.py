"""Connected components of an undirected graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import store


def _toward_minimum(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours to the smallest node that each node sees.

    With ``larger``, a node re-links its larger neighbours; else it re-links
    itself and its smaller neighbours. Only minima are aggregated, so a node
    with very many neighbours needs no list of them.
    """
    if larger:
        seen = edges.union(edges.select("v", "u")).toDF("u", "v")
        low = seen.groupBy("u").agg(F.min("v").alias("low"))
        linked = seen.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.least("u", "low").alias("v"))
    else:
        # Each edge already points from its larger node to its smaller one.
        low = edges.groupBy("u").agg(F.min("v").alias("low"))
        linked = edges.join(low, "u").select("v", "low").union(low)
    return linked.toDF("u", "v").where("u > v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node with an edge; the component is its smallest node.

    ``edges`` has two columns of one orderable type. Links are contracted
    towards each component's smallest node in alternating star steps, whose
    number grows with the logarithm of the component size; every step is
    written out, so a lost executor repeats one step at most.
    """
    a, b = edges.columns
    now = store(
        edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct(), "links"
    )
    state = None
    while True:
        print_of = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if print_of == state or print_of[0] == 0:
            break
        state = print_of
        now = store(_toward_minimum(_toward_minimum(now, larger=True), larger=False), "links")
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        now.select("v", "v").distinct()
    )
