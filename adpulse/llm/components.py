"""Connected components of a link table, by repeated star contraction on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)`` that is linked to another one.

    ``component`` is the smallest node that can be reached. Each pass ties every node's larger
    neighbours, then its smaller ones, to its smallest neighbour, so chains shorten by halves.
    No step gathers a node's neighbours in one row. Links with a null end are ignored.
    """
    edges = stored(
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
        .distinct(),
        "links",
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.withColumnRenamed("low", "component")
        before = state
        both = edges.union(edges.select("low", "node")).toDF("node", "other")
        lowest = both.groupBy("node").agg(F.min("other").alias("low"))
        larger = (
            both.where("other > node")
            .join(lowest, "node")
            .select(F.col("other").alias("node"), F.least("low", "node").alias("low"))
            .distinct()
        )
        lowest = larger.groupBy("node").agg(F.min("low").alias("lowest"))
        smaller = larger.join(lowest, "node").select(F.col("low").alias("node"), F.col("lowest").alias("low"))
        edges = stored(smaller.where("node <> low").union(lowest).distinct(), "links")
