"""Connected components of a link table, computed by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailkit.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a, b``).

    Each round sends every node to the one of it and its neighbours that a hash
    puts first, and goes on with the links between different ones. A hash serves
    two rounds: a star is then one node, as its hub has moved to the first of all
    after one. New hashes make chains shrink by a constant share. ``component``
    is one of the component's nodes.
    """
    links = stored(links.where("a <> b").select("a", "b").distinct(), "links")
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    labels = nodes.withColumn("component", F.col("node"))
    rounds = 0
    while not links.isEmpty():
        seed, rounds = rounds // 2, rounds + 1
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = F.min(F.struct(F.xxhash64(F.lit(seed), "b").alias("h"), "b"))
        own = F.struct(F.xxhash64(F.lit(seed), "a").alias("h"), F.col("a").alias("b"))
        step = both.groupBy("a").agg(first.alias("first")).select("a", F.least("first", own)["b"].alias("to"))
        step = stored(step, "contraction")
        labels = labels.join(step.withColumnRenamed("a", "component"), "component", "left").select(
            "node", F.coalesce("to", "component").alias("component")
        )
        links = (
            links.join(step, "a")
            .select(F.col("to").alias("x"), F.col("b").alias("a"))
            .join(step, "a")
            .select(F.col("x").alias("a"), F.col("to").alias("b"))
            .where("a <> b")
            .distinct()
        )
        links = stored(links, "links")
    return labels
