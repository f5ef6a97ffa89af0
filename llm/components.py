"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from llm.staging import stage


def components(links: DataFrame) -> DataFrame:
    """The smallest id that links lead to, for every id in a link: ``node``, ``component``.

    ``links`` has ids ``a`` and ``b``, in either direction and repeated at
    will. Alternating star steps (Kiveris et al., 2014) hang every node on the
    smallest neighbour of its neighbours until each component is one star
    around its smallest id. Each round is written to the shared checkpoint
    folder. No round holds the neighbours of a node together.
    """
    edge = lambda a, b: (F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    edges = stage(links.where("a <> b").select(*edge("a", "b")).distinct(), "links")
    state = None
    while True:
        known = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if known == state:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                edges.select("low", "low").distinct()
            )
        state = known
        both = edges.union(edges.select("low", "high")).toDF("node", "near")
        least = both.groupBy("node").agg(F.min("near").alias("least"))
        large = both.where("near > node").join(least, "node").select("near", F.least("node", "least").alias("low"))
        large = stage(large.toDF("high", "low").distinct(), "links")
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high")
        small = small.select(F.explode(F.array("high", "low")).alias("high"), F.col("least").alias("low"))
        edges = stage(small.where("high <> low").distinct(), "links")
