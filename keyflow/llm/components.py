"""Connected components of a link table, by alternating star contraction.

Each round relinks neighbours to the smallest node they know, first the larger
neighbours of every node, then the smaller ones. The table never grows beyond
the number of links, converges in a logarithmic number of rounds, and hubs are
combined map-side before their rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.scratch import written


def _digest(links: DataFrame) -> tuple:
    return tuple(
        links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
    )


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Columns ``node`` and ``root``, the smallest node of the same component.

    Only nodes with a smaller node in their component appear; a node that is
    missing from the result is its own root. Links with a null end are ignored.
    """
    stars = written(
        links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("root"))
        .where((F.col("node") != F.col("root")) & F.col(left).isNotNull() & F.col(right).isNotNull())
        .distinct(),
        "components",
    )
    before, now = None, _digest(stars)
    while now != before and now[0]:
        both = stars.union(stars.select("root", "node"))
        lowest = both.groupBy("node").agg(F.least("node", F.min("root")).alias("low"))
        large = (
            both.join(lowest, "node")
            .where(F.col("root") > F.col("node"))
            .select(F.col("root").alias("node"), F.col("low").alias("root"))
        )
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(lowest, "node").select(
            F.when(F.col("root") == F.col("low"), F.col("node")).otherwise(F.col("root")).alias("node"),
            F.col("low").alias("root"),
        )
        own = lowest.select("node", F.col("low").alias("root"))
        stars = written(small.union(own).distinct(), "components")
        before, now = now, _digest(stars)
    return stars
