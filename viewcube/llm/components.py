"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewcube.llm.common import stage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (smallest node of its component) per linked node.

    ``links`` holds pairs ``a``, ``b``. Every node takes the smallest root
    among its neighbours and then the root of that root, so the longest chain
    halves with each pass. Passes end when no root changes.
    """
    both = stage(
        links.select(F.col("a").alias("node"), F.col("b").alias("other"))
        .unionByName(links.select(F.col("b").alias("node"), F.col("a").alias("other")))
        .distinct(),
        "component_links",
    )
    roots = stage(both.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("root")), "roots")
    while True:
        near = both.join(roots.toDF("other", "near"), "other").groupBy("node").agg(F.min("near").alias("near"))
        lower = roots.join(near, "node").select("node", F.least("root", "near").alias("next"), "root")
        jump = roots.toDF("next", "far")
        moved = stage(
            lower.join(jump, "next").select("node", F.least("next", "far").alias("root"), (F.least("next", "far") < F.col("root")).alias("moved")),
            "roots",
        )
        roots = moved.select("node", "root")
        if moved.where("moved").isEmpty():
            return roots
