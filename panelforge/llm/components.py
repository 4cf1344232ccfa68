"""Connected components of a link table by minimum labels with pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links(a, b)``: the smallest id it can reach.

    Each round takes the smallest label among neighbours and then that label's own label, so
    the number of rounds grows with the logarithm of a component's diameter.  Labels stay in
    Spark; only the number of changes reaches the driver.
    """
    both = stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
                  .distinct(), "both-ways")
    labels = stored(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("near"))
                    .select("id", F.least("id", "near").alias("component")), "labels")
    while True:
        near = (both.join(labels.withColumnRenamed("id", "b"), "b")
                .groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near")))
        step = labels.join(near, "id").select(
            "id", F.col("component").alias("was"), F.least("component", "near").alias("component"))
        jump = labels.select(F.col("id").alias("component"), F.col("component").alias("next"))
        moved = stored(step.join(jump, "component", "left").select(
            "id", "was", F.least("component", "next").alias("component")), "labels")
        labels = moved.select("id", "component")
        if moved.where("component < was").isEmpty():
            return labels
