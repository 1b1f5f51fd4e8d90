"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """Each vertex of ``edges`` (columns ``a`` and ``b``) with the smallest vertex it is connected to.

    Every pass gives a vertex the smallest label among its neighbours and then the label of
    that label, so the passes needed grow with the logarithm of a component's length.  Null
    ends are left out.  Returns ``id`` and ``root``.
    """
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).where("a is not null and b is not null"),
                  "edges")
    labels = stored(both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("root")), "labels")
    while True:
        near = (both.join(labels, both["b"] == labels["id"])
                .groupBy("a").agg(F.min("root").alias("near")).withColumnRenamed("a", "id"))
        lower = labels.join(near, "id").select("id", "root", F.least("root", "near").alias("next"))
        jump = labels.select(F.col("id").alias("next"), F.col("root").alias("beyond"))
        after = stored(lower.join(jump, "next").select(
            "id", F.least("next", "beyond").alias("root"),
            (F.least("next", "beyond") < F.col("root")).alias("moved")), "labels")
        labels = after.drop("moved")
        if after.where("moved").isEmpty():
            return labels
