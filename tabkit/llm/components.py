"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import written


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it reaches, for every node of
    ``links`` (``a``, ``b``; directions and repeats don't matter).

    Each round gives a node the smallest label among its own, its neighbours' and its
    label's, so labels travel along long chains in few rounds.
    """
    both = written(links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = written(both.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("node"), F.least("a", "least").alias("component")), "labels")
    while True:
        near = (
            both.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        beyond = labels.select(F.col("node").alias("component"), F.col("component").alias("beyond"))
        after = written(
            labels.join(near, "node")
            .join(beyond, "component")
            .select("node", F.least("component", "near", "beyond").alias("component"), (F.least("near", "beyond") < F.col("component")).alias("moved")),
            "labels",
        )
        labels = after.select("node", "component")
        if after.where("moved").isEmpty():
            return labels


def with_more_links(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` of :func:`smallest_reachable` after ``links`` (``a``, ``b``) have joined some.

    Links between the same two groups count as one, so however many there are, only one
    for each pair of groups is followed."""
    of = lambda end: groups.select(F.col("node").alias(end), F.col("component").alias(f"of_{end}"))
    low, high = F.coalesce("of_a", "a"), F.coalesce("of_b", "b")
    joining = (
        links.join(of("a"), "a", "left")
        .join(of("b"), "b", "left")
        .select(F.least(low, high).alias("a"), F.greatest(low, high).alias("b"))
        .where("a <> b")
        .distinct()
    )
    joined = smallest_reachable(joining)
    nodes = groups.unionAll(joined.select("node", F.col("node").alias("component"))).dropDuplicates(["node"])
    final = joined.select(F.col("node").alias("component"), F.col("component").alias("final"))
    return written(nodes.join(final, "component", "left").select("node", F.coalesce("final", "component").alias("component")), "labels")
