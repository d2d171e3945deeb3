"""Connected components of a link table, in a number of rounds that grows with the logarithm of a chain.

Each round re-links neighbours to the smallest node they can see (first among
larger neighbours, then among smaller ones) until every node points straight
at the smallest node of its component. Only links move: no component is ever
gathered in one task, and a node with very many links is reduced map-side
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citydesk.sources.tables import materialize


def _towards_smallest(links: DataFrame, smallest: DataFrame) -> DataFrame:
    return links.join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _relink_larger(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return _towards_smallest(both.filter("b > a"), smallest)


def _relink_smaller(links: DataFrame) -> DataFrame:
    """Link a node and all its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("a").agg(F.min("b").alias("least"))
    return _towards_smallest(links, smallest).unionByName(smallest.withColumnRenamed("least", "b"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of a table with two columns of linked nodes, numbers or strings.

    The component is named after its smallest node. Null ends and links of a
    node to itself are ignored; repeated links count once.
    """
    one, two = links.columns
    current = materialize(
        links.select(F.greatest(one, two).alias("a"), F.least(one, two).alias("b"))
        .filter(F.col(one).isNotNull() & F.col(two).isNotNull() & (F.col(one) != F.col(two)))
        .distinct(),
        "links",
    )
    mark = [F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))]
    before, after = None, current.agg(*mark).first()
    while before != after:
        larger = _relink_larger(current).filter("a != b").distinct()
        current = materialize(_relink_smaller(larger).filter("a != b").distinct(), "links")
        before, after = after, current.agg(*mark).first()
    members = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.unionByName(members.select(F.col("component").alias("node"), "component").distinct())
