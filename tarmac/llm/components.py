"""Connected components of a link table, as joins and grouped minima.

Every step re-hangs each node's links on its smallest neighbour, first the larger neighbours and then
the smaller ones, until each component is a star around its smallest id.  No neighbour list is ever
gathered, so a node may have any number of links; each step is stored in the shared folder.  The minima are
stored before the links are joined with them, which lets adaptive execution split the links of a hot node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import stored


def _smallest(links: DataFrame) -> DataFrame:
    return stored(links.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), "minima")


def connected_components(links: DataFrame) -> DataFrame:
    """``(u, v)`` links, in any direction and repeated at will -> ``(id, component)``.

    The component is the smallest id that links reach.  Ids without a link to another id are not
    returned, nor are NULLs; an empty table gives an empty one.
    """
    edges = stored(links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.join(_smallest(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = _smallest(large)
        edges = stored(large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                       .unionByName(least.select("u", F.col("m").alias("v"))).distinct(), "links")
        before, state = state, edges.agg(F.count("*"), F.sum(F.hash("u", "v").cast("long")), F.sum("v")).first()
        if state == before:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
