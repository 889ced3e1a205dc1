"""Connected components by alternating large-star and small-star steps.

From Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step is a partial
aggregation and a join that AQE can split, so no task has to hold an entire component.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorframe.llm.corpus import skew_safe_join
from sensorframe.workspace import materialize_and_clean_shuffles


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest id in its component.

    ``edges`` must have two id columns. The roots themselves have no output row.
    """
    endpoints = [F.col(name) for name in edges.columns]
    edges = _checkpoint_edges(
        edges.select(
            F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
        )
    )
    while not _is_star_forest(edges):
        edges = _checkpoint_edges(_small_star(_large_star(edges)))
    return edges


def _checkpoint_edges(edges: DataFrame) -> DataFrame:
    return materialize_and_clean_shuffles(edges.where("node != root").distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node that points to a smaller one has no other edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points_down", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("points_down").alias("down"), F.count("*").alias("n")
    )
    return not degrees.where("down = 1 AND n > 1").count()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = skew_safe_join(edges, min_neighbours, "root", "left")
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    endpoints = F.explode(F.array("node", "root")).alias("node")
    joined = skew_safe_join(edges, _min_neighbours(edges), "node")
    return joined.select(endpoints, F.col("least").alias("root"))
