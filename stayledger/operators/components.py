"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never grows, and the number of iterations is polylogarithmic in the size of the largest component.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.operators.joins import lookup_join
from stayledger.session import materialize


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    Each iteration is materialized to shared scratch space, so losing an executor recomputes at most one iteration.
    """
    links = edges.filter(F.col(src) != F.col(dst)).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    links = materialize(links.distinct(), "links")
    while not _has_converged(links):
        links = materialize(_small_star(_large_star(links)), "links")
    return links


def _min_root_per_node(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each link's root with that root's smallest neighbour, if it has a smaller one."""
    min_roots = _min_root_per_node(links).withColumnRenamed("node", "root")
    return lookup_join(links, min_roots, ["root"]).select(
        "node", F.coalesce("smallest", "root").alias("root")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node, and all its other roots, to its smallest root."""
    relinked_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    with_min_root = lookup_join(links, _min_root_per_node(links), ["node"], "inner")
    return with_min_root.select(
        relinked_node.alias("node"), F.col("smallest").alias("root")
    ).distinct()


def _has_converged(links: DataFrame) -> bool:
    """Return whether every ``node`` has exactly one root and never appears as a ``root`` itself."""
    endpoints = links.unpivot([], ["node", "root"], "role", "id")
    degrees = endpoints.groupBy("id").agg(
        F.count_if(F.col("role") == "node").alias("as_node"),
        F.count("*").alias("in_all"),
    )
    return degrees.filter((F.col("as_node") > 0) & (F.col("in_all") > 1)).isEmpty()
