"""Connected components using alternating large-star and small-star operations (Kiveris et al., SoCC 2014).

The number of iterations grows with the logarithm of a component's size rather than with its diameter, and
no step collects all of a node's neighbours in one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    greatest,
    least,
    posexplode,
    when,
)

from tickwire.scale.joins import skew_aware_join
from tickwire.storage.folders import materialize


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Convert two columns of node ids into distinct edges from the larger `node` to the smaller `parent`."""
    oriented = edges.select(
        greatest(*edges.columns).alias("node"), least(*edges.columns).alias("parent")
    )
    return oriented.filter("node != parent").distinct()


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Attach each node's children to its smallest parent."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined = skew_aware_join(edges, grandparents, ["parent"], "left")
    return joined.select("node", coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its smallest parent."""
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    return _orient_edges(
        skew_aware_join(edges, _min_parents(edges), ["node"]).select(
            child.alias("moved"), "least"
        )
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has no other edge."""
    endpoints = edges.select(posexplode(array("node", "parent")).alias("side", "id"))
    return (
        endpoints.groupBy("id")
        .agg(expr("min(side) = 0 AND count(*) > 1").alias("open"))
        .filter("open")
        .isEmpty()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to the smallest id in its `component`, omitting that root node."""
    edges = materialize(_orient_edges(edges))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("parent", "component")
