"""Connected components by alternating star contractions (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    explode,
    greatest,
    least,
    posexplode,
)

from demandcast.llm.corpus import checkpoint
from demandcast.operators.joins import join_group_values


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots are omitted.

    ``input_edges`` has two integer columns. The number of iterations is logarithmic in the
    component size, and a node's neighbours are never collected in one place.
    """
    endpoints = [
        greatest(*input_edges.columns).alias("node"),
        least(*input_edges.columns).alias("root"),
    ]
    edges = input_edges.select(*endpoints)
    while True:
        edges = checkpoint(edges.filter("node != root").distinct(), "edges")
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_pointer_jump(edges))


def _with_min_neighbour(
    edges: DataFrame, join_key: str, other_endpoint: str
) -> DataFrame:
    """Add ``lowest``, the minimum smaller neighbour of the ``join_key`` endpoint, or null."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF(join_key, "lowest")
    # Force a sort-merge join: Spark would estimate the salted copies at the size of the
    # checkpointed edges and broadcast them.
    return join_group_values(
        edges, min_neighbours.hint("merge"), [join_key], [other_endpoint], "left"
    )


def _pointer_jump(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with its minimum smaller neighbour, if any."""
    joined = _with_min_neighbour(edges, "root", "node")
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum of those neighbours."""
    joined = _with_min_neighbour(edges, "node", "root")
    return joined.select(explode(array("node", "root")), "lowest").toDF("node", "root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("upper", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("upper").alias("upper"), count("*").alias("degree")
    )
    return degrees.filter("upper = 1 AND degree > 1").count() == 0
