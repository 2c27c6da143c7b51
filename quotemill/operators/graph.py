"""Connected components via minimum-neighbour hooking and pointer jumping (based on Liu and Tarjan, 2019)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
)

from quotemill.operators.skew import lookup_join
from quotemill.session import checkpointed
from quotemill.sources.scratch import scratch_tables

# Roughly 50 MB, since nodes can be structs of about 100 bytes.
MAX_BROADCAST_EDGES = 200_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge table to the smallest node in its ``component``.

    The smallest node itself is omitted from the output. Path lengths shrink geometrically with each
    iteration, the edge count never grows, and a node's neighbours are never collected in a single task.
    """
    with scratch_tables(edges.sparkSession, "components") as materialize:
        edges = materialize(
            _orient_edges(edges.toDF("node", "other").withColumn("moved", lit(True)))
        )
        while True:
            num_edges, changed = edges.agg(count("*"), bool_or("moved")).first()
            if not changed:
                return checkpointed(
                    edges.select("node", col("other").alias("component")).distinct()
                )
            edges = materialize(
                _contract_edges(
                    edges.drop("moved"), is_small=num_edges <= MAX_BROADCAST_EDGES
                )
            )


def _contract_edges(edges: DataFrame, is_small: bool) -> DataFrame:
    """Redirect edges to a node's parent (its smallest neighbour) to the grandparent, and others to both ends' parents."""
    parents = edges.groupBy("node").agg(F.min("other"))
    for endpoint in ("node", "other"):
        lookup = parents.toDF(endpoint, f"{endpoint}_parent")
        edges = (
            edges.join(broadcast(lookup), endpoint, "left")
            if is_small
            else lookup_join(edges, lookup, [endpoint], "left")
        )
    new_node = when(col("other") == col("node_parent"), col("node")).otherwise(
        col("node_parent")
    )
    new_other = coalesce("other_parent", "other")
    changed = (new_node != col("node")) | (new_other != col("other"))
    return _orient_edges(
        edges.select(
            new_node.alias("node"), new_other.alias("other"), changed.alias("moved")
        )
    )


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Direct each edge from its larger endpoint to its smaller one, and drop self-loops."""
    endpoints = greatest("node", "other").alias("node"), least("node", "other").alias(
        "other"
    )
    return edges.filter(col("node") != col("other")).select(*endpoints, "moved")
