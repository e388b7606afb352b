"""Connected components, computed locally with numpy or distributed with joins."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.llm.steps import MaterializedStep, join_lookup, step


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node id in the component of each node from 0 to ``num_nodes - 1``.

    A task that finds many edges can emit just each node's root. This preserves connectivity while
    avoiding output that is quadratic in the component size.
    """
    roots = np.arange(num_nodes)
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``component_id``, the smallest id in its component.

    ``edges`` has two columns of node ids. Large-star and small-star steps (Kiveris et al., 2014)
    alternate until only stars remain, which takes a logarithmic number of iterations in practice.
    Neighbours are only aggregated with min, so no task collects a high-degree node's neighbours.
    """
    node_cols = edges.columns
    pairs = edges.select(
        F.greatest(*node_cols).alias("high"), F.least(*node_cols).alias("low")
    )
    pairs = step(pairs.filter(F.col("high") != F.col("low"))).rows
    while (min_neighbours := _find_min_neighbours(pairs)).figures["unsettled"]:
        pairs = step(_small_star(_large_star(pairs, min_neighbours)).distinct()).rows
    return min_neighbours.rows.select(
        F.col("low").alias("node"), F.col("lowest").alias("component_id")
    )


def _find_min_neighbours(edges: DataFrame) -> MaterializedStep:
    """Return each node with a smaller neighbour as ``low``, and its minimum neighbour as ``lowest``.

    The ``unsettled`` metric counts those with more than one neighbour. At zero, only stars remain.
    """
    both_directions = F.struct("low", "high"), F.struct(
        F.col("high").alias("low"), F.col("low").alias("high")
    )
    nodes = edges.select(F.inline(F.array(*both_directions))).groupBy("low")
    nodes = nodes.agg(F.min("high").alias("lowest"), F.max("high").alias("highest"))
    num_unconverged = F.count_if(F.col("lowest") != F.col("highest"))
    return step(nodes.filter(F.col("lowest") < F.col("low")), unsettled=num_unconverged)


def _large_star(edges: DataFrame, min_neighbours: MaterializedStep) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    edges = join_lookup(edges, min_neighbours, ["low"], "left")
    return edges.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    source_node = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    edges = join_lookup(
        edges, edges.groupBy("high").agg(F.min("low").alias("lowest")), ["high"]
    )
    return edges.select(source_node.alias("high"), F.col("lowest").alias("low"))
