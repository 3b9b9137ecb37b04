"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration merges every node into the node with the lowest hash among itself and its neighbours.
This shrinks any graph by a constant factor, so a chain of length n takes about log n iterations,
each on less data than the last. A high-degree node costs one partial aggregation; its neighbours
are never collected.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwright.sources.scratch import stage, temporary_folder

# Scale tasks to the edge count. Otherwise, later iterations would write mostly empty files.
EDGES_PER_TASK = 250_000


def connected_components(df: DataFrame) -> DataFrame:
    """Return each connected `node` and its `component`, given a two-column edge list.

    A component is identified by one of its nodes. The choice is arbitrary but deterministic.
    """
    with temporary_folder(df.sparkSession) as scratch:
        edges = stage(_to_undirected_edges(df.toDF("a", "b")), scratch)
        mappings, max_tasks = [], 1
        while num_tasks := math.ceil(edges.count() / EDGES_PER_TASK):
            mapping = stage(
                _lowest_neighbours(edges, seed=len(mappings)).coalesce(num_tasks),
                scratch,
            )
            mappings.append(mapping)
            for endpoint in ("a", "b"):
                edges = edges.join(mapping.toDF(endpoint, f"new_{endpoint}"), endpoint)
            edges = _to_undirected_edges(edges.select("new_a", "new_b").toDF("a", "b"))
            edges, max_tasks = stage(edges.coalesce(num_tasks), scratch), max(
                max_tasks, num_tasks
            )

        # Compose the node mappings in reverse order, starting with the last and smallest.
        components = edges.toDF("node", "component")
        for mapping in reversed(mappings):
            components = mapping.join(
                components.toDF("into", "component"), "into", "left"
            ).select("node", F.coalesce("component", "into").alias("component"))
        return stage(components.coalesce(max_tasks))


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _lowest_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    priorities = [
        F.struct(F.xxhash64(F.lit(seed), c), F.col(c).alias("end")) for c in ("a", "b")
    ]
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.least(*priorities).alias("draw"),
        )
        .groupBy("node")
        .agg(F.min("draw")["end"].alias("into"))
    )
