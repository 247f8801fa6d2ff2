"""Connected groups of a distributed edge list, by partition-wise union-find."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.session import stage

EDGES_PER_TASK = 500_000


def _roots(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Union-find over one partition's edges: each node with the smallest node
    that this partition connects it to."""
    frames = list(parts)
    if not frames:
        return
    edges = pd.concat(frames)
    nodes, codes = np.unique(edges[["a", "b"]].to_numpy(), return_inverse=True)
    parent = list(range(len(nodes)))

    def find(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in codes.reshape(-1, 2).tolist():
        a, b = find(a), find(b)
        if a != b:
            parent[max(a, b)] = min(a, b)
    yield pd.DataFrame({"node": nodes, "root": nodes[[find(x) for x in range(len(nodes))]]})


def connected(edges: DataFrame) -> DataFrame:
    """Maps each node of ``edges`` (a long, b long; not null) to ``(node, root)``,
    the smallest node reachable from it. No edges give no rows.

    Edges are dealt out evenly, whatever their nodes, and every partition
    contracts its share with union-find. A node that several partitions gave
    different roots ties those roots together; these ties and the contracted
    edges are the next pass's input. No ties left means that every group has one
    root. A node occurs once per partition at most, so a hub stays small.
    """
    edges = stage(edges.select("a", "b"), "edges")
    while True:
        tasks = 1 + edges.count() // EDGES_PER_TASK
        found = stage(edges.repartition(tasks).mapInPandas(_roots, "node long, root long"), "roots")
        least = found.groupBy("node").agg(F.min("root").alias("root"), F.collect_set("root").alias("roots"))
        least = stage(least, "least")
        ties = least.where(F.size("roots") > 1).select(F.explode("roots").alias("a"), F.col("root").alias("b")).where("a <> b")
        if ties.isEmpty():
            return least.select("node", "root")
        edges = stage(least.select(F.col("node").alias("a"), F.col("root").alias("b")).union(ties).distinct(), "edges")
