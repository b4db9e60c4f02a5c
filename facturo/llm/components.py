"""Connected components: of a table of links by Spark joins and minima, and of one task's links in numpy."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facturo.sinks.writers import saved


def connected_components(links: DataFrame) -> DataFrame:
    """The lowest node that each linked node reaches: ``node, component``.

    ``links`` has two columns of one ordered type, in any order and number;
    a link with a null end links nothing. Nodes without a link to another
    node are not returned.

    Every round ties each node's higher neighbours to its lowest neighbour,
    then its lower ones, until each component is a star around its lowest
    node. A round moves as many rows as there are links and halves long
    chains at least; the links of a node are never gathered in one value.
    """
    a, b = links.columns
    ends = links.dropna().select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    ties = saved(ends.where("high > low").distinct())
    state = None
    while True:
        now = ties.agg(F.count("high"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state:
            return ties.select(F.col("high").alias("node"), F.col("low").alias("component"))
        state = now
        ties = saved(lower_ties(higher_ties(ties)))


def higher_ties(ties: DataFrame) -> DataFrame:
    """Tie each node's higher neighbours to the lowest of the node and its neighbours."""
    lowest = ties.select("high", "low").union(ties.select("low", "low")).groupBy("high").agg(F.min("low").alias("lowest"))
    return ties.join(lowest.withColumnRenamed("high", "low"), "low").select("high", F.col("lowest").alias("low")).distinct()


def lower_ties(ties: DataFrame) -> DataFrame:
    """Tie each node and its lower neighbours to the lowest of them."""
    lowest = ties.groupBy("high").agg(F.min("low").alias("lowest"))
    moved = ties.join(lowest, "high").select(F.col("low").alias("high"), F.col("lowest").alias("low"))
    return moved.where("high > low").union(lowest).distinct()


class Forest:
    """Which of ``size`` items of one task are linked: ``roots`` has the lowest item each one reaches."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Link ``left[k]`` with ``right[k]`` for each k."""
        pairs = np.stack((self.roots[left], self.roots[right]))
        pairs = np.unique(pairs[:, pairs[0] != pairs[1]], axis=1)
        if not pairs.size:
            return
        parents = self.roots.tolist()
        for a, b in pairs.T.tolist():
            while parents[a] != a:
                parents[a] = a = parents[parents[a]]
            while parents[b] != b:
                parents[b] = b = parents[parents[b]]
            parents[max(a, b)] = min(a, b)
        roots = np.array(parents)
        while (roots[roots] != roots).any():
            roots = roots[roots]
        self.roots = roots

    def linked(self) -> np.ndarray:
        """The items that reach a lower one."""
        return np.flatnonzero(self.roots != np.arange(len(self.roots)))
