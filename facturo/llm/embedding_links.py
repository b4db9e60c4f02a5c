"""Near-duplicate embeddings by an inverted multi-index.

Vectors are cut in halves, and each half has its own codebook of centroids. A
pair of centroids is a cell of the index, and every vector lies in the cell of
its nearest centroids. Each vector then visits cells from the nearest on, in
order of how much farther their centroids are than its own, up to a reach that
finds the target share of links. Every pair that meets in a cell is verified
by its cosine in double precision.

The codebooks and the reach are fitted on a bounded sample; all vectors are
indexed and all visit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facturo.llm.components import Forest, connected_components
from facturo.sinks.writers import saved

# Vectors for each cell of the grid, and sampled vectors for each centroid at least.
CELL_VECTORS = 350
CENTROID_ROWS = 32
SAMPLE_ROWS = 5000
TARGET_RECALL = 0.999
# Most vectors on either side of one comparison; fuller cells are split.
CELL_ROWS = 20_000
# Most cosines computed at once, which bounds a worker's memory.
BLOCK_PAIRS = 4_000_000


def unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    squares = (points**2).sum(1)[:, None] + (centroids**2).sum(1) - 2 * points @ centroids.T
    return np.sqrt(np.maximum(squares, 0))


def codebook_size(vectors: int, sampled: int) -> int:
    """Centroids of each half: the grid of both grows with the table, and a small table is a single cell."""
    return max(1, min(round((vectors / CELL_VECTORS) ** 0.5), sampled // CENTROID_ROWS))


def codebook(points: np.ndarray, size: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    """``size`` centroids of ``points`` by k-means."""
    centroids = points[rng.choice(len(points), size, replace=False)]
    for _ in range(rounds):
        nearest = distances(points, centroids).argmin(1)
        for k in range(len(centroids)):
            if (nearest == k).any():
                centroids[k] = points[nearest == k].mean(0)
    return centroids


@dataclass(frozen=True)
class MultiIndex:
    """Codebooks of both halves, and how far beyond its own cell a vector looks."""

    first: np.ndarray
    second: np.ndarray
    reach: float = 0.0

    def gaps(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How much farther each centroid is than the nearest, for both halves (vectors x centroids)."""
        half = self.first.shape[1]
        one, two = distances(vectors[:, :half], self.first), distances(vectors[:, half:], self.second)
        return one - one.min(1, keepdims=True), two - two.min(1, keepdims=True)

    def detours(self, vectors: np.ndarray) -> np.ndarray:
        """How much farther each cell is than a vector's own (vectors x cells)."""
        one, two = self.gaps(vectors)
        return np.hypot(one[:, :, None], two[:, None, :]).reshape(len(vectors), len(self.first) * len(self.second))

    def nearest_cells(self, one: np.ndarray, two: np.ndarray) -> Iterator[int]:
        """The cells within reach of a vector with these gaps, from its own on in order of their detour.

        Both lists of centroids are walked from the nearest on. A heap holds
        the next cell of each row of the grid that the walk has entered.
        """
        first, second = one.argsort(kind="stable").tolist(), two.argsort(kind="stable").tolist()
        waiting = [(0.0, 0, 0)]
        while waiting and waiting[0][0] <= self.reach:
            _, i, j = heappop(waiting)
            yield first[i] * len(second) + second[j]
            if j + 1 < len(second):
                heappush(waiting, (np.hypot(one[first[i]], two[second[j + 1]]), i, j + 1))
            if j == 0 and i + 1 < len(first):
                heappush(waiting, (np.hypot(one[first[i + 1]], two[second[0]]), i + 1, 0))


def fit_index(sample: np.ndarray, least_cosine: float, size: int) -> MultiIndex:
    """Fit codebooks of ``size`` centroids on unit vectors, and the reach on partners at exactly ``least_cosine``.

    The partners lie in random directions from the sampled vectors; any closer
    partner needs less reach.
    """
    rng = np.random.default_rng(0)
    half = max(1, sample.shape[1] // 2)
    index = MultiIndex(codebook(sample[:, :half], size, rng), codebook(sample[:, half:], size, rng))
    aside = rng.normal(size=sample.shape)
    aside -= (aside * sample).sum(1, keepdims=True) * sample
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    partners = least_cosine * sample + np.sqrt(1 - least_cosine**2) * aside
    needed = index.detours(sample)[np.arange(len(sample)), index.detours(partners).argmin(1)]
    return MultiIndex(index.first, index.second, float(np.quantile(needed, TARGET_RECALL)) + 1e-9)


def visits(vectors: pd.DataFrame, index: MultiIndex) -> pd.DataFrame:
    """Each vector once for every cell that it visits, its own cell first."""
    gaps = index.gaps(unit(np.stack(vectors["vector"]).astype(float)))
    cells = [list(index.nearest_cells(one, two)) for one, two in zip(*gaps)]
    row = np.repeat(np.arange(len(cells)), [len(c) for c in cells])
    found = vectors.iloc[row].assign(cell=np.concatenate(cells), home=np.array([c[0] for c in cells])[row])
    return found[["vec_id", "copies", "label", "vector", "cell", "home"]]


def compare_cell(cell: pd.DataFrame, index: MultiIndex, least_cosine: float) -> pd.DataFrame:
    """Links between a cell's own vectors and its visitors.

    Returns for each linked vector how many links were found here, and one
    vector that it reaches. A link is counted for the visitor; the cell's own
    vector counts it only if it does not visit the other's cell itself.
    """
    cell = cell.sort_values("vec_id", ignore_index=True)
    ids, copies, homes = (cell[c].to_numpy() for c in ("vec_id", "copies", "home"))
    vectors = unit(np.stack(cell["vector"]).astype(float))
    own = np.flatnonzero(cell["owner"].to_numpy())
    guests = np.flatnonzero(cell["guest"].to_numpy())
    visited = index.detours(vectors[own]) <= index.reach
    forest, links = Forest(len(cell)), np.zeros(len(cell), np.int64)
    rows = max(1, BLOCK_PAIRS // max(1, len(own)))
    for at in range(0, len(guests), rows):
        some = guests[at : at + rows]
        i, j = (vectors[some] @ vectors[own].T >= least_cosine).nonzero()
        other = ids[some[i]] != ids[own[j]]
        i, j = i[other], j[other]
        forest.link(some[i], own[j])
        np.add.at(links, some[i], copies[own[j]])
        unseen = ~visited[j, homes[some[i]]]
        np.add.at(links, own[j][unseen], copies[some[i]][unseen])
    linked = np.union1d(np.flatnonzero(links), forest.linked())
    return pd.DataFrame({"vec_id": ids[linked], "links": links[linked], "reaches": ids[forest.roots[linked]]})


def linked_vectors(embeddings: DataFrame, least_cosine: float = 0.98) -> DataFrame:
    """Links and groups of near-duplicate vectors: ``vec_id, n_links, component_id, kept``.

    Vectors with one label link when their cosine is at least ``least_cosine``.
    ``n_links`` counts the other vectors linked directly, ``component_id`` is
    the smallest ``vec_id`` reachable by links, and that vector is ``kept``.
    Vectors that are null, empty, zero or hold null or non-finite values, and
    those without a label, link with nothing; neither do vectors of different
    lengths. One row per input row. Equal vectors are compared once. A row that
    is repeated links with its copies, as different vectors would; different
    vectors with one ``vec_id`` share their links. Other columns are ignored.
    """
    vector = F.col("embedding").cast("array<double>")
    usable = (
        F.col("label").isNotNull() & F.col("vec_id").isNotNull()
        & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    )
    rows = saved(embeddings.select("vec_id", "label", F.when(usable, F.col("embedding")).alias("vector")))
    distinct = saved(
        rows.where("vector is not null").groupBy("label", "vector")
        .agg(F.min("vec_id").alias("class_id"), F.count("*").alias("copies"))
    )
    found = None
    for size in [r.size for r in distinct.select(F.size("vector").alias("size")).distinct().collect()]:
        links = links_of_size(distinct.where(F.size("vector") == size), least_cosine)
        found = links if found is None else found.union(links)
    if found is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    found = saved(found)
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("links")).withColumnRenamed("vec_id", "class_id")
    components = connected_components(found.select("vec_id", "reaches")).withColumnRenamed("node", "class_id")
    classes = distinct.join(counts, "class_id", "left").join(components, "class_id", "left").select(
        "label", "vector",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "class_id").alias("component_id"),
    )
    named = rows.join(classes, ["label", "vector"], "left")
    component = F.coalesce("component_id", "vec_id")
    return named.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def links_of_size(distinct: DataFrame, least_cosine: float) -> DataFrame:
    """Links among different vectors of one length: ``vec_id, links, reaches``."""
    vectors = distinct.select(F.col("class_id").alias("vec_id"), "copies", "label", "vector")
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).select("vector").toPandas()
    size = codebook_size(vectors.count(), len(sample))
    index = fit_index(unit(np.stack(sample["vector"]).astype(float)), least_cosine, size)
    label, element = (vectors.schema[c].dataType.simpleString() for c in ("label", "vector"))
    placed = vectors.mapInPandas(
        lambda parts: (visits(part, index) for part in parts if len(part)),
        f"vec_id long, copies long, label {label}, vector {element}, cell int, home int",
    )
    placed = saved(placed)
    splits = placed.groupBy("label", "cell").agg(F.ceil(F.count("*") / CELL_ROWS).cast("int").alias("split"))
    part = F.pmod(F.xxhash64("vec_id"), F.col("split")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("split") - 1))
    split = placed.join(splits, ["label", "cell"]).withColumn("part", part)
    # Visitors of one part meet the cell's own vectors of every part; a vector may be both.
    guests = split.select("*", every.alias("other"), F.lit(True).alias("guest"), (F.col("home") == F.col("cell")).alias("owner"))
    guests = guests.withColumn("owner", F.col("owner") & (F.col("other") == F.col("part")))
    owners = split.where("home = cell").select("*", every.alias("other")).where("other <> part").select(
        *split.columns[:-1], F.col("other").alias("part"), F.col("part").alias("other"), F.lit(False).alias("guest"), F.lit(True).alias("owner")
    )
    return guests.unionByName(owners).groupBy("label", "cell", "part", "other").applyInPandas(
        lambda cell: compare_cell(cell, index, least_cosine), "vec_id long, links long, reaches long"
    )
