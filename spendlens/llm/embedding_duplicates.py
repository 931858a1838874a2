"""Near-duplicate embeddings by dual traversal of cover trees.

Vectors are compared within their label, as points on the unit sphere, where a
cosine of ``COSINE`` is a fixed distance. A cover tree holds a block of points
in nested levels: every level halves the radius within which a centre must
cover its points. Two trees are walked together, and a pair of nodes is left
as soon as its covering radii show that no points under it are close enough,
or that all are. The pairs found are exact.

Equal vectors count as one point with a weight. Labels with more than
``BLOCK`` points are cut into blocks, and every pair of blocks is a task of
bounded size, so a label that holds most vectors is spread like any other. A
task returns sums and one link for each point, never its pairs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.common import stored
from spendlens.llm.components import connected_components

COSINE = 0.93
REACH = float(np.sqrt(2 - 2 * COSINE))
BLOCK = 1000
LEAF = 6
_ROUNDING = 1e-9


@dataclass
class Node:
    points: np.ndarray
    centre: int
    radius: float
    kids: list[Node] = field(default_factory=list)


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


def cover_tree(x: np.ndarray, points: np.ndarray, level: float = 2.0) -> Node:
    """The tree of the unit vectors ``x[points]``."""
    away = _distance(x[points], x[points[0]])
    node = Node(points, int(points[0]), float(away.max()))
    if len(points) <= LEAF or node.radius <= _ROUNDING:
        return node
    while level >= node.radius:
        level /= 2
    while len(points):
        near = _distance(x[points], x[points[0]]) <= level
        near[0] = True
        node.kids.append(cover_tree(x, points[near], level))
        points = points[~near]
    return node


def close_groups(x: np.ndarray, a: Node, b: Node):
    """Point groups of ``a`` and ``b`` with masks of the pairs within reach;
    a mask of None says all. With ``a`` and ``b`` the same tree, a pair may come
    in either order but only once."""
    waiting = [(a, b)]
    while waiting:
        a, b = waiting.pop()
        if not a.kids and not b.kids:
            close = x[a.points] @ x[b.points].T >= COSINE
            if a is b:
                close = np.triu(close, 1)
            if close.any():
                yield a.points, b.points, close
            continue
        left, right = a.kids or [a], b.kids or [b]
        apart = _distance(x[[n.centre for n in left]], x[[n.centre for n in right]])
        radii = np.array([n.radius for n in left])[:, None] + np.array([n.radius for n in right])
        if a is b:
            apart = np.where(np.tri(len(left), k=-1, dtype=bool), np.inf, apart)
        inside = apart + radii <= REACH - _ROUNDING
        for i, j in zip(*np.nonzero(apart - radii <= REACH + _ROUNDING)):
            if inside[i, j] and left[i] is not right[j]:
                yield left[i].points, right[j].points, None
            else:
                waiting.append((left[i], right[j]))


def linked(ids: np.ndarray, x: np.ndarray, weights: np.ndarray, side: np.ndarray) -> pd.DataFrame:
    """Links between the points of side 0 and side 1, or within side 0 if it is
    alone: for each linked point ``n``, the weight of its partners, and
    ``root``, one id that all points linked with it here share."""
    sums, parent = np.zeros(len(ids), np.int64), np.arange(len(ids))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    trees = [cover_tree(x, p) for s in (0, 1) if len(p := np.flatnonzero(side == s))]
    for a, b, close in close_groups(x, trees[0], trees[-1]):
        if close is None:
            sums[a] += weights[b].sum()
            sums[b] += weights[a].sum()
            pairs = [(a[0], q) for q in b] + [(p, b[0]) for p in a]
        else:
            np.add.at(sums, a, close @ weights[b])
            np.add.at(sums, b, close.T @ weights[a])
            pairs = [(a[i], b[j]) for i, j in zip(*np.nonzero(close))]
        for p, q in pairs:
            parent[root(p)] = root(q)
    found = np.flatnonzero(sums)
    return pd.DataFrame({"id": ids[found], "n": sums[found],
                         "root": ids[[root(i) for i in found]].astype(np.int64)})


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    if rows["lo"].iloc[0] != rows["hi"].iloc[0] and rows["block"].nunique() < 2:
        return pd.DataFrame({"id": [], "n": [], "root": []}).astype("int64")
    x = np.stack(rows["embedding"].to_numpy()).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    x /= np.sqrt((x * x).sum(axis=1, keepdims=True))
    return linked(rows["id"].to_numpy(), x, rows["copies"].to_numpy(),
                  (rows["block"] != rows["lo"]).to_numpy().astype(int))


def near_duplicates(vectors: DataFrame) -> DataFrame:
    """Components of vectors with equal labels and a cosine of 0.93 or more.

    Returns for every row ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest vec_id reachable) and ``kept``.
    Rows without a label, and vectors that are null, empty, zero or hold null
    or non-finite numbers, have no links; neither have vectors of different
    lengths.
    """
    x = F.col("embedding")
    usable = F.coalesce(F.col("label").isNotNull() & F.forall(x, lambda v: F.coalesce(
        ~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False))) & F.exists(x, lambda v: v != 0), F.lit(False))
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "label", x)
    rows = rows.withColumns({"usable": usable, "h1": F.xxhash64("label", x), "h2": F.xxhash64(x, "label", F.size(x))})
    points = stored(rows.filter("usable").groupBy("label", "embedding", "h1", "h2").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")), "points")
    kind = ["label", "length"]
    points_of = points.withColumn("length", F.size("embedding"))
    blocks = stored(points_of.groupBy(*kind).agg(F.ceil(F.count("*") / BLOCK).alias("blocks")), "blocks")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    spread = (points_of.join(blocks, kind).withColumn("block", F.pmod("h1", "blocks")).withColumn("other", other)
              .withColumns({"lo": F.least("block", "other"), "hi": F.greatest("block", "other")}))
    found = stored(spread.select(*kind, "lo", "hi", "block", "id", "copies", "embedding")
                   .groupBy(*kind, "lo", "hi").applyInPandas(_compare, "id long, n long, root long"), "vector_links")
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    sums = found.groupBy("id").agg(F.sum("n").alias("n"))
    joined = stored(points.select("h1", "h2", "id", "copies").join(sums, "id", "left").join(groups, "id", "left")
                    .select("h1", "h2", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"),
                            F.coalesce("component_id", "id").alias("part")), "point_components")
    part = F.when(F.col("usable"), F.col("part")).otherwise(F.col("vec_id"))
    return rows.select("vec_id", "usable", "h1", "h2").join(joined, ["h1", "h2"], "left").select(
        "vec_id", F.when(F.col("usable"), F.col("n")).otherwise(0).alias("n_links"),
        part.alias("component_id"), (part == F.col("vec_id")).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return near_duplicates(spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet"))
