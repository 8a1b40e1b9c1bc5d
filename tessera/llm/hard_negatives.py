"""Hard negatives for contrastive training: rows of another label that come close to an anchor, but not too close.

Anchors are clustered. For each cluster the candidates are sorted once, by the highest inner product that their angle to
the cluster's centre allows with any member. Every member walks this shared list and stops as soon as no later candidate
can enter its results, so the results are those of a full comparison.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.inputs import written
from tessera.llm.vectors import usable

#: Anchors and candidates that meet in one group, anchors per cluster on average, and candidates per step of a walk.
ANCHORS, CANDIDATES, CLUSTER, STEP = 4096, 8192, 128, 512
_ANY = 1 << 62
_HITS = "anchor bigint, goal bigint, id bigint, score bigint"


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products: by floating point as long as every sum is a whole number that it holds."""
    if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1] < 2**53:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T


def _clusters(units: np.ndarray) -> list[np.ndarray]:
    """Places of the vectors around each of several centres, by a few steps of k-means on directions."""
    centres = units[:: max(1, min(CLUSTER, len(units)))]
    for _ in range(4):
        nearest = (units @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-300)
    return [np.flatnonzero(nearest == c) for c in np.unique(nearest)]


def _walk(anchors: dict[str, np.ndarray], rows: dict[str, np.ndarray], same_label: bool, k: int) -> list[np.ndarray]:
    """Each member's best ``k`` rows within its limits, as places of members, ids and scores."""
    vectors, sizes = anchors["vector"], np.linalg.norm(anchors["vector"].astype(float), axis=1)
    centre = (vectors / np.maximum(sizes, 1e-300)[:, None]).sum(axis=0)
    centre /= max(np.linalg.norm(centre), 1e-300)

    def angles(x: np.ndarray, size: np.ndarray) -> np.ndarray:
        return np.arccos(np.clip(x @ centre / np.maximum(size, 1e-300), -1, 1))

    spread = angles(vectors, sizes).max()
    # Rounding must never put a bound below the product that it stands for.
    bounds = rows["size"] * (np.cos(np.maximum(0, angles(rows["vector"], rows["size"]) - spread - 1e-7)) + 1e-9)
    order = np.argsort(-bounds, kind="stable")
    least = anchors["low"].copy()
    active = np.arange(len(vectors))
    best = [np.zeros(0, np.int64)] * 3
    for start in range(0, len(order), STEP):
        active = active[sizes[active] * bounds[order[start]] >= least[active]]
        if not len(active):
            break
        part = order[start : start + STEP]
        scores = _products(vectors[active], rows["vector"][part])
        fits = (anchors["label"][active, None] == rows["label"][part]) == same_label
        fits &= (anchors["anchor"][active, None] != rows["id"][part]) & (scores >= least[active, None]) & (scores <= anchors["high"][active, None])
        member, place = np.nonzero(fits)
        found = active[member], rows["id"][part][place], scores[member, place]
        member, ids, scores = (np.concatenate(c) for c in zip(best, found))
        by_rank = np.lexsort((ids, -scores, member))
        member, ids, scores = member[by_rank], ids[by_rank], scores[by_rank]
        rank = np.arange(len(member)) - np.searchsorted(member, member)
        best = [c[rank < k] for c in (member, ids, scores)]
        last = rank == k - 1
        least[member[last]] = scores[last]
    return best


def best_matches(anchors: DataFrame, rows: DataFrame, k: int, same_label: bool) -> DataFrame:
    """For each anchor and goal, the ``k`` best rows of its own label, or of others: (anchor, goal, rank, id, score).

    ``anchors`` has ``anchor``, ``label``, ``vector`` and ``goals``, an array of (goal, low, high) with the limits of scores.
    Groups of anchors meet slices of the rows; both are of bounded size, however many there are.
    """
    groups, slices = (max(1, -(-df.count() // size)) for df, size in ((anchors, ANCHORS), (rows, CANDIDATES)))

    def dealt(df: DataFrame, key: str, own: str, own_parts: int, other: str, other_parts: int) -> DataFrame:
        part = F.pmod(F.xxhash64(key, "vector"), F.lit(own_parts)).cast("int").alias(own)
        parts = df.select("*", F.size("vector").alias("width"), part, F.explode(F.sequence(F.lit(0), F.lit(other_parts - 1))).alias(other))
        return parts.toDF(*parts.columns)  # columns of its own, since anchors and rows may come from one table

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        hits = [[np.zeros(0, np.int64)] * 4]
        if left.num_rows and right.num_rows:
            width = left.column("width")[0].as_py()
            candidates = {c: right.column(c).to_numpy() for c in ("id", "label")} | {"vector": _matrix(right.column("vector"), width)}
            candidates["size"] = np.linalg.norm(candidates["vector"].astype(float), axis=1)
            vectors, goals = _matrix(left.column("vector"), width), left.column("goals").to_pylist()
            units = vectors / np.maximum(np.linalg.norm(vectors.astype(float), axis=1, keepdims=True), 1e-300)
            for members in _clusters(units):
                each = np.array([(i, *g.values()) for i in members for g in goals[i]], np.int64).reshape(-1, 4)
                if len(each):
                    members = {c: left.column(c).to_numpy()[each[:, 0]] for c in ("anchor", "label")}
                    members |= {"vector": vectors[each[:, 0]], "low": each[:, 2], "high": each[:, 3]}
                    member, ids, scores = _walk(members, candidates, same_label, k)
                    hits.append([members["anchor"][member], each[member, 1], ids, scores])
        return pa.table(dict(zip(("anchor", "goal", "id", "score"), map(np.concatenate, zip(*hits)))))

    keys = ["width", "group", "slice"]
    left = dealt(anchors, "anchor", "group", groups, "slice", slices).groupBy(*keys)
    right = dealt(rows, "id", "slice", slices, "group", groups).groupBy(*keys)
    hits = left.cogroup(right).applyInArrow(search, _HITS)
    rank = F.row_number().over(Window.partitionBy("anchor", "goal").orderBy(F.desc("score"), "id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least_percent: int = 30, most_percent: int = 90,
    scale: float = 256.0, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
) -> DataFrame:
    """For every anchor and each of its positives, the best negatives: (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Components are multiplied by ``scale`` and rounded down; a score is the inner product with the anchor, a whole number.
    Higher scores come first, ties by the smaller id. Positives are the best other rows of the anchor's label; negatives are
    rows of other labels whose score is between ``least_percent`` and ``most_percent`` of the positive's. A positive with a
    score below zero has none. There are fewer positives or negatives where fewer rows fit.

    Rows take no part without an id or a label, or if their vector is null or empty or holds null, NaN or infinite
    components. Equal rows count once. Vectors are only compared with others of their width.
    """
    whole = F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale))
    rows = vectors.where(usable(F.col(vector_column)) & F.col(id_column).isNotNull() & F.col(label_column).isNotNull())
    rows = rows.select(
        F.col(id_column).cast("long").alias("id"), F.xxhash64(label_column).alias("label"), whole.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")
    )
    rows = written(rows.distinct(), "hard-negatives")
    anchors = rows.where("is_anchor").select(F.col("id").alias("anchor"), "label", "vector")
    rows = rows.drop("is_anchor")
    no_limits = F.array(F.struct(F.lit(0).cast("long").alias("goal"), F.lit(-_ANY).alias("low"), F.lit(_ANY).alias("high")))
    best = written(best_matches(anchors.withColumn("goals", no_limits), rows, positives, same_label=True), "hard-negatives")
    best = best.select("anchor", F.col("id").alias("positive_id"), F.col("score").alias("goal"))
    limits = F.struct("goal", F.expr(f"(goal * {least_percent} + 99) div 100").alias("low"), F.expr(f"goal * {most_percent} div 100").alias("high"))
    goals = best.where("goal >= 0").groupBy("anchor").agg(F.collect_set(limits).alias("goals"))
    found = best_matches(anchors.join(goals, "anchor"), rows, negatives, same_label=False)
    return best.join(found, ["anchor", "goal"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), F.col("goal").alias("positive_score"), F.col("score").alias("negative_score")
    )
