"""Near-duplicate vectors by an epsilon grid order join.

Two vectors of length one with a cosine of at least c are no further apart than sqrt(2 - 2c), and no
further in any direction. The vectors are sorted by grid cells of that width along their leading
principal directions and cut into blocks. Blocks too far apart in some direction are never joined;
the others are halved again and again, and halves that are too far apart are skipped, until what is left
is compared by a matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.inputs import read_table, written
from tessera.llm.vectors import matrix, usable

#: Leading principal directions that the grid has.
GRID_DIRECTIONS = 4
#: Vectors in a block, and in each side of a matrix product.
BLOCK, PRODUCT = 2048, 256
_BLOCK_FIELDS = "label string, width int, block bigint, low array<double>, high array<double>, reps binary, copies binary, places binary, vectors binary"


def principal_directions(units: DataFrame) -> dict[int, np.ndarray]:
    """For each width of vectors, the directions in which they vary most, from sums over all rows."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for width, data in _by_width(batch.column("vector")):
                data = np.hstack([data / np.linalg.norm(data, axis=1, keepdims=True), np.ones((len(data), 1))])
                totals[width] = totals.get(width, 0) + data.T @ data
        for width, total in totals.items():
            cells = total.ravel()
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(cells), width, np.int32)), pa.array(np.arange(len(cells))), pa.array(cells)], ["width", "cell", "total"])

    cells = units.select("vector").mapInArrow(sums, "width int, cell bigint, total double").groupBy("width", "cell").agg(F.sum("total").alias("total"))
    totals: dict[int, np.ndarray] = {}
    for width, cell, total in cells.toLocalIterator():
        totals.setdefault(width, np.zeros((width + 1) ** 2))[cell] = total
    found = {}
    for width, total in totals.items():
        total = total.reshape(width + 1, width + 1)
        mean = total[-1, :-1] / total[-1, -1]
        _, directions = np.linalg.eigh(total[:-1, :-1] / total[-1, -1] - np.outer(mean, mean))
        found[width] = directions[:, ::-1][:, :GRID_DIRECTIONS]
    return found


def _by_width(column: pa.ListArray) -> Iterator[tuple[int, np.ndarray]]:
    """The vectors of a column as one matrix for each width."""
    widths = np.diff(column.offsets.to_numpy())
    for width in np.unique(widths):
        rows = column.filter(pa.array(widths == width))
        yield int(width), rows.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, width)


def _in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the sorted rows of a partition into blocks of one label and width."""
    rows: list[dict] = []
    number = TaskContext.get().partitionId() << 32

    def block() -> pa.RecordBatch:
        places, vectors = (np.array([r[c] for r in rows], float) for c in ("place", "vector"))
        values = [
            rows[0]["label"], rows[0]["width"], number, places.min(axis=0).tolist(), places.max(axis=0).tolist(),
            *(np.array([r[c] for r in rows], np.int64).tobytes() for c in ("rep", "copies")), places.tobytes(), vectors.tobytes(),
        ]
        names = [f.split()[0] for f in _BLOCK_FIELDS.split(", ")]
        kinds = [pa.string(), pa.int32(), pa.int64(), *[pa.list_(pa.float64())] * 2, *[pa.binary()] * 4]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names)

    for batch in batches:
        for row in batch.to_pylist():
            if rows and (len(rows) == BLOCK or (row["label"], row["width"]) != (rows[0]["label"], rows[0]["width"])):
                yield block()
                number, rows = number + 1, []
            rows.append(row)
    if rows:
        yield block()


class _Side:
    """One block of a pair, with what its vectors have been found to link to."""

    def __init__(self, row: dict, side: str):
        width = row["width"]
        self.reps, self.copies = (np.frombuffer(row[side + c], np.int64) for c in ("reps", "copies"))
        self.vectors = matrix(row[side + "vectors"], width)
        self.places = np.frombuffer(row[side + "places"], float).reshape(len(self.reps), -1)
        self.links = np.zeros(len(self.reps), np.int64)


def _join_blocks(a: _Side, b: _Side, same: bool, least: float, reach: float) -> list[tuple[np.ndarray, np.ndarray]]:
    """Count all links between two blocks and return links that connect the same vectors."""
    found: list[tuple[np.ndarray, np.ndarray]] = []

    def join(i: slice, j: slice) -> None:
        left, right = a.places[i], b.places[j]
        if (left.min(axis=0) > right.max(axis=0) + reach).any() or (right.min(axis=0) > left.max(axis=0) + reach).any():
            return
        if max(len(left), len(right)) > PRODUCT:
            if len(left) >= len(right):
                middle = i.start + len(left) // 2
                join(slice(i.start, middle), j), join(slice(middle, i.stop), j)
            else:
                middle = j.start + len(right) // 2
                join(i, slice(j.start, middle)), join(i, slice(middle, j.stop))
            return
        linked = a.vectors[i] @ b.vectors[j].T >= least
        if same:  # every pair is seen from either side
            linked &= a.reps[i][:, None] != b.reps[j]
        if not linked.any():
            return
        a.links[i] += linked @ b.copies[j]
        if not same:
            b.links[j] += a.copies[i] @ linked
        rows, columns = a.reps[i], b.reps[j]
        never = np.iinfo(np.int64).max
        roots, before = rows.copy(), None
        while before is None or (roots != before).any():
            before = roots
            across = np.minimum(columns, np.where(linked, roots[:, None], never).min(axis=0))
            roots = np.minimum(roots, np.where(linked, across, never).min(axis=1))
        found.extend([(rows[rows != roots], roots[rows != roots]), (columns[columns != across], across[columns != across])])

    join(slice(0, len(a.reps)), slice(0, len(b.reps)))
    return found


def vector_links(blocks: DataFrame, least_cosine: float) -> DataFrame:
    """Link counts and links of all vectors in ``blocks``: (rep, links, other), ``other`` null in counts."""
    reach = float(np.sqrt(2 - 2 * least_cosine)) + 1e-9

    def cell(place: Column) -> Column:
        return F.floor(place / reach)

    boxes = blocks.select("label", "width", "block", "low", "high")
    first = boxes.withColumn("cell", F.explode(F.sequence(cell(F.col("low")[0]) - 1, cell(F.col("high")[0]) + 1)))
    second = boxes.select("label", "width", *(F.col(c).alias(f"b_{c}") for c in ("block", "low", "high")))
    second = second.withColumn("cell", F.explode(F.sequence(cell(F.col("b_low")[0]), cell(F.col("b_high")[0]))))
    apart = F.exists(F.arrays_zip("low", "high", "b_low", "b_high"), lambda x: (x["low"] > x["b_high"] + reach) | (x["b_low"] > x["high"] + reach))
    pairs = first.join(second, ["label", "width", "cell"]).where(F.col("block") <= F.col("b_block")).where(~apart).select("block", "b_block").distinct()
    data = ["reps", "copies", "places", "vectors"]
    pairs = pairs.join(blocks.select("block", "width", *(F.col(c).alias(f"a_{c}") for c in data)), "block")
    pairs = pairs.join(blocks.select(F.col("block").alias("b_block"), *(F.col(c).alias(f"b_{c}") for c in data)), "b_block")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                a, b, same = _Side(row, "a_"), _Side(row, "b_"), row["block"] == row["b_block"]
                links = _join_blocks(a, b, same, least_cosine, reach)
                for reps, counts in [(a.reps, a.links), (b.reps, b.links)][: 1 if same else 2]:
                    columns = [pa.array(reps[counts > 0]), pa.array(counts[counts > 0]), pa.nulls(int((counts > 0).sum()), pa.int64())]
                    yield pa.RecordBatch.from_arrays(columns, ["rep", "links", "other"])
                for reps, others in links:
                    yield pa.RecordBatch.from_arrays([pa.array(reps), pa.array(np.zeros(len(reps), np.int64)), pa.array(others)], ["rep", "links", "other"])

    return pairs.mapInArrow(compare, "rep bigint, links bigint, other bigint")


def near_duplicate_vectors(
    vectors: DataFrame, least_cosine: float = 0.98, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label"
) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``least_cosine``: a row per vector with
    vec_id, n_links (other vectors linked directly), component_id (smallest vec_id reachable by links,
    itself included) and kept (whether it is that one).

    Equal vectors are joined once, however many there are. Vectors that are null, zero or empty or hold
    null or non-finite components, and those with a null label, link with nothing. Vectors of different
    width don't link. Ids must be whole numbers, each used once; other columns are left out.
    """
    source = vectors.select(
        F.col(id_column).cast("long").alias("vec_id"), F.col(label_column).cast("string").alias("label"), F.col(vector_column).cast("array<double>").alias("vector")
    )
    some = usable(F.col("vector")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.exists("vector", lambda x: x != 0)
    distinct = written(source.where(some).groupBy("label", "vector").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies")), "vectors")
    directions = principal_directions(distinct)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = np.diff(batch.column("vector").offsets.to_numpy())
            for width, data in _by_width(batch.column("vector")):
                rows = batch.filter(pa.array(widths == width))
                data = data / np.linalg.norm(data, axis=1, keepdims=True)
                arrays = [pa.array(list(data @ directions[width])), pa.array(list(data))]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("label"), pa.array(np.full(len(data), width, np.int32)), rows.column("rep"), rows.column("copies"), *arrays],
                    ["label", "width", "rep", "copies", "place", "vector"],
                )

    units = distinct.mapInArrow(placed, "label string, width int, rep bigint, copies bigint, place array<double>, vector array<double>")
    reach = float(np.sqrt(2 - 2 * least_cosine)) + 1e-9
    cells = F.transform("place", lambda x: F.floor(x / reach))
    blocks = written(units.orderBy("label", "width", cells, "rep").mapInArrow(_in_blocks, _BLOCK_FIELDS), "vectors")
    found = written(vector_links(blocks, least_cosine), "vectors")
    counts = found.where("other IS NULL").groupBy("rep").agg(F.sum("links").alias("links"))
    components = connected_components(found.where("other IS NOT NULL").select("rep", "other")).withColumnRenamed("node", "rep")
    groups = distinct.join(counts, "rep", "left").join(components, "rep", "left").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "rep").alias("component_id")
    )
    joined = source.join(groups, ["label", "vector"], "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))


def near_duplicate_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``embeddings`` within their labels, at a cosine of 0.98."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
