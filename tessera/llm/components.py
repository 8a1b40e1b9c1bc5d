"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.inputs import written

#: Nodes that a task keeps in memory while it thins out its links.
NODES_PER_FOREST = 500_000
_LINKS = "u bigint, v bigint"


class Forest:
    """Union-find over whole numbers; every root is the smallest number of its tree."""

    def __init__(self):
        self.parent: dict[int, int] = {}

    def find(self, x: int) -> int:
        root = x
        while (up := self.parent.get(root, root)) != root:
            root = up
        while x != root:
            self.parent[x], x = root, self.parent.get(x, x)
        return root

    def link(self, a: int, b: int) -> None:
        a, b = self.find(a), self.find(b)
        self.parent[max(a, b)] = self.parent[min(a, b)] = min(a, b)

    def links(self) -> list[tuple[int, int]]:
        """Every member that isn't a root, with its root."""
        return [(x, root) for x in list(self.parent) if (root := self.find(x)) != x]


def _thin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of a partition by fewer that connect the same nodes."""
    forest = Forest()

    def flush() -> pa.RecordBatch:
        links = forest.links()
        return pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["u", "v"])

    for batch in batches:
        for u, v in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            forest.link(u, v)
        if len(forest.parent) > NODES_PER_FOREST:
            yield flush()
            forest = Forest()
    yield flush()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: (node, component).

    ``links`` has two columns of whole numbers; a link counts both ways, and repeated links and
    links of a node to itself are harmless. Nodes without links don't appear. Each round hangs all
    larger neighbours of a node on its smallest neighbour, then all smaller ones, until nothing
    changes; the number of rounds grows with the logarithm of the longest path. A node with very
    many links costs no more than the same number of nodes with few: minima are taken before the
    shuffle, and the joins can be split. No join passes its nodes through Spark's driver.
    """
    a, b = (F.col(f"`{c}`").cast("long") for c in links.columns[:2])
    stars = written(links.select(a.alias("u"), b.alias("v")).where("u <> v").mapInArrow(_thin, _LINKS).distinct(), "components")
    state = F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
    before = None
    while (now := tuple(stars.agg(*state).first())) != before and now[0]:
        before = now
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.where("v > u").join(least.hint("merge"), "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least.hint("merge"), "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = written(smaller.unionByName(least.withColumnRenamed("m", "v")).distinct(), "components")
    roots = stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return stars.toDF("node", "component").unionByName(roots)
