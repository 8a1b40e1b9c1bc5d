"""Exact nearest neighbours by inner product, for a set of queries against all vectors.

Queries and vectors are packed into blocks, and every pair of blocks is one matrix product. Each
product passes on only the best few of its vectors for each query; those lists are merged in a tree.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.inputs import read_table, written
from tessera.llm.vectors import matrix, usable

#: Queries and vectors in one product.
QUERY_BLOCK, VECTOR_BLOCK = 512, 4096
#: Lists merged in one step.
FAN_IN = 64
#: Below every score: a query is no result of its own.
_NO_RESULT = -(1 << 62)
_BLOCKS = "width int, ids binary, vectors binary"


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """Pack rows (id, vector) into blocks of up to ``size`` vectors of equal width, in order of id."""

    def block(width: int, ids: list[int], vectors: list[np.ndarray]) -> pa.RecordBatch:
        order = np.argsort(np.array(ids, np.int64), kind="stable")
        data = np.array(ids, np.int64)[order].tobytes(), np.array(vectors, np.float64)[order].tobytes()
        return pa.RecordBatch.from_arrays([pa.array([width], pa.int32()), *(pa.array([x], pa.binary()) for x in data)], ["width", "ids", "vectors"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_blocks: dict[int, tuple[list, list]] = defaultdict(lambda: ([], []))
        for batch in batches:
            column = batch.column("vector")
            flat, ends = column.flatten().to_numpy(zero_copy_only=False), column.offsets.to_numpy() - column.offsets[0].as_py()
            for i, number in enumerate(batch.column("id").to_pylist()):
                ids, vectors = open_blocks[width := int(ends[i + 1] - ends[i])]
                ids.append(number)
                vectors.append(flat[ends[i] : ends[i + 1]])
                if len(ids) == size:
                    yield block(width, *open_blocks.pop(width))
        for width, (ids, vectors) in open_blocks.items():
            yield block(width, ids, vectors)

    return rows.mapInArrow(pack, _BLOCKS)


def _best_places(queries: np.ndarray, vectors: np.ndarray, own: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each query's ``n`` best vectors and their scores, ties to the earlier one. Those marked in ``own`` score _NO_RESULT."""
    if np.abs(queries).max() * np.abs(vectors).max() * vectors.shape[1] * VECTOR_BLOCK < -_NO_RESULT:
        # Floating point holds these sums exactly, and one number can order by score, then by place.
        keys = (queries @ vectors.T).astype(np.int64) * VECTOR_BLOCK + (VECTOR_BLOCK - 1 - np.arange(len(vectors)))
        keys[own] = _NO_RESULT
        best = np.argpartition(-keys, n - 1, axis=1)[:, :n]
        keys = np.take_along_axis(keys, best, axis=1)
        return best, np.where(keys > _NO_RESULT, keys // VECTOR_BLOCK, _NO_RESULT)
    scores = queries.astype(np.int64) @ vectors.astype(np.int64).T
    scores[own] = _NO_RESULT
    best = np.argsort(-scores, axis=1, kind="stable")[:, :n]
    return best, np.take_along_axis(scores, best, axis=1)


def _best_of_block(k: int):
    """Multiply two blocks and keep each query's ``k`` best vectors, ties to the smaller id."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                queries, ids = np.frombuffer(row["query_ids"], np.int64), np.frombuffer(row["ids"], np.int64)
                left, right = (matrix(row[c], row["width"]) for c in ("queries", "vectors"))
                n = min(k, len(ids))
                best, scores = _best_places(left, right, queries[:, None] == ids, n)
                real = scores > _NO_RESULT
                columns = np.repeat(queries, n)[real.ravel()], -scores[real], ids[best][real]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "loss", "id"])

    return search


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256.0, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` best other rows for every query row: (query_id, rank from 1, id, score).

    Components are multiplied by ``scale`` and rounded down; the score is the inner product, a whole
    number, and ties go to the smaller id. A query has fewer results if there are fewer other rows.
    Scores are exact as long as they stay within 2^62. Vectors that are null or empty or hold null, NaN or infinite components take no part, as queries
    or as results, nor do rows without an id; vectors are only compared with others of their width.
    """
    whole = F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = vectors.where(usable(F.col(vector_column)) & F.col(id_column).isNotNull())
    rows = rows.select(F.col(id_column).cast("long").alias("id"), whole.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
    shards = written(_blocks(rows.select("id", "vector"), VECTOR_BLOCK), "search")
    queries = written(_blocks(rows.where("is_query").select("id", "vector"), QUERY_BLOCK), "search")
    queries = queries.select(F.col("width").alias("query_width"), F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))
    pairs = queries.crossJoin(shards).where("width = query_width").drop("query_width")
    lists, parts = pairs.mapInArrow(_best_of_block(k), "query_id bigint, loss bigint, id bigint"), shards.count()
    best = lists.select("query_id", F.pmod(F.xxhash64("id"), F.lit(max(1, parts))).alias("part"), F.array(F.struct("loss", "id")).alias("best"))
    while True:
        parts = -(-parts // FAN_IN)
        merged = F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k).alias("best")
        best = best.groupBy("query_id", F.floor(F.col("part") / FAN_IN).alias("part")).agg(merged)
        if parts <= 1:
            break
    found = best.select("query_id", F.posexplode("best").alias("place", "hit"))
    return found.select("query_id", (F.col("place") + 1).alias("rank"), F.col("hit.id").alias("id"), (-F.col("hit.loss")).alias("score"))


def nearest_vectors_job(spark: SparkSession, data_dir: str, every: int = 50) -> DataFrame:
    """The five nearest ``embeddings`` of each one whose id is divisible by ``every``."""
    found = top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % every == 0)
    return found.withColumnRenamed("id", "vec_id")
