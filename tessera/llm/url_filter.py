"""Allow or block URLs by a list of hosts and path prefixes.

A URL has few possible list entries: its host and parent domains, each with the beginnings of its
path. A blocked Bloom filter of the whole list, small enough for every task, passes those that may be
listed; only they are joined to the list itself, which removes the filter's false hits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.inputs import read_table

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: The rules of the page crawl: host, path and verdict.
CRAWL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


class BlockedBloom:
    """A Bloom filter whose bits for one key lie in one block of 512, so a look-up touches one cache line."""

    BITS_PER_KEY = 12
    BITS_SET = 6
    #: 256 MB at most; a longer list only lets more false hits through to the join.
    MAX_BLOCKS = 1 << 22

    def __init__(self, words: np.ndarray):
        self.words = words

    @staticmethod
    def _places(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
        """For each hash, the words and the bits in them that stand for it."""
        mixed = hashes.astype(np.int64).view(np.uint64)
        block = (mixed >> np.uint64(40)) % np.uint64(blocks)
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15)
        at = np.stack([(mixed >> np.uint64(9 * i)) & np.uint64(511) for i in range(BlockedBloom.BITS_SET)], axis=1)
        return (block[:, None] * np.uint64(8) + (at >> np.uint64(6))).astype(np.int64), np.uint64(1) << (at & np.uint64(63))

    @classmethod
    def build(cls, hashes: DataFrame) -> BlockedBloom:
        """Build the filter from a column of 64-bit hashes; tasks set bits, the driver gets the filter only."""
        blocks = min(cls.MAX_BLOCKS, max(1, -(-hashes.count() * cls.BITS_PER_KEY // 512)))

        def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                words, masks = BlockedBloom._places(batch.column(0).to_numpy(), blocks)
                yield pa.RecordBatch.from_arrays([pa.array(words.ravel()), pa.array(masks.ravel().view(np.int64))], ["word", "mask"])

        filled = np.zeros(blocks * 8, np.int64)
        for part in hashes.mapInArrow(bits, "word bigint, mask bigint").groupBy("word").agg(F.bit_or("mask").alias("mask")).toLocalIterator():
            filled[part["word"]] = part["mask"]
        return cls(filled.view(np.uint64))

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        words, masks = self._places(hashes, len(self.words) // 8)
        return ((self.words[words] & masks) == masks).all(axis=1)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty if it is null or has no ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), "^[^?#]*", 0)
    return F.translate(host, _UPPER, _LOWER), path


def judge_urls(pages: DataFrame, rules: DataFrame, url_column: str = "url", otherwise: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to every page; columns of ``pages`` with these names are replaced.

    ``rules`` has host, path and verdict. A rule fits its host and all subdomains if the page's path
    starts with the rule's path. The longest fitting rule decides, the one with the longer host if
    two are equally long; ``rule`` is its host and path. Pages that no rule fits get ``otherwise`` and
    a null rule. A rule listed with both verdicts blocks. Rules with nulls are left out. Repeated
    pages are returned as often as they occur.
    """
    listed = rules.where("host IS NOT NULL AND path IS NOT NULL AND verdict IS NOT NULL")
    listed = listed.select(F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"), F.length("path").alias("path_length"), "verdict")
    listed = listed.groupBy("rule", "host_length", "path_length").agg(F.max("verdict").alias("verdict"))
    lengths = sorted(r[0] for r in listed.select("path_length").distinct().collect())
    bloom = pages.sparkSession.sparkContext.broadcast(BlockedBloom.build(listed.select(F.xxhash64("rule"))).words)

    @F.pandas_udf("boolean")
    def may_be_listed(hashes: pd.Series) -> pd.Series:
        return pd.Series(BlockedBloom(bloom.value).may_hold(hashes.to_numpy()))

    host, path = host_and_path(F.col(url_column))
    judged = pages.withColumns({"host": host, "path": path})
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    begins = F.filter(F.array(*(F.lit(n) for n in lengths)).cast("array<int>"), lambda n: n <= F.length("path"))
    keys = judged.select("host", "path").distinct().select("host", "path", F.explode(domains).alias("domain"))
    keys = keys.select("host", "path", "domain", F.explode(begins).alias("path_length"))
    keys = keys.select("host", "path", F.length("domain").alias("host_length"), "path_length", F.expr("concat(domain, substring(path, 1, path_length))").alias("rule"))
    fits = keys.where(may_be_listed(F.xxhash64("rule"))).join(listed, ["rule", "host_length", "path_length"])
    order = F.struct(F.col("host_length") + F.col("path_length"), "host_length")
    best = fits.groupBy("host", "path").agg(F.max_by(F.struct("rule", "verdict"), order).alias("best"))
    judged = judged.drop("rule", "verdict", "best").join(best, ["host", "path"], "left")
    columns = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict", "best")]
    return judged.select(*columns, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))


def judge_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crawl's verdict on all ``pages``."""
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), rules).drop("url")
