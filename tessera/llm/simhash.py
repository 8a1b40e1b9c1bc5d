"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in few bits are found by a general pigeonhole: the 64 bits are dealt to
parts, each part gets its own threshold, and the thresholds are chosen so that two close
fingerprints must be within the threshold in some part. Correlated bits go to the same part, and
the thresholds go where they are expected to bring up the fewest candidates. Fingerprints that
share a part with no other are done; the rest are verified exactly.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tessera.llm.components import connected_components
from tessera.llm.inputs import read_table, written

BITS = 64
SEED = 42
_HASHES_AT_ONCE = 1 << 16
#: Parts are chosen for so many fingerprints at least. Short parts are cheaper for a few, but in them the
#: share of fingerprints that meet by chance rises with the corpus.
PLANNED_ROWS = 1 << 26


def fingerprint(text: bytes, words_per_shingle: int = 3) -> int:
    """SimHash of a text: a bit is set if over half of the shingles' hashes have it set.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A text with fewer
    words than a shingle has one shingle; a text without words gets zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(len(words), words_per_shingle)))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), _HASHES_AT_ONCE):
        some = hashes[i : i + _HASHES_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words_per_shingle: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, bits): the fingerprint of every text as a signed 64-bit number; null texts are empty."""
    source = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text"))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, words_per_shingle) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "bits"])

    return source.mapInArrow(compute, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, bits bigint")


class Part(NamedTuple):
    """Some of the bits, and how many of them may differ in a candidate pair."""

    bits: tuple[int, ...]
    threshold: int


def bit_statistics(values: DataFrame) -> np.ndarray:
    """How often each two bits are set together, over all rows of ``values`` (a column ``bits``), as shares."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        together, rows = np.zeros((BITS, BITS)), 0
        for batch in batches:
            bits = np.unpackbits(batch.column(0).to_numpy().astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            bits = bits.astype(np.float32)
            together += bits.T @ bits
            rows += len(bits)
        cells = np.append(together.ravel(), rows).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells))), pa.array(cells)], ["cell", "n"])

    sums = values.select("bits").mapInArrow(count, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n")).collect()
    cells = np.zeros(BITS * BITS + 1)
    for cell, n in sums:
        cells[cell] = n
    return cells[:-1].reshape(BITS, BITS) / max(1, cells[-1])


def _correlations(together: np.ndarray) -> np.ndarray:
    p = together.diagonal()
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-12))
    return np.abs(together - np.outer(p, p)) / np.outer(spread, spread)


def group_bits(together: np.ndarray, parts: int) -> list[tuple[int, ...]]:
    """Deal the bits to parts of equal size, each bit to the part it is most correlated with."""
    linked, left, groups = _correlations(together), set(range(BITS)), []
    for size in (BITS // parts + (i < BITS % parts) for i in range(parts)):
        rest = sorted(left)
        group = [max(rest, key=lambda b: linked[b, rest].sum())]
        left.discard(group[0])
        while len(group) < size:
            group.append(max(sorted(left), key=lambda b: linked[b, group].sum()))
            left.discard(group[-1])
        groups.append(tuple(group))
    return groups


def chance_within(together: np.ndarray, bits: Sequence[int], threshold: int) -> float:
    """Chance that two fingerprints differ in at most ``threshold`` of ``bits``.

    The bits are read as a chain in which each depends on the one before it.
    """
    p = np.clip(together.diagonal(), 1e-9, 1 - 1e-9)
    one = np.array([1 - p[bits[0]], p[bits[0]]])
    state = np.zeros((threshold + 2, 2, 2))  # differences so far, and the last bit of either one
    for x in (0, 1):
        for y in (0, 1):
            state[min(x ^ y, threshold + 1), x, y] += one[x] * one[y]
    for a, b in zip(bits, bits[1:]):
        both = np.clip(together[a, b], 0, min(p[a], p[b]))
        step = np.array([[1 - p[a] - p[b] + both, p[b] - both], [p[a] - both, both]])
        step = np.clip(step, 0, 1) / np.array([[1 - p[a]], [p[a]]])
        after = np.zeros_like(state)
        for x in (0, 1):
            for y in (0, 1):
                moved = np.einsum("dij,i,j->d", state, step[:, x], step[:, y])
                if x == y:
                    after[:, x, y] += moved
                else:
                    after[1:, x, y] += moved[:-1]
                    after[-1, x, y] += moved[-1]
        state = after
    return float(state[: threshold + 1].sum())


def plan_parts(together: np.ndarray, rows: int, max_distance: int) -> list[Part]:
    """Choose parts and thresholds for the least expected work.

    Two fingerprints within d bits are within t_i in some of m parts whenever the t_i sum to
    d - m + 1 (a threshold of -1 leaves a part out). For each m, dynamic programming over the parts
    splits that sum; a part costs the keys it looks up and the candidates it is expected to find.
    """
    best: tuple[float, list[Part]] = (float("inf"), [])
    for m in range(2, max_distance + 3):
        table: dict[int, tuple[float, list[Part]]] = {0: (0.0, [])}
        for bits in group_bits(together, m):
            costs = {-1: 0.0}
            for t in range(min(max_distance, 2) + 1):
                keys = sum(len(list(combinations(range(len(bits)), k))) for k in range(t + 1))
                costs[t] = keys + (BITS + 1) * min(1.0, rows * chance_within(together, bits, t))
            grown: dict[int, tuple[float, list[Part]]] = {}
            for spent, (cost, parts) in table.items():
                for t, more in costs.items():
                    if cost + more < grown.get(spent + t, (float("inf"),))[0]:
                        grown[spent + t] = (cost + more, [*parts, Part(bits, t)])
            table = grown
        if max_distance - m + 1 in table:
            best = min(best, table[max_distance - m + 1], key=lambda x: x[0])
    return [part for part in best[1] if part.threshold >= 0]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _flipped(value: Column, bits: Sequence[int], least: int, most: int) -> Column:
    """All values that differ from ``value`` in ``least`` to ``most`` of ``bits``, as an array."""
    masks = [_signed(sum(1 << b for b in chosen)) for n in range(least, most + 1) for chosen in combinations(bits, n)]
    return F.transform(F.array(*(F.lit(m).cast("long") for m in masks)), lambda mask: value.bitwiseXOR(mask))


def _candidates(values: DataFrame, parts: list[Part]) -> DataFrame:
    """Rows of ``values`` that are within the threshold of another row in some part.

    Spark takes an exploded table for as small as the one it comes from and would send the keys, of which
    there are far more than rows, to every task through the driver. The hint keeps the join shuffled.
    """
    found = None
    for part in parts:
        own = F.col("bits").bitwiseAND(F.lit(_signed(sum(1 << b for b in part.bits))).cast("long"))
        keys = values.select("bits", "rep", F.explode(_flipped(own, part.bits, 0, part.threshold)).alias("key"))
        shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
        some = keys.join(shared.hint("merge"), "key").select("bits", "rep")
        found = some if found is None else found.unionByName(some)
    return found.distinct()


def fingerprint_links(values: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links (u, v) that connect exactly the rows whose ``bits`` differ in at most ``max_distance`` places.

    ``values`` holds each fingerprint once, with a number ``rep`` that stands for it. Two candidates
    within d bits meet in a value at most d/2 bits from one and the rest from the other, so all
    that meet in a value hang on one of them: a dense group costs in proportion to its size,
    never a row for each pair.
    """
    parts = plan_parts(bit_statistics(values), max(values.count(), PLANNED_ROWS), max_distance)
    candidates = written(_candidates(values, parts), "simhash")
    near, far = max_distance // 2, (max_distance + 1) // 2
    bits = range(BITS)
    met = candidates.select("rep", F.explode(_flipped(F.col("bits"), bits, 0, near)).alias("at"), F.lit(True).alias("near"))
    if far > near:
        more = F.explode(_flipped(F.col("bits"), bits, far, far)).alias("at")
        met = met.unionByName(candidates.select("rep", more, F.lit(False).alias("near")))
    hub = F.min(F.when(F.col("near"), F.col("rep"))).alias("hub")
    hubs = met.groupBy("at").agg(hub, F.count("*").alias("n")).where("n > 1 AND hub IS NOT NULL").select("at", "hub")
    return met.join(hubs.hint("merge"), "at").where("rep <> hub").select(F.col("rep").alias("u"), F.col("hub").alias("v"))


def near_duplicate_groups(
    docs: DataFrame, words_per_shingle: int = 3, max_distance: int = 2, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(doc_id, fingerprint, component_id): the near-duplicate group of every document.

    Fingerprints link at ``max_distance`` or fewer differing bits; ``component_id`` is the smallest
    doc_id reachable by links, the document's own included. Texts without words have fingerprint
    zero and link like any other. Ids must be whole numbers; a row without one takes part in
    nothing but gets its group. Repeated rows are returned as often as they occur, other columns
    are left out, and an empty table gives no rows.
    """
    marked = written(fingerprints(docs, words_per_shingle, id_column, text_column), "simhash")
    values = written(marked.groupBy("bits").agg(F.min("doc_id").cast("long").alias("rep")).where("rep IS NOT NULL"), "simhash")
    components = connected_components(fingerprint_links(values, max_distance))
    groups = values.join(components.hint("merge"), values["rep"] == components["node"], "left").select("bits", F.coalesce("component", "rep").alias("component_id"))
    return marked.join(groups.hint("merge"), "bits", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_duplicate_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``: three-word shingles, at most two differing bits."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
