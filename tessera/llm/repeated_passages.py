"""Remove passages that occur more than once, anywhere in the corpus.

Every byte goes that lies in a string of a given length which also starts somewhere else. To find such
strings without comparing everything with everything:

1. Each window of that length names an anchor, the short string in it with the smallest hash. Equal
   windows name equal anchors, so only texts around anchors that occur again matter. All windows
   that hold an anchor make up its context.
2. Contexts that occur again as a whole are repeated throughout. Only contexts that share an anchor but
   differ somewhere, which are the ends of repeated passages, are looked at closely.
3. They are dealt to shards by anchor, and each shard's suffix array shows which windows start alike.
4. An anchor with more contexts than a shard holds is narrowed down by binary search: its range of
   windows is halved, and each half is known by the longer string that all its windows share. Whole
   equal halves are done, those that share nothing drop out, and what is left either fits a
   shard or is halved again.

Passages of a given number of words are found in the same way, in texts whose words are replaced by
hashes of equal size.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tessera.llm.inputs import read_table, written
from tessera.llm.suffix_arrays import sliding, suffix_order, window_hashes

#: Bytes of context in one shard; a task needs about 150 times as much memory at its peak.
SHARD_BYTES = 1 << 20
#: Texts whose anchors are gathered before they are passed on.
_TEXTS_AT_ONCE = 1000
#: A passage of more words than this counts as repeated, however few bytes it has.
PASSAGE_WORDS = 50
#: Bytes of the hash that stands for a word.
WORD_BYTES = 8
_MARKS = string.punctuation.encode()
_CONTEXT = "core bigint, whole bigint, key binary, anchor int, low int, high int"


def _digest(data: bytes) -> int:
    """A signed 64-bit hash."""
    return xxh3_64_intdigest(data) - (1 << 63)


def anchor_width(length: int, unit: int = 1) -> int:
    """Bytes of an anchor, in whole units (bytes, or hashes of words)."""
    return max(2, length // unit // 6) * unit


def _units(data: bytes, unit: int) -> np.ndarray:
    """Bytes, or the hashes of words that they hold, as numbers."""
    return np.frombuffer(data, np.uint8 if unit == 1 else "<u8")


def find_anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchors of all windows of ``length`` bytes or hashed words: places, hashes, and whether the text has more like it.

    In text that repeats itself closely, an anchor may stand at many places; so many are kept that
    each window still holds one.
    """
    width = anchor_width(length)
    reach = length - width + 1
    hashes = window_hashes(data, width)
    lowest = sliding(hashes, reach, np.minimum)
    edge = np.zeros(reach - 1, np.uint64)
    places = np.flatnonzero(hashes == sliding(np.concatenate([edge, lowest, edge]), reach, np.maximum))
    found = hashes[places]
    _, group, sizes = np.unique(found, return_inverse=True, return_counts=True)
    several = sizes[group] > 1
    if several.any():
        keep, last = np.ones(len(places), bool), {}
        order = np.flatnonzero(several)
        order = order[np.lexsort((places[order], found[order]))]
        at, kind = places[order].tolist(), group[order].tolist()
        for i, (place, k) in enumerate(zip(at, kind)):
            follows = i + 1 < len(at) and kind[i + 1] == k
            if k in last and follows and at[i + 1] <= last[k] + reach:
                keep[order[i]] = False
            else:
                last[k] = place
        places, found, several = places[keep], found[keep], several[keep]
    return places, found, several


def _hashed_words(text: bytes) -> bytes:
    """A hash for each word. Words are runs of anything but ASCII white space; punctuation around them doesn't count."""
    words = [w.strip(_MARKS) for w in text.split()]
    return np.fromiter(map(xxh3_64_intdigest, words), "<u8", len(words)).tobytes()


def _hash_texts(texts: pd.Series) -> pd.Series:
    return texts.map(_hashed_words)


def _contexts(length: int, hashed: bool):
    """Rows of all anchors' contexts. A range that several anchors of a text share is given once."""
    unit = WORD_BYTES if hashed else 1
    width = anchor_width(length, unit)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, _TEXTS_AT_ONCE) for b in batches for i in range(0, len(b), _TEXTS_AT_ONCE)):
            columns: list[list] = [[] for _ in range(7)]
            for key, text in zip(batch.column("key").to_pylist(), batch.column("text").to_pylist()):
                text = _hashed_words(text) if hashed else text
                if len(text) < length:
                    continue
                places, hashes, several = find_anchors(_units(text, unit), length // unit)
                places = places * unit
                lows = np.maximum(places + width - length, 0).tolist()
                highs = np.minimum(places, len(text) - length).tolist()
                seen = set()
                for row in zip(hashes.view(np.int64).tolist(), places.tolist(), lows, highs, several.tolist()):
                    core, place, low, high, more = row
                    if more:
                        if (core, low, high) in seen:
                            continue
                        seen.add((core, low, high))
                    for column, value in zip(columns, (core, _digest(text[low : high + length]), key, place, low, high, 1 + more)):
                        column.append(value)
            kinds = [pa.int64(), pa.int64(), pa.binary(), *[pa.int32()] * 4]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["core", "whole", "key", "anchor", "low", "high", "weight"])

    return find


def _search_shard(rows: list[dict], length: int, unit: int) -> Iterator[tuple[bytes, int, int]]:
    """Spans (key, start, end) of the wanted contexts that are made up of windows found elsewhere in the shard."""
    text = _units(b"".join(r["data"] for r in rows), unit)
    sizes = np.array([len(r["data"]) // unit for r in rows])
    begins = np.cumsum(sizes) - sizes
    counts = sizes - length // unit + 1
    numbers: dict[bytes, int] = {}
    first = np.array([(numbers.setdefault(r["key"], len(numbers)) << 32) + r["low"] // unit for r in rows])
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    starts, ids = np.repeat(begins, counts) + within, np.repeat(first, counts) + within
    _, ranks = suffix_order(text, length // unit)
    alike = ranks[starts]
    order = np.argsort(alike, kind="stable")
    groups = np.flatnonzero(np.append(True, np.diff(alike[order]) > 0))
    least, most = (np.repeat(f.reduceat(ids[order], groups), np.diff(np.append(groups, len(order)))) for f in (np.minimum, np.maximum))
    repeated = np.zeros(len(text) + 1, bool)
    repeated[starts[order[least != most]]] = True  # a window of the same text and place is no repeat
    for row, begin, count in zip(rows, begins.tolist(), counts.tolist()):
        if row["want"]:
            edges = np.flatnonzero(np.diff(np.concatenate([[0], repeated[begin : begin + count], [0]])))
            for low, high in edges.reshape(-1, 2).tolist():
                yield row["key"], row["low"] + low * unit, row["low"] + (high - 1) * unit + length


def _search(length: int, unit: int):
    """Fill shards with whole groups of contexts, which arrive in order of ``core``, and search each."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard: list[dict] = []
        group: list[dict] = []

        def spans(rows: list[dict]) -> pa.RecordBatch:
            found = list(_search_shard(rows, length, unit)) if rows else []
            kinds = pa.binary(), pa.int32(), pa.int32()
            return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], k) for i, k in enumerate(kinds)], ["key", "start", "end"])

        shard_size = group_size = 0
        for batch in batches:
            for row in batch.to_pylist():
                if group and row["core"] != group[0]["core"]:
                    shard, shard_size, group, group_size = shard + group, shard_size + group_size, [], 0
                if shard and shard_size + group_size + len(row["data"]) > SHARD_BYTES:
                    yield spans(shard)
                    shard, shard_size = [], 0
                group.append(row)
                group_size += len(row["data"])
        if shard_size + group_size > SHARD_BYTES:
            yield spans(shard)
            shard = []
        yield spans(shard + group)

    return search


def _halves(length: int, unit: int):
    """Split each context's range of windows in two. On the first split, an anchor that stands at several
    places of its context gives a range for each, so that equal windows are always split alike."""
    width = anchor_width(length, unit)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for row in batch.to_pylist():
                data, low = row["data"], row["low"]
                near, far, anchors = row["near"], row["far"], [row["anchor"]]
                if near is None:
                    near, far, anchors = 0, length - width, []
                    gram, at = data[row["anchor"] - low :][:width], -1
                    while (at := data.find(gram, at + 1)) >= 0:
                        if at % unit == 0:
                            anchors.append(low + at)
                middle = (near + far) // unit // 2 * unit
                for anchor in anchors:
                    for a, b in ((near, middle), (middle + unit, far)):  # windows that start a to b bytes before the anchor
                        first, last = max(low, anchor - b), min(row["high"], anchor - a)
                        if a <= b and first <= last:
                            part = data[first - low : last + length - low]
                            core = data[anchor - a - low : anchor - b + length - low]
                            out.append((_digest(core + bytes([b - a & 255])), _digest(part), row["key"], anchor, first, last, a, b, row["want"], part))
            kinds = [pa.int64(), pa.int64(), pa.binary(), *[pa.int32()] * 5, pa.bool_(), pa.binary()]
            names = ["core", "whole", "key", "anchor", "low", "high", "near", "far", "want", "data"]
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in out], k) for i, k in enumerate(kinds)], names)

    return split


def repeated_spans(texts: DataFrame, length: int = 400, shard_contexts: int | None = None, hashed: bool = False) -> DataFrame:
    """Spans (key, start, end) in bytes that cover all strings of ``length`` bytes found more than once.

    ``texts`` has a binary ``text`` and a binary ``key`` that is equal for equal texts only. Spans may
    overlap. ``shard_contexts`` is how many contexts of one anchor go to one shard. With ``hashed``,
    words are replaced by their hashes first, and lengths and spans are in bytes of these.
    """
    unit = WORD_BYTES if hashed else 1
    shard_contexts = shard_contexts or SHARD_BYTES // (2 * length)
    anchors = written(texts.mapInArrow(_contexts(length, hashed), f"{_CONTEXT}, weight int"), "passages")
    again = anchors.groupBy("core").agg(F.sum("weight").alias("n")).where("n > 1").select("core")
    shared = written(anchors.join(again, "core").drop("weight"), "passages")
    contexts = shared.groupBy("core", "whole").agg(F.count("*").alias("n"), F.min(F.struct("key", "anchor", "low", "high")).alias("one"))
    contexts = written(contexts, "passages")
    spans = [shared.join(contexts.where("n > 1").select("core", "whole"), ["core", "whole"])]

    ends = contexts.groupBy("core").agg(F.min("n").alias("least"), F.count("*").alias("members")).where("least = 1").drop("least")
    ends = contexts.join(ends, "core").select("one.key", F.struct("core", "whole", "one.*", (F.col("n") == 1).alias("want"), "members").alias("end"))
    ends = ends.groupBy("key").agg(F.collect_list("end").alias("ends"))  # as many as one text has
    cut = F.transform("ends", lambda e: e.withField("data", F.call_function("substring", F.col("text"), e["low"] + 1, e["high"] - e["low"] + length)))
    texts = texts.groupBy("key").agg(F.first("text").alias("text")).join(ends, "key")
    texts = texts.withColumn("text", F.pandas_udf(_hash_texts, "binary")("text")) if hashed else texts
    live = written(texts.select(F.explode(cut).alias("end")).select("end.*"), "passages")
    live = live.withColumns({c: F.lit(None).cast("int") for c in ("near", "far")})

    schema = f"{_CONTEXT}, near int, far int, want boolean, data binary"
    searched = []
    while True:
        fits = live.where(F.col("members") <= shard_contexts).select("core", "key", "low", "want", "data")
        searched.append(written(fits.repartition("core").sortWithinPartitions("core").mapInArrow(_search(length, unit), "key binary, start int, end int"), "passages"))
        large = live.where(F.col("members") > shard_contexts).drop("members")
        if large.isEmpty():
            break
        halves = written(large.mapInArrow(_halves(length, unit), schema).dropDuplicates(["core", "key", "low", "high"]), "passages")
        place = F.struct("key", "low")
        same = halves.groupBy("core", "whole").agg(F.count("*").alias("n"), F.min(place).alias("one"))
        halves = halves.join(same, ["core", "whole"])
        spans.append(halves.where("n > 1 AND want").select(*shared.columns))
        left = halves.where(place == F.col("one")).withColumn("want", F.col("want") & (F.col("n") == 1)).drop("n", "one")
        sizes = left.groupBy("core").agg(F.count("*").alias("members"), F.max("want").alias("open")).where("open").drop("open")
        live = written(left.join(sizes, "core"), "passages")
    whole = reduce(DataFrame.unionByName, spans).select("key", F.col("low").alias("start"), (F.col("high") + length).alias("end"))
    return reduce(DataFrame.unionByName, searched, whole)


def _in_bytes(text: bytes, spans: list[dict]) -> Iterator[tuple[int, int]]:
    """Spans (start, end) in bytes of ``text``. Those in hashed words cover the words that they hold as a whole."""
    places = [m.span() for m in re.finditer(rb"\S+", text)] if any(s["hashed"] for s in spans) else []
    for s in spans:
        if s["hashed"]:
            yield places[s["start"] // WORD_BYTES][0], places[s["end"] // WORD_BYTES - 1][1]
        else:
            yield s["start"], s["end"]


def _without_spans(texts: pd.Series, spans: pd.Series, whole_characters: pd.Series) -> pd.DataFrame:
    """What is left of each text without its spans. With ``whole_characters``, a UTF-8 character that a
    span covers in part stays."""
    rows = []
    for text, found, whole in zip(texts, spans, whole_characters):
        kept, removed, count, at = [], 0, 0, 0
        merged: list[list[int]] = []
        for start, end in sorted(_in_bytes(text, found if found is not None else [])):
            if merged and start <= merged[-1][1]:
                merged[-1][1] = max(end, merged[-1][1])
            else:
                merged.append([start, end])
        for start, end in merged:
            while whole and start < end and text[start] & 0xC0 == 0x80:
                start += 1
            while whole and start < end < len(text) and text[end] & 0xC0 == 0x80:
                end -= 1
            kept.append(text[at:start])
            removed, count, at = removed + end - start, count + (end > start), end
        rows.append((b"".join([*kept, text[at:]]), removed, count))
    return pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])


def with_repeated_passages(
    docs: DataFrame, length: int = 400, text_column: str = "text", shard_contexts: int | None = None, words: int | None = None, column: str = "passages"
) -> DataFrame:
    """Every document with ``passages`` (or another ``column``): where strings of ``length`` bytes stand that also start elsewhere; null if none do.

    With ``words``, runs of so many words that also start elsewhere are listed as well, however few bytes
    they have, and marked as ``hashed``. ``without_passages`` takes either kind or both out of a text.
    """
    text = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    key = F.unhex(F.md5(text))
    texts = docs.select(key.alias("key"), text.alias("text"))
    spans = repeated_spans(texts, length, shard_contexts).withColumn("hashed", F.lit(False))
    if words:
        runs = repeated_spans(texts, words * WORD_BYTES, shard_contexts, hashed=True)
        spans = spans.unionByName(runs.withColumn("hashed", F.lit(True)))
    spans = written(spans.distinct().groupBy("key").agg(F.collect_list(F.struct("start", "end", "hashed")).alias("spans")), "passages")
    spans = spans.select(F.col("key").alias("__key"), F.col("spans").alias("__spans"))
    joined = docs.withColumn("__text_key", key).join(spans, F.col("__text_key") == F.col("__key"), "left")
    return joined.select(*(c for c in docs.columns if c != column), F.col("__spans").alias(column))


def without_passages(text: Column, passages: Column, whole_characters: bool = True) -> Column:
    """What is kept of a text without its passages as bytes, n_removed and n_spans. Null texts count as empty."""
    without_spans = F.pandas_udf(_without_spans, "struct<kept:binary,n_removed:bigint,n_spans:bigint>")
    return without_spans(F.coalesce(text, F.lit("")).cast("binary"), passages, F.lit(whole_characters))


def remove_repeated_passages(
    docs: DataFrame, length: int = 400, whole_characters: bool = True, text_column: str = "text", shard_contexts: int | None = None, words: int | None = None
) -> DataFrame:
    """Every document with ``cut``: what is kept of its text as bytes, n_removed and n_spans.

    Each byte covered by a string of ``length`` bytes that also starts elsewhere is removed, in all
    places where it occurs; strings are judged on the input, overlaps count, and matches never cross
    documents. Repeated rows are copies of each other, so they lose everything from ``length`` bytes
    on. Null texts count as empty; other columns are kept, but for one named ``cut``.

    With ``words``, each run of so many words that also starts elsewhere is removed as well, however
    few bytes it has. White space and punctuation between the words may differ.
    """
    found = with_repeated_passages(docs, length, text_column, shard_contexts, words, column="__passages")
    cut = without_passages(F.col(text_column), F.col("__passages"), whole_characters)
    return found.withColumn("cut", cut).select(*(c for c in docs.columns if c != "cut"), "cut")


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` without passages that occur again.

    The counts and the hash tell of strings of 400 bytes or more alone. ``text`` is what is left to read: runs of
    over 50 words that occur again are taken out of it too, however short, and no character is cut in two.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = with_repeated_passages(docs, words=PASSAGE_WORDS + 1)
    strings = F.filter("passages", lambda p: ~p["hashed"])
    cut = found.withColumns({
        "cut": without_passages(F.col("text"), strings, whole_characters=False), "readable": without_passages(F.col("text"), F.col("passages")),
    })
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    left = F.make_valid_utf8(F.col("readable.kept").cast("string")).alias("text")
    return cut.select("doc_id", size.alias("n_bytes"), "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256"), left)
