"""Pack tokenized documents into sequences of fixed length.

Every partition packs its own pieces by best fit, largest first. Nearly full sequences are done.
The others go on as items of their own: they are dealt to fewer partitions and packed again, round
after round, until one partition holds them or another round would no longer save sequences.
Only lengths and places move between tasks, never tokens.
"""

from __future__ import annotations

import json
import zlib
from array import array
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.byte_bpe import SPLIT_PATTERN
from tessera.llm.inputs import read_table, tokenizer_file, written

#: Underfull sequences that one task packs in the later rounds.
ITEMS_PER_TASK = 200_000
#: A sequence with no more free tokens than one in so many counts as full.
NEARLY_FULL = 128


class DocumentTokens:
    """Token ids of whole texts by a byte-level tokenizer file.

    The file's vocabulary is loaded into a faster encoder that gives the same ids. It fails on texts with
    very long runs of white space, which the file's own library encodes instead. Special tokens that
    are spelled out in a text get their own ids, as that library has it.
    """

    def __init__(self, definition: str):
        self.definition = definition

    @classmethod
    def from_file(cls, path: str) -> DocumentTokens:
        with open(path, encoding="utf-8") as f:
            return cls(f.read())

    def __getstate__(self):
        return {"definition": self.definition}

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        tokenizer = json.loads(self.definition)
        special = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
        # The file writes bytes as characters: printable ones as themselves, the others from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
        ranks = {bytes(byte[c] for c in token): i for token, i in tokenizer["model"]["vocab"].items() if token not in special}
        return tiktoken.Encoding("file", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    @cached_property
    def _library(self) -> tokenizers.Tokenizer:
        return tokenizers.Tokenizer.from_str(self.definition)

    def packed(self, text: str) -> bytes:
        """Ids as unsigned 32-bit integers, little-endian."""
        try:
            ids = self._encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # its pattern ran out of stack
            ids = np.array(self._library.encode(text, add_special_tokens=False).ids)
        return ids.astype("<u4").tobytes()


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Best fit, largest first: the items ordered by bin, and how many each bin holds.

    A bit per amount of free space tells which bins are open, so the tightest one that fits is the
    lowest set bit from the item's size on.
    """
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    bins: list[list[int]] = []
    free = 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        if fits := free >> size:
            room = size + (fits & -fits).bit_length() - 1
            at = open_bins[room].pop()
            if not open_bins[room]:
                free ^= 1 << room
            bins[at].append(item)
        else:
            room, at = capacity, len(bins)
            bins.append([item])
        if left := room - size:
            open_bins[left].append(at)
            free |= 1 << left
    order = np.fromiter((i for b in bins for i in b), np.int64, len(sizes))
    return order, np.fromiter(map(len, bins), np.int64, len(bins))


def _pack(items: pa.Table, capacity: int) -> pa.Table:
    """Merge items (``size``, ``members``) into sequences of the same form, with each member's offset."""
    order, counts = best_fit(items.column("size").to_numpy(), capacity)
    members = items.column("members").combine_chunks().take(pa.array(order))
    held = np.concatenate([[0], np.cumsum(pc.list_value_length(members).to_numpy())])
    ends = np.concatenate([[0], np.cumsum(counts)])
    rows = members.flatten()
    lengths = rows.field("length").to_numpy()
    before = np.concatenate([[0], np.cumsum(lengths)])
    starts = held[ends]
    offsets = before[:-1] - np.repeat(before[starts[:-1]], np.diff(starts))
    names = [f.name for f in rows.type]
    rows = pa.StructArray.from_arrays([pa.array(offsets) if n == "offset" else rows.field(n) for n in names], names)
    sizes = before[starts[1:]] - before[starts[:-1]]
    return pa.table({"size": pa.array(sizes), "members": pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), rows)})


def _members(docs: pa.RecordBatch, tokens: DocumentTokens, capacity: int, end_id: int) -> pa.Table:
    """The pieces of documents, each as an item. Only documents above ``capacity`` are cut, and
    only their first piece is shorter than the rest."""
    end, index, piece, start, length, digest = array("I", [end_id]).tobytes(), *([] for _ in range(5))
    for i, text in enumerate(docs.column("text").to_pylist()):
        ids = tokens.packed(text) + end
        total = len(ids) // 4
        cuts = [0, *range(total % capacity or capacity, total + 1, capacity)] if total > capacity else [0, total]
        for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
            for column, value in zip((index, piece, start, length, digest), (i, k, a, b - a, zlib.crc32(ids[4 * a : 4 * b]))):
                column.append(value)
    rows = pa.StructArray.from_arrays(
        [docs.column("doc_id").take(pa.array(index, pa.int64())), pa.array(piece, pa.int32()), *(pa.array(c, pa.int64()) for c in (start, length, digest, [0] * len(index)))],
        ["doc_id", "piece", "start", "length", "ids_crc32", "offset"],
    )
    return pa.table({"size": pa.array(length, pa.int64()), "members": pa.ListArray.from_arrays(pa.array(np.arange(len(index) + 1, dtype=np.int32)), rows)})


def pack_documents(
    docs: DataFrame, tokens: DocumentTokens, capacity: int = 1024, end_id: int = 2, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Place all documents in as few sequences of at most ``capacity`` tokens as best fit finds.

    A document is its tokens and then ``end_id``; a null or empty text is ``end_id`` alone. Returns
    a row per piece: doc_id, piece, start (tokens of its document before it), length, ids_crc32,
    sequence_id and offset in the sequence. Repeated rows are packed as often as they occur; other
    columns are left out. An empty table gives no rows.
    """
    source = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    fields = f"doc_id:{kind},piece:int,start:bigint,length:bigint,ids_crc32:bigint,offset:bigint"
    schema = f"size bigint, members array<struct<{fields}>>"

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if items := [_members(batch, tokens, capacity, end_id) for batch in batches]:
            yield from _pack(pa.concat_tables(items), capacity).to_batches(10_000)

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if items := list(batches):
            yield from _pack(pa.Table.from_batches(items), capacity).to_batches(10_000)

    full = F.col("size") >= capacity - capacity // NEARLY_FULL
    packed = written(source.mapInArrow(first, schema), "packing")
    done, left = packed.where(full), packed.where(~full)
    count = left.count()
    while count > 1:
        tasks = -(-count // ITEMS_PER_TASK)
        packed = written(left.repartition(tasks).mapInArrow(again, schema), "packing")
        after = packed.count()
        if tasks == 1:
            left = packed
            break
        if after > 0.99 * count:  # no task has two sequences left that fit together, so only those up to half full can still merge
            full = F.col("size") > capacity // 2
        done, left = done.unionByName(packed.where(full)), packed.where(~full)
        count = left.count()
    sequences = done.unionByName(left).select(F.monotonically_increasing_id().alias("sequence_id"), "members")
    return sequences.select("sequence_id", F.inline("members")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def pack_documents_job(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Pack all ``documents`` into sequences of 1,024 tokens."""
    tokens = DocumentTokens.from_file(tokenizer_file("byte_bpe_50k.json", tokenizers))
    return pack_documents(read_table(spark, data_dir, "documents"), tokens)
