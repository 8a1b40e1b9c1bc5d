"""Byte-level BPE encoding and decoding over whole document tables.

A text is split by the tokenizer's pattern; each match is encoded on its own. Instead of merging
pairs by rank, the encoder walks the match once: it takes the longest vocabulary entry at the
current place and keeps it if the entry before it and this one would also come out side by side
had their bytes been merged. If not, it tries shorter entries and steps back where none fits. The
answer for a pair of entries is remembered, so the walk is linear in the text and gives exactly
the tokens that rank-ordered merging gives.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable, Iterator
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.inputs import read_table, tokenizer_file
from tessera.llm.merge_ranks import MergeRanks, NumberMemo
from tessera.llm.text_units import TokenMemo, UnitMemo, spaced_units

#: The split pattern published with the vocabulary's rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: one base64 token and its rank a line."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in f if line.strip())}


class ByteBpe(MergeRanks):
    """Encoder and decoder for one vocabulary of byte strings and merge ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        super().__init__(ranks)
        self.pattern = pattern

    def __getstate__(self):
        """Only the vocabulary goes to the tasks; each builds its lookups anew."""
        return {"ranks": self.ranks, "pattern": self.pattern}

    @cached_property
    def _split(self):
        return regex.compile(self.pattern).findall

    @cached_property
    def _reach(self) -> Callable[[str], int]:
        """How far a text, bytes written as Latin-1 characters, follows the beginning of some entry."""
        trie = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            trie.add_word(token.decode("latin-1"), rank)
        return trie.longest_prefix

    @cached_property
    def _widest(self) -> int:
        """The bytes of the longest entry."""
        return max(map(len, self.ranks), default=0)

    @cached_property
    def _longest(self) -> UnitMemo:
        """The longest entry that a beginning of an entry starts with."""

        def find(text: str) -> int:
            data = text.encode("latin-1")
            return next(self.ranks[data[:n]] for n in range(len(data), 0, -1) if data[:n] in self.ranks)

        return UnitMemo(find)

    @cached_property
    def _shorter(self) -> NumberMemo:
        """For an entry, the longest other entry that it starts with; None for single bytes."""

        def find(rank: int) -> int | None:
            token = self.tokens[rank]
            return next((self.ranks[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ranks), None)

        return NumberMemo(find)

    def encode_match(self, data: bytes) -> list[int]:
        """Token ids of one match of the split pattern."""
        if (whole := self.ranks.get(data)) is not None:
            return [whole]
        tokens, adjacent, shorter, reach, longest = self.tokens, self.adjacent, self._shorter, self._reach, self._longest
        text, size, at, widest = data.decode("latin-1"), len(data), 0, self._widest
        out: list[int] = []
        closed: set[int] = set()  # places from which the rest can't be encoded
        ahead = text[:widest]  # no entry reaches further
        token = longest[ahead[: reach(ahead)]]
        while True:
            end = at + len(tokens[token])
            if (not out or adjacent[out[-1] << 32 | token]) and end not in closed:
                out.append(token)
                if end == size:
                    return out
                at, ahead = end, text[end : end + widest]
                token = longest[ahead[: reach(ahead)]]
                continue
            while (token := shorter[token]) is None:
                closed.add(at)
                token = out.pop()
                at -= len(tokens[token])

    def _encode_unit(self, unit: str) -> bytes:
        # A word is one match; anything else is split.
        matches = [unit] if unit[1:].isalpha() and unit[0] == " " else self._split(unit)
        return b"".join(array("i", self.encode_match(m.encode())).tobytes() for m in matches)

    @cached_property
    def _units(self) -> TokenMemo:
        return TokenMemo(self._encode_unit)

    def encode_packed(self, text: str) -> bytes:
        """Token ids of a text as 32-bit integers in native byte order."""
        return b"".join(self._units.of(spaced_units(text)))

    def encode(self, text: str) -> list[int]:
        return array("i", self.encode_packed(text)).tolist()

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def encode_texts(docs: DataFrame, bpe: ByteBpe, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of every text: (doc_id, ids array<int>).

    Null and empty texts have no ids. Repeated rows give repeated results; other columns, whatever
    their names, are left out. Texts are read whole and no row is moved between tasks.
    """
    source = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [bpe.encode_packed(t) for t in batch.column("text").to_pylist()]
            offsets = np.concatenate([[0], np.cumsum([len(p) // 4 for p in packed])]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(packed), np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], ["doc_id", "ids"])

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(encode, f"doc_id {kind}, ids array<int>")


def decode_ids(encoded: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Add ``decoded``, the bytes that the ``ids`` of each row stand for (null ids: no bytes)."""
    schema = f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, ids array<int>, decoded binary"

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            ends, values = np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy()), ids.flatten().to_numpy()
            texts = [bpe.decode(values[a:b].tolist()) for a, b in zip([0, *ends[:-1]], ends)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, schema)


def token_digests(docs: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Encode and decode every document and report digests of both, to compare tokenizer versions.

    Returns doc_id, n_tokens, ids_sha256 (decimal ids joined by a space) and decoded_sha256.
    """
    return decode_ids(encode_texts(docs, bpe), bpe).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_digests_job(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token digests of all ``documents``."""
    bpe = ByteBpe(read_ranks(tokenizer_file("byte_bpe_50k.tiktoken", tokenizers)))
    return token_digests(read_table(spark, data_dir, "documents"), bpe)
