"""Token counts of whole texts from a finite-state transducer compiled from a merge vocabulary.

Reading a text character by character, the number of tokens of what was read so far changes by an
amount that depends on little of the past: the last characters that could still grow into a
vocabulary entry, and the token that ends at each place among them. That is the state. Each
transition is worked out once, when a text first needs it, and carries the change in the count.

A text may be cut anywhere. What a chunk does to the state before it is a map, and maps of
neighbouring chunks compose in any grouping, so chunks are read independently and composed
pairwise, as in a parallel prefix scan. A word start (a space after another character) puts the
transducer into one fixed state, so only the part of a chunk before its first word start depends on
the chunk before.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.inputs import read_table, tokenizer_file
from tessera.llm.merge_ranks import MergeRanks
from tessera.llm.text_units import UnitMemo

SPACE = "▁"  # how the vocabulary writes a space
CHUNK = 1 << 16
_WORD_START = re.compile(r"(?<=[^ ])(?= )")


class ChunkMap(NamedTuple):
    """What a chunk does after any state: read ``head`` from there; if ``exit`` is set, a word start
    follows, after which the chunk adds ``count`` tokens and ends in ``exit``."""

    head: str
    count: int = 0
    exit: int | None = None


class TokenTransducer(MergeRanks):
    """Counts tokens as the vocabulary's own library does, for vocabularies with byte fallback."""

    START = 0
    MAX_STATES = 400_000

    def __init__(self, ranks: dict[str, int]):
        super().__init__(ranks)
        self._reset()

    @classmethod
    def from_model(cls, path: str) -> TokenTransducer:
        """Compile a sentencepiece BPE model. Runs of spaces are merged last, so they rank last."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = (i for i in range(len(model)) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)))
        pieces = {model.id_to_piece(i): i for i in ids}
        return cls({p: i + len(model) * p.startswith(SPACE * 2) for p, i in pieces.items()})

    def __getstate__(self):
        return {"ranks": self.ranks}

    def __setstate__(self, state):
        self.__init__(state["ranks"])

    def _reset(self) -> None:
        start = ("", ((None, 0),))
        self._states, self._ids, self._next = [start], {start: self.START}, [{}]

    @cached_property
    def _growing(self) -> set[str]:
        """Everything that a longer vocabulary entry starts with."""
        return {piece[:n] for piece in self.ranks for n in range(len(piece))}

    @cached_property
    def _runs(self) -> UnitMemo:
        """How a run of spaces is cut up: all its merges rank alike, so the leftmost comes first."""

        def cut(run: str) -> list[str]:
            parts = list(run)
            while (i := next((i for i in range(len(parts) - 1) if parts[i] + parts[i + 1] in self.ranks), None)) is not None:
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            return parts

        return UnitMemo(cut)

    def _side_by_side(self, left: int | None, right: str) -> bool:
        """Whether ``right`` can follow the token ``left``; None is a place that nothing is merged across."""
        if left is None:
            return True
        before = self.tokens[left]
        if before.strip(SPACE):
            return right[0] == SPACE or self.adjacent[left << 32 | self.ranks[right]]
        if not right.strip(SPACE):
            return self._runs[before + right] == [before, right]
        return right[0] == SPACE or self.adjacent[self.ranks[SPACE] << 32 | self.ranks[right]]

    def _compile(self, state: int, char: str) -> tuple[int, int]:
        """The transition for ``char``: the next state and the change in the number of tokens.

        A state is the text that may still grow into an entry and, for each place in it, the token
        that ends there and the token count up to there, less the count so far.
        """
        text, ends = self._states[state]
        if char not in self.ranks:  # one token a byte, and nothing is merged across it
            return self.START, len(char.encode("utf-8", "replace"))
        if char == SPACE and text[-1:] not in ("", SPACE):
            text, ends = "", ((None, 0),)
        text += char
        at = next(k for k in range(len(text)) if text[k:] in self.ranks and self._side_by_side(ends[k][0], text[k:]))
        emitted = ends[at][1] + 1
        ends = (*((token, count - emitted) for token, count in ends), (self.ranks[text[at:]], 0))
        keep = next(k for k in range(len(text) + 1) if text[k:] in self._growing)
        found = (text[keep:], ends[keep:])
        if (after := self._ids.get(found)) is None:
            after = self._ids[found] = len(self._states)
            self._states.append(found)
            self._next.append({})
        return after, emitted

    def read(self, text: str, state: int = START) -> tuple[int, int]:
        """Read ``text`` from ``state``; return the state after it and the tokens it added."""
        tables, total = self._next, 0
        for char in text:
            step = tables[state].get(char)
            if step is None:
                step = tables[state][char] = self._compile(state, SPACE if char == " " else char)
            state, emitted = step
            total += emitted
        return state, total

    @cached_property
    def _words(self) -> UnitMemo:
        return UnitMemo(lambda word: self.read(word)[1])

    def chunk_map(self, chunk: str) -> ChunkMap:
        """The map of one chunk; words between the first and the last word start are looked up."""
        if "  " in chunk or "\0" in chunk:
            head, *words = _WORD_START.split(chunk)
        else:
            head, *words = (chunk[:1] + chunk[1:].replace(" ", "\0 ")).split("\0")
        if not words:
            return ChunkMap(head)
        last = words.pop()
        state, count = self.read(last)
        return ChunkMap(head, sum(self._words.of(words)) + count, state)

    def compose(self, first: ChunkMap, second: ChunkMap) -> ChunkMap:
        """The map of two neighbouring chunks."""
        if first.exit is None:
            return ChunkMap(first.head + second.head, second.count, second.exit)
        state, count = self.read(second.head, first.exit)
        if second.exit is not None:
            state, count = second.exit, count + second.count
        return ChunkMap(first.head, first.count + count, state)

    def count(self, text: str) -> int:
        """Number of tokens of a text, without begin and end marks."""
        if not text:
            return 0
        if len(self._states) > self.MAX_STATES:
            self._reset()
        text = " " + text.replace(SPACE, " ")
        maps = [self.chunk_map(text[i : i + CHUNK]) for i in range(0, len(text), CHUNK)]
        while len(maps) > 1:
            maps = [self.compose(*maps[i : i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        return self.read(maps[0].head)[1] + maps[0].count


def count_tokens(
    docs: DataFrame, transducer: TokenTransducer, limit: int = 4096, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Bytes and tokens of every text: (doc_id, n_bytes, n_tokens, over_limit).

    ``over_limit`` marks texts of more than ``limit`` tokens. Null and empty texts count zero;
    repeated rows give repeated results; other columns are left out. No row moves between tasks.
    """
    source = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    names = ["doc_id", "n_bytes", "n_tokens"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            tokens = pa.array([transducer.count(t) for t in texts.to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pc.binary_length(texts).cast(pa.int64()), tokens], names)

    kind = source.schema["doc_id"].dataType.simpleString()
    counts = source.mapInArrow(count, f"doc_id {kind}, n_bytes bigint, n_tokens bigint")
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts_job(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of all ``documents``, to plan context lengths."""
    transducer = TokenTransducer.from_model(tokenizer_file("piece_bpe_32k.model", tokenizers))
    return count_tokens(read_table(spark, data_dir, "documents"), transducer)
