"""Tokenizers against the libraries that define them, on made-up and odd texts."""

import hashlib
import random
from array import array

import pytest
import sentencepiece
import tiktoken
import tokenizers

from tessera.llm import packing
from tessera.llm import token_transducer as T
from tessera.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, read_ranks, token_digests
from tessera.llm.inputs import tokenizer_file
from tessera.llm.packing import DocumentTokens, best_fit, pack_documents

PARTS = ["a", " ", "  ", "\n", "\t", "\x1c", "\x85", "▁", "é", "日本", "😀", "\0", "<s>", "<|endoftext|>", "123", "\xa0", "ing", "tion",
         "the", " of", ".", ",", "'s", "\r\n", "     ", "\ufeff"]
ODD = [None, "", " ", "\n\n", "a" * 5000, "word " * 3000, "No tokens <|endoftext|> here.", "No tokens <|endoftext|> here."]


def texts(n=3000, seed=1):
    r = random.Random(seed)
    return ["".join(r.choice(PARTS) for _ in range(r.randint(0, 14))) for _ in range(n)]


@pytest.fixture(scope="module")
def bpe():
    return ByteBpe(read_ranks(tokenizer_file("byte_bpe_50k.tiktoken")))


def test_encoding_equals_the_library_and_decodes(bpe):
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})
    for text in texts() + [t or "" for t in ODD]:
        ids = bpe.encode(text)
        assert ids == library.encode_ordinary(text)
        assert bpe.decode(ids) == text.encode()


def test_digests(spark, bpe):
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)], "doc_id bigint, text string, ids string")
    for r in token_digests(df, bpe).collect():
        text = ODD[r.doc_id] or ""
        ids = bpe.encode(text)
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert token_digests(df.limit(0), bpe).count() == 0


def test_transducer_counts_equal_the_library(spark, monkeypatch):
    path = tokenizer_file("piece_bpe_32k.model")
    library, transducer = sentencepiece.SentencePieceProcessor(model_file=path), T.TokenTransducer.from_model(path)
    for size in (1 << 16, 7):  # small chunks cut words and runs of spaces
        monkeypatch.setattr(T, "CHUNK", size)
        for text in texts() + [" " * n for n in range(40)]:
            assert transducer.count(text) == len(library.encode(text)), repr(text)
    df = spark.createDataFrame(list(enumerate(ODD)), "doc_id bigint, text string")
    got = {r.doc_id: r for r in T.count_tokens(df, transducer, limit=2999).collect()}
    for i, text in enumerate(ODD):
        n = len(library.encode(text or ""))
        assert (got[i].n_bytes, got[i].n_tokens, got[i].over_limit) == (len((text or "").encode()), n, n > 2999)


def test_packing_places_every_token_once(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    library, tokens = tokenizers.Tokenizer.from_file(path), DocumentTokens.from_file(path)
    for text in texts(1000):
        assert array("I", tokens.packed(text)).tolist() == library.encode(text, add_special_tokens=False).ids
    for text in ("a" + " " * 1_200_000 + "b", "\n" * 1_200_000 + "<s>"):
        assert array("I", tokens.packed(text)).tolist() == library.encode(text, add_special_tokens=False).ids
    docs = [*ODD, " " * 1_200_000, *texts(200, seed=4), *("tree " * n for n in range(0, 200, 7))]
    df = spark.createDataFrame(list(enumerate(docs)), "doc_id bigint, text string").repartition(5)
    rows = pack_documents(df, tokens, capacity=64).collect()
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append((r.start, r.length, r.piece))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    total = 0
    for i, text in enumerate(docs):
        size = len(library.encode(text or "", add_special_tokens=False).ids) + 1
        found, total = sorted(pieces[i]), total + size
        assert [p for _, _, p in found] == list(range(len(found)))
        assert [s for s, _, _ in found] == [sum(n for _, n, _ in found[:k]) for k in range(len(found))]
        assert sum(n for _, n, _ in found) == size and all(n == 64 for _, n, _ in found[1:])
        assert size > 64 or len(found) == 1
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 64
    assert len(sequences) <= 1.03 * total / 64 + 1
    assert pack_documents(df.limit(0), tokens).count() == 0


def test_packing_in_many_tasks_leaves_nothing_that_fits_together(spark, monkeypatch):
    monkeypatch.setattr(packing, "ITEMS_PER_TASK", 20)
    tokens = DocumentTokens.from_file(tokenizer_file("byte_bpe_50k.json"))
    r = random.Random(6)
    docs = [(i, "tree " * r.choice([3, 20, 33, 34, 40, 45])) for i in range(900)]
    df = spark.createDataFrame(docs, "doc_id bigint, text string").repartition(30)
    rows = pack_documents(df, tokens, capacity=64).collect()
    sizes = {}
    for row in rows:
        sizes[row.sequence_id] = sizes.get(row.sequence_id, 0) + row.length
    assert sorted(row.doc_id for row in rows) == list(range(900)) and max(sizes.values()) <= 64
    assert sum(size <= 32 for size in sizes.values()) <= 1


def test_one_word_of_a_million_letters():
    r = random.Random(7)
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    bpe, library = ByteBpe(read_ranks(path)), tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
    word = "".join(r.choices("etaoinshrdlué", k=1_000_000))
    assert bpe.encode(word) == library.encode_ordinary(word)
