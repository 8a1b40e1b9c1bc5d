"""Duplicate search against brute force on small made-up rows."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from tessera.llm import grid_join, simhash
from tessera.llm.components import Forest, connected_components
from tessera.llm.exact_search import top_k
from tessera.llm.repeated_passages import remove_repeated_passages, repeated_passages_job
from pyspark.sql import functions as F


def test_components_of_paths_stars_and_loops(spark):
    r = random.Random(2)
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 560)] + [(7, 7)]
    links += [(r.randint(1000, 1400), r.randint(1000, 1400)) for _ in range(180)]
    r.shuffle(links)
    forest = Forest()
    for u, v in links:
        forest.link(u, v)
    want = {x: forest.find(x) for u, v in links if u != v for x in (u, v)}
    df = spark.createDataFrame(links, "u bigint, v bigint").repartition(9)
    assert {row.node: row.component for row in connected_components(df).collect()} == want
    assert connected_components(df.limit(0)).count() == 0


def slow_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("distance", [2, 3])
def test_near_duplicate_groups(spark, distance):
    r = random.Random(3)
    word = lambda: "".join(r.choice("abcdeÉ") for _ in range(4))
    base = [[word() for _ in range(150)] for _ in range(12)]
    texts = [None, "", " \t", "one", "one two", "ONE two", "x " * 4000]
    for words in base:
        for _ in range(8):
            copy = list(words)
            copy[r.randrange(150)] = word()
            texts.append(" ".join(copy))
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, bits int").repartition(4)
    prints = [slow_fingerprint(t) for t in texts]
    forest = Forest()
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= distance:
                forest.link(i, j)
    got = {row.doc_id: (row.fingerprint, row.component_id) for row in simhash.near_duplicate_groups(df, max_distance=distance).collect()}
    assert got == {i: (f"{p:016x}", forest.find(i)) for i, p in enumerate(prints)}
    assert simhash.near_duplicate_groups(df.limit(0)).count() == 0


def test_thresholds_fulfil_the_pigeonhole():
    rng = np.random.default_rng(1)
    bits = (rng.random((2000, 64)) < rng.random(64)).astype(float)
    for distance in (1, 2, 3):
        parts = simhash.plan_parts(bits.T @ bits / 2000, 2000, distance)
        assert sum(p.threshold + 1 for p in parts) == distance + 1
        assert len({b for p in parts for b in p.bits}) == sum(len(p.bits) for p in parts)


def test_fingerprint_searches_send_no_keys_through_the_driver(spark, capsys):
    values = spark.range(50).selectExpr("id * 7919 AS bits", "id AS rep")
    simhash._candidates(values, [simhash.Part(tuple(range(32)), 1), simhash.Part(tuple(range(32, 64)), 0)]).explain()
    simhash.fingerprint_links(values).explain()
    plans = capsys.readouterr().out
    assert plans.count("SortMergeJoin") == 3 and "Broadcast" not in plans


def corpus(seed):
    r = random.Random(seed)
    some = lambda n, letters="abcdefgh ": "".join(r.choice(letters) for _ in range(n))
    shared, other, out = some(70), some(45), [None, "", "é" * 30, "é" * 40]
    for _ in range(120):
        kind = r.random()
        if kind < 0.35:
            out.append(some(r.randint(0, 60)) + shared + some(r.randint(0, 60), r.choice(["ab", "abcdefgh "])))
        elif kind < 0.45:
            out.append(some(r.randint(0, 30)) + other[r.randint(0, 9) :] + some(30) + shared[: r.randint(30, 70)])
        elif kind < 0.6:
            out.append(some(r.choice([0, 20])) + r.choice(["ab", "abc", "x", "ab ab c"]) * r.randint(3, 40) + some(r.choice([0, 30])))
        elif kind < 0.75:
            text = r.choice(out) or ""
            at = r.randint(0, len(text))
            out.append(text[:at] + some(r.choice([0, 1])) + text[at:])
        else:
            out.append(some(r.randint(0, 200)))
    return out


@pytest.mark.parametrize("length,shard_contexts", [(40, None), (40, 3), (24, 5)])
def test_repeated_passages_equal_brute_force(spark, length, shard_contexts):
    texts = corpus(length)
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + length] for t in data for i in range(len(t) - length + 1))
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, cut int").repartition(3)
    got = {r.doc_id: r.cut for r in remove_repeated_passages(df, length, False, shard_contexts=shard_contexts).collect()}
    for i, text in enumerate(data):
        gone = np.zeros(len(text) + 1, bool)
        for at in range(len(text) - length + 1):
            if seen[text[at : at + length]] > 1:
                gone[at : at + length] = True
        assert bytes(got[i].kept) == bytes(b for b, g in zip(text, gone) if not g)
        assert got[i].n_removed == gone.sum() and got[i].n_spans == (np.diff(gone.astype(int)) == 1).sum() + gone[0]
    for r in remove_repeated_passages(df, length, shard_contexts=shard_contexts).collect():
        bytes(r.cut.kept).decode()  # whole characters stay whole


def test_repeated_runs_of_words_equal_brute_force(spark):
    r = random.Random(8)
    some = lambda n, kinds: [r.choice(kinds) for _ in range(n)]
    kinds = ["a", "bb", "été", "of", "(x", "-", "longer,"]
    shared, lists = some(14, kinds), [[], ["a"] * 9, ["a"] * 10, ["bb"] * 40]
    for _ in range(60):
        at = r.randint(0, 6)
        lists.append(some(r.randint(0, 12), kinds) + shared[at : at + r.randint(5, 14)] + some(r.randint(0, 12), kinds))
    plain = [[w.strip("(-,") for w in words] for words in lists]
    seen = Counter(tuple(p[i : i + 9]) for p in plain for i in range(len(p) - 8))
    texts = [r.choice([" ", "\n", " \t "]).join(words) for words in lists]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    for row in remove_repeated_passages(df, 4000, words=9, shard_contexts=4).collect():
        words, p = lists[row.doc_id], plain[row.doc_id]
        gone = {i + k for i in range(len(p) - 8) if seen[tuple(p[i : i + 9])] > 1 for k in range(9)}
        assert bytes(row.cut.kept).decode().split() == [w for i, w in enumerate(words) if i not in gone]


def test_job_leaves_no_repeated_passage_to_read(spark, tmp_path):
    words = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    long, short, bytes_only = words("a", 51), words("b", 50), "é" * 300
    assert len(long) < 400
    texts = [f"{words('c', 80)} {long} {words('d', 9)} {short} x{bytes_only}", f"{words('e', 7)} {short} {words('f', 90)} {long} y{bytes_only}", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = sorted(repeated_passages_job(spark, str(tmp_path)).collect())
    for row, text in zip(rows, texts):
        left = (text or "").replace(bytes_only, "")
        assert row.text.split() == left.replace(long, "").split()
        assert (row.n_bytes, row.n_removed, row.n_spans) == ((len(text.encode()), 600, 1) if text else (0, 0, 0))
        assert row.kept_sha256 == hashlib.sha256(left.encode()).hexdigest()


def vectors():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + rng.normal(size=8) * (0.02 if i % 5 else 1)).astype(np.float32).tolist(), int(i % 6 > 3)) for i in range(700)]
    rows += [(1000 + i, rows[0][1], rows[0][2]) for i in range(40)]
    rows += [(2000, None, 0), (2001, [0.0] * 8, 0), (2002, [float("nan")] * 8, 0), (2003, [None] + [1.0] * 7, 0), (2050, rows[0][1], None), (2005, [], 0),
             (2006, [1.0, 2.0], 0), (2100, [2.0, 4.0], 0)]
    return rows


def test_grid_join_equals_brute_force(spark, monkeypatch):
    rows = vectors()
    good = [(i, np.array(v, float) / np.linalg.norm(v), l) for i, v, l in rows if v and None not in v and l is not None and np.isfinite(v).all() and any(v)]
    forest, links = Forest(), Counter()
    for i, a, k in good:
        for j, b, l in good:
            if i != j and k == l and len(a) == len(b) and a @ b >= 0.98:
                forest.link(i, j)
                links[i] += 1
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int").repartition(5)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in grid_join.near_duplicate_vectors(df).collect()}
    assert got == {i: (links[i], forest.find(i), forest.find(i) == i) for i, _, _ in rows}
    assert grid_join.near_duplicate_vectors(df.limit(0)).count() == 0


@pytest.mark.parametrize("largest", [1.0, 2.0**13, 2.0**18])
def test_top_k_equals_brute_force(spark, largest):
    rows = [(i, v and [x if x is None else x * largest for x in v], label) for i, v, label in vectors()]
    good = [(i, np.floor(256 * np.array(v, float)).astype(int)) for i, v, _ in rows if v and None not in v and np.isfinite(v).all()]
    want = set()
    for i, a in good:
        if i % 50 == 0:
            hits = sorted((-int(a @ b), j) for j, b in good if j != i and len(a) == len(b))[:5]
            want |= {(i, rank, j, -loss) for rank, (loss, j) in enumerate(hits, 1)}
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int").repartition(5)
    assert {tuple(r) for r in top_k(df, F.col("vec_id") % 50 == 0).collect()} == want
    assert top_k(df.limit(0), F.col("vec_id") % 50 == 0).count() == 0
