"""Scores by the full list of rated terms, against a plain-Python reading of the rules."""

import re
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tessera.functions.rated_words import RatedTerms, with_polarity


def py_items(text, phrases):
    words = []
    for t in text.split():
        bare = t.strip(":")
        words.append(bare if len(bare) > 2 else t)
    items, i = [], 0
    while i < len(words):
        n = max((len(p.split()) for p in phrases if [w.lower() for w in words[i : i + len(p.split())]] == p.split()), default=1)
        items.append(" ".join(words[i : i + n]))
        i += n
    return items


def by_kind(terms):
    return [{t: float(w) for t, kind, w in terms if kind == k} for k in ("valence", "booster", "negator", "idiom")]


def py_polarity(text, val, boost, neg, idiom):
    items = py_items(text, list(idiom))
    low = [x.lower() for x in items]
    caps = [bool(re.search("[A-Z]", x)) and not re.search("[a-z]", x) for x in items]
    if not (any(caps) and not all(caps)):
        caps = [False] * len(items)
    out = []
    for i, w in enumerate(low):
        if w in idiom:
            v = idiom[w]
        elif w not in val or w in boost or (w == "kind" and low[i + 1 : i + 2] == ["of"]):
            v = 0.0
        else:
            v = val[w]
            sign = lambda: (v > 0) - (v < 0)
            if caps[i]:
                v += sign() * 0.733
            for k, decay in ((1, 1.0), (2, 0.95), (3, 0.9)):
                if i - k < 0 or low[i - k] in val or low[i - k] in idiom:
                    continue
                b = low[i - k]
                if b in boost:
                    v += sign() * (boost[b] + (0.733 if caps[i - k] else 0.0)) * decay
                between = low[i - k + 1 : i]
                if k > 1 and b == "never" and between[0] in ("so", "this") or k == 3 and between[-1] in ("so", "this"):
                    v *= 1.25
                elif b == "without" and "doubt" in between:
                    pass
                elif b in neg:
                    v *= -0.74
            if i and low[i - 1] == "least" and not (i > 1 and low[i - 2] in ("at", "very")):
                v *= -0.74
        if "but" in low:
            v *= 0.5 if i < low.index("but") else 1.5 if i > low.index("but") else 1
        out.append(v)
    s = sum(out)
    parts = sum(v + 1 for v in out if v > 0), sum(v == 0 for v in out), sum(1 - v for v in out if v < 0)
    return (s / (s * s + 15) ** 0.5, *(p / sum(parts) if out else 0.0 for p in parts))


def close(got, want):
    return abs(got[0] - want[0]) < 1e-4 and all(abs(g - w) < 1e-3 for g, w in zip(got[1:], want[1:]))


TERMS = [("good", "valence", 1.9), ("bad", "valence", -2.5), ("hope", "valence", 1.9), (":d", "valence", 2.3), ("kind", "valence", 2.4),
         ("very", "booster", 0.293), ("so", "booster", 0.293), ("hardly", "booster", -0.293),
         ("not", "negator", -0.74), ("never", "negator", -0.74), ("without", "negator", -0.74),
         ("not bad", "idiom", 1.2), ("not so bad", "idiom", 0.9), ("without hope", "idiom", -3.1)]
# Texts made up for the test: one per rule, and combinations.
TEXTS = [
    "good", "GOOD", "GOOD day", "very good", "VERY good", "very x good", "very x y good", "not good", "x not y good", "not very good", "very not good",
    "not x not good", "not bad", "very not bad", "not so bad", "not so bad not bad", "NOT Bad", "without hope", "without much hope", "never so good",
    "never this good", "a never x good", "a b so good", "without doubt good", "without doubt x good", "without x doubt good", "least good", "at least good",
    "very least good", "kind of good", "so kind", "good but bad", "good but bad but good", "bad good bad", ":D", ":good: :)", "x:", "", "   ", "hardly GOOD x",
]


def test_every_rule_matches_plain_python(spark):
    terms = RatedTerms(spark.createDataFrame([(t, k, Decimal(str(w))) for t, k, w in TERMS], "term string, kind string, weight decimal(6,3)"))
    df = spark.createDataFrame([(t,) for t in TEXTS] + [(None,)], "t string")
    for r in with_polarity(df, "t", terms).collect():
        got = (r.compound, r.positive, r.neutral, r.negative)
        assert close(got, py_polarity(r.t or "", *by_kind(TERMS))), (r.t, got, py_polarity(r.t or "", *by_kind(TERMS)))


def test_worked_scores(spark):
    terms = RatedTerms(spark.createDataFrame([(t, k, Decimal(str(w))) for t, k, w in TERMS], "term string, kind string, weight decimal(6,3)"))
    df = spark.createDataFrame([("good",), ("not so bad",), ("not good",)], "t string")
    got = [r.compound for r in with_polarity(df, "t", terms).collect()]
    # 1.9 / sqrt(1.9^2 + 15), the phrase's own 0.9, and 1.9 * -0.74.
    assert got == [0.4404, 0.2263, -0.3412]
