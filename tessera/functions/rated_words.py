"""Sentiment by a full list of rated words and phrases, on a scale from -1 to 1.

The rules are those of the widely used rule-based scorer for short posts. They look at up to three words before a
rated one, at capitals, at "but" and at listed phrases. All of it runs as column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import MAX_DICTIONARY, word_lookup, ws_tokens

#: Added to a rating for capitals in a text that isn't all capitals.
CAPS_BOOST = 0.733
#: Weight of a booster one, two and three words back.
DECAY = (1.0, 0.95, 0.9)
NEGATION, EMPHASIS = -0.74, 1.25
BEFORE_BUT, AFTER_BUT = 0.5, 1.5
#: The sum s of all ratings gives the score s / sqrt(s * s + SPREAD).
SPREAD = 15.0

POLARITY = ("compound", "positive", "neutral", "negative")


class RatedTerms:
    """Ratings, boosters, negators and phrases, read once from a table (term, kind, weight).

    ``kind`` is ``valence``, ``booster``, ``negator`` or ``idiom``. Case of terms doesn't matter; if a term
    occurs twice in one kind, its smallest weight counts.
    """

    def __init__(self, terms: DataFrame, max_entries: int = MAX_DICTIONARY):
        rows = terms.where("term is not null and weight is not null").groupBy(F.lower("term").alias("term"), "kind").agg(F.min("weight").cast("double").alias("weight"))
        found = rows.limit(max_entries + 1).collect()
        if len(found) > max_entries:
            raise ValueError(f"more than {max_entries} rated terms are no dictionary")
        words: dict[str, dict] = {}
        for term, kind, weight in found:
            words.setdefault(term, {})[kind] = weight
        self.phrases = sorted((t for t in words if " " in t), key=lambda t: (-len(t.split(" ")), t))
        self.lookup = word_lookup(words, "struct<valence:double,booster:double,negator:double,idiom:double>")


def phrases_and_words(words: Column, phrases: list[str]) -> Column:
    """Join words that form a listed phrase: from the left, the longest phrase that starts at each word."""
    if not phrases:
        return words
    listed = "|".join("".join(f"\\x{{{ord(ch):x}}}" for ch in phrase) for phrase in phrases)
    return F.regexp_extract_all(F.array_join(words, " "), F.lit(rf"(?i)(?<!\S)(?:{listed})(?!\S)|\S+"), 0)


def with_polarity(df: DataFrame, clean_text: str, terms: RatedTerms) -> DataFrame:
    """Add ``compound`` (-1 to 1, four decimals) and the shares ``positive``, ``neutral`` and ``negative``.

    A phrase of kind idiom has the rating of the whole, and nothing before it changes that. A rated word starts from
    its own rating, and is raised by 0.733 (away from 0) when it stands in capitals and the text has other words.
    Then each of the three words before it counts, the nearest first, unless it is rated itself:
    a booster adds its weight times 1, 0.95 or 0.9, away from 0 if positive (0.733 more in capitals); a negator
    multiplies by -0.74. "never so" and "never this" before a word, or "so" or "this" right before one that has three
    words before it, multiply by 1.25 instead; after "without doubt", "without" doesn't negate. "least" negates, but
    "at least" and "very least" don't. "kind of" and boosters have no rating of their own. Ratings before the first
    "but" count half, those after it one and a half times. A text without rated words scores 0 and is all neutral;
    without any word the three shares are 0.
    """
    # A colon belongs to the name of an emoji or to a two-sign emoticon; it is cut off around words.
    bare = F.transform(ws_tokens(F.coalesce(F.col(clean_text), F.lit(""))), lambda t: F.when(F.length(F.trim(t, F.lit(":"))) > 2, F.trim(t, F.lit(":"))).otherwise(t))
    staged = df.withColumn("__items", phrases_and_words(bare, terms.phrases))
    upper = F.transform("__items", lambda t: t.rlike("[A-Z]") & ~t.rlike("[a-z]"))
    staged = staged.withColumns({"__low": F.transform("__items", lambda t: F.lower(t)), "__upper": upper})
    mixed = F.exists("__upper", lambda u: u) & F.exists("__upper", lambda u: ~u)
    staged = staged.withColumns({"__hits": F.transform("__low", terms.lookup), "__upper": F.transform("__upper", lambda u: u & mixed), "__but": F.array_position("__low", "but")})

    def word(i: Column) -> Column:
        return F.coalesce(F.get("__low", i), F.lit(""))

    def before(i: Column, k: int) -> Column:
        """What the k-th word before word i adds to a rating and multiplies it by."""
        hit, at = F.get("__hits", i - k), word(i - k)
        plain = (i >= k) & hit["valence"].isNull() & hit["idiom"].isNull()
        boost = (F.coalesce(hit["booster"], F.lit(0.0)) + F.when(F.get("__upper", i - k) & hit["booster"].isNotNull(), CAPS_BOOST).otherwise(0.0)) * DECAY[k - 1]
        factor = F.when(hit["negator"].isNotNull(), NEGATION).otherwise(1.0)
        if k > 1:
            stressed, doubt = (at == "never") & word(i - k + 1).isin("so", "this"), (at == "without") & (word(i - 1) == "doubt")
            if k == 3:
                stressed, doubt = stressed | word(i - 1).isin("so", "this"), doubt | ((at == "without") & (word(i - 2) == "doubt"))
            factor = F.when(stressed, EMPHASIS).when(doubt, 1.0).otherwise(factor)
        return F.struct(F.when(plain, boost).otherwise(0.0).alias("boost"), F.when(plain, factor).otherwise(1.0).alias("factor"))

    def rating(hit: Column, i: Column) -> Column:
        own = hit["valence"] + F.when(F.get("__upper", i), F.signum(hit["valence"]) * CAPS_BOOST).otherwise(0.0)
        moved = F.aggregate(F.array(*[before(i, k) for k in (1, 2, 3)]), own, lambda v, b: (v + F.signum(v) * b["boost"]) * b["factor"])
        least = (word(i - 1) == "least") & ~word(i - 2).isin("at", "very")
        unrated = hit["valence"].isNull() | hit["booster"].isNotNull() | ((word(i) == "kind") & (word(i + 1) == "of"))
        value = F.when(hit["idiom"].isNotNull(), hit["idiom"]).when(unrated, 0.0).otherwise(moved * F.when(least, NEGATION).otherwise(1.0))
        but = F.col("__but")
        return F.coalesce(value, F.lit(0.0)) * F.when((but == 0) | (i + 1 == but), 1.0).when(i + 1 < but, BEFORE_BUT).otherwise(AFTER_BUT)

    staged = staged.withColumn("__ratings", F.transform("__hits", rating))

    def total(value) -> Column:
        return F.aggregate("__ratings", F.lit(0.0), lambda acc, r: acc + value(r))

    sums = {
        "__sum": total(lambda r: r),
        "__pos": total(lambda r: F.when(r > 0, r + 1).otherwise(0.0)),
        "__neg": total(lambda r: F.when(r < 0, 1 - r).otherwise(0.0)),
        "__neu": total(lambda r: F.when(r == 0, 1.0).otherwise(0.0)),
    }
    staged = staged.withColumns(sums)
    whole = F.col("__pos") + F.col("__neg") + F.col("__neu")

    def share(part: str) -> Column:
        return F.round(F.when(whole > 0, F.col(part) / whole).otherwise(0.0), 3)

    scored = staged.withColumns({
        "compound": F.round(F.col("__sum") / F.sqrt(F.col("__sum") * F.col("__sum") + SPREAD), 4),
        "positive": share("__pos"), "neutral": share("__neu"), "negative": share("__neg"),
    })
    return scored.drop("__items", "__low", "__upper", "__hits", "__but", "__ratings", *sums)
