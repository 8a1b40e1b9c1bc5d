"""Text column expressions shared by the post and news jobs.

Everything here is a native Spark expression (regular expressions, higher-order array
functions, map lookups), so it runs inside whole-stage code generation; only texts with Korean
syllables and the like pass through Python workers, for topic models.
Word lists are dictionaries of a language: they are read once and go into the plan as one hashed
table, so looking a word up costs the same whatever the size of the list.
"""

from __future__ import annotations

import json
import sys
import unicodedata
import zlib
from collections.abc import Callable
from decimal import Decimal
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space as Python's str.isspace sees it: ASCII white space, the separators and a few controls.
WS = r"\s\p{Z}\x{1c}-\x{1f}\x{85}"
# No language's word list comes near this size (some 50 MB); a table beyond it is no dictionary.
MAX_DICTIONARY = 2_000_000


def lexicon_rows(lexicon: DataFrame, kinds: tuple[str, ...], max_entries: int = MAX_DICTIONARY) -> dict[str, list[tuple]]:
    """(term, value, weight) rows of the listed lexicon kinds, read after checking how many there are."""
    rows = lexicon.where(F.col("kind").isin(list(kinds)) & F.col("term").isNotNull()).select("kind", "term", "value", "weight")
    n = rows.count()
    if n > max_entries:
        raise ValueError(f"lexicon kinds {kinds} hold {n} entries, more than a dictionary of {max_entries}")
    out: dict[str, list[tuple]] = {k: [] for k in kinds}
    for r in rows.distinct().collect():
        out[r.kind].append((r.term, r.value, r.weight))
    return {k: sorted(v, key=str) for k, v in out.items()}


def word_lookup(entries: dict[str, object], value_type: str) -> Callable[[Column], Column]:
    """A function that looks a word up in ``entries``; null for unknown words.

    The entries are spread over as many small maps by a checksum of the word, so a look-up reads one
    or two entries.
    """
    buckets: list[dict] = [{} for _ in range(max(1, len(entries)))]
    for word, value in entries.items():
        buckets[zlib.crc32(word.encode()) % len(buckets)][word] = value
    table = F.from_json(F.lit(json.dumps(buckets)), f"array<map<string,{value_type}>>")
    return lambda word: F.try_element_at(F.get(table, (F.crc32(word.cast("binary")) % len(buckets)).cast("int")), word)


def strip_ws(c: Column) -> Column:
    """Strip white space (as ``WS`` defines it) from both ends."""
    return F.regexp_replace(c, rf"^[{WS}]+|[{WS}]+$", "")


def ws_tokens(c: Column) -> Column:
    """Runs of non-white-space, in order; an empty or blank string gives an empty array."""
    return F.filter(F.split(c, rf"[{WS}]+"), lambda t: t != "")


def replace_literals(c: Column, replacements: dict[str, str]) -> Column:
    """Replace each listed substring in one pass, the longest that fits at each place.

    The text is split into listed substrings and what lies between them; each part is looked up.
    """
    if not replacements:
        return c
    first = "".join(f"\\x{{{ord(ch):x}}}" for ch in sorted({old[0] for old in replacements}))
    listed = "|".join("".join(f"\\x{{{ord(ch):x}}}" for ch in old) for old in sorted(replacements, key=lambda s: (-len(s), s)))
    parts = F.regexp_extract_all(c, F.lit(f"(?s)[^{first}]+|{listed}|."), 0)
    named = word_lookup(replacements, "string")
    return F.array_join(F.transform(parts, lambda part: F.coalesce(named(part), part)), "")


def clean_post_text(text: Column, emoji_names: dict[str, str]) -> Column:
    """Post text cleaning, in order.

    null to ''; drop 'http' and the non-white-space after it; drop '@' and the word characters
    after it; write each listed emoji as ':name:'; keep only ASCII letters, digits, white space
    and ':'; strip both ends. Case and inner spacing are kept, '_' in names goes with the rest.
    """
    t = F.coalesce(text, F.lit(""))
    t = F.regexp_replace(t, rf"http[^{WS}]*", "")
    t = F.regexp_replace(t, r"@[\p{L}\p{N}_]+", "")
    named = replace_literals(t, {e: f":{name}:" for e, name in emoji_names.items()})
    # When every listed emoji is non-ASCII, ASCII-only texts skip the replacement chain.
    t = F.when(t.rlike(r"[^\x00-\x7F]"), named).otherwise(t) if all(not e.isascii() for e in emoji_names) else named
    t = F.regexp_replace(t, rf"[^A-Za-z0-9:{WS}]", "")
    return strip_ws(t)


# Rule-based scoring constants, in whole units so that sums are exact: the capitals boost in
# thousandths; in hundredths, the weights of boosters one, two and three words back and the negation
# factor; in tenths, the factors before and after the first 'but'.
CAPS_BOOST = 733
BOOSTER_DECAY = (100, 95, 90)
NEGATION_FACTOR = -74
BEFORE_BUT, AFTER_BUT = 5, 15
# The product of those units: a score is a whole number of these.
SCORE_UNIT = Decimal("0.00000001")

SCORING_KINDS = ("valence", "booster", "negator")


class WordWeights:
    """Valence and booster weight, in thousandths, and negator flag of every scoring word."""

    def __init__(self, lexicon: DataFrame):
        words: dict[str, dict] = {}
        for kind, rows in lexicon_rows(lexicon, SCORING_KINDS).items():
            for term, _, weight in sorted(rows, key=lambda r: (r[0], r[2] is not None, r[2])):
                if kind == "negator" or weight is not None:
                    words.setdefault(term, {})[kind] = True if kind == "negator" else int(weight * 1000)
        self.lookup = word_lookup(words, "struct<valence:bigint,booster:bigint,negator:boolean>")


def with_lexicon_valence(df: DataFrame, clean_text: str, weights: WordWeights, out: str = "valence") -> DataFrame:
    """Add the exact lexicon score of each cleaned text as a decimal column ``out``.

    A known word scores its weight w, plus 0.733*sign(w) when it is written in capitals (two or
    more letters) in a text that also has lower case, plus b*sign(w)*f for a booster of weight b
    one, two or three words back (f = 1, 0.95, 0.9); the result flips by -0.74 after a negator in
    those three words. Words before the first 'but' count half and words after it 1.5 times.

    The per-text arrays (words, lower-cased words, per-word weights, whether any word has lower
    case, the position of 'but') are computed once per row before the per-word pass, so the cost
    is linear in words.
    """
    staged = df.withColumn("__toks", ws_tokens(F.col(clean_text))).withColumns(
        {
            "__low": F.transform(F.col("__toks"), lambda t: F.lower(t)),
            "__has_lower": F.exists(F.col("__toks"), lambda t: t.rlike("[a-z]")),
        }
    ).withColumns({"__but": F.array_position(F.col("__low"), "but"), "__hits": F.transform("__low", weights.lookup)})
    hits, has_lower, but_at = F.col("__hits"), F.col("__has_lower"), F.col("__but")

    def before(i: Column, k: int) -> Column:
        return F.when(i >= k, F.element_at(hits, i - k + 1))

    def score(t: Column, i: Column) -> Column:
        w = F.element_at(hits, i + 1)["valence"]
        sgn = F.signum(w).cast("bigint")
        caps = (F.length(F.regexp_replace(t, "[^A-Z]", "")) >= 2) & ~t.rlike("[a-z]") & has_lower
        s = w * 100 + F.when(caps, sgn * CAPS_BOOST * 100).otherwise(0)
        negated = F.lit(False)
        for k, f in enumerate(BOOSTER_DECAY, start=1):
            s = s + F.coalesce(before(i, k)["booster"], F.lit(0)) * sgn * f
            negated = negated | F.coalesce(before(i, k)["negator"], F.lit(False))
        s = s * F.when(negated, NEGATION_FACTOR).otherwise(100)
        s = s * F.when((but_at == 0) | (i + 1 == but_at), 10).when(i + 1 < but_at, BEFORE_BUT).otherwise(AFTER_BUT)
        return F.when(w.isNull(), F.lit(0)).otherwise(s).cast("bigint")

    total = F.aggregate(F.transform(F.col("__toks"), score), F.lit(0).cast("bigint"), lambda acc, x: acc + x)
    exact = (total.cast("decimal(20,0)") * F.lit(SCORE_UNIT)).cast("decimal(28,8)")
    return staged.withColumn(out, exact).drop("__toks", "__low", "__has_lower", "__but", "__hits")


class NewsLookups:
    """Stop words and the (form, lemma) dictionary, read once from the lexicon table."""

    def __init__(self, lexicon: DataFrame):
        rows = lexicon_rows(lexicon, ("stopword", "lemma"))
        self.stopwords = [term for term, _, _ in rows["stopword"]]
        self.lemmas: dict[str, str] = {}
        for term, value, _ in rows["lemma"]:
            if value is not None:
                self.lemmas[term] = min(value, self.lemmas.get(term, value))


def drop_words(words: Column, stopwords: list[str]) -> Column:
    """Remove listed words, keeping order and repeats (unlike a set difference)."""
    stops = sorted(set(stopwords))
    return F.filter(words, lambda w: ~w.isin(stops))


def title_words(title: Column) -> Column:
    """Title words before lemmatizing: lower-case, ASCII punctuation to spaces, split on white space."""
    return ws_tokens(F.regexp_replace(F.lower(title), r"\p{Punct}", " "))


def finish_title(title: Column, lemmatized: Column, stopwords: list[str]) -> Column:
    """Drop stop words, join with spaces, delete digits, collapse runs of spaces; null stays null."""
    t = F.array_join(drop_words(lemmatized, stopwords), " ")
    t = F.regexp_replace(F.regexp_replace(t, r"\p{Nd}", ""), " {2,}", " ")
    return F.when(title.isNotNull(), t)


def clean_title(title: Column, lemmas: dict[str, str], stopwords: list[str]) -> Column:
    """Title cleaning, in order: lower-case; ASCII punctuation to spaces; lemmatize each word;
    drop stop words; delete digits; collapse runs of spaces. No final trim; null stays null."""
    lemma = word_lookup(lemmas, "string")
    words = F.transform(title_words(title), lambda w: F.coalesce(lemma(w), w))
    return finish_title(title, words, stopwords)


def with_clean_title(df: DataFrame, title: str, out: str, lookups: NewsLookups) -> DataFrame:
    """Add the cleaned title as ``out``."""
    return df.withColumn(out, clean_title(F.col(title), lookups.lemmas, lookups.stopwords))


def clean_body(text: Column, stopwords: list[str]) -> Column:
    """Body cleaning, in order: lower-case; delete digits; delete what is neither a word character
    nor white space; drop stop words; join with single spaces. Null stays null."""
    t = F.regexp_replace(F.lower(text), r"\p{Nd}", "")
    t = F.regexp_replace(t, rf"[^\p{{L}}\p{{N}}_{WS}]", "")
    return F.when(text.isNotNull(), F.array_join(drop_words(ws_tokens(t), stopwords), " "))


# A term of the word-count features: a run of two or more word characters.
TERM = r"[\p{L}\p{N}_]{2,}"


def term_list(text: Column, stopwords: list[str]) -> Column:
    """Lower-cased terms of two or more word characters, stop words dropped, in order."""
    return drop_words(F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TERM), 0), stopwords)


def _without_marks(text: str) -> str:
    return "".join(ch for ch in unicodedata.normalize("NFD", text) if not unicodedata.combining(ch))


def _without_marks_batch(s: pd.Series) -> pd.Series:
    return s.map(_without_marks, na_action="ignore")


@cache
def _accents() -> tuple[str, str, str]:
    """Characters that change when accents go, what each becomes (the last ones nothing), and a pattern of those that become several."""
    plain = {ch: _without_marks(ch) for ch in map(chr, (*range(0x80, 0xD800), *range(0xE000, sys.maxunicode + 1)))}
    changed = sorted((ch for ch, bare in plain.items() if bare != ch and len(bare) < 2), key=lambda ch: (not plain[ch], ch))
    several = "".join(ch for ch, bare in plain.items() if len(bare) > 1 and not "\uac00" <= ch <= "\ud7a3")  # besides Korean syllables
    return "".join(changed), "".join(plain[ch] for ch in changed), rf"[\x{{AC00}}-\x{{D7A3}}{several}]"


def strip_accents(text: Column) -> Column:
    """Decompose and drop combining marks ('é' to 'e').

    ASCII passes through. Only texts with characters that fall into several, as Korean syllables do, go to
    Python, in Arrow batches.
    """
    changed, bare, several = _accents()
    in_python = F.pandas_udf(_without_marks_batch, "string")
    not_ascii = text.rlike(r"[^\x00-\x7F]")
    plain = F.when(not_ascii, F.translate(text, changed, bare)).otherwise(text)
    return F.coalesce(in_python(F.when(not_ascii & text.rlike(several), text)), plain)


def topic_tokens(clean_text: Column) -> Column:
    """Token list for topic models: lower-case, no accents, runs of letters of 2 to 15 characters."""
    plain = strip_accents(F.lower(F.coalesce(clean_text, F.lit(""))))
    runs = F.regexp_extract_all(plain, F.lit(r"\p{L}+"), 0)
    return F.filter(runs, lambda w: (F.length(w) >= 2) & (F.length(w) <= 15))
