"""Lemmas in context: learn parts of speech from tagged sentences and find each sentence's best tag path.

A form such as "leaves" has one lemma as a noun and another as a verb, so a word list alone cannot tell
which is meant. The model holds how often each form carries each tag, how often a tag follows the two
before it, and each form's lemma per tag. All of it comes from counts that Spark takes over the tagged
words; it is as large as the language's dictionary, not as the texts. Texts are then tagged in Arrow
batches, one step for the n-th words of all sentences of a batch at once.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import MAX_DICTIONARY

#: Weight of the shorter context when the counts of the longer one are few.
BACKOFF = 5.0
#: Weight of the tags of rare forms beside a form's own counts.
RARE_SHARE = 0.1
#: Forms that occur this often or less show how new forms behave.
RARE_COUNT = 2
#: Numbers held at once while one batch of sentences is searched.
SEARCH_CELLS = 4_000_000

TAGGED_WORDS = "array<struct<tag:string,lemma:string>>"


def tag_counts(tagged: DataFrame, group: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """What a model learns from: (group, form, tag, lemma, n) and (group, before2, before1, tag, n).

    ``tagged`` has a row per word: sentence_id, position, form, tag, lemma. ``group`` (default 0) deals
    sentences to groups that can be learned from separately; it may only depend on sentence_id. An empty
    tag stands for what lies outside a sentence. Words without a form or tag are left out.
    """
    known = tagged.where(F.col("form").isNotNull() & F.col("tag").isNotNull()).withColumn("group", F.lit(0) if group is None else group)
    words = known.groupBy("group", F.lower("form").alias("form"), "tag", F.coalesce(F.lower("lemma"), F.lower("form")).alias("lemma")).agg(F.count("*").alias("n"))
    order = F.array_sort(F.collect_list(F.struct("position", "form", "tag")))
    path = known.groupBy("group", "sentence_id").agg(order["tag"].alias("tags"))
    path = path.select("group", F.concat(F.array(F.lit(""), F.lit("")), "tags", F.array(F.lit(""))).alias("tags"))
    steps = path.select("group", F.explode(F.arrays_zip(F.col("tags").alias("before2"), F.slice("tags", 2, F.size("tags")).alias("before1"), F.slice("tags", 3, F.size("tags")).alias("tag"))).alias("step"))
    moves = steps.select("group", "step.*").where("tag is not null").groupBy("group", "before2", "before1", "tag").agg(F.count("*").alias("n"))
    return words, moves


def fit_tag_models(tagged: DataFrame, group: Column | None = None, max_entries: int = MAX_DICTIONARY) -> dict[int, TagModel]:
    """Fit one model on everything (key None) and, for each group, one on all the other groups."""
    words, moves = (counts.limit(max_entries + 1).collect() for counts in tag_counts(tagged, group))
    if len(words) > max_entries:
        raise ValueError(f"the tagged words hold more than {max_entries} different entries")
    groups = sorted({r["group"] for r in words}) if group is not None else []
    return {g: TagModel([r[1:] for r in words if r["group"] != g], [r[1:] for r in moves if r["group"] != g]) for g in [None, *groups]}


class TagModel:
    """Scores of tags after the two before them and of tags given a form, and each form's lemmas."""

    def __init__(self, words: list[tuple[str, str, str, int]], moves: list[tuple[str, str, str, int]]):
        self.tags = sorted({tag for _, tag, _, _ in words})
        self.k = len(self.tags)
        number = {"": self.k} | {tag: i for i, tag in enumerate(self.tags)}
        three = np.zeros((self.k + 1,) * 3)
        for before2, before1, tag, n in moves:
            three[number[before2], number[before1], number[tag]] += n
        one = three.sum((0, 1)) + 1
        two = _shares(three.sum(0), one / one.sum())
        self.moves = np.log(_shares(three, two))

        per_form, lemmas = defaultdict(lambda: np.zeros(self.k)), defaultdict(Counter)
        for form, tag, lemma, n in words:
            per_form[form][number[tag]] += n
            lemmas[form, number[tag]][lemma] += n
            lemmas[form, None][lemma] += n
        self.lemmas = {key: min(found, key=lambda lemma: (-found[lemma], lemma)) for key, found in lemmas.items()}
        rare = sum((n for n in per_form.values() if n.sum() <= RARE_COUNT), np.full(self.k, RARE_SHARE))
        rare, total = rare / max(rare.sum(), 1e-9), np.maximum(one[: self.k], 1)
        self.forms = {form: i for i, form in enumerate(sorted(per_form))}
        counts = np.array([per_form[form] for form in self.forms] + [np.zeros(self.k)])
        # A form's share of tags, over how common each tag is at all; the last row is for new forms.
        self.fits = np.log((counts + RARE_SHARE * rare) / (counts.sum(1, keepdims=True) + RARE_SHARE) / (total / total.sum()))

    def lemmatize(self, sentences: list[list[str | None]]) -> list[list[dict]]:
        """The tag and lemma of every word. A form that was never learned keeps itself as its lemma."""
        out = []
        step = max(1, SEARCH_CELLS // (self.k + 1) ** 3)
        for start in range(0, len(sentences), step):
            lower = [[w and w.lower() for w in s] for s in sentences[start : start + step]]
            for words, path in zip(lower, self._best_paths(lower)):
                out.append([self._word(w, tag) for w, tag in zip(words, path)])
        return out

    def _word(self, word: str | None, tag: int) -> dict:
        lemma = self.lemmas.get((word, tag)) or self.lemmas.get((word, None), word)
        return {"tag": self.tags[tag] if self.k else None, "lemma": lemma}

    def _best_paths(self, sentences: list[list[str | None]]) -> list[np.ndarray]:
        """The likeliest tags of each sentence. All sentences take their n-th step together."""
        lengths = np.array([len(s) for s in sentences], int)
        if not self.k or not lengths.any():
            return [np.zeros(n, int) for n in lengths]
        order = np.argsort(-lengths, kind="stable")
        scores = np.full((len(order), self.k + 1, self.k + 1), -np.inf)
        scores[:, self.k, self.k] = 0
        came_from = []
        for step in range(lengths.max()):
            live = int((lengths > step).sum())
            reached = scores[:live, :, :, None] + self.moves[None, :, :, : self.k]
            best = reached.argmax(1)
            came_from.append(best.astype(np.int16))
            words = [self.forms.get(sentences[i][step], -1) for i in order[:live]]
            scores[:live, :, self.k] = -np.inf
            scores[:live, :, : self.k] = np.take_along_axis(reached, best[:, None], 1)[:, 0] + self.fits[words][:, None]
        last = (scores + self.moves[:, :, self.k]).reshape(len(order), -1).argmax(1)
        before, now = last // (self.k + 1), last % (self.k + 1)
        paths = [np.zeros(n, int) for n in lengths]
        for step in range(lengths.max() - 1, -1, -1):
            live = np.arange(len(came_from[step]))
            for row, tag in zip(order, now[live]):
                paths[row][step] = tag
            earlier = came_from[step][live, before[live], now[live]]
            before[live], now[live] = earlier, before[live].copy()
        return paths


def _shares(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Counts of the last axis as shares, leaning on the shares of the shorter context."""
    return (counts + BACKOFF * shorter) / (counts.sum(-1, keepdims=True) + BACKOFF)


def lemmas_in_context(words: Column, models: dict[int, TagModel], which: Column | None = None) -> Column:
    """(tag, lemma) of every word of an array of words, in order; null stays null.

    ``which`` names the model of each row (default None: the one fitted on everything).
    """

    def tag(sentences: pd.Series, chosen: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(sentences), dtype=object)
        real = sentences.notna()
        for name in chosen[real].unique():
            rows = np.flatnonzero(real & (chosen == name))
            model = models[None if name < 0 else int(name)]
            for row, found in zip(rows, model.lemmatize([list(sentences.iloc[i]) for i in rows])):
                out.iloc[row] = found
        return out

    return F.pandas_udf(tag, TAGGED_WORDS)(words, F.lit(-1) if which is None else which.cast("int"))
