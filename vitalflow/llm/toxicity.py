"""Toxicity from a learned lexicon, matched with misspellings and weighed by context.

1. The lexicon is learned from labelled documents: words that toxic texts use in
   many different contexts and other texts hardly ever do.  Counting contexts
   rather than documents keeps copies of one text from making its words suspect.
2. The lexicon's trie is intersected with Levenshtein automata: a state is the set
   of (trie node, edits so far) that a word's letters can have reached.  States are
   worked out once, so most words leave the automaton after two or three letters.
   Ordinary words that happen to be near a term are told by their use in harmless
   texts and left out; the term's other misspellings still match.
3. Each match is scored by the words around it: a term in quotation marks or after
   a reporting word is a quotation, any other one abuse.
4. Logistic regression turns a text's counts into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .labelled import held_out, training_labels
from .shared import map_texts, written

WINDOW = 3
QUOTES = "\"“”„«»‘’'`"
REPORTING = frozenset("said says wrote called quote quoted quotes word words term insult insults slur".split())
_EDGES = re.compile(r"^\W+|\W+$")
FEATURES = ("abuse", "misspelled", "quoted")
_CACHE_WORDS = 200_000


class FuzzyLexicon:
    """Finds words within a few edits of a term; ``terms`` says how many edits each one allows, ``ordinary`` words match none."""

    def __init__(self, terms: dict[str, int], ordinary: frozenset[str] = frozenset()):
        self.terms, self.ordinary = terms, ordinary
        self.children: list[dict[str, int]] = [{}]
        self.end: list[str | None] = [None]
        self.allowed: list[int] = [0]  # most edits that any term below a node allows
        for term, edits in terms.items():
            node = 0
            self.allowed[0] = max(self.allowed[0], edits)
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.end.append(None)
                    self.allowed.append(0)
                node = self.children[node][letter]
                self.allowed[node] = max(self.allowed[node], edits)
            self.end[node] = term
        self.ids: dict[frozenset, int] = {frozenset(): 0}
        self.states: list[frozenset] = [frozenset()]
        self.start = self._state({0: 0})
        self.steps: dict[tuple[int, str], int] = {}

    def _state(self, reached: dict[int, int]) -> int:
        todo = list(reached)
        while todo:  # a term's letter may be missing from the word
            node = todo.pop()
            for child in self.children[node].values():
                edits = reached[node] + 1
                if edits <= self.allowed[child] and edits < reached.get(child, 99):
                    reached[child] = edits
                    todo.append(child)
        key = frozenset(reached.items())
        if key not in self.ids:
            self.ids[key] = len(self.states)
            self.states.append(key)
        return self.ids[key]

    def _step(self, state: int, letter: str) -> int:
        reached: dict[int, int] = {}
        for node, edits in self.states[state]:
            options = [(node, edits + 1)]  # an extra letter
            options += [(child, edits + (other != letter)) for other, child in self.children[node].items()]
            for at, cost in options:
                if cost <= self.allowed[at] and cost < reached.get(at, 99):
                    reached[at] = cost
        return self._state(reached)

    def find(self, word: str) -> tuple[int, str] | None:
        """The nearest term in reach of the word, if there is one, after the edits between them."""
        if word in self.ordinary:
            return None
        state = self.start
        for letter in word:
            after = self.steps.get((state, letter))
            if after is None:
                after = self.steps[state, letter] = self._step(state, letter)
            if not after:
                return None
            state = after
        ends = ((edits, self.end[node]) for node, edits in self.states[state])
        return min(((edits, term) for edits, term in ends if term and edits <= self.terms[term]), default=None)


def edits_for(term: str) -> int:
    """Edits that still leave a term recognisable: none for short terms, one from five letters, two from nine."""
    return (len(term) >= 5) + (len(term) >= 9)


def learn_lexicon(docs: DataFrame, labels: DataFrame, min_contexts: int = 12, min_lift: float = 20.0,
                  size: int = 2000) -> list[str]:
    """Terms of toxic texts; ``docs`` has ``id`` and ``text``, ``labels`` a bounded number of ``id`` and ``label``."""
    words = F.split(F.lower("text"), r"[^\p{L}\p{N}]+")
    used = docs.join(F.broadcast(labels), "id").select("label", words.alias("words"))
    pairs = used.select("label", F.explode(F.arrays_zip(
        F.col("words").alias("before"), F.slice("words", 2, F.greatest(F.size("words") - 1, F.lit(0))).alias("word"))).alias("p")) \
        .where("length(p.word) >= 3").groupBy("p.word", "p.before").agg(F.max("label").alias("toxic"), F.min("label").alias("clean"))
    counted = pairs.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("clean")).alias("clean")).where(
        F.col("toxic") >= min_contexts)
    odds = labels.agg(F.sum("label"), F.sum(1 - F.col("label"))).first()
    if not odds[0] or not odds[1]:
        return []
    lift = (F.col("toxic") / odds[0]) / ((F.col("clean") + 0.5) / odds[1])
    rows = counted.where(lift >= min_lift).orderBy(F.desc("toxic"), "word").limit(size).collect()  # at most ``size``
    return [r.word for r in rows]


def ordinary_words(docs: DataFrame, labels: DataFrame, terms: dict[str, int], max_lift: float = 5.0) -> frozenset[str]:
    """Words a few edits from a term that harmless texts use about as often as toxic ones, so no misspellings."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, seen, found = FuzzyLexicon(terms), {}, Counter()
        for batch in batches:
            for label, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                near = {_EDGES.sub("", token) for token in set((text or "").lower().split()) if (_match(token, lexicon, seen) or (0,))[0]}
                found.update((word, label) for word in near)
        yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in found], pa.string()), pa.array([x for _, x in found], pa.int32()),
                                          pa.array(list(found.values()), pa.int64())], names=["word", "label", "texts"])

    odds = labels.agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")).first()
    if not terms or not odds.toxic or not odds.clean:
        return frozenset()
    used = docs.join(F.broadcast(labels), "id").select("label", "text").mapInArrow(count, "word string, label int, texts long")
    counted = used.groupBy("word").agg(F.sum(F.col("texts") * F.col("label")).alias("toxic"),
                                       F.sum(F.col("texts") * (1 - F.col("label"))).alias("clean"))
    shared = counted.where((F.col("clean") > 0) & (F.col("toxic") / odds.toxic < max_lift * F.col("clean") / odds.clean))
    return frozenset(r.word for r in shared.select("word").collect())  # near misses in the labelled texts at most


def _match(token: str, lexicon: FuzzyLexicon, cache: dict) -> tuple[int, str] | None:
    if token not in cache:
        if len(cache) >= _CACHE_WORDS:
            cache.clear()
        cache[token] = lexicon.find(_EDGES.sub("", token))
    return cache[token]


def context_counts(text: str, lexicon: FuzzyLexicon, cache: dict) -> tuple[int, int, int]:
    """How many terms a text holds as abuse, as misspelled abuse and as quotation."""
    tokens = text.lower().split()
    abuse = misspelled = quoted = 0
    for at, token in enumerate(tokens):
        found = _match(token, lexicon, cache)
        if found is None:
            continue
        before, after = tokens[max(0, at - WINDOW): at + 1], tokens[at: at + WINDOW + 1]
        marked = any(t[0] in QUOTES for t in before) and any(t.rstrip(".,;:!?")[-1:] in QUOTES and t.rstrip(".,;:!?") for t in after)
        if marked or any(_EDGES.sub("", t) in REPORTING for t in before[:-1]):
            quoted += 1
        elif found[0]:
            misspelled += 1
        else:
            abuse += 1
    return abuse, misspelled, quoted


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights (intercept first) of a logistic regression, by Newton's method."""
    x = np.hstack([np.ones((len(x), 1)), x])
    weights, keep = np.zeros(x.shape[1]), np.diag([1e-3] + [penalty] * (x.shape[1] - 1))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + keep, x.T @ (y - p) - keep @ weights)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def toxicity_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    label_col: str = "toxic", training_limit: int = 20_000) -> DataFrame:
    """One row per input row: id, ``held_out``, ``score``, ``predicted`` and the match counts.

    Lexicon and weights are learned from at most ``training_limit`` labelled rows,
    none of them held out.  Null texts count as empty.  Without labels of both
    classes no term is known and every row gets the same score.
    """
    known = written(training_labels(labels, id_col, label_col, training_limit), "training-labels")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    terms = {t: edits_for(t) for t in learn_lexicon(rows, known)}
    ordinary = ordinary_words(rows, known, terms)
    shared: dict = {}  # one automaton and one word cache per Python process

    def match(texts: list[bytes]) -> list[pa.Array]:
        if not shared:
            shared.update(lexicon=FuzzyLexicon(terms, ordinary), cache={})
        found = [context_counts(t.decode(), shared["lexicon"], shared["cache"]) for t in texts]
        return [pa.array(column, pa.int32()) for column in np.array(found, np.int32).reshape(-1, 3).T.copy()]

    matched = written(map_texts(rows, ", ".join(f"{f} int" for f in FEATURES), match), "matches")
    sample = matched.join(F.broadcast(known), "id").select(*FEATURES, "label").limit(2 * training_limit).toPandas()
    weights = fit_logistic(np.log1p(sample[list(FEATURES)].to_numpy(float)), sample["label"].to_numpy(float)) \
        if sample["label"].nunique() == 2 else np.zeros(len(FEATURES) + 1)
    odds = sum((F.log1p(f) * float(w) for f, w in zip(FEATURES, weights[1:], strict=True)), F.lit(float(weights[0])))
    score = 1 / (1 + F.exp(-odds))
    return matched.select(F.col("id").alias(id_col), held_out("id").alias("held_out"), score.alias("score"),
                          (score >= 0.5).cast("int").alias("predicted"), *FEATURES)
