"""Score documents for toxicity from a learned lexicon, misspellings and context.

The lexicon holds words and word stems that set toxic documents apart in labelled rows.  A
Levenshtein automaton runs over the lexicon's trie, so a word one typing error away from a
term is caught too.  The words around each hit tell abuse from quotation: quotation marks and
words of reporting count one way, addressing somebody the other.  A logistic regression,
fitted on the same bounded set of labelled rows, weighs these counts.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsift.llm.graph import saved
from claimsift.llm.text_blocks import tidy

ROWS_PER_LABEL = 4000  # labelled documents of each kind that a model is fitted on
LEXICON_TERMS = 400
STEM_LENGTHS = (4, 5, 6)
MIN_FUZZY_LENGTH = 5  # shorter terms are too close to ordinary words to allow an error
CONTEXT_WORDS = 8  # words looked at before a hit, and half as many after it
REMEMBERED = 100_000  # words and states that a task keeps; only speed depends on it

#: Words that report what others said or wrote, or name a word as such.
REPORTING = frozenset("said says wrote writes called quote quoted word words term means dijo palabra dit mot sagte wort".split())
#: Words that address somebody.
ADDRESS = frozenset("you your you're youre u ur du dich dir dein tú tu te eres usted toi vous t'es".split())
QUOTES = "\"“”„«»‹›"
EDGES = QUOTES + "'‘’.,;:!?()[]{}*#$%&|<>~_-"


class Trie:
    """Lexicon terms as a trie, intersected with the automaton of one edit.

    A state is the set of ``(node, edits)`` that the letters read so far can have reached.  States
    and their transitions are made when a word first needs them.
    """

    def __init__(self, terms: dict[str, float]):
        self.next: list[dict[str, int]] = [{}]
        self.word, self.stem, self.fuzzy = [0.0], [0.0], [False]
        for term, weight in sorted(terms.items()):
            node = 0
            name = term.removesuffix("*")
            for letter in name:
                if letter not in self.next[node]:
                    self.next[node][letter] = len(self.next)
                    self.next.append({})
                    self.word.append(0.0)
                    self.stem.append(0.0)
                    self.fuzzy.append(False)
                node = self.next[node][letter]
            (self.stem if term.endswith("*") else self.word)[node] = weight
            self.fuzzy[node] |= len(name) >= MIN_FUZZY_LENGTH
        self._forget()

    def _forget(self) -> None:
        self._number: dict[frozenset, int] = {}
        self._states: list[frozenset] = []
        self._moves: list[dict[str, int]] = []
        self._ends: list[tuple[float, float, float, float]] = []
        self._known: dict[str, tuple[float, float]] = {}
        self._state({(0, 0)})

    def _state(self, reached: set[tuple[int, int]]) -> int:
        # Leaving out a letter of the term costs an edit but reads nothing.
        full = reached | {(child, 1) for node, edits in reached if not edits for child in self.next[node].values()}
        state = frozenset(x for x in full if not x[1] or (x[0], 0) not in full)
        if state not in self._number:
            self._number[state] = len(self._states)
            self._states.append(state)
            self._moves.append({})
            best = [0.0] * 4
            for node, edits in state:
                if not edits or self.fuzzy[node]:
                    best[edits] = max(best[edits], self.stem[node])
                    best[2 + edits] = max(best[2 + edits], self.word[node])
            self._ends.append(tuple(best))
        return self._number[state]

    def _move(self, at: int, letter: str) -> int:
        reached = set()
        for node, edits in self._states[at]:
            if letter in self.next[node]:
                reached.add((self.next[node][letter], edits))
            if not edits:
                reached.add((node, 1))
                reached.update((child, 1) for child in self.next[node].values())
        self._moves[at][letter] = to = self._state(reached)
        return to

    def match(self, word: str) -> tuple[float, float]:
        """The best weight of a term that the word is or begins with, exactly and with one error."""
        known = self._known.get(word)
        if known is None:
            if len(self._known) > REMEMBERED or len(self._states) > REMEMBERED:
                self._forget()
            at, exact, near = 0, 0.0, 0.0
            for letter in word:
                to = self._moves[at].get(letter)
                at = self._move(at, letter) if to is None else to
                if not self._states[at]:
                    break
                stem, near_stem, _, _ = self._ends[at]
                exact, near = max(exact, stem), max(near, near_stem)
            else:
                exact, near = max(exact, self._ends[at][2]), max(near, self._ends[at][3])
            known = self._known[word] = (exact, 0.0 if exact else near)
        return known


def features(text: str | None, trie: Trie) -> tuple[list[float], int, int]:
    """What the regression weighs, and the numbers of abusive and of quoted hits."""
    raw = (text or "").lower().split()
    words = [w.strip(EDGES) for w in raw]
    found = {w: hit for w in set(words) if w and any(hit := trie.match(w))}
    sums = np.zeros(6)
    abusive = quoted = 0
    for i, word in enumerate(words) if found else ():
        if word not in found:
            continue
        exact, near = found[word]
        before, after = range(max(0, i - CONTEXT_WORDS), i), range(i + 1, min(len(words), i + 1 + CONTEXT_WORDS // 2))
        marks = sum(raw[j].count(q) for j in before for q in QUOTES) + sum(raw[i].partition(word)[0].count(q) for q in QUOTES)
        is_quoted = marks % 2 == 1 or any(words[j] in REPORTING for j in (*before, *after))
        sums[2 * is_quoted] += exact
        sums[2 * is_quoted + 1] += near
        sums[4] = max(sums[4], exact)
        sums[5] += any(words[j] in ADDRESS for j in (*before, *after))
        quoted += is_quoted
        abusive += not is_quoted
    density = 10 * (sums[0] + sums[1]) / math.sqrt(len(words) + 25)
    return [*np.log1p(sums).tolist(), math.log1p(density)], abusive, quoted


class Model(NamedTuple):
    """A fitted scorer: lexicon weights, regression weights and the intercept."""

    terms: dict[str, float]
    weights: np.ndarray
    intercept: float


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of each label that hold a word or stem."""
    for batch in batches:
        counts = (Counter(), Counter())
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            words = {w for raw in (text or "").lower().split() if 3 <= len(w := raw.strip(EDGES)) <= 40}
            counts[toxic].update(words | {w[:n] + "*" for w in words for n in STEM_LENGTHS if len(w) > n})
        names = list(counts[0] | counts[1])
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *(pa.array([c[t] for t in names], pa.int64()) for c in counts)],
                                         ["term", "clean", "toxic"])


def _fit(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """Ridge logistic regression by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    ridge = np.diag([*np.full(x.shape[1] - 1, 1.0), 1e-3])
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weight * (y - p)) - ridge @ beta
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + ridge, slope)
        beta += np.clip(step, -3, 3)
        if np.abs(step).max() < 1e-6:
            break
    return beta[:-1], float(beta[-1])


def learn(documents: DataFrame, labels: DataFrame, *, id_column: str = "doc_id", text: str = "text",
          label: str = "toxic", rows_per_label: int = ROWS_PER_LABEL) -> Model | None:
    """Fit a model on labelled documents, at most ``rows_per_label`` of each label.

    ``labels`` has a row ``(id, label)`` for a document, the label 1 if it is toxic; rows with other
    labels or null ids are ignored.  The rows taken are those with the smallest hashes of their ids,
    so equal tables give equal models.  Without any toxic row there is nothing to learn: None.
    """
    labels = labels.select(F.col(id_column).alias("__id"), F.col(label).cast("int").alias("__toxic"))
    labels = labels.where("__id is not null and __toxic in (0, 1)").distinct()
    total = {r["__toxic"]: r["count"] for r in labels.groupBy("__toxic").count().collect()}
    if not total.get(1):
        return None
    order = F.xxhash64("__id")
    # About twice as many ids as needed have hashes below the bound, so that tasks pass few on to be sorted.
    bound = {k: min(2 ** 63 - 1, int((2 * rows_per_label + 1000) / max(1, total.get(k, 0)) * 2 ** 64) - 2 ** 63) for k in (0, 1)}
    some = [labels.where((F.col("__toxic") == k) & (order <= bound[k])).orderBy(order, "__id").limit(rows_per_label) for k in (0, 1)]
    chosen = F.broadcast(some[0].unionByName(some[1]))  # at most twice rows_per_label ids
    rows = saved(documents.join(chosen, F.col(id_column) == F.col("__id"))
                 .select(F.col(text).alias("text"), F.col("__toxic").alias("toxic")).distinct(), "labelled")
    size = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    toxic, clean = size.get(1, 0), size.get(0, 0)
    if not toxic:
        return None

    counted = rows.mapInArrow(tidy(_terms), "term string, clean long, toxic long").groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    best = (counted.where(F.col("toxic") >= max(3, toxic // 200)).withColumn("odds", odds).where("odds > 1.5")
            .orderBy(F.desc(F.col("toxic") * F.col("odds")), "term").limit(LEXICON_TERMS).collect())
    terms = {r["term"]: r["odds"] for r in best}

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = Trie(terms)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([
                batch.column("toxic"), pa.array([features(t, trie)[0] for t in batch.column("text").to_pylist()], pa.list_(pa.float64()))], ["toxic", "x"])

    sample = rows.mapInArrow(tidy(describe), "toxic int, x array<double>").collect()  # bounded by rows_per_label
    y = np.array([r["toxic"] for r in sample], float)
    share = {k: total.get(k, 0) / max(1, size.get(k, 0)) for k in (0, 1)}
    weight = np.where(y == 1, share[1], share[0])
    return Model(terms, *_fit(np.array([r["x"] for r in sample]), y, weight / weight.mean()))


def score(documents: DataFrame, model: Model | None, *, text: str = "text", result: str = "toxicity") -> DataFrame:
    """Documents with a struct ``result``: ``score`` (0 to 1), ``abusive`` and ``quoted`` hits.

    Only the text decides.  Null and empty texts have no hits and get the score of such a text;
    without a model every score is 0.  A column already called ``result`` is replaced.
    """
    documents = documents.drop(result)
    kind = "struct<score: double, abusive: long, quoted: long>"
    if model is None:
        return documents.withColumn(result, F.struct(F.lit(0.0).alias("score"), F.lit(0).cast("long").alias("abusive"), F.lit(0).cast("long").alias("quoted")))

    @F.arrow_udf(kind)
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from tidy(judged)(batches)

    def judged(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        trie = Trie(model.terms)
        for texts in batches:
            found = [features(value.as_py(), trie) for value in texts]
            margins = np.array([x for x, _, _ in found]).reshape(len(found), -1) @ model.weights + model.intercept if found else np.zeros(0)
            counts = (pa.array([f[k] for f in found], pa.int64()) for k in (1, 2))
            yield pa.StructArray.from_arrays([pa.array(1 / (1 + np.exp(-np.clip(margins, -30, 30)))), *counts], ["score", "abusive", "quoted"])

    return documents.withColumn(result, scored(text))


def without_toxic(documents: DataFrame, model: Model | None, *, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """The documents scored below ``threshold``, with their own columns."""
    return score(documents, model, text=text, result="__toxicity").where(F.col("__toxicity.score") < threshold).drop("__toxicity")
