"""Toxicity scores from a learned lexicon, matched with misspellings and read in context.

The lexicon holds word stems that labelled toxic texts use far more often than others. A
Levenshtein automaton is run along the lexicon's trie, so terms with one letter left out,
added, replaced (also by a digit or symbol) or swapped with the next are found too. Words
that clean texts use are spared, however close they are to a term.
Windows of words around each hit tell quoted terms from abuse, and a logistic regression
on the labelled texts weighs it all.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import with_text_columns, word_codes

LETTERS = re.compile(r"[^\W\d_]+")
QUOTES = '"“”„«»‹›'
#: From its first letter or digit to its last, a word as it is written.
UNSPLIT = re.compile(r"[^\W_](?:.*[^\W_])?", re.DOTALL)
#: Stems have so many letters, and one edit is allowed from FUZZY_LETTERS on. Shorter stems
#: are close to too many words, so there an edit is allowed in whole words of WORD_LETTERS.
STEM_LETTERS, FUZZY_LETTERS, WORD_LETTERS = range(3, 11), 6, 4
#: Follows the last letter of a word.
END = "\0"
#: Terms are so many times likelier in toxic texts than in clean ones.
LEAST_ODDS = 20
#: Words on each side of a hit that count as its context.
WINDOW = 10
EXACT, MISSPELLED = 1, 2


def readings(word: str) -> list[str]:
    """The runs of letters in a word, and the word unsplit if digits or symbols are inside it."""
    runs = LETTERS.findall(word)
    if runs and runs[0] != word:
        unsplit = UNSPLIT.search(word).group()
        if unsplit not in runs:
            runs.append(unsplit)
    return runs


class TermAutomaton:
    """Finds words that begin with a stem, or with a long one that is a single edit away.

    Also finds those a single edit away from one of ``words`` as a whole. An edit leaves out,
    adds or replaces a letter or swaps two neighbours. Words whose ``resemblance`` is among
    the ``spared`` never count as misspelled.

    A state is the set of trie nodes that the letters so far can stand for, each with the
    edits used, or with the letter that has to come next to complete a swap. States are
    worked out when first met and then kept.
    """

    def __init__(self, stems: Iterable[str], words: Iterable[str] = (), spared: Iterable[str] = ()):
        self.spared = frozenset(spared)
        self.next: list[dict[str, int]] = [{}]
        #: The edits allowed to a term that ends at the node, -1 if none ends there.
        self.ends: list[int] = [-1]
        self.fuzzy: list[bool] = [False]
        for term, edits in [*((s, int(len(s) >= FUZZY_LETTERS)) for s in stems), *((w + END, 1) for w in words)]:
            at, path = 0, [0]
            for c in term:
                if c not in self.next[at]:
                    self.next[at][c] = len(self.next)
                    self.next.append({})
                    self.ends.append(-1)
                    self.fuzzy.append(False)
                at = self.next[at][c]
                path.append(at)
            self.ends[at] = edits
            for node in path if edits else []:
                self.fuzzy[node] = True
        self.states: dict[frozenset, dict] = {}
        self.start = self._state(frozenset([(0, 0)]))

    def _state(self, nodes: frozenset) -> dict:
        """Transitions by letter; under "" what a word that is here has matched so far."""
        if nodes not in self.states:
            found = [EXACT + used for node, used in nodes if used in (0, 1) and used <= self.ends[node]]
            self.states[nodes] = {"": min(found, default=0), None: nodes}
        return self.states[nodes]

    def _step(self, state: dict, c: str) -> dict:
        reached = set()
        for node, used in state[None]:
            if used not in (0, 1):
                if used == c:
                    reached.add((node, 1))
                continue
            if c in self.next[node]:
                reached.add((self.next[node][c], used))
            if not used and self.fuzzy[node]:
                reached.add((node, 1))
                for skipped, other in self.next[node].items():
                    reached.add((other, 1))
                    if c in self.next[other]:
                        reached.add((self.next[other][c], 1))
                        reached.add((self.next[other][c], skipped))
        alive = frozenset((node, used) for node, used in reached if not used or (self.fuzzy[node] and (node, 0) not in reached))
        state[c] = self._state(alive)
        return state[c]

    def resemblance(self, word: str) -> tuple[int, str]:
        """EXACT, MISSPELLED or 0 for a lower-case word, and its beginning that matches, with END if that is all of it."""
        state, best, part = self.start, 0, ""
        for i, c in enumerate(word + END, 1):
            state = state.get(c) or self._step(state, c)
            found = state[""]
            if found and not best or found == EXACT:
                best, part = found, (word + END)[:i]
            if best == EXACT or not state[None]:
                break
        return best, part

    def match(self, word: str) -> int:
        """EXACT, MISSPELLED or 0 for a lower-case word; 0 for a spared one."""
        found, part = self.resemblance(word)
        return 0 if found == MISSPELLED and part in self.spared else found

    def kind(self, word: str) -> int:
        """The best match among the readings of a lower-case word."""
        return min(filter(None, map(self.match, readings(word))), default=0)


def hit_features(kinds: np.ndarray, quotes: np.ndarray) -> list[float]:
    """What the regression sees of a text, from its words' matches and quotation marks."""
    hits = np.flatnonzero(kinds)
    if not len(hits):
        return [0.0] * 5 + [float(np.log1p(len(kinds)))]
    marks = np.concatenate([[0], np.cumsum(quotes)])
    before, after = np.maximum(hits - WINDOW, 0), np.minimum(hits + WINDOW + 1, len(kinds))
    quoted = (marks[hits + 1] > marks[before]) & (marks[after] > marks[hits])
    exact = kinds[hits] == EXACT
    together = np.searchsorted(hits, after) - np.searchsorted(hits, before)
    # A misspelled term counts like any other; its own count lets the regression correct that.
    direct, cited, misspelled = (~quoted).sum(), quoted.sum(), (~exact & ~quoted).sum()
    counts = [np.log1p(direct), np.log1p(misspelled), np.log1p(cited), np.log(together.max())]
    return [*map(float, counts), float(min(1, 20 * direct / len(kinds))), float(np.log1p(len(kinds)))]


@dataclass
class ToxicityModel:
    """What finds the lexicon's terms, and the regression's weights, bias first."""

    terms: TermAutomaton
    weights: np.ndarray

    def probability(self, features: np.ndarray) -> np.ndarray:
        """The chance of each row of features to be toxic."""
        return 1 / (1 + np.exp(-np.clip(self.weights[0] + features @ self.weights[1:], -30, 30)))


def _stem_counts(texts: DataFrame, text_column: str, stems: frozenset[str] | None = None, at_least: int = 1) -> dict[str, int]:
    """How many texts have a word with each stem; all stems if none are given."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(text_column).to_pylist():
                words = set(LETTERS.findall(text.lower()))
                own = {w[:n] for w in words for n in STEM_LETTERS if n <= len(w)}
                found.update(own if stems is None else own & stems)
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], names=["stem", "n"])

    sums = texts.select(text_column).mapInArrow(count, "stem string, n long").groupBy("stem").agg(F.sum("n").alias("n"))
    return dict(map(tuple, sums.filter(F.col("n") >= at_least).collect()))


def choose_stems(toxic: dict[str, int], clean: dict[str, int], n_toxic: int, n_clean: int, most: int = 5000) -> list[str]:
    """The stems that mark toxic texts: at least twenty times likelier there, and not by chance."""
    base = n_toxic / (n_toxic + n_clean)
    least = np.log(len(toxic) + 1) + 3

    def marks(stem: str) -> float:
        t, c = toxic[stem], clean.get(stem, 0)
        share = t / (t + c)
        evidence = t * np.log(share / base) + (c * np.log((1 - share) / (1 - base)) if c else 0)
        odds = (t + 0.5) / (n_toxic + 1) / ((c + 0.5) / (n_clean + 1))
        return float(evidence) if share > base and odds >= LEAST_ODDS and evidence >= least else 0.0

    found = {s: e for s in toxic if (e := marks(s))}
    # A longer stem that covers nearly as many texts is the better one ...
    covered = {s[:-1] for s in found if toxic[s] >= 0.9 * toxic.get(s[:-1], 0)}
    found = {s: e for s, e in found.items() if s not in covered}
    # ... and otherwise the shorter one stands for all that begin with it.
    found = {s: e for s, e in found.items() if not any(s[:n] in found for n in range(STEM_LETTERS[0], len(s)))}
    return sorted(found, key=lambda s: (-found[s], s))[:most]


def _word_counts(texts: DataFrame, text_column: str, find: Callable[[str], list[str]]) -> list[tuple[str, int, int]]:
    """What ``find`` names in the texts' lower-case words, and in how many toxic and clean texts."""

    def compute():
        def run(texts: pa.Array) -> dict:
            words, codes, starts = word_codes(texts)
            named = [find(w.lower()) for w in words.to_pylist()]
            some = np.array([bool(n) for n in named], dtype=bool)
            own = (codes[a:b] for a, b in zip(starts, starts[1:]))
            return {"_word": [list({w for c in np.unique(o[some[o]]) for w in named[c]}) for o in own]}

        return run

    found = with_text_columns(texts, text_column, "_word array<string>", compute, ["_toxic"])
    counts = found.select("_toxic", F.explode("_word").alias("_word")).groupBy("_word")
    return list(map(tuple, counts.agg(F.count_if(F.col("_toxic") == 1), F.count_if(F.col("_toxic") == 0)).collect()))


def learn_terms(texts: DataFrame, stems: list[str], n_toxic: int, n_clean: int, text_column: str = "text") -> TermAutomaton:
    """Add to the stems what tells their misspellings from other words, by texts with a ``_toxic`` label.

    That is the whole words that short stems stand for in toxic texts, and what clean texts
    hold that resembles a term.
    """
    short = frozenset(s for s in stems if len(s) < FUZZY_LETTERS)

    def whole(word: str) -> list[str]:
        return [w for w in LETTERS.findall(word) if len(w) >= WORD_LETTERS and any(w[:n] in short for n in range(STEM_LETTERS[0], FUZZY_LETTERS))]

    words = sorted(w for w, toxic, _ in _word_counts(texts, text_column, whole) if toxic)
    terms = TermAutomaton(stems, words)

    def close(word: str) -> list[str]:
        return [part for found, part in map(terms.resemblance, readings(word)) if found == MISSPELLED]

    def usual(toxic: int, clean: int) -> bool:
        return clean > 0 and (toxic + 0.5) / (n_toxic + 1) < LEAST_ODDS * (clean + 0.5) / (n_clean + 1)

    return TermAutomaton(stems, words, [w for w, toxic, clean in _word_counts(texts, text_column, close) if usual(toxic, clean)])


def _features(docs: DataFrame, terms: TermAutomaton, text_column: str, returned: list[str]) -> DataFrame:
    """Add ``_features`` (array of double) to the returned columns."""

    def compute():
        def run(texts: pa.Array) -> dict:
            words, codes, starts = word_codes(texts)
            kinds = np.array([terms.kind(w.lower()) for w in words.to_pylist()], dtype=np.int8)
            quotes = pc.match_substring_regex(words, f"[{QUOTES}]").to_numpy(zero_copy_only=False)
            return {"_features": [hit_features(kinds[codes[a:b]], quotes[codes[a:b]]) for a, b in zip(starts, starts[1:])]}

        return run

    return with_text_columns(docs, text_column, "_features array<double>", compute, returned)


def fit_regression(features: np.ndarray, labels: np.ndarray, ridge: float = 0.5, rounds: int = 50) -> np.ndarray:
    """Logistic regression by Newton's method; returns the bias and the weights."""
    x = np.column_stack([np.ones(len(labels)), features])
    penalty = np.diag([1e-3] + [ridge] * features.shape[1])
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (chance - labels) + penalty @ weights
        step = np.linalg.solve((x * (chance * (1 - chance))[:, None]).T @ x + penalty, gradient)
        weights -= step * min(1, 5 / max(float(np.abs(step).max()), 1e-12))
        if np.abs(step).max() < 1e-8:
            break
    return weights


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    train_on: Column,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_rows: int = 20_000,
) -> ToxicityModel:
    """Learn from at most ``max_rows`` labelled documents for which ``train_on`` holds.

    They are those with the smallest hashes of their ids. NULL labels and labels without a
    document teach nothing; with none at all every text scores one half.
    """
    chosen = labels.filter(train_on & F.col(label_column).isNotNull()).select(id_column, F.col(label_column).cast("double").alias("_toxic"))
    chosen = chosen.orderBy(F.xxhash64(id_column), "_toxic").limit(max_rows)
    # The labels are at most max_rows.
    known = docs.filter(F.col(text_column).isNotNull()).select(id_column, text_column).join(F.broadcast(chosen), id_column).cache()
    try:
        n_toxic, n_clean = known.agg(F.count_if(F.col("_toxic") == 1), F.count_if(F.col("_toxic") == 0)).first()
        if not n_toxic or not n_clean:
            return ToxicityModel(TermAutomaton([]), np.array([0.0 if n_toxic == n_clean else 3.0 if n_toxic else -3.0, *[0.0] * 6]))
        toxic = _stem_counts(known.filter("_toxic = 1"), text_column, at_least=4)
        clean = _stem_counts(known.filter("_toxic = 0"), text_column, frozenset(toxic))
        stems = choose_stems(toxic, clean, n_toxic, n_clean)
        terms = learn_terms(known, stems, n_toxic, n_clean, text_column)
        rows = _features(known, terms, text_column, ["_toxic"]).collect()
    finally:
        known.unpersist()
    return ToxicityModel(terms, fit_regression(np.array([r["_features"] for r in rows]), np.array([r["_toxic"] for r in rows])))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text", threshold: float = 0.3, returned: list[str] | None = None
) -> DataFrame:
    """Add ``score`` (0 to 1, higher is more likely toxic) and ``predicted`` (1 from the threshold on).

    NULL and empty texts get the score of a text without words. Columns of ``docs`` with
    these names are replaced, and repeated rows score alike. An empty table gives an empty result.
    """
    returned = [c for c in (returned or docs.columns) if c.lower() not in ("score", "predicted", "_features")]
    found = _features(docs, model.terms, text_column, returned)
    bias, *weights = map(float, model.weights)
    total = F.lit(bias)
    for i, w in enumerate(weights):
        total += F.col("_features")[i] * w
    score = 1 / (1 + F.exp(-total))
    return found.withColumn("score", score).drop("_features").withColumn("predicted", (F.col("score") >= threshold).cast("int"))
