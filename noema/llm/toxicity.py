"""Toxicity scores from a learned lexicon, misspellings included, read in context."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noema.llm import logistic
from noema.llm.arrow import with_results

# Labelled documents that a model is fitted on. They also bound the words of its lexicon.
SAMPLE_ROWS = 12_000
# Words on either side of a match that make its context.
CONTEXT = 8
# Words, and states of the automaton, that a task remembers.
REMEMBERED = 400_000
STATES = 100_000

_WORD = re.compile(r"[^\W\d_]+")
# The same with single digits or symbols among the letters, as in disguised words.
_JOINED = re.compile("[^\\W\\d_]+(?:(?:[\\d_]|[^\\w\\s\"“”„«»‹›])[^\\W\\d_]+)*")
_QUOTE = re.compile("[\"“”„«»‹›]")
_REPORTS = frozenset(
    "said says wrote called quote quoted writes word words dit écrit mot sagte schrieb wort dijo escribió palabra".split()
)


class Lexicon:
    """A trie of weighted terms, intersected with the Levenshtein automaton of one edit.

    A state holds the trie nodes that the letters read so far lead to, each with its number of
    edits. States are worked out when a word first needs them and then shared by all words with
    that beginning; a word that can't match any more ends in the empty state.
    """

    def __init__(self, terms: dict[str, float]):
        self.terms = terms
        self.children: list[dict[str, int]] = [{}]
        self.weight: list[float | None] = [None]
        for term, weight in terms.items():
            node = 0
            for c in term:
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                    self.weight.append(None)
                node = self.children[node][c]
            self.weight[node] = weight
        self._reset()

    def _reset(self) -> None:
        self.numbers: dict[tuple, int] = {}
        self.states: list[tuple] = []
        self.moves: list[dict[str, int]] = []
        self.ends: list[tuple[float, int]] = []
        self._number(())
        self.start = self._number(((0, 0),))

    def _number(self, state: tuple) -> int:
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            self.moves.append({})
            ends = [(-e, self.weight[n]) for n, e in state if self.weight[n] is not None]
            ends += [(-1, self.weight[m]) for n, e in state if not e for m in self.children[n].values() if self.weight[m] is not None]
            edits, weight = max(ends, default=(-2, 0.0))
            self.ends.append((weight, -edits))
        return self.numbers[state]

    def _move(self, state: int, letter: str) -> int:
        reached: dict[int, int] = {}

        def reach(node: int | None, edits: int) -> None:
            if node is not None:
                reached[node] = min(edits, reached.get(node, edits))

        for node, edits in self.states[state]:
            reach(self.children[node].get(letter), edits)
            if not edits:
                reach(node, 1)  # a letter too many
                for child in self.children[node].values():
                    reach(child, 1)  # another letter
                    reach(self.children[child].get(letter), 1)  # a letter left out
        self.moves[state][letter] = to = self._number(tuple(sorted(reached.items())))
        return to

    def look_up(self, word: str) -> tuple[float, int]:
        """Weight and number of edits of the closest term, the heaviest of equals; (0, 2) if none.

        Words under four letters must match exactly.
        """
        if len(word) < 4:
            return (self.terms[word], 0) if word in self.terms else (0.0, 2)
        if len(self.states) > STATES:
            self._reset()
        state = self.start
        for letter in word:
            to = self.moves[state].get(letter)
            state = self._move(state, letter) if to is None else to
            if not state:
                break
        return self.ends[state]

    def look_up_joined(self, joined: str) -> tuple[list[str], list[tuple[int, float, int]]]:
        """The words in a run of letters with single digits or symbols among them, and the matches.

        A match is the number of its first word, its weight and its edits. Two words with the
        character between them are one disguised term if that is one edit away, unless either is
        a term as it stands.
        """
        words = _WORD.findall(joined)
        found = [self.look_up(word) for word in words]
        if len(words) > 1:
            end = 0
            for n in range(len(words) - 1):
                start, end = end, end + len(words[n]) + 1
                if found[n][1] and found[n + 1][1]:
                    weight, edits = self.look_up(joined[start : end + len(words[n + 1])])
                    if edits < 2:
                        found[n], found[n + 1] = (weight, edits), (0.0, 2)
        return words, [(n, *match) for n, match in enumerate(found) if match[1] < 2]


@dataclass
class Model:
    """Lexicon weights and the logistic regression over a document's matches."""

    lexicon: dict[str, float]
    weights: np.ndarray


def matcher(terms: dict[str, float]) -> Callable[[str], list[float]]:
    """The function from a text to its features; see ``features``."""
    lexicon, known = Lexicon(terms), {}

    def features(text: str) -> list[float]:
        """Matched weight by kind, the heaviest context, and matches per word.

        Misspelled terms count half, and once more by themselves: labels with misspellings correct
        that share, and labels without any leave it as it is.
        A match counts as quoted if a quotation is open before it or its context reports speech,
        and as abuse otherwise.
        """
        if len(known) > REMEMBERED:
            known.clear()
        words, hits = [], []
        for joined in _JOINED.findall(text.lower()):
            found = known.get(joined, False)
            if found is False:
                found = lexicon.look_up_joined(joined)
                # Most are single words without a match. They are remembered as None, which takes no memory of its own.
                found = known[joined] = found if found[1] or len(found[0]) > 1 else None
            if found is None:
                words.append(joined)
                continue
            if found[1]:
                hits += [(len(words) + n, weight, edits) for n, weight, edits in found[1]]
            words += found[0]
        if not hits:
            return [0.0] * 6
        open_quote = _open_quotes(text, {at for at, _, _ in hits}) if _QUOTE.search(text) else set()
        sums, context = [0.0] * 4, 0.0
        for n, (at, weight, edits) in enumerate(hits):
            near = words[max(0, at - CONTEXT) : at + CONTEXT + 1]
            quoted = at in open_quote or not _REPORTS.isdisjoint(near)
            sums[2 * quoted] += weight / (1 + edits)
            sums[2 * quoted + 1] += weight * edits
            if not quoted:
                around = 0.0
                for k in range(n, len(hits)):
                    if hits[k][0] > at + CONTEXT:
                        break
                    around += hits[k][1] / (1 + hits[k][2])
                context = max(context, around)
        return [*np.log1p(sums).tolist(), float(np.log1p(context)), 100 * len(hits) / (len(words) + 20)]

    return features


def _open_quotes(text: str, at: set[int]) -> set[int]:
    """Which of the words numbered ``at`` stand inside quotation marks of one line."""
    out, n = set(), 0
    for line in text.lower().split("\n"):
        for k, part in enumerate(_QUOTE.split(line)):
            for _ in _WORD.finditer(part):
                if k % 2 and n in at:
                    out.add(n)
                n += 1
    return out


def learn_lexicon(texts: DataFrame) -> dict[str, float]:
    """Words that stand out in toxic texts, weighted by their log odds, from ``text, label``.

    Each text counts a word once. A word needs enough toxic texts that chance doesn't explain it.
    """
    totals = dict(texts.groupBy("label").count().collect())
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    odds = F.log((F.col("t") + 0.5) / (toxic + 1.0)) - F.log((F.col("c") + 0.5) / (clean + 1.0))
    split = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
    found = (
        texts.select("label", F.explode(split).alias("word"))
        .groupBy("word").agg(F.sum("label").alias("t"), F.sum(1 - F.col("label")).alias("c"))
        .filter(F.col("t") >= max(3, toxic // 300)).withColumn("odds", odds)
        .filter(F.col("odds") / F.sqrt(1 / (F.col("t") + 0.5) + 1 / (F.col("c") + 0.5)) > 2.4)
    )
    return {r.word: r.odds for r in found.select("word", "odds").collect()}


def fit(docs: DataFrame, labels: DataFrame, most: int = SAMPLE_ROWS) -> Model:
    """Learn from ``labels`` (``doc_id, toxic``) on at most ``most`` labelled documents.

    The lexicon comes from one half of them and the regression from the other, so that words
    picked up by chance get no credit. Only texts and labels are used.
    """
    sample = F.broadcast(logistic.labelled_sample(labels, "toxic", most))  # 16 bytes a row
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = texts.filter("text is not null").join(sample, "doc_id").withColumn("half", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)))

    def measured(lexicon: dict[str, float], part: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        rows = _features(part, ["label"], lexicon).select("row.label", "features").collect()
        return np.array([r.features for r in rows]).reshape(len(rows), 6), np.array([r.label for r in rows], float)

    weights = np.zeros(7)
    features, label = measured(learn_lexicon(texts.filter("half = 0")), texts.filter("half = 1"))
    if len(label):
        weights = logistic.fit(features, label)
    return Model(learn_lexicon(texts), weights)


def _features(docs: DataFrame, keep: list[str], lexicon: dict[str, float]) -> DataFrame:
    def work() -> Callable[[list[bytes]], list]:
        features = matcher(lexicon)
        return lambda texts: [pa.array([features(t.decode()) for t in texts], pa.list_(pa.float64()))]

    return with_results(docs, keep, "features array<double>", work)


def with_scores(docs: DataFrame, keep: list[str], model: Model) -> DataFrame:
    """``row, score``: the columns ``keep`` and the probability of toxicity of every row."""

    def work() -> Callable[[list[bytes]], list]:
        features = matcher(model.lexicon)

        def score(texts: list[bytes]) -> list:
            table = np.array([features(t.decode()) for t in texts]).reshape(len(texts), 6)
            return [pa.array(logistic.predict(model.weights, table), pa.float64())]

        return score

    return with_results(docs, keep, "score double", work)


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, score`` for every row; the score is the probability of being toxic.

    Null and empty texts have no matches and score like any text without them. Without usable
    labels every score is one half. Each row is scored by itself, whatever its doc_id. Other
    columns are left out.
    """
    return with_scores(docs, ["doc_id"], fit(docs, labels)).select("row.doc_id", "score")


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, that score below ``threshold``.

    Without usable labels nothing is known about toxicity, and every row stays.
    """
    model = fit(docs, labels)
    if not model.weights.any():
        return docs
    return with_scores(docs, docs.columns, model).filter(F.col("score") < threshold).select("row.*")
