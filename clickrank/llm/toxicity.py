"""Toxicity scores from a weighted lexicon.

Texts are folded first: lower case, look-alike letters of other alphabets and
digits or signs that stand for letters become plain letters. An Aho-Corasick
automaton then finds all lexicon terms in one pass. A term is the beginning of
a word, so it also finds inflected and compound forms. Terms inside an exception
phrase don't count. The weights found are divided by a slowly growing function of
the text's length, and a logistic curve turns the result into a probability.

The lexicon, the exceptions and the curve are learned from labelled texts.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrank.llm.corpus import extended, labelled_sample

#: Letters of other alphabets, digits and signs, each above the Latin letter that it can stand for.
_LOOKALIKES = ("аеорсухіјѕԁһкмтвнгӏαεορυικντβ" "0134578@$€",
               "aeopcyxijsdhkmtbhrlaeopuikvtb" "oieastbase")
#: Lengths of the word beginnings that can be terms.
TERM_LENGTHS = range(3, 13)


class _Folding(dict):
    """Translation of characters, filled as they are met: other letters stay, anything else parts words."""

    def __missing__(self, code: int) -> int:
        self[code] = code if chr(code).isalpha() else 32
        return self[code]


_FOLDING = _Folding(zip(map(ord, _LOOKALIKES[0]), map(ord, _LOOKALIKES[1]), strict=True))


def folded_words(text: str | None) -> list[str]:
    return (text or "").lower().translate(_FOLDING).split()


@dataclass
class ToxicityLexicon:
    """Terms with weights, exception phrases (of two folded words), and the curve's slope and offset."""

    terms: dict[str, float]
    exceptions: frozenset[str] = frozenset()
    slope: float = 1.0
    offset: float = -2.0
    _automaton: object = field(default=None, repr=False, compare=False)

    def __getstate__(self):
        return vars(self) | {"_automaton": None}

    def matches(self, words: list[str]) -> list[str]:
        """The terms found in a folded text, without those in exception phrases."""
        if not self.terms:
            return []
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for term in self.terms:
                self._automaton.add_word(" " + term, (term, False))
            for phrase in self.exceptions:
                self._automaton.add_word(f" {phrase} ", (phrase, True))
            self._automaton.make_automaton()
        found, excepted = [], set()
        for end, (term, exception) in self._automaton.iter(" " + " ".join(words) + " "):
            if exception:
                start = end - len(term)
                excepted.update((start, start + term.index(" ") + 1))  # where its two words begin
            else:
                found.append((end + 1 - len(term), term))
        return [term for start, term in found if start not in excepted]

    def density(self, words: list[str], found: list[str]) -> float:
        """The weight found, relative to the text's length."""
        return sum(map(self.terms.__getitem__, found)) / np.log(np.e + len(words))

    def score(self, text: str | None) -> tuple[float, list[str]]:
        """The probability that a text is toxic, and the terms found in it."""
        words = folded_words(text)
        found = self.matches(words)
        return float(1 / (1 + np.exp(-self.slope * self.density(words, found) - self.offset))), found


def _choose_terms(toxic: Counter, clean: Counter, toxic_texts: int, clean_texts: int) -> dict[str, float]:
    """Word beginnings that are in toxic texts far more often than chance allows.

    The bound is a Chernoff bound with room for as many tests as there are
    beginnings. Of beginnings of one another the strongest stays, and the longest of equals.
    """
    share = toxic_texts / (toxic_texts + clean_texts)
    needed = np.log(max(2, len(toxic))) + 5

    def weight(times: int, other: int) -> float:
        """The log odds of a term in so many toxic and clean texts, 0 without enough evidence."""
        part = times / max(1, times + other)
        if part <= max(0.5, share):
            return 0.0
        evidence = times * np.log(part / share) + (other * np.log((1 - part) / (1 - share)) if other else 0)
        odds = np.log((times + 2) / (toxic_texts + 4)) - np.log((other + 2) / (clean_texts + 4))
        return float(odds) if evidence >= needed and odds >= 2 else 0.0

    found = {term: value for term, times in toxic.items() if (value := weight(times, clean[term]))}
    chosen: dict[str, float] = {}
    for term in sorted(found, key=lambda t: (-found[t], -len(t), t)):
        # What the chosen terms that begin with this one don't explain already.
        longer = [t for t in chosen if t.startswith(term)]
        rest = weight(toxic[term] - sum(toxic[t] for t in longer), clean[term] - sum(clean[t] for t in longer)) if longer else 1
        if rest and not any(term[:k] in chosen for k in TERM_LENGTHS if k < len(term)):
            chosen[term] = found[term]
    return chosen


def _fit_curve(density: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a lightly regularised logistic regression."""
    inputs = np.c_[density, np.ones(len(density))]
    solution = np.array([1.0, -1.0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ solution, -30, 30)))
        gradient = inputs.T @ (chance - toxic) + 0.1 * solution
        step = np.linalg.solve((inputs * (chance * (1 - chance))[:, None]).T @ inputs + 0.1 * np.eye(2), gradient)
        solution = solution - np.clip(step, -2, 2)
    return float(solution[0]), float(solution[1])


def fit(texts: list[str], toxic: list[int]) -> ToxicityLexicon:
    """Learn a lexicon from labelled texts held in memory; equal texts count once."""
    examples = {text: int(label) for text, label in zip(texts, toxic)}
    words = [folded_words(text) for text in examples]
    labels = np.array(list(examples.values()))
    counts = [Counter(), Counter()]
    for found, label in zip(words, labels):
        counts[label].update({word[:k] for word in set(found) for k in TERM_LENGTHS if k <= len(word)})
    toxic_texts = int(labels.sum()) if len(labels) else 0
    if not 0 < toxic_texts < len(labels):
        return ToxicityLexicon({})
    lexicon = ToxicityLexicon(_choose_terms(counts[1], counts[0], toxic_texts, len(labels) - toxic_texts))
    matched = [lexicon.matches(found) for found in words]
    # Two-word phrases around a term that only clean texts have are exceptions.
    phrases = [Counter(), Counter()]
    for found, terms, label in zip(words, matched, labels):
        if terms:
            begins = tuple(set(terms))
            phrases[label].update({" ".join(pair) for pair in zip(found, found[1:])
                                   if pair[0].startswith(begins) or pair[1].startswith(begins)})
    lexicon = ToxicityLexicon(lexicon.terms, frozenset(p for p, n in phrases[0].items() if n >= 3 and not phrases[1][p]))
    density = np.array([lexicon.density(found, lexicon.matches(found)) for found in words])
    lexicon.slope, lexicon.offset = _fit_curve(density, labels)
    return lexicon


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", each: int = 4000, text: str = "text",
          key: str = "doc_id") -> ToxicityLexicon:
    """Fit a lexicon on a sample of about ``each`` labelled texts of either class."""
    drawn = labelled_sample(labels.where(F.col(label).isin(0, 1)).select(key, label), label, each, key)
    # At most four times ``each`` rows of two numbers, so they are broadcast.
    sample = docs.select(key, text).join(F.broadcast(drawn), key).where(F.length(text) > 0).select(text, label).toPandas()
    return fit(sample[text].tolist(), sample[label].tolist())


def score_toxicity(docs: DataFrame, lexicon: ToxicityLexicon, text: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``toxic_terms``, the terms found in
    the whole text (existing columns are replaced). NULL and empty texts score as texts without a term."""
    schema = extended(docs.schema, {"score": "double", "toxic_terms": "array<string>"})
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def run(batches):
        for batch in batches:
            scores = [shared.value.score(x) for x in batch.column(text).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in schema.names[:-2]), pa.array([x[0] for x in scores], pa.float64()),
                 pa.array([x[1] for x in scores], pa.list_(pa.string()))], schema.names)

    return docs.mapInArrow(run, schema)
