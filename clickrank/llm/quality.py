"""Text quality by co-training on two views of a document.

One classifier sees the text's content, the other what is known of its page: where
it was found and how the page is built. Both start from few labels. In every round
each classifier labels the unlabelled documents that it is surest of, and the other one
learns from them. All unlabelled documents take part: Spark sums what a step of the fit needs
of them, and the certainty from which a classifier may teach is a quantile over them all. Labels that neither classifier learned from then calibrate the two and
weigh them against each other. Every document is scored, also one whose text is NULL or empty
or that has no page: those have a view of zeros.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrank.llm.corpus import extended, labelled_sample
from clickrank.llm.textbytes import slices, text_buffer, words

#: Every round reads all documents ``1 + STEPS`` times, so a few large rounds are cheaper than many small ones.
ROUNDS = 3
#: Part of the unlabelled documents that each classifier labels in a round.
ADDED_SHARE = 0.08
#: Probability of its label from which on a classifier may teach it.
SURE = 0.9
#: Newton steps of a round over the documents labelled so far.
STEPS = 4
#: Steps of the scale of certainty on which documents are ranked, and parts that equally sure ones are divided into.
_STEPS, _PARTS = 2048, 32
_PLACES = _STEPS * _PARTS

_KIND = np.full(256, 3)  # kinds of bytes: 0 capital, 1 digit, 2 sentence mark, 3 other sign, 4 line end, 5 beyond ASCII, 6 the rest
_KIND[ord("A"):ord("Z") + 1] = 0
_KIND[ord("0"):ord("9") + 1] = 1
_KIND[[ord(c) for c in ".,;:!?'\"-()"]] = 2
_KIND[[10, 13]] = 4
_KIND[128:] = 5
_KIND[[9, 32, *range(ord("a"), ord("z") + 1)]] = 6


def _distinct_share(values: np.ndarray) -> float:
    return len(np.unique(values)) / len(values) if len(values) else 1.0


def content_features(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A row of numbers for each text: sizes, kinds of bytes, and how much of its wording is new."""
    hashed, before = words(data, bounds)
    found = np.zeros((len(bounds) - 1, 12), np.float32)
    for row, (a, b, first, last) in enumerate(zip(bounds[:-1], bounds[1:], before[:-1], before[1:])):
        size, own = max(1, b - a), hashed[first:last]
        kinds = np.bincount(_KIND[data[a:b]], minlength=7)[:6] / size
        pairs = own[1:] * np.uint64(3) + own[:-1]
        found[row] = [np.log1p(size), np.log1p(len(own)), size / max(1, len(own)) / 10, _distinct_share(own),
                      _distinct_share(pairs), float(b == a), *kinds]
    return found


def add_content_view(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, with the array column ``content_view``."""
    schema = extended(docs.drop(text).schema, {"content_view": "array<float>"})

    def run(batches):
        for batch in batches:
            data, bounds = text_buffer(batch.column(text))
            rows = [content_features(data[bounds[a]:bounds[b]], bounds[a:b + 1] - bounds[a]) for a, b in slices(bounds)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in schema.names[:-1]),
                 pa.array([x for part in rows for x in part], pa.list_(pa.float32()))], schema.names)

    return docs.mapInArrow(run, schema)


def page_view(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """One row for each document that a page's address ends in: ``doc_id`` and the
    array ``page_view``, the mean over all its pages."""
    address, body = F.coalesce(F.col(url), F.lit("")), F.coalesce(F.col(html), F.lit(""))
    size = F.log1p(F.length(body).cast("double"))
    tags = [F.log1p(F.regexp_count(body, F.lit(tag)).cast("double")) for tag in ("<p", "<a ", "<li", "<script", "class=\"ad")]
    parts = [address.startswith("https").cast("double"), address.contains("?").cast("double"), address.contains("#").cast("double"),
             F.length(address) / 100.0, F.regexp_count(address, F.lit("/")) / 10.0, F.regexp_count(address, F.lit("-")).cast("double")]
    number = F.regexp_extract(address, r"/(\d{1,18})(?:\.html?)?/?(?:[?#].*)?$", 1)
    numbers = [part.cast("double") for part in (F.lit(1.0), size, *tags, *parts)]
    found = pages.where(number != "").select(number.cast("bigint").alias("doc_id"), *(part.alias(f"_{k}") for k, part in enumerate(numbers)))
    return found.groupBy("doc_id").agg(F.array(*(F.avg(f"_{k}") for k in range(len(numbers)))).cast("array<float>").alias("page_view"))


#: Length of a page view; a document without a page has zeros.
PAGE_FEATURES = 13
_NAMES = 16
#: Lengths of the two views.
CONTENT_FEATURES, METADATA_FEATURES = 12, PAGE_FEATURES + 2 * _NAMES


def metadata_view(page="page_view", names=("source", "lang")):
    """The page's numbers, followed by indicators for the hashes of the documents' ``names`` columns."""
    indicators = [(F.pmod(F.xxhash64(name), F.lit(_NAMES)) == k).cast("float") for name in names for k in range(_NAMES)]
    return F.concat(F.coalesce(F.col(page), F.array_repeat(F.lit(0.0).cast("float"), PAGE_FEATURES)), F.array(*indicators))


@dataclass
class _Logistic:
    """Logistic regression on standardised inputs and their squares."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, inputs: np.ndarray, labels: np.ndarray) -> _Logistic:
        model = cls(inputs.mean(axis=0), inputs.std(axis=0) + 1e-6, np.zeros(2 * inputs.shape[1] + 1))
        for _ in range(25):
            if model.step(inputs, labels) < 1e-4:
                break
        return model

    def expand(self, inputs: np.ndarray) -> np.ndarray:
        scaled = np.clip((inputs - self.centre) / self.spread, -8, 8)
        return np.c_[scaled, scaled**2, np.ones(len(scaled))]

    def slope(self, expanded: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The gradient and the Hessian of the loss."""
        chance = 1 / (1 + np.exp(-np.clip(expanded @ self.weights, -30, 30)))
        return expanded.T @ (chance - labels), (expanded * (chance * (1 - chance))[:, None]).T @ expanded

    def step(self, inputs: np.ndarray, labels: np.ndarray, gradient=0.0, hessian=0.0, ridge: float = 1.0) -> float:
        """One Newton step over the given rows and others, whose sums are given. Returns its largest part."""
        own = self.slope(self.expand(inputs), labels)
        penalty = ridge * np.eye(len(self.weights))
        step = np.linalg.solve(own[1] + hessian + penalty, own[0] + gradient + penalty @ self.weights)
        self.weights = self.weights - np.clip(step, -3, 3)
        return np.abs(step).max()

    def logit(self, inputs: np.ndarray) -> np.ndarray:
        return np.clip(self.expand(inputs) @ self.weights, -12, 12)


@dataclass
class CoTrainedClassifier:
    """One classifier for each view and the one that combines them; ``None`` where there was nothing to learn."""

    views: list[_Logistic] | None
    combined: _Logistic | None
    share: float

    def score(self, views: list[np.ndarray]) -> np.ndarray:
        """The probability of good quality."""
        if self.views is None:
            return np.full(len(views[0]), self.share)
        logits = np.c_[tuple(model.logit(view) for model, view in zip(self.views, views))]
        return 1 / (1 + np.exp(-self.combined.logit(logits)))


def _place(logits: np.ndarray, part: np.ndarray) -> np.ndarray:
    """Where unbounded logits lie on the scale of certainty, from surely bad to surely good."""
    step = ((logits / (1 + np.abs(logits)) + 1) * (_STEPS / 2)).astype(int).clip(0, _STEPS - 1)
    return step * _PARTS + part


def _part(views: list[np.ndarray]) -> np.ndarray:
    """A number for each document that orders equally sure ones by chance, such as all without a page."""
    return (views[0].sum(axis=1) * 1e5).astype(int) % _PARTS


@dataclass
class _Lessons:
    """What the classifiers of past rounds taught each other: for each view and round
    the weights, and the places up to which a document was called bad and from which good.
    A document's labels follow from these, so no state is kept for it."""

    models: list[_Logistic]
    weights: tuple[list, list]
    cuts: tuple[list, list]

    def given(self, expanded: list[np.ndarray], part: np.ndarray) -> list[np.ndarray]:
        """The labels that each view's classifier got from the other one; -1 if none."""
        given = []
        for inputs, weights, cuts in list(zip(expanded, self.weights, self.cuts))[::-1]:
            own = np.full(len(inputs), -1)
            for past, (bad, good) in zip(weights, cuts):
                place = _place(inputs @ past, part)
                own[(own < 0) & (place <= bad)] = 0
                own[(own < 0) & (place >= good)] = 1
            given.append(own)
        return given

    def certainty(self, views: list[np.ndarray]) -> np.ndarray:
        """For each view, how many documents that it hasn't labelled yet lie at each place."""
        expanded = [model.expand(view) for model, view in zip(self.models, views)]
        part = _part(views)
        return np.concatenate([np.bincount(_place(inputs @ model.weights, part)[taught < 0], minlength=_PLACES)
                               for model, inputs, taught in zip(self.models, expanded, self.given(expanded, part)[::-1])])

    def slopes(self, views: list[np.ndarray]) -> np.ndarray:
        """For each view, the gradient and the Hessian over the documents that it has a label of."""
        expanded = [model.expand(view) for model, view in zip(self.models, views)]
        return np.concatenate([part.ravel() for model, inputs, own in zip(self.models, expanded, self.given(expanded, _part(views)))
                               for part in model.slope(inputs[own >= 0], own[own >= 0])])


def cotrain(views: list[np.ndarray], labels: np.ndarray, rounds: int = ROUNDS, seed: int = 5,
            total: Callable | None = None) -> CoTrainedClassifier:
    """Co-train on labelled rows held in memory; a label of -1 means unlabelled. A
    fifth of the labelled rows is kept for calibration.

    ``total`` adds up a function of two views (arrays with a row for each document) over
    all unlabelled documents, wherever they are; by default those are in memory too. Together
    they weigh as much as the labelled ones, however many they are.
    """
    total = total or (lambda measure: measure([view[labels < 0] for view in views]))
    known = np.random.RandomState(seed).permutation(np.flatnonzero(labels >= 0))
    share = float(labels[known].mean()) if len(known) else 0.5
    kept, start = known[:len(known) // 5], known[len(known) // 5:]
    if min(len(set(labels[kept])), len(set(labels[start]))) < 2:
        return CoTrainedClassifier(None, None, share)
    models = [_Logistic.fit(view[start], labels[start]) for view in views]
    lessons = _Lessons(models, ([], []), ([], []))
    sure = _place(np.log(SURE / (1 - SURE)) * np.array([-1, 1]), 0)
    free = 0
    for _ in range(rounds):
        certainty = total(lessons.certainty).reshape(2, _PLACES)
        free = free or certainty[0].sum()
        if not free:
            break
        # The surest documents of either class, in the proportion of the labels, teach the other view.
        added = max(2, ADDED_SHARE * free)
        bad = max(1, round(added * (1 - share)))
        for k, counts in enumerate(certainty):
            lessons.weights[k].append(models[k].weights)
            lowest = int(np.searchsorted(np.cumsum(counts), bad))
            highest = _PLACES - 1 - int(np.searchsorted(np.cumsum(counts[::-1]), max(1, added - bad)))
            lessons.cuts[k].append((min(lowest, sure[0]), max(highest, sure[1])))
        for model in models:
            # Newton steps from weights that fit other labels can overshoot.
            model.weights = np.zeros_like(model.weights)
        for _ in range(STEPS):
            sums = total(lessons.slopes) * (len(start) / free)
            for model, view in zip(models, views):
                size = len(model.weights)
                taught, sums = sums[:size + size**2], sums[size + size**2:]
                model.step(view[start], labels[start], taught[:size], taught[size:].reshape(size, size))
    logits = np.c_[tuple(model.logit(view[kept]) for model, view in zip(models, views))]
    return CoTrainedClassifier(models, _Logistic.fit(logits, labels[kept]), share)


_VIEWS = ["content_view", "metadata_view"]


def _views(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [batch.column(name).flatten().to_numpy().reshape(batch.num_rows, -1).astype(float) for name in _VIEWS]


def _total(features: DataFrame, measure: Callable) -> np.ndarray:
    """The sum of ``measure`` over all rows. Only one number for each of its cells reaches the driver."""
    def run(batches):
        sums = sum(measure(_views(batch)) for batch in batches if batch.num_rows)
        cells = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(cells, pa.int64()), pa.array(np.atleast_1d(sums)[cells], pa.float64())], ["cell", "part"])

    found = features.select(*_VIEWS).mapInArrow(run, "cell bigint, part double").groupBy("cell").agg(F.sum("part").alias("part")).collect()
    sums = measure([np.zeros((0, size)) for size in (CONTENT_FEATURES, METADATA_FEATURES)]).astype(float)
    for row in found:
        sums[row.cell] = row.part
    return sums


def train(features: DataFrame, labels: DataFrame, label: str = "quality", each: int = 3000, key: str = "doc_id") -> CoTrainedClassifier:
    """Fit on about ``each`` labelled rows of either class, those whose keys have the lowest
    hashes, and on all other rows of ``features``, which has ``content_view`` and ``metadata_view``.
    Every round reads these a few times, so they should be stored. Without labels of both
    classes every document gets the same score."""
    drawn = labelled_sample(labels.where(F.col(label).isin(0, 1)).select(key, label), label, each, key)
    # A few numbers for each of a bounded sample of rows.
    known = features.join(F.broadcast(drawn), key).select(key, label, *_VIEWS).limit(4 * each).collect()
    if not known:
        return CoTrainedClassifier(None, None, 0.5)
    keys = features.sparkSession.createDataFrame([(row[key],) for row in known], features.select(key).schema)
    others = features.join(F.broadcast(keys), key, "left_anti")
    return cotrain([np.array([row[name] for row in known], float) for name in _VIEWS], np.array([row[label] for row in known]),
                   total=lambda measure: _total(others, measure))


def score_quality(features: DataFrame, model: CoTrainedClassifier) -> DataFrame:
    """``features`` without its views, with ``score``: the probability of good quality, 0 to 1."""
    schema = extended(features.drop(*_VIEWS).schema, {"score": "double"})
    shared = features.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            scores = shared.value.score(_views(batch)) if batch.num_rows else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in schema.names[:-1]), pa.array(scores, pa.float64())],
                                             schema.names)

    return features.mapInArrow(run, schema)
