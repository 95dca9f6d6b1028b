"""Language identification with string kernels.

The kernel of two texts counts the character n-grams (here: of bytes, one to
three long) that occur in both, however often, and divides by the geometric
mean of how many each has. A few labelled texts of every language serve as
landmarks; a text's kernel values with them, whitened (the Nyström method),
are its features. One ridge regression for each language, over all labelled
texts, separates it from the rest. Whole texts are scored piece by piece as batches of matrix products,
so a long text is judged by all of itself and needs no more memory.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickrank.llm.corpus import extended, labelled_sample
from clickrank.llm.textbytes import slices, text_buffer

#: Bytes of text that are scored together; a text's score is the mean over its pieces.
PIECE_BYTES = 2048
_PIECES_AT_ONCE = 512
#: The most landmarks of all languages together; a task holds a number for each two of them.
_LANDMARKS = 2000
#: Sums over texts are kept in steps of one part in so many.
_UNIT = 1 << 30
UNDETERMINED = "und"
#: Shorter texts say too little to tell whether they are in a learned language at all.
JUDGED_BYTES = 100

#: Bytes as the kernel sees them: ASCII letters in lower case, other ASCII characters as a space.
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[:128] = [c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 else 32 for c in range(128)]


_CODES = 256 + 65536 + (1 << 24)


def _grams(data: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """Codes of the one-, two- and three-byte strings that start at each byte;
    pieces end at ``ends`` and are followed by spaces."""
    folded = _FOLDED[data].astype(np.int32)
    second, third = np.full((2, len(folded)), 32, np.int32)
    second[:-1] = folded[1:]
    second[ends - 1] = 32
    third[:-1] = second[1:]
    third[ends - 1] = 32
    pair = folded << 8 | second
    return [folded, 256 + pair, 256 + 65536 + (pair << 8 | third)]


def _pieces(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bounds of the pieces that texts are cut into, and the row of each
    piece. An empty text has no piece."""
    lengths = np.diff(bounds)
    count = -(-lengths // PIECE_BYTES)
    row = np.repeat(np.arange(len(lengths)), count)
    within = np.arange(len(row)) - (np.cumsum(count) - count)[row]
    return np.r_[bounds[row] + within * PIECE_BYTES, bounds[-1]], row


@dataclass
class KernelClassifier:
    """A fitted classifier: n-gram codes, landmark texts and their weights."""

    languages: list[str]
    codes: np.ndarray
    landmarks: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def __getstate__(self):
        return {k: v for k, v in vars(self).items() if k != "_column"}

    def presence(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Which of the n-grams each piece has."""
        if not hasattr(self, "_column"):
            self._column = np.zeros(_CODES, np.int16)
            self._column[self.codes] = np.arange(1, len(self.codes) + 1)
        piece = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
        present = np.zeros((len(ends), len(self.codes) + 1), np.float32)
        for codes in _grams(data, ends):
            present[piece, self._column[codes]] = 1
        return present[:, 1:]

    def kernel(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The kernel values, 0 to 1, of each piece with the landmarks."""
        present = self.presence(data, ends)
        return present @ self.landmarks.T / np.sqrt(np.maximum(1, present.sum(axis=1)))[:, None]

    def scores(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """A score for each row and language, 0 to 1, adding up to 1: the mean over
        the row's pieces. Rows without bytes score all languages alike."""
        cuts, row = _pieces(bounds)
        total = np.zeros((len(bounds) - 1, len(self.languages)))
        for start in range(0, len(row), _PIECES_AT_ONCE):
            end = min(start + _PIECES_AT_ONCE, len(row))
            kernel = self.kernel(data[cuts[start]:cuts[end]], cuts[start + 1:end + 1] - cuts[start])
            np.add.at(total, row[start:end], kernel @ self.weights + self.bias)
        total /= np.maximum(1, np.bincount(row, minlength=len(total)))[:, None]
        total = np.clip(total, 0, None) + 1e-9
        return total / total.sum(axis=1, keepdims=True)


def _with_landmarks(texts: list[str], languages: list[str], names: list[str], each: int, grams: int = 8000,
                    seed: int = 7) -> KernelClassifier:
    """A classifier for ``names`` that has landmarks, up to ``each`` per language, but no weights yet."""
    order = np.random.RandomState(seed).permutation(len(texts))
    data, bounds = text_buffer(pa.array([texts[k] for k in order], pa.string()))
    cuts, row = _pieces(bounds)
    label = np.array([languages[k] for k in order], object)[row]
    chosen = np.concatenate([np.flatnonzero(label == name)[:each] for name in sorted(set(languages))])
    # The n-grams that most landmark pieces have; the kernel sees no others.
    seen = np.concatenate([np.unique(codes) for k in chosen
                           for codes in _grams(data[cuts[k]:cuts[k + 1]], np.array([cuts[k + 1] - cuts[k]]))])
    codes, times = np.unique(seen, return_counts=True)
    codes = np.sort(codes[np.argsort(-times, kind="stable")[:grams]])
    model = KernelClassifier(names, codes, np.zeros((0, len(codes)), np.float32), np.zeros(0), np.zeros(0))
    present = np.concatenate([model.presence(data[cuts[k]:cuts[k + 1]], np.array([cuts[k + 1] - cuts[k]])) for k in chosen])
    model.landmarks = present / np.sqrt(np.maximum(1, present.sum(axis=1)))[:, None]
    return model


def _moments(rows: DataFrame, model: KernelClassifier, pieces: list[int], label: str, text: str) -> np.ndarray:
    """Sums over all pieces of ``rows``, each language weighing the same: the products of a piece's
    kernel values, its languages (one column each) and 1 with its kernel values and 1."""
    width = len(model.landmarks)
    shared = rows.sparkSession.sparkContext.broadcast((model, {name: k for k, name in enumerate(model.languages)}))
    weights = sum(pieces) / len(pieces) / np.array(pieces, float)

    def add(batches):
        model, number = shared.value
        total = np.zeros((width + 1, width + 1 + len(number)))
        for batch in batches:
            data, bounds = text_buffer(batch.column(text))
            cuts, row = _pieces(bounds)
            language = np.array([number[x] for x in batch.column(label).to_pylist()], int)[row]
            for start in range(0, len(row), _PIECES_AT_ONCE):
                end = min(start + _PIECES_AT_ONCE, len(row))
                kernel = model.kernel(data[cuts[start]:cuts[end]], cuts[start + 1:end + 1] - cuts[start])
                left = np.c_[kernel, np.ones(end - start)].astype(float)
                weighted = left * weights[language[start:end], None]
                total[:, :width + 1] += weighted.T @ left
                np.add.at(total.T, width + 1 + language[start:end], weighted)
        # Whole numbers add up to the same sum in any order.
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(width + 1), pa.int32()), pa.array(list(np.rint(total * _UNIT).astype(np.int64)), pa.list_(pa.int64()))],
            ["row", "sums"])

    def merge(table: pa.Table) -> pa.Table:
        sums = np.sum([x.values.to_numpy() for x in table["sums"]], axis=0)
        return pa.table({"row": table["row"][:1], "sums": pa.array([sums], pa.list_(pa.int64()))})

    schema = "row int, sums array<bigint>"
    found = rows.select(label, text).mapInArrow(add, schema).groupBy("row").applyInArrow(merge, schema).collect()
    return np.array([r.sums for r in sorted(found, key=lambda r: r.row)]) / _UNIT


def train(docs: DataFrame, label: str = "lang", each: int = 48, text: str = "text", key: str = "doc_id",
          ridge: float = 1e-2) -> KernelClassifier:
    """Fit a classifier on all labelled rows. Only the text and the label are learned from.

    ``each`` pieces of text per language, fewer with more than 40 languages, are the landmarks that
    others are compared with; ``key`` decides who is drawn. The weights come from every labelled text.
    """
    rows = docs.where((F.length(text) > 0) & F.col(label).isNotNull())
    counted = rows.groupBy(label).agg(F.sum(F.ceil(F.octet_length(text) / PIECE_BYTES)).alias("pieces")).orderBy(label).collect()
    if not counted:
        return KernelClassifier([UNDETERMINED], np.array([256]), np.ones((1, 1), np.float32),
                                np.zeros((1, 1), np.float32), np.ones(1, np.float32))
    each = max(1, min(each, _LANDMARKS // len(counted)))
    drawn = labelled_sample(rows, label, 2 * each, key).select(text, label).toPandas()
    if drawn.empty:
        drawn = rows.select(text, label).limit(each).toPandas()
    model = _with_landmarks(drawn[text].tolist(), drawn[label].tolist(), [r[0] for r in counted], each)
    moments = _moments(rows, model, [r.pieces for r in counted], label, text)
    width = len(model.landmarks)
    values, vectors = np.linalg.eigh((model.landmarks @ model.landmarks.T).astype(np.float64))
    strong = values > 1e-6 * values.max()
    whiten = vectors[:, strong] / np.sqrt(values[strong])
    # Every language weighs 1 in all.
    moments *= len(counted) / moments[width, width]
    centre, level = moments[width, :width] / len(counted), moments[width, width + 1:] / len(counted)
    spread = whiten.T @ (moments[:width, :width] - len(counted) * np.outer(centre, centre)) @ whiten
    towards = whiten.T @ (moments[:width, width + 1:] - len(counted) * np.outer(centre, level))
    solved = whiten @ np.linalg.solve(spread + ridge * np.eye(len(spread)), towards)
    model.weights = solved.astype(np.float32)
    model.bias = (level - centre @ solved).astype(np.float32)
    return model


def identify(docs: DataFrame, model: KernelClassifier, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), existing ones replaced.
    A text that is NULL or has no letter is ``und`` with score 0."""
    docs = docs.withColumn("_lettered", F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)))
    schema = extended(docs.schema, {"lang_pred": "string", "score": "double"})
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            data, bounds = text_buffer(batch.column(text))
            found = [shared.value.scores(data[bounds[a]:bounds[b]], bounds[a:b + 1] - bounds[a]) for a, b in slices(bounds)]
            found = np.concatenate(found) if found else np.zeros((0, 1))
            names = np.array(shared.value.languages, object)[found.argmax(axis=1)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in schema.names[:-2]), pa.array(names, pa.string()),
                 pa.array(found.max(axis=1), pa.float64())], schema.names)

    return docs.mapInArrow(run, schema).withColumns({
        "lang_pred": F.when(F.col("_lettered"), F.col("lang_pred")).otherwise(UNDETERMINED),
        "score": F.when(F.col("_lettered"), F.col("score")).otherwise(0.0)}).drop("_lettered")


def known_language(docs: DataFrame, model: KernelClassifier, label: str = "lang", text: str = "text") -> Column:
    """A condition on what :func:`identify` returns for ``docs``: the text has a letter and can be in a learned language.

    Rejected are unlabelled texts of :data:`JUDGED_BYTES` or more that score lower than every
    rightly identified one among all labelled texts of that length. With fewer than two learned
    languages there is nothing to compare, and all texts with a letter pass.
    """
    lettered = F.col("score") > 0
    if len(model.languages) < 2:
        return lettered
    judged = F.octet_length(text) >= JUDGED_BYTES
    rows = docs.where(judged & F.col(label).isNotNull()).select(label, text)
    least = identify(rows, model).where(F.col(label) == F.col("lang_pred")).agg(F.min("score")).first()[0]
    return lettered & (F.col(label).isNotNull() | ~judged | (F.col("score") >= (least or 0.0)))
