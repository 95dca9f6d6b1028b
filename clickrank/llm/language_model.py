"""Log-probabilities of texts under a log-bilinear language model.

The model predicts the next token from the vectors of the tokens before it: the
predicted vector is a sum of context vectors, each scaled by its position. What has vectors
is called a unit: a frequent word, or an ending that rarer words share. Units lie in groups.
The product of the predicted vector with every group's vector gives the group's score, and
with the vectors of the group's units theirs. Words that share a unit have their share of it by
their count in the corpus. So every token, even an unseen one, has a normalised probability.

The vectors are trained in numpy by noise-contrastive estimation, which tells true
tokens from random ones and needs no normalisation. Every task learns from all texts of its
partition, and the tasks' vectors are averaged. Scoring normalises exactly, over
all groups and all units of a group, in batches of matrix products.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from dataclasses import dataclass, replace
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrank.llm.corpus import extended, stored

#: Groups with one word only, units that rare words share, and vector length.
SINGLE_WORDS, SHARED_UNITS, SIZE = 64, 96, 24
#: Preceding tokens that a prediction uses.
CONTEXT = 5
#: Tasks hold the counts of so many of the most frequent words, and of more in a larger corpus.
HELD_WORDS = 100_000
#: Occurrences from which on a held word has vectors of its own.
LEARNABLE = 20
#: The end of a text, as a token. No word is empty.
END = b""
#: Random groups that a batch of true tokens is told from, and random units of its group for each token.
NOISE, NEAR_NOISE = 96, 3
#: Tokens to learn from; a smaller corpus is read several times, up to ``MOST_PASSES``.
LEARNED_TOKENS, MOST_PASSES = 4_000_000, 4
#: Different words that a task counts before it passes the counts on.
_COUNTED = 300_000
_TOKENS_AT_ONCE = 65536
_SCORED_AT_ONCE = 512
#: Neighbouring tokens that are learned from together.
_STRETCH = 64
_BLOCK_ROWS = 8192
#: Parts of a group's shares for which the unit is known beforehand.
_CELLS = 1024
_PARAMETERS = ("context", "position", "output", "groups")


def tokens(text: str | None) -> list[bytes]:
    """The words of a text, ASCII letters in lower case, and the end."""
    return [*(text or "").encode().lower().split(), END]


def shared_unit(word: bytes) -> int:
    return zlib.crc32(word[-3:]) % SHARED_UNITS


def count_tokens(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often every token occurs in all the texts: ``token`` and ``times``."""
    def run(batches):
        counts: Counter = Counter()

        def out():
            batch = pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())],
                                               ["token", "times"])
            counts.clear()
            return batch

        for batch in batches:
            for value in batch.column(0).to_pylist():
                counts.update(tokens(value))
                if len(counts) > _COUNTED:
                    yield out()
        yield out()

    return docs.select(text).mapInArrow(run, "token binary, times bigint").groupBy("token").agg(F.sum("times").alias("times"))


@dataclass
class LogBilinearModel:
    """Vectors, and what scoring needs of the corpus counts.

    ``held`` numbers the held words. By that number, ``held_units`` has their units and ``held_logs`` the
    log10 of their counts plus one. Both end with an entry for all other words, whose number is -1.
    The units of group ``g`` are ``first[g]`` to ``first[g + 1] - 1``. The last
    number of a row of ``output`` (units) or ``groups`` is its bias.
    """

    held: dict[bytes, int]
    held_units: np.ndarray
    held_logs: np.ndarray
    total: int
    distinct: int
    shared_logs: np.ndarray
    first: np.ndarray
    times: np.ndarray
    context: np.ndarray
    position: np.ndarray
    output: np.ndarray
    groups: np.ndarray

    @classmethod
    def untrained(cls, held, held_units, held_logs, total, distinct, shared_logs, first, times, seed: int = 3) -> LogBilinearModel:
        """Small random vectors, with biases that give every unit its frequency."""
        random = np.random.RandomState(seed)
        vectors = lambda count, size: random.normal(0, 0.1, (count, size)).astype(np.float32)
        model = cls(held, held_units, held_logs, total, distinct, shared_logs, first, times, vectors(len(times) + 1, SIZE),
                    np.full((CONTEXT, SIZE), 1 / CONTEXT, np.float32), vectors(len(times), SIZE + 1), vectors(len(first) - 1, SIZE + 1))
        of_groups, of_units = model.frequencies()
        model.groups[:, -1], model.output[:, -1] = np.log(of_groups), np.log(of_units)
        return model

    def group_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def frequencies(self) -> tuple[np.ndarray, np.ndarray]:
        """The share of every group in the corpus, and of every unit in its group."""
        groups = np.add.reduceat(self.times, self.first[:-1])
        return groups / groups.sum(), self.times / groups[self.group_of()]

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """The number of every held word, and -1 for others."""
        return np.fromiter(map(self.held.get, words, repeat(-1)), np.int64, len(words))

    def units(self, words: list[bytes], numbers: np.ndarray | None = None) -> np.ndarray:
        """The unit of every token. ``numbers`` saves looking the words up again."""
        numbers = self.numbers(words) if numbers is None else numbers
        units = self.held_units.take(numbers, mode="wrap")
        for k in np.flatnonzero(numbers < 0).tolist():
            units[k] = shared_unit(words[k])
        return units

    def log_probabilities(self, texts: list[np.ndarray]) -> list[np.ndarray]:
        """For texts given as units, the natural log-probability of each
        token's unit after the units before it."""
        stream, place = _stream(texts, len(self.output))
        found = np.empty(len(place))
        group_of = self.group_of()
        for k in range(0, len(place), _TOKENS_AT_ONCE):
            at = place[k:k + _TOKENS_AT_ONCE]
            unit, start = stream[at], at[0] - CONTEXT
            own = group_of.take(unit)
            seen = self.context.take(_stretches(stream[start:at[-1] + 1], len(self.output)), 0)
            # In whole parts: the rounding of a product depends on its shape, and equal texts are to score alike.
            predicted = np.zeros((-(-len(unit) // _SCORED_AT_ONCE) * _SCORED_AT_ONCE, SIZE + 1), np.float32)
            predicted[:len(unit), :SIZE] = _predicted(seen, self.position).take(at - at[0], 0)
            predicted[:len(unit), SIZE] = 1
            predicted *= np.float32(1 / np.log(2))  # powers of two take half the time of powers of e
            found[k:k + len(unit)] = _log_softmax(predicted, self.groups, own)
            order = np.argsort(own, kind="stable")
            names, starts = np.unique(own[order], return_index=True)
            for name, rows in zip(names, np.split(order, starts[1:])):
                low, high = self.first[name], self.first[name + 1]
                if high - low > 1:
                    found[k + rows] += _log_softmax(predicted.take(rows, 0), self.output[low:high], unit[rows] - low)
        return np.split(found * np.log(2), np.cumsum([len(x) for x in texts])[:-1])


def _log_softmax(predicted: np.ndarray, vectors: np.ndarray, true: np.ndarray) -> np.ndarray:
    """The binary logarithm of the probability of each row's true vector among all ``vectors``, where
    powers of two give the odds. Rows of ``predicted`` after the last true vector are left out."""
    found, ones = np.empty(len(true)), np.ones(len(vectors), np.float32)
    space = np.empty((min(_SCORED_AT_ONCE, len(predicted)), len(vectors)), np.float32)
    for k in range(0, len(true), _SCORED_AT_ONCE):
        part, own = predicted[k:k + _SCORED_AT_ONCE], true[k:k + _SCORED_AT_ONCE]
        scores = np.matmul(part, vectors.T, out=space[:len(part)])
        reached = scores[np.arange(len(own)), own].astype(np.float64)
        with np.errstate(over="ignore"):
            total = np.exp2(scores, out=scores) @ ones
        if not 2.0**-60 < total.min() <= total.max() < np.inf:  # beyond what the numbers hold: relative to the highest score
            scores = np.matmul(part, vectors.T, out=scores)
            highest = scores.max(axis=1, keepdims=True)
            total = np.exp2(scores - highest) @ ones
            reached -= highest[:len(own), 0]
        found[k:k + len(own)] = reached - np.log2(total)[:len(own)]
    return found


def _stream(texts: list[np.ndarray], padding: int) -> tuple[np.ndarray, np.ndarray]:
    """All texts' units in a row, each text after ``CONTEXT`` padding units, and the places of the texts' own units."""
    gap = np.full(CONTEXT, padding)
    stream = np.concatenate([gap[:0], *(part for x in texts for part in (gap, x))])
    return stream, np.flatnonzero(stream != padding)


def _stretches(stream: np.ndarray, padding: int) -> np.ndarray:
    """The stream after its first ``CONTEXT`` units in rows of ``_STRETCH``, each after the ``CONTEXT`` units before it."""
    stream = np.r_[stream, np.full(CONTEXT + -(len(stream) - CONTEXT) % _STRETCH, padding)]
    return np.lib.stride_tricks.sliding_window_view(stream, CONTEXT + _STRETCH)[::_STRETCH]


def _shifted(vectors: np.ndarray) -> list[np.ndarray]:
    """For every position before a token, the part of each stretch's vectors that the
    stretch's tokens have there. A stretch is one long row, which numpy computes with faster."""
    rows = vectors.reshape(len(vectors), -1)
    return [rows[:, p * SIZE:(p + _STRETCH) * SIZE] for p in range(CONTEXT)]


def _predicted(seen: np.ndarray, position: np.ndarray) -> np.ndarray:
    """The predicted vector for every token of the stretches whose context vectors are ``seen``."""
    return sum(part * scale for part, scale in zip(_shifted(seen), np.tile(position, _STRETCH))).reshape(-1, SIZE)


class _Learner:
    """Noise-contrastive estimation with Adagrad, from a model's vectors on. The
    noise follows the frequencies of groups, and of units in a group."""

    def __init__(self, model: LogBilinearModel, batch: int = 1024, rate: float = 0.1, seed: int = 3):
        self.first, self.group, self.batch, self.rate = model.first, model.group_of(), batch, rate
        self.values = {name: getattr(model, name).copy() for name in _PARAMETERS}
        self.past = {name: np.full_like(value, 0.1) for name, value in self.values.items()}
        self.steps = {name: np.zeros(len(value), np.float32) for name, value in self.values.items()}
        self.random = np.random.RandomState(seed)
        of_groups, of_units = model.frequencies()
        self.group_ends, self.unit_ends = np.cumsum(of_groups), np.cumsum(of_units)
        self.cells = np.searchsorted(self.unit_ends, np.arange(len(of_groups) * _CELLS + 1) / _CELLS, "right").astype(np.int32)
        self.group_offset = np.log(NOISE * of_groups).astype(np.float32)
        self.unit_offset = np.log(NEAR_NOISE * of_units).astype(np.float32)

    def learn(self, texts: list[np.ndarray]) -> None:
        padding = len(self.group)
        # Stretches of tokens, each with the tokens before it, in random order.
        stretches = _stretches(_stream(texts, padding)[0], padding)
        order = self.random.permutation(len(stretches))
        for k in range(0, len(order), self.batch // _STRETCH):
            self._learn_batch(stretches[order[k:k + self.batch // _STRETCH]])

    def _learn_batch(self, stretches: np.ndarray) -> None:
        context, position, output, groups = (self.values[name] for name in _PARAMETERS)
        seen, target = context.take(stretches, 0), stretches[:, CONTEXT:].ravel()
        real = np.flatnonzero(target != len(self.group))
        true = target.take(real)
        predicted = np.ones((len(true), SIZE + 1), np.float32)
        predicted[:, :SIZE] = _predicted(seen, position).take(real, 0)
        group = self.group.take(true)
        other = np.minimum(np.searchsorted(self.group_ends, self.random.random_sample(NOISE), "right"), len(groups) - 1)
        # The chance that a token is the true one rather than noise, for the true groups and the shared noise.
        drawn = np.bincount(other, minlength=len(groups))
        other = np.flatnonzero(drawn)  # a group drawn several times is computed once and weighs more
        own, noise = groups.take(group, 0), groups.take(other, 0)
        push_true = 1 - _chance(np.einsum("bd,bd->b", predicted, own) - self.group_offset.take(group))
        noise[:, -1] -= self.group_offset.take(other)
        push_other = _chance(predicted @ noise.T)
        push_other *= -drawn.take(other).astype(np.float32)
        pull = push_true[:, None] * own + push_other @ noise
        self._step("groups", np.concatenate([group, other]), np.concatenate([push_true[:, None] * predicted, push_other.T @ predicted]))
        # The same within the group, where it has several units.
        low, high = self.first.take(group), self.first.take(group + 1)
        inside = np.flatnonzero(high - low > 1)
        if len(inside):
            low, high = low.take(inside)[:, None], high.take(inside)[:, None]
            # The units' shares add up to one in each group, so a group's number is where its shares start.
            drawn = self._units_at(group.take(inside)[:, None] + self.random.random_sample((len(inside), NEAR_NOISE)))
            compared = np.concatenate([true.take(inside)[:, None], np.minimum(np.maximum(drawn, low), high - 1)], axis=1)
            vectors, near = output.take(compared, 0), predicted.take(inside, 0)
            push = -_chance(np.einsum("bkd,bd->bk", vectors, near) - self.unit_offset.take(compared))
            push[:, 0] += 1
            pull[inside] += np.einsum("bk,bkd->bd", push, vectors)
            self._step("output", compared.ravel(), (push[:, :, None] * near[:, None, :]).reshape(-1, SIZE + 1))
        pulls = np.zeros((len(target), SIZE), np.float32)
        pulls[real] = pull[:, :SIZE]
        pulls = pulls.reshape(len(stretches), -1)
        context_steps = np.zeros_like(seen)
        for part, scale in zip(_shifted(context_steps), np.tile(position, _STRETCH)):
            part += pulls * scale
        position_steps = [(part * pulls).sum(axis=0).reshape(-1, SIZE).sum(axis=0) for part in _shifted(seen)]
        self._step("context", stretches.ravel(), context_steps.reshape(-1, SIZE))
        self.past["position"] += np.square(position_steps)
        position += self.rate * np.array(position_steps) / np.sqrt(self.past["position"])
        self.steps["position"] += 1

    def _units_at(self, shares: np.ndarray) -> np.ndarray:
        """The units where the given sums of shares lie. Most are in a cell of one unit; only the others are searched for."""
        cell = (shares * _CELLS).astype(np.int64)
        found = self.cells.take(cell, mode="clip")
        unsure = np.nonzero(found != self.cells.take(cell + 1, mode="clip"))
        found[unsure] = np.searchsorted(self.unit_ends, shares[unsure], "right")
        return found

    def _step(self, name: str, rows: np.ndarray, gradients: np.ndarray) -> None:
        """Move the given rows, each once by the sum of its gradients."""
        order = np.argsort(rows)
        ordered = rows.take(order)
        ends = np.flatnonzero(np.concatenate([ordered[1:] != ordered[:-1], [True]])) + 1
        distinct, count = ordered.take(ends - 1), ends.copy()
        count[1:] -= ends[:-1]
        gradient = gradients.take(order.take(ends - 1), 0)
        # Most rows occur once. Only the others need a sum.
        several = np.flatnonzero(count > 1)
        if len(several):
            sizes = count.take(several)
            repeated = gradients.take(order[np.repeat(count > 1, count)], 0)
            gradient[several] = np.add.reduceat(repeated, np.cumsum(sizes) - sizes, axis=0)
        past = self.past[name].take(distinct, 0)
        past += gradient * gradient
        _put(self.past[name], distinct, past)
        gradient *= self.rate
        gradient /= np.sqrt(past, out=past)
        gradient += self.values[name].take(distinct, 0)
        _put(self.values[name], distinct, gradient)
        self.steps[name][distinct] += 1

    def learned(self):
        """The rows that moved, in blocks: parameter, block, row numbers, steps and values."""
        for name, value in self.values.items():
            moved = np.flatnonzero(self.steps[name])
            for block in np.unique(moved // _BLOCK_ROWS):
                rows = moved[moved // _BLOCK_ROWS == block]
                yield name, int(block), rows, self.steps[name][rows], value[rows]


def _put(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """``table[rows] = values``, which numpy does faster when a row is one item."""
    row = np.dtype((np.void, table.itemsize * table.shape[1]))
    table.view(row)[:, 0][rows] = values.view(row)[:, 0]


def _chance(scores: np.ndarray) -> np.ndarray:
    """The logistic function, by a form that can't overflow."""
    chance = np.tanh(scores * np.float32(0.5))
    chance += 1
    chance *= np.float32(0.5)
    return chance


_LEARNED = "name string, block int, rows binary, steps binary, vectors binary"


def _learned_batch(name: str, block: int, rows: np.ndarray, steps: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
    values = [rows.astype(np.int64).tobytes(), steps.astype(np.float32).tobytes(), vectors.astype(np.float32).tobytes()]
    return pa.RecordBatch.from_arrays([pa.array([name]), pa.array([block], pa.int32()), *(pa.array([x], pa.binary()) for x in values)],
                                      ["name", "block", "rows", "steps", "vectors"])


def _read_learned(rows: bytes, steps: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows = np.frombuffer(rows, np.int64)
    return rows, np.frombuffer(steps, np.float32), np.frombuffer(vectors, np.float32).reshape(len(rows), -1)


def learn_vectors(docs: DataFrame, model: LogBilinearModel, text: str = "text") -> LogBilinearModel:
    """One pass over all texts. Every task starts from the model's vectors; each
    vector becomes the tasks' average, weighted by how often a task moved it."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def learn(batches):
        learner = _Learner(shared.value)
        for batch in batches:
            learner.learn([shared.value.units(tokens(value)) for value in batch.column(0).to_pylist()])
        for part in learner.learned():
            yield _learned_batch(*part)

    def average(batches):
        sums: dict = {}
        for batch in batches:
            for name, block, *packed in zip(*(column.to_pylist() for column in batch.columns)):
                rows, steps, vectors = _read_learned(*packed)
                if (name, block) not in sums:
                    sums[name, block] = np.zeros(_BLOCK_ROWS), np.zeros((_BLOCK_ROWS, vectors.shape[1]))
                weight, total = sums[name, block]
                weight[rows % _BLOCK_ROWS] += steps
                total[rows % _BLOCK_ROWS] += steps[:, None] * vectors
        for (name, block), (weight, total) in sums.items():
            moved = np.flatnonzero(weight)
            yield _learned_batch(name, block, block * _BLOCK_ROWS + moved, weight[moved], total[moved] / weight[moved, None])

    averaged = docs.select(text).mapInArrow(learn, _LEARNED).repartition("name", "block").mapInArrow(average, _LEARNED)
    values = {name: getattr(model, name).copy() for name in _PARAMETERS}
    for row in averaged.collect():
        rows, _, vectors = _read_learned(row.rows, row.steps, row.vectors)
        values[row.name][rows] = vectors
    return replace(model, **values)


def _frequent(counts: DataFrame, most: int) -> list:
    """The tokens above the lowest count that at most ``most`` tokens reach,
    to within a few hundredths of that count. Only they reach the driver."""
    level = F.floor(F.log2("times") * 16).cast("int")
    levels = sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True)
    reached, least = 0, None
    for row in levels:
        reached += row["count"]
        if reached > most:
            break
        least = row.level
    return [] if least is None else counts.where(level >= least).collect()


def train(docs: DataFrame, text: str = "text") -> tuple[LogBilinearModel, DataFrame]:
    """Count all tokens of ``docs`` and fit the vectors on all its texts. Returns the
    model and the counts, which are stored in the shared folder."""
    counts = stored(count_tokens(docs, text), "token-counts")
    total, distinct = counts.agg(F.sum("times"), F.count("*")).first()
    total = total or 0
    frequent = sorted(_frequent(counts, HELD_WORDS + int(2 * total**0.5)), key=lambda r: (-r.times, bytes(r.token)))
    held = {bytes(r.token): r.times for r in frequent}
    own = [word for word, times in held.items() if times >= LEARNABLE]
    # Words with like endings are grouped; as many groups as words in a group cost the least to score.
    own[SINGLE_WORDS:] = sorted(own[SINGLE_WORDS:], key=lambda word: word[::-1])
    grouped, end = SHARED_UNITS + len(own[:SINGLE_WORDS]), SHARED_UNITS + len(own)
    first = np.r_[:grouped, np.arange(grouped, end, math.isqrt(end - grouped) + 1), end]
    # How many tokens, and different ones, each shared unit has: all with its endings but the words with their own unit.
    ending = F.when(F.length("token") > 3, F.expr("substring(token, -3, 3)")).otherwise(F.col("token"))
    sizes = np.zeros((SHARED_UNITS, 2))
    for unit, *size in counts.groupBy(F.crc32(ending) % SHARED_UNITS).agg(F.sum("times"), F.count("*")).collect():
        sizes[unit] = size
    for word in own:
        sizes[shared_unit(word)] -= held[word], 1
    times = np.r_[sizes[:, 0] + 1, [held[word] for word in own]]
    unit = {word: SHARED_UNITS + k for k, word in enumerate(own)}
    model = LogBilinearModel.untrained(
        {word: k for k, word in enumerate(held)}, np.array([*(unit.get(word, shared_unit(word)) for word in held), -1]),
        np.log10(np.array([*held.values(), 0]) + 1), total, distinct, np.log10(sizes.sum(axis=1) + 1), first, times)
    for _ in range(min(MOST_PASSES, -(-LEARNED_TOKENS // total)) if total else 0):
        model = learn_vectors(docs, model, text)
    return model, counts


def score_texts(docs: DataFrame, model: LogBilinearModel, counts: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, with ``n_tokens``, ``n_known`` (tokens that the corpus has),
    ``base_score`` and ``score``: the log10 probabilities of the whole text under
    add-one smoothed token frequencies, and under the model.

    Words beyond those that tasks hold are looked up in ``counts`` by a join.
    NULL and empty texts consist of the end token.
    """
    kept = [name for name in docs.columns if name not in (text, "n_tokens", "n_known", "base_score", "score")]
    docs = docs.select(*kept, text)
    schema = extended(docs.drop(text).schema, {
        "_row": "bigint", "n_tokens": "bigint", "_known": "bigint", "_log": "double", "_model": "double", "_rare": "map<binary,int>"})
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        model = shared.value
        for batch in batches:
            texts = [tokens(value) for value in batch.column(text).to_pylist()]
            rows = []
            numbers = [model.numbers(words) for words in texts]
            units = [model.units(*known) for known in zip(texts, numbers)]
            for words, number, found, own in zip(texts, numbers, units, model.log_probabilities(units)):
                rare = found < SHARED_UNITS
                logs = model.held_logs.take(number, mode="wrap")
                score = own.sum() / np.log(10) + (logs[rare] - model.shared_logs[found[rare]]).sum()
                rows.append((len(words), int((number >= 0).sum()), float(logs.sum()), float(score),
                             list(Counter(words[k] for k in np.flatnonzero(number < 0).tolist()).items())))
            columns = list(zip(*rows)) or [()] * 5
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.map_(pa.binary(), pa.int32())]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in kept), pa.nulls(len(rows), pa.int64()),
                 *(pa.array(c, kind) for c, kind in zip(columns, kinds))], schema.names)

    scored = stored(docs.mapInArrow(run, schema).withColumn("_row", F.monotonically_increasing_id()), "text-scores")
    rare = scored.select("_row", F.explode("_rare").alias("token", "n")).join(counts, "token").groupBy("_row").agg(
        F.sum("n").alias("_found"), F.sum(F.col("n") * F.log10(F.col("times") + 1)).alias("_rare_log"))
    found, log = F.coalesce("_found", F.lit(0)), F.coalesce("_rare_log", F.lit(0.0))
    return scored.join(rare, "_row", "left").select(
        *kept, "n_tokens", (F.col("_known") + found).alias("n_known"),
        (F.col("_log") + log - F.col("n_tokens") * float(np.log10(model.total + model.distinct + 1))).alias("base_score"),
        (F.col("_model") + log).alias("score"))
