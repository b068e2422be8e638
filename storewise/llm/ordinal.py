"""Cumulative-link ordinal regression on hashed word features.

One weight vector is shared by all ordered thresholds: with score ``s`` of a text and thresholds
``t[0] <= t[1] <= ...`` the probability of a grade of at most ``k`` is ``sigmoid(t[k] - s)``.
The model is fitted on a bounded sample of rated texts, inside one task; applying it reads every
text once, without a shuffle.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storewise.llm.rows import strings as _strings

SLOTS = 1 << 18
#: Words whose weight a task remembers before it starts anew: about 15 MB.
REMEMBERED = 100_000
LEAST_TEXTS = 4
#: L1 penalties for features counted by share and by number of words.
SPARSITY = {True: 0.6, False: 8.0}

_RUNS = re.compile(rb"(.)\1+", re.S)
_SHAPE = bytes.maketrans(
    bytes(range(256)),
    bytes(
        97 if 97 <= b < 123 or b >= 128 else 65 if 65 <= b < 91 else 48 if 48 <= b < 58 else b
        for b in range(256)
    ),
)
_EDGES = bytes(b for b in range(33, 128) if not chr(b).isalnum())


def word_slots(word: bytes) -> list[int]:
    """Weight slots of a word: the word, its first 4, 5 and 6 bytes, and its shape."""
    bare = word.strip(_EDGES).lower()
    named = [b"s" + _RUNS.sub(rb"\1", word.translate(_SHAPE))]
    if bare:
        named.append(b"w" + bare)
        named += [b"p" + bare[:n] for n in (4, 5, 6) if len(bare) >= n]
    return [zlib.crc32(x) % SLOTS for x in named]


_REPEATED = zlib.crc32(b"repeated") % SLOTS


def text_features(text: str | None, share: bool) -> tuple[np.ndarray, np.ndarray]:
    """Slots and values of a text.

    With ``share``, a feature counts by its share of the words; else by the number of different
    words that have it, so that a few telling words count in long texts too.
    """
    words = (text or "").encode("utf-8", "replace").split()
    total: Counter[int] = Counter()
    for word, n in Counter(words).items():
        for slot in word_slots(word):
            total[slot] += n if share else 1
    if share:
        total[_REPEATED] += sum(map(eq, words, words[1:]))
    slots = np.fromiter(total.keys(), np.int32, len(total))
    values = np.fromiter(total.values(), np.float32, len(total))
    return slots, values * (np.float32(10 / len(words)) if share and words else np.float32(1))


@dataclass
class OrdinalModel:
    """Weights by slot, thresholds between the grades, and how words are counted."""

    weights: dict[int, float]
    thresholds: list[float]
    share: bool


class _WordWeights(dict):
    """Weight of each word met, worked out once."""

    def __init__(self, weights: dict[int, float]):
        super().__init__()
        self.slots = weights

    def __missing__(self, word: bytes) -> float:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = value = sum(self.slots.get(s, 0.0) for s in word_slots(word))
        return value


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def fit_ordinal(
    grades: np.ndarray,
    rows: list[tuple[np.ndarray, np.ndarray]],
    sparsity: float,
    epochs: int = 3,
    rate: float = 0.3,
) -> tuple[dict[int, float], list[float]]:
    """Weights and thresholds by online descent with per-weight rates and an L1 penalty.

    ``grades`` are 0, 1, ...; every grade up to the largest gets a threshold below it. Features of
    fewer than ``LEAST_TEXTS`` texts say nothing about other texts and get no weight.
    """
    last = int(grades.max()) if len(grades) else 0
    if last == 0:
        return {}, []
    at_most = np.array([(np.sum(grades <= k) + 0.5) / (len(grades) + 1) for k in range(last)])
    thresholds = np.log(at_most / (1 - at_most))
    texts = np.zeros(SLOTS, np.int64)
    for slots, _ in rows:
        texts[slots] += 1
    rows = [(s[texts[s] >= LEAST_TEXTS], v[texts[s] >= LEAST_TEXTS]) for s, v in rows]
    z, n = np.zeros(SLOTS), np.zeros(SLOTS)
    moved = np.ones(last)

    def weights_of(slots: np.ndarray) -> np.ndarray:
        pull = z[slots]
        return np.where(
            np.abs(pull) <= sparsity,
            0.0,
            -(pull - np.sign(pull) * sparsity) * rate / (0.1 + np.sqrt(n[slots])),
        )

    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            slots, values = rows[i]
            grade = int(grades[i])
            w = weights_of(slots)
            score = float(w @ values)
            upper = _sigmoid(thresholds[grade] - score) if grade < last else 1.0
            lower = _sigmoid(thresholds[grade - 1] - score) if grade else 0.0
            step = (1 - upper - lower) * values
            grown = n[slots] + step * step
            z[slots] += step - (np.sqrt(grown) - np.sqrt(n[slots])) / rate * w
            n[slots] = grown
            likely = max(upper - lower, 1e-6)
            for k, slope in ((grade, -upper * (1 - upper)), (grade - 1, lower * (1 - lower))):
                if 0 <= k < last:
                    slope /= likely
                    moved[k] += slope * slope
                    thresholds[k] -= 0.1 * slope / np.sqrt(moved[k])
            thresholds = np.maximum.accumulate(thresholds)
    w = weights_of(np.arange(SLOTS))
    return {int(s): float(w[s]) for s in np.flatnonzero(w)}, thresholds.tolist()


def fit_on_sample(
    docs: DataFrame, ratings: DataFrame, grade: Column, share: bool, max_rated: int
) -> OrdinalModel:
    """Fit on at most ``max_rated`` rated documents, chosen by a hash of their id.

    ``docs`` has ``doc_id`` and ``text``; ``ratings`` has ``doc_id``. Ratings without an id or a
    grade are left out. No usable ratings give a model without thresholds, which finds grade 0.
    """
    chosen = (
        ratings.select("doc_id", grade.cast("int").alias("grade"))
        .where("doc_id is not null and grade >= 0")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "grade")
        .limit(max_rated)
    )

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [text_features(t, share) for t in batch["text"]]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "grade": batch["grade"],
                    "slots": [s.tobytes() for s, _ in found],
                    "amounts": [v.tobytes() for _, v in found],
                }
            )

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rated = pd.concat([pd.DataFrame({"doc_id": [], "grade": [], "slots": [], "amounts": []}), *batches])
        rated = rated.sort_values(["doc_id", "grade", "slots"])
        rows = [
            (np.frombuffer(s, np.int32), np.frombuffer(v, np.float32))
            for s, v in zip(rated["slots"], rated["amounts"], strict=True)
        ]
        weights, thresholds = fit_ordinal(rated["grade"].to_numpy(np.int64), rows, SPARSITY[share])
        yield pd.DataFrame(
            {"slots": [list(weights)], "weights": [list(weights.values())], "thresholds": [thresholds]}
        )

    rated = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")  # at most max_rated rows of two numbers
        .mapInPandas(features, "doc_id long, grade int, slots binary, amounts binary")
    )
    model = (
        rated.repartition(1)
        .mapInPandas(fit, "slots array<int>, weights array<double>, thresholds array<double>")
        .first()
    )
    if model is None:
        return OrdinalModel({}, [], share)
    return OrdinalModel(dict(zip(model.slots, model.weights, strict=True)), list(model.thresholds), share)


def grade_texts(text: Column, model: OrdinalModel) -> Column:
    """Struct of ``expected`` (mean grade) and ``above`` (chance of each grade from 1 up)."""
    thresholds = np.array(model.thresholds)

    def score(text: str | None, known: _WordWeights, repeated: float) -> float:
        words = (text or "").encode("utf-8", "replace").split()
        if not model.share:
            return sum(map(known.__getitem__, set(words)))
        total = sum(map(known.__getitem__, words)) + repeated * sum(map(eq, words, words[1:]))
        return 10 * total / max(len(words), 1)

    @F.arrow_udf("expected double, above array<double>")
    def graded(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = _WordWeights(model.weights)
        repeated = model.weights.get(_REPEATED, 0.0)
        for batch in texts:
            scores = [score(text, known, repeated) for text in _strings(batch)]
            above = _sigmoid(np.array(scores, float)[:, None] - thresholds[None, :])
            chances = pa.array(list(above), pa.list_(pa.float64()))
            yield pa.StructArray.from_arrays([pa.array(above.sum(axis=1)), chances], ["expected", "above"])

    return graded(text)
