"""Language identification from averaged subword embeddings.

The subwords of a text are the runs of ``SIZES`` bytes inside its words, with
the white space at a word's ends.  Each is hashed to an embedding; the average
over the whole text goes through a linear softmax layer.  Embeddings and layer
are trained together by stochastic gradient descent.  A temperature fitted on
held-back texts turns the outputs into calibrated probabilities, and texts
below the probability at which held-back texts reach the wanted precision are
rejected as undetermined.

A null text and a text without any letter are undetermined with score 0.  Every
row gives one row, also repeated rows and rows without an id.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslake.llm.text import LOWER, NOT_SPACE, map_texts, slices

SIZES = (2, 3, 4)
SUBWORDS = 1 << 14
UNKNOWN = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray    # of each subword for each language
    constant: np.ndarray
    temperature: float = 1.0
    least: float = 0.0    # reject below this probability

    def probabilities(self, mean: np.ndarray) -> np.ndarray:
        z = (mean + self.constant) / self.temperature
        e = np.exp(z - z.max(-1, keepdims=True))
        return e / e.sum(-1, keepdims=True)


def _subwords(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed subwords and the text number of each, size by size."""
    inside = NOT_SPACE[data]
    small = np.where(inside, LOWER[data], 32).astype(np.uint32)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    code = small.copy()
    for size in range(2, max(SIZES) + 1):
        code = code[:-1] * np.uint32(0x01000193) ^ small[size - 1:]
        if size in SIZES:
            ok = owner[:len(code)] == owner[size - 1:]
            for i in range(1, size - 1):
                ok &= inside[i:len(code) + i]
            ok &= inside[:len(code)] | inside[size - 1:]
            at = np.flatnonzero(ok)
            mixed = code[at] * np.uint32(0x9E3779B1)
            yield (mixed >> np.uint32(18)).astype(np.int64), owner[at]


def train(texts: list[str], languages: list[str], size: int = 16, rounds: int = 12, rate: float = 20.0,
          precision: float = 0.99, seed: int = 5) -> LanguageModel:
    """Fit on texts of known language; a fifth of them is held back to calibrate."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([UNKNOWN], np.zeros((SUBWORDS, 1)), np.zeros(1))
    y, bags = np.array([names.index(x) for x in languages]), []
    for _, _, data, offsets in slices(pa.array(texts, pa.string())):
        n = len(offsets) - 1
        pairs = np.concatenate([owner * SUBWORDS + code for code, owner in _subwords(data, offsets)])
        pairs, count = np.unique(pairs, return_counts=True)
        cut = np.searchsorted(pairs, np.arange(n + 1) * SUBWORDS)
        bags += [(pairs[a:b] % SUBWORDS, count[a:b] / max(1, count[a:b].sum())) for a, b in zip(cut, cut[1:])]

    def dense(rows: np.ndarray) -> np.ndarray:
        x = np.zeros((len(rows), SUBWORDS), np.float32)
        for i, row in enumerate(rows):
            x[i, bags[row][0]] = bags[row][1]
        return x

    rng = np.random.default_rng(seed)
    order = rng.permutation(len(y))
    held, used = order[:len(y) // 5], order[len(y) // 5:]
    share = 1 / np.maximum(1, np.bincount(y[used], minlength=len(names)))
    weight = share / share[y[used]].mean()
    embedding = rng.normal(0, 0.1, (SUBWORDS, size)).astype(np.float32)
    layer, constant = rng.normal(0, 0.3, (size, len(names))).astype(np.float32), np.zeros(len(names), np.float32)
    for turn in range(rounds):
        step = rate * (1 - turn / rounds)
        for rows in np.array_split(rng.permutation(used), max(1, len(used) // 32)):
            x = dense(rows)
            hidden = x @ embedding
            z = hidden @ layer + constant
            e = np.exp(z - z.max(1, keepdims=True))
            slope = e / e.sum(1, keepdims=True)
            slope[np.arange(len(rows)), y[rows]] -= 1
            slope *= np.minimum(weight[y[rows]], 5)[:, None] / len(rows)
            back = slope @ layer.T
            layer -= 0.05 * step * hidden.T @ slope
            constant -= 0.01 * step * slope.sum(0)
            seen = np.flatnonzero(x.any(0))
            embedding[seen] -= step * x[:, seen].T @ back
    model = LanguageModel(names, (embedding @ layer).astype(np.float32), constant.astype(float))
    return _calibrate(model, np.concatenate([dense(held[i:i + 64]) @ model.scores for i in range(0, len(held), 64)])
                      if len(held) else np.zeros((0, len(names))), y[held], precision)


def _calibrate(model: LanguageModel, mean: np.ndarray, y: np.ndarray, precision: float) -> LanguageModel:
    """The temperature of greatest likelihood, then the rejection bound."""
    if not len(y):
        return model

    def loss(temperature: float) -> float:
        model.temperature = temperature
        return -np.log(model.probabilities(mean)[np.arange(len(y)), y] + 1e-12).mean()

    model.temperature = min(np.geomspace(0.1, 10, 41), key=loss)
    p = model.probabilities(mean)
    order = np.argsort(-p.max(1))
    right = np.cumsum((p.argmax(1) == y)[order]) / np.arange(1, len(y) + 1)
    good = np.flatnonzero(right >= precision)
    model.least = float(p.max(1)[order[good[-1]]]) if len(good) and good[-1] < len(y) - 1 else 0.0
    return model


def fit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", language_col: str = "lang",
        per_language: int = 800, max_languages: int = 200, max_bytes: int = 20_000) -> LanguageModel:
    """Train on about ``per_language`` texts, of at most ``max_bytes``, of each
    of the ``max_languages`` most frequent languages.

    The sample is picked by a hash of the id.  Rows without a language are not used.
    """
    known = docs.where(F.col(language_col).isNotNull() & (F.octet_length(text_col) <= max_bytes)).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(language_col).alias("language"))
    counts = known.groupBy("language").count().orderBy(F.desc("count"), "language").limit(max_languages).collect()
    if not counts:
        return train([], [])
    share = F.create_map(*[F.lit(x) for r in counts for x in (r.language, min(1.0, per_language / r["count"]))])
    draw = F.pmod(F.xxhash64("id", "language"), F.lit(1 << 20)) / (1 << 20)
    rows = (known.where(draw < F.coalesce(share[F.col("language")], F.lit(0.0)))
            .orderBy(F.xxhash64("id"), "id", "text").limit(2 * per_language * len(counts)).toPandas())
    return train(rows["text"].tolist(), rows["language"].tolist())


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Returns the id, ``language``, ``score`` (its calibrated probability) and
    ``rejected``, whether the score is too low to be relied on."""
    names = pa.array([*model.languages, UNKNOWN])

    def scan(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> Iterator[list]:
        n = len(offsets) - 1
        total, count = np.zeros((n, len(model.languages))), np.zeros(n)
        for code, owner in _subwords(data, offsets):
            count += np.bincount(owner, minlength=n)
            for j, scores in enumerate(model.scores.T):
                total[:, j] += np.bincount(owner, scores[code], n)
        p = model.probabilities(total / np.maximum(1, count)[:, None])
        whole = data.tobytes()
        letters = np.array([any(map(str.isalpha, whole[a:b].decode())) for a, b in zip(offsets, offsets[1:])], bool)
        score = np.where(letters, p.max(1), 0.0)
        yield [rows.column(0), names.take(pa.array(np.where(letters, p.argmax(1), len(model.languages)))), score,
               ~letters | (score < model.least)]

    kind = docs.schema[id_col].dataType.simpleString()
    return map_texts(docs.select(F.col(id_col), F.col(text_col)), scan,
                     f"{id_col} {kind}, language string, score double, rejected boolean")
