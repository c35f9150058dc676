"""Toxic passages and documents by a linear-chain conditional random field.

Words are the tokens of a chain; a chain is a sentence of at most
``CHAIN_WORDS`` words.  Each word is clean or toxic, which depends on the word
and its stems and on the word before.  The field is trained on labelled
tokens: words of toxic documents whose word or stem is far more frequent in
toxic than in clean documents.  Forward and backward passes give every word
of a text its probability of being toxic.  A document's score follows from
its highest probability and from the expected number of toxic words; words
over one half are reported with their positions.

Null and empty texts and texts without letters hold no toxic word and get the
score of a document without any.  Every row of the input gives one row, also
repeated rows and rows without an id.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslake.llm.text import LETTER, LOWER, filter_texts, hashes, map_texts, mix, words

CHAIN_WORDS = 256
FEATURES = 1 << 18
#: Bytes of a word's beginning that count as its stem; 0 is the whole word.
STEMS = (0, 4, 5, 6)
ENDS_SENTENCE = np.isin(np.arange(256), list(b".!?\n"))


@dataclass
class ToxicityModel:
    """Weights of the field and of the document score."""
    weights: np.ndarray   # of each hashed feature for the toxic state, then of every word
    turns: np.ndarray     # log weight of going from clean/toxic to clean/toxic
    document: np.ndarray  # constant, highest probability, log of expected toxic words

    def score(self, top: np.ndarray, count: np.ndarray) -> np.ndarray:
        z = self.document[0] + self.document[1] * top + self.document[2] * np.log1p(count)
        return 1 / (1 + np.exp(-z))


@dataclass
class Tokens:
    starts: np.ndarray
    ends: np.ndarray
    owner: np.ndarray     # text number
    features: np.ndarray  # one row per kind of stem
    begins: np.ndarray    # first word of each chain


def tokens(data: np.ndarray, offsets: np.ndarray) -> Tokens:
    """Letter runs with their features, cut into chains."""
    data = LOWER[data]
    starts, ends, owner = words(data, offsets, LETTER)
    features = np.stack([hashes(data, starts, np.minimum(ends, starts + n) if n else ends, n)
                         % np.uint64(FEATURES) for n in STEMS]).astype(np.int32)
    marks = np.concatenate(([0], np.cumsum(ENDS_SENTENCE[data])))
    new = np.ones(len(starts), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (marks[starts[1:]] > marks[ends[:-1]])
    begins = np.flatnonzero(new)
    place = np.arange(len(starts)) - np.repeat(begins, np.diff(np.append(begins, len(starts))))
    return Tokens(starts, ends, owner, features, np.flatnonzero(place % CHAIN_WORDS == 0))


def odds(up: np.ndarray, begins: np.ndarray, turns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward odds of the toxic state for every word.

    ``up`` weighs the toxic against the clean state of each word.  All chains
    take a step at a time together, the longest first.
    """
    (a, b), (c, d) = np.exp(turns)
    lengths = np.diff(np.append(begins, len(up)))
    order = np.argsort(-lengths, kind="stable")
    begins, lengths = begins[order], lengths[order]
    forward, backward = up.copy(), np.ones(len(up))
    steps = [begins[:np.searchsorted(-lengths, -t, "left")] + t
             for t in range(1, int(lengths[0]) if len(lengths) else 0)]
    for at in steps:
        r = forward[at - 1]
        forward[at] = np.clip(up[at] * (b + d * r) / (a + c * r), 1e-30, 1e30)
    for at in reversed(steps):
        s = up[at] * backward[at]
        backward[at - 1] = (c + d * s) / (a + b * s)
    return forward, backward


def _weigh(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    return np.exp(np.clip(weights[features].sum(0) + weights[-1], -30, 30).astype(float))


def _marginals(t: Tokens, weights: np.ndarray, turns: np.ndarray) -> np.ndarray:
    forward, backward = odds(_weigh(weights, t.features), t.begins, turns)
    both = forward * backward
    return both / (1 + both)


def _per_text(t: Tokens, p: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Highest probability, and expected number of toxic words among those
    that are rather toxic than clean, of each text."""
    top, sure = np.zeros(n), np.flatnonzero(p > 0.5)
    np.maximum.at(top, t.owner[sure], p[sure])
    return top, np.bincount(t.owner[sure], p[sure], n)


def label_tokens(t: Tokens, toxic: np.ndarray) -> np.ndarray:
    """Label words of toxic texts whose word or stem marks toxic texts.

    Such a feature is 20 times as frequent in toxic as in clean texts, and the
    evidence for a difference far outweighs the number of features tried.  Texts
    count as one where the words next to the feature are the same: copies of a
    passage would make its rare words look typical.
    """
    found = np.zeros(len(t.owner), bool)
    yes_texts, no_texts = max(1, toxic.sum()), max(1, (~toxic).sum())
    prior = yes_texts / (yes_texts + no_texts)
    word = t.features[0].astype(np.uint64)
    beside = (mix(np.roll(word, 1)) ^ np.roll(word, -1)) >> np.uint64(20)
    from_toxic = toxic[t.owner]
    for f in t.features:
        pairs = np.unique(t.owner * FEATURES + f.astype(np.int64))
        of_toxic = toxic[pairs // FEATURES]
        yes = np.bincount(pairs[of_toxic] % FEATURES, minlength=FEATURES)
        no = np.bincount(pairs[~of_toxic] % FEATURES, minlength=FEATURES)
        places = np.unique((f[from_toxic].astype(np.uint64) << np.uint64(44)) | beside[from_toxic])
        yes = np.minimum(yes, np.bincount((places >> np.uint64(44)).astype(int), minlength=FEATURES))
        share = np.clip(yes / np.maximum(1, yes + no), 1e-9, 1 - 1e-9)
        evidence = yes * np.log(share / prior) + no * np.log((1 - share) / (1 - prior))
        found |= ((yes / yes_texts > 20 * no / no_texts)
                  & (evidence > 1.5 * np.log(max(2, np.count_nonzero(yes + no)))))[f]
    return found & from_toxic


def train(texts: list[str], toxic: np.ndarray, rounds: int = 50) -> ToxicityModel:
    """Maximum-likelihood training on the labelled tokens of ``texts``."""
    toxic, data = np.asarray(toxic, bool), [x.encode() for x in texts]
    t = tokens(np.frombuffer(b"".join(data), np.uint8),
               np.concatenate(([0], np.cumsum([len(x) for x in data]))).astype(np.int64))
    y = label_tokens(t, toxic).astype(float)
    weights, turns = np.zeros(FEATURES + 1), np.zeros((2, 2))
    weights_step, turns_step = np.full(FEATURES + 1, 1e-6), np.full((2, 2), 1e-6)
    # Chains with a toxic word, and as many words again of others.
    chain = np.repeat(np.arange(len(t.begins)), np.diff(np.append(t.begins, len(y))))
    marked = np.bincount(chain, y, len(t.begins)) > 0
    other = mix(np.arange(len(marked), dtype=np.uint64)) % np.uint64(1000) < np.uint64(
        int(1000 * min(1, max(20_000, 4 * marked[chain].sum()) / max(1, len(y)))))
    use = (marked | other)[chain]
    y_use, f_use = y[use], t.features[:, use]
    begins = np.flatnonzero(np.diff(chain[use], prepend=-1))
    inner = np.ones(len(y_use), bool)
    inner[begins] = False
    second = np.flatnonzero(inner)
    for _ in range(rounds if len(y_use) else 0):
        up = _weigh(weights, f_use)
        forward, backward = odds(up, begins, turns)
        p = forward * backward / (1 + forward * backward)
        slope = np.append(sum(np.bincount(f, y_use - p, FEATURES) for f in f_use),
                          np.sum(y_use - p)) - 0.02 * weights
        weights_step += slope * slope
        weights += 0.5 * slope / np.sqrt(weights_step)
        pair = np.exp(turns)[:, :, None] * np.stack([np.ones(len(second)), forward[second - 1]])[:, None]
        pair = pair * np.stack([np.ones(len(second)), up[second] * backward[second]])[None]
        seen = np.zeros((2, 2))
        np.add.at(seen, (y_use[second - 1].astype(int), y_use[second].astype(int)), 1)
        slope = seen - (pair / pair.sum((0, 1))).sum(2) - 0.02 * turns
        turns_step += slope * slope
        turns += 0.2 * slope / np.sqrt(turns_step)
    top, count = _per_text(t, _marginals(t, weights, turns), len(toxic))
    return ToxicityModel(weights.astype(np.float32), turns, _fit_scores(top, count, toxic))


def _fit_scores(top: np.ndarray, count: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method; both classes weigh the same."""
    x = np.stack([np.ones(len(top)), top, np.log1p(count)], 1)
    weight = np.where(toxic, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (~toxic).sum())) * len(toxic)
    w = np.array([-3.0, 6.0, 0.0])
    for _ in range(30 if toxic.any() and not toxic.all() else 0):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (toxic - p)) - 0.1 * w
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3)
        w = w + np.linalg.solve(curve, slope)
    return w


def _train_task(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Train on all rows of a task; its only row holds the weights."""
    rows = pd.concat(list(frames) or [pd.DataFrame({"text": [], "toxic": []})])
    model = train(rows["text"].tolist(), rows["toxic"].to_numpy() == 1)
    yield pd.DataFrame({"weights": [model.weights.tobytes()], "turns": [model.turns.ravel()],
                        "document": [model.document]})


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic", per_class: int = 3000, max_bytes: int = 30_000) -> ToxicityModel:
    """Train on at most ``per_class`` toxic and as many clean documents.

    The sample is picked by a hash of the id among labelled documents of at
    most ``max_bytes``, so it is the same on every run.  Rows without an id or
    label are not used.  Without any labelled row every score is low.  One task
    trains on the sample; only the weights come to the driver.
    """
    known = labels.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
    picked = None
    for value in (1, 0):
        part = known.where(F.col("toxic") == value).orderBy(F.xxhash64("id"), "id").limit(per_class)
        picked = part if picked is None else picked.unionAll(part)
    found = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
             .where(F.octet_length("text") <= max_bytes)
             .join(F.broadcast(picked.dropDuplicates(["id"])), "id")
             .orderBy("id", "text").limit(2 * per_class).select("text", "toxic").coalesce(1)
             .mapInPandas(_train_task, "weights binary, turns array<double>, document array<double>").collect())
    if not found:  # no partition, so no task
        return train([], np.zeros(0, bool))
    return ToxicityModel(np.frombuffer(found[0].weights, np.float32), np.reshape(found[0].turns, (2, 2)),
                         np.array(found[0].document))


def _score(model: ToxicityModel, data: np.ndarray, offsets: np.ndarray
           ) -> tuple[Tokens, np.ndarray, np.ndarray]:
    t = tokens(data, offsets)
    p = _marginals(t, model.weights, model.turns)
    return t, p, model.score(*_per_text(t, p, len(offsets) - 1))


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text"
          ) -> DataFrame:
    """Score whole texts.

    Returns the id, ``score`` (0 to 1), ``predicted`` (1 from 0.5 on) and
    ``spans``: start and end, in characters, of each toxic word.
    """
    def scan(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> Iterator[list]:
        t, p, value = _score(model, data, offsets)
        hit = np.flatnonzero(p > 0.5)
        chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
        first = chars[offsets[t.owner[hit]]]
        pairs = pa.StructArray.from_arrays(
            [pa.array(chars[t.starts[hit]] - first), pa.array(chars[t.ends[hit]] - first)],
            ["start", "end"])
        ends = np.concatenate(([0], np.cumsum(np.bincount(t.owner[hit], minlength=len(offsets) - 1))))
        yield [rows.column(0), value, (value >= 0.5).astype(np.int32),
               pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)]

    kind = docs.schema[id_col].dataType.simpleString()
    picked = docs.select(F.col(id_col), F.col(text_col))
    return map_texts(picked, scan, f"{id_col} {kind}, score double, predicted int, "
                                   "spans array<struct<start:bigint,end:bigint>>")


def keep_clean(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that the model predicts to be toxic."""
    return filter_texts(docs, text_col, lambda data, offsets: _score(model, data, offsets)[2] < 0.5)
