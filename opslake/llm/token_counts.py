"""Token counts of texts and of everything a text begins with.

For every prefix of a text, the number of its tokens is known once the text was
read: budgets ("how much of this text fits 2,048 tokens?") need no second
encoding.  The tokenizer is a byte-pair encoding that marks word ends, as in a
``tokenizers`` file.  A text's count is the sum over its words, and each word's
counts come from dynamic programming over its prefixes.  An encoding is the one
sequence of tokens in which each two neighbours are the encoding of what they
spell; so the tokens of a prefix are those of a shorter prefix and the one token
that may follow the last of them.  Each prefix keeps its last token and count,
once with tokens inside a word and once with a token that ends it.

Words repeat, so a task keeps the counts of words that it met.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"
WORDS = regex.compile(rf"{CONTRACTIONS}|\p{{L}}+|\p{{N}}|[^\p{{White_Space}}\p{{L}}\p{{N}}]+")
ASCII_WORDS = re.compile(rf"{CONTRACTIONS}|[a-z]+|[0-9]|[^\x20\x09-\x0Da-z0-9]+")
#: Words whose counts a task keeps; beyond them it starts again.
KEPT_WORDS = 1 << 20


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself
    if it is printable, else the next free one from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(others)) for b in range(256)]


class PrefixCounter:
    """Counts of tokens in the prefixes of texts, by a ``tokenizers`` file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            whole = json.load(file)
        model = whole["model"]
        if model["type"] != "BPE" or not model.get("end_of_word_suffix"):
            raise ValueError(f"{path} holds no byte-pair encoding with word ends")
        self.end = model["end_of_word_suffix"]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.rank = {(a, b): i for i, (a, b) in enumerate(pairs)}
        self.tokens = set(model["vocab"])
        self.longest = max(len(t.removesuffix(self.end)) for t in self.tokens)
        self.special_tokens = [t["content"] for t in whole["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, self.special_tokens)) or "(?!)")
        self.letters = byte_letters()
        self.follows: dict[tuple[str, str], bool] = {}
        self.read, self.last, self.tokens_in = "", [""], [0]
        self.totals = _Totals(self)

    def _merged(self, parts: list[str]) -> list[str]:
        """Join neighbours in the order of their ranks, the first one first."""
        while len(parts) > 1:
            ranks = [self.rank.get(pair, len(self.rank)) for pair in zip(parts, parts[1:])]
            best = min(ranks)
            if best == len(self.rank):
                break
            i = ranks.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _joined(self, last: str, token: str) -> bool:
        """Whether both are what their joint text is encoded to; ``last`` may be empty."""
        if len(self.follows) >= 4 * KEPT_WORDS:
            self.follows.clear()
        letters = [*last, *token.removesuffix(self.end)]
        if token.endswith(self.end):
            letters[-1] += self.end
        apart = (last, token) not in self.rank and self._merged(letters) == [t for t in (last, token) if t]
        self.follows[last, token] = apart
        return apart

    def _step(self, word: str, i: int, end: str = "") -> tuple[str, int]:
        """The last token, ending with ``end``, of the first ``i`` letters, and their count."""
        last, tokens, follows = self.last, self.tokens, self.follows
        for start in range(i - self.longest if i > self.longest else 0, i):
            token = word[start:i] + end
            if token in tokens:
                before = last[start]
                fits = follows.get((before, token))
                if self._joined(before, token) if fits is None else fits:
                    return token, self.tokens_in[start] + 1
        raise ValueError(f"the vocabulary has no token for {word[i - 1] + end!r}")

    def _read(self, word: str) -> None:
        """Last token and count of every prefix of ``word``, inside a longer word.
        What it shares with the word before stays."""
        same = len(os.path.commonprefix((self.read, word)))
        del self.last[same + 1:], self.tokens_in[same + 1:]
        for i in range(same + 1, len(word) + 1):
            token, count = self._step(word, i)
            self.last.append(token)
            self.tokens_in.append(count)
        self.read = word

    def _letters(self, text: str) -> str:
        return "".join([self.letters[b] for b in text.encode()])

    def whole(self, text: str) -> int:
        """Tokens of a word."""
        letters = self._letters(text)
        self._read(letters[:-1])
        return self._step(letters, len(letters), self.end)[1]

    def word(self, text: str) -> np.ndarray:
        """Tokens in the first 1, 2, ... characters of a word."""
        letters = self._letters(text)
        self._read(letters[:-1])
        ends = np.cumsum([len(character.encode()) for character in text])
        found = np.array([self._step(letters, i, self.end)[1] for i in ends.tolist()])
        if text in ("'re", "'ve", "'ll"):  # their beginnings are two words
            found[1] = self.whole("'") + self.whole(text[1])
        return found

    def _plain(self, text: str) -> tuple[str, np.ndarray | None]:
        """The normal form of a text; where its length changed, also how many
        characters of the text each character of the form needs."""
        if text.isascii():
            return text.lower(), None
        small = text.replace("\N{GREEK CAPITAL LETTER SIGMA}", "\N{GREEK SMALL LETTER SIGMA}")
        if unicodedata.is_normalized("NFC", text) and len(small := small.lower()) == len(text):
            return small, None
        parts = regex.findall(r"\X", text)  # composition stays inside these
        forms = ["".join(map(str.lower, unicodedata.normalize("NFC", part))) for part in parts]
        ends = np.cumsum([len(part) for part in parts])
        return "".join(forms), np.repeat(ends, [len(form) for form in forms])

    def _split(self, form: str) -> re.Pattern | regex.Pattern:
        return ASCII_WORDS if form.isascii() else WORDS

    def _stretches(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Ordinary stretches: their start and end, and where the special token
        after them ends, or 0.  Special tokens count as one wherever they stand."""
        at = 0
        if any(token in text for token in self.special_tokens):
            for match in self.special.finditer(text):
                yield at, match.start(), match.end()
                at = match.end()
        yield at, len(text), 0

    def count(self, text: str) -> int:
        """The number of tokens in a text."""
        total = 0
        for start, end, special in self._stretches(text):
            form = self._plain(text[start:end])[0]
            words = self._split(form).findall(form)
            for word in sorted(word for word in {*words} if word not in self.totals):  # neighbours begin alike
                self.totals[word]
            total += sum(map(self.totals.__getitem__, words)) + (special > 0)
        return total

    def measure(self, text: str, budget: int) -> tuple[int, int]:
        """The tokens of a text, and the characters of it that fit a budget."""
        total = self.count(text)
        if total <= budget:
            return total, len(text)
        cut = text.find(" ", 4 * budget)  # mostly, the beginning tells
        fits = self.fitting(text[:cut], budget) if cut > 0 else cut
        return total, fits if fits < cut else self.fitting(text, budget)

    def fitting(self, text: str, budget: int) -> int:
        """Characters in the longest prefix of at most ``budget`` tokens."""
        for start, end, special in self._stretches(text):
            here = self.count(text[start:end]) + 1 if special else budget + 1
            if here > budget:  # a part of a special token is ordinary text
                return start + self._fitting(text[start:special - 1 if special else end], budget)
            budget -= here
        return len(text)

    def _fitting(self, text: str, budget: int) -> int:
        form, needs = self._plain(text)
        if needs is not None:  # only between whole characters
            ends = np.append(0, np.unique(needs))
            return int(ends[self._prefixes(text)[ends] <= budget].max())
        so_far = np.cumsum([self.totals[word] for word in self._split(form).findall(form)])
        full = int(np.searchsorted(so_far, budget, "right"))  # so many words fit
        if full == len(so_far):
            return len(text)
        match = next(itertools.islice(self._split(form).finditer(form), full, None))
        inside = self.word(match.group()) <= budget - (so_far[full - 1] if full else 0)
        return match.start() + int(np.flatnonzero(np.append(True, inside)).max())

    def prefixes(self, text: str) -> np.ndarray:
        """The number of tokens in the first 0, 1, 2, ... characters of a text."""
        out, done = np.zeros(len(text) + 1, np.int32), 0
        for start, end, special in self._stretches(text):
            stop = special - 1 if special else end
            out[start:stop + 1] = done + self._prefixes(text[start:stop])
            done = out[end]
            if special:
                done = out[special] = done + 1
        return out

    def _prefixes(self, text: str) -> np.ndarray:
        form, needs = self._plain(text)
        out, total, at = np.zeros(len(form) + 1, np.int32), 0, 0
        for match in self._split(form).finditer(form):
            a, b = match.span()
            out[at:a + 1] = total
            out[a + 1:b + 1] = total + self.word(match.group())
            total, at = int(out[b]), b
        out[at:] = total
        if needs is None:
            return out
        return out[np.searchsorted(needs, np.arange(len(text) + 1), "right")]


class _Totals(dict):
    """Tokens of whole words."""

    def __init__(self, counter: PrefixCounter) -> None:
        super().__init__()
        self.counter = counter

    def __missing__(self, word: str) -> int:
        if len(self) >= KEPT_WORDS:
            self.clear()
        self[word] = n = self.counter.whole(word)
        return n


@functools.cache
def _counter(path: str | None) -> PrefixCounter:
    """One for all tasks of a Python worker."""
    return PrefixCounter(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def _map(docs: DataFrame, id_col: str, text_col: str, path: str | None, columns: str,
         use: Callable[[PrefixCounter, list[str]], list[pa.Array]]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(path)
        for batch in batches:
            for at in range(0, len(batch), 64):
                rows = batch.slice(at, 64)
                texts = [text or "" for text in rows.column(2).to_pylist()]
                yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), *use(count, texts)], names)

    names = ["id", "n_bytes", *[part.split(" ")[0] for part in columns.split(", ")]]
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint")
    picked = docs.select(F.col(id_col).alias("id"), size.alias("n_bytes"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return picked.mapInArrow(run, f"id {kind}, n_bytes bigint, {columns}").withColumnRenamed("id", id_col)


def count_tokens(docs: DataFrame, budget: int = 2048, tokenizer_file: str | None = None, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Size and tokens of every text, and how much of it fits a budget.

    Returns the id, ``n_bytes``, ``n_tokens`` and ``fits``, the number of
    characters in the longest prefix of at most ``budget`` tokens.  A null text
    is an empty one.  Every row gives one row.  ``tokenizer_file`` is by default
    the lower-casing one in ``TOKENIZER_DIR``.
    """
    return _map(docs, id_col, text_col, tokenizer_file, "n_tokens bigint, fits bigint", lambda count, texts: [
        pa.array(column, pa.int64()) for column in zip(*[count.measure(text, budget) for text in texts])])


def prefix_counts(docs: DataFrame, tokenizer_file: str | None = None, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """The id, ``n_bytes`` and ``counts``: the tokens in the first 0, 1, 2, ...
    characters of each text, to answer any question about budgets later.

    Where characters join to one, as a letter and an accent, a prefix that ends
    between them counts neither.
    """
    return _map(docs, id_col, text_col, tokenizer_file, "counts array<int>", lambda count, texts: [
        pa.array([count.prefixes(text) for text in texts], pa.list_(pa.int32()))])
