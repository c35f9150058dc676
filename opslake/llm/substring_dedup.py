"""Removal of passages that occur more than once, by seed and extend.

Each text is reduced to anchors by winnowing: of every run of ``window``
words, the run of ``ANCHOR`` words with the smallest hash.  Equal windows
choose the same anchor, so each repeat of ``window`` words or more starts from
a shared anchor.  Texts are joined on their anchors, and the matches are
extended both ways.  Most anchors lie inside long repeats, where all windows
that chose the anchor match at once.  At the ends of a repeat the windows are
compared one by one, against one copy of each different surrounding.  What
matches, merged, is the maximal repeat, and its words go.

Every copy goes, the first one too.  Windows are judged on the input and never
cross texts.  Texts of fewer words than the window and null texts lose nothing.
Rows that repeat an id and its text are copies of each other like any others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslake.llm.text import WordRuns, hashes, map_texts, row_key, words
from opslake.session import materialize

ANCHOR = 8


def _seeds(texts: DataFrame, window: int) -> DataFrame:
    """The anchors of each text: ``seed`` is the anchor's hash, ``first`` and
    ``count`` say which windows chose it, ``span`` is the hash of all their words."""
    size = min(ANCHOR, window)

    def scan(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> Iterator[list]:
        starts, ends, owner = words(data, offsets)
        if len(starts) < window:
            return
        runs = WordRuns(hashes(data, starts, ends))
        every = np.arange(len(starts) - size + 1)
        grams = runs(every, every + size, 7)
        chosen = np.lib.stride_tricks.sliding_window_view(grams, window - size + 1).argmin(1)
        chosen += np.arange(len(chosen))
        whole = owner[:len(chosen)] == owner[window - 1:]
        first = np.flatnonzero((np.diff(chosen, prepend=-1) != 0) | np.diff(whole, prepend=~whole[:1]))
        end = np.append(first[1:], len(chosen))
        first, end = first[whole[first]], end[whole[first]]
        begin = np.searchsorted(owner, owner[first])  # of the window's text
        yield [rows.column(0).take(pa.array(owner[first])), grams[chosen[first]].view(np.int64),
               runs(first, end + window - 1).view(np.int64), first - begin, end - first]

    key = texts.schema["key"].dataType.simpleString()
    return map_texts(texts, scan, f"key {key}, seed bigint, span bigint, first bigint, count bigint")


def _windows(spans: DataFrame, window: int) -> DataFrame:
    """The hash of every single window of the listed spans of a text."""
    def scan(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> Iterator[list]:
        starts, ends, owner = words(data, offsets)
        runs, lists = WordRuns(hashes(data, starts, ends)), rows.column(1)
        text = np.repeat(np.arange(len(rows)), np.diff(lists.offsets.to_numpy()))
        seed, first, count, once = (x.to_numpy(zero_copy_only=False) for x in lists.flatten().flatten())
        of = np.repeat(np.arange(len(seed)), count)
        at = first[of] + np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)
        begin = np.searchsorted(owner, text[of]) + at
        yield [rows.column(0).take(pa.array(text[of])), seed[of],
               runs(begin, begin + window).view(np.int64), at, once[of]]

    key = spans.schema["key"].dataType.simpleString()
    return map_texts(spans, scan, f"key {key}, seed bigint, window bigint, first bigint, once boolean")


def _without(found: DataFrame, window: int, id_col: str) -> DataFrame:
    """Cut the repeated windows, given as (first, count), out of each text."""
    def scan(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> Iterator[list]:
        starts, _, owner = words(data, offsets)
        lists = rows.column(1)
        text = np.repeat(np.arange(len(rows)), np.diff(lists.offsets.to_numpy()))
        first, count = (x.to_numpy(zero_copy_only=False) for x in lists.flatten().flatten())
        begins = np.searchsorted(owner, np.arange(len(rows) + 1))
        change = np.zeros(len(starts) + 1, np.int64)
        np.add.at(change, begins[text] + first, 1)
        np.add.at(change, begins[text] + first + count + window - 1, -1)
        stays = np.cumsum(change)[:-1] == 0
        whole, kept = data.tobytes(), []
        for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
            found, stay = whole[a:b].split(), stays[begins[i]:begins[i + 1]]
            kept.append(b" ".join(found if stay.all() else [found[j] for j in np.flatnonzero(stay)]).decode())
        total = np.diff(begins)
        left = np.diff(np.concatenate(([0], np.cumsum(stays)))[begins])
        yield [rows.column(0), total, total - left, kept]

    kind = found.schema[id_col].dataType.simpleString()
    return map_texts(found, scan, f"{id_col} {kind}, words bigint, removed bigint, text string")


def remove_repeated_passages(docs: DataFrame, window: int = 35, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """Every document without the words of passages of ``window`` words or
    more that occur anywhere else.

    Returns the id, the numbers of ``words`` and ``removed`` words, and in
    ``text`` the words that stay, joined by single spaces.
    """
    texts = docs.select(row_key(id_col, text_col).alias("key"), F.col(text_col).alias("text"))
    seeds = materialize(_seeds(texts, window), "seeds")
    place = F.struct("key", "first")
    spans = seeds.groupBy("seed", "span").agg(F.count("first").alias("n"), F.min(place).alias("one"))
    shared = (spans.groupBy("seed").agg(F.sum("n").alias("all"), F.count("span").alias("kinds"))
              .where(F.col("all") > 1).select("seed", "kinds"))
    shared = materialize(spans.join(shared, "seed"), "shared-seeds")
    inside = (seeds.join(shared.where(F.col("n") > 1).select("seed", "span"), ["seed", "span"], "left_semi")
              .select("key", "first", "count"))
    ragged = (seeds.join(shared.where(F.col("kinds") > 1), ["seed", "span"]).where(place == F.col("one"))
              .groupBy("key").agg(F.collect_set(F.struct("seed", "first", "count", (F.col("n") == 1).alias("once")))
                                  .alias("spans")))
    windows = materialize(_windows(
        texts.join(ragged, "key").dropDuplicates(["key"]).select("key", "spans", "text"), window), "windows")
    again = windows.groupBy("seed", "window").agg(F.count("first").alias("n")).where(F.col("n") > 1)
    at_ends = (windows.where("once").join(again, ["seed", "window"], "left_semi")
               .select("key", "first", F.lit(1).cast("bigint").alias("count")))
    repeats = inside.unionByName(at_ends).groupBy("key").agg(
        F.collect_set(F.struct("first", "count")).alias("repeats"))
    none = F.array().cast("array<struct<first:bigint,count:bigint>>")
    found = docs.select(F.col(id_col), row_key(id_col, text_col).alias("key"), F.col(text_col).alias("text")).join(
        repeats, "key", "left")
    return _without(found.select(id_col, F.coalesce("repeats", none).alias("repeats"), "text"), window, id_col)
