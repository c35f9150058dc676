"""Removal of repeated and nearly repeated lines across documents.

A line goes if an earlier line is equal to it or differs from it by one edit:
one word inserted, left out or replaced.  Earlier means a smaller document id,
then a smaller line number.  The near matches are found by a join on deletion
neighbourhoods: every line is filed under the hash of each variant that lacks
one word, equal variants meet, and the edit distance of each match is then
verified on the words themselves.

Two lines one edit apart are equal but for a gap of a fourth to a half of their
words.  So only lines that share the words around such a gap with a different
line need variants, and only of the words in the gap.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslake.llm.text import WordRuns, hashes, map_texts, mix, row_key, words
from opslake.session import materialize

_WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def _lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Lines with words: first word, end word, text number, line number, and
    the words' hashes."""
    breaks = data == 10
    begins = np.unique(np.concatenate((offsets, np.flatnonzero(breaks) + 1)))
    starts, ends, line = words(data, begins)
    first = np.flatnonzero(np.diff(line, prepend=-1))
    at = begins[line[first]]
    owner = np.searchsorted(offsets, at, "right") - 1
    before = np.concatenate(([0], np.cumsum(breaks)))
    return (first, np.append(first[1:], len(line)), owner, before[at] - before[offsets[owner]],
            hashes(data, starts, ends))


def _gaps(size: np.ndarray, least: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Places where lines of ``size`` words may differ: a number, how many words
    before and after the gap are fixed, and which lines have it.

    The fixed words are three quarters of a rough class of the line's length.  A
    line of the smallest length of its class has the gaps of the class below as
    well, to meet lines that are one word shorter.
    """
    longest = int(size.max(initial=least))
    classes = np.array(sorted({x << k for x in (4, 6) for k in range(longest.bit_length())}))
    for lower in (0, 1):
        n = np.maximum(size - lower, 4)
        quarter = classes[np.searchsorted(classes, n, "right") - 1] // 4
        has = size - lower >= least
        if lower:
            has &= np.isin(size, classes)
        for i in range(4):
            yield 4 * lower + i, i * quarter, (3 - i) * quarter, has


def _gap_keys(runs: WordRuns, first: np.ndarray, end: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words around each gap, and how many gaps each line has.
    The last three bits number the gap."""
    keys, given = [], []
    for i, before, after, has in _gaps(end - first, least):
        before, after = np.where(has, before, 0), np.where(has, after, 0)
        around = runs(first, first + before) ^ mix(runs(end - after, end))
        keys.append((mix(around + np.uint64(i % 4)) & ~np.uint64(7)) | np.uint64(i))
        given.append(has)
    given = np.stack(given, 1)
    return np.stack(keys, 1)[given], given.sum(1)


def _line_table(docs: DataFrame, near_words: int) -> DataFrame:
    """Every line with words: the key of its text, its number, hash and gap keys."""
    def scan(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> Iterator[list]:
        first, end, owner, number, word_hashes = _lines(data, offsets)
        runs = WordRuns(word_hashes)
        keys, count = _gap_keys(runs, first, end, near_words)
        ends = np.concatenate(([0], np.cumsum(count)))
        both = pa.StructArray.from_arrays(
            [pa.array(runs(first, end, salt).view(np.int64)) for salt in (1, 2)], ["a", "b"])
        yield [rows.column(0).take(pa.array(owner)), number, both,
               pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys.view(np.int64)))]

    key = docs.schema["key"].dataType.simpleString()
    return map_texts(docs, scan, f"key {key}, line bigint, hash struct<a:bigint,b:bigint>, "
                                 "gaps array<bigint>")


def _variants(near: DataFrame, near_words: int) -> DataFrame:
    """Hashes of each line without one word of its gaps: to meet lines with
    another word in its place, and lines that lack it."""
    def scan(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> Iterator[list]:
        starts, ends, line = words(data, offsets)
        runs, every = WordRuns(hashes(data, starts, ends)), np.arange(len(offsets) - 1)
        first, end = (np.searchsorted(line, every, side) for side in ("left", "right"))
        gaps, change = rows.column(3).to_numpy(), np.zeros(len(line) + 1, np.int64)
        for i, before, after, has in _gaps(end - first, near_words):
            at = np.flatnonzero(has & (gaps >> i & 1 == 1))
            np.add.at(change, first[at] + before[at], 1)
            np.add.at(change, end[at] - after[at], -1)
        word = np.flatnonzero(np.cumsum(change)[:-1])
        line = line[word]
        shorter, full = runs.without(first[line], end[line], word), runs(first, end)
        replaced = shorter ^ mix((word - first[line] + 2).astype(np.uint64))
        of = pa.array(np.concatenate((line, line, every)))
        yield [*(rows.column(i).take(of) for i in range(3)),
               np.concatenate((replaced, shorter, full ^ np.uint64(1))).view(np.int64),
               np.concatenate((replaced, shorter ^ np.uint64(1), full)).view(np.int64)]

    kind = near.schema["id"].dataType.simpleString()
    return map_texts(near.select("id", "line", "a", "gaps", "text"), scan,
                     f"id {kind}, line bigint, a bigint, filed bigint, sought bigint")


def edits(a: list[str], b: list[str], bound: int = 1) -> int:
    """Word edit distance of two lines, or ``bound`` + 1 if it is larger."""
    far = bound + 1
    row = {j: j for j in range(min(bound, len(b)) + 1)}
    for i, word in enumerate(a, 1):  # only cells near the diagonal can stay within the bound
        new: dict[int, int] = {}
        for j in range(max(0, i - bound), min(len(b), i + bound) + 1):
            new[j] = i if j == 0 else min(row.get(j, far) + 1, new.get(j - 1, far) + 1,
                                          row.get(j - 1, far) + (word != b[j - 1]))
        row = new
    return min(row.get(len(b), far), far)


def _verified(pieces: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in pieces:
        near = [edits(_WORDS.findall(a), _WORDS.findall(b)) <= 1
                for a, b in zip(frame["text"], frame["earlier"])]
        yield frame.loc[near, ["a", "b"]]


def _with_lines(text: str | Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of the lines of a text, which is split once."""
    return F.transform(F.array(F.split(text, "\n")), use)[0]


def _near_lines(docs: DataFrame, distinct: DataFrame, near_words: int) -> DataFrame:
    """Hashes of the lines that are one edit from an earlier line."""
    keys = distinct.select("hash.a", F.explode("first.gaps").alias("around"))
    shared = (keys.groupBy(F.shiftright("around", 3).alias("around"), F.pmod("around", F.lit(4)).alias("i"))
              .agg(F.min("a").alias("low"), F.max("a").alias("high"))
              .where(F.col("low") != F.col("high")).select("around", "i"))
    gap = F.pow(F.lit(2), F.pmod("around", F.lit(8))).cast("int")
    open_lines = (keys.select("a", gap.alias("gap"), F.shiftright("around", 3).alias("around"), F.pmod("around", F.lit(4)).alias("i"))
                  .join(shared, ["around", "i"], "left_semi").groupBy("a").agg(F.bit_or("gap").alias("gaps")))
    per_text = materialize(
        distinct.withColumn("a", F.col("hash.a")).join(open_lines, "a")
        .groupBy(F.struct("first.place.id", "first.place.text_hash").alias("key"))
        .agg(F.collect_list(F.struct("hash", "first.place.line", "gaps")).alias("lines")), "open-lines")
    near = (docs.join(per_text, "key")
            .select(F.explode(_with_lines("text", lambda parts: F.transform("lines", lambda x: F.struct(
                x["hash"].alias("hash"), F.col("key.id").alias("id"), x["line"].alias("line"), x["gaps"].alias("gaps"),
                F.get(parts, x["line"].cast("int")).alias("text"))))).alias("line"))
            .select("line.*", "line.hash.a"))
    near = materialize(near.dropDuplicates(["hash"]), "near-lines")
    variants = _variants(near, near_words)
    earliest = variants.groupBy("filed").agg(F.min(F.struct("id", "line", "a")).alias("other"))
    pairs = (variants.select("id", "line", "a", F.col("sought").alias("filed")).join(earliest, "filed")
             .where(F.col("other") < F.struct("id", "line", "a"))
             .select("a", F.col("other.a").alias("earlier_a")).distinct())
    earlier = near.select(F.col("a").alias("earlier_a"), F.col("text").alias("earlier"))
    return (pairs.join(near.select("hash", "a", "text"), "a").join(earlier, "earlier_a")
            .select("hash.a", "hash.b", "text", "earlier").mapInPandas(_verified, "a bigint, b bigint")
            .select(F.struct("a", "b").alias("hash")).distinct())


def remove_repeated_lines(docs: DataFrame, near_words: int = 8, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """``docs`` with the remaining lines in its text column.

    Returns ``doc``, a struct of the input's columns, and the numbers
    ``lines`` and ``removed`` of lines with words.  Lines end at line feeds and
    are compared by their words, whatever white space parts these.  Lines of
    fewer than ``near_words`` words go only for an equal one.  A removed near
    copy still counts as an earlier line.  Lines without words stay where they
    are; null texts stay null.  Rows that repeat an id and its text count as
    one document; a null id comes before all others.
    """
    texts = docs.select(row_key(id_col, text_col).alias("key"), F.col(text_col).alias("text"))
    lines = materialize(_line_table(texts, near_words), "lines")
    place = F.struct(F.col("key.id").alias("id"), "line", F.col("key.text_hash").alias("text_hash"))
    distinct = materialize(lines.groupBy("hash").agg(
        F.min(F.struct(place.alias("place"), "gaps")).alias("first"), F.count("line").alias("n")), "distinct-lines")
    near = _near_lines(texts, distinct, near_words).withColumn("near", F.lit(True))
    repeated = (distinct.join(near, "hash", "left").where(F.col("near") | (F.col("n") > 1))
                .select("hash", F.when(F.col("near").isNull(), F.col("first.place")).alias("kept")))
    gone = (lines.select("hash", "key", "line").join(repeated, "hash").where(~place.eqNullSafe(F.col("kept")))
            .groupBy("key").agg(F.collect_set("line").alias("gone")))
    per_text = lines.groupBy("key").agg(F.size(F.collect_set("line")).cast("bigint").alias("lines")).join(
        gone, "key", "left")
    whole = docs.select(row_key(id_col, text_col).alias("key"), F.struct("*").alias("doc")).join(per_text, "key", "left")
    text = F.col("doc")[text_col]

    def left(parts: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0).cast("bigint"), F.size(parts) - F.lit(1).cast("bigint")), "gone")
        return F.array_join(F.transform(kept, lambda i: F.get(parts, i.cast("int"))), "\n")

    rest = F.when(F.size("gone") > 0, _with_lines(text, left)).otherwise(text)
    return whole.select(F.col("doc").withField(f"`{text_col}`", rest).alias("doc"),
                        F.coalesce("lines", F.lit(0)).alias("lines"),
                        F.coalesce(F.size("gone"), F.lit(0)).cast("bigint").alias("removed"))
