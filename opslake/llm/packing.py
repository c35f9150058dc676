"""Packing of tokenized documents into training sequences of fixed length.

A grouping genetic algorithm looks for few sequences.  A solution is a list of
sequences, each a set of pieces.  Crossover injects whole well-filled
sequences of one parent into the other, drops the sequences there that repeat
their pieces, and puts the displaced pieces into the fullest sequence that
still takes them.

Pieces are dealt by hash into blocks of a few thousand.  Each block is solved
on several islands, which send their best solution to a neighbour between
epochs; the best island's solution counts.  Pieces of poorly filled sequences
of all blocks are then dealt and packed again, until one block is left, so the
blocks cost next to nothing in sequences.
"""

from __future__ import annotations

import base64
import functools
import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslake.llm.text import map_texts
from opslake.session import materialize

#: The split pattern of the vocabulary's tokenizer.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_ID = 2
BLOCK = 4096
ISLANDS = 3


@functools.cache
def _encoding(ranks_file: str) -> tiktoken.Encoding:
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(os.path.splitext(ranks_file)[0] + ".json", encoding="utf-8") as whole:
        added = {token["content"]: token["id"] for token in json.load(whole)["added_tokens"]}
    return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=added)


def token_pieces(docs: DataFrame, length: int = 1024, ranks_file: str | None = None,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents as token ids with an end id, cut into pieces of ``length``.

    Only longer documents are cut, and only their first piece is shorter.
    Returns the id, ``piece``, ``start``, ``length`` and ``ids_crc32``, the
    checksum of the piece's ids.  A null text is an empty one: one end id.
    ``ranks_file`` is by default the byte-level BPE in ``TOKENIZER_DIR``.  The
    ``.json`` file of the same name beside it lists the added tokens, such as
    ``<|endoftext|>``; each is a single id wherever it stands in a text.
    """
    def scan(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> Iterator[list]:
        encoding = _encoding(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
        whole, out = data.tobytes(), []
        for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
            ids = np.append(encoding.encode_to_numpy(whole[a:b].decode(), allowed_special="all"), END_ID).astype("<u4")
            cuts = [0, *range(len(ids) % length or length, len(ids), length), len(ids)]
            out += [(i, k, x, y - x, zlib.crc32(ids[x:y])) for k, (x, y) in enumerate(zip(cuts, cuts[1:]))]
        columns = np.array(out, np.int64).T
        yield [rows.column(0).take(pa.array(columns[0])), columns[1].astype(np.int32), *columns[2:]]

    kind = docs.schema[id_col].dataType.simpleString()
    return map_texts(docs.select(F.col(id_col), F.col(text_col)), scan,
                     f"{id_col} {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")


def _best_fit(groups: list[list[int]], loose: list[int], sizes: list[int], room: int) -> list[list[int]]:
    """Add loose pieces, the largest first, each to the fullest group that takes it."""
    by_free: dict[int, list[list[int]]] = {}
    some = 0  # a bit for each amount of free room that some group has
    for group in groups:
        free = room - sum([sizes[i] for i in group])
        by_free.setdefault(free, []).append(group)
        some |= 1 << free
    groups = list(groups)
    for i in sorted(loose, key=sizes.__getitem__, reverse=True):
        size = sizes[i]
        fitting = some >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            group = by_free[free].pop()
            if not by_free[free]:
                some &= ~(1 << free)
            group.append(i)
        else:
            free, group = room, [i]
            groups.append(group)
        by_free.setdefault(free - size, []).append(group)
        some |= 1 << (free - size)
    return groups


def _cost(groups: list[list[int]], sizes: list[int], room: int) -> tuple[int, float]:
    """Number of groups; between equal numbers, uneven filling is better."""
    return len(groups), -sum([sum([sizes[i] for i in g]) ** 2 for g in groups]) / room ** 2


def _cross(a: list[list[int]], b: list[list[int]], sizes: list[int], room: int,
           rng: np.random.Generator) -> list[list[int]]:
    """Inject about half of the well-filled groups of ``b`` into ``a``."""
    full = [g for g in b if sum([sizes[i] for i in g]) >= 0.98 * room]
    injected = [list(g) for g, take in zip(full, rng.random(len(full)) < 0.5) if take]
    used = {i for g in injected for i in g}
    kept = [list(g) for g in a if used.isdisjoint(g)]
    loose = set(range(len(sizes))) - used - {i for g in kept for i in g}
    return _best_fit(injected + kept, sorted(loose), sizes, room)


def evolve(sizes: list[int], room: int, seed: int, elites: list[list[int]], births: int = 16) -> list[int]:
    """The best solution found, as the group number of each piece.

    ``elites`` are solutions of the same form to start with.
    """
    rng, least = np.random.default_rng(seed), -(-sum(sizes) // room)
    found = []
    for elite in elites:
        groups: dict[int, list[int]] = {}
        for i, g in enumerate(elite):
            groups.setdefault(g, []).append(i)
        found.append(list(groups.values()))
    if not found:
        found.append(_best_fit([], list(range(len(sizes))), sizes, room))
    while len(found) < 4 and min(map(len, found)) > least:
        lead = rng.permutation(len(sizes))[:len(sizes) // 3].tolist()  # packed before the others
        found.append(_best_fit(_best_fit([], lead, sizes, room),
                               sorted(set(range(len(sizes))) - set(lead)), sizes, room))
    cost = [_cost(x, sizes, room) for x in found]
    for _ in range(births):
        if min(cost)[0] <= least:
            break
        a, b = rng.choice(len(found), 2, replace=False)
        child = _cross(found[a], found[b], sizes, room, rng)
        worst = max(range(len(found)), key=cost.__getitem__)
        if (new := _cost(child, sizes, room)) < cost[worst]:
            found[worst], cost[worst] = child, new
    best = found[min(range(len(found)), key=cost.__getitem__)]
    group_of = np.zeros(len(sizes), int)
    for g, group in enumerate(best):
        group_of[group] = g
    return group_of.tolist()


def _epoch(room: int, number: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            groups = [evolve(sizes.tolist(), room, number * ISLANDS + island, [e.tolist() for e in elites])
                      for sizes, island, elites in zip(frame["sizes"], frame["island"], frame["elites"])]
            yield frame[["block", "island", "sizes"]].assign(groups=groups, used=[max(g) + 1 for g in groups])
    return run


def _places(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Offset of each piece in its group, and how full the group is."""
    for frame in frames:
        offsets, fills = [], []
        for sizes, groups in zip(frame["sizes"], frame["groups"]):
            order = np.argsort(groups, kind="stable")
            size, group = np.asarray(sizes)[order], np.asarray(groups)[order]
            before = np.cumsum(size) - size
            offset = np.empty(len(order), np.int64)
            offset[order] = before - before[np.searchsorted(group, group)]
            offsets.append(offset)
            fills.append(np.bincount(groups, sizes).astype(np.int64)[groups])
        yield frame[["block", "groups"]].assign(offsets=offsets, fills=fills)


def _pack_blocks(pieces: DataFrame, room: int, blocks: int, first_block: int) -> DataFrame:
    """``pieces`` with ``sequence_id``, ``offset`` and ``fill``."""
    item = F.struct("length", *[c for c in pieces.columns if c != "length"])
    dealt = materialize(
        pieces.groupBy(F.pmod(F.xxhash64(*pieces.columns), F.lit(blocks)).alias("block"))
        .agg(F.sort_array(F.collect_list(item), asc=False).alias("items")), "packing-blocks")
    state = "block bigint, island int, sizes array<bigint>, groups array<bigint>, used bigint"
    start = dealt.select("block", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
                         F.col("items.length").alias("sizes"),
                         F.array().cast("array<array<bigint>>").alias("elites"))
    islands = materialize(start.mapInPandas(_epoch(room, 0), state), "packing-islands")
    guests = islands.select("block", F.pmod(F.col("island") + 1, F.lit(ISLANDS)).alias("island"),
                            F.col("groups").alias("guest"))
    mixed = islands.join(guests, ["block", "island"]).select(
        "block", "island", "sizes", F.array("groups", "guest").alias("elites"))
    best = (mixed.mapInPandas(_epoch(room, 1), state).groupBy("block")
            .agg(F.min_by(F.struct("sizes", "groups"), F.struct("used", "island")).alias("best"))
            .select("block", "best.*"))
    placed = best.mapInPandas(_places, "block bigint, groups array<bigint>, offsets array<bigint>, fills array<bigint>")
    each = dealt.join(placed, "block").select(
        "block", F.explode(F.arrays_zip("items", "groups", "offsets", "fills")).alias("at"))
    return each.select("at.items.*", ((F.col("block") + first_block) * (1 << 20) + F.col("at.groups")).alias("sequence_id"),
                       F.col("at.offsets").alias("offset"), F.col("at.fills").alias("fill"))


def pack(pieces: DataFrame, room: int = 1024) -> DataFrame:
    """Pack rows by their ``length`` (1 to ``room``) into sequences.

    Returns the rows with ``sequence_id`` and ``offset``.  Equal rows stay
    separate pieces; no rows give no sequences.
    """
    columns, first_block, done, before = pieces.columns, 0, None, None
    pieces = materialize(pieces, "pieces")
    while True:
        count = pieces.count()
        blocks = max(1, round(count / BLOCK))
        packed = materialize(_pack_blocks(pieces, room, blocks, first_block), "packed")
        last = blocks == 1 or before is not None and count > before / 2  # nothing more to gain
        closed = packed if last else packed.where(F.col("fill") >= 0.998 * room)
        done = closed if done is None else done.unionAll(closed)
        if last:
            return done.select(*columns, "sequence_id", "offset")
        first_block, before = first_block + blocks, count
        pieces = packed.where(F.col("fill") < 0.998 * room).select(columns)
