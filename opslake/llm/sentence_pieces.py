"""SentencePiece encoding and decoding of whole texts by suffix-array matching.

The different words of a slice of texts are concatenated and indexed by a
suffix array.  A binary search for every piece of the vocabulary gives the
range of suffixes that begin with it: all places where it occurs.  These are
the edges of a graph over text positions.  Sorted by position, they are
relaxed from left to right.  For a vocabulary of merges (BPE), an edge may
follow the last piece of the best path to its start only if merging the two
pieces' characters gives just these pieces again; exactly one edge to each
position passes.  Characters without a piece become bytes.

The ids equal those of the SentencePiece library, for models that don't
change characters.  Decoding gives the text back, but for U+2581, which stands
for a space.  Null texts stay null; an empty text has no ids.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslake.llm.text import hashes, map_texts, mix

MARK = "▁"


class Pieces:
    """The vocabulary of a BPE model, with spaces written as spaces."""

    def __init__(self, model_file: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        every = range(model.get_piece_size())
        special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in every]
        names = [model.id_to_piece(i).replace(MARK, " ") for i in every]
        self.byte = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        normal = [i for i in every if not special[i] and not model.is_byte(i)]
        if any(" " in names[i].lstrip(" ") for i in normal):
            raise ValueError("pieces that go on after a space aren't supported")
        self.names, self.score = names, {names[i]: model.get_score(i) for i in normal}
        self.raw = [b"" if special[i] else names[i].encode() for i in every]
        for b, i in enumerate(self.byte):
            self.raw[i] = bytes([b])
        self.normal = np.array([i for i in normal if self.merged(names[i]) == [names[i]]])
        self.text = np.array([self.raw[i] for i in self.normal])
        self.length = np.array([len(x) for x in self.raw])
        self.is_byte = np.zeros(len(names), bool)
        self.is_byte[self.byte] = True
        self.follows = np.full(1 << 22, -1)  # by hash of two pieces: the latest ones, doubled, and the answer

    def merged(self, text: str, edge: int = 0) -> list[str]:
        """Join neighbouring parts, the best-scored and leftmost pair first.
        A merge across the character position ``edge`` gives no parts at all."""
        parts, score, none = list(text), self.score, -np.inf
        scores = [score.get(a + b, none) for a, b in zip(parts, parts[1:])]
        while scores and (best := max(scores)) != none:
            i = scores.index(best)
            if i < edge:
                edge -= 1
                if i == edge:
                    return []
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del scores[i]
            if i:
                scores[i - 1] = score.get(parts[i - 1] + parts[i], none)
            if i < len(scores):
                scores[i] = score.get(parts[i] + parts[i + 1], none)
        return parts

    def may_follow(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Whether the characters of two neighbouring pieces merge to just these pieces."""
        codes = before * len(self.names) + piece
        slot = (mix(codes.astype(np.uint64)) >> np.uint64(42)).astype(int)
        known = self.follows[slot]
        new = np.flatnonzero(known >> 1 != codes)
        if new.size:
            fresh, at = np.unique(codes[new], return_inverse=True)
            pairs = [[self.names[i] for i in divmod(code, len(self.names))] for code in fresh.tolist()]
            answers = np.array([self.merged(a + b, len(a)) == [a, b] for a, b in pairs])
            known[new] = self.follows[slot[new]] = (2 * fresh + answers)[at]
        return known % 2 == 1


@functools.cache
def _pieces(model_file: str) -> Pieces:
    return Pieces(model_file)


def _edges(p: Pieces, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and piece of every occurrence of a piece, by a suffix array."""
    size = p.text.dtype.itemsize
    suffixes = np.ndarray(len(data), f"S{size}", np.concatenate((data, np.zeros(size, np.uint8))), strides=(1,))
    order = np.argsort(suffixes, kind="stable")
    ordered = suffixes[order]
    low = np.searchsorted(ordered, p.text)
    past = np.array([x[:-1] + bytes([x[-1] + 1]) for x in p.text.tolist()])  # no piece ends in the byte 255
    count = np.searchsorted(ordered, past) - low
    of = np.repeat(np.arange(len(count)), count)
    start = order[low[of] + np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)]
    piece = p.normal[of]
    # Characters without a piece of their own go byte by byte.
    width = 1 + (data >= 0xC0) + (data >= 0xE0).astype(int) + (data >= 0xF0)
    begins = (data & 0xC0) != 0x80
    covered = ~begins
    covered[start[p.length[piece] == width[start]]] = True
    lost = np.flatnonzero(~covered[np.maximum.accumulate(np.where(begins, np.arange(len(data)), 0))])
    return np.concatenate((start, lost)), np.concatenate((piece, p.byte[data[lost]]))


def encode_words(p: Pieces, data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of words that lie one after another in ``data``, and the number of ids of each."""
    ends = np.append(begins[1:], len(data))
    word = np.repeat(np.arange(len(begins)), ends - begins)
    start, piece = _edges(p, data)
    end = start + p.length[piece]
    inside = end <= ends[word[start]]
    start, piece, end = start[inside], piece[inside], end[inside]
    step = end - begins[word[start]]
    order = np.argsort(step.astype(np.min_scalar_type(step.max(initial=0))), kind="stable")  # small numbers sort fast
    start, piece, end, step = start[order], piece[order], end[order], step[order]
    last = np.full(len(data) + 1, -1)  # the last piece of the path to each position, by its word
    cuts = np.flatnonzero(np.diff(step, prepend=-1, append=-1))
    first = start == begins[word[start]]
    for a, b in zip(cuts, cuts[1:]):
        s, x = start[a:b], piece[a:b]
        before = last[s]
        ok = first[a:b] | (before >= 0) & (p.is_byte[x] | p.is_byte[before])
        check = np.flatnonzero(~ok & (before >= 0))
        ok[check] = p.may_follow(before[check], x[check])
        last[end[a:b][ok]] = x[ok]
    ids, owner, at, live = [], [], ends.copy(), np.arange(len(begins))
    while live.size:  # back from the end of every word
        x = last[at[live]]
        ids.append(x)
        owner.append(live)
        at[live] -= p.length[x]
        live = live[at[live] > begins[live]]
    if not ids:
        return np.zeros(0, int), np.zeros(0, int)
    ids, owner = np.concatenate(ids)[::-1], np.concatenate(owner)[::-1]
    return ids[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(begins))


def encode(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Returns the id and ``ids``, the piece ids of the whole text."""
    def scan(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> Iterator[list]:
        p, whole = _pieces(model_file), data.tobytes()
        mark = MARK.encode()
        texts = [b" " + whole[a:b].replace(mark, b" ") if b > a else b"" for a, b in zip(offsets, offsets[1:])]
        data = np.frombuffer(b"".join(texts), np.uint8)
        offsets = np.concatenate(([0], np.cumsum([len(x) for x in texts]))).astype(np.int64)
        space = data == 32
        new = space & ~np.concatenate(([False], space[:-1]))[:len(space)]
        new[offsets[:-1][np.diff(offsets) > 0]] = True
        begins = np.flatnonzero(new)
        ends = np.append(begins[1:], len(data))
        _, first, same = np.unique(hashes(data, begins, ends), return_index=True, return_inverse=True)
        size = ends[first] - begins[first]
        at = np.cumsum(size) - size
        ids, count = encode_words(p, data[np.repeat(begins[first] - at, size) + np.arange(size.sum())], at)
        start = np.cumsum(count) - count
        n = count[same]
        every = ids[np.repeat(start[same] - (np.cumsum(n) - n), n) + np.arange(n.sum())]
        total = np.concatenate(([0], np.cumsum(n)))[np.searchsorted(begins, offsets)]
        null = rows.column(rows.num_columns - 1).is_null()
        yield [rows.column(0), pa.ListArray.from_arrays(
            pa.array(total, pa.int32()), pa.array(every.astype(np.int32)), mask=null)]

    kind = docs.schema[id_col].dataType.simpleString()
    return map_texts(docs.select(F.col(id_col), F.col(text_col)), scan, f"{id_col} {kind}, ids array<int>")


def decode(encoded: DataFrame, model_file: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Returns the id, the piece ids and their ``text``; broken characters become U+FFFD."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw = pa.array(_pieces(model_file).raw, pa.binary())
        for batch in batches:
            ids = batch.column(1)
            ends = np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False))
            pieces = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), raw.take(ids.flatten()),
                                              mask=ids.is_null())
            texts = [None if x is None else x[1:].decode(errors="replace")
                     for x in pc.binary_join(pieces, b"").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [id_col, ids_col, "text"])

    kind = encoded.schema[id_col].dataType.simpleString()
    return encoded.select(F.col(id_col), F.col(ids_col)).mapInArrow(
        run, f"{id_col} {kind}, {ids_col} array<int>, text string")
