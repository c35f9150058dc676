"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A document's fingerprint has a bit for each bit of the hashes of its word
shingles: set if it is set in over half of them.  Documents whose fingerprints
differ in few bits are near-duplicates.  To find such pairs, fingerprints are
cut into segments, so that two near ones differ in at most one bit of some
segment; a fingerprint is filed under each of its segments, and looked up under
every segment value at most one bit away.  Each match is verified on the
complete fingerprints.

Words are separated by ASCII white space, and A-Z count as a-z.  A text with
fewer words than a shingle is one shingle; null texts and texts without words
have fingerprint zero, and are linked like any other.  Equal fingerprints are
looked up once, so large groups of copies cost no more than one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslake.llm.graph import components
from opslake.llm.text import map_texts, row_key
from opslake.session import materialize

SEED = 42


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The 64-bit SimHash fingerprint of one text."""
    found = text.lower().split()  # of bytes: ASCII letters and white space only
    if not found:
        return 0
    whole = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle, len(found)) - 1
    pairs = zip(starts[:len(starts) - last].tolist(), ends[last:].tolist())
    h = np.array([xxhash.xxh64_intdigest(whole[a:b], SEED) for a, b in pairs], "<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(h), 1 << 16):
        bits = np.unpackbits(h[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1,
                             bitorder="little")
        counts += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(h), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text"
                 ) -> DataFrame:
    """The id and the fingerprint, as a signed ``bigint``, of every document."""
    def scan(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> Iterator[list]:
        whole = data.tobytes()
        found = [fingerprint(whole[a:b], shingle) for a, b in zip(offsets[:-1], offsets[1:])]
        yield [rows.column(0), np.array(found, np.uint64).view(np.int64)]

    kind = docs.schema[id_col].dataType.simpleString()
    return map_texts(docs.select(F.col(id_col), F.col(text_col)), scan,
                     f"{id_col} {kind}, fingerprint bigint")


def links(found: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs ``a``, ``b`` of different fingerprints at most ``max_bits`` apart.

    ``found`` has distinct values in ``fingerprint``.
    """
    parts = max_bits // 2 + 1  # so one of them differs in one bit at most
    edges = [64 * i // parts for i in range(parts + 1)]

    def values(near: bool) -> Column:
        """Segment values with their number; ``near``: also with a set bit
        cleared.  Of two values one bit apart, one is the other so changed."""
        return F.concat(*[segment(i, low, high - low, near)
                          for i, (low, high) in enumerate(zip(edges[:-1], edges[1:]))])

    def segment(i: int, low: int, bits: int, near: bool) -> Column:
        value = F.shiftrightunsigned("fingerprint", low)
        if bits < 64:
            value = value.bitwiseAND(F.lit((1 << bits) - 1))
        every = F.array(value)
        if near:
            masks = F.array(*[F.lit(~(1 << k) if k < 63 else (1 << 63) - 1) for k in range(bits)])
            every = F.array_distinct(F.concat(every, F.transform(masks, lambda mask: value.bitwiseAND(mask))))
        return F.transform(every, lambda x: F.struct(F.lit(i).alias("part"), x.alias("value")))

    filed = found.select(F.explode(values(False)).alias("at"), F.col("fingerprint").alias("a"))
    asked = found.select(F.explode(values(True)).alias("at"), F.col("fingerprint").alias("b"))
    same = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    # Merged: Spark takes either side for as small as the fingerprints' file and would broadcast it.
    return (filed.select("at.*", "a").join(asked.select("at.*", "b").hint("merge"), ["part", "value"])
            .where((F.col("a") != F.col("b")) & same).select("a", "b"))


def _first_of_groups(found: DataFrame, place: str | Column, max_bits: int) -> DataFrame:
    """Each ``fingerprint`` with ``least``, the smallest ``place`` of a row
    reachable over near-duplicates."""
    distinct = materialize(found.groupBy("fingerprint").agg(F.min(place).alias("first")), "distinct-fingerprints")
    group = components(links(distinct.select("fingerprint"), max_bits)).withColumnRenamed("node", "fingerprint")
    # Merged, as their files look small enough to broadcast, but hold rows that take many times the memory.
    rooted = (distinct.join(group.hint("merge"), "fingerprint", "left")
              .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("root")))
    least = rooted.groupBy("root").agg(F.min("first").alias("least"))
    return rooted.select("fingerprint", "root").join(least.hint("merge"), "root").select("fingerprint", "least")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Every document with its ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``: the smallest id reachable over near-duplicates.

    Rows without an id take part; they don't count as smallest id, so a group
    of such rows alone has a null component.
    """
    found = materialize(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    named = _first_of_groups(found, id_col, max_bits).withColumnRenamed("least", "component_id")
    return found.join(named.hint("merge"), "fingerprint").select(
        id_col, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first(docs: DataFrame, shingle: int = 3, max_bits: int = 3, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: the one of
    the smallest id, and of those the one with the smallest hash of its text.
    Rows without an id come last."""
    texts = docs.select(row_key(id_col, text_col).alias("key"), F.col(text_col).alias("text"))
    found = materialize(fingerprints(texts, shingle, "key", "text"), "fingerprints")
    place = F.struct(F.col("key.id").isNull().alias("last"), "key")
    first = _first_of_groups(found, place, max_bits).select("least.key").distinct()
    whole = docs.select(row_key(id_col, text_col).alias("key"), F.struct("*").alias("doc"))
    return (whole.join(first, "key", "left_semi")
            .dropDuplicates(["key"])  # sorted and dealt by key already
            .select("doc.*"))
