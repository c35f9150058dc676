"""Deduplication of passages, lines, documents and vectors against plain versions.

All texts and vectors are made up for these tests.
"""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from opslake.llm import embedding_dedup, graph, line_dedup, simhash_dedup, substring_dedup

WORDS = [f"w{i}" for i in range(50)]
SCHEMA = "doc_id bigint, text string"


def overlapping_texts(seed: int) -> list[tuple[int | None, str | None]]:
    rng = random.Random(seed)
    shared, rows = [rng.choices(WORDS, k=60) for _ in range(6)], []
    for i in range(200):
        text: list[str] = []
        for _ in range(rng.randint(0, 4)):
            a = rng.randint(0, 50)
            text += rng.choice(shared)[a:a + rng.randint(5, 40)] if rng.random() < 0.5 else rng.choices(WORDS, k=9)
        rows.append((i, " ".join(text)))
    return rows + [(400, None), (None, "a  b"), (401, "x\n" * 100), (402, ""), rows[5], (403, rows[7][1]),
                   (404, "é " + " ".join(shared[0]))]


@pytest.mark.parametrize("window", [12, 3])
def test_repeated_passages_go(spark, window):
    rows = overlapping_texts(window)
    split = [(t or "").split() for _, t in rows]
    count = Counter(tuple(w[i:i + window]) for w in split for i in range(len(w) - window + 1))
    expected = []
    for (key, _), w in zip(rows, split):
        gone = {j for i in range(len(w) - window + 1) if count[tuple(w[i:i + window])] > 1 for j in range(i, i + window)}
        expected.append((key, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    found = substring_dedup.remove_repeated_passages(spark.createDataFrame(rows, SCHEMA), window)
    assert Counter(map(tuple, found.collect())) == Counter(expected)


def test_passages_of_no_documents(spark):
    assert substring_dedup.remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0


def distance(a: list[str], b: list[str]) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_edit_distance_within_the_bound():
    rng = random.Random(1)
    for _ in range(500):
        a, b = (rng.choices("abc", k=rng.randint(0, 6)) for _ in range(2))
        for bound in (1, 2):
            assert line_dedup.edits(a, b, bound) == min(distance(a, b), bound + 1)


def test_repeated_and_nearly_repeated_lines_go(spark):
    rng, lines = random.Random(4), []
    for _ in range(400):
        if lines and rng.random() < 0.6:
            line = list(rng.choice(lines))
            for _ in range(rng.randint(0, 2)):
                at = rng.randrange(len(line) + 1)
                line[at:at + rng.randint(0, 1)] = rng.choices(WORDS, k=rng.randint(0, 1))
        else:
            line = rng.choices(WORDS, k=rng.randint(1, 14))
        lines.append(line or ["w"])
    docs = [(i, "\n".join(" ".join(x) for x in lines[4 * i:4 * i + 4]) + "\n\n", 7) for i in range(100)]
    earlier: list[list[str]] = []
    expected = {}
    for i, text, _ in docs:
        kept = []
        for line in text.split("\n"):
            words = line.split()
            near = [x for x in earlier if x == words or min(len(x), len(words)) >= 8 and distance(x, words) <= 1]
            if not words or not near:
                kept.append(line)
            if words:
                earlier.append(words)
        expected[i] = "\n".join(kept)
    found = line_dedup.remove_repeated_lines(spark.createDataFrame(docs, f"{SCHEMA}, lines int"))
    assert {r.doc.doc_id: r.doc.text for r in found.collect()} == expected
    assert {r.doc.lines for r in found.collect()} == {7}  # the input's own column


def test_lines_of_odd_rows(spark):
    rows = [(None, None), (1, ""), (2, "one\ntwo"), (2, "one\ntwo"), (3, "two \nthree"), (None, "x")]
    found = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert Counter((r.doc.doc_id, r.doc.text, r.lines, r.removed) for r in found) == Counter([
        (None, None, 0, 0), (1, "", 0, 0), (2, "one\ntwo", 2, 0), (2, "one\ntwo", 2, 0), (3, "three", 2, 1),
        (None, "x", 1, 0)])
    assert line_dedup.remove_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_lines_compare_by_their_words(spark):
    words = [f"v{i}" for i in range(12)]  # made up for the test
    near = [[*words[:i], "other", *words[i + 1:]] for i in range(4)]
    rows = [(0, " ".join(words)), (1, "  " + " ".join(near[0])), (2, "\t".join(near[1]) + " \r\nkept line"),
            (3, " \v" + "  ".join(near[2]) + "\f"), (4, "x\n" + " ".join(near[3]) + "\r\n")]
    found = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc.doc_id: r.doc.text for r in found} == {0: rows[0][1], 1: "", 2: "kept line", 3: "", 4: "x\n"}


def slow_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    h = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def components_of(n: int, linked) -> list[int]:
    root = list(range(n))
    for _ in range(n):
        new = [min([root[i], *(root[j] for j in range(n) if linked(i, j))]) for i in range(n)]
        if new == root:
            break
        root = new
    return root


def test_simhash_groups(spark):
    rng, rows = random.Random(5), [(500, None), (501, " \n"), (502, "One"), (503, "one"), (504, "É one two")]
    for i in range(120):
        text = rows[-1][1].split() if i % 4 else rng.choices(WORDS, k=150)
        text[rng.randrange(len(text))] = rng.choice(WORDS)
        rows.append((i, " ".join(text)))
    prints = [slow_fingerprint(t) for _, t in rows]
    root = components_of(len(rows), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 3)
    least = {r: min(rows[i][0] for i in range(len(rows)) if root[i] == r) for r in root}
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_dedup.near_duplicates(docs).collect()}
    assert found == {key: (f"{p:016x}", least[r]) for (key, _), p, r in zip(rows, prints, root)}
    assert len(set(least.values())) < 100
    kept = simhash_dedup.keep_first(docs.unionAll(docs)).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(least.values()))


def test_one_document_of_each_group_whatever_its_id(spark):
    rng = random.Random(8)
    a, b, c, d = (" ".join(rng.choices(WORDS, k=80)) for _ in range(4))
    rows = [(3, a), (3, b), (3, b), (1, b.upper()), (4, a.upper()), (None, c), (None, c), (None, c.upper()),
            (None, d), (5, d.upper())]  # of equal words, so of equal fingerprints
    kept = simhash_dedup.keep_first(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.doc_id, r.text) for r in kept if r.doc_id} == {(3, a), (1, b.upper()), (5, d.upper())}
    assert [r.text.lower() for r in kept if r.doc_id is None] == [c]


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 50)] + [(7, 7), (None, 3)]
    found = dict(map(tuple, graph.components(spark.createDataFrame(chain, "x bigint, y bigint")).collect()))
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 150)}
    assert graph.components(spark.createDataFrame([], "x bigint, y bigint")).count() == 0


def test_near_vectors(spark):
    rng = np.random.default_rng(1)
    centre = rng.normal(size=(40, 8))
    good = [(i, (centre[i % 40] + rng.normal(size=8) * 0.08).tolist()) for i in range(300)]
    good += [(i, good[3][1]) for i in range(300, 340)] + [(340, (np.array(good[4][1]) * 1e-300).tolist())]
    odd = [(700, None), (701, [0.0] * 8), (702, [float("nan")] + [1.0] * 7), (703, [None] + [1.0] * 7), (704, []),
           (705, [1.0] * 9), (None, [1.0] * 8), good[5]]
    units = np.array([v for _, v in good])
    units[340] *= 1e300
    units /= np.linalg.norm(units, axis=1)[:, None]
    near = units @ units.T >= 0.95
    root = components_of(len(good), lambda i, j: near[i, j])
    expected = {i: (int(near[i].sum()) - 1, root[i]) for i in range(len(good))} | {i: (0, i) for i in range(700, 706)}
    vectors = spark.createDataFrame(good + odd, "vec_id bigint, embedding array<double>")
    found = embedding_dedup.near_duplicates(vectors)
    assert {r.vec_id: (r.n_links, r.component_id) for r in found.collect()} == expected
    assert embedding_dedup.near_duplicates(vectors.where("false")).count() == 0


def test_looked_up_fingerprints_are_not_broadcast(spark, tmp_path):
    """The values to look up are many times larger than the file of fingerprints."""
    spark.range(100).withColumnRenamed("id", "fingerprint").write.parquet(str(tmp_path / "prints"))
    found = simhash_dedup.links(spark.read.parquet(str(tmp_path / "prints")))
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_fingerprints_of_documents_are_not_broadcast(spark):
    """There is one for each document, and their file takes far less room than their rows."""
    docs = spark.range(50).selectExpr("id AS doc_id", "concat('text number ', id) AS text")
    found = simhash_dedup.near_duplicates(docs)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
