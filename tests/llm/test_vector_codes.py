"""Vector codes against a plain version in Python's own integers.  Vectors are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from opslake.llm import queries, vector_codes

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def plain(rows: list[tuple], positions: int, entries: int, rounds: int) -> tuple[dict, list]:
    kept = sorted((i, [math.floor(4096 * x) for x in v], label) for i, v, label in rows
                  if v and all(x is not None and math.isfinite(x) for x in v))
    size = len(kept[0][1]) // positions
    parts = [[v[p * size:(p + 1) * size] for p in range(positions)] for _, v, _ in kept]
    books = [[parts[i][p] for i in range(min(entries, len(kept)))] for p in range(positions)]

    def assign() -> list[list[tuple[int, int]]]:
        return [[min((sum((a - b) ** 2 for a, b in zip(part, entry)), e) for e, entry in enumerate(books[p]))
                 for p, part in enumerate(row)] for row in parts]

    for _ in range(rounds):
        found = assign()
        for p in range(positions):
            for e in range(len(books[p])):
                mine = [row[p] for row, at in zip(parts, found) if at[p][1] == e]
                if mine:
                    books[p][e] = [sum(x) // len(mine) for x in zip(*mine)]
    found, per_label = assign(), {}
    errors = [sum(far for far, _ in row) for row in found]
    for (_, _, label), error in zip(kept, errors):
        per_label[label] = per_label.get(label, 0) + error
    return {i: (bytes(e for _, e in row), error, per_label[label])
            for (i, _, label), row, error in zip(kept, found, errors)}, books


@pytest.mark.parametrize("size", [0.5, 15_000.0])
def test_codes_and_codebooks(spark, size):
    rng = random.Random(1)
    rows = [(i, [round(rng.gauss(0, size / 4), 1) if size < 1 else rng.uniform(-size, size) for _ in range(12)],
             rng.choice([1, 2, None])) for i in range(300)]
    odd = [(900, None, 1), (901, [], 1), (902, [float("nan")] + [0.0] * 11, 1), (903, [None] + [0.0] * 11, 1),
           (904, [0.0] * 12, None), (905, [float("inf")] * 12, 2)]
    table = spark.createDataFrame(rows + odd, SCHEMA).selectExpr("*", "1 AS code", "2 AS id")
    found, books = vector_codes.compress(table, positions=3, entries=5, rounds=3)
    expected, expected_books = plain(rows + odd, 3, 5, 3)
    assert books.tolist() == expected_books
    assert {r.vec_id: (bytes(r.code), r.error, r.label_error) for r in found.collect()} == expected


def test_few_repeated_and_no_vectors(spark):
    rows = [(1, [1.0, 2.0], None), (1, [1.0, 2.0], None), (None, [3.0, 4.0], 1), (2, [1.0], 1)]
    found, books = vector_codes.compress(spark.createDataFrame(rows, SCHEMA), positions=2)
    assert sorted(str(r.vec_id) for r in found.collect()) == ["1", "1", "None"] and books.shape == (2, 3, 1)
    found, books = vector_codes.compress(spark.createDataFrame([], SCHEMA))
    assert found.count() == 0 and books.size == 0
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.compress(spark.createDataFrame(rows, SCHEMA), positions=3)


def test_products_of_large_integers_are_exact():
    rng = np.random.default_rng(2)
    a, b = (rng.integers(-(1 << 28), 1 << 28, (50, 8)) for _ in range(2))
    assert vector_codes.dots(a, b).tolist() == (a.astype(object) @ b.T.astype(object)).tolist()
    assert vector_codes.nearest(np.array([[5], [1]]), np.array([[3], [7], [3]]))[0].tolist() == [0, 0]


def test_codes_of_a_folder(spark, sf0001):
    rows = [(r.vec_id, r.embedding, r.label) for r in spark.read.parquet(f"{sf0001}/embeddings.parquet").collect()]
    expected, books = plain(rows, 8, 16, 6)
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    assert {tuple(r) for r in queries.vector_codes(spark, sf0001).collect()} == {
        (i, code.hex(), error, of_label, digest) for i, (code, error, of_label) in expected.items()}
