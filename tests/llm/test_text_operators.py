"""Search, tokens, packing, personal data and the trained models.

All texts, vectors and personal data are made up for these tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from opslake.llm import (language_id, nearest_neighbours, packing, personal_data, queries, sentence_pieces,
                         toxicity)

SCHEMA = "doc_id bigint, text string"


def random_texts(alphabet: list[str], n: int, longest: int, seed: int = 2) -> list[tuple[int | None, str | None]]:
    rng = random.Random(seed)
    return [(i, "".join(rng.choices(alphabet, k=rng.randint(0, longest)))) for i in range(n)] + [(None, None), (-1, "")]


def test_pieces_equal_the_library_and_decode_to_the_text(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = random_texts([*"abcdeeethinrs  \n\t'.,é漢😀ñ0123\x00", "ing", " a"], 1500, 50) + [(-2, "a" * 3000), (-3, " " * 40)]
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    found = sentence_pieces.decode(sentence_pieces.encode(spark.createDataFrame(rows, SCHEMA), model), model)
    found = {r.doc_id: (r.ids, r.text) for r in found.collect()}
    assert found == {i: (None if t is None else library.encode(t), t) for i, t in rows}


def test_packing(spark):
    rows = random_texts([*"abc 12.é漢😀\n", " the", "ing", "<|endoftext|>", "'s"], 400, 1500)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = set()
    for i, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        first = len(ids) % 256 or 256
        for k, start in enumerate([0, *range(first, len(ids), 256)]):
            part = ids[start:first if k == 0 else start + 256]
            expected.add((i, k, start, len(part), zlib.crc32(part.tobytes())))
    packed = packing.pack(packing.token_pieces(spark.createDataFrame(rows, SCHEMA), 256), 256).collect()
    assert {tuple(r)[:5] for r in packed} == expected and len(packed) == len(expected)
    sequences: dict[int, list[tuple[int, int]]] = {}
    for r in packed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
    assert len(sequences) <= 1.01 * sum(x[3] for x in expected) / 256 + 1


def test_packing_blocks_join_their_rests(spark, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK", 256)
    rng = random.Random(3)
    rows = [(i, rng.randint(1, 100)) for i in range(2000)]
    packed = packing.pack(spark.createDataFrame(rows, "item bigint, length bigint"), 100).collect()
    assert sorted((r.item, r.length) for r in packed) == rows
    assert len({r.sequence_id for r in packed}) <= 1.03 * sum(n for _, n in rows) / 100
    wide = spark.createDataFrame([(i, 60) for i in range(300)], "item bigint, length bigint")
    assert len({r.sequence_id for r in packing.pack(wide, 100).collect()}) == 300
    assert packing.pack(wide.where("false"), 100).count() == 0


def known_forms(text: str) -> list[tuple[int, int, str, int]]:
    """The four forms by plain matching."""
    def luhn(digits: str) -> bool:
        return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0

    forms = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    out = []
    for rank, (kind, form) in enumerate(forms.items(), 1):
        for m in re.finditer(form, text):
            digits = re.sub("[^0-9]", "", m.group())
            if {"email": True, "ip": kind != "ip" or all(int(x) < 256 for x in m.group().split(".")),
                    "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                out.append((m.start(), rank, kind, m.end()))
    return sorted(out)


def test_known_forms_of_personal_data(spark):
    parts = [*"ab@@..-_%+0123456789  é()", "1.2.3.4", "4111 1111 1111 1111", "+1 (315) 555-7034", "a@b.com", "255.255.0.1"]
    rows = random_texts(parts, 2000, 50) + [(-2, "1" * 9000), (-3, "a" * 3000 + "@b.c"), (-4, "12 " * 4000)]
    found = personal_data.find(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: [tuple(x) for x in r.base] for r in found} == {i: known_forms(t or "") for i, t in rows}
    assert all(set(r.base) <= set(r.spans) for r in found)


def test_context_finds_unseen_identifiers(spark):
    rows = [(i, f"w{i} reach me at +1 (315) 555-70{i} x") for i in range(10, 30)]
    rows += [(1, "Please reach me at 555 0199, thanks"), (2, "a total of 555 0188 items"), (3, "again 555 0199 here")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {r.doc_id: [(x.kind, x.start, x.end) for x in r.spans] for r in personal_data.find(docs).collect()}
    assert found[1] == [("phone", 19, 27)] and found[2] == [] and found[3] == [("phone", 6, 14)]
    masked = {r.doc_id: r.text for r in personal_data.redact(docs).collect()}
    assert masked[1] == "Please reach me at <PHONE>, thanks" and masked[10] == "w10 reach me at <PHONE> x"
    assert masked[2] == rows[-2][1]


def test_masking_of_many_overlapping_spans(spark):
    # An address that holds an IP address, thousands of times.
    text = " ".join(f"é ask 10.0.0.{i % 300}@mail{i}.example now" for i in range(3000))
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    spans = next(r.spans for r in personal_data.find(docs).collect() if r.doc_id == 1)
    parts, done = [], 0
    for x in spans:
        parts += [text[done:x.start], f"<{x.kind.upper()}>"]
        done = max(done, x.end)
    masked = {r.doc_id: r.text for r in personal_data.redact(docs).collect()}
    assert len(spans) > 5000 and masked == {1: "".join(parts) + text[done:], 2: None, 3: ""}


def test_personal_data_of_repeated_rows(spark):
    text = "mail a@b.com or c@d.org, call +1 (315) 555-7034"  # made up for the test
    rows = [(1, text), (1, text), (None, text), (None, text), (None, text), (1, "x e@f.net"), (2, "none")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = personal_data.find(docs).collect()
    expected = sorted((str(i), known_forms(t)) for i, t in rows)
    assert sorted((str(r.doc_id), [tuple(x) for x in r.base]) for r in found) == expected
    assert sorted((str(r.doc_id), [tuple(x) for x in r.spans]) for r in found) == expected
    masked = "mail <EMAIL> or <EMAIL>, call <PHONE>"
    assert sorted((str(r.doc_id), r.text) for r in personal_data.redact(docs).collect()) == sorted(
        [("1", masked)] * 2 + [("None", masked)] * 3 + [("1", "x <EMAIL>"), ("2", "none")])


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=16).tolist()) for i in range(2000)] + [(5000, None), (5100, [0.0] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = nearest_neighbours.search(vectors, vectors.where("vec_id % 100 = 0")).collect()
    every, right = np.array([v for _, v in rows[:2000]]), 0
    for q in range(0, 2000, 100):
        far = np.sqrt(((every - every[q]) ** 2).sum(1))
        far[q] = np.inf
        mine = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        assert [r for r, _, _ in mine] == list(range(1, 11))
        assert np.allclose([s for _, _, s in mine], far[[v for _, v, _ in mine]]) and mine == sorted(mine, key=lambda x: x[2])
        right += len({v for _, v, _ in mine} & set(np.argsort(far)[:10].tolist()))
    assert right >= 0.9 * 200 and {r.query_id for r in found} == set(range(0, 2000, 100))
    few = vectors.where("vec_id < 4")
    assert nearest_neighbours.search(few, few).count() == 12
    assert nearest_neighbours.search(few.where("false"), few.where("false")).count() == 0


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.1")


def test_languages_of_held_out_documents(spark, folder):
    found = queries.document_languages(spark, folder)
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "lang")
    held = found.join(docs, "doc_id").where("held_out")
    assert held.where("lang = lang_pred").count() >= 0.97 * held.count()
    odd = language_id.identify(spark.createDataFrame([(1, None), (2, "12 ²!"), (3, ""), (4, "der")], SCHEMA),
                               language_id.train(["der die das"] * 5 + ["the of and"] * 5, ["de"] * 5 + ["en"] * 5))
    assert [r.language for r in odd.collect()] == ["und", "und", "und", "de"]


def test_toxicity_of_held_out_documents(spark, folder):
    found = queries.toxic_documents(spark, folder)
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    held = found.join(labels, "doc_id").where("held_out").toPandas()
    toxic = held["toxic"] == 1
    assert (held["predicted"][toxic] == 1).mean() >= 0.8 and (held["predicted"][~toxic] == 0).mean() >= 0.98


def test_toxic_words_are_located(spark):
    rng = random.Random(6)
    plain = [" ".join(rng.choices([f"word{chr(97 + i)}" for i in range(26)], k=30)) for _ in range(200)]
    texts = plain[:100] + [f"{t} grumblefoo {t}." for t in plain[100:]]  # an invented insult
    model = toxicity.train(texts, np.arange(200) >= 100)
    docs = spark.createDataFrame([(1, "É wordb grumblefoo wordc"), (2, "wordb wordc"), (None, None), (3, "")], SCHEMA)
    found = {r.doc_id: r for r in toxicity.score(docs, model).collect()}
    assert [tuple(x) for x in found[1].spans] == [(8, 18)] and found[1].predicted == 1
    assert found[2].predicted == found[None].predicted == found[3].predicted == 0
    assert [r.doc_id for r in toxicity.keep_clean(docs, model).collect()] == [2, None, 3]


def test_queries_with_their_buckets_are_not_broadcast(spark, monkeypatch):
    plans, write = {}, nearest_neighbours.materialize

    def kept(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return write(df, name)

    monkeypatch.setattr(nearest_neighbours, "materialize", kept)
    vectors = spark.range(40).selectExpr("id AS vec_id", "array(sin(id), cos(id), sin(3 * id)) AS embedding")
    assert nearest_neighbours.search(vectors, vectors.where("vec_id < 2"), 3).count() == 6
    assert "BuildRight" in plans["candidates"] and "BuildLeft" not in plans["candidates"]
