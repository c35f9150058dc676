"""Token counts of texts and their prefixes against the tokenizer library.  Texts are made up for the tests."""

from __future__ import annotations

import os
import random
import unicodedata

import pytest
from tokenizers import Tokenizer

from opslake.llm import queries, token_counts

SCHEMA = "doc_id bigint, text string"
PARTS = [*"abcdeeethinrs  \n\t'.,!é漢😀ñ0123ßΣÅ\x1c\x85\xa0ſ²½\x00", "'ll", "'re", "'ve", "ing", "tion", " the",
         "<|endoftext|>", "<|", "!!!", "'RE", "가", "İ", "é", "ᄀ", "ᅡ"]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


def texts(n: int, longest: int) -> list[tuple[int | None, str | None]]:
    rng = random.Random(n)
    rows = [(i, "".join(rng.choices(PARTS, k=rng.randint(0, longest)))) for i in range(n)]
    return rows + [(None, None), (-1, ""), (-2, "ab" * 20000), (-3, " x" * 30000), rows[0]]


def test_counts_equal_the_library(spark, library):
    rows = texts(1500, 40)
    docs = spark.createDataFrame([(*r, 1) for r in rows], f"{SCHEMA}, n_bytes int")
    found = sorted((str(r.doc_id), r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs).collect())
    assert found == sorted((str(i), len((t or "").encode()), library(t)) for i, t in rows)
    assert token_counts.count_tokens(docs.where("false")).count() == 0


def test_every_prefix_and_budget(spark, library):
    whole = [(i, t) for i, t in texts(500, 20)[:500] if unicodedata.is_normalized("NFC", t) and "İ" not in t]
    docs = spark.createDataFrame(whole, SCHEMA)
    tables = {r.doc_id: r.counts for r in token_counts.prefix_counts(docs).collect()}
    fits = {n: {r.doc_id: r.fits for r in token_counts.count_tokens(docs, n).collect()} for n in (0, 1, 5)}
    for i, text in whole:
        expected = [library(text[:end]) for end in range(len(text) + 1)]
        assert tables[i] == expected
        for n, found in fits.items():
            assert found[i] == max(end for end, count in enumerate(expected) if count <= n)


def test_a_budget_never_parts_joined_characters(spark, library):
    rows = [(0, "xİy é á̂b"), (1, "1,̸n 'llİ!̸a")]
    for n in range(12):
        for r in token_counts.count_tokens(spark.createDataFrame(rows, SCHEMA), n).collect():
            assert library(rows[r.doc_id][1][:r.fits]) <= n


def test_document_token_counts(spark, library, sf0001):
    found = {r.doc_id: r for r in queries.document_token_counts(spark, sf0001).collect()}
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).collect()
    assert {i: (r.n_tokens, r.over_limit) for i, r in found.items()} == {
        d.doc_id: (n := library(d.text), n > 2048) for d in docs}
