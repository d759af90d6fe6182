"""Ids, decoded texts and counts against the public tokenizer libraries."""

import base64
import hashlib
import os
import random
import sys

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from susceptra.llm import bpe_codec, token_counts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PARTS = ["'", "s", "'s", "ll", "re", " ", "  ", "\n", "\t", "a", "Z", "é", "ß", "1", "23", "!", "$$", "<|endoftext|>", "<|", "ΑΣ", "́", "e", " ", "漢", "😀", "\r\n", "'LL", "x'd"]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    made = ["".join(draw.choices(PARTS, k=draw.randint(0, 14))) for _ in range(3000)]
    return [None, "", " ", "word " * 60_000, "x" * 50_000, "same", "same", *made]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(3)


def test_ids_and_decoded_text_are_those_of_the_library(docs, texts, vocabularies):
    path = os.path.join(vocabularies, "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = {r.doc_id: r for r in bpe_codec.round_trip_digests(docs, path).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        ids = np.array(library.encode_ordinary(text or ""), "<u4")
        assert rows[i].n_tokens == len(ids)
        assert rows[i].ids_sha256 == hashlib.sha256(ids.tobytes()).hexdigest()
        assert rows[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_token_ends_cut_the_text_at_tokens(docs, texts, vocabularies):
    path = os.path.join(vocabularies, "byte_bpe_multi_50k.tiktoken")
    row = bpe_codec.token_ends(bpe_codec.encode(docs.where("doc_id = 3"), path), path).first()
    ends = np.frombuffer(row.token_ends, "<u4")
    assert len(ends) == len(row.ids) // 4 and ends[-1] == len(texts[3]) and (np.diff(ends.astype(int)) > 0).all()


def test_counts_are_those_of_the_library(docs, texts, vocabularies):
    path = os.path.join(vocabularies, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    expected = [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]
    rows = {r.doc_id: r for r in token_counts.context_budget(docs, path).collect()}
    assert [rows[i].n_tokens for i in range(len(texts))] == expected
    assert [rows[i].n_bytes for i in range(len(texts))] == [len((t or "").encode()) for t in texts]
    assert all(r.over_limit == (r.n_tokens > 2048) for r in rows.values())


def test_every_codepoint_counts_as_in_the_libraries(spark, vocabularies):
    points = [chr(c) for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000]
    made = ["".join(f"a{c}b 1{c}2 !{c}? {c}{c}\n{c}" for c in points[i : i + 8]) for i in range(0, len(points), 8)]
    rows = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string").repartition(8)
    path = os.path.join(vocabularies, "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    expected = [np.array(ids, "<u4").tobytes() for ids in library.encode_ordinary_batch(made)]
    found = bpe_codec.encode(rows, path).orderBy("doc_id").toArrow().column("ids").to_pylist()
    assert [i for i, (a, b) in enumerate(zip(found, expected)) if bytes(a) != b] == []
    path = os.path.join(vocabularies, "word_bpe_49k.json")
    expected = [len(e.ids) for e in Tokenizer.from_file(path).encode_batch(made, add_special_tokens=False)]
    found = token_counts.count_tokens(rows, path).orderBy("doc_id").toArrow().column("n_tokens").to_pylist()
    assert [i for i, (a, b) in enumerate(zip(found, expected)) if a != b] == []


def test_empty_tables(docs, vocabularies):
    none = docs.where(F.lit(False))
    assert bpe_codec.round_trip_digests(none, os.path.join(vocabularies, "byte_bpe_multi_50k.tiktoken")).count() == 0
    assert token_counts.context_budget(none, os.path.join(vocabularies, "word_bpe_49k.json")).count() == 0
