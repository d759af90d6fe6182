"""Removed passages against a search for the first place of every string of 100 bytes."""

import hashlib
import random

import pytest

from susceptra.llm import suffix_dedup


def brute_force(rows):
    seen, out = set(), {}
    for doc, text in sorted(rows):
        raw = (text or "").encode()
        gone = [False] * len(raw)
        for i in range(len(raw) - 99):
            string = raw[i : i + 100]
            if string in seen:
                gone[i : i + 100] = [True] * 100
            seen.add(string)
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        spans = sum(g and not p for g, p in zip(gone, [False, *gone]))
        out[doc] = (len(raw), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("most", [4000, 3])
def test_removed_bytes_are_those_that_stand_earlier(spark, monkeypatch, most):
    monkeypatch.setattr(suffix_dedup, "MOST_PHRASES", most)
    monkeypatch.setattr(suffix_dedup, "SORT_BYTES", 5000)
    draw = random.Random(most)
    words = ["été", "the", "of", "and", "ß", "nation", "ring", "or", "a", "blue"]
    pool = [" ".join(draw.choices(words, k=k)) for k in (18, 30, 40, 80, 160)]
    texts = [None, "", "short", "a" * 700, "ab" * 400, "a" * 100, "a" * 99, pool[4], pool[4], pool[4] + "."]
    for _ in range(90):
        parts = [" ".join(draw.choices(words, k=draw.randint(0, 60))), draw.choice(pool), " ".join(draw.choices(words, k=draw.randint(0, 9))), draw.choice(pool)[draw.randint(0, 40) :]]
        texts.append(draw.choice(["", " "]).join(parts))
    draw.shuffle(texts)
    rows = [(3 * i - 20, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(i, t, b"x", 5) for i, t in rows], "doc_id long, text string, kept binary, start int").repartition(4)
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in suffix_dedup.removal_report(docs).collect()}
    assert found == brute_force(rows)


@pytest.mark.parametrize("most", [4000, 1])
def test_copies_of_a_row_are_one_text(spark, monkeypatch, most):
    monkeypatch.setattr(suffix_dedup, "MOST_PHRASES", most)
    texts = [" ".join(f"{w}{i}" for i in range(40)) for w in ("alpha", "beta", "gamma")]
    rows = [(1, texts[0] + texts[1]), (2, texts[2] + texts[0]), (3, texts[1]), (None, texts[0])]
    found = suffix_dedup.deduplicate(spark.createDataFrame(rows * 3, "doc_id long, text string").repartition(4)).collect()
    expected = {(1, texts[0] + texts[1]), (2, texts[2]), (3, ""), (None, texts[0])}
    assert len(found) == 12 and {(r.doc_id, bytes(r.kept).decode()) for r in found} == expected


def test_empty_table(spark):
    assert suffix_dedup.removal_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
