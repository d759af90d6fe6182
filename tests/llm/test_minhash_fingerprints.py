"""Estimated likeness against the share of common shingles."""

import random

import numpy as np

from susceptra.llm.minhash_fingerprints import fingerprint, likeness


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_likeness_is_near_the_jaccard_similarity(spark):
    draw = random.Random(13)
    vocabulary = [f"w{i}" for i in range(400)]
    pairs = [(None, ""), (" ", None), ("", "some"), ("One two", "one TWO"), ("a b c", "a b d"), ("same " * 3000, "SAME " * 9)]
    for _ in range(300):
        words = draw.choices(vocabulary, k=draw.choice([3, 6, 12, 60, 300, 2000]))
        cut = draw.randint(0, len(words))
        pairs.append((" ".join(words), " ".join(words[:cut] + draw.choices(vocabulary, k=draw.randint(0, len(words) - cut)))))
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "id int, a string, b string")
    found = rows.select("id", fingerprint("a").alias("a"), fingerprint("b").alias("b")).withColumn("near", likeness("a", "b")).orderBy("id").collect()
    exact = [len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b)) if shingles(a) | shingles(b) else 1 for a, b in pairs]
    error = np.array([r.near for r in found]) - exact
    assert np.abs(error).max() < 0.11 and np.abs(error).mean() < 0.03 and abs(error.mean()) < 0.01
    assert all(r.near == 1 and r.a == r.b for r, e in zip(found, exact) if e == 1)
    assert {len(r.a) for r in found} == {0, 256}
