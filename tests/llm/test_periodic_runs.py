"""Periodic runs against a search with every period."""

import random

from susceptra.llm import periodic_runs


def brute_force(words):
    found = []
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            run = words[start : end + period]
            smaller = any(period % p == 0 and all(a == b for a, b in zip(run, run[p:])) for p in range(1, period))
            if end > start and len(run) >= max(24, 3 * period) and not smaller:
                found.append((start, len(run), period))
            start = max(end, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_and_collapsed_texts(spark):
    draw = random.Random(11)
    texts = [None, "", " \t\n", "a " * 23, "a\t" * 24, "one two " * 12 + "one", "A a " * 20, "  x " * 15]
    for _ in range(120):
        parts = []
        for _ in range(draw.randint(1, 4)):
            loop = draw.choices("abc", k=draw.choice([1, 2, 3, 5, 8, 13, 31]))
            parts += (loop * draw.randint(1, 12))[: draw.randint(1, 130)]
        texts.append(" ".join(parts))
    nested = ("a " * 30 + "b ") * 4
    texts += [nested, nested]
    rows = [(i % 100, t, "x") for i, t in enumerate(texts)]  # some ids occur twice
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = sorted((r.doc_id, r.collapsed, [tuple(run) for run in r.runs]) for r in periodic_runs.collapse(docs).collect())
    expected = []
    for doc, text, _ in rows:
        words = (text or "").encode().split()
        runs = brute_force(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        expected.append((doc, b" ".join(w for i, w in enumerate(words) if i not in gone).decode(), runs))
    assert got == sorted(expected)
    assert sum(len(runs) for _, _, runs in got) > 50


def test_report_names_the_run_with_most_turns(spark):
    text = " ".join(["a b"] * 12 + ["x"] + ["c d e"] * 12 + ["y"] + ["f g"] * 18)
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in periodic_runs.run_report(docs).collect()}
    assert tuple(found[1])[:6] == (1, 3, 62, 36, 2, 18000)
    assert tuple(found[2])[:6] == (2, 0, None, None, None, None) and found[2].runs_sha256 == found[2].collapsed_sha256
    assert periodic_runs.run_report(docs.where("doc_id > 5")).count() == 0
