"""Language, quality and toxicity models on invented texts, judged on ids that they did not learn from."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from susceptra.llm import language_id, quality, samples, scan, toxicity

ODD = [None, "", " \n\t", "12 34", "é" * 40_000, "x"]


def sentence(draw, syllables, n):
    return " ".join("".join(draw.choices(syllables, k=draw.randint(1, 3))) for _ in range(n)).capitalize() + "."


@pytest.fixture(scope="module")
def corpus(spark):
    """(documents, labels): two made-up languages; a third of the texts is junk, and a third holds an insult, at times disguised."""
    draw = random.Random(2)
    tongues = {"xa": ["ka", "to", "mi", "ren", "sho"], "xb": ["über", "gli", "pfa", "ent", "zw"]}
    insults = ["worthless", "w0rthl3ss", "w o r t h l e s s", "wooorthlesss", "worth-less"]
    docs, labels = [], []
    for i in range(900):
        lang = draw.choice(list(tongues))
        words = sentence(draw, tongues[lang], draw.randint(8, 60)).split()
        junk, toxic = draw.random() < 0.33, draw.random() < 0.33
        if toxic:
            words.insert(draw.randrange(len(words)), draw.choice(insults if i % 2 else insults[:1]))
        if junk:
            words = [w + draw.choice(["###", "$$$"]) for w in words] if draw.random() < 0.5 else [w for w in words for _ in range(4)]
        docs.append((i, " ".join(words), lang, "clash"))
        labels.append((i, int(not junk), int(toxic)))
    docs += [(1000 + i, t, None, "clash") for i, t in enumerate(ODD)]
    labels += [(1000, None, None), (1001, 1, 0)]
    return (
        spark.createDataFrame(docs, "doc_id long, text string, lang string, score string").repartition(4),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
    )


def accuracy(rows, labels, label, parts, held):
    truth = {r.doc_id: r[label] for r in labels.collect() if r.doc_id < 1000}
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % parts == held) for r in rows)
    assert len(rows) == 900 + len(ODD) and all(0 <= r.score <= 1 for r in rows)
    judged = [r.predicted == truth[r.doc_id] for r in rows if r.held_out and r.doc_id in truth]
    return sum(judged) / len(judged)


def test_quality(corpus):
    docs, labels = corpus
    assert accuracy(quality.rate(docs, labels).collect(), labels, "quality", 5, 0) > 0.95


def test_toxicity_with_disguised_words(corpus):
    docs, labels = corpus
    plain = docs.where("text not like '%###%' and text not like '%$$$%'")
    rows = toxicity.rate(docs, labels).collect()
    accuracy(rows, labels, "toxic", 4, 2)
    known = {r.doc_id for r in plain.collect() if r.doc_id < 1000}
    truth = {r.doc_id: r.toxic for r in labels.collect()}
    judged = [r.predicted == truth[r.doc_id] for r in rows if r.held_out and r.doc_id in known]
    assert sum(judged) / len(judged) > 0.95


def test_letters_set_apart():
    # invented texts; a letter model without preferences but for "idiot"
    counts = np.ones((toxicity.LETTERS,) * 3)
    for a, b, c in zip("idio", "diot", "iot "):
        counts[ord(a) - 96, ord(b) - 96, max(ord(c) - 96, 0)] += 50
    restorer = toxicity.Restorer(np.log(counts / counts.sum(2, keepdims=True)).ravel())
    texts = ["you i d 1 o t", "such a l o s e r", "a r a t", "so r a t !", "top 5 l o s e r", "am I a l o s e r", "l - o - s - e - r", "one l o s e r", "i see 1 2 3 4", "a b"]
    held = [set() for _ in texts]
    for block in scan.blocks(pa.array(texts)):
        for word, text in zip(*restorer.found(block)):
            held[block.first + text].add(word)
    wanted = ["idiot", "loser", "rat", "rat", "loser", "loser", "loser", "loser"]
    assert [w for w, words in zip(wanted, held) if w not in words] == []
    assert held[8:] == [set(), set()]


def test_language(corpus):
    docs, _ = corpus
    truth = {r.doc_id: r.lang for r in docs.collect()}
    rows = language_id.label(docs).collect()
    judged = [r.lang_pred == truth[r.doc_id] for r in rows if r.held_out and r.doc_id < 1000]
    assert sum(judged) / len(judged) > 0.97
    assert [(r.lang_pred, r.score) for r in sorted(rows) if 1000 <= r.doc_id < 1004] == [("und", 0.0)] * 4


def test_nothing_to_learn_from_and_empty_tables(corpus):
    docs, labels = corpus
    none = labels.where("false")
    some = docs.where("doc_id < 5")
    assert {r.score for r in quality.rate(some, none).collect()} == {0.5}
    assert {r.score for r in toxicity.rate(some, none).collect()} == {0.0}
    assert {r.lang_pred for r in language_id.label(some.withColumn("lang", some.lang.substr(9, 1)).where("false")).collect()} == set()
    assert quality.rate(docs.where("false"), labels).count() == toxicity.rate(docs.where("false"), labels).count() == 0


def test_sample_is_bounded_and_whole_where_classes_are_small(spark):
    rows = spark.range(20_000).selectExpr("id AS doc_id", "CAST(id < 30 AS int) AS label")
    sizes = {r.label: r["count"] for r in samples.sample_by_class(rows, "label", 1000).groupBy("label").count().collect()}
    assert sizes[1] == 30 and 850 < sizes[0] < 1150
