"""Benchmark items in texts against a comparison of every window with every item."""

import random
from collections import Counter

from susceptra.llm import decontaminate


def counted(words):
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def brute_force(docs, items):
    out = {}
    for d, text in docs:
        words = (text or "").lower().split()
        for i, item in items:
            own = (item or "").lower().split()
            for s in range(max(1, len(words) - len(own) + 1) if own and words else 0):
                a, b = counted(words[s : s + len(own)]), counted(own)
                close = (a & b).total() / (a | b).total()
                if close >= 0.8 and close > out.get((d, i), (0, 0))[1]:
                    out[d, i] = (s, close)
    return out


def test_best_windows_are_those_of_all_windows(spark):
    draw = random.Random(3)
    lexicon = [f"w{i}" for i in range(300)]
    items = [" ".join(draw.choices(lexicon, k=draw.choice([3, 12, 30, 31, 60]))) for _ in range(25)]
    items += [None, "", "again and again and again and again and again", items[4]]
    docs = [None, "", "short", "y" * 100_000, items[3], items[3]]
    for item in items[:25] * 3:
        words = item.split()
        for _ in range(draw.randint(0, 2)):
            words[draw.randrange(len(words))] = draw.choice(lexicon)
        docs.append(" ".join([*draw.choices(lexicon, k=draw.randint(0, 50)), *words, *draw.choices(lexicon, k=draw.randint(0, 50))]).upper())
    for item in items[:25]:  # texts shorter than the item that they are cut from
        words = item.split()
        docs += [" ".join(words[:-1]), " ".join(words[len(words) // 10 :]), " ".join(words[: len(words) * 3 // 4])]
    docs, items = list(enumerate(docs)), list(enumerate(items))
    texts = spark.createDataFrame([(d, t, 0) for d, t in docs], "doc_id long, text string, item_id int").repartition(4)
    found = decontaminate.contaminated(texts, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id): (r.first_word, r.similarity) for r in found} == brute_force(docs, items)


def test_text_shorter_than_the_item(spark):
    words = [f"w{i}" for i in range(30)]
    docs = spark.createDataFrame([(1, " ".join(words[:-1])), (2, " ".join(words[:24])), (3, " ".join(words[:25]))], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")
    found = decontaminate.contaminated(docs, items).collect()
    assert sorted((r.doc_id, r.item_id, r.first_word, r.similarity) for r in found) == [(1, 7, 0, 25 / 26), (3, 7, 0, 21 / 26)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c d e")], "item_id long, text string")
    assert decontaminate.contaminated(docs, items).count() == 1
    assert decontaminate.contaminated(docs.where("false"), items).count() == 0
    assert decontaminate.contaminated(docs, items.where("false")).count() == 0
