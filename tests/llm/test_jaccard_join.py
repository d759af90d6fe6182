"""Components of similar texts against a comparison of all pairs."""

import random
import re

from susceptra.llm import jaccard_join


def word_set(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = {i: word_set(t) for i, t in rows}
    group = {i: i for i in sets}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                group[y] = x
    return {i: (len(sets[i]), top(i)) for i in ids}


def test_components_are_those_of_all_pairs(spark):
    draw = random.Random(11)
    lexicon = [f"w{i}" for i in range(400)]
    common = " ".join(draw.choices(lexicon, k=40))
    rows = [None, "", " \n", "one", "One", "two three", "x" * 300_000]
    for _ in range(25):
        text = draw.choices(lexicon, k=draw.randint(5, 160))
        rows.append(" ".join(text))
        for _ in range(draw.randint(0, 9)):  # a chain of ever more edited copies
            text = list(text)
            for _ in range(draw.randint(0, 3)):
                text[draw.randrange(len(text))] = draw.choice(lexicon)
            rows.append("\t".join(text) if draw.random() < 0.2 else " ".join(text).title())
    rows += [common + " " + " ".join(draw.choices(lexicon, k=draw.randint(3, 60))) for _ in range(60)]
    rows += [rows[12]] * 30
    draw.shuffle(rows)
    rows = list(enumerate(rows))
    docs = spark.createDataFrame([(i, t, "a", 1) for i, t in rows], "doc_id long, text string, n string, token int").repartition(5)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_texts(docs).collect()}
    assert found == brute_force(rows)


def test_empty_table_and_texts_without_partners(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (2, "g h i j k l")], "doc_id long, text string")
    assert jaccard_join.similar_texts(docs.where("doc_id < 0")).count() == 0
    assert sorted(map(tuple, jaccard_join.similar_texts(docs).collect())) == [(1, 2, 1), (2, 2, 2)]
