"""The corpus stages in order on a few texts."""

import os

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    prose = [" ".join(f"{w}{i}" for w in ("alpha", "beta", "gamma", "delta", "river", "stone", "cloud", "amber")) for i in range(60)]
    passage = " ".join(prose[50:54])
    item = " ".join(prose[55:58])
    texts = {
        1: " ".join(prose[0:8]), 2: " ".join(prose[0:8]), 3: None, 4: "12345", 5: " ".join(prose[10:14]) + " " + passage,
        6: passage + " " + " ".join(prose[20:24]), 7: " ".join(prose[30:33]) + " " + item, 8: "short text",
    }
    rows = [(i, t, "en", f"s{i}", len(t or "")) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(os.path.join(tmp_path, "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(os.path.join(tmp_path, "benchmark.parquet"))
    kept, current = [], docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        current = stage(spark, current, str(tmp_path)).cache()
        assert current.columns == docs.columns
        kept.append(sorted(r.doc_id for r in current.collect()))
    assert kept == [[1, 2, 5, 6, 7, 8], [1, 5, 6, 7, 8], [1, 5, 6, 7, 8], [1, 5, 6, 8]]
    left = {r.doc_id: r for r in current.collect()}
    assert left[5].text == texts[5] and passage not in left[6].text and left[6].text.endswith(" ".join(prose[20:24])) and left[6].n_chars == len(left[6].text)
    coded = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in coded) == [1, 5, 6, 8] and all(r.intact and r.n_tokens * 4 == len(r.ids) for r in coded)
