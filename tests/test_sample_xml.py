"""Nested XML sample records, made up for the test."""

from __future__ import annotations

import datetime as dt

from susceptra.operators import feeds


def package(run, *samples):
    def one(attributes):
        return "".join(f"<SAMPLE_ATTRIBUTE><TAG>{t}</TAG><VALUE>{v}</VALUE></SAMPLE_ATTRIBUTE>" for t, v in attributes)
    inner = "".join(f"<SAMPLE><SAMPLE_ATTRIBUTES>{one(s)}</SAMPLE_ATTRIBUTES></SAMPLE>" for s in samples)
    return f'<EXPERIMENT_PACKAGE>\n {inner}<RUN_SET><RUN accession="{run}"/></RUN_SET></EXPERIMENT_PACKAGE>'


def test_first_sample_and_last_value_count(spark, tmp_path):
    first = [("isolate", "old"), ("isolate", "hCoV &amp; &lt;1&gt;"), ("collection_date", "2021-03-04"), ("isolation_source", "Nasopharyngeal Swab"), ("geo_loc_name", " Ünal\n")]
    text = package("R1", first, [("isolate", "second")]) + package("R2", [("isolation_source", "Fur"), ("collection_date", "spring")]) + package("R3", [])
    (tmp_path / "a.xml").write_text(f"<EXPERIMENT_PACKAGE_SET>{text}</EXPERIMENT_PACKAGE_SET>", encoding="utf-8")
    found = feeds.sample_records(feeds.read_packages(spark, str(tmp_path))).orderBy("run_accn").collect()
    assert [tuple(r) for r in found] == [
        ("R1", "hCoV & <1>", dt.date(2021, 3, 4), "NP", " Ünal\n"), ("R2", None, None, "Fur", None), ("R3", None, None, None, None),
    ]
