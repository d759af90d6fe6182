"""CSV files with different columns, made up for the test, read as one table."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from susceptra.sources import shards

SCHEMA = [("name", "string"), ("value", "decimal(10,3)"), ("n", "int"), ("day", "date")]


def test_files_with_different_headers(spark, tmp_path):
    files = {
        "a.csv": '﻿name,value,n,day\n"x, ""y""\n z ",1.5,2,2021-01-02\n"",NULL,NULL,NULL\nNULL,1.5,2,2021-01-02\n',
        "sub/b.csv": "day,extra,name\n2021-01-02,9,Ünal\nsoon,9,b\n", "sub/c.csv": "day,extra,name\n2021-01-03,9,back\\slash\n",
        "d.csv": 'name,value,n,day\r\nbad,much,two,2021-01-02\r\n" padded ",0.001,1,NULL\r\n', "empty.csv": "", "only-header.csv": "name\n", "notes.txt": "name\nno\n",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    rows = shards.load_shards(spark, str(tmp_path), SCHEMA, str(tmp_path / "out"))
    day = dt.date(2021, 1, 2)
    assert sorted(map(tuple, rows.collect()), key=str) == sorted([
        ('x, "y"\n z ', Decimal("1.500"), 2, day), ("", None, None, None), (None, Decimal("1.500"), 2, day), ("Ünal", None, None, day),
        ("back\\slash", None, None, dt.date(2021, 1, 3)), (" padded ", Decimal("0.001"), 1, None),
    ], key=str)
    rejects = {r.file.rsplit("/", 1)[1]: (r.reason, json.loads(r.row)["name"]) for r in spark.read.parquet(str(tmp_path / "out" / "rejects")).collect()}
    assert rejects == {"b.csv": ("cannot read day", "b"), "d.csv": ("cannot read value, n", "bad")}


def test_no_files(spark, tmp_path):
    rows, rejects = shards.read_shards(spark, str(tmp_path), SCHEMA)
    assert rows.count() == rejects.count() == 0 and rows.columns == [c for c, _ in SCHEMA]
