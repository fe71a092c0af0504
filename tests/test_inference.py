"""Reading JSON without a declared schema, on records made up for the test."""

from __future__ import annotations

import json

import pytest

from rookline.sources import scan_json

RECORDS = [
    {"id": 1, "rating": 2000, "best": {"rating": 2100, "date": None}, "tags": ["a"], "share": 1, "on": True},
    {"id": 2, "rating": "unrated", "best": {"rating": 2200}, "tags": [], "share": 0.5, "on": None},
    {"id": 3, "rating": 1900, "best": "none", "tags": ["b", "c"], "share": 2, "gone": None},
]


@pytest.mark.parametrize("layout", ["lines", "array"])
def test_a_stray_value_does_not_change_the_column(spark, tmp_path, layout):
    text = json.dumps(RECORDS) if layout == "array" else "\n".join(map(json.dumps, RECORDS)) + '\n{"id": 4'
    (tmp_path / "part.json").write_text(text)
    found = scan_json(spark, str(tmp_path), layout=layout)
    assert found.schema.simpleString() == "struct<best:struct<rating:bigint>,id:bigint,on:boolean,rating:bigint,share:double,tags:array<string>>"
    rows = {r["id"]: r for r in found.where("id is not null").collect()}
    assert [rows[i]["rating"] for i in (1, 2, 3)] == [2000, None, 1900]
    assert rows[2]["best"]["rating"] == 2200 and rows[3]["best"] is None and rows[3]["on"] is None


def test_no_records(spark, tmp_path):
    (tmp_path / "part.json").write_text("")
    assert scan_json(spark, str(tmp_path)).count() == 0
