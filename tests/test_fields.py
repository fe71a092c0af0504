"""The catalog of API fields, on documents made up for the test and on the given table."""

from __future__ import annotations

from compare import duck

from rookline.ingest.fields import api_field_catalog, document_fields, field_catalog


def test_only_single_json_objects_have_fields():
    for body in ("", "[1]", '{"a":1} {"b":2}', '{"a":1}}', "{'a':1}", '{"a":NaN}', '{"a":', "null", '{"a":' * 100_000):
        assert document_fields(body) == set()
    body = '{"a": {"B": 1, "c": {"d": 1.0}}, "e": [{"f": 1}], "g": null, "h": true, "i": "x", "j": 1e3, "k": ' + "9" * 5000 + "}"
    assert document_fields(body) == {
        ("a", "object"), ("a.B", "integer"), ("a.c", "object"), ("a.c.d", "number"), ("e", "array"), ("g", "null"),
        ("h", "boolean"), ("i", "string"), ("j", "number"), ("k", "integer"),
    }
    assert document_fields('{"a": 1, "a": "x", "a": {"b": 1}}') == {("a", "integer"), ("a", "string"), ("a", "object"), ("a.b", "integer")}


def test_fields_are_counted_per_endpoint_and_type(spark):
    url = "https://api.example.test/pub/"
    rows = [
        (3, url + "player/a", 200, '{"x": 1}'),
        (1, url + "player/b", 200, '{"x": 2}'),
        (2, url + "player/b", 200, '{"x": "2"}'),
        (2, url + "player/b/stats", 200, '{"x": 1}'),
        (2, url + "titled/GM", 200, '{"players": []}'),
        (2, url + "titled/GM", 404, '{"message": "gone"}'),
        (2, url + "titled/GM", 200, None),
    ]
    got = field_catalog(spark.createDataFrame(rows, "run_id long, url string, status int, body string").repartition(3))
    assert sorted(map(tuple, got.collect())) == [
        ("player", "x", "integer", 2, 1, 3),
        ("player", "x", "string", 1, 2, 2),
        ("stats", "x", "integer", 1, 2, 2),
        ("titled", "players", "array", 1, 2, 2),
    ]


def test_player_names_of_the_table_are_all_counted(spark, tiny):
    got = {(r["endpoint"], r["path"], r["json_type"]): r["documents"] for r in api_field_catalog(spark, tiny).collect()}
    sql = f"""SELECT count(*) FROM '{tiny}/api_responses.parquet' WHERE status = 200 AND json_valid(body)
        AND url NOT LIKE '%/pub/titled/%' AND url NOT LIKE '%/stats' AND json_type(body, '$.username') = 'VARCHAR'"""
    assert got["player", "username", "string"] == duck(tiny).execute(sql).fetchone()[0]
