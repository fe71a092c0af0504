"""Exact duplicates against a dictionary of normalised texts. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import re

import pytest

from rookline.llm.exact import exact_duplicates

SCHEMA = "doc_id long, text string, name string, piece string, n int"


def plain(rows):
    groups = {}
    for key, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(key)
    out = []
    for text, keys in groups.items():
        keep = min((k for k in keys if k is not None), default=None)
        kept = False
        for key in sorted(keys, key=lambda k: (k is None, k or 0)):
            out.append((key, keep, len(keys), not kept, hashlib.sha256(text.encode()).hexdigest()))
            kept = True
    return sorted(out, key=str)


ODD = [
    (4, "one  text", "clash", "x", 1),
    (3, "one\ttext", "clash", "x", 1),
    (3, "one text", None, None, None),  # repeated key
    (9, " one text", None, None, None),  # a leading space counts
    (5, None, None, None, None),
    (6, "", None, None, None),
    (7, " \n", None, None, None),
    (8, " ", None, None, None),
    (None, "one text", None, None, None),
    (None, "alone", None, None, None),
    (None, "alone", None, None, None),
    (10, "é" * 200_000 + "a", None, None, None),
    (11, "é" * 200_000 + "b", None, None, None),
    (12, "é" * 200_000 + "a", None, None, None),
]


@pytest.mark.parametrize("piece", [1_000, 3])
def test_groups_equal_a_dictionary(spark, piece):
    # With pieces of three rows, the copies below are dealt over many pieces.
    rows = ODD + [(100 + i, "a common notice", None, None, None) for i in range(200)]
    found = exact_duplicates(spark.createDataFrame(rows, SCHEMA), least_piece=piece)
    assert sorted((tuple(r) for r in found.collect()), key=str) == plain(rows)


def test_empty_table(spark):
    found = exact_duplicates(spark.createDataFrame([], SCHEMA))
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert found.count() == 0


def test_texts_are_shuffled_once_and_stay_in_the_jvm(spark, capsys):
    docs = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    exact_duplicates(docs).explain()
    assert "Python" not in capsys.readouterr().out
