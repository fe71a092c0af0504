"""Fingerprints, near-duplicates, repeated passages and the pipeline against plain comparisons."""

from __future__ import annotations

import hashlib
import random

import corpus_pipeline
from rookline.llm import paragraphs, passages, phrases, simhash
from rookline.sources import read_table


def words(n: int, seed: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefgh") for _ in range(draw.randrange(2, 7))) for _ in range(n))


def test_fingerprints_of_texts_and_edits(spark):
    texts = ["", "a", None, "ab" * 500, words(300, 1), words(300, 1), words(300, 2), "é漢" * 9, "x" * 20_000]
    rows = [(i * 3 - 5, t, "x") for i, t in enumerate(texts)]
    got = sorted(phrases.compare_with_edits(spark.createDataFrame(rows, "doc_id long, text string, n_chars string").repartition(5)).collect())
    assert [r["doc_id"] for r in got] == [r[0] for r in rows]
    for i, r in enumerate(got):
        text, after = texts[i] or "", texts[(i + 1) % len(texts)] or ""
        quarter = len(text) // 4
        edited = text[: len(text) - quarter] + after[:quarter]
        mark = lambda t: phrases.as_text(phrases.signature(parse(t)))
        assert r["n_chars"] == len(text) and r["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert r["fingerprint"] == mark(text) and r["edited_fingerprint"] == mark(edited)
        assert (r["near_next"] == 1) == (mark(text) == mark(after)) or len(text) < 50
    assert got[4]["near_next"] == 1 and got[5]["near_next"] < got[5]["near_edited"]


def parse(text: str) -> list[int]:
    hashes: list[int] = []
    phrases.extend_phrases(text, [], hashes)
    return hashes


def test_phrases():
    ends: list[int] = []
    phrases.extend_phrases("aababcb", ends, [])
    assert ends == [1, 3, 6, 7]  # a, ab, abc, b


def test_close_fingerprints_are_all_connected(spark):
    draw = random.Random(2)
    prints = {draw.getrandbits(64) for _ in range(60)} | {0, (1 << 64) - 1}
    for f in list(prints):
        for _ in range(4):
            f ^= sum(1 << b for b in draw.sample(range(64), draw.choice([1, 2, 3])))
            prints.add(f)
    links = simhash.close_links(spark.createDataFrame([(simhash._signed(f),) for f in prints], "fingerprint long")).collect()
    assert all(0 < bin((a ^ b) & (2**64 - 1)).count("1") <= 2 for a, b in links)

    def classes(pairs):
        root = {f: f for f in prints}
        for a, b in pairs:
            a, b = root[a], root[b]
            root = {k: a if v == b else v for k, v in root.items()}
        return {frozenset(k for k in root if root[k] == v) for v in set(root.values())}

    close = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 2]
    assert classes((a % 2**64, b % 2**64) for a, b in links) == classes(close)


def test_one_document_of_each_group_stays(spark):
    base = words(400, 5)
    rows = [(5, base), (3, base), (9, base + " End"), (4, words(400, 6)), (7, None), (8, ""), (2, "Two words"), (2, "two\twords"), (None, base)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as fingerprint")
    assert simhash.simhash("Two  WORDS") == simhash.simhash("two words") != simhash.simhash("") == 0
    kept = simhash.one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.where("doc_id is not null").collect()) == [2, 3, 4, 7]
    assert kept.where("doc_id is null").count() == 1


def test_repeats_of_fifty_words_are_found_inside_paragraphs(spark):
    shared, short = words(50, 7), words(38, 8)
    texts = {i: f"{words(40 + i, 100 + i)} {shared if i % 3 == 0 else short} {words(30, 200 + i)}" for i in range(1, 30)}
    rows = [*texts.items(), (40, None), (41, ""), (None, shared), (42, words(99, 50)), (42, words(99, 50))]
    got = {r["doc_id"]: r for r in passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in texts.items():
        assert got[i]["component_id"] == (3 if i % 3 == 0 else i)
        assert got[i]["n_repeated"] == (50 if i % 3 == 0 and i > 3 else 0)  # to the last word
        cut = passages.cut_ranges(text, [tuple(r) for r in got[i]["repeats"]])
        assert len(cut.split()) == len(text.split()) - got[i]["n_repeated"]
    assert got[40]["component_id"] == 40 and got[42]["n_repeated"] == 0


def test_pipeline_keeps_clean_documents(spark, tiny, odd):
    for folder in (tiny, odd):
        docs = read_table(spark, folder, "documents")
        ids = {r["doc_id"] for r in docs.collect()}
        out = corpus_pipeline.run(spark, folder).collect()
        assert 0.8 * len(ids) < len(out) <= docs.count() and {r["doc_id"] for r in out} <= ids
        assert all(r["n_tokens"] == len(r["token_ids"]) for r in out)


def test_stages_on_an_empty_table(spark, tiny):
    docs = read_table(spark, tiny, "documents").where("false")
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, tiny)
        assert docs.count() == 0, name


def edited(text: str, every: int, seed: int) -> str:
    """Made-up edits: one word in ``every`` is replaced."""
    parts = text.split()
    for i in range(seed % every, len(parts), every):
        parts[i] = f"new{seed}x{i}"
    return " ".join(parts)


def test_near_paragraphs_match_all_pairs(spark):
    lines = [edited(words(80 + 20 * (i % 4), i % 12), 30 + i, i) for i in range(90)]
    rows = [(i, f"Short heading {i}\n{words(45, 900 + i)}\n{line}") for i, line in enumerate(lines)] + [(200, ""), (201, None), (202, "\n\n")]
    got = {r["key"]: r for r in paragraphs.near_paragraphs(spark.createDataFrame(rows, "key long, text string").repartition(4)).collect()}

    def shingles(line: str) -> set[str]:
        parts = line.lower().split()
        return {" ".join(parts[i : i + 5]) for i in range(len(parts) - 4)}

    sets, root = [shingles(x) for x in lines], list(range(len(lines)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if len(a & b) >= 0.8 * len(a | b):
                low, high = sorted([root[i], root[j]])
                root = [low if r == high else r for r in root]
    assert {i: r["first"] for i, r in got.items()} == {i: r for i, r in enumerate(root) if root.count(r) > 1}
    assert 10 < len(got) < 90 and all((r["start"], r["end"]) == (48, 48 + len(lines[i].split())) for i, r in got.items())


def test_edited_paragraphs_are_whole_repeats(spark):
    base = words(120, 70)
    rows = [(i, f"{words(30, 300 + i)}\n{edited(base, 120, 40 + i)}") for i in range(4)]
    got = spark.createDataFrame(rows, "doc_id long, text string").transform(passages.repeated_passages).collect()
    assert {(r["doc_id"], r["component_id"], r["n_repeated"]) for r in got} == {(i, 0, 120 if i else 0) for i in range(4)}


def test_whole_texts_are_joined_once(spark, monkeypatch):
    # A join moves every text through a shuffle, so it needs as much disk as the texts.
    joined, real = [], passages.with_text_columns

    def noted(docs, *args, **more):
        joined.append("Join" in docs._jdf.queryExecution().analyzed().toString())
        return real(docs, *args, **more)

    for module in (paragraphs, passages):
        monkeypatch.setattr(module, "with_text_columns", noted)
    base, shared = words(120, 72), words(50, 73)
    rows = [(i, f"{words(30, 320 + i)} {shared} {words(30, 330 + i)}\n{edited(base, 120, 40 + i)}") for i in range(3)]
    rows += [(5, f"{words(60, 340)} {shared}"), (6, edited(base, 120, 90)), (7, words(90, 341))]
    got = spark.createDataFrame(rows, "doc_id long, text string").transform(passages.repeated_passages).collect()
    assert {r["doc_id"]: (r["component_id"], r["n_repeated"]) for r in got} == {0: (0, 0), 1: (0, 170), 2: (0, 170), 5: (0, 50), 6: (0, 120), 7: (7, 0)}
    assert joined.count(True) == 1


def test_wrapped_paragraphs_are_whole_repeats(spark):
    # Text wrapped at a fixed width, so that no line is long.
    wrap = lambda text: "\n".join(" ".join(text.split()[i : i + 12]) for i in range(0, len(text.split()), 12))
    base = words(240, 71)
    rows = [(i, f"{wrap(words(60, 310 + i))}\n\n{wrap(edited(base, 120, 5 * i))}") for i in range(3)]
    got = spark.createDataFrame(rows, "doc_id long, text string").transform(passages.repeated_passages).collect()
    assert {(r["doc_id"], r["component_id"], r["n_repeated"]) for r in got} == {(i, 0, 240 if i else 0) for i in range(3)}


def test_comparisons_grow_with_the_members_of_a_bucket(spark):
    # One bucket of unlike paragraphs, and among them pairs that are alike.
    sets = [(i, list(range(1000 * i, 1000 * i + 50))) for i in range(300)]
    sets += [(1000 + i, s[:48]) for i, s in sets[:50]]
    members = [(b, p) for p, _ in sets for b in [0, 7 + p % 1000]]
    made = paragraphs.connected_paragraphs(spark.createDataFrame(members, "bucket long, paragraph long"), spark.createDataFrame(sets, "paragraph long, shingles array<long>"))
    assert {(r["node"], r["component"]) for r in made.collect()} == {(p, i) for i in range(50) for p in (i, 1000 + i)}


def test_no_close_pair_of_a_bucket_is_missed(spark):
    # Made-up edits of a few texts in one bucket, many of them just too unlike to be linked.
    draw, sets = random.Random(4), []
    for base in range(0, 6000, 1000):
        for i in range(50):
            size, at = draw.randrange(70, 110), [draw.randrange(65) for _ in range(draw.randrange(4))]
            edits = {a + j for a in at for j in range(5)}
            sets.append({base + j if j not in edits else draw.getrandbits(40) for j in range(size)})
    sets += [set(range(10_000 + 100 * i, 10_080 + 100 * i)) for i in range(40)]
    sets += [{*range(10_000 + 100 * i, 10_075 + 100 * i)} for i in range(20)]
    names = [draw.getrandbits(63) - 2**62 for _ in sets]
    root = list(names)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if len(a & b) >= 0.8 * len(a | b) and root[i] != root[j]:
                low, high = sorted([root[i], root[j]])
                root = [low if r == high else r for r in root]
    members = spark.createDataFrame([(1, n) for n in names], "bucket long, paragraph long")
    made = paragraphs.connected_paragraphs(members, spark.createDataFrame([(n, list(s)) for n, s in zip(names, sets)], "paragraph long, shingles array<long>"))
    expected = {(n, r) for n, r in zip(names, root) if root.count(r) > 1}
    assert {(r["node"], r["component"]) for r in made.collect()} == expected and 100 < len(expected) < len(sets)


def test_tables_without_texts(spark):
    for rows in ([], [(1, None), (2, "")]):
        got = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
        assert [(r["doc_id"], r["component_id"], r["n_repeated"]) for r in sorted(got)] == [(i, i, 0) for i, _ in rows]
