"""Token encoders against the libraries' own results on whole texts, and exact round trips."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from rookline.llm import bpe, token_files

PARTS = ["the", "Don't", "it's", "'re", "ß", "été", "漢字", "²", "½", "a_b", "_", "!!", "...", "́", "👍🏽", "x1y2", " ", "  ", "\n", "\n\n ", "\t", "\x1c", " ", " ", "<|endoftext|>", "'", "''s"]


def odd_texts(n: int) -> list[str]:
    draw = random.Random(5)
    return ["", " ", "\n\n", *("".join(draw.choice(PARTS) for _ in range(draw.randrange(1, 60))) for _ in range(n))]


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def test_remembered_words_encode_as_whole_texts(definition):
    whole = Tokenizer.from_str(definition)
    whole.encode_special_tokens = True
    texts = odd_texts(3000)
    got = token_files.WordEncoder(definition).encode(texts)
    for text, ids in zip(texts, got):
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_stitched_chunks_encode_as_whole_texts():
    with open(bpe.rank_file(), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    whole = tiktoken.Encoding("whole", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for text in [*odd_texts(500), "a" * 900, " " * 900 + "x"]:
        cut = bpe.pieces(text, chunk=40, overlap=12)
        assert "".join(cut) == text
        assert [i for p in cut for i in whole.encode_ordinary(p)] == whole.encode_ordinary(text), repr(text)
    assert len(bpe.pieces("some words " * 20_000)) > 3


def test_decoding_gives_the_text_back(spark):
    texts = [*odd_texts(40), "word " * 30_000, None]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, token_ids string")
    rows = bpe.decode_ids(bpe.encode_texts(docs, bpe.rank_file()), bpe.rank_file()).collect()
    assert len(rows) == len(texts)
    assert all(bytes(r["decoded"]).decode() == (r["text"] or "") for r in rows)
    digests = {r["doc_id"]: r for r in bpe.token_digests(docs, bpe.rank_file()).collect()}
    assert all(digests[i]["decoded_sha256"] == hashlib.sha256((t or "").encode()).hexdigest() for i, t in enumerate(texts))


@pytest.mark.parametrize("width", [1, 7, 8, 13, 16, 17, 32])
def test_packing_round_trip_and_random_access(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 1001, dtype=np.uint64).astype("<u4")
    packed = token_files.pack(ids, width)
    assert len(packed) == (1001 * width + 7) // 8
    for a, b in [(0, 1001), (0, 0), (5, 6), (333, 777), (1000, 1001)]:
        assert (token_files.unpack(packed, width, a, b) == ids[a:b]).all()


def test_bits():
    assert [token_files.bits_for(n) for n in (1, 2, 3, 256, 257, 50_257)] == [1, 1, 2, 8, 9, 16]


def test_files_hold_documents_in_key_order(spark, definition, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 50)
    texts = odd_texts(60)
    rows = [(100 - i, t) for i, t in enumerate(texts)] + [(500, None), (None, "no key"), (7000, "twice"), (7000, "twice")]
    path = str(tmp_path / "tokens")
    token_files.write_tokens(spark.createDataFrame(rows, "doc_id long, text string"), definition, path, end_id=2)
    got = sorted(token_files.read_token_index(spark, path).collect(), key=lambda r: r["start"])
    whole = Tokenizer.from_str(definition)
    whole.encode_special_tokens = True
    at = 0
    for r, (key, text) in zip(got, sorted(rows, key=lambda r: -1 if r[0] is None else r[0]), strict=True):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (r["key"], r["start"], r["n_tokens"], r["ids_crc32"]) == (key, at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    found = token_files.read_documents(spark, path, [90, 500])
    assert found[500].tolist() == [2] and found[90][-1] == 2 and len(found) == 2


def test_no_documents(spark, definition, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_tokens(none, definition, str(tmp_path / "none"), end_id=2)
    assert token_files.read_token_index(spark, str(tmp_path / "none")).count() == 0
    assert bpe.encode_texts(none, bpe.rank_file()).count() == 0
