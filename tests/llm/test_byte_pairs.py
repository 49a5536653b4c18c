"""Speculative byte-pair coding against the tokenizers library.  All texts are made up."""

from __future__ import annotations

import hashlib
import json
import os
import random
from functools import cache

import numpy as np
import pytest
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ledgerlens.llm.byte_pairs import BytePairs, byte_pairs, decode_documents, encode_documents
from ledgerlens.llm.jobs import tokenizer_json

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
PARTS = ["a", "B", "é", "9", "_", ".", ",", "'s", " ", "  ", "\n", "\n\n", "\t", "!", "|", "can't", "\x01", "中", "😀", "the",
         "ing", "<|endoftext|>", "<|endof", "====", "한국", "͸", "e", "in", "er", "st"]


@cache
def _library() -> Tokenizer:
    return Tokenizer.from_str(tokenizer_json())


@cache
def _coder() -> BytePairs:
    return byte_pairs(tokenizer_json())


def _ids(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


def _texts(n: int) -> list[str]:
    chosen = random.Random(5)
    mixed = ["".join(chosen.choices(PARTS, k=chosen.randrange(25))) for _ in range(n)]
    letters = ["".join(chosen.choices("aeinrst -", k=chosen.randrange(50))) for _ in range(n)]
    return mixed + letters + [c * i for c in "a- =" for i in range(130)]


def test_ids_and_texts_equal_the_library():
    texts = _texts(4000)
    found = _coder().encode(texts)
    expected = _library().encode_batch(texts, add_special_tokens=False)
    assert [_ids(x) for x in found] == [x.ids for x in expected]
    assert [_coder().decode(x) for x in found] == texts


def test_ids_that_are_no_text_decode_alike():
    chosen = random.Random(6)
    for _ in range(2000):
        ids = chosen.choices(range(50257), k=6)
        assert _coder().decode(np.array(ids, "<u4").tobytes()) == _library().decode(
            ids, skip_special_tokens=False)


def test_words_are_split_alike_around_every_character():
    coder, splitter = _coder(), ByteLevel(add_prefix_space=False)
    for point in [*range(0x3000), *range(0x3000, 0xD800, 7), *range(0xE000, 0x110000, 61)]:
        text = f"a{chr(point)}1{chr(point)}! b"
        assert coder.words(text) == [text[a:b] for _, (a, b) in splitter.pre_tokenize_str(text)], hex(point)


def test_neighbours_stay_apart_exactly_if_merging_keeps_them():
    coder, chosen = _coder(), random.Random(7)
    short = [token for token in coder.tokens.values() if len(coder.bytes_of[token]) < 5]
    a, b = np.array(chosen.choices(short, k=20000)), np.array(chosen.choices(short, k=20000))
    merged = [coder.merge(coder.bytes_of[x] + coder.bytes_of[y]) == [x, y] for x, y in zip(a.tolist(), b.tolist())]
    assert coder.compatible(a, b).tolist() == merged
    assert 0 < sum(merged) < len(merged)


def test_the_memory_forgets_without_changing_results(monkeypatch):
    monkeypatch.setattr("ledgerlens.llm.byte_pairs.MEMORY_BYTES", 2000)
    coder, texts = BytePairs(tokenizer_json()), _texts(200)
    for first in range(0, len(texts), 20):
        part = texts[first:first + 20]
        assert [_ids(x) for x in coder.encode(part)] == [_library().encode(t, add_special_tokens=False).ids for t in part]
        assert len(coder.known) < 1000


def test_other_tokenizers_are_refused():
    spec = json.loads(tokenizer_json())
    spec["pre_tokenizer"]["add_prefix_space"] = True
    with pytest.raises(ValueError):
        BytePairs(json.dumps(spec))


def test_documents_round_trip(spark):
    rows = [(1, "A text.", 0), (2, None, 0), (3, "", 0), (1, "A text.", 0), (None, "no key", 0), (4, "word " * 300_000, 0),
            (5, "x" * 100_000, 0), (6, "a <|endoftext|> b", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    found = decode_documents(encode_documents(docs, tokenizer_json()), tokenizer_json()).collect()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    order = lambda rows: sorted(rows, key=str)
    assert order((r.doc_id, digest(r.text), len(r.ids) // 4) for r in found) == order(
        (i, digest(t or ""), len(_library().encode(t or "", add_special_tokens=False).ids)) for i, t, _ in rows)
    assert encode_documents(docs.limit(0), tokenizer_json()).count() == 0
