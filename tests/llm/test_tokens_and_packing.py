"""Token files and packing: exact round trips, and cuts against brute force.  All texts are made up."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from functools import cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlens.llm.encoding import Encoder, encoder
from ledgerlens.llm.jobs import tokenizer_json
from ledgerlens.llm.packing import SEQUENCE, choose_cuts, pack_documents
from ledgerlens.llm.token_files import read_token_files, write_token_files
from ledgerlens.session import scratch_path

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
TEXTS = [(3, "A first text. With two sentences.\n\nAnd more"), (1, None), (2, ""), (9, "x" * 5000), (8, "  odd \n space "),
         (7, "word " * 9000), (4, "<|endoftext|>"), (5, "é中😀 don't... stop?!")]


@cache
def _plain() -> Tokenizer:
    return Tokenizer.from_str(tokenizer_json())


def _ids(text, end):
    return _plain().encode(text or "", add_special_tokens=False).ids + [end]


def test_encoder_equals_the_tokenizer():
    chosen = random.Random(3)
    parts = ["a", "B", "é", "9", "_", ".", ",", "'s", "'t", " ", "  ", "\n", "\n\n", "\t", "!", "|", "can't", "\x01", "中", "😀", "<|endoftext|>"]
    texts = ["".join(chosen.choice(parts) for _ in range(chosen.randrange(12))) for _ in range(3000)]
    assert [np.frombuffer(x, "<u4").tolist() + [0] for x in encoder(tokenizer_json()).encode(texts)] == [_ids(t, 0) for t in texts]


def test_encoder_can_take_special_tokens_as_text():
    assert len(Encoder(tokenizer_json(), plain_specials=True).encode(["<|endoftext|>"])[0]) > 4
    assert len(encoder(tokenizer_json()).encode(["<|endoftext|>"])[0]) == 4


def test_ids_too_large_for_16_bits_are_refused(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    with pytest.raises(Exception, match="wide ids"):
        write_token_files(docs, scratch_path(spark, "tokens-test"), tokenizer_json(), end_id=70_000)


@pytest.mark.parametrize("wide", [False, True])
def test_token_files_round_trip(spark, wide):
    folder, start = scratch_path(spark, "tokens-test"), 0
    docs = spark.createDataFrame([(i, t, 0) for i, t in TEXTS], "doc_id long, text string, start int")
    write_token_files(docs, folder, tokenizer_json(), end_id=0, wide=wide)
    found = {r.doc_id: r for r in read_token_files(spark, folder, batch_tokens=100).collect()}
    for doc_id, text in sorted(TEXTS):
        ids = _ids(text, 0)
        assert (found[doc_id].start, found[doc_id].n_tokens) == (start, len(ids))
        assert np.frombuffer(found[doc_id].ids, "<u4").tolist() == ids
        start += len(ids)


def test_token_files_of_an_empty_table(spark):
    folder = scratch_path(spark, "tokens-test")
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), folder, tokenizer_json(), end_id=0)
    assert read_token_files(spark, folder).count() == 0


def test_packing_holds_every_id_once_and_leaves_no_gap(spark):
    docs = spark.createDataFrame([(i, t, 0) for i, t in TEXTS], "doc_id long, text string, length int").coalesce(1)
    pieces = pack_documents(docs, tokenizer_json(), end_id=1, length=256).collect()
    texts, filled = defaultdict(list), defaultdict(int)
    for p in pieces:
        assert p.start == len(texts[p.doc_id]) and p.offset == filled[p.sequence_id]
        texts[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
        filled[p.sequence_id] += p.length
    assert texts == {i: _ids(t, 1) for i, t in TEXTS}
    assert max(filled.values()) <= 256
    assert sum(256 - n for n in filled.values() if n & (n - 1)) < 0.05 * sum(filled.values())


def test_cuts_cost_least():
    chosen, length = random.Random(1), 32
    cost = lambda n: 0 if n in (8, 16) else length - n
    for _ in range(200):
        places = np.cumsum([0] + [chosen.randint(1, 20) for _ in range(chosen.randint(1, 50))])
        penalties = np.array([chosen.choice([0, 8, 64]) for _ in places])
        best = [0]
        for j in range(1, len(places)):
            best.append(min(best[i] + cost(places[j] - places[i]) + penalties[j] + SEQUENCE
                            for i in range(j) if places[j] - places[i] <= length))
        at, total, extra = 0, 0, dict(zip(places.tolist(), penalties.tolist(), strict=True))
        for cut in choose_cuts(places, penalties, length):
            total += cost(cut - at) + extra[cut] + SEQUENCE
            at = cut
        assert total == best[-1]
