"""Spelling variants against a comparison of all words.  The words are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from ledgerlens.llm import spelling
from ledgerlens.llm.spelling import END, LONGEST, grams, near_words, spelling_variants


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same:] == b[same + 1:] or len(a) == len(b) and a[same + 1:] == b[same + 1:])


def _expected(texts, ratio=5):
    lower = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    counts = Counter(w for t in lower for w in re.findall("[A-Za-zÀ-ÿ]+", t) if len(w) >= 6)
    counts = {w: n for w, n in counts.items() if n >= 5}
    form, rows = {}, {}
    for word, n in counts.items():
        near = [w for w in counts if _one_edit(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best and counts[best] >= ratio * n else None
        rows[word] = (form[word], n, len(near), counts[best] if form[word] else None)
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows[word] = (root, *rows[word])
    return rows


@pytest.mark.parametrize("common", [3, 10_000])  # grams of all lengths, and of the shortest alone
def test_equals_a_comparison_of_all_words(spark, monkeypatch, common):
    monkeypatch.setattr(spelling, "LEAST_COMMON", common)
    chosen = random.Random(common)
    words = ["".join(chosen.choices(["an", "er", "ti", "on", "é", "s"], k=chosen.randrange(3, 8))) for _ in range(150)]
    for word in words[:100]:
        i = chosen.randrange(len(word))
        words.append(chosen.choice([word[:i] + word[i + 1:], word[:i] + "x" + word[i:], word[:i] + "ÿ" + word[i + 1:], word + "s"]))
    texts = [" ".join([word] * chosen.choice([4, 5, 6, 30, 150])) for word in words]
    # The first four are a chain of forms.
    texts += ["letter " * 900, "lettera " * 150, "letteraa. LETTERAA " * 14, "letteraaa " * 5, None, "", "ŒUVRES " * 9, "ÉTAIENT " * 9]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    found = {r.word: (r.root, r.form, r.n, r.n_near, r.form_n) for r in spelling_variants(docs).collect()}
    assert found == _expected(texts)
    assert found["letteraaa"][0] == "letter"


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_an_edit_leaves_all_but_the_bounded_number_of_grams():
    chosen = random.Random(2)
    common = {"".join(chosen.choices("ab" + END, k=size)) for size in (3, 4) for _ in range(6)}
    for _ in range(2000):
        word = "".join(chosen.choices("ab", k=chosen.randrange(LONGEST + 1, 12)))
        i, kind = chosen.randrange(len(word) + 1), chosen.randrange(3)
        other = word[:i] + "ab"[kind:kind + 1] + word[i + (kind > 0):]
        found, changed = grams(word, common)
        assert changed < len(word)
        left = Counter(found) - Counter(grams(other, common)[0])
        assert sum(left.values()) <= changed


def test_short_words_are_refused(spark):
    with pytest.raises(ValueError):
        spelling_variants(spark.createDataFrame([], "text string"), least_length=LONGEST)


def test_each_pair_is_found_in_both_directions(spark):
    words = spark.createDataFrame([("abcdefg", 3), ("abcdefgh", 2), ("bcdefg", 1), ("zzzzzzz", 9)], "word string, n long")
    found = {(r.word, r.near, r.near_n) for r in near_words(words).collect()}
    assert found == {("abcdefg", "abcdefgh", 2), ("abcdefgh", "abcdefg", 3), ("abcdefg", "bcdefg", 1), ("bcdefg", "abcdefg", 3)}
