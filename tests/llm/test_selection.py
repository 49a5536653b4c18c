"""Quality, licence, URL and mixing operators on small tables.  All texts and addresses are made up."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from ledgerlens.llm.licenses import SENTENCES, STEMS, scan_licences
from ledgerlens.llm.mixing import mix
from ledgerlens.llm.quality_classifier import score_quality
from ledgerlens.llm.quality_rules import judge_quality
from ledgerlens.llm.url_filter import filter_captures


def _labelled(spark):
    chosen, rows = random.Random(2), []
    for i in range(300):
        words = ["".join(chosen.choice("abcdefghij") for _ in range(5)) for _ in range(60)]
        rows.append((i, " ".join(w + "###" * (i % 3 == 0) for w in words), int(i % 3 != 0)))
    docs = [(i, t, 0) for i, t, _ in rows] + [(900, None, 0), (901, "", 0), (902, "same words here now then " * 20, 0)]
    return (spark.createDataFrame(docs, "doc_id long, text string, score int"),
            spark.createDataFrame([(i, q) for i, _, q in rows], "doc_id long, label int"))


def test_quality_is_learnt_and_defined_for_every_text(spark):
    docs, labels = _labelled(spark)
    scored = {r.doc_id: r for r in score_quality(docs, labels).collect()}
    assert len(scored) == 303 and all(0 <= r.score <= 1 for r in scored.values())
    held = [r for i, r in scored.items() if r.held_out and i < 300]
    assert held and sum(r.predicted == int(r.doc_id % 3 != 0) for r in held) / len(held) > 0.95
    judged = {r.doc_id: r for r in judge_quality(docs, labels).collect()}
    assert all(judged[i].kept == (i % 3 != 0) for i in range(300))
    assert judged[900].base_failed and judged[901].base_failed and judged[902].n_repeat_words == 100


def test_without_labels_nothing_is_learnt(spark):
    docs, labels = _labelled(spark)
    assert {r.score for r in score_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert judge_quality(docs, labels.limit(0)).where("kept").count() == 300


def test_licences_follow_the_order_of_sentences(spark):
    assert all(any(stem in s for stem in STEMS) for s in SENTENCES)
    by_id = {name: text for text, name in SENTENCES.items()}
    bsd = ". ".join(by_id[x] for x in ("bsd-grant", "bsd-source", "bsd-binary"))
    texts = [None, "", "No terms.", "Title\nReleased under the MIT License.\nMore", bsd + ".", f"{bsd}. {by_id['bsd-names']}.",
             by_id["bsd-source"] + ".", "This work is licensed under the\nGNU General Public License, version 3."]
    found = scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.licences for r in found] == [[], [], [], ["MIT"], ["BSD-2-Clause"], ["BSD-3-Clause"], [], ["GPL-3.0-only"]]
    assert [r.doc_id for r in found if r.unclear] == [6]


def test_official_licence_notices_are_found_inside_a_text(spark):
    gnu = ("This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU {} Public License "
           "as published by\nthe Free Software Foundation, either version {} of the License, or\n(at your option) any later version.")
    texts = {
        gnu.format("General", 3): "GPL-3.0-or-later",
        gnu.format("General", 2).replace("software:", "software;").replace("\n", "\n * "): "GPL-2.0-or-later",
        gnu.format("Lesser General", 2.1): "LGPL-2.1-or-later",
        gnu.format("Affero General", 3): "AGPL-3.0-or-later",
        "This project is released under the MIT License.": "MIT",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the '
        "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0": "Apache-2.0",
        '# Licensed under the Apache\n# License, Version 2.0 (the "License");\n# you may not use this file except\n# in compliance '
        "with the License.": "Apache-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy": "MPL-2.0",
        "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, "
        "provided that the above\ncopyright notice and this permission notice appear in all copies.": "ISC",
        "To the extent possible under law, A. Writer has waived all copyright and related or neighboring rights to This Work.": "CC0-1.0",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.":
            "CC-BY-NC-ND-4.0",
        "The photos are licensed under CC BY 4.0.": "CC-BY-4.0",
    }
    found = scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.licences for r in found] == [[name] for name in texts.values()]
    assert not any(r.unclear for r in found)


def test_short_names_tags_and_denials(spark):
    texts = {
        "# SPDX-License-Identifier: MIT": ["MIT"],
        "/* SPDX-License-Identifier: (GPL-2.0+ WITH Bison-exception-2.2 OR BSD-3-Clause) */ int x;": ["GPL-2.0-or-later", "BSD-3-Clause"],
        "Photo: A. Writer, CC BY-SA 3.0": ["CC-BY-SA-3.0"],
        "Creative Commons Attribution-ShareAlike License 4.0": ["CC-BY-SA-4.0"],
        "Creative Commons Attribution-NonCommercial 2.5 Generic": ["CC-BY-NC-2.5"],
        "Released under GPLv3.": ["GPL-3.0-only"],
        "Released under the GPLv2+.": ["GPL-2.0-or-later"],
        "Released under version 2 of the GNU General Public License.": ["GPL-2.0-only"],
        "You may use it under the GNU LGPL.": ["LGPL-2.0-or-later"],
        "Use is subject to the 3-clause BSD license.": ["BSD-3-Clause"],
        "Distributed under the Boost Software License, Version 1.0.": ["BSL-1.0"],
        "Available under the terms of the Eclipse Public License v2.0": ["EPL-2.0"],
        "Available under EPL 2.0": ["EPL-2.0"],
        "Name: x\nLicense: MIT\nVersion: 2": ["MIT"],
        "License: Apache 2.0": ["Apache-2.0"],
        "This is not released under the MIT License": [],
        "It isn't available under the GPLv3, but under the MIT licence.": ["MIT"],
        "It does not break. Released under the MIT License.": ["MIT"],
        "Not only under the MIT License": ["MIT"],
        "The server runs under Apache 2.0 and was tested under Eclipse 2.0.": [],
        "The committee gave its permission, and the licence fee rose.": [],
        "word " * 200_000 + "released under the ISC license": ["ISC"],
    }
    rows = [(1, text, "x") for text in texts]
    docs = spark.createDataFrame(rows, "doc_id int, text string, licences string")
    found = scan_licences(docs.coalesce(1)).collect()
    assert {t: r.licences for t, r in zip(texts, found)} == texts
    assert not any(r.unclear for r in found)
    assert scan_licences(docs.limit(0)).count() == 0


def test_urls_are_judged_as_of_their_fetch(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    changes = [("bad.example", day(5), True), ("bad.example", day(10), False), ("ok.example/ads/", day(1), True), (None, day(1), True)]
    pages = [(1, "http://www.bad.example/x", day(4)), (2, "http://www.bad.example/x", day(5)), (3, "http://BAD.example", day(10)),
             (4, "https://ok.example/ads/1?q", day(2)), (5, "https://ok.example/", day(2)), (6, None, day(2)), (7, "http://bad.example/", None)]
    found = filter_captures(spark.createDataFrame(pages, "page_id long, url string, fetched_at timestamp"),
                            spark.createDataFrame(changes, "entry string, changed_at timestamp, listed boolean")).collect()
    assert len(found) == 7 and {r.page_id for r in found if r.blocked} == {2, 4}


def test_a_host_with_a_slash_covers_all_its_pages(spark):
    day = dt.datetime(2024, 1, 1)
    pages = [(1, "http://bad.example/a/b?q", day), (2, "http://bad.example", day), (3, "http://www.bad.example/a", day)]
    found = filter_captures(spark.createDataFrame(pages, "page_id long, url string, fetched_at timestamp"),
                            spark.createDataFrame([("bad.example/", day, True)], "entry string, changed_at timestamp, listed boolean"))
    assert {r.page_id for r in found.collect() if r.blocked} == {1, 2}


def test_mix_reaches_its_weights_and_passes_shortages_on(spark):
    rows = [(i, "w " * 10, "a" if i < 600 else "b", "x" if i % 2 else None, 1, 2, 3, 4) for i in range(700)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, mix int, epoch int, whole int, cut int")
    chosen = mix(docs, {"lang": F.col("lang"), "source": F.col("source")}, {"lang": {"a": 1, "b": 1}}, budget=6000, most_epochs=2,
                 n_tokens=F.size(F.split("text", " ")) - 1)
    assert chosen.columns == ["doc_id", "text", "lang", "source", "epoch", "whole", "cut", "mix"]
    tokens = {r.lang: r.n for r in chosen.groupBy("lang").agg(F.sum("mix.n_tokens").alias("n")).collect()}
    assert tokens["b"] == 2000 and 3900 <= tokens["a"] <= 4000
    assert mix(docs.limit(0), {"lang": F.col("lang")}, {}).count() == 0


def test_budgets_hold_for_texts_without_spaces_and_long_or_missing_ones(spark):
    rows = [(i, "\u6587\u5b57" * 50 if i % 2 else "ab cd " * 50, "zh" if i % 2 else "en") for i in range(400)]
    rows += [(400, None, "en"), (401, "", "en"), (402, "long " * 100_000, "de"), (403, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    chosen = mix(docs, {"lang": F.col("lang")}, {"lang": {"en": 1, "zh": 1, "de": 1}}, budget=30_000, most_epochs=1).select("text", "mix.*")
    tokens = {r.lang: r.n for r in chosen.where("n_tokens > 0").groupBy("lang").agg(F.sum("n_tokens").alias("n")).collect()}
    # The only German text is larger than its budget, so it is left out; the others reach theirs to within a document.
    assert set(tokens) == {"en", "zh"} and all(10_000 - 120 <= n <= 10_000 for n in tokens.values())
