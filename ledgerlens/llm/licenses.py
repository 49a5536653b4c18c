"""Licence recognition: known licence sentences anywhere in a text, then rules over their order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sentences of public licences, or the part of them that is always the same, in normal form
# (lower-case words and numbers), with a short identifier for each.
SENTENCES = {
    "you may not use this file except in compliance with the license": "apache-compliance",
    "you may obtain a copy of the license at": "apache-copy",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction including without limitation the "
    "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
    "persons to whom the software is furnished to do so subject to the following conditions": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of "
    "the software": "mit-condition",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following "
    "disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following "
    "disclaimer in the documentation and or other materials provided with the distribution": "bsd-binary",
    "nor the names of its contributors may be used to endorse or promote products derived from this software without "
    "specific prior written permission": "bsd-names",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
    "provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted "
    "provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    "waived all copyright and related or neighboring rights to": "cc0-waiver",
    "free and unencumbered software released into the public domain": "unlicense-grant",
}


def _version(number: str) -> str:
    """A pattern for a version number after a name: ``3``, ``v3``, ``version 3 0``."""
    major, minor = number.split(".")
    return rf" ?(?:version |v ?)?{major}" + ("(?: 0)?" if minor == "0" else f" {minor}")


# Names of licences that notices use, as patterns over the normal form.  The first that fits counts.
GNU = (("LGPL", "lgpl|(?:lesser|library)(?: general)? public license", ("2.1", "2.0", "3.0")),
       ("AGPL", "agpl|affero(?: general)? public license", ("3.0",)),
       ("GPL", "gpl|general public license", ("1.0", "2.0", "3.0")))
VERSIONED = (("MPL", "mpl|mozilla public license", ("1.1", "2.0")), ("EPL", "epl|eclipse public license", ("1.0", "2.0")),
             ("EUPL", "eupl|european union public license", ("1.1", "1.2")),
             ("CDDL", "cddl|common development and distribution license", ("1.1", "1.0")),
             ("OFL", "ofl|(?:sil )?open font license", ("1.1",)), ("ODbL", "odbl|open database license", ("1.0",)),
             ("Artistic", "artistic license", ("1.0", "2.0")), ("OSL", "osl|open software license", ("3.0",)))
UNVERSIONED = {
    "MIT": "(?:mit|expat) license",
    "ISC": "isc license",
    "0BSD": "(?:0bsd|(?:zero|0) clause bsd|bsd (?:zero|0) clause) license",
    "BSD-2-Clause": "(?:(?:2|two) clause bsd|bsd (?:2|two) clause|simplified bsd) license",
    "BSD-3-Clause": "(?:(?:3|three) clause bsd|bsd (?:3|three) clause|new bsd|modified bsd) license",
    "BSL-1.0": "boost software license",
    "Zlib": "zlib license",
    "NCSA": "ncsa(?: open source)? license",
    "PostgreSQL": "postgresql license",
    "WTFPL": "wtfpl|do what the fuck you want to public license",
    "Unlicense": "unlicense",
}
# The Creative Commons licences by the terms they add to attribution.
CREATIVE_COMMONS = {"-NC-ND": " non ?commercial no ?deriv(?:ative)?s(?: works)?", "-NC-SA": " non ?commercial share ?alike",
                    "-NC": " non ?commercial", "-ND": " no ?deriv(?:ative)?s(?: works)?", "-SA": " share ?alike", "": ""}


def _notices() -> tuple[list[tuple[str, str]], list[tuple[str, str]]]:
    """Licences with patterns of their names: of those that need a lead such as ``under the``, and of those that do not."""
    led = [("Apache-2.0", f"apache(?: software)? license{_version('2.0')}|apache{_version('2.0')} license")]
    later = "(?: of the license)? or(?: at your option)?(?: any)? (?:later|newer)(?: version)?"
    for key, name, versions in GNU:
        name = f"(?:gnu )?(?:{name})(?: as published by the free software foundation)?(?: either)?"
        for suffix, end in (("or-later", later), ("only", "")):
            led += [(f"{key}-{v}-{suffix}", f"{name}{_version(v)}{end}|{_version(v).removeprefix(' ?')}{end} of the {name}")
                    for v in versions]
        led.append((f"{key}-{min(versions)}-or-later", name))  # without a version, all that were published count
    for key, name, versions in VERSIONED:
        led += [(f"{key}-{v}", f"(?:{name}){_version(v)}") for v in versions]
    free = [("CC0-1.0", "cc0(?: 1 0)?(?: universal)?|creative commons zero")]
    for version in ("2.5", "1.0", "2.0", "3.0", "4.0"):
        for terms, names in CREATIVE_COMMONS.items():
            name = f"cc by{terms.lower().replace('-', ' ')}|creative commons attribution{names}"
            free.append((f"CC-BY{terms}-{version}",
                         f"(?:{name})(?: (?:international|unported|generic|public|license))*{_version(version)}"))
    return led + list(UNVERSIONED.items()), free


LED, FREE = _notices()
LEAD = "(?:under|subject to)(?: the)?(?: terms(?: and conditions)? of)?(?: (?:the|a|an))? "

# Licences by the sentences that state them, in this order.  Rules are tried from the first on, and
# what one has matched is no longer there for the next: three-clause BSD stands before two-clause.
RULES = (
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-grant", "mit-condition")),
    ("Apache-2.0", ("Apache-2.0", "apache-compliance", "apache-copy")),
    ("Apache-2.0", ("Apache-2.0", "apache-compliance")),
    ("ISC", ("isc-grant",)),
    ("CC0-1.0", ("cc0-waiver",)),
    ("Unlicense", ("unlicense-grant",)),
    *((name, (name,)) for name in dict(LED + FREE)),
)

# Every known sentence holds one of these, so a text with none needs no search.  Short names count as whole words only.
STEMS = ("licen", "permission", "redistribut", "waived", "unencumbered", "gpl", "cc0", "cc by", "cc-by", "creative commons")
SHORT_NAMES = r"(?i)\b(?:mpl|epl|eupl|cddl|ofl|odbl|osl|wtfpl)"

# Edits to a text before punctuation goes.  A denial reaches over up to three words, but over no punctuation
# other than comment marks; a field such as ``License: MIT`` reads like a notice.
GAP = r"[\s*#/]+"
EDITS = (
    (rf"(?i)(?:\b(?:not(?!{GAP}only)|never|no longer|instead of|rather than)|n['\u2019]t){GAP}(?:\p{{L}}+{GAP}){{0,3}}?(?=(?:under|subject to)\b)",
     " denied "),
    (r"(?im)^\W*licen[sc]e:[ \t]*(\S.*)$", " under $1 license "),
    (r"(?<=\d)\+", " or later "),
)

TAG_ID = r"[A-Za-z0-9](?:[A-Za-z0-9.+-]*[A-Za-z0-9+])?"
TAG = rf"SPDX-License-Identifier:[ \t]*(\(*{TAG_ID}\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*{TAG_ID}\)*)*)"


def _normal(text: Column) -> Column:
    for pattern, put in EDITS:
        text = F.regexp_replace(text, pattern, put)
    return F.replace(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), F.lit("licence"), F.lit("license"))


def licence_sentences(text: Column) -> Column:
    """The identifiers of the known sentences and notices of a text, in order.

    They are found as sequences of words, whatever stands before or after them and however the lines
    are wrapped or marked as comments.  Notices that deny a licence (``not released under``) do not count.
    """
    known = F.create_map(*(F.lit(x) for pair in SENTENCES.items() for x in pair))
    fixed = "|".join(sorted(SENTENCES, key=len, reverse=True))
    led, free = ("|".join(pattern for _, pattern in names) for names in (LED, FREE))
    words = F.concat(F.lit(" "), _normal(text), F.lit(" "))
    found = F.regexp_extract_all(
        words, F.lit(f"(?<= )(?:{fixed}|(?:denied )?(?:{LEAD}(?:{led}|{free})|(?=c)(?:{free})))(?= )"), F.lit(0))
    stated = F.filter(found, lambda sentence: ~sentence.startswith("denied "))
    return F.transform(stated, lambda sentence: F.coalesce(F.try_element_at(known, sentence), *(
        F.when(sentence.rlike(f"^(?:{LEAD})?(?:{pattern})$"), name) for name, pattern in LED + FREE)))


def licence_tags(text: Column) -> Column:
    """The licences in a text's ``SPDX-License-Identifier`` tags, without exceptions after ``WITH``."""
    plain = lambda tag: F.regexp_replace(tag, rf"[ \t]+WITH[ \t]+{TAG_ID}|[()]", "")
    names = F.flatten(F.transform(F.regexp_extract_all(text, F.lit(TAG), F.lit(1)),
                                  lambda tag: F.split(plain(tag), r"[ \t]+(?:AND|OR)[ \t]+")))
    # Older tags of the GNU licences have a plus sign or nothing after the version.
    return F.transform(names, lambda name: F.regexp_replace(F.regexp_replace(
        name, r"^([AL]?GPL-\d\.\d)$", "$1-only"), r"^([AL]?GPL-\d\.\d)\+$", "$1-or-later"))


def _has_stem(text: Column) -> Column:
    low, found = F.lower(text), F.lit(False)
    for stem in STEMS:
        found = found | F.contains(low, F.lit(stem))
    return found | text.rlike(SHORT_NAMES)


def scan_licences(docs: DataFrame) -> DataFrame:
    """The licences that each text of ``docs`` (``doc_id``, ``text``; others are ignored) states.

    Returns per row of ``docs``: ``doc_id``, ``sentences`` (known licence sentences in order),
    ``licences`` (distinct SPDX names: first those of sentences, in the order of ``RULES``, then those of
    tags) and ``unclear`` (some known sentences fit no rule).  Null and empty texts, and those without a
    known sentence or tag, have empty lists.
    """
    rules = F.array(*(F.struct(F.lit(name).alias("name"), F.lit(f",{',,'.join(ids)},").alias("ids")) for name, ids in RULES))
    none = F.array().cast("array<string>")
    start = F.struct(F.concat(F.lit(","), F.array_join("sentences", ",,"), F.lit(",")).alias("rest"), none.alias("names"))
    matched = F.aggregate(rules, start, lambda at, rule: F.when(F.contains(at["rest"], rule["ids"]), F.struct(
        F.replace(at["rest"], rule["ids"], F.lit("")).alias("rest"),
        F.array_union(at["names"], F.array(rule["name"])).alias("names"))).otherwise(at))
    text = F.col("text")
    return (docs.select(F.col("doc_id").cast("long"), F.when(_has_stem(text), licence_sentences(text)).otherwise(none).alias("sentences"),
                        F.when(F.contains(text, F.lit("SPDX-")), licence_tags(text)).otherwise(none).alias("tags"))
            .withColumn("found", F.when(F.size("sentences") > 0, matched))
            .select("doc_id", "sentences", F.array_union(F.coalesce("found.names", none), "tags").alias("licences"),
                    F.coalesce(F.length("found.rest") > 0, F.lit(False)).alias("unclear")))
