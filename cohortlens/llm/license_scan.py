"""Find licence statements in documents by comparing word bigrams with templates.

Lines, paragraphs and whole texts are normalised and compared with each template
by the Dice coefficient of their bigram sets. A template is only compared where
the two set sizes could still reach the threshold, and only in texts that hold a
word without which no template is reached. Statements inside longer passages are
found by runs of words as long as a template, laid where one of its telling
bigrams stands. Of the licences that fit one passage only the best counts. All
of it is built-in column expressions.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.line_rules import let, word_array

# Licence statements as they are commonly written, by licence.
MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
    "to permit persons to whom the Software is furnished to do so, subject to the following conditions:")
APACHE_NOTICE = (
    "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
    "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0")
GNU_NOTICE = (
    "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as "
    "published by the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met:")
ISC_GRANT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies.")
UNLICENSE = "This is free and unencumbered software released into the public domain."
ZLIB_GRANT = (
    "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
    "liable for any damages arising from the use of this software.")
BSD_NO_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission.")
# Creative Commons licences by their short and their long names, and what is said after each version.
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
CC_VERSIONS = {"4.0": "International", "3.0": "Unported"}
SPDX_NAMES = ["MIT", "Apache-2.0", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only", "GPL-3.0-or-later", "LGPL-2.1-only",
              "LGPL-2.1-or-later", "LGPL-3.0-only", "AGPL-3.0-only", "AGPL-3.0-or-later", "BSD-2-Clause", "BSD-3-Clause", "ISC",
              "MPL-2.0", "Zlib", "Unlicense", "CC0-1.0"]
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", MIT_GRANT),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", APACHE_NOTICE),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", GNU_NOTICE.format("program", "General", "3")),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", GNU_NOTICE.format("program", "General", "2")),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", GNU_NOTICE.format("library", "Lesser General", "3")),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-2.1", GNU_NOTICE.format("library", "Lesser General", "2.1")),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", GNU_NOTICE.format("program", "Affero General", "3")),
    *[(f"{name}-{version}", f"under the GNU {name} v{version.removesuffix('.0')}.") for name, version in (
        ("GPL", "2.0"), ("GPL", "3.0"), ("LGPL", "2.1"), ("LGPL", "3.0"), ("AGPL", "3.0"))],
    ("BSD", "Licensed under the BSD License."),
    ("BSD", BSD_GRANT),
    ("BSD-3-Clause", BSD_NO_ENDORSEMENT),
    ("ISC", ISC_GRANT),
    ("Unlicense", UNLICENSE),
    ("Zlib", ZLIB_GRANT),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    *[(f"CC-{kind}-{version}", f"Licensed under CC {kind} {version}.") for kind in CREATIVE_COMMONS for version in CC_VERSIONS],
    *[(f"CC-{kind}-{version}", f"This work is licensed under a Creative Commons {name} {version} {place} License.")
      for kind, name in CREATIVE_COMMONS.items() for version, place in CC_VERSIONS.items()],
    ("CC0-1.0", "Released into the public domain under CC0 1.0."),
    *[(re.sub("-only|-or-later", "", name), f"SPDX-License-Identifier: {name}") for name in SPDX_NAMES],
    ("all-rights-reserved", "All rights reserved."),
]
THRESHOLD = 0.8


def template_pairs(text: str) -> list[str]:
    """The bigrams of a template as they follow each other."""
    words = re.sub(r"[\W_]+", " ", text.lower()).split()
    return [f"{a} {b}" for a, b in zip(words, words[1:])]


def template_bigrams(text: str) -> list[str]:
    return sorted(set(template_pairs(text)))


def telling_bigrams(templates: list[list[str]], reach: float) -> dict[str, list[tuple[int, int]]]:
    """Bigrams of which every run of words similar enough to a template holds one, with (template, place) of each."""
    places: dict[str, list[tuple[int, int]]] = {}
    for number, pairs in enumerate(templates):
        grams = sorted(set(pairs), key=lambda gram: (-len(gram), gram))
        chosen = set(grams[:int(len(grams) * (1 - reach) + 1e-9) + 1])
        for place, gram in enumerate(pairs):
            if gram in chosen:
                places.setdefault(gram, []).append((number, place))
    return places


def telling_words(templates: list[list[str]], reach: float) -> list[str]:
    """Words of which every passage similar enough to a template holds at least one.

    Such a passage shares ``reach`` of the template's bigrams or more, so the
    words only need to touch more than the rest of them.
    """
    chosen: list[str] = []
    for grams in templates:
        words = sorted({word for gram in grams for word in gram.split()}, key=lambda word: (-len(word), word))
        while sum(any(word in chosen for word in gram.split()) for gram in grams) <= len(grams) * (1 - reach) + 1e-9:
            chosen.append(next(word for word in words if word not in chosen))
    return chosen


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]] | None = None,
                  threshold: float = THRESHOLD, keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns (default: doc_id) and the licences stated in each document.

    ``licenses`` is an array of (license, similarity), one per licence found,
    with its best match, most similar first, then by name. ``license`` and
    ``similarity`` repeat the first one and are null where there is none, as for
    null and empty texts. Repeated rows stay repeated.
    """
    stated = [(name, pairs) for name, text in templates or TEMPLATES if (pairs := template_pairs(text))]
    known = [(name, sorted(set(pairs))) for name, pairs in stated]
    reach = threshold / (2 - threshold)
    least = min(len(grams) for _, grams in known) * reach
    most = max(len(grams) for _, grams in known) / reach

    def compared(grams: Column) -> Column:
        size = F.size(grams)
        found = [F.when(size.between(len(own) * reach, len(own) / reach), F.struct(
            F.lit(name).alias("license"),
            (2.0 * F.size(F.array_intersect(F.array(*map(F.lit, own)), grams)) / (size + len(own))).alias("similarity")))
            for name, own in known]
        reached = F.filter(F.array(*found), lambda match: match["similarity"] >= threshold)
        return F.filter(reached, lambda match: match["similarity"] == F.array_max(F.transform(reached, lambda m: m["similarity"])))

    def bigrams(words: Column) -> Column:
        return F.array_distinct(F.transform(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))),
                                            lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1))))

    def matches(passage: Column) -> Column:
        # More than twice as many words as the largest template can pair up are only read if they repeat.
        return let(F.split(F.trim(passage), " "), lambda words: F.when(
            F.size(words) - 1 < least, nothing).otherwise(
            let(bigrams(words), lambda grams: F.when(F.size(grams) <= most, compared(grams)).otherwise(nothing))))

    def runs(words: Column) -> Column:
        """The best match at every place of a text where a run of words is similar enough to a template."""
        def laid(pair: Column, i: Column) -> Column:
            return F.transform(places[pair], lambda at: F.struct((i - at["place"]).alias("first"), at["number"].alias("number")))

        def measured(at: Column) -> Column:
            def match(own: Column) -> Column:
                first = F.greatest(at["first"], F.lit(0))
                size = at["first"] + own["size"] - first
                return let(bigrams(F.slice(words, first + 1, size)), lambda grams: F.struct(
                    (2.0 * F.size(F.array_intersect(own["grams"], grams)) / (F.size(grams) + F.size(own["grams"]))).alias("similarity"),
                    size.alias("size"), own["license"].alias("license"), first.alias("first")))
            return let(F.get(shapes, at["number"]), match)

        def same_place(a: Column, b: Column) -> Column:
            shared = F.least(a["first"] + a["size"], b["first"] + b["size"]) - F.greatest(a["first"], b["first"])
            return 2 * shared > F.greatest(a["size"], b["size"])

        def add(done: Column, match: Column) -> Column:
            known_better = F.exists(done, lambda m: (m["license"] == match["license"]) & (m["similarity"] >= match["similarity"]))
            return F.when(match.isNull() | known_better, done).otherwise(F.array_append(done, F.struct(
                match["license"].alias("license"), match["similarity"].alias("similarity"))))

        def step(state: Column, match: Column) -> Column:
            here = F.coalesce(same_place(state["last"], match), F.lit(False))
            return F.struct(F.when(here, state["done"]).otherwise(add(state["done"], state["last"])).alias("done"),
                            F.when(here, F.greatest(state["last"], match)).otherwise(match).alias("last"))

        pairs = F.transform(words, lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1)))
        starts = F.array_sort(F.array_distinct(F.flatten(F.filter(F.transform(pairs, laid), lambda at: at.isNotNull()))))
        reached = F.filter(F.transform(starts, measured), lambda match: match["similarity"] >= threshold)
        none = F.lit(None).cast("struct<similarity:double,size:int,license:string,first:int>")
        return F.aggregate(reached, F.struct(nothing.alias("done"), none.alias("last")), step,
                           lambda state: add(state["done"], state["last"]))

    places = F.create_map(*[part for gram, found in telling_bigrams([pairs for _, pairs in stated], reach).items() for part in (
        F.lit(gram), F.array(*[F.struct(F.lit(number).alias("number"), F.lit(place).alias("place")) for number, place in found]))])
    shapes = F.array(*[F.struct(F.lit(name).alias("license"), F.lit(len(pairs) + 1).alias("size"),
                                F.array(*map(F.lit, sorted(set(pairs)))).alias("grams")) for name, pairs in stated])
    nothing = F.array().cast("array<struct<license:string,similarity:double>>")
    telling = telling_words([grams for _, grams in known], reach)

    def passages(body: Column) -> Column:
        blocks = F.filter(F.split(body, r"\n *\n"), lambda block: F.contains(block, F.lit("\n")))
        return F.array_distinct(F.concat(F.split(body, "\n"), F.transform(
            F.array_append(blocks, body), lambda block: F.replace(block, F.lit("\n"), F.lit(" ")))))

    def best(found: Column) -> Column:
        names = F.array_distinct(F.transform(found, lambda match: match["license"]))
        return F.array_sort(F.transform(names, lambda name: F.struct(
            (-F.array_max(F.transform(F.filter(found, lambda match: match["license"] == name),
                                      lambda match: match["similarity"]))).alias("distance"), name.alias("license"))))

    def scanned(low: Column) -> Column:
        plain = F.regexp_replace(low, r"[^\p{L}\p{N}\n]+", " ")
        return F.when(reduce(Column.__or__, [F.contains(low, F.lit(word)) for word in telling]),
                      let(plain, lambda body: F.concat(
                          F.flatten(F.transform(passages(body), matches)), let(word_array(body), runs)))).otherwise(nothing)

    found = let(let(F.lower(F.coalesce("text", F.lit(""))), scanned), best)
    ordered = F.transform(found, lambda match: F.struct(match["license"].alias("license"), (-match["distance"]).alias("similarity")))
    rows = docs.select(*(keep or ["doc_id"]), F.explode(F.array(ordered)).alias("licenses"))
    first = F.get("licenses", F.lit(0))
    return rows.select("*", first["license"].alias("license"), first["similarity"].alias("similarity"))
