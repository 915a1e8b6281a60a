"""Licence notices and licence texts inside documents.

A passage is compared with licence templates by the Dice coefficient of their
word bigrams: twice the shared bigrams over the bigrams of both.  A score of t
needs sizes within a factor of (2 - t) / t of each other, so most passages
have no template to be compared with.  Passages are single sentences, lines
and, for licence files, the whole text; and windows of words as long as a
template or up to half as long again, which run across sentence and line ends.
Shorter windows would match a notice without the version at its end.
Licences that differ in a word or two, like those with and without commercial
use, score high against each other.  So a passage must also hold the same
telling words as the template, "not" among them.
Everything is built from column expressions.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Licence name and text as published; a licence can have several wordings. Versions are words like any other.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use,
copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software
is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in
all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies."""),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("BSD", "Licensed under the BSD License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC0", "Licensed under CC0 1.0."),
    ("CC0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]
for _name, _kind in (("GPL", ""), ("LGPL", "Lesser "), ("AGPL", "Affero ")):
    TEMPLATES += [
        (_name, f"This work is licensed under the GNU {_kind}General Public License, version 3."),
        (_name, f"""This program is free software: you can redistribute it and/or modify it under the terms of the GNU {_kind}General Public License
as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."""),
    ]
for _terms, _title in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
                       ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")):
    TEMPLATES += [(f"CC-{_terms}", f"Licensed under CC {_terms} 4.0."),
                  (f"CC-{_terms}", f"This work is licensed under a Creative Commons {_title} 4.0 International License.")]
#: Words that tell licences with otherwise like notices apart, and a notice from its denial.
TELLING = ["affero", "alike", "lesser", "nc", "nd", "noderivatives", "noderivs", "non", "noncommercial", "not", "sa", "sharealike"]
COMMON = {"all", "and", "any", "as", "by", "for", "in", "is", "it", "of", "or", "the", "this", "to", "with"}
LEAST_DICE = 0.8


def template_bigrams(text: str) -> list[str]:
    """The distinct word bigrams of a template, normalised like passages are."""
    words = re.sub("[^a-z0-9]+", " ", text.lower()).split()
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def telling_words(text: str) -> Column:
    """A template's telling words in order."""
    return F.array(*map(F.lit, sorted(set(re.findall("[a-z0-9]+", text.lower())) & set(TELLING)))).cast("array<string>")


def anchor_words(bigrams: list[str], needed: int) -> list[str]:
    """The longest words of a template that together touch ``needed`` of its bigrams; very common words come last."""
    chosen: list[str] = []
    for word in sorted({w for g in bigrams for w in g.split()}, key=lambda w: (w in COMMON, -len(w), w)):
        chosen.append(word)
        if sum(not set(chosen).isdisjoint(g.split()) for g in bigrams) >= needed:
            break
    return chosen


def _bigrams(words: Column) -> Column:
    return F.array_distinct(F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words) - 1),
                                       lambda a, b: F.concat_ws(" ", a, b)))


def _window_matches(documents: DataFrame, key: str, text: str, templates: list[tuple[str, str]], anchored: str, least: float) -> DataFrame:
    """``(key, best)`` for each place where a window of words scores ``least``; of overlapping windows the best counts."""
    known = []
    for name, template in templates:
        grams, length = template_bigrams(template), len(re.findall("[a-z0-9]+", template.lower())) - 1
        if grams:
            # a window that scores `least` shares so many bigrams with the template
            needed = max(1, math.ceil(len(grams) * least / (2 - least) - 1e-9))
            lengths = sorted({int(length * longer) for longer in (1, 1.2, 1.5)})
            known.append(F.struct(F.lit(name).alias("license"), F.array(*map(F.lit, grams)).alias("grams"), F.lit(needed).alias("needed"), telling_words(template).alias("telling"),
                                  F.array(*map(F.lit, lengths)).alias("lengths"), F.lit(lengths[-1]).alias("longest")))
    every = sorted({g for _, template in templates for g in template_bigrams(template)})
    words = F.col("words")
    in_order = F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words) - 1), lambda a, b: F.concat_ws(" ", a, b))
    told = F.filter(F.transform("words", lambda w, i: F.struct(i.alias("at"), w.alias("word"))), lambda m: m.word.isin(TELLING))
    hits = F.filter(F.transform("grams", lambda g, i: F.struct(i.alias("at"), g.alias("gram"))), lambda h: h.gram.isin(every))
    held = F.filter(F.array(*known), lambda t: F.size(F.array_intersect(t.grams, F.col("hits.gram"))) >= t.needed)
    near = F.transform(F.filter("hits", lambda h: F.array_contains(F.col("t.grams"), h.gram)), lambda h: h.at)
    # windows start at a shared bigram and are scored only where enough of them lie close together
    dense = F.filter(F.transform("near", lambda at, i: F.struct(at.alias("at"), F.get("near", i + F.col("t.needed") - 1).alias("until"))),
                     lambda s: s.until < s.at + F.col("t.longest"))

    def window(at: Column, length: Column) -> Column:
        grams = F.slice("grams", at + 1, length)
        score = 2 * F.size(F.array_intersect(F.col("t.grams"), grams)) / (F.size("t.grams") + F.size(F.array_distinct(grams)))
        # a "not" up to two words before the window denies what it says ("not licensed | under the")
        inside = F.filter("told", lambda m: (m.at <= at + length) & ((m.at >= at) | (m.at >= at - 2) & (m.word == "not")))
        same = F.array_sort(F.array_distinct(F.transform(inside, lambda m: m.word))) == F.col("t.telling")
        score = F.when(same, score).otherwise(0.0)
        return F.struct(at.alias("start"), (at + length).alias("end"), F.struct(score.alias("dice"), F.col("t.license").alias("license")).alias("best"))

    scored = F.flatten(F.transform("dense", lambda s: F.transform(F.col("t.lengths"), lambda length: window(s.at, length))))
    found = (documents.select(key, F.lower(f"`{text}`").alias("text")).filter(F.col("text").rlike(anchored))
             .select(key, F.monotonically_increasing_id().alias("row"), F.split(F.trim(F.regexp_replace("text", "[^a-z0-9]+", " ")), " ").alias("words"))
             .filter(F.size("words") > 1).select(key, "row", in_order.alias("grams"), told.alias("told")).withColumn("hits", hits)
             .select(key, "row", "grams", "told", "hits", F.explode(held).alias("t")).withColumn("near", near).withColumn("dense", dense)
             .select(key, "row", F.explode(scored).alias("w")).filter(F.col("w.best.dice") >= least)
             .groupBy(key, "row").agg(F.array_sort(F.collect_set("w")).alias("windows")))

    def place(done: Column, w: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        return (F.when((F.size(done) == 0) | (w.start >= last.end), F.concat(done, F.array(w)))
                .when(w.best > last.best, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(w))).otherwise(done))

    places = F.aggregate("windows", F.slice("windows", 1, 0), place)
    return found.select(key, F.explode(places).alias("w")).select(key, F.col("w.best").alias("best"))


def license_matches(documents: DataFrame, key: str = "doc_id", text: str = "text", templates: list[tuple[str, str]] | None = None,
                    least: float = LEAST_DICE) -> DataFrame:
    """``(key, license, dice, passages)``: each licence that a document names or contains, with its best score.

    ``passages`` counts the passages whose best template is of that licence
    (equal scores: the name that sorts last): sentences, lines and whole texts,
    or places found by windows, whichever are more.  Null and empty texts, and
    passages of one word, match nothing.  Texts of more than four times the
    largest template's length are compared by sentences, lines and windows only.  Rows that share a key count as one
    document.
    """
    texts = [(name, t) for name, t in (TEMPLATES if templates is None else templates) if template_bigrams(t)]
    known = [(name, template_bigrams(t)) for name, t in texts]
    if not known:
        return documents.select(key, F.lit("").alias("license"), F.lit(0.0).alias("dice"), F.lit(0).cast("bigint").alias("passages")).limit(0)
    reach = (2 - least) / least
    smallest, largest = min(len(g) for _, g in known) / reach, max(len(g) for _, g in known) * reach
    # a passage that scores `least` lacks too few bigrams of some template to avoid these words
    anchors = "|".join(sorted({w for _, grams in known for w in anchor_words(grams, int(len(grams) * (1 - 1 / reach)) + 1)}))
    anchored = f"(?<![a-z0-9])(?:{anchors})(?![a-z0-9])"
    table = F.array(*[F.struct(F.lit(name).alias("license"), F.array(*map(F.lit, template_bigrams(t))).alias("grams"), telling_words(t).alias("telling"))
                      for name, t in texts])

    whole = F.col("text")
    # letters per bigram are bounded only by the words, so the whole text is split only where a cheap count of spaces allows it
    short = F.length(whole) - F.length(F.translate(whole, " ", "")) <= 4 * largest
    passages = F.concat(F.split(whole, r"(?<=[.!?:])\s+|\n+"), F.when(short, F.array(whole)).otherwise(F.array().cast("array<string>")))
    rows = (documents.select(key, F.lower(f"`{text}`").alias("text")).filter(whole.rlike(anchored))
            .select(key, F.explode(F.array_distinct(passages)).alias("passage")).filter(F.col("passage").rlike(anchored))
            .select(key, F.split(F.trim(F.regexp_replace("passage", "[^a-z0-9]+", " ")), " ").alias("words"))
            .filter(F.size("words").between(int(smallest) + 1, 4 * largest))
            .select(key, _bigrams(F.col("words")).alias("grams"), F.array_sort(F.array_intersect("words", F.array(*map(F.lit, TELLING)))).alias("told"))
            .filter(F.size("grams").between(smallest, largest)))
    sized = F.filter(table, lambda t: (F.size(t.grams) <= F.size("grams") * reach) & (F.size(t.grams) * reach >= F.size("grams"))
                     & (t.telling == F.col("told")))
    score = lambda t: 2 * F.size(F.array_intersect(t.grams, "grams")) / (F.size(t.grams) + F.size("grams"))
    best = F.array_max(F.transform(sized, lambda t: F.struct(score(t).alias("dice"), t.license.alias("license"))))
    windows = _window_matches(documents, key, text, TEMPLATES if templates is None else templates, anchored, least)
    return (rows.select(key, best.alias("best"), F.lit(False).alias("window")).filter(F.col("best.dice") >= least)
            .unionByName(windows.withColumn("window", F.lit(True)))
            .groupBy(key, F.col("best.license").alias("license"))
            .agg(F.max("best.dice").alias("dice"), F.greatest(F.count_if("window"), F.count_if(~F.col("window"))).alias("passages")))
