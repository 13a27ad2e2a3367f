"""Finding licence notices in documents.

A logistic regression over word n-grams, trained here on notices of each
family and on ordinary sentences, names the family of a paragraph or leaves it
unknown.  A prediction counts if the paragraph also resembles one of that
family's templates.  Scoring is joins and sums of built-in functions.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "unknown"
#: Notices that are in common use, by family.
TEMPLATES = {
    "MIT": (
        "MIT License", "SPDX-License-Identifier: MIT",
        "Released under the MIT License",
        "This project is licensed under the terms of the MIT license",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction",
    ),
    "Apache-2.0": (
        "Apache License, Version 2.0", "SPDX-License-Identifier: Apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "GPL": (
        "GNU General Public License", "SPDX-License-Identifier: GPL-2.0-only", "SPDX-License-Identifier: GPL-2.0-or-later",
        "SPDX-License-Identifier: GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-or-later",
        "This work is licensed under the GNU General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "Released under the GNU GPL v3",
    ),
    "BSD": (
        "BSD License", "SPDX-License-Identifier: BSD-2-Clause", "SPDX-License-Identifier: BSD-3-Clause",
        "Released under the BSD License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ),
    "MPL-2.0": (
        "Mozilla Public License, Version 2.0", "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Licensed under the Mozilla Public License 2.0",
    ),
    "CC-BY": ("Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA": ("Licensed under CC BY-SA 4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC-BY-NC": ("Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    "CC0": ("Released under CC0 1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
}
#: Notices of licences that have no family of their own here.
FOREIGN = (
    "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    "This is free and unencumbered software released into the public domain", "Released under the Unlicense",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "Released under the ISC License", "Licensed under the terms of the zlib license",
    "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely",
    "Distributed under the Boost Software License, Version 1.0",
    "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license",
    "Licensed under the Academic Free License version 3.0", "This project is licensed under the terms of the Artistic License 2.0",
    "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
    "Released under the GNU LGPL v3", "Released under the GNU AGPL v3", "This work is licensed under the GNU Free Documentation License, version 1.3",
    "Licensed under the European Union Public Licence, version 1.2", "SPDX-License-Identifier: ISC", "SPDX-License-Identifier: LGPL-3.0-only",
)
#: A notice holds at least one of these, in any case.
MARKS = ("licen", "copyright", "permission", "redistribut", "gpl", "cc0")
#: Sentences that share words with notices but are none.
ORDINARY = (
    "The driver had no license and the version of events he gave was not believed",
    "The work was released under a new title in the spring", "A general public library is free of charge for any person",
    "Permission to build was granted by the council under certain conditions", "The foundation published the terms of the international prize",
    "Source of the river and its use in the following years", "He is licensed to practise law in two states",
    "The company may not use the name without written permission", "This work is subject to further study", "All rights reserved",
    "Apache is the name of several peoples", "A creative and common use of the software is to modify photographs",
)


def terms(text: str) -> list[str]:
    """Lower-case words, and pairs of neighbouring ones, of a text: the features."""
    words = re.findall(r"[a-z0-9]+(?:[.-][a-z0-9]+)*", text.lower())
    return list(dict.fromkeys([*words, *(f"{a} {b}" for a, b in zip(words, words[1:]))]))


def word_array(text: Column) -> Column:
    """The words that features are made of, by built-in functions."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"([a-z0-9]+(?:[.-][a-z0-9]+)*)"), F.lit(1))


def term_array(words: Column) -> Column:
    """The same features as ``terms``, from the words."""
    pairs = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), lambda w, i: F.concat_ws(" ", w, F.get(words, i + 1)))
    return F.array_distinct(F.concat(words, pairs))


def own_terms(templates=TEMPLATES, others=FOREIGN + ORDINARY) -> dict[str, list[str]]:
    """The features of each template that name its family: no other family's templates and none of ``others`` have them."""
    used = {f: {t for text in texts for t in terms(text)} for f, texts in templates.items()}
    strange = {t for text in others for t in terms(text)}
    return {text: [t for t in terms(text) if t not in strange and not any(t in u for g, u in used.items() if g != f)] for f, texts in templates.items() for text in texts}


def train(templates=TEMPLATES, ordinary=FOREIGN + ORDINARY, steps: int = 600, seed: int = 9) -> tuple[list[str], dict[str, np.ndarray], np.ndarray, float]:
    """(families, weights by feature, bias, temperature) of a sparse multinomial logistic regression.

    Notices are also shown with words left out, and pieces of them too short to
    tell a family count as unknown.  Small weights are shrunk to zero.  The
    temperature is fitted on variants that training did not see, so that chances
    are calibrated.
    """
    rng = np.random.default_rng(seed)
    families = [*templates, UNKNOWN]
    texts = [(t, k) for k, f in enumerate(templates.values()) for t in f] + [(t, len(templates)) for t in ordinary]
    shown = []
    for text, k in texts:
        words = text.split()
        for i in range(24):
            keep = [w for w in words if rng.random() > 0.12 * (i > 0)]
            shown.append((" ".join(keep), k))
        if k < len(templates):
            common = [w for w in words if sum(w.lower() in t.lower().split() for t, _ in texts) > 3]
            shown += [(" ".join(rng.permutation(common)[: 1 + i]), len(templates)) for i in range(6)]
    features = sorted({f for t, _ in texts for f in terms(t)})
    place = {f: i for i, f in enumerate(features)}
    x = np.zeros((len(shown), len(features)))
    for i, (t, _) in enumerate(shown):
        x[i, [place[f] for f in terms(t) if f in place]] = 1
    y = np.eye(len(families))[[k for _, k in shown]]
    held = np.arange(len(shown)) % 5 == 4
    w, b = np.zeros((len(features), len(families))), np.zeros(len(families))

    def chances(z):
        e = np.exp(z - z.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)

    for _ in range(steps):
        wrong = (chances(x[~held] @ w + b) - y[~held]) / (~held).sum()
        w -= 2.0 * (x[~held].T @ wrong)
        w = np.sign(w) * np.maximum(np.abs(w) - 2e-4, 0)
        b -= 2.0 * wrong.sum(axis=0)
    loss = {t: -np.mean(np.log(np.maximum((chances((x[held] @ w + b) / t) * y[held]).sum(axis=1), 1e-12))) for t in np.geomspace(0.3, 5, 30)}
    return families, {f: w[i] for f, i in place.items() if w[i].any()}, b, float(min(loss, key=loss.get))


def _marked(text: Column) -> Column:
    """Whether a text holds one of MARKS, in any case; the text is lowered once."""
    return F.exists(F.array(F.lower(text)), lambda low: reduce(or_, (F.contains(low, F.lit(m)) for m in MARKS)))


def _at(k: int):
    return lambda weights: weights[k]


def _once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """``rows`` with one more column, computed once a row: filters above a generator do not repeat its expression."""
    return rows.select("*", F.explode(F.array(value)).alias(name))


def _joined(lines: Column, most_words: int) -> Column:
    """The first of ``lines``, up to one without words or until there are ``most_words``."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("words"), F.lit(True).alias("more"))

    def add(state, line):
        size = F.size(line["words"])
        more = state["more"] & (size > 0) & (state["words"] < most_words)
        return F.struct((state["n"] + more.cast("int")).alias("n"), (state["words"] + size).alias("words"), more.alias("more"))

    return F.slice(lines, F.lit(1), F.aggregate(lines, start, add)["n"])


def _windows(docs: DataFrame, most_words: int) -> DataFrame:
    """Runs of neighbouring lines that hold a mark: (row, key, paragraph, n_lines, notice, words).

    ``most_words`` words in a row lie in one of the runs, however they are
    wrapped.  Runs do not reach over lines without words.
    """
    line = F.transform(F.split("text", "\n"), lambda t: F.struct(t.alias("text"), word_array(t).alias("words"), _marked(t).alias("marked")))
    lines, reach = F.col("lines"), F.lit(most_words)

    def around(own, i):
        before = F.reverse(F.slice(lines, F.greatest(i - reach, F.lit(0)) + 1, F.least(i, reach)))
        return F.when(own["marked"], F.struct(
            i.alias("i"), own.alias("own"), _joined(before, most_words).alias("before"), _joined(F.slice(lines, i + 2, reach), most_words).alias("after"),
        ))

    a, b = F.col("a"), F.col("b")
    ahead = F.slice("place.before", F.lit(1), a)
    run = F.concat(F.reverse(ahead), F.array("place.own"), F.slice("place.after", F.lit(1), b))
    inner = F.aggregate(F.slice("run", F.lit(2), F.greatest(a + b - 1, F.lit(0))), F.lit(0), lambda n, x: n + F.size(x["words"]))
    runs = (
        docs.select("key", F.monotonically_increasing_id().alias("row"), line.alias("lines"))
        .select("key", "row", F.explode(F.filter(F.transform("lines", around), lambda x: x.isNotNull())).alias("place"))
        .select("*", F.explode(F.sequence(F.lit(0), F.size("place.before"))).alias("a"))
        # A run belongs to its first marked line, so that it comes once.
        .filter(~F.exists(ahead, lambda x: x["marked"]))
        .select("*", F.explode(F.sequence(F.lit(0), F.size("place.after"))).alias("b"))
    )
    runs = _once(runs, "run", run).select("key", "row", "a", "b", (F.col("place.i") - a).alias("paragraph"), "run").filter(inner < most_words)
    return _once(runs, "words", F.flatten(F.transform("run", lambda x: x["words"]))).select(
        "row", "key", "paragraph", (a + b + 1).alias("n_lines"), F.array_join(F.transform("run", lambda x: x["text"]), "\n").alias("notice"), "words",
    )


def _apart(found: DataFrame) -> DataFrame:
    """Of runs that overlap, single lines first, then the one that is most like a template, and of these the shortest.

    Single lines never overlap, and drop all longer runs that hold one.  What
    is left is compared only within stretches of overlapping runs.
    """
    order = F.struct((-F.col("similarity")).alias("unlike"), "n_lines", "paragraph", "notice", "license", "chance", "similarity")
    single = F.col("n_lines") == 1
    below = Window.partitionBy("row").orderBy(F.desc("paragraph")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    above = Window.partitionBy("row").orderBy("paragraph", "n_lines", "notice")
    end = F.col("paragraph") + F.col("n_lines")
    free = found.withColumn("next", F.min(F.when(single, F.col("paragraph"))).over(below)).filter(single | F.col("next").isNull() | (F.col("next") >= end))
    starts = F.col("paragraph") >= F.coalesce(F.max(end).over(above.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    stretches = free.withColumn("starts", starts.cast("int")).withColumn("stretch", F.sum("starts").over(above.rowsBetween(Window.unboundedPreceding, 0)))

    def take(taken, new):
        meets = F.exists(taken, lambda t: (t["paragraph"] < new["paragraph"] + new["n_lines"]) & (new["paragraph"] < t["paragraph"] + t["n_lines"]))
        return F.when(meets, taken).otherwise(F.concat(taken, F.array(new)))

    return (
        stretches.groupBy("row", "stretch").agg(F.first("key").alias("key"), F.sort_array(F.collect_list(order)).alias("runs"))
        .select("key", F.explode(F.aggregate("runs", F.filter("runs", lambda x: F.lit(False)), take)).alias("run")).select("key", "run.*")
    )


def license_notices(
    docs: DataFrame, text: str = "text", key: str = "doc_id", min_chance: float = 0.5, min_share: float = 0.6,
    templates=TEMPLATES, ordinary=FOREIGN + ORDINARY,
) -> DataFrame:
    """Licence notices in texts: (key, paragraph, notice, license, chance, similarity).

    A notice is a line, or several neighbouring ones over which it is wrapped;
    ``paragraph`` is its first line, numbered from 0.  Only lines with any of
    MARKS, and those around them, are scored.  The family is the most likely one;
    it must be at least ``min_chance`` likely, not unknown, and the notice must
    hold ``min_share`` of the features of one of its templates, and half of those
    that name the family.  ``ordinary`` texts, notices of other licences among
    them, teach what is unknown.  Null and empty
    texts have no notices; repeated rows are reported as often as they occur.
    """
    families, weights, bias, temperature = train(templates, ordinary)
    weight = F.create_map(*(x for f, w in weights.items() for x in (F.lit(f), F.array(*map(F.lit, w.tolist())))))
    own = own_terms(templates, ordinary)
    known = F.array(*(F.struct(F.lit(name).alias("family"), F.array(*map(F.lit, terms(t))).alias("terms"), F.array(*map(F.lit, own[t])).cast("array<string>").alias("own")) for name, f in templates.items() for t in f))
    found = F.filter(F.transform("terms", lambda f: F.try_element_at(weight, f)), lambda w: w.isNotNull())
    score = [(F.aggregate(F.transform("found", _at(k)), F.lit(float(bias[k])), lambda total, w: total + w)) / temperature for k in range(len(families))]
    best = F.array_max(F.array(*(F.struct(F.col("scores")[k].alias("score"), F.lit(name).alias("license")) for k, name in enumerate(families))))
    resembled = F.transform(
        F.filter(known, lambda t: t["family"] == F.col("best.license")),
        lambda t: F.when(2 * F.size(F.array_intersect(F.col("terms"), t["own"])) >= F.size(t["own"]), F.size(F.array_intersect(F.col("terms"), t["terms"])) / F.size(t["terms"])).otherwise(0.0),
    )
    longest = max(len(t.split()) for f in templates.values() for t in f)
    marked = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).filter(_marked(F.col("text")))
    scored = _once(_once(_once(_windows(marked, longest), "terms", term_array(F.col("words"))), "found", found), "scores", F.array(*score))
    scored = (
        scored
        .withColumn("best", best).filter(F.col("best.license") != UNKNOWN)
        .withColumn("chance", 1 / F.aggregate("scores", F.lit(0.0), lambda total, z: total + F.exp(z - F.col("best.score"))))
        .withColumn("similarity", F.array_max(resembled)).filter((F.col("chance") >= min_chance) & (F.col("similarity") >= min_share))
        .withColumn("license", F.col("best.license"))
    )
    return _apart(scored).select(F.col("key").alias(key), "paragraph", "notice", "license", "chance", "similarity")
