"""Finding licence notices in texts by MinHash bands over overlapping windows.

A notice is a template of ``n`` shingles of five words. Texts are seen through
windows of ``2 n`` shingles that start every ``n``, so that each run of ``n`` lies
within one. A window retrieves a template if their MinHash values agree in at
least one of ``bands`` bands of one hash. A window with 80 percent of a notice has
a similarity of over 0.36 to it; ``bands_for`` gives the bands that keep the
chance of missing such a window below ``MISS``. A retrieved window counts if it
holds at least ``CONTAINED`` of the template's shingles, among them all with a
version number or another word that tells licences apart.

A band can only agree where the window holds the template's own minimum shingle,
so windows are built around those shingles and nowhere else; the result is the
same as for all windows. Words are compared in lower case without punctuation.
Null texts, and texts and templates of under five words, have no shingles and
match nothing.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.text import let, positions

SHINGLE = 5
CONTAINED = 0.8
MISS = 1e-6

# Words that tell licences and their versions apart; what surrounds them must match exactly.
TELLING = r"^(gnu|general|.*[0-9].*)$"

_GNU = ("This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public "
        "License as published by the Free Software Foundation")
_LATER = ", either version {} of the License, or (at your option) any later version"

# Licence notices as their publishers word them.
NOTICES = {
    "MIT": "Released under the MIT License.",
    "MIT-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                "associated documentation files (the \"Software\"), to deal in the Software without restriction",
    "Apache-2.0": "the Apache License, Version 2.0",
    "Apache-2.0-text": "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    "GPL-3.0": "the GNU General Public License, version 3",
    "GPL-text": _GNU.format("program", ""),
    "GPL-2.0-text": _GNU.format("program", "") + _LATER.format("2"),
    "GPL-3.0-text": _GNU.format("program", "") + _LATER.format("3"),
    "LGPL-2.1-text": _GNU.format("library", "Lesser ") + _LATER.format("2.1"),
    "LGPL-3.0-text": _GNU.format("library", "Lesser ") + _LATER.format("3"),
    "AGPL-3.0-text": _GNU.format("program", "Affero ") + _LATER.format("3"),
    "MPL-2.0-text": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
                    "MPL was not distributed with this file, You can obtain one at",
    "EPL-text": "This program and the accompanying materials are made available under the terms of the Eclipse Public License",
    "ISC-text": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
                "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "CC-BY-NC-4.0": "under CC BY-NC 4.0",
    "BSD-text": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                "provided that the following conditions are met",
}


def _short_wordings() -> list[tuple[str, str]]:
    """Usual one-line wordings besides those in ``NOTICES``: licence and text."""
    out = [(name, f"{start} the {name} License") for name in ("MIT", "ISC") for start in (
        "Released under", "Licensed under", "Distributed under", "Available under", "Published under", "Provided under", "terms of")]
    for short, name, versions in (
            ("GPL", "GNU General Public License", ("2.0", "3.0")), ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")),
            ("AGPL", "GNU Affero General Public License", ("3.0",)), ("Apache", "Apache License", ("1.1", "2.0")),
            ("MPL", "Mozilla Public License", ("1.1", "2.0")), ("EPL", "Eclipse Public License", ("1.0", "2.0"))):
        for version in versions:
            said = version.removesuffix(".0") if "GNU" in name else version
            out += [(f"{short}-{version}", f"the {name}{mark}{said}") for mark in (" version ", " v", " v. ", " ")]
    for count in "23":
        out += [(f"BSD-{count}-Clause", text) for text in (f"the BSD {count}-Clause License", f"the {count}-Clause BSD License")]
    for short, name in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-SA", "Attribution-Share Alike"),
                        ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
                        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")):
        for version in ("2.0", "2.5", "3.0", "4.0"):
            out += [(f"CC-{short}-{version}", f"Creative Commons {name} {version}"), (f"CC-{short}-{version}", f"under CC {short} {version}")]
    return out


def bands_for(similarity: float, miss: float = MISS) -> int:
    """The number of one-hash bands that miss a window of this similarity with at most the given probability."""
    return math.ceil(math.log(miss) / math.log(1 - similarity))


BANDS = bands_for(CONTAINED / (2 + 1 - CONTAINED))


def plain_words(text: Column) -> Column:
    """Lower-case words without punctuation."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingles(text: Column) -> Column:
    """Hashes of every five words in a row."""
    return let(plain_words(text), lambda found: F.transform(positions(F.size(found) - (SHINGLE - 1)), lambda i: F.xxhash64(*(F.get(found, i + j) for j in range(SHINGLE)))))


def telling_shingles(text: Column) -> Column:
    """The hashes of the shingles that hold a word of ``TELLING``."""
    telling = lambda found, i: F.exists(F.slice(found, i + 1, SHINGLE), lambda w: w.rlike(TELLING))
    return F.filter(let(plain_words(text), lambda found: F.transform(positions(F.size(found) - (SHINGLE - 1)), lambda i: F.when(
        telling(found, i), F.xxhash64(*(F.get(found, i + j) for j in range(SHINGLE)))))), lambda h: h.isNotNull())


def _lowest(values: Column, band: Column) -> Column:
    """The hash that comes first in the order of a band."""
    return F.array_min(F.transform(values, lambda x: F.struct(F.xxhash64(x, band).alias("rank"), x.alias("shingle"))))["shingle"]


def notices(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(sorted({*NOTICES.items(), *_short_wordings()}), "license string, text string")


def find_licenses(docs: DataFrame, templates: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``license``, ``first_word`` (number in the text), ``n_words`` and ``contained`` for each notice found.

    ``templates`` (license, text) is a list of notices, small enough for every task.
    """
    known = (templates.select("license", shingles(F.col("text")).alias("_hashes"), telling_shingles(F.col("text")).alias("telling")).where(F.size("_hashes") > 0)
             .select("license", F.array_distinct("_hashes").alias("own"), F.size("_hashes").alias("n"), "telling")
             .withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(BANDS))))
             .withColumn("lowest", _lowest(F.col("own"), F.col("band")))
             .groupBy("license", "own", "n", "telling", "lowest").agg(F.collect_list("band").alias("bands")))
    rows = known.select("lowest", "n").collect()
    marks, reach = sorted({r.lowest for r in rows}), 2 * max((r.n for r in rows), default=1)

    def around_marks(hashes: Column) -> Column:
        """The surroundings of every shingle that is some template's lowest."""
        hits = F.filter(F.transform(hashes, lambda h, i: F.when(h.isin(marks), i)), lambda i: i.isNotNull())
        return F.transform(hits, lambda i: F.struct(
            i.alias("at"), F.get(hashes, i).alias("lowest"), F.greatest(i - reach, F.lit(0)).alias("from"),
            F.slice(hashes, F.greatest(i - reach, F.lit(0)) + 1, 2 * reach + 1).alias("around")))

    near = (docs.select(key, F.explode_outer(let(shingles(F.col(text)), around_marks)).alias("hit"))
            .where(F.col("hit").isNotNull()).select(key, "hit.*"))
    start = (F.floor(F.col("at") / F.col("n")) - F.col("back")) * F.col("n")
    windows = (near.join(F.broadcast(known), "lowest").withColumn("back", F.explode(F.array(F.lit(0), F.lit(1))))
               .withColumn("start", start.cast("int")).where("start >= 0")
               .withColumn("window", F.slice("around", F.greatest(F.col("start") - F.col("from") + 1, F.lit(1)), 2 * F.col("n"))))
    agreed = windows.where(F.exists("bands", lambda b: _lowest(F.col("window"), b) == F.col("lowest")))
    held = F.array_intersect("own", "window")  # in the template's order
    return (agreed.withColumns({
        "contained": F.size(held) / F.size("own"),
        # Where the template would start, from the first shingle that both have.
        "first_word": (F.col("start") + F.array_position("window", held[0]) - F.array_position("own", held[0])).cast("int")})
        .where((F.col("contained") >= CONTAINED) & (F.size(F.array_except("telling", "window")) == 0))
        .groupBy(key, "license", "first_word").agg(F.max("contained").alias("contained"), (F.max("n") + (SHINGLE - 1)).alias("n_words"))
        .select(key, "license", "first_word", "n_words", "contained"))
