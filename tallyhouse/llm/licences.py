"""Licences of files: notices found by TF-IDF similarity, and inherited down the folders.

Short licence notices are compared with stretches of a file's words about as
long as they are, by the cosine of their TF-IDF vectors; how rare the words
are is counted over all files. So what else stands in a notice's line does not
matter. A file without a notice of its own has the licence of the nearest
folder above it that holds a licence file. Everything is DataFrame operations:
only the notices' few words are looked for, and folders are joined, not files.
"""

from __future__ import annotations

import math
import re
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.components import checkpointed
from tallyhouse.llm.quality_rules import bind

SIMILARITY = 0.6
# Usual notices, by SPDX identifier.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, "
                "either version 3 of the License"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]
COMMON = frozenset("a and any are as be by for form in is it may not of or that the this to under use with without work you".split())
UNKNOWN = "unknown"
LICENCE_FILE = "(?i)^(licen[cs]e|copying|notice)([.-][a-z0-9.-]*)?$"
BREAKS = "[^\\p{L}\\p{N}]+"


def _terms(notice: str) -> list[str]:
    return [t for t in re.split(r"[\W_]+", notice.lower()) if t and t not in COMMON]


VOCABULARY = sorted({t for _, notice in NOTICES for t in _terms(notice)})


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), BREAKS), lambda t: (t != "") & ~t.isin(*COMMON))


def document_frequencies(files: DataFrame) -> DataFrame:
    """Per term the number of ``files`` that hold it; the empty term stands for all files."""
    held = F.array_distinct(_words(F.coalesce("text", F.lit(""))))
    return checkpointed(files.select(F.explode(F.concat(F.array(F.lit("")), held)).alias("term")).groupBy("term").agg(F.count("*").alias("files")))


def notice_vectors(counts: dict[str, int]) -> list[dict[str, float]]:
    """The TF-IDF vector of each notice, of length one, from the number of files per term."""
    found = []
    for _, notice in NOTICES:
        own = _terms(notice)
        vector = {t: (1 + math.log(own.count(t))) * (1 + math.log((1 + counts.get("", 0)) / (1 + counts.get(t, 0)))) for t in own}
        length = math.sqrt(sum(v * v for v in vector.values()))
        found.append({t: v / length for t, v in vector.items()})
    return found


def _needed(vector: dict[str, float], similarity: float) -> set[str]:
    """The rarest terms of a notice; the others alone cannot reach ``similarity``."""
    rest, needed = 1.0, set()
    for t, v in sorted(vector.items(), key=lambda x: -x[1]):
        if rest < similarity * similarity - 1e-9:
            break
        needed.add(t)
        rest -= v * v
    return needed


def stretches(text: Column, vectors: list[dict[str, float]], similarity: float) -> Column:
    """Array of structs (notice, words): what in ``text`` may be as near to a notice as ``similarity``; null if nothing.

    A notice is compared with as many words as it has itself, from each of its
    terms on, across line breaks, and with whole lines of no more words. A
    cosine is at most the length of the part of the notice that both share, so
    leaving out stretches below that loses none. Numbers tell versions apart,
    so a stretch must hold all those of the notice.
    """
    def near(lines: Column) -> Column:
        def of_words(words: Column) -> Column:
            found = []
            for k, ((_, notice), vector) in enumerate(zip(NOTICES, vectors, strict=True)):
                size, own = len(_terms(notice)), F.array(*map(F.lit, vector))
                squares = F.create_map(*(F.lit(x) for t, v in vector.items() for x in (t, v * v)))
                places = F.filter(F.transform(words, lambda t, i: F.when(t.isin(*vector), F.greatest(F.lit(0), F.least(i, F.size(words) - size)))),
                                  lambda i: i.isNotNull())
                parts = F.concat(F.filter(lines, lambda x: F.size(x) <= size),
                                 F.transform(F.array_distinct(places), lambda i: F.slice(words, i + 1, size)))
                shared = lambda x: F.aggregate(F.array_intersect(x, own), F.lit(0.0), lambda a, t: a + squares[t])
                numbers = [t for t in vector if t.isdigit()]
                same_version = lambda x: reduce(and_, (F.array_contains(x, t) for t in numbers), F.lit(True))
                found.append(F.transform(F.filter(parts, lambda x: same_version(x) & (shared(x) >= similarity * similarity - 1e-9)),
                                         lambda x: F.struct(F.lit(k).alias("notice"), x.alias("words"))))
            return F.array_distinct(F.flatten(F.array(*found)))
        return bind(F.flatten(lines), of_words)

    lower = F.lower(text)
    holds = [lower.contains(t) for t in sorted(set().union(*(_needed(v, similarity) for v in vectors)))]
    parts = F.when(reduce(or_, holds), bind(F.transform(F.split(text, "\n"), _words), near))
    return F.when(F.size(parts) > 0, parts)


def best_notices(files: DataFrame, similarity: float) -> DataFrame:
    """``files`` with ``_found``: struct (score, licence) of the notice nearest to a stretch of the text, null below ``similarity``."""
    frequencies = document_frequencies(files)
    counts = {r.term: r.files for r in frequencies.filter(F.col("term").isin("", *VOCABULARY)).collect()}
    vectors = notice_vectors(counts)
    # Searching costs far more than reading, so it is done once, and what was found is joined back by the text.
    digest = F.md5(F.col("text").cast("binary"))
    near = checkpointed(files.select(digest.alias("_text"), stretches(F.col("text"), vectors, similarity).alias("_near"))
                        .filter("_near is not null").dropDuplicates(["_text"]))
    texts = near.select("_near").distinct()
    parts = texts.select(F.explode("_near").alias("part")).distinct()
    values = F.create_map(*(F.lit(x) for k, vector in enumerate(vectors) for t, v in vector.items() for x in (f"{k} {t}", v)))
    often = F.size(F.filter("part.words", lambda t: t == F.col("term")))
    weight = (1 + F.log(often)) * (1 + F.log((1 + counts.get("", 0)) / (1 + F.col("files"))))
    scores = (parts.select("part", F.explode(F.array_distinct("part.words")).alias("term")).join(frequencies, "term")
              .select("part", weight.alias("w"), F.coalesce(F.try_element_at(values, F.concat_ws(" ", "part.notice", "term")), F.lit(0.0)).alias("v"))
              .groupBy("part").agg((F.sum(F.col("w") * F.col("v")) / F.sqrt(F.sum(F.col("w") * F.col("w")))).alias("score"))
              .filter(F.col("score") >= similarity))
    licence = F.array(*(F.lit(name) for name, _ in NOTICES))[F.col("part.notice")]
    found = (texts.select("_near", F.explode("_near").alias("part")).join(scores, "part")
             .groupBy("_near").agg(F.max(F.struct("score", licence.alias("licence"))).alias("_found")))
    of_text = checkpointed(near.join(found, "_near").select("_text", "_found"))
    return files.withColumn("_text", digest).join(of_text, "_text", "left").drop("_text")


def folder_of(path: Column) -> Column:
    """The folder a path lies in, without its final slash; empty at the top."""
    return F.regexp_replace(path, "/?[^/]*$", "")


def scan(files: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Per row of ``files`` (path, text) its ``licence``, ``score`` and ``origin``: own, inherited or none.

    Other columns stay, but those three are replaced. ``origin_folder`` names
    the folder whose licence file a file inherits from. A null text has no
    notice; a null path inherits nothing. If a folder has several licence
    files, the one nearest to its notice counts, ties by name. If none of them
    is recognised, the files below have the licence ``unknown`` with score 0,
    whatever folders further up hold. Texts may have any length; repeated rows
    each get their result.
    """
    found = F.col("_found")
    own = best_notices(files.drop("licence", "score", "origin", "origin_folder"), similarity).withColumn("_folder", folder_of(F.col("path")))
    folders = checkpointed(own.groupBy("_folder").agg(F.max(F.when(
        F.regexp_extract("path", "[^/]*$", 0).rlike(LICENCE_FILE),
        F.coalesce(found, F.struct(F.lit(0.0).alias("score"), F.lit(UNKNOWN).alias("licence"))))).alias("held")).filter("_folder is not null"))
    parts = F.split("_folder", "/")
    above = folders.select("_folder", F.explode(F.transform(
        F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))).alias("above")).distinct()
    licensed = folders.filter("held is not null").select(F.col("_folder").alias("above"), "held")
    nearest = (above.join(licensed, "above").groupBy("_folder")
               .agg(F.max(F.struct(F.length("above").alias("depth"), "above", "held")).alias("_near")))
    near = F.col("_near")
    joined = own.join(nearest, "_folder", "left")
    return joined.withColumns({
        "licence": F.coalesce(found["licence"], near["held"]["licence"]), "score": F.coalesce(found["score"], near["held"]["score"]),
        "origin": F.when(found.isNotNull(), "own").when(near.isNotNull(), "inherited").otherwise("none"),
        "origin_folder": F.when(found.isNull(), near["above"])}).drop("_found", "_folder", "_near")
