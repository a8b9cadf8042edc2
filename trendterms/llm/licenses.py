"""License notices in documents, found with MinHash over overlapping text windows.

Windows are about twice as long as the notices they are to find, so each
notice lies whole in one of them.  A band is one MinHash value; with the
number of bands used here a window that holds a notice shares a band with it
with a probability of at least 99%.  A shared band only proposes the notice:
it counts when the window has at least 80% of the notice's runs of five words,
and no notice that fits better has all of these too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendterms.llm.frames import id_and_text, read_table

SHINGLE_WORDS = 5
BANDS = 64

#: Name and text of the notices that are looked for.
NOTICES = [
    ("AGPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
             "General Public License as published by the Free Software Foundation"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("BSD", "Released under the BSD License"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0"),
    ("CC-BY-NC-ND-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 "
                        "International License"),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0"),
    ("CC-BY-NC-SA-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 "
                        "International License"),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0"),
    ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights "
                "to this work"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                "License 2.0"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("LGPL", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
             "General Public License as published by the Free Software Foundation"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
]


def _words(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _shingles(words: Column) -> Column:
    """Hashes of the distinct runs of five words; the whole text if it is shorter."""
    last = F.greatest(F.size(words) - SHINGLE_WORDS, F.lit(0))
    return F.array_distinct(F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(
        F.array_join(F.slice(words, i + 1, SHINGLE_WORDS), " "))))


def _bands(shingles: Column) -> Column:
    """The smallest hash of the shingles under each of the hash functions."""
    return F.transform(F.sequence(F.lit(1), F.lit(BANDS)), lambda band: F.xxhash64(
        band, F.array_min(F.transform(shingles, lambda s: F.xxhash64(s, band)))))


def notice_table(spark: SparkSession, notices: list[tuple[str, str]]) -> DataFrame:
    """``license, notice, span`` with the notice's shingles; ``span`` is the power of two above its words."""
    rows = spark.createDataFrame(notices, "license string, notice string")
    words = rows.withColumn("words", _words(F.col("notice")))
    return words.select("license", "notice", _shingles(F.col("words")).alias("notice_shingles"),
                        F.pow(2, F.ceil(F.log2(F.size("words")))).cast("int").alias("span"))


def _needed_words(notices: list[tuple[str, str]], containment: float) -> str:
    """A pattern for texts that can hold a notice.

    For each notice it takes its longest words until so many shingles have one
    of them that a text with none of these words lacks too much.
    """
    chosen = set()
    for _, notice in notices:
        words = "".join(c if c.isalnum() else " " for c in notice.lower()).split()
        runs = [words[i:i + SHINGLE_WORDS] for i in range(max(1, len(words) - SHINGLE_WORDS + 1))]
        own: set[str] = set()
        for word in sorted(set(words), key=lambda w: (-len(w), w)):
            if sum(not own & set(run) for run in runs) / len(runs) < containment:
                break
            own.add(word)
        chosen |= own
    return "(?iu)" + "|".join(sorted(chosen))


def find_licenses(docs: DataFrame, notices: list[tuple[str, str]] | None = None, containment: float = 0.8,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, license, notice, containment`` for each notice that a document holds.

    ``containment`` is the largest share of the notice's shingles in one window
    of the text.  Where notices are alike, such as those of two versions, only the
    ones that fit best count.  Texts that are null, empty or hold no notice give no row; rows
    that repeat an id count as one document.
    """
    notices = notices or NOTICES
    known = notice_table(docs.sparkSession, notices)
    spans = sorted({r["span"] for r in known.select("span").distinct().collect()})
    texts = id_and_text(docs, id_column, text_column).where(F.col("text").rlike(_needed_words(notices, containment)))
    words = texts.select("id", _words(F.col("text")).alias("words")).where(F.size("words") > 0)
    windows = (words.select("id", "words", F.explode(F.array(*map(F.lit, spans))).alias("span"))
               .select("id", "words", "span", F.explode(F.sequence(F.lit(1), F.size("words"), F.col("span"))).alias("at"))
               .select("id", "span", F.slice("words", F.col("at"), 2 * F.col("span")).alias("window")))
    hashed = windows.select("id", "span", _shingles(F.col("window")).alias("shingles"))
    proposed = hashed.select("id", "span", "shingles", F.explode(_bands(F.col("shingles"))).alias("band"))
    templates = known.select("license", "notice", "notice_shingles", "span",
                             F.explode(_bands(F.col("notice_shingles"))).alias("band"))
    # the notices are a list that the caller holds in memory, so their bands are small
    fits = (proposed.join(F.broadcast(templates), ["span", "band"])
            .withColumn("found", F.array_intersect("shingles", "notice_shingles"))
            .withColumn("containment", F.size("found") / F.size("notice_shingles")).where(F.col("containment") >= containment)
            .groupBy("id", "license", "notice").agg(F.max(F.struct("containment", "found")).alias("best"))
            .groupBy("id").agg(F.collect_list(F.struct("license", "notice", "best.containment", "best.found")).alias("fits")))

    def beaten(one: Column) -> Column:
        return F.exists("fits", lambda other: (other["containment"] > one["containment"])
                        & (F.size(F.array_except(one["found"], other["found"])) == 0))

    return (fits.select("id", F.explode(F.filter("fits", lambda one: ~beaten(one))).alias("f"))
            .select(F.col("id").alias("doc_id"), "f.license", "f.notice", "f.containment"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in the whole ``documents`` table."""
    return find_licenses(read_table(spark, folder, "documents"))
