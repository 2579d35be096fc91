"""Find license notices anywhere in long texts.

Overlapping windows of a text are compared with license templates: MinHash bands
retrieve the templates that a window may hold, and the share of a template's
five-word shingles in the window decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.decontamination import normalised_words
from tiffin.llm.frames import checkpointed

SHINGLE_WORDS = 5
CONTAINED = 0.8
# One MinHash row in each band. A window is up to three times as long as the template,
# so one that holds 0.8 of its shingles has a Jaccard similarity of 0.8 / 3.2 or more
# if the template has many shingles, and about 1 / 11 if it has one. With 128 bands the
# chance to miss it is then below 1e-15, and 5e-6.
BANDS = 128
# Template shingles, of 12 bytes each, up to which they are sent to every executor.
BROADCAST_SHINGLES = 1 << 21

# Standard notices by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "MIT (full)": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
                  "and associated documentation files, to deal in the Software without restriction",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted "
           "provided that the following conditions are met",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "GPL (full)": "This program is free software: you can redistribute it and/or modify it under the terms of "
                  "the GNU General Public License as published by the Free Software Foundation",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "Unlicense": "This is free and unencumbered software released into the public domain",
}


def notice_templates(spark: SparkSession) -> DataFrame:
    """The standard notices as (license, text)."""
    return spark.createDataFrame(list(NOTICES.items()), "license string, text string")


def _shingles(words: Column) -> Column:
    """Hashes of all five-word shingles of an array of at least five words."""
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.size(words) - SHINGLE_WORDS + 1),
                                        lambda i: F.xxhash64(F.slice(words, i, SHINGLE_WORDS))))


def _bands(shingles: Column) -> Column:
    """For each band its number and the least of the shingles' hashes by its seed."""
    return F.transform(F.sequence(F.lit(1), F.lit(BANDS)), lambda seed: F.struct(
        seed.alias("band"), F.array_min(F.transform(shingles, lambda s: F.xxhash64(seed, s))).alias("least")))


def find_licenses(docs: DataFrame, templates: DataFrame, contained: float = CONTAINED) -> DataFrame:
    """(doc_id, text_hash, license, containment, begin) for each license whose notice
    a document holds: the largest share of the template's shingles in one window,
    and the first word of the first such window.

    ``templates`` has license and text; texts under five words cannot be told
    apart from chance and are refused. Letters are compared in lower case and
    punctuation is ignored. Null, empty and short documents hold no notice. Rows
    equal in doc_id and text count as one document.
    """
    known = templates.select("license", normalised_words(F.col("text")).alias("words"))
    sizes = [n for (n,) in known.select(F.size("words")).distinct().collect()]
    if min(sizes, default=SHINGLE_WORDS) < SHINGLE_WORDS:
        raise ValueError(f"a template must have {SHINGLE_WORDS} words or more")
    known = checkpointed(known.select("license", F.size("words").alias("length"), _shingles(F.col("words")).alias("template")))

    # A window can share a MinHash value with a template only if it holds one of its
    # shingles, so windows are cut around these alone.
    places = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), normalised_words(F.col("text")).alias("words"))
    places = places.select("doc_id", "text_hash", "words", F.posexplode("words").alias("at", "word")) \
        .withColumn("shingle", F.xxhash64(F.slice("words", F.col("at") + 1, SHINGLE_WORDS)))
    marks = known.select("length", F.explode("template").alias("shingle")).distinct()
    marks = F.broadcast(marks) if marks.count() <= BROADCAST_SHINGLES else marks.hint("merge")
    # A window starts at the last multiple of the template's length that is at least one
    # length before the shingle; three lengths on, any notice with the shingle has ended.
    begin = F.greatest(F.floor(F.col("at") / F.col("length")) - 1, F.lit(0)) * F.col("length")
    windows = places.join(marks, "shingle").withColumn("begin", begin.cast("int")) \
        .select("doc_id", "text_hash", "length", "begin", F.slice("words", F.col("begin") + 1, 3 * F.col("length")).alias("window"))
    windows = checkpointed(windows.where(F.size("window") >= SHINGLE_WORDS).distinct()) \
        .withColumn("shingles", _shingles(F.col("window"))).drop("window")

    signed = known.select("license", "length", "template", F.inline(_bands(F.col("template"))))
    candidates = windows.select("*", F.inline(_bands(F.col("shingles")))).join(signed, ["length", "band", "least"]) \
        .select("doc_id", "text_hash", "license", "begin", "template", "shingles").distinct()
    share = F.size(F.array_intersect("template", "shingles")) / F.size("template")
    return candidates.select("doc_id", "text_hash", "license", "begin", share.alias("containment")) \
        .where(F.col("containment") >= contained).groupBy("doc_id", "text_hash", "license") \
        .agg(F.max("containment").alias("containment"), F.min("begin").alias("begin"))
