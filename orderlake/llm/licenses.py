"""Finds license texts and notices in documents.

A document's five-word shingles are looked up in those of all templates. What is
found is gathered in overlapping windows, each at least as long as the templates of
its size class. MinHash bands of the windows retrieve templates, and the share of a
template's shingles that a window holds decides.

A window that holds a template has, besides it, only shingles of other templates of the
class. At least a quarter of them are then the template's own, and 24 bands of one
hash each miss it with a probability under 0.1 percent, or never if nothing else is there.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.joins import broadcast_if_small

_BANDS = 24
_WORDS = 5

#: Common notices and permission texts, by SPDX identifier.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    # BSD licenses share this sentence; a longer match tells which one it is
    ("LicenseRef-BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                       "that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("EPL-1.0", "made available under the terms of the Eclipse Public License v1.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License v2.0"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
]


#: GNU licenses: name, version as written in notices, identifier.
_GNU = [
    ("General", "1", "GPL-1.0"), ("General", "2", "GPL-2.0"), ("General", "3", "GPL-3.0"), ("Affero General", "3", "AGPL-3.0"),
    ("Library General", "2", "LGPL-2.0"), ("Lesser General", "2", "LGPL-2.0"), ("Lesser General", "2.1", "LGPL-2.1"),
    ("Lesser General", "3", "LGPL-3.0"),
]
_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def notices() -> list[tuple[str, str]]:
    """``TEMPLATES`` and the notices of license families in each of their versions."""
    found = list(TEMPLATES)
    for name, version, license in _GNU:
        terms = f"under the terms of the GNU {name} Public License"
        found += [(license, text) for text in (
            f"Licensed under the GNU {name} Public License, version {version}.",
            f"{terms} as published by the Free Software Foundation, either version {version} of the License",
            f"{terms} as published by the Free Software Foundation, version {version} of the License",
            f"{terms} version {version} as published by the Free Software Foundation",
        )]
    for version in ("1.2", "1.3"):
        found.append((f"GFDL-{version}", f"under the terms of the GNU Free Documentation License, Version {version}"))
    for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        for short, name in _CREATIVE_COMMONS.items():
            names = {name, name.replace("ShareAlike", "Share Alike"), name.replace("NoDerivatives", "NoDerivs")}
            texts = [f"licensed under a Creative Commons {n} {version}" for n in sorted(names)]
            texts += [f"licensed under the Creative Commons {n} {version}" for n in sorted(names)]
            texts += [f"Licensed under CC {short} {version}.", f"creativecommons.org/licenses/{short.lower()}/{version}"]
            found += [(f"CC-{short}-{version}", text) for text in texts]
    return found


def templates(spark: SparkSession) -> DataFrame:
    """``license, text`` of all notices and of the full texts in the folder ``license_texts``."""
    files = sorted((Path(__file__).parent / "license_texts").glob("*.txt"))
    rows = notices() + [(f.stem, f.read_text(encoding="utf-8")) for f in files]
    return spark.createDataFrame(rows, "license string, text string")


def _shingles(df: DataFrame, text: str) -> DataFrame:
    """A row for each place in the text, with ``place`` and the hash ``shingle`` of the words from there on."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    df = df.withColumn("words", words).where(F.size("words") >= _WORDS)
    df = df.withColumn("place", F.explode(F.sequence(F.lit(0), F.size("words") - _WORDS)))
    return df.withColumn("shingle", F.xxhash64(*[F.get("words", F.col("place") + k) for k in range(_WORDS)])).drop("words", text)


def _bands() -> list[Column]:
    """The smallest of a set of shingles under each hash."""
    return [F.min(F.xxhash64("shingle", F.lit(k))).alias(f"band{k}") for k in range(_BANDS)]


def _banded(df: DataFrame) -> DataFrame:
    bands = F.array(*[F.struct(F.lit(k).alias("band"), F.col(f"band{k}").alias("low")) for k in range(_BANDS)])
    return df.withColumn("b", F.explode(bands)).withColumn("band", F.col("b.band")).withColumn("low", F.col("b.low")).drop(
        "b", *[f"band{k}" for k in range(_BANDS)]
    )


def scan(docs: DataFrame, known: DataFrame, key: str = "doc_id", text: str = "text", least: float = 0.8) -> DataFrame:
    """``key, license, containment, place``: the licenses of which a document holds ``least`` of a template's shingles.

    ``known`` has ``license`` and ``text``; a template needs five words or more. ``place`` is the first word of a
    shingle found, and ``containment`` the best of the license's templates. Case and
    punctuation do not count. Texts that are NULL or short have no rows, and rows with the same key are one document.
    """
    of = known.select("license", F.xxhash64("license", "text").alias("template"), F.col("text").alias("t"))
    sets = _shingles(of, "t").groupBy("license", "template").agg(F.collect_set("shingle").alias("shingles"), F.count(F.lit(1)).alias("n"), *_bands())
    # class c: up to 2^c places, some of which may have the same shingle
    sets = sets.withColumn("class", F.ceil(F.log2("n")).cast("int")).drop("n")
    vocabulary = sets.select("class", F.explode("shingles").alias("shingle")).distinct()

    found = _shingles(docs.select(F.col(key), F.col(text).alias("t")), "t").join(broadcast_if_small(vocabulary), "shingle")
    block = F.floor(F.col("place") / F.pow(F.lit(2.0), F.col("class"))).cast("long")
    windows = (
        found.withColumn("window", F.explode(F.array(block - 1, block)))
        .groupBy(key, "class", "window")
        .agg(F.collect_set("shingle").alias("held"), F.min("place").alias("place"), *_bands())
    )
    retrieved = (
        _banded(windows).join(broadcast_if_small(_banded(sets.drop("shingles"))), ["class", "band", "low"])
        .select(key, "window", "class", "held", "place", "license", "template").distinct()
    )
    share = F.size(F.array_intersect("held", "shingles")) / F.size("shingles")
    verified = retrieved.join(broadcast_if_small(sets.select("template", "shingles")), "template").withColumn("containment", share)
    # versions of a license share most shingles: a match is none of its own if another explains all it found, and
    # either explains more of the document or is found more completely
    match = F.struct("license", "containment", "place", F.array_intersect("held", "shingles").alias("own"))
    matches = verified.where(F.col("containment") >= least).groupBy(key).agg(F.collect_set(match).alias("all"))

    def is_best(m: Column) -> Column:
        def explains(b: Column) -> Column:
            better = (F.size(b.own) > F.size(m.own)) | (b.containment > m.containment)
            return better & (F.size(F.array_except(m.own, b.own)) == 0)

        return ~F.exists("all", explains)

    best = matches.select(key, F.explode(F.filter("all", is_best)).alias("m"))
    return best.groupBy(key, F.col("m.license").alias("license")).agg(
        F.max("m.containment").alias("containment"), F.min("m.place").alias("place")
    )
