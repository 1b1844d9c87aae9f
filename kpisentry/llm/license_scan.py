"""Find license notices in documents.

Documents are read in overlapping windows of eight words. The pairs of
neighbouring words in a window get a MinHash signature whose bands retrieve
license templates; a retrieved template is verified by the share of its own
word pairs that really stand around the window. Licenses of one family differ
in a word or two, so their templates mark the name and version in braces; marked
words must stand there exactly, and the first of them retrieve the template.

Windows start at every fourth word, so any five words lie in one window whole.
There they make at least 4 of 7 pairs, and each of the 12 bands (of one hash
each) agrees with a probability of at least 4/7: a notice is missed with a
probability of 4 in 100,000 at most, longer ones far less often.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW_PAIRS = 7
STRIDE = 4
NAME_PAIRS = 4
BANDS = 12
CONTAINMENT = 0.85


def _gnu(name: str, version: str, older: str | None = None) -> tuple[str, ...]:
    """Wordings for a GNU license; ``older`` is a version that texts offer beside this one."""
    terms = f"under the terms of the {{GNU {name} License as published}} by the Free Software"
    wordings = (
        f"licensed under the {{GNU {name} License, version {version}}}",
        f"{terms} Foundation, {{either version {version}}} of the License",
        f"{terms} {{Foundation, version {version}}} of the License",
    )
    if older is None:
        return wordings
    return (
        *wordings,
        f"{terms} Foundation, either version {older} {{or version {version}}} of the License",
        f"{terms} Foundation, either version {older} of the License, or at your {{option version {version}}}",
    )


def _creative_commons(code: str, name: str) -> tuple[str, ...]:
    return (
        f"Licensed under CC {code} 4.0",
        f"licensed under a {{Creative Commons {name} 4.0}} International License",
    )


# License identifiers and wordings by which texts declare them.
TEMPLATES: Mapping[str, Sequence[str]] = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0",),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    "CC-BY-4.0": _creative_commons("BY", "Attribution"),
    "CC-BY-NC-4.0": _creative_commons("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-ND-4.0": _creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    "CC-BY-NC-SA-4.0": _creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "CC-BY-ND-4.0": _creative_commons("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-SA-4.0": _creative_commons("BY-SA", "Attribution-ShareAlike"),
    "AGPL-3.0": _gnu("Affero General Public", "3"),
    "GPL-2.0": _gnu("General Public", "2"),
    "GPL-3.0": _gnu("General Public", "3", older="2"),
    "LGPL-2.1": _gnu("Lesser General Public", "2.1"),
    "LGPL-3.0": _gnu("Lesser General Public", "3", older="2.1"),
    "MIT": (
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
    ),
    "MPL-2.0": ("subject to the terms of the Mozilla Public License, v. 2.0",),
    "Unlicense": ("This is free and unencumbered software released into the public domain",),
}


def _words(text: Column) -> Column:
    """Runs of ASCII letters and digits, in lower case."""
    return F.split(F.lower(text), "[^a-z0-9]+")


def _pairs(words: Column) -> Column:
    """Hashes of all pairs of neighbouring words."""
    count = F.greatest(F.size(words) - 1, F.lit(0))
    return F.slice(F.zip_with(words, F.slice(words, 2, count), lambda a, b: F.xxhash64(a, b)), 1, count)


def _windows(pairs: Column, width: Column) -> Column:
    last = F.greatest(F.size(pairs) - width + 1, F.lit(1))
    return F.transform(F.sequence(F.lit(1), last), lambda at: F.slice(pairs, at, width))


def _stands_in(run: Column, pairs: Column) -> Column:
    return F.exists(F.sequence(F.lit(1), F.greatest(F.size(pairs), F.lit(1))), lambda at: F.slice(pairs, at, F.size(run)) == run)


def _bands(window: Column, masks: Column) -> Column:
    """For each mask the smallest hash of the window after flipping the mask's bits."""
    return F.transform(masks, lambda m: F.array_min(F.transform(window, lambda x: x.bitwiseXOR(m))))


def find_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    id_column: str = "doc_id",
    text_column: str = "text",
    containment: float = CONTAINMENT,
) -> DataFrame:
    """One row per document and license found: ``id``, ``license``, ``share`` and ``word``.

    ``share`` is the largest part of a template's word pairs found in one
    place, at least ``containment``, where all words that the template has in
    braces stand as they are; ``word`` is where the first such place
    starts, to within a window. Texts that are null, empty or of one word have
    no notice; rows that repeat an id are reported together.
    """
    spark = docs.sparkSession
    masks = F.array(*[F.xxhash64(F.lit(i)) for i in range(BANDS)])
    wordings = [
        F.struct(
            F.lit(license_).alias("license"),
            F.lit(re.sub("[{}]", "", text)).alias("template"),
            F.array(*map(F.lit, re.findall("{(.*?)}", text))).cast("array<string>").alias("names"),
        )
        for license_, own in templates.items()
        for text in own
    ]
    listed = spark.range(1).select(F.inline(F.array(*wordings)))
    listed = listed.select(
        "license",
        _pairs(_words(F.col("template"))).alias("own"),
        F.transform("names", lambda name: _pairs(_words(name))).alias("names"),
    )
    named = F.size("names") > 0
    listed = listed.withColumn("sought", F.when(named, F.get("names", F.lit(0))).otherwise(F.col("own")))
    width = F.when(named, NAME_PAIRS).otherwise(WINDOW_PAIRS)
    keys = listed.select("license", "own", "names", F.explode(_windows(F.col("sought"), width)).alias("window"))
    keys = keys.select("license", "own", "names", F.explode(_bands(F.col("window"), masks)).alias("band")).distinct()
    # Templates are an argument, so the tables of their pairs and bands are as small as they are.
    known = [r.pair for r in listed.select(F.explode("sought").alias("pair")).distinct().collect()]
    known_bands = [r.band for r in keys.select("band").distinct().collect()]

    texts = docs.select(F.col(id_column).cast("long").alias("id"), _words(F.coalesce(text_column, F.lit(""))).alias("words"))
    # No filters here: below these projections they would split every text once more.
    texts = texts.select("id", _pairs(F.col("words")).alias("pairs"))
    # A band can agree only on a pair that some template has: windows without one need no signature.
    shared = F.array_compact(F.transform("pairs", lambda x, i: F.when(x.isin(known), i)))
    texts = texts.withColumn("shared", shared)
    # The pair at i stands in the window that starts at the last stride up to i, and mostly in the one before.
    first = F.transform("shared", lambda i: F.floor(i / STRIDE).cast("int"))
    near = F.array_distinct(F.concat(first, F.transform(first, lambda w: F.greatest(w - 1, F.lit(0)))))
    hit = lambda at: F.exists(
        _bands(F.slice("pairs", at * STRIDE + 1, WINDOW_PAIRS), masks), lambda band: band.isin(known_bands)
    )
    places = texts.select("id", "pairs", F.explode(F.filter(near, hit)).alias("place"))
    at = F.col("place") * STRIDE + 1
    found = places.select("id", "pairs", at.alias("at"), F.explode(F.array_distinct(_bands(F.slice("pairs", at, WINDOW_PAIRS), masks))).alias("band"))
    found = found.join(F.broadcast(keys), "band")
    before = F.least(F.col("at") - 1, F.size("own"))
    around = F.slice("pairs", F.col("at") - before, before + WINDOW_PAIRS + F.size("own"))
    share = F.size(F.array_intersect("own", around)) / F.size(F.array_distinct("own"))
    return (
        found.filter((share >= containment) & F.forall("names", lambda name: _stands_in(name, around)))
        .select("id", "license", share.alias("share"), (F.col("at") - 1).alias("word"))
        .groupBy("id", "license")
        .agg(F.max("share").alias("share"), F.min("word").alias("word"))
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The license notices in all documents."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return find_licenses(docs).withColumnRenamed("id", "doc_id")
