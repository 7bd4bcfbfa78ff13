"""License notices in documents: MinHash bands retrieve templates, shingle containment confirms them.

Words of a text become hashes of five-word shingles, and every two neighbouring
shingles are a window. A window's MinHash coordinate is its shingle hash
nearest to a constant, and each coordinate is a band of its own. Notices can
be as short as one shingle; such a notice stands in two windows and is half of
each, so ``BANDS`` coordinates miss it once in 2 ** (2 * BANDS) times. Longer
ones have more windows. All of it is Spark expressions, evaluated where the
documents are read; only windows that meet a template go any further.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
BANDS = 8
#: Constants that the bands' coordinates are nearest to: multiples of the golden ratio's 64-bit fraction.
NEAREST = [(k * 0x9E3779B97F4A7C15 + (1 << 63)) % (1 << 64) - (1 << 63) for k in range(1, BANDS + 1)]

#: Whole notices of common licenses.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "MIT-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "CC0-1.0": "has waived all copyright and related or neighboring rights to",
    "Unlicense": "This is free and unencumbered software released into the public domain",
}

#: Names that follow words like "licensed under the".
NAMES = {
    "MIT": ["MIT License", "MIT Licence", "Expat License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0 License", "Apache-2.0 License", "Apache Software License 2.0"],
    "BSD": ["BSD License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "ISC": ["ISC License"],
    "CC0-1.0": ["CC0 1.0", "CC0 License", "Creative Commons CC0", "Creative Commons Zero"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "Mozilla Public License v2.0", "MPL 2.0"],
    "EPL-2.0": ["Eclipse Public License, Version 2.0", "Eclipse Public License 2.0", "Eclipse Public License v2.0", "EPL 2.0"],
}
GNU = [("GPL", "", ("2", "3")), ("LGPL", "Lesser ", ("2.1", "3")), ("AGPL", "Affero ", ("3",))]
for _short, _kind, _versions in GNU:
    for _v in _versions:
        _full = f"GNU {_kind}General Public License"
        NAMES[f"{_short}-{_v if '.' in _v else _v + '.0'}"] = [
            *[f"{name}{v}" for name in (f"{_full} ", f"GNU {_short} ", f"{_short} ") for v in (f"version {_v}", f"v{_v}", f"v. {_v}", _v)],
            f"GNU {_short}v{_v}", f"{_short}v{_v} license", f"version {_v} of the {_full}"]
for _code, _titles in {
    "BY": ["Attribution"],
    "BY-SA": ["Attribution-ShareAlike", "Attribution-Share Alike"],
    "BY-ND": ["Attribution-NoDerivatives", "Attribution-NoDerivs"],
    "BY-NC": ["Attribution-NonCommercial", "Attribution-Non-Commercial"],
    "BY-NC-SA": ["Attribution-NonCommercial-ShareAlike", "Attribution-Non-Commercial-Share Alike"],
    "BY-NC-ND": ["Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs"],
}.items():
    for _v in ("2.0", "2.5", "3.0", "4.0"):
        NAMES[f"CC-{_code}-{_v}"] = [f"CC {_code} {_v}", *[f"Creative Commons {title} {_v}" for title in _titles]]


def _count_words(text: str) -> int:
    return len(re.findall(r"[^\W_]+", text))


def _statements(name: str) -> Iterator[str]:
    """Usual wordings that put a text under the license ``name``, each of ``SHINGLE_WORDS`` words or more."""
    article = "an" if name.startswith(("A", "E", "I", "L", "M")) else "a"
    for lead in ("under the", f"under {article}", "under", "terms of the"):
        short = _count_words(f"{lead} {name}") < SHINGLE_WORDS
        for verb in ("licensed ", "released ", "distributed ", "available ", "published ", "provided ", "is ", "are ") if short else ("",):
            if _count_words(f"{verb}{lead} {name}") >= SHINGLE_WORDS:
                yield f"{verb}{lead} {name}"


#: The usual notice in source files. Its first words make sure that too little is left of it around another GNU license's name.
GNU_FILES = [(f"{short}-{v if '.' in v else v + '.0'}", f"terms of the GNU {kind}General Public License as published by the Free Software Foundation, {either}version {v}")
             for short, kind, versions in GNU for v in versions for either in ("", "either ")]

#: Identifiers in source files, where they have the words that a shingle needs.
IDENTIFIERS = [(license, f"SPDX-License-Identifier: {license}") for license in NAMES if _count_words(license) > 1]

#: Words before a notice that turn it into its opposite.
DENIALS = ["not", "never", "without", "t"]

#: Every known wording with the license that it states.
NOTICES = [*TEMPLATES.items(), *GNU_FILES, *IDENTIFIERS, *((license, notice) for license, names in NAMES.items() for name in names for notice in _statements(name))]


def _words(text: str) -> Column:
    """Letters and digits between other characters, in small letters."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _shingles(words: str) -> Column:
    """Hashes of every five consecutive words of a short array."""
    return F.transform(F.sequence(F.lit(1), F.size(words) - SHINGLE_WORDS + 1), lambda i: F.xxhash64(F.slice(words, i, SHINGLE_WORDS)))


def _numbers(words: str, shingles: str) -> Column:
    """Of a notice's shingles, those that end with a number, as versions do."""
    numeric = lambda i: F.coalesce(F.get(words, i).rlike("[0-9]"), F.lit(False))
    ends = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: numeric(i) & ~numeric(i + 1))
    return F.transform(ends, lambda i: F.get(shingles, F.greatest(i - SHINGLE_WORDS + 1, F.lit(0))))


def text_windows(texts: DataFrame) -> DataFrame:
    """Every window of ``words``: its place ``i`` and its two shingle hashes, which are equal where only one is left."""
    last = F.size("words") - SHINGLE_WORDS
    at = F.when(last >= 0, F.sequence(F.lit(0), F.greatest(last - 1, F.lit(0))))
    placed = texts.select(*texts.columns, F.explode(at).alias("i"))
    word = lambda k: F.get("words", F.col("i") + k)
    first = F.xxhash64(*[word(k) for k in range(SHINGLE_WORDS)])
    second = F.when(F.col("i") < last, F.xxhash64(*[word(k + 1) for k in range(SHINGLE_WORDS)])).otherwise(first)
    # The partition id keeps Spark from copying both hashes into each of the conditions that use them.
    return placed.select(*placed.columns, first.alias("first"), second.alias("second"), F.spark_partition_id().alias("part"))


def _coordinate(band: int) -> Column:
    return F.least(F.col("first").bitwiseXOR(F.lit(NEAREST[band])), F.col("second").bitwiseXOR(F.lit(NEAREST[band])))


def find_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  templates: Sequence[tuple[str, str]] = NOTICES, containment: float = 0.8) -> DataFrame:
    """One row per document and license found: ``id_column``, ``license``, ``containment``, ``first_word``.

    ``templates`` are pairs of a license and a notice that states it. A notice
    is found where at least ``containment`` of its shingles stand together in
    the text, among them those that end with its version number, unless the
    word before denies it; the best notice of a license counts. ``first_word`` counts from 0 and is where the first
    window that led to the template stands.

    NULL texts and texts of fewer than five words hold no notice. Rows with a
    NULL id count as one document, as do rows that repeat an id. Other columns
    are ignored. Templates need five words or more.
    """
    if any(_count_words(notice) < SHINGLE_WORDS for _, notice in templates):
        raise ValueError(f"a template needs at least {SHINGLE_WORDS} words")
    # One lambda for all bands: written out, they would make the generated code too long for the JVM to compile.
    nearest = lambda c: F.least(F.col("first").bitwiseXOR(c), F.col("second").bitwiseXOR(c))
    bands = F.posexplode(F.transform(F.array(*[F.lit(c) for c in NEAREST]), nearest)).alias("band", "key")
    known = docs.sparkSession.createDataFrame(list(templates), "license string, notice string").select("license", _words("notice").alias("words"))
    keys = (text_windows(known).select("license", "words", bands)
            .withColumn("wanted", _shingles("words"))
            .select("license", "wanted", _numbers("words", "wanted").alias("numbers"), "band", "key").distinct())
    by_band = {b: [] for b in range(BANDS)}
    for band, key in keys.select("band", "key").distinct().collect():  # as many as the templates have windows
        by_band[band].append(key)
    reach = 2 * max(len(notice.split()) for _, notice in templates)

    meets = F.col("part") < 0  # never true, but keeps the column in use
    for b in range(BANDS):
        meets = meets | _coordinate(b).isin(by_band[b])
    words = docs.select(F.col(id_column).alias("id"), _words(text_column).alias("words"))
    start = F.greatest(F.col("i") - reach, F.lit(0))
    met = text_windows(words).where(meets).select("id", "i", F.slice("words", start + 1, F.lit(2 * reach)).alias("around"), bands)
    # The word before the place where the notice begins; the "t" of "isn't" stands by itself.
    begins = F.array_position("placed", F.get("wanted", F.lit(0))).cast("int")
    denied = (begins > 1) & F.get("around", begins - 2).isin(DENIALS)
    share = F.size("shared") / F.size(F.array_distinct("wanted"))
    return (met.join(F.broadcast(keys), ["band", "key"])
            .withColumn("placed", _shingles("around")).withColumn("shared", F.array_intersect("placed", "wanted"))
            .withColumn("share", share).where(~denied & (F.col("share") >= containment) & (F.size(F.array_except("numbers", "shared")) == 0))
            .groupBy(F.col("id").alias(id_column), "license")
            .agg(F.max("share").alias("containment"), F.min("i").cast("bigint").alias("first_word")))
