"""License notices inside documents, found by MinHash bands over text windows.

Every notice is looked for in windows of three times its length that begin at
each multiple of its length, so that a copy lies whole in one of them, even if
words were put in.  A band is the least value of one hash function over a
set of shingles; of 32 bands, a window that holds four fifths of a notice
shares one with a probability over 99.98 %.  Sharing a band means that the
notice's least shingle is in the window, so only windows around such shingles
are hashed, and the others can't match.  Retrieved notices are verified by
their exact share of shingles in the window.

Notices of related licenses differ in a few words.  One is left out where all
that a text holds of it belongs to another license's notice held more fully.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armature.llm.shingles_sql import let, shingle_column

BANDS = 32
#: Shingles of a text that are looked through at once.
PART = 2048

_GNU = ("This {} is free software{} you can redistribute it and/or modify it under the terms of the GNU {} as published by the "
        "Free Software Foundation, either version {} of the License, or (at your option) any later version.")
_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

#: Public license notices and statements, by SPDX identifier.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
     "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the "
     "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
     "persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
     "compliance with the License. You may obtain a copy of the License at"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("GPL-2.0-or-later", _GNU.format("program", ";", "General Public License", "2")),
    ("GPL-3.0-or-later", _GNU.format("program", ":", "General Public License", "3")),
    ("LGPL-2.1-or-later", _GNU.format("library", ";", "Lesser General Public License", "2.1")),
    ("LGPL-3.0-or-later", _GNU.format("program", ":", "Lesser General Public License", "3")),
    ("AGPL-3.0-or-later", _GNU.format("program", ":", "Affero General Public License", "3")),
    *((f"CC-{code}-4.0", f"Licensed under CC {code} 4.0.") for code in _CREATIVE_COMMONS),
    *((f"CC-{code}-4.0", f"This work is licensed under a Creative Commons {name} 4.0 International License.")
      for code, name in _CREATIVE_COMMONS.items()),
    ("CC0-1.0", "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights "
     "to this software to the public domain worldwide."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
     "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
     "that the following conditions are met:"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
     "that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this "
     "list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
     "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with "
     "the distribution. 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
     "or promote products derived from this software without specific prior written permission."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
     "not distributed with this file, You can obtain one at"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
     "alter it and redistribute it freely, subject to the following restrictions:"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
     "accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, and "
     "transmit the Software"),
]


def _shingles(text: Column, size: int) -> Column:
    """Shingles of the runs of letters and digits, so that punctuation around or between words doesn't matter."""
    return shingle_column(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "), size)


def license_matches(
    docs: DataFrame, notices: DataFrame | None = None, key: str = "doc_id", text: str = "text", size: int = 5, least: float = 0.8,
) -> DataFrame:
    """One row per document and license whose notice it holds to the share ``least`` of shingles or more.

    ``notices`` has columns license and notice (by default, ``NOTICES``).
    Shingles are runs of ``size`` lower-cased words, which are runs of letters
    and digits; a notice with fewer words is found only in documents of just
    these words.

    Returns the key, license, first_word (where the window begins in which
    most of a notice was found; the earliest of equals) and containment.
    Rows that repeat a key count as one document, null keys as another one;
    null texts and empty tables match nothing.
    """
    spark = docs.sparkSession
    notices = notices if notices is not None else spark.createDataFrame(NOTICES, "license string, notice string")
    known = notices.select("license", F.array_distinct(_shingles(F.col("notice"), size)).alias("own")).where(F.size("own") > 0)
    # Other licenses' notices that share so much with one that their text may pass for it.
    other = known.select(F.col("license").alias("other"), F.col("own").alias("theirs"))
    alike = (F.col("license") != F.col("other")) & (F.size(F.array_intersect("own", "theirs")) >= least * F.size("own"))
    rivals = known.join(F.broadcast(other), alike).groupBy("license", "own").agg(F.collect_set("theirs").alias("rivals"))
    known = known.select("license", "own", F.size("own").alias("n"), F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("band"))
    value = lambda x, band: F.xxhash64(x, band)
    least_one = F.array_min(F.transform("own", lambda x: F.struct(value(x, F.col("band")).alias("value"), x.alias("shingle"))))
    known = known.withColumn("least", least_one).select("license", "own", "n", "band", "least.value", "least.shingle")
    # The notices' least shingles select places in the texts; there are at most BANDS per notice.
    least_shingles = known.groupBy("shingle").agg(F.max("n").alias("n")).collect()
    wanted, most = [r.shingle for r in least_shingles], max((r.n for r in least_shingles), default=0)

    def parts(s):
        """The text's shingles in parts, each with those around it, so that memory doesn't grow with a text's hits."""
        start = lambda p: F.greatest(F.lit(0), p * PART - 3 * most)
        each = F.transform(F.sequence(F.lit(0), F.floor((F.size(s) - 1) / PART).cast("int")), lambda p: F.struct(
            (p * PART).alias("first_at"), start(p).alias("low"), F.slice(s, start(p) + 1, PART + 6 * most).alias("part")))
        return F.when(F.size(s) > 0, each)

    own = F.sequence(F.col("first_at"), F.least(F.col("first_at") + PART, F.col("low") + F.size("part")) - 1)
    found = F.filter(own, lambda i: F.get("part", i - F.col("low")).isin(wanted))
    around = lambda i: F.greatest(F.lit(0), i - 3 * most)
    places = F.transform(found, lambda i: F.struct(
        i.alias("at"), F.get("part", i - F.col("low")).alias("shingle"), around(i).alias("start"),
        F.slice("part", around(i) - F.col("low") + 1, F.lit(6 * most)).alias("near")))
    texts = docs.select(F.col(key).alias("id"), F.inline(let(_shingles(F.col(text), size), parts)))
    hits = texts.select("id", F.inline(places))
    back = F.explode(F.sequence(F.lit(0), F.lit(2))).alias("back")
    first = (F.floor(F.col("at") / F.col("n")) - F.col("back")) * F.col("n")
    windows = hits.join(known, "shingle").select("*", back).withColumn("first", first.cast("int")).where("first >= 0 or back = 0")
    inside = F.slice("near", F.greatest(F.col("first") - F.col("start"), F.lit(0)) + 1, 3 * F.col("n"))
    retrieved = windows.withColumn("window", inside).where(
        F.array_min(F.transform("window", lambda x: value(x, F.col("band")))) == F.col("value"))
    share = F.size(F.array_intersect("own", "window")) / F.col("n")
    matches = retrieved.withColumn("containment", share).where(F.col("containment") >= least)
    held = F.array_intersect("own", "window")
    fuller = lambda r: let(F.size(F.array_intersect(r, F.col("near"))) / F.size(r), lambda theirs: (
        (theirs > F.col("containment")) | ((theirs == F.col("containment")) & (F.size(r) > F.col("n")))))
    explained = F.exists("rivals", lambda r: (F.size(F.array_except(held, r)) == 0) & fuller(r))
    matches = matches.join(F.broadcast(rivals), ["license", "own"], "left").where(~F.coalesce(explained, F.lit(False)))
    best = matches.groupBy("id", "license").agg(F.max(F.struct("containment", (-F.col("first")).alias("place"))).alias("best"))
    return best.select(F.col("id").alias(key), "license", (-F.col("best.place")).alias("first_word"), "best.containment")
