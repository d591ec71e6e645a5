"""Search for licence notices in documents.

Templates are cut into short chunks. Overlapping windows of a document find the
chunks that share a minimum hash with them in at least one band, and the whole
template is then compared with the text around the window, shingle by shingle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.llm.common import bind, stored

SHINGLE = 5
#: Shingles in a template chunk at most. Document windows are twice as long as the chunk.
CHUNK = 16
#: One minimum hash makes a band. A chunk of which 80% stands in a window has a Jaccard
#: similarity of 0.36 or more with it, and is missed with a chance of 0.64 ** 24, or 1 in 40,000.
BANDS = 24
MIN_CONTAINMENT = 0.8

#: Usual notices and opening terms of common licences.
TEMPLATES = {
    "Apache-2.0 notice": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 "
        'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, '
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. "
        "See the License for the specific language governing permissions and limitations under the License."
    ),
    "MIT notice": "Released under the MIT License.",
    "MIT": (
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), '
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, "
        "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: "
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."
    ),
    "GPL-3.0 notice": "This work is licensed under the GNU General Public License, version 3.",
    "GPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
        "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    ),
    "LGPL": (
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License "
        "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    ),
    "AGPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License "
        "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "CC-BY-NC-4.0 notice": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0 notice": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0 notice": "Licensed under CC BY-SA 4.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "CC-BY-NC-4.0": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    "All rights reserved notice": "All rights reserved.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}


def words_of(text: Column) -> Column:
    """Runs of letters and digits, lower-cased."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingle_hashes(text: Column, sizes: list[int]) -> Column:
    """For each of ``sizes`` an array with the hashes of the text's shingles of so many words, in order.

    A text of fewer words, but not none, is one shingle. Its hash is that of a
    shingle of just these words.
    """
    def hashed(w: Column, size: int) -> Column:
        last = F.greatest(F.size(w) - size, F.lit(0))
        return F.when(F.size(w) == 0, F.array().cast("array<bigint>")).otherwise(
            F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(size))))
        )

    return bind(words_of(text), lambda w: F.array(*(hashed(w, size) for size in sizes)))


def minima(hashes: Column) -> Column:
    """The least hash in each band; a band's order of hashes comes from its own bit mask."""
    def least(mask: Column) -> Column:
        return F.array_min(F.transform(hashes, lambda h: h.bitwiseXOR(mask))).bitwiseXOR(mask)

    return F.array(*(least(F.xxhash64(F.lit(i))) for i in range(BANDS)))


def template_chunks(spark: SparkSession, templates: dict[str, str]) -> DataFrame:
    """Chunks of the templates: ``licence``, ``words`` in a shingle, all its ``shingles``, chunk ``start``, ``length`` and ``minima``.

    ``rivals`` has the shingles of each template that shares half of this one's,
    as texts that hold this template may rather be that one.
    """
    bodies, body = spark.createDataFrame(list(templates.items()), "licence string, body string"), F.col("body")
    whole = bodies.select("licence", F.least(F.size(words_of(body)), F.lit(SHINGLE)).alias("words"), shingle_hashes(body, [SHINGLE])[0].alias("shingles"))
    whole = stored(whole)
    parts = whole.select("licence", F.size(F.array_distinct("shingles")).alias("n"), F.explode(F.array_distinct("shingles")).alias("shingle"))
    other = whole.select(F.col("licence").alias("rival"), "shingles", F.explode(F.array_distinct("shingles")).alias("shingle"))
    alike = parts.join(other, "shingle").where("licence != rival").groupBy("licence", "rival", "n", "shingles").count().where("2 * count >= n")
    whole = whole.join(alike.groupBy("licence").agg(F.collect_list("shingles").alias("rivals")), "licence", "left")
    cut = whole.select("*", F.explode(F.sequence(F.lit(0), F.greatest(F.size("shingles") - 1, F.lit(0)), F.lit(CHUNK))).alias("start"))
    chunk = F.slice("shingles", F.col("start") + 1, F.lit(CHUNK))
    return cut.where(F.size("shingles") > 0).select("*", F.size(chunk).alias("length"), minima(chunk).alias("minima"))


def licence_matches(docs: DataFrame, templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """The templates that whole texts of ``docs`` hold: ``doc_id``, ``licence``, ``containment`` and ``at``.

    A template is held if 80% of its shingles stand in a stretch of the text of
    about one and a half times its length. ``containment`` is the largest such
    share, and ``at`` the first shingle (from 0) of the first window that found
    it. A template of fewer than five words is one shingle, and is compared with
    the text's shingles of as many words. Where a similar template has a larger
    share of its shingles in the same stretch, only that one is reported there.
    Texts without a licence, null and empty ones among them, have no row.
    Rows that share a doc_id, or have none, count as one document. Other columns
    don't matter.

    A window can share a minimum with a chunk only if it holds that shingle, so
    windows are built only around shingles that are a minimum of some chunk.
    """
    chunks = template_chunks(docs.sparkSession, templates)
    anchors = chunks.select("*", F.explode(F.array_distinct("minima")).alias("least"))
    found = anchors.select("least", "words").distinct().collect()  # as few as the caller's templates have shingles
    keys, sizes = [row["least"] for row in found], sorted({row["words"] for row in found}) or [SHINGLE]
    reach = 3 * max([1, *(len(t.split()) for t in templates.values())])

    hashes = F.col("hashes")
    places = F.filter(F.transform(hashes, lambda h, i: F.when(h.isin(keys), i)), lambda i: i.isNotNull())
    hits = docs.select("doc_id", F.explode(shingle_hashes(F.col("text"), sizes)).alias("hashes")).select("doc_id", "hashes", F.explode(places).alias("i"))
    first = F.greatest(F.col("i") - reach, F.lit(0))
    nearby = hits.select("doc_id", "i", first.alias("first"), hashes[F.col("i")].alias("least"), F.slice(hashes, first + 1, F.lit(2 * reach)).alias("nearby"))
    paired = nearby.join(F.broadcast(anchors), "least")

    number = F.floor(F.col("i") / F.col("length")).cast("int")
    windows = paired.select("*", F.explode(F.array(number - 1, number)).alias("window")).where("window >= 0 or i < length")
    at = F.greatest(F.col("window") * F.col("length"), F.lit(0))
    part = lambda start, n: F.slice("nearby", F.greatest(start - F.col("first"), F.lit(0)) + 1, n)
    shared = F.exists(F.zip_with(minima(part(at, 2 * F.col("length"))), "minima", lambda a, b: a == b), lambda same: same)
    size = F.size("shingles")
    around = part(at - F.col("start") - F.floor(size / 4).cast("int"), size + F.floor(size / 2).cast("int") + 2 * F.col("length"))
    held = lambda shingles: F.size(F.array_intersect("around", shingles)) / F.size(F.array_distinct(shingles))
    better = F.exists(F.coalesce("rivals", F.array().cast("array<array<bigint>>")), lambda rival: held(rival) > F.col("containment"))
    return (
        windows.where(shared).select("doc_id", "licence", "shingles", "rivals", around.alias("around"), at.alias("at"))
        .withColumn("containment", held(F.col("shingles"))).where(F.col("containment") >= MIN_CONTAINMENT).where(~better)
        .groupBy("doc_id", "licence").agg(F.max("containment").alias("containment"), F.min("at").alias("at"))
    )
