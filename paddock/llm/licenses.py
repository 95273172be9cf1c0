"""Find license notices inside texts.

Texts are read as shingles of five words. Overlapping windows, as long as a template,
are summed up by MinHash, and templates that share a band of minima with a window are
retrieved. A template is reported where the text around the window holds at least
``LEAST`` of its shingles.

With 20 bands of two minima, a window of similarity 0.6 (a whole notice, a quarter out of
step or a fifth reworded) is retrieved with a chance of 0.9998. Windows without any
shingle of a template can't match and are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.rows import named
from paddock.session import settled

SHINGLE, BANDS, ROWS, LEAST = 5, 20, 2, 0.8

# Common short notices and the standard opening texts of widespread licenses.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the "
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with "
        "the License. You may obtain a copy of the License at",
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    (
        "GPL",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation",
    ),
    (
        "AGPL",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
        "Public License as published by the Free Software Foundation",
    ),
    (
        "LGPL",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation",
    ),
    (
        "LGPL",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation",
    ),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    (
        "EPL-2.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    ),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
)


def _let(value: Column, body) -> Column:
    """``body`` of a value that is worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def shingles(text: str) -> Column:
    """Hashes of all runs of five words of a text, in order. Words are letters and
    digits without regard to case."""
    words = F.filter(F.split(F.lower(F.coalesce(named(text), F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    none = F.expr("cast(array() as array<int>)")
    return _let(
        words,
        lambda ws: F.transform(
            F.when(F.size(ws) >= SHINGLE, F.sequence(F.lit(0), F.size(ws) - SHINGLE)).otherwise(none),
            lambda i: F.xxhash64(*[F.get(ws, i + k) for k in range(SHINGLE)]),
        ),
    )


def bands(hashes: Column) -> Column:
    """The bands of a window's MinHash signature: number and joint hash of each."""

    def least(seed: int) -> Column:
        return F.array_min(F.transform(hashes, lambda h: F.xxhash64(h, F.lit(seed))))

    return F.array(*[F.struct(F.lit(b).alias("band"), F.xxhash64(*[least(b * ROWS + r) for r in range(ROWS)]).alias("minima")) for b in range(BANDS)])


def template_table(spark: SparkSession, templates=TEMPLATES) -> DataFrame:
    """``license, template, _hashes`` for templates of at least five words."""
    rows = spark.createDataFrame([(name, i, text) for i, (name, text) in enumerate(templates)], "license string, template int, notice string")
    return rows.select("license", "template", shingles("notice").alias("_hashes")).filter(F.size("_hashes") > 0)


def license_notices(docs: DataFrame, templates: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, license, held`` for each license found in a document.

    ``templates`` comes from ``template_table``; it is a list that a person maintains, so its
    shingles fit into an expression. ``held`` is the largest share of a template's
    shingles found in one place. Where several templates begin at one place, the one held
    most fully is reported, the longest of equals. Missing and short texts hold nothing.
    Rows that share an id are reported together.
    """
    known = [(row["template"], row["_hashes"]) for row in templates.select("template", "_hashes").collect()]
    if not known:
        return docs.sparkSession.createDataFrame([], "doc_id long, license string, held double")
    every = sorted({h for _, hashes in known for h in hashes})
    # One expression, so that filters on its parts don't work it out for each shingle.
    scanned = _let(
        shingles(text),
        lambda hashes: F.struct(
            hashes.alias("hashes"),
            F.filter(F.transform(hashes, lambda h, i: F.when(h.isin(every), i)), lambda i: i.isNotNull()).alias("hits"),
        ),
    )
    rows = settled(docs.select(named(doc_id).alias("doc_id"), scanned.alias("_scan")).filter(F.size("_scan.hits") > 0), "license_hits")
    rows = rows.select("doc_id", F.col("_scan.hashes").alias("_hashes"), F.col("_scan.hits").alias("_hits"))

    sizes = F.array(*[F.lit(size) for size in sorted({len(hashes) for _, hashes in known})])
    step = F.greatest(F.floor(F.col("_size") / 8), F.lit(1)).cast("int")
    starts = F.array_distinct(F.transform("_hits", lambda i: (F.floor(i / F.col("_step")) * F.col("_step")).cast("int")))
    windows = rows.withColumn("_size", F.explode(sizes)).withColumn("_step", step).withColumn("_start", F.explode(starts))
    windows = windows.select(
        "doc_id", "_size",
        F.slice("_hashes", F.col("_start") + 1, F.col("_size")).alias("_window"),
        F.greatest(F.col("_start") - F.col("_step"), F.lit(0)).alias("_first"),
        # What a template may cover if it begins up to one step off.
        F.slice("_hashes", F.greatest(F.col("_start") - F.col("_step"), F.lit(0)) + 1, F.col("_size") + 2 * F.col("_step")).alias("_around"),
    )
    asked = windows.withColumn("_band", F.explode(bands(F.col("_window")))).select("doc_id", "_size", "_first", "_around", "_band.*")
    filed = templates.withColumn("_size", F.size("_hashes")).withColumn("_band", F.explode(bands(F.col("_hashes"))))
    filed = filed.select("license", F.array_distinct("_hashes").alias("_template"), "_size", "_band.*")
    share = F.size(F.array_intersect("_template", "_around")) / F.size("_template")
    met = asked.join(F.broadcast(filed), ["_size", "band", "minima"]).withColumn("held", share)
    place = F.col("_first") + F.array_position("_around", F.get(F.array_intersect("_around", "_template"), F.lit(0)))
    best = met.filter(F.col("held") >= LEAST).groupBy("doc_id", place.alias("place")).agg(F.max(F.struct("held", "_size", "license")).alias("best"))
    return best.groupBy("doc_id", "best.license").agg(F.max("best.held").alias("held"))
