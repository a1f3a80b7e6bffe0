"""Find licence texts inside documents.

Every five-word shingle of a text is looked up in the templates' shingles.  For
each text and template that share some, a sweep over the places where a window
may start counts the distinct template shingles inside it, so an occurrence is
found wherever it begins.  Work grows with the words read and the shingles
found, not with the number or length of the templates.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.text_columns import with_window_hashes, with_words
from sluice.session import materialize
from sluice.sources.tables import read_table

SHINGLE_WORDS = 5
CONTAINED_PERCENT = 75

# Notices as licences tell users to write them, and passages that only one licence has.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "Apache-2.0-terms": "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    "MIT": "Released under the MIT License",
    "MIT-terms": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                 "documentation files (the \"Software\"), to deal in the Software without restriction",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "GPL-terms": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                 "Public License as published by the Free Software Foundation",
    "LGPL-terms": "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    "AGPL-terms": "under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
    "MPL-2.0-terms": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "MPL-1.1-terms": "The contents of this file are subject to the Mozilla Public License Version 1.1",
    "EPL-2.0-terms": "made available under the terms of the Eclipse Public License 2.0",
    "BSL-1.0": "Distributed under the Boost Software License, Version 1.0",
    "ISC-terms": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "Unlicense-terms": "This is free and unencumbered software released into the public domain",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "CC-BY-SA-4.0-short": "Licensed under CC BY-SA 4.0",
    "CC-BY-4.0-short": "Licensed under CC BY 4.0",
    "BSD-terms": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
                 "the following conditions are met",
}
# Whole licences, one file each; "MIT-text" is the text in licenses/MIT.txt.
TEXTS = {f"{file.name.removesuffix('.txt')}-text": file.read_text("utf-8")
         for file in sorted((files("sluice.llm") / "licenses").iterdir(), key=lambda file: file.name)}
# To look for more, pass ``TEMPLATES | {name: text}`` to ``scan_licenses``.
TEMPLATES = NOTICES | TEXTS


def _shingled(texts: DataFrame) -> DataFrame:
    """Add ``shingles``, the hashes of all five-word runs; case and marks at the ends of words don't count."""
    plain = F.regexp_replace(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{N} \t-\r]+(?=[ \t-\r]|$)|(?<![^ \t-\r])[^\p{L}\p{N} \t-\r]+", "")
    return with_window_hashes(with_words(texts, plain), SHINGLE_WORDS, "shingles")


def _template_shingles(spark: SparkSession, templates: dict[str, str]) -> DataFrame:
    """One row per template and distinct shingle: license, size, shingle, order.

    ``size`` counts the template's distinct shingles; ``order`` is the shingle's
    place in the template, null if it has several.
    """
    known = _shingled(spark.createDataFrame(list(templates.items()), "license string, text string"))
    known = known.select("license", F.size(F.array_distinct("shingles")).alias("size"), F.posexplode("shingles").alias("at", "shingle"))
    return known.groupBy("license", "size", "shingle").agg(F.when(F.count("*") == 1, F.min("at")).alias("order"))


def _in_copies(hits: DataFrame) -> DataFrame:
    """Every hit twice: with the number of its copy in ``part``, and with -1 for the text as a whole.

    A new copy begins where the template's order falls back by half its length.
    """
    along = Window.partitionBy("row", "license").orderBy("at")
    before = F.last("order", ignorenulls=True).over(along.rowsBetween(Window.unboundedPreceding, -1))
    again = F.coalesce((before - F.col("order") + 1) * 2 >= F.col("size"), F.lit(False)).cast("int")
    copies = hits.withColumn("again", again).withColumn("copy", F.sum("again").over(along))
    return copies.withColumn("part", F.explode(F.array("copy", F.lit(-1).cast("long")))).drop("again", "copy")


def _dense_starts(hits: DataFrame) -> DataFrame:
    """Runs of places from which twice a template's length holds enough of it: low, high, first_word, shared."""
    same = Window.partitionBy("row", "license", "part", "shingle").orderBy("at")
    # A hit counts for all windows that hold it and no earlier hit of its shingle.
    since = F.greatest(F.col("at") - F.col("size") * 2 + 1, F.lag("at").over(same) + 1)
    group = ["row", "doc_id", "license", "size", "part"]
    changes = hits.withColumn("since", since).select(*group, F.inline(F.array(
        F.struct(F.col("since").alias("start"), F.lit(1).alias("change")), F.struct((F.col("at") + 1).alias("start"), F.lit(-1).alias("change")))))
    along = Window.partitionBy("row", "license", "part").orderBy("start")
    steps = changes.groupBy(*group, "start").agg(F.sum("change").alias("change")).select(
        *group, "start", (F.lead("start").over(along) - 1).alias("until"), F.sum("change").over(along).alias("shared"))
    enough = F.col("shared") * 100 >= F.col("size") * CONTAINED_PERCENT
    runs = steps.withColumn("run", F.sum(F.when(enough, 0).otherwise(1)).over(along)).where(enough)
    # The last of the best starts is the first word of a shared shingle.
    return runs.groupBy(*group, "run").agg(F.min("start").alias("low"), F.max("until").alias("high"), F.max(F.struct("shared", "until")).alias("best"))


def scan_licenses(docs: DataFrame, templates: dict[str, str]) -> DataFrame:
    """Licences in ``docs`` (doc_id, text, ...): doc_id, license, first_word, containment.

    One row per document row, template and place where at least 75 percent of the
    template's distinct five-word shingles occur within twice its length, in any
    order; ``first_word`` counts words from 0 and is where the place's shared
    shingles begin.  Copies that follow each other directly have a row each if they
    keep the template's order.  Documents without a licence, null and short texts
    give no row.  Licences that share most of their words (GPL and AGPL, BSD with two
    and three clauses) can both match; the higher ``containment`` tells them apart.
    Templates have at least five words; their shingles are broadcast.
    """
    known = materialize(_template_shingles(docs.sparkSession, templates))
    texts = _shingled(docs.select("doc_id", "text")).select(F.monotonically_increasing_id().alias("row"), "doc_id", "shingles")
    hits = texts.select("row", "doc_id", F.posexplode("shingles").alias("at", "shingle")).join(F.broadcast(known), "shingle")
    place = F.struct("part", "low", "high", F.col("best.until").alias("first_word"), (F.col("best.shared") / F.col("size")).alias("containment"))
    found = _dense_starts(_in_copies(materialize(hits))).groupBy("row", "doc_id", "license").agg(F.collect_list(place).alias("places"))

    def kept(p: Column) -> Column:
        return (p["part"] >= 0) | ~F.exists("places", lambda q: (q["part"] >= 0) & q["low"].between(p["low"], p["high"]))

    return found.select("doc_id", "license", F.inline(F.filter("places", kept))).select("doc_id", "license", "first_word", "containment")


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in the ``documents`` table."""
    return scan_licenses(read_table(spark, tables_dir, "documents"), TEMPLATES)
