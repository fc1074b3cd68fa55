"""Licences of files: notices matched to templates, and inheritance from directories.

A notice is a line, sentence or paragraph that speaks of licensing, a run of such
paragraphs, or the whole text of a licence file, so headers match however they are
wrapped.  Notices are compared with usual notices and with full licence texts
(``licence_texts``) by the cosine of their TF-IDF vectors.  A file without a notice
of its own has the licence of the nearest directory above it that holds a licence
file, even if that file's licence is unknown.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perfroll.llm.work import written

#: Notices that licences ask for or that usually name them, by SPDX identifier.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("MIT", "Released under the MIT License"),
    ("MIT", "The MIT License (MIT)"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License"),
    ("ISC", "Licensed under the ISC License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright: CC0 1.0 Universal, public domain dedication"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
]
for _id, _name, _versions in (("GPL", "General", ("2", "3")), ("LGPL", "Lesser General", ("2.1", "3")), ("AGPL", "Affero General", ("3",))):
    for _v in _versions:
        _full = f"{_id}-{_v if '.' in _v else _v + '.0'}"
        TEMPLATES += [
            (_full, f"This work is licensed under the GNU {_name} Public License, version {_v}"),
            (_full, f"GNU {_name} Public License Version {_v}"),
            (_full, f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {_name} Public License as published by the Free Software Foundation, either version {_v} of the License, or (at your option) any later version."),
            (_full, f"This program is free software; you can redistribute it and/or modify it under the terms of the GNU {_name} Public License version {_v} as published by the Free Software Foundation."),
        ]
for _id, _name in (("BY", ""), ("BY-SA", "-ShareAlike"), ("BY-ND", "-NoDerivatives"), ("BY-NC", "-NonCommercial"), ("BY-NC-SA", "-NonCommercial-ShareAlike"), ("BY-NC-ND", "-NonCommercial-NoDerivatives")):
    for _v, _region in (("4.0", "International"), ("3.0", "Unported"), ("2.0", "Generic")):
        TEMPLATES += [
            (f"CC-{_id}-{_v}", f"Licensed under CC {_id} {_v}"),
            (f"CC-{_id}-{_v}", f"This work is licensed under a Creative Commons Attribution{_name} {_v} {_region} License"),
            (f"CC-{_id}-{_v}", f"Creative Commons Attribution{_name} {_v} {_region} Public License"),
        ]
#: A text with one of these speaks of licensing; so does every template.
MARKERS = r"(?i)licen[cs]e|permission is hereby|permission to use|public domain|redistribution and use|creative commons"
#: Neighbouring paragraphs with one of these are parts of one notice.
LEGAL = MARKERS + r"|copyright|warrant|redistribution|neither the name"
#: What parts paragraphs (lines without a letter or digit, ends of comments) and sentences.
PARAGRAPHS = r"\n[^\p{L}\p{N}]*\n|\*/|-->"
SENTENCES = PARAGRAPHS + r"|[.!?]\s[^\p{L}\p{N}]{0,20}+(?=\p{L})"
#: A tag that names the licence outright.
TAG = r"SPDX-License-Identifier:\s*\(?([A-Za-z0-9.+-]+)"
#: Names of licence files.
LICENCE_FILES = r"(?i)^(licen[cs]e|copying|unlicense)([.-].*)?$"


def terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda t: t != "")


def template_terms() -> list[dict]:
    """How often each template has each of its terms."""
    texts = [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in resources.files(__package__).joinpath("licence_texts").iterdir() if f.name.endswith(".txt")]
    counts = ((i, name, Counter(re.findall(r"[^\W_]+", text.lower()))) for i, (name, text) in enumerate([*TEMPLATES, *sorted(texts)]))
    return [{"template": i, "licence": name, "term": term, "m": m} for i, name, found in counts for term, m in found.items()]


def name_notices(notices: DataFrame, least: float) -> DataFrame:
    """(notice, licence, score) of the distinct ``notices`` (notice, text) that are like a template."""
    spark = notices.sparkSession
    total = notices.count()
    words = notices.select("notice", F.explode(terms(F.col("text"))).alias("term")).groupBy("notice", "term").agg(F.count("*").alias("n"))
    wanted = spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(template_terms())), "array<struct<template:int,licence:string,term:string,m:bigint>>")))
    wanted = written(wanted, "licence-templates")

    # How rare the templates' terms are among all notices; other terms count as the rarest.
    rarest = F.log(F.lit(1.0 + total)) + 1
    seen = words.groupBy("term").agg(F.count("*").alias("df"))
    weights = wanted.select("term").distinct().join(seen, "term", "left").select("term", (F.log((1.0 + total) / (1 + F.coalesce("df", F.lit(0)))) + 1).alias("idf"))
    weights = written(weights, "term-weights")

    words = words.join(F.broadcast(weights), "term", "left").withColumn("w", (1 + F.log("n")) * F.coalesce("idf", rarest))
    wanted = wanted.join(weights, "term").withColumn("v", (1 + F.log("m")) * F.col("idf"))
    lengths = wanted.groupBy("template").agg(F.sqrt(F.sum(F.col("v") ** 2)).alias("v_length"))
    wanted = wanted.join(lengths, "template").groupBy("term").agg(F.collect_list(F.struct("template", "licence", (F.col("v") / F.col("v_length")).alias("v"))).alias("in"))
    # One row for each notice and term: its own weight, and those of the templates that hold the term.
    words = words.join(F.broadcast(wanted), "term", "left")
    sums = words.groupBy("notice").agg(F.sqrt(F.sum(F.col("w") ** 2)).alias("length"))
    scores = words.select("notice", "w", F.explode("in").alias("t")).groupBy("notice", "t.template", "t.licence").agg(F.sum(F.col("w") * F.col("t.v")).alias("dot"))
    scores = scores.join(sums, "notice").withColumn("score", F.round(F.col("dot") / F.col("length"), 6)).where(F.col("score") >= least)
    return scores.groupBy("notice").agg(F.max(F.struct("score", "licence")).alias("best")).select("notice", "best.licence", "best.score")


def find_licences(files: DataFrame, path: str = "path", text: str = "text", least: float = 0.7) -> DataFrame:
    """(path, licence, score, found_in) for every different path of ``files``.

    ``found_in`` is the file's own path or the directory it inherits from; all
    three are null where there is no licence.  Where that is a licence file like
    no template, only ``licence`` and ``score`` are null.  The most similar
    template wins, then the last identifier in the alphabet.  Rows of one path are
    one file.  A null path inherits nothing; null and empty texts have no notice.
    """
    body, name = F.col(f"`{text}`"), F.regexp_extract(F.col("path"), r"[^/]*$", 0)
    rows = files.select(F.col(f"`{path}`").alias("path"), body.alias("text")).withColumn("is_licence", F.coalesce(name.rlike(LICENCE_FILES), F.lit(False)))
    none = F.array().cast("array<string>")
    paragraphs = F.split("text", PARAGRAPHS)
    runs = F.split(F.array_join(F.transform(paragraphs, lambda x: F.when(x.rlike(LEGAL), x).otherwise("\0")), "\n"), "\0")
    parts = F.filter(F.concat(F.split("text", "\n"), F.split("text", SENTENCES), paragraphs, runs), lambda x: x.rlike(MARKERS))
    parts = F.coalesce(F.when(F.col("text").rlike(MARKERS), parts), none)
    whole = F.coalesce(F.when(F.col("is_licence"), F.array("text")), none)
    marked = rows.select("path", "is_licence", F.explode(F.array_distinct(F.concat(parts, whole))).alias("text")).where("text <> ''")
    marked = written(marked.withColumn("notice", F.sha2("text", 256)), "licence-notices")

    named = written(name_notices(marked.groupBy("notice").agg(F.first("text").alias("text")), least), "named-notices")
    own = marked.select("path", "is_licence", "notice").join(named, "notice").select("path", "is_licence", F.struct("score", "licence").alias("own"))
    tag = F.regexp_replace(F.regexp_extract("text", TAG, 1), r"(-only|-or-later|\+)$", "")
    tagged = marked.select("path", "is_licence", F.struct(F.lit(1.0).alias("score"), tag.alias("licence")).alias("own")).where("own.licence <> ''")
    unknown = rows.where("is_licence").select("path", "is_licence", F.lit(None).cast(own.schema["own"].dataType).alias("own"))
    own = written(own.union(tagged).union(unknown).groupBy("path", "is_licence").agg(F.max("own").alias("own")), "files-with-notices")

    def directory(of: Column) -> Column:
        return F.regexp_extract(of, r"^(.*)/[^/]*$", 1)

    holders = own.where("is_licence and path is not null").groupBy(directory(F.col("path")).alias("above")).agg(F.max("own").alias("given"))
    paths = rows.select("path").distinct()
    directories = paths.where("path is not null").select(directory(F.col("path")).alias("directory")).distinct()
    steps = F.split("directory", "/")
    above = directories.select("directory", F.explode(F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))).alias("above")).distinct()
    nearest = above.join(holders, "above").groupBy("directory").agg(F.max_by(F.struct("above", "given"), F.length("above")).alias("nearest"))

    found = paths.withColumn("directory", directory(F.col("path"))).join(nearest, "directory", "left")
    own = own.select(F.col("path").alias("own_path"), F.lit(True).alias("noticed"), "own")
    found = found.join(own, F.col("path").eqNullSafe(F.col("own_path")), "left")
    best = F.when(F.col("noticed"), F.col("own")).when(F.col("path").isNotNull(), F.col("nearest.given"))
    source = F.when(F.col("noticed"), F.col("path")).when(F.col("path").isNotNull(), F.col("nearest.above"))
    return found.select(F.col("path").alias(path), best["licence"].alias("licence"), best["score"].alias("score"), source.alias("found_in"))
