"""Licence scans: passages of a document compared to the texts of common licences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehop.llm.common import text_column

#: Notices and licence paragraphs as their publishers word them, by SPDX identifier.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions:"),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met:"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                     "or promote products derived from this software without specific prior written permission."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the License, "
                "or (at your option) any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation; either version 2 of the License, "
                "or (at your option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    ("CC-BY-NC-SA-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 "
                        "International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("LicenseRef-all-rights-reserved", "All rights reserved."),
]

#: Words that tell related licences apart. A passage must have those of the template, and no others; so with numbers.
VARIANTS = ["lesser", "library", "affero", "sharealike", "noncommercial", "noderivatives", "sa", "nc", "nd"]


def normal_words(text: Column) -> Column:
    """Letters and digits in lower case, as an array of words; empty without any."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def bigrams(words: Column) -> Column:
    """The distinct pairs of adjacent words; a single word counts as a pair with nothing."""
    pairs = F.transform(words, lambda w, i: F.concat_ws(" ", w, F.get(words, i + 1)))
    return F.array_distinct(F.slice(pairs, F.lit(1), F.greatest(F.size(words) - 1, F.lit(1))))


def variants(words: Column) -> Column:
    """The words that name a licence's version or variant, sorted."""
    known = F.array(*map(F.lit, VARIANTS))
    return F.array_sort(F.array_distinct(F.filter(words, lambda w: F.array_contains(known, w) | w.rlike(r"^\d+$"))))


def template_keys(spark: SparkSession, templates: list[tuple[str, str]], least: float) -> DataFrame:
    """The places of each template's key words, its longest ones.

    Each missing word takes a pair or more with it, and least bounds the missing pairs. A template has
    one key more than words can be missing, so a passage that is enough like it has one of its keys.
    """
    words = F.col("words")
    place = F.posexplode("words").alias("place", "key")
    table = (spark.createDataFrame(templates, "license string, template string")
             .select("license", "template", normal_words(F.col("template")).alias("words")))
    longest = F.array_sort(F.array_distinct("words"), lambda a, b: F.length(b) - F.length(a))
    keys = F.slice(longest, F.lit(1), F.floor(F.size(words) * (1 - least)).cast("int") + 1)
    return (table.select("license", words, bigrams(words).alias("template_pairs"), variants(words).alias("template_variants"),
                         keys.alias("keys"), place)
            .where(F.array_contains("keys", F.col("key"))).withColumn("n_words", F.size("words")).drop("words", "keys"))


def scan_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least: float = 0.8,
                  templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """The licences that each document states: doc_id, licenses, n_passages and best.

    Passages are as long as a template, and have one of its key words where it has it; they may lie
    within a line or go over several. One counts as a licence if the Dice coefficient of its word pairs with
    the template's is at least least, and version and variant words agree. Of several templates at
    one place the most alike is taken, ties by identifier. licenses is sorted, empty without
    any; best is the greatest coefficient or 0. A null or empty text states none. Rows with
    one id are taken together; other columns are ignored.
    """
    keys = template_keys(docs.sparkSession, templates or TEMPLATES, least)
    bounds = keys.agg(F.collect_set("key"), F.max("n_words")).first()
    known, longest = sorted(bounds[0]), bounds[1]
    rows = docs.select(docs[doc_id].alias("doc_id"), text_column(docs, text).alias("text"))
    words = F.col("words")

    def around(place: Column) -> Column:
        return F.struct(place.alias("at"), F.get(words, place - 1).alias("key"),
                        F.slice(words, F.greatest(place - longest, F.lit(1)), F.least(place - 1, F.lit(longest))).alias("before"),
                        F.slice(words, place, F.lit(longest)).alias("after"))

    places = F.filter(F.sequence(F.lit(1), F.size(words)), lambda i: F.get(words, i - 1).isin(known))
    found = (rows.where(F.lower("text").rlike(r"(?<![\p{L}\p{N}])(?:" + "|".join(known) + r")(?![\p{L}\p{N}])"))
             .select("doc_id", normal_words(F.col("text")).alias("words"))
             .select("doc_id", F.inline(F.transform(places, around))))
    first = F.greatest(F.size("before") - F.col("place") + 1, F.lit(1))
    passage = F.concat(F.slice("before", first, F.least(F.col("place"), F.size("before"))),
                       F.slice("after", F.lit(1), F.col("n_words") - F.col("place")))
    alike = (found.join(F.broadcast(keys), "key").withColumn("passage", passage).withColumn("pairs", bigrams(F.col("passage")))
             .withColumn("dice", 2.0 * F.size(F.array_intersect("pairs", "template_pairs"))
                         / (F.size("pairs") + F.size("template_pairs")))
             .where((F.col("dice") >= least) & (variants(F.col("passage")) == F.col("template_variants"))))
    best = (alike.groupBy("doc_id", (F.col("at") - F.col("place")).alias("start"))
            .agg(F.min(F.struct((-F.col("dice")).alias("unlike"), "license")).alias("top"))
            .select("doc_id", F.col("top.license").alias("license"), (-F.col("top.unlike")).alias("dice")))
    return (rows.select("doc_id", F.lit(None).cast("string").alias("license"), F.lit(None).cast("double").alias("dice"))
            .unionByName(best).groupBy("doc_id")
            .agg(F.sort_array(F.collect_set("license")).alias("licenses"), F.count("license").alias("n_passages"),
                 F.coalesce(F.max("dice"), F.lit(0.0)).alias("best")))
