"""Finds licence paragraphs in documents and names the licence family.

A sparse logistic regression over word unigrams and bigrams proposes a family for every paragraph
that mentions licensing. Its chance must pass a threshold calibrated on paragraphs of no known
licence, and the paragraph must then hold most of a known notice of that family. A notice that is
wrapped over several lines is judged as a whole.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN = "unknown"
#: Notices by which projects declare their licence, per family.
NOTICES = {
    "mit": [
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    ],
    "agpl": ["This program is licensed under the GNU Affero General Public License, version 3."],
    "apache-1.1": ["Licensed under the Apache License, Version 1.1.", "Licensed under the Apache Software License, Version 1.1."],
    "lgpl": ["This library is licensed under the GNU Lesser General Public License, version 2.1."],
    "bsd": [
        "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "mpl-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "cc-by": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "cc-by-nd": ["Licensed under CC BY-ND 4.0.", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."],
    "cc-by-nc-sa": ["Licensed under CC BY-NC-SA 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."],
    "cc-by-nc-nd": ["Licensed under CC BY-NC-ND 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."],
    "public-domain": ["This is free and unencumbered software released into the public domain.", "To the extent possible under law, the author has waived all copyright (CC0 1.0 Universal)."],
}
#: How SPDX lines name each family, as far as all its versions agree.
SPDX_NAMES = {
    "mit": "MIT", "apache-2.0": "Apache-2.0", "apache-1.1": "Apache-1.1", "gpl": "GPL", "agpl": "AGPL", "lgpl": "LGPL", "bsd": "BSD", "mpl-2.0": "MPL-2.0",
    "cc-by": "CC-BY", "cc-by-sa": "CC-BY-SA", "cc-by-nc": "CC-BY-NC", "cc-by-nd": "CC-BY-ND", "cc-by-nc-sa": "CC-BY-NC-SA", "cc-by-nc-nd": "CC-BY-NC-ND",
    "public-domain": "CC0",
}
SPDX = "SPDX-License-"
for _family, _name in SPDX_NAMES.items():
    NOTICES[_family].append(f"{SPDX}Identifier: {_name}")
#: Words and pairs of words that tell families with like notices apart. A notice fits no text that has one which its family lacks.
TELLING = [
    "affero", "lesser", "version 1", "by sa", "by nc", "by nd", "nc sa", "nc nd", "sharealike", "noncommercial", "noderivatives",
    "not licensed", "not released", "not distributed", "not covered", "never licensed", "longer licensed", "longer released",
]
#: Sentences that speak of licences without granting one.
OTHERS = [
    "All rights reserved.", "Copyright 2024 the authors.", "See the license file for details.", "You need a driving license to rent a car.",
    "The licence fee rose again this year.", "This work is licensed under terms that the publisher sets.", "Licensed under a commercial agreement.",
    "The software is distributed under a proprietary license.", "Permission to enter was not granted.", "The license of the bar was revoked.",
    "Released under embargo until Monday.", "Licensed premises must close at midnight.", "The general public was not admitted.",
]
#: Words of the longest notice.
LONGEST_NOTICE = max(len(re.findall(r"\w+", text)) for texts in NOTICES.values() for text in texts)
#: Every notice has one of these; paragraphs without any are not looked at further.
MENTIONS = r"(?i)licen[cs]|copyright|permission|redistribut|public domain"


class LicenceModel(NamedTuple):
    stages: PipelineModel
    families: list[str]
    threshold: float


def words_of(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")


def grams(words: Column) -> Column:
    """Distinct words and pairs of neighbouring words."""
    pairs = F.zip_with(words, F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0))), lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(F.concat(words, F.filter(pairs, lambda pair: F.contains(pair, F.lit(" ")))))


def train(spark: SparkSession, buckets: int = 1 << 12, variants: int = 11) -> LicenceModel:
    """Learn from variants of the notices and of the other sentences, each with some of its words left out."""
    families = [UNKNOWN, *NOTICES]
    known = [(families.index(family), text) for family, texts in NOTICES.items() for text in texts]
    rows = spark.createDataFrame(known + [(0, text) for text in OTHERS], "label int, text string").coalesce(1)
    rows = rows.select("label", "text", F.explode(F.sequence(F.lit(0), F.lit(variants))).alias("variant"))
    stays = lambda word, place: (F.col("variant") == 0) | (F.pmod(F.xxhash64(word, place, "variant"), F.lit(8)) > 0)
    rows = rows.withColumn("grams", grams(words_of(F.array_join(F.filter(F.split("text", " "), stays), " ")))).persist()
    terms = HashingTF(numFeatures=buckets, binary=True, inputCol="grams", outputCol="terms")
    regression = LogisticRegression(featuresCol="terms", family="multinomial", regParam=0.002, elasticNetParam=0.5, maxIter=25)
    learned = rows.where("variant % 4 != 3")
    stages = PipelineModel([terms, regression.fit(terms.transform(learned))])
    chances = F.array_max(F.slice(vector_to_array("probability"), 2, len(NOTICES)))
    unknown = stages.transform(rows.where("variant % 4 = 3 and label = 0")).agg(F.max(chances)).first()[0]
    rows.unpersist()
    return LicenceModel(stages, families, max(0.3, min(unknown, 0.6)))


def find(documents: DataFrame, model: LicenceModel, least_overlap: float = 0.7) -> DataFrame:
    """(doc_id, paragraph, licence, chance, overlap) for every paragraph that mentions licensing, from whole texts.

    Paragraphs are the lines of a text, counted from 0. A line that names no licence by itself is judged once more
    together with the lines around it that complete a notice, so each mention in a wrapped notice gets its family.
    ``licence`` is ``unknown`` when no family passes the threshold, less than ``least_overlap`` of every notice of
    the proposed family is there, or words tell of another family or of no grant; ``chance`` and ``overlap`` are then those of the line alone. Null and empty texts
    have no paragraphs. Repeated rows are reported each.
    """
    notices = [(family, text) for family, texts in NOTICES.items() for text in texts]
    known = documents.sparkSession.createDataFrame(notices, "family string, notice string")
    known = known.withColumn("grams", grams(words_of(F.replace("notice", F.lit(SPDX), F.lit("")))))
    own = known.groupBy("family").agg(F.flatten(F.collect_list("grams")).alias("own"))
    known = known.join(own, "family").withColumn("foreign", F.array_except(F.array(*map(F.lit, TELLING)), "own"))
    known = known.agg(F.collect_list(F.struct("family", "grams", "foreign")).alias("notices"))
    lines = mentions(documents).crossJoin(F.broadcast(known)).withColumn("grams", grams(F.col("words")))
    alone = judged(lines, model, least_overlap).withColumnRenamed("found", "alone")
    whole = judged(alone.withColumn("grams", F.when(F.col("alone.licence") == UNKNOWN, completed(least_overlap))), model, least_overlap)
    found = F.when(F.col("found.licence") != UNKNOWN, F.col("found")).otherwise(F.col("alone"))
    return whole.select("doc_id", "paragraph", found.alias("found")).select("doc_id", "paragraph", "found.*")


def mentions(documents: DataFrame) -> DataFrame:
    """(doc_id, paragraph, words, before, after) of every line that mentions licensing.

    ``before`` and ``after`` hold the words of the neighbouring lines, the nearest first, as far as a notice can reach.
    """
    texts = documents.select("doc_id", "text").where(F.col("text").rlike(MENTIONS))
    line = lambda text, place: F.struct(place.alias("paragraph"), text.rlike(MENTIONS).alias("mention"), words_of(text).alias("words"))
    lines = texts.select("doc_id", F.filter(F.transform(F.split("text", "\n"), line), lambda x: F.size(x["words"]) > 0).alias("lines"))
    reach = F.lit(LONGEST_NOTICE)
    first = lambda x: F.slice(x["words"], F.lit(1), reach)
    last = lambda x: F.slice(x["words"], F.greatest(F.size(x["words"]) - reach + 1, F.lit(1)), reach)

    def beside(x: Column, place: Column) -> Column:
        before = F.slice("lines", F.greatest(place - reach + 1, F.lit(1)), F.least(place, reach))
        after = F.slice("lines", place + 2, reach)
        return F.when(x["mention"], F.struct(x["paragraph"], x["words"], F.reverse(F.transform(before, last)).alias("before"), F.transform(after, first).alias("after")))

    return lines.select("doc_id", F.explode(F.filter(F.transform("lines", beside), lambda x: x.isNotNull())).alias("line")).select("doc_id", "line.*")


def share(notice: Column, held: Column) -> Column:
    return F.size(F.array_intersect(notice["grams"], held)) / F.size(notice["grams"])


def completed(least_overlap: float) -> Column:
    """The grams of the run of lines around a line that holds most of a notice; null if none holds ``least_overlap`` of one.

    Of runs that hold equally much, the shortest counts. A notice that lies wholly before or after the line is not the line's own.
    """
    upward = lambda count: F.flatten(F.reverse(F.slice("before", F.lit(1), count)))
    downward = lambda count: F.flatten(F.slice("after", F.lit(1), count))
    near = grams(F.concat(upward(F.size("before")), "words", downward(F.size("after"))))
    possible = F.transform(F.array(near), lambda held: F.filter("notices", lambda notice: share(notice, held) >= least_overlap))[0]
    # The lines between a run's ends lie inside the notice, so they have fewer words than it.
    counts = lambda side, words: F.filter(F.sequence(F.lit(0), F.size(side)), lambda n: (n < 2) | (F.size(words(n - 1)) < LONGEST_NOTICE))
    run = lambda up, down: F.struct(
        grams(upward(up)).alias("above"), grams(F.concat(upward(up), "words", downward(down))).alias("grams"), grams(downward(down)).alias("below")
    )
    runs = F.flatten(F.transform(counts("before", upward), lambda up: F.transform(counts("after", downward), lambda down: run(up, down))))

    def rated(notices: Column) -> Column:
        own = lambda r, n: F.when(share(n, r["grams"]) > F.greatest(share(n, r["above"]), share(n, r["below"])), share(n, r["grams"]))
        best = lambda r: F.array_max(F.transform(notices, lambda n: own(r, n)))
        return F.array_max(F.transform(runs, lambda r: F.struct(best(r).alias("overlap"), (-F.size(r["grams"])).alias("shortness"), r["grams"].alias("grams"))))

    chosen = F.transform(F.array(possible), lambda notices: F.when(F.size(notices) > 0, rated(notices)))[0]
    return F.transform(F.array(chosen), lambda c: F.when(c["overlap"] >= least_overlap, c["grams"]))[0]


def judged(rows: DataFrame, model: LicenceModel, least_overlap: float) -> DataFrame:
    """The rows with ``found``, the (licence, chance, overlap) that their ``grams`` give; null grams name no licence."""
    columns = [c for c in rows.columns if c != "grams"]
    scored = model.stages.transform(rows.withColumn("grams", F.coalesce("grams", F.array().cast("array<string>"))))
    chances = F.slice(vector_to_array("probability"), 2, len(model.families) - 1)
    scored = scored.select(*columns, "grams", chances.alias("chances")).withColumn("chance", F.array_max("chances"))
    family = F.element_at(F.array(*map(F.lit, model.families[1:])), F.array_position("chances", F.col("chance")).cast("int"))
    scored = scored.withColumn("family", family)
    fitting = F.filter("notices", lambda n: (n["family"] == F.col("family")) & ~F.arrays_overlap(n["foreign"], "grams"))
    overlap = F.array_max(F.transform(fitting, lambda n: share(n, F.col("grams"))))
    scored = scored.withColumn("overlap", F.coalesce(overlap, F.lit(0.0)))
    sure = (F.col("chance") >= model.threshold) & (F.col("overlap") >= least_overlap)
    return scored.select(*columns, F.struct(F.when(sure, F.col("family")).otherwise(UNKNOWN).alias("licence"), "chance", "overlap").alias("found"))
