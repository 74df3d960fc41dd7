"""Find license notices in texts by diagonal voting.

Every pair of neighbouring words in a text is joined with the word pairs of
the templates.  A match votes for its diagonal: the text position minus the
template position.  All votes of an unchanged copy fall on one diagonal; words
added or left out shift it a little, so neighbouring diagonals are merged.  A
span counts when it covers enough of the template's word pairs.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Phrases that count only where all their words stand consecutively.
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}

_GNU = ("this program is free software you can redistribute it and or modify it under the terms of the gnu {0} public license "
        "as published by the free software foundation either version {1} of the license",
        "this work is licensed under the gnu {0} public license version {1}")
_CREATIVE_COMMONS = "this work is licensed under a creative commons {} 4.0 international license"

#: Wordings of common notices; they count when most of their word pairs are found.
NOTICES = {
    "agpl-3.0": tuple(text.format("affero general", "3") for text in _GNU),
    "apache-2.0": "licensed under the apache license version 2.0",
    "boost-1.0": "distributed under the boost software license version 1.0",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted",
    "cc-by-4.0": _CREATIVE_COMMONS.format("attribution"),
    "cc-by-nc": ("licensed under cc by nc 4.0", _CREATIVE_COMMONS.format("attribution noncommercial")),
    "cc-by-nc-nd": _CREATIVE_COMMONS.format("attribution noncommercial noderivatives"),
    "cc-by-nc-sa": _CREATIVE_COMMONS.format("attribution noncommercial sharealike"),
    "cc-by-nd": _CREATIVE_COMMONS.format("attribution noderivatives"),
    "cc-by-sa": _CREATIVE_COMMONS.format("attribution sharealike"),
    "gpl-2.0": tuple(text.format("general", "2") for text in _GNU),
    "gpl-3.0": tuple(text.format("general", "3") for text in _GNU),
    "isc": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
    "lgpl-2.1": tuple(text.format("lesser general", "2.1") for text in _GNU),
    "lgpl-3.0": tuple(text.format("lesser general", "3") for text in _GNU),
    "mit": "released under the mit license",
    "mit-terms": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mpl-2.0": "this source code form is subject to the terms of the mozilla public license v 2.0",
    "unlicense": "this is free and unencumbered software released into the public domain",
}

#: Words that tell licenses and versions apart: a notice that has them in its wording counts only where they are found.
TELLING = ("apache license", "boost software license", "mozilla public license", "mit license", "cc by nc 4.0",
           "gnu general public", "gnu lesser general public", "gnu affero general public",
           "version 1.0", "version 2", "version 2.0", "version 2.1", "version 3", "v 2.0",
           "commons attribution 4.0", "attribution noncommercial 4.0", "attribution noderivatives 4.0", "attribution sharealike 4.0",
           "attribution noncommercial noderivatives 4.0", "attribution noncommercial sharealike 4.0")

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _words(text: str) -> list[str]:
    return [w for w in re.split(_SEPARATORS, text.lower()) if w]


def _template_pairs(spark, phrases: dict[str, str], notices: dict[str, str | tuple[str, ...]], telling: tuple[str, ...]) -> DataFrame:
    """One row for each word pair of each template; a notice's repeated pairs are left out, as they don't tell a place."""
    rows = []
    forms = [(True, label, 0, text) for label, text in phrases.items()]
    forms += [(False, label, i, text) for label, texts in notices.items() for i, text in enumerate([texts] if isinstance(texts, str) else texts)]
    for exact, label, form, text in forms:
        words = _words(text)
        if len(words) < 2:
            raise ValueError(f"the template of {label} needs at least two words")
        pairs = list(zip(words, words[1:]))
        needed = {i + k for run in map(_words, telling) for i in range(len(words)) if words[i:i + len(run)] == run for k in range(len(run) - 1)}
        kept = [i for i, pair in enumerate(pairs) if exact or pairs.count(pair) == 1] or range(len(pairs))
        needed = set() if exact else needed & set(kept)
        rows += [F.struct(F.lit(label).alias("label"), F.lit(form).alias("form"), F.lit(exact).alias("exact"), F.lit(i).alias("at"),
                          F.lit(len(kept)).alias("n_pairs"), F.lit(i in needed).alias("needed"), F.lit(len(needed)).alias("n_needed"),
                          F.lit(pairs[i][0]).alias("first"), F.lit(pairs[i][1]).alias("second")) for i in kept]
    return spark.range(1).select(F.inline(F.array(*rows)))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str | tuple[str, ...]] = NOTICES,
                  telling: tuple[str, ...] = TELLING, coverage: float = 0.7, slack: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_words`` and ``spans`` for each input row.

    A span has ``label``, ``exact`` (it is a phrase), ``first`` and ``last``
    (word positions from 0) and ``covered`` (share of the template's word
    pairs found).  A notice may have several wordings, with a span for each one
    found, and needs all words of ``telling`` that its wording has.  ``slack`` is how many words a notice may gain or lose in one
    place.  A text that is null or has no words gives no spans; repeated rows
    give a row each; other columns are ignored.  The templates are the only
    broadcast table, and their number is fixed by the arguments.
    """
    lowered = F.translate(F.coalesce(F.col(text_col), F.lit("")), _UPPER, _UPPER.lower())
    words = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
                        F.array_remove(F.split(lowered, _SEPARATORS), "").alias("words"))
    pairs = words.select("row", "doc_id", F.size("words").cast("long").alias("n_words"), F.posexplode_outer(
        F.arrays_zip(F.col("words").alias("word"), F.slice("words", 2, F.size("words")).alias("after"))))
    pairs = pairs.select("row", "doc_id", "n_words", "pos", "col.*")
    templates = F.broadcast(_template_pairs(docs.sparkSession, phrases, notices, telling).withColumn(
        "gram", F.xxhash64("first", "second")))
    votes = (pairs.withColumn("gram", F.xxhash64("word", "after")).join(templates, "gram", "left")
             .withColumn("label", F.when((F.col("word") == F.col("first")) & (F.col("after") == F.col("second")), F.col("label")))
             .where("label is not null or coalesce(pos, 0) = 0")
             .select("row", "doc_id", "n_words", "label", "form", "exact", "n_pairs", "needed", "n_needed", "pos", "at"))

    # From here on only votes and one row for each text remain, dealt by text.
    diagonals = (votes.repartition("row").groupBy("row", "doc_id", "n_words", "label", "form", "exact", "n_pairs", "n_needed",
                                                  (F.col("pos") - F.col("at")).alias("diagonal"))
                 .agg(F.collect_set("at").alias("found"), F.collect_set(F.when(F.col("needed"), F.col("at"))).alias("telling"),
                      F.min("pos").alias("first"), F.max("pos").alias("last")))
    along = Window.partitionBy("row", "label", "form").orderBy("first", "diagonal")
    apart = (F.col("exact") | (F.abs(F.col("diagonal") - F.lag("diagonal").over(along)) > slack)
             | (F.col("first") - F.lag("last").over(along) > slack + 1))
    spans = (diagonals.withColumn("span", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(along))
             .groupBy("row", "doc_id", "n_words", "label", "form", "exact", "n_pairs", "n_needed", "span")
             .agg(F.min("first").alias("first"), (F.max("last") + 1).alias("last"),
                  F.size(F.array_distinct(F.flatten(F.collect_list("found")))).alias("covered"),
                  F.size(F.array_distinct(F.flatten(F.collect_list("telling")))).alias("n_telling"))
             .withColumn("covered", F.col("covered") / F.col("n_pairs")))
    good = F.col("label").isNotNull() & (F.col("covered") >= F.when(F.col("exact"), 1.0).otherwise(coverage)) & (F.col("n_telling") == F.col("n_needed"))
    return (spans.groupBy("row", "doc_id", "n_words")
            .agg(F.sort_array(F.collect_list(F.when(good, F.struct("label", "exact", "first", "last", "covered")))).alias("spans"))
            .drop("row"))


def license_notices(spark, tables_dir: str) -> DataFrame:
    """License phrases and notices of every document, with the places of the phrases."""
    found = scan_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    phrases = F.filter("spans", lambda s: s["exact"])
    starts = F.transform(phrases, lambda s: s["first"].cast("long"))

    def labels(spans):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    return found.select("doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        labels(phrases).alias("base_labels"), labels(F.col("spans")).alias("labels"),
                        F.coalesce(F.array_max(F.transform("spans", lambda s: s["covered"])), F.lit(0.0)).alias("score"))
