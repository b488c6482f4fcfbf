"""License notices by diagonal voting.

Every pair of neighbouring words of a text is joined, by hash, to the places
where a license template has the same pair. A match at text word ``i`` and
template word ``j`` is a vote for the diagonal ``i - j``: the place where the
template would have to start. Neighbouring diagonals, which a word added or
left out pulls apart, are merged to spans.

Short templates are the names of licenses and must be there in full. Notices
are longer and may differ in some words: a span holds one when enough of its
template's pairs stand there, each counted once and in the template's order,
among them one with the words that tell the license from others (``TELLING``).

Defined results: a null or empty text has no words and no labels; repeated
rows give repeated results; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.functions.plan import fence
from postpulse.llm.texts import ascii_lower, table, text_of, words_of

GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
DRIFT = 8
NOTICE_SHARE = 0.6

NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# What common licenses say of themselves, in lower case without punctuation.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit-notice",
    "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement": "mit-warranty",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd-notice",
    "this software is provided by the copyright holders and contributors as is and any express or implied warranties": "bsd-warranty",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc-notice",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at": "apache-notice",
    "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis": "apache-warranty",
    "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation": "gpl-notice",
    "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation": "lgpl-notice",
    "you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation": "agpl-notice",
    "this source code form is subject to the terms of the mozilla public license": "mpl-notice",
    "this program and the accompanying materials are made available under the terms of the eclipse public license": "epl-notice",
    "to the extent possible under law the author has waived all copyright and related or neighboring rights to this work": "cc0-notice",
    "this is free and unencumbered software released into the public domain": "unlicense-notice",
    "this work is licensed under the gnu general public license version": "gpl-work",
    "licensed under the apache license version": "apache-work",
    "licensed under cc by nc": "cc-by-nc",
    "licensed under cc by sa": "cc-by-sa",
    "licensed under cc by nd": "cc-by-nd",
    "licensed under cc by nc sa": "cc-by-nc-sa",
    "licensed under cc by nc nd": "cc-by-nc-nd",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "cc0 1 0": "cc0",
    "all rights reserved": "all-rights-reserved",
}

# First words of the identifiers in "SPDX-License-Identifier:" lines.
TAGS = ("0bsd", "agpl", "apache", "bsd", "bsl", "cc", "cc0", "epl", "gpl", "isc", "lgpl", "mit", "mpl", "unlicense", "zlib")
NOTICES |= {f"spdx license identifier {tag}": f"spdx-{tag}" for tag in TAGS}

# Words, one or two in a row, without which a notice is one of another license.
TELLING = {
    "mit-warranty": "warranty of",
    "gpl-notice": "gnu general",
    "lgpl-notice": "lesser general",
    "agpl-notice": "affero general",
    "mpl-notice": "mozilla public",
    "epl-notice": "eclipse public",
    "lgpl": "lesser general",
    "agpl": "affero general",
    "gpl-work": "gnu general",
    "apache-work": "apache",
    "cc-by-nc": "by nc",
    "cc-by-sa": "by sa",
    "cc-by-nd": "by nd",
    "cc-by-nc-sa": "nc sa",
    "cc-by-nc-nd": "nc nd",
} | {f"spdx-{tag}": f"identifier {tag}" for tag in TAGS}


def template_pairs(spark: SparkSession, names: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """One row per template and pair of neighbouring words, ``j`` being the
    place of the pair's first word and ``telling`` whether it holds the words
    that tell the license (every pair does where none are named)."""
    pairs = []
    for group, exact in ((names, True), (notices, False)):
        for phrase, label in group.items():
            words = phrase.split(" ")
            told = f" {TELLING[label]} " if label in TELLING else " "
            pairs += [(label, exact, len(words) - 1, j, told in f" {a} {b} ", a, b) for j, (a, b) in enumerate(zip(words, words[1:]))]
    rows = spark.createDataFrame(pairs, "label string, exact boolean, pairs int, j int, telling boolean, first string, second string")
    return rows.withColumn("hash", F.xxhash64("first", "second"))


def longest_run(votes: Column, pairs: Column) -> Column:
    """(length, first) of the most votes that follow each other both in the
    text and in the template, no step drifting by more than ``DRIFT`` words,
    with a telling pair among them; length 0 if there are none.

    Only votes within reach of the next one are kept, so a long text costs its
    length."""
    none = F.struct(F.lit(0).alias("length"), F.lit(0).alias("first"))
    reach = F.array().cast("array<struct<at:int,j:int,run:struct<length:int,first:int>,told:struct<length:int,first:int>>>")

    def longer(run: Column, start: Column) -> Column:
        return F.struct((run.length + 1).alias("length"), F.when(run.length > 0, run["first"]).otherwise(start).alias("first"))

    def add(state: Column, vote: Column) -> Column:
        before = F.filter(state.reach, lambda r: (r.at < vote.at) & (r.j < vote.j) & (F.abs(vote.at - vote.j - r.at + r.j) <= DRIFT))
        run = longer(F.coalesce(F.array_max(F.transform(before, lambda r: r.run)), none), vote.at)
        told = F.coalesce(F.array_max(F.transform(before, lambda r: r.told)), none)
        told = F.when(vote.telling, run).when(told.length > 0, longer(told, vote.at)).otherwise(none)
        near = F.filter(state.reach, lambda r: r.at >= vote.at - pairs - DRIFT)
        here = F.struct(vote.at.alias("at"), vote.j.alias("j"), run.alias("run"), told.alias("told"))
        return F.struct(F.greatest(state.best, told).alias("best"), F.concat(near, F.array(here)).alias("reach"))

    return F.aggregate(F.array_sort(votes), F.struct(none.alias("best"), reach.alias("reach")), add, lambda state: state.best)


def scan(docs: DataFrame, text: str = "text", carry: str = "*", names: dict[str, str] = NAMES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """Per row of ``docs``: its columns ``carry`` as struct ``document``,
    ``n_words`` and ``spans``, an array of (label, exact, first, share): where
    a template starts and how much of it stands there.

    The template table is broadcast: it is as large as the template texts.
    What is shuffled is one row per document and one per diagonal with its votes.
    """
    words = fence(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.struct(carry).alias("document"),
            words_of(ascii_lower(text_of(text)), GAP).alias("words"),
        )
    )
    # Element 0 stands for the document itself, so that none is lost.
    pairs = F.concat(
        F.array(F.struct(F.lit(None).cast("string").alias("first"), F.lit(None).cast("string").alias("second"))),
        F.arrays_zip(F.col("words").alias("first"), F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))).alias("second")),
    )
    placed = words.select("row", "document", F.size("words").alias("n_words"), F.posexplode(pairs).alias("at", "pair"))
    placed = placed.select("row", "document", "n_words", "at", "pair.*").withColumn("hash", F.xxhash64("first", "second"))
    templates = F.broadcast(template_pairs(docs.sparkSession, names, notices)).alias("t")
    same = (F.col("p.hash") == F.col("t.hash")) & (F.col("p.first") == F.col("t.first")) & (F.col("p.second") == F.col("t.second"))
    votes = placed.alias("p").join(templates, same, "left").filter(F.col("label").isNotNull() | (F.col("at") == 0))
    vote = F.struct((F.col("at") - 1).alias("at"), "j", "telling")
    diagonals = votes.groupBy("row", "document", "n_words", "label", "exact", "pairs", (F.col("at") - 1 - F.col("j")).alias("diagonal")).agg(
        F.collect_list(vote).alias("votes")
    )
    # A span starts where its template has no diagonal close before it.
    near = Window.partitionBy("row", "label").orderBy("diagonal")
    begins = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(near) > DRIFT, F.lit(True)) | F.col("exact")
    spans = diagonals.withColumn("begins", begins.cast("int")).withColumn("span", F.sum("begins").over(near.rowsBetween(Window.unboundedPreceding, 0)))
    merged = spans.groupBy("row", "document", "n_words", "label", "exact", "pairs", "span").agg(F.flatten(F.collect_list("votes")).alias("votes"))
    # The pairs of a name stand on one diagonal, so each is there once.
    whole = F.struct(F.size("votes").alias("length"), F.array_min("votes.at").alias("first"))
    least = F.when(F.col("exact"), F.col("pairs")).otherwise(F.ceil(F.col("pairs") * NOTICE_SHARE))
    run = F.when(F.col("label").isNotNull() & (F.size("votes") >= least), F.when(F.col("exact"), whole).otherwise(longest_run(F.col("votes"), F.col("pairs"))))
    merged = fence(merged.select("row", "document", "n_words", "label", "exact", "pairs", least.alias("least"), run.alias("run")))
    share = F.col("run.length") / F.col("pairs")
    found = F.when(F.col("run.length") >= F.col("least"), F.struct("label", "exact", "run.first", share.alias("share")))
    scanned = merged.groupBy("row").agg(
        F.first("document").alias("document"), F.first("n_words").cast("long").alias("n_words"), F.collect_list(found).alias("spans")
    )
    # Where a longer label goes on from a shorter one, as cc-by-nc-sa from cc-by-nc, the notice is that of the longer.
    goes_on = lambda s: F.exists("spans", lambda t: ~t.exact & (t["first"] == s["first"]) & F.startswith(t.label, F.concat(s.label, F.lit("-"))))
    return scanned.select("document", "n_words", F.filter("spans", lambda s: s.exact | ~goes_on(s)).alias("spans"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License names and notices of every document."""
    scanned = scan(table(spark, folder, "documents"), carry="doc_id")
    names = F.filter("spans", lambda s: s.exact)
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s.label))), ",")
    starts = F.transform(names, lambda s: s["first"].cast("long"))
    return scanned.select(
        "document.doc_id",
        "n_words",
        F.size(names).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(names).alias("base_labels"),
        labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s.share)), F.lit(0.0)).alias("score"),
    )
