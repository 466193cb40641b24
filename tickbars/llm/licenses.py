"""License notices in texts, by votes of shared word pairs on the offset between text and notice.

Every pair of neighbouring words of a text is joined to the places where known notices have it. A
copy of a notice puts all its pairs on one diagonal, the offset between both; inserted or missing
words move the rest to a neighbouring diagonal. Pairs are counted per diagonal, neighbouring ones
are merged, and a span counts if it holds enough of its notice. Short phrases must be complete.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickbars.operators.selection import expand_copies

#: (label, phrase): found where exactly these words follow each other.
PHRASES = [
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
]
#: (label, notice): sentences of license notices, found also with a few changed words; at most 64 words each.
NOTICES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("cc-by-nc", "licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
]
#: Words that say nothing about a notice: a pair of them has no vote.
COMMON = "a an and any are as at be by for in is it may of on or that the this to with you".split()
#: Share of a notice's votes that a span must hold, fewest votes of a diagonal, and words between neighbouring diagonals.
SHARE, VOTES, SHIFT = 0.75, 2, 3


def text_words(text: Column) -> Column:
    """Lower-case runs of letters, digits and characters beyond ASCII; none for a null text."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def word_pairs(words: Column) -> Column:
    """A hash for each word and the next one; the last word has none after it."""
    return F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b)))


def notice_positions(spark: SparkSession) -> DataFrame:
    """pair, notice, label, exact, at and votes: the places of all word pairs that vote for a notice."""
    rows = [(label, text, exact) for texts, exact in ((PHRASES, True), (NOTICES, False)) for label, text in texts]
    listed = F.array(*[F.struct(F.lit(i).alias("notice"), F.lit(r[0]).alias("label"), F.lit(r[1]).alias("text"), F.lit(r[2]).alias("exact")) for i, r in enumerate(rows)])
    notices = spark.range(1).select(F.inline(listed)).withColumn("words", text_words(F.col("text")))
    placed = notices.select("notice", "label", "exact", "words", F.posexplode(word_pairs(F.col("words"))).alias("at", "pair")).where("pair IS NOT NULL")
    common = F.array(*map(F.lit, COMMON))
    says = ~F.array_contains(common, F.get("words", F.col("at"))) | ~F.array_contains(common, F.get("words", F.col("at") + 1))
    voting = placed.where(F.col("exact") | says)
    return voting.select("pair", "notice", "label", "exact", "at", F.count("*").over(Window.partitionBy("notice")).alias("votes"))


def find_licenses(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, n_base, first_word, last_word, base_labels, labels and score of each document.

    n_base counts the places of PHRASES, first_word and last_word are their smallest and largest
    first words (from 0). ``labels`` also has those of the notices; both lists are sorted and
    comma-joined. The score is the largest share of a phrase or notice found, 0 without any.

    A null text counts as empty. Repeated rows give a row each. Other columns are ignored.
    """
    notices = F.broadcast(notice_positions(docs.sparkSession))  # a few hundred constant rows
    words = docs.select("doc_id", F.xxhash64("text").alias("_text"), text_words(F.col("text")).alias("_words"))
    # The first row of each text stands for the text itself, its word pairs follow.
    pairs = words.select("doc_id", "_text", F.size("_words").cast("long").alias("n_words"),
                         F.posexplode(F.concat(F.array(F.lit(None).cast("long")), word_pairs(F.col("_words")))).alias("_at", "pair"))
    met = pairs.join(notices, "pair", "left").where("_at = 0 OR notice IS NOT NULL")
    start = F.col("_at") - 1 - F.col("at")
    text = ["doc_id", "_text", "n_words"]
    # A vote sets the bit of its pair, so that equal rows of a document do not vote twice.
    diagonals = met.groupBy(*text, "notice", "label", "exact", "votes", start.alias("start")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("at"))).alias("held"), F.count("*").alias("_copies"))
    diagonals = diagonals.withColumn("n", F.bit_count("held")).where("notice IS NULL OR n = votes OR NOT exact AND n >= least(votes, %d)" % VOTES)
    in_order = Window.partitionBy("doc_id", "_text").orderBy("notice", "start")
    new = F.col("exact") | ~F.lag("notice").over(in_order).eqNullSafe(F.col("notice")) | (F.col("start") - F.lag("start").over(in_order) > SHIFT)
    merged = diagonals.withColumn("_new", F.coalesce(new, F.lit(True)).cast("int"))
    merged = merged.withColumn("_span", F.sum("_new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    spans = merged.groupBy(*text, "_span").agg(F.first("notice").alias("notice"), F.first("label").alias("label"), F.first("exact").alias("exact"), F.min("start").alias("start"),
                                               (F.bit_count(F.bit_or("held")) / F.first("votes")).alias("share"), F.first("_copies").alias("_copies"))
    kept = spans.where(F.col("notice").isNull() | (F.col("share") >= SHARE))
    base = lambda c: F.when(F.col("exact"), F.col(c))
    listed = lambda c: F.array_join(F.array_sort(F.collect_set(c)), ",")
    found = kept.groupBy(*text).agg(
        F.count(base("start")).alias("n_base"), F.min(base("start")).cast("long").alias("first_word"), F.max(base("start")).cast("long").alias("last_word"),
        listed(base("label")).alias("base_labels"), listed(F.col("label")).alias("labels"), F.coalesce(F.max("share"), F.lit(0.0)).alias("score"),
        F.max(F.when(F.col("notice").isNull(), F.col("_copies"))).alias("_copies"))
    return expand_copies(found).drop("_text")
