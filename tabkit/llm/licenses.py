"""License scans by voting on diagonals.

Every run of three words in a document is joined, by its hash, to the places where
license notices have the same run.  Each match votes for a diagonal: the position in the
document minus the position in the notice.  All words of an exact copy vote for one
diagonal; a copy with words added or left out votes for several that lie close together,
so neighbouring diagonals are merged.  What they cover is then checked for how much of
the notice is there.  All of it is column expressions and joins.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import written

GRAM = 3
#: How far apart neighbouring diagonals of one copy may lie.
DRIFT = 4
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class Notice(NamedTuple):
    """Words that tell of a license.  A ``phrase`` counts only word by word, other
    notices also with changes."""

    label: str
    text: str
    phrase: bool = False


NOTICES = (
    Notice("mit", "under the mit license", phrase=True),
    Notice("apache-2", "apache license version 2", phrase=True),
    Notice("cc-by-nc", "cc by nc", phrase=True),
    Notice("gpl-3", "gnu general public license version 3", phrase=True),
    Notice("gpl-2", "gnu general public license version 2", phrase=True),
    Notice("mpl-2", "mozilla public license version 2", phrase=True),
    Notice("cc-by-sa", "cc by sa", phrase=True),
    Notice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction, including without limitation the rights to use, "
        "copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    Notice(
        "apache-2",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    Notice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met",
    ),
    Notice(
        "gpl-3",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free "
        "Software Foundation, either version 3 of the License, or (at your option) any later version",
    ),
    Notice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    Notice("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    Notice("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
)


def _words(text: Column) -> Column:
    """Runs of letters, digits and characters beyond ASCII, with A-Z in lower case."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, _SEPARATORS), "")


def _grams(words: Column) -> Column:
    """Hash of the ``GRAM`` words from each position on; null for fewer words."""
    places = F.when(F.size(words) >= GRAM, F.sequence(F.lit(0), F.size(words) - GRAM))
    return F.transform(places, lambda at: F.xxhash64(*(F.get(words, at + k) for k in range(GRAM))))


def notice_positions(spark: SparkSession, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """Every run of words of every notice: a row per notice and position."""
    listed = [
        F.struct(F.lit(i).alias("notice"), F.lit(n.label).alias("label"), F.lit(n.phrase).alias("phrase"), F.lit(n.text).alias("text"))
        for i, n in enumerate(notices)
    ]
    return (
        spark.range(1)
        .select(F.inline(F.array(*listed)))
        .select("notice", "label", "phrase", _words(F.col("text")).alias("words"))
        .select("notice", "label", "phrase", (F.size("words") - GRAM + 1).alias("grams"), _grams(F.col("words")).alias("hashes"))
        .select("notice", "label", "phrase", "grams", F.posexplode("hashes").alias("at", "gram"))
    )


def find_licenses(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES, least: float = 0.6) -> DataFrame:
    """License notices in each document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  ``notices`` have
    three words or more each and travel to every task.  A phrase is found wherever its
    words stand one after the other; other notices also where at least ``least`` of their
    three-word runs stand close together.

    Returns per row ``doc_id``, ``n_words`` and ``spans`` of ``label``, ``phrase``,
    ``first`` and ``last`` word (from 0) and ``found``, the share of the notice that is
    there; sorted by the first word.  Null and empty texts have no words and no spans.
    Repeated rows get a row each.
    """
    known = notice_positions(docs.sparkSession, notices)
    words = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), _words(F.col("text")).alias("words"))
    # hashes first, so that exploding them doesn't copy a document's words once for each
    hashed = words.select("doc_id", "row", F.size("words").cast("long").alias("n_words"), _grams(F.col("words")).alias("hashes"))
    hits = (
        hashed.select("doc_id", "row", "n_words", F.posexplode_outer("hashes").alias("pos", "gram"))
        .withColumn("pos", F.col("pos").cast("long"))
        .join(F.broadcast(known), "gram", "left")
        # the first row of each document stays, so that none is lost
        .where(F.col("notice").isNotNull() | (F.coalesce("pos", F.lit(0)) == 0))
        .select("doc_id", "row", "n_words", "notice", "label", "phrase", "grams", "at", "pos", (F.col("pos") - F.col("at")).alias("diagonal"))
    )
    hits = written(hits, "license_words")

    # Phrases keep to one diagonal.  Of the others, those that drift apart little are one.
    copies = Window.partitionBy("row", "notice").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(copies) > F.when(F.col("phrase"), 0).otherwise(DRIFT)
    merged = (
        hits.where("notice is not null")
        .withColumn("new", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("copy", F.sum("new").over(copies.rangeBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy("row", "notice", "copy")
        .agg(
            F.first("label").alias("label"),
            F.first("phrase").alias("phrase"),
            F.first("grams").alias("grams"),
            F.count_distinct("at").alias("votes"),
            F.min("pos").alias("first"),
            (F.max("pos") + GRAM - 1).alias("last"),
        )
    )
    found = F.col("votes") / F.col("grams")
    sound = found >= F.when(F.col("phrase"), 1.0).otherwise(least)
    span = F.struct("first", "last", "label", "phrase", found.alias("found"))
    spans = merged.where(sound).groupBy("row").agg(F.sort_array(F.collect_list(span)).alias("spans"))
    every = hits.select("doc_id", "row", "n_words").dropDuplicates(["row"])
    none = F.array().cast("array<struct<first:bigint,last:bigint,label:string,phrase:boolean,found:double>>")
    return every.join(spans, "row", "left").select("doc_id", "n_words", F.coalesce("spans", none).alias("spans"))


#: Labels of the phrases that are counted.
COUNTED = ("mit", "apache-2", "cc-by-nc")


def license_report(found: DataFrame, counted: tuple[str, ...] = COUNTED) -> DataFrame:
    """Where the ``counted`` labels' phrases stand, all labels, and how much of the notice
    that is most complete was found."""
    base = F.filter("spans", lambda s: s["phrase"] & s["label"].isin(*counted))
    listed = lambda spans: F.array_join(F.array_sort(F.array_distinct(spans["label"])), ",")
    starts = base["first"]
    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        listed(base).alias("base_labels"),
        listed(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max("spans.found"), F.lit(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licenses that documents name or quote."""
    return license_report(find_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet")))
