"""Licence texts and notices in files, by a positional index of rare words.

Each template is a licence notice. The index posts its rarest words, by their inverse document
frequency in the corpus, with their positions, and all words of its key phrase. A file's words are
looked up in the index; each hit says where the template would have to start, and hits that agree
on the start belong together. A template counts only where its whole key phrase stands in place.

Short statements, such as "Licensed under CC BY-NC 4.0", are told by the words around a licence's short name.

Everything runs in Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.llm.rows import documents, numbered, stored

#: What separates words: every ASCII character but letters and digits.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Names that documents use for a licence, as (label, phrase). Every place counts.
NAMES = [("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license")]

#: Notices that stand in licensed files, as (label, key phrase, notice). The key phrase is part of the notice.
NOTICES = [
    ("mit-text", "hereby granted free of charge",
     "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
     "documentation files the software to deal in the software without restriction including without limitation the "
     "rights to use copy modify merge publish distribute sublicense and or sell copies of the software"),
    ("apache-notice", "apache license version 2",
     "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the "
     "license you may obtain a copy of the license at"),
    ("gpl-notice", "gnu general public license",
     "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
     "license as published by the free software foundation"),
    ("lgpl-notice", "gnu lesser general public license",
     "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general "
     "public license as published by the free software foundation"),
    ("bsd-text", "redistribution and use in source and binary forms",
     "redistribution and use in source and binary forms with or without modification are permitted provided that the "
     "following conditions are met redistributions of source code must retain the above copyright notice"),
    ("mpl-notice", "mozilla public license",
     "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was not "
     "distributed with this file you can obtain one at"),
    ("isc-text", "permission to use copy modify and or distribute this software",
     "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
     "provided that the above copyright notice and this permission notice appear in all copies"),
    ("cc-notice", "creative commons attribution",
     "this work is licensed under a creative commons attribution 4 0 international license"),
]
#: Parts of the Creative Commons licences, in their short and long forms.
BY, NC, SA, ND = ("(?:cc|creative commons) (?:by|attribution)", " (?:nc|non ?commercial)", " (?:sa|share ?alike)", " (?:nd|no ?deriv(?:ative)?s)")
#: Short names as (label, clear, short): patterns over words with one space between them, longer names first. A clear
#: name is a statement by itself; a short one also has other meanings and needs words of licensing before or after it.
STATEMENTS = [
    ("cc-by-nc-sa", BY + NC + SA, None), ("cc-by-nc-nd", BY + NC + ND, None), ("cc-by-nc", BY + NC, None),
    ("cc-by-sa", BY + SA, None), ("cc-by-nd", BY + ND, None), ("cc-by", BY + " [1-4] [05]", BY), ("cc0", "cc0|creative commons zero", None),
    ("mit", None, "mit"), ("apache", "apache 2 0", "apache(?: v?2)?"), ("gpl", "gplv[23]|gpl v?[23]", "gpl"),
    ("lgpl", "lgpl(?:v[23])?|lesser general public licen[sc]e", None), ("agpl", "agpl(?:v3)?|affero general public licen[sc]e", None),
    ("bsd", "bsd [0-4] clause", "bsd"), ("mpl", "mpl [12] [01]|mozilla public licen[sc]e", "mpl"), ("isc", None, "isc"), ("zlib", None, "zlib"),
    ("epl", "epl [12] 0|eclipse public licen[sc]e", "epl"), ("bsl", "bsl 1 0|boost software licen[sc]e", None), ("unlicense", "unlicense", None),
]
#: The words that the names above start with.
FIRST = """cc cc0 creative mit apache gpl gplv2 gplv3 lgpl lgplv2 lgplv3 lesser agpl agplv3 affero bsd mpl mozilla isc zlib epl eclipse bsl boost
unlicense""".split()
#: What stands before a short name, and how many words before and from its start are looked at.
BEFORE = "(?:(?:licen[sc]ed|released|distributed|published|available) under(?: the| an?)?|spdx licen[sc]e identifier)"
WORDS_BEFORE, WORDS_FROM = 3, 8
PLACES = "array<struct<start:int,label:string,named:boolean,share:double>>"
#: A template posts so many of its rarest words, besides its key phrase.
RAREST = 8


def words_of(text: Column) -> Column:
    """The words of a text, in order: runs of letters and digits, and of characters beyond ASCII."""
    return F.filter(F.split(text, GAP, -1), lambda w: w != "")


def templates(spark: SparkSession) -> DataFrame:
    """(template, label, named, word, at, key): one row per word of each template; key marks its key phrase."""
    out = []
    for t, (label, key, notice) in enumerate([*((label, name, name) for label, name in NAMES), *NOTICES]):
        words, phrase = notice.split(), key.split()
        start = next(i for i in range(len(words)) if words[i:i + len(phrase)] == phrase)
        out += [(t, label, t < len(NAMES), w, i, start <= i < start + len(phrase)) for i, w in enumerate(words)]
    return spark.createDataFrame(out, "template int, label string, named boolean, word string, at int, key boolean")


def statements(words: Column) -> Column:
    """The places of short statements in an array of (word, at), where each starts with the licence's name."""
    def label(w: Column) -> Column:
        text = lambda start, n: F.array_join(F.transform(F.slice(words, start, n), lambda x: x["word"]), " ")
        around = F.concat(text(F.greatest(F.lit(1), w["at"] + 1 - WORDS_BEFORE), F.least(w["at"], F.lit(WORDS_BEFORE))), F.lit("|"),
                          text(w["at"] + 1, F.lit(WORDS_FROM)))
        found = []
        for name, clear, short in STATEMENTS:
            ways = [rf"\|(?:{clear})"] if clear else []
            ways += [rf"\b{BEFORE}\|(?:{short})", rf"\|(?:{short}) licen[sc]e"] if short else []
            found.append(F.when(F.regexp_like(around, F.lit(f"(?:{'|'.join(ways)})(?: |$)")), F.lit(name)))
        return F.coalesce(*found)

    places = F.transform(F.filter(words, lambda w: w["word"].isin(FIRST)), lambda w: F.struct(
        w["at"].alias("start"), label(w).alias("label"), F.lit(False).alias("named"), F.lit(1.0).alias("share")))
    return F.filter(places, lambda p: p["label"].isNotNull()).cast(PLACES)


def posted(words: DataFrame, frequencies: DataFrame, n_docs: int) -> DataFrame:
    """The index: template words with their weights, rarest first, and those of key phrases.

    A word's weight is log((n + 1) / (df + 1)) + 1 over all ``n_docs`` documents.
    """
    weight = F.log((F.lit(n_docs) + 1.0) / (F.coalesce("df", F.lit(0)) + 1.0)) + 1.0
    rows = words.join(frequencies, "word", "left").withColumn("weight", weight)
    order = F.array_sort(F.collect_list(F.struct(-F.col("weight"), "at")))
    rare = (rows.groupBy("template").agg(F.transform(F.slice(order, 1, RAREST), lambda x: x["at"]).alias("rare")))
    rows = rows.join(rare, "template").filter(F.col("key") | F.array_contains("rare", F.col("at")))
    return rows.drop("rare", "df")


def scan_licenses(docs: DataFrame, least_share: float = 0.6, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, places and score.

    ``places`` lists every verified template as (start, label, named, share), where start counts
    words from 0 and share is the part of the template's posted weight that stands in place. A
    licence's name needs its whole phrase; a notice also needs a share of ``least_share``, so quoting
    its key phrase alone isn't enough. Short statements count whole. ``score`` is the largest share, or 0. A null text counts as empty.
    """
    spark = docs.sparkSession
    words = templates(spark)
    vocabulary = [r.word for r in words.filter("key or length(word) > 4").select("word").distinct().collect()]
    lower = F.transform(words_of(F.col("text")), lambda w, i: F.struct(F.lower(w).alias("word"), i.alias("at")))
    texts = stored(numbered(docs).select("row", F.col("doc").getField(id_column).alias("doc_id"),
                                         F.coalesce(F.col("doc").getField(text_column), F.lit("")).alias("text"))
                   .select("row", "doc_id", lower.alias("words"))
                   .select("row", "doc_id", F.size("words").cast("long").alias("n_words"), statements(F.col("words")).alias("statements"),
                           F.filter("words", lambda w: w["word"].isin(vocabulary)).alias("hits")), "licence-words")
    hits = texts.select("row", F.inline("hits"))
    seen = texts.select(F.explode(F.array_distinct(F.transform("hits", lambda h: h["word"]))).alias("word"))
    frequencies = seen.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    index = posted(words.filter("key or length(word) > 4"), frequencies, texts.count())
    whole = index.groupBy("template").agg(F.sum("weight").alias("whole"), F.count(F.when(F.col("key"), 1)).alias("keys"))
    index = stored(index.join(whole, "template").withColumnRenamed("at", "offset"), "licence-index")
    found = (hits.join(F.broadcast(index), "word")
             .groupBy("row", "template", "label", "named", "whole", "keys", (F.col("at") - F.col("offset")).alias("start"))
             .agg(F.sum("weight").alias("weight"), F.count(F.when(F.col("key"), 1)).alias("found"))
             .withColumn("share", F.round(F.col("weight") / F.col("whole"), 9))
             .filter((F.col("found") == F.col("keys")) & (F.col("named") | (F.col("share") >= least_share))))
    places = found.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "label", "named", "share"))).alias("places"))
    every = F.array_sort(F.concat(F.coalesce("places", F.array().cast(PLACES)), "statements"))
    return (texts.drop("hits").join(places, "row", "left").withColumn("places", every)
            .select("doc_id", "n_words", "places", F.coalesce(F.array_max(F.transform("places", lambda p: p["share"])), F.lit(0.0)).alias("score")))


def license_scan(spark: SparkSession, base: str) -> DataFrame:
    """Words, licence names and labels of every document."""
    named = F.filter("places", lambda p: p["named"])
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    starts = F.transform(named, lambda p: p["start"].cast("long"))
    return scan_licenses(documents(spark, base)).select(
        "doc_id", "n_words", F.size(named).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(named).alias("base_labels"), labels(F.col("places")).alias("labels"), "score")
