"""Find license names and notices in texts by voting on diagonals.

Every run of words in a text that also stands in a template votes for one diagonal: its place in the text less its
place in the template. A notice that was copied whole puts all votes on one diagonal; a word put in or left out moves
the rest to a neighbouring one.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

GRAM = 4                # words per vote; shorter templates vote as a whole
WORDS_PER_SLIP = 10     # a template may slip by one diagonal for every so many words; shorter ones must match exactly
MARKS = 1024            # numbers of 64 bits
COVERED = 0.75          # share of a template's votes that makes it a find
# Bytes that separate words, once A-Z are in lower case.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SEPARATORS = "".join(c for c in map(chr, range(128)) if not c.isalnum())
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SPECIAL_UPPER = ["İ", "K"]    # letters beyond ASCII that full lower-casing turns into ASCII ones

# Names of licenses and the wording of their notices, with the label of each.
NAMES = [
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
]
NOTICES = [
    ("lgpl", "GNU Lesser General Public License"),
    ("bsd", "BSD license"),
    ("mpl", "subject to the terms of the Mozilla Public License"),
    ("cc-by", "licensed under a Creative Commons Attribution"),
    ("cc-by-nc", "licensed under CC BY-NC"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("apache", "Unless required by applicable law or agreed to in writing, software distributed under the License is "
               "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND"),
]


def license_words(text: Column) -> Column:
    """Runs of digits, letters and characters beyond ASCII, A-Z in lower case; none for a null text."""
    text = F.coalesce(text, F.lit(""))
    special = F.contains(text, F.lit(SPECIAL_UPPER[0])) | F.contains(text, F.lit(SPECIAL_UPPER[1]))
    # Letters beyond ASCII match no template, whatever their case, and the general function is faster.
    lowered = F.when(special, F.translate(text, UPPER, LOWER)).otherwise(F.lower(text))
    inner = F.btrim(lowered, F.lit(SEPARATORS))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, BETWEEN_WORDS))


def _gram(words: Column, start: Column, size: int) -> Column:
    """A hash of ``size`` words; where the last ones are lacking, it matches nothing."""
    return F.xxhash64(F.lit(size), *[F.get(words, start + k) for k in range(size)])


def _opening(words: Column, start: Column) -> Column:
    return _gram(words, start, 2)


def _votes(spark: SparkSession, templates: Sequence[tuple[str, str]]) -> DataFrame:
    """Every gram of the templates with its place. Templates of fewer words than GRAM are a gram as a whole."""
    texts = spark.range(1).select(F.posexplode(F.array(*[F.lit(text) for _, text in templates])).alias("template", "text"))
    words = texts.select("template", license_words(F.col("text")).alias("words")).withColumn("length", F.size("words"))
    size = F.least("length", F.lit(GRAM))
    possible = F.col("length") - size + 1
    places = words.select("*", size.alias("size"), possible.alias("votes_possible"),
                          F.explode(F.sequence(F.lit(0), possible - 1)).alias("template_at"))
    gram = F.lit(None).cast("long")
    for n in range(2, GRAM + 1):
        gram = F.when(F.col("size") == n, _gram(F.col("words"), F.col("template_at"), n)).otherwise(gram)
    return places.select("template", "length", "votes_possible", "size", "template_at", gram.alias("gram"),
                         _opening(F.col("words"), F.col("template_at")).alias("opening"))


def _marks(openings: Iterable[int]) -> Column:
    """A bit for the first two words of every gram in the templates. Runs that start otherwise need no join."""
    marks = [0] * MARKS
    for opening in openings:
        marks[opening & MARKS - 1] |= 1 << (opening >> 58 & 63)
    signed = (str(m - (1 << 64) if m >> 63 else m) for m in marks)
    return F.split(F.lit(",".join(signed)), ",").cast("array<bigint>")


def _marked(words: Column, marks: Column) -> Column:
    """Places in ``words`` where a gram of a template may start."""
    def place(opening: Column, i: Column) -> Column:
        bits = F.get(marks, opening.bitwiseAND(MARKS - 1).cast("int"))
        return F.when(F.getbit(bits, F.shiftrightunsigned(opening, 58).cast("int")) == 1, i)

    openings = F.transform(words, lambda word, i: _opening(words, i))
    return F.filter(F.transform(openings, place), lambda i: i.isNotNull())


def _grams(words: Column, starts: Column, size: int) -> Column:
    return F.transform(starts, lambda i: F.struct(i.alias("at"), _gram(words, i, size).alias("gram")))


def scan(docs: DataFrame, carry: Sequence[str], templates: Sequence[tuple[str, str]] = tuple(NAMES + NOTICES),
         text: str = "text") -> DataFrame:
    """Every document with the places of license names and notices in its whole text.

    ``row`` holds the columns ``carry``; documents that repeat stay separate rows. ``n_words`` counts words, none for
    a null or empty text. ``places`` lists finds in order: ``template`` (its number in ``templates``, pairs of label
    and wording, of two words at least), ``label``, ``start`` and ``end`` (words from 0, end exclusive) and ``score``, the share of the
    template that stands there. Templates of under WORDS_PER_SLIP words count only where all their words stand in a
    row; longer ones from COVERED on, in a span of at most one and a half times their length.

    The templates are broadcast: their number is fixed and does not depend on the documents. Texts are never shuffled,
    only votes are, added up before. A name that is repeated very often gives one small row for each place.
    """
    votes = _votes(docs.sparkSession, templates)
    known = votes.select("size", "opening").collect()
    sizes, marks = sorted({size for size, _ in known}), _marks(opening for _, opening in known)
    words = docs.select(F.struct(*[F.col(f"`{c}`") for c in carry]).alias("row"),
                        license_words(F.col(f"`{text}`")).alias("words"))
    marked = words.select("row", "words", _marked(F.col("words"), marks).alias("starts"))
    grams = F.concat(*[_grams(F.col("words"), F.col("starts"), size) for size in sizes])
    grams = marked.select("row", F.monotonically_increasing_id().alias("id"), F.size("words").alias("n_words"),
                          grams.alias("grams"))
    # The outer explode and the left join keep documents without words or finds.
    met = (grams.select("row", "id", "n_words", F.explode_outer("grams").alias("g"))
           .select("row", "id", "n_words", F.col("g.at").alias("at"), F.col("g.gram").alias("gram"))
           .join(F.broadcast(votes), "gram", "left"))
    document = ["id", "row", "n_words"]
    template = ["template", "length", "votes_possible"]
    diagonals = met.groupBy(*document, *template, (F.col("at") - F.col("template_at")).alias("diagonal")).agg(
        F.count(F.lit(1)).alias("votes"), F.min("at").alias("first"), F.max(F.col("at") + F.col("size")).alias("end"))

    in_order = Window.partitionBy("id", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(in_order)
    starts = F.coalesce(apart > F.floor(F.col("length") / WORDS_PER_SLIP), F.lit(True))
    spans = (diagonals.withColumn("starts", starts.cast("int"))
             .withColumn("span", F.sum("starts").over(in_order))
             .groupBy(*document, *template, "span").agg(F.sum("votes").alias("votes"), F.min("first").alias("first"),
                                                        F.max("end").alias("end")))
    score = F.least(F.lit(1.0), F.col("votes") / F.col("votes_possible"))
    needed = F.when(F.col("length") < WORDS_PER_SLIP, 1.0).otherwise(COVERED)
    found = (score >= needed) & ((F.col("end") - F.col("first")) * 2 <= F.col("length") * 3)
    labels = F.array(*[F.lit(label) for label, _ in templates])
    place = F.struct(F.col("first").alias("start"), "end", "template", F.get(labels, F.col("template")).alias("label"),
                     score.alias("score"))
    return (spans.groupBy(*document).agg(F.array_sort(F.collect_list(F.when(found, place))).alias("places"))
            .select("row", F.col("n_words").cast("long").alias("n_words"), "places"))
