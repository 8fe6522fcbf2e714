"""Licence notices in documents, by named phrases and by an exact set-similarity join.

A line of text matches a notice if it contains at least ``CONTAINED`` of the
notice's distinct words and among them those that name the licence, as notices of
different licences share most others.  Notices may be wrapped, so they are also
looked for in overlapping runs of words, short ones in short runs.  The join finds all matches with few comparisons:
words are ordered by how many lines have them, rarest first; a match must share
a word among the first few of both sides (prefix filter), have enough words
(length filter), and have enough of them left after the shared one (positional
filter).  Everything runs as DataFrame expressions; only the small table of
notices is broadcast.
"""

from __future__ import annotations

from functools import reduce
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.sources.tables import read_table

CONTAINED = 0.8
#: Notices of fewer distinct words are short: across lines they are sought in short runs, as few words may meet by chance.
SHORT = 10


class Notice(NamedTuple):
    """A usual wording with its label; a match has all words of ``named`` and none of ``unless``."""

    label: str
    text: str
    named: str = ""
    unless: str = ""


#: Phrases whose words stand one after the other, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Usual wordings of notices, in lower case and without punctuation.
NOTICES = [
    Notice("all-rights-reserved", "all rights reserved", "reserved"),
    Notice("apache", "licensed under the apache license version 2 0", "apache"),
    Notice("apache", "licensed under the apache license version 2 0 the license you may not use this file except in"
                     " compliance with the license", "apache"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted"
                  " provided that the following conditions are met"),
    Notice("cc-by", "this work is licensed under a creative commons attribution 4 0 international license",
           "attribution", unless="noncommercial commercial nc"),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "nc"),
    Notice("cc-by-nc", "this work is licensed under a creative commons attribution noncommercial 4 0 international"
                       " license", "noncommercial"),
    Notice("cc-by-nc", "this work is licensed under a creative commons attribution non commercial 4 0 international"
                       " license", "commercial"),
    Notice("gpl", "this work is licensed under the gnu general public license version 3", "gnu"),
    Notice("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu"
                  " general public license as published by the free software foundation", "gnu"),
    Notice("mit", "released under the mit license", "mit"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and"
                  " associated documentation files to deal in the software without restriction"),
    Notice("mpl", "licensed under the mozilla public license version 2 0", "mozilla"),
]

_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The words of ``text`` in lower case; null has none."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), _BETWEEN), "")


def _starts(found: Column, phrase: str) -> Column:
    """Positions in the array of words ``found`` at which ``phrase`` stands."""
    def here(i: Column) -> Column:
        return reduce(Column.__and__, [F.get(found, i + k) == word for k, word in enumerate(phrase.split())])

    return F.when(F.size(found) > 0, F.filter(F.sequence(F.lit(0), F.size(found) - 1), here)).otherwise(
        F.array().cast("array<int>"))


def phrase_places(text: Column, phrases: dict[str, str]) -> Column:
    """An array with a struct of ``label`` and ``word`` for each place of each phrase in ``text``."""
    # Only a text in which a phrase stands needs its list of words.
    rare = F.rlike(F.lower(text), F.lit("|".join(_BETWEEN.join(phrase.split()) for phrase in phrases)))
    none = F.array().cast("array<struct<label: string, word: int>>")

    def labelled(found: Column, phrase: str) -> Column:
        return F.transform(_starts(found, phrase), lambda i: F.struct(
            F.lit(phrases[phrase]).alias("label"), i.alias("word")))

    def places(found: Column) -> Column:
        return F.concat(*[labelled(found, phrase) for phrase in phrases])

    return F.when(rare, F.flatten(F.transform(F.array(words(text)), places))).otherwise(none)


def notice_table(spark: SparkSession, notices: list[Notice]) -> DataFrame:
    """``(notice, label, words, named, unless)`` with the distinct words of each notice."""
    def listed(text: str) -> Column:
        return F.array(*[F.lit(word) for word in dict.fromkeys(text.split())]).cast("array<string>")

    rows = [F.struct(F.lit(i).alias("notice"), F.lit(n.label).alias("label"), listed(n.text).alias("words"),
                     listed(n.named).alias("named"), listed(n.unless).alias("unless")) for i, n in enumerate(notices)]
    return spark.range(1).select(F.inline(F.array(*rows)))


def _runs(text: Column, vocabulary: Column, length: int) -> Column:
    """The words of ``vocabulary`` in runs of ``text`` that hold any ``length`` words in a row."""
    def cut(found: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(found) - length - 1, F.lit(0)), F.lit(length))
        return F.transform(starts, lambda at: F.array_intersect(vocabulary, F.slice(found, at + 1, 2 * length)))

    return F.flatten(F.transform(F.array(words(text)), cut))


def _run_blocks(docs: DataFrame, vocabulary: Column, notices: list[Notice]) -> DataFrame:
    """``(doc_id, line, short, mine)`` for the runs of words in which ``notices`` of one size class are sought."""
    length = max(len(n.text.split()) for n in notices)
    runs = _runs(F.col("text"), vocabulary, length)
    if all(n.named for n in notices):
        # Only texts with a name of a licence need runs.
        names = "|".join(sorted({n.named.split()[0] for n in notices}))
        runs = F.when(F.rlike(F.lower("text"), F.lit(f"(?:^|{_BETWEEN})(?:{names})(?:{_BETWEEN}|$)")), runs)
    return docs.select("doc_id", F.lit(None).cast("int").alias("line"),
                       F.lit(_is_short(notices[0])).alias("short"), F.explode(runs).alias("mine"))


def _is_short(notice: Notice) -> bool:
    return len(set(notice.text.split())) < SHORT


def notice_matches(docs: DataFrame, notices: list[Notice] = NOTICES, contained: float = CONTAINED) -> DataFrame:
    """``(doc_id, line, label, containment)`` for every line that contains a notice's words.

    ``line`` is null for a run of words, which may go over several lines.
    """
    spark = docs.sparkSession
    vocabulary = sorted({word for n in notices for word in f"{n.text} {n.named} {n.unless}".split()})
    lines = docs.select("doc_id", F.posexplode(F.split(F.lower("text"), "\n")).alias("line", "text"))
    known = lines.select(F.explode(F.array_intersect(F.array(*map(F.lit, vocabulary)), F.split("text", _BETWEEN))).alias("word"))
    # One row per word of the notices, whatever the number of documents.
    counts = {row.word: row["count"] for row in known.groupBy("word").count().collect()}
    ranked = F.array(*map(F.lit, sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))))
    least = min(ceil(contained * len(set(n.text.split())) - 1e-9) for n in notices)

    sized = notice_table(spark, notices).select(
        "notice", "label", "named", "unless", F.array_intersect(ranked, F.col("words")).alias("notice_words"),
        F.size("words").alias("size"), F.ceil(F.size("words") * contained - 1e-9).alias("needed"))
    heads = (sized.select("*", F.posexplode("notice_words").alias("notice_at", "word"))
             .where("notice_at <= size - needed"))
    blocks = lines.select("doc_id", "line", F.lit(None).cast("boolean").alias("short"),
                          F.array_intersect(ranked, F.split("text", _BETWEEN)).alias("mine"))
    for short in (True, False):
        some = [n for n in notices if _is_short(n) == short]
        if some:
            blocks = blocks.union(_run_blocks(docs, ranked, some))
    mine = blocks.where(F.size("mine") >= least).select("*", F.posexplode("mine").alias("line_at", "word"))
    overlap = F.size(F.array_intersect("mine", "notice_words"))
    return (mine.join(F.broadcast(heads), "word")
            .where(f"size(mine) >= needed and (short is null or short = (size < {SHORT}))")
            .where("least(size - notice_at, size(mine) - line_at) >= needed")
            .where((overlap >= F.col("needed")) & (F.size(F.array_except("named", "mine")) == 0)
                   & ~F.arrays_overlap("unless", "mine"))
            .select("doc_id", "line", "label", (overlap / F.col("size")).alias("containment")).distinct())


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the places of licence phrases, the labels of phrases and notices, and a score.

    The score is the largest share of a notice's words in one line or run, of at least ``CONTAINED``, or 0.
    Documents with the same id share the labels of notices.
    """
    docs = read_table(spark, data_dir, "documents")
    found = (notice_matches(docs).groupBy(F.col("doc_id").alias("found_id"))
             .agg(F.collect_set("label").alias("found_labels"), F.max("containment").alias("containment")))
    text = F.coalesce("text", F.lit(""))
    based = docs.select("doc_id", F.size(words(text)).cast("bigint").alias("n_words"),
                        phrase_places(text, PHRASES).alias("places"))
    base = F.array_sort(F.array_distinct(F.col("places")["label"]))
    none = F.array().cast("array<string>")
    return (based.join(found, based["doc_id"].eqNullSafe(found["found_id"]), "left")
            .select("doc_id", "n_words", F.size("places").cast("bigint").alias("n_base"),
                    F.array_min(F.col("places")["word"]).cast("bigint").alias("first_word"),
                    F.array_max(F.col("places")["word"]).cast("bigint").alias("last_word"),
                    F.concat_ws(",", base).alias("base_labels"),
                    F.concat_ws(",", F.array_sort(F.array_distinct(F.concat(base, F.coalesce("found_labels", none))))).alias("labels"),
                    F.coalesce("containment", F.lit(0.0)).alias("score")))
