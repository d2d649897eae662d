"""Find license notices in documents: fixed phrases, and passages that contain most of a known notice.

A passage is a window of about the notice's length, which may run across line ends, since
notices are often wrapped.  A short notice must also name its license, for its other
words are ordinary ones.  Passages and notices are
compared as sets of words.  The join is exact: words are ordered from rare to frequent
over all candidates, so a passage that holds the threshold's share of a notice must
share one of the notice's first, rarest words (prefix filter), have enough words itself
(length filter) and enough of them left after the shared one (positional filter).  What
remains is counted word by word.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.llm.literal_table import literal_table
from vigia.operators.stored import saved

#: Phrases that name a license wherever their words stand together.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Words that name a license; a passage without all of them is no short notice of it.
NAMES = {"mit": ["mit"], "apache-2": ["apache"], "cc-by-nc": ["cc", "nc"], "gpl-3": ["gnu"]}
#: Different words up to which a notice is short; longer wording speaks for itself.
SHORT_NOTICE = 12

#: Usual notices, or their opening sentences.
NOTICES = [
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the software without restriction"),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("gpl-3", "This work is licensed under the GNU General Public License, version 3."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
]

#: Share of a notice's different words that a passage must hold.
CONTAINMENT = 0.8

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: str) -> list[str]:
    return list(dict.fromkeys(re.findall(WORD, text.lower())))


def _needed(words: list[str], containment: float) -> int:
    return math.ceil(len(words) * containment - 1e-9)


def _literal(words: list[str]) -> Column:
    return F.array(*[F.lit(w) for w in words])


def split_words(text: Column) -> Column:
    """The words of lower-case text, in order."""
    return F.array_remove(F.split(text, _GAP), "")


def phrase_places(text: Column, phrase: str) -> Column:
    """Word numbers (from 0) at which the words of ``phrase`` stand one after the other in lower-case ``text``."""
    words = phrase.split()

    def starts(held: Column) -> Column:
        first = F.filter(F.sequence(F.lit(0), F.size(held)), lambda at: F.get(held, at) == words[0])
        return F.filter(first, lambda at: F.slice(held, at + 1, len(words)) == _literal(words))

    # the outer array gives the split text a name, so that it is split once
    places = F.transform(F.array(split_words(text)), starts)[0]
    return F.when(text.rlike(_GAP.join(words)), places).otherwise(F.array().cast("array<int>"))


def _named(label: str, words: list[str]) -> list[str]:
    """The words that a passage must hold to be this notice."""
    return [w for w in NAMES.get(label, []) if len(words) <= SHORT_NOTICE and w in words]


def _known(notices: list[tuple[str, str]], containment: float) -> list[tuple[str, list[str], int]]:
    """Label, different words and window of each notice.

    A window has room for as large a share of added words as may be missing.
    """
    return [(label, words, math.ceil(len(re.findall(WORD, notice.lower())) / containment))
            for label, notice in notices if (words := _words(notice))]


def _containing(passages: DataFrame, known: list[tuple[str, list[str], int]], containment: float, key: str,
                place: str) -> DataFrame:
    """Passages (``key``, ``place``, ``words``) that hold enough of a notice, with its share.

    A passage counts for notices of its ``window`` only, and the words must lie within so
    many words of its ``content``.
    """
    passages = saved(passages)
    vocabulary = sorted({w for _, words, _ in known for w in words})
    counts = {r["word"]: r["count"] for r in passages.select(F.explode("words").alias("word")).groupBy("word").count().collect()}
    order = sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))
    rows = []
    for number, (label, words, window) in enumerate(known):
        words = sorted(words, key=order.index)
        needed = _needed(words, containment)
        named = " ".join(_named(label, words))
        rows += [(number, label, words, named, needed, window, at, word) for at, word in enumerate(words[: len(words) - needed + 1])]
    prefixes = literal_table(passages.sparkSession, rows,
                             ["notice", "label", "notice_words", "named", "needed", "notice_window", "notice_place", "word"])
    ordered = passages.withColumn("words", F.array_intersect(_literal(order), "words"))
    met = (ordered.select("*", F.posexplode("words").alias("word_place", "word"))
           .join(F.broadcast(prefixes), "word"))
    left = F.least(F.size("words") - F.col("word_place"), F.size("notice_words") - F.col("notice_place"))
    met = met.where((F.size("words") >= F.col("needed")) & (F.col("notice_place") + left >= F.col("needed")))
    met = met.where("window = notice_window")

    def held_from(start: Column) -> Column:
        words = F.array_intersect("notice_words", F.slice("content", start, F.col("window")))
        return F.when(F.size(F.array_except(F.array_remove(F.split("named", " "), ""), words)) == 0, F.size(words)).otherwise(0)

    starts = F.sequence(F.lit(1), F.greatest(F.size("content") - F.col("window") + 1, F.lit(1)))
    held = F.array_max(F.transform(starts, held_from))
    return (met.withColumn("held", held).where("held >= needed")
            .groupBy(key, place, "notice", "label")
            .agg(F.max(F.col("held") / F.size("notice_words")).alias("share")))


def matching_windows(documents: DataFrame, notices: list[tuple[str, str]] = NOTICES,
                     containment: float = CONTAINMENT, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Places where a notice stands, wrapped or not: document, first word of the block, notice, label, share.

    Blocks of two windows less a word begin at every window's length, so each window
    lies whole in one of them; ``start`` is the first word of the block.
    """
    known = _known(notices, containment)

    def blocks(held: Column, window: int) -> Column:
        own = [words for _, words, size in known if size == window]
        vocabulary = _literal(sorted({w for words in own for w in words}))
        fewest = min(_needed(words, containment) for words in own)

        def content(start: Column) -> Column:
            return F.slice(held, start + 1, 2 * window - 1)

        starts = F.filter(F.sequence(F.lit(0), F.size(held), F.lit(window)),
                          lambda start: F.size(F.array_intersect(vocabulary, content(start))) >= fewest)
        return F.transform(starts, lambda start: F.struct(
            F.lit(window).alias("window"), start.alias("start"), content(start).alias("content"),
            F.array_intersect(vocabulary, content(start)).alias("words")))

    windows = sorted({window for _, _, window in known})
    # the outer array gives the split text a name, so that it is split once
    found = F.transform(F.array(split_words(F.lower(text))), lambda held: F.concat(*[blocks(held, w) for w in windows]))[0]
    found = documents.select(F.col(key), F.explode(found).alias("block"))
    return _containing(found.select(key, "block.*"), known, containment, key, "start")


def license_labels(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: number of words, places of license phrases, labels and the best share of a notice.

    Null and empty texts have no words and no labels.  The score is 1 where a phrase
    stands, else the largest share of a notice that a passage holds, else 0.
    """
    lowered = F.lower(F.coalesce(F.col(text), F.lit("")))
    places = {phrase: f"__places_{number}" for number, phrase in enumerate(PHRASES)}
    base = (documents.select(F.col(key), lowered.alias("__text"))
            .select(key, F.size(split_words(F.col("__text"))).cast("long").alias("n_words"),
                    *[phrase_places(F.col("__text"), phrase).alias(name) for phrase, name in places.items()]))
    every = F.concat(*places.values())
    named = F.array_compact(F.array(*[F.when(F.size(places[p]) > 0, F.lit(label)) for p, label in PHRASES.items()]))
    base = base.select(key, "n_words", F.size(every).cast("long").alias("n_base"),
                       F.array_min(every).cast("long").alias("first_word"),
                       F.array_max(every).cast("long").alias("last_word"), F.array_sort(F.array_distinct(named)).alias("named"))
    notices = (matching_windows(documents, key=key, text=text).groupBy(key)
               .agg(F.collect_set("label").alias("found"), F.max("share").alias("share")))
    joined = base.join(notices, key, "left")
    labels = F.array_sort(F.array_union("named", F.coalesce("found", F.array().cast("array<string>"))))
    return joined.select(
        key, "n_words", "n_base", "first_word", "last_word", F.array_join("named", ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices of every document."""
    return license_labels(spark.read.parquet(f"{tables_dir}/documents.parquet"))
