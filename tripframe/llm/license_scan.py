"""Licence notices in texts, found by a positional index of rare words.

A notice is known by its key phrases, which must all stand in a text word for
word. Each text is read once: the words that occur in any notice are set down with
their places, as the text's part of a positional index. How many texts hold each
of these words says how rare it is. Every phrase is then looked up by its rarest
word first: its places, less its place in the phrase, are where the phrase may
start. The places of the phrase's next rarest word are cut with these, and so on,
until none are left, which most texts reach at once, or every word has agreed.
Phrases of one notice must stand about as far apart as in the notice itself.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripframe.sources.storage import materialize


class Notice(NamedTuple):
    label: str
    text: str
    phrases: tuple[str, ...]


#: Usual wording of licence notices, in lower-case words, and what must stand in a
#: text for the notice to count.
NOTICES = (
    Notice("cc-by", "licensed under cc by", ("cc by",)),
    Notice("gpl", "licensed under the gnu general public license", ("general public license",)),
    Notice("reserved", "all rights reserved", ("all rights reserved",)),
    Notice("agpl", "gnu affero general public license", ("affero general public license",)),
    Notice(
        "apache-2.0",
        "licensed under the apache license version 2 0",
        ("apache license", "version 2 0"),
    ),
    Notice(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted",
        ("redistribution and use", "source and binary forms"),
    ),
    Notice("cc-by-nc", "licensed under cc by nc", ("cc by nc",)),
    Notice("cc-by-nd", "licensed under cc by nd", ("cc by nd",)),
    Notice("cc-by-sa", "licensed under cc by sa", ("cc by sa",)),
    Notice("cc0", "cc0 1 0 universal public domain dedication", ("cc0 1 0",)),
    Notice("gpl-3", "gnu general public license version 3", ("general public license", "version 3")),
    Notice("lgpl", "gnu lesser general public license", ("lesser general public license",)),
    Notice("mit", "released under the mit license", ("mit license",)),
    Notice(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
        ("permission is hereby granted", "free of charge", "copy of this software"),
    ),
    Notice("mpl-2.0", "mozilla public license v 2 0", ("mozilla public license",)),
    Notice("public-domain", "released into the public domain", ("into the public domain",)),
)

#: ASCII characters that separate words, and capitals, which become small letters.
APART = "".join(map(chr, range(128)))
APART = "".join(c for c in APART if not c.isalnum())
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: How many words two phrases of a notice may be out of place to each other, at least;
#: twice as many at most.
SLACK = 16

ADDED = ("n_words", "notices")


def words_of(text: Column) -> Column:
    """Runs of ASCII letters, digits and all characters beyond ASCII, with A-Z in
    lower case."""
    plain = F.translate(text, APART + CAPITALS, " " * len(APART) + CAPITALS.lower())
    return F.array_remove(F.split(plain, " "), "")


def indexed(df: DataFrame, text: str, notices: tuple[Notice, ...]) -> DataFrame:
    """Replace ``text`` by its number of words and the places of licence words."""
    vocabulary = sorted({word for notice in notices for word in notice.text.split()})
    placed = F.transform("__words", lambda w, i: F.struct(w.alias("word"), i.alias("place")))
    return (
        df.withColumn("__words", words_of(F.coalesce(F.col(text), F.lit(""))))
        .withColumn("n_words", F.size("__words").cast("long"))
        .withColumn("__index", F.filter(placed, lambda x: x["word"].isin(vocabulary)))
        .drop("__words", text)
    )


def rarity(index: DataFrame, notices: tuple[Notice, ...]) -> dict[str, float]:
    """Inverse document frequency of every licence word."""
    words = F.array_distinct(F.transform("__index", lambda x: x["word"]))
    found = index.select(F.explode(words).alias("word")).groupBy("word").count().collect()
    texts = {row["word"]: row["count"] for row in found}
    total = 1 + index.count()
    return {
        word: math.log(1 + total / (texts.get(word, 0) + 1))
        for notice in notices
        for word in notice.text.split()
    }


def by_rarity(notice: Notice, weights: dict[str, float]) -> Column:
    """A notice as a literal: its words and their weights in order, and each phrase
    as words with their places in the notice, rarest first."""
    words = notice.text.split()
    weight = [weights[word] for word in words]
    phrases = []
    for phrase in notice.phrases:
        first = len(notice.text.partition(phrase)[0].split())
        places = range(first, first + len(phrase.split()))
        phrases.append(
            F.array(
                *(
                    F.struct(F.lit(words[i]).alias("word"), F.lit(i).alias("place"))
                    for i in sorted(places, key=lambda i: -weight[i])
                )
            )
        )
    return F.struct(
        F.lit(notice.label).alias("label"),
        F.lit(len(notice.text.partition(notice.phrases[0])[0].split())).alias("first"),
        F.array(*map(F.lit, words)).alias("words"),
        F.array(*(F.lit(w / sum(weight)) for w in weight)).alias("weights"),
        F.array(*phrases).alias("phrases"),
    )


def starts(phrase: Column) -> Column:
    """Where the notice would start, for every place where all words of one of its
    phrases stand in order."""

    def places(word: Column) -> Column:
        same = F.filter("__index", lambda x: x["word"] == word["word"])
        return F.transform(same, lambda x: x["place"] - word["place"])

    return F.aggregate(
        F.slice(phrase, 2, F.size(phrase)),
        places(phrase[0]),
        lambda found, word: F.when(F.size(found) == 0, found).otherwise(
            F.array_intersect(found, places(word))
        ),
    )


def near(found: Column, other: Column) -> Column:
    """Whether two lists of starts hold a pair that is close together."""
    parts = F.transform(other, lambda s: F.floor(s / SLACK))
    around = F.flatten(F.transform(parts, lambda b: F.array(b - 1, b, b + 1)))
    return F.arrays_overlap(F.transform(found, lambda s: F.floor(s / SLACK)), around)


def agreement(notice: Column, start: Column) -> Column:
    """Share of a notice's words that stand at their places, rare words first."""
    return F.aggregate(
        "__index",
        F.lit(0.0),
        lambda total, x: total
        + F.when(
            F.get(notice["words"], x["place"] - start) == x["word"],
            F.get(notice["weights"], x["place"] - start),
        ).otherwise(0.0),
    )


def scan(df: DataFrame, text: str = "text", notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """Replace ``text`` by ``n_words`` and ``notices``, the licence notices found in it.

    Each notice has its ``label``, the ``places`` where its first key phrase starts
    (in words from 0, ascending), and a ``score`` from 0 to 1: how much of the usual
    wording stands around the first of them, rare words counting more.

    A NULL or empty text has no words and no notices. Every row is searched by itself,
    but repeated rows each count towards how rare a word is. Columns of ``df`` named
    like a new one are replaced; an empty table gives an empty one. Texts are read
    whole, and only places of licence words are kept of them.
    """
    kept = [c for c in df.columns if c == text or c.lower() not in ADDED]
    index = materialize(indexed(df.select(*kept), text, notices), "licence-words")
    weights = rarity(index, notices)
    known = F.array(*(by_rarity(notice, weights) for notice in notices))
    phrases = {phrase for notice in notices for phrase in notice.phrases}
    rarest = sorted({max(phrase.split(), key=weights.__getitem__) for phrase in phrases})
    words = F.transform("__index", lambda x: x["word"])
    looked_up = index.withColumn("__rare", F.filter(words, lambda word: word.isin(rarest)))

    def possible(notice: Column) -> Column:
        return F.forall(
            notice["phrases"], lambda phrase: F.array_contains("__rare", phrase[0]["word"])
        )

    def found(notice: Column) -> Column:
        first = starts(notice["phrases"][0])
        others = F.slice(notice["phrases"], 2, F.size(notice["phrases"]))
        together = (F.size(first) > 0) & F.forall(others, lambda other: near(first, starts(other)))
        return F.struct(
            notice.alias("notice"),
            F.when(together, F.array_sort(first)).alias("starts"),
        )

    tried = F.when(F.size("__rare") > 0, F.filter(known, possible))
    matched = F.filter(F.transform(tried, found), lambda n: F.size(n["starts"]) > 0)
    reported = F.transform(
        matched,
        lambda n: F.struct(
            n["notice"]["label"].alias("label"),
            F.transform(n["starts"], lambda s: s + n["notice"]["first"]).alias("places"),
            F.least(F.lit(1.0), agreement(n["notice"], n["starts"][0])).alias("score"),
        ),
    )
    notices_found = F.coalesce(reported, F.array())
    return looked_up.withColumn("notices", notices_found).drop("__index", "__rare")
