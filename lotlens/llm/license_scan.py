"""Find licence notices by where their rarest words stand to each other.

Every template has phrases that must stand in it. The two words of these that are rarest in the
corpus are its entries in an index from words to templates and offsets. A file's licence words are
looked up there; where both words of a template point to the same start, the phrases are compared word by
word. All of it is built-in expressions over the row's own words, so no row leaves its partition.
"""

from __future__ import annotations

import re
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words are runs of letters, digits and characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NOTICES = "array<struct<template: int, at: int, words: int>>"


@dataclass(frozen=True)
class Template:
    """A notice's wording and the phrases that must stand in it, the whole wording if none are named."""

    label: str
    wording: str
    phrases: tuple[str, ...] = ()

    def parts(self) -> tuple[list[str], list[tuple[int, list[str]]]]:
        """The words from the first phrase on, and each phrase with its offset in them."""
        words, phrases = words_of(self.wording), [words_of(p) for p in self.phrases or (self.wording,)]
        held = [(next(i for i in range(len(words)) if words[i : i + len(p)] == p), p) for p in phrases]
        first = min(at for at, _ in held)
        return words[first:], [(at - first, p) for at, p in held]


#: Names of licences.
NAMES = (
    Template("gpl", "GNU General Public License"),
    Template("apache", "Apache License"),
    Template("cc-by", "CC BY"),
    Template("mit", "MIT License"),
)
#: Versions, and notices that don't name their licence.
DETAILS = (
    Template("gpl-2.0", "GNU General Public License version 2"),
    Template("gpl-3.0", "GNU General Public License version 3"),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("agpl", "GNU Affero General Public License"),
    Template("apache-2.0", "Apache License Version 2.0"),
    Template("mpl-2.0", "Mozilla Public License v. 2.0"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by", "Creative Commons Attribution"),
    Template("bsd", "BSD License"),
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
             ("permission is hereby granted free of charge", "obtaining a copy of this software")),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted",
             ("redistribution and use in source and binary forms", "are permitted")),
    Template("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
             ("permission to use copy modify and or distribute this software", "with or without fee")),
    Template("unlicense", "This is free and unencumbered software released into the public domain"),
)


def words_of(text: str) -> list[str]:
    return re.findall(WORD, text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase)))


def _words(text: Column) -> Column:
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))


def word_frequencies(docs: DataFrame, text: str, words: list[str]) -> dict[str, int]:
    """In how many rows each of the given words occurs."""
    present = docs.select(F.explode(F.array_intersect(F.lit(words), _words(F.col(text)))).alias("word"))
    return {r["word"]: r["count"] for r in present.groupBy("word").count().collect()}


def _index(templates: list[Template], frequency: dict[str, int]) -> tuple[dict, dict]:
    """For the rarest word of each template, and for the second rarest: word -> [(template, offset)]."""
    rarest, second = {}, {}
    for number, template in enumerate(templates):
        _, phrases = template.parts()
        places = {w: at + i for at, phrase in reversed(phrases) for i, w in reversed(list(enumerate(phrase)))}
        ranked = sorted(places, key=lambda w: (frequency.get(w, 0), w))
        for index, word in ((rarest, ranked[0]), (second, ranked[min(1, len(ranked) - 1)])):
            index.setdefault(word, []).append((number, places[word]))
    return rarest, second


def _starts(words: Column, index: dict) -> Column:
    """(template, start) for each of the row's words that is in the index."""
    posting = lambda number, offset: F.struct(F.lit(number).alias("template"), F.lit(offset).alias("at"))
    postings = F.create_map(*(x for word, held in index.items() for x in (F.lit(word), F.array(*(posting(*p) for p in held)))))
    # The place after the last word is null and in no index.
    places = F.filter(F.sequence(F.lit(0), F.size(words)), lambda i: F.coalesce(F.get(words, i).isin(*index), F.lit(False)))
    return F.flatten(F.transform(places, lambda i: F.transform(
        F.element_at(postings, F.get(words, i)), lambda p: F.struct(p["template"].alias("template"), (i - p["at"]).alias("at")))))


def find_notices(docs: DataFrame, templates: list[Template], text: str = "text", **kept: Column) -> DataFrame:
    """Per row the columns ``kept``, ``n_words`` and ``notices``, ordered: the template's number, its first word's place and how many words of its wording stand in place.

    Every place where a template's phrases stand is found, overlapping ones too. A null text has no words.
    Repeated rows have the same notices, and no rows give an empty table.
    """
    parts = [t.parts() for t in templates]
    frequency = word_frequencies(docs, text, sorted({w for _, phrases in parts for _, p in phrases for w in p}))
    rarest, second = _index(templates, frequency)
    wordings = F.lit([words for words, _ in parts])
    phrases = F.array(*(F.array(*(F.struct(F.lit(at).alias("at"), F.lit(p).alias("words")) for at, p in held)) for _, held in parts))

    rows = docs.select(*(c.alias(k) for k, c in kept.items()), _words(F.col(text)).alias("_words"))
    rows = rows.withColumn("_first", _starts(F.col("_words"), rarest))
    words, found = F.col("_words"), F.filter("_first", lambda s: s["at"] >= 0)
    met = F.when(F.size(found) > 0, F.array_intersect(found, _starts(words, second)))
    stands = lambda s: F.forall(F.get(phrases, s["template"]), lambda p: F.slice(words, s["at"] + p["at"] + 1, F.size(p["words"])) == p["words"])
    in_place = lambda s: F.size(F.filter(
        F.arrays_zip(F.get(wordings, s["template"]).alias("a"), F.slice(words, s["at"] + 1, F.size(F.get(wordings, s["template"]))).alias("b")),
        lambda pair: F.coalesce(pair["a"] == pair["b"], F.lit(False))))
    notices = F.array_sort(F.transform(F.filter(met, stands), lambda s: F.struct(s["template"], s["at"], in_place(s))))
    return rows.select(*kept, F.size("_words").cast("long").alias("n_words"), F.coalesce(notices.cast(NOTICES), F.array().cast(NOTICES)).alias("notices"))


def labels(notices: Column, templates: list[Template]) -> Column:
    """The notices' labels, each once, in order, joined by commas."""
    names = F.lit([t.label for t in templates])
    return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: F.get(names, n["template"])))), ",")


def confidence(notices: Column) -> Column:
    """From 0 without a notice towards 1; every two words of the longest one in place halve the doubt."""
    return 1 - F.pow(F.lit(2.0), -F.coalesce(F.array_max(F.transform(notices, lambda n: n["words"])), F.lit(0)) / 2)
