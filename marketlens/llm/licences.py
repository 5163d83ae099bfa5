"""Licence notices in texts, found through the rarest words of licence templates.

Every template (a licence's name, or the passage that opens its text) is looked up by those of its words that
the fewest documents contain. Each such word of a text votes for the place where the template would start. Where
enough votes agree, the template's key phrases are verified. Common words ("mit" is one in German) cost
nothing, and a word changed, added or left out in a licence text does no harm.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import read_documents, text_or_empty

#: Phrases that name a licence outright, with the licence's label.
NAMED = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Names of further licences, which add labels but don't count as named.
IMPLIED = {
    "bsd license": "bsd",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "boost software license": "boost",
    "creative commons attribution": "cc-by",
}
#: Passages of licence texts: label, passage, and the phrases of it of which one must stand unchanged.
PASSAGES = [
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction",
        ["software and associated documentation files", "deal in the software without restriction"],
    ),
    (
        "boost",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
        "accompanying documentation covered by this license (the Software) to use, reproduce, display, distribute, execute, "
        "and transmit the Software",
        ["accompanying documentation covered by this license", "display distribute execute and transmit"],
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies",
        ["for any purpose with or without fee", "this permission notice appear in all copies"],
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met",
        ["redistribution and use in source", "permitted provided that the following conditions"],
    ),
    (
        "zlib",
        "In no event will the authors be held liable for any damages arising from the use of this software. Permission is "
        "granted to anyone to use this software for any purpose, including commercial applications",
        ["authors be held liable for any damages", "granted to anyone to use this software"],
    ),
    (
        "apache",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
        ["not use this file except in compliance", "you may obtain a copy of the license"],
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, "
        "use, compile, sell, or distribute this software",
        ["free and unencumbered software", "anyone is free to copy modify publish"],
    ),
    (
        "cc0",
        "has dedicated the work to the public domain by waiving all of his or her rights to the work worldwide under "
        "copyright law",
        ["dedicated the work to the public domain", "rights to the work worldwide under copyright law"],
    ),
    (
        "cc0",
        "Affirmer hereby overtly, fully, permanently, irrevocably and unconditionally waives, abandons, and surrenders all "
        "of Affirmer's Copyright and Related Rights",
        ["permanently irrevocably and unconditionally waives", "abandons and surrenders all of affirmer"],
    ),
]
RAREST, AGREEING = 8, 4  # words that a passage is looked up by, and how many must agree on its start
SLACK = 3  # words that may be added or missing between those that agree
_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PLACES = "array<struct<start:bigint,label:string>>"


@dataclass(frozen=True)
class Template:
    """Words that tell a licence: all of them as they stand, or, with ``keys``, most of them and one key phrase."""

    label: str
    words: tuple[str, ...]
    keys: tuple[str, ...] = ()
    named: bool = False

    def rarest(self, frequency: dict[str, int]) -> list[int]:
        """The places of the words to look the template up by; of equally rare words the longest."""
        places = sorted(range(len(self.words)), key=lambda i: (frequency[self.words[i]], -len(self.words[i]), i))
        return places[: RAREST if self.keys else 1]


def templates() -> list[Template]:
    """All licence names and passages as templates."""
    names = [Template(label, tuple(phrase.split()), named=phrase in NAMED) for phrase, label in (NAMED | IMPLIED).items()]
    cut = lambda text: tuple(word for word in re.split(_SEPARATORS, text.lower()) if word)
    return names + [Template(label, cut(text), tuple(keys)) for label, text, keys in PASSAGES]


def _words() -> Column:
    return F.array_remove(F.split(F.translate(text_or_empty(), _UPPER, _LOWER), _SEPARATORS), "")


def document_frequencies(docs: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """In how many documents each word of the templates stands; the words are few, so the counts are too."""
    found = F.array_intersect(_words(), F.lit(vocabulary))
    counts = docs.select(F.explode(found).alias("word")).groupBy("word").count().collect()
    return dict.fromkeys(vocabulary, 0) | {row["word"]: row["count"] for row in counts}


def _postings(known: list[Template], frequency: dict[str, int]) -> dict[str, list[tuple[int, int]]]:
    """For each rare word the templates that are looked up by it, with its place there."""
    postings: dict[str, list[tuple[int, int]]] = {}
    for number, template in enumerate(known):
        for place in template.rarest(frequency):
            postings.setdefault(template.words[place], []).append((number, place))
    return postings


def _votes(postings: dict[str, list[tuple[int, int]]]) -> Column:
    """Sorted (template, start) of each template that a rare word of ``_words`` speaks for."""
    entry = lambda number, place: F.struct(F.lit(number).alias("template"), F.lit(place).alias("place"))
    held = F.create_map(*[x for word, at in postings.items() for x in (F.lit(word), F.array(*[entry(*a) for a in at]))])
    standing = F.filter(F.transform("_words", lambda word, i: F.struct(word.alias("word"), i.alias("at"))), lambda x: F.array_contains(F.lit(list(postings)), x.word))
    starts = lambda x: F.transform(held[x.word], lambda p: F.struct(p.template.alias("template"), (x.at - p.place).alias("start")))
    return F.array_sort(F.flatten(F.transform(standing, starts)))


def _verified(number: int, template: Template) -> Column:
    """(start, label) wherever ``_votes`` agree on the template and its key phrases stand."""
    size = len(template.words)
    if template.keys:
        last = lambda k: F.get("_votes", k + (AGREEING - 1))
        agreed = lambda v, k: (v.template == number) & (last(k).template == number) & (last(k).start - v.start <= SLACK)
        near = lambda start: F.array_join(F.slice("_words", F.greatest(start - SLACK, F.lit(0)) + 1, size + 3 * SLACK), " ")
        stands = lambda start: near(start).rlike("|".join(rf"(?<!\S){key}(?!\S)" for key in template.keys))
    else:
        agreed = lambda v, k: (v.template == number) & (v.start >= 0)
        stands = lambda start: F.slice("_words", start + 1, size) == F.lit(list(template.words))
    starts = F.filter(F.transform(F.filter("_votes", agreed), lambda v: v.start), stands)
    return F.transform(starts, lambda start: F.struct(F.greatest(start, F.lit(0)).cast("long").alias("start"), F.lit(template.label).alias("label")))


def find_licences(docs: DataFrame) -> DataFrame:
    """``docs`` without their texts, with what stands in them.

    ``n_words``; ``named`` and ``implied``: arrays of (start, label) of the licences named outright and of those
    that other names and passages tell, words counted from 0; ``score``: 0 without any, rising towards 1 with their
    number. NULL and empty texts have no words.
    """
    known = templates()
    postings = _postings(known, document_frequencies(docs, sorted({word for t in known for word in t.words})))
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("text", "n_words", "named", "implied", "score", "_words", "_votes", "_names", "_passages")]
    votes = F.when(F.arrays_overlap("_words", F.lit(list(postings))), _votes(postings))
    read = docs.select(*others, _words().alias("_words")).select("*", F.size("_words").cast("long").alias("n_words"), votes.alias("_votes"))

    def places(wanted: list[tuple[int, Template]]) -> Column:
        return F.when(F.size("_votes") > 0, F.concat(*[_verified(*t) for t in wanted])).otherwise(F.array().cast(_PLACES))

    numbered = list(enumerate(known))
    found = read.select(
        "*",
        places([t for t in numbered if t[1].named]).alias("named"),
        places([t for t in numbered if not t[1].named and not t[1].keys]).alias("_names"),
        places([t for t in numbered if t[1].keys]).alias("_passages"),
    ).drop("_words", "_votes")
    # Votes a few words apart speak for the same passage; the first stands for it.
    before = lambda k: F.get("_passages", k - 1)
    again = lambda p, k: (k > 0) & F.coalesce((before(k).label == p.label) & (p.start - before(k).start).between(0, SLACK), F.lit(False))
    merged = found.withColumn("implied", F.concat("_names", F.filter("_passages", lambda p, k: ~again(p, k)))).drop("_names", "_passages")
    count = F.size("named") + F.size("implied")
    return merged.withColumn("score", count / (count + F.lit(1.0)))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document names, with the number and places of the notices."""
    labels = lambda found: F.array_join(F.array_sort(F.array_distinct(found)), ",")
    return find_licences(read_documents(spark, tables_dir).select("doc_id", "text")).select(
        "doc_id",
        "n_words",
        F.size("named").cast("long").alias("n_base"),
        F.array_min("named.start").alias("first_word"),
        F.array_max("named.start").alias("last_word"),
        labels(F.col("named.label")).alias("base_labels"),
        labels(F.concat("named.label", "implied.label")).alias("labels"),
        "score",
    )
