"""Licence notices in documents, found by the positions of their rarest words."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from fleethealth.llm.text import folded_words, utf8

#: Phrases that name a licence wherever they stand.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Label, key phrase that must stand in the notice, and the notice's wording.
TEMPLATES = (
    ("gpl", "gnu general public license", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "gnu general public license", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("lgpl", "gnu lesser general public license", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("apache", "apache license", "Licensed under the Apache License, Version 2.0"),
    ("mit", "mit license", "Released under the MIT License."),
    ("mit", "permission is hereby granted free of charge", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("bsd", "redistribution and use in source and binary forms", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("isc", "permission to use copy modify and or distribute this software", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("mpl", "mozilla public license", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("cc-by", "creative commons attribution", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by-nc", "cc by nc", "Licensed under CC BY-NC 4.0."),
    ("cc-by-sa", "cc by sa", "Licensed under CC BY-SA 4.0."),
    ("unlicense", "released into the public domain", "This is free and unencumbered software released into the public domain."),
)
_WORDS = [folded_words(text.encode()) for _, _, text in TEMPLATES]
_PHRASE_WORDS = [frozenset(phrase.encode().split()) for _, phrase, _ in TEMPLATES]
VOCABULARY = frozenset(w for words in _WORDS for w in words)

FOUND = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("n_base", T.LongType()),
        T.StructField("first_word", T.LongType()),
        T.StructField("last_word", T.LongType()),
        T.StructField("base_labels", T.ArrayType(T.StringType())),
        T.StructField("labels", T.ArrayType(T.StringType())),
        T.StructField("score", T.DoubleType()),
    ]
)
_FOUND_TYPE = pa.struct(
    [(n, pa.int64()) for n in ("n_words", "n_base", "first_word", "last_word")]
    + [("base_labels", pa.list_(pa.string())), ("labels", pa.list_(pa.string())), ("score", pa.float64())]
)


def phrase_starts(words: list[bytes], phrase: str) -> list[int]:
    """The word numbers at which a phrase's words stand one after the other."""
    text, sought = b" %s " % b" ".join(words), f" {phrase} ".encode()
    starts, at = [], text.find(sought)
    word, seen = 0, 0
    while at >= 0:
        word += text.count(b" ", seen, at)
        seen = at
        starts.append(word)
        at = text.find(sought, at + 1)
    return starts


class LicenseIndex:
    """Postings of the templates' words by position, with each word's inverse document frequency.

    A template is looked up in a document by the ``rarest`` of its words that the document has, and
    by the two rarest of its key phrase. Each of their places there proposes where the notice would
    begin; a beginning that two of them agree on is checked for the key phrase. The phrase's own words
    agree wherever it stands, so no other words in the text can hide it.
    """

    def __init__(self, documents: int, containing: dict[bytes, int], rarest: int = 4) -> None:
        self.idf = {w: math.log((documents + 1) / (containing.get(w, 0) + 1)) + 1 for w in VOCABULARY}
        self.rarest = rarest
        self.ranked = [sorted(set(words), key=lambda w: (-self.idf[w], w)) for words in _WORDS]
        self.phrase_ranked = [[w for w in ranked if w in phrase][:2] for ranked, phrase in zip(self.ranked, _PHRASE_WORDS, strict=True)]
        self.places = [{w: [at for at, x in enumerate(words) if x == w] for w in words} for words in _WORDS]

    def notices(self, words: list[bytes]) -> dict[str, float]:
        """Labels of the notices in a text, each with the largest IDF-weighted share of a template that is there."""
        known = VOCABULARY.intersection(words)
        postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for t, phrase in enumerate(_PHRASE_WORDS):
            if phrase <= known:
                for word in {*[w for w in self.ranked[t] if w in known][: self.rarest], *self.phrase_ranked[t]}:
                    postings[word] += [(t, at) for at in self.places[t][word]]
        if not postings:
            return {}
        votes = Counter((t, at - place) for at, w in enumerate(words) if w in postings for t, place in postings[w])
        found: dict[str, float] = {}
        for (t, start), n in votes.items():
            if n < 2:
                continue
            label, phrase, _ = TEMPLATES[t]
            template = _WORDS[t]
            here = words[max(0, start) : start + len(template)]
            if not phrase_starts(here, phrase):
                continue
            same = sum(self.idf[w] for i, w in enumerate(template) if 0 <= start + i < len(words) and words[start + i] == w)
            found[label] = max(found.get(label, 0.0), same / sum(self.idf[w] for w in template))
        return found

    def scan(self, data: bytes) -> dict:
        words = folded_words(data)
        places = {label: phrase_starts(words, phrase) for phrase, label in PHRASES.items()}
        starts = [s for found in places.values() for s in found]
        named = {label for label, found in places.items() if found}
        notices = self.notices(words)
        return {
            "n_words": len(words), "n_base": len(starts), "first_word": min(starts, default=None), "last_word": max(starts, default=None),
            "base_labels": sorted(named), "labels": sorted(named | notices.keys()),
            "score": max([0.5 * bool(named), *notices.values()]),
        }


@arrow_udf(T.ArrayType(T.BinaryType()))
def _license_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        yield pa.array([sorted(VOCABULARY.intersection(folded_words(x.as_py()))) for x in texts], pa.list_(pa.binary()))


def build_index(docs: DataFrame) -> LicenseIndex:
    """Count in how many documents each template word occurs; the counts are as many as the templates' words."""
    present = docs.select(_license_words(utf8(docs["text"])).alias("words"))
    # Every document counts once under a null word, which gives their number in the same pass.
    counted = present.select(F.explode(F.array_append("words", F.lit(None).cast("binary"))).alias("word")).groupBy("word").count()
    counts = {None if r["word"] is None else bytes(r["word"]): r["count"] for r in counted.collect()}
    return LicenseIndex(counts.pop(None, 0), counts)


def licenses(text: Column, index: LicenseIndex) -> Column:
    """Licence phrases and notices in a text column, as a struct.

    ``n_base`` counts the places of the phrases that name a licence, ``first_word`` and
    ``last_word`` are the smallest and largest word number at which one starts, null without any.
    ``labels`` adds the licences whose notices were found to ``base_labels``; both are sorted.
    ``score`` is the share of the best-matched notice's wording that is there, weighted by rarity,
    and 0.5 at least if a phrase is. Null counts as empty. Every row is judged by itself, repeated ones
    too, over its whole text; the worker holds one text's words at a time. No rows give no result.
    """

    @arrow_udf(FOUND)
    def scanned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([index.scan(x.as_py()) for x in texts], _FOUND_TYPE)

    return scanned(utf8(text))
