"""License notices in text, by exact set-similarity join with templates.

A text carries a template when a run of its words, at most half as long again
as the template, holds at least ``threshold`` of the template's distinct words.
Line breaks do not matter, as notices are often wrapped.  Words are put in one
global order, rarest first by their frequency in the whole corpus.  A text can
only reach the threshold if it holds one of a template's few rarest words
(prefix filter), has enough words (length filter) and meets the first common
word early enough in that order (positional filter); only such texts are
searched for the run.

Licenses often differ in a single word.  A template therefore names words that
must be there (``needs``) and words that make it another license (``bars``).
"""

from __future__ import annotations

import math
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.llm.text import alnum_words, utf8_values
from ordercraft.sources.tables import read_table

THRESHOLD = 0.8
# How much longer than a template its run of words may be.
SLACK = 1.5


@dataclass(frozen=True)
class Template:
    """Wording of a notice, with lower-case words that decide about it."""

    text: str
    needs: str = ""
    bars: str = ""


_NOT_PLAIN_CC = "noncommercial nc sharealike sa noderivatives noderivs nd"
_GPL_NOTICE = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public "
               "License as published by the Free Software Foundation, either version 3 of the License, or any later version")

# Wording of common notices, by license.
TEMPLATES = {
    "agpl-3.0": [Template("licensed under the GNU Affero General Public License, version 3", needs="affero 3"),
                 Template(_GPL_NOTICE.format("Affero "), needs="affero 3"),
                 Template("SPDX-License-Identifier: AGPL-3.0", needs="agpl 3")],
    "apache-2.0": [Template("Licensed under the Apache License, Version 2.0", needs="apache 2"),
                   Template("you may not use this file except in compliance with the License"),
                   Template("distributed under the License is distributed on an AS IS BASIS WITHOUT WARRANTIES OR CONDITIONS"),
                   Template("SPDX-License-Identifier: Apache-2.0", needs="apache 2")],
    "bsd": [Template("Redistribution and use in source and binary forms, with or without modification, are permitted"),
            Template("SPDX-License-Identifier: BSD-3-Clause", needs="bsd"), Template("SPDX-License-Identifier: BSD-2-Clause", needs="bsd")],
    "cc-by-4.0": [Template("licensed under a Creative Commons Attribution 4.0 International License", needs="attribution 4",
                           bars=_NOT_PLAIN_CC)],
    "cc-by-nc-4.0": [Template("Licensed under CC BY-NC 4.0", needs="nc 4", bars="sa nd"),
                     Template("licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
                              needs="attribution noncommercial 4", bars="sharealike noderivatives noderivs")],
    "cc-by-sa-4.0": [Template("Licensed under CC BY-SA 4.0", needs="sa 4", bars="nc"),
                     Template("licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
                              needs="attribution sharealike 4", bars="noncommercial")],
    "gpl-3.0": [Template("This work is licensed under the GNU General Public License, version 3", needs="gnu 3", bars="lesser affero"),
                Template("This work is licensed under the GNU General Public License v3", needs="gnu v3", bars="lesser affero"),
                Template(_GPL_NOTICE.format(""), needs="gnu 3", bars="lesser affero"),
                Template("SPDX-License-Identifier: GPL-3.0", needs="gpl 3")],
    "lgpl-3.0": [Template("licensed under the GNU Lesser General Public License, version 3", needs="lesser 3"),
                 Template(_GPL_NOTICE.format("Lesser "), needs="lesser 3"),
                 Template("SPDX-License-Identifier: LGPL-3.0", needs="lgpl 3")],
    "mit": [Template("Released under the MIT License", needs="mit"), Template("SPDX-License-Identifier: MIT", needs="mit"),
            Template("Permission is hereby granted, free of charge, to any person obtaining a copy of this software")],
}
# Phrases whose every place is reported, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

_NOTICES = pa.struct([("n_words", pa.int64()), ("places", pa.list_(pa.int64())), ("phrases", pa.list_(pa.string())),
                      ("licenses", pa.list_(pa.string())), ("containment", pa.float64())])
_NOTICES_DDL = ("struct<n_words: bigint, places: array<bigint>, phrases: array<string>, licenses: array<string>, "
                "containment: double>")


class Templates:
    """Templates with their words in global order, rarest first."""

    def __init__(self, templates: dict[str, list[Template]], frequency: dict[bytes, int], threshold: float):
        self.rows = []
        self.by_prefix: dict[bytes, list[int]] = {}
        for label, template in ((label, t) for label, listed in templates.items() for t in listed):
            wording = alnum_words(template.text.encode())
            words = sorted(set(wording), key=lambda w: (frequency.get(w, 0), w))
            need = math.ceil(threshold * len(words) - 1e-9)
            for word in words[:len(words) - need + 1]:
                self.by_prefix.setdefault(word, []).append(len(self.rows))
            self.rows.append((label, words, need, frozenset(template.needs.encode().split()),
                              frozenset(template.bars.encode().split()), math.ceil(SLACK * len(wording))))

    def candidates(self, words: set[bytes]) -> list[int]:
        """Numbers of the templates of which ``words`` hold enough."""
        found = []
        for k in {k for word in words & self.by_prefix.keys() for k in self.by_prefix[word]}:
            _, wanted, need, needs, _, _ = self.rows[k]
            if len(words) < need or not words.issuperset(needs):
                continue
            common = 0
            for at, word in enumerate(wanted):
                common += word in words
                if common + len(wanted) - at - 1 < need:
                    break
            else:
                found.append(k)
        return found

    def in_text(self, words: list[bytes]) -> dict[str, float]:
        """Labels of the templates that a text carries, with the largest share
        of a template's words in one run."""
        found: dict[str, float] = {}
        # Only what the whole text holds can be held by a part of it.
        for k in self.candidates(set(words)):
            label, wanted, need, needs, bars, width = self.rows[k]
            seen = bars.union(wanted)
            run: deque[tuple[int, bytes]] = deque()
            held: Counter = Counter()
            for at, word in enumerate(words):
                if word not in seen:
                    continue
                if word in bars:
                    run.clear()
                    held.clear()
                    continue
                run.append((at, word))
                held[word] += 1
                while run[0][0] <= at - width:
                    gone = run.popleft()[1]
                    held[gone] -= 1
                    if not held[gone]:
                        del held[gone]
                if len(held) >= need and needs <= held.keys():
                    found[label] = max(found.get(label, 0.0), len(held) / len(wanted))
        return found


def word_frequencies(documents: DataFrame, text: str, words: set[bytes]) -> dict[bytes, int]:
    """In how many of all documents each of ``words`` occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for value in utf8_values(batch.column(0)):
                seen.update(words.intersection(alnum_words(value)))
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())],
                                         names=["word", "n"])

    counts = documents.select(text).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r["word"]): r["n"] for r in counts.collect()}


def _places(words: list[bytes], phrase: list[bytes]) -> list[int]:
    at, found = -1, []
    while True:
        try:
            at = words.index(phrase[0], at + 1)
        except ValueError:
            return found
        if words[at:at + len(phrase)] == phrase:
            found.append(at)


def find_notices(text: Column, templates: Templates, phrases: dict[str, str] | None = None) -> Column:
    """For each text its ``n_words``, the ``places`` (word numbers) and labels
    (``phrases``) of fixed phrases, the ``licenses`` of matching templates and
    the largest ``containment``.  Null text has no words and no notices."""
    wanted = [(p.encode().split(), label) for p, label in (PHRASES if phrases is None else phrases).items()]

    def notices(value: bytes | None) -> dict:
        words = alnum_words(value)
        known = set(words)
        places, labels, found = [], set(), {}
        for phrase, label in wanted:
            if known.issuperset(phrase) and (here := _places(words, phrase)):
                places += here
                labels.add(label)
        if not known.isdisjoint(templates.by_prefix):
            found = templates.in_text(words)
        return {"n_words": len(words), "places": sorted(places), "phrases": sorted(labels),
                "licenses": sorted(found), "containment": max(found.values(), default=0.0)}

    @F.arrow_udf(_NOTICES_DDL)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([notices(v) for v in utf8_values(texts)], type=_NOTICES)

    return scan(text)


def scan_licenses(documents: DataFrame, text: str = "text", templates: dict[str, list[Template]] | None = None,
                  threshold: float = THRESHOLD) -> DataFrame:
    """Add ``notices`` (see :func:`find_notices`) to every document.

    The corpus is read twice: once for the frequencies that order the
    templates' words, once to match.  Nothing is shuffled but those counts.
    """
    templates = TEMPLATES if templates is None else templates
    vocabulary = {w for texts in templates.values() for t in texts for w in alnum_words(t.text.encode())}
    ordered = Templates(templates, word_frequencies(documents, text, vocabulary), threshold)
    return documents.withColumn("notices", find_notices(F.col(text), ordered))


def scan_licenses_job(spark: SparkSession, source: str) -> DataFrame:
    """License phrases and matching license templates of every document."""
    found = scan_licenses(read_table(spark, source, "documents").select("doc_id", "text"))
    n = F.col("notices")
    return found.select(
        "doc_id", n["n_words"].alias("n_words"), F.size(n["places"]).cast("long").alias("n_base"),
        F.array_min(n["places"]).alias("first_word"), F.array_max(n["places"]).alias("last_word"),
        F.array_join(n["phrases"], ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(n["phrases"], n["licenses"])), ",").alias("labels"),
        F.when(F.size(n["places"]) > 0, 1.0).otherwise(n["containment"]).alias("score"))
