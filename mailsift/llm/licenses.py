"""Licence notices in texts, also where words were added, dropped or changed.

Every run of words in every text is hashed and joined with the runs of the
notice templates. A run that stands at word p of a text and at word q of a
template votes for the diagonal p - q. A notice gives many votes on one
diagonal, or on neighbouring ones where a word is missing or added, which are
merged. A span counts if it holds enough of the template within its length.

One missing word breaks most runs of a notice of a few words. Such a notice
always names its licence, so the name gives the diagonal there, and the words
around it are compared in order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailsift.llm.hashing import LETTER_OR_DIGIT, chunks, in_order, ngram_hashes, word_hashes

RUN = 3
DRIFT = 3
COVERAGE = 0.6
SHORT_COVERAGE = 0.7

#: Phrases that name a licence wherever they stand, and the label of each.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: The sentences by which each licence is usually declared.
TEMPLATES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("mit", "Released under the MIT License"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("public-domain", "This is free and unencumbered software released into the public domain"),
]

#: Notices of a few words: label, words that must not be missing, and text. The last of these words gives the place.
SHORT_TEMPLATES = [
    ("apache-2.0", "apache", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "licensed apache 2", "Licensed under Apache 2.0"),
    ("bsd", "bsd", "Released under the BSD License"),
    ("cc-by-nc", "cc by nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc", "commons noncommercial", "Licensed under the Creative Commons Attribution-NonCommercial License"),
    ("cc-by-sa", "cc by sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-sa", "commons sharealike", "Licensed under the Creative Commons Attribution-ShareAlike License"),
    ("gpl", "gpl", "Released under the GPL License"),
    ("gpl", "licensed gpl", "Licensed under the GPL"),
    ("mit", "mit license", "Released under the MIT License"),
    ("mit", "mit license", "Available under the terms of the MIT License"),
    ("mit", "licensed mit", "Licensed under MIT"),
    ("mpl-2.0", "mozilla", "Licensed under the Mozilla Public License, Version 2.0"),
    ("mpl-2.0", "licensed mpl", "Licensed under the MPL 2.0"),
    ("public-domain", "released domain", "Released into the public domain"),
    ("public-domain", "dedicated domain", "Dedicated to the public domain"),
]


def _hashed(texts: list[str]) -> list[np.ndarray]:
    words, first = word_hashes(pa.array(texts, pa.string()), LETTER_OR_DIGIT)
    return [words[a:b] for a, b in zip(first[:-1], first[1:])]


def phrase_places(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, and ``places``: label and first word of every phrase in each text."""
    phrases = list(zip(PHRASES.values(), _hashed(list(PHRASES))))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, places = [np.zeros(0, np.int64)], []
            for start, stop in chunks(batch.column("text")):
                words, first = word_hashes(batch.column("text")[start:stop], LETTER_OR_DIGIT)
                found: list[list[dict]] = [[] for _ in range(stop - start)]
                for label, phrase in phrases:
                    at = np.arange(max(len(words) - len(phrase) + 1, 0))
                    for k, word in enumerate(phrase):
                        at = at[words[at + k] == word]
                    rows = np.searchsorted(first, at, side="right") - 1
                    for row, place in zip(rows.tolist(), at.tolist()):
                        if place + len(phrase) <= first[row + 1]:
                            found[row].append({"label": label, "word": int(place - first[row])})
                lengths.append(np.diff(first))
                places += found
            kind = pa.list_(pa.struct({"label": pa.string(), "word": pa.int64()}))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.concatenate(lengths)), pa.array(places, kind)], ["doc_id", "n_words", "places"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(find, f"doc_id {kind}, n_words long, places array<struct<label:string,word:long>>")


def _runs(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``word`` and ``run`` of every run of words: where it begins and its hash."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in chunks(batch.column("text")):
                words, first = word_hashes(batch.column("text")[start:stop], LETTER_OR_DIGIT)
                sizes = np.maximum(np.diff(first) - RUN + 1, 0)
                row = np.repeat(np.arange(stop - start), sizes)
                word = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                runs = ngram_hashes(words, RUN)[first[row] + word] if len(row) else np.zeros(0, np.uint64)
                ids = batch.column("doc_id").take(pa.array(row + start))
                yield pa.RecordBatch.from_arrays([ids, pa.array(word), pa.array(runs.view(np.int64))], ["doc_id", "word", "run"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(emit, f"doc_id {kind}, word long, run long")


def short_notices(documents: DataFrame, templates: list[tuple[str, str, str]] = SHORT_TEMPLATES) -> DataFrame:
    """Notices of a few words, with the columns of :func:`notices`.

    ``coverage`` is the share of the template's words that the span holds in order.
    """
    known = [
        (label, name.tolist(), words.tolist(), words.tolist().index(int(name[-1])))
        for (label, _, _), name, words in zip(templates, _hashed([name for _, name, _ in templates]), _hashed([text for _, _, text in templates]))
    ]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for start, stop in chunks(batch.column("text")):
                words, first = word_hashes(batch.column("text")[start:stop], LETTER_OR_DIGIT)
                places = {key: np.flatnonzero(words == np.uint64(key)) for key in {name[-1] for _, name, _, _ in known}}
                for label, name, template, at in known:
                    spare = len(template) // 2
                    for place in places[name[-1]].tolist():
                        row = int(np.searchsorted(first, place, side="right")) - 1
                        low, high = max(place - at - spare, int(first[row])), min(place - at + len(template) + spare, int(first[row + 1]))
                        span = words[low:high].tolist()
                        held = in_order(template, span)
                        if held < SHORT_COVERAGE * len(template):
                            continue
                        while in_order(template, span[1:]) == held:
                            span, low = span[1:], low + 1
                        while in_order(template, span[:-1]) == held:
                            span = span[:-1]
                        if in_order(name, span) == len(name) and len(span) <= 1.5 * len(template):
                            rows.append(start + row)
                            begin = low - int(first[row])
                            found.append({"label": label, "first_word": begin, "last_word": begin + len(span) - 1, "coverage": held / len(template)})
            kind = pa.struct({"label": pa.string(), "first_word": pa.int64(), "last_word": pa.int64(), "coverage": pa.float64()})
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(rows, pa.int64())), *pa.array(found, kind).flatten()], ["doc_id", *(f.name for f in kind)])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(find, f"doc_id {kind}, label string, first_word long, last_word long, coverage double")


def notices(documents: DataFrame, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """Licence notices in texts: ``doc_id``, ``label``, ``first_word``, ``last_word``, ``coverage``.

    ``coverage`` is the share of the template's runs of words that the span
    holds. A span may be at most half longer than its template. Words are
    letters and digits, A-Z as a-z, counted from 0.
    """
    rows = [
        (number, label, place, int(run), len(words) - RUN + 1)
        for number, ((label, _), words) in enumerate(zip(templates, _hashed([text for _, text in templates])))
        for place, run in enumerate(ngram_hashes(words, RUN).view(np.int64))
    ]
    known = documents.sparkSession.createDataFrame(rows, "template int, label string, place int, run long, runs int")
    by_diagonal = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(by_diagonal) > DRIFT
    # The templates are a fixed short list, so every task can hold them.
    return (
        _runs(documents)
        .join(F.broadcast(known), "run")
        .groupBy("doc_id", "template", "label", "runs", (F.col("word") - F.col("place")).alias("diagonal"))
        .agg(F.collect_set("place").alias("places"), F.min("word").alias("low"), F.max("word").alias("high"))
        .withColumn("span", F.count_if(apart).over(by_diagonal))
        .groupBy("doc_id", "template", "label", "runs", "span")
        .agg(F.size(F.array_distinct(F.flatten(F.collect_set("places")))).alias("held"), F.min("low").alias("low"), F.max("high").alias("high"))
        .filter((F.col("held") >= COVERAGE * F.col("runs")) & (F.col("high") - F.col("low") + RUN <= 1.5 * (F.col("runs") + RUN - 1)))
        .select("doc_id", "label", F.col("low").alias("first_word"), (F.col("high") + RUN - 1).alias("last_word"), (F.col("held") / F.col("runs")).alias("coverage"))
    )


def scan(documents: DataFrame) -> DataFrame:
    """Licences of every document, one row per row of ``documents``.

    ``places`` lists the phrases, ``notices`` the labels that templates add and
    ``score`` is 1 where a phrase stands, else the best coverage of a notice, 0
    without one. Null and empty texts have no words and no licence. Rows that
    repeat a ``doc_id`` share what is found for it.
    """
    found = notices(documents).unionByName(short_notices(documents)).groupBy("doc_id").agg(F.collect_set("label").alias("notices"), F.max("coverage").alias("coverage"))
    return phrase_places(documents).join(found, "doc_id", "left").select(
        "doc_id",
        "n_words",
        "places",
        F.coalesce("notices", F.array().cast("array<string>")).alias("notices"),
        F.when(F.size("places") > 0, F.lit(1.0)).otherwise(F.coalesce("coverage", F.lit(0.0))).alias("score"),
    )
