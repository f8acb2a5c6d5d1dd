"""Licence scan by a positional index of rare words.

Each licence is known by a few phrases. How many documents hold each of their
words is counted over the whole input, and the rarest words of a phrase become
its anchors. An anchor found in a document proposes where the phrase would
start. Where two different anchors of a sentence agree on a start, its words are
checked one by one, and its key phrase has to stand there. So
texts without rare licence words are read once and never compared.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Phrases that name a licence; every place where their words stand in a row counts.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Sentences of licence texts, each with the key phrase that must stand in it word by word.
SENTENCES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": (
        "mit", "permission is hereby granted free of charge"),
    "you may not use this file except in compliance with the license you may obtain a copy of the license at": (
        "apache", "except in compliance with the license"),
    "this program is free software you can redistribute it and or modify it under the terms of the gnu": (
        "gpl", "free software you can redistribute it"),
    "redistribution and use in source and binary forms with or without modification are permitted": (
        "bsd", "redistribution and use in source and binary forms"),
    "under the terms of the gnu general public license as published by the free software foundation either version 2 of the license": (
        "gpl-2", "gnu general public license as published by the free software foundation either version 2"),
    "under the terms of the gnu general public license as published by the free software foundation either version 3 of the license": (
        "gpl-3", "gnu general public license as published by the free software foundation either version 3"),
    "under the terms of the gnu lesser general public license as published by the free software foundation": (
        "lgpl", "gnu lesser general public license"),
    "under the terms of the gnu affero general public license as published by the free software foundation": (
        "agpl", "gnu affero general public license"),
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products": (
        "bsd-3", "may be used to endorse or promote products"),
    "this source code form is subject to the terms of the mozilla public license": ("mpl", "mozilla public license"),
    "this is free and unencumbered software released into the public domain": (
        "unlicense", "unencumbered software released into the public domain"),
    "this work is licensed under a creative commons attribution": ("cc-by", "creative commons attribution"),
}
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
ANCHORS = 3
#: Different anchors of a sentence that have to agree on where it starts.
AGREEING = 2
#: Share of a sentence's words that must stand at their places.
LEAST_SCORE = 0.7

_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[list(b"0123456789abcdefghijklmnopqrstuvwxyz") + list(range(128, 256))] = True


def _pattern(words) -> re.Pattern:
    """Any of the given words, standing alone."""
    inside = rb"[0-9a-z\x80-\xff]"
    return re.compile(rb"(?<!%s)(?:%s)(?!%s)" % (inside, b"|".join(sorted(words)), inside))


def _templates() -> list[tuple[list[bytes], str, list[bytes], bool]]:
    """Words, label and key words of every phrase, and whether it names a licence."""
    words = lambda phrase: phrase.encode().split()
    return [(words(p), label, words(p), True) for p, label in NAMES.items()] + \
        [(words(p), label, words(key), False) for p, (label, key) in SENTENCES.items()]


def _text(value: pa.Scalar) -> bytes:
    return (value.as_py() or "").encode("utf-8", "surrogatepass").lower()


def document_counts(docs: DataFrame) -> dict[bytes, int]:
    """In how many rows each word of the known phrases occurs; there are a hundred such words or so."""
    vocabulary = {word for words, *_ in _templates() for word in words}
    pattern = _pattern(vocabulary)

    def run(batches):
        counts = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(set(pattern.findall(_text(text))))
        yield pa.RecordBatch.from_arrays([pa.array([w.decode() for w in counts], pa.string()),
                                          pa.array(counts.values(), pa.int64())], ["word", "n"])

    counted = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(run, "word string, n long")
    return {r.word.encode(): r.n for r in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()}


class LicenceIndex:
    """Postings of anchor words: which phrase, and how far from its start."""

    def __init__(self, counts: dict[bytes, int]):
        self.templates = _templates()
        self.postings: dict[bytes, list[tuple[int, int]]] = {}
        for number, (words, _, key, naming) in enumerate(self.templates):
            rarest = sorted(set(words), key=lambda w: (counts.get(w, 0), w))[:1 if naming else ANCHORS]
            for place, word in enumerate(words):
                if word in rarest:
                    self.postings.setdefault(word, []).append((number, place))
        self.anchors = _pattern(self.postings)

    def scan(self, data: bytes) -> tuple[list[tuple[int, str]], set[str], float]:
        """Places and labels of naming phrases, labels of sentences, and the best share of words in place."""
        if not self.anchors.search(data):
            return [], set(), 0.0
        words = WORD.findall(data)
        votes: dict[tuple[int, int], set[bytes]] = {}
        for at, word in enumerate(words):
            for number, place in self.postings.get(word, ()):
                votes.setdefault((number, at - place), set()).add(word)
        named, labels, score = [], set(), 0.0
        for (number, start), agreed in votes.items():
            template, label, key, naming = self.templates[number]
            if not naming and len(agreed) < AGREEING:
                continue
            if naming:
                if start >= 0 and words[start:start + len(template)] == template:
                    named.append((start, label))
                    score = 1.0
            else:
                here = words[max(0, start):start + len(template)]
                fitting = sum(a == b for a, b in zip(here, template[max(0, -start):])) / len(template)
                if fitting >= LEAST_SCORE and any(here[i:i + len(key)] == key for i in range(len(here))):
                    labels.add(label)
                    score = max(score, fitting)
        return named, labels, score


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licences in every row of ``docs(doc_id, text)``.

    Returns doc_id, n_words, n_base (places of naming phrases), first_word and
    last_word (least and greatest of their starts, null without any), base_labels,
    labels (those of licence sentences too; both sorted and joined by commas) and
    score (best share of a phrase's words found in place). A null text counts as
    empty. Rows that repeat a doc_id or have none are scanned like all others.
    """
    index = docs.sparkSession.sparkContext.broadcast(document_counts(docs))

    def run(batches):
        licences = LicenceIndex(index.value)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                data = _text(text)
                inside = _IN_WORD[np.frombuffer(data, dtype=np.uint8)]
                n = int(np.count_nonzero(inside[1:] & ~inside[:-1])) + bool(len(inside) and inside[0])
                named, labels, score = licences.scan(data)
                starts, own = [start for start, _ in named], {label for _, label in named}
                rows.append((n, len(named), min(starts, default=None), max(starts, default=None),
                             ",".join(sorted(own)), ",".join(sorted(own | labels)), score))
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            columns = zip(*rows) if rows else [[]] * 7
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, kind) for c, kind in zip(columns, kinds)]],
                ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
             "score double")


def document_licences(spark: SparkSession, table_dir: str) -> DataFrame:
    """Licences named or quoted in every document."""
    return scan_licences(spark.read.parquet(f"{table_dir}/documents.parquet"))
