"""Alignment of two tokenizers: which of their tokens cover the same bytes of a text.

Tokens of both are sorted by where they start. Where one starts at or after the
greatest end so far, a new group begins: the shortest stretches of text that both
tokenizers cut out alike. Within a group, each start adds the overlap of the
tokens that both have open there. All texts of a batch are aligned at once, as the
tokens of either side cover the same bytes without a gap.

How many documents link a pair of ids tells true matches from chance ones. Pairs
are counted over the corpus, and each document gets the counts of its own.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from wellspring.llm.byte_pairs import PATTERN
from wellspring.llm.lookups import add_rest, most_frequent
from wellspring.session import ScratchTables, write_scratch

#: Linked pairs that every task looks up by itself.
COMMON_PAIRS = 500_000
#: A pair is one number: the id of the first tokenizer, and 20 bits for that of the second.
ID_BITS = 20
SEPARATORS = (",", "|", ";", "")


def byte_of_character() -> dict[str, int]:
    """What byte each character of a byte-level vocabulary stands for: printable ones themselves, others from 256 on."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenizerPair:
    """A byte-level tokenizer in JSON (A) and a sentencepiece model (B), with the bytes of their tokens.

    Ids of such a JSON vocabulary are in the order of its merges, so the faster
    ``tiktoken`` gives the same ids from it. Strings of special tokens are ordinary text.
    """

    def __init__(self, first: str, second: bytes):
        content, byte = json.loads(first), byte_of_character()
        special = {token["content"] for token in content["added_tokens"]}
        ranks = {bytes(map(byte.__getitem__, token)): i for token, i in content["model"]["vocab"].items() if token not in special}
        self.first = tiktoken.Encoding("first", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.second = SentencePieceProcessor(model_proto=second)
        own = {i: token for token, i in ranks.items()}
        self.first_bytes = [own.get(i, b"") for i in range(max(own) + 1)]
        self.second_bytes = [self._piece_bytes(i) for i in range(self.second.get_piece_size())]
        self.sizes = [np.array(list(map(len, tokens)), dtype=np.int64) for tokens in (self.first_bytes, self.second_bytes)]
        self.names = [np.array([[f"{i}{s}" for i in range(len(tokens))] for s in SEPARATORS], dtype=object)
                      for tokens in (self.first_bytes, self.second_bytes)]

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> list[tuple[list[int], list[int]]]:
        """Ids of both for each text with a space in front; none of either unless both give its bytes again."""
        both = []
        for text, second in zip(texts, self.second.encode(texts, num_threads=1)):
            spaced = f" {text}"
            first, data = self.first.encode_ordinary(spaced), spaced.encode()
            whole = text and b"".join(map(self.first_bytes.__getitem__, first)) == data \
                and b"".join(map(self.second_bytes.__getitem__, second)) == data
            both.append((first, second) if whole else ([], []))
        return both


@lru_cache(maxsize=1)
def _pair(first: str, second: bytes) -> TokenizerPair:
    return TokenizerPair(first, second)


def coalesce(starts: np.ndarray, ends: np.ndarray, side: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Groups and overlaps of two gapless runs of intervals over the same stretch.

    Takes starts, ends and the side (0 or 1) of all intervals. Returns their order by
    start, the group of each in that order, and the indices of the first and second
    interval of every overlap.
    """
    order = np.lexsort((side, starts))
    start, reach = starts[order], np.maximum.accumulate(ends[order])
    begins = np.ones(len(order), dtype=bool)
    begins[1:] = start[1:] >= reach[:-1]
    last = np.ones(len(order), dtype=bool)
    last[:-1] = start[1:] > start[:-1]
    opened = [order[np.maximum.accumulate(np.where(side[order] == s, np.arange(len(order)), 0))[last]] for s in (0, 1)]
    return order, np.cumsum(begins) - 1, *opened


def align(tokenizers: TokenizerPair, texts: list[str]) -> dict[str, list | np.ndarray]:
    """Numbers of tokens, groups and links of each text, its groups as text, and its distinct pairs with their times."""
    encoded = tokenizers.encode(texts)
    counts = np.array([[len(ids) for ids in both] for both in encoded], dtype=np.int64)
    ids = [np.array([i for both in encoded for i in both[s]], dtype=np.int64) for s in (0, 1)]
    ends = [np.cumsum(tokenizers.sizes[s][ids[s]]) for s in (0, 1)]
    starts = [e - tokenizers.sizes[s][i] for s, (e, i) in enumerate(zip(ends, ids))]
    doc = np.concatenate([np.repeat(np.arange(len(texts)), counts[:, s]) for s in (0, 1)])
    side = np.repeat([0, 1], [len(i) for i in ids])
    every = np.concatenate(ids)
    order, group, first, second = coalesce(np.concatenate(starts), np.concatenate(ends), side)

    listed = np.argsort(2 * group + side[order], kind="stable")
    place, group = order[listed], group[listed]
    separator = np.full(len(place), 3)
    new_group, other_doc = group[1:] != group[:-1], doc[place[1:]] != doc[place[:-1]]
    separator[:-1] = np.select([other_doc, new_group, side[place[1:]] != side[place[:-1]]], [3, 2, 1], 0)
    names = np.empty(len(place), dtype=object)
    for s in (0, 1):
        own = side[place] == s
        names[own] = tokenizers.names[s][separator[own], every[place[own]]]
    names, at = names.tolist(), np.concatenate([[0], np.cumsum(counts.sum(axis=1))]).tolist()
    begins = np.concatenate([[True], new_group])[:len(place)]

    linked = (doc[first] << 2 * ID_BITS) | (every[first] << ID_BITS) | every[second]
    pairs, times = np.unique(linked, return_counts=True)
    return {"counts": counts, "n_groups": np.bincount(doc[place[begins]], minlength=len(texts)),
            "n_links": np.bincount(doc[first], minlength=len(texts)),
            "groups": ["".join(names[a:b]) for a, b in zip(at, at[1:])],
            "pairs": pairs & ((1 << 2 * ID_BITS) - 1), "times": times,
            "ends": np.searchsorted(pairs >> 2 * ID_BITS, np.arange(len(texts) + 1))}


def _lists(ends: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int64()))


def _aligned(docs: DataFrame, first: str, second: bytes) -> DataFrame:
    """Every row's alignment, with its distinct pairs of linked ids and how often each is linked."""
    shared = docs.sparkSession.sparkContext.broadcast((first, second))
    numbers = ["n_a", "n_b", "n_groups", "n_links"]

    def run(batches):
        tokenizers = _pair(*shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                part = batch.slice(start, 64)
                found = align(tokenizers, part.column(1).to_pylist())
                columns = [*found["counts"].T, found["n_groups"], found["n_links"]]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *[pa.array(c, pa.int64()) for c in columns], pa.array(found["groups"], pa.string()),
                     _lists(found["ends"], found["pairs"]), _lists(found["ends"], found["times"])],
                    ["doc_id", *numbers, "groups", "pairs", "times"])

    aligned = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")) \
                  .mapInArrow(run, f"doc_id long, {', '.join(f'{n} long' for n in numbers)}, groups string, "
                                   "pairs array<long>, times array<long>")
    digest = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    return aligned.withColumn("groups_sha256", digest).drop("groups").withColumn("row", F.monotonically_increasing_id())


def count_pairs(aligned: DataFrame) -> DataFrame:
    """(pair, docs, best): in how many rows each pair is linked, and 1 if no other pair of its first id is in more, else 0."""
    def count(batches):
        for batch in batches:
            pairs, docs = np.unique(batch.column(0).flatten().to_numpy(), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs, pa.int64()), pa.array(docs, pa.int64())], ["pair", "docs"])

    pairs = aligned.select("pairs").mapInArrow(count, "pair long, docs long").groupBy("pair").agg(F.sum("docs").alias("docs"))
    most = F.max("docs").over(Window.partitionBy(F.shiftright("pair", ID_BITS)))
    return pairs.withColumn("best", (F.col("docs") == most).cast("long"))


def align_tokenizers(docs: DataFrame, first: str, second: bytes) -> DataFrame:
    """Align the tokens that two tokenizers make of every row of ``docs(doc_id, text)``.

    ``first`` is the content of a byte-level tokenizer file in JSON, ``second`` that of
    a sentencepiece model. Returns doc_id, n_a and n_b (tokens of both), n_groups,
    n_links (overlapping token pairs), n_best (links to the id that the first one is
    linked with in most rows), count_sum (rows that hold a link's pair, over all
    links) and groups_sha256. Texts have a space in front, as the second tokenizer
    reads them. A text that is null, empty or not given back by its tokens has none of
    them, zeros and no digest. Rows that repeat a doc_id or have none are aligned like
    all others; other columns are ignored.
    """
    tables = ScratchTables(docs.sparkSession)
    aligned = tables.write(_aligned(docs, first, second), "aligned")
    pairs = tables.write(count_pairs(aligned), "pairs")
    common = most_frequent(pairs, "docs", COMMON_PAIRS).toArrow().sort_by("pair")
    known = docs.sparkSession.sparkContext.broadcast([c.to_numpy() for c in common.columns])
    numbers = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "row"]

    def look_up(batches):
        keys, docs_with, best = known.value
        for batch in batches:
            pairs, times = (batch.column(n).flatten().to_numpy() for n in ("pairs", "times"))
            row = np.repeat(np.arange(batch.num_rows), batch.column("pairs").value_lengths().to_numpy())
            at = np.minimum(np.searchsorted(keys, pairs), max(len(keys) - 1, 0))
            found = keys[at] == pairs if len(keys) else np.zeros(len(pairs), dtype=bool)
            sums = [np.zeros(batch.num_rows, dtype=np.int64) for _ in range(2)]
            for total, value in zip(sums, (best, docs_with)):
                np.add.at(total, row[found], times[found] * value[at[found]])
            rest = pa.StructArray.from_arrays([pa.array(pairs[~found]), pa.array(times[~found])], ["pair", "times"])
            ends = np.searchsorted(row[~found], np.arange(batch.num_rows + 1))
            yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in numbers], *map(pa.array, sums),
                                              pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rest)],
                                             [*numbers, "n_best", "count_sum", "rest"])

    kept = aligned.select(*numbers, "pairs", "times")
    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept.schema if f.name in numbers)
    found = tables.write(kept.mapInArrow(look_up, f"{types}, n_best long, count_sum long, rest array<struct<pair:long,times:long>>"),
                         "partly-counted")
    counted = add_rest(found, pairs, "pair", {"n_best": F.col("times") * F.col("best"), "count_sum": F.col("times") * F.col("docs")})
    counted = write_scratch(counted.select(*numbers[:5], "n_best", "count_sum", "groups_sha256"), "alignment")
    tables.remove()
    return counted


def document_alignment(spark: SparkSession, table_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Alignment of a byte-level and a sentencepiece tokenizer over all documents."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as first, \
            open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as second:
        return align_tokenizers(spark.read.parquet(f"{table_dir}/documents.parquet"), first.read(), second.read())
