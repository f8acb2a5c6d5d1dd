"""Best-fit packing of documents into training sequences of several permitted lengths.

Pieces are placed from the longest to the shortest, each into the open sequence
that it fills best. If none has room, a new one is opened at the length with the
least cost for each unit that it is likely to hold, and in the end every sequence
is cut down to the shortest permitted length that holds its contents.

Documents are dealt by a hash of their id to shards of a bounded number of rows
that are packed independently. Only ids and lengths move, and what the shards
leave unfilled is a few sequences each.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LENGTHS = (2048, 4096, 8192, 16384)
SHARD_ROWS = 50_000


def sequence_cost(length: int) -> float:
    """Cost of one sequence: its units, attention that grows with the square, and a fixed share."""
    return length * (1 + length / 32768) + 256


def best_fit(pieces: list[int], lengths: tuple[int, ...] = LENGTHS,
             cost: Callable[[int], float] = sequence_cost) -> list[tuple[int, list[int]]]:
    """Pack piece sizes, none above the greatest length; return each sequence's length and its pieces' indices."""
    lengths = tuple(sorted(lengths))
    costs = {length: cost(length) for length in lengths}
    room: list[list[int]] = [[] for _ in range(lengths[-1] + 1)]
    open_rooms, used, packed = 0, [], []
    left = sum(pieces)
    for i in sorted(range(len(pieces)), key=lambda i: (-pieces[i], i)):
        size = pieces[i]
        fitting = open_rooms >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            at = room[free].pop()
            if not room[free]:
                open_rooms &= ~(1 << free)
        else:
            free = min((n for n in lengths if n >= size), key=lambda n: (costs[n] / min(n, left), n))
            at = len(packed)
            packed.append([])
            used.append(0)
        packed[at].append(i)
        used[at] += size
        left -= size
        free -= size
        if free:
            room[free].append(at)
            open_rooms |= 1 << free
    return [(next(n for n in lengths if n >= u), inside) for u, inside in zip(used, packed)]


def pack(docs: DataFrame, size: Column, lengths: tuple[int, ...] = LENGTHS) -> DataFrame:
    """Pack every row of ``docs(doc_id)`` of the given ``size`` into sequences.

    Returns one row per sequence: shard, sequence (number within the shard),
    length (one of ``lengths``), used, doc_ids, and for the pieces in the same
    order starts and sizes. A row longer than the greatest length is cut into
    pieces of that length and a rest; all other rows stay whole. Rows whose size
    is null or below 1 take no room and are left out. Rows that repeat a doc_id
    are packed each. An empty table gives no sequences.
    """
    longest = max(lengths)
    sized = docs.select(F.col("doc_id").cast("long").alias("doc_id"), size.cast("long").alias("size")).where("size > 0")
    shards = max(1, -(-docs.count() // SHARD_ROWS))

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "size"])
        pieces = [(None if pd.isna(doc) else int(doc), start, min(longest, size - start))
                  for doc, size in zip(rows["doc_id"], rows["size"].tolist()) for start in range(0, size, longest)]
        packed = best_fit([p[2] for p in pieces], lengths)
        return pd.DataFrame([(int(rows["shard"].iloc[0]), k, length, sum(pieces[i][2] for i in inside),
                              *[[pieces[i][field] for i in inside] for field in range(3)])
                             for k, (length, inside) in enumerate(packed)],
                            columns=["shard", "sequence", "length", "used", "doc_ids", "starts", "sizes"])

    return sized.withColumn("shard", F.pmod(F.xxhash64("doc_id", "size"), F.lit(shards))).groupBy("shard").applyInPandas(
        run, "shard long, sequence long, length long, used long, doc_ids array<long>, starts array<long>, sizes array<long>")


def pack_texts(docs: DataFrame) -> DataFrame:
    """Pack ``docs(doc_id, text)`` by bytes, as byte-level models read them, with an end mark after each text.

    A null or empty text takes the room of its end mark.
    """
    return pack(docs, F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)) + 1)


def document_sequences(spark: SparkSession, table_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack_texts(spark.read.parquet(f"{table_dir}/documents.parquet"))
