"""Document fingerprints by content-defined chunking.

A gear hash over the last 32 bytes decides where a text is cut, so an insertion
only changes the chunks around it. Cuts are normalised: before the usual chunk
size few hash values end a chunk, after it many do. A fingerprint is the set of
the chunks' digests with their lengths, and the likeness of one text to another
is the share of its bytes in chunks that the other has too.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_hexdigest

from wellspring.llm.ordered import deal_in_order

LEAST, USUAL, MOST = 16, 48, 192
RARE_CUT, COMMON_CUT = np.uint32(0x7F << 25), np.uint32(0x0F << 28)
_GEAR = np.random.default_rng(48).integers(0, 2**32, 256, dtype=np.uint32)


def cuts(data: bytes) -> list[int]:
    """Ends of the chunks of ``data``, in order; none if it is empty."""
    size = len(data)
    gear = _GEAR[np.frombuffer(data, dtype=np.uint8)]
    for step in (1, 2, 4, 8, 16):
        gear[step:] += gear[:-step] << np.uint32(step)
    common = np.flatnonzero((gear & COMMON_CUT) == 0) + 1
    rare = common[(gear[common - 1] & RARE_CUT) == 0].tolist()
    common, ends, start = common.tolist(), [], 0
    while size - start > LEAST:
        at = bisect_left(rare, start + LEAST)
        end = rare[at] if at < len(rare) and rare[at] < start + USUAL else 0
        if not end:
            at = bisect_left(common, start + USUAL)
            end = common[at] if at < len(common) and common[at] < start + MOST else min(size, start + MOST)
        ends.append(end)
        start = end
    return ends if start == size else [*ends, size]


def fingerprint(text: str) -> dict[str, int]:
    """Digest and bytes of every different chunk of a text."""
    data, found, start = text.encode("utf-8", "surrogatepass"), {}, 0
    for end in cuts(data):
        found[xxh3_64_hexdigest(data[start:end])] = end - start
        start = end
    return found


def as_text(chunks: dict[str, int]) -> str:
    """A fingerprint as sorted ``digest:bytes`` items."""
    return " ".join(sorted(f"{digest}:{size}" for digest, size in chunks.items()))


def likeness(own: dict[str, int], other: dict[str, int]) -> float:
    """Share of the bytes of ``own`` in chunks of ``other``; 1 for two empty texts, 0 for an empty one and another."""
    if not own:
        return float(not other)
    return sum(size for digest, size in own.items() if digest in other) / sum(own.values())


def _compare(text: str, own: dict[str, int], following: str, next_own: dict[str, int]) -> tuple:
    half = len(text) // 2
    edited = text[:len(text) - half] + following[:half]
    chunks = fingerprint(edited)
    return (len(text), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(), as_text(own),
            as_text(chunks), likeness(own, chunks), likeness(own, next_own))


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint every row of ``docs(doc_id, text)`` and a version edited with the next document's start.

    The next document is the one with the next greater doc_id, and the first one
    after the last; rows without a doc_id come first, rows that share one follow
    each other by text. In the edited version, the last half of the code points
    is replaced by as many from the start of the next document, or all it has. A
    null text counts as empty. Returns doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited and near_next.
    """
    fields = ["n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    schema = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), *[(f, pa.string()) for f in fields[1:4]],
                        *[(f, pa.float64()) for f in fields[4:]]])

    def run(batches):
        held, rows = None, []
        for batch in batches:
            for doc_id, text, part, visitor in zip(*batch.columns):
                doc_id, text, part, visitor = doc_id.as_py(), text.as_py(), part.as_py(), visitor.as_py()
                if held and held[2] != part:
                    held = None
                if visitor and not held:
                    continue
                chunks = fingerprint(text)
                if held:
                    rows.append((held[0], *_compare(held[1], held[3], text, chunks)))
                held = None if visitor else (doc_id, text, part, chunks)
                if len(rows) >= 100:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                    rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    own = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                      F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                      F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)).alias("place_key"))
    return deal_in_order(own, "place_key", ["text"], around=True).select("doc_id", "text", "part", "visitor") \
        .mapInArrow(run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                         "edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fingerprints of all documents, and their likeness to an edited version and to the next document."""
    return compare_with_next(spark.read.parquet(f"{table_dir}/documents.parquet"))
