"""Token counts of documents without encoding them.

A byte-level tokenizer splits a text into pieces, words mostly, and merges each
on its own. So a piece has as many tokens wherever it stands: every distinct
piece of the corpus is encoded once, and a document's count is the sum over its
pieces' frequencies. No list of token ids is ever made for a text.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wellspring.llm.byte_pairs import BEYOND_LATIN, LATIN_PATTERN
from wellspring.llm.lookups import add_rest, most_frequent
from wellspring.session import ScratchTables, write_scratch

#: Pieces that every task looks up by itself, and their greatest length. Longer ones are encoded where they stand.
COMMON_PIECES = 200_000
LONGEST_PIECE = 64
#: Distinct pieces that a task gathers before it passes them on.
GATHERED = 200_000


class Pieces:
    """Splits texts like a byte-level tokenizer file does, and counts the tokens of pieces with its library."""

    def __init__(self, content: str):
        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = sorted((t.content for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.latin = re.compile(LATIN_PATTERN).findall

    def _split_part(self, text: str) -> list[str]:
        """Pieces of a text without special tokens; the library is asked where Python may know other letters than it does."""
        if BEYOND_LATIN.search(text):
            return [text[start:end] for _, (start, end) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        return self.latin(text)

    def split(self, text: str) -> tuple[list[str], int]:
        """All pieces of a text, and how many special tokens stand between them."""
        parts = self.special.split(text)
        return [piece for part in parts for piece in self._split_part(part)], len(parts) - 1

    def count(self, pieces: list[str]) -> list[int]:
        """Tokens of each piece."""
        return [len(found) for found in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]


@lru_cache(maxsize=1)
def _pieces(content: str) -> Pieces:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return Pieces(content)


def _texts(batches, size: int = 200):
    """Row by row, with few texts as Python strings at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, size):
            yield batch.slice(start, size)


def _distinct_pieces(texts: DataFrame, content) -> DataFrame:
    """(piece, docs, tokens): every piece up to ``LONGEST_PIECE`` characters, in how many texts, and its tokens."""
    def gather(batches):
        pieces, docs = _pieces(content.value), Counter()

        def gathered():
            return pa.RecordBatch.from_arrays([pa.array(docs.keys(), pa.string()), pa.array(docs.values(), pa.int64())],
                                              ["piece", "docs"])

        for part in _texts(batches):
            for text in part.column(0):
                docs.update({p for p in pieces.split(text.as_py())[0] if len(p) <= LONGEST_PIECE})
            if len(docs) >= GATHERED:
                yield gathered()
                docs.clear()
        if docs:
            yield gathered()

    def count(batches):
        for part in _texts(batches, 10_000):
            tokens = _pieces(content.value).count(part.column(0).to_pylist())
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(tokens, pa.int64())], ["piece", "docs", "tokens"])

    pieces = texts.select("text").mapInArrow(gather, "piece string, docs long")
    return pieces.groupBy("piece").agg(F.sum("docs").alias("docs")).mapInArrow(count, "piece string, docs long, tokens long")


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for every row of ``docs(doc_id, text)``.

    ``tokenizer`` is the content of a byte-level tokenizer file in JSON. Counts are
    those of its library without added tokens; the strings of special tokens inside
    a text count as such. A null or empty text has none. Rows that repeat a doc_id
    or have none are counted like all others; other columns are ignored.
    """
    tables, content = ScratchTables(docs.sparkSession), docs.sparkSession.sparkContext.broadcast(tokenizer)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    pieces = tables.write(_distinct_pieces(texts, content), "pieces")
    common = most_frequent(pieces.select("piece", "docs", "tokens"), "docs", COMMON_PIECES).select("piece", "tokens").toArrow()
    known = docs.sparkSession.sparkContext.broadcast(dict(zip(*(c.to_pylist() for c in common.columns))))

    def look_up(batches):
        split, tokens = _pieces(content.value), known.value
        for part in _texts(batches):
            sums, keys, times, ends = [], [], [], [0]
            for text in part.column(1):
                found, total = split.split(text.as_py())
                for piece, n in Counter(found).items():
                    own = tokens.get(piece)
                    if own is not None:
                        total += n * own
                    elif len(piece) > LONGEST_PIECE:
                        total += n * split.count([piece])[0]
                    else:
                        keys.append(piece)
                        times.append(n)
                sums.append(total)
                ends.append(len(keys))
            rest = pa.StructArray.from_arrays([pa.array(keys, pa.string()), pa.array(times, pa.int64())], ["piece", "times"])
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(2), pa.array(sums, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rest)],
                ["doc_id", "n_bytes", "n_tokens", "rest"])

    found = texts.withColumn("n_bytes", F.octet_length("text").cast("long")) \
                 .mapInArrow(look_up, "doc_id long, n_bytes long, n_tokens long, rest array<struct<piece:string,times:long>>")
    found = tables.write(found.withColumn("row", F.monotonically_increasing_id()), "partly-counted")
    counted = add_rest(found, pieces, "piece", {"n_tokens": F.col("times") * F.col("tokens")})
    counted = write_scratch(counted.select("doc_id", "n_bytes", "n_tokens"), "token-counts")
    tables.remove()
    return counted


def document_token_counts(spark: SparkSession, table_dir: str, tokenizer_dir: str | None = None, limit: int = 512) -> DataFrame:
    """Tokens of every document, and whether they are more than ``limit``."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        counted = count_tokens(spark.read.parquet(f"{table_dir}/documents.parquet"), file.read())
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
