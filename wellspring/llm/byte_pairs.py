"""Byte-level BPE encoding and decoding with exact merges in linear time.

Token bytes are mapped to Latin-1 characters, so that one automaton over the
vocabulary finds how far a token can reach from any place in a text. The encoder
takes the longest token at each position and steps back to a shorter one, or to
the token before, whenever two neighbours could not stand side by side in the
result of the merge rules. Whether they could depends on the two tokens alone
and is remembered; every position is given up at most once.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The split pattern that the published rank files are made for.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same pattern for texts of common Latin characters only, where the faster standard module agrees with it.
LATIN_PATTERN = r"""'(?:s|t|re|ve|m|ll|d)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"""
BEYOND_LATIN = re.compile("[^\t-\r -~\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]")
#: Pieces, and pairs of neighbours, whose results a task remembers; all others are worked out each time.
REMEMBERED = 200_000


def read_ranks(path: str) -> bytes:
    """The content of a rank file: one base64 token and its rank per line, a megabyte or so."""
    with open(path, "rb") as file:
        return file.read()


def read_tokens(content: bytes) -> dict[int, bytes]:
    """The bytes of every token id in the content of a rank file."""
    return {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, content.splitlines())}


def decode_ids(ids, tokens: dict[int, bytes]) -> bytes:
    """The bytes that token ids stand for."""
    return b"".join(map(tokens.__getitem__, ids))


class BytePairs:
    """Encoder and decoder for one vocabulary of byte strings by rank."""

    def __init__(self, content: bytes, pattern: str = PATTERN):
        self.tokens = read_tokens(content)
        self.split = regex.compile(pattern).findall
        self.split_latin = re.compile(LATIN_PATTERN).findall if pattern == PATTERN else self.split
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        self.latin = {token.decode("latin-1"): rank for rank, token in self.tokens.items()}
        for token in self.latin:
            self.automaton.add_word(token)
        self.longest = max(map(len, self.latin))
        self.shorter: dict[int, int | None] = {}
        self.parts: dict[int, tuple[int, int] | None] = {}
        self.merged: dict[tuple[int, int], int] = {}
        for rank in sorted(self.tokens):
            self._learn(rank)
        self.compatible: dict[tuple[int, int], bool] = {}
        self.pieces: dict[str, tuple[int, ...]] = {}

    def _learn(self, rank: int) -> None:
        """Find the last merge that makes a token from two earlier ones."""
        token, parts = self.tokens[rank], None
        if len(token) > 1:
            run = [self.latin[character] for character in token.decode("latin-1")]
            while len(run) > 2:
                best, at = min((self.merged.get(pair, rank), i) for i, pair in enumerate(zip(run, run[1:])))
                if best >= rank:
                    break
                run[at:at + 2] = [best]
            if len(run) == 2:
                parts = (run[0], run[1])
                self.merged.setdefault(parts, rank)
        self.parts[rank] = parts

    def _fits(self, left: int, right: int) -> bool:
        """Whether the merges of two neighbours' bytes keep the border between them."""
        known = self.compatible.get((left, right))
        if known is None:
            known = self._border_holds(left, right)
            if len(self.compatible) < REMEMBERED:
                self.compatible[left, right] = known
        return known

    def _border_holds(self, left: int, right: int) -> bool:
        """Undo the merges of both sides from the latest on; none across the border may come earlier.

        Equal ranks merge from the left, so a merge across the border wins a tie
        against one on its right only.
        """
        limit = len(self.tokens) + 1
        while True:
            across = self.merged.get((left, right))
            if across is not None and across < limit:
                return False
            from_left, from_right = self.parts[left], self.parts[right]
            if from_left and (not from_right or left > right):
                limit, left = left, from_left[1]
            elif from_right:
                limit, right = right + 1, from_right[0]
            else:
                return True

    def _longest_token(self, text: str) -> int | None:
        """The longest token that ``text`` starts with."""
        for length in range(self.automaton.longest_prefix(text), 0, -1):
            rank = self.latin.get(text[:length])
            if rank is not None:
                return rank
        return None

    def _shorter_token(self, rank: int) -> int | None:
        """The next shorter token that the given one starts with."""
        if rank not in self.shorter:
            self.shorter[rank] = self._longest_token(self.tokens[rank][:-1].decode("latin-1"))
        return self.shorter[rank]

    def _encode_piece(self, piece: str) -> tuple[int, ...]:
        """Token ids of one piece, its bytes given as Latin-1 characters."""
        whole = self.latin.get(piece)
        if whole is not None:
            return (whole,)
        size, start = len(piece), 0
        chosen: list[int] = []
        dead = set()
        rank = self._longest_token(piece[:self.longest])
        while True:
            while rank is not None:
                end = start + len(self.tokens[rank])
                if end not in dead and (not chosen or self._fits(chosen[-1], rank)):
                    break
                rank = self._shorter_token(rank)
            if rank is None:
                dead.add(start)
                rank = chosen.pop()
                start -= len(self.tokens[rank])
                continue
            chosen.append(rank)
            if end == size:
                return tuple(chosen)
            start = end
            rank = self._longest_token(piece[start:start + self.longest])

    def encode(self, text: str) -> list[int]:
        """Token ids of a text, each match of the split pattern on its own, without special tokens."""
        pieces, ids = self.pieces, []
        split = self.split if BEYOND_LATIN.search(text) else self.split_latin
        for piece in split(text):
            found = pieces.get(piece)
            if found is None:
                found = self._encode_piece(piece.encode("utf-8").decode("latin-1"))
                if len(pieces) < REMEMBERED and len(piece) <= 64:
                    pieces[piece] = found
            ids += found
        return ids


@lru_cache(maxsize=2)
def _tokenizer(content: bytes) -> BytePairs:
    return BytePairs(content)


def _encoded(docs: DataFrame, ranks: bytes, decoded: bool) -> DataFrame:
    """Token ids of every whole text and, if wanted, the bytes that these ids stand for."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    names = ["doc_id", "ids", "decoded"][:2 + decoded]

    def run(batches):
        tokenizer = _tokenizer(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                ids = [tokenizer.encode(text.as_py() or "") for text in part.column(1)]
                columns = [part.column(0), pa.array(ids, pa.list_(pa.int32()))]
                if decoded:
                    columns.append(pa.array([decode_ids(own, tokenizer.tokens) for own in ids], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select("doc_id", F.col("text").cast("string").alias("text")) \
               .mapInArrow(run, "doc_id long, ids array<int>" + ", decoded binary" * decoded)


def encode(docs: DataFrame, ranks: bytes) -> DataFrame:
    """(doc_id, ids) with the token ids of every row's whole text.

    A null or empty text has no ids. Rows that repeat a doc_id or have none are
    encoded like all others; other columns are ignored.
    """
    return _encoded(docs, ranks, decoded=False)


def round_trip(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``encode``, with the bytes that the ids stand for in ``decoded``.

    One pass with one tokenizer in a task, where ``decode`` after ``encode`` holds two.
    """
    return _encoded(docs, ranks, decoded=True)


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Add ``decoded``, the bytes that the ``ids`` of each row stand for, to ``encoded(doc_id, ids)``."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches):
        tokens = read_tokens(shared.value)
        for batch in batches:
            lists = batch.column(1)
            ids, ends = lists.flatten().to_numpy().tolist(), lists.value_lengths().to_numpy().cumsum().tolist()
            texts = [decode_ids(ids[start:end], tokens) for start, end in zip([0, *ends], ends)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded binary")


def token_digests(spark: SparkSession, table_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; return its number of tokens and digests of both results."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    both = round_trip(spark.read.parquet(f"{table_dir}/documents.parquet"), ranks)
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
