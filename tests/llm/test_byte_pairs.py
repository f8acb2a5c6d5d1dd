"""Byte-pair encoding against the public tokenizer library, and round trips."""

import base64
import os
import random
import sys

import tiktoken

from wellspring.llm.byte_pairs import PATTERN, BytePairs, decode, encode, read_ranks, round_trip

RANKS = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def library():
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, RANKS.splitlines())}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_same_ids_as_the_library():
    ours, theirs, rng = BytePairs(RANKS), library(), random.Random(3)
    every = [chr(c) for c in range(0x3000) if not 0xD800 <= c < 0xE000]
    texts = ["", " ", "a" * 3000, "\n\n  x", "don't they'll 123 4５ é̀ 😀😀", "ababab" * 50, "<|endoftext|>", "".join(every)]
    texts += ["".join(rng.choices(every, k=50)) for _ in range(300)]
    texts += ["".join(rng.choices("abcdehilnorst  \n.,'", k=400)) for _ in range(500)]
    texts += ["".join(rng.choices("aehinot", k=60)) for _ in range(2000)]
    for text in texts:
        assert ours.encode(text) == theirs.encode_ordinary(text), repr(text[:80])


def test_every_character_splits_alike():
    ours, theirs = BytePairs(RANKS), library()
    for c in range(0x3000, sys.maxunicode + 1, 7):
        if not 0xD800 <= c < 0xE000:
            assert ours.encode(f"a{chr(c)}1 {chr(c)}.") == theirs.encode_ordinary(f"a{chr(c)}1 {chr(c)}."), hex(c)


def test_round_trip_of_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "Ünï  \n côdé 漢字", "x"), (3, "Ünï  \n côdé 漢字", "x"), (None, "a b", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    for got in (decode(encode(docs, RANKS), RANKS), round_trip(docs, RANKS)):
        assert sorted(bytes(r.decoded).decode() for r in got.collect()) == sorted(t or "" for _, t, _ in rows)
    assert decode(encode(docs.limit(0), RANKS), RANKS).count() == 0
