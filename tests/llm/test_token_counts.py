"""Token counts against the tokenizer library itself. Texts are made up for the test."""

import os
import random
import sys

from tokenizers import Tokenizer

from wellspring.llm import token_counts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
CONTENT = open(PATH, encoding="utf-8").read()


LIBRARY = Tokenizer.from_str(CONTENT)


def library_count(text):
    return len(LIBRARY.encode(text or "", add_special_tokens=False).ids)


def test_every_character_splits_like_the_library():
    pieces = token_counts.Pieces(CONTENT)
    characters = [chr(c) for c in [*range(0x3000), *range(0x3000, sys.maxunicode + 1, 13)] if not 0xD800 <= c < 0xE000]
    for start in range(0, len(characters), 400):
        text = "".join(f"a{c}1 {c}. {c}{c}\n" for c in characters[start:start + 400])
        own = pieces.split(text)[0]
        theirs = [text[s:e] for _, (s, e) in LIBRARY.pre_tokenizer.pre_tokenize_str(text)]
        assert own == theirs, next((a, b) for a, b in zip(own, theirs) if a != b)


def test_counts_match_the_library(spark, monkeypatch):
    rng = random.Random(2)
    words = ["".join(rng.choices("aehinotst", k=rng.randint(1, 9))) for _ in range(300)]
    texts = [None, "", " ", "\n\n  x", "a<|endoftext|>b <|endoftext|>", "<|endoftext|", "x" * 5000, "é 漢字 ½ 😀" * 20, "don't 123"]
    texts += [" ".join(rng.choices(words, k=rng.randint(1, 200))) for _ in range(150)]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, "no id", "x", 1), (3, "same id", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, piece string, row int")
    expected = sorted((r[0] is None, r[0] or 0, len((r[1] or "").encode()), library_count(r[1])) for r in rows)
    for common in (200_000, 20, 0):
        monkeypatch.setattr(token_counts, "COMMON_PIECES", common)
        got = token_counts.count_tokens(docs, CONTENT).collect()
        assert sorted((r.doc_id is None, r.doc_id or 0, r.n_bytes, r.n_tokens) for r in got) == expected
    assert token_counts.count_tokens(docs.limit(0), CONTENT).count() == 0
