"""Tokenizer alignment against a token-by-token comparison. Texts are made up for the test."""

import os
import random
import sys
from collections import Counter
from hashlib import sha256

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from wellspring.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]
FIRST = open(os.path.join(FOLDER, "byte_bpe_50k.json"), encoding="utf-8").read()
SECOND = open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb").read()
JSON_LIBRARY = Tokenizer.from_str(FIRST)
JSON_LIBRARY.encode_special_tokens = True
BYTES = alignment.byte_of_character()


def intervals(tokens):
    at, out = 0, []
    for token_id, data in tokens:
        out.append((token_id, at, at + len(data)))
        at += len(data)
    return out


def naive(text):
    """Groups as text and all overlapping pairs of (A id, B id), by comparing every A with every B token."""
    if not text:
        return 0, 0, [], []
    pieces = SentencePieceProcessor(model_proto=SECOND)
    a = [(i, bytes(BYTES[c] for c in JSON_LIBRARY.id_to_token(i))) for i in JSON_LIBRARY.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode())
         for i in pieces.encode(text) for p in [pieces.id_to_piece(i)]]
    if {b"".join(t for _, t in a), b"".join(t for _, t in b)} != {(" " + text).encode()}:
        return 0, 0, [], []
    a, b = intervals(a), intervals(b)
    groups, start = [], 0
    for cut in sorted({end for *_, end in a} & {end for *_, end in b}):
        groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= cut) for side in (a, b)))
        start = cut
    return len(a), len(b), groups, [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]


def made_up_texts():
    rng = random.Random(8)
    words = ["the", "tokenizer", "aligns", "don't", "naïve", "漢字", "😀", "123", "  ", "\n", "antidisestablish", "<|endoftext|>", "x▁y", "</s>"]
    return [None, "", " ", "a", "▁", "<0x41>", "é" * 30, "\x00 nul"] + [" ".join(rng.choices(words[:k], k=12)) for k in (4, 8, 13, 14) * 8]


def test_alignment_matches_comparison(spark, monkeypatch):
    texts = made_up_texts()
    rows = [(i, t, "x", 5) for i, t in enumerate(texts)] + [(None, texts[20], "x", 5), (9, "shared id", "x", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pair string, row int")
    each = [(r[0], *naive(r[1])) for r in rows]
    counts = Counter(pair for *_, links in each for pair in set(links))
    best = {a: max(n for (x, _), n in counts.items() if x == a) for a, _ in counts}
    expected = [(i, a, b, len(groups), len(links), sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links),
                 sha256(";".join(groups).encode()).hexdigest() if a else "") for i, a, b, groups, links in each]
    order = lambda rows: sorted(map(tuple, rows), key=str)
    for common in (500_000, 10, 0):
        monkeypatch.setattr(alignment, "COMMON_PAIRS", common)
        assert order(alignment.align_tokenizers(docs, FIRST, SECOND).collect()) == order(expected)
    assert alignment.align_tokenizers(docs.limit(0), FIRST, SECOND).count() == 0
    assert sum(row[1] > 0 for row in expected) > 30


def test_same_ids_as_the_json_library():
    own = alignment.TokenizerPair(FIRST, SECOND).first
    for start in range(0, 0x500, 64):
        text = " ".join(f"a{chr(c)}b {chr(c)}1" for c in range(start, start + 64))
        assert own.encode_ordinary(text) == JSON_LIBRARY.encode(text, add_special_tokens=False).ids
    for c in range(0x500, sys.maxunicode, 97):
        if not 0xD800 <= c < 0xE000:
            assert own.encode_ordinary(chr(c)) == JSON_LIBRARY.encode(chr(c), add_special_tokens=False).ids, hex(c)
