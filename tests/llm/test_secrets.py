"""Secret scan against the same rules in Python. All credentials here are made up for the test."""

import base64
import hashlib
import random
import re

from wellspring.llm.secrets import document_secrets, find_secrets

RULES = {
    "assign": re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""),
    "access": re.compile("AKIA[A-Z0-9]+"),
    "hex": re.compile("[0-9a-f]+"),
}
KEEP = {"assign": lambda m: len(m[2]) >= 12, "access": lambda m: len(m[0]) >= 18, "hex": lambda m: len(m[0]) >= 16}


def test_known_formats_and_random_strings(spark):
    rng = random.Random(8)
    parts = ["token = ", "Secret:'", "api_key=", "API_KEY: \"", "password", "=", "AKIA", "ABCDEFGH12345678", "😀é", " ", "\n",
             "0123456789abcdef0", "deadbeef", "secret=token: ", "value_1234567", "plain words ", "-----"]
    texts = [None, "", "token=secret: abcdefghijklmnop"] + ["".join(rng.choices(parts, k=30)) for _ in range(150)]
    hidden = [base64.b64encode(hashlib.sha512(bytes([i])).digest()[:45]).decode() for i in range(40)]
    texts += [f"words é before {h} and after" for h in hidden]
    texts += ["Some_Long_Identifier_Name_For_Version2", "https-www-Example-com-articles-2024-about-nothing-at-all"] * 5
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, row int")
    got = {r.doc_id: r for r in find_secrets(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        for kind, rule in RULES.items():
            expected = [(m.start(), m.end()) for m in rule.finditer(text or "") if KEEP[kind](m)]
            assert [(s.start, s.end) for s in got[i][kind]] == expected, (kind, text)
    first = 153
    caught = [got[i].random[0].value if got[i].random else None for i in range(first, first + 40)]
    assert sum(c == h.rstrip("=") for c, h in zip(caught, hidden)) >= 34
    assert not any(got[i].random for i in range(first + 40, len(texts)))
    assert find_secrets(docs.limit(0)).count() == 0


def test_upper_case_hexadecimal_keys(spark):
    keys = [hashlib.sha256(bytes([i])).hexdigest().upper() for i in range(40)]
    docs = spark.createDataFrame([(i, f"words before {k} and after") for i, k in enumerate(keys)], "doc_id long, text string")
    got = {r.doc_id: [s.value for s in r.random] for r in find_secrets(docs).collect()}
    assert sum(got[i] == [k] for i, k in enumerate(keys)) >= 34


def test_digest_of_places(spark, small_dir):
    rows = document_secrets(spark, small_dir).collect()
    assert any(r.n_hex for r in rows)
    for r in rows:
        base = [s for s in r.spans.split(",") if s and not s.startswith("random")]
        assert len(base) == r.n_assign + r.n_access + r.n_hex
        assert r.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
