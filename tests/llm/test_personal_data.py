"""Personal data against the same rules in Python. All addresses and numbers here are made up for the test."""

import random
import re

from wellspring.llm.personal_data import KINDS, find_personal_data, redact


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def digits(m):
    return re.sub("[^0-9]", "", m[0])


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    "card": (r"[0-9]([ -]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
}


def made_up_texts():
    rng = random.Random(9)
    parts = ["ann.lee@mail.example.org", "a@b", "_x@y.z-", "@", "call ", "+44 (20) 7946-0958", "+1 ", "10.0.0.255", ".7.8.9",
             "300.1.2.3", "00000001.2.3.4", "4111 1111 1111 1111", "4111-1111-1111-1112", "5500005555555559", "😀é ", "12", " ", "-",
             "words between ", "\n", "write to bob [at] example.com ", "phone 020 7946 0958 "]
    return [None, "", "+1" * 50, "9" * 20000, "a." * 20000, "1.1.1.1" + ".2" * 9] + \
        ["".join(rng.choices(parts, k=25)) for _ in range(200)]


def test_strict_formats_match_rules(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, row int")
    got = {r.doc_id: r for r in find_personal_data(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        for kind in KINDS:
            rule, keep = RULES[kind]
            expected = [(m.start(), m.end()) for m in re.finditer(rule, text or "") if keep(m)]
            assert [(s.start, s.end) for s in got[i][kind]] == expected, (kind, (text or "")[:300])
    assert find_personal_data(docs.limit(0)).count() == 0


def test_redaction(spark):
    rows = [(1, "mail ann.lee@mail.example.org or +44 20 7946 0958, é 10.0.0.1!", "x"), (2, None, "x"), (3, "nothing here", "x"),
            (None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, at string")
    got = {r.doc_id: r.text for r in redact(docs).collect()}
    assert got == {1: "mail [EMAIL] or [PHONE], é [IP]!", 2: None, 3: "nothing here", None: "no id"}


def test_loose_forms_are_found_and_redacted(spark):
    rng = random.Random(4)
    number = lambda n: "".join(rng.choices("0123456789", k=n))
    prose = lambda n: " ".join(rng.choices("they went over a hill and saw some old houses near that river".split(), k=n))

    def card():
        start = "4" + number(14)
        whole = next(start + d for d in "0123456789" if luhn(start + d))
        return " ".join(whole[i:i + 4] for i in range(0, 16, 4))

    strict = [lambda: f"write to {rng.choice(['ann', 'bo.li', 'c_w'])}{number(2)}@mail{number(1)}.example.org",
              lambda: f"call +44 {number(2)} {number(4)} {number(4)}", lambda: f"card {card()}"]
    texts = [f"{prose(30)} {strict[i % 3]()} {prose(20)}" for i in range(300)]
    loose = {"write to bob [at] example.com": "bob [at] example.com", "call 020 7946 0958": "020 7946 0958",
             "card 4111 1111 1111 1112": "4111 1111 1111 1112"}
    other = ["on 2019-03-14", "lot 90817263544", "for 12.345.678", "meet [at] noon"]
    texts += [f"{prose(9)} {x} {prose(9)}" for x in [*loose, *other]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [s.value for s in r.likely] for r in find_personal_data(docs).collect()}
    assert [got[300 + i] for i in range(len(loose) + len(other))] == [[x] for x in loose.values()] + [[]] * len(other)
    redacted = {r.doc_id: r.text for r in redact(docs).collect()}
    for i, value in enumerate(loose.values(), 300):
        assert redacted[i] == texts[i].replace(value, "[LIKELY]")
