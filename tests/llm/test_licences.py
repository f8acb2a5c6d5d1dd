"""Licence scan against a plain search for the phrases."""

import random
import re

from wellspring.llm.licences import NAMES, SENTENCES, scan_licences


def test_matches_plain_search(spark):
    rng = random.Random(6)
    parts = [*NAMES, *SENTENCES, "GNU General-Public\nLicense", "mit", "by", "cc", "license", "x", "é", "words and", "gnu general"]
    texts = [None, "", "...", "MIT License", "mit licenses", "éMIT License", "cc by cc by"]
    texts += [", ".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, labels string")
    got = {r.doc_id: r for r in scan_licences(docs).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(at, label) for at in range(len(words)) for phrase, label in NAMES.items()
                  if words[at:at + len(phrase.split())] == phrase.split()]
        r = got[i]
        assert (r.n_words, r.n_base) == (len(words), len(places)), text
        assert (r.first_word, r.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        quoted = {label for sentence, (label, _) in SENTENCES.items() if sentence in " ".join(words)}
        assert quoted <= set(r.labels.split(",")) and 0 <= r.score <= 1
    assert scan_licences(docs.limit(0)).count() == 0


def test_versions_and_changed_words(spark):
    """Made-up notices: the version decides the label, a changed word does no harm, and scattered licence words are no licence."""
    notice = "under the terms of the GNU {}General Public License as published by the Free Software Foundation, either version {} of the License"
    texts = {notice.format("", 3): {"gpl", "gpl-3"}, notice.format("", 2): {"gpl", "gpl-2"}, notice.format("Lesser ", 3): {"lgpl"},
             notice.format("Affero ", 3).replace("terms", "conditions"): {"agpl"},
             "Neither the name of Example nor the names of its contributors may be used to endorse or promote products": set(),
             "Neither the name of the author holder nor the names of its contributors may be used to endorse or promote products": {"bsd-3"},
             "contributors endorse it, and others promote the products of a foundation": set()}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: set(filter(None, r.labels.split(","))) for r in scan_licences(docs).collect()}
    assert [got[i] for i in range(len(texts))] == list(texts.values())
