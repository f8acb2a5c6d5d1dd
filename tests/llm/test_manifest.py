"""The manifest against trees built row by row in Python."""

import random
from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from wellspring.llm.manifest import prove_rows


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def tree(nodes):
    """The root and, for each node, its siblings on the way up as (before, after)."""
    proofs, own = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, at in zip(proofs, own):
            first = at - at % 16
            proof.append((nodes[first:at], nodes[at + 1:first + 16]))
        nodes, own = [digest(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)], [at // 16 for at in own]
    return nodes[0], proofs


def brute_force(rows, tampered):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        own = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        trees.append((own, *tree([leaf(r) for r in own])))
    root, upper = tree([t[1] for t in trees])
    out = []
    for (own, subroot, proofs), above in zip(trees, upper):
        for row, proof in zip(own, proofs):
            node = leaf((*row[:4], row[4].lower())) if row[4] and tampered(row[0]) else leaf(row)
            for before, after in proof + above:
                node = digest(*before, node, *after)
            siblings = [d for before, after in proof + above for d in before + after]
            out.append((row[0], leaf(row), subroot, root, digest(*siblings), node, node == root))
    return out


def told(rows):
    return sorted(map(tuple, rows), key=lambda r: (r[0] is not None, *map(str, r)))


def test_proofs_match_trees_in_python(spark):
    rng = random.Random(1)
    sizes = {None: 3, "": 1, "a": 17, "B": 16, "é": 257, "hot": 4400, **{f"s{i}": 1 for i in range(20)}}
    rows = [(i, source, rng.choice(["en", None]), i % 7, rng.choice(["Aé b", "", None, "x" * 50, "lower"]))
            for i, source in enumerate(s for s, n in sizes.items() for _ in range(n))]
    rows += [rows[40], rows[40], (None, "a", None, None, "No id"), (None, "a", None, None, "Other"), (rows[41][0], "B", "en", 1, "Shared id")]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(*r, "x") for r in rows],
                                 "doc_id long, source string, lang string, n_chars long, text string, tree string")
    changed = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    got = told(prove_rows(docs, changed).collect())
    assert got == told(brute_force(rows, lambda i: i is not None and crc32(str(i).encode()) % 5 == 0))
    assert 0 < sum(not r[-1] for r in got) < len(got) / 4


@pytest.mark.parametrize("n", [0, 1])
def test_tiny_tables(spark, n):
    docs = spark.createDataFrame([(1, None, None, None, None)], "doc_id long, source string, lang string, n_chars long, text string")
    got = prove_rows(docs.limit(n), F.lit(True)).collect()
    assert [(r.leaf == r.root == r.subroot == r.folded_root, r.verified, r.proof_sha256 == digest("")) for r in got] == [(True,) * 3] * n
