"""A Merkle manifest of a dataset: digests, inclusion proofs and their verification.

Every row is a leaf. The leaves of a source form a tree in which runs of 16
consecutive nodes become one, and the roots of all sources form another such
tree. Rows get their place in a source from sorted partitions and the counts
before them, so that a source may hold most rows.

The lowest levels are cut into superblocks of 256 leaves. Their digests are
reduced once to learn the upper, much smaller part of the trees, which is built
and given its siblings by ordinary aggregates and joins. Then each superblock's
leaves are cogrouped with the outer siblings that they share: one task finishes
the lower levels, joins both parts of every proof and folds it to a root.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellspring.session import ScratchTables, write_scratch

RUN = 16
#: Levels that a superblock covers, and its leaves.
BLOCK_LEVELS = 2
BLOCK = RUN ** BLOCK_LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_PROVEN = "doc_id long, leaf string, subroot string, proof_sha256 string, folded_root string"


def leaf_digest(values: dict[str, Column]) -> Column:
    """Digest of a row's fields, each with its length in front, so that no two rows are written alike."""
    part = lambda v: F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-"))
    return F.sha2(F.concat(*[part(values[name].cast("string")) for name in FIELDS]).cast("binary"), 256)


def _placed(nodes: DataFrame, tree: str, order: list[str], tables: ScratchTables) -> DataFrame:
    """Add ``place``, the number from 0 of each row within its ``tree`` by ``order``, and ``size``, the tree's rows.

    Rows are dealt to partitions by ranges of (tree, order) and numbered there; each
    partition's part of a tree then starts after those of the partitions before.
    """
    ordered = tables.write(nodes.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
                                .withColumn("number", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("number", 33)
    parts = ordered.groupBy(tree, part.alias("part")).agg(F.count("*").alias("rows"), F.min("number").alias("first"))
    own = Window.partitionBy(tree)
    before = F.sum("rows").over(own.orderBy("part")) - F.col("rows")
    parts = parts.select(tree, "part", (before - F.col("first")).alias("offset"), F.sum("rows").over(own).alias("size"))
    return ordered.withColumn("part", part).join(parts, [tree, "part"]) \
                  .withColumn("place", F.col("number") + F.col("offset")).drop("part", "number", "offset")


def _reduce(digests: list[str]) -> list[str]:
    """One level up: every run of nodes becomes the digest of their digests."""
    return [sha256("".join(digests[i:i + RUN]).encode()).hexdigest() for i in range(0, len(digests), RUN)]


def _superblock_tops(leaves: DataFrame) -> DataFrame:
    """(tree, place, size, digest): what each superblock is reduced to, and how many of them its tree has."""
    def reduce(rows: pd.DataFrame) -> pd.DataFrame:
        digests, size = rows.sort_values("place")["leaf"].to_list(), int(rows["size"].iloc[0])
        for _ in range(BLOCK_LEVELS):
            if size > 1:
                digests, size = _reduce(digests), -(-size // RUN)
        return pd.DataFrame({"tree": rows["tree"].iloc[:1], "place": rows["block"].iloc[:1], "size": size, "digest": digests})

    return leaves.select("tree", F.floor(F.col("place") / BLOCK).alias("block"), "place", "size", "leaf") \
                 .groupBy("tree", "block").applyInPandas(reduce, "tree string, place long, size long, digest string")


def _with_siblings(nodes: DataFrame, tables: ScratchTables) -> DataFrame:
    """(tree, place, root, path) for all ``nodes(tree, place, size, digest)``, built up to the roots and down again.

    A path holds, from the node upwards, the digests before and after it in each run
    as two strings. Every level has a sixteenth of the rows of the one below.
    """
    levels, done = [], []
    while True:
        done.append(nodes.where("size = 1").select(
            "tree", "place", F.col("digest").alias("root"), F.array().cast("array<struct<before:string,after:string>>").alias("path")))
        nodes = nodes.where("size > 1")
        if nodes.isEmpty():
            break
        runs = nodes.groupBy("tree", F.floor(F.col("place") / RUN).alias("run"), "size") \
                    .agg(F.array_sort(F.collect_list(F.struct("place", "digest"))).alias("inside"))
        digests = lambda chosen: F.array_join(F.transform(chosen, lambda n: n["digest"]), "")
        runs = tables.write(runs.withColumn("digest", F.sha2(digests(F.col("inside")).cast("binary"), 256)), "runs")
        level = runs.select("tree", "run", "inside", F.explode("inside").alias("own"))
        levels.append(level.select("tree", "run", F.col("own.place").alias("place"), F.struct(
            digests(F.filter("inside", lambda n: n["place"] < F.col("own.place"))).alias("before"),
            digests(F.filter("inside", lambda n: n["place"] > F.col("own.place"))).alias("after")).alias("siblings")))
        nodes = runs.select("tree", F.col("run").alias("place"), F.ceil(F.col("size") / RUN).alias("size"), "digest")
    paths = done.pop()
    while levels:
        above = paths.withColumnRenamed("place", "run")
        paths = levels.pop().join(above, ["tree", "run"]) \
                      .select("tree", "place", "root", F.concat(F.array("siblings"), "path").alias("path"))
        paths = tables.write(paths.unionByName(done.pop()), "paths")
    return paths


def _prove(leaves: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """Finish one superblock: proofs of its leaves, and the roots that they fold to after tampering."""
    leaves = leaves.sort_values("place")
    level, size = leaves["leaf"].to_list(), int(leaves["size"].iloc[0])
    own = list(range(len(level)))
    proofs, folded = [""] * len(own), leaves["tampered"].to_list()
    for _ in range(BLOCK_LEVELS):
        if size > 1:
            for i, at in enumerate(own):
                first = at - at % RUN
                before, after = "".join(level[first:at]), "".join(level[at + 1:first + RUN])
                proofs[i] += before + after
                folded[i] = sha2_hex(before + folded[i] + after)
            level, size, own = _reduce(level), -(-size // RUN), [at // RUN for at in own]
    above = [(p["before"], p["after"]) for p in outer["path"].iloc[0]]
    rest = "".join(before + after for before, after in above)
    roots: dict[str, str] = {}
    for digest in set(folded):
        roots[digest] = digest
        for before, after in above:
            roots[digest] = sha2_hex(before + roots[digest] + after)
    return pd.DataFrame({"doc_id": leaves["doc_id"], "leaf": leaves["leaf"], "subroot": outer["subroot"].iloc[0],
                         "proof_sha256": [sha2_hex(proof + rest) for proof in proofs],
                         "folded_root": [roots[digest] for digest in folded]})


def sha2_hex(text: str) -> str:
    """Hexadecimal SHA-256 of a text."""
    return sha256(text.encode()).hexdigest()


def prove_rows(docs: DataFrame, tampered: Column) -> DataFrame:
    """Digest, proof and verification of every row of ``docs``, which has the columns ``FIELDS``.

    Returns doc_id, leaf, subroot (of the row's source), root, proof_sha256 (digest
    of the siblings on the way up, left to right), folded_root and verified. The
    latter two come from folding the row's proof with its leaf or, where the
    condition ``tampered`` holds, with that of the same row with a lower-cased text.

    Leaves of a source are ordered by doc_id, those without one first; rows that
    share an id follow each other by digest. A missing source is one of its own and
    comes first. An empty table gives no rows. Other columns are ignored.
    """
    tables, values = ScratchTables(docs.sparkSession), {name: F.col(name) for name in FIELDS}
    lower = F.translate(F.col("text").cast("string"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    leaves = tables.write(docs.select(
        F.concat(F.lit("="), F.col("source").cast("string")).alias("tree"), F.col("doc_id").cast("long").alias("doc_id"),
        leaf_digest(values).alias("leaf"), F.when(tampered, leaf_digest(values | {"text": lower})).alias("tampered")), "leaves")
    leaves = leaves.withColumns({"tree": F.coalesce("tree", F.lit("")), "tampered": F.coalesce("tampered", "leaf")})
    leaves = tables.write(_placed(leaves, "tree", ["doc_id", "leaf"], tables), "placed")

    inner = _with_siblings(tables.write(_superblock_tops(leaves), "tops"), tables)
    subroots = inner.where("place = 0").select(F.lit("").alias("all"), F.col("tree").alias("source"), F.col("root").alias("digest"))
    subroots = tables.write(_placed(subroots, "all", ["source"], tables), "subroots")
    outer = _with_siblings(subroots.select(F.col("all").alias("tree"), "place", "size", "digest"), tables)
    outer = subroots.join(outer, "place").select(F.col("source").alias("tree"), F.col("digest").alias("subroot"),
                                                 outer["root"].alias("root"), F.col("path").alias("above"))
    outer = tables.write(inner.join(outer, "tree").select("tree", F.col("place").alias("block"), "subroot", outer["root"],
                                                          F.concat("path", "above").alias("path")), "outer")
    top = outer.select("root").first()

    blocks = leaves.withColumn("block", F.floor(F.col("place") / BLOCK))
    proven = blocks.groupBy("tree", "block").cogroup(outer.groupBy("tree", "block")).applyInPandas(_prove, _PROVEN)
    root = F.lit(top["root"] if top else None).cast("string")
    proven = write_scratch(proven.select("doc_id", "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root",
                                         (F.col("folded_root") == root).alias("verified")), "proven")
    tables.remove()
    return proven


def document_proofs(spark: SparkSession, table_dir: str) -> DataFrame:
    """Proofs of all documents; a fifth of them, chosen by id, is checked after tampering."""
    docs = spark.read.parquet(f"{table_dir}/documents.parquet")
    return prove_rows(docs, F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False)))
