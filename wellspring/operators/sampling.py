"""Reproducible splits and folds from seeded hashes of the row id.

A row's position comes from ``hash(seed, id)``; exact per-class quotas are
met by selecting the hash values at the quota ranks (distributed order
statistics), so assigning a row is a comparison against a few fitted
boundaries. No window ranks a whole class in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspring.functions.stats import at_or_after, select_pairs

HASH_HEX_DIGITS = 13  # 52 bits: exact as a double


def row_hash(seed, *keys: Column) -> Column:
    """First 13 hex digits of md5('<seed>:<key>[:<key>...]') as a long."""
    parts = [F.lit(str(seed))]
    for k in keys:
        parts += [F.lit(":"), k.cast("string")]
    return F.conv(F.substring(F.md5(F.concat(*parts)), 1, HASH_HEX_DIGITS), 16, 10).cast("long")


def rank_buckets(df: DataFrame, group: str, key: str, id_col: str, cuts: dict) -> Column:
    """Number of cut ranks at or below each row's rank in (key, id) order within its group.

    ``cuts`` maps group value -> list of 0-based ranks (repeats count
    repeatedly). Returns an int column.
    """
    from collections import Counter
    requests = {str(g): sorted(set(rs)) for g, rs in cuts.items() if rs}
    bounds = select_pairs(df, group, key, id_col, requests)
    expr = F.lit(0)
    g_col = F.col(group).cast("string")
    for g, rs in cuts.items():
        for r, mult in Counter(rs).items():
            b = bounds[(str(g), r)]
            expr = expr + F.when((g_col == F.lit(str(g))) & at_or_after(F.col(key), F.col(id_col), b),
                                 mult).otherwise(0)
    return expr.cast("int")


def stratified_split(df: DataFrame, label: str = "target", test_share: float = 0.2, seed: int = 23,
                     id_col: str = "id") -> DataFrame:
    """Adds ``split`` ('train' / 'test'); round(test_share * n_c) test rows per class."""
    h = df.withColumn("__h", row_hash(seed, F.col(id_col)))
    counts = {r[label]: r["n"] for r in h.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    cuts = {}
    for c, n in counts.items():
        k = int(round(test_share * n))
        cuts[c] = [k] if 0 < k < n else []
    bucket = rank_buckets(h, label, "__h", id_col, cuts)
    all_test = [c for c, n in counts.items() if int(round(test_share * n)) >= n and n > 0]
    is_test = (bucket == 0) & F.col(label).isin([c for c, rs in cuts.items() if rs] + all_test)
    return h.withColumn("split", F.when(is_test, F.lit("test")).otherwise(F.lit("train"))).drop("__h")


def stratified_kfold(df: DataFrame, label: str = "target", folds: int = 5, seed: int = 23,
                     id_col: str = "id") -> DataFrame:
    """Adds ``fold`` 0..folds-1; fold sizes within a class differ by at most one."""
    h = df.withColumn("__h", row_hash(seed, F.col(id_col)))
    counts = {r[label]: r["n"] for r in h.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    cuts = {c: [(j * n) // folds for j in range(1, folds)] for c, n in counts.items()}
    return h.withColumn("fold", rank_buckets(h, label, "__h", id_col, cuts)).drop("__h")


def repeated_kfold(df: DataFrame, folds: int = 5, repeats: int = 1, seed: int = 23,
                   id_col: str = "id") -> DataFrame:
    """(id, repeat, fold): shuffled, unstratified folds per repeat; sizes differ by at most one."""
    out = None
    n = df.count()
    for rep in range(repeats):
        h = df.select(id_col, F.lit(rep).alias("repeat"), row_hash(seed, F.lit(rep), F.col(id_col)).alias("__h"))
        cuts = {rep: [(j * n) // folds for j in range(1, folds)]}
        fold = rank_buckets(h, "repeat", "__h", id_col, cuts)
        part = h.select(id_col, F.col("repeat").cast("int"), fold.alias("fold"))
        out = part if out is None else out.unionByName(part)
    return out
