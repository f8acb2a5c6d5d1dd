"""SMOTE oversampling of one class to an absolute row count.

Neighbours come from the exact search over boxes of all features within the
class (each row's own point excluded). The number of synthetic rows per original
row is fixed by a seeded hash rank, the chosen neighbour and the
interpolation weight by seeded hashes, so the output does not depend on
partitioning or row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellspring.operators.nearest import nearest
from wellspring.operators.sampling import rank_buckets, row_hash


def smote(df: DataFrame, features: list[str], label: str, grow_class: int, target_count: int,
          k: int = 5, seed: int = 23) -> DataFrame:
    """Original rows (synthetic false) plus new rows of ``grow_class`` (synthetic true, id null)."""
    minority = df.where(F.col(label) == grow_class)
    n = minority.count()
    if target_count < n:
        raise ValueError(f"target count {target_count} is below the current {n} rows")
    extra = target_count - n
    pts = minority.select("id", F.lit(0).alias("space"), F.array(*[F.col(c).cast("double") for c in features]).alias("vec"))
    near = nearest(pts, pts, k + 1).where(F.col("neighbour_id") != F.col("id"))
    w_rank = F.row_number().over(Window.partitionBy("id").orderBy("rank"))
    near = near.withColumn("slot", w_rank - 1).where(F.col("slot") < k)
    found = near.groupBy("id").agg(F.count(F.lit(1)).alias("found"))
    per_row, rest = (extra // n, extra % n) if n else (0, 0)
    h = minority.withColumn("__h", row_hash(seed, F.col("id"))).withColumn("__g", F.lit(0))
    bonus = rank_buckets(h, "__g", "__h", "id", {0: [rest]}) if 0 < rest < n else F.lit(1 if rest else 0)
    # Rows ranked below `rest` get one extra copy.
    copies = F.lit(per_row) + (F.when(bonus == 0, 1).otherwise(0) if 0 < rest < n else F.lit(0))
    plan = h.join(found, "id").withColumn("copies", copies).where(F.col("copies") > 0)
    seq = plan.select("id", "found", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("s"))
    pick = seq.withColumn("slot", (row_hash(seed + 1, F.col("id"), F.col("s")) % F.col("found")).cast("int")) \
        .withColumn("u", row_hash(seed + 2, F.col("id"), F.col("s")).cast("double") / F.lit(float(1 << 52)))
    pairs = pick.join(near.select("id", "slot", "neighbour_id"), ["id", "slot"])
    x = minority.select(F.col("id"), *[F.col(c).cast("double").alias(f"x_{c}") for c in features])
    y = minority.select(F.col("id").alias("neighbour_id"), *[F.col(c).cast("double").alias(f"y_{c}") for c in features])
    new = pairs.join(x, "id").join(y, "neighbour_id").select(
        F.lit(None).cast("long").alias("id"), F.lit(True).alias("synthetic"), F.lit(grow_class).alias(label),
        *[(F.col(f"x_{c}") + F.col("u") * (F.col(f"y_{c}") - F.col(f"x_{c}"))).alias(c) for c in features])
    orig = df.select("id", F.lit(False).alias("synthetic"), F.col(label),
                     *[F.col(c).cast("double").alias(c) for c in features])
    return orig.unionByName(new)
