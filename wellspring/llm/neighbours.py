"""Nearest neighbours by cosine over shifted Hilbert curves.

Unit vectors are projected to a few dimensions and ordered along several Hilbert
curves, each with a projection and shift of its own. Every curve is cut into
blocks of consecutive keys; a query is compared with its own block and the two
beside it on every curve, and the findings merge. A last step makes them exact:
a block of the first curve that the query has not met is visited too, unless its
centre and radius show that nothing in it can beat what was found.

Where vectors form clusters, few blocks remain for the last step. Where they
point everywhere, no curve keeps neighbours together and it visits most of them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellspring.session import write_scratch

CURVES = 3
DIMENSIONS, BITS = 8, 7
BLOCK_ROWS, MOST_BLOCKS = 16_384, 8192
QUERY_GROUP = 50_000
SAMPLE = 20_000
MARGIN = 1e-9


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place on the Hilbert curve of each row of cell numbers below 2**bits (Skilling's transform)."""
    x = [cells[:, i].astype(np.int64) for i in range(cells.shape[1])]
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(len(x)):
            set_here = (x[i] >> level) & 1 == 1
            swapped = np.where(set_here, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(set_here, x[0] ^ low, x[0] ^ swapped)
            x[i] = x[i] ^ swapped if i else x[0]
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    flips = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flips = np.where((x[-1] >> level) & 1 == 1, flips ^ ((1 << level) - 1), flips)
    keys = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            keys = keys << 1 | ((axis ^ flips) >> level) & 1
    return keys


def _curve_keys(units: np.ndarray) -> np.ndarray:
    """Keys of unit vectors on every curve, one column each."""
    columns = []
    for curve in range(CURVES):
        rng = np.random.default_rng(100 + curve)
        axes = np.linalg.qr(rng.standard_normal((units.shape[1], min(DIMENSIONS, units.shape[1]))))[0]
        spread = 4 / np.sqrt(units.shape[1])
        cells = ((units @ axes) / spread + 0.5 + rng.uniform(-0.1, 0.1, axes.shape[1])) * (1 << BITS)
        columns.append(hilbert_keys(np.clip(cells, 0, (1 << BITS) - 1).astype(np.int64)))
    return np.stack(columns, axis=1)


def _units(embeddings: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    vectors = np.stack(embeddings.to_numpy()).astype(np.float64)
    lengths = np.sqrt((vectors * vectors).sum(axis=1))
    return vectors / lengths[:, None], lengths


def _nearest_in_block(k: int):
    """A function that finds each query's ``k`` nearest ids of one block; an id with several rows counts by its nearest."""
    def run(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(queries):
            rows = rows.sort_values("vec_id")
            units, lengths = _units(rows["embedding"])
            vectors, ids = np.stack(rows["embedding"].to_numpy()).astype(np.float64), rows["vec_id"].to_numpy()
            firsts = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
            repeated = len(firsts) < len(ids)
            asked, asked_lengths = _units(queries["embedding"])
            asked_ids, originals = queries["vec_id"].to_numpy(), np.stack(queries["embedding"].to_numpy()).astype(np.float64)
            for start in range(0, len(queries), 256):
                scores = asked[start:start + 256] @ units.T
                scores[asked_ids[start:start + 256, None] == ids] = -np.inf
                by_id = np.maximum.reduceat(scores, firsts, axis=1) if repeated else scores
                least = np.partition(by_id, max(0, len(firsts) - k), axis=1)[:, max(0, len(firsts) - k)]
                for i, (own, limit) in enumerate(zip(scores, least), start):
                    near = np.flatnonzero((own >= limit - MARGIN) & (own > -np.inf))
                    exact = (vectors[near] * originals[i]).sum(axis=1) / (lengths[near] * asked_lengths[i])
                    best = np.lexsort((ids[near], -exact))
                    if repeated:
                        best = best[np.sort(np.unique(ids[near][best], return_index=True)[1])]
                    best = best[:k]
                    found += [(asked_ids[i], ids[near][b], exact[b]) for b in best]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])
    return run


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` ids of ``vectors(vec_id, embedding)`` with the largest cosine to each id of ``queries``.

    Returns query_id, rank from 1, vec_id and score, ties to the smaller vec_id;
    all ids if there are fewer. Rows that repeat an id count once, by the largest
    cosine. A vector is never its own neighbour: rows with the query's id are left out. Vectors that are null or zero, hold a null or
    non-finite component, lack an id or differ in size from most take no part.
    """
    sizes = vectors.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").where("n > 0").first()
    usable = (F.size("embedding") == (sizes["n"] if sizes else 0)) & F.col("vec_id").isNotNull() & F.coalesce(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0), F.lit(False))
    schema = "vec_id long, embedding array<double>, keys array<long>"

    def add_keys(batches):
        for rows in batches:
            if len(rows):
                yield rows.assign(keys=list(_curve_keys(_units(rows["embedding"])[0])))

    def prepared(df: DataFrame) -> DataFrame:
        return df.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"),
                                       F.col("embedding").cast("array<double>").alias("embedding"))

    same = Window.partitionBy("embedding").orderBy("vec_id")
    different = prepared(vectors).withColumn("copy", F.dense_rank().over(same)).where(F.col("copy") <= k + 1).drop("copy") \
                                 .dropDuplicates(["vec_id", "embedding"])
    rows = write_scratch(different.mapInPandas(add_keys, schema), "vectors")
    asked = write_scratch(prepared(queries).dropDuplicates().mapInPandas(add_keys, schema), "queries")

    sample = rows.select("keys").orderBy(F.xxhash64("vec_id")).limit(SAMPLE).toPandas()["keys"]
    blocks = int(min(MOST_BLOCKS, max(1, rows.count() // BLOCK_ROWS)))
    borders = [np.sort([keys[c] for keys in sample])[[len(sample) * b // blocks for b in range(1, blocks)]]
               if len(sample) else np.array([]) for c in range(CURVES)]
    groups = max(1, -(-asked.count() // QUERY_GROUP))

    def in_blocks(reach: int, curves: int = CURVES):
        """Name the blocks of each row on each curve, with so many on either side, as curve * MOST_BLOCKS + block."""
        @F.pandas_udf("array<long>")
        def name(keys: pd.Series) -> pd.Series:
            return pd.Series([[c * MOST_BLOCKS + b for c in range(curves)
                               for at in [int(np.searchsorted(borders[c], own[c], side="right"))]
                               for b in range(max(0, at - reach), min(blocks, at + reach + 1))] for own in keys])
        return F.explode(name("keys"))

    def compare(placed: DataFrame) -> DataFrame:
        """Compare queries with the rows of the blocks they are placed in, many queries in several groups."""
        all_groups = F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))
        here = rows.select("vec_id", "embedding", in_blocks(0).alias("block")).withColumn("group", all_groups)
        there = placed.withColumn("group", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int"))
        return here.groupBy("block", "group").cogroup(there.groupBy("block", "group")) \
                   .applyInPandas(_nearest_in_block(k), "query_id long, vec_id long, score double")

    def best(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(order)) \
                    .where(F.col("rank") <= k)

    near = write_scratch(best(compare(asked.select("vec_id", "embedding", in_blocks(1).alias("block")))), "near")

    def centre(block: pd.DataFrame) -> pd.DataFrame:
        units = _units(block["embedding"])[0]
        middle = units.mean(axis=0)
        radius = np.sqrt(((units - middle) ** 2).sum(axis=1).max())
        return pd.DataFrame({"block": [block["block"].iloc[0]], "middle": [middle], "radius": [radius]})

    centres = rows.select("embedding", in_blocks(0, 1).alias("block")).groupBy("block") \
                  .applyInPandas(centre, "block long, middle array<double>, radius double").toPandas()
    limits = near.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("limit"))

    def open_blocks(batches):
        for part in batches:
            if len(part) and len(centres):
                units, _ = _units(part["embedding"])
                reachable = units @ np.stack(centres["middle"].to_numpy()).T + centres["radius"].to_numpy()
                at = np.searchsorted(borders[0], [keys[0] for keys in part["keys"]], side="right")
                unmet = np.abs(centres["block"].to_numpy() - at[:, None]) > 1
                q, b = np.nonzero(unmet & (reachable >= part["limit"].fillna(-2).to_numpy()[:, None] - MARGIN))
                yield pd.DataFrame({"vec_id": part["vec_id"].to_numpy()[q], "embedding": part["embedding"].to_numpy()[q],
                                    "block": centres["block"].to_numpy()[b]})

    rest = asked.join(limits, "vec_id", "left").mapInPandas(open_blocks, "vec_id long, embedding array<double>, block long")
    return best(near.select("query_id", "vec_id", "score").unionByName(compare(rest))) \
        .select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, table_dir: str) -> DataFrame:
    """The five nearest embeddings to every fiftieth one."""
    vectors = spark.read.parquet(f"{table_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 50 == 0))
