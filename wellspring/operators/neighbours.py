"""k-nearest-neighbour join over grid cells that double in size.

Donors are bucketed into square cells over two grid coordinates. Each round
joins the still-open queries with the donors in the 3 x 3 block of cells around
them (an equi-join on the cell), computes exact distances in JVM expressions and
keeps the k best per query. A query is closed once its k-th distance is at most
one cell: every donor outside the block is at least that far away in the grid
coordinates, and the full distance is never smaller. For the others the cells
double, so the number of rounds grows with the logarithm of the extent and the
last block holds every donor, however far a query lies from them.

Either side of that join grows with the input, so the joins are sort-merge joins:
sizes estimated from compressed files would have the nine probes of every query
collected by the driver and broadcast.

Donors with equal vectors are first cut to their k smallest ids (the only ones
any query can pick, as ties go to the smaller id), using a per-key row limit
that Spark applies before the shuffle, so a position holding a large share of
rows does not flood one cell.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellspring.session import ScratchTables, write_scratch


def _distance(q: str, d: str, width: int) -> Column:
    """Euclidean distance between two array<double> columns of ``width`` values."""
    return F.sqrt(sum(((F.col(q)[i] - F.col(d)[i]) * (F.col(q)[i] - F.col(d)[i]) for i in range(width)), F.lit(0.0)))


def knn_join(queries: DataFrame, donors: DataFrame, k: int = 5, exact: bool = True,
             cell: float | None = None) -> DataFrame:
    """(id, rank, neighbour_id, distance) of the k nearest donors of every query.

    ``queries`` and ``donors`` hold ``id``, grid coordinates ``gx``, ``gy`` and
    ``vec`` (array<double>, whose distance must be at least the (gx, gy)
    distance). Ties in distance go to the smaller donor id. With
    ``exact=False`` a query closes once its block of cells holds k donors, which
    bounds the work at a small loss of recall.
    """
    spark, tables = queries.sparkSession, ScratchTables(queries.sparkSession)
    same = Window.partitionBy("vec").orderBy("id")
    donors = tables.write(donors.withColumn("__r", F.row_number().over(same)).where(F.col("__r") <= k)
                                .select(F.col("id").alias("neighbour_id"), "gx", "gy", F.col("vec").alias("dvec")), "donors")
    left = tables.write(queries.select("id", "gx", "gy", "vec"), "queries")
    bounds = [f(c).alias(f"{n}_{c}") for c in ("gx", "gy") for n, f in (("low", F.min), ("high", F.max))]
    own = donors.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("dvec")).alias("width"), *bounds).first()
    asked = left.agg(*bounds).first()
    if not own["n"] or asked["low_gx"] is None:
        tables.remove()
        return spark.createDataFrame([], "id long, rank int, neighbour_id long, distance double")
    if cell is None:
        area = max((own["high_gx"] - own["low_gx"]) * (own["high_gy"] - own["low_gy"]), 1e-12)
        cell = max(math.sqrt(area * 2.0 * k / own["n"]), 1e-9)
    extent = max(max(own[f"high_{c}"], asked[f"high_{c}"]) - min(own[f"low_{c}"], asked[f"low_{c}"]) for c in ("gx", "gy"))

    around = F.explode(F.array(*[F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"))
                                 for x in (-1, 0, 1) for y in (-1, 0, 1)]))
    nearest = Window.partitionBy("id").orderBy("distance", "neighbour_id")
    done = []
    while True:
        last = cell >= extent
        at = {c: F.floor(F.col(c) / cell).cast("long") for c in ("gx", "gy")}
        probes = left.select("id", "vec", *[v.alias(c) for c, v in at.items()], around.alias("step")) \
                     .select("id", "vec", *[(F.col(c) + F.col(f"step.{c[1]}")).alias(f"cell_{c}") for c in at])
        cells = donors.select("neighbour_id", "dvec", *[v.alias(f"cell_{c}") for c, v in at.items()])
        met = probes.join(cells.hint("merge"), ["cell_gx", "cell_gy"]) \
                    .select("id", "neighbour_id", _distance("vec", "dvec", own["width"]).alias("distance"))
        if exact and not last:  # a farther donor closes no query yet
            met = met.where(F.col("distance") <= cell)
        best = met.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
        if not last:
            best = best.withColumn("held", F.count("*").over(Window.partitionBy("id"))).where(F.col("held") == k)
        done.append(write_scratch(best.select(*_OUT), "neighbours"))
        if not last:
            closed = done[-1].where("rank = 1").select("id")
            left = tables.write(left.join(closed.hint("merge"), "id", "left_anti"), "open-queries")
        if last or left.isEmpty():
            tables.remove()
            return reduce(DataFrame.unionByName, done)
        cell *= 2


_OUT = ["id", "rank", "neighbour_id", "distance"]


def point_table(df: DataFrame, x: str, y: str, extra: list[str] | None = None) -> DataFrame:
    """(id, gx, gy, vec) from two coordinate columns plus optional further dimensions."""
    dims = [x, y] + list(extra or [])
    return df.select("id", F.col(x).cast("double").alias("gx"), F.col(y).cast("double").alias("gy"),
                     F.array(*[F.col(c).cast("double") for c in dims]).alias("vec"))
