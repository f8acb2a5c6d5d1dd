"""Numeric transforms: shifted log / reciprocal / Box-Cox, scalers and pairwise products.

Every fit reduces a column to a few scalars (minimum, lambda, mean, scale)
computed by one aggregate; the replay is pure column arithmetic.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from wellspring.functions.expressions import melt, nan_to_null


def shift_minimums(df: DataFrame, columns: list[str]) -> dict:
    """Per column m = min of non-null values; the shift makes z = x - min(m, 1) + 1 >= 1."""
    row = df.agg(*[F.min(nan_to_null(F.col(c).cast("double"))).alias(c) for c in columns]).first()
    return {c: row[c] for c in columns}


def shifted(col: Column, m: float | None) -> Column:
    """z = x - min(m, 1) + 1, floored at 1 so replayed values stay in the log domain."""
    if m is None:
        return col.cast("double")
    z = col.cast("double") - F.lit(min(m, 1.0)) + F.lit(1.0)
    return F.when(col.isNotNull(), F.greatest(z, F.lit(1.0)))


def shifted_log(col: Column, m) -> Column:
    return F.log(shifted(col, m))


def shifted_reciprocal(col: Column, m) -> Column:
    return F.lit(1.0) / shifted(col, m)


LAMBDA_GRID = [-3.0 + 0.25 * i for i in range(29)]


def _boxcox_y(lnz: Column, lam: float) -> Column:
    if abs(lam) < 1e-12:
        return lnz
    return (F.exp(F.lit(lam) * lnz) - 1.0) / F.lit(lam) + F.lit(0.0)


def fit_box_cox(df: DataFrame, columns: list[str], minimums: dict, rounds: int = 5) -> dict:
    """Maximum-likelihood lambda per column.

    The profile log-likelihood (lambda - 1) * sum(ln z) - n/2 * ln var_pop(y) is
    evaluated for a grid of lambdas in one aggregate pass. While the best value
    lies on the edge of the grid, the grid moves on; then it is refined around
    the best value (``rounds`` grids in total). Only the grid scores reach the
    driver.
    """
    # One row for each value and lambda: an aggregate with a column for each of them is too wide to be compiled.
    logs = df.select(F.inline(F.array(*[F.struct(F.lit(i).alias("of"), F.log(shifted(F.col(c), minimums[c])).alias("lnz"))
                                        for i, c in enumerate(columns)])))
    totals = {columns[r["of"]]: (r["n"], r["s"]) for r in
              logs.groupBy("of").agg(F.count("lnz").alias("n"), F.sum("lnz").alias("s")).collect()}
    grids = {c: list(LAMBDA_GRID) for c in columns}
    best = {}
    steps, left = {c: 0.25 for c in columns}, {c: rounds for c in columns}
    lam, lnz = F.col("lam"), F.col("lnz")
    power = F.when(F.abs(lam) < 1e-12, lnz).otherwise((F.exp(lam * lnz) - 1.0) / lam)
    while any(left.values()):
        tried = logs.select("of", "lnz", F.posexplode(F.get(F.lit([grids[c] for c in columns]), F.col("of"))).alias("at", "lam"))
        found = {(columns[r["of"]], r["at"]): r["v"] for r in tried.groupBy("of", "at").agg(F.var_pop(power).alias("v")).collect()}
        for c in columns:
            n, s = totals.get(c, (0, None))
            if not n:
                best[c], left[c] = 1.0, 0
                continue
            scores = []
            for li, lam in enumerate(grids[c]):
                v = found[(c, li)]
                if v is None or v <= 0 or not math.isfinite(v):
                    continue
                scores.append(((lam - 1.0) * s - n / 2.0 * math.log(v), lam))
            best[c] = max(scores)[1] if scores else 1.0
            if best[c] not in (grids[c][0], grids[c][-1]) or not scores:
                left[c] = max(0, left[c] - 1)
                steps[c] /= 10.0
            grids[c] = [best[c] + steps[c] * k for k in range(-10, 11)]
    return best


def box_cox(col: Column, m, lam: float) -> Column:
    """Box-Cox of the shifted value; z squared when lambda > 2."""
    z = shifted(col, m)
    if lam > 2:
        return z * z
    lnz = F.log(z)
    return _boxcox_y(lnz, lam)


def fit_standard(df: DataFrame, columns: list[str]) -> dict:
    """(mean, population std; 0 treated as 1) per column, nulls and NaN skipped."""
    long = melt(df, [], columns, "double").select("column", nan_to_null(F.col("value")).alias("value"))
    rows = long.groupBy("column").agg(F.avg("value").alias("m"), F.stddev_pop("value").alias("s")).collect()
    out = {c: (0.0, 1.0) for c in columns}
    for r in rows:
        s = r["s"] if r["s"] not in (None, 0.0) else 1.0
        out[r["column"]] = (r["m"] if r["m"] is not None else 0.0, s)
    return out


def standard_scale(df: DataFrame, params: dict) -> DataFrame:
    return df.withColumns({c: (F.col(c).cast("double") - F.lit(m)) / F.lit(s) for c, (m, s) in params.items()})


def fit_minmax(df: DataFrame, columns: list[str]) -> dict:
    row = df.agg(*[F.min(nan_to_null(F.col(c).cast("double"))).alias(f"lo_{c}") for c in columns],
                 *[F.max(nan_to_null(F.col(c).cast("double"))).alias(f"hi_{c}") for c in columns]).first()
    return {c: (row[f"lo_{c}"], row[f"hi_{c}"]) for c in columns}


def minmax_scale(df: DataFrame, params: dict) -> DataFrame:
    out = {}
    for c, (lo, hi) in params.items():
        x = F.col(c).cast("double")
        if lo is None or hi is None or hi == lo:
            out[c] = F.when(x.isNotNull(), F.lit(0.0))
        else:
            out[c] = (x - F.lit(lo)) / F.lit(hi - lo)
    return df.withColumns(out)


def pairwise_products(df: DataFrame, columns: list[str]) -> DataFrame:
    """Originals as double plus a_x_b for each pair a before b; no squares or bias."""
    prods = {}
    for i, a in enumerate(columns):
        for b in columns[i + 1:]:
            prods[f"{a}_x_{b}"] = F.col(a).cast("double") * F.col(b).cast("double")
    return df.withColumns({c: F.col(c).cast("double") for c in columns}).withColumns(prods)


def random_fourier_features(df: DataFrame, input_col: str, output_col: str, n_inputs: int,
                            n_features: int, gamma: float, seed: int) -> DataFrame:
    """Random Fourier features approximating the Gaussian kernel exp(-gamma |x - y|^2).

    z(x) = sqrt(2 / D) cos(W x + b), W ~ N(0, 2 gamma), b ~ U(0, 2 pi)
    (Rahimi and Recht, 2007). The fixed projection is applied per Arrow batch
    with one NumPy matrix product.
    """
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(n_inputs, n_features))
    b = rng.uniform(0.0, 2.0 * math.pi, size=n_features)
    scale = math.sqrt(2.0 / n_features)

    @pandas_udf("array<double>")
    def project(x: pd.Series) -> pd.Series:
        m = np.vstack(x.to_numpy()) if len(x) else np.zeros((0, n_inputs))
        z = scale * np.cos(m @ w + b)
        return pd.Series(list(z))

    return df.withColumn(output_col, array_to_vector(project(vector_to_array(F.col(input_col)))))
