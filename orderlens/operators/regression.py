"""Linear least squares with many terms from one distributed cross-product matrix.

Each task adds up the products of all pairs of terms over its rows; their sum over all tasks
has a fixed size, whatever the number of rows, and settles coefficients and errors.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions import special as sp

# Python workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: A term of which earlier terms leave less than this share unexplained depends on them.
DEPENDENT = 1e-9
LEVEL = 0.05


def independent_terms(products: np.ndarray) -> np.ndarray:
    """Which terms are not a linear combination of earlier ones, from their cross-products.

    Sweeps one term after another out of those that follow it.
    """
    left = products.astype(float).copy()
    kept = np.zeros(len(left), bool)
    for i in range(len(left)):
        if products[i, i] > 0 and left[i, i] > DEPENDENT * products[i, i]:
            kept[i] = True
            left -= np.outer(left[:, i], left[i]) / left[i, i]
    return kept


def solve(products: np.ndarray) -> dict[str, object]:
    """Coefficients and standard errors from the cross-products of an intercept, further terms
    and the target; NaN for dependent terms, and for errors without spare rows."""
    xx, xy, yy, n = products[:-1, :-1], products[:-1, -1], products[-1, -1], products[0, 0]
    kept = independent_terms(xx)
    coefficient, error = np.full(len(xx), np.nan), np.full(len(xx), np.nan)
    if not n:
        return {"n": 0, "spare": 0, "coefficient": coefficient, "std_error": error, "r_squared": np.nan}
    scale = np.sqrt(np.diag(xx)[kept])
    inverse = np.linalg.inv(xx[np.ix_(kept, kept)] / np.outer(scale, scale)) / np.outer(scale, scale)
    coefficient[kept] = inverse @ xy[kept]
    total = yy - xy[0] ** 2 / n
    residual = max(0.0, yy - coefficient[kept] @ xy[kept])
    spare = int(n) - int(kept.sum())
    if spare > 0:
        error[kept] = np.sqrt(residual / spare * np.diag(inverse))
    return {"n": int(n), "spare": spare, "coefficient": coefficient, "std_error": error, "r_squared": 1 - residual / total if total > 0 else np.nan}


def least_squares(df: DataFrame, terms: dict[str, Column], target: Column) -> DataFrame:
    """(term, position, coefficient, std_error, t_value, significant, n, r_squared) of the intercept
    and of each of ``terms``.

    Terms and target must not be null.  Figures that don't exist are null: those of a term
    that is a linear combination of earlier ones, and errors without more rows than terms.
    """
    names = ["intercept", *terms]
    size = len(names) + 1
    columns = [F.lit(1.0), *(c.cast("double") for c in terms.values()), target.cast("double")]
    rows = df.select(F.array(*columns).alias("row"))

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            x = batch.column(0).flatten().to_numpy().reshape(-1, size)
            total += x.T @ x
        yield pa.RecordBatch.from_pydict({"at": pa.array(range(size * size), pa.int32()), "product": total.ravel()})

    def solved(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for sums in batches:
            for total in sums["products"]:
                found = solve(np.asarray(total, float).reshape(size, size) if total is not None and len(total) else np.zeros((size, size)))
                yield pd.DataFrame({"term": names, "position": range(1, size)} | found)

    sums = rows.mapInArrow(products, "at int, product double").groupBy("at").agg(F.sum("product").alias("product"))
    one = sums.agg(F.array_sort(F.collect_list(F.struct("at", "product"))).getField("product").alias("products"))
    out = one.mapInPandas(solved, "term string, position int, n long, spare long, coefficient double, std_error double, r_squared double")
    known = lambda c: F.when(~F.isnan(c), F.col(c)).alias(c)
    out = out.select("term", "position", known("coefficient"), known("std_error"), "n", "spare", known("r_squared"))
    t = F.try_divide(F.col("coefficient"), F.col("std_error"))
    out = out.withColumn("t_value", t)
    return out.select(
        "term", "position", "coefficient", "std_error", "t_value",
        (sp.t_two_sided("t_value", F.col("spare")) < LEVEL).alias("significant"), "n", "r_squared",
    )
