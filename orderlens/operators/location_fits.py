"""Lognormal, gamma and Weibull fits with a free location, for all segments at once.

For a given location the other parameters follow from sums over the data, so the search is
one over locations (and Weibull shapes).  Each pass over the counts per distinct value adds up
these sums on a grid for every segment and keeps the part of the grid around the greatest
likelihood; four passes narrow a location down to a hundredth of its distance from the least value.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators import fitting
from orderlens.operators.ranks import _list, join_by

# Python workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

POINTS = 13
PASSES = 4
CHUNK = 2048
#: The location lies below the least value by this many standard deviations.  The likelihood
#: has no maximum as the distance goes to 0, hence the lower limit.
NEAREST, FARTHEST = 1e-4, 1e2
LEAST_SHAPE, GREATEST_SHAPE = 0.1, 50.0
FAMILIES = ("lognormal", "gamma", "weibull")


def _grids(bounds: np.ndarray) -> np.ndarray:
    """Distances for each family, then Weibull shapes: POINTS of each, evenly spaced in their logarithm."""
    return np.exp(np.linspace(bounds[0::2], bounds[1::2], POINTS, axis=1))


def _grid_sums(x: np.ndarray, weight: np.ndarray, least: float, greatest: float, bounds: np.ndarray) -> np.ndarray:
    """Sums over the values that the likelihoods of all grid points need."""
    lognormal, gamma, weibull, shapes = _grids(bounds)
    total = np.zeros(POINTS * (4 + POINTS))
    for at in range(0, len(x), CHUNK):
        above, w = x[at : at + CHUNK, None] - least, weight[at : at + CHUNK]
        a, b, c = np.log(above + lognormal), np.log(above + gamma), np.log(above + weibull)
        powers = np.exp((c - np.log(greatest - least + weibull))[:, :, None] * shapes)
        total += np.concatenate([w @ a, w @ (a * a), w @ b, w @ c, np.tensordot(w, powers, 1).ravel()])
    return total


def _best(row: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """(bounds around the greatest likelihoods, fits): shape, location and scale of each family."""
    bounds, sums, n = np.asarray(row["bounds"], float), np.asarray(row["sums"], float) / row["n"], row["n"]
    lognormal, gamma, weibull, shapes = _grids(bounds)
    log_a, square_a, log_b, log_c = sums[: 4 * POINTS].reshape(4, POINTS)
    powers = sums[4 * POINTS :].reshape(POINTS, POINTS)

    spread = np.sqrt(np.maximum(square_a - log_a**2, 1e-300))
    i = int(np.argmax(-log_a - np.log(spread)))
    mean = row["mean"] - row["min"] + gamma
    with np.errstate(all="ignore"):
        a = fitting.solve_gamma_shape(np.log(mean) - log_b)
        likelihood = (a - 1) * log_b - a - a * np.log(mean / a) - fitting.log_gamma(a)
    j = int(np.argmax(np.where(np.isfinite(likelihood), likelihood, -np.inf)))
    width = row["max"] - row["min"] + weibull
    log_scale = np.log(width)[:, None] + np.log(powers) / shapes
    k, m = np.unravel_index(int(np.argmax(np.log(shapes) - shapes * log_scale + (shapes - 1) * log_c[:, None])), powers.shape)

    step = (bounds[1::2] - bounds[0::2]) / (POINTS - 1)
    at = bounds[0::2] + step * (i, j, k, m)
    narrower = np.column_stack([np.maximum(at - step, bounds[0::2]), np.minimum(at + step, bounds[1::2])]).ravel()
    fits = [
        spread[i], row["min"] - lognormal[i], np.exp(log_a[i]),
        a[j], row["min"] - gamma[j], mean[j] / a[j],
        shapes[m], row["min"] - weibull[k], np.exp(log_scale[k, m]),
    ]
    return narrower, np.array(fits)


def free_location_fits(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """(by..., family, shape1, loc, scale) of the families FAMILIES, by maximum likelihood.

    Segments whose values are all equal have none, and neither has the lognormal of a segment
    with values that are not above 0.
    """
    by = _list(by)
    stats = fitting.sufficient_stats(df, by, value).where((F.col("max") > F.col("min")) & (F.col("n") > 1))
    near, far = F.log(NEAREST * F.col("std_pop")), F.log(FARTHEST * F.col("std_pop"))
    limits = F.array(*[near, far] * 3, F.lit(float(np.log(LEAST_SHAPE))), F.lit(float(np.log(GREATEST_SHAPE))))
    segments = stats.select(fitting._key(by).alias("_key"), *by, "n_nonpos", F.col("n").cast("double").alias("n"), "min", "max", "mean", limits.alias("bounds"))
    weights = fitting.value_weights(df, by, value).select(fitting._key(by).alias("_key"), "_x", "_c")
    state = segments.select("_key", "n", "min", "max", "mean", "bounds")

    def partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for rows in batches:
            for key, own in rows.groupby("_key", sort=False):
                first = own.iloc[0]
                added = _grid_sums(own["_x"].to_numpy(), own["_c"].to_numpy(), first["min"], first["max"], np.asarray(first["bounds"]))
                sums[key] = sums[key] + added if key in sums else added
        for key, total in sums.items():
            yield pd.DataFrame({"_key": key, "at": range(len(total)), "part": total})

    def narrowed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [_best(row) for _, row in rows.iterrows()]
            yield rows.drop(columns="sums").assign(bounds=[b for b, _ in found], fits=[f for _, f in found])

    for _ in range(PASSES):
        parts = weights.join(state.select("_key", "min", "max", "bounds"), "_key").mapInPandas(partial_sums, "_key string, at int, part double")
        sums = parts.groupBy("_key", "at").agg(F.sum("part").alias("sum")).groupBy("_key").agg(
            F.array_sort(F.collect_list(F.struct("at", "sum"))).getField("sum").alias("sums")
        )
        state = state.select("_key", "n", "min", "max", "mean", "bounds").join(sums, "_key").mapInPandas(
            narrowed, "_key string, n double, min double, max double, mean double, bounds array<double>, fits array<double>"
        )
        state = state.checkpoint() if df.sparkSession.sparkContext.getCheckpointDir() else state
    of = lambda i: [F.col("fits")[3 * i + j].alias(name) for j, name in enumerate(("shape1", "loc", "scale"))]
    rows = F.inline(F.array(*(F.struct(F.lit(family).alias("family"), *of(i)) for i, family in enumerate(FAMILIES))))
    fits = segments.select("_key", *by, "n_nonpos").join(state.select("_key", rows), "_key").drop("_key")
    sound = F.col("shape1").isNotNull() & ~F.isnan("shape1") & ((F.col("family") != "lognormal") | (F.col("n_nonpos") == 0))
    return fits.where(sound).drop("n_nonpos")
